"""Tests for the command-line interface."""

import pytest

from streamledger.cli import JOBS, main
from streamledger.operators.nodes import get_range_nodes
from streamledger.queries.catalog import QUERIES
from streamledger.sources.offset_store import OffsetStore
from tests.builders import START_MS, Inbox, make_message
from tests.compare import rows


@pytest.mark.parametrize("command, names", [("run", QUERIES), ("follow", JOBS)])
def test_help_lists_all_queries_and_jobs(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in names)


def test_run_passes_query_options_and_saves_result(spark, awkward_dir, tmp_path):
    save_path = str(tmp_path / "saved")
    output = str(tmp_path / "output")
    options = [
        "--moment",
        "2024-02-29T23:44:00",
        "--output",
        output,
        "--save",
        save_path,
    ]
    main(["run", "restore_store_as_of", awkward_dir, *options])

    restored_df = spark.read.parquet(save_path)
    assert max(rows(restored_df, "committed_at")) == (1709250240 * 10**6,)
    assert (
        get_range_nodes(OffsetStore(spark, f"{output}/store").nodes()).count()
        == restored_df.count()
    )


def test_follow_commits_offsets_to_store(spark, tmp_path):
    log = Inbox(tmp_path / "log").add(
        [make_message(4, 0), make_message(9, 0, topic="unread")]
    )
    store_path = str(tmp_path / "store")
    main(
        [
            *[
                "follow",
                "user-logic",
                "--logic",
                "streamledger.streaming.records:archive_fields",
            ],
            *["--log", log.path, "--subscribe", "feed=2", "--drain"],
            *[
                "--store",
                store_path,
                "--group",
                "g",
                "--output",
                str(tmp_path / "output"),
            ],
        ]
    )
    assert rows(get_range_nodes(OffsetStore(spark, store_path).nodes())) == [
        ("g", "feed", 0, 0, 5),
        ("g", "feed", 1, 0, 0),
    ]


def test_batch_interval_sets_window_slide_and_max_bytes_splits_batches(spark, tmp_path):
    log = Inbox(tmp_path / "log").add([make_message(0, 0)], [make_message(1, 1)])
    output = tmp_path / "output"
    options = [
        "--window-seconds",
        "15",
        "--batch-seconds",
        "5",
        "--max-bytes",
        "1",
        "--drain",
    ]
    main(
        [
            "follow",
            "sliding-counts",
            "--log",
            log.path,
            "--output",
            str(output),
            *options,
        ]
    )
    folders = sorted(folder.name for folder in output.glob("counts-*"))
    assert folders == [
        f"counts-{START_MS + offset_ms}" for offset_ms in (5000, 10_000, 15_000)
    ]
    assert len(list(output.glob("panes/commit_id=*"))) == 2


def test_store_option_requires_subscriptions(spark):
    with pytest.raises(SystemExit, match="--subscribe"):
        main(
            [
                "follow",
                "minute-counts",
                "--log",
                "log",
                "--store",
                "store",
                "--output",
                "out",
            ]
        )
