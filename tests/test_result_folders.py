"""Tests for on-disk result folders. All lines, including the truncated one, are synthetic."""

from streamledger.jobs.results import backfill_result_folders
from streamledger.operators.result_files import audit_window_sums, find_missing_batches
from streamledger.sources.result_folders import read_result_folders
from tests.builders import START_MS, make_df, make_message
from tests.compare import rows


def make_folder(root, batch_no, files):
    folder = root / "a job+1" / f"counts-{START_MS + 10_000 * batch_no}"
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(text)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    make_folder(tmp_path, 0, {"part-0": "".join(f"(k,{n})\n" for n in range(1, 500))})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = read_result_folders(session, str(tmp_path)).dropna(subset="line_text")
    assert rows(lines, "line_no", "line_text") == [
        (n, f"(k,{n})") for n in range(1, 500)
    ]


def test_backfill_passes_audits_and_preserves_existing_folders(spark, tmp_path):
    job_folder = str(tmp_path / "a job+1")
    assert rows(backfill_result_folders(make_df(spark, []), job_folder)) == []

    make_folder(tmp_path, 2, {"by-hand": "(2024-01-01 00:00:00,1)\n", "_SUCCESS": ""})
    lines = backfill_result_folders(
        make_df(spark, [make_message(0, 0), make_message(1, 45)]), job_folder
    )
    assert lines.count() == 12
    assert len(list(tmp_path.glob("*/counts-*/by-hand"))) == 1

    stored_lines = read_result_folders(spark, str(tmp_path))
    assert rows(find_missing_batches(stored_lines)) == []
    assert (
        rows(audit_window_sums(stored_lines), "count_sum", "consistent")
        == [(6, True)] * 2
    )
