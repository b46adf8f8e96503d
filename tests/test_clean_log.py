"""Tests for the query plan that bounds task memory when a job outputs full records."""

from unittest.mock import patch

import pytest

from streamledger.plans.packing import pack_offsets
from streamledger.plans.probes import HOT_KEY_SETTING
from streamledger.sources.logs import FileSource
from streamledger.streaming import log_job
from streamledger.streaming.records import CleanLogJob
from tests.builders import Inbox, make_df, make_message
from tests.compare import assert_same


@pytest.mark.parametrize("copies", [1, 1000])
def test_records_are_aggregated_only_after_shuffle_scaled_to_batch_size(
    spark, tmp_path, capsys, copies
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    session.conf.set(HOT_KEY_SETTING, "100")
    records = [make_message(n, n) for n in range(3)]
    source = Inbox(tmp_path / "log").add(records, records[1:], records[:1] * copies)

    def pack_and_explain(*args, **kwargs):
        packed_df = pack_offsets(*args, **kwargs)
        packed_df.select("*").explain()
        return packed_df

    with patch.object(log_job, "pack_offsets", pack_and_explain):
        job = CleanLogJob(session, str(tmp_path / "output")).drain(
            FileSource(source.path)
        )
    _, *later_shuffles, first_shuffle = capsys.readouterr().out.split("Exchange")
    exchange_node, *upstream_nodes = first_shuffle.splitlines()
    assert not any("Aggregate" in node for node in upstream_nodes)
    assert ", 24)" in exchange_node
    # Only a hot key is split across tasks, which requires a second shuffle to merge the results.
    assert len(later_shuffles) == (copies > 100)
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"
    assert_same(job.records(), make_df(session, records))
