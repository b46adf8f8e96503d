"""Tests for physical plan properties that affect query performance."""

import re

import pytest
from pyspark.sql.functions import udf

from streamledger.queries.catalog import QUERIES
from streamledger.sources.logs import FileSource


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str, session=spark) -> str:
        QUERIES[name](session, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["count_by_timestamp", "minute_counts", "drop_repeated_ids"]
)
def test_payload_is_parsed_once_in_jvm_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan
    shuffles = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffles and not any("record_value" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "name", ["batch_offset_ranges", "consumer_lag", "log_offset_gaps"]
)
def test_offset_queries_prune_payload_columns(plan_of, name):
    scans = re.findall(r"ReadSchema: .*log_offset.*", plan_of(name))
    assert scans and not any("record_" in columns for columns in scans)


def test_subscribed_topic_filter_is_pushed_down(plan_of):
    assert re.search(r"PushedFilters: \[.*In\(topic", plan_of("read_subscribed_log"))


def test_offset_audit_uses_single_window_without_hot_keys(plan_of, as_if_large):
    assert nodes(plan_of("audit_offsets"), "Window") == 1
    assert nodes(plan_of("audit_offsets", as_if_large), "Window") == 3


@pytest.mark.parametrize(
    "name", ["replay_ranges", "length_resume_impact", "concurrent_runs"]
)
def test_range_joins_use_equi_join_keys_without_broadcast(plan_of, as_if_large, name):
    assert not re.search("Broadcast|Cartesian", plan_of(name, as_if_large))


@pytest.mark.parametrize("name", ["catch_up_plan", "concurrent_runs"])
def test_exploded_join_side_is_never_broadcast(plan_of, name):
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", plan_of(name))
    assert broadcasts and not any(
        re.search(r"slice_no|\brun_id", columns) for columns in broadcasts
    )


@pytest.mark.parametrize(
    "name, most",
    [
        ("read_from_offsets", 3),
        ("read_from_latest", 4),
        ("hot_keys", 4),
        ("consumer_lag", 4),
    ]
    + [("parse_messages", 1), ("acceptance_audit_job", 1)],
)
def test_scan_count_is_bounded_with_hot_keys_and_no_broadcast(
    as_if_large, awkward_dir, monkeypatch, name, most
):
    scans = as_if_large.sparkContext.accumulator(0.0)
    original_read = FileSource.read

    def read_and_count_scans(source, spark):
        df = original_read(source, spark)
        if "log_offset" not in df.columns:
            return df
        row_weight = 1 / df.count()
        return df.filter(
            udf(lambda: scans.add(row_weight) or True, "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(FileSource, "read", read_and_count_scans)
    QUERIES[name](as_if_large, awkward_dir).write.format("noop").mode("append").save()
    assert 1 <= round(scans.value) <= most
