"""Tests comparing query plan helpers with brute-force results on keys that span many blocks."""

from collections import Counter
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, repeat, spark_partition_id

from streamledger.plans import joins, probes, ranges
from streamledger.plans.components import connected_components
from streamledger.plans.folds import max_agg, min_agg, total
from streamledger.plans.log_joins import join_log
from streamledger.plans.range_totals import count_in_ranges, summarize_ranges
from streamledger.plans.running import with_running_aggregates
from streamledger.plans.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_checkpoint_dir,
)
from streamledger.plans.sequences import CHUNK_BITS, explode_between, with_row_numbers
from tests.builders import make_df
from tests.compare import assert_same, rows

BOUNDARIES = [0, 64, 256, 2**16, 2**17, 2**18, 2**20, 2**26, 2**27, 2**28, 2**40, 2**62]


def count_rows_per_task(df) -> list[int]:
    """Return the number of rows produced by each task in the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


@pytest.fixture
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("inclusive, hot", [(False, "true"), (True, "key IS NULL")])
def test_running_aggregates_match_window_functions(spark, inclusive, hot):
    rng = Random(0)
    positions = [None, -(2**63), 2**63 - 1, *range(-70, 70)]
    df = make_df(
        spark,
        [
            (
                rng.choice([None, "a"]),
                rng.choice(positions),
                tie,
                rng.choice([None, tie]),
            )
            for tie in range(400)
        ],
        "key string, position bigint, tie int, value bigint",
    )
    aggregates = {"sum": total(col("value")), "max": max_agg(col("value") % 97)}
    window = (
        Window.partitionBy("key")
        .orderBy("position", "tie")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    options = {"ties": ["tie"], "inclusive": inclusive, "blocks": [2, 3]}
    assert_same(
        with_running_aggregates(
            df, ["key"], "position", aggregates, hot=probes.HotKeys(hot), **options
        ),
        df.withColumns(
            {name: fn(value).over(window) for name, (fn, value) in aggregates.items()}
        ),
    )


def test_single_hot_key_is_distributed_across_tasks(uncoalesced):
    num_rows = 400_000
    skewed_df = uncoalesced.range(num_rows).withColumn(
        "key", (col("id") < 0).cast("int")
    )
    lookup = joins.LookupTable(
        make_df(uncoalesced, [(0, "hot")], "key int, name string"), ["key"]
    )
    aggregates = {"rows": total(lit(1))}
    results = [
        with_running_aggregates(skewed_df, ["key"], "id", aggregates),
        joins.with_group_aggregates(
            skewed_df, ["key"], aggregates, joins.hash_salt("id")
        ),
        lookup.join(skewed_df, "left", joins.hash_salt("id")),
        with_row_numbers(skewed_df.drop("id"), "number", ["key"], []),
        explode_between(uncoalesced.range(1), "number", col("id"), lit(num_rows - 1)),
    ]
    for result in results:
        rows_per_task = count_rows_per_task(result)
        assert sum(rows_per_task) == num_rows
        assert max(rows_per_task) <= num_rows / 2


def test_skewed_duplicates_are_preserved_and_distributed_across_tasks(uncoalesced):
    offset = greatest(col("id") - 100_000, lit(0)).alias("log_offset")
    log = uncoalesced.range(300_000, numPartitions=24).select(
        lit("t").alias("topic"), lit(0).alias("partition_no"), offset
    )
    rows_per_task = count_rows_per_task(
        join_log(log, make_df(uncoalesced, [("t",)], "topic string"), ["topic"])
    )
    assert sum(rows_per_task) == 300_000
    assert max(rows_per_task) < 100_000


def test_broadcast_requires_measured_size_within_threshold(spark):
    session = spark.newSession()
    session.conf.set(probes.BROADCAST_SETTING, "1000")
    assert probes.fits_broadcast(session.range(10))
    assert not probes.fits_broadcast(session.range(100))
    assert not probes.fits_broadcast(
        session.range(1).select(repeat(lit("x"), 1000).alias("s"))
    )
    assert probes.fits_broadcast(
        session.range(1).selectExpr("array(struct(id)) AS small")
    )
    for large_expr in (
        "sequence(1, 200)",
        "array(struct(repeat('x', 1000)))",
        "map(1, space(1000))",
    ):
        assert not probes.fits_broadcast(
            session.range(1).selectExpr(f"{large_expr} AS large")
        )


def test_scan_filter_keeps_requested_values(spark, monkeypatch):
    names = make_df(spark, [("it's",), ("\\",), ("",), ("é",), (None,)], "name string")
    requested = names.filter("name IS DISTINCT FROM 'é'")
    assert rows(names.filter(probes.scan_filter(requested, "name"))) == [
        ("",),
        ("\\",),
        ("it's",),
    ]
    assert names.filter(probes.scan_filter(requested.limit(0), "name")).isEmpty()
    monkeypatch.setattr(probes, "LISTED_VALUES", 2)
    assert rows(names.filter(probes.scan_filter(requested, "name"))) == [
        ("",),
        ("\\",),
        ("it's",),
    ]


def test_explode_between_handles_chunk_boundaries_and_empty_ranges(spark):
    chunk_size = 1 << CHUNK_BITS
    bounds = [
        (-2, 1),
        (chunk_size - 1, 2 * chunk_size),
        (5, 5),
        (5, 4),
        (2**63 - 2, 2**63 - 1),
    ]
    bounds_df = make_df(spark, [*bounds, (None, 3)], "low bigint, high bigint")
    assert rows(explode_between(bounds_df, "n", col("low"), col("high"))) == sorted(
        (low, high, n) for low, high in bounds for n in range(low, high + 1)
    )


@pytest.fixture(scope="module")
def offsets_and_ranges():
    rng = Random(1)
    offsets = sorted(
        {boundary + delta for boundary in BOUNDARIES for delta in range(-130, 130)}
    )
    endpoints = [
        *offsets,
        *BOUNDARIES * 100,
        *[-(2**63), ranges.UNBOUNDED_OFFSET] * 100,
    ]
    return rng.choices(offsets, k=2500), {
        tuple(rng.choices(endpoints, k=2)) for _ in range(120)
    }


@pytest.fixture(params=["spark", "as_if_large"])
def range_case(request, offsets_and_ranges):
    session = request.getfixturevalue(request.param)
    offsets, bounds = offsets_and_ranges
    key_schema = "topic string, partition_no int"
    return (
        make_df(
            session, [("t", 0, o) for o in offsets], f"{key_schema}, log_offset bigint"
        ),
        make_df(
            session,
            [("t", 0, *pair) for pair in bounds],
            f"{key_schema}, from_offset bigint, until_offset bigint",
        ),
        {(low, high): [o for o in offsets if low <= o < high] for low, high in bounds},
    )


def test_range_join_matches_exactly_the_records_in_each_range(range_case):
    records, bounds, offsets_by_range = range_case
    joined = ranges.join_records(records, bounds)
    assert rows(joined, "from_offset", "until_offset", "log_offset") == sorted(
        (*pair, offset)
        for pair, offsets in offsets_by_range.items()
        for offset in offsets
    )
    counts = count_in_ranges(records, bounds).drop("topic", "partition_no")
    assert rows(counts) == sorted(
        (*pair, len(set(offsets)))
        for pair, offsets in offsets_by_range.items()
        if offsets
    )


def test_range_summaries_count_each_record_once(range_case):
    records, bounds, offsets_by_range = range_case
    summary = summarize_ranges(
        records, bounds, {"low": min_agg(F.abs("log_offset") % 1009)}
    )
    assert rows(
        summary, "from_offset", "until_offset", "record_count", "low"
    ) == sorted(
        (
            *pair,
            len(set(offsets)),
            min((abs(offset) % 1009 for offset in offsets), default=None),
        )
        for pair, offsets in offsets_by_range.items()
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(200, 260)]
    edges = make_df(
        spark, [*zip(chain, chain[1:]), *star, (900, 900)], "a bigint, b bigint"
    )
    assert rows(connected_components(edges, "a", "b")) == [
        *[(node, 0) for node in range(100)],
        *[(node, 200) for node in [*range(200, 260), 500]],
    ]


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    checkpoint_dirs = [None]
    context = Mock(master=master, setCheckpointDir=checkpoint_dirs.append)
    context.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return Mock(sparkContext=context, conf=settings)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = new_scratch_path(session, "job")
    second = new_scratch_path(session, "job")
    assert first != second
    assert first.startswith("hdfs:///shared/job-")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_session = make_mock_session("local[8]", {})
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    assert Path(get_checkpoint_dir(local_session)).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
            get_checkpoint_dir(make_mock_session(master, {}))
