"""Compare approximate distinct counts and quantiles with exact results."""

import pytest

from streamledger.queries.feeds import SORTED_DELAYS_SQL, arrival_delay_quantiles
from streamledger.queries.sliding import EXACT_DISTINCT_IDS_SQL, sliding_distinct_ids
from tests.compare import rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_id_estimates_are_within_five_percent(spark, data_dir):
    estimated = rows(sliding_distinct_ids(spark, data_dir))
    exact = rows(run_sql(data_dir, EXACT_DISTINCT_IDS_SQL))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, message_count, estimate), (_, _, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
        assert 1 <= estimate <= message_count


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_by_topic = dict(rows(run_sql(data_dir, SORTED_DELAYS_SQL)))
    estimated = rows(arrival_delay_quantiles(spark, data_dir))
    assert [row[0] for row in estimated] == list(delays_by_topic)
    for topic, count, min_delay, *quantiles, max_delay in estimated:
        delays = delays_by_topic[topic]
        assert (count, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank for rank, delay in enumerate(delays, start=1) if delay == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )
