"""Skew-aware running aggregates that split hot keys across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, shiftright, when

from streamledger.plans.folds import Aggregate, merge_exprs
from streamledger.plans.probes import EVERY_KEY, HotKeys, find_hot_keys

# Block sizes, as powers of two, from the finest level up.
COUNTER_BLOCKS = (14, 24)
MICROSECOND_BLOCKS = (14, 14, 14)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    folds: Mapping[str, Aggregate],
    *,
    ties: Sequence[Column | str] = (),
    inclusive: bool = False,
    blocks: Sequence[int] = COUNTER_BLOCKS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each aggregate in ``folds`` over the preceding rows of the same key, or null if none.

    Rows are ordered by the integer column ``position``, nulls first, and then by ``ties``.
    With ``inclusive``, the window frame includes the current row.

    Hot keys are split into blocks of positions, and the window runs within each block. The
    carry-over from preceding blocks is computed recursively from per-block aggregates and
    prepended to each block as an extra row. Rows with the same position stay in one task, so
    callers should pre-aggregate them if there can be very many.

    Hot keys are detected by counting ``rows``. If ``rows`` is expensive to compute, pass the hot
    keys of its source table as ``hot``.
    """
    values_df = rows.withColumns({name: agg.value for name, agg in folds.items()})
    frame_end = Window.currentRow if inclusive else -1

    def aggregate_over_window(
        df: DataFrame, partition_cols: Sequence[str], *order_cols: Column | str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols, position, *ties)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return df.withColumns(
            {name: agg.combine(col(name)).over(window) for name, agg in folds.items()}
        )

    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot or not blocks:
        return aggregate_over_window(values_df, keys)

    block_col = f"_block_{len(blocks)}"
    blocked_df = values_df.withColumn(
        block_col, when(hot.condition, shiftright(position, blocks[0]))
    )
    carry_over_df = with_running_aggregates(
        blocked_df.filter(hot.condition)
        .groupBy(*keys, block_col)
        .agg(*merge_exprs(folds)),
        keys,
        block_col,
        {name: Aggregate(agg.combine, col(name)) for name, agg in folds.items()},
        blocks=blocks[1:],
        hot=EVERY_KEY,
    )
    combined_df = blocked_df.withColumn("_own", lit(True)).unionByName(
        carry_over_df.withColumn("_own", lit(False)), allowMissingColumns=True
    )
    return (
        aggregate_over_window(combined_df, [*keys, block_col], "_own")
        .filter("_own")
        .drop("_own", block_col)
    )
