"""Record counts over offset ranges, without scanning each range separately.

Only the first and last bitmap words of a range are inspected directly. The interior comes from a
shallow tree of pre-aggregated totals, so a thousand long ranges cost little more than one.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    inline,
    lit,
    struct,
)

from streamledger.functions import bitmaps
from streamledger.plans.folds import Aggregate, merge_exprs
from streamledger.plans.joins import hash_salt, salted_join
from streamledger.plans.log_joins import join_log
from streamledger.plans.packing import WORD_KEY, pack_offsets, packed_record_count
from streamledger.plans.ranges import range_contains, drop_empty_ranges
from streamledger.plans.scratch import materialize
from streamledger.schemas import PARTITION_KEY

# Cell size at each tree level, as a power of two. The last level spans the whole partition.
TREE_BITS = (bitmaps.WORD_BITS, 16, 26, 63)


def count_in_ranges(
    records: DataFrame, ranges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-zero ``record_count`` of each of the distinct ``ranges``, per ``group_cols``."""
    ranges = materialize(ranges)
    packed_df = materialize(pack_offsets(records, group_cols))
    word = col("word")
    mask_from_start = bitmaps.mask_at_or_above(word, col("mask"), col("from_offset"))
    in_range_count = bitmaps.count_offsets(
        bitmaps.mask_below(word, mask_from_start, col("until_offset"))
    )
    boundary_words = salted_join(
        _explode_boundary_words(ranges),
        packed_df,
        WORD_KEY,
        "inner",
        hash_salt(*ranges.columns),
    )
    return (
        boundary_words.withColumn("record_count", in_range_count)
        .filter(col("record_count") > 0)
        .unionByName(
            _join_interior_cells(packed_df, ranges, group_cols, {}),
            allowMissingColumns=True,
        )
        .groupBy(*ranges.columns, *group_cols)
        .agg(*_results({}))
    )


def summarize_ranges(
    records: DataFrame, ranges: DataFrame, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Add ``record_count`` and the min/max ``aggregates`` to each of the distinct ``ranges``.

    A bitmap cannot provide the min or max for part of a word, so the log is scanned a second time
    for the records in the boundary words.
    """
    ranges = materialize(ranges)
    offset = col("log_offset")
    indexed_records = records.withColumn("word", bitmaps.word_index(offset))
    boundary_records = join_log(
        indexed_records, _explode_boundary_words(ranges), WORD_KEY
    ).filter(range_contains(offset))
    boundary_words = pack_offsets(boundary_records, ranges.columns, aggregates)
    interior_cells = _join_interior_cells(
        pack_offsets(records, folds=aggregates), ranges, [], aggregates
    )
    return (
        ranges.withColumn("record_count", lit(0))
        .unionByName(
            boundary_words.withColumn("record_count", packed_record_count()),
            allowMissingColumns=True,
        )
        .unionByName(interior_cells, allowMissingColumns=True)
        .groupBy(*ranges.columns)
        .agg(*_results(aggregates))
    )


def _join_interior_cells(
    packed_df: DataFrame,
    ranges: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Join each range to the tree cells that cover the words strictly between its boundary words.

    At each level, these are the cells that lie between the two boundary cells and share a parent
    with one of them. Cells under any other parent are covered by that parent, one level up.
    """
    cell_bits = col("_cell_bits")
    parent_bits = col("_parent_bits")
    word_start = bitmaps.first_offset(col("word"))
    aggregate_tree = (
        packed_df.select(
            "*", packed_record_count().alias("record_count"), _tree_levels()
        )
        .groupBy(
            *PARTITION_KEY,
            *group_cols,
            "_cell_bits",
            _cell_index(word_start, parent_bits).alias("_parent"),
            _cell_index(word_start, cell_bits).alias("_cell"),
        )
        .agg(*_results(aggregates))
    )
    first_cell, last_cell = _boundary_cells(cell_bits)
    range_parents = (
        drop_empty_ranges(ranges)
        .select("*", _tree_levels())
        .filter(last_cell - first_cell > 1)
        .withColumn("_parent", _explode_boundary_cells(parent_bits))
    )
    join_keys = [*PARTITION_KEY, "_cell_bits", "_parent"]
    cells = salted_join(
        range_parents, aggregate_tree, join_keys, "inner", hash_salt(*ranges.columns)
    )
    return cells.filter((first_cell < col("_cell")) & (col("_cell") < last_cell))


def _results(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    return [F.sum("record_count").alias("record_count"), *merge_exprs(aggregates)]


def _explode_boundary_words(ranges: DataFrame) -> DataFrame:
    return drop_empty_ranges(ranges).withColumn(
        "word", _explode_boundary_cells(lit(bitmaps.WORD_BITS))
    )


def _explode_boundary_cells(bits: Column) -> Column:
    return explode(array_distinct(array(*_boundary_cells(bits))))


def _boundary_cells(bits: Column) -> tuple[Column, Column]:
    return _cell_index(col("from_offset"), bits), _cell_index(
        col("until_offset") - 1, bits
    )


def _cell_index(offset: Column, bits: Column) -> Column:
    return call_function("shiftright", offset, bits)


def _tree_levels() -> Column:
    levels = [
        struct(
            lit(cell_bits).alias("_cell_bits"), lit(parent_bits).alias("_parent_bits")
        )
        for cell_bits, parent_bits in pairwise(TREE_BITS)
    ]
    return inline(array(*levels))
