"""Offset bitmaps for counting distinct records without shuffling one row per record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from streamledger.functions import bitmaps
from streamledger.plans.folds import Aggregate, merge_exprs, aggregate_exprs
from streamledger.schemas import PARTITION_KEY

WORD_KEY = [*PARTITION_KEY, "word"]


def with_offset_bitmap(records: DataFrame) -> DataFrame:
    """Add the bitmap ``word`` index and single-bit ``mask`` that encode each row's offset."""
    offset = col("log_offset")
    return records.withColumns(
        {"word": bitmaps.word_index(offset), "mask": bitmaps.bit_mask(offset)}
    )


def pack_offsets(
    records: DataFrame,
    group_cols: Sequence[str] = (),
    folds: Mapping[str, Aggregate] | None = None,
    *,
    deal_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate record offsets into one ``mask`` per partition, ``word`` and ``group_cols``.

    Duplicates of a record share their ``group_cols`` values and set the same bit. The aggregates
    in ``folds`` see every duplicate, so they must be duplicate-insensitive (min or max, not sum).

    If ``group_cols`` has high cardinality, map-side aggregation saves little and makes each task
    buffer its whole input. Pass ``deal_by`` to repartition first; repartitioning by ``WORD_KEY``
    shuffles the rows only once.
    """
    bitmap_df = with_offset_bitmap(records)
    return (
        (bitmap_df.repartition(*deal_by) if deal_by else bitmap_df)
        .groupBy(*WORD_KEY, *[name for name in group_cols if name not in WORD_KEY])
        .agg(bit_or("mask").alias("mask"), *aggregate_exprs(folds or {}))
    )


def packed_record_count() -> Column:
    """Return the number of records encoded in a packed row's bitmap."""
    return bitmaps.count_offsets(col("mask"))


def count_records(
    records: DataFrame,
    group_cols: Sequence[str],
    output_col: str = "record_count",
    folds: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Return each group's exact distinct record count and the min/max aggregates in ``folds``."""
    return (
        pack_offsets(records, group_cols, folds)
        .groupBy(*group_cols)
        .agg(F.sum(packed_record_count()).alias(output_col), *merge_exprs(folds or {}))
    )
