"""Integer sequences of any length, and row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from streamledger.plans.joins import broadcast_if_small
from streamledger.plans.scratch import materialize

CHUNK_BITS = 14


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before an operation with high fan-out.

    The explicit partition count stops adaptive query execution from coalescing the small partitions.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)


def explode_between(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer in ``[first, last]``, as the bigint ``output_col``.

    Long sequences are split into chunks that are expanded in parallel. Rows where
    ``first > last`` are dropped.
    """
    first = first.cast("long")
    last = last.cast("long")
    chunk_ids = sequence(shiftright(first, CHUNK_BITS), shiftright(last, CHUNK_BITS))
    chunked_df = df.filter(first <= last).withColumn("_chunk", explode(chunk_ids))

    chunk_first = shiftleft("_chunk", CHUNK_BITS)
    chunk_last = chunk_first + ((1 << CHUNK_BITS) - 1)
    values = sequence(greatest(first, chunk_first), least(last, chunk_last))
    return (
        repartition_across_cores(chunked_df)
        .withColumn(output_col, explode(values))
        .drop("_chunk")
    )


def explode_partitions(
    df: DataFrame, partition_count: Column, first: Column | None = None
) -> DataFrame:
    """Repeat each row for every ``partition_no`` below ``partition_count``, from ``first`` or 0."""
    first = lit(0) if first is None else first
    exploded_df = explode_between(
        df, "_partition", first, partition_count.cast("long") - 1
    )
    return exploded_df.withColumn("partition_no", col("_partition").cast("int")).drop(
        "_partition"
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Add zero-based row numbers within each non-null key, ordered by ``order_cols``.

    Rows are globally sorted into range partitions of similar size. Each partition's row numbers
    are then offset by the key's row count in earlier partitions. The input partition ID breaks
    ties, so even large numbers of identical rows are spread across tasks.
    """
    sort_key = [*keys, *order_cols, "_split"]
    sorted_df = materialize(
        df.withColumn("_split", spark_partition_id())
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_count = F.sum("_size").over(cumulative_window) - col("_size")
    id_offsets = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select(*keys, "_slice", (preceding_count - col("_first_id")).alias("_shift"))
    )
    return sorted_df.join(
        broadcast_if_small(materialize(id_offsets)), [*keys, "_slice"]
    ).select(*df.columns, (col("_id") + col("_shift")).alias(output_col))
