"""Skew-aware joins for keys that may account for most of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from streamledger.plans.folds import Aggregate, aggregate_exprs
from streamledger.plans.probes import HotKeys, find_hot_keys, fits_broadcast

SALT_BUCKETS = 4096


def hash_salt(*columns: Column | str) -> Column:
    """Return a salt hashed from ``columns``, so it is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(SALT_BUCKETS))


def partition_id_salt() -> Column:
    """Return a null salt, which makes ``salted_join`` spread identical rows by Spark partition ID."""
    return lit(None).cast("long")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, or a sort-merge join otherwise.

    Intended for join keys without skew. Either hint prevents Spark from broadcasting the other
    side, which it might do after underestimating the output size of an ``explode``.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt: Column,
    *,
    force_shuffle: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` with ``salt``.

    Lookup rows are replicated only for the salt values that occur with their key. A null salt
    falls back to the Spark partition ID, for rows that are otherwise indistinguishable. Spark
    chooses the join strategy unless ``force_shuffle`` rules out a broadcast.

    Finding hot keys and salt values takes two extra scans of ``df``. To avoid them, pass
    ``census``: a pre-aggregated table with the same keys and salts, and row counts in ``_rows``.
    """
    join_keys = list(on)
    census = df.withColumn("_rows", lit(1)) if census is None else census
    if hot_keys := find_hot_keys(census, on, weight="_rows"):
        num_splits = df.sparkSession.sparkContext.defaultParallelism
        all_splits = sequence(lit(0), lit(num_splits - 1))
        candidate_salts = when(col("_salt").isNull(), all_splits).otherwise(
            array("_salt")
        )
        salts = (
            census.filter(hot_keys.condition)
            .select(*on, salt.alias("_salt"))
            .distinct()
            .select(*on, explode(candidate_salts).alias("_salt"))
            .filter(col("_salt") != 0)
            .distinct()
        )
        lookup_df = lookup_df.withColumn("_salt", lit(0)).unionByName(
            salts.join(lookup_df, join_keys)
        )
        df = _with_salt(df, hot_keys, coalesce(salt, spark_partition_id() % num_splits))
        join_keys.append("_salt")
    return df.join(
        lookup_df.hint("merge") if force_shuffle else lookup_df, join_keys, how
    ).drop("_salt")


class LookupTable:
    """A lookup table for joining to much larger DataFrames.

    Its size is measured once. To skip the measurement, set ``is_small`` to the result of
    ``fits_broadcast`` for a table that is at least as large.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], is_small: bool | None = None
    ) -> None:
        self._table = table
        self._on = list(on)
        self._is_small = fits_broadcast(table) if is_small is None else is_small

    def join(self, df: DataFrame, how: str, salt: Column) -> DataFrame:
        """Join ``df`` to the table, using a broadcast if it is small or a salted shuffle otherwise."""
        if self._is_small:
            return df.join(broadcast(self._table), self._on, how)
        return salted_join(df, self._table, self._on, how, salt, force_shuffle=True)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, Aggregate],
    salt: Column,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each aggregate in ``folds`` over all rows with the same non-null key.

    This is equivalent to an unordered window. Hot keys are salted with ``salt``, and are detected
    by counting rows unless ``hot`` is provided.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        key_window = Window.partitionBy(*keys)
        return df.withColumns(
            {
                name: agg.combine(agg.value).over(key_window)
                for name, agg in folds.items()
            }
        )
    salted_df = _with_salt(df, hot, salt)
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(*aggregate_exprs(folds), collect_set("_salt").alias("_salt"))
        .withColumn("_salt", explode("_salt"))
    )
    return salted_df.join(aggregated_df, [*keys, "_salt"]).select(*df.columns, *folds)


def _with_salt(df: DataFrame, hot: HotKeys, salt: Column) -> DataFrame:
    return df.withColumn("_salt", when(hot.condition, salt).otherwise(0))
