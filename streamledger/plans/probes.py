"""Table statistics used to choose an execution plan. They never affect query results.

Each probe eagerly runs a Spark job and collects a single number or a short list to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

BROADCAST_SETTING = "spark.streamledger.broadcastBytes"
BROADCAST_BYTES = 64 << 20
HOT_KEY_SETTING = "spark.streamledger.hotKeyRows"
HOT_KEY_ROWS = 1 << 14
LISTED_VALUES = 5000
# Filter predicates are evaluated on every scanned row, so keep their number small.
FILTER_TERMS = 16


@dataclass(frozen=True)
class HotKeys:
    """A SQL predicate matching the skewed keys that a plan should split. False if there are none."""

    sql: str | None

    def __bool__(self) -> bool:
        return self.sql is not None

    @property
    def condition(self) -> Column:
        return expr(self.sql or "false")


EVERY_KEY = HotKeys("true")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast."""
    conf = rows.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = sum(
        (_estimate_value_bytes(col(f.name), f.dataType) for f in rows.schema), lit(8)
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= int(conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def find_hot_keys(rows: DataFrame, keys: Sequence[str], weight: str = "1") -> HotKeys:
    """Find keys with too many rows for one task, or match all keys if there are too many to list.

    ``keys`` and the per-row ``weight`` are column names or SQL expressions.
    """
    threshold = int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = rows.groupBy(expr(key_hash).alias("hash")).agg(
        expr(f"sum({weight}) AS count")
    )
    hot_hashes = _collect_literals(
        key_counts.filter(col("count") > threshold).select("hash")
    )
    return HotKeys(_build_in_predicate(key_hash, hot_hashes) if hot_hashes else None)


def scan_filter(lookup_df: DataFrame, column: str) -> Column:
    """Build a pushdown filter that skips values of a string ``column`` absent from ``lookup_df``.

    Falls back to a few ranges if there are too many values for an IN list. The filter only
    reduces I/O: the subsequent join determines which rows match.
    """
    values = lookup_df.select(column).dropna().distinct()
    literals = _collect_literals(
        values.select(concat(lit("string(X'"), F.hex(column), lit("')")))
    )
    if len(literals) <= LISTED_VALUES:
        return expr(_build_in_predicate(column, literals) if literals else "false")
    value_ranges = (bounds for (bounds,) in compute_bounding_boxes(values))
    predicates = (
        f"{column} BETWEEN {sql_string_literal(low)} AND {sql_string_literal(high)}"
        for low, high in value_ranges
    )
    return expr(" OR ".join(predicates))


def compute_bounding_boxes(rows: DataFrame) -> list[list[tuple]]:
    """Sort null-free rows into a few range buckets and return each column's (min, max) per bucket."""
    collected_rows = sorted(rows.take(LISTED_VALUES + 1))
    if len(collected_rows) <= LISTED_VALUES:
        bucket_size = max(1, math.ceil(len(collected_rows) / FILTER_TERMS))
        buckets = [
            collected_rows[start : start + bucket_size]
            for start in range(0, len(collected_rows), bucket_size)
        ]
    else:
        min_max_exprs = (
            struct(*map(agg_func, rows.columns)) for agg_func in (F.min, F.max)
        )
        partitioned_df = rows.repartitionByRange(FILTER_TERMS, *rows.columns)
        bucketed_df = partitioned_df.withColumn("_run", spark_partition_id())
        buckets = sorted(
            bucketed_df.groupBy("_run").agg(*min_max_exprs).drop("_run").collect()
        )
    return [
        [(min(values), max(values)) for values in zip(*bucket)] for bucket in buckets
    ]


def sql_string_literal(text: str) -> str:
    """Hex-encode ``text`` as a SQL string, independent of the session's escaping rules."""
    return f"string(X'{text.encode().hex()}')"


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the number of bytes that a value occupies in a row."""
    fixed_size, variable_sizes = lit(8).cast("long"), []
    if isinstance(kind, (StringType, BinaryType)):
        variable_sizes = [octet_length(value)]
    elif isinstance(kind, ArrayType):
        variable_sizes = [
            aggregate(
                value,
                fixed_size,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        ]
    elif isinstance(kind, StructType):
        variable_sizes = [
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        ]
    elif isinstance(kind, VariantType) or not isinstance(kind, AtomicType):
        variable_sizes = [8 * octet_length(value.cast("string"))]
    return sum((coalesce(size, lit(0)) for size in variable_sizes), fixed_size)


def _collect_literals(literals: DataFrame) -> list[str]:
    """Collect up to ``LISTED_VALUES + 1`` values, enough to detect that the limit is exceeded."""
    return [str(literal) for (literal,) in literals.take(LISTED_VALUES + 1)]


def _build_in_predicate(expression: str, literals: list[str]) -> str:
    """Build an IN predicate, or ``true`` if there are too many literals.

    The predicate is one SQL string so that it reaches the JVM in a single call.
    """
    return (
        f"{expression} IN ({', '.join(literals)})"
        if len(literals) <= LISTED_VALUES
        else "true"
    )
