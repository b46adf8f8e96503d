"""Mergeable aggregates, which use the same function to aggregate rows and merge partial results."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


class Aggregate(NamedTuple):
    """An aggregate function, ``combine``, and its input expression, ``value``. Nulls are ignored."""

    combine: Callable[[Column], Column]
    value: Column


def total(value: Column) -> Aggregate:
    return Aggregate(F.sum, value)


def min_agg(value: Column) -> Aggregate:
    return Aggregate(F.min, value)


def max_agg(value: Column) -> Aggregate:
    return Aggregate(F.max, value)


def aggregate_exprs(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    """Build the expressions that aggregate raw rows."""
    return [agg.combine(agg.value).alias(name) for name, agg in aggregates.items()]


def merge_exprs(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    """Build the expressions that merge partial aggregates."""
    return [agg.combine(col(name)).alias(name) for name, agg in aggregates.items()]
