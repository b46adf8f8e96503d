"""Joining a log's records to a table about its topics, partitions or offsets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, shiftright, when, xxhash64

from streamledger.functions.bitmaps import first_offset, word_index
from streamledger.plans.joins import salted_join
from streamledger.plans.probes import find_hot_keys, fits_broadcast
from streamledger.plans.scratch import materialize
from streamledger.schemas import PARTITION_KEY

SALT_BITS = 10


def offset_salt(offset: Column | str = "log_offset") -> Column:
    """A salt that splits a topic or a partition into runs of 1,024 offsets."""
    return xxhash64("partition_no", shiftright(offset, SALT_BITS))


def word_salt() -> Column:
    """The same salt for packed rows."""
    return offset_salt(first_offset(col("word")))


def join_log(
    records: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    parse: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Join without moving the log if ``table`` is measured small enough to broadcast.

    Otherwise the log is shuffled, with hot keys split by offset. Where a few offsets are hot by
    themselves, because of a flood of copies, the rows are spread regardless of their content.
    One narrow scan of the log is enough to plan all that. It reads no payloads even if the rows to
    join are those of ``parse(records)``, which must keep their addresses and keys.
    """
    if fits_broadcast(table):
        return parse(records).join(broadcast(table), list(on), how)
    word_start = first_offset(word_index(col("log_offset")))
    words = records.groupBy(
        *dict.fromkeys([*on, *PARTITION_KEY]), word_start.alias("_word_start")
    )
    census = materialize(words.agg(count("*").alias("_rows")))
    flooded = find_hot_keys(census, [*PARTITION_KEY, "_word_start"], weight="_rows")
    salt = when(~flooded.condition, offset_salt("_word_start"))
    rows = parse(records).withColumn("_word_start", word_start)
    joined = salted_join(rows, table, on, how, salt, force_shuffle=True, census=census)
    return joined.drop("_word_start")
