"""Read input tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

import math
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from streamledger import schemas
from streamledger.sources.files import HadoopFileSystem
from streamledger.sources.logs import FileSource

SCHEMAS = {
    "log_records": schemas.LOG,
    "output_records": schemas.LOG,
    "topics": schemas.TOPICS,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "store_nodes": schemas.STORE_DUMP,
    "store_requests": schemas.STORE_REQUESTS,
    "app_batches": schemas.APP_BATCHES,
    "offset_commits": schemas.OFFSET_COMMITS,
    "replay_requests": schemas.REPLAY_REQUESTS,
    "result_lines": schemas.RESULT_LINES,
    "events": schemas.EVENTS,
}

# Commit large backlogs in batches of this size so that a failure loses at most one batch of work.
BATCH_BYTES = 256 << 30


def get_table_source(data_dir: str, name: str) -> FileSource:
    """Return a streaming source for the named table."""
    return FileSource(
        f"{data_dir}/{name}.parquet", SCHEMAS[name], max_bytes_per_batch=BATCH_BYTES
    )


def split_into_ordered_sources(
    spark: SparkSession, data_dir: str, name: str, order: str
) -> list[FileSource]:
    """Split a table into one source per micro-batch, by ranges of the integer SQL expression ``order``.

    A table's files are unordered, so jobs that need ordered rows cannot batch by file.
    """
    source = replace(get_table_source(data_dir, name), max_bytes_per_batch=None)
    batch_count = math.ceil(
        HadoopFileSystem(spark, source.path).size(source.path) / BATCH_BYTES
    )
    if batch_count <= 1:
        return [source]
    quantiles = [i / batch_count for i in range(1, batch_count)]
    split_points = (
        source.read(spark).agg(percentile_approx(expr(order), quantiles)).first()[0]
        or []
    )
    bounds = [-(2**63), *sorted(set(split_points)), 2**63]
    return [
        replace(source, where=f"{order} BETWEEN {low} AND {high - 1}")
        for low, high in pairwise(bounds)
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return get_table_source(data_dir, name).read(spark)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
