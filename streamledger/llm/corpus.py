"""Document table helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from streamledger.llm.words import CHUNK_BYTES
from streamledger.plans.joins import broadcast_if_small
from streamledger.plans.scratch import materialize, new_scratch_path

HASH_RANGE = 1 << 40
GROUPS_PER_TASK = 64
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark ends a batch after the row that crosses the limit, so leave headroom to fit in one chunk.
BATCH_BYTES = CHUNK_BYTES * 15 // 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def assign_fold(num_folds: int, column: str = "doc_id") -> Column:
    """Map each ID to a fold using CRC32, so any tool can reproduce it. Null IDs map to null."""
    return crc32(col(column).cast("string").cast("binary")) % num_folds


def hash_sample(fraction: Column | float, *columns: Column | str) -> Column:
    """Return a deterministic predicate that samples about ``fraction`` of ``columns`` values."""
    return (
        pmod(xxhash64(lit("draw"), *columns), lit(HASH_RANGE)) / HASH_RANGE < fraction
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to one chunk of text, unless the session already sets a limit.

    By default a batch holds up to 10,000 texts, and each task keeps several copies of it outside
    the JVM heap. The setting must remain on the session, as Spark reads it at execution time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def group_by_balanced(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group by an int ``key`` in ``[0, num_groups)``, spreading groups evenly across partitions.

    Hash partitioning a few large groups causes skew, giving some tasks twice the work of others.
    """
    min_partitions = math.ceil(num_groups / GROUPS_PER_TASK)
    num_partitions = min(
        num_groups, max(get_shuffle_partitions(df.sparkSession), min_partitions)
    )
    return df.repartitionById(num_partitions, key).groupBy(key)


def stored(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    ``path`` defaults to a new location in the shared scratch folder. Unlike a checkpoint, the
    table supports column pruning in downstream reads.
    """
    path = path or new_scratch_path(df.sparkSession, purpose)
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id").distinct()))
    return docs.join(ids, "doc_id", "left_anti").select(*all_columns(docs))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row whose text sorts last."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    deduplicated = (
        valid_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct(*all_columns(docs)), sanitize_text()).alias("row"))
        .select("row.*")
    )
    return exclude_doc_ids(valid_docs, duplicate_ids).union(deduplicated)


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names containing dots resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]
