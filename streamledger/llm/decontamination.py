"""Detection and removal of training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    when,
)

from streamledger.llm.corpus import exclude_doc_ids
from streamledger.llm.phrase_search import find_passages
from streamledger.llm.positional_index import build_index, get_indexed_texts

DOCUMENT = ["segment", "ordinal"]
# Every word of a benchmark item starts a search window, so items use smaller segments than
# documents do.
ITEM_SEGMENT_BYTES = 1 << 20


def find_benchmark_matches(
    index: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 2
) -> DataFrame:
    """Find exact and proximity matches of benchmark items (``item_id, text``) in a document index.

    Items with a null ID or no words never match.
    """
    valid_items = benchmark.filter(col("item_id").isNotNull()).select("item_id", "text")
    item_index = build_index(
        valid_items.distinct(), "item_id", segment_bytes=ITEM_SEGMENT_BYTES
    )
    return find_passages(index, item_index, window=window, slop=slop)


def compute_contamination(
    index: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return contamination metrics per document. ``index`` can be reused across benchmarks.

    ``doc_id, n_words``  document ID and word count
    ``n_hit``            number of words covered by an exact match of any window
    ``item_ids``         sorted IDs of items with an exact match
    ``near_item_ids``    sorted IDs of items with only proximity matches
    ``contaminated``     whether ``n_hit`` is positive

    Null or empty texts have no words and are clean, as are all texts if the benchmark is empty.
    Rows with a null or duplicate ``doc_id`` are reported individually. Each item counts once, even
    if several rows share its ID. Other benchmark columns are ignored.
    """
    passages = find_benchmark_matches(index, benchmark, window=window, slop=slop)
    doc_window = Window.partitionBy(*DOCUMENT).orderBy("start", "end")
    prev_max_end = F.max(when(col("exact"), col("end"))).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    match_stats = (
        passages.withColumn("new_words", when(col("exact"), new_words))
        .groupBy(*DOCUMENT)
        .agg(
            F.sum("new_words").alias("n_hit"),
            collect_set(when(col("exact"), col("item_id"))).alias("exact_items"),
            collect_set("item_id").alias("all_items"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        get_indexed_texts(index)
        .join(match_stats, DOCUMENT, "left")
        .select(
            col("id").alias("doc_id"),
            col("n_words").cast("long"),
            n_hit.alias("n_hit"),
            _sort_or_empty(col("exact_items")).alias("item_ids"),
            _sort_or_empty(array_except("all_items", "exact_items")).alias(
                "near_item_ids"
            ),
            (n_hit > 0).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Return the documents with no exact benchmark match, preserving all columns.

    Rows that share a ``doc_id`` are kept or dropped together. Rows with a null ``doc_id`` are
    dropped because they cannot be verified as clean.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    index = build_index(valid_docs, "doc_id")
    return exclude_doc_ids(
        valid_docs, find_benchmark_matches(index, benchmark, window=window, slop=0)
    )


def _sort_or_empty(ids: Column) -> Column:
    return coalesce(array_sort(ids), array())
