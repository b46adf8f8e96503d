"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the document columns, and empty input produces empty output. Each
stage caps the session's Arrow batch size, unless the caller already has, so that long texts do not
exhaust executor memory.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from streamledger.llm.corpus import all_columns, limit_batch_bytes, read_table
from streamledger.llm.decontamination import drop_contaminated
from streamledger.llm.jaccard_join import drop_near_duplicates
from streamledger.llm.language_id import fit_language_model, identify_languages
from streamledger.llm.packing import assemble_sequences, place_pieces
from streamledger.llm.queries import END_ID, SEQUENCE_TOKENS, TOKENIZER
from streamledger.llm.secret_scan import redact_secrets
from streamledger.llm.secret_training import fit_secret_model, label_findings
from streamledger.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from streamledger.plans.scratch import new_scratch_path
from streamledger.session import build_session
from streamledger.sources.files import HadoopFileSystem, new_staging_path


def filter_by_language_confidence(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confident language prediction, including those without letters.

    The model is trained on the documents' own ``lang`` labels; if there are none, every row is
    dropped. Rows are classified by text alone, regardless of ID, and returned unchanged.
    """
    limit_batch_bytes(spark)
    nested_df = docs.select(struct(*all_columns(docs)).alias("row"), "text")
    predictions_df = identify_languages(nested_df, fit_language_model(docs))
    return predictions_df.filter(~col("rejected")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Drop rows with a null ID."""
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop IDs whose text shares a word 10-gram with the benchmark, and rows with a null ID."""
    limit_batch_bytes(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No rows are dropped."""
    limit_batch_bytes(spark)
    redacted_df = redact_secrets(docs, fit_secret_model(label_findings(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into padded token ID sequences, treating null text as empty."""
    limit_batch_bytes(spark)
    chunks_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=END_ID, capacity=SEQUENCE_TOKENS
    )
    return assemble_sequences(place_pieces(chunks_df, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_by_language_confidence),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences.

    Each stage's result is staged as Parquet and published under ``output`` only when complete.
    ``output`` defaults to a new directory in shared scratch storage. Rerunning with the same
    output resumes after the last completed stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    fs = HadoopFileSystem(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = f"{output}/{name}"
        if not fs.exists(result_path):
            staging_path = new_staging_path(output)
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.publish(staging_path, result_path)
        docs = spark.read.parquet(result_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
