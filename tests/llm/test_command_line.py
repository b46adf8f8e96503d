"""Tests for the corpus operators' CLI."""

from streamledger.llm.__main__ import main


def test_cli_writes_query_result(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "result")
    main(["personal_data_spans", str(data_dir), output_path])
    documents = spark.read.parquet(str(data_dir / "documents.parquet"))
    assert spark.read.parquet(output_path).count() == documents.count()
