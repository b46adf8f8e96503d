"""Builders for small test tables and logs. All data is synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamledger import schemas
from streamledger.sources.logs import FileSource

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000


class Record(NamedTuple):
    topic: str
    partition_no: int
    log_offset: int
    arrived_at: datetime
    record_key: bytes | None
    record_value: bytes | None


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%d %H:%M:%S}"


def to_compact_json(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def make_message(
    offset: int,
    sent: float,
    arrived: float | None = None,
    *,
    message_id: str | None = None,
    topic: str = "feed",
    partition_no: int = 0,
) -> Record:
    """Build a well-formed message. ``sent`` and ``arrived`` are in seconds after ``START``."""
    message_id = message_id or f"{partition_no}-{offset}"
    value = to_compact_json(
        id=message_id, msg="ok", timestamp=format_timestamp(at(sent))
    )
    arrived_at = at(sent if arrived is None else arrived)
    return Record(
        topic, partition_no, offset, arrived_at, message_id.encode(), value.encode()
    )


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = schemas.LOG
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_table(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


class Inbox:
    """A streaming input directory, read one file per micro-batch in insertion order."""

    def __init__(self, folder: Path, schema: str = schemas.LOG) -> None:
        folder.mkdir(parents=True)
        self.source = FileSource(str(folder), schema, max_files_per_batch=1)
        self._folder = folder
        self._files = 0

    def add(self, *batches: Iterable[Sequence]) -> FileSource:
        for rows in batches:
            self._files += 1
            staging_path = self._folder / ".draft"
            write_table(staging_path, rows, self.source.schema)
            os.utime(staging_path, (START.timestamp() + self._files,) * 2)
            staging_path.rename(self._folder / f"{self._files:03d}.parquet")
        return self.source
