"""Process a stream of read and write requests against the offset store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from streamledger.operators.requests import MALFORMED
from streamledger.sources.offset_store import OffsetStore
from streamledger.streaming.runner import StreamJob


class StoreRequestJob(StreamJob):
    """Apply each micro-batch of requests as one queue, committing responses and state atomically.

    Requests within a micro-batch may be in any order. A request that arrives in a later micro-batch
    than one with a higher id is evaluated against the store's state at that point.
    """

    def __init__(self, store: OffsetStore) -> None:
        super().__init__(store.ledger)
        self.store = store

    def process(self, batch_df: DataFrame) -> None:
        self.store.apply(batch_df)

    def answers(self) -> DataFrame:
        """Return each request's ``outcome`` (ok, refused or malformed), with the result for reads."""
        reason = col("reason")
        outcome = when(reason.isNull(), "ok").when(reason == MALFORMED, MALFORMED)
        return self.store.outcomes().select(
            "request_id",
            outcome.otherwise("refused").alias("outcome"),
            col("read_count").alias("partition_count"),
            col("read_from").alias("from_offset"),
            col("read_until").alias("until_offset"),
        )
