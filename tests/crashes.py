"""Fault injection for streaming jobs."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from streamledger.streaming.runner import StreamJob


class InjectedCrash(Exception):
    """Raised by a test to simulate a job crash."""


@contextmanager
def inject_crash(job: StreamJob, moment: str, batch_no: int):
    """Crash the job at ``moment`` in this run's micro-batch ``batch_no`` (zero-based)."""
    original_process = job.process
    started_batches = []

    def process_or_crash(batch: DataFrame) -> None:
        started_batches.append(batch)
        if len(started_batches) <= batch_no:
            original_process(batch)
            return
        if moment == "before the commit":
            with patch.object(job.ledger.markers, "publish", side_effect=InjectedCrash):
                original_process(batch)
        if moment == "after the commit":
            original_process(batch)
        raise InjectedCrash

    with patch.object(job, "process", process_or_crash), pytest.raises(InjectedCrash):
        yield
