"""Count messages in partitioned logs with Spark, without data loss or double counting.

``functions``  column expressions for payloads, timestamps, offset bitmaps and storage formats
``plans``      query patterns that handle data skew from hot keys
``operators``  DataFrame transformations for counts, offset store updates and audits
``sources``    logs, the offset store and the ledger for atomic multi-table commits
``jobs``       batch jobs that write their results
``streaming``  streaming jobs that consume a log and recover after restarts
``queries``    entry points for running each job and report on a directory of tables
"""

__version__ = "0.2.0"
