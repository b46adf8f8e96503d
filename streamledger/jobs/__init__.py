"""Batch jobs that write their results and return them as read back from storage.

Each job commits its tables atomically to the ledger in its ``output`` directory or in the offset
store. Failed jobs are safe to retry.
"""
