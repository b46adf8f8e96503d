"""I/O for input tables, logs, result directories, the ledger and the offset store."""
