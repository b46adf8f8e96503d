"""DataFrame transformations for counts, store updates and audits.

Inputs follow the schemas in ``streamledger.schemas`` and may contain duplicate records, commits or
requests. Duplicates are counted only once.
"""
