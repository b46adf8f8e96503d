"""Skew-resistant query plans for data in which one hot key has most of the rows.

A naive window, join or ``explode`` sends all rows for a key to a single task. These helpers
compute the same results in chunks of bounded size, without dropping or sampling rows.
"""
