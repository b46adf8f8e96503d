"""Operators that prepare a text corpus for training language models.

``vector_search``    exact nearest-neighbour search, pruned by segment statistics
``language_id``      compression-based language identification
``preferences``      prompts and masked completions from conversation pairs
``personal_data``    PII detection using rules and learned context
``packing``          sequence packing to reduce padding
``jaccard_join``     near-duplicate detection using an exact join on word shingles
``url_filter``       URL filtering using rules and path templates learned from labels
``secret_scan``      credential detection using rules and a character-level CNN
``decontamination``  benchmark overlap detection using a positional index
``toxicity``         abusive term detection, including misspellings
``queries``          entry points that run each operator on a folder of tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
