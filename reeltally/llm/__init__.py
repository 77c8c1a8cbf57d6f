"""Operators that prepare text corpora for training language models.

Documents have a ``doc_id`` and a ``text``; vectors have a ``vec_id`` and an ``embedding``. Words
are delimited by ASCII whitespace, and case folding affects only the letters A to Z.
Operators process each text in full without truncation, so a single text must fit in memory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
