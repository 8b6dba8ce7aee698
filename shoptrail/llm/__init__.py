"""Corpus preprocessing for LLM training: cleaning, deduplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
