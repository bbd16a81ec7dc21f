"""Execution strategies that keep operators distributed under data skew, where one group or value dominates a table."""

from pyspark import cloudpickle

import gradelens

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(gradelens)
