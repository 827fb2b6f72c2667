"""Lakequay turns folders of uploaded CSV recordings into validated Parquet datasets."""

import sys

from pyspark import cloudpickle

from lakequay.config import CsvRules, Inbox, Lake, Topics

__all__ = ["CsvRules", "Inbox", "Lake", "Topics"]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
