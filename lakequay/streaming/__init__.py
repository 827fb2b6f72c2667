"""Structured Streaming jobs whose results are independent of micro-batch boundaries and restarts.

Each job starts a query and returns it. Without ``every``, the query processes the available data
and terminates; with a trigger interval such as ``"1 minute"``, it runs until stopped.
"""
