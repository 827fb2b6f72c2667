"""Predefined queries over an ingestion snapshot (see ``sources.snapshot``).

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist tables write them to
a new folder under ``spark.checkpoint.dir``. The ``.sql`` file of the same name defines the expected
result in DuckDB SQL, which the tests compare against.
"""
