"""Join helpers for skewed keys and large history tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from lakequay.operators.sequence import last_per_key
from lakequay.session import checkpoint, freeze_and_measure

SALT_BY_POSITION = "position"
Salt = Column | Literal["position"] | None

BROADCAST_LIMIT_BYTES = 64 << 20
_FILTER_LIMIT_BYTES = 16 << 10
_ROW_OVERHEAD_BYTES = 64
_NUM_SALT_BUCKETS = 512
_SALT_COLUMN = "_salt"


def salt_from_columns(*columns: str) -> Column:
    """Build a salt for :func:`lookup_join` by hashing columns that vary within a hot key."""
    return F.pmod(F.hash(*columns), _NUM_SALT_BUCKETS)


def _materialize_with_stats(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df``; return it with a conservative byte size estimate, then ``aggregates``."""
    size = F.expr(
        f"coalesce(sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}), 0)"
    )
    return freeze_and_measure(df, size, *aggregates)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], salt: Salt, how: str = "left"
) -> DataFrame:
    """Join a large ``df``, possibly skewed on ``key``, to a ``lookup`` table.

    The lookup table is broadcast if its estimated size is within the limit, which avoids shuffling
    ``df``. Otherwise the join is on key and ``salt``, with each lookup row replicated only for the
    salt values present for its key. No salt is needed if the key cannot be skewed. If a hot key's
    rows may all be identical, use ``SALT_BY_POSITION`` to salt by row position and checkpoint them.
    """
    lookup, (byte_count,) = _materialize_with_stats(lookup)
    return _broadcast_or_salted_join(df, lookup, byte_count, key, salt, how)


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    byte_count: int,
    key: Sequence[str],
    salt: Salt,
    how: str,
) -> DataFrame:
    if byte_count <= BROADCAST_LIMIT_BYTES and _is_broadcast_enabled(lookup):
        return df.join(F.broadcast(lookup), list(key), how)
    if salt is None:
        return df.join(lookup.hint("merge"), list(key), how)
    if salt is SALT_BY_POSITION:
        with_position = df.withColumn(
            _SALT_COLUMN, F.shiftright(F.monotonically_increasing_id(), 10)
        )
        salted = checkpoint(
            with_position.withColumn(_SALT_COLUMN, salt_from_columns(_SALT_COLUMN))
        )
    else:
        salted = df.withColumn(_SALT_COLUMN, salt)
    replicated = (
        salted.select(*key, _SALT_COLUMN)
        .distinct()
        .join(lookup.hint("merge"), list(key))
    )
    return salted.join(replicated.hint("merge"), [*key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: Sequence[str], salt: Column | None = None
) -> DataFrame:
    """Return the ``history`` rows whose key is in ``batch``. A small batch requires only a scan.

    A small set of string or long keys is pushed down as a predicate, enabling Parquet data skipping.
    """
    key_column = key[0]
    is_valid = F.bool_and(F.is_valid_utf8(F.col(key_column).cast("string")))
    keys, (byte_count, all_valid) = _materialize_with_stats(
        batch.select(*key).distinct(), is_valid
    )
    is_simple_key = len(key) == 1 and isinstance(
        keys.schema[key_column].dataType, StringType | LongType
    )
    if (
        is_simple_key
        and all_valid
        and byte_count <= _FILTER_LIMIT_BYTES
        and _is_broadcast_enabled(keys)
    ):
        return history.filter(
            F.col(key_column).isin([value for (value,) in keys.dropna().collect()])
        )
    return _broadcast_or_salted_join(
        history, keys, byte_count, key, salt, "left_semi"
    ).select(history.columns)


def lowest(batch: DataFrame, name: str) -> Column:
    """Return the minimum of an integer or timestamp column as a literal for predicate pushdown."""
    if isinstance(batch.schema[name].dataType, TimestampType):
        return F.timestamp_micros(
            lowest(batch.select(F.unix_micros(name).alias(name)), name)
        )
    return F.lit(batch.agg(F.min(name)).first()[0]).cast("long")


def with_membership_flag(
    df: DataFrame, members: DataFrame, id_column: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's unique id is in ``members``."""
    flags = members.select(id_column, F.lit(True).alias(name))
    return df.join(flags, id_column, "left").fillna({name: False})


def get_latest_per_key(
    batch: DataFrame, history: DataFrame | None, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest row across ``batch`` and ``history`` for each key in ``batch``.

    This prevents a late-arriving row from overwriting a newer one applied by an earlier run.
    """
    candidates = batch.select(key, *order)
    if history is not None:
        matched_history = filter_by_batch_keys(
            history.select(candidates.columns),
            candidates,
            [key],
            salt_from_columns(*order),
        )
        candidates = candidates.union(matched_history)
    return last_per_key(candidates, [key], order)
