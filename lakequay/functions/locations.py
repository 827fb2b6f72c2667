"""Map dataset names and target paths to storage locations.

Dataset names and target paths are user input. Safe ones are used as is. Others are prefixed and
escaped to prevent path traversal, hidden folders and collisions with other datasets. A dataset
whose name is too long for a folder is stored under its hash, with the original name in a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakequay.functions import names

_ESCAPE_PREFIX = "%~"
# Cannot collide with an escaped name, since escaping encodes every percent sign.
HASHED_PREFIX = _ESCAPE_PREFIX * 2
NAME_FILE = "_dataset"
# Subfolder of the curated zone for requested targets that point outside the zone.
EXTERNAL_DIR = "_elsewhere"

_ESCAPES = {"%": "%25", "/": "%2F", "\0": "%00"}


def _is_safe_name(name: Column) -> Column:
    return (
        names.is_valid_entry_name(name)
        & ~names.is_hidden(name)
        & ~name.startswith(_ESCAPE_PREFIX)
    )


def dataset_folder(dataset: Column) -> Column:
    """Return the folder name for a dataset. Distinct names map to distinct folders."""
    unescaped = names.add_suffix(dataset, names.PARQUET_EXTENSION)
    escaped = unescaped
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    escaped = F.concat(F.lit(_ESCAPE_PREFIX), escaped)
    hashed = F.concat(
        F.lit(HASHED_PREFIX), F.sha2(dataset, 256), F.lit(names.PARQUET_EXTENSION)
    )
    return (
        F.when(_is_safe_name(unescaped), unescaped)
        .when(F.octet_length(escaped) <= names.MAX_NAME_BYTES, escaped)
        .otherwise(hashed)
    )


def folder_dataset(folder: Column, stored_name: Column | None = None) -> Column:
    """Return the dataset name for a folder; the inverse of :func:`dataset_folder`.

    ``stored_name`` is the content of a hashed folder's name file. Folder names that
    :func:`dataset_folder` could not have produced are treated literally.
    """
    name = names.remove_suffix(folder, names.PARQUET_EXTENSION)
    decoded = F.substr(name, F.lit(len(_ESCAPE_PREFIX) + 1))
    for character, escape in reversed(_ESCAPES.items()):
        decoded = F.replace(decoded, F.lit(escape), F.lit(character))
    decoded = decoded if stored_name is None else F.coalesce(stored_name, decoded)
    is_encoded = folder.startswith(_ESCAPE_PREFIX) & (dataset_folder(decoded) == folder)
    return F.when(is_encoded, decoded).otherwise(name)


def target_location(path: Column) -> Column:
    """Map each distinct target path string to a unique location relative to an output folder.

    ``/a/b/c.parquet`` is mirrored as ``a/b/c.parquet``. A path of any other form, or one that
    points into another dataset, becomes a single escaped name in a separate folder.
    """
    segments = F.split(path, "/")
    parents = F.slice(segments, 2, F.size(segments) - 2)
    name = names.file_name(path)
    is_absolute_parquet = path.startswith("/") & name.endswith(names.PARQUET_EXTENSION)
    has_safe_parents = F.forall(
        parents,
        lambda parent: _is_safe_name(parent)
        & ~parent.endswith(names.PARQUET_EXTENSION),
    )
    mirrored_path = F.concat_ws(
        "/", parents, dataset_folder(names.remove_suffix(name, names.PARQUET_EXTENSION))
    )
    return F.coalesce(
        F.when(is_absolute_parquet, F.when(has_safe_parents, mirrored_path)),
        names.join_path(f"{_ESCAPE_PREFIX}other", dataset_folder(path)),
    )


def resolve_zone_path(path: Column, zone: str) -> Column:
    """Resolve a target path relative to ``zone``. Paths outside it go under ``EXTERNAL_DIR``."""
    internal_path = target_location(F.substr(path, F.lit(len(zone) + 1)))
    external_path = names.join_path(EXTERNAL_DIR, target_location(path))
    return F.when(path.startswith(f"{zone}/"), internal_path).otherwise(external_path)
