"""Column functions on file paths: base name, folder and short document id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """The part of the path after its last '/', exactly as written."""
    return F.substring_index(_col(path), "/", -1)


def folder_name(path) -> Column:
    """The folder just before the file name ('' when the path has no folder)."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def path_digest(path) -> list[Column]:
    """Two hashes, ``path_hash`` and ``path_hash_2``, that stand for a long path in joins."""
    return [F.xxhash64(_col(path)).alias("path_hash"), F.xxhash64(F.lit("path"), _col(path)).alias("path_hash_2")]


def derive_doc_id(name) -> Column:
    """Short document id of a file name: the last '.' and what follows are
    dropped (nothing if there is no '.'), then every '-' is removed.

    ``ab-cd-12.txt`` gives ``abcd12`` and ``x-1.txt.gz`` gives ``x1.txt``.
    Distinct names can give the same id.
    """
    return F.translate(F.regexp_replace(_col(name), r"\.[^.]*$", ""), "-", "")
