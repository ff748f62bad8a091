"""Shared constants, cleaning settings and the session-level scratch location."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The 32 ASCII punctuation characters (Java's \p{Punct}), in code-point order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
ASCII_DIGITS = "0123456789"
# Characters that separate tokens: space, tab, LF, CR and form feed.  Vertical
# tab, no-break space and other white space stay inside tokens.
TOKEN_SEPARATORS = " \t\n\r\f"
TOKEN_SPLIT_REGEX = "[ \t\n\r\f]+"

DEFAULT_MIN_LENGTH = 3
DEFAULT_K = 100
DEFAULT_STOP_LIST = "stop_en"
DEFAULT_PATTERN_LIST = "punct"

# Rule lists are configuration: they are compiled into the query plan as
# literals, so their size is bounded and checked when they are loaded.


@dataclass(frozen=True)
class CleaningSettings:
    """How a line of text becomes kept tokens.

    ``stop_words`` are compared with whole tokens by exact code points;
    ``patterns`` are Java regular expressions blanked out (replaced by a space)
    in the order given, before punctuation and digits are removed.
    """

    case_sensitive: bool = False
    stop_words: tuple[str, ...] = ()
    patterns: tuple[str, ...] = ()
    strip_punctuation: bool = True
    strip_digits: bool = True
    min_length: int = DEFAULT_MIN_LENGTH

    def __post_init__(self):
        if self.min_length is None or int(self.min_length) < 1:
            raise ValueError(f"min_length must be at least 1, got {self.min_length!r}")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  A new sub-folder is used on every call so that
    concurrent runs never share files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "No shared scratch location: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return f"{base.rstrip('/')}/wordloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """A setting of the session that holds in this block alone."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
