"""Token counts that merge only words the vocabulary lacks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Counts of merged words are remembered up to this number of different words.
REMEMBERED_WORDS = 400_000

#: Latin letters, digits and common punctuation.  For these, Python's case folding and
#: composition and the ``regex`` module agree with the tokenizer's own.
_LATIN = regex.compile(r"[\x00-\x1b\x20-\x84\x86-įı-ſ‐-‧]*+")


def _byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabularies write for every byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + k for k, b in enumerate(others)}


class WordCounts(dict):
    """Tokens of each pre-token; words not met before are merged by the model."""

    def __init__(self, tokenizer: Tokenizer, proven: frozenset[str]):
        super().__init__()
        self._merge = tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._proven = dict.fromkeys(proven, 1)
        self.update(self._proven)

    def __missing__(self, word: str) -> int:
        if len(self) > len(self._proven) + REMEMBERED_WORDS:
            self.clear()
            self.update(self._proven)
        count = len(self._merge(word.encode().decode("latin-1").translate(self._letters)))
        self[word] = count
        return count


class TokenCounter:
    """Counts as ``len(tokenizer.encode(text, add_special_tokens=False).ids)``."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        split = _split_rule(self._tokenizer)
        self._words = regex.compile(split) if split else None
        specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.counts = WordCounts(self._tokenizer, single_tokens(self._tokenizer)) if self._words else None

    def count(self, text: str) -> int:
        if self.counts is None:
            return self._whole(text)
        if self._specials is None or not self._specials.search(text):
            return self._plain(text)
        return sum(map(self._plain, self._specials.split(text))) + len(self._specials.findall(text))

    def _plain(self, text: str) -> int:
        if not _LATIN.fullmatch(text):
            return self._whole(text)
        words = self._words.findall(unicodedata.normalize("NFC", text).lower())
        return sum(map(self.counts.__getitem__, words))

    def _whole(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _split_rule(tokenizer: Tokenizer) -> str | None:
    """The pattern of the words, if the tokenizer composes and lower-cases, keeps only
    the matches of one pattern and merges their bytes; other kinds have no shortcut."""
    import json

    parts = json.loads(tokenizer.to_str())
    steps = (parts["normalizer"] or {}).get("normalizers", [])
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    split, level = cuts
    usable = split["behavior"] == "Removed" and split["invert"] and not level["use_regex"] and not level["add_prefix_space"]
    return split["pattern"].get("Regex") if usable else None


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are proven to encode alone as one token.

    Being in the vocabulary isn't enough, as merges may never reach a string; each
    one is encoded once.
    """
    letters = {chr(v): k for k, v in _byte_letters().items()}
    words = set()
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        text = entry.removesuffix("</w>")
        if text != entry and all(c in letters for c in text):
            try:
                words.add(bytes(letters[c] for c in text).decode())
            except UnicodeDecodeError:
                continue
    table = _byte_letters()
    merge = tokenizer.model.tokenize
    return frozenset(w for w in words if w and len(merge(w.encode().decode("latin-1").translate(table))) == 1)


@lru_cache(maxsize=4)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` of every row; a null text counts as empty.

    Counts equal the library's without begin, end or added special tokens; special
    strings inside a text are one token each, as by default.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             [id_col, "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    return (documents.select(F.col(id_col).cast("long"), text_col, n_bytes)
            .mapInArrow(count, f"`{id_col}` long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
