"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur somewhere in
known text of a language.  The better the language fits, the longer the phrases and the
fewer of them there are.  A suffix automaton of the known text finds each phrase in one
pass.  Texts are read as UTF-8 bytes in small letters, so every script is handled alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.labelled import in_fold

#: Known text of a language: this many excerpts of at most so many characters.
EXCERPTS, EXCERPT_CHARACTERS = 160, 160
#: An automaton has fewer than twice as many states as bytes; so they fit 16 bits.
MOST_BYTES = 32_000
#: The prediction for texts without a letter.
UNKNOWN = "und"

#: Texts are parsed in stretches of this many bytes, all stretches of a batch at once.
_STRETCH = 256
#: Bytes of text parsed at once.
_BATCH_BYTES = 4_000_000


@dataclass(frozen=True)
class KnownText:
    """The suffix automaton of a language's known text as a table.

    ``moves[state, kind]`` is the state after one more byte, 0 if no such phrase occurs.
    State 0 is the empty phrase, and ``kinds`` numbers the bytes that occur, from 1.
    """

    moves: np.ndarray
    kinds: np.ndarray
    size: int

    @cached_property
    def _steps(self) -> np.ndarray:
        return self.moves.ravel()

    def phrases(self, columns: np.ndarray) -> np.ndarray:
        """The number of phrases in each stretch; row k of ``columns`` has the k-th byte of all.

        0 ends a stretch that is shorter than others.
        """
        width = self.moves.shape[1]
        state = np.zeros(columns.shape[1], np.int64)
        count = np.zeros(columns.shape[1], np.int64)
        for column in columns:
            kind = self.kinds[column]
            after = self._steps[state * width + kind]
            ends = after == 0
            # a byte that the phrase can't take in begins the next one, also if it is unknown
            count += (ends | (state == 0)) & (column != 0)
            state = np.where(ends, self._steps[kind], after).astype(np.int64)
        return count


def known_text(text: bytes) -> KnownText:
    """Build the suffix automaton of ``text``, byte by byte."""
    text = text[:MOST_BYTES]
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for byte in text:
        state = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = state
            at = links[at]
        if at >= 0:
            after = moves[at][byte]
            if lengths[after] == lengths[at] + 1:
                links[state] = after
            else:
                twin = len(moves)
                moves.append(dict(moves[after]))
                links.append(links[after])
                lengths.append(lengths[at] + 1)
                links[after] = links[state] = twin
                while at >= 0 and moves[at].get(byte) == after:
                    moves[at][byte] = twin
                    at = links[at]
        last = state
    kinds = np.zeros(256, np.uint8)
    used = sorted(set(text) - {0})
    kinds[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(moves), len(used) + 1), np.uint16)
    for state, nexts in enumerate(moves):
        for byte, after in nexts.items():
            if byte:
                table[state, kinds[byte]] = after
    return KnownText(table, kinds, len(text))


@dataclass(frozen=True)
class LanguageModel:
    """Known texts by language, in the order of the languages' names."""

    languages: list[str]
    texts: list[KnownText]

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """The phrases' cost in bits per byte, one row per text and one column per language.

        A phrase costs the bits of its place in the known text, so that languages with
        little of it can be compared with others.
        """
        sizes = np.array([len(t) for t in texts], np.int64)
        stretches = -(-sizes // _STRETCH)
        data = np.frombuffer(b"".join(t.ljust(n * _STRETCH, b"\0") for t, n in zip(texts, stretches.tolist(), strict=True)), np.uint8)
        columns = np.ascontiguousarray(data.reshape(-1, _STRETCH).T)
        owner = np.repeat(np.arange(len(texts)), stretches)
        result = np.zeros((len(texts), len(self.texts)))
        for k, known in enumerate(self.texts):
            counts = np.bincount(owner, known.phrases(columns), len(texts))
            result[:, k] = counts * math.log2(known.size + 2) / np.maximum(sizes, 1)
        return result

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language with the lowest cost for each text, the first by name if equal, and
        how far it is ahead: from 0, no lead over the next language, to 1."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.bits(texts)
        best = bits.argmin(axis=1)
        if len(self.languages) == 1:
            return [self.languages[k] for k in best], np.ones(len(texts))
        first, second = np.sort(bits, axis=1)[:, :2].T
        return [self.languages[k] for k in best], 1 - first / np.where(second > 0, second, 1)


def train_languages(documents: DataFrame, folds: int = 5, held_out: int = 0, excerpts: int = EXCERPTS,
                    characters: int = EXCERPT_CHARACTERS) -> LanguageModel:
    """Build the known text of every language from documents outside the held-out fold.

    Per language, at most ``excerpts`` documents are taken in the order of their id's hash,
    and from each a piece of at most ``characters``, beginning at a hashed place.  Rows
    without an id, language or letter don't count.  A language takes up to about 4 MB.
    """
    usable = F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    spread = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.char_length("text") - characters, F.lit(0)) + 1)
    rows = documents.where(usable & ~in_fold("doc_id", folds, held_out)).select(
        "lang", F.xxhash64("doc_id").alias("place"), F.col("doc_id").cast("string").alias("id"),
        F.lower(F.substring("text", spread.cast("int") + 1, F.lit(characters))).alias("piece"))
    order = Window.partitionBy("lang").orderBy("place", "id", "piece")
    chosen = rows.withColumn("number", F.row_number().over(order)).where(F.col("number") <= excerpts)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        pieces = group.sort_values("number")["piece"]
        known = known_text(" ".join(pieces).encode())
        return pd.DataFrame([(group["lang"].iloc[0], known.moves.tobytes(), known.kinds.tobytes(), known.size)])

    built = chosen.groupBy("lang").applyInPandas(build, "lang string, moves binary, kinds binary, size long").collect()
    built.sort(key=lambda r: r["lang"].encode())
    texts = []
    for r in built:
        kinds = np.frombuffer(r["kinds"], np.uint8)
        texts.append(KnownText(np.frombuffer(r["moves"], np.uint16).reshape(-1, int(kinds.max()) + 1), kinds, r["size"]))
    return LanguageModel([r["lang"] for r in built], texts)


def predict_language(text: str | Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score`` for every whole text."""
    shared = spark.sparkContext.broadcast(model)
    shape = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            languages: list[str] = []
            scores: list[np.ndarray] = [np.zeros(0)]
            batch: list[bytes] = []
            size = 0
            for k, value in enumerate(column):
                batch.append((value.as_py() or "").encode())
                size += len(batch[-1])
                if size > _BATCH_BYTES or k == len(column) - 1:
                    found, lead = shared.value.predict(batch)
                    languages += found
                    scores.append(lead)
                    batch, size = [], 0
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], fields=list(shape))

    column = F.col(text) if isinstance(text, str) else text
    found = F.arrow_udf(predict, "lang string, score double", F.ArrowUDFType.SCALAR_ITER)(F.lower(column))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(column.rlike(r"\p{L}"), found).otherwise(nothing)


def language_report(documents: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` of every document.

    Languages are learned outside the held-out fold, whose labels can judge the result.
    Null texts and texts without a letter get ``und`` and 0, as do all if no document has
    a language.  Repeated rows are predicted each; rows without an id are not held out.
    """
    model = train_languages(documents, folds, held_out)
    found = documents.select("doc_id", F.coalesce(in_fold("doc_id", folds, held_out), F.lit(False)).alias("held_out"),
                             predict_language("text", model, documents.sparkSession).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
