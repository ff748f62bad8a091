"""Phrases whose words are tied to each other, by prefix-free parsing.

Large collections repeat themselves: copies, licence texts, menus.  So texts are first
cut into chunks that begin wherever two neighbouring words have a certain hash.  The same
passage gives the same chunks in every document, and each different chunk is looked at
only once, with the number of times that it occurs.

A chunk runs on over the first words of the next one, so that every phrase lies whole in
some chunk.  A phrase counts in the chunk in which it begins before those shared words.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.lineage import cut, shared_folder

#: The mean number of words between the beginnings of two chunks.
MEAN_WORDS = 24
#: Different chunks that a task holds before it passes them on.
_HELD_CHUNKS = 200_000
#: Words whose phrases a task counts at once.
_HELD_WORDS = 1_000_000

#: Ends a piece of text; phrases don't reach across it.  No word holds a full stop.
_END = b"."
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"." * 10 + b" ")


def words_and_ends(text: str) -> list[bytes]:
    """The words of a text, A to Z in small letters, with a full stop after each piece."""
    return text.encode().lower().translate(_MARKS).replace(b".", b" . ").split()


def chunks(tokens: list[bytes], overlap: int, mean: int = MEAN_WORDS) -> list[bytes]:
    """Cut tokens into chunks that share ``overlap`` tokens with the next one.

    The last chunk is filled up with full stops, so that all chunks are alike.
    """
    codes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    marks = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(33)
    starts = [0, *(np.flatnonzero(marks[1:] % np.uint64(mean) == 0) + 1).tolist(), len(tokens)]
    padded = tokens + [_END] * overlap
    return [b" ".join(padded[a:b + overlap]) for a, b in zip(starts, starts[1:], strict=False)]


def chunk_counts(texts: DataFrame, overlap: int) -> DataFrame:
    """``(grp, chunk, n)``: how often each chunk occurs in the ``text`` of each ``grp``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[bytes]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for group, counts in held.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([group] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                    pa.array(list(counts.values()), pa.int64())], ["grp", "chunk", "n"])
            held.clear()

        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = words_and_ends(text.as_py())
                held.setdefault(group, Counter()).update(chunks(tokens, overlap))
                if sum(map(len, held.values())) > _HELD_CHUNKS:
                    yield from passed_on()
        yield from passed_on()

    parsed = texts.select("grp", "text").where("text is not null").mapInArrow(parse, "grp string, chunk string, n long")
    return parsed.groupBy("grp", "chunk").agg(F.sum("n").alias("n"))


class FrequentPhrases:
    """Which phrases of some length may be frequent, in 8 MB however many there are.

    Every frequent phrase sets one bit.  Others may share it, so a set bit only says that
    the phrase has to be counted.
    """

    SLOTS = 2**26

    def __init__(self, known: DataFrame, length: int):
        words = F.split("phrase", " ")
        codes = [F.crc32("grp"), *(F.crc32(F.get(words, F.lit(k))) for k in range(length))]
        slot = sum(code * (2 * k + 1) for k, code in enumerate(codes)) % self.SLOTS
        rows = (known.where((F.size(words) == length) & (F.col("phrase") != "")).select(slot.alias("slot"))
                .groupBy((F.col("slot") % (self.SLOTS // 64)).alias("at"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.floor(F.col("slot") / (self.SLOTS // 64)).cast("int"))).alias("bits")).toPandas())
        self.bits = np.zeros(self.SLOTS // 64, np.uint64)
        self.bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)

    def __call__(self, codes: list[np.ndarray]) -> np.ndarray:
        """Whether phrases may be frequent, by the CRC-32 of their group and words."""
        slot = sum(code * (2 * k + 1) for k, code in enumerate(codes)) % self.SLOTS
        return (self.bits[slot % (self.SLOTS // 64)] >> (slot // (self.SLOTS // 64)).astype(np.uint64)) & np.uint64(1) > 0


def _codes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(crc32, values.cast(pa.binary()).to_pylist()), np.int64, len(values))


def _phrases(rows: pa.Table, overlap: int, lengths: range, frequent: FrequentPhrases | None) -> Iterator[pa.RecordBatch]:
    """The phrases with one of ``lengths`` that begin in each chunk's own words, summed over the rows.

    With ``frequent``, only those whose first and last words, all but one, may be frequent.
    """
    lists = pc.split_pattern(rows["chunk"].combine_chunks(), " ")
    sizes = pc.list_value_length(lists).to_numpy()
    words = lists.flatten().dictionary_encode()
    ids, vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
    groups = rows["grp"].combine_chunks().dictionary_encode()
    weight = np.repeat(rows["n"].to_numpy(), sizes).astype(np.float64)
    size = len(vocabulary)
    word = ids != pc.index(vocabulary, _END.decode()).as_py()
    own = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(ids)) > overlap
    for k in range(max(min(lengths), 1)):
        own[:len(own) - k] &= word[k:]
    at = np.flatnonzero(own)
    group = np.repeat(groups.indices.to_numpy(), sizes).astype(np.int64)
    if frequent:
        code, name = _codes(vocabulary)[ids], _codes(groups.dictionary)[group[at]]
        for first in (0, 1):
            kept = frequent([name, *(code[at + first + k] for k in range(min(lengths) - 1))])
            at, name = at[kept], name[kept]
    key, found, parts = group[at], np.arange(len(groups.dictionary)), []
    owner = found
    for length in range(max(lengths) + 1):
        if length:
            going_on = word[at + length - 1]
            at, key = at[going_on], key[going_on]
            found, key = np.unique(key * size + ids[at + length - 1], return_inverse=True)
            owner, parts = owner[found // size], [p[found // size] for p in parts] + [found % size]
        if length in lengths:
            counts = np.bincount(key, weight[at], len(found)).astype(np.int64)
            phrase = pc.binary_join_element_wise(*(vocabulary.take(pa.array(p)) for p in parts), " ") if parts else pa.array([""] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([groups.dictionary.take(pa.array(owner)), phrase, pa.array(counts)], ["grp", "phrase", "a"])


def _counted(parsed: DataFrame, overlap: int, lengths: range, least: int, frequent: FrequentPhrases | None = None) -> DataFrame:
    shared = parsed.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                held.append(batch.slice(start, 1000))
                size += held[-1].column(1).nbytes
                if size > 6 * _HELD_WORDS:
                    yield from _phrases(pa.Table.from_batches(held), overlap, lengths, shared.value)
                    held, size = [], 0
        if held:
            yield from _phrases(pa.Table.from_batches(held), overlap, lengths, shared.value)

    found = parsed.mapInArrow(count, "grp string, phrase string, a long")
    # tasks have summed what they could, so phrases are dealt out before Spark sums again
    return cut(found.repartition("grp", "phrase").groupBy("grp", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def phrase_counts(texts: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``(grp, phrase, a)`` of all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase stands for the number of words in the group.  A phrase of three or
    more words can't occur more often than its parts, so it is counted only where these
    may be frequent.
    """
    folder = f"{shared_folder(texts.sparkSession)}/chunks-{uuid.uuid4()}"
    chunk_counts(texts, longest - 1).write.option("compression", "zstd").parquet(folder)
    parsed = texts.sparkSession.read.parquet(folder)
    known = _counted(parsed, longest - 1, range(3), least)
    for length in range(3, longest + 1):
        known = known.union(_counted(parsed, longest - 1, range(length, length + 1), least, FrequentPhrases(known, length - 1)))
    return known


def _joined(words: Column, first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def collocations(texts: DataFrame, group: Column, longest: int = 3, least: int = 10, contained: int = 50,
                 top: int = 2000, text_col: str = "text") -> DataFrame:
    """``(grp, rank, phrase, a, l, r, n, score)``: the phrases of 2 to ``longest`` words most strongly tied.

    A phrase that occurs ``a`` times, at least ``least``, is cut where its parts, which occur
    ``l`` and ``r`` times, explain it best; the score is ``1,000,000 a² / (l r)`` without the
    fraction.  Phrases of which at least ``contained`` per cent lie inside one longer phrase
    are left out.  ``n`` is the number of words in the group.  At most ``top`` phrases are
    ranked per group, the more frequent and then the first in byte order ahead if equal.
    Null and empty texts have no words; repeated rows count each.
    """
    known = phrase_counts(texts.select(group.alias("grp"), F.col(text_col).alias("text")), longest, least)
    words = F.split("phrase", " ")
    many = known.where(F.instr("phrase", " ") > 0).select("grp", "phrase", "a", words.alias("w"), F.size(words).alias("size"))
    cuts = many.select("grp", "phrase", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    # both parts of every cut look up their counts in one join, whose skewed keys Spark can split
    sides = F.array(F.struct(F.lit(True).alias("head"), _joined(F.col("w"), 1, F.col("k")).alias("part")),
                    F.struct(F.lit(False).alias("head"), _joined(F.col("w"), F.col("k") + 1, F.col("size") - F.col("k")).alias("part")))
    parts = cuts.select("grp", "phrase", "a", "k", F.inline(sides))
    counted = parts.join(known.select("grp", F.col("phrase").alias("part"), F.col("a").alias("times")), ["grp", "part"])
    whole = "decimal(38,0)"
    score = F.expr(f"(cast(1000000 as {whole}) * cast(a as {whole}) * cast(a as {whole})) div (cast(l as {whole}) * cast(r as {whole}))")
    scored = (counted.groupBy("grp", "phrase", "a", "k")
              .agg(F.max(F.when(F.col("head"), F.col("times"))).alias("l"), F.max(F.when(~F.col("head"), F.col("times"))).alias("r"))
              .groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: _joined(F.col("w"), first, size))))
    longer = (many.where("size > 2").select("grp", F.explode(inner).alias("phrase"), "a")
              .groupBy("grp", "phrase").agg(F.max("a").alias("longer")))
    totals = known.where("phrase = ''").select("grp", F.col("a").alias("n"))
    best = (scored.join(longer, ["grp", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a")))
            .select("grp", "phrase", "a", "best.l", "best.r", "best.score"))
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "grp").select("grp", "rank", "phrase", "a", "l", "r", "n", "score")
