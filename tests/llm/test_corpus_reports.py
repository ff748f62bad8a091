"""Collocations, the Merkle manifest and language identification.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import DOCUMENT, ODD_TEXTS, documents
from wordloom.llm import collocations, language, merkle, queries


def brute_phrases(texts):
    """Occurrences of all phrases of up to three words, and of single words in total."""
    counts, total = Counter(), 0
    for text in texts:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total += len(words)
            counts.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return counts, total


def brute_collocations(texts, least):
    counts, total = brute_phrases(texts)
    found = {p: a for p, a in counts.items() if a >= least and " " in p}
    dropped = {q for p, a in found.items() for q in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1])
               if p.count(" ") == 2 and 100 * a >= 50 * counts[q]}
    rows = []
    for phrase, a in found.items():
        words = phrase.split(" ")
        cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
        score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        if phrase not in dropped:
            rows.append((-score, -a, phrase.encode(), *cuts[k]))
    return [(rank, p.decode(), -a, left, right, total, -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows), 1)]


@pytest.mark.parametrize("mean", [1, 3, 10**6])
def test_chunks_share_words_and_hold_the_whole_text(mean):
    chance = random.Random(1)
    for size in (0, 1, 2, 3, 50):
        tokens = [chance.choice([b"a", b"b", b"c", b"."]) for _ in range(size)]
        parts = [c.split(b" ") for c in collocations.chunks(tokens, 2, mean)]
        assert [t for c in parts for t in c[:-2]] == tokens
        assert all(a[-2:] == (b + [b"."] * 2)[:2] for a, b in zip(parts, parts[1:], strict=False))


def test_collocations_equal_brute_force(spark):
    chance = random.Random(2)
    words = ["The", "old", "town", "É", "É", "of", "x\x85y", "glass.", "a,b", "?", "\t", "and\n"]
    texts = [" ".join(chance.choices(words, k=chance.randint(0, 60))) for _ in range(60)]
    texts += [texts[0]] * 20 + ["x y z"] * 9 + [*ODD_TEXTS, "same " * 400]
    for least in (2, 10):
        found = collocations.collocations(documents(spark, texts), F.lit("g"), least=least).orderBy("rank").drop("grp").collect()
        assert [tuple(r) for r in found] == brute_collocations(texts, least)


def test_collocations_keep_groups_apart_and_rank_the_first(spark):
    rows = [(g, f"{g} tie") for g in ("p", "q", None) for _ in range(12)] + [("p", "new york city")] * 15
    frame = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.collocations(frame, F.coalesce("lang", F.lit("und")), top=1).collect()
    assert sorted((r.grp, r.rank, r.phrase, r.n) for r in found) == [
        ("p", 1, "new york city", 69), ("q", 1, "q tie", 24), ("und", 1, "none tie", 24)]


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(nodes):
    """The last node and the neighbours of every leaf, level by level."""
    level, paths = [(n, [i]) for i, n in enumerate(nodes)], defaultdict(list)
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 8):
            run = level[i:i + 8]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(("".join(n for n, _ in run[:k]), "".join(n for n, _ in run[k + 1:])))
            above.append((H(*(n for n, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        level = above
    return level[0][0], [paths[i] for i in range(len(nodes))]


@pytest.mark.parametrize("sizes", [(1,), (8, 1), (9, 65, 3), (4097, 70)])
def test_merkle_paths_equal_brute_force(spark, sizes):
    rows = [(None if g == 0 else f"g{g}", i, H(str(g), str(i // 2))) for g, size in enumerate(sizes) for i in range(size)]
    frame = spark.createDataFrame(random.Random(3).sample(rows, len(rows)), "node string, path long, leaf string")
    found = merkle.merkle_paths(frame.withColumn("id", F.col("path")).withColumnRenamed("path", "tree"), F.col("node"), "id").collect()
    trees = [brute_tree([leaf for name, _, leaf in rows if name == (None if g == 0 else f"g{g}")]) for g in range(len(sizes))]
    root, above = brute_tree([top for top, _ in trees])
    expected = {(None if g == 0 else f"g{g}", i): (top, root, paths[i] + above[g]) for g, (top, paths) in enumerate(trees) for i in range(sizes[g])}
    assert len(found) == len(rows)
    assert {(r.node, r.tree): (r.subroot, r.root, [tuple(p) for p in r.path]) for r in found} == expected


def test_changed_rows_fail_and_repeated_or_null_rows_do_not_matter(spark, scratch):
    texts = ["Abc", "abc", None, "", "É", *(f"T{i}" for i in range(30))]
    ids = [0, 1, 2, 3, 4, *([7] * 5), *range(10, 34), None]
    frame = documents(spark, texts, ids)
    frame.write.parquet(f"{scratch}/documents.parquet")
    found = queries.dataset_manifest(spark, scratch).collect()
    assert len(found) == len(texts) and len({r.root for r in found}) == 1
    altered = {r.doc_id for r in found if not r.verified}
    capital = {i for i, t in zip(ids, texts, strict=True) if t and re.search("[A-Z]", t)}
    assert altered and altered == {r.doc_id for r in frame.where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 0").collect()} & capital


def test_phrases_of_known_text_are_counted_like_by_hand():
    chance = random.Random(4)
    known = "".join(chance.choices("abc ", k=300)).encode()
    model = language.known_text(known)
    for _ in range(200):
        text = "".join(chance.choices("abcd ", k=chance.randint(1, 60))).encode()
        phrases, start = 0, 0
        while start < len(text):
            end = start + 1
            while end < len(text) and text[start:end + 1] in known:
                end += 1
            phrases, start = phrases + 1, end
        columns = np.frombuffer(text, np.uint8)[:, None]
        assert model.phrases(columns)[0] == phrases, text


def test_languages_of_held_out_documents_are_recognised(spark, medium_dir):
    found = queries.document_languages(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.count() == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_texts_without_letters_and_tables_without_languages(spark):
    texts = [*ODD_TEXTS, "12 + 5", "the old town of glass and the river"]
    for frame, language_of_words in ((documents(spark, texts), "en"), (documents(spark, texts).withColumn("lang", F.lit(None).cast("string")), "und")):
        found = language.language_report(frame).orderBy("doc_id").collect()
        assert [r.lang_pred for r in found] == [language_of_words if re.search(r"[^\W\d_]", t or "") else "und" for t in texts]


def test_reports_take_empty_tables(spark, scratch):
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{scratch}/documents.parquet")
    for query in (queries.document_collocations, queries.dataset_manifest, queries.document_languages):
        assert query(spark, scratch).count() == 0
