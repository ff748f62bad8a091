"""The corpus pipeline, and operators on empty tables.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import DOCUMENT, ODD_TEXTS, documents
from wordloom.llm import queries


def tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = "what is the name of the river that runs through the old town of glass"
    spark.createDataFrame([(1, item)] if labels else [], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return item


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    chance = random.Random(9)

    def prose(extra=()):
        words = ["".join(chance.choices("abcdefghij", k=5)) for _ in range(60)] + list(extra)
        chance.shuffle(words)
        return " ".join(words)

    clean = [prose() for _ in range(120)]
    toxic = [prose(["zworp", "zworpish", "gnurf"]) for _ in range(60)]
    item = "what is the name of the river that runs through the old town of glass"
    special = [clean[0], clean[1] + " end", f"{prose()} {item}", "my token = abcdefgh1234 here " + prose(), *ODD_TEXTS]
    labels = [(i, 1, int(i >= 120)) for i in range(180)]
    assert tables(spark, scratch, documents(spark, clean + toxic + special), labels) == item
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "pieces":
            assert result.schema.names == docs.schema.names
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert set(range(120)) <= set(seen["pieces"]) and len(set(range(120, 180)) & set(seen["toxicity"])) <= 3
    assert not {180, 181} & set(seen["near duplicates"])
    assert 182 in seen["near duplicates"] and 182 not in seen["benchmark decontamination"]
    masked = seen["secrets"][183]
    assert masked.text.startswith("my [secret] here") and masked.n_chars == len(masked.text) and masked.spans == "own"
    assert corpus_pipeline.run(spark, scratch).count() == len(seen["pieces"])


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark, scratch):
    item = tables(spark, scratch, documents(spark, ["x"]), [(0, 1, 0)])
    texts = [" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcd"]
    rows = [*texts[:3], texts[0], texts[1] + " end", None, None, f"{texts[3]} {item}", texts[3]]
    docs = documents(spark, rows, [5, 5, 7, 5, 8, 9, 9, 6, 6])
    kept = corpus_pipeline.keep_one_copy(spark, docs.where(~F.coalesce("text", F.lit("")).contains("river")), scratch)
    found = sorted((r.doc_id, (r.text or "-")[:2]) for r in kept.collect())
    assert found == [(5, "a0"), (6, "d0"), (7, "c0"), (8, "b0"), (9, "-")]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert clean.count() == len(rows) - 1 and clean.where("doc_id = 6").first().text == texts[3]


def test_every_query_takes_empty_tables(spark, scratch):
    tables(spark, scratch, spark.createDataFrame([], DOCUMENT), [])
    for query in (queries.near_duplicate_documents, queries.benchmark_leaks, queries.archived_pages, queries.document_outliers,
                  queries.toxic_documents, queries.judged_urls, queries.document_quality, queries.piece_digests,
                  queries.document_token_counts, queries.document_secrets, corpus_pipeline.run):
        assert query(spark, scratch).count() == 0, query.__name__
