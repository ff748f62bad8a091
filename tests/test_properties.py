"""Properties: tokenization equals a plain-Python statement of the rules on
generated strings, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordloom.operators.tokens import kept_words, tokenize
from wordloom.plans import terms
from wordloom.settings import CleaningSettings

ALPHABET = "abcXYZéÉñßü" + "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" + "0189" + " \t\n\r\f\u000b —’" + "\U0001F600"
STOP = ("the", "and", "abé")
PUNCT_DIGITS = re.compile(r"[!-/:-@\[-`{-~0-9]")
SPLIT = re.compile(r"[ \t\n\r\f]+")


def _python_tokens(text: str) -> list[str]:
    return [w for w in SPLIT.split(PUNCT_DIGITS.sub(" ", text.lower())) if w]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_tokens_match_plain_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got_all = sorted((r.id, r.pos, r.word) for r in tokenize(df, ["id"]).collect())
    want_all = sorted((i, p + 1, w) for i, t in enumerate(texts) for p, w in enumerate(_python_tokens(t)))
    assert got_all == want_all
    settings_ = CleaningSettings(stop_words=STOP)
    got_kept = sorted((r.id, r.word) for r in kept_words(df, ["id"], "text", settings_).collect())
    want_kept = sorted(
        (i, w) for i, t in enumerate(texts) for w in _python_tokens(t) if len(w) >= 3 and w not in STOP
    )
    assert got_kept == want_kept


def test_results_do_not_depend_on_partitioning(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    settings_ = CleaningSettings(stop_words=STOP)
    baseline = sorted(tuple(r) for r in terms.group_top_terms(docs.coalesce(1), ["source"], "text", settings_).collect())
    for n in (3, 17):
        spread = docs.repartition(n)
        assert sorted(tuple(r) for r in terms.group_top_terms(spread, ["source"], "text", settings_).collect()) == baseline
        assert terms.corpus_top_terms(spread, "text", settings_).collect() == terms.corpus_top_terms(
            docs.coalesce(1), "text", settings_
        ).collect()
