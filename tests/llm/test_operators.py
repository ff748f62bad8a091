"""Text preparation operators against the libraries, brute force and held-out labels.

All texts, urls, credentials, insults and damaged archives here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from wordloom.llm import decontamination, near_duplicates, outliers, pieces, quality, queries, secret_scan, setsketch, token_counts, toxicity, url_trust, warc
from wordloom.llm.boosting import fit_isotonic, fit_trees

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, node string"
ODD_TEXTS = [None, "", " \n\t", "one", "one two three", "Ünï " * 30, "x" * 70_000, "word " * 30_000, "a\x00b <s> </s> <|endoftext|> ▁ 世界 😀"]


def documents(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "own", "own", "own") for i, t in zip(ids, texts, strict=True)], DOCUMENT)


def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_components(texts, width, per_cent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= per_cent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def near_copies():
    chance = random.Random(3)
    base = [f"w{chance.randrange(10**6)}" for _ in range(90)]
    texts = []
    for _ in range(40):
        words = list(base)
        for _ in range(chance.randrange(5)):
            words[chance.randrange(90)] = f"n{chance.randrange(10**6)}"
        texts.append(" ".join(words))
    return [*ODD_TEXTS[:6], *texts, texts[0].upper(), texts[1], "one"]


@pytest.mark.parametrize("block_shingles", [1_000_000, 700])
def test_near_duplicates_equal_brute_force(spark, block_shingles):
    texts = near_copies()
    found = near_duplicates.near_duplicates(documents(spark, texts), width=4, block_shingles=block_shingles).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == brute_components(texts, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_merged_sketches_are_sketches_of_unions():
    values = np.random.default_rng(1).integers(0, 2**64, 900, dtype=np.uint64)
    make = setsketch.SetSketch(64).registers
    assert (setsketch.merge(make(values[:500]), make(values[300:])) == make(values)).all()


def test_leaks_are_found_with_other_numbers_but_not_with_other_meaning(spark):
    item = "A farmer has 12 cows and sells 5 cows to Anna for 12 dollars, how many are left?"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, item)], "item_id long, text string")
    other = item.replace("12", "40").replace("5", "7").replace("Anna", "Berta")
    texts = [f"Before. {item} After", other, other.replace("40 dollars", "41 dollars"), None, "", "a farmer has cows"]
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in found) == [(0, 1, True), (1, 1, False)]


def test_copies_are_found_beside_marks_and_sentences_of_the_same_form(spark):
    items = ["we gave 3 apples to Peter, who : gave 4 apples to * Maria and then 3 pears to Peter and 4 to Maria again",
             "so the old clerk wrote that 3 red boats and 5 blue boats left the port before 3 red boats came back"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    earlier = "that 8 red boats and 8 blue boats left the port"
    texts = [items[0], f"* {items[0]}", f"« : » {items[0].replace('Peter,', 'Peter')}", f"{earlier} . {items[1]}",
             f"{earlier} . {items[1].replace('3', '7')}", items[1].replace("3 red boats came", "4 red boats came")]
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in found) == [
        (0, 0, True), (1, 0, True), (2, 0, True), (3, 1, True), (4, 1, False)]


def test_copies_with_other_names_at_sentence_starts_or_in_small_letters_are_found(spark):
    item = "Peter has 5 apples and gives 2 to Maria. Maria eats one of them. Peter buys 7 more, how many does Peter have?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    other = item.replace("Peter", "Anton").replace("Maria", "Berta")
    texts = [other, item.lower(), other.replace("does Anton", "does Berta"), f"A question: {item}"]
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.same_values) for r in found) == [(0, False), (1, True), (3, True)]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_return_every_page(spark, scratch, compression):
    html = [None, "", "<p>é</p>", "<p>é</p>", "WARC/1.0\r\n\r\n", "x" * 5000, "<p>é</p>"]
    pages = spark.createDataFrame([(9 - i, f"http://a.b/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", compression=compression)
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    first = {h or "": min(9 - j for j, g in enumerate(html) if (g or "") == (h or "")) for h in html}
    assert len(found) == len(html) and not any(r.problem for r in found.values())
    for i, h in enumerate(html):
        data, r = (h or "").encode(), found[9 - i]
        own = first[h or ""] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.digest_of(data))
        assert (r.record_type, r.refers_to) == (("response", None) if own else ("revisit", first[h or ""]))
        assert r.payload == (data if own else None)


def test_damage_to_an_archive_costs_one_record(spark, scratch):
    rows = [(k, f"http://a.b/{k}", f"<p>{k}</p>" * 50, "x") for k in range(100)] + [(7, None, "again", "y")] * 2 + [(None, "u", "again", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(pages.coalesce(1), f"{scratch}/warc", compression="gzip")
    (archive,) = [p for p in Path(f"{scratch}/warc").iterdir() if p.name.startswith("part-") and p.stat().st_size]
    data = archive.read_bytes()
    assert gzip.decompress(data).count(b"WARC-Type: response") == len(rows)
    whole = list(warc.salvage(data))
    assert len(whole) == len(rows) and not any(f.problem for f in whole)
    place = len(data) // 10
    found = list(warc.salvage(data[:place] + bytes(b ^ 255 for b in data[place:place + 3]) + data[place + 3:]))
    assert sum(not f.problem for f in found) == len(rows) - 1


def test_large_records_are_packed_too():
    texts = [b"WARC" * n for n in (1, 5_000_000)]
    (batch,) = warc._pack(iter([pa.RecordBatch.from_arrays([pa.array(texts)], ["value"])]))
    assert gzip.decompress(b"".join(m.as_py() + b"\0" for m in batch.column(0))) == b"".join(t + b"\r\n" for t in texts)


def record(payload: bytes) -> bytes:
    return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:" + warc.digest_of(payload).encode()
            + b"\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload + b"\r\n\r\n")


def test_salvage_skips_damage_and_covers_every_byte():
    records = [record(b"payload %d " % i * 9) for i in range(6)]
    damaged = list(records)
    damaged[1] = damaged[1].replace(b"payload 1", b"paYload 1", 1)
    damaged[3] = damaged[3].replace(b"Content-Length: 9", b"Content-Length: 7", 1)
    data = b"noise" + b"".join(damaged)[:-6]
    parts = list(warc.salvage(data))
    assert [p.payload[:9] for p in parts if not p.problem] == [b"payload 0", b"payload 2", b"payload 4"]
    assert [p.start for p in parts] == [0, *(p.end for p in parts[:-1])] and parts[-1].end == len(data)
    members = [gzip.compress(r) for r in records]
    members[2] = members[2][:20] + b"\0\0\0" + members[2][23:]
    found = list(warc.salvage(b"".join(members)))
    assert [p.payload[:9] for p in found if not p.problem] == [b"payload %d" % i for i in (0, 1, 3, 4, 5)]
    assert sum(bool(p.problem) for p in found) == 1


def test_statistics_equal_brute_force_and_junk_is_rejected(spark):
    chance = random.Random(5)
    good = [" ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(chance.randint(60, 300))) for _ in range(150)]
    junk = [" ".join(w + "###" for w in good[0].split()), good[1] + "\n" + good[1], "a b a b a b a b c\nx\nx\n\nx"]
    texts = [*good, *junk, *ODD_TEXTS]
    found = outliers.robust_outliers(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for text, r in zip(texts, found, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {r for r in runs if runs.count(r) > 1} if len(runs) < 2000 else set(runs)
        covered = {i + k for i, run in enumerate(runs) if run in often for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    assert all(r.kept for r in found[:150]) and not any(r.kept for r in found[150:153])


def test_outliers_are_rejected_when_they_are_a_third_of_their_group(spark):
    chance = random.Random(11)

    def prose(symbols):
        words = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(chance.randint(60, 300))]
        return " ".join(w + "#" * chance.randint(1, 5) if chance.random() < symbols else w for w in words)

    texts = [prose(0.0) for _ in range(200)] + [prose(chance.uniform(0.5, 1.0)) for _ in range(100)]
    found = outliers.robust_outliers(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in found)
    assert all(r.kept for r in found[:200]) and not any(r.kept for r in found[200:])


def test_small_groups_are_judged_by_their_language_and_large_ones_by_themselves(spark):
    chance = random.Random(13)

    def prose(letters):
        return " ".join("".join(chance.choices("abcdefgh", k=letters + chance.randint(-1, 1))) for _ in range(chance.randint(100, 200)))

    rows = [("en", "web", prose(5)) for _ in range(150)] + [("en", "long", prose(14)) for _ in range(3000)] + [("en", "rare", prose(14))]
    rows += [("en", None, prose(5)), (None, None, prose(5))]
    found = outliers.robust_outliers(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string"))
    kept = {r.doc_id for r in found.where("kept").select("doc_id").collect()}
    assert set(range(3151)) - kept == set()
    distances = dict(found.select("doc_id", "distance").collect())
    assert all(d is not None and d >= 0 for d in distances.values()) and len(distances) == len(rows)


def test_limits_change_smoothly_with_the_number_of_strings():
    plain, even = [500, 30, 20, 10] + [0] * 16, [0] + [40] * 19
    alone = secret_scan._limit(secret_scan._with_neighbours({"hex:12": plain}, "hex:12"), 0.05)
    near = {"hex:12": [0] * 20, "hex:13": plain, "base64:12": even}
    assert secret_scan._limit(secret_scan._with_neighbours({"hex:12": even} | {"hex:13": plain}, "hex:12"), 0.05) == 0.05
    assert alone > 0.05 and secret_scan._limit(secret_scan._with_neighbours(near, "hex:12"), 0.05) > 0.05


def test_url_rules_and_spread_of_distrust(spark):
    link = '<a href="http://{}/x">'.format
    pages = [(1, "http://A.Example.com/en/1?q", ""), (2, "http://www.example.com/en/", ""), (3, "x://b.com/", ""), (4, None, None),
             (5, "no url", ""), (6, "http://bad.net/es/1", link("other.org")), (7, "http://friend.org/1", link("bad.net")),
             (8, "http://neutral.org/1", link("b.com")), (9, "http://bad.net/en/#f", None), (10, "http://xcom/en/", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(frame, queries.URL_RULES).collect()}
    assert found == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("b.com", "/", "com/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("bad.net", "/es/1", "net/es/", "block"), 7: ("friend.org", "/1", None, "block"), 8: ("neutral.org", "/1", None, "allow"),
        9: ("bad.net", "/en/", None, "block"), 10: ("xcom", "/en/", None, "allow")}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    hosts = ["bad.net", *(f"h{k}.org" for k in range(30))]
    pages = [(0, "http://bad.net/es/1", None)] + [(k, f"http://{h}/", f"<a href='http://{hosts[k - 1]}/'>") for k, h in enumerate(hosts) if k]
    pages += [(99, "http://apart.org/", "")]
    found = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), queries.URL_RULES)
    assert {r.page_id for r in found.where("verdict = 'allow'").collect()} == {99}


def test_spread_trust_equals_a_dense_solution(spark):
    chance = random.Random(8)
    edges = sorted({(chance.randrange(12), chance.randrange(12)) for _ in range(40)})
    links = np.zeros((12, 12))
    for a, b in edges:
        links[a, b] = a + 1
    seeds = [(str(k), float(k == 3 or k == 5), float(k == 4)) for k in range(12)]

    def rank(links, start):
        out = links.sum(1, keepdims=True)
        share = np.divide(links, out, out=np.zeros_like(links), where=out > 0)
        return np.linalg.solve(np.eye(12) - 0.85 * share.T, 0.15 * np.array(start) / sum(start))

    found = url_trust.spread_trust(spark.createDataFrame(seeds, "host string, trusted double, blocked double"),
                                   spark.createDataFrame([(str(a), str(b), a + 1) for a, b in edges], "source string, target string, weight long"), tolerance=1e-6)
    got = {int(r.host): (r.trust, r.distrust) for r in found.collect()}
    wanted = zip(rank(links, [s[1] for s in seeds]), rank(links.T, [s[2] for s in seeds]), strict=True)
    for k, pair in enumerate(wanted):
        assert got[k] == pytest.approx(pair, abs=1e-5)


@pytest.mark.parametrize("query, label, floor", [(queries.toxic_documents, "toxic", 0.93), (queries.document_quality, "quality", 0.97)])
def test_scores_agree_with_held_out_labels(spark, medium_dir, query, label, floor):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").select("doc_id", label)
    found = query(spark, medium_dir)
    assert found.count() == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.7)").count() == 0
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= floor


@pytest.mark.parametrize("report, label", [(toxicity.toxicity_report, "toxic"), (quality.quality_report, "quality")])
def test_scores_of_odd_rows(spark, small_dir, report, label):
    known = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("label", F.lit("own")).withColumn("part", F.lit("own"))
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    odd = spark.createDataFrame([(k if k < 5 else None, t, "own", "own") for k, t in enumerate([*ODD_TEXTS, None])], "doc_id long, text string, label string, part string")
    rows = known.select(odd.columns).union(odd).union(odd)
    marks = labels.select("doc_id", label).union(spark.createDataFrame([(None, 1), (1, None), (2, 0), (2, 1)], "doc_id long, label int"))
    found = report(rows, marks)
    assert found.count() == rows.count() and found.where("score is null or score not between 0 and 1").count() == 0
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, report(rows, marks).collect()), key=str)
    assert report(rows, marks.limit(0)).count() == rows.count()


def test_stems_are_counted_per_part(spark):
    texts = [(0, "you skrag", 1), (1, "skrag Skragger", 1), (1, "", 0), (0, "skrag fine", 0), (1, "the skrim", 1), (1, "fine", 0)]
    found = toxicity.count_stems(spark.createDataFrame(texts, "part int, text string, label int"), 2)
    assert {r.stem: (r.toxic, r.clean) for r in found} == {"skr": ([1, 2], [1, 0])}


def test_trees_learn_an_interaction_and_calibration_rises():
    x = np.random.default_rng(2).random((2000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    margin = fit_trees(x[:1000], y[:1000]).margin(x[1000:])
    assert ((margin > 0) == y[1000:]).mean() > 0.95
    assert (np.diff(fit_isotonic(margin, y[1000:])(np.sort(margin))) >= 0).all()


def test_pieces_equal_the_library_and_spans_cover_the_text(spark):
    path = model_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = documents(spark, ODD_TEXTS).select("doc_id", pieces.encode_pieces("text", path).alias("p")).select(
        "doc_id", "p.*", pieces.decode_pieces("p.ids", path).alias("back")).orderBy("doc_id").collect()
    digests = pieces.piece_digests(documents(spark, ODD_TEXTS), path).orderBy("doc_id").collect()
    for text, row, digest in zip(ODD_TEXTS, rows, digests, strict=True):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert row.ids == ids and row.back == library.decode(ids)
        assert sum(row.ends) - sum(row.starts) == len((text or "").encode()) == digest.covered_bytes
        assert digest.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(row.back.encode()).hexdigest()


def test_normal_forms_follow_a_compiled_map():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc_cf", remove_extra_whitespaces=True, add_dummy_prefix=True, escape_whitespaces=True)
    own = pieces.Normalizer(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    chance = random.Random(4)
    for _ in range(2000):
        text = "".join(chance.choices("aÉ ﬁ½K　\u0301ß\t世ǆ…\u200b", k=chance.randint(0, 8)))
        form, source = own.align(text.encode())
        assert form.decode() == library.normalize(text)
        assert len(source) == len(form) + 1 and (np.diff(source) >= 0).all()


def test_token_counts_equal_the_library(spark):
    path = model_file("word_bpe_49k.json")
    library, chance = Tokenizer.from_file(path), random.Random(6)
    letters = [*"aÉİſΣς5½_K—😀\n \x85\x1c世ﬁ", "'S", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "token", "\u0301"]
    texts = [*ODD_TEXTS, *("".join(chance.choices(letters, k=8)) for _ in range(3000))]
    found = token_counts.count_tokens(documents(spark, texts), path).orderBy("doc_id").collect()
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.n_tokens for r in found] == expected
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 2048) for r in found)


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def test_known_secrets_equal_brute_force_and_are_masked(spark):
    chance = random.Random(7)
    parts = ["token", "Secret", "=", ": ", "'", "abcdefgh", "12345678", "AKIA", "ABCDEF123456", "0f" * 16, " ", "é😀", "api_key", "\n"]
    texts = [*ODD_TEXTS, *("".join(chance.choices(parts, k=12)) for _ in range(400))]
    frame = documents(spark, texts).select("doc_id", "text", secret_scan.known_spans(F.coalesce("text", F.lit(""))).alias("s"))
    found = frame.withColumn("masked", secret_scan.mask_secrets(F.col("text"), F.col("s"), "#")).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        whole = text or ""
        spans = sorted([(m.start(), 0, m.end()) for m in ASSIGN.finditer(whole) if len(m[2]) >= 8]
                       + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", whole) if len(m[0]) >= 16]
                       + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", whole) if len(m[0]) >= 32])
        assert [(s.start, s.order, s.end) for s in row.s] == spans
        hidden = {k for start, _, end in spans for k in range(start, end)}
        assert row.masked is None if text is None else row.masked.replace("#", "") == "".join(c for k, c in enumerate(whole) if k not in hidden)


def test_random_strings_are_told_from_ordinary_ones(spark):
    chance = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strings = ["".join(chance.choices(letters, k=40)) + "a1" for _ in range(60)]
    ordinary = [f"the-quick-brown-fox-jumps-over-the-lazy-dog-{i}" for i in range(60)]
    found = secret_scan.find_secrets(documents(spark, [f"x {s} y" for s in strings + ordinary])).orderBy("doc_id").collect()
    hits = [[s.kind for s in r.secrets] == ["random"] for r in found]
    assert sum(hits[:60]) >= 45 and not any(hits[60:])


def test_limits_for_random_strings_ignore_copies_and_lone_strings_are_found(spark):
    # the strings are made up
    chance = random.Random(12)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strings = [f"x {''.join(chance.choices(letters, k=40))}a1 y" for _ in range(200)]
    limits = secret_scan.random_limits(documents(spark, strings))
    for copied in strings[:6]:
        assert secret_scan.random_limits(documents(spark, strings + [copied] * 2000)) == limits
    lone = [f"x {''.join(chance.choices(letters, k=k))}a1 y" for k in (22, 30, 44, 62, 88, 124, 176, 250)]
    assert sum(len(r.secrets) == 1 for r in secret_scan.find_secrets(documents(spark, lone)).collect()) >= 7
