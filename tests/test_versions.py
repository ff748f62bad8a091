"""Changes between file versions against the laws that any list of changes keeps."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from wordloom.operators.versions import heaviest_rise, line_changes, numbered_versions
from wordloom.plans.changes import version_changes_job

SCHEMA = "path string, file_modified_at timestamp, byte_offset long, line_id long, text string, ingested_at timestamp"
START = dt.datetime(2026, 3, 1)


def longest_rise(places):
    best = []
    for k, place in enumerate(places):
        best.append(1 + max((best[j] for j in range(k) if places[j] < place), default=0))
    return max(best, default=0)


def check(old, new, changes):
    """Both versions without their changed lines are equal, and no gap removes and adds a text."""
    removed = {n: t for change, n, t in changes if change == "removed"}
    added = {n: t for change, n, t in changes if change == "added"}
    assert all(old[n - 1] == t for n, t in removed.items()) and all(new[n - 1] == t for n, t in added.items())
    gaps = []
    for lines, changed in ((old, removed), (new, added)):
        parts, kept = [set()], []
        for n, text in enumerate(lines, 1):
            if n in changed:
                parts[-1].add(text)
            else:
                kept.append(text)
                parts.append(set())
        gaps.append((kept, parts))
    (kept, before), (kept_again, after) = gaps
    assert kept == kept_again
    assert not any(a & b for a, b in zip(before, after, strict=True))
    once = [t for t, n in Counter(old).items() if n == 1 and new.count(t) == 1]
    assert len(kept) >= longest_rise([new.index(t) for t in once])


def test_the_heaviest_rise_is_the_best_of_all():
    chance = random.Random(3)
    for _ in range(200):
        starts = chance.sample(range(30), 7)
        weights = [chance.randint(1, 5) for _ in starts]
        series = heaviest_rise(starts, weights)
        assert series == sorted(series) and [starts[k] for k in series] == sorted(starts[k] for k in series)
        rising = (c for n in range(8) for c in itertools.combinations(range(7), n) if all(starts[a] < starts[b] for a, b in itertools.pairwise(c)))
        assert sum(weights[k] for k in series) == max(sum(weights[k] for k in c) for c in rising)
    assert heaviest_rise([], []) == []


def test_changes_turn_one_version_into_the_next(spark, scratch):
    chance, files, rows = random.Random(5), {}, []
    for number in range(40):
        text = [chance.choice(["", None, "la", "la la", *[f"line {k}" for k in range(12)]]) for _ in range(chance.randint(0, 25))]
        versions = [text or ["x"]]
        for _ in range(chance.randint(0, 3)):
            text = list(versions[-1])
            for _ in range(chance.randint(0, 6)):
                place = chance.randint(0, len(text))
                text[place:place + chance.randint(0, 2)] = [chance.choice(["", None, "la", f"new {chance.randint(0, 9)}"])] * chance.randint(0, 2)
            if chance.random() < 0.5:  # a passage moves
                text = text[len(text) // 2:] + text[:len(text) // 2]
            versions.append(text or [""])
        files[f"/f{number}"] = versions
        for v, lines in enumerate(versions):
            for k, line in enumerate(lines):
                row = (f"/f{number}", START + dt.timedelta(days=v), 700_000 * k, len(rows), line, START)
                rows += [row] * chance.choice([1, 1, 2])
    numbered_versions(spark.createDataFrame(rows, SCHEMA)).write.parquet(f"{scratch}/versions")
    found = defaultdict(list)
    for path, at, *change in line_changes(spark.read.parquet(f"{scratch}/versions")).collect():
        found[path, (at - START).days].append(change)
    for path, versions in files.items():
        assert (path, 0) not in found
        for v, (old, new) in enumerate(itertools.pairwise(versions), 1):
            check(old, new, found[path, v])


def test_stored_versions_keep_the_laws(spark, medium_dir):
    lines = numbered_versions(spark.read.parquet(f"{medium_dir}/corpus_lines.parquet"))
    texts = defaultdict(dict)
    for row in lines.collect():
        texts[row["path"], row["version"]][row["line_no"]] = row["text"]
    found = defaultdict(list)
    for path, at, *change in version_changes_job(spark, medium_dir).collect():
        found[path, at].append(change)
    versions = defaultdict(list)
    for path, version in sorted(texts):
        versions[path].append([texts[path, version][n] for n in range(1, len(texts[path, version]) + 1)])
    times = {path: sorted(v for p, v in texts if p == path) for path in versions}
    assert found
    for path, series in versions.items():
        for at, (old, new) in zip(times[path][1:], itertools.pairwise(series), strict=True):
            check(old, new, found[path, at])
    assert line_changes(lines.limit(0)).count() == 0
