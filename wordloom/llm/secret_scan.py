"""Secrets in texts: known forms, and strings that pass for random.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import let

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms: kind, pattern, and the part whose length counts with its least length.
KNOWN = (("assign", _ASSIGN, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))
#: Unbroken strings of letters and digits that are long enough to test.
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
#: Alphabets by encoding, narrowest first; case-blind ones in small letters.
_ALPHABETS = (("hex", "^[0-9a-fA-F]+$", "0123456789abcdef"), ("base32", "^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
              ("lower36", "^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
              ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
_BINS = 20
#: How many strings above the lowest bin each group borrows from others.
_BORROWED = 20
#: Half octaves of length that another encoding counts as.
_OTHER_ENCODING = 10


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, text)`` of all matches, in code points.

    Splitting at the matches gives the text between them, so lengths add up to places.
    """
    def place(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.char_length(match["text"])
        span = F.struct(start.alias("start"), end.alias("end"), match["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    steps = F.transform(F.arrays_zip(found.alias("text"), gaps.alias("gap")), lambda m: F.struct(m["text"].alias("text"), m["gap"].alias("gap")))
    placed = F.aggregate(F.filter(steps, lambda m: m["text"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda state: state["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then by kind as listed in ``KNOWN``."""
    return F.sort_array(F.concat(*(_spans_of(text, order, *form) for order, form in enumerate(KNOWN))))


def _spans_of(text: Column, order: int, kind: str, pattern: str, part: int, least: int) -> Column:
    long_enough = F.filter(_matches(text, pattern),
                           lambda m: F.char_length(F.regexp_extract(m["text"], pattern, part)) >= least)
    return F.transform(long_enough, lambda m: _span(m["start"], order, m["end"], kind))


def _span(start: Column, order: int, end: Column, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to three digits."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * F.pow(z, 3), F.lit(500.0))))


def _chi_squared_tail(value: Column, freedom: int) -> Column:
    spread = 2 / (9 * freedom)
    return _tail((F.cbrt(value / freedom) - (1 - spread)) / spread**0.5)


def _chance_of_random(token: Column, alphabet: str) -> Column:
    """How likely a uniformly random string over ``alphabet`` looks less random.

    Three tests each give a standard normal score: chi-squared of the symbol counts,
    runs above and below the middle of the alphabet, and the correlation of neighbours.
    """
    size, n = len(alphabet), F.char_length(token).cast("double")
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))

    def battery(at: Column) -> Column:
        squares = F.aggregate(F.transform(F.array_distinct(at), lambda a: F.pow(F.size(F.filter(at, lambda b: a == b)).cast("double"), 2)),
                              F.lit(0.0), lambda x, y: x + y)
        uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2.0 * (size - 1) * (n - 1) / n)
        middle = (size + 1) / 2
        high = F.size(F.filter(at, lambda a: a > middle)).cast("double")
        pairs = F.transform(F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))), lambda a, k: F.struct(a.alias("a"), F.get(at, k).alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        expected = 2 * high * (n - high) / n
        runs = F.when(expected > 1, (changes - expected) / F.sqrt(expected * (expected - 1 + 1e-9) / (n - 1))).otherwise(9.0)
        products = F.aggregate(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)), F.lit(0.0), lambda x, y: x + y)
        serial = products / ((size**2 - 1) / 12) / F.sqrt(n - 1)
        return _chi_squared_tail(F.pow(F.greatest(uniform, F.lit(0.0)), 2) + F.pow(runs, 2) + F.pow(serial, 2), 3)

    return let(places, battery)


def candidates(text: Column) -> Column:
    """Long strings of letters and digits with their encoding, length class, hash and chance."""
    def judged(match: Column) -> Column:
        token = F.rtrim(match["text"], F.lit("="))
        kind = F.lit(_ALPHABETS[-1][0])
        chance = _chance_of_random(F.translate(token, "_-", "/+"), _ALPHABETS[-1][2])
        for name, form, alphabet in reversed(_ALPHABETS[:-1]):
            kind = F.when(token.rlike(form), name).otherwise(kind)
            chance = F.when(token.rlike(form), _chance_of_random(F.lower(token), alphabet)).otherwise(chance)
        size = F.least(F.floor(F.log2(F.char_length(token)) * 2), F.lit(20)).cast("int")
        return F.struct(match["start"].alias("start"), match["end"].alias("end"),
                        F.concat_ws(":", kind, size.cast("string")).alias("group"), F.xxhash64(token).alias("hash"), chance.alias("chance"))

    return F.transform(_matches(text, _CANDIDATE), judged)


def random_limits(documents: DataFrame, text_col: str = "text", false_share: float = 0.05) -> dict[str, float]:
    """The least chance at which a candidate counts as random, by encoding and length.

    Chances of truly random strings are spread evenly, those of other strings lie near
    0.  The upper half therefore tells how many random strings a group holds, and the
    limit is the lowest at which at most ``false_share`` of the strings above it are in
    excess of them.  Each distinct string counts once, however often it occurs.  Short
    strings tell less, so lengths are judged apart, each with some weight on its neighbours
    (:func:`_with_neighbours`).  The result has one entry for each encoding and half octave of
    length, at most 84.
    """
    found = documents.select(F.explode(candidates(F.coalesce(F.col(text_col), F.lit("")))).alias("c"))
    found = found.groupBy("c.group", "c.hash").agg(F.first("c.chance").alias("chance"))
    counted = found.groupBy("group", F.least(F.floor(F.col("chance") * _BINS), F.lit(_BINS - 1)).alias("bin")).count()
    bins: dict[str, list[int]] = {}
    for row in counted.collect():
        bins.setdefault(row["group"], [0] * _BINS)[row["bin"]] = row["count"]
    return {group: _limit(_with_neighbours(bins, group), false_share) for group in bins}


def _with_neighbours(bins: dict[str, list[int]], group: str) -> list[float]:
    """Counts of a group and of ``_BORROWED`` more strings, spread like those of other groups.

    A group counts half as much for every half octave that its lengths lie further away,
    and much less if its encoding is another one.  One string in every bin, as if all were
    random, stands for what no group tells.
    """
    kind, size = group.split(":")
    others = [1.0] * _BINS
    for other, counts in bins.items():
        if other != group:
            other_kind, other_size = other.split(":")
            away = abs(int(other_size) - int(size)) + (0 if other_kind == kind else _OTHER_ENCODING)
            others = [total + count / 2**away for total, count in zip(others, counts, strict=True)]
    known = sum(others[1:])  # strings in the lowest bin don't tell where random ones begin
    return [own + _BORROWED * other / known for own, other in zip(bins[group], others, strict=True)]


def _limit(counts: list[float], false_share: float) -> float:
    """The lowest limit whose excess is within ``false_share`` and the count's standard error."""
    half = _BINS // 2
    per_bin = sum(counts[half:]) / half
    for low in range(1, half):
        above = sum(counts[low:])
        if above - per_bin * (_BINS - low) <= false_share * above + above**0.5:
            return low / _BINS
    return 0.5


def all_spans(text: Column, limits: dict[str, float]) -> Column:
    """Known spans and, where none of them lies, strings that pass for random."""
    whole = F.coalesce(text, F.lit(""))
    table = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None

    def joined(known: Column) -> Column:
        if table is None:
            return known
        apart = F.filter(candidates(whole), lambda c: (c["chance"] >= F.coalesce(F.element_at(table, c["group"]), F.lit(0.5)))
                         & ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
        return F.sort_array(F.concat(known, F.transform(apart, lambda c: _span(c["start"], len(KNOWN), c["end"], "random"))))

    return let(known_spans(whole), joined)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``secrets``, the array of ``(start, order, end, kind)`` spans.

    Places count code points and ends are exclusive.  A null text has none.
    """
    return documents.withColumn("secrets", all_spans(F.col(text_col), random_limits(documents, text_col)))


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""
    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        longer = F.struct(span["end"].alias("at"), F.concat(state["text"], between, F.lit(mask)).alias("text"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))
        return F.when((span["start"] < state["at"]), inside).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substr(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
