"""Finding benchmark items in documents, also with other numbers, names or units.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import SPACES, let, windows
from wordloom.llm.lineage import cut, stored
from wordloom.operators.joins import with_known_size

NUMBER, NAME, UNIT = "0", "@", "%"
_MARKS = ".,;:!?\"'()[]{}“”„«»‘’…*_`"
#: Units that may follow a number.
_UNITS = ("mm|cm|dm|m|km|in|ft|yd|mi|mg|g|kg|t|lb|oz|ml|cl|l|s|sec|min|h|hr|hours?|days?|weeks?|months?|years?|"
          "meters?|metres?|miles?|feet|inches|grams?|pounds?|liters?|litres?|dollars?|euros?|cents?|percent|"
          "usd|eur|gbp|kmh|mph|kw|kwh|w|v|a|hz|c|f|k")


#: Capitalised words inside a sentence, and anywhere.
_INSIDE = r"(?<=[\p{L}\p{N},;]\s)\p{Lu}[\p{Ll}\p{M}'-]+"
_ANYWHERE = r"(?<![\p{L}\p{M}\p{N}'-])\p{Lu}[\p{Ll}\p{M}'-]+"


def template(text: Column, names: str | None = _INSIDE) -> Column:
    """The words of a text in small letters, with placeholders for numbers, names and units.

    Names are what the pattern ``names`` finds.  The text keeps its spaces, so the
    result has a word for every word of the text that isn't made only of marks.
    """
    named = F.regexp_replace(text, names, NAME) if names else text
    plain = F.lower(F.translate(named, _MARKS, ""))

    def numbered(words: Column) -> Column:
        numbers = F.regexp_replace(words, r"(?<!\S)[$€£+-]?[0-9][0-9/:^-]*[%°]?(?!\S)", NUMBER)
        units = F.regexp_replace(numbers, rf"(?<!\S)0(\s+)(?:{_UNITS})(?!\S)", rf"{NUMBER}$1{UNIT}")
        return F.when(words.rlike("[0-9]"), units).otherwise(words)

    return let(plain, numbered)


def _tokens(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(SPACES)), r"\s+", -1)


def _run_hashes(words: Column, width: int) -> Column:
    """A hash of every run of ``width`` words; of all words if there are fewer."""
    def run(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + k) for k in range(width)))

    return F.when(F.size(words) >= width, windows(words, width, run)).otherwise(F.array(run(F.lit(0))))


def window_hashes(text: Column, width: int) -> Column:
    """The distinct hashes of :func:`template_windows`, without their places."""
    def way(names: str | None) -> Column:
        return let(_tokens(template(text, names)), lambda words: _run_hashes(words, width))

    every = F.when(text.rlike(r"\p{Lu}"), F.concat(way(_INSIDE), way(_ANYWHERE), way(None))).otherwise(way(_INSIDE))
    return F.when(text.rlike(r"\S"), F.array_distinct(every))


def template_windows(text: Column, width: int) -> Column:
    """``(at, hash, run)`` for every run of ``width`` template words.

    A word that begins a sentence may be a name, and a copy may be in small letters.
    So each run is read in up to three ways: with placeholders for capitalised words
    inside sentences, for all capitalised words, and for none.  Ways that don't differ
    count once; ``run`` is the hash of the first way.  A shorter text has one run with all its words; one without words has none.
    """
    def runs(words: Column) -> Column:
        return _run_hashes(words, width)

    def ways(inside: Column) -> Column:
        def placed(hashes: Column) -> Column:
            return F.transform(hashes, lambda h, i: F.struct(i.alias("at"), h.alias("hash"), F.get(inside, i).alias("run")))

        def other(names: str | None) -> Column:
            return F.filter(placed(let(_tokens(template(text, names)), runs)), lambda w: w["hash"] != w["run"])

        more = F.concat(placed(inside), other(_ANYWHERE), other(None))
        return F.when(text.rlike(r"\p{Lu}"), more).otherwise(placed(inside))

    return F.when(text.rlike(r"\S"), let(let(_tokens(template(text)), runs), ways))


def _values(text: Column) -> Column:
    """The words of a text in small letters, without the marks around them.

    Words made only of marks are left out, as in :func:`template`, so places agree.
    """
    marks = "[" + "".join("\\" + m for m in _MARKS) + "]+"
    return _tokens(F.lower(F.regexp_replace(text, rf"(?<!\S){marks}|{marks}(?!\S)", "")))


def _slots(text: Column, start: Column, width: int) -> Column:
    """``(k, value, bound)`` of the placeholders in the run that begins at ``start``.

    Capitalised words that stand only at the beginning of sentences may be names or not;
    they aren't ``bound`` to stand for the same word throughout.
    """
    def held(parts: Column) -> Column:
        def slot(w: Column, k: Column) -> Column:
            value = F.get(parts["values"], start + k)
            bound = F.get(parts["inside"], start + k).isin(NUMBER, NAME, UNIT) | F.array_contains(parts["names"], value)
            return F.when(w.isin(NUMBER, NAME, UNIT), F.struct(k.alias("k"), value.alias("value"), bound.alias("bound")))

        return F.filter(F.transform(F.slice(parts["words"], start + 1, width), slot), lambda v: v.isNotNull())

    def named(parts: Column) -> Column:
        names = F.filter(parts["values"], lambda v, i: F.get(parts["inside"], i) == NAME)
        return let(F.struct(parts["words"].alias("words"), parts["inside"].alias("inside"), parts["values"].alias("values"), names.alias("names")), held)

    return let(F.struct(_tokens(template(text, _ANYWHERE)).alias("words"), _tokens(template(text)).alias("inside"), _values(text).alias("values")), named)


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", width: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items they contain.

    A document contains an item if it has at least ``share`` of the item's distinct
    template windows and the placeholders agree: each number, name or unit of the item
    stands for one in the document throughout, and the other way round.  Where windows
    occur several times, it is enough that they agree in one place.  Returns
    ``(id, item, matched, n_windows, same_values)``, one row per pair; ``same_values``
    is false for questions with other values.  Null and blank texts, and rows with a
    null id, are in no pair; repeated rows count once.

    Windows of documents meet those of the benchmark in one hash join, which ships the
    benchmark to the documents as long as Spark finds it small.  Values are looked up
    only in documents that have enough windows of an item with placeholders; those pairs
    are shipped to the texts likewise.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    wanted = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    items = cut(wanted.select("item", "text", F.explode(template_windows(F.col("text"), width)).alias("w"))
                .select("item", "w.*", _slots(F.col("text"), F.col("w.at"), width).alias("slots")))
    sizes = items.groupBy(F.col("item").alias("sized")).agg(
        F.count_distinct("run").alias("n_windows"), F.max(F.size("slots") > 0).alias("open"))
    runs = texts.select("doc", "version", F.explode(window_hashes(F.col("text"), width)).alias("hash"))
    met = runs.join(items.select("item", "hash", "run").distinct(), "hash").groupBy("doc", "version", "item", "run").agg(F.lit(1).alias("one"))
    pairs = stored(met.groupBy("doc", "version", "item").agg(F.count("*").alias("matched"))
                   .join(sizes, F.col("item") == F.col("sized")).where(F.col("matched") >= share * F.col("n_windows")))
    exact = pairs.where(~F.col("open")).withColumn("same_values", F.lit(True))
    places = with_known_size(items.groupBy("item", "at", "run", "slots").agg(F.collect_set("hash").alias("hashes"))
                             .groupBy("item").agg(F.collect_list(F.struct("at", "run", "hashes", "slots")).alias("places")))
    filled = _with_equal_slots(pairs.where("open").join(texts, ["doc", "version"]).join(places, "item"), width, share)
    return (exact.select(*filled.columns).union(filled).groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max("matched").alias("matched"), F.max("n_windows").alias("n_windows"), F.max("same_values").alias("same_values")))


def _with_equal_slots(pairs: DataFrame, width: int, share: float) -> DataFrame:
    """The pairs whose placeholders map one to one, and whether all values are equal.

    A copy keeps its distance from the item's places.  So for each distance at which a
    window occurs, every window is read where it lies closest to that distance.  The
    values have to agree in all windows, or in those near by if they are enough.
    """
    hits = let(F.flatten(F.transform("places", lambda w: w["hashes"])), lambda wanted: F.filter(
        template_windows(F.col("text"), width), lambda h: F.array_contains(wanted, h["hash"])))
    met = let(hits, lambda found: F.filter(F.transform("places", lambda w: F.struct(
        w["at"].alias("at"), w["run"].alias("run"), w["slots"].alias("slots"), F.array_distinct(F.transform(
            F.filter(found, lambda h: F.array_contains(w["hashes"], h["hash"])), lambda h: h["at"] - w["at"])).alias("shifts"))),
        lambda w: F.size(w["shifts"]) > 0))

    def readings(parts: Column) -> Column:
        def placed(shift: Column) -> Column:
            def closest(w: Column) -> Column:
                best = F.array_min(F.transform(w["shifts"], lambda s: F.struct(F.abs(s - shift).alias("away"), s.alias("shift"))))
                return let(best, lambda b: F.struct(w["run"].alias("run"), b["away"].alias("away"), F.transform(w["slots"], lambda v: F.struct(
                    v["bound"].alias("bound"), v["value"].alias("item"), F.get(parts["values"], w["at"] + b["shift"] + v["k"]).alias("doc"))).alias("slots")))

            return let(F.transform(parts["met"], closest), lambda all_: F.array(all_, F.filter(all_, lambda w: w["away"] <= F.size("places"))))

        enough = F.flatten(F.transform(F.array_distinct(F.flatten(F.transform(parts["met"], lambda w: w["shifts"]))), placed))
        return F.filter(F.transform(enough, lambda ws: F.when(
            F.size(F.array_distinct(F.transform(ws, lambda w: w["run"]))) >= share * F.col("n_windows"),
            _agreement(F.array_distinct(F.flatten(F.transform(ws, lambda w: w["slots"])))))), lambda same: same.isNotNull())

    found = pairs.select("doc", "item", "matched", "n_windows", let(
        F.struct(met.alias("met"), _values(F.col("text")).alias("values")), readings).alias("same"))
    return found.where(F.size("same") > 0).select("doc", "item", "matched", "n_windows", F.array_max("same").alias("same_values"))


def _agreement(slots: Column) -> Column:
    """Whether all values are equal; null if the bound ones don't map one to one."""
    def judged(pairs: Column) -> Column:
        def apart(side: str) -> Column:
            return let(F.filter(pairs, lambda s: s["bound"]), lambda b: F.size(F.array_distinct(F.transform(b, lambda s: s[side]))) == F.size(b))

        return F.when(apart("item") & apart("doc"), F.forall(pairs, lambda s: s["item"] == s["doc"]))

    return let(slots, judged)
