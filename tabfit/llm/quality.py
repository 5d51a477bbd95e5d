"""Quality rules: a table of thresholds compiled into one Spark projection.

Every document is measured by built-in column functions only (no shuffle, no
user function), and each rule compares one measure with its bounds.

Defined results: a null text counts as empty; an empty text has zero words
and fails; repeated rows are measured each on their own; an empty table gives
an empty table. The result column replaces an input column of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.columns import WORD_BREAKS, nested, quoted, split_words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORD_LANGS = ("en", "fr", "de", "es")
STOP_WORDS = """
the be to of and that have with a in is it for on was as are this from by at or an he
le la les de des du un une et que qui en est pour dans il elle on au
der die das und ein eine ist von den zu mit sich des auf im in dem nicht auch
el la los las de del que y en un una es por con se no lo su para al
""".split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high`` (both inclusive)."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
    Rule("mean_word_chars", low=3, high=10),
    Rule("symbol_ratio", high=0.1),
    Rule("exclamation_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.05),
    Rule("dup_line_ratio", high=0.35),
)


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows of three that occur at least twice.

    ``windows`` holds a hash per word position. Sorting (hash, position)
    pairs brings repeats together, so the cost stays n log n however often a
    text repeats itself.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.transform(F.array(pairs), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda p, j: F.coalesce(F.get(s, j - 1)["h"] == p["h"], F.lit(False))
                 | F.coalesce(F.get(s, j + 1)["h"] == p["h"], F.lit(False))),
        lambda p: p["i"])))
    covered = F.transform(starts, lambda at: F.aggregate(
        F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, covered[0]).otherwise(F.lit(0).cast("long"))


def measure_quality(df: DataFrame, text: str = "text", out: str = "quality",
                    rules: tuple[Rule, ...] = RULES, lang: str | None = None) -> DataFrame:
    """``df`` with a struct column ``out``: the measures of each text, the
    names of the measures whose rule it breaks (``broken``) and whether it is
    ``kept``, that is, breaks none. Texts whose column ``lang`` names a language
    without stop words here can't break the stop-word rule."""
    s = df.select(nested(df), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    s = s.select("row", "text", split_words(F.col("text")).alias("words"),
                 F.filter(F.split("text", "\n"),
                          lambda x: x.rlike(f"[^{WORD_BREAKS}]")).alias("lines"))
    w = F.col("words")
    # The last two positions hash one or two words, which no full window equals.
    s = s.select(
        "row", "words", "lines",
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))).alias("windows"),
        F.regexp_extract_all("text", F.lit(f"[{SYMBOLS}!]"), F.lit(0)).alias("marks"))
    stop = sorted({v for x in STOP_WORDS for v in (x, x.capitalize())})
    s = s.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.size(F.array_remove("marks", "!")).cast("long").alias("n_symbols"),
        F.size(F.filter("marks", lambda m: m == "!")).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(w, lambda x: x.isin(stop))).cast("long").alias("n_stop_words"),
        _repeat_words(F.col("windows")).alias("n_repeat_words"))
    counts = s.columns[1:]
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "exclamation_ratio": F.col("n_exclamations") / per_word,
        "stop_word_ratio": F.col("n_stop_words") / per_word,
        "repeat_word_ratio": F.col("n_repeat_words") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    s = s.select("row", *counts, *[v.alias(k) for k, v in ratios.items()])
    listed = F.lit(True)
    if lang is not None:
        code = F.split_part(F.lower(F.col("row")[lang]), F.lit("-"), F.lit(1))
        listed = F.coalesce(code.isin("", *STOP_WORD_LANGS), F.lit(True))
    broken = F.array_compact(F.array(*[F.when(_breaks(r, listed), F.lit(r.measure)) for r in rules]))
    s = s.select("row", F.struct(*counts, *ratios, broken.alias("broken"),
                                 (~_any(rules, listed)).alias("kept")).alias("measured"))
    keep = [F.col("row")[c].alias(c) for c in df.columns if c != out]
    return s.select(*keep, F.col("measured").alias(out))


def keep_good_quality(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                      lang: str | None = None) -> DataFrame:
    """The rows of ``df`` whose text breaks no rule.

    The verdict passes through a generator: a plain filter would be pushed
    below the projections and repeat their expressions many times over.
    """
    language = [] if lang is None else [F.col(quoted(lang)).alias("lang")]
    rows = measure_quality(df.select(nested(df), F.col(quoted(text)).alias("text"), *language), rules=rules,
                           lang="lang" if language else None)
    kept = F.explode_outer(F.when(F.col("quality.kept"), F.array("row"))).alias("row")
    return rows.select(kept).where(F.col("row").isNotNull()).select("row.*")


def _breaks(rule: Rule, listed: Column) -> Column:
    value, broken = F.col(rule.measure), F.lit(False)
    if rule.low is not None:
        broken = broken | (value < rule.low)
    if rule.high is not None:
        broken = broken | (value > rule.high)
    return broken & listed if rule.measure == "stop_word_ratio" else broken


def _any(rules: tuple[Rule, ...], listed: Column) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | _breaks(rule, listed)
    return out
