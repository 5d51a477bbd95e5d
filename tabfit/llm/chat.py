"""Conversations as training windows with a loss mask.

Every turn becomes ``### role: text</turn>`` and a line feed. A backslash goes
before each backslash, ``#`` and ``/`` of a text (and ``:`` of a role), so
control strings inside texts never read as markers and ``read_turns`` gets
the exact texts back.

Conversations longer than the token budget are cut between turns. Prefix sums
of the turns' tokens place each turn in a span; a window is the system turn,
the last turns of the span before (limited history), then its own span. Each
assistant text is a target in its own window only: repeats are masked.

Defined results: null texts and roles count as empty; turns with equal numbers
are ordered by role and text, and repeated rows are separate turns; rows with
a null conversation id form one conversation; a turn that exceeds the budget
together with the system turn gets a window of its own, uncut and without
history, and only such windows exceed the budget; an empty table gives an empty
table. Columns other than the four named ones are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.columns import quoted, split_words

END = "</turn>\n"


def _escape(text: Column, chars: str) -> Column:
    return F.regexp_replace(text, f"([{chars}])", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def count_words(text: Column) -> Column:
    return F.size(split_words(text))


def chat_windows(turns: DataFrame, budget: int = 1024, history_turns: int = 2,
                 conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 count_tokens: Callable[[Column], Column] = count_words) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text``,
    ``n_tokens``, ``n_repeated`` (leading turns that an earlier window has
    already) and ``loss``, the places (``start`` from 0, ``length``, in
    characters) of the text to learn."""
    def content(name: str) -> Column:
        return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))

    t = turns.select(F.col(quoted(conv)).alias("conv_id"), F.col(quoted(turn)).alias("turn"),
                     content(role).alias("role"), content(text).alias("text"))
    t = t.withColumn("tokens", count_tokens(F.col("text")).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("at", F.row_number().over(order))
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    t = t.withColumn("system_tokens", F.first(F.when(is_system, F.col("tokens")).otherwise(0)).over(running))

    # New turns get what the system turn and the history leave. Short turns
    # (up to a quarter of that) share spans of at most three quarters plus one
    # turn; each longer one has a span of its own.
    room = F.greatest(F.lit(budget) * 3 / 4 - F.col("system_tokens"), F.lit(budget / 4))
    is_long = (F.col("tokens") > room / 4).cast("int")
    t = t.select("*", room.alias("room"), is_long.alias("is_long"),
                 (F.sum("tokens").over(running) - F.col("tokens")).alias("before"),
                 (F.sum(is_long).over(running) - is_long).alias("longs"))
    t = t.withColumn("cell", F.floor(F.col("before") / (F.col("room") * 3 / 4)))
    t = t.withColumn("run", F.col("longs") * 2 + F.col("is_long"))
    t = t.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("cell", "run")) - 1)

    # The last turns of a span return in the next window while they fit.
    back = Window.partitionBy("conv_id", "window").orderBy(F.desc("at"))
    t = t.withColumn("from_end", F.row_number().over(back)).withColumn(
        "tail", F.sum("tokens").over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    repeats = ((F.col("from_end") <= history_turns) & (F.col("tail") <= budget / 4)
               & ~((F.col("at") == 1) & (F.col("role") == "system")))
    head = F.concat(F.lit("### "), _escape(F.col("role"), r"\\#/:"), F.lit(": "))
    body = _escape(F.col("text"), r"\\#/")
    t = t.select("conv_id", "at", "tokens", "tail", "system_tokens", head.alias("head"), body.alias("body"),
                 (F.col("role") == "assistant").alias("target"),
                 F.when(repeats, F.array("window", F.col("window") + 1)).otherwise(F.array("window")).alias("windows"))
    t = t.select("*", F.posexplode("windows").alias("copy", "to"))
    t = t.select("conv_id", F.col("to").alias("window"), F.struct(
        "at", (F.col("copy") > 0).alias("repeated"), "tokens", "head", "body", "target", "tail", "system_tokens").alias("piece"))
    w = t.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    w = w.where(F.exists("pieces", lambda p: ~p["repeated"]))
    # History goes in only as far as it fits beside the system turn and the new turns.
    w = w.withColumn("new_tokens", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + F.when(p["repeated"], 0).otherwise(p["tokens"])))
    w = w.withColumn("pieces", F.filter("pieces", lambda p: ~p["repeated"] | (
        p["tail"] + p["system_tokens"] + F.col("new_tokens") <= budget)))

    # The system turn leads every later window too.
    first = Window.partitionBy("conv_id").orderBy("window").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lead = F.first(F.filter("pieces", lambda p: (p["at"] == 1) & p["head"].startswith("### system: "))).over(first)
    w = w.withColumn("system", F.when(F.col("window") > 0, lead).otherwise(F.array()))
    w = w.withColumn("pieces", F.concat(F.transform("system", lambda p: F.struct(
        p["at"].alias("at"), F.lit(True).alias("repeated"), p["tokens"].alias("tokens"), p["head"].alias("head"),
        p["body"].alias("body"), p["target"].alias("target"), p["tail"].alias("tail"),
        p["system_tokens"].alias("system_tokens"))), "pieces"))
    size = lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + len(END)
    ends = F.aggregate("pieces", F.array(F.lit(0)), lambda at, p: F.concat(at, F.array(F.element_at(at, -1) + size(p))))
    w = w.withColumn("starts", ends)
    places = F.transform("pieces", lambda p, i: F.struct(
        (F.get("starts", i) + F.char_length(p["head"])).alias("start"), F.char_length(p["body"]).alias("length"),
        (p["target"] & ~p["repeated"]).alias("learn")))
    return w.select(
        "conv_id", "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("n_tokens"),
        F.size(F.filter("pieces", lambda p: p["repeated"])).alias("n_repeated"),
        F.transform(F.filter(places, lambda x: x["learn"]),
                    lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a window's text as an array of (role, text), unescaped."""
    role = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"
    turns = F.filter(F.split(text, END), lambda x: x != "")
    return F.transform(turns, lambda x: F.struct(
        _unescape(F.regexp_extract(x, role, 1)).alias("role"),
        _unescape(F.regexp_extract(x, role, 2)).alias("text")))


def read_targets(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(loss, lambda x: _unescape(F.substring(text, x["start"] + 1, x["length"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text:
    every turn once (``turns_sha256`` of role, line feed, text, line feed)
    and all text under the loss mask."""
    new = F.filter(read_turns(F.col("text")), lambda x, i: i >= F.col("n_repeated"))
    w = windows.select("conv_id", F.struct(
        "window", new.alias("turns"), F.array_join(read_targets(F.col("text"), F.col("loss")), "").alias("learned"),
        F.char_length("text").alias("chars")).alias("w"))
    w = w.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    turns, learned = F.flatten("w.turns"), F.array_join("w.learned", "")
    return w.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda n, c: n + c).alias("formatted_chars"))
