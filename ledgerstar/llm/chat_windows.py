"""Chat formatting in budgeted windows, with DataFrame functions only.

A conversation becomes one or more training texts. Running sums of turn
tokens cut it between turns; each window repeats the system turn and a little
of the turns before it, and only assistant texts that are new in a window are
under its loss mask, so every assistant text is learned once.

Turns are written ``<|im_start|>role\\ntext<|im_end|>\\n``. A ``<|`` inside a
role or text is written ``<\\|`` (and ``<\\|`` as ``<\\\\|``, and so on), which
reading undoes, so texts can't forge a turn.

Null roles and texts count as empty, null turn numbers come first, rows with
equal turn numbers are ordered by role and text, and repeated rows stay. An
empty table gives an empty result; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def token_count(text: Column) -> Column:
    """A cheap count that byte-level tokenizers stay below in ordinary text of any script: one token for
    every three plain Latin letters begun, and one for every other byte, single spaces aside.
    ``F.octet_length`` is a bound that no such tokenizer passes."""
    rest = F.octet_length(F.regexp_replace(text, r"[A-Za-z]+| (?! )", ""))
    return (F.regexp_count(text, F.lit("[A-Za-z]{1,3}")) + rest).cast("long")


def chat_windows(turns: DataFrame, budget: int = 2048, history_turns: int = 2, history_budget: int = 256,
                 count: Callable[[Column], Column] = token_count) -> DataFrame:
    """``turns``: (conv_id, turn, role, text). Returns one row per window: conv_id, window_no
    (place of its first new turn), text, n_context (leading turns repeated from before), tokens,
    and loss_spans (start and length, in characters, of each text to learn).

    ``count`` gives the tokens of a text. New turns fill at most half of what the budget leaves beyond
    the system turn and the history, plus the turn that crosses it; a turn larger than that half stands
    alone and is kept whole. Earlier turns are repeated only as far as the budget holds them too, so a
    window passes its budget only where the system turn and a single new turn do.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    made = F.struct(
        F.col("place"), (count(F.col("text")) + 6).alias("tokens"), (F.col("role") == "assistant").alias("learn"),
        F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"))
    said = (said.withColumn("place", F.row_number().over(order))
                .withColumn("made", made)
                .withColumn("opening", F.first(F.when(F.col("role") == "system", F.col("made"))).over(upto))
                .withColumn("half", F.greatest(F.lit(1), F.floor(
                    (F.lit(int(budget) - int(history_budget)) - F.coalesce("opening.tokens", F.lit(0))) / 2)))
                .withColumn("large", F.col("made.tokens") > F.col("half"))
                .withColumn("cut", F.col("large") | F.coalesce(F.lag("large").over(order), F.lit(False)))
                .withColumn("part", F.sum(F.col("cut").cast("int")).over(upto))
                .withColumn("before", F.sum("made.tokens").over(upto) - F.col("made.tokens"))
                .withColumn("recent", F.array(*[F.lag("made", i).over(order) for i in range(1, history_turns + 1)])
                            if history_turns else F.slice(F.array("made"), 1, 0)))
    in_part = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    said = said.withColumn("span", F.floor((F.col("before") - F.min("before").over(in_part)) / F.col("half")))
    windows = (said.groupBy("conv_id", "part", "span")
                   .agg(F.sort_array(F.collect_list("made")).alias("fresh"),
                        F.min_by(F.struct("opening", "recent"), "place").alias("past"))
                   .withColumn("opening", F.expr(
                       "filter(array(past.opening), t -> t is not null and t.place < fresh[0].place)"))
                   .withColumn("room", F.expr(f"""least({int(history_budget)}, {int(budget)}
                       - aggregate(concat(opening, fresh), 0L, (n, t) -> n + t.tokens))""")))
    # The turns just before the window, as many as the history budget holds, without the system turn.
    windows = windows.withColumn("context", F.expr("""
        concat(opening, reverse(filter(past.recent, (t, i) -> t is not null
            and not exists(opening, o -> o.place = t.place)
            and aggregate(slice(past.recent, 1, i + 1), 0L, (n, x) -> n + x.tokens) <= room)))"""))
    written = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    windows = windows.withColumn("lead", written("context")).withColumn("news", written("fresh"))
    spans = F.expr(f"""
        aggregate(fresh, struct(length(lead) as at, cast(array() as array<struct<start:int,length:int>>) as spans),
            (acc, t) -> struct(
                acc.at + length(t.head) + length(t.body) + {len(END)} as at,
                if(t.learn, concat(acc.spans, array(struct(acc.at + length(t.head) as start, length(t.body) as length))),
                   acc.spans) as spans),
            acc -> acc.spans)""")
    tokens = F.expr("aggregate(concat(context, fresh), 0L, (n, t) -> n + t.tokens)")
    return windows.select("conv_id", F.col("fresh")[0]["place"].alias("window_no"),
                          F.concat("lead", "news").alias("text"), F.size("context").alias("n_context"),
                          tokens.alias("tokens"), spans.alias("loss_spans"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows: one row per conversation with its turns
    (role, text), each once and in order, and ``learned``, the texts under the loss masks."""
    turns = F.transform(
        F.slice(F.split(F.substring("text", 1, 1 << 30), r"<\|im_end\|>\n", -1), F.col("n_context") + 1, 1 << 30),
        lambda s: F.struct(
            unescape(F.replace(F.substring(F.substring_index(s, "\n", 1), len(START) + 1, 1 << 30),
                               F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescape(s.substr(F.locate("\n", s) + 1, F.length(s))).alias("text")))
    learned = F.transform("loss_spans", lambda p: unescape(F.col("text").substr(p["start"] + 1, p["length"])))
    # Splitting leaves an empty piece after the last turn.
    part = F.struct("window_no", F.expr("slice(turns, 1, size(turns) - 1)").alias("turns"), "learned",
                    F.length("text").cast("long").alias("chars"))
    return (windows.withColumn("turns", turns).withColumn("learned", learned)
                   .groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
                   .select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learned").alias("learned"),
                           F.size("parts").alias("n_windows"),
                           F.expr("aggregate(parts.chars, 0L, (n, c) -> n + c)").alias("formatted_chars")))


def chat_digest(turns: DataFrame, **settings) -> DataFrame:
    """Format conversations, read them back, and return per conversation its turn count and
    digests of all turns and of all text learned, to compare with the source."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_conversations(chat_windows(turns, **settings)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")
