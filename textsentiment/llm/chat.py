"""Format conversations as training windows of a bounded number of tokens.

Running sums of the turns' tokens place each turn in a window. Windows begin and end at turns, and
each takes as many new turns as fit. An opening system turn is part of every window, and a later
window leaves room for some history: it repeats the turns before its new ones until it is full.
Each assistant turn is a target in one window only; repeats are masked.

A turn is written `<turn:role>text</turn>`. Inside roles and texts `&`, `<` and `>` become
`&amp;`, `&lt;` and `&gt;`, so no text can hold a marker, and the texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 4096
HISTORY_TOKENS = 512
MARKER_TOKENS = 8
BLOCK_TURNS = 64
# The history of a window reaches back over so many earlier ones. As two neighbouring windows
# have too many new turns for one, it is full by then.
EARLIER_WINDOWS = 3

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escaped(text: Column) -> Column:
    for plain, coded in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescaped(text: Column) -> Column:
    for plain, coded in reversed(_ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: one for every four bytes, and its markers."""
    return F.ceil(F.octet_length(text) / 4) + MARKER_TOKENS


def placed_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and the tokens before them.

    A long conversation is summed in blocks of turn numbers, then over its blocks, so it does
    not pass through one task.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("talk"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).alias("block"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", turn_tokens(F.col("text")))
    inside = Window.partitionBy("talk", "block").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("talk").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = turns.groupBy("talk", "block").agg(
        F.count("*").alias("n"), F.sum("tokens").alias("sum")).select(
        "talk", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"))
    return turns.withColumn("n", F.count("*").over(inside)).withColumn(
        "sum", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(
        blocks, ["talk", "block"]).select(
        "talk", "conv_id", "role", "text", "tokens",
        (F.col("turns_before") + F.col("n")).alias("place"),
        (F.col("sum_before") + F.col("sum")).alias("before"))


def _is_opening() -> Column:
    return (F.col("place") == 0) & (F.col("role") == "system")


def window_places(turns: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """The places of the turns that each window may hold: talk, window, place, first (place of
    its first new turn), start (tokens before that turn), room (tokens left for history).

    Where a window begins depends on the one before, so a conversation's token counts, but not
    its texts, are gone through in one row.
    """
    # Blocks first, so that a long conversation sends few rows to one task.
    talks = turns.groupBy("talk", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "before", "tokens"))).alias("turns"),
        F.max(F.when(_is_opening(), F.col("tokens"))).alias("opening")).groupBy("talk").agg(
        F.flatten(F.sort_array(F.collect_list("turns"))).alias("turns"),
        F.coalesce(F.max("opening"), F.lit(0)).alias("opening"))
    free = F.lit(window_tokens) - F.col("opening")
    later = free - F.least(F.lit(history_tokens), F.floor(free / 2))

    def add(starts: Column, turn: Column) -> Column:
        start = F.element_at(starts, -1)["start"]
        most = F.when(F.size(starts) == 1, F.lit(window_tokens)).otherwise(later)
        begins = (turn["before"] > F.greatest(start, F.col("opening"))) & (
            turn["before"] + turn["tokens"] - start > most)
        return F.when(begins, F.array_append(starts, F.struct(
            turn["place"].alias("first"), turn["before"].alias("start")))).otherwise(starts)

    zero = F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("start"))).cast(
        "array<struct<first:bigint,start:bigint>>")
    last = F.element_at("turns", -1)
    end = F.struct((last["place"] + 1).alias("first"), (last["before"] + last["tokens"])
                   .alias("start"))
    bounds = talks.select("talk", free.alias("free"), F.array_append(
        F.aggregate("turns", zero, add), end).alias("bounds"))
    spans = bounds.select("talk", "free", "bounds", F.explode(F.sequence(
        F.lit(0), F.size("bounds") - 2)).alias("window"))
    own, following = F.get("bounds", F.col("window")), F.get("bounds", F.col("window") + 1)
    earliest = F.get("bounds", F.greatest(F.col("window") - EARLIER_WINDOWS, F.lit(0)))
    return spans.select(
        "talk", "window", own["first"].alias("first"), own["start"].alias("start"),
        (F.col("free") - following["start"] + own["start"]).alias("room"),
        F.explode(F.array_union(F.array(F.lit(0).cast("long")), F.sequence(
            earliest["first"], following["first"] - 1))).alias("place"))


def format_conversations(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                         history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row for each window.

    talk (the conversation's id as text, '' for a null id), conv_id, window (from 0), text,
    n_repeated (how many of its first turns are repeats), loss (start from 0 and length in
    characters of each target in the text), tokens (estimate).

    `conversations` needs conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by turn, null turns first, then by role and text, and repeated rows are turns of
    their own. Null roles and texts are empty. A conversation that fits in
    `window_tokens` is one window. Later windows keep `history_tokens` free for history, or half
    of what the opening leaves if that is less. A window stays within `window_tokens` unless one
    new turn and the opening are longer; a turn is never cut. An empty table gives no rows.
    """
    turns = placed_turns(conversations)
    history = F.col("start") - F.col("before") <= F.col("room")
    dealt = turns.join(window_places(turns, window_tokens, history_tokens), ["talk", "place"]).where(
        (F.col("place") >= F.col("first")) | _is_opening() | history).withColumn(
        "repeated", F.col("place") < F.col("first"))
    turn = F.struct("place", "role", "text", "repeated", "tokens")
    grouped = dealt.groupBy("talk", "conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("tokens").alias("tokens"), F.sum(F.col("repeated").cast("int")).alias("n_repeated"))
    written = grouped.withColumn(
        "parts", F.transform("turns", lambda t: F.struct(
            F.concat(F.lit("<turn:"), escaped(t["role"]), F.lit(">")).alias("open"),
            escaped(t["text"]).alias("text"),
            ((t["role"] == "assistant") & ~t["repeated"]).alias("loss"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("loss"))

    def add(state: Column, part: Column) -> Column:
        begin, length = state["at"] + F.length(part["open"]), F.length(part["text"])
        span = F.struct(begin.alias("start"), length.alias("length"))
        return F.struct((begin + length + len("</turn>")).alias("at"), F.when(
            part["loss"], F.array_append(state["loss"], span)).otherwise(state["loss"])
            .alias("loss"))

    return written.select(
        "talk", "conv_id", "window", F.array_join(F.transform("parts", lambda part: F.concat(
            part["open"], part["text"], F.lit("</turn>"))), "").alias("text"), "n_repeated",
        F.aggregate("parts", start, add)["loss"].alias("loss"), "tokens")


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, from its formatted windows alone.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end of every turn), loss_chars
    and loss_sha256 (all text under the loss mask, unescaped), formatted_chars.
    """
    turns = F.expr("slice(split(text, '</turn>'), n_repeated + 1, "
                   "size(split(text, '</turn>')) - 1 - n_repeated)")
    plain = F.transform(turns, lambda turn: F.concat(
        unescaped(F.regexp_extract(turn, "^<turn:([^>]*)>", 1)), F.lit("\n"),
        unescaped(F.regexp_replace(turn, "^<turn:[^>]*>", "")), F.lit("\n")))
    loss = F.transform("loss", lambda span: unescaped(
        F.substring(F.col("text"), span["start"] + 1, span["length"])))
    parts = windows.select(
        "talk", "conv_id", F.struct("window", F.array_join(plain, "").alias("turns"),
                                    F.array_join(loss, "").alias("loss")).alias("part"),
        F.size(plain).cast("long").alias("n"), F.length("text").cast("long").alias("chars"))
    # A digest needs the conversation's text in one place.
    whole = parts.groupBy("talk", "conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"))
    spoken, target = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length(target).cast("long").alias("loss_chars"),
                        F.sha2(target, 256).alias("loss_sha256"), "formatted_chars")
