"""Format conversations as training windows that fit a token budget.

A turn is written ``<turn role>text</turn>`` and a newline.  Inside roles and texts the
characters ``\\``, ``<`` and ``>`` are written ``\\b``, ``\\l`` and ``\\g``, so no text can
imitate the template and every text can be read back.

Prefix sums of turn tokens place every turn in a stretch of the conversation.  A window
holds the turns that lie wholly in one stretch; a turn across a border has a window of
its own.  Later windows start with the system turn and up to two earlier turns as
context.  Only assistant texts that are new in a window are targets, so each is learned
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Estimated tokens of a window, and the most that repeated turns may take of it.
BUDGET, HISTORY = 2048, 256
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _turn(tokens: Column, repeated: Column) -> Column:
    return F.struct(F.col("place"), F.col("role"), F.col("text"), tokens.alias("tokens"),
                    repeated.alias("repeated"))


def _written(turns: Column) -> Column:
    """The formatted turns and their target spans (start, end; characters from 0)."""
    def add(state: Column, turn: Column) -> Column:
        head = F.concat(F.lit("<turn "), escaped(turn["role"]), F.lit(">"))
        body = escaped(turn["text"])
        start = state["length"] + F.char_length(head)
        end = start + F.char_length(body)
        target = ~turn["repeated"] & (turn["role"] == TARGET_ROLE)
        return F.struct(
            F.concat(state["parts"], F.array(F.concat(head, body, F.lit("</turn>\n")))).alias("parts"),
            (end + len("</turn>\n")).alias("length"),
            F.concat(state["loss"], F.when(target, F.array(F.struct(start.alias("start"), end.alias("end"))))
                     .otherwise(F.array())).alias("loss"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("length"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return F.aggregate(turns, start, add)


def training_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text).

    Columns: conv_id, start (tokens of the conversation before the window), n_repeated
    (turns that it repeats), formatted and loss (target spans in formatted).

    Turns are ordered by turn, then role and text; null turns come first and repeated
    rows all stay.  Null roles and texts count as empty.  Rows without a conv_id form one
    conversation.  A turn longer than the budget is one window, whole.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # A token is about four bytes; a turn's marks take a few more.
    tokens = F.ceil(F.octet_length("text") / 4) + 4
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("tokens", tokens)
             .withColumn("place", F.row_number().over(order))
             .withColumn("end", F.sum("tokens").over(so_far))
             .withColumn("start", F.col("end") - F.col("tokens")))
    repeated = _turn(F.col("tokens"), F.lit(True))
    opening = (F.col("place") == 1) & (F.col("role") == SYSTEM_ROLE)
    turns = turns.withColumn("system", F.first(F.when(opening, repeated)).over(so_far))
    stretch = F.greatest(F.lit(budget - history) - F.coalesce(F.col("system.tokens"), F.lit(0)),
                         F.lit(budget // 4))
    part = F.floor(F.col("start") / stretch)
    turns = turns.withColumn("window", F.struct(part, F.col("end") > (part + 1) * stretch))

    one, two = F.lag(repeated, 1).over(order), F.lag(repeated, 2).over(order)
    fits = one["tokens"] <= history
    context = F.filter(F.array(
        F.when(F.col("place") > 1, F.col("system")),
        F.when(fits & (two["tokens"] + one["tokens"] <= history), two), F.when(fits, one)),
        lambda turn: turn.isNotNull())
    # The system turn may also be among the last two.
    context = F.when(F.col("system").isNull(), context).otherwise(F.array_distinct(context))
    first = ~F.col("window").eqNullSafe(F.lag("window").over(order))
    turns = turns.withColumn("context", F.when(first & (F.col("place") > 1), context)).withColumn("first", first)

    # A window that a longer turn interrupts goes on as another window.
    own = turns.withColumn("run", F.sum(F.col("first").cast("int")).over(so_far))
    windows = own.groupBy("conv_id", "run").agg(
        F.min("start").alias("start"), F.max_by("context", F.col("first")).alias("context"),
        F.array_sort(F.collect_list(_turn(F.col("tokens"), F.lit(False)))).alias("turns"))
    context = F.coalesce("context", F.array())
    return (windows.withColumn("written", _written(F.concat(context, "turns")))
            .select("conv_id", "start", F.size(context).alias("n_repeated"),
                    F.array_join("written.parts", "").alias("formatted"),
                    F.col("written.loss").alias("loss")))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted ``windows``.

    Columns: conv_id, n_turns, turns_sha256 (role and text of every turn, each followed by
    a newline), loss_chars and loss_sha256 (all target text), formatted_chars.
    """
    marks = F.split("formatted", "</turn>\n")
    turns = F.slice(marks, F.col("n_repeated") + 1, F.size(marks) - 1 - F.col("n_repeated"))
    plain = F.transform(turns, lambda t: F.concat(
        unescaped(F.substring(F.substring_index(t, ">", 1), len("<turn ") + 1, 1 << 30)), F.lit("\n"),
        unescaped(F.substring(t, F.instr(t, ">") + 1, F.lit(1 << 30))), F.lit("\n")))
    target = F.array_join(F.transform("loss", lambda span: unescaped(
        F.substring("formatted", span["start"] + 1, span["end"] - span["start"]))), "")
    ordered = F.array_sort(F.collect_list(F.struct(
        "start", F.array_join(plain, "").alias("turns"), target.alias("target"))))
    joined = windows.withColumn("n", F.size(turns)).groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), ordered.alias("w"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    loss = F.array_join("w.target", "")
    return joined.select("conv_id", F.col("n_turns").cast("long").alias("n_turns"),
                         F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                         F.char_length(loss).cast("long").alias("loss_chars"),
                         F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
