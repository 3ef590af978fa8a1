"""Chat formatting with a round trip through the template's own grammar.

    conversation = { "<|im_start|>" role line-break text "<|im_end|>" line-break }

Inside roles and texts, ``<|`` may not occur: it begins control strings only. Every turn is rendered as it is and parsed
back. Where that doesn't give the same turn again, its content holds something that the grammar reads as control; then
it is escaped and parsed once more. Escaping puts a backslash into every ``<|`` (and one more where there are some),
so it can be undone exactly, whatever the text holds.

All of this is column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_BREAK = "<|br|>"  # a line break inside a role


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def _turn(rendered: Column) -> Column:
    """Role and text of one rendered turn without its end, or null if it isn't one."""
    at = F.instr(rendered, "\n")
    role = F.substring(rendered, F.lit(len(START) + 1), at - len(START) - 1)
    text = F.substring(rendered, at + 1, F.length(rendered))
    fits = rendered.startswith(START) & (at > 0) & ~text.contains("<|")
    return F.when(
        fits, F.struct(unescape(F.replace(role, F.lit(_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))
    )


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, with roles and texts unescaped; null in place of what isn't a turn."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), _turn)


def format_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans`` (start from 0 and length, in characters).

    The spans are the texts of ``learned_role``, still escaped, in order. Turns go by number; equal numbers by role, then
    text, and repeated rows all stay. Null roles and texts are empty; rows without a conversation id form one
    conversation. Other columns are not read. Ends with an error if a conversation can't be restored, which the escape
    rules out.
    """
    said = turns.select(
        F.col(conversation).alias("id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    source = F.array(F.struct("role", "text"))
    plain = _render(F.col("role"), F.col("text"))
    escaped = _render(F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_BREAK)), escape(F.col("text")))
    ready = said.withColumn(
        "piece",
        F.when(parse(plain).eqNullSafe(source), plain)
        .when(parse(escaped).eqNullSafe(source), escaped)
        .otherwise(F.raise_error(F.lit("a turn can't be restored from its formatted text"))),
    )
    order = Window.partitionBy("id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("piece")
    head = F.instr("piece", "\n")
    placed = (
        ready.withColumn("n", F.count(F.lit(1)).over(order))
        .withColumn("start", F.sum(size).over(order) - size)
        .withColumn(
            "span",
            F.when(
                F.col("role") == learned_role,
                F.struct((F.col("start") + head).alias("start"), (size - head - len(END)).cast("long").alias("chars")),
            ),
        )
    )
    whole = placed.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"),
    )
    return whole.select(
        F.col("id").alias(conversation), F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss_spans"
    )


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What formatted conversations hold: number of turns, and digests of the turns and of the text that is learned."""
    turns = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        F.col("loss_spans"),
        lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["chars"].cast("int"))),
    )
    return (
        formatted.withColumn("turns", parse(F.col("formatted")))
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            conversation,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("learned"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
