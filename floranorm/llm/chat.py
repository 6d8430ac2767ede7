"""Chat transcripts as single training texts, with a round trip through their grammar.

A conversation is written as one text in which control strings mark the turns:

    <|im_start|>user
    question<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

The text is read back by that grammar. If the turns found differ from those written, or a
message holds any control string, the messages are escaped and the text is written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Strings that chat models read as control tokens; none of them may stand in a message.
CONTROL_STRINGS = (
    START,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

#: A control string, also if backslashes already stand after its first character.
_CONTROL = "([<\\[])(\\\\*)(" + "|".join("\\Q" + c[1:] + "\\E" for c in CONTROL_STRINGS) + ")"
_ESCAPED = _CONTROL.replace("(\\\\*)", "\\\\(\\\\*)")
_TURN = "(?s)\\Q" + START + "\\E([^\n]*)\n(.*?)\\Q" + END + "\\E\n"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string: ``<\\s>`` for ``<s>``.

    One that is already written so gets one more, which makes the escape reversible.
    """
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit("$1\\\\$2$3"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def _header(role: Column) -> Column:
    """A role as one line without control strings (percent signs for what it must not hold)."""
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _role(header: Column) -> Column:
    for char, code in (("[", "%5B"), ("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        header = F.replace(header, F.lit(code), F.lit(char))
    return header


def write_turn(role: Column, text: Column) -> Column:
    """One turn in the grammar."""
    return F.concat(F.lit(START), _header(role), F.lit("\n"), text, F.lit(END + "\n"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text as ``array<struct<role, text>>``, unescaped, in order."""
    turns = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))
    return F.transform(
        turns,
        lambda turn: F.struct(
            _role(F.regexp_extract(turn, _TURN, 1)).alias("role"),
            unescape(F.regexp_extract(turn, _TURN, 2)).alias("text"),
        ),
    )


def format_conversations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """``(conv_id, formatted, loss_spans, escaped)``, one row per conversation.

    Turns are ordered by number, then role, then text; null numbers come first, and repeated rows
    are turns of their own. Null roles and texts become empty. ``loss_spans`` has start and
    length, in code points of ``formatted``, of every message of ``trained_role``. ``escaped`` tells
    whether messages had to be escaped. Messages without an id form one conversation. A text
    that does not read back as it was written, even escaped, ends the job with an error.
    """
    turns = messages.select(
        messages[conversation].alias("conv_id"),
        messages[turn].alias("turn"),
        F.coalesce(messages[role].cast("string"), F.lit("")).alias("role"),
        F.coalesce(messages[text], F.lit("")).alias("text"),
    ).withColumn("safe", escape(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Where each message begins: behind all earlier turns and its own header.
    header = F.length(write_turn(F.col("role"), F.lit(""))) - len(END + "\n")
    placed = turns.withColumn("n", F.row_number().over(order)).withColumn(
        "start",
        F.coalesce(F.sum(F.length(write_turn(F.col("role"), F.col("safe")))).over(before), F.lit(0)) + header,
    )
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "role", "text", "safe", "start"))).alias("turns")
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == trained_role),
        lambda t: F.struct(t["start"].cast("bigint").alias("start"), F.length(t["safe"]).cast("bigint").alias("length")),
    )
    plain = F.array_join(F.transform("turns", lambda t: write_turn(t["role"], t["text"])), "")
    safe = F.array_join(F.transform("turns", lambda t: write_turn(t["role"], t["safe"])), "")
    return (
        whole.select("conv_id", source.alias("source"), spans.alias("loss_spans"), plain.alias("plain"), safe.alias("safe"))
        .withColumn("escaped", (F.col("plain") != F.col("safe")) | (read_turns(F.col("plain")) != F.col("source")))
        .withColumn("formatted", F.when(F.col("escaped"), F.col("safe")).otherwise(F.col("plain")))
        .withColumn(
            "formatted",
            F.when(read_turns(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
                F.raise_error(F.lit("a formatted conversation does not read back as it was written"))
            ),
        )
        .select("conv_id", "formatted", "loss_spans", "escaped")
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined without anything between."""
    parts = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int"))))
    return F.array_join(parts, "")
