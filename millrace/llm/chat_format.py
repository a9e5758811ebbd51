"""Chat turns as training text with a loss mask, checked by reading the text back.

A turn is ``<s>[INST] role [/INST]text</s>``. A text that holds one of these
control strings would end its turn early or forge another, so every rendered
turn is reparsed and compared with its source; where they differ, the control
strings inside the turn are escaped, and the result is compared again. A
backslash behind the first character escapes a control string, so ``</s>``
becomes ``<\\/s>``; one more backslash escapes what already looks escaped.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST]", "</s>"
CONTROL = r"(<|\[)(\\*)(/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(/?s>|/?INST\])"
TURN = r"(?s)^<s>\[INST\] (.*?) \[/INST\](.*)$"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), as they were before escaping.

    A turn ends at the first closing string. One that then holds a control
    string outside its frame breaks the grammar and comes back as null.
    """

    def turn(part: Column) -> Column:
        role, text = F.regexp_extract(part, TURN, 1), F.regexp_extract(part, TURN, 2)
        broken = ~part.rlike(TURN) | role.rlike(r"</?s>|\[/?INST\]") | text.rlike(r"</?s>|\[/?INST\]")
        return F.when(~broken, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    # What follows the last closing string is empty.
    parts = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def _reads_back(role: Column, text: Column, source: Column) -> Column:
    return parse(render(role, text)).eqNullSafe(F.array(source))


def format_chats(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), one row per conversation.

    Returns conv_id, formatted, and loss_spans: an array of (start, length) in
    characters of ``formatted``, the texts of the assistant's turns in order.
    Turns follow each other by turn, then role and text where it repeats or is
    null; a null role or text is empty; rows without a conv_id form one
    conversation. Other columns are ignored. A turn that does not read back as
    its source even when escaped fails the job.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.struct("role", "text")
    plain = _reads_back(F.col("role"), F.col("text"), source)
    shown = turns.select("conv_id", "turn", "role", "text", F.when(plain, source).otherwise(F.struct(escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))).alias("shown"))
    identical = _reads_back(F.col("shown.role"), F.col("shown.text"), source)
    checked = F.when(identical, render(F.col("shown.role"), F.col("shown.text"))).otherwise(F.raise_error(F.lit("a turn does not read back as its source")))
    rendered = shown.select(
        "conv_id",
        F.struct(
            "turn", "role", "text",
            checked.alias("rendered"),
            F.length("shown.text").cast("long").alias("length"),
        ).alias("row"),
    )
    rows = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    # The end of each turn in the formatted text, then the span of its text before the closing string.
    empty = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(state: Column, row: Column) -> Column:
        end = state["end"] + F.length(row["rendered"])
        span = F.struct((end - len(CLOSE) - row["length"]).alias("start"), row["length"].alias("length"))
        return F.struct(end.alias("end"), F.when(row["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return rows.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda x: x["rendered"]), "").alias("formatted"),
        F.aggregate("rows", empty, add, lambda state: state["spans"]).alias("loss_spans"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read the result back: turns, text under the loss mask and sizes per conversation."""
    # The formatted text is computed once, not once for each column that reads it.
    chats = format_chats(turns).withColumn("parsed", parse(F.col("formatted")))
    under_mask = F.transform("loss_spans", lambda x: unescape(F.col("formatted").substr(x["start"].cast("int") + 1, x["length"].cast("int"))))
    chats = chats.withColumn("loss", F.array_join(under_mask, ""))
    said = F.array_join(F.transform("parsed", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("parsed").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
