"""Chat conversations as one training text each, with typed content parts and a loss mask.

A turn is written as `<|turn|>role<|says|>content<|end|>`. Content is a list
of typed parts: text is copied, an image, audio clip or document becomes a
placeholder such as `<|image|>`, and its reference and expanded token count
are recorded in order. Control strings all start with `<|`. Inside roles and
texts, one backslash is put between a `<` and the backslashes and bar that
follow it, so no control string can arise from a text and taking one
backslash out again restores it.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHED = ("image", "audio", "document")
PART = "struct<type:string,text:string,ref:string,n_tokens:bigint>"


def escape(text: Column) -> Column:
    """`text` without control strings; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content list that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("n_tokens")))


def _flatten(parts: Column) -> Column:
    """The parts as one text with a placeholder for each attachment; an unknown type is read as text.

    Neighbouring texts are escaped together, since a control string may begin in one and end in the next.
    """
    nothing = F.struct(F.lit("").alias("shown"), F.lit("").alias("text"))

    def visit(state: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        attached = F.struct(F.concat(state["shown"], escape(state["text"]), placeholder).alias("shown"), F.lit("").alias("text"))
        text = F.struct(state["shown"].alias("shown"), F.concat(state["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))
        return F.when(part["type"].isin(*ATTACHED), attached).otherwise(text)

    return F.aggregate(parts, nothing, visit, lambda state: F.concat(state["shown"], escape(state["text"])))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format `turns(conv_id, turn, role, parts)`, one row for each conversation.

    `parts` is an array of `(type, text, ref, n_tokens)`. Returns `conv_id`,
    `formatted`, `loss_spans` (the contents of the trained role's turns, as
    `(start, length)` in characters of `formatted`), `attachments` (`(type,
    ref, n_tokens)` in order of their placeholders) and `attached_tokens`,
    their expanded token count. Turns go by `turn`, nulls first, equal ones by
    role and content, so repeated rows stand side by side. A null role, text or
    part list counts as empty. Other columns are ignored; an empty table gives
    an empty result.
    """
    content = _flatten(F.coalesce("parts", F.array().cast(f"array<{PART}>")))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    shown = turns.select("conv_id", "turn", "role", "parts", head.alias("head"), content.alias("content"))
    shown = shown.withColumn("piece", F.concat("head", "content", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.to_json("parts"))
    placed = shown.withColumn("at", F.row_number().over(order)).withColumn(
        "end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    start = F.col("end") - F.length("piece") + F.length("head")
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.length("content").cast("long").alias("length")))
    attached = F.filter("parts", lambda p: p["type"].isin(*ATTACHED))
    attached = F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["n_tokens"].alias("n_tokens")))
    row = F.struct("at", "piece", span.alias("span"), attached.alias("attached"))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    attachments = F.flatten(F.filter("rows.attached", lambda a: a.isNotNull()))
    return chats.select(
        "conv_id",
        F.array_join("rows.piece", "").alias("formatted"),
        F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["n_tokens"], F.lit(0))).alias("attached_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of `(role, text)`; placeholders stay as they are."""
    turns = F.slice(F.split(formatted, r"<\|end\|>", -1), 1, F.size(F.split(formatted, r"<\|end\|>", -1)) - 1)
    marks = F.length(F.lit(TURN)) + 1

    def turn(piece: Column) -> Column:
        role_text = F.split(F.substring(piece, marks, F.length(piece)), r"<\|says\|>", 2)
        return F.struct(unescape(role_text[0]).alias("role"), unescape(role_text[1]).alias("text"))

    return F.transform(turns, turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format `turns(conv_id, turn, role, text)` and digest what the formatted conversations hold.

    Turns are read back from the formatted text, and the trained text from
    under the loss mask; `turns_sha256` covers role, newline, text and newline
    of each turn, `loss_sha256` the trained texts one after another.
    """
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    trained = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
