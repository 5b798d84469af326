"""Chat formatting: conversations of typed content parts as training text with a loss mask.

Each turn is a list of parts: text, image, audio or document.  A visitor turns
every part into its piece of the training text: escaped text, or a placeholder in
its place with a reference to the attachment and the tokens it expands to.  Turns
are framed by control strings.  Texts can hold those strings too, so ``<|`` is
escaped inside texts, also where two neighbouring parts form it; reading back undoes that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_START, _END = "<|im_start|>", "<|im_end|>\n"
_OPEN, _ESCAPED, _NEWLINE = "<|", "<||", "<|n|>"
PART_TYPE = "array<struct<kind: string, text: string, uri: string, tokens: int>>"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """The text with no control string in it; null becomes empty."""
    return _replace(F.coalesce(text, F.lit("")), _OPEN, _ESCAPED)


def unescape(text: Column) -> Column:
    return _replace(text, _ESCAPED, _OPEN)


def text_part(text: Column) -> Column:
    """A turn of plain text as its list of parts."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("tokens"))
    return F.array(part).cast(PART_TYPE)


#: What the visitor writes for each kind of part.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "text": lambda part: escape(part["text"]),
    "image": lambda part: F.lit("<|image|>"),
    "audio": lambda part: F.lit("<|audio|>"),
    "document": lambda part: F.lit("<|document|>"),
}


def _visit(part: Column) -> Column:
    out = F.lit("<|unknown|>")
    for kind, write in VISITORS.items():
        out = F.when(part["kind"] == kind, write(part)).otherwise(out)
    return out


def _content(parts: Column) -> Column:
    """All parts of a turn in a row.  Neighbouring texts read as one, so ``<`` and ``|`` that meet are escaped too."""
    parts = F.filter(parts, lambda p: ~(p["kind"].eqNullSafe(F.lit("text")) & (F.coalesce(p["text"], F.lit("")) == "")))

    def write(part: Column, i: Column) -> Column:
        before = F.get(parts, i - 1)
        meet = (part["kind"] == "text") & part["text"].startswith("|") & (before["kind"] == "text") & before["text"].endswith("<")
        return F.concat(F.when(meet, "|").otherwise(""), _visit(part))

    return F.array_join(F.transform(parts, write), "")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans, attachments, expanded_tokens), one row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (``PART_TYPE``); other
    columns are ignored.  Turns are ordered by ``turn``, nulls first; ties are
    ordered by role and content, and repeated rows stay.  ``loss_spans`` are the
    places (code points, end excluded) of the content of ``loss_role`` turns.
    ``attachments`` lists the parts that aren't text, in order of their
    placeholders, and ``expanded_tokens`` sums their tokens.  Null roles, texts and
    lists of parts count as empty, unknown kinds get a placeholder of their own.
    """
    parts = F.coalesce("parts", F.array().cast(PART_TYPE))
    role = _replace(escape(F.col("role")), "\n", _NEWLINE)
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role") == loss_role, F.lit(False)).alias("counts"),
        F.concat(F.lit(_START), role, F.lit("\n")).alias("head"),
        _content(parts).alias("content"),
        F.filter(parts, lambda p: ~p["kind"].eqNullSafe(F.lit("text"))).alias("attached"),
    )
    rows = rows.withColumn("size", F.length("head") + F.length("content") + len(_END))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "head", "content", F.to_json("attached"))
    rows = rows.withColumns({"place": F.row_number().over(in_order), "stop": F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))})
    piece = F.struct(
        "place",
        F.concat("head", "content", F.lit(_END)).alias("text"),
        "counts",
        (F.col("stop") - len(_END) - F.length("content")).alias("start"),
        (F.col("stop") - len(_END)).alias("end"),
        "attached",
    )
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("t"))
    whole = whole.withColumn("attachments", F.flatten("t.attached"))
    return whole.select(
        "conv_id",
        F.array_join("t.text", "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["counts"]), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias("loss_spans"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda a, p: a + F.coalesce(p["tokens"], F.lit(0))).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), with texts unescaped."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(_END))
        return F.struct(unescape(_replace(role, _NEWLINE, "\n")).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, read back from its formatted text."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
