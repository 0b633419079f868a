r"""Conversations with typed content parts as single training texts.

Each turn becomes ``<|start|>role<|message|>content<|end|>``.  Text parts go in
as they are, except that a control string inside them, ``<|``, gets a backslash
between its characters (and one more where there are some already), so the
original comes back exactly.  Images, audio and documents become placeholders
in their place; what they refer to and how many tokens they expand to is
recorded beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens that one unit of an attachment expands to: a patch of an image, a
# second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 800}

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
PART = "array<struct<kind: string, text: string, ref: string, units: bigint>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message that is one text; null is empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("units")))


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part.kind, F.lit("text")).isin(*TOKENS_PER_UNIT)


def _content(parts: Column) -> Column:
    """Parts joined in order, attachments as placeholders.

    Neighbouring texts are joined before they are escaped, as a control string
    can begin in one and end in the next.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("texts"))
    return F.aggregate(parts, start, lambda seen, p: F.when(_is_text(p), F.struct(
        seen.done.alias("done"), F.concat(seen.texts, F.coalesce(p.text, F.lit(""))).alias("texts"))).otherwise(F.struct(
            F.concat(seen.done, escape(seen.texts), F.lit("<|"), p.kind, F.lit("|>")).alias("done"), F.lit("").alias("texts"))),
        lambda seen: F.concat(seen.done, escape(seen.texts)))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its text, what to learn from, its attachments.

    Reads ``conv_id``, ``turn``, ``role`` and ``parts`` (array of ``kind``,
    ``text``, ``ref``, ``units``).  Kinds other than image, audio and document
    count as text; null texts, roles and part lists are empty.  Turns are
    ordered by ``turn`` (null first), then role and content; repeated rows are
    repeated turns.

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss`` (``start`` and
    ``length`` in characters of each message of role ``learn_from``, in
    order), ``attachments`` (``turn``, ``kind``, ``ref``, ``tokens``, in the
    order of their placeholders) and ``attachment_tokens``.
    """
    tokens = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    parts = F.coalesce(F.col("parts").cast(PART), F.array().cast(PART))
    attached = F.transform(F.filter(parts, lambda p: ~_is_text(p)), lambda p: F.struct(
        p.kind.alias("kind"), p.ref.alias("ref"), (F.coalesce(p.units, F.lit(0)) * tokens[p.kind]).alias("tokens")))
    rendered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            _content(parts).alias("content"), attached.alias("attached"))
    opening = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attached")
    whole = F.length(opening) + F.length("content") + len(END)
    placed = (rendered.withColumn("place", F.row_number().over(in_order))
              .withColumn("begins", F.sum(whole).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - whole)
              .select("conv_id", F.struct(
                  "place", F.concat(opening, "content", F.lit(END)).alias("text"),
                  (F.col("role") == learn_from).alias("learned"), (F.col("begins") + F.length(opening)).alias("start"),
                  F.length("content").cast("bigint").alias("length"), "attached").alias("t")))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    attachments = F.flatten(F.transform("t", lambda t: F.transform(t.attached, lambda a: F.struct(
        t.place.alias("turn"), a.kind.alias("kind"), a.ref.alias("ref"), a.tokens.alias("tokens")))))
    return chats.select(
        "conv_id", F.size("t").cast("bigint").alias("n_turns"), F.array_join("t.text", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t.learned),
                    lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss"),
        attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda a, x: a + x))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``role`` and ``text``, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    halves = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|message\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text to learn from, unescaped, message after message."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def chat_digest(chats: DataFrame) -> DataFrame:
    """Lengths and hashes of the turns and learned texts read back from formatted conversations."""
    lines = F.transform(read_back(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    read = chats.select("conv_id", "formatted", lines.alias("lines"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select("conv_id", F.size("lines").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
