"""Formatting conversations for training, with attachments as placeholders and a loss mask.

A turn is a list of typed parts: text, image, audio or document. Each part is rendered in order,
text as it is and the others as a placeholder, while its reference and the tokens it will expand to
are recorded. Turns of one conversation are then joined under a template that can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>\n"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART = "struct<kind: string, text: string, ref: string, units: double>"

# What tokenizers read as control strings: template marks, sequence ends and instruction brackets.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
ONE_TURN = r"(?s)<\|turn\|>(.*?)<\|body\|>(.*?)<\|end\|>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash in each control string; one that has some gets one more."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A turn of text alone, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(f"array<{PART}>")


def expanded_tokens(part: Column) -> Column:
    per_unit = F.coalesce(*[F.when(part.kind == k, F.lit(n)) for k, n in TOKENS_PER_UNIT.items()], F.lit(0))
    return F.ceil(F.coalesce(part.units, F.lit(1.0)) * per_unit).cast("long")


def formatted_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, parts``).

    ``formatted`` is the whole conversation, ``loss_spans`` the code point ranges (from 1) of the
    trained role's bodies, ``attachments`` the references in the order of their placeholders with
    their expanded token counts. Turns that share a number are ordered by role and body; null roles,
    texts and part lists are empty; null numbers come first and null conv_ids are one conversation.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    body = F.array_join(F.transform(parts, lambda p: F.when(p.kind == "text", escaped(F.coalesce(p.text, F.lit(""))))
                                    .otherwise(F.concat(F.lit("<|"), F.coalesce(p.kind, F.lit("unknown")), F.lit("|>")))), "")
    attached = F.transform(F.filter(parts, lambda p: ~p.kind.eqNullSafe("text")), lambda p: F.struct(
        p.kind.alias("kind"), p.ref.alias("ref"), expanded_tokens(p).alias("tokens")))
    row = F.struct("turn", escaped(F.coalesce("role", F.lit(""))).alias("role"), body.alias("body"), attached.alias("attached"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    head = lambda r: F.concat(F.lit(TURN), r.role, F.lit(BODY))
    spans = F.aggregate(
        "rows", F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")),
        lambda done, r: F.struct(
            (done.at + F.length(head(r)) + F.length(r.body) + len(END)).alias("at"),
            F.when(r.role == trained_role, F.concat(done.spans, F.array(F.struct(
                (done.at + F.length(head(r))).alias("start"), F.length(r.body).alias("length")))))
            .otherwise(done.spans).alias("spans")), lambda done: done.spans)
    return talks.select(
        "conv_id", F.array_join(F.transform("rows", lambda r: F.concat(head(r), r.body, F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"), F.flatten(F.transform("rows", lambda r: r.attached)).alias("attachments"))


def read_back(talks: DataFrame) -> DataFrame:
    """What the formatted text says: per conversation digests of its turns and of its trained text."""
    roles, bodies = [F.regexp_extract_all("formatted", F.lit(ONE_TURN), F.lit(g)) for g in (1, 2)]
    said = talks.select("*", F.arrays_zip(roles.alias("role"), bodies.alias("body")).alias("said"),
                        F.array_join(F.transform("loss_spans", lambda s: unescaped(
                            F.substring(F.col("formatted"), s.start, s.length))), "").alias("trained"))
    told = F.array_join(F.transform("said", lambda t: F.concat(unescaped(t.role), F.lit("\n"), unescaped(t.body), F.lit("\n"))), "")
    return said.select("conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"),
                       F.size("attachments").alias("n_attachments"))
