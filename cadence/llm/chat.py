"""Chat formatting: conversations of typed content parts as one training text each.

Every turn reads ``<|turn|>role<|says|>content<|end|>``; turns to learn from use
``<|learn|>`` in place of ``<|says|>``. Attachments become placeholders such as
``<|image|>``, and are listed in order with their references and the tokens they
expand to. Control strings inside texts get a ``!`` after their first character,
so a text can neither open a turn nor pose as an attachment, and reading a
formatted text back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

LEARN_FROM = ("assistant",)
#: Kinds of attachment that have a placeholder.
ATTACHMENTS = ("image", "audio", "document")
#: This template's marks begin with "<|"; the others are common marks of chat models.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
#: Characters looked through at once to find a span.
_BLOCK = 1024
PART = "struct<kind:string,text:string,reference:string,tokens:long>"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(!*){_CONTROL}", "$1!$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])!(!*){_CONTROL}", "$1$2$3")


def text_part(text: Column) -> Column:
    """The content of a turn that is only text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("reference"), none.cast("long").alias("tokens")))


def _flattened(part: Column) -> Column:
    """What one content part adds to the text; parts of an unknown kind count as text."""
    return F.when(part["kind"].isin(*ATTACHMENTS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escaped(F.coalesce(part["text"], F.lit("")))
    )


def format_conversations(turns: DataFrame, learn_from: tuple[str, ...] = LEARN_FROM) -> DataFrame:
    """One row per conversation from one row per turn.

    ``turns`` needs conv_id, turn, role and ``parts``, an array of ``PART``.
    Turns are ordered by number, null first; equal numbers by role and content.
    Null roles, texts and part lists count as empty; a null conv_id is one
    conversation. Returns conv_id, ``formatted``, ``loss_spans`` (start and
    length, in characters of ``formatted``, of each content to learn from) and
    ``attachments`` (kind, reference, tokens; unknown token counts are null).
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    learn = role.isin(*learn_from)
    head = F.concat(F.lit("<|turn|>"), escaped(role), F.when(learn, "<|learn|>").otherwise("<|says|>"))
    flat = turns.select(
        "conv_id",
        "turn",
        head.alias("head"),
        F.array_join(F.transform(parts, _flattened), "").alias("content"),
        learn.alias("learn"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*ATTACHMENTS)), lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), p["tokens"].alias("tokens"))).alias("attachments"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "content")
    length = F.length("head") + F.length("content") + F.length(F.lit("<|end|>"))
    placed = flat.select(
        "*",
        F.row_number().over(order).alias("place"),
        (F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length + F.length("head")).alias("start"),
    )
    gathered = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "head", "content", "learn", "start", "attachments"))).alias("turns")
    )
    span = lambda t: F.struct(t["start"].alias("start"), F.length(t["content"]).cast("long").alias("length"))
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit("<|end|>"))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), span).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: role, text and whether it is learnt from, all unescaped."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.greatest(F.size(F.split(formatted, r"<\|turn\|>")) - 1, F.lit(0)))

    def turn(source: Column) -> Column:
        fields = F.split(source, r"<\|(?:says|learn|end)\|>")
        return F.struct(
            unescaped(fields[0]).alias("role"), unescaped(fields[1]).alias("text"), F.contains(source, F.lit("<|learn|>")).alias("learn")
        )

    return F.transform(turns, turn)


def learnt_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped text of each of the ``spans`` of a formatted conversation."""
    # Finding a character means reading all before it, so long conversations are cut into blocks once.
    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))

    def cut(held: Column, span: Column) -> Column:
        first, skipped = F.floor(span["start"] / _BLOCK).cast("int"), (span["start"] % _BLOCK).cast("int")
        count = F.ceil((skipped + span["length"]) / _BLOCK).cast("int")
        return unescaped(F.substring(F.array_join(F.slice(held, first + 1, count), ""), skipped + 1, span["length"].cast("int")))

    return F.transform(F.array(blocks), lambda held: F.transform(spans, lambda span: cut(held, span)))[0]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what reading the formatted conversations back gives.

    The text to learn from is what ``loss_spans`` mark.
    """
    learnt = F.array_join(learnt_texts(F.col("formatted"), F.col("loss_spans")), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    texts = read.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), said.alias("said"), "learnt")
    return texts.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
