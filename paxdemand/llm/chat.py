"""Format conversations with typed content parts for training, in DataFrame operations only.

A turn reads ``<|im_start|>role``, a new line, its content, ``<|im_end|>`` and a
new line. Texts can't forge these marks: each ``<`` in a text becomes ``<\\``, so
``<|`` only ever starts a mark. ``parse_chats`` reverses it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: A content part. Images have width and height in pixels, audio seconds, documents pages.
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def text_part(text: Column) -> Column:
    """A part holding only text."""
    nothing = F.lit(None)
    return F.struct(
        F.lit("text").alias("kind"), text.alias("text"), nothing.alias("ref"), nothing.alias("width"),
        nothing.alias("height"), nothing.alias("seconds"), nothing.alias("pages"),
    ).cast(PART)


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def expanded_tokens(part: Column, patch: int = 28, audio_rate: int = 25, page_tokens: int = 1024) -> Column:
    """Tokens that a model puts in an attachment's place: per image patch, per audio second, per page."""
    one = F.lit(1)
    patches = F.ceil(F.coalesce(part["width"], one) / patch) * F.ceil(F.coalesce(part["height"], one) / patch)
    return (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * audio_rate))
        .otherwise(F.coalesce(part["pages"], one) * page_tokens)
        .cast("long")
    )


def visit_part(part: Column) -> Column:
    """A part as it stands in the output: escaped text, or a placeholder such as ``<|image|>``."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    return F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escape(kind), F.lit("|>"))
    )


def format_chats(messages: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    ``PART``); other columns are ignored. Turns go in order of ``turn``, nulls
    first; rows that share a turn go by role and content and all stay. Null
    roles, texts and part lists count as empty.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (``start`` from 0 and
    ``length`` in characters of each assistant content within ``formatted``) and
    ``attachments`` (``kind``, ``ref`` and ``tokens`` of each placeholder, in the
    order of the placeholders). An empty table gives an empty result.

    A conversation becomes one text, so it has to fit in a task; the offsets
    come from a running sum that can spill.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    attached = F.transform(
        F.filter(parts, lambda p: p["kind"] != "text"),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens")),
    )
    role = F.coalesce(F.col("role"), F.lit(""))
    turns = messages.select(
        "conv_id",
        "turn",
        (role == "assistant").alias("learnt"),
        F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<n")), F.lit("\n")).alias("head"),
        F.array_join(F.transform(parts, visit_part), "").alias("content"),
        attached.alias("attached"),
    )
    in_order = W.partitionBy("conv_id").orderBy("turn", "head", "content")
    size = F.length("head") + F.length("content") + len(END) + 1
    placed = turns.select(
        "*", F.row_number().over(in_order).alias("n"),
        (F.sum(size).over(in_order.rowsBetween(W.unboundedPreceding, 0)) - size + F.length("head")).alias("start"),
    )
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "head", "content", "start", "learnt", "attached"))).alias("turns")
    )
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END + "\n"))), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["learnt"]),
            lambda t: F.struct(t["start"].alias("start"), F.length(t["content"]).alias("length")),
        ).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Adds to ``chats`` the columns ``turns`` (``role`` and ``text`` of each,
    unescaped; an attachment shows as its placeholder) and ``loss_text``, all
    text under the loss spans, unescaped.
    """
    marked = F.split("formatted", f"{END}\n".replace("|", r"\|"))
    bodies = F.transform(F.filter(marked, lambda s: s != ""), lambda s: F.substr(s, F.lit(len(START) + 1)))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2)
        return F.struct(unescape(F.replace(role, F.lit("<n"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    learnt = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"])))
    return chats.select("*", F.transform(bodies, turn).alias("turns"), F.array_join(learnt, "").alias("loss_text"))
