"""Format conversations of typed parts for training, in DataFrame operations only.

A turn has a role and ordered parts: text, images, audio and documents. Each
kind of part has a rule that turns it into text. Media become numbered
placeholders; the turn records which attachment each stands for and how many
tokens it will take once expanded.

Turns are marked as ``<|role|>content<|end|>``. ``&`` and ``<`` inside texts and
roles are written ``&amp;`` and ``&lt;``, so no text can end a turn or pose as
one, and the original comes back exactly. The loss mask covers what assistants
say.

Null texts and roles are empty. A conversation's rows are ordered by turn, then
role and content; a null turn comes last, and repeated rows are turns of their
own. A null conversation id is a conversation like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
PATCH = 28
AUDIO_TOKENS_A_SECOND = 25
PAGE_TOKENS = 1024

PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


#: Tokens that a medium takes in place of its placeholder, by kind.
MEDIA = {
    "image": lambda p: (F.ceil(F.coalesce(p.width, F.lit(0)) / PATCH) * F.ceil(F.coalesce(p.height, F.lit(0)) / PATCH)).cast("long"),
    "audio": lambda p: F.ceil(F.coalesce(p.seconds, F.lit(0.0)) * AUDIO_TOKENS_A_SECOND).cast("long"),
    "document": lambda p: (F.coalesce(p.pages, F.lit(0)) * PAGE_TOKENS).cast("long"),
}


def text_part(text: str) -> Column:
    """A list of one text part."""
    return F.array(F.struct(F.lit("text"), F.col(text), *[F.lit(None)] * 5)).cast(f"array<{PART}>")


def flatten_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with ``parts`` replaced by ``content`` and ``attachments`` (kind, number, ref, tokens).

    Parts are visited in order. A medium is numbered within its turn; parts of
    an unknown kind count as text.
    """
    media = F.filter("parts", lambda p: p.kind.isin(*MEDIA))

    def tokens(p: Column) -> Column:
        rule = F.lit(0).cast("long")
        for kind, count in MEDIA.items():
            rule = F.when(p.kind == kind, count(p)).otherwise(rule)
        return rule

    attachments = F.transform(media, lambda p, i: F.struct(p.kind.alias("kind"), (i + 1).alias("number"), p.ref.alias("ref"), tokens(p).alias("tokens")))
    start = F.struct(F.lit("").alias("content"), F.lit(0).alias("n"))
    visited = F.aggregate("parts", start, lambda s, p: F.when(
        p.kind.isin(*MEDIA), F.struct(F.concat(s.content, F.lit("<|"), p.kind, F.lit("_"), (s.n + 1).cast("string"), F.lit("|>")).alias("content"),
                                      (s.n + 1).alias("n")))
        .otherwise(F.struct(F.concat(s.content, escape(F.coalesce(p.text, F.lit("")))).alias("content"), s.n.alias("n"))))
    return turns.withColumns({"content": F.coalesce(visited.content, F.lit("")), "attachments": attachments}).drop("parts")


def format_conversations(turns: DataFrame, speaks: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, ``formatted``, ``attachments``, ``tokens`` of all media and
    ``loss``: start and length in code points of each stretch the loss covers.
    """
    t = flatten_parts(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts"))
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))
    t = t.withColumns({"written": F.concat(head, "content", F.lit(END)), "head": F.char_length(head)})
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "content")
    before = F.coalesce(F.sum(F.char_length("written")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    t = t.withColumns({"place": F.row_number().over(order), "start": before + F.col("head")})
    one = F.struct("place", "written", "attachments", F.struct("start", F.char_length("content").alias("length")).alias("loss"),
                   (F.col("role") == speaks).alias("speaks"))
    whole = t.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("all"))
    attachments = F.flatten(F.transform("all", lambda x: x.attachments))
    return whole.select(
        "conv_id", F.array_join(F.transform("all", lambda x: x.written), "").alias("formatted"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda s, a: s + a.tokens).alias("tokens"),
        F.transform(F.filter("all", lambda x: x.speaks), lambda x: x.loss).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and loss texts as the formatted conversations hold them: a row for each turn.

    Returns conv_id, place (from 0), role, text and ``loss_text``: the stretch of
    the turn under the loss mask, null where there is none.
    """
    begun = F.filter(F.split("formatted", r"(?<=<\|end\|>)"), lambda x: F.char_length(x) > 0)
    turns = formatted.select("conv_id", F.posexplode(begun).alias("place", "written"))
    head = F.char_length(F.substring_index("written", "|>", 1)) + 2
    so_far = F.sum(F.char_length("written")).over(Window.partitionBy("conv_id").orderBy("place"))
    turns = turns.withColumn("head", head).withColumn("begins", so_far - F.char_length("written") + F.col("head"))
    loss = formatted.select(F.col("conv_id").alias("_conv"), F.explode("loss").alias("_loss"))
    turns = turns.join(loss, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("begins") == F.col("_loss.start")), "left")
    inner = lambda length: unescape(F.substr("written", F.col("head") + 1, length))
    return turns.select("conv_id", "place", unescape(F.substr("written", F.lit(3), F.col("head") - 4)).alias("role"),
                        inner(F.char_length("written") - F.col("head") - len(END)).alias("text"), inner(F.col("_loss.length")).alias("loss_text"))
