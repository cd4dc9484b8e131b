"""Conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of parts. Text parts are taken over with their control
strings escaped; image, audio and document parts become placeholders, and what
they refer to is listed beside the text in the order of the placeholders, with
the number of tokens that each placeholder stands for.

Control strings are ``<|name|>``. Inside texts every ``<|`` gets one more bar, so
no text can open or close a turn, and taking one bar away restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import let

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|n|>"
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
#: Side of the image square, in pixels, that becomes one token; tokens per second of audio; tokens per document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_part(text: Column) -> Column:
    """A content list of one text part."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART))


def is_attachment(part: Column) -> Column:
    return F.coalesce(part.kind.isin("image", "audio", "document"), F.lit(False))


def visit(part: Column, before: Column) -> Column:
    """What a part contributes to the text of its turn; parts of other kinds contribute their text.

    A control string can also begin at the end of the text ``before``; the bar that it goes on with is escaped here.
    """
    placeholder = F.concat(F.lit("<|"), part.kind, F.lit("|>"))
    goes_on = F.startswith(part.text, F.lit("|")) & F.endswith(before.text, F.lit("<")) & ~is_attachment(before)
    return F.when(is_attachment(part), placeholder).when(goes_on, F.concat(F.lit("|"), escape(part.text))).otherwise(escape(part.text))


def visit_all(parts: Column) -> Column:
    """The text of a turn; empty texts are passed over, so that neighbours meet."""
    filled = F.filter(parts, lambda p: is_attachment(p) | (F.length(p.text) > 0))
    return F.array_join(let(filled, lambda held: F.transform(held, lambda p, i: visit(p, F.get(held, i - 1)))), "")


def expanded_tokens(part: Column) -> Column:
    """Tokens that a placeholder stands for; at least one, also where the size is unknown."""
    count = F.when(part.kind == "image", F.ceil(part.width / PATCH) * F.ceil(part.height / PATCH)) \
        .when(part.kind == "audio", F.ceil(part.seconds * AUDIO_RATE)).otherwise(part.pages * PAGE_TOKENS)
    return F.greatest(F.coalesce(count, F.lit(1)).cast("bigint"), F.lit(1))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    ``parts`` is an array of ``PART``. Returns ``conv_id``, ``formatted``,
    ``loss`` (for every turn the start and length, within its block of the
    text, of what is trained on; length 0 for other roles) and ``attachments``
    (kind, ref, n_tokens; one for each placeholder, in order).

    Turns are ordered by number, then role and text, so repeated numbers have a
    fixed order; rows without a number come first. A NULL role is empty, and
    NULL or missing parts give an empty text.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    attached = F.filter(parts, is_attachment)
    turn = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), visit_all(parts).alias("body"),
                        F.transform(attached, lambda p: F.struct(p.kind.alias("kind"), p.ref.alias("ref"), expanded_tokens(p).alias("n_tokens")))
                        .alias("attached"))
    grouped = turn.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "head", "attached"))).alias("turns"))
    trained = F.transform("turns", lambda t: F.struct(F.length(t.head).alias("start"),
                                                      F.when(t.role == trained_role, F.length(t.body)).otherwise(0).alias("length")))
    return grouped.select("conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(END))), "").alias("formatted"),
                          trained.alias("loss"), F.flatten(F.transform("turns", lambda t: t.attached)).alias("attachments"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted text back: ``turns`` (role, text) and ``trained``, the texts under the loss mask, unescaped."""
    blocks = F.split("formatted", END.replace("|", r"\|"), -1)
    rows = formatted.withColumn("blocks", F.slice(blocks, 1, F.size("loss")))

    def read(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text = F.substr(block, F.length(role) + 2)
        role = unescape(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(BREAK), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    masked = F.transform(F.filter(F.arrays_zip("blocks", "loss"), lambda b: b.loss.length > 0),
                         lambda b: unescape(F.substr(b.blocks, b.loss.start + 1, b.loss.length)))
    return rows.select("*", F.transform("blocks", read).alias("turns"), masked.alias("trained")).drop("blocks")
