"""Convert a conversation with any number of speakers into one training example per speaker."""

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import lengths_to_offsets
from shoppulse.llm.frames import ColumnMapping, map_texts
from shoppulse.llm.tokenizer import Tokenizer
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, sum_before

# ChatML message delimiters.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
MESSAGE_PATTERN = re.compile(
    f"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL
)
ASSISTANT, SYSTEM = "assistant", "system"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def render_speaker_views(
    turns: DataFrame, speaker_col: str = "role", part_chars: int = 1 << 15
) -> DataFrame:
    """Render `(conv_id, turn, <speaker_col>, text)` rows as ChatML, once per participant.

    That participant becomes `assistant`, the others become `user name=<their name>`, and `system`
    is unchanged. Returns `(conv_id, perspective, part, n_turns, text, loss_spans, n_loss_chars)`.
    Spans are half-open, measured in code points, and cover the participant's messages and their
    closing delimiters. Names are URL-encoded. To prevent delimiter injection, text is reversibly
    escaped: any `<` and `|` separated by zero or more backslashes get one more between them.

    Long conversations are split at turn boundaries into parts of about `part_chars` characters, so
    no task has to hold a whole one. Concatenating the parts in ascending order reproduces the full
    rendering.

    Null text becomes an empty message. A turn with a null speaker is rendered as an unnamed user
    and has no perspective, so a conversation with only null-speaker and system turns yields no
    rows. Null turn numbers sort last, ties are broken by content hash, and duplicate rows are kept.
    Rows with a null `conv_id` form one conversation. Very long turns are not split, empty input
    returns no rows, and other columns are ignored.
    """
    if part_chars < 1:
        raise ValueError(f"part_chars must be positive, got {part_chars}")
    messages = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.xxhash64(speaker_col, F.isnull(speaker_col), "text").alias("tie"),
        F.col(speaker_col).cast("string").alias("speaker"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*+\|)", r"<\\$1").alias(
            "content"
        ),
    )
    message_chars = F.length(F.concat_ws("", "speaker", "content")) + len(OPEN + CLOSE)
    timeline = Timeline.of(messages, ["conv_id"], ["unnumbered", "turn", "tie"])
    parts = (
        timeline.scan(before=sum_before(message_chars))
        .rows.groupBy("conv_id", F.floor(F.col("before") / part_chars).alias("part"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("before", "speaker", "content"))
            ).alias("said")
        )
    )
    participants = messages.filter(F.col("speaker") != SYSTEM).select(
        "conv_id", F.col("speaker").alias("perspective")
    )
    views = lookup_join(parts, participants.distinct(), ["conv_id"])
    rendered = F.transform("framed", lambda m: F.concat(m.header, m.body, F.lit("\n")))
    loss_chars = F.transform(
        "framed", lambda m: F.when(m.is_own, F.length(m.body)).otherwise(0)
    )
    return views.withColumn("framed", F.transform("said", _format_message)).select(
        "conv_id",
        "perspective",
        "part",
        F.size("framed").cast("long").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("framed")).alias("loss_spans"),
        F.aggregate(loss_chars, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_loss_chars"
        ),
    )


def encode_views(views: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `input_ids` and `loss_mask` to the output of `render_speaker_views`.

    The delimiters use the first two ids after the vocabulary. Roles and message content are encoded
    separately, so no token is partially masked: the mask is true for exactly the `loss_spans`.
    """

    def encode(texts: pa.Array) -> ColumnMapping:
        # A conversation's views are adjacent, so with caching each message is encoded about once.
        tokenize = cache(tokenizer.encode)
        open_id, close_id = np.arange(tokenizer.size, tokenizer.size + 2).reshape(2, 1)
        segments, segment_mask, ends = [], [], [0]
        for text in texts.to_pylist():
            for role, content in MESSAGE_PATTERN.findall(text):
                segments += [
                    open_id,
                    tokenize(f"{role}\n"),
                    tokenize(content),
                    close_id,
                    tokenize("\n"),
                ]
                segment_mask += [
                    False,
                    False,
                    role == ASSISTANT,
                    role == ASSISTANT,
                    False,
                ]
            ends.append(len(segments))
        lengths = [len(segment) for segment in segments]
        offsets = lengths_to_offsets(lengths)[ends]
        return {
            "text": texts,
            "input_ids": pa.ListArray.from_arrays(offsets, np.concatenate(segments)),
            "loss_mask": pa.ListArray.from_arrays(
                offsets, np.repeat(segment_mask, lengths)
            ),
        }

    return map_texts(
        views, encode, "text string, input_ids array<int>, loss_mask array<boolean>"
    )


def _format_message(message: Column) -> Column:
    """Build a message's ChatML header and body for the row's `perspective`."""
    is_own = message.speaker.eqNullSafe(F.col("perspective"))
    role = (
        F.when(is_own, ASSISTANT)
        .when(message.speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat_ws(" name=", F.lit("user"), F.url_encode(message.speaker)))
    )
    return F.struct(
        is_own.alias("is_own"),
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("header"),
        F.concat(message.content, F.lit(CLOSE)).alias("body"),
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.at + F.length(message.header)
        end = start + F.length(message.body)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.is_own, with_span).otherwise(acc.spans)
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast(SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc.spans)
