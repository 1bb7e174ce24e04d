"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. To prevent special token
injection, a backslash is inserted wherever `<` and `|` are separated by zero or more backslashes. All other text is
left unchanged. Roles are URL-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_EXAMPLES_PER_CHUNK = 16


def expand_conversations(
    turns: DataFrame, *, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply in `turns` (conv_id, turn, role, text), with all earlier turns as context.

    Returns conv_id, n_turns (in the example), is_whole (the example covers the full conversation), text, and the
    loss mask as loss_start and loss_end. The mask is the zero-based, half-open range of code points that holds the
    reply text, which is the only part trained on. With `keep_unanswered`, a conversation that doesn't end in a reply
    also produces an example with all its turns and an empty mask, so that every turn appears in the output.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and then text, and
    duplicate rows are kept as repeated turns. Rows with a null conv_id are dropped, and other columns are ignored.

    Each conversation is aggregated into one row, which is no larger than its last example. Output size is quadratic
    in conversation length, so the examples of long conversations are distributed across tasks.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    conversations = (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == trained_role
        is_last_turn = index + 1 == F.size("turns")
        reply_chars = F.when(
            is_reply, F.length(_escape_special_tokens(turn["text"]))
        ).otherwise(0)
        fields = F.struct(
            (index + 1).alias("n_turns"),
            is_last_turn.alias("is_whole"),
            reply_chars.alias("reply_chars"),
        )
        return F.when(is_reply | (is_last_turn & F.lit(keep_unanswered)), fields)

    rendered = conversations.select(
        "conv_id",
        F.transform("turns", _render_turn).alias("turns"),
        F.array_compact(F.transform("turns", build_target)).alias("targets"),
    )
    is_long = F.size("turns") > 2 * _EXAMPLES_PER_CHUNK
    target_chunks = rendered.filter(~is_long).unionByName(
        _distribute_targets(rendered.filter(is_long))
    )
    examples = target_chunks.select("conv_id", "turns", F.inline("targets")).withColumn(
        "text", F.array_join(F.slice("turns", 1, F.col("n_turns")), "")
    )
    loss_end = F.length("text") - len(TURN_END)
    loss_start = loss_end - F.col("reply_chars")
    return examples.select(
        "conv_id",
        "n_turns",
        "is_whole",
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(example: Column) -> Column:
    """Parse a formatted example back into the original role and text of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_and_text = F.split(turn, "\n", 2)
        role = F.url_decode(F.substr(header_and_text[0], F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            _unescape_special_tokens(header_and_text[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(example, re.escape(TURN_END)), ""), parse_turn
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Aggregate examples into one row of counts and checksums per conversation, for validation against the source.

    n_turns and turns_sha256 (over role, newline, text, newline for each turn) come from the example that covers the
    full conversation. loss_chars and loss_sha256 cover all text within the loss masks, in order and unescaped.
    formatted_chars is the total length of all examples.
    """
    loss_text = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", _unescape_special_tokens(loss_text).alias("text")).alias(
            "reply"
        ),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(F.length("reply.text")).alias("loss_chars"),
        F.sha2(
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], ""), 256
        ).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def _distribute_targets(conversations: DataFrame) -> DataFrame:
    """Split each conversation's targets into chunks, one per row, and repartition them across tasks."""
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("targets"), F.lit(1)), F.lit(_EXAMPLES_PER_CHUNK)
    )
    return (
        conversations.withColumn("first", F.explode(chunk_starts))
        .withColumn("targets", F.slice("targets", F.col("first"), _EXAMPLES_PER_CHUNK))
        .repartition("conv_id", "first")
        .drop("first")
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.url_encode(turn["role"]),
        F.lit("\n"),
        _escape_special_tokens(turn["text"]),
        F.lit(TURN_END),
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")
