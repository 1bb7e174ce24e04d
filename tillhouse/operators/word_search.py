"""Multi-pattern search with Aho-Corasick: find all occurrences of a list of words in a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.functions.spans import Span
from tillhouse.session import materialize

BLOCK_CHARS = 2_000_000

SpanReader = Callable[[str, list[Span]], Any]

_SPANS_TYPE = pa.list_(pa.list_(pa.int32()))


def with_word_spans(
    df: DataFrame,
    text: Column,
    words: DataFrame,
    read_spans: SpanReader,
    result_type: pa.DataType,
    output_column: str,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add `output_column` by applying `read_spans` to each text and the spans where `words` occur in it.

    Words (the `word` column) are matched literally, including overlapping matches. Null text gives null. The list
    is sent to tasks in blocks of about `block_chars` characters. Each block's automaton scans every text once,
    without a shuffle, and appends to the spans materialized by earlier blocks. `df` can't be a streaming DataFrame.
    """
    blocks = _blocks(words, block_chars)
    block = next(blocks)
    spans_df = df.withColumn("_spans", F.lit(None).cast(from_arrow_type(_SPANS_TYPE)))
    for next_block in blocks:
        matched_spans = _search(block, lambda _, spans: spans, _SPANS_TYPE)(
            text, "_spans"
        )
        block = next_block
        spans_df = materialize(
            spans_df.withColumn("_spans", matched_spans), "word-spans"
        )
    return spans_df.withColumn(
        output_column, _search(block, read_spans, result_type)(text, "_spans")
    ).drop("_spans")


def _blocks(words: DataFrame, block_chars: int) -> Iterator[list[str]]:
    """Yield the distinct words in one or more blocks, each of at most `block_chars` characters or a single word."""
    block, size = [], 0
    for (word,) in words.select("word").distinct().toLocalIterator():
        if block and size + len(word) > block_chars:
            yield block
            block, size = [], 0
        block.append(word)
        size += len(word)
    yield block


def _search(
    words: list[str], read_spans: SpanReader, result_type: pa.DataType
) -> Callable[[Column, str], Column]:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in words:
        automaton.add_word(word)
    automaton.make_automaton()

    @F.arrow_udf(from_arrow_type(result_type))
    def search(texts: pa.Array, previous_span_lists: pa.Array) -> pa.Array:
        results = {None: None}
        texts = texts.to_pylist()
        for text, previous_spans in zip(texts, previous_span_lists, strict=True):
            if text not in results:
                matches = automaton.iter(text) if len(automaton) else []
                spans = [
                    *map(tuple, previous_spans.as_py() or []),
                    *((end + 1 - length, end + 1) for end, length in matches),
                ]
                results[text] = read_spans(text, spans)
        return pa.array([results[text] for text in texts], result_type)

    return search
