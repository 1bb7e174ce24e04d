"""Strict, lossless parsing of JSON payloads with Spark's built-in parser."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import any_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomised so that producers cannot predict the field name.
_SENTINEL_FIELD = f"_{uuid.uuid4().hex[-15:]}"

# Spark converts fractional JSON numbers to strings via a double. Match numbers whose text this may change:
# at least eight integer digits, at least four decimal places, a trailing zero, or an exponent.
_LOSSY_NUMBER_PATTERN = r"[.eE](?<=\d.)(?:(?<=\d{8}\.)|(?<=[eE])[-+\d]|\d{4}|\d\d?0)"
# Group 1 skips strings and integers; group 2 captures the next number with a fraction or an exponent.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
# Escaped Unicode noncharacter that tags numbers while they are temporarily quoted as strings.
_NUMBER_TAG = r"\\ufdd0"


def with_parsed_object(
    df: DataFrame,
    text: Column,
    fields_ddl: str,
    output_col: str,
    has_fraction: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse `text` into the struct column `output_col`, which is null unless `text` is one complete JSON object.

    A field whose type doesn't match `fields_ddl` becomes null without affecting the others. `from_json` alone
    accepts trailing text and some malformed objects, so the payload is wrapped in an envelope. It must be the
    only array element before a sentinel, and the parser must reach the end of the envelope. The random field
    name prevents a payload from forging the sentinel or reopening the array.
    The result goes through `explode` so that Catalyst doesn't repeat the parse in every downstream filter.

    Objects that satisfy `has_fraction` are parsed again to preserve the original text of their numbers.
    When fractional numbers are rare, this is cheaper than `preserve_number_text`.
    """

    def parse_in_envelope(payload: Column) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            payload,
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}],"complete":true}}'),
        )
        return F.from_json(
            wrapped,
            f"{_SENTINEL_FIELD} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_FIELD} BOOLEAN>>, complete BOOLEAN",
            _STRICT_JSON_OPTIONS,
        )

    def reparse_if_fractional(envelope: Column) -> Column:
        return F.when(
            has_fraction(F.get(envelope[_SENTINEL_FIELD], 0)),
            parse_in_envelope(_quote_fractions(text)),
        ).otherwise(envelope)

    envelopes = F.array(parse_in_envelope(text))
    objects_path = f"_frame.{_SENTINEL_FIELD}"
    is_valid = f"_frame.complete AND size({objects_path}) = 2 AND get({objects_path}, 1).{_SENTINEL_FIELD}"
    return (
        df.withColumn(
            "_frame",
            F.explode(
                F.transform(envelopes, reparse_if_fractional)
                if has_fraction
                else envelopes
            ),
        )
        .withColumn(output_col, F.expr(f"if({is_valid}, get({objects_path}, 0), NULL)"))
        .drop("_frame")
    )


def preserve_number_text(text: Column) -> Column:
    """Quote fractional numbers to preserve their original text if parsing could alter any of them."""
    return F.when(text.rlike(_LOSSY_NUMBER_PATTERN), _quote_fractions(text)).otherwise(
        text
    )


def extract_json_field(text: Column, field_name: str) -> Column:
    """Extract a top-level field as JSON text, preserving the original text of its numbers."""
    tagged = F.get_json_object(_quote_fractions(text, _NUMBER_TAG), f"$.{field_name}")
    unquoted = F.regexp_replace(tagged, '"\ufdd0([-+.eE0-9]+)"', "$1")
    return F.when(text.rlike(_LOSSY_NUMBER_PATTERN), unquoted).otherwise(
        F.get_json_object(text, f"$.{field_name}")
    )


def _quote_fractions(text: Column, tag: str = "") -> Column:
    return F.regexp_replace(text, _NEXT_FRACTION_PATTERN, f'$1"{tag}$2"')


def may_contain_words(text: Column, *word_groups: Sequence[str]) -> Column:
    """Build a cheap pre-filter for raw JSON that is false only if some word group has no match in `text`.

    Words may include their surrounding quotes. Text with a Unicode escape that could encode a word always passes.
    """
    conditions = [
        any_of([text.contains(word) for word in words])
        for words in word_groups
        if all(re.fullmatch(r'"?\w+"?', word, re.ASCII) for word in words)
    ]
    return reduce(and_, conditions, F.lit(True)) | text.contains("\\u00")
