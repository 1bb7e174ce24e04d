"""Keyword segmentation, word counts and span merging based on the dictionary matches in a text.

These helpers run on executors, after `operators.word_search` has found the matches.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Zero-based (start, end) offsets in code points; the end is exclusive.
Span = tuple[int, int]
# Splits a text into keywords, given the spans of its dictionary matches.
Segmenter = Callable[[str, list[Span]], list[str]]

HAN_PATTERN = "[一-鿿]"

_HAN_NUMERALS = "零一二两三四五六七八九十百千万"
# Units and measure words that follow a number in search queries.
_UNITS = (
    "千克 公斤 毫升 厘米 毫米 英寸 毫安 克 斤 升 米 寸 瓦 匹 码 元 岁 年 月 天 "
    "个 件 台 部 只 双 条 盒 箱 袋 瓶 罐 包 套 张 本 支 片"
).split()

_ATOMIC_TOKEN_PATTERN = re.compile(f"[a-z0-9]+|{HAN_PATTERN}")
_LATIN_TOKEN_PATTERN = re.compile(r"[a-z0-9]+(?:(?<=[0-9])\.[0-9][a-z0-9]*)*")


def build_quantity_pattern(units: Iterable[str]) -> re.Pattern:
    """Compile a regex for a number of any length, in digits or Han numerals, followed by the longest matching unit."""
    longest_first = sorted(filter(None, units), key=lambda unit: (-len(unit), unit))
    unit_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
    return re.compile(rf"(?:[0-9]+(?:\.[0-9]+)?|[{_HAN_NUMERALS}]+)(?:{unit_pattern})")


_QUANTITY_PATTERN = build_quantity_pattern(_UNITS)


def longest_match(text: str, spans: list[Span]) -> list[str]:
    """Segment by forward maximum matching, falling back to an alphanumeric run or a single Han character."""
    max_end_by_start = dict(sorted(spans))
    keywords, position = [], 0
    while token := _ATOMIC_TOKEN_PATTERN.search(text, position):
        position = max_end_by_start.get(token.start(), token.end())
        keywords.append(text[token.start() : position])
    return keywords


def smart(
    text: str, spans: list[Span], quantity: re.Pattern = _QUANTITY_PATTERN
) -> list[str]:
    """Find the lowest-cost segmentation, keeping decimals and numbers with units as single tokens.

    Segmentations are ranked by fewest unmatched characters, then fewest keywords, then most even
    keyword lengths. Ties go to the segmentation whose longer words are further right.
    """
    word_ends = defaultdict(set)
    for start, end in spans:
        word_ends[start].add(end)

    # Dynamic programming table: position -> (lowest cost of segmenting that suffix, end of its first token).
    best = {len(text): ((0, 0, 0), len(text))}
    for start in reversed(range(len(text))):
        if not _ATOMIC_TOKEN_PATTERN.match(text[start]):
            unmatched_count, *other_costs = best[start + 1][0]
            best[start] = ((unmatched_count + 1, *other_costs), start + 1)
            continue
        continues_latin = start > 0 and _LATIN_TOKEN_PATTERN.fullmatch(
            text, start - 1, start + 1
        )
        patterns = () if continues_latin else (_LATIN_TOKEN_PATTERN, quantity)
        ends = word_ends[start] | {
            match.end() for pattern in patterns if (match := pattern.match(text, start))
        }
        candidates = [(end, 0) for end in ends]
        if continues_latin or not text[start].isascii():
            candidates.append((start + 1, 1))
        best[start] = min(
            (_extend_cost(best[end][0], end - start, unmatched), end)
            for end, unmatched in candidates
        )

    keywords, position = [], 0
    while token := _ATOMIC_TOKEN_PATTERN.search(text, position):
        position = best[token.start()][1]
        keywords.append(text[token.start() : position])
    return keywords


def _extend_cost(
    cost: tuple[int, int, int], length: int, unmatched: int
) -> tuple[int, int, int]:
    unmatched_count, keyword_count, squared_length_sum = cost
    return (
        unmatched_count + unmatched,
        keyword_count + 1,
        squared_length_sum + length**2,
    )


def word_counts(text: str, spans: list[Span]) -> list[tuple[str, int, int]]:
    """Return (word, occurrence count, 1-based first position) for each matched word."""
    starts_by_word = defaultdict(list)
    for start, end in spans:
        starts_by_word[text[start:end]].append(start)
    return [
        (word, len(starts), min(starts) + 1) for word, starts in starts_by_word.items()
    ]


def covered_stretches(text: str, spans: list[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans into a sorted list of disjoint spans."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
