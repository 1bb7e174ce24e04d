import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.queries import substring_dedup
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.suffix_array import compute_lcp_array, build_suffix_array


def brute_force_dedup(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate substrings by brute force and return the removed spans and remaining bytes of each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        kept_bytes = np.frombuffer(data, np.uint8)[
            np.frombuffer(removed_mask, np.uint8) == 0
        ].tobytes()
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], kept_bytes)
        )
    return results


def outcomes(result_df) -> list[tuple[list[tuple[int, int]], bytes]]:
    rows = [row for _, row in sorted(collect_by_id(result_df).items())]
    return [
        (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=80).map(bytes),
    st.sampled_from([1, 3, 100]),
)
def test_two_stage_suffix_sort_matches_naive_sort(data, depth):
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array, depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(array, suffix_array, depth).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("size", "group_bytes"), [(100, 2**18), (100, 3000), (12, 3000)]
)
@pytest.mark.side_by_side
def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, size, group_bytes
):
    rng = random.Random(size)
    passage = generate_text(1, 200, "abcdéf汉")
    line = generate_text(2, 12)
    texts = [
        f"{generate_text(n + 10, 9)}{passage[rng.randrange(300) :][: rng.randrange(60, 400)]}{n}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text(n + 100, 20)} {line} {generate_text(n % 50 + 200, 20)}"
        for n in range(60)
    ]
    texts += [generate_text(3, 30)] * 60 + [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "xyz" * 3000,
        "\0" * 300,
        "a" * 9000,
    ]
    # The two halves of this text, appended below, reproduce it only across their document boundary.
    boundary_text = generate_text(4, 40)[:150]
    rng.shuffle(texts)
    texts += [
        boundary_text,
        boundary_text[:75],
        boundary_text[75:],
        f"[{boundary_text[:99]}]",
        f"({boundary_text[:100]})",
        generate_text(5, 15_000) + generate_text(5, 100),
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, texts), min_bytes=size, group_bytes=group_bytes
    )
    assert outcomes(result_df) == brute_force_dedup(texts, size)


@pytest.mark.side_by_side
def test_handles_edge_case_ids_and_conflicting_columns(spark):
    text = generate_text(1, 50)
    df = documents(
        spark, [text, text, "", text, text, None], [-5, -5, 2**62, 2**62, None, 7]
    )
    df = with_conflicting_columns(df, "start", "bytes", "piece", "kept_bytes")
    result_df = remove_duplicate_substrings(df)
    assert result_df.columns == [*df.columns, "removed_spans"]
    assert outcomes(result_df) == brute_force_dedup([text, None, text], 100)


@pytest.mark.side_by_side
def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_sample_matches_brute_force(spark, sample):
    rows = sorted(read_sample_rows(sample, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, brute_force_dedup([row["text"] for row in rows], 100), strict=True
        )
    ]
    assert sorted(substring_dedup(spark, sample).collect()) == expected
