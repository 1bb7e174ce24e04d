import itertools
import random
import re

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import odd_sketch, sql
from tillhouse.llm.minhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tillhouse.llm.queries import minhash_duplicates


def brute_force_components(texts: list[str | None], size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[n : n + size])
            for n in range(max(len(tokens) - size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    components = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * (overlap := len(left & right)) >= 80 * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), component, component == n)
        for n, component in enumerate(components)
    ]


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize(("size", "block_shingles"), [(4, 6000), (5, 400_000)])
@pytest.mark.side_by_side
def test_near_threshold_clusters_chains_and_edge_cases_match_brute_force(
    spark, size, block_shingles
):
    rng = random.Random(size)
    texts = [
        replace_random_words(rng, generate_text(1, 150), rng.choice([1, 2, 3, 3, 4]))
        for _ in range(150)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, _: replace_random_words(rng, text, 2),
        initial=generate_text(2, 120),
    )
    # Against the full set of 100 shingles, the first 80 exactly meet the Jaccard threshold and the last 79 miss it.
    boundary_words = generate_text(3, 99 + size).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:-20]),
        " ".join(boundary_words[21:]),
    ]
    texts += [generate_text(4, 30)] * 40 + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        " a\tB ",
        "a b a",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    texts += [
        generate_text(5, 60_000),
        generate_text(5, 55_000),
        generate_text(5, 30_000),
    ]
    rng.shuffle(texts)
    components_df = find_near_duplicate_components(
        documents(spark, texts), shingle_words=size, block_shingles=block_shingles
    )
    assert sorted(components_df.collect()) == brute_force_components(texts, size)


@pytest.mark.parametrize(
    ("similarity", "spread"), [(0.8, 0.028), (0.95, 0.012), (1, 0)]
)
def test_sketches_estimate_high_similarities_accurately(similarity, spread):
    unions = np.random.default_rng(1).integers(0, 2**63, (200, 400), dtype=np.uint64)
    set_size = round(400 * (1 + similarity) / 2)
    samples = odd_sketch.compute_minhash_samples(
        [*unions[:, :set_size], *unions[:, -set_size:]]
    )
    distances = odd_sketch.pairwise_hamming_distances(
        odd_sketch.compute_odd_sketches(samples)
    )
    errors = odd_sketch.estimate_similarity(np.diagonal(distances, 200)) - similarity
    assert np.sqrt((errors**2).mean()) <= spread
    assert (
        np.diagonal(distances, 200).max()
        <= odd_sketch.max_sketch_distance(0.8)
        < np.diagonal(distances, 1).min()
    )
    bands = odd_sketch.compute_band_keys(samples, 0.8)
    assert (bands[:200] == bands[200:]).any(axis=1).all()


@pytest.mark.side_by_side
def test_keeps_one_full_row_per_cluster_despite_invalid_ids_and_conflicting_columns(
    spark,
):
    text = generate_text(1, 50)
    docs_df = documents(
        spark,
        [text, text, text + " more", "a", "b", None, text],
        [5, 5, 6, 7, 7, 8, None],
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "component", "sketch", "row", "id", "order"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduped_df).items()
    } == {5: text, 7: "b", 8: None}


@pytest.mark.side_by_side
def test_empty_input(spark):
    assert find_near_duplicate_components(documents(spark, [])).count() == 0


@pytest.mark.side_by_side
def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match=re.escape("threshold must be above 0")):
        find_near_duplicate_components(documents(spark, []), threshold=0)


@pytest.mark.side_by_side
def test_matches_reference_sql_on_sample_data(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(sql.MINHASH_DUPLICATES).fetchall()
    assert sorted(minhash_duplicates(spark, sample).collect()) == sorted(expected)
