import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, read_sample_rows, with_conflicting_columns
from tillhouse.llm.embedding_dedup import find_embedding_components
from tillhouse.llm.product_quantiser import ProductQuantiser
from tillhouse.llm.queries import embedding_duplicates


def vectors(spark, embeddings, ids=None):
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {
                "vec_id": ids,
                "embedding": pa.array(list(embeddings), pa.list_(pa.float64())),
            }
        )
    )


def unit(embeddings: np.ndarray) -> np.ndarray:
    return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, embeddings: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=embeddings.shape)
    orthogonal = unit(
        orthogonal - embeddings * (embeddings * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * embeddings + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    src, dst = np.nonzero(unit(embeddings) @ unit(embeddings).T >= 0.9)
    components = np.arange(len(embeddings))
    while (components[src] != components[dst]).any():
        np.minimum.at(components, src, components[dst])
    return np.bincount(src) - 1, components


def columns(result_df) -> tuple[np.ndarray, np.ndarray]:
    table = result_df.toArrow().sort_by("vec_id")
    assert np.array_equal(
        table["kept"], table["vec_id"].to_numpy() == table["component_id"].to_numpy()
    )
    return table["n_links"].to_numpy(), table["component_id"].to_numpy()


@pytest.mark.side_by_side
def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(1500, 64)))
    embeddings = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:1000], 0.9001),
            7 * rotate_vectors(rng, base[1000:], 0.8999),
        ]
    )
    (actual, _), (expected, _) = columns(
        find_embedding_components(vectors(spark, embeddings), sample_size=1024)
    ), brute_force_components(embeddings)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.97


@pytest.mark.side_by_side
def test_clusters_duplicates_and_chains_across_blocks_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(300, 20)))
    chain = [base[2:3]]
    for _ in range(25):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    cluster = rotate_vectors(rng, base[[0] * 250], 0.95)
    embeddings = rng.permutation(
        np.vstack([base, cluster, cluster[:20], base[[1] * 200], 2 * base[1:2], *chain])
    )
    actual = columns(
        find_embedding_components(vectors(spark, embeddings), recall=1, block_size=64)
    )
    assert np.array_equal(actual, brute_force_components(embeddings))


def test_lookup_table_distances_are_within_quantisation_error():
    embeddings = unit(np.random.default_rng(3).normal(size=(2000, 64))).astype(
        np.float32
    )
    quantiser = ProductQuantiser(
        embeddings, lists=40, subspaces=8, threshold=0.9, recall=0.99
    )
    list_ids, probed, codes, errors = quantiser.encode(embeddings)
    in_list = list_ids == list_ids[0]
    estimates = np.sqrt(
        quantiser.squared_distances(list_ids[0], codes[in_list], embeddings)
    )
    assert (
        np.abs(
            estimates - np.linalg.norm(embeddings[in_list, None] - embeddings, axis=2)
        )
        <= errors[in_list, None] + 1e-3
    ).all()
    assert (estimates <= np.sqrt(0.2) + errors[in_list, None]).mean() < 0.01
    assert probed.mean() < 0.2


@pytest.mark.side_by_side
def test_handles_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [np.inf, 1.0],
        [1, 0, 0],
    ]
    similar = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e299], [1e-300, 0.0]]
    vectors_df = vectors(
        spark,
        [*singletons, *similar, similar[0], [-1.0, 0.0], similar[0]],
        [*range(13), 9, 9, None],
    )
    actual = collect_by_id(
        find_embedding_components(
            with_conflicting_columns(vectors_df, "node", "root", "n_links", "list")
        ),
        "vec_id",
    )
    assert {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in actual.items()
    } == {vec_id: (0, vec_id) if vec_id < 9 else (3, 9) for vec_id in range(13)}


@pytest.mark.side_by_side
def test_empty_and_single_vector_input(spark):
    assert find_embedding_components(vectors(spark, [])).count() == 0
    assert find_embedding_components(vectors(spark, [[3.0]])).collect() == [
        (0, 0, 0, True)
    ]


@pytest.mark.side_by_side
def test_matches_brute_force_on_sample_data(spark, sample):
    rows = sorted(read_sample_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_components(np.array([row["embedding"] for row in rows]))
    assert np.array_equal(columns(embedding_duplicates(spark, sample)), expected)
