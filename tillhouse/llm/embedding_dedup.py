"""Near-duplicate embedding detection using product quantisation with exact reranking.

Each vector is assigned to one inverted list and probes a few. A list's members and the queries that probe it are
partitioned into tiles of bounded size. Within a tile, lookup tables select candidate pairs, which are verified by exact
cosine similarity. Candidate selection allows for each code's quantisation error, so it has no false negatives. Pairs
are never shuffled: a tile emits only each vector's link count and the root of its local connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.product_quantiser import ProductQuantiser
from tillhouse.llm.tables import deduplicate_by_id
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import join_lookup
from tillhouse.session import ScratchSpace, materialize

_INDEX_SCHEMA = "node BIGINT, copies BIGINT, embedding ARRAY<DOUBLE>, home INT, probes ARRAY<INT>, code BINARY, error FLOAT"
_SEARCH_RESULT_SCHEMA = "node BIGINT, n_links BIGINT, root BIGINT"
_SUBSPACE_DIMENSIONS = 8
_SAMPLE_PER_LIST = 16
_ROWS_PER_BATCH = 512
# Upper bound on the float32 rounding error in a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-3


def find_embedding_components(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 2**15,
    block_size: int = 2048,
) -> DataFrame:
    """Find the connected components of `vectors` (vec_id, embedding), linked by cosine similarity >= `threshold`.

    Similarities are computed in double precision. Enough lists are probed to reach `recall` for pairs exactly at the
    threshold. The quantiser is fitted on at most `sample_size` distinct vectors, which caps the number of lists at
    `sample_size` / 16; the ideal number for n vectors is sqrt(n). Every vector is both indexed and used as a query.
    `block_size` limits how many vectors a task compares at once and doesn't affect the result.

    Returns vec_id, n_links (the number of other vectors linked to it), component_id (the minimum vec_id in its
    component) and kept (whether vec_id equals component_id). Identical vectors are linked. Vectors that are null,
    empty or zero, or contain a null or non-finite value, are never linked, and neither are vectors of different
    lengths. Rows with a null vec_id are dropped, and rows that share one are deduplicated to the greatest vector.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must be above 0 and at most 1")
    embeddings = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    embeddings = deduplicate_by_id(embeddings, "vec_id", "embedding")
    with ScratchSpace(vectors.sparkSession, "near-vectors") as scratch:
        by_embedding = embeddings.filter(_is_finite_nonzero("embedding")).groupBy(
            "embedding"
        )
        distinct_vectors = scratch.store(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        if quantiser := _fit_quantiser(
            distinct_vectors, threshold, recall, sample_size
        ):
            index = scratch.store(
                distinct_vectors.mapInArrow(
                    partial(_index_batches, quantiser), _INDEX_SCHEMA
                )
            )
            search_results = scratch.store(
                _search_index(index, quantiser, threshold, block_size)
            )
        else:
            search_results = vectors.sparkSession.createDataFrame(
                [], _SEARCH_RESULT_SCHEMA
            )

        link_counts = search_results.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        nodes = distinct_vectors.join(link_counts, "node", "left").join(
            find_component_roots(search_results.drop("n_links")), "node", "left"
        )
        component_id = F.coalesce("root", "node", "vec_id")
        components = join_lookup(embeddings, nodes, ["embedding"], "left").select(
            "vec_id",
            (
                F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
            ).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return materialize(components, "vector-groups")


def _is_finite_nonzero(vector: str) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.isnotnull(value) & (F.abs(value) < float("inf"))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _fit_quantiser(
    distinct_vectors: DataFrame, threshold: float, recall: float, sample_size: int
) -> ProductQuantiser | None:
    if not (count := distinct_vectors.count()):
        return None
    sample_key = F.pmod(F.xxhash64("node"), F.lit(2**53)) / 2**53
    sample_df = (
        distinct_vectors.filter(sample_key * count < 2 * sample_size + 64)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    values, offsets = _rescale_vectors(
        sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    n_subspaces = math.ceil(np.median(np.diff(offsets)) / _SUBSPACE_DIMENSIONS)
    sample = _to_unit_vectors(values, offsets, n_subspaces * _SUBSPACE_DIMENSIONS)
    n_lists = max(1, min(math.isqrt(count), len(sample) // _SAMPLE_PER_LIST))
    return ProductQuantiser(sample, n_lists, n_subspaces, threshold, recall)


def _search_index(
    index: DataFrame, quantiser: ProductQuantiser, threshold: float, block_size: int
) -> DataFrame:
    """Compare every block of each inverted list's members with every block of the queries that probe it."""
    probes = index.withColumn("list", F.explode("probes")).withColumn(
        "length", F.size("embedding")
    )
    block_counts = probes.groupBy("list", "length").agg(
        F.ceil(F.count_if(F.col("home") == F.col("list")) / block_size).alias(
            "member_blocks"
        ),
        F.ceil(F.count("*") / block_size).alias("query_blocks"),
    )
    probes = join_lookup(
        probes, block_counts.filter("member_blocks > 0"), ["list", "length"], "inner"
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str, *columns: str):
        block = F.pmod(F.xxhash64("node"), f"{side}_blocks").alias(f"{side}_block")
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        ).alias(f"{other_side}_block")
        df = df.select(
            "list",
            "length",
            block,
            other_blocks,
            "node",
            "copies",
            "embedding",
            *columns,
        )
        # Re-alias the columns to avoid ambiguous references, since both sides come from the same DataFrame.
        return df.toDF(*df.columns).groupBy(
            "list", "length", "member_block", "query_block"
        )

    members = group_by_tile(
        probes.filter("home = list"), "member", "query", "probes", "code", "error"
    )
    tiles = members.cogroup(group_by_tile(probes, "query", "member", "home"))
    return tiles.applyInArrow(
        lambda left, right: _search_tile(quantiser, threshold, left, right),
        _SEARCH_RESULT_SCHEMA,
    )


def _index_batches(
    quantiser: ProductQuantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            unit_vectors = _to_unit_vectors(
                *_rescale_vectors(rows["embedding"]), quantiser.dimensions
            )
            list_ids, probe_mask, codes, errors = quantiser.encode(unit_vectors)
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ("node", "copies", "embedding")},
                    "home": list_ids.astype(np.int32),
                    "probes": build_list_array(
                        probe_mask.nonzero()[1].astype(np.int32),
                        lengths_to_offsets(probe_mask.sum(axis=1)),
                    ),
                    "code": build_binary_array(
                        codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
                    ).cast(pa.binary()),
                    "error": errors.astype(np.float32),
                }
            )


def _search_tile(
    quantiser: ProductQuantiser, threshold: float, members: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return the link count and local component root of each linked vector in a tile.

    Links are counted at both endpoints. If two vectors probe each other's lists, the pair is counted only when the
    smaller node id is the query.
    """
    nodes = np.concatenate([members["node"], queries["node"]]).astype(np.int64)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    if len(members) and len(queries):
        copies = np.concatenate([members["copies"], queries["copies"]])
        vectors = pa.chunked_array(
            members["embedding"].chunks + queries["embedding"].chunks
        ).combine_chunks()
        values, offsets = _rescale_vectors(vectors)
        exact_vectors = values.reshape(len(nodes), -1)
        unit_vectors = _to_unit_vectors(values, offsets, quantiser.dimensions)
        norms = np.linalg.norm(exact_vectors, axis=1)
        codes = flatten_bytes(members["code"].combine_chunks())[0].reshape(
            len(members), -1
        )
        max_sq_distance = (
            math.sqrt(2 - 2 * threshold) + members["error"].to_numpy()[:, None]
        ) ** 2 + _ROUNDING_TOLERANCE
        probes, probe_offsets = flatten_lists(members["probes"].combine_chunks())
        probe_mask = np.zeros((len(members), len(quantiser.centres)), bool)
        probe_mask[
            np.repeat(np.arange(len(members)), np.diff(probe_offsets)),
            probes.to_numpy(),
        ] = True
        list_ids = np.concatenate([members["list"], queries["home"]])

        for start in range(len(members), len(nodes), _ROWS_PER_BATCH):
            candidates = (
                quantiser.squared_distances(
                    list_ids[0], codes, unit_vectors[start : start + _ROWS_PER_BATCH]
                )
                <= max_sq_distance
            )
            member_idx = np.flatnonzero(candidates.any(axis=1))
            query_idx = start + np.flatnonzero(candidates.any(axis=0))
            links = candidates[np.ix_(member_idx, query_idx - start)]
            links &= (nodes[query_idx] < nodes[member_idx, None]) | ~probe_mask[
                np.ix_(member_idx, list_ids[query_idx])
            ]
            links &= (
                exact_vectors[member_idx]
                @ exact_vectors[query_idx].T
                / (norms[member_idx, None] * norms[query_idx])
                >= threshold
            )
            n_links[member_idx] += links @ copies[query_idx]
            n_links[query_idx] += copies[member_idx] @ links
            rows, columns = links.nonzero()
            roots = _union_pairs(roots, member_idx[rows], query_idx[columns])
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given index pairs with vectorised union-find and return the root of each index."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, scaling each vector losslessly by a power of two so squaring can't overflow."""
    values, offsets = flatten_lists(vectors)
    values = values.to_numpy()
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, np.repeat(-exponents, np.diff(offsets))), offsets


def _to_unit_vectors(
    values: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """L2-normalise vectors and pad or truncate them to `dimensions`. Resizing never increases pairwise distances."""
    lengths = np.minimum(np.diff(offsets), dimensions)
    rows = np.zeros((len(lengths), dimensions))
    rows[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return (rows / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[:, None]).astype(
        np.float32
    )
