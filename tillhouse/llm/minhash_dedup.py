"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification of the full shingle sets.

Only connected components are needed, so pairs that are already in the same component are skipped:

1. Documents whose shingle sets have the same 128-bit digest are merged up front.
2. Each document is verified against its most similar bucket leader (the lowest doc_id in a bucket). This merges a
   near-duplicate cluster of any size with one comparison per member.
3. Buckets that still span several components are split into bounded-size tiles, and all cross-component pairs are
   compared by sketch distance.
4. Documents with a sketch match are regrouped by their bucket's largest component, so each text is shuffled once
   rather than once per band. These groups are tiled in the same way and their pairs verified exactly.

Pairs are only generated within a tile, and each tile emits at most one edge per document.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import odd_sketch
from tillhouse.llm.arrays import flatten_lists, build_list_array, lengths_to_offsets
from tillhouse.llm.tables import deduplicate_by_id, sanitize_text, with_text_fields
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import join_lookup
from tillhouse.session import ScratchSpace, materialize

_SIGNATURE_SCHEMA = (
    "n_shingles BIGINT, set_key BINARY, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
)
_MEMBERS_SCHEMA = "bucket BIGINT, doc_id BIGINT"
# Minimum document weight, in shingles. This bounds the number of documents per block as well as their total size.
_MIN_WEIGHT = 500


def find_near_duplicate_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Group `documents` (doc_id, text) into connected components by Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A document's shingle set is its distinct
    n-grams of `shingle_words` words; a shorter document forms a single shingle. Every edge is verified exactly. The
    LSH bands and sketches have a false negative rate of about one in a million at the threshold, and lower above it.
    `block_shingles` limits how much data a task compares at once and doesn't affect the result.

    Returns doc_id, n_shingles, component_id (the lowest doc_id in the component) and kept (true for that document).
    Documents with null text or no words match nothing. Rows with a null doc_id are dropped, and duplicate doc_ids
    are resolved by keeping the row with the greatest text. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        "doc_id",
        "text",
    )
    with ScratchSpace(documents.sparkSession, "near-duplicates") as scratch:
        signatures = with_text_fields(
            texts,
            partial(_compute_signatures, shingle_words, threshold),
            _SIGNATURE_SCHEMA,
            batch_bytes=2**21,
        )
        signatures = scratch.store(signatures.drop("text"))
        canonical_ids = (
            signatures.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("first"))
        )
        distinct_signatures = signatures.join(
            canonical_ids.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"
        )
        members = scratch.store(_get_bucket_members(distinct_signatures))
        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
        candidates = signatures.select("doc_id", "sketch", weight).join(
            members, "doc_id", "left_semi"
        )
        candidates = scratch.store(texts.join(candidates, "doc_id"))
        verify_tiles = partial(_verify_candidates, candidates, shingle_words, threshold)

        roots = find_component_roots(
            verify_tiles(_pair_with_leaders(members, candidates, threshold))
        )
        assignments = candidates.select("doc_id", "weight").join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        )
        build_tiles = partial(
            _assign_tiles,
            assignments.withColumn("component", F.coalesce("root", "doc_id")),
            block_shingles,
        )
        sketches = _collect_tile_members(
            build_tiles(members), candidates, "doc_id", "largest", "component", "sketch"
        )
        near_members = scratch.store(
            sketches.mapInArrow(
                partial(_filter_near_members, threshold), _MEMBERS_SCHEMA
            ).distinct()
        )
        roots = find_component_roots(
            roots.union(verify_tiles(build_tiles(near_members)))
        )

        labelled = join_lookup(
            signatures.select("doc_id", "n_shingles", "set_key"),
            canonical_ids,
            ["set_key"],
            "left",
        )
        labelled = labelled.withColumn("node", F.coalesce("first", "doc_id")).join(
            roots, "node", "left"
        )
        component = F.coalesce("root", "node")
        is_kept = (component == F.col("doc_id")).alias("kept")
        return materialize(
            labelled.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            ),
            "groups",
        )


def drop_near_duplicates(documents: DataFrame, **match_options: float) -> DataFrame:
    """Keep one full row per component found by `find_near_duplicate_components` with `match_options`."""
    kept_ids = (
        find_near_duplicate_components(documents, **match_options)
        .filter("kept")
        .select("doc_id")
    )
    return deduplicate_by_id(documents, "doc_id", "text").join(
        kept_ids, "doc_id", "left_semi"
    )


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket with multiple documents, with the lowest doc_id as the leader."""
    members = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return join_lookup(
        members, buckets.filter("size > 1").drop("size"), ["bucket"], "inner"
    )


def _pair_with_leaders(
    members: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Pair each document with its nearest bucket leader in a tile, if their sketch distance is within the limit."""
    leaders = candidates.select(
        F.col("doc_id").alias("leader"), F.col("sketch").alias("leader_sketch")
    )
    xor_bit_counts = F.zip_with(
        "sketch",
        "leader_sketch",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    return (
        members.filter("doc_id != leader")
        .select("doc_id", "leader")
        .distinct()
        .join(leaders, "leader")
        .join(candidates.select("doc_id", "sketch"), "doc_id")
        .withColumn(
            "distance",
            F.aggregate(xor_bit_counts, F.lit(0), lambda acc, bits: acc + bits),
        )
        .groupBy("doc_id")
        .agg(F.min(F.struct("distance", "leader")).alias("nearest"))
        .filter(F.col("nearest.distance") <= odd_sketch.max_sketch_distance(threshold))
        .select(
            F.col("doc_id").alias("tile"),
            F.explode(F.array("nearest.leader", "doc_id")).alias("doc_id"),
        )
        .withColumn("component", F.col("doc_id"))
    )


def _assign_tiles(
    placed: DataFrame, block_shingles: int, members: DataFrame
) -> DataFrame:
    """Assign bucket members to tiles so that every cross-component pair in a bucket shares a `tile`.

    A tile is a pair of blocks from one bucket. The bucket's largest component gets dedicated blocks, which are paired
    with all other blocks but not with each other, so the cost of a large duplicate cluster is linear in its size.
    """
    members = members.join(placed.select("doc_id", "component", "weight"), "doc_id")
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "component")).alias("largest"),
        )
        .filter("total > largest.weight")
        .select(
            "bucket",
            F.col("largest.component").alias("largest"),
            F.ceil(F.col("largest.weight") / block_shingles).alias("own_blocks"),
            F.ceil((F.col("total") - F.col("largest.weight")) / block_shingles).alias(
                "other_blocks"
            ),
        )
    )
    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_largest, -1 - F.pmod(doc_hash, "own_blocks")).otherwise(
        F.pmod(doc_hash, "other_blocks")
    )
    partner_blocks = F.sequence(
        F.when(in_largest, 0).otherwise(-F.col("own_blocks")), F.col("other_blocks") - 1
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        join_lookup(members, mixed_buckets, ["bucket"], "inner")
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.array_remove(partner_blocks, F.col("block")))
        )
        .select(tile.alias("tile"), "doc_id", "component", "largest")
    )


def _collect_tile_members(
    tiles: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per tile, with `columns` collected into a `members` array of structs."""
    rows = tiles.join(candidates, "doc_id").repartition("tile")
    return rows.groupBy("tile").agg(F.collect_list(F.struct(*columns)).alias("members"))


def _verify_candidates(
    candidates: DataFrame, shingle_words: int, threshold: float, tiles: DataFrame
) -> DataFrame:
    """Return (node, root) edges connecting the components that match by exact Jaccard similarity within each tile."""
    texts = _collect_tile_members(tiles, candidates, "component", "sketch", "text")
    return texts.mapInArrow(
        partial(_find_exact_links, shingle_words, threshold), "node BIGINT, root BIGINT"
    )


def _compute_signatures(
    shingle_words: int, threshold: float, batches: Iterator[pa.Array]
) -> Iterator[list]:
    def to_list_array(rows: np.ndarray) -> pa.Array:
        return build_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])

    for texts in batches:
        shingle_sets = odd_sketch.hash_shingle_sets(texts, shingle_words)
        samples = odd_sketch.compute_minhash_samples(shingle_sets)
        yield [
            [len(shingles) for shingles in shingle_sets],
            [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
            to_list_array(odd_sketch.compute_band_keys(samples, threshold)),
            to_list_array(odd_sketch.compute_odd_sketches(samples)),
        ]


def _compare_sketches(
    threshold: float, batch: pa.RecordBatch
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield each tile's members, their components, and a mask of cross-component pairs with similar sketches."""
    max_distance = odd_sketch.max_sketch_distance(threshold)
    members, offsets = flatten_lists(batch["members"])
    components = members.field("component").to_numpy()
    sketches = (
        members.field("sketch")
        .flatten()
        .to_numpy()
        .reshape(-1, odd_sketch.SKETCH_WORDS)
    )
    for start, end in itertools.pairwise(offsets.tolist()):
        tile_components = components[start:end]
        distances = odd_sketch.pairwise_hamming_distances(sketches[start:end])
        yield members[start:end], tile_components, (distances <= max_distance) & (
            tile_components[:, None] != tile_components
        )


def _filter_near_members(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has_candidate = np.concatenate(
            [
                pair_mask.any(axis=1)
                for _, _, pair_mask in _compare_sketches(threshold, batch)
            ]
        )
        near_members = batch["members"].flatten().filter(has_candidate)
        yield pa.record_batch(
            {
                "bucket": near_members.field("largest"),
                "doc_id": near_members.field("doc_id"),
            }
        )


def _find_exact_links(
    shingle_words: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    for batch in batches:
        edges = [np.zeros((2, 0), np.int64)]
        for members, components, pair_mask in _compare_sketches(threshold, batch):
            shingle_sets = odd_sketch.encode_shingle_sets(
                members.field("text"), shingle_words
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            in_current_set = np.zeros(
                max(shingles[-1] for shingles in shingle_sets) + 1, bool
            )
            roots = components.copy()
            for i, shingles in enumerate(shingle_sets):
                neighbours = i + np.flatnonzero(
                    pair_mask[i, i:] & (roots[i:] != roots[i])
                )
                if not len(neighbours):
                    continue
                in_current_set[shingles] = True
                overlap = in_current_set[
                    np.concatenate([shingle_sets[j] for j in neighbours])
                ]
                overlap = np.add.reduceat(
                    overlap, lengths_to_offsets(sizes[neighbours])[:-1], dtype=np.int64
                )
                in_current_set[shingles] = False
                is_match = (
                    overlap * min_jaccard.denominator
                    >= (sizes[i] + sizes[neighbours] - overlap) * min_jaccard.numerator
                )
                roots_to_merge = np.append(roots[neighbours[is_match]], roots[i])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            edges.append(np.stack([components, roots])[:, components != roots])
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["node", "root"])
