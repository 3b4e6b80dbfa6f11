"""Cluster near-duplicate documents by weighted Jaccard similarity over bags of word shingles.

Two documents are a candidate pair if their BagMinHash signatures share an LSH band, and get an edge
if their exact similarity meets the threshold. Clusters are the connected components of this graph.
All candidate pairs are covered without enumerating the pairs in a bucket:

1. Documents with identical bags are deduplicated into one node.
2. Each bucket member is compared with the bucket's most central member. This resolves most buckets,
   regardless of size, with one comparison per member.
3. If the other members still span multiple clusters, they are partitioned into blocks of bounded
   weight. Block pairs are compared exactly and emit only the edges that merge clusters.

Bag, bucket, centre and shingle keys can be heavily skewed, so joins on them use ``Lanes``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.common import optimizer_barrier
from voltlake.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from voltlake.llm.batches import (
    list_array,
    map_texts,
    counts_to_offsets,
    parent_indices,
    struct_array,
)
from voltlake.llm.components import connected_components, merge_components
from voltlake.llm.lanes import Lanes
from voltlake.llm.runtime import is_broadcastable, semi_join_keys, materialize_as_table

# A signature needs about 1,000 points even for a short text, so also cap the rows per chunk.
TEXTS_PER_CHUNK = 256
# Each node counts as at least this many shingles, which bounds the number of nodes per block.
MIN_LOAD = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 3 in a million at the threshold and lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    # Number of shingles per block of a bucket. Bounds memory use and does not affect results.
    block_weight: int = 100_000


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    Texts are lowercased and split on whitespace, without truncation. A text shorter than one
    shingle is treated as a single shingle, so null, empty and blank texts form one cluster.
    Duplicate rows get the same result. Rows with a null id cannot be referenced and are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")
    ).where(F.col("node").isNotNull())
    signatures = materialize_as_table(_compute_minhash_signatures(texts, config))
    bags = materialize_as_table(
        signatures.groupBy("bag").agg(
            F.min("node").alias("node"), F.count("*").alias("count")
        )
    )
    clusters = _cluster_nodes(
        signatures.join(bags, ["bag", "node"], "left_semi"), texts, config
    )
    bag_clusters = materialize_as_table(
        _with_cluster_id(bags, clusters).select("bag", "class_id")
    )
    assignments = Lanes.plan(bags, "bag", "node").join(
        signatures.select("node", "bag"), bag_clusters
    )
    return assignments.select(
        F.col("node").alias(id_column),
        "class_id",
        F.expr("node = class_id").alias("kept"),
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the connected components of the similarity graph.

    The nodes must have signatures and distinct bags.
    """
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node", "weight")
    shared_buckets = materialize_as_table(
        entries.groupBy("bucket").count().where("count > 1")
    )
    bucket_lanes = Lanes.plan(shared_buckets, "bucket", "node")
    members = materialize_as_table(
        _bucket_members(entries, shared_buckets, bucket_lanes)
    )
    shingles = materialize_as_table(
        _shingle_candidates(
            texts, materialize_as_table(members.select("node").distinct()), config
        )
    )

    non_centres = materialize_as_table(_assign_bucket_centres(members, bucket_lanes))
    clusters = connected_components(
        _find_edges_to_centres(non_centres, shingles, config.threshold)
    )
    clustered_members = materialize_as_table(_with_cluster_id(non_centres, clusters))
    edges = _find_cross_cluster_edges(clustered_members, bucket_lanes, shingles, config)
    return merge_components(clusters, connected_components(edges))


def _compute_minhash_signatures(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def hash_chunk(chunk: pa.Array) -> pa.Array:
        bags = Bags.of_shingles(chunk.to_pylist(), config.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, config.bands * config.rows), config.bands
        )
        weights = bags.total_weights
        bag_contents = np.split(bags.occurrences(), np.cumsum(weights)[:-1])
        return struct_array(
            bag=pa.array(map(xxhash.xxh3_128_digest, bag_contents), pa.binary()),
            weight=weights,
            buckets=list_array(
                np.full(len(band_keys), config.bands), band_keys.ravel()
            ),
        )

    schema = "bag binary, weight long, buckets array<long>"
    signature = map_texts("text", hash_chunk, schema, chunk_rows=TEXTS_PER_CHUNK)
    return texts.select("node", signature.alias("signature")).select(
        "node", "signature.*"
    )


def _shingle_candidates(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute shingles for candidate nodes only, as the full set would exceed the corpus size."""

    def shingle_chunk(chunk: pa.Array) -> pa.Array:
        bags = Bags.of_shingles(chunk.to_pylist(), config.shingle_words)
        return list_array(bags.total_weights, bags.occurrences())

    candidates = (
        semi_join_keys(texts, nodes).groupBy("node").agg(F.min("text").alias("text"))
    )
    return candidates.select(
        "node", map_texts("text", shingle_chunk, "array<long>").alias("shingles")
    )


def _bucket_members(
    entries: DataFrame, shared_buckets: DataFrame, bucket_lanes: Lanes
) -> DataFrame:
    """Return the members of non-singleton buckets with a centrality score.

    The score, ``central``, is the total size of the shared buckets that contain the node.
    """
    if is_broadcastable(shared_buckets):
        # Most entries are in singleton buckets, and broadcasting drops them without a shuffle.
        members = entries.join(F.broadcast(shared_buckets), "bucket")
    else:
        members = bucket_lanes.join(entries, shared_buckets)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return members.distinct().select(
        "bucket", "node", "weight", centrality.alias("central")
    )


def _assign_bucket_centres(members: DataFrame, bucket_lanes: Lanes) -> DataFrame:
    """Pick each bucket's most central node as its ``centre`` and pair the other members with it."""
    centre = F.max(F.struct("central", "node")).getField("node")
    centres = materialize_as_table(
        members.groupBy("bucket").agg(centre.alias("centre"))
    )
    return bucket_lanes.join(members, centres).where("node != centre").drop("central")


def _find_edges_to_centres(
    non_centres: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    pairs = materialize_as_table(non_centres.select("node", "centre").distinct())
    centre_lanes = Lanes.plan(pairs.groupBy("centre").count(), "centre", "node")
    pairs = centre_lanes.join(
        pairs.join(shingles, "node"), shingles.toDF("centre", "others")
    )
    overlap = optimizer_barrier(F.size(F.array_intersect("shingles", "others")))
    similarity = F.expr("overlap / (size(shingles) + size(others) - overlap)")
    similar_pairs = pairs.withColumn("overlap", overlap).where(similarity >= threshold)
    return similar_pairs.select("node", "centre")


def _find_cross_cluster_edges(
    members: DataFrame,
    bucket_lanes: Lanes,
    shingles: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    mixed_buckets = materialize_as_table(_find_multi_cluster_buckets(members))
    hot_buckets = mixed_buckets.where(F.col("rest_load") > config.block_weight).select(
        "bucket"
    )
    if not hot_buckets.isEmpty():
        hot_members = materialize_as_table(
            bucket_lanes.join(members, hot_buckets, "left_semi")
        )
        candidates = hot_members.join(
            _filter_by_shingle_overlap(hot_members, shingles, config.threshold),
            "node",
            "left_semi",
        )
        members = materialize_as_table(
            bucket_lanes.join(members, hot_buckets, "left_anti").unionByName(candidates)
        )
        mixed_buckets = materialize_as_table(_find_multi_cluster_buckets(members))

    def find_edges(block_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(block_pair, config.threshold)

    block_pairs = _replicate_to_block_pairs(
        bucket_lanes.join(members, mixed_buckets), config.block_weight
    ).join(shingles, "node")
    return block_pairs.groupBy("bucket", "first", "second").applyInArrow(
        find_edges, "one long, other long"
    )


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Find the buckets that span multiple clusters.

    Each row has the cluster with the highest load (``main``), its load and the remaining load.
    """
    load = F.sum(F.greatest("weight", F.lit(MIN_LOAD))).alias("load")
    return (
        members.groupBy("bucket", "class_id")
        .agg(load)
        .groupBy("bucket")
        .agg(
            F.max_by("class_id", "load").alias("main"),
            F.max("load").alias("main_load"),
            (F.sum("load") - F.max("load")).alias("rest_load"),
        )
        .where("rest_load > 0")
    )


def _filter_by_shingle_overlap(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Keep the nodes whose shingle overlap with all other clusters combined meets the threshold.

    Common boilerplate creates hot buckets of otherwise unrelated texts. This upper bound on
    similarity prunes them in linear time, with no false negatives.
    """
    nodes = (
        members.select("node", "class_id", "weight").distinct().join(shingles, "node")
    )
    node_shingles = nodes.select(
        "node", "class_id", "weight", F.explode("shingles").alias("shingle")
    )
    spans_clusters = (F.min("class_id") < F.max("class_id")).alias("several")
    shingle_stats = node_shingles.groupBy("shingle").agg(
        spans_clusters, F.count("*").alias("count")
    )
    shared_shingles = materialize_as_table(shingle_stats.where("several"))
    overlaps = Lanes.plan(shared_shingles, "shingle", "node").join(
        node_shingles, shared_shingles.select("shingle"), "left_semi"
    )
    overlap_counts = overlaps.groupBy("node", "weight").count()
    return overlap_counts.where(F.col("count") / F.col("weight") >= threshold).select(
        "node"
    )


def _replicate_to_block_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to every block pair that includes its block.

    Pairs of blocks from the main cluster are skipped, as their members are already connected.
    """
    rest_blocks, main_blocks = (
        F.ceil(F.col(load) / block_weight) for load in ("rest_load", "main_load")
    )
    is_main = F.col("class_id") == F.col("main")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, rest_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, rest_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, rest_blocks).otherwise(rest_blocks + main_blocks) - 1
    )
    return (
        members.select(
            "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
        )
        .where("block != partner")
        .select(
            "bucket",
            F.least("block", "partner").alias("first"),
            F.greatest("block", "partner").alias("second"),
            "node",
            "class_id",
        )
    )


def _find_spanning_edges(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of the similarity graph between the clusters in a block pair."""
    cluster_ids = block_pair["class_id"].to_numpy().copy()
    weights = pc.list_value_length(block_pair["shingles"]).to_numpy()
    codes = (
        block_pair["shingles"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_shared = np.bincount(codes)[codes] > 1
    codes = codes[is_shared]
    row_indices = parent_indices(weights)[is_shared]
    shared_counts = np.bincount(row_indices, minlength=len(weights))
    offsets = counts_to_offsets(shared_counts)
    edges = []

    # Every edge has an endpoint outside the largest cluster, so that cluster's rows can be skipped.
    _, first_rows, cluster_sizes = np.unique(
        cluster_ids, return_index=True, return_counts=True
    )
    largest_cluster_row = first_rows[cluster_sizes.argmax()]
    for row in np.flatnonzero(shared_counts / weights >= threshold):
        if cluster_ids[row] == cluster_ids[largest_cluster_row]:
            continue
        is_in_row = np.isin(codes, codes[offsets[row] : offsets[row + 1]], kind="table")
        overlaps = np.bincount(row_indices[is_in_row], minlength=len(weights))
        matched_ids = np.unique(
            cluster_ids[overlaps / (weights + weights[row] - overlaps) >= threshold]
        )
        edges += [
            (cluster_ids[row], other)
            for other in matched_ids
            if other != cluster_ids[row]
        ]
        cluster_ids[np.isin(cluster_ids, matched_ids)] = cluster_ids[row]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})


def _with_cluster_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("class_id", F.coalesce("root", "node")).drop("root")
