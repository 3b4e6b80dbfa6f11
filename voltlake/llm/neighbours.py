"""Approximate nearest neighbour search by Euclidean distance, using multiprobe p-stable LSH.

Each vector maps to one bucket per hash table, and buckets are hash-partitioned into *cells* of
bounded size. A query is routed to the cells of the buckets it probes. Candidates are ranked there
by exact distance, so each task emits only its top k, and results from all tables are merged at the
end. If a hot bucket overloads a cell with vectors or queries, both sides are split into blocks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.batches import list_array, concat_ranges
from voltlake.llm.runtime import ship_library_to_executors, materialize_as_table
from voltlake.llm.stable_hashing import HashTables
from voltlake.operators.joins import join_dimension
from voltlake.operators.ranking import top_per_key

NUM_HASH_TABLES = 8
# Hash slot width, as a multiple of the typical distance to the k-th nearest neighbour.
SLOT_WIDTH = 2.0
MAX_HASHES = 40
VECTORS_PER_BUCKET = 16
MAX_PROBES = 512
QUERIES_PER_BATCH = 64
# Up to this many candidates per neighbour, computing all exact distances is faster than pruning.
SHORTLIST_THRESHOLD = 8
CELL_BYTES = 16 * 1024 * 1024
MATCHES_SCHEMA = "query_id long, id long, distance double"


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH vector index tuned to find the ``k`` nearest neighbours."""

    vectors: DataFrame
    size: int
    k: int
    tables: HashTables
    probes: int
    # Fraction of the true neighbours found for the tuning queries.
    sample_recall: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        k: int = 10,
        target_recall: float = 0.99,
        tuning_queries: int = 200,
        seed: int = 0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "NeighbourIndex":
        """Build an index with the smallest buckets and fewest probes that reach ``target_recall``.

        Recall is measured on up to ``tuning_queries`` random rows against their exact neighbours in
        the full dataset. Rows with a null id are dropped, as are vectors that are null or zero,
        contain a null or non-finite component, or differ from the most common length. Rows are
        deduplicated and other columns are ignored. An empty index returns no matches.
        """
        ship_library_to_executors(rows.sparkSession)
        valid_vectors = _filter_valid_vectors(rows, id_column, vector_column)
        dimensions = (
            valid_vectors.select(F.mode(F.size("vector"), deterministic=True)).first()[
                0
            ]
            or 1
        )
        valid_vectors = valid_vectors.where(F.size("vector") == dimensions).distinct()
        # Ties go to the smaller id, so only the first k + 1 copies of a vector can be neighbours.
        vectors = materialize_as_table(_limit_duplicate_vectors(valid_vectors, k + 1))
        size = vectors.count()

        sample = (
            vectors.orderBy(F.xxhash64("id", F.lit(seed)))
            .limit(tuning_queries)
            .toArrow()
        )
        ground_truth = _find_exact_neighbours(vectors, sample, k).toArrow()
        distances = ground_truth["distance"].to_numpy()
        distances = distances[(distances > 0) & np.isfinite(distances)]
        width = SLOT_WIDTH * (np.quantile(distances, 0.9) if len(distances) else 1.0)
        tables = HashTables.random(NUM_HASH_TABLES, MAX_HASHES, dimensions, width, seed)
        return cls(
            vectors,
            size,
            k,
            *_tune_hash_tables(tables, sample, ground_truth, size, target_recall),
        )

    def search(
        self,
        queries: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        cell_bytes: int = CELL_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` matches: ``query_id``, 1-based ``rank``, ``id`` and ``distance``.

        Distances are exact, in double precision, and ties go to the smaller id. Rows with the
        query's own id are excluded. A query with fewer than ``k`` candidates falls back to a
        brute-force search. Queries are deduplicated, and those that would be invalid for indexing
        return no rows. ``cell_bytes`` bounds memory use per task and does not affect results.
        """
        dimensions = self.tables.directions.shape[2]
        capacity = max(1, cell_bytes // (8 * dimensions))
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column).where(
            F.size("vector") == dimensions
        )
        matches = materialize_as_table(
            self._probe(valid_queries, self.tables, capacity)
        )
        complete_ids = matches.where(F.col("rank") == self.k).select("query_id")
        fallback_queries = materialize_as_table(
            valid_queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return matches
        brute_force_tables = HashTables.random(1, 0, dimensions, 1.0, 0)
        complete_matches = matches.join(complete_ids, "query_id", "left_semi")
        return complete_matches.unionByName(
            self._probe(fallback_queries, brute_force_tables, capacity)
        )

    def _probe(
        self, queries: DataFrame, tables: HashTables, capacity: int
    ) -> DataFrame:
        num_cells = max(1, math.ceil(2 * len(tables.salts) * self.size / capacity))
        query_probes = materialize_as_table(
            _build_query_probes(queries, tables, self.probes, num_cells)
        )
        entries, query_probes = _replicate_for_block_join(
            _build_index_entries(self.vectors, tables, num_cells),
            query_probes,
            capacity,
        )
        group_keys = ("cell", "entry_block", "visit_block")
        rank_fn = partial(_rank_candidates, self.k)
        matches = (
            entries.groupBy(*group_keys)
            .cogroup(query_probes.groupBy(*group_keys))
            .applyInArrow(rank_fn, MATCHES_SCHEMA)
        )
        unique_matches = matches.groupBy("query_id", "id").agg(
            F.min("distance").alias("distance")
        )
        top_k = top_per_key(
            unique_matches, ["query_id"], ["distance", "id"], self.k, "rank"
        )
        return top_k.select("query_id", "rank", "id", "distance")


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.where(F.col("id").isNotNull() & is_finite & is_nonzero)


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` rows with the smallest ids for each distinct vector.

    Spark renormalises both float arrays on every sort comparison. Sorting by a hash first limits
    array comparisons to rows with equal hashes.
    """
    hashed = vectors.withColumn("digest", F.xxhash64("vector"))
    return top_per_key(hashed, ["digest", "vector"], ["id"], max_copies, "copy").drop(
        "digest", "copy"
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    values = np.asarray(pc.list_flatten(vectors), dtype)
    return values.reshape(len(vectors), -1) if len(vectors) else values


def _with_squared_norms(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a matrix, keeping float32 input as is, and their squared norms."""
    is_float32 = pa.types.is_float32(vectors.type.value_type)
    matrix = _to_matrix(vectors, np.float32 if is_float32 else np.float64)
    return matrix, np.einsum("...i,...i", matrix, matrix)


def _prune_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    squared_norms: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> np.ndarray:
    """Drop the candidate rows that are provably farther from the query than ``k`` others.

    ``|v|^2 - 2 v.q`` gives the same ordering as the distance and needs only a dot product. Its
    rounding error, combined with that of the exact distance, is less than
    ``2 (dimensions + 5) eps (|v|^2 + |q|^2)``, and each row gets twice that as a margin. Any
    overflow also overflows the margin, so the row is kept.
    """
    if len(rows) <= SHORTLIST_THRESHOLD * k:
        return rows
    float_info = np.finfo(vectors.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        query, squared_norms = query.astype(vectors.dtype), squared_norms[rows]
        covers_most_rows = 2 * len(rows) > len(vectors)
        dot_products = (
            (vectors @ query)[rows]
            if covers_most_rows
            else vectors.take(rows, axis=0) @ query
        )
        estimates = squared_norms - 2 * dot_products
        margins = (
            4 * (len(query) + 5) * (squared_norms + query @ query) * float_info.eps
            + float_info.tiny
        )
        is_too_far = (
            estimates - margins > np.partition(estimates + margins, k - 1)[k - 1]
        )
    return rows[~is_too_far]


def _nearest(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` candidate rows nearest to the query and their distances."""
    distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
    if len(rows) > k:
        is_within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
        rows = rows[is_within_cutoff]
        distances = distances[is_within_cutoff]
    top_k = np.lexsort((ids[rows], distances))[:k]
    return rows[top_k], distances[top_k]


def _find_exact_neighbours(vectors: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each sampled vector in a single full scan.

    The ``query`` column holds the vector's index in ``sample``.
    """
    queries = list(zip(sample["id"].to_numpy(), _to_matrix(sample["vector"])))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matches = batch["id"].to_numpy(), []
            matrix, squared_norms = _with_squared_norms(batch["vector"])
            for query_id, vector in queries:
                candidates = _prune_candidates(
                    vector, matrix, squared_norms, np.flatnonzero(ids != query_id), k
                )
                matches.append(_nearest(vector, matrix, ids, candidates, k))
            rows, distances = map(np.concatenate, zip(*matches))
            query_indices = np.repeat(
                np.arange(len(matches)), [len(top_k) for top_k, _ in matches]
            )
            yield pa.record_batch(
                [*batch.take(rows), query_indices, distances], names=schema.names
            )

    schema = vectors.select("*", F.expr("0L AS query"), F.expr("0D AS distance")).schema
    return top_per_key(
        vectors.mapInArrow(scan_batches, schema),
        ["query"],
        ["distance", "id"],
        k,
        "rank",
    )


def _tune_hash_tables(
    tables: HashTables,
    sample: pa.Table,
    ground_truth: pa.Table,
    size: int,
    target_recall: float,
) -> tuple[HashTables, int, float]:
    """Return the tuned hash tables, the number of probes per table and the recall on the sample.

    Starts from zero hashes, which gives a single bucket and full recall. Hashes are added until the
    buckets are small enough or the target recall would require more than ``MAX_PROBES`` probes.
    """
    best = tables.coarsened(0), 1, 1.0
    queries = _to_matrix(sample["vector"])
    neighbours = _to_matrix(ground_truth["vector"])
    for num_hashes in range(1, MAX_HASHES + 1 if len(ground_truth) else 0):
        trial = tables.coarsened(num_hashes)
        probe_sequences = trial.probes(queries, MAX_PROBES)
        required_probes = []
        for query_index, buckets in zip(
            ground_truth["query"].to_numpy(), trial.buckets(neighbours)
        ):
            hits = (probe_sequences[query_index] == buckets[:, None]).any(axis=0)
            required_probes.append(hits.argmax() + 1 if hits.any() else MAX_PROBES + 1)
        num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
        if num_probes > MAX_PROBES:
            break
        best = (
            trial,
            num_probes,
            float(np.mean(np.array(required_probes) <= num_probes)),
        )
        _, bucket_sizes = np.unique(trial.buckets(queries), return_counts=True)
        collisions = (bucket_sizes * (bucket_sizes - 1)).sum() + 1
        if (
            size * collisions / (NUM_HASH_TABLES * len(queries) ** 2)
            <= VECTORS_PER_BUCKET
        ):
            break
    return best


def _build_index_entries(
    vectors: DataFrame, tables: HashTables, num_cells: int
) -> DataFrame:
    """Return one row per vector and hash table, with its bucket and cell."""

    def assign_buckets(batch: pa.Array) -> pa.Array:
        buckets = tables.buckets(_to_matrix(batch))
        return list_array(np.full(len(buckets), buckets.shape[1]), buckets.ravel())

    keys = F.arrow_udf(assign_buckets, "array<long>")("vector")
    entries = vectors.select("id", "vector", F.explode(keys).alias("bucket"))
    return entries.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))


def _build_query_probes(
    queries: DataFrame, tables: HashTables, num_probes: int, num_cells: int
) -> DataFrame:
    """Return one row per query and probed cell, with the buckets to probe in that cell."""

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), QUERIES_PER_BATCH):
                batch = input_batch.slice(start, QUERIES_PER_BATCH)
                keys = tables.probes(_to_matrix(batch["vector"]), num_probes).reshape(
                    len(batch), -1
                )
                query_cell_ids = (
                    np.arange(len(batch))[:, None] * num_cells + keys % num_cells
                ).ravel()
                unique_ids, counts = np.unique(query_cell_ids, return_counts=True)
                buckets = list_array(
                    counts, keys.ravel()[query_cell_ids.argsort(kind="stable")]
                )
                columns = [
                    *batch.take(unique_ids // num_cells),
                    unique_ids % num_cells,
                    buckets,
                ]
                yield pa.record_batch(columns, names=schema.names)

    schema = queries.selectExpr(
        "*", "0L AS cell", "CAST(NULL AS array<long>) AS buckets"
    ).schema
    return queries.mapInArrow(route_queries, schema)


def _replicate_for_block_join(
    entries: DataFrame, query_probes: DataFrame, capacity: int
) -> list[DataFrame]:
    """Hash each side of a cell into blocks and replicate it for every block of the other side."""
    sides = {"entry": entries, "visit": query_probes}
    entry_blocks, probe_blocks = (
        side.groupBy("cell").agg(
            F.ceil(F.count("*") / capacity).alias(f"{name}_blocks")
        )
        for name, side in sides.items()
    )
    block_counts = materialize_as_table(entry_blocks.join(probe_blocks, "cell"))
    return [
        join_dimension(side, block_counts, "cell", "inner").select(
            *side.columns,
            F.pmod(F.xxhash64("id"), F.col(f"{name}_blocks")).alias(f"{name}_block"),
            F.explode(F.expr(f"sequence(0, {other}_blocks - 1)")).alias(
                f"{other}_block"
            ),
        )
        for (name, side), other in zip(sides.items(), reversed(sides))
    ]


def _rank_candidates(k: int, indexed: pa.Table, visiting: pa.Table) -> pa.Table:
    """Return the ``k`` nearest vectors in the probed buckets for each query in ``visiting``."""
    indexed = indexed.select(["id", "vector", "bucket"]).sort_by("bucket")
    ids = indexed["id"].to_numpy()
    buckets = indexed["bucket"].to_numpy()
    _, first_rows, inverse = np.unique(ids, return_index=True, return_inverse=True)
    vectors, squared_norms = _with_squared_norms(indexed["vector"])
    matches = [(ids[:0], ids[:0], np.zeros(0))]
    queries = zip(
        visiting["id"].to_numpy(), _to_matrix(visiting["vector"]), visiting["buckets"]
    )
    for query_id, query, probed_buckets in queries:
        keys = probed_buckets.values.to_numpy()
        starts = buckets.searchsorted(keys)
        stops = buckets.searchsorted(keys, side="right")
        rows = _sorted_unique(
            first_rows[inverse[concat_ranges(starts, stops - starts)]]
        )
        if len(rows := rows[ids[rows] != query_id]):
            candidates = _prune_candidates(query, vectors, squared_norms, rows, k)
            rows, distances = _nearest(query, vectors, ids, candidates, k)
            matches.append((np.full(len(rows), query_id), ids[rows], distances))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "id", "distance"]
    )


def _sorted_unique(rows: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. ``np.unique`` is several times slower, as it hashes before sorting."""
    rows = np.sort(rows)
    return np.concatenate([rows[:1], rows[1:][rows[1:] != rows[:-1]]])
