"""Exact k-nearest-neighbour search using a block matrix join on quantized vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. Each tile multiplies
int8 codes to estimate every distance to within the two vectors' quantization errors. Only the pairs that these bounds
cannot prune are re-ranked on the original vectors, so the search misses no neighbour. The sorted per-tile results
are then combined with a heap merge.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
)

from ticketveil.llm.arrays import counts_to_bounds, positions_in_runs

# Target number of vector elements per block, and of cells of a tile's matrix product held in memory at once.
BLOCK_NUMBERS = 1 << 20
STRIP_CELLS = 1 << 20

# Maximum number of sorted lists per heap merge.
FAN_IN = 256

# Allowance for rounding error in distances derived from dot products, relative to the vectors' norms.
ROUNDING_TOLERANCE = 1e-6

NEIGHBOURS_SCHEMA = "array<struct<score: double, vec_id: long>>"


def _quantize(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's int8 code, scale, squared norm after dequantization, and quantization error bound."""
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    dequantized = codes * scales[:, None]
    errors = np.linalg.norm(
        vectors - dequantized, axis=1
    ) + ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1)
    return codes, scales, (dequantized * dequantized).sum(axis=1), errors


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with each query's ``k`` nearest candidates in the tile, sorted by distance and id."""
    candidate_rows = candidate_rows.sort_by("vec_id")
    query_ids = query_rows["vec_id"].to_numpy()
    vec_ids = candidate_rows["vec_id"].to_numpy()
    queries = (
        pc.list_flatten(query_rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(query_ids), -1)
    )
    candidates = (
        pc.list_flatten(candidate_rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(vec_ids), -1)
    )

    # Among duplicate vectors, only the k + 1 with the smallest ids can appear in any query's top k.
    group_ids = np.unique(
        candidates.view(f"V{candidates[0].nbytes}").ravel(), return_inverse=True
    )[1]
    eligible_indices = np.argsort(group_ids, kind="stable")[
        positions_in_runs(np.bincount(group_ids)) <= k
    ]
    vec_ids = vec_ids[eligible_indices]
    candidates = candidates[eligible_indices]

    codes, scales, sq_norms, errors = _quantize(candidates)
    # NumPy matrix multiplication is only fast for floats. Use a dtype in which the dot products are exact.
    acc_dtype = np.float32 if candidates.shape[1] * 127 * 127 < 1 << 24 else np.float64
    codes_t = codes.T.astype(acc_dtype)
    batch_size = max(1, STRIP_CELLS // len(vec_ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size]
        query_codes, query_scales, query_sq_norms, query_errors = _quantize(batch)
        dot_products = (
            (query_codes.astype(acc_dtype) @ codes_t) * scales * query_scales[:, None]
        )
        estimates = np.sqrt(
            np.maximum(query_sq_norms[:, None] + sq_norms - 2 * dot_products, 0)
        )
        is_not_self = batch_ids[:, None] != vec_ids
        error_bounds = query_errors[:, None] + errors
        kth = min(k, len(vec_ids)) - 1
        thresholds = np.partition(
            np.where(is_not_self, estimates + error_bounds, np.inf), kth, axis=1
        )[:, kth]

        scores, neighbour_ids = [], []
        for query, rerank_mask in zip(
            batch, is_not_self & ~(estimates - error_bounds > thresholds[:, None])
        ):
            distances = np.sqrt(
                np.cumsum((candidates[rerank_mask] - query) ** 2, axis=1)[:, -1]
            )
            top_k = np.lexsort([vec_ids[rerank_mask], distances])[:k]
            scores.append(distances[top_k])
            neighbour_ids.append(vec_ids[rerank_mask][top_k])
        hits = pa.StructArray.from_arrays(
            [np.concatenate(scores), np.concatenate(neighbour_ids)], ["score", "vec_id"]
        )
        hit_lists = pa.ListArray.from_arrays(
            counts_to_bounds([len(ids) for ids in neighbour_ids]), hits
        )
        yield pa.record_batch({"query_id": batch_ids, "nearest": hit_lists})


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and vectors that are null, zero or have a null or non-finite element, then deduplicate by id."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        vectors.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Find each query's ``k`` nearest candidates by Euclidean distance, excluding the candidate with the same id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Neither is broadcast, so both can be
    arbitrarily large. Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite element. Duplicate ids resolve to the lexicographically smallest vector. Only vectors of the same
    dimension are compared. Ties go to the smaller id, and a query without candidates produces no rows.

    Returns:
        ``query_id``, a 1-based ``rank``, ``vec_id``, and the double-precision distance as ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_query_blocks, n_candidate_blocks = (
        math.ceil(
            (df.agg(F.sum(array_size("embedding"))).first()[0] or 1) / BLOCK_NUMBERS
        )
        for df in (queries, candidates)
    )
    query_tiles = (
        _clean_vectors(queries)
        .withColumn("query_block", pmod(F.hash("vec_id"), lit(n_query_blocks)))
        .withColumn("block", explode(sequence(lit(0), lit(n_candidate_blocks - 1))))
    )
    candidate_tiles = (
        _clean_vectors(candidates)
        .withColumn("query_block", explode(sequence(lit(0), lit(n_query_blocks - 1))))
        .withColumn("block", pmod(F.hash("vec_id"), lit(n_candidate_blocks)))
    )
    hit_type = pa.struct({"score": pa.float64(), "vec_id": pa.int64()})

    def search_cogroup(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        batches = (
            _search_tile(query_rows, candidate_rows, k)
            if len(query_rows) and len(candidate_rows)
            else []
        )
        results = pa.Table.from_batches(
            batches, pa.schema({"query_id": pa.int64(), "nearest": pa.list_(hit_type)})
        )
        return results.append_column("block", query_rows["block"][: len(results)])

    @arrow_udf(NEIGHBOURS_SCHEMA)
    def merge_top_k(groups: pa.Array) -> pa.Array:
        merged = (
            heapq.merge(*group.as_py(), key=lambda hit: (hit["score"], hit["vec_id"]))
            for group in groups
        )
        return pa.array([list(islice(hits, k)) for hits in merged], pa.list_(hit_type))

    tile_keys = ["dimensions", "query_block", "block"]
    neighbours = (
        query_tiles.groupBy(tile_keys)
        .cogroup(candidate_tiles.groupBy(tile_keys))
        .applyInArrow(
            search_cogroup, f"query_id long, nearest {NEIGHBOURS_SCHEMA}, block int"
        )
    )
    while n_candidate_blocks > 1:
        neighbours = neighbours.groupBy(
            "query_id", floor(col("block") / FAN_IN).alias("block")
        ).agg(merge_top_k(collect_list("nearest")).alias("nearest"))
        n_candidate_blocks = math.ceil(n_candidate_blocks / FAN_IN)
    return neighbours.select(
        "query_id", posexplode("nearest").alias("place", "hit")
    ).select("query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )
