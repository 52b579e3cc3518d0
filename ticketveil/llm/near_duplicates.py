"""Exact Jaccard similarity join of documents on word shingles, as a blocked sparse matrix product.

Let A be the binary incidence matrix with a row per document and a column per shingle.
``A @ A.T`` counts the shingles shared by each pair of documents. Nearly all of its tiles cannot contain a match,
so they are pruned with bounds derived from the set sizes, and only the remaining tiles are computed:

1. Row blocks and column blocks exchange shingle counts. Shingles found in only one document add to no overlap and
   are dropped. A row left with too few shingles cannot match any other.
2. Rows with identical shingle sets are deduplicated to one representative.
3. Each row is compared with a few similar, central rows (pivots). This connects a large group of near-duplicates
   in linear time, and most of a group that has drifted through successive edits.
4. Prefix filtering: two matching rows must share one of their rarest shingles (the prefix). All tiles between
   clusters that pass the prefix and size filters are computed, unless their rows are known to be connected.

Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    reverse,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ticketveil.functions.skew import join_skewed
from ticketveil.llm.arrays import (
    GOLDEN_RATIO_64,
    ROW_BYTES,
    TASK_BYTES,
    Words,
    block_layout,
    counts_to_bounds,
    hash_ranges,
    mix64,
    pack,
    positions_in_runs,
    iter_text_slices,
    unpack,
)
from ticketveil.sources.storage import ensure_checkpoint_dir, get_parallelism

# Bytes of text per row block. A column block has about as many entries as a row block.
BLOCK_BYTES = 8 << 20

# Approximate limits on the rows and nonzero entries on each side of a tile.
TILE_ROWS = 1024
TILE_ENTRIES = 1 << 20

# Minimum rows per side when a product is split into smaller tiles to increase parallelism.
MIN_TILE_ROWS = 64

# Number of cells in the dense chunks used to multiply a tile's common columns.
STRIP_CELLS = 1 << 22


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the number of hashes per text."""
    shingle_sets, sizes = [], []
    for text_slice in iter_text_slices(texts):
        words = Words(pc.ascii_lower(texts[text_slice]))
        # Zero-pad between texts so that a text with fewer than `width` words still forms one shingle.
        offsets = counts_to_bounds(words.counts + width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[np.arange(len(words.owner)) + words.owner * width] = hash_ranges(
            words.data, words.starts, words.ends
        )
        rolling_hashes = padded
        for step in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[step:]
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        row_idx = np.repeat(np.arange(len(counts)), counts)
        hashes = mix64(rolling_hashes[offsets[row_idx] + positions_in_runs(counts)])
        for start, end in pairwise(counts_to_bounds(counts).tolist()):
            hashes[start:end].sort()
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (row_idx[1:] != row_idx[:-1])
        shingle_sets.append(hashes[is_distinct])
        sizes.append(np.bincount(row_idx[is_distinct], minlength=len(counts)))
    return np.concatenate(shingle_sets), np.concatenate(sizes)


def _incidence_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Build and checkpoint the matrix rows: ``doc_id``, ``n_shingles`` and ``columns`` (shared shingles, rarest first).

    ``columns`` is empty if the row cannot match. Otherwise ``leading`` is its prefix, from which any matching row must
    contain a shingle; ``anchors`` has one prefix shingle per log-frequency level; and ``centrality`` is the
    mean level of all the row's shingles.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    total_bytes, n_duplicate_ids = texts.agg(
        zeroifnull(F.sum(octet_length("text") + ROW_BYTES)),
        count("*") - count_distinct("doc_id"),
    ).first()
    if n_duplicate_ids:
        # Blocks are hash-partitioned by id, so a heavily duplicated id would skew one block.
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    n_blocks, n_tasks = block_layout(
        total_bytes, BLOCK_BYTES, get_parallelism(docs.sparkSession)
    )

    # Frequency counters are keyed by column block and 32 bits of the hash. Collisions can only overestimate
    # a shingle's frequency, which loosens the bounds but never drops a match.
    def to_counter_keys(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * n_blocks >> 32 << 32) | (hashes & 0xFFFFFFFF)

    def count_in_row_block(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_counter_keys(_shingle_sets(block["text"], width)[0]), return_counts=True
        )
        column_block = (keys >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(column_block, prepend=-1))
        bounds = np.append(starts, len(keys))
        return pa.table(
            {
                "row_block": pa.repeat(block["row_block"][0], len(starts)),
                "column_block": column_block[starts],
                "counters": pack(keys.astype(np.uint32), bounds),
                "counts": pack(counts.astype(np.uint32), bounds),
            }
        )

    def compute_frequency_levels(tiles: pa.Table) -> pa.Table:
        keys, bounds = unpack(tiles["counters"], np.uint32)
        key_idx = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(key_idx, unpack(tiles["counts"], np.uint32)[0])
        levels = np.ceil(2 * np.log2(totals)).astype(np.uint8)
        return tiles.select(["row_block", "column_block"]).append_column(
            "levels", pack(levels[key_idx], bounds)
        )

    def build_matrix_rows(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        hashes, sizes = _shingle_sets(block["text"], width)
        key_levels = np.frombuffer(
            b"".join(frequencies.sort_by("column_block")["levels"].to_pylist()),
            np.uint8,
        )
        shingle_levels = key_levels[
            np.unique(to_counter_keys(hashes), return_inverse=True)[1]
        ]
        row_idx = np.repeat(np.arange(len(sizes)), sizes)
        min_overlap = -(-sizes * percent // 100)
        n_shared = np.bincount(row_idx[shingle_levels > 0], minlength=len(sizes))
        n_shared[n_shared < min_overlap] = 0
        is_candidate = n_shared > 0

        shared_idx = np.flatnonzero((shingle_levels > 0) & is_candidate[row_idx])
        sort_keys = row_idx[shared_idx] * 256 + shingle_levels[shared_idx]
        order = np.argsort(sort_keys, kind="stable")
        columns = hashes[shared_idx[order]].view(np.int64)
        sort_keys = sort_keys[order]
        bounds = counts_to_bounds(n_shared)
        prefix_lengths = np.where(is_candidate, n_shared - min_overlap + 1, 0)
        prefix_idx = np.repeat(bounds[:-1], prefix_lengths) + positions_in_runs(
            prefix_lengths
        )
        anchor_idx = prefix_idx[np.diff(sort_keys[prefix_idx], prepend=-1) != 0]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "columns": pack(columns, bounds),
                "leading": pa.ListArray.from_arrays(
                    counts_to_bounds(prefix_lengths), columns[prefix_idx]
                ),
                "anchors": pa.ListArray.from_arrays(
                    np.searchsorted(anchor_idx, bounds), columns[anchor_idx]
                ),
                "centrality": np.bincount(row_idx, shingle_levels, len(sizes))
                / np.maximum(sizes, 1),
            }
        )

    row_blocks = texts.withColumn("row_block", pmod(F.hash("doc_id"), lit(n_blocks)))
    row_blocks = row_blocks.repartitionById(n_tasks, "row_block")
    frequencies = (
        row_blocks.groupBy("row_block")
        .applyInArrow(
            count_in_row_block,
            "row_block int, column_block int, counters binary, counts binary",
        )
        .repartitionById(n_tasks, "column_block")
        .groupBy("column_block")
        .applyInArrow(
            compute_frequency_levels, "row_block int, column_block int, levels binary"
        )
        .repartitionById(n_tasks, "row_block")
    )
    incidence = (
        row_blocks.groupBy("row_block")
        .cogroup(frequencies.groupBy("row_block"))
        .applyInArrow(
            build_matrix_rows,
            "doc_id long, n_shingles long, columns binary, leading array<long>, anchors array<long>, centrality double",
        )
        .persist()
    )
    # Most rows have no columns left, so measure the matrix and coalesce it to avoid many small checkpoint files.
    matrix_bytes = (
        incidence.agg(F.sum(octet_length("columns") + ROW_BYTES)).first()[0] or 0
    )
    n_files = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(matrix_bytes / TASK_BYTES),
    )
    checkpointed = incidence.coalesce(n_files).checkpoint()
    incidence.unpersist()
    return checkpointed


def _build_matrix(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return all rows, candidate rows, deduplicated candidates without ``columns``, and each duplicate's ``root``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    ensure_checkpoint_dir(docs.sparkSession)
    all_rows = _incidence_rows(docs, width, percent)
    matrix = all_rows.filter(size("leading") > 0)

    # A row with a pruned column contains a unique shingle, so it cannot be an exact duplicate.
    is_unpruned = octet_length("columns") == 8 * col("n_shingles")
    digests = (
        matrix.filter(is_unpruned)
        .select("doc_id", sha2("columns", 256).alias("digest"))
        .checkpoint()
    )
    roots = digests.groupBy("digest").agg(F.min("doc_id").alias("root"))
    dupes = (
        join_skewed(digests, roots, "digest")
        .filter(col("doc_id") != col("root"))
        .drop("digest")
        .checkpoint()
    )
    return (
        all_rows,
        matrix,
        matrix.drop("columns").join(dupes, "doc_id", "left_anti").checkpoint(),
        dupes,
    )


def _count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two blocks of sparse rows, accumulating over dense chunks of columns."""
    sparse_blocks = [unpack(left, np.int64), unpack(right, np.int64)]
    common_columns = np.intersect1d(sparse_blocks[0][0], sparse_blocks[1][0])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, STRIP_CELLS // (len(left) + len(right)))
    for start in range(0, len(common_columns), chunk_size):
        chunk = common_columns[start : start + chunk_size]
        dense_blocks = []
        for columns, bounds in sparse_blocks:
            entries = np.flatnonzero((columns >= chunk[0]) & (columns <= chunk[-1]))
            col_idx = np.searchsorted(chunk, columns[entries])
            in_chunk = chunk[col_idx] == columns[entries]
            dense_blocks.append(np.zeros((len(bounds) - 1, len(chunk)), np.float32))
            dense_blocks[-1][
                np.searchsorted(bounds, entries[in_chunk], "right") - 1,
                col_idx[in_chunk],
            ] = 1
        overlaps += (dense_blocks[0] @ dense_blocks[1].T).astype(np.int64)
    return overlaps


def _local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertex ids of an in-memory edge list and the smallest id in each vertex's connected component."""
    ids, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    return ids, ids[parent]


def _multiply(
    matrix: DataFrame, factors: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    """For each ``product`` in ``factors``, multiply the ``on_left`` rows by the remaining rows, tile by tile.

    Returns ``product`` and edges from ``doc_id`` to ``root``. With ``every_link``, each matching pair is returned with
    its ``similarity``. Otherwise each tile contracts its edges to star graphs, so it emits no more rows than it reads.
    """

    def multiply_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["on_left"])
        right = tile.filter(pc.invert(tile["on_left"]))
        overlaps = _count_overlaps(left["columns"], right["columns"])
        unions = (
            left["n_shingles"].to_numpy()[:, None]
            + right["n_shingles"].to_numpy()
            - overlaps
        )
        matches = np.nonzero(100 * overlaps >= percent * unions)
        edges = (
            left["doc_id"].to_numpy()[matches[0]],
            right["doc_id"].to_numpy()[matches[1]],
        )
        ids, roots = edges if every_link else _local_components(*edges)
        similarity = (
            overlaps[matches] / unions[matches]
            if every_link
            else pa.nulls(len(ids), pa.float64())
        )
        product = pa.repeat(tile["product"][0], len(ids))
        return pa.table(
            {"product": product, "doc_id": ids, "root": roots, "similarity": similarity}
        )

    def n_blocks(side: Column) -> Column:
        n_entries = F.sum(
            when(side, greatest("n_shingles", lit(TILE_ENTRIES // TILE_ROWS)))
        )
        min_blocks = least(
            count_if(side) / MIN_TILE_ROWS,
            lit(math.sqrt(get_parallelism(factors.sparkSession))),
        )
        return ceil(greatest(n_entries / TILE_ENTRIES, min_blocks))

    on_left = col("on_left")
    grids = factors.groupBy("product").agg(
        n_blocks(on_left).alias("left_blocks"), n_blocks(~on_left).alias("right_blocks")
    )
    block_id = pmod(
        xxhash64("doc_id"),
        when(on_left, col("left_blocks")).otherwise(col("right_blocks")),
    )
    n_opposite_blocks = when(on_left, col("right_blocks")).otherwise(col("left_blocks"))
    return (
        join_skewed(factors, grids, "product")
        .join(matrix.select("doc_id", "columns"), "doc_id")
        .withColumn("opposite", explode(sequence(lit(0), n_opposite_blocks - 1)))
        .withColumn("left_block", when(on_left, block_id).otherwise(col("opposite")))
        .withColumn("right_block", when(on_left, col("opposite")).otherwise(block_id))
        .groupBy("product", "left_block", "right_block")
        .applyInArrow(
            multiply_tile, "product string, doc_id long, root long, similarity double"
        )
    )


def _cluster_by_pivot(matrix: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Compare each row with the pivots of its anchors and assign it a ``cluster``.

    An anchor's pivot is the most central row with that anchor in its prefix. The matches give each row a provisional
    ``component``. A large component forms its own cluster. The remaining rows are clustered by size and by the pivot
    of their most frequent anchor, which keeps similar rows in the same tiles.
    """
    pivots = (
        rows.select(
            "doc_id", "n_shingles", "centrality", explode("leading").alias("anchor")
        )
        .groupBy("anchor")
        .agg(F.min(struct(-col("centrality"), "doc_id", "n_shingles")).alias("best"))
        .select(
            "anchor",
            col("best.doc_id").alias("pivot"),
            col("best.n_shingles").alias("pivot_size"),
        )
    )
    anchors = rows.select(
        "doc_id", "n_shingles", posexplode(reverse("anchors")).alias("place", "anchor")
    )
    doc_pivots = join_skewed(anchors, pivots, "anchor").checkpoint()
    pairs = doc_pivots.filter(col("doc_id") != col("pivot")).withColumn(
        "product", col("pivot").cast("string")
    )
    factors = pairs.select(
        "product", "doc_id", "n_shingles", lit(False).alias("on_left")
    ).union(pairs.select("product", "pivot", "pivot_size", lit(True)))
    components = (
        doc_pivots.filter(col("place") == 0)
        .join(
            connected_components(
                _multiply(matrix, factors.distinct().checkpoint(), percent)
            ),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "n_shingles",
            "pivot",
            coalesce("root", "doc_id").alias("component"),
        )
        .checkpoint()
    )
    blocking_key = concat_ws("/", "pivot", floor(4 * log2("n_shingles")))
    cluster = when(
        col("count") >= MIN_TILE_ROWS, col("component").cast("string")
    ).otherwise(blocking_key)
    return join_skewed(
        components, components.groupBy("component").count(), "component"
    ).select("doc_id", "n_shingles", "component", cluster.alias("cluster"))


def _candidate_cluster_products(
    rows: DataFrame, clusters: DataFrame, percent: int
) -> DataFrame:
    """Return the factors for all cluster pairs, including self-pairs, that could contain a new match.

    Positional filter: if a prefix shingle is the first that two rows share, their overlap is at most the number of
    shingles from that position on. This gives ``reach``, the largest set size that the row could still match.
    """
    min_overlap = ceil(col("n_shingles") * percent / 100)
    max_overlap = min_overlap + col("n_leading") - 1 - col("place")
    max_match_size = floor(max_overlap * (100 + percent) / percent) - col("n_shingles")
    single_component = when(
        F.min("component") == F.max("component"), F.min("component")
    )
    cluster_stats = clusters.groupBy("cluster").agg(
        count("*").alias("members"), single_component.alias("within")
    )
    inverted_index = (
        join_skewed(clusters, cluster_stats, "cluster")
        .join(
            rows.select("doc_id", "leading", size("leading").alias("n_leading")),
            "doc_id",
        )
        .select("*", posexplode("leading").alias("place", "column"))
        .groupBy("column", "cluster", "members", "within")
        .agg(
            F.min("n_shingles").alias("smallest"), F.max(max_match_size).alias("reach")
        )
        .checkpoint()
    )
    # The smaller row of a matching pair has a `reach` of at least its own size.
    smaller = inverted_index.filter(col("reach") >= col("smallest")).select(
        "column", struct("*").alias("other")
    )
    # Key each product by the larger cluster to avoid replicating it for every cluster it is paired with.
    pair = struct("members", "cluster"), struct("other.members", "other.cluster")
    sides = array(
        struct(greatest(*pair)["cluster"].alias("cluster"), lit(True).alias("on_left")),
        struct(least(*pair)["cluster"].alias("cluster"), lit(False).alias("on_left")),
    )
    products = (
        join_skewed(inverted_index, smaller, "column")
        .filter(coalesce(col("within") != col("other.within"), lit(True)))
        .filter(
            (col("smallest") <= col("other.reach"))
            & (col("other.smallest") <= col("reach"))
        )
        .select(greatest(*pair)["cluster"].alias("product"), inline(sides))
        .distinct()
    )
    factors = join_skewed(
        clusters.select("cluster", "doc_id", "n_shingles"), products, "cluster"
    )
    return factors.drop("cluster").checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``doc_id``, ``root``) edges, map each non-root id to its ``root``, the smallest id in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. Before
    each pair of steps, every task contracts its edges locally.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, roots = _local_components(
                batch["doc_id"].to_numpy(), batch["root"].to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": ids[ids != roots], "root": roots[ids != roots]}
            )

    ensure_checkpoint_dir(edges.sparkSession)
    while True:
        edges = (
            edges.select("doc_id", "root")
            .distinct()
            .mapInArrow(contract_edges, "doc_id long, root long")
            .checkpoint()
        )
        unconverged = (
            edges.union(edges.select("root", "root"))
            .groupBy("doc_id")
            .agg(F.min("root").alias("lowest"), F.max("root").alias("highest"))
            .filter(col("lowest") != col("highest"))
        )
        if not unconverged.count():
            return edges.distinct()

        large_star_edges = (
            join_skewed(
                edges,
                unconverged.select(col("doc_id").alias("root"), "lowest"),
                "root",
                "left",
            )
            .select("doc_id", coalesce("lowest", "root").alias("root"))
            .checkpoint()
        )
        min_roots = large_star_edges.groupBy("doc_id").agg(
            F.min("root").alias("lowest")
        )
        edges = join_skewed(large_star_edges, min_roots, "doc_id").select(
            when(col("root") == col("lowest"), col("doc_id"))
            .otherwise(col("root"))
            .alias("doc_id"),
            col("lowest").alias("root"),
        )


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are ASCII-lowercased before comparison. A text with fewer than ``width`` words forms one shingle.
    Null and blank texts have no shingles and never match. The threshold is inclusive.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the text that sorts
    last. Texts are never truncated. Only ``doc_id`` and ``text`` are read. Empty input produces empty output.

    Returns:
        One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.
    """
    all_rows, matrix, unique_rows, dupes = _build_matrix(docs, width, percent)
    clusters = _cluster_by_pivot(matrix, unique_rows, percent).checkpoint()
    edges = dupes.union(clusters.select("doc_id", "component")).union(
        _multiply(
            matrix, _candidate_cluster_products(unique_rows, clusters, percent), percent
        ).select("doc_id", "root")
    )
    return all_rows.join(connected_components(edges), "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def jaccard_pairs(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return the matches behind :func:`jaccard_components` as ``doc_id``, a smaller ``other_id`` and ``similarity``.

    Documents with identical shingle sets are represented by the smallest id, and each duplicate is paired only with
    that id. All matches between distinct sets are returned, so output is quadratic in a near-duplicate group's size.
    """
    _, matrix, unique_rows, dupes = _build_matrix(docs, width, percent)
    clusters = (
        _cluster_by_pivot(matrix, unique_rows, percent)
        .withColumn("component", col("doc_id"))
        .checkpoint()
    )
    return (
        _multiply(
            matrix,
            _candidate_cluster_products(unique_rows, clusters, percent),
            percent,
            every_link=True,
        )
        .filter(col("doc_id") != col("root"))
        .select(
            greatest("doc_id", "root").alias("doc_id"),
            least("doc_id", "root").alias("other_id"),
            "similarity",
        )
        .distinct()
        .union(dupes.withColumn("similarity", lit(1.0)))
    )


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 85% on four-word shingles."""
    return jaccard_components(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85
    )
