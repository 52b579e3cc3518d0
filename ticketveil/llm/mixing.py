"""Weighted mixing of sources into shuffled shards of equal size.

1. Compute each source's target word count from its weight.
2. Concatenate its documents in random order, once per epoch, until the stream reaches the target. Split the
   stream into fixed-length blocks. The number of blocks is the source's exact quota.
3. Split the quotas with a binary tree over the shards: each node divides its blocks between its children with one
   multivariate hypergeometric draw. This matches the distribution of a global shuffle of the blocks, but lets each
   task compute the allocations of its own shards independently by descending from the root.
4. A shard's allocation from a source is a range of slots, which a permutation maps to blocks unique to that shard.
5. Shuffle the documents within each shard.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ticketveil.functions.skew import join_skewed, number_rows
from ticketveil.llm.arrays import WORD, positions_in_runs
from ticketveil.sources.storage import ensure_checkpoint_dir, spread, get_parallelism

# Maximum number of sources for which per-source statistics are broadcast.
MAX_BROADCAST_SOURCES = 500_000

# Maximum number of sources per quota-splitting tree. Additional sources use additional trees.
TREE_SOURCES = 16_384

# Hash buckets for each source's running sum: the minimum bucket count and the approximate maximum bucket size.
MIN_RANGES = 256
DOCUMENTS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture and its input documents.

    Attributes:
        documents: Each document's ``doc_id``, ``source`` and ``size``, with its ``source_size`` and ``target``.
        draws: One row per sampled occurrence of a document: ``doc_id``, ``epoch``, ``size``, ``shard`` and the
            zero-based ``position`` within the shard.
        shards: The number of shards.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int


def repeating_weights(*pattern: float) -> Column:
    """Return weights that cycle through ``pattern`` over the sources, sorted by code point with nulls last."""
    return get(lit(list(pattern)), (col("source_number") % len(pattern)).cast("int"))


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate ``volume`` times the total word count by ``weight``, redistributing any excess over ``max_epochs``."""
    weight = col("weight")
    cap = max_epochs * col("source_size")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_words, capped_words, uncapped_weight = sources.agg(
            *map(zeroifnull, sums)
        ).first()
        if (
            not uncapped_weight
            or (new_scale := (volume * n_words - capped_words) / float(uncapped_weight))
            <= scale
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * weight)
            )
        scale = new_scale


def draw_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category, for any population size.

    NumPy's sampler is limited to a billion items. Bernoulli sampling first gives a uniform sample of about the
    right size. Randomly adding or removing a few items then makes the size exact while keeping the sample uniform.
    """
    sampled = rng.binomial(counts, sample_size / counts.sum())
    surplus = sampled.sum() - sample_size
    pool = sampled if surplus > 0 else counts - sampled
    categories = np.searchsorted(
        np.cumsum(pool), rng.choice(pool.sum(), abs(surplus), replace=False), "right"
    )
    return sampled - np.sign(surplus) * np.bincount(categories, minlength=len(counts))


def split_quotas(
    quotas: np.ndarray,
    n_shards: int,
    shard_range: range,
    seed: Sequence[int],
    block_offset: int = 0,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_range`` that receives blocks, with the source index and slot of each block.

    Shard sizes match a round-robin assignment that continues after the ``block_offset`` blocks of earlier trees.
    """

    def count_blocks_before(shard: int) -> int:
        cumulative, previous = (
            n // n_shards * shard + min(n % n_shards, shard)
            for n in (total_blocks, block_offset)
        )
        return cumulative - previous

    total_blocks = block_offset + int(quotas.sum())
    stack = [
        (0, n_shards, np.stack([np.arange(len(quotas)), np.zeros_like(quotas), quotas]))
    ]
    while stack:
        low, high, allocation = stack.pop()
        sources, start_slots, counts = allocation[:, allocation[2] > 0]
        if high <= shard_range.start or low >= shard_range.stop or not len(sources):
            continue
        if high - low == 1:
            yield low, np.repeat(sources, counts), np.repeat(
                start_slots, counts
            ) + positions_in_runs(counts)
            continue
        mid = (low + high) // 2
        rng = np.random.default_rng([*seed, low, high])
        left_counts = draw_hypergeometric(
            rng, counts, count_blocks_before(mid) - count_blocks_before(low)
        )
        stack.append(
            (
                mid,
                high,
                np.stack([sources, start_slots + left_counts, counts - left_counts]),
            )
        )
        stack.append((low, mid, np.stack([sources, start_slots, left_counts])))


def _assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in the ``quota`` of each ``source_number``."""
    n_partitions = min(n_shards, get_parallelism(quotas.sparkSession))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            source_ids, sizes = (
                field.to_numpy() for field in row["sources"].values.flatten()
            )
            tree_seed = [seed, row["tree"].as_py()]
            partition_id = row["part"].as_py()
            # Bound the strides so that slot * stride fits in 63 bits.
            shifts, strides = np.random.default_rng(tree_seed).integers(
                [sizes, np.minimum(sizes, 2**61 // sizes)]
            )
            while (not_coprime := np.gcd(strides, sizes) != 1).any():
                strides += not_coprime
            shard_range = range(
                n_shards * partition_id // n_partitions,
                n_shards * (partition_id + 1) // n_partitions,
            )
            for shard, source, slots in split_quotas(
                sizes, n_shards, shard_range, tree_seed, row["dealt"].as_py()
            ):
                blocks = (slots * strides[source] + shifts[source]) % sizes[source]
                columns = {
                    "source_number": source_ids[source],
                    "block": blocks,
                    "shard": np.full(len(blocks), shard),
                }
                yield pa.record_batch(columns)

    trees = quotas.filter(col("quota") > 0).groupBy(
        floor(col("source_number") / TREE_SOURCES).alias("tree")
    )
    block_offset = F.sum("blocks").over(Window.orderBy("tree")) - col("blocks")
    return (
        trees.agg(
            array_sort(collect_list(struct("source_number", "quota"))).alias("sources")
        )
        .join(
            trees.agg(F.sum("quota").alias("blocks")).select(
                "tree", block_offset.alias("dealt")
            ),
            "tree",
        )
        .withColumn("part", explode(sequence(lit(0), lit(n_partitions - 1))))
        .repartitionById(n_partitions, "part")
        .mapInArrow(assign_blocks, "source_number long, block long, shard long")
        # Force a sort-merge join: Spark estimates this table's size from its few input rows and would broadcast it.
        .hint("merge")
    )


def _join_source_stats(
    rows: DataFrame, source_stats: DataFrame, key: str, n_sources: int
) -> DataFrame:
    """Join per-source statistics with a broadcast join, or a salted join if there are too many sources."""
    if n_sources <= MAX_BROADCAST_SOURCES:
        return rows.join(broadcast(source_stats), key)
    return join_skewed(rows, source_stats, key)


def _sample_documents(
    documents: DataFrame, n_sources: int, n_buckets: int, seed: int
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its word offset (``start``) in the source's stream.

    Full epochs include every document. The final, partial epoch includes the documents that end within the target,
    plus the remaining document that brings the total closest to the target, if any reduces the gap.
    """
    bucketed = (
        documents.filter(col("size") > 0)
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .withColumn("stretch", pmod("draw", lit(n_buckets)))
    )
    # Compute running sums within buckets and then across buckets, so no task processes an entire source.
    bucket_window = Window.partitionBy("source_number").orderBy("stretch")
    bucket_offsets = (
        bucketed.groupBy("source_number", "stretch")
        .agg(F.sum("size").alias("words"))
        .select(
            "source_number",
            "stretch",
            (F.sum("words").over(bucket_window) - col("words")).alias("base"),
        )
    )
    doc_window = Window.partitionBy("source_number", "stretch").orderBy(
        "draw", "doc_id"
    )
    full_epochs = floor(col("target") / col("source_size"))
    doc_offsets = (
        bucketed.join(bucket_offsets, ["source_number", "stretch"])
        .select(
            "doc_id",
            "size",
            "source_number",
            "source_size",
            (col("base") + F.sum("size").over(doc_window) - col("size")).alias("start"),
            full_epochs.alias("full_epochs"),
            (col("target") - full_epochs * col("source_size")).alias("rest"),
        )
        .checkpoint()
    )

    fits_last_epoch = col("start") + col("size") <= col("rest")
    n_epochs = col("full_epochs") + fits_last_epoch.cast("long")
    sampled = doc_offsets.filter(n_epochs > 0).withColumn(
        "epoch", explode(sequence(lit(0), n_epochs - 1))
    )
    remaining = doc_offsets.filter(~fits_last_epoch)
    filled_words = remaining.groupBy("source_number").agg(
        F.min("start").alias("filled")
    )
    gap = col("rest") - col("filled")
    best_fit = (
        _join_source_stats(remaining, filled_words, "source_number", n_sources)
        .filter(col("size") < 2 * gap)
        .groupBy("source_number")
        .agg(
            min_by(struct("*"), struct(F.abs(col("size") - gap), "start")).alias(
                "nearest"
            )
        )
        .select("nearest.*")
        .withColumns({"start": col("filled"), "epoch": col("full_epochs")})
    )
    start = (col("epoch") * col("source_size") + col("start")).alias("start")
    return sampled.unionByName(best_fit.drop("filled")).select(
        "doc_id", "epoch", "size", "source_number", start
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 4096,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Mix whole documents so that each source contributes approximately its target word count.

    A source misses its target by at most half of its longest document. The result is deterministic for a given input
    and seed on any cluster, with ties broken by a hash of ``doc_id``. A null ``source`` is treated as its own source.
    Null and blank texts have size 0 and are never sampled. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the longest. Other columns are ignored. Empty input produces empty output.

    Args:
        weight: A source's weight, as an expression over ``source`` or its index in sort order, ``source_number``.
            Sources without a positive weight are not sampled. There is no limit on the number of sources.
        volume: Size of the mixture as a multiple of the total word count.
        max_epochs: Maximum number of times a document can be sampled.
        block_words: Block length in words. A document belongs to the block in which it starts.
        shard_blocks: Maximum number of blocks per shard.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    doc_sizes = (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", struct(word_count.alias("size"), "source").alias("row"))
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
        .checkpoint()
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    numbered, n_sources = number_rows(totals, "source_number", asc_nulls_last("source"))
    # Use decimal weights so that their sum does not depend on aggregation order.
    weighted = numbered.withColumn(
        "weight", greatest(weight.cast("decimal(28, 12)"), lit(0))
    )
    sources = _with_targets(weighted, volume, max_epochs)

    source_key = xxhash64("source").alias("source_key")
    stats = sources.select(source_key, "source_number", "source_size", "target")
    documents = _join_source_stats(
        doc_sizes.select("*", source_key), stats, "source_key", n_sources
    ).drop("source_key")

    quotas = sources.withColumn("quota", ceil(col("target") / block_words))
    n_blocks, max_source_docs = quotas.agg(
        F.sum("quota"), zeroifnull(F.max("documents"))
    ).first()
    n_shards = math.ceil((n_blocks or 1) / shard_blocks)
    n_buckets = max(MIN_RANGES, math.ceil(max_source_docs / DOCUMENTS_PER_RANGE))
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "doc_id"), "doc_id", "epoch"
    )
    draws = (
        _sample_documents(documents, n_sources, n_buckets, seed)
        .withColumn("block", floor(col("start") / block_words))
        .join(
            _assign_blocks_to_shards(quotas, n_shards, seed), ["source_number", "block"]
        )
        .select(
            "doc_id",
            "epoch",
            "size",
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
        )
    )
    return Mixture(documents.drop("source_number"), draws, n_shards)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix 150% of the total word count with source weights cycling 5, 2, 1, and report each document's contribution."""
    docs = spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    mixture = mix_sources(docs, repeating_weights(5, 2, 1), volume=1.5, max_epochs=2)
    doc_totals = mixture.draws.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("shard").alias("first_shard")
    )
    return mixture.documents.join(doc_totals, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "first_shard",
    )
