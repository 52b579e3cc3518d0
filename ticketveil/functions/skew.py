"""Skew-aware joins, filters and row numbering that avoid sending a hot key, or all rows, to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
)

from ticketveil.sources.storage import ensure_checkpoint_dir, get_parallelism

# Keys with fewer rows than this are never worth salting.
MIN_ROWS_PER_TASK = 64

# Broadcast threshold for the measured size of a key set, including one hash table slot per key.
MAX_KEY_BYTES = 32 << 20
_SLOT_BYTES = 32

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    payload: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed on ``key``, to a ``lookup_df`` with few rows per key.

    A key with more than one task's share of the rows is salted into one bucket per share, and its
    ``lookup_df`` rows are replicated to each bucket. There are fewer hot keys than tasks, which bounds
    the data collected and broadcast. Spark's own skew handling does not apply when one side is an
    aggregate, as ``lookup_df`` usually is.

    ``rows`` is scanned first to count its keys, so it should be cheap to read twice. The salt is a hash
    of all columns except ``payload``, which may have any type and size. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    spark = rows.sparkSession
    n_tasks = get_parallelism(spark)
    top_counts = (
        rows.rollup(key).count().orderBy(desc("count")).limit(n_tasks + 1).toArrow()
    )
    rows_per_task = max(
        MIN_ROWS_PER_TASK,
        int(top_counts["count"].to_numpy().max(initial=0)) // n_tasks + 1,
    )
    top_counts = top_counts.filter(
        top_counts["count"].to_numpy() > rows_per_task
    ).drop_null()
    if not len(top_counts):
        return rows.join(lookup_df, key, how)

    # Use Arrow: a DataFrame built from a Python list would start a second pool of Python workers on every executor.
    salt_counts = pa.table(
        {
            key: top_counts[key],
            "_parts": pa.array(
                -(-top_counts["count"].to_numpy() // rows_per_task), pa.int32()
            ),
        }
    )
    hot_keys_df = broadcast(spark.createDataFrame(salt_counts))
    n_salts = coalesce("_parts", lit(1))
    salt = pmod(F.hash(*rows.drop(*payload).columns), n_salts)
    salted_df = rows.join(hot_keys_df, key, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _keys_with_join_hint(keys_df: DataFrame, key: str) -> DataFrame | None:
    """Checkpoint the non-null keys and add a broadcast or merge hint based on their size. Return None if empty."""
    ensure_checkpoint_dir(keys_df.sparkSession)
    checkpointed_df = keys_df.select(key).dropna().checkpoint()
    size_bytes = checkpointed_df.agg(
        F.sum(octet_length(col(key).cast("string")) + _SLOT_BYTES)
    ).first()[0]
    return (
        checkpointed_df.hint("broadcast" if size_bytes <= MAX_KEY_BYTES else "merge")
        if size_bytes
        else None
    )


def anti_join_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is null or not in ``keys_df``, shuffling only if the keys cannot be broadcast."""
    excluded_keys_df = _keys_with_join_hint(keys_df, key)
    if excluded_keys_df is None:
        return rows
    return (
        rows.select(key, struct("*").alias("row"))
        .join(excluded_keys_df, key, "left_anti")
        .select("row.*")
    )


def first_per_key(rows: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by`` and dropping null keys.

    ``order_by`` must reference columns through the ``row`` struct, which holds all of them. Keys are counted
    separately, so only rows with duplicate keys are ranked. Each task emits one row per key, even for hot keys.
    """
    non_null_df = rows.filter(col(key).isNotNull())
    duplicate_keys_df = _keys_with_join_hint(
        non_null_df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1),
        key,
    )
    if duplicate_keys_df is None:
        return non_null_df
    wrapped_df = non_null_df.select(key, struct("*").alias("row"))
    deduplicated_df = (
        wrapped_df.join(duplicate_keys_df, key, "left_semi")
        .select(
            "row",
            row_number()
            .over(Window.partitionBy(key).orderBy(*order_by))
            .alias("place"),
        )
        .filter(col("place") == 1)
    )
    return (
        wrapped_df.join(duplicate_keys_df, key, "left_anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _range_partition(
    rows: DataFrame, name: str, value: Column, order_by: Sequence
) -> tuple[DataFrame, Column, int]:
    """Sort rows into range partitions, add an increasing ID as column ``name``, and checkpoint the result.

    Return the DataFrame, an expression for the sum of ``value`` over all preceding partitions, and the grand total.
    Only the per-partition sums are collected to the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sorted_df = (
        rows.orderBy(*order_by)
        .withColumn(name, monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sums = dict(sorted_df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = list(
        accumulate(
            (sums.get(index, 0) for index in range(max(sums, default=0) + 1)), initial=0
        )
    )
    return sorted_df, get(lit(offsets).cast("array<bigint>"), partition_id), offsets[-1]


def number_rows(
    rows: DataFrame, name: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a 0-based row number as column ``name``, and return the DataFrame and its row count.

    ``order_by`` must not produce ties. Avoids a single-partition sort.
    """
    sorted_df, partition_offset, row_count = _range_partition(
        rows, name, lit(1), order_by
    )
    return (
        sorted_df.withColumn(name, partition_offset + col(name) % (1 << _ROW_BITS)),
        row_count,
    )


def add_prefix_sum(
    rows: DataFrame, name: str, value: Column, *order_by: Column | str
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``value`` as column ``name``, without a single-partition sort."""
    sorted_df, partition_offset, _ = _range_partition(rows, name, value, order_by)
    partition_window = Window.partitionBy(shiftright(name, _ROW_BITS)).orderBy(name)
    return sorted_df.withColumn(
        name, partition_offset + F.sum(value).over(partition_window) - value
    )
