"""Substring containment join between a list of entries of any size and texts of any length.

An inverted index stores each entry under a single q-gram, the one shared with the fewest other entries. Each text is
split into overlapping pages, whose q-grams stream through an equi-join with the index. A hit gives the start offset
and size of a possible match, and only that substring of the page is extracted and compared with the entries.

The cost is one probe per byte of text and gram width, regardless of the number of entries or distinct entry lengths,
and no row is much larger than its text. All operations use UTF-8 bytes, which Spark slices in constant time.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ticketveil.functions.skew import join_skewed
from ticketveil.sources.storage import ensure_checkpoint_dir, get_parallelism

# Gram widths in bytes. Each entry is indexed using the first width that does not exceed its size.
GRAM_WIDTHS = (8, 4, 2, 1, 0)

# Maximum number of evenly spaced grams considered per entry. The choice of gram does not affect the matches.
GRAM_CHOICES = 8

PAGE_BYTES = 1024

# Broadcast threshold for the measured size of the index and of the entry list. Larger tables use a shuffle join.
BROADCAST_BYTES = 64 << 20
BYTES_PER_ROW = 48


def _gram(data: Column | str, offset: Column, width: Column) -> Column:
    """Hash the gram at the given offset. A hash collision only costs an extra comparison."""
    return xxhash64(substring(data, offset + 1, width))


class GramIndex:
    """Inverted q-gram index with at most one small posting per entry.

    Args:
        entries_df: A DataFrame with an ``entry`` column. Nulls and duplicates are ignored.
        sizes: The distinct sizes of the entries in bytes.

    Attributes:
        filed: Each distinct ``entry`` with the ``gram_offset`` of the gram it is indexed under.
    """

    def __init__(self, entries_df: DataFrame, sizes: Collection[int]):
        self._widths = sorted(
            {next(width for width in GRAM_WIDTHS if width <= size) for size in sizes}
        )
        self._longest = max(sizes, default=0)

        size = col("size")
        last_offset = col("size") - col("width")
        offsets = [
            (last_offset * (i / (GRAM_CHOICES - 1))).cast("int")
            for i in range(GRAM_CHOICES)
        ]
        candidate_grams_df = (
            entries_df.select(col("entry").cast("binary"))
            .dropna()
            .repartition(get_parallelism(entries_df.sparkSession), "entry")
            .distinct()
            .withColumn("size", length("entry"))
            .withColumn(
                "width",
                coalesce(*[when(size >= width, width) for width in GRAM_WIDTHS]),
            )
            .withColumn("offset", explode(array_distinct(array(*offsets))))
            .withColumn("_gram", _gram("entry", col("offset"), col("width")))
        )
        shared_grams_df = (
            candidate_grams_df.groupBy("_gram").count().filter(col("count") > 1)
        )
        ensure_checkpoint_dir(entries_df.sparkSession)
        rarest_grams_df = (
            join_skewed(candidate_grams_df, shared_grams_df, "_gram", "left")
            .groupBy("entry", "size", "width")
            .agg(
                min_by(
                    "offset", zeroifnull("count") * (size + 1) + col("offset")
                ).alias("gram_offset")
            )
            .checkpoint()
        )
        self.filed = rarest_grams_df.select(col("entry").cast("string"), "gram_offset")
        gram = _gram("entry", col("gram_offset"), col("width"))
        self._postings = rarest_grams_df.select(
            gram.alias("_gram"), "gram_offset", size.alias("_size")
        ).distinct()
        self._fits_broadcast = (
            rarest_grams_df.count() * BYTES_PER_ROW <= BROADCAST_BYTES
        )

    def suspects(self, rows: DataFrame, text: str) -> DataFrame:
        """Explode the column ``text`` into candidate substrings (``part``) with their zero-based ``byte_offset``.

        A candidate appears once per matching ``gram_offset``, and every occurrence of an entry is included.
        A row with null text is returned once, with nulls in these columns. The other columns are repeated for
        each candidate, so they should be small on rows that have text.
        """
        other_cols = rows.drop(text).columns
        stride = max(PAGE_BYTES, self._longest)
        data = col("_data")
        page = col("_page")
        start = col("_start")
        page_starts = sequence(lit(0), length(data), lit(stride))
        page_slices = transform(
            page_starts,
            lambda offset: substring(data, offset + 1, stride + self._longest),
        )
        pages_df = rows.withColumn("_data", col(text).cast("binary")).select(
            *other_cols, posexplode_outer(page_slices).alias("_page_number", "_page")
        )

        def explode_grams(df: DataFrame) -> DataFrame:
            widths = lit(self._widths).cast("array<int>")
            last_offset = length(page) - col("_width")
            return (
                df.withColumn("_width", explode_outer(when(page.isNotNull(), widths)))
                .withColumn(
                    "_place",
                    explode_outer(
                        when(last_offset >= 0, sequence(lit(0), last_offset))
                    ),
                )
                .withColumn(
                    "_gram",
                    when(
                        isnotnull("_place"), _gram(page, col("_place"), col("_width"))
                    ),
                )
            )

        entry_start = (col("_place") - col("gram_offset")).alias("_start")
        if self._fits_broadcast:
            hits_df = (
                explode_grams(pages_df)
                .join(broadcast(self._postings), "_gram", "left")
                .select("*", entry_start)
            )
        else:
            # Deduplicate the pages and shuffle their grams without the page content, then join the hits back.
            pages_df = pages_df.withColumn("_page_key", xxhash64(page)).checkpoint()
            non_null_df = pages_df.filter(page.isNotNull())
            grams_df = explode_grams(
                non_null_df.select("_page_key", "_page").distinct()
            ).select("_page_key", "_place", "_gram")
            page_hits_df = (
                join_skewed(grams_df.dropna(), self._postings, "_gram")
                .groupBy("_page_key")
                .agg(
                    collect_set(struct(entry_start, "_size", "gram_offset")).alias(
                        "_hits"
                    )
                )
            )
            hits_df = (
                join_skewed(non_null_df, page_hits_df, "_page_key")
                .select("*", inline("_hits"))
                .unionByName(pages_df.filter(page.isNull()), allowMissingColumns=True)
            )

        # A match that starts in the overlap belongs to the next page.
        is_on_page = (
            (start >= 0) & (start < stride) & (start + col("_size") <= length(page))
        )
        return hits_df.filter(page.isNull() | is_on_page).select(
            *other_cols,
            (col("_page_number") * stride + start).alias("byte_offset"),
            substring(page, start + 1, col("_size")).cast("string").alias("part"),
            "gram_offset",
        )


def containment_join(texts_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return one row per case-sensitive occurrence of an ``entry`` in a ``text``, including overlapping ones.

    Each row has the other columns of ``texts_df``, the ``entry`` and its zero-based ``byte_offset``. Nulls on either
    side never match, and entries are deduplicated. The empty entry matches at every offset.
    """
    distinct_entries_df = entries_df.select("entry").dropna().distinct()
    size = octet_length("entry")
    sizes, total_bytes = distinct_entries_df.agg(
        collect_set(size), zeroifnull(F.sum(size + BYTES_PER_ROW))
    ).first()
    index = GramIndex(distinct_entries_df, sizes)
    indexed_df = index.filed.withColumnRenamed("gram_offset", "_filed_at")
    candidates_df = index.suspects(
        texts_df.dropna(subset="text"), "text"
    ).withColumnRenamed("part", "entry")
    if total_bytes <= BROADCAST_BYTES:
        matches_df = candidates_df.join(broadcast(indexed_df), "entry")
    else:
        matches_df = join_skewed(candidates_df.checkpoint(), indexed_df, "entry")
    deduplicated_df = matches_df.filter(col("gram_offset") == col("_filed_at"))
    return deduplicated_df.select(
        *texts_df.drop("text").columns, "entry", "byte_offset"
    )
