"""Validate spans from external models and resolve their overlaps.

No job here joins spans pairwise, and duplicates are aggregated away before the first shuffle.
The spans of a long ticket are partitioned by position, in one of two ways:

- Jobs that need no text bucket positions into *bands*. Each span is replicated to every band it overlaps, so a
  sorted pass over one band sees all spans that overlap it.
- Jobs that need each span's text split the texts into overlapping *pages*, and join each span to the page
  that it starts in. Joining on ``doc_id`` alone would copy the whole text to every span.

Only :func:`resolve_span_conflicts` and :func:`bridge_spans` collect a ticket's spans into one row. They do so after
merging, when there is at most one span per character and type.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_prepend,
    array_size,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    element_at,
    explode,
    flatten,
    get,
    getbit,
    inline,
    inline_outer,
    least,
    lit,
    log1p,
    log2,
    ltrim,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ticketveil import schemas
from ticketveil.functions.offsets import tokenize
from ticketveil.functions.skew import join_skewed
from ticketveil.functions.text import count_leading, excerpts, split_before
from ticketveil.schemas import SPAN_COLUMNS
from ticketveil.sources.dictionaries import Dictionaries
from ticketveil.sources.storage import (
    ensure_checkpoint_dir,
    publishing,
    new_scratch_path,
    spread,
    get_parallelism,
)

# Band width grows with position, which keeps the band count under 800 and bounds the fan-out of an extreme end offset.
FIRST_BAND_WIDTH = 256
BAND_GROWTH = 1 / 64

# Long texts are split into pages of several sizes; each span uses the smallest size that fits it.
PAGE_SIZES = (1 << 11, 1 << 15, 1 << 19, 1 << 23, 1 << 32)
_PAGE_KEY = ["doc_id", "page_size", "page_start"]

# Window frames over all preceding rows, excluding and including the current row.
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def clean_spans(spans: DataFrame) -> DataFrame:
    """Drop invalid ranges and scores outside (0, 1], then deduplicate by range and type, keeping the highest score."""
    score = col("score")
    start = col("start_pos")
    end = col("end_pos")
    return (
        spans.filter((score > 0) & (score <= 1) & (start >= 0) & (start < end))
        .groupBy("doc_id", "start_pos", "end_pos", "entity_type")
        .agg(F.max("score").alias("score"))
    )


# Overlap resolution, partitioned by band


def _band_index(position: Column) -> Column:
    return (log1p(position * (BAND_GROWTH / FIRST_BAND_WIDTH)) / BAND_GROWTH).cast(
        "int"
    )


def _explode_bands(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``band`` that it overlaps; ``at_home`` flags the band it starts in."""
    first = _band_index(col("start_pos"))
    last = _band_index(col("end_pos") - 1)
    return spans.withColumn("band", explode(sequence(first, last))).withColumn(
        "at_home", col("band") == first
    )


def _overlap_group_id(*group: str) -> Column:
    """Return an id shared by the spans in a ``group`` partition that overlap, directly or transitively."""
    by_start = Window.partitionBy(*group).orderBy("start_pos", "end_pos")
    prev_max_end = F.max("end_pos").over(by_start.rowsBetween(*_PRECEDING_FRAME))
    return count(when(prev_max_end <= col("start_pos"), True)).over(
        by_start.rowsBetween(*_CUMULATIVE_FRAME)
    )


def _merge_overlapping_spans(
    spans: DataFrame, *extra_keys: str, members: Column | None = None
) -> DataFrame:
    """Merge overlapping spans with the same document, type and ``extra_keys``, keeping the highest score."""
    group_keys = ["doc_id", "entity_type", *extra_keys]
    return (
        spans.withColumn("chain", _overlap_group_id(*group_keys))
        .groupBy(*group_keys, "chain")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            F.max("score").alias("score"),
            (count("*") if members is None else members).alias("members"),
        )
    )


def merge_in_bounds_spans(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep valid spans that end within their text, and merge overlapping ones with the same type and end band.

    The output has at most one span per character and type, regardless of the input size, and
    conflict resolution gives the same result as on the unmerged spans.
    """
    lengths = (
        docs.select("doc_id", F.length("text").alias("text_length"))
        .withColumn("band", explode(sequence(lit(0), _band_index(col("text_length")))))
        .hint("merge")
    )
    in_bounds_spans = (
        clean_spans(spans)
        .withColumn("band", _band_index(col("end_pos")))
        .join(lengths, ["doc_id", "band"])
        .filter(col("end_pos") <= col("text_length"))
    )
    return _merge_overlapping_spans(in_bounds_spans, "band").select(*SPAN_COLUMNS)


def merge_overlapping_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each group of overlapping same-type spans into one, with its highest score and number of ``members``.

    Spans are merged per band first. Only results that cross a band boundary, at most two per band, are merged again.
    """
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    per_band = _merge_overlapping_spans(
        _explode_bands(clean_spans(model_spans)), "band", members=count_if("at_home")
    )
    is_single_band = _band_index(col("start_pos")) == _band_index(col("end_pos") - 1)
    regrouped = per_band.withColumn("band", when(is_single_band, col("band")))
    return _merge_overlapping_spans(regrouped, "band", members=F.sum("members")).select(
        *SPAN_COLUMNS, "members"
    )


def drop_dominated(spans: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """Drop each span contained in another span of the same type with an equal or higher score.

    Rows that share range, type and score must differ in ``tie_break``; the first of them is kept.

    A running maximum of end offsets finds enclosing spans, but cannot also compare scores. So scores are ranked,
    and the ranks are halved at each level: level 0 compares spans of equal rank, and each higher level
    compares the lower-scoring half of a block of ranks with the higher-scoring half. Every span is thus compared
    with all that score at least as high, in a number of levels logarithmic in the number of distinct scores.
    """
    level, rank = col("level"), col("rank")
    by_score = Window.partitionBy("doc_id", "entity_type", "band").orderBy(
        desc("score")
    )
    max_rank = F.max(rank).over(
        by_score.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    spans_by_level = (
        _explode_bands(spans)
        # Spans compress well and are then exploded and sorted twice, so AQE must not coalesce partitions by size.
        .repartition(
            get_parallelism(spans.sparkSession), "doc_id", "entity_type", "band"
        )
        .withColumn("rank", dense_rank().over(by_score) - 1)
        .withColumn("levels", ceil(log2(max_rank + 1)).cast("int"))
        .withColumn("level", explode(sequence(lit(0), "levels")))
        .withColumn("block", call_function("shiftright", rank, level))
    )
    outer_first = Window.partitionBy(
        "doc_id", "entity_type", "band", "level", "block"
    ).orderBy("start_pos", desc("end_pos"), desc("score"), *tie_break)
    half = when(level > 0, getbit(rank, level - 1))
    prev_max_end = F.max(when(~half.eqNullSafe(1), col("end_pos"))).over(
        outer_first.rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        spans_by_level.withColumn(
            "dominated", ~half.eqNullSafe(0) & (prev_max_end >= col("end_pos"))
        )
        .filter(col("at_home"))
        .groupBy("band", *spans.columns)
        .agg(count_if("dominated").alias("defeats"))
        .filter(col("defeats") == 0)
        .select(*spans.columns)
    )


def dedupe_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate spans, dropping those contained in a span of the same type with an equal or higher score."""
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    return drop_dominated(clean_spans(model_spans))


def drop_contained_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Drop spans contained in a span of another type; on equal bounds, keep the higher score, then the first type.

    A span is dropped once two different types extend to its end. The second-largest end offset across types
    is the running maximum of the smaller of two ends: a span's own and that of the leading span of another type.
    """
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    outer_first = Window.partitionBy("doc_id", "band").orderBy(
        "start_pos", desc("end_pos"), desc("score"), "entity_type"
    )
    overlap_end = when(
        col("leader.entity_type") != col("entity_type"),
        least("leader.end_pos", "end_pos"),
    )
    return (
        _explode_bands(clean_spans(model_spans))
        .withColumn(
            "leader",
            F.max(struct("end_pos", "entity_type")).over(
                outer_first.rowsBetween(*_PRECEDING_FRAME)
            ),
        )
        .withColumn(
            "second_reach",
            F.max(overlap_end).over(outer_first.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .filter(
            col("at_home") & coalesce(col("second_reach") < col("end_pos"), lit(True))
        )
        .select(*SPAN_COLUMNS)
    )


def keep_longest_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select non-overlapping spans for each ticket, longest first.

    Each choice depends on all earlier ones, which a window function cannot express. However, overlap groups
    are independent, and most spans overlap nothing and are kept directly. Spark repartitions and sorts the
    remaining groups; each task streams through them, holding only one group's selected boundaries in memory.
    """
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    ensure_checkpoint_dir(spark)
    banded = _explode_bands(clean_spans(model_spans)).withColumn(
        "part", _overlap_group_id("doc_id", "band")
    )

    # Overlap groups are built per band. Only the parts that cross a band boundary, at most two per band, are regrouped.
    is_single_band = _band_index(col("start_pos")) == _band_index(col("end_pos") - 1)
    by_group = Window.partitionBy("doc_id", "scope", "number")
    groups = (
        banded.groupBy("doc_id", "band", "part")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            count_if("at_home").alias("n"),
        )
        .withColumn("scope", when(is_single_band, col("band")))
        .withColumn("number", _overlap_group_id("doc_id", "scope"))
        .withColumns(
            {
                "chain": F.min("start_pos").over(by_group),
                "members": F.sum("n").over(by_group),
            }
        )
        .select("doc_id", "band", "part", "chain", "members")
    )
    grouped = (
        banded.filter(col("at_home"))
        .join(groups.hint("merge"), ["doc_id", "band", "part"])
        .checkpoint()
    )
    longest_first = [
        col("start_pos") - col("end_pos"),
        "start_pos",
        desc("score"),
        "entity_type",
    ]
    overlapping = (
        grouped.filter(col("members") > 1)
        .select(*SPAN_COLUMNS, "chain")
        .repartition("doc_id", "chain")
        .sortWithinPartitions("doc_id", "chain", *longest_first)
    )

    def select_disjoint_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, boundaries = None, []
        for batch in batches:
            keep_mask = []
            columns = [
                batch[name].to_pylist()
                for name in ("doc_id", "chain", "start_pos", "end_pos")
            ]
            for *group_key, start, end in zip(*columns):
                if group_key != current_key:
                    current_key, boundaries = group_key, []
                index = bisect_right(boundaries, start)
                keep_mask.append(
                    index % 2 == 0
                    and (index == len(boundaries) or end <= boundaries[index])
                )
                if keep_mask[-1]:
                    boundaries[index:index] = start, end
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    non_overlapping = grouped.filter(col("members") == 1).select(*SPAN_COLUMNS)
    return non_overlapping.unionByName(
        overlapping.mapInArrow(select_disjoint_spans, overlapping.schema).drop("chain")
    )


# Joining spans to their text, partitioned by page


def _page_ranges(length: Column) -> Column:
    """Return the ``(page_size, start_pos, end_pos)`` array for a text length. A page covers up to twice its size."""

    def build_pages(size: int, smaller_size: int) -> Column:
        step = lit(size).cast("bigint")

        def build_page(start: Column) -> Column:
            end = least(start + 2 * step, length).cast("int")
            return struct(
                step.alias("page_size"),
                start.cast("int").alias("start_pos"),
                end.alias("end_pos"),
            )

        return when(
            length > smaller_size,
            transform(sequence(lit(0), length - 1, step), build_page),
        )

    return flatten(
        array_compact(array(*map(build_pages, PAGE_SIZES, (0, *PAGE_SIZES))))
    )


def _smallest_enclosing_page(start: Column, end: Column) -> dict[str, Column]:
    """Return the ``page_size`` and ``page_start`` of the smallest page that contains a range."""
    size = coalesce(
        *[when(end.cast("bigint") - start <= size, size) for size in PAGE_SIZES]
    )
    return {"page_size": size, "page_start": (start - start % size).cast("int")}


def with_matched_text(
    spans: DataFrame, docs: DataFrame, start: str = "start_pos", end: str = "end_pos"
) -> DataFrame:
    """Add each span's text as ``matched``; null unless the span is a non-empty range within a known text."""
    pages = (
        docs.withColumn("length", F.length("text"))
        .select("doc_id", inline(excerpts(col("text"), _page_ranges(col("length")))))
        .toDF(*_PAGE_KEY, "page_end", "content")
    )
    span_start = col(start)
    span_end = col(end)
    page_start = col("page_start")
    is_in_page = (
        (page_start <= span_start)
        & (span_start < span_end)
        & (span_end <= col("page_end"))
    )
    matched = when(
        is_in_page,
        substring("content", span_start - page_start + 1, span_end - span_start),
    )
    joined = spans.withColumns(_smallest_enclosing_page(span_start, span_end)).join(
        pages.hint("merge"), _PAGE_KEY, "left"
    )
    return joined.select(*spans.columns, matched.alias("matched"))


def validate_model_spans(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return each distinct model span with its ``copies``, its ``status`` and, if that is ``ok``, its ``matched`` text.

    Valid spans are written to ``accepted`` and invalid ones, with their status, to ``quarantine`` in a
    new folder. The written rows contain no ticket text.
    """
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    lengths = docs.select("doc_id", F.length("text").alias("text_length"))
    ensure_checkpoint_dir(spark)
    span_counts = (
        model_spans.groupBy(*model_spans.columns)
        .agg(count("*").alias("copies"))
        .checkpoint()
    )
    with_text_length = join_skewed(span_counts, lengths, "doc_id", "left")
    status = (
        when(col("text_length").isNull(), "no_text")
        .when(col("matched").isNull(), "bad_offsets")
        .when(col("score").between(0, 1), "ok")
        .otherwise("bad_score")
    )
    is_valid = col("status") == "ok"
    validated = (
        with_matched_text(with_text_length, docs)
        .withColumn("status", status)
        .select(
            *model_spans.columns,
            "copies",
            "status",
            when(is_valid, col("matched")).alias("matched"),
        )
        .checkpoint()
    )
    with publishing(
        spark, output_folder or new_scratch_path(spark, "model-spans")
    ) as staging_dir:
        validated.filter(is_valid).select(*model_spans.columns).write.parquet(
            f"{staging_dir}/accepted"
        )
        validated.filter(~is_valid).drop("matched").write.parquet(
            f"{staging_dir}/quarantine"
        )
    return validated


def apply_allow_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid span with its text, flagged as ``suppressed`` if it matches an allow-listed public value."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet")
    )
    terms = [
        when(
            col("entity_type") == entity_type,
            dictionaries.public_terms(entity_type, col("matched")),
        )
        for entity_type in ("EMAIL_ADDRESS", "PHONE_NUMBER", "USERNAME", "ADDRESS")
    ]
    in_bounds_spans = with_matched_text(
        clean_spans(model_spans).drop("score"), docs
    ).dropna(subset="matched")
    return (
        dictionaries.lexicon(["settings"])
        .look_up(
            in_bounds_spans,
            ["doc_id", "start_pos", "end_pos", "entity_type"],
            coalesce(*terms),
        )
        .withColumn("suppressed", array_size("listed") > 0)
        .drop("listed")
    )


def expand_spans_to_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Expand spans to the boundaries of the tokens they overlap, so that spans from different tools align."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )

    def with_token_bounds(page: Column) -> Column:
        start_index = count_leading(
            col("tokens"), lambda token: token.end_pos <= page.start_pos
        )
        end_index = count_leading(
            col("tokens"), lambda token: token.start_pos < page.end_pos
        )
        tokens = F.slice("tokens", start_index + 1, end_index - start_index)
        return struct(
            page.page_size,
            page.start_pos,
            page.end_pos,
            start_index,
            tokens.start_pos,
            tokens.end_pos,
        )

    pages = (
        docs.select(
            "doc_id",
            F.length("text").alias("length"),
            tokenize(col("text")).alias("tokens"),
        )
        .select(
            "doc_id", inline(transform(_page_ranges(col("length")), with_token_bounds))
        )
        .toDF(*_PAGE_KEY, "page_end", "skipped", "starts", "ends")
    )
    start = col("start_pos")
    end = col("end_pos")
    first = col("first")
    last = col("last")
    aligned_spans = (
        clean_spans(model_spans)
        .withColumns(_smallest_enclosing_page(start, end))
        .join(pages.hint("merge"), _PAGE_KEY)
        .filter(end <= col("page_end"))
        .withColumn(
            "first", count_leading(col("ends"), lambda token_end: token_end <= start)
        )
        .withColumn(
            "last",
            count_leading(col("starts"), lambda token_start: token_start < end) - 1,
        )
        .filter(first <= last)
        .select(
            "doc_id",
            "start_pos",
            "end_pos",
            "entity_type",
            (col("skipped") + first).alias("first_token"),
            (col("skipped") + last).alias("last_token"),
            get("starts", first).alias("token_start"),
            get("ends", last).alias("token_end"),
        )
    )
    return with_matched_text(aligned_spans, docs, "token_start", "token_end")


# Conflict resolution on per-document span arrays


def _merge_space_separated_spans(text: Column, spans: Column) -> Column:
    """Merge consecutive same-type spans in a sorted array column when only spaces separate them."""

    def get_preceding_gap(span: Column, index: Column) -> Column:
        previous = get(spans, index - 1)
        start = when(previous.entity_type == span.entity_type, previous.end_pos)
        return struct(start.alias("start_pos"), span.start_pos.alias("end_pos"))

    def get_split_index(gap: Column, index: Column) -> Column:
        return when((gap.matched != "") & (ltrim(gap.matched) == ""), None).otherwise(
            index
        )

    def merge_run(run: Column) -> Column:
        return struct(
            run[0].start_pos.alias("start_pos"),
            element_at(run, -1).end_pos.alias("end_pos"),
            run[0].entity_type.alias("entity_type"),
            array_max(run.score).alias("score"),
            array_size(run).cast("bigint").alias("pieces"),
        )

    gaps = excerpts(text, transform(spans, get_preceding_gap))
    return transform(split_before(spans, transform(gaps, get_split_index)), merge_run)


def bridge_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping or space-separated spans of the same type, such as separately tagged first and last names."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    spans_by_doc = (
        _merge_overlapping_spans(
            merge_in_bounds_spans(model_spans, docs).repartition("doc_id")
        )
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(struct("entity_type", "start_pos", "end_pos", "score"))
            ).alias("spans")
        )
    )
    merged_spans = excerpts(
        col("text"), _merge_space_separated_spans(col("text"), col("spans"))
    )
    return docs.join(spans_by_doc.hint("merge"), "doc_id").select(
        "doc_id", inline(merged_spans)
    )


def resolve_span_conflicts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add sorted, disjoint ``spans`` and the ``gaps`` before, between and after them to each document with an id.

    Overlapping same-type spans are merged, contained spans are dropped, space-separated same-type spans are
    merged, and a span that still overlaps the next is clipped where that one starts. The result covers
    everything the input spans cover. Input spans must lie within their text and must not overlap in large
    numbers, which holds for the output of an analyzer and of :func:`merge_in_bounds_spans`.
    """
    outer_first = Window.partitionBy("doc_id").orderBy(
        "start_pos", desc("end_pos"), desc("score"), "entity_type"
    )
    outermost = (
        _merge_overlapping_spans(spans.repartition("doc_id"))
        .withColumn(
            "reach", F.max("end_pos").over(outer_first.rowsBetween(*_PRECEDING_FRAME))
        )
        .filter(col("reach").isNull() | (col("reach") < col("end_pos")))
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(struct("start_pos", "end_pos", "entity_type", "score"))
            ).alias("spans")
        )
    )
    text, doc_spans = col("text"), col("spans")
    next_starts = F.slice(doc_spans.start_pos, 2, array_size(doc_spans))
    clipped = zip_with(
        doc_spans,
        next_starts,
        lambda span, stop: span.withField("end_pos", least(span.end_pos, stop)),
    )
    gaps = arrays_zip(
        array_prepend(doc_spans.end_pos, 0).alias("start_pos"),
        array_append(doc_spans.start_pos, F.length(text)).alias("end_pos"),
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        # Offsets refer to the repaired text, so invalid UTF-8 must be repaired before slicing.
        .withColumn("text", make_valid_utf8("text"))
        .join(outermost.hint("merge"), "doc_id", "left")
        .withColumn(
            "spans",
            when(
                doc_spans.isNotNull(), _merge_space_separated_spans(text, doc_spans)
            ).otherwise(array()),
        )
        .withColumn("spans", clipped)
        .withColumn("gaps", gaps)
    )


def resolve_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve spans of all types into disjoint spans that can be replaced safely."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    # With a plain inline, Spark would compute the array a second time to filter out the empty ones.
    resolved = resolve_span_conflicts(
        docs, merge_in_bounds_spans(model_spans, docs)
    ).select("doc_id", inline_outer("spans"))
    return resolved.dropna(subset="start_pos").select(*SPAN_COLUMNS)
