"""Convert the annotation tool's JSON files into cleaned, split datasets for training and evaluation.

A sample is a row of ``sample_id``, ``text`` and its labelled ``entities``.
"""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    first,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    ltrim,
    max_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ticketveil import schemas
from ticketveil.functions.offsets import tokenize
from ticketveil.functions.skew import join_skewed, number_rows
from ticketveil.functions.text import (
    NOT_BLANK,
    count_leading,
    excerpts,
    split_before,
    token_labels,
)
from ticketveil.schemas import ANNOTATION_ALIGNMENT
from ticketveil.sources.json_portions import CHUNK_BYTES, read_json_chunks
from ticketveil.sources.storage import (
    ensure_checkpoint_dir,
    list_folder_entries,
    published,
    publishing,
    new_scratch_path,
    spread,
    get_parallelism,
)
from ticketveil.sources.text_files import list_matching, read_texts

logger = logging.getLogger(__name__)

ALL = "all"
SPLIT_NAMES = ("training", "dev", "test")
DEFAULT_SPLIT_RATIOS = (0.8, 0.1, 0.1)

# Filler texts that the annotation tool saves between tickets.
FILLER_TEXTS = ("", "\n")

# Regex for a JSON string, the marker prefixed to each string, and options for strict parsing without size limits.
JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
STRING_MARKER = "s"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# Characters trimmed from both ends of a labelled span. Tabs are not trimmed.
PADDING = " \n\r"

# Outcome of a label that is retained after cleaning.
KEPT = "kept"

# Sample digests are summed as 60-bit words so that the totals cannot overflow a decimal(38).
_DIGEST_WORDS, _WORD_DIGITS = 4, 15


# Annotation file parsing


def parse_entries(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into one row per entry, or a single row for an invalid file.

    The format is ``{"annotations": [[text, {"entities": [[start, end, label], ...]}], ...]}``. The arrays
    mix types, and a malformed entry must not affect the others, so the JSON is parsed one level at a time
    with nested values left as text. This makes the number 12 and the string "12" indistinguishable, so
    every string is first prefixed with a marker. For duplicate keys, the last value is used.

    Other input columns are preserved; ``entry_index``, ``text``, ``entities`` and ``problem`` are added.
    ``problem`` is null for a valid sample, and otherwise holds the reason the file or entry was rejected.
    """

    def parse_field(value: Column, name: str, data_type: str) -> Column:
        parsed = from_json(value, f"{STRING_MARKER}{name} {data_type}", JSON_OPTIONS)
        return when(value.startswith("{"), parsed[STRING_MARKER + name])

    def parse_string(value: Column) -> Column:
        return when(
            value.startswith(STRING_MARKER), substr(value, lit(len(STRING_MARKER) + 1))
        )

    def parse_entity(parts: Column) -> Column:
        start, end = (
            coalesce(parse_string(parts[index]), parts[index]).try_cast("int")
            for index in (0, 1)
        )
        fields = struct(
            start.alias("start_pos"),
            end.alias("end_pos"),
            parse_string(parts[2]).alias("label"),
        )
        return when(array_size(parts) == 3, fields)

    def is_malformed(entity: Column) -> Column:
        return (
            entity.start_pos.isNull() | entity.end_pos.isNull() | entity.label.isNull()
        )

    # The parser stops after the first value. To detect trailing content, wrap it in an array with an unmarked sentinel.
    content = col("content")
    marked = regexp_replace(content, JSON_STRING, f'"{STRING_MARKER}$1')
    wrapped = from_json(
        concat(lit("["), marked, lit(',""]')), "array<string>", JSON_OPTIONS
    )
    file_problem = (
        when(content.isNull(), "unreadable_file")
        .when(~content.rlike(NOT_BLANK), "empty_file")
        .when(col("document").isNull(), "invalid_json")
        .when(col("entries").isNull(), "no_annotations")
    )
    parts = col("parts")
    text = col("text")
    entities = col("entities")
    is_well_formed = (array_size(parts) == 2) & text.isNotNull() & entities.isNotNull()
    entry_problem = (
        when(~coalesce(is_well_formed, lit(False)), "malformed_entry")
        .when(exists(entities, is_malformed), "malformed_entity")
        .when(text.isin(*FILLER_TEXTS), "empty_text")
    )
    file_cols = files.drop("content").columns
    return (
        files.withColumn("wrapped", wrapped)
        .withColumn("document", when(get("wrapped", 1) == "", get("wrapped", 0)))
        .withColumn(
            "entries", parse_field(col("document"), "annotations", "array<string>")
        )
        .withColumn("problem", file_problem)
        .select(
            *file_cols,
            "problem",
            posexplode_outer("entries").alias("entry_index", "entry"),
        )
        .filter(col("entry_index").isNotNull() | col("problem").isNotNull())
        .withColumn("parts", from_json("entry", "array<string>", JSON_OPTIONS))
        .withColumn("text", parse_string(get(parts, 0)))
        .withColumn(
            "entities",
            transform(
                parse_field(get(parts, 1), "entities", "array<array<string>>"),
                parse_entity,
            ),
        )
        .select(
            *file_cols,
            "entry_index",
            "text",
            "entities",
            coalesce("problem", entry_problem).alias("problem"),
        )
    )


def parse_large_files(files: DataFrame, folder: str, portion_bytes: int) -> DataFrame:
    """Parse files like :func:`parse_entries`, without loading a whole file in any task. Each ``path`` must be unique.

    Each chunk of an array is parsed as a separate small file. In the remaining JSON skeleton, each array is replaced by
    one entry whose text is the array's id. Parsing the skeleton identifies which array, if any, holds the annotations.
    """
    ensure_checkpoint_dir(files.sparkSession)
    chunks = read_json_chunks(files, folder, '["%d", {"entities": []}]', portion_bytes)
    is_skeleton = isnull("array")
    problem = col("problem")
    content = when(is_skeleton, col("json")).otherwise(
        concat(lit('{"annotations": '), "json", lit("}"))
    )
    chunk_files = chunks.select(
        col("path").alias("file_name"), "array", "first_index", content.alias("content")
    )
    entries = parse_entries(
        chunk_files.repartition(
            get_parallelism(files.sparkSession), "file_name", "array", "first_index"
        )
    )
    entries = entries.checkpoint()

    severity = array_position(
        lit(["no_annotations", "empty_file", "invalid_json", "unreadable_file"]),
        problem,
    )
    file_statuses = entries.groupBy("file_name").agg(
        F.max(when(is_skeleton, col("text").try_cast("bigint"))).alias("chosen"),
        max_by(problem, nullif(severity, lit(0))).alias("problem"),
    )
    valid_files = file_statuses.filter(problem.isNull()).drop("problem")
    return (
        join_skewed(entries, valid_files, "file_name", payload=["text", "entities"])
        .filter(col("array") == col("chosen"))
        .withColumn(
            "entry_index", (col("first_index") + col("entry_index")).cast("int")
        )
        .select("file_name", "entry_index", "text", "entities", "problem")
        .unionByName(
            file_statuses.filter(problem.isNotNull()).drop("chosen"),
            allowMissingColumns=True,
        )
    )


def read_entries(
    spark: SparkSession, pattern: str, portion_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the :func:`parse_entries` rows for the files matching a glob, each with its ``file_name``.

    Files can be any size. Those larger than ``portion_bytes`` are streamed and parsed in parallel chunks of that size.
    """
    files, folder = list_matching(spark, pattern)
    small, large = (
        files.filter((col("size") > portion_bytes) == is_large)
        for is_large in (False, True)
    )
    entries = parse_entries(
        read_texts(small.select("path"), folder)
        .drop("problem")
        .toDF("file_name", "content")
    )
    return (
        entries
        if large.isEmpty()
        else entries.unionByName(parse_large_files(large, folder, portion_bytes))
    )


def read_annotation_files(
    spark: SparkSession, pattern: str, rejected_folder: str
) -> DataFrame:
    """Read samples from the JSON files matching a glob, assigning ids in order of file name and entry index.

    Rejected files and entries are written to ``rejected_folder`` with the rejection reason.
    """
    ensure_checkpoint_dir(spark)
    entries = read_entries(spark, pattern).checkpoint()
    rejected = entries.filter(col("problem").isNotNull()).select(
        "file_name", "entry_index", "problem"
    )
    rejected.hint("rebalance").write.parquet(rejected_folder)

    accepted = entries.filter(col("problem").isNull()).drop("problem")
    samples, sample_count = number_rows(
        accepted, "sample_id", "file_name", "entry_index"
    )
    if not sample_count:
        logger.warning("%s matches no file with annotations", pattern)
    return samples


def describe_labels(labels: Column) -> Column:
    """Format labelled spans as a space-separated string of ``start:end:label`` values."""
    formatted = transform(
        labels, lambda span: concat_ws(":", span.start_pos, span.end_pos, span.label)
    )
    return array_join(formatted, " ")


# Label cleaning


def clean_labels(samples: DataFrame) -> DataFrame:
    """Add the ``tokens``, ``cleaned`` and ``gold`` columns. Labels are nested in each row, so no shuffle is needed.

    ``cleaned`` records every label's outcome after clamping to the text bounds, trimming, snapping to token
    boundaries and overlap resolution. ``gold`` holds the retained labels, sorted and non-overlapping, each
    with its ``first_token`` and ``last_token``.
    """
    text = col("text")
    length = col("length")
    tokens = col("tokens")

    def clamp_offsets(entity: Column, index: Column) -> Column:
        start, end = (
            least(greatest(offset, lit(0)), length)
            for offset in (entity.start_pos, entity.end_pos)
        )
        is_complete = (
            length.isNotNull()
            & entity.start_pos.isNotNull()
            & entity.end_pos.isNotNull()
        )
        return struct(
            start.alias("start_pos"),
            end.alias("end_pos"),
            entity.label.alias("label"),
            index.alias("entity_index"),
            (is_complete & entity.label.isNotNull()).alias("complete"),
            ((start != entity.start_pos) | (end != entity.end_pos)).alias("clamped"),
        )

    def trim_span(span: Column) -> Column:
        left_pad = F.length(span.matched) - F.length(ltrim(span.matched, lit(PADDING)))
        start = span.start_pos + left_pad
        end = span.start_pos + F.length(rtrim(span.matched, lit(PADDING)))
        return struct(
            start.alias("start_pos"), end.alias("end_pos"), span.alias("given")
        )

    def find_tokens(span: Column) -> Column:
        first_token = count_leading(
            tokens, lambda token: token.end_pos <= span.start_pos
        )
        last_token = (
            count_leading(tokens, lambda token: token.start_pos < span.end_pos) - 1
        )
        return span.withField("first_token", first_token).withField(
            "last_token", last_token
        )

    def snap_to_tokens(span: Column) -> Column:
        untrimmed = span.given
        start = get(tokens, span.first_token).start_pos
        end = get(tokens, span.last_token).end_pos
        outcome = (
            when(~untrimmed.complete, "incomplete")
            .when(span.start_pos >= span.end_pos, "empty")
            .when(span.first_token > span.last_token, "no_token")
            .otherwise(KEPT)
        )
        is_trimmed = (span.start_pos != untrimmed.start_pos) | (
            span.end_pos != untrimmed.end_pos
        )
        is_snapped = (start != span.start_pos) | (end != span.end_pos)
        return struct(
            start.alias("start_pos"),
            end.alias("end_pos"),
            untrimmed.label.alias("label"),
            span.first_token.alias("first_token"),
            span.last_token.alias("last_token"),
            untrimmed.entity_index.alias("entity_index"),
            outcome.alias("outcome"),
            (untrimmed.complete & untrimmed.clamped).alias("clamped"),
            ((outcome == KEPT) & is_trimmed).alias("trimmed"),
            ((outcome == KEPT) & is_snapped).alias("snapped"),
        )

    def resolve_overlaps(cluster: Column) -> Column:
        """Greedily select non-overlapping spans by most tokens, earliest start, then lowest index; flag the rest."""

        def add_sort_key(span: Column) -> Column:
            return struct(
                span.first_token - span.last_token,
                span.start_pos,
                span.entity_index,
                span.alias("span"),
            )

        def add_if_disjoint(acc: Column, span: Column) -> Column:
            overlaps = exists(
                acc,
                lambda other: (other.start_pos < span.end_pos)
                & (span.start_pos < other.end_pos),
            )
            return when(overlaps, acc).otherwise(array_append(acc, span))

        def flag_overlap(span: Column, selected: Column) -> Column:
            rejected = span.withField("outcome", lit("overlap"))
            return when(
                array_contains(selected.entity_index, span.entity_index), span
            ).otherwise(rejected)

        ranked = sort_array(transform(cluster, add_sort_key)).span
        resolved = aggregate(
            ranked,
            F.slice(cluster, 1, 0),
            add_if_disjoint,
            lambda acc: transform(cluster, lambda span: flag_overlap(span, acc)),
        )
        return when(array_size(cluster) == 1, cluster).otherwise(resolved)

    # In start order, a span begins a new cluster of overlapping spans if all earlier spans end at or before its start.
    sorted_spans = col("placed")
    previous_ends = array_prepend(sort_array(sorted_spans.end_pos), 0)
    starts_cluster = zip_with(
        sorted_spans.start_pos, previous_ends, lambda start, end: end <= start
    )
    clusters = split_before(
        sorted_spans,
        transform(starts_cluster, lambda is_start, index: when(is_start, index)),
    )

    clamped = excerpts(text, transform(coalesce("entities", array()), clamp_offsets))
    invalid_spans = F.filter("snapped", lambda span: span.outcome != KEPT)
    return (
        samples.withColumns({"length": F.length(text), "tokens": tokenize(text)})
        .withColumn(
            "snapped",
            transform(
                transform(transform(clamped, trim_span), find_tokens), snap_to_tokens
            ),
        )
        .withColumn(
            "placed", sort_array(F.filter("snapped", lambda span: span.outcome == KEPT))
        )
        .withColumn("decided", flatten(transform(clusters, resolve_overlaps)))
        .select(
            *samples.columns,
            "tokens",
            concat("decided", invalid_spans).alias("cleaned"),
            F.filter("decided", lambda span: span.outcome == KEPT).alias("gold"),
        )
    )


def normalize_gold_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels as non-overlapping, token-aligned spans for training and evaluation."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    return (
        clean_labels(spread(annotated, "sample_id"))
        .select("sample_id", inline(excerpts(col("text"), col("gold"))))
        .select("sample_id", "start_pos", "end_pos", "label", "matched")
    )


def audit_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cleaning outcome of each label as feedback for annotators."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    # Use inline_outer: with inline, Spark would evaluate the array a second time to filter out empty arrays.
    return (
        clean_labels(spread(annotated, "sample_id"))
        .select("sample_id", inline_outer("cleaned"))
        .dropna(subset="entity_index")
        .select(
            "sample_id",
            "entity_index",
            "label",
            "outcome",
            "clamped",
            "trimmed",
            "snapped",
        )
    )


def gold_token_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token, with its annotated ``tag`` and an ``aligned_tag`` mapped to the analyzer's types."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    samples = spread(annotated, "sample_id").filter(col("text").rlike(NOT_BLANK))
    tags = token_labels(array_size("tokens"), col("gold"))
    tagged_tokens = arrays_zip(col("tokens.token").alias("token"), tags.alias("tag"))
    return (
        clean_labels(samples)
        .select("sample_id", posexplode(tagged_tokens).alias("token_index", "tagged"))
        .select(
            "sample_id",
            "token_index",
            "tagged.token",
            "tagged.tag",
            col("tagged.tag").alias("aligned_tag"),
        )
        .replace(ANNOTATION_ALIGNMENT, subset="aligned_tag")
    )


def gold_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens and samples per tag before and after alignment, to show which tags can be evaluated."""
    return (
        gold_token_tags(spark, folder)
        .groupBy(
            "sample_id",
            col("tag").alias("annotated"),
            col("aligned_tag").alias("aligned"),
        )
        .count()
        .unpivot(["sample_id", "count"], ["annotated", "aligned"], "stage", "tag")
        .groupBy("stage", "tag")
        .agg(
            F.sum("count").alias("tokens"), count_distinct("sample_id").alias("samples")
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("stage").orderBy(desc("tokens"), "tag")
            ),
        )
    )


# Dataset splitting


def validate_split_ratios(shares: Sequence[float]) -> None:
    """Raise ``ValueError`` unless there is one non-negative ratio per split and the ratios sum to 1."""
    if (
        len(shares) != len(SPLIT_NAMES)
        or min(shares) < 0
        or not math.isclose(sum(shares), 1)
    ):
        raise ValueError(
            f"the shares of {', '.join(SPLIT_NAMES)} must not be negative and sum to 1: {list(shares)}"
        )


def assign_splits(
    keys: DataFrame, shares: Sequence[float] = DEFAULT_SPLIT_RATIOS, seed: int = 0
) -> DataFrame:
    """Assign a random ``split_name`` to distinct keys. Split sizes are exact: rounded down, with the remainder in test.

    Keys are ordered by a seeded hash, so the assignment does not depend on partitioning or row order.
    """
    validate_split_ratios(shares)
    ranked, key_count = number_rows(
        keys, "rank", xxhash64(lit(seed), *keys.columns), *keys.columns
    )
    train_size, dev_size, _ = (
        math.floor(Fraction(str(ratio)) * key_count) for ratio in shares
    )
    rank = col("rank")
    split_name = (
        when(rank < train_size, "training")
        .when(rank < train_size + dev_size, "dev")
        .otherwise("test")
    )
    return ranked.select(*keys.columns, split_name.alias("split_name"))


def split_annotations(
    spark: SparkSession,
    folder: str,
    manifest_path: str | None = None,
    shares: Sequence[float] = DEFAULT_SPLIT_RATIOS,
    seed: int = 0,
) -> DataFrame:
    """Randomly split the annotated tickets, write the manifest to a new path, and return the stored manifest."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    manifest_path = manifest_path or new_scratch_path(spark, "manifest")
    with publishing(spark, manifest_path) as staging:
        assign_splits(annotated.select("sample_id"), shares, seed).write.parquet(
            staging
        )
    return spark.read.schema(schemas.SPLIT_MANIFEST).parquet(
        published(spark, manifest_path)
    )


def reuse_split_manifest(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write one dataset per split to a new folder using the saved manifest, and reconcile it with the samples.

    Each id on either side is reported with the status ``assigned``, ``unassigned`` or ``no_sample``.
    """
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    manifest = spark.read.schema(schemas.SPLIT_MANIFEST).parquet(
        f"{folder}/split_manifest.parquet"
    )
    with publishing(
        spark, output_folder or new_scratch_path(spark, "splits")
    ) as staging:
        for name in SPLIT_NAMES:
            annotated.join(
                manifest.filter(col("split_name") == name), "sample_id"
            ).write.parquet(f"{staging}/{name}")

    status = (
        when(col("entity_count").isNull(), "no_sample")
        .when(col("split_name").isNull(), "unassigned")
        .otherwise("assigned")
    )
    return (
        annotated.select(
            "sample_id", coalesce(array_size("entities"), lit(0)).alias("entity_count")
        )
        .join(manifest, "sample_id", "full")
        .select("sample_id", "split_name", status.alias("status"), "entity_count")
    )


# Dataset statistics


def _label_distribution(samples: DataFrame) -> DataFrame:
    """Compute the count and percentage of entities per ``label``, overall and for each ``split_name``."""
    split_names = array(
        lit(ALL), when(col("split_name").isin(*SPLIT_NAMES), col("split_name"))
    )
    return (
        samples.select("split_name", explode("entities.label").alias("label"))
        .withColumn("split_name", explode(split_names))
        .dropna()
        .groupBy("split_name", "label")
        .agg(count("*").alias("entities"))
        .withColumn(
            "percentage",
            100
            * col("entities")
            / F.sum("entities").over(Window.partitionBy("split_name")),
        )
    )


def entity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and percentages of the raw labels, overall and per split."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    manifest = spark.read.schema(schemas.SPLIT_MANIFEST).parquet(
        f"{folder}/split_manifest.parquet"
    )
    return _label_distribution(annotated.join(manifest, "sample_id", "left"))


def entity_distribution_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot label counts and percentages by split, to check whether the splits are balanced."""
    split_names = [ALL, *SPLIT_NAMES]
    return (
        entity_distribution(spark, folder)
        .groupBy("label")
        .pivot("split_name", split_names)
        .agg(first("entities").alias("count"), first("percentage").alias("pct"))
        .select(
            "label",
            *[
                f"{name}_{metric}"
                for metric in ("count", "pct")
                for name in split_names
            ],
        )
        .fillna(0)
    )


def fingerprints(samples: DataFrame, *group: str) -> DataFrame:
    """Compute each group's size and a ``fingerprint`` that depends only on its texts and entities.

    Sample digests are summed rather than XORed so that duplicate samples do not cancel out.
    """
    digest = sha2(
        to_json(struct("text", sort_array("entities").alias("entities"))), 256
    )
    words = [
        conv(substring("digest", n * _WORD_DIGITS + 1, _WORD_DIGITS), 16, 10)
        for n in range(_DIGEST_WORDS)
    ]
    totals = [F.sum(word.cast("decimal(28, 0)")).cast("string") for word in words]
    return (
        samples.withColumn("digest", digest)
        .groupBy(*group)
        .agg(
            count("*").alias("samples"),
            coalesce(F.sum(array_size("entities")), lit(0)).alias("entities"),
            coalesce(F.sum(F.length("text")), lit(0)).alias("chars"),
            sha2(concat_ws(":", *totals), 256).alias("fingerprint"),
        )
    )


def dataset_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the full dataset and each split, to check whether two experiments used the same data."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    manifest = spark.read.schema(schemas.SPLIT_MANIFEST).parquet(
        f"{folder}/split_manifest.parquet"
    )
    assigned = annotated.join(
        manifest.filter(col("split_name").isin(*SPLIT_NAMES)), "sample_id", "left"
    )
    samples_by_split = assigned.withColumn(
        "split_name", explode(array(lit(ALL), "split_name"))
    )
    return fingerprints(samples_by_split.dropna(subset="split_name"), "split_name")


# End-to-end conversion


def convert(
    spark: SparkSession,
    pattern: str,
    output_folder: str,
    shares: Sequence[float] = DEFAULT_SPLIT_RATIOS,
    seed: int = 0,
    fresh_split: bool = False,
) -> str:
    """Convert annotation files to cleaned ``all``, ``training``, ``dev`` and ``test`` datasets; return their folder.

    Each run writes a new ``conversion=<n>`` folder, which also contains the ``rejected`` records, an
    ``audit`` of the labels changed by cleaning, the ``label_distribution`` and the split ``manifest``.
    Samples keep their split from the previous run and only new ones are assigned, unless ``fresh_split`` is set.
    """
    validate_split_ratios(shares)
    run_id = (
        max(
            map(int, list_folder_entries(spark, output_folder, "conversion=")),
            default=0,
        )
        + 1
    )
    folder = f"{output_folder}/conversion={run_id}"
    # This join key is stable even when additional files shift the sample ids.
    key_cols = ["file_name", "entry_index"]
    manifest_schema = "file_name string, entry_index int, split_name string"

    with publishing(spark, folder) as staging:
        samples = read_annotation_files(spark, pattern, f"{staging}/rejected")

        prev_paths = (
            []
            if fresh_split or run_id == 1
            else [f"{output_folder}/conversion={run_id - 1}/manifest"]
        )
        prev_manifest = spark.read.schema(manifest_schema).parquet(
            *[published(spark, path) for path in prev_paths]
        )
        unassigned = samples.select(*key_cols).join(
            prev_manifest, key_cols, "left_anti"
        )
        prev_manifest.unionByName(
            assign_splits(unassigned, shares, seed)
        ).write.parquet(f"{staging}/manifest")
        manifest = spark.read.schema(manifest_schema).parquet(f"{staging}/manifest")

        entities = arrays_zip(
            *[
                col("gold")[field].alias(field)
                for field in ("start_pos", "end_pos", "label")
            ]
        )
        converted = (
            clean_labels(
                samples.repartition(get_parallelism(spark), *key_cols).join(
                    manifest.hint("merge"), key_cols
                )
            )
            .select(
                "sample_id",
                *key_cols,
                "split_name",
                "text",
                array_size("tokens").alias("token_count"),
                entities.alias("entities"),
                (array_size("cleaned") - array_size("gold")).alias("dropped"),
                "cleaned",
            )
            .checkpoint()
        )
        converted.drop("cleaned").write.parquet(f"{staging}/{ALL}")
        for name in SPLIT_NAMES:
            converted.filter(col("split_name") == name).drop("cleaned").write.parquet(
                f"{staging}/{name}"
            )

        label_changes = (
            converted.select("sample_id", inline("cleaned"))
            .filter(
                (col("outcome") != KEPT)
                | col("clamped")
                | col("trimmed")
                | col("snapped")
            )
            .select(
                "sample_id",
                "entity_index",
                "label",
                "outcome",
                "clamped",
                "trimmed",
                "snapped",
            )
        )
        label_changes.write.parquet(f"{staging}/audit")
        _label_distribution(converted).write.parquet(f"{staging}/label_distribution")

    logger.info("wrote the data sets and their reports to %s", folder)
    return published(spark, folder)


def import_annotations(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    fresh_split: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Append samples from new annotation files to the annotated tickets, and return each sample's split assignment.

    The next corpus version is written to a new ``output_folder``, where ``annotated_tickets.parquet`` and
    ``split_manifest.parquet`` supersede the existing tables without modifying them. It also contains the ``rejected``
    records and the cleaned ``all``, ``training``, ``dev`` and ``test`` datasets. New samples get ids above all
    previously used ids. ``fresh_split`` reassigns all samples; otherwise only those not in the manifest are assigned.
    """
    files = spark.read.schema(schemas.ANNOTATION_FILES).parquet(
        f"{folder}/annotation_files.parquet"
    )
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    prev_manifest = spark.read.schema(schemas.SPLIT_MANIFEST).parquet(
        f"{folder}/split_manifest.parquet"
    )
    output_folder = output_folder or new_scratch_path(spark, "corpus")

    ensure_checkpoint_dir(spark)
    entries = parse_entries(spread(files, "file_name").drop("saved_at")).checkpoint()
    accepted = entries.filter(col("problem").isNull()).drop("problem")
    numbered, _ = number_rows(accepted, "sample_id", "file_name", "entry_index")
    used_ids = annotated.select("sample_id").unionByName(
        prev_manifest.select("sample_id")
    )
    next_id = used_ids.agg(coalesce(F.max("sample_id") + 1, lit(0))).first()[0]
    new_samples = numbered.withColumn("sample_id", col("sample_id") + next_id)
    corpus = annotated.unionByName(new_samples, allowMissingColumns=True)

    with publishing(spark, output_folder) as staging:
        rejected = entries.filter(col("problem").isNotNull()).select(
            "file_name", "entry_index", "problem"
        )
        rejected.hint("rebalance").write.parquet(f"{staging}/rejected")
        corpus.write.parquet(f"{staging}/annotated_tickets.parquet")

        ids = corpus.select("sample_id")
        prev_assignments = (
            prev_manifest.limit(0)
            if fresh_split
            else prev_manifest.join(ids, "sample_id", "left_semi")
        )
        new_assignments = assign_splits(
            ids.join(prev_assignments, "sample_id", "left_anti"), seed=seed
        )
        prev_assignments.unionByName(new_assignments).write.parquet(
            f"{staging}/split_manifest.parquet"
        )

        manifest = spark.read.schema(schemas.SPLIT_MANIFEST).parquet(
            f"{staging}/split_manifest.parquet"
        )
        assigned = corpus.repartition(get_parallelism(spark), "sample_id").join(
            manifest.hint("merge"), "sample_id"
        )
        entities = arrays_zip(
            *[
                col("gold")[field].alias(field)
                for field in ("start_pos", "end_pos", "label")
            ]
        )
        cleaned = clean_labels(assigned).select(
            "sample_id", "split_name", "text", entities.alias("entities")
        )
        cleaned.write.parquet(f"{staging}/{ALL}")
        for name in SPLIT_NAMES:
            spark.read.parquet(f"{staging}/{ALL}").filter(
                col("split_name") == name
            ).write.parquet(f"{staging}/{name}")

    output_folder = published(spark, output_folder)
    return (
        spark.read.parquet(f"{output_folder}/annotated_tickets.parquet")
        .select(
            "sample_id",
            "file_name",
            "entry_index",
            zeroifnull(array_size("entities")).alias("entity_count"),
        )
        .join(
            prev_manifest.withColumnRenamed("split_name", "previous_split"),
            "sample_id",
            "left",
        )
        .join(
            spark.read.parquet(f"{output_folder}/split_manifest.parquet"), "sample_id"
        )
    )
