"""Replace personal data with placeholders such as ``<PERSON>`` in tables, folders of files and bulk exports."""

import logging
import posixpath
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    convert_timezone,
    count,
    count_if,
    first,
    format_string,
    lit,
    max_by,
    month,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
    year,
    zip_with,
)

from ticketveil import schemas
from ticketveil.functions.text import NOT_BLANK, excerpts
from ticketveil.operators.detection import Analyzer
from ticketveil.operators.spans import merge_in_bounds_spans, resolve_span_conflicts
from ticketveil.schemas import ANONYMIZED_TYPES
from ticketveil.sources.delimited_files import read_pieces, write_concatenated_splits
from ticketveil.sources.dictionaries import Dictionaries
from ticketveil.sources.storage import (
    commit_batch,
    committed_rows,
    hadoop_path,
    new_scratch_path,
    spread,
    get_parallelism,
)
from ticketveil.sources.text_files import list_files, read_pinned, write_texts

logger = logging.getLogger(__name__)

# Detectors that work on any text because they need no account, company or project lookup tables.
GENERAL_PURPOSE_DETECTORS = (
    "detect_emails",
    "detect_phones",
    "detect_ssns",
    "detect_ip_addresses",
    "detect_name_number_ids",
)

# Regex and replacement for output file names: a/b.txt becomes a/b.anonymized.txt, a/b becomes a/anonymized.b.
OUTPUT_NAME_REWRITE = (r"(?s)\A(.*[./])?", "$1anonymized.")

# Delimiter between tickets in a bulk export.
TICKET_DELIMITER = "<new_ticket>"

# Replacements needed to render placeholders and line breaks in HTML, applied in this order.
HTML_ESCAPES = {"<": "&lt;", ">": "&gt;", "\n": "<br>"}

ANONYMIZED_TICKETS_SCHEMA = (
    "path string, doc_id bigint, modified_at timestamp, anonymized_text string"
)

# Broadcast the join keys (eight bytes each) of batches with at most this many rows.
MAX_BROADCAST_KEYS = 4_000_000


def anonymize(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Resolve span conflicts and replace each span with its entity type in angle brackets.

    Spans must be within the text bounds. Every document is returned with ``replaced``, ``hidden_chars`` and
    ``anonymized_text`` instead of ``text``. Null text stays null.
    """

    def append_placeholder(gap: Column, span: Column) -> Column:
        return concat_ws("", gap.matched, concat(lit("<"), span.entity_type, lit(">")))

    text = col("text")
    span_count = array_size("spans")
    anonymized_text = concat_ws(
        "", zip_with(excerpts(text, col("gaps")), "spans", append_placeholder)
    )
    return resolve_span_conflicts(docs, spans).select(
        *docs.drop("text").columns,
        span_count.alias("replaced"),
        aggregate(
            "spans", lit(0), lambda acc, span: acc + span.end_pos - span.start_pos
        ).alias("hidden_chars"),
        when(span_count > 0, anonymized_text).otherwise(text).alias("anonymized_text"),
    )


# Tables


def anonymize_tickets(
    spark: SparkSession, folder: str, entities: Collection[str] = ANONYMIZED_TYPES
) -> DataFrame:
    """Anonymize every version of every ticket using all detectors and the external models' spans."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    return anonymize(docs, Analyzer(dictionaries).spans(docs, entities, model_spans))


def replace_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize tickets using only the external models' spans, regardless of entity type."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    return anonymize(docs, merge_in_bounds_spans(model_spans, docs))


def anonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize a general text corpus using the detectors that need no account, company or project data."""
    documents = spark.read.schema(schemas.DOCUMENTS).parquet(
        f"{folder}/documents.parquet"
    )
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    # Repartition once so that detection and replacement reuse the same shuffle.
    docs = documents.repartition(get_parallelism(spark), "doc_id")
    findings = Analyzer(Dictionaries(word_lists)).detect(
        docs, only=GENERAL_PURPOSE_DETECTORS
    )
    return anonymize(docs, findings).select("doc_id", "replaced", "anonymized_text")


def anonymized_html_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Render the output of :func:`replace_spans` as HTML fragments for manual review."""
    preview = col("anonymized_text")
    for char, escaped in HTML_ESCAPES.items():
        preview = replace(preview, lit(char), lit(escaped))
    return replace_spans(spark, folder).select("doc_id", preview.alias("preview"))


def highlight_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Render each ticket as HTML for rule tuning, highlighting each span to be anonymized with its entity type."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )

    def to_html(fragment: Column) -> Column:
        for char, escaped in {"&": "&amp;", **HTML_ESCAPES}.items():
            fragment = replace(fragment, lit(char), lit(escaped))
        return fragment

    def append_mark(gap: Column, span: Column) -> Column:
        mark = format_string(
            "<mark>%s <small>%s</small></mark>",
            to_html(span.matched),
            to_html(span.entity_type),
        )
        return concat_ws("", to_html(gap.matched), when(span.isNotNull(), mark))

    text = col("text")
    html = concat_ws(
        "",
        zip_with(
            excerpts(text, col("gaps")), excerpts(text, col("spans")), append_mark
        ),
    )
    resolved = resolve_span_conflicts(
        docs, Analyzer(dictionaries).spans(docs, ANONYMIZED_TYPES, model_spans)
    )
    return resolved.select("doc_id", when(text.isNotNull(), html).alias("html"))


# Files and folders


def _validate_disjoint_folders(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    source = hadoop_path(spark, input_folder)[1].toString().rstrip("/") + "/"
    target = hadoop_path(spark, output_folder)[1].toString().rstrip("/") + "/"
    if source.startswith(target) or target.startswith(source):
        raise ValueError(
            "input and output folder must lie apart, so that no input is ever overwritten"
        )


def anonymize_ticket_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    entities: Collection[str] = ANONYMIZED_TYPES,
    manifest: DataFrame | None = None,
    model_spans: DataFrame | None = None,
) -> DataFrame:
    """Write an anonymized copy of each ticket file and return a per-file report.

    By default, all files under ``input_folder`` are processed, using their path as ``doc_id``. Pass a
    ``manifest(path, doc_id)`` to specify the expected files and the ids used by ``model_spans`` instead.
    Missing or unreadable files get the ``status`` ``missing`` and do not fail the job.
    """
    _validate_disjoint_folders(spark, input_folder, output_folder)
    if manifest is None:
        manifest = list_files(spark, input_folder).withColumn("doc_id", col("path"))
    return _anonymize_files(
        manifest, input_folder, output_folder, analyzer, entities, model_spans
    )


def anonymize_ticket_file(
    spark: SparkSession,
    path: str,
    analyzer: Analyzer,
    entities: Collection[str] = ANONYMIZED_TYPES,
) -> str:
    """Write an anonymized copy of a file to the same folder and return the output path."""
    folder, file_name = posixpath.split(path)
    manifest = spark.range(1).select(
        lit(file_name).alias("path"), col("id").alias("doc_id")
    )
    result = _anonymize_files(
        manifest, folder or ".", folder or ".", analyzer, entities
    ).first()
    if result.status == "missing":
        raise FileNotFoundError(f"{path} is missing or not UTF-8")
    return posixpath.join(folder, result.out_path)


def _anonymize_files(
    manifest: DataFrame,
    input_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    entities: Collection[str],
    model_spans: DataFrame | None = None,
) -> DataFrame:
    files, _ = read_pinned(manifest.select("path", "doc_id"), input_folder)
    # The aggregation gives detection and replacement the same query plan, so they share one scan and one shuffle.
    docs = (
        files.repartition(get_parallelism(manifest.sparkSession), "doc_id")
        .groupBy("doc_id", "path")
        .agg(first("text").alias("text"))
    )
    is_readable = col("anonymized_text").isNotNull()
    output_files = anonymize(docs, analyzer.spans(docs, entities, model_spans)).select(
        col("path").alias("input_path"),
        "doc_id",
        when(is_readable, regexp_replace("path", *OUTPUT_NAME_REWRITE)).alias("path"),
        when(is_readable, "written").otherwise("missing").alias("status"),
        "replaced",
        col("anonymized_text").alias("text"),
    )
    return write_texts(output_files, output_folder).toDF(
        "path", "doc_id", "out_path", "status", "replaced"
    )


def _read_exports(
    spark: SparkSession, input_folder: str, rejected_path: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the export records and the unreadable exports, also writing the latter to a table with the reason."""
    records, unreadable = read_pieces(
        list_files(spark, input_folder), input_folder, TICKET_DELIMITER
    )
    unreadable = unreadable.withColumnRenamed("path", "file_name")
    if (unreadable_count := unreadable.count()) or rejected_path:
        rejected_path = rejected_path or new_scratch_path(spark, "rejected")
        unreadable.write.parquet(rejected_path)
    if unreadable_count:
        logger.warning(
            "%d exports are unreadable; %s lists them", unreadable_count, rejected_path
        )
    return records.withColumnRenamed("path", "file_name"), unreadable


def split_export_folder(
    spark: SparkSession, input_folder: str, rejected_path: str | None = None
) -> DataFrame:
    """Split bulk exports into one row per ticket, with its ``piece_index``, ``start_pos`` and original text.

    Exports can be any size, and no text is shuffled. Unreadable exports are listed with their ``problem`` in a
    new table at ``rejected_path``.
    """
    records, _ = _read_exports(spark, input_folder, rejected_path)
    return records.filter(col("text").rlike(NOT_BLANK)).select(
        "file_name", "piece_index", "start_pos", "text"
    )


def anonymize_export_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    analyzer: Analyzer,
    entities: Collection[str] = ANONYMIZED_TYPES,
    rejected_path: str | None = None,
) -> DataFrame:
    """Write an anonymized copy of each bulk export, preserving delimiters, and return a per-file report.

    Records are analyzed independently, so no finding or context crosses a delimiter. Large exports are read,
    anonymized and reassembled per file split. An export is only materialized as a single value if the caller selects
    the report's ``anonymized_content``. Unreadable exports are listed with their ``problem`` in a new table at
    ``rejected_path``.
    """
    _validate_disjoint_folders(spark, input_folder, output_folder)
    records, unreadable = _read_exports(spark, input_folder, rejected_path)

    def concat_sorted(sort_col: str, text: Column) -> Column:
        return array_join(
            sort_array(collect_list(struct(sort_col, text.alias("text")))).text, ""
        )

    record_key = struct("file_name", "split", "piece_index")
    docs = records.select(record_key.alias("doc_id"), "text").repartition(
        get_parallelism(spark), "doc_id"
    )
    delimited = concat(
        when(col("doc_id.piece_index") > 0, TICKET_DELIMITER).otherwise(""),
        "anonymized_text",
    )
    splits = (
        anonymize(docs, analyzer.spans(docs, entities))
        .groupBy("doc_id.file_name", "doc_id.split")
        .agg(
            count_if(col("anonymized_text").rlike(NOT_BLANK)).alias("tickets"),
            F.sum("replaced").alias("replaced"),
            concat_sorted("doc_id.piece_index", delimited).alias("text"),
        )
        .checkpoint()
    )
    write_concatenated_splits(
        splits.withColumn("path", regexp_replace("file_name", *OUTPUT_NAME_REWRITE)),
        output_folder,
    )
    totals = [F.sum(name).alias(name) for name in ("tickets", "replaced")]
    report = splits.groupBy("file_name").agg(
        *totals, concat_sorted("split", col("text")).alias("anonymized_content")
    )
    return report.unionByName(
        unreadable.select("file_name"), allowMissingColumns=True
    ).fillna(0)


# Incremental upserts


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the most recently modified record for each ``path``, breaking ties by highest ``doc_id``."""
    # Keep the row in a struct so that all consumers get the same query plan and reuse one shuffle.
    row = max_by(
        struct(*deliveries.drop("path").columns), struct("modified_at", "doc_id")
    )
    return (
        deliveries.filter(col("path").isNotNull())
        .groupBy("path")
        .agg(row.alias("row"))
        .select("path", "row.*")
    )


def upsert_batch(
    deliveries: DataFrame,
    table: str,
    analyzer: Analyzer,
    entities: Collection[str] = ANONYMIZED_TYPES,
    model_spans: DataFrame | None = None,
) -> None:
    """Upsert a batch into a table of anonymized tickets, which stores no original text.

    Only records newer than the stored version are analyzed and written. The upsert is atomic and
    idempotent. To get the table's current state, apply :func:`latest_versions` to its
    committed rows.
    """
    spark = deliveries.sparkSession
    version = struct("modified_at", "doc_id")
    batch_size, min_doc_id, max_doc_id = deliveries.agg(
        count("*"), F.min("doc_id"), F.max("doc_id")
    ).first()
    join_hint = "broadcast" if batch_size <= MAX_BROADCAST_KEYS else "merge"

    # Filter stored rows and model spans to the batch's keys before any aggregation.
    paths, ids = (
        deliveries.select(xxhash64(key).alias("key")).hint(join_hint)
        for key in ("path", "doc_id")
    )
    if model_spans is not None:
        candidate_spans = model_spans.filter(
            col("doc_id").between(min_doc_id, max_doc_id)
        )
        model_spans = candidate_spans.join(
            ids, xxhash64("doc_id") == col("key"), "left_semi"
        )
    stored_versions = (
        committed_rows(spark, table, ANONYMIZED_TICKETS_SCHEMA)
        .join(paths, xxhash64("path") == col("key"), "left_semi")
        .groupBy("path")
        .agg(F.max(version).alias("stored"))
    )
    updates = (
        latest_versions(deliveries.select("path", "doc_id", "modified_at", "text"))
        .join(stored_versions.hint("merge"), "path", "left")
        .filter(col("stored").isNull() | (version > col("stored")))
        .repartition(get_parallelism(spark), "doc_id")
    )
    anonymized = anonymize(updates, analyzer.spans(updates, entities, model_spans))
    commit_batch(
        anonymized.select("path", "doc_id", "modified_at", "anonymized_text"),
        table,
        merge=latest_versions,
    )


def upsert_anonymized_tickets(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Upsert tickets in order of UTC half-year of arrival, and return the latest anonymized ticket per path."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    analyzer = Analyzer(dictionaries)
    table = table or new_scratch_path(spark, "anonymized-tickets")

    arrived_utc = convert_timezone(None, lit("UTC"), "arrived_at")
    half_years = (
        tickets.select(year(arrived_utc) * 2 + (month(arrived_utc) > 6).cast("int"))
        .dropna()
        .distinct()
    )
    for (half_year,) in sorted(half_years.collect()):
        start, end = (
            datetime(n // 2, 1 + n % 2 * 6, 1, tzinfo=UTC)
            for n in (half_year, half_year + 1)
        )
        batch = tickets.filter((col("arrived_at") >= start) & (col("arrived_at") < end))
        upsert_batch(batch, table, analyzer, model_spans=model_spans)
    return latest_versions(committed_rows(spark, table, ANONYMIZED_TICKETS_SCHEMA))
