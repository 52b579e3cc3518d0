"""Metrics and error analysis for stored experiment results, which have one row per run and token.

Scores are derived from label pair counts, so each task shuffles only a few rows regardless of run size.
Division by zero returns 0.

A results folder contains ``tokens/run_id=<id>`` as CSV, optionally gzipped, and a log under ``logs/run_id=<id>``.
Runs are identified by timestamp and are immutable.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lag,
    lit,
    lower,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from ticketveil import schemas
from ticketveil.functions.text import ALPHANUMERIC
from ticketveil.schemas import OUTSIDE, STORED_ALIGNMENT
from ticketveil.sources.storage import (
    ensure_checkpoint_dir,
    list_folder_entries,
    published,
)

RUN_METRICS = (
    "total_tokens",
    "tagged_tokens",
    "correct",
    "incorrect",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "weighted_f2",
)
PII_COUNTS = ("gold_tokens", "flagged_tokens", "hit_tokens")
PII_SCORES = ("pii_precision", "pii_recall", "pii_f2")

# These options preserve commas, quotes, line breaks, whitespace and strings such as NA in a CSV round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "quoteAll": True,
    "nullValue": " <null> ",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files cannot be split across tasks, so keep them small.
    "maxRecordsPerFile": 250_000,
}
CSV_COLUMNS = {
    "sentence_id": "bigint",
    "token_index": "int",
    "token": "string",
    "annotation": "string",
    "prediction": "string",
    "sentence": "string",
}
OPTIONAL_COLUMNS = {"token_index", "sentence"}

# Tokens are merged into entities in blocks of this size, so that a long text is distributed across tasks.
TOKENS_PER_BLOCK = 4096

_LABEL_COLUMNS = ["annotation", "prediction"]


# Scores


def count_label_pairs(results: DataFrame) -> DataFrame:
    """Count ``tokens`` and tagged, non-punctuation ``words`` per run and (annotation, prediction) pair."""
    is_tagged = (F.col("annotation") != OUTSIDE) | (F.col("prediction") != OUTSIDE)
    return (
        results.replace(STORED_ALIGNMENT, subset=_LABEL_COLUMNS)
        .groupBy("run_id", "annotation", "prediction")
        .agg(
            count("*").alias("tokens"),
            count_if(is_tagged & F.col("token").rlike(ALPHANUMERIC)).alias("words"),
        )
    )


def pii_scores() -> dict[str, Column]:
    """Return expressions that compute the type-agnostic ``PII_SCORES`` from the ``PII_COUNTS`` columns."""
    gold, flagged, hits = map(F.col, PII_COUNTS)
    return {
        "pii_precision": zeroifnull(try_divide(hits, flagged)),
        "pii_recall": zeroifnull(try_divide(hits, gold)),
        "pii_f2": zeroifnull(try_divide(5 * hits, 4 * gold + flagged)),
    }


def _label_scores(pair_counts: DataFrame) -> DataFrame:
    """Compute counts and scores per run and label. Only ``total`` includes tokens where both labels are O."""
    annotation = F.col("annotation")
    prediction = F.col("prediction")
    is_annotation = F.col("side") == 0
    is_tagged = (annotation != OUTSIDE) | (prediction != OUTSIDE)
    labels_match = annotation == prediction
    count_specs = {
        "total": ("tokens", is_annotation),
        "annotated": ("tokens", is_annotation & is_tagged),
        "predicted": ("tokens", ~is_annotation & is_tagged),
        "hits": ("tokens", is_annotation & is_tagged & labels_match),
        "flagged": ("tokens", is_annotation & (prediction != OUTSIDE)),
        "correct": ("words", is_annotation & labels_match),
        "incorrect": ("words", is_annotation & ~labels_match),
    }
    counts = [
        F.sum(when(cond, F.col(col)).otherwise(0)).alias(name)
        for name, (col, cond) in count_specs.items()
    ]
    hits = F.col("hits")
    annotated = F.col("annotated")
    predicted = F.col("predicted")
    return (
        pair_counts.select(
            "*", posexplode(array(annotation, prediction)).alias("side", "label")
        )
        .groupBy("run_id", "label")
        .agg(*counts)
        .withColumns(
            {
                "label_precision": zeroifnull(try_divide(hits, predicted)),
                "label_recall": zeroifnull(try_divide(hits, annotated)),
                "label_f1": zeroifnull(try_divide(2 * hits, annotated + predicted)),
                "label_f2": zeroifnull(try_divide(5 * hits, 4 * annotated + predicted)),
            }
        )
    )


def compute_run_scores(pair_counts: DataFrame) -> DataFrame:
    """Compute each run's support-weighted ``RUN_METRICS``, plus its ``PII_COUNTS`` and ``PII_SCORES``.

    Expects the output of :func:`count_label_pairs`.
    """
    annotated = F.col("annotated")
    flagged = F.col("flagged")
    is_entity = F.col("label") != OUTSIDE
    weighted_scores = {
        f"weighted_{score}": try_divide(
            F.sum(F.col(f"label_{score}") * annotated), F.sum(annotated)
        )
        for score in ("precision", "recall", "f1", "f2")
    }
    return (
        _label_scores(pair_counts)
        .groupBy("run_id")
        .agg(
            F.sum("total").alias("total_tokens"),
            F.sum(annotated).alias("tagged_tokens"),
            F.sum("correct").alias("correct"),
            F.sum("incorrect").alias("incorrect"),
            *[
                zeroifnull(average).alias(name)
                for name, average in weighted_scores.items()
            ],
            F.sum(when(is_entity, annotated).otherwise(0)).alias("gold_tokens"),
            F.sum(flagged).alias("flagged_tokens"),
            F.sum(when(is_entity, flagged).otherwise(0)).alias("hit_tokens"),
        )
        .withColumns(pii_scores())
    )


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's token totals and its support-weighted precision, recall, F1 and F2."""
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    return compute_run_scores(count_label_pairs(results)).select("run_id", *RUN_METRICS)


def pii_level_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each run on binary PII detection, ignoring entity types."""
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    is_gold = F.col("annotation") != OUTSIDE
    is_flagged = F.col("prediction") != OUTSIDE
    return (
        results.groupBy("run_id")
        .agg(
            count_if(is_gold).alias("gold_tokens"),
            count_if(is_flagged).alias("flagged_tokens"),
            count_if(is_gold & is_flagged).alias("hit_tokens"),
        )
        .withColumns(pii_scores())
    )


def entity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's precision, recall and F2 per label, excluding O."""
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    return (
        _label_scores(count_label_pairs(results))
        .filter(F.col("label") != OUTSIDE)
        .select(
            "run_id",
            "label",
            "annotated",
            "predicted",
            "hits",
            "label_precision",
            "label_recall",
            "label_f2",
        )
    )


def build_confusion_matrix(pair_counts: DataFrame) -> DataFrame:
    """Build each run's token-level confusion matrix, including zero cells, from :func:`count_label_pairs` output."""
    # Every label gets a matrix row, even if it appears only in predictions.
    cell = when(F.col("line") == F.col("annotation"), struct("prediction", "tokens"))
    token_count = coalesce(try_element_at("cells", F.col("prediction")), lit(0))
    return (
        pair_counts.withColumn(
            "line", explode(array_distinct(array("annotation", "prediction")))
        )
        .groupBy("run_id", "line")
        .agg(map_from_entries(collect_list(cell)).alias("cells"))
        .withColumn("labels", collect_list("line").over(Window.partitionBy("run_id")))
        .withColumn("prediction", explode("labels"))
        .select(
            "run_id",
            F.col("line").alias("annotation"),
            "prediction",
            token_count.alias("tokens"),
        )
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's full confusion matrix of annotated versus predicted labels."""
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    return build_confusion_matrix(count_label_pairs(results))


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Count improvements and regressions per label between consecutive runs, over tokens present in both.

    Previous results come from a window partitioned by token position, with at most one row per run in each partition.
    """
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    token_window = Window.partitionBy("sentence_id", "token_index").orderBy("run_id")
    is_correct = F.col("right")
    was_correct = F.col("was_right")
    changes = (
        results.replace(STORED_ALIGNMENT, subset=_LABEL_COLUMNS)
        .withColumn("right", F.col("annotation") == F.col("prediction"))
        .withColumns(
            {
                "previous_run_id": lag("run_id").over(token_window),
                "was_right": lag(is_correct).over(token_window),
            }
        )
        .groupBy("run_id", "previous_run_id", F.col("annotation").alias("label"))
        .agg(
            count("*").alias("shared_tokens"),
            count_if(is_correct & ~was_correct).alias("improved"),
            count_if(~is_correct & was_correct).alias("regressed"),
            count_if(~is_correct & ~was_correct).alias("still_wrong"),
        )
    )
    # If a token is missing from the previous run, lag pairs it with an older one. Keep only consecutive runs.
    run_ids = results.agg(sort_array(collect_set("run_id")).alias("run_id"))
    consecutive_runs = arrays_zip(
        "run_id", array_prepend("run_id", None).alias("previous_run_id")
    )
    return changes.join(
        run_ids.select(inline(consecutive_runs)), ["run_id", "previous_run_id"]
    )


def tags_to_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's predicted entity spans, with their ``phrase`` and whether they exactly match an annotation.

    Consecutive tokens with the same label are merged within each block, for both annotations and predictions.
    Only spans that touch a block boundary are then regrouped to be merged across blocks.
    """
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    index = F.col("token_index").cast("bigint")
    first = F.col("first_token")
    last = F.col("last_token")
    group_keys = ["run_id", "sentence_id", "side", "label", "block"]
    is_prediction = F.col("side") == "prediction"

    # Gaps and islands: the token index minus the row number is constant across consecutive tokens.
    words = sort_array(
        collect_list(when(is_prediction, struct("token_index", "token")))
    ).token
    block_spans = (
        results.replace(STORED_ALIGNMENT, subset=_LABEL_COLUMNS)
        .unpivot(
            ["run_id", "sentence_id", "token_index", "token"],
            _LABEL_COLUMNS,
            "side",
            "label",
        )
        .filter(F.col("label") != OUTSIDE)
        .withColumn("block", floor(index / TOKENS_PER_BLOCK))
        .withColumn(
            "stretch",
            index
            - row_number().over(Window.partitionBy(*group_keys).orderBy("token_index")),
        )
        .groupBy(*group_keys, "stretch")
        .agg(
            F.min(index).alias("first_token"),
            F.max(index).alias("last_token"),
            words.alias("words"),
        )
    )

    at_block_boundary = (first % TOKENS_PER_BLOCK == 0) | (
        (last + 1) % TOKENS_PER_BLOCK == 0
    )
    phrase = array_join(
        flatten(sort_array(collect_list(struct(first, "words"))).words), " "
    )
    entities = (
        block_spans.withColumn("block", when(~at_block_boundary, F.col("block")))
        .repartition("run_id", "sentence_id", "block")
        .withColumn(
            "stretch",
            last
            - F.sum(last - first + 1).over(
                Window.partitionBy(*group_keys).orderBy(first)
            ),
        )
        .groupBy(*group_keys, "stretch")
        .agg(
            F.min(first).alias("first_token"),
            F.max(last).alias("last_token"),
            phrase.alias("phrase"),
        )
    )

    entity_window = Window.partitionBy(
        "run_id", "sentence_id", "block", "label", first, last
    )
    return (
        entities.withColumn(
            "exact_match", count("*").over(entity_window) == len(_LABEL_COLUMNS)
        )
        .filter(is_prediction)
        .select(
            "run_id",
            "sentence_id",
            first.cast("int"),
            last.cast("int"),
            "label",
            "phrase",
            "exact_match",
        )
    )


# Errors


def _classify_errors(results: DataFrame) -> DataFrame:
    """Return misclassified words with their ``error_kind``: false_positive, false_negative or mislabel."""
    annotation = F.col("annotation")
    prediction = F.col("prediction")
    error_kind = when(annotation == OUTSIDE, "false_positive").when(
        prediction == OUTSIDE, "false_negative"
    )
    return (
        results.replace(STORED_ALIGNMENT, subset=_LABEL_COLUMNS)
        .filter((annotation != prediction) & F.col("token").rlike(ALPHANUMERIC))
        .withColumn("error_kind", error_kind.otherwise("mislabel"))
        .select(
            "run_id",
            "sentence_id",
            "token_index",
            "error_kind",
            "token",
            "annotation",
            "prediction",
            "sentence",
        )
    )


def list_token_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every false positive, false negative and mislabel with its sentence."""
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    return _classify_errors(results)


def top_error_tokens(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` lowercased words by error count for each run and error kind.

    These are candidates for allow lists and new rules.
    """
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    rank_window = Window.partitionBy("run_id", "error_kind").orderBy(
        desc("errors"), "token"
    )
    return (
        _classify_errors(results)
        .groupBy("run_id", "error_kind", lower("token").alias("token"))
        .agg(count("*").alias("errors"), count_distinct("sentence_id").alias("samples"))
        .select(
            "run_id",
            "error_kind",
            row_number().over(rank_window).alias("place"),
            "token",
            "errors",
            "samples",
        )
        .filter(F.col("place") <= places)
    )


def _error_histograms(pair_counts: DataFrame) -> DataFrame:
    """Count errors per run, ``histogram`` and label from :func:`count_label_pairs` output.

    A mislabel counts towards both its annotated and its predicted label.
    """
    annotation = F.col("annotation")
    prediction = F.col("prediction")
    error_kind = when(annotation == OUTSIDE, "false_positive").when(
        prediction == OUTSIDE, "false_negative"
    )
    return (
        pair_counts.filter((annotation != prediction) & (F.col("words") > 0))
        .withColumn("kind", error_kind)
        .unpivot(["run_id", "kind", "words"], _LABEL_COLUMNS, "side", "label")
        .filter(F.col("label") != OUTSIDE)
        .groupBy(
            "run_id",
            coalesce("kind", concat(lit("mislabel_"), "side")).alias("histogram"),
            "label",
        )
        .agg(F.sum("words").alias("tokens"))
    )


def error_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's false positives, false negatives and mislabels per label."""
    results = spark.read.schema(schemas.EXPERIMENT_ROWS).parquet(
        f"{folder}/experiment_rows.parquet"
    )
    return _error_histograms(count_label_pairs(results))


# Reviewing a run from its result files


class UnknownRunError(LookupError):
    """Raised when the requested run is not found in the results folder."""


class RunReview(NamedTuple):
    """A stored run's report of metrics and histograms, plus one DataFrame per error kind."""

    run_id: str
    report: DataFrame
    false_positives: DataFrame
    false_negatives: DataFrame
    mislabels: DataFrame


def list_runs(spark: SparkSession, results_folder: str) -> list[str]:
    """Return the run ids in a results folder, newest first."""
    return list_folder_entries(spark, f"{results_folder}/tokens", "run_id=")[::-1]


def load_run(spark: SparkSession, results_folder: str, run_id: str) -> DataFrame:
    """Load a run's token results, resolving columns by name. ``token_index`` and ``sentence`` are optional."""
    if run_id not in list_runs(spark, results_folder):
        raise UnknownRunError(f"no run {run_id} in {results_folder}")
    path = published(spark, f"{results_folder}/tokens/run_id={run_id}")
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if missing := sorted(set(CSV_COLUMNS) - OPTIONAL_COLUMNS - set(header)):
        raise ValueError(f"the results of run {run_id} lack {', '.join(missing)}")
    schema = ", ".join(f"`{name}` {CSV_COLUMNS.get(name, 'string')}" for name in header)
    stored_results = (
        spark.read.schema(schema).options(**CSV_OPTIONS).csv(path, mode="FAILFAST")
    )
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in CSV_COLUMNS.items()
        if name not in header
    }
    return stored_results.withColumns({"run_id": lit(run_id), **null_columns}).select(
        "run_id", *CSV_COLUMNS
    )


def review_run(
    spark: SparkSession, results_folder: str, run_id: str | None = None
) -> RunReview:
    """Review a stored run (the latest by default) without rerunning the analyzer.

    The report has the columns ``run_id``, ``section``, ``item`` and ``amount``.
    """
    run_id = run_id or next(iter(list_runs(spark, results_folder)), None)
    if run_id is None:
        raise UnknownRunError(f"no runs in {results_folder}")
    results = load_run(spark, results_folder, run_id)

    ensure_checkpoint_dir(spark)
    pair_counts = count_label_pairs(results).checkpoint()
    metrics = (
        compute_run_scores(pair_counts)
        .select(
            "run_id",
            lit("metric").alias("section"),
            *[F.col(name).cast("double") for name in RUN_METRICS],
        )
        .unpivot(["run_id", "section"], list(RUN_METRICS), "item", "amount")
    )
    errors = _classify_errors(results)
    errors_by_kind = [
        errors.filter(F.col("error_kind") == kind)
        for kind in ("false_positive", "false_negative", "mislabel")
    ]
    return RunReview(
        run_id, metrics.union(_error_histograms(pair_counts)), *errors_by_kind
    )
