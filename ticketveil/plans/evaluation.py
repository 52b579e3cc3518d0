"""Evaluate the analyzer against the annotated tickets at the token, entity and detector level.

Findings are aggregated per sample and joined to it, which avoids shuffling the far more numerous tokens.
"""

import logging
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    arrays_overlap,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from ticketveil import schemas
from ticketveil.functions.text import NOT_BLANK, count_leading, sentences, token_labels
from ticketveil.operators.detection import Analyzer
from ticketveil.plans.annotations import ALL, clean_labels, fingerprints
from ticketveil.plans.experiments import (
    CSV_OPTIONS,
    PII_COUNTS,
    PII_SCORES,
    RUN_METRICS,
    count_label_pairs,
    pii_scores,
    compute_run_scores,
    build_confusion_matrix,
    list_runs,
)
from ticketveil.schemas import ANNOTATION_ALIGNMENT, OUTSIDE, PREDICTION_ALIGNMENT
from ticketveil.sources.dictionaries import Dictionaries
from ticketveil.sources.storage import (
    ensure_checkpoint_dir,
    published,
    publishing,
    new_scratch_path,
    spread,
)

logger = logging.getLogger(__name__)

RUN_ID_FORMAT = "%Y%m%d-%H%M%S"
THRESHOLD_STEP = 5


def _with_findings(samples: DataFrame, findings: DataFrame) -> DataFrame:
    """Add cleaned labels and each sample's ``findings``, with the token indices they overlap in ``places``."""

    def with_token_indices(finding: Column) -> Column:
        start_index = count_leading(
            col("tokens"), lambda token: token.end_pos <= finding.start_pos
        )
        stop_index = count_leading(
            col("tokens"), lambda token: token.start_pos < finding.end_pos
        )
        # F.sequence cannot return an empty array, so start one index early and slice off the first element.
        return finding.withField(
            "places",
            F.slice(sequence(start_index - 1, stop_index - 1), 2, array_size("tokens")),
        )

    findings_array = collect_list(struct(*findings.drop("doc_id").columns))
    per_sample = findings.groupBy(col("doc_id").alias("sample_id")).agg(
        findings_array.alias("findings")
    )
    labelled = clean_labels(samples.join(per_sample.hint("merge"), "sample_id", "left"))
    return labelled.withColumn(
        "findings", transform(coalesce("findings", array()), with_token_indices)
    )


def _with_predictions(samples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add cleaned labels and per-token ``predictions``, preferring the highest-scoring span, then the longest."""

    def to_token_candidates(span: Column) -> Column:
        sort_keys = [-span.score, span.start_pos - span.end_pos, span.entity_type]
        label = span.label.alias("label")
        return transform(
            span.places,
            lambda i: struct(
                i.alias("first_token"), i.alias("last_token"), *sort_keys, label
            ),
        )

    def is_first_for_token(candidate: Column, index: Column) -> Column:
        return ~candidate.first_token.eqNullSafe(get("claims", index - 1).first_token)

    spans = (
        analyzer.spans(samples.select(col("sample_id").alias("doc_id"), "text"))
        .withColumn("label", col("entity_type"))
        .replace(PREDICTION_ALIGNMENT, subset="label")
    )
    return (
        _with_findings(samples, spans)
        .withColumn(
            "claims", sort_array(flatten(transform("findings", to_token_candidates)))
        )
        .withColumn("winners", F.filter("claims", is_first_for_token))
        .withColumn("predictions", token_labels(array_size("tokens"), col("winners")))
    )


def token_results(samples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per token with its aligned ``annotation``, ``prediction`` and ``sentence``."""

    def build_token_record(token: Column, index: Column) -> Column:
        return struct(
            token.tokens.start_pos.alias("start_pos"),
            token.tokens.end_pos.alias("end_pos"),
            index.alias("token_index"),
            token.tokens.token.alias("token"),
            token.annotations.alias("annotation"),
            token.predictions.alias("prediction"),
        )

    return (
        _with_predictions(samples, analyzer)
        .withColumn("annotations", token_labels(array_size("tokens"), col("gold")))
        .withColumn(
            "tokens",
            transform(
                arrays_zip("tokens", "annotations", "predictions"), build_token_record
            ),
        )
        .select("sample_id", inline(sentences(col("text"), col("tokens"))))
        .select("sample_id", inline("tokens"), col("matched").alias("sentence"))
        .select(
            "sample_id", "token_index", "token", "annotation", "prediction", "sentence"
        )
        .replace(ANNOTATION_ALIGNMENT, subset="annotation")
    )


def evaluation_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token of the annotated tickets with its annotation, prediction and sentence."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    samples = spread(annotated, "sample_id").filter(col("text").rlike(NOT_BLANK))
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    return token_results(samples, Analyzer(dictionaries))


class Experiment(NamedTuple):
    """A completed run and its single-row DataFrame of scores."""

    run_id: str
    scores: DataFrame


def run_experiment(
    samples: DataFrame,
    analyzer: Analyzer,
    results_folder: str,
    model_name: str = "rules",
    dataset_name: str = ALL,
) -> Experiment:
    """Analyze annotated samples, write the token results under a new run id, and log their scores.

    The run id is the current UTC timestamp, incremented by one second until it is unique. Scores are
    computed from the stored files, so a later review reproduces them.
    """
    spark = samples.sparkSession
    ensure_checkpoint_dir(spark)
    timestamp = datetime.now(UTC)
    existing_run_ids = list_runs(spark, results_folder)
    while (run_id := timestamp.strftime(RUN_ID_FORMAT)) in existing_run_ids:
        timestamp += timedelta(seconds=1)

    non_blank_samples = samples.filter(col("text").rlike(NOT_BLANK))
    results = token_results(non_blank_samples, analyzer).withColumnRenamed(
        "sample_id", "sentence_id"
    )
    tokens_path, log_path = (
        f"{results_folder}/{subfolder}/run_id={run_id}"
        for subfolder in ("tokens", "logs")
    )
    with publishing(spark, tokens_path) as staging_path:
        # Each token row repeats its sentence, so uncompressed output would be hundreds of times the input size.
        results.write.options(**CSV_OPTIONS).csv(staging_path, compression="gzip")

    reader = spark.read.schema(results.schema).options(**CSV_OPTIONS)
    stored_results = reader.csv(published(spark, tokens_path), mode="FAILFAST")
    pair_counts = count_label_pairs(
        stored_results.withColumn("run_id", lit(run_id))
    ).checkpoint()
    dataset = fingerprints(non_blank_samples).first()

    # A global aggregation always returns one row, so a run without tokens gets all-zero scores.
    scores = [
        zeroifnull(first(name)).alias(name)
        for name in (*RUN_METRICS, *PII_COUNTS, *PII_SCORES)
    ]
    parameters = {
        "model_name": model_name,
        "dataset_name": dataset_name,
        "detectors": analyzer.detector_names,
    }
    run_log = compute_run_scores(pair_counts).agg(
        lit(run_id).alias("run_id"),
        struct(*[lit(value).alias(name) for name, value in parameters.items()]).alias(
            "parameters"
        ),
        struct(
            *[lit(new).alias(old) for old, new in ANNOTATION_ALIGNMENT.items()]
        ).alias("label_mapping"),
        lit(dataset.fingerprint).alias("dataset_hash"),
        struct(lit(dataset.samples).cast("bigint").alias("samples"), *scores).alias(
            "scores"
        ),
    )
    with publishing(spark, log_path) as staging_path:
        run_log.write.json(f"{staging_path}/experiment")
        build_confusion_matrix(pair_counts).drop("run_id").write.options(
            **CSV_OPTIONS
        ).csv(f"{staging_path}/confusion_matrix")

    logger.info("stored run %s of %s in %s", run_id, model_name, results_folder)
    stored_log = spark.read.schema(run_log.schema).json(
        published(spark, f"{log_path}/experiment")
    )
    return Experiment(run_id, stored_log.select("scores.*"))


def evaluate_analyzer(
    spark: SparkSession, folder: str, results_folder: str | None = None
) -> DataFrame:
    """Run, store and log an experiment on all annotated tickets, and return its scores."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    results_folder = results_folder or new_scratch_path(spark, "experiments")
    experiment = run_experiment(
        spread(annotated, "sample_id"), Analyzer(dictionaries), results_folder
    )
    return experiment.scores.select("samples", *RUN_METRICS, *PII_SCORES)


def span_level_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count exactly matched, fully covered and missed entities per label, and compute entity-level F1."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    samples = spread(annotated, "sample_id").filter(col("text").rlike(NOT_BLANK))
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    predictions = col("predictions")

    def get_span_predictions(span: Column) -> Column:
        inside = array_distinct(
            F.slice(
                predictions,
                span.first_token + 1,
                span.last_token - span.first_token + 1,
            )
        )
        adjacent = array(
            get(predictions, span.first_token - 1),
            get(predictions, span.last_token + 1),
        )
        return struct(
            span.label.alias("gold_label"),
            inside.alias("inside"),
            array_compact(adjacent).alias("beside"),
        )

    def is_entity_start(tag: Column, index: Column) -> Column:
        return (tag != OUTSIDE) & ~tag.eqNullSafe(get(predictions, index - 1))

    # The arrays are zipped only to explode both in one pass; entities at the same index may be unrelated.
    entities = arrays_zip(
        transform("gold", get_span_predictions).alias("gold"),
        F.filter(predictions, is_entity_start).alias("predicted_label"),
    )
    is_gold = col("side") == "gold_label"
    label = col("label")
    inside = col("inside")
    return (
        _with_predictions(samples, Analyzer(dictionaries))
        .select(inline(entities))
        .select("gold.*", "predicted_label")
        .replace(ANNOTATION_ALIGNMENT, subset="gold_label")
        .unpivot(
            ["inside", "beside"], ["gold_label", "predicted_label"], "side", "label"
        )
        .dropna(subset="label")
        .groupBy("label")
        .agg(
            count_if(is_gold).alias("gold"),
            count_if(~is_gold).alias("predicted"),
            count_if(
                is_gold & (inside == array(label)) & ~array_contains("beside", label)
            ).alias("exact_hits"),
            count_if(is_gold & ~array_contains(inside, OUTSIDE)).alias("covered"),
            count_if(is_gold & (inside == lit([OUTSIDE]))).alias("missed"),
        )
        .withColumn(
            "entity_f1", 2 * col("exact_hits") / (col("gold") + col("predicted"))
        )
    )


# Tuning: detector and score threshold selection


def _count_tokens_by_detectors_and_score(
    samples: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count labelled or flagged tokens, grouped by the ``detectors`` that flag them and their maximum ``score_pct``.

    ``tokens`` is the total count and ``gold_tokens`` the labelled count. The output size depends
    on the distinct detector combinations, not on the number of samples.
    """

    def build_span(token_indices: Column, detector: Column, score: Column) -> Column:
        return struct(
            token_indices.alias("places"),
            detector.alias("detector"),
            score.alias("score"),
        )

    flagged_spans = transform(
        "findings",
        lambda finding: build_span(finding.places, finding.recognizer, finding.score),
    )
    gold_spans = transform(
        F.filter("gold", lambda span: span.label != OUTSIDE),
        lambda span: build_span(
            sequence(span.first_token, span.last_token), lit(None), lit(None)
        ),
    )
    return (
        _with_findings(
            samples,
            findings.select("doc_id", "start_pos", "end_pos", "score", "recognizer"),
        )
        .select("sample_id", inline(concat(flagged_spans, gold_spans)))
        .select(
            "sample_id", "detector", "score", explode("places").alias("token_index")
        )
        .groupBy("sample_id", "token_index")
        .agg(
            sort_array(collect_set("detector")).alias("detectors"),
            F.round(F.max("score") * 100).cast("int").alias("score_pct"),
            bool_or(col("detector").isNull()).alias("is_gold"),
        )
        .groupBy("detectors", "score_pct")
        .agg(count("*").alias("tokens"), count_if("is_gold").alias("gold_tokens"))
    )


def detector_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each detector's precision and counts of findings, flagged tokens, and total and exclusive hits."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    samples = spread(annotated, "sample_id").filter(col("text").rlike(NOT_BLANK))
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    ensure_checkpoint_dir(spark)
    analyzer = Analyzer(dictionaries)
    docs = samples.select(col("sample_id").alias("doc_id"), "text")
    findings = (
        analyzer.detect(docs).filter(col("score") > 0).drop("matched").checkpoint()
    )

    finding_counts = findings.groupBy(col("recognizer").alias("detector")).agg(
        count("*").alias("findings")
    )
    token_counts = (
        _count_tokens_by_detectors_and_score(samples, findings)
        .withColumn("detector", explode("detectors"))
        .groupBy("detector")
        .agg(
            F.sum("tokens").alias("flagged_tokens"),
            F.sum("gold_tokens").alias("hit_tokens"),
            F.sum(when(array_size("detectors") == 1, col("gold_tokens"))).alias(
                "sole_hits"
            ),
        )
    )
    return (
        spark.createDataFrame(pa.table({"detector": analyzer.detector_names}))
        .join(finding_counts, "detector", "left")
        .join(token_counts, "detector", "left")
        .withColumn("pii_precision", try_divide("hit_tokens", "flagged_tokens"))
        .fillna(0)
    )


def score_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F2 at each ``threshold_pct`` from 0 to 100, ignoring findings below it."""
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    samples = spread(annotated, "sample_id").filter(col("text").rlike(NOT_BLANK))
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    docs = samples.select(col("sample_id").alias("doc_id"), "text")
    findings = Analyzer(dictionaries).detect(docs).filter(col("score") > 0)
    counts_by_score = (
        _count_tokens_by_detectors_and_score(samples, findings)
        .groupBy("score_pct")
        .agg(F.sum("tokens").alias("tokens"), F.sum("gold_tokens").alias("gold"))
    )

    # Union an all-null row so that every threshold appears in the result even when the input is empty.
    is_flagged = col("score_pct") >= col("threshold_pct")
    return (
        counts_by_score.unionByName(spark.range(1).drop("id"), allowMissingColumns=True)
        .withColumn(
            "threshold_pct", explode(sequence(lit(0), lit(100), lit(THRESHOLD_STEP)))
        )
        .groupBy("threshold_pct")
        .agg(
            F.sum("gold").alias("gold_tokens"),
            F.sum(when(is_flagged, col("tokens"))).alias("flagged_tokens"),
            F.sum(when(is_flagged, col("gold"))).alias("hit_tokens"),
        )
        .fillna(0)
        .withColumns(pii_scores())
    )


def select_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Choose detectors by greedy forward selection, stopping when none improves the type-agnostic F2.

    Each step aggregates the tokens not yet flagged by a selected detector and collects one row per detector.
    """
    annotated = spark.read.schema(schemas.ANNOTATED_TICKETS).parquet(
        f"{folder}/annotated_tickets.parquet"
    )
    samples = spread(annotated, "sample_id").filter(col("text").rlike(NOT_BLANK))
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet"),
        spark.read.schema(schemas.USER_ACCOUNTS).parquet(
            f"{folder}/user_accounts.parquet"
        ),
        spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies.parquet"),
        spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects.parquet"),
    )
    ensure_checkpoint_dir(spark)
    docs = samples.select(col("sample_id").alias("doc_id"), "text")
    token_counts = _count_tokens_by_detectors_and_score(
        samples, Analyzer(dictionaries).detect(docs).filter(col("score") > 0)
    ).checkpoint()
    gold = token_counts.agg(F.sum("gold_tokens")).first()[0] or 0

    steps, selected, flagged, hits, best_f2 = [], [], 0, 0, Fraction(0)
    while True:
        gains = (
            token_counts.filter(
                ~arrays_overlap("detectors", lit(selected).cast("array<string>"))
            )
            .withColumn("detector", explode("detectors"))
            .groupBy("detector")
            .agg(F.sum("tokens").alias("flagged"), F.sum("gold_tokens").alias("hits"))
            .collect()
        )
        gains.sort(key=lambda gain: gain.detector)
        candidates = [
            (Fraction(5 * (hits + gain.hits), 4 * gold + flagged + gain.flagged), gain)
            for gain in gains
        ]
        f2, gain = max(
            candidates, key=lambda candidate: candidate[0], default=(best_f2, None)
        )
        if f2 <= best_f2:
            break
        selected.append(gain.detector)
        flagged, hits, best_f2 = flagged + gain.flagged, hits + gain.hits, f2
        steps.append((len(selected), gain.detector, flagged, hits, float(f2)))
    return spark.createDataFrame(
        steps,
        "round_no int, detector string, flagged_tokens bigint, hit_tokens bigint, pii_f2 double",
    )
