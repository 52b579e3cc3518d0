"""Tests for storing, logging and reviewing experiment runs. All personal data is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same, rows, run_duckdb_query
from ticketveil import schemas
from ticketveil.plans import experiments
from ticketveil.plans.evaluation import run_experiment
from ticketveil.plans.experiments import (
    CSV_OPTIONS,
    RUN_METRICS,
    UnknownRunError,
    load_run,
    review_run,
    list_runs,
)


def test_edge_case_tokens_round_trip_through_csv(spark, tmp_path):
    tokens = [
        None,
        "",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " \t ",
        "NA",
        "null",
        "\\",
        '\\"',
        "#",
        "\x00",
        "😀",
        "x" * 100_000,
    ]
    token_rows = [
        ("7", 1, index, token, "O", "O", token and f"{token} and {token}")
        for index, token in enumerate(tokens)
    ]
    results_df = spark.createDataFrame(token_rows, schemas.EXPERIMENT_ROWS)
    results_df.write.options(**CSV_OPTIONS).partitionBy("run_id").csv(
        f"{tmp_path}/tokens"
    )
    assert_same(load_run(spark, str(tmp_path), "7"), token_rows)


@pytest.mark.parametrize("block", [1, 4])
def test_tags_to_spans_merges_entities_across_block_boundaries(
    spark, monkeypatch, tmp_path, block
):
    monkeypatch.setattr(experiments, "TOKENS_PER_BLOCK", block)
    rng = random.Random(2)
    labels = [
        label for label in rng.choices("OAB", k=80) for _ in range(rng.randint(1, 9))
    ]
    positions = [*range(-20, len(labels) - 23), 2**31 - 3, 2**31 - 2, 2**31 - 1]
    token_rows = [
        (
            "run",
            1,
            position,
            rng.choice([None, f"w{position}"]),
            label,
            rng.choice(label * 12 + "OAB"),
            None,
        )
        for position, label in zip(positions, labels)
        if position % 37
    ]
    results_df = spark.createDataFrame(token_rows, schemas.EXPERIMENT_ROWS)
    pq.write_table(results_df.toArrow(), tmp_path / "experiment_rows.parquet")
    sql_path = Path(experiments.__file__).with_name("sql") / "tags_to_spans.sql"
    assert_same(
        experiments.tags_to_spans(spark, str(tmp_path)),
        run_duckdb_query(sql_path.read_text(), tmp_path),
    )


def test_runs_are_logged_listed_and_reviewed(spark, analyzer, tmp_path):
    labels = [(0, 11, "SSN"), (13, 16, "CLIENT_NAME"), (18, 30, "ID_NUMBER")]
    samples_df = spark.createDataFrame(
        [(1, "123-45-6789, Kim, 302-555-0199. Or 3025550198", labels)],
        schemas.ANNOTATED_TICKETS,
    )
    analyzer = analyzer.without(
        *set(analyzer.detector_names) - {"detect_ssns", "detect_phones"}
    )
    empty_run = run_experiment(samples_df.limit(0), analyzer, str(tmp_path))
    full_run = run_experiment(
        samples_df, analyzer, str(tmp_path), model_name="two rules"
    )
    assert list_runs(spark, str(tmp_path)) == [full_run.run_id, empty_run.run_id]
    assert set(empty_run.scores.first()) == {0}

    log = spark.read.json(
        f"{tmp_path}/logs/run_id={full_run.run_id}/experiment"
    ).first()
    scores = full_run.scores.first().asDict()
    assert (
        log["scores"].asDict() == scores
        and log["parameters"]["model_name"] == "two rules"
    )
    assert log["label_mapping"]["SSN"] == "US_SSN" and len(log["dataset_hash"]) == 64
    assert (
        spark.read.csv(
            f"{tmp_path}/logs/run_id={full_run.run_id}/confusion_matrix", header=True
        ).count()
        == 5 * 5
    )

    review = review_run(spark, str(tmp_path))
    metrics_df = review.report.filter(col("section") == "metric").select(
        "item", "amount"
    )
    assert_same(metrics_df, [(name, scores[name]) for name in RUN_METRICS])
    assert rows(review.false_positives.select("token", "sentence")) == [
        ("3025550198", "Or 3025550198")
    ]
    assert rows(review.false_negatives.select("token", "annotation")) == [
        ("Kim", "PERSON")
    ]
    assert review.mislabels.count() == 3
    assert review_run(spark, str(tmp_path), empty_run.run_id).report.isEmpty()


def test_external_results_can_omit_optional_columns(spark, tmp_path):
    run_dir = tmp_path / "tokens" / "run_id=20240101-000000"
    run_dir.mkdir(parents=True)
    (run_dir / "results.csv").write_text(
        ",sentence_id,token,annotation,prediction\n0,0,NA,CLIENT_NAME,O\n"
    )
    review = review_run(spark, str(tmp_path))
    assert rows(review.false_negatives.select("token", "annotation", "sentence")) == [
        ("NA", "PERSON", None)
    ]


@pytest.mark.parametrize("run_id", [None, "20200101-000000"])
def test_review_raises_for_unknown_run(spark, tmp_path, run_id):
    with pytest.raises(UnknownRunError):
        review_run(spark, str(tmp_path), run_id)


def test_repeated_sentences_are_stored_compactly(spark, analyzer, tmp_path):
    sentence = " ".join(f"word{index}" for index in range(400))
    samples_df = spark.createDataFrame([(1, sentence, [])], schemas.ANNOTATED_TICKETS)
    run = run_experiment(
        samples_df,
        analyzer.without(*set(analyzer.detector_names) - {"detect_ssns"}),
        str(tmp_path),
    )
    assert (
        rows(load_run(spark, str(tmp_path), run.run_id).select("sentence"))
        == [(sentence,)] * 400
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("tokens/*/part-*"))
        < 400 * len(sentence) / 20
    )
