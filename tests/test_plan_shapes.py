"""Tests for the physical plan properties that determine how the queries scale."""

import re
from operator import attrgetter

import pytest

from ticketveil.operators import detection, spans, tokens
from ticketveil.plans import (
    annotations,
    anonymization,
    evaluation,
    experiments,
    reports,
)


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("query", "table", "python_steps"),
    [
        (detection.analyze_tickets, "tickets", 1),
        (anonymization.anonymize_tickets, "tickets", 1),
        (anonymization.replace_spans, "tickets", 0),
        (anonymization.anonymize_documents, "documents", 1),
        (reports.pii_profile_by_queue, "tickets", 1),
        (spans.expand_spans_to_tokens, "tickets", 1),
        (tokens.split_sentences, "tickets", 1),
        (annotations.normalize_gold_spans, "annotated_tickets", 1),
    ],
)
def test_plan_scans_texts_once_and_avoids_unscalable_operators(
    spark, help_desk, capsys, query, table, python_steps
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(query(session, help_desk.folder), capsys)
    assert plan.count(f"/{table}.parquet") == 1
    assert len(re.findall("MapInArrow|ArrowEvalPython", plan)) == python_steps
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
    assert all("entry" in join for join in re.findall("BroadcastHashJoin .*", plan))


@pytest.mark.parametrize(
    "query",
    [
        detection.detect_ssns,
        detection.detect_urls,
        detection.extract_urls,
        detection.scan_custom_patterns,
    ],
    ids=attrgetter("__name__"),
)
def test_standalone_detection_has_no_shuffle_between_scan_and_search(
    spark, help_desk, capsys, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    search_input_plan = (
        executed_plan(query(session, help_desk.folder), capsys)
        .split("MapInArrow")[1]
        .split("FileScan")[0]
    )
    assert not re.search("Exchange|Sort|Aggregate", search_input_plan)


def test_leak_scan_uses_python_only_for_analysis(spark, help_desk, capsys):
    plan = executed_plan(reports.residual_leak_scan(spark, help_desk.folder), capsys)
    assert len(re.findall("MapInArrow|EvalPython", plan)) == 1 and not re.search(
        r"partitioning\(.*word#", plan
    )


def test_upsert_reads_only_the_current_batch(spark, help_desk, capsys, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def capture_plan(df, *args, **kwargs):
        df.explain()
        plans.append(capsys.readouterr().out)

    monkeypatch.setattr(anonymization, "commit_batch", capture_plan)
    anonymization.upsert_anonymized_tickets(session, help_desk.folder)
    lines = plans[0].splitlines()
    ticket_scans = [line for line in lines if "/tickets.parquet" in line]
    assert ticket_scans
    assert all(
        "GreaterThanOrEqual(arrived_at" in line and "LessThan(arrived_at" in line
        for line in ticket_scans
    )
    span_scan_index = next(
        index for index, line in enumerate(lines) if "/model_spans.parquet" in line
    )
    assert "LeftSemi" in next(
        line
        for line in lines[span_scan_index::-1]
        if re.search("Join|Aggregate|Exchange", line)
    )


def test_evaluation_tokenizes_after_its_last_shuffle(spark, help_desk, capsys):
    plan = executed_plan(evaluation.evaluation_tokens(spark, help_desk.folder), capsys)
    assert plan.count("ArrowEvalPython") == plan.count("MapInArrow") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")


@pytest.mark.parametrize(
    "query",
    [experiments.pii_level_scores, experiments.confusion_matrix],
    ids=attrgetter("__name__"),
)
def test_score_queries_prune_unused_columns(spark, help_desk, capsys, query):
    plan = executed_plan(query(spark, help_desk.folder), capsys)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<run_id:string,annotation:string,prediction:string>"
    ]
