"""Tests that each deterministic query matches its SQL or brute-force reference implementation."""

import inspect
from operator import attrgetter
from pathlib import Path

import pytest

from tests.brute_force.detectors import DETECTORS
from tests.compare import assert_same
from ticketveil.operators import detection, spans, tokens
from ticketveil.plans import (
    annotations,
    anonymization,
    evaluation,
    experiments,
    reports,
)

SQL_QUERIES = [
    spans.validate_model_spans,
    spans.apply_allow_lists,
    spans.dedupe_spans,
    spans.merge_overlapping_spans,
    spans.drop_contained_spans,
    spans.bridge_spans,
    spans.resolve_spans,
    reports.listed_value_usage,
    annotations.reuse_split_manifest,
    annotations.entity_distribution,
    annotations.entity_distribution_wide,
    experiments.run_metrics,
    experiments.pii_level_scores,
    experiments.entity_scores,
    experiments.confusion_matrix,
    experiments.list_token_errors,
    experiments.error_histograms,
    experiments.top_error_tokens,
    experiments.compare_runs,
    experiments.tags_to_spans,
]

BRUTE_FORCE_QUERIES = [
    tokens.tokenize_tickets,
    tokens.split_sentences,
    tokens.unknown_token_counts,
    detection.extract_urls,
    detection.join_address_blocks,
    detection.scan_custom_patterns,
    detection.analyze_entity_subset,
    spans.keep_longest_spans,
    spans.expand_spans_to_tokens,
    anonymization.replace_spans,
    anonymization.anonymized_html_preview,
    anonymization.anonymize_tickets,
    anonymization.anonymize_documents,
    anonymization.upsert_anonymized_tickets,
    reports.pii_profile_by_queue,
    reports.pii_exposure_by_requester,
    reports.residual_leak_scan,
    anonymization.highlight_findings,
    reports.url_host_report,
    reports.dictionary_gap_report,
    reports.frequent_pii_values,
    annotations.normalize_gold_spans,
    annotations.audit_annotations,
    annotations.gold_token_tags,
    annotations.gold_tag_counts,
    evaluation.evaluation_tokens,
    evaluation.evaluate_analyzer,
    evaluation.span_level_scores,
    evaluation.detector_contribution,
    evaluation.score_threshold_sweep,
    evaluation.select_detectors,
]


@pytest.mark.parametrize("query", BRUTE_FORCE_QUERIES, ids=attrgetter("__name__"))
def test_query_matches_brute_force(spark, help_desk, query):
    assert_same(query(spark, help_desk.folder), getattr(help_desk, query.__name__)())


@pytest.mark.parametrize("detector", DETECTORS)
def test_detector_matches_brute_force(spark, help_desk, detector):
    assert_same(
        getattr(detection, detector)(spark, help_desk.folder),
        help_desk.detect(detector),
    )


def test_analysis_matches_brute_force_and_includes_explanations(spark, help_desk):
    findings = detection.analyze_tickets(spark, help_desk.folder).collect()
    assert_same([finding[:-1] for finding in findings], help_desk.analyze_tickets())
    assert all(
        (finding.explanation == "N/A") == (finding.recognizer == "model")
        for finding in findings
    )
    assert all(finding.explanation for finding in findings)


def test_score_evidence_matches_brute_force_and_appears_in_explanation(
    spark, help_desk
):
    findings = detection.explain_finding_scores(spark, help_desk.folder).collect()
    assert_same(
        [finding[:-1] for finding in findings], help_desk.explain_finding_scores()
    )
    assert all((finding.cue_word or "") in finding.explanation for finding in findings)
    assert len({finding[5:9] for finding in findings}) == len(
        {finding.explanation for finding in findings}
    )
