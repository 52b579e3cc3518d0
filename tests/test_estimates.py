"""Tests that the approximate reports stay within their error bounds."""

import math

from tests.brute_force.help_desk import group_by_key
from ticketveil.plans.reports import approx_distinct_pii_values, approx_score_quantiles


def test_approx_distinct_counts_are_within_five_percent(spark, help_desk):
    values_by_key = group_by_key(
        ((period, row[3]), row[5].lower())
        for row in help_desk.analyze_tickets()
        for period in ("all", help_desk.tickets[row[0]].modified_at.strftime("%Y-%m"))
    )
    estimates = approx_distinct_pii_values(spark, help_desk.folder).collect()
    assert {row[:2]: row.findings for row in estimates} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in estimates:
        exact_count = len(set(values_by_key[row[:2]]))
        assert abs(row.distinct_values - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantile_rank_error_is_within_one_percent(spark, help_desk):
    valid_spans = [
        row
        for row in help_desk.rows("model_spans")
        if row["score"] is not None and 0 <= row["score"] <= 1
    ]
    scores_by_key = group_by_key(
        ((row["model"], row["entity_type"]), row["score"]) for row in valid_spans
    )
    summaries = approx_score_quantiles(spark, help_desk.folder).collect()
    assert {row[:2]: row.spans for row in summaries} == {
        key: len(scores) for key, scores in scores_by_key.items()
    }
    for row in summaries:
        sorted_scores = sorted(scores_by_key[row[:2]])
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = math.floor((quantile - 0.01) * row.spans)
            max_rank = math.ceil((quantile + 0.01) * row.spans)
            assert value in sorted_scores[max(min_rank - 1, 0) : max_rank]
