"""Tests for candidate word filtering in the residual leak scan. All names are synthetic."""

from pyspark.sql.functions import col

from tests.compare import assert_same
from ticketveil.plans import reports


def test_filter_keeps_only_visible_words_that_start_a_redacted_value(spark):
    segments = [
        (True, ["Kim"]),
        (True, ["Lee"]),
        (False, ["ask", " ", "Kim", " ", "or", " ", "Kim", "!"]),
    ]
    ticket_df = spark.createDataFrame(
        [(segments,)], "stretches array<struct<hidden: boolean, words: array<string>>>"
    )
    (candidate_words,) = ticket_df.select(
        reports._filter_leak_candidate_words(col("stretches")).words
    ).first()
    assert candidate_words == [[("Kim", 0)], [], [("Kim", 4), ("Kim", 7)]]


def test_leak_scan_matches_brute_force_when_word_limit_is_exceeded(
    spark, help_desk, monkeypatch
):
    monkeypatch.setattr(reports, "MAX_WORDS_COMPARED", 0)
    assert_same(
        reports.residual_leak_scan(spark, help_desk.folder),
        help_desk.residual_leak_scan(),
    )
