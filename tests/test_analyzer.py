"""Test the Analyzer library API. All personal data and codes in this module are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, lpad, when

from tests.brute_force.detectors import DETECTORS
from tests.compare import assert_same, rows
from ticketveil import Analyzer, Dictionaries, anonymize
from ticketveil.functions import candidates, offsets
from ticketveil.operators.detection import BUILT_IN, CustomPattern, detect_emails
from ticketveil.operators.phone_numbers import (
    PLANS,
    validate_overseas_phones,
    validate_phone_numbering,
)
from ticketveil.operators.spans import apply_allow_lists
from ticketveil.schemas import ANONYMIZED_TYPES, MODEL_SPANS, NUMBERING_PLANS
from ticketveil.sources import dictionaries


def make_docs(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_anonymizes_ticket(spark, analyzer):
    ticket = (
        "2025-08-27 9:36:18 - newcomer7 (Additional comments)\r\n"
        "I am Jane Roe of Acme Tools LLC! My job in /data/groups/ZZA0001/jroe/run.log:12 failed on 10.0.0.7.\n"
        "See https://www.hpc.example.org/guides, or write to billing@hpc.example.org.\n\n"
        "jroe@lab.example.edu | 302-555-0199\n4 Elm Road\nDover, DE 19901"
    )
    docs_df = make_docs(spark, ticket)
    assert anonymize(
        docs_df, analyzer.spans(docs_df, ANONYMIZED_TYPES)
    ).first().anonymized_text == (
        "2025-08-27 9:36:18 - <USERNAME> (Additional comments)\r\n"
        "I am <PERSON> of <CLIENT_COMPANY_NAME>! My job in /data/groups/<PROJECT_NUMBER>/<USERNAME>/run.log:12 "
        "failed on <SECRET_URL_IP>.\n"
        "See https://www.hpc.example.org/guides, or write to billing@hpc.example.org.\n\n"
        "<EMAIL_ADDRESS> | <PHONE_NUMBER><ADDRESS>"
    )


def test_findings_are_independent_of_broadcast_bucket_count_and_chunk_size(
    spark, monkeypatch, dictionary_tables, help_desk
):
    monkeypatch.setattr(dictionaries, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(candidates, "MAX_BUCKETS", 64)
    monkeypatch.setattr(offsets, "_PORTION_BYTES", 4096)
    tickets_df = spark.read.parquet(
        f"{help_desk.folder}/tickets.parquet"
    ).dropDuplicates(["doc_id"])
    findings_df = Analyzer(Dictionaries(*dictionary_tables)).detect(tickets_df)
    assert_same(
        findings_df,
        [(*row, name) for name in DETECTORS for row in help_desk.detect(name)],
    )


def test_detectors_are_added_replaced_and_removed_by_name(spark, analyzer):
    pattern_configs = [
        {
            "name": "rooms",
            "entity_type": "ROOM",
            "pattern": r"(?i)room (?P<span>\d+)",
            "score": 0.2,
            "context": ["Key"],
        },
        {
            "name": "detect_ssns",
            "entity_type": "US_SSN",
            "pattern": r"\b\d{9}\b",
            "score": 0.3,
        },
    ]
    custom_analyzer = analyzer.with_detectors(
        *[CustomPattern(**config).detector() for config in pattern_configs]
    )
    docs_df = make_docs(
        spark, "KEY to Room 12, 123-45-6789 or 123456789, a@lab.example.org"
    )
    findings_df = custom_analyzer.without("detect_emails").analyze(
        docs_df, ["ROOM", "US_SSN", "EMAIL_ADDRESS"]
    )
    assert_same(
        findings_df.select("recognizer", "matched", "score"),
        [("rooms", "12", 0.55), ("detect_ssns", "123456789", 0.3)],
    )
    assert analyzer.detector_names == DETECTORS


def test_rejects_invalid_configuration(spark, analyzer):
    with pytest.raises(ValueError, match="unknown entity types: PERSN"):
        analyzer.spans(make_docs(spark), ["PERSN", "US_SSN"])
    with pytest.raises(ValueError, match="unknown detectors: detect_nothing"):
        analyzer.without("detect_nothing")
    for pattern, score, context in (("(", 0.5, []), ("x", 1.5, []), ("x", 0.5, "word")):
        with pytest.raises(ValueError, match="broken"):
            CustomPattern("broken", "TYPE", pattern, score, context)


def test_supports_large_allow_lists(spark, tmp_path):
    id_str = col("id").cast("string")
    entry_exprs = {
        "allow_email": concat(lit("desk"), id_str, lit("@lab.org")),
        "allow_user": concat(lit("bot"), id_str),
        "allow_phone": concat(lit("30255"), lpad(id_str, 5, "0")),
        "allow_address": concat(lit("Süd Wing "), id_str, lit(",")),
        "tld": when(id_str == "0", "org").otherwise(concat(lit("x"), id_str)),
    }
    word_lists_df = (
        spark.range(100_000)
        .withColumns(entry_exprs)
        .unpivot([], list(entry_exprs), "kind", "entry")
    )
    cases = [
        ("EMAIL_ADDRESS", "Desk99999@lab.org", "desk100000@lab.org"),
        ("USERNAME", "bot99999", "Bot99999"),
        ("PHONE_NUMBER", "+1 302-559-9999", "+1 302-560-0000"),
        ("ADDRESS", "in SÜD WING 99999, left", "in Süd Wing 100000, left"),
    ]
    expected = [
        (entity_type, text, text == allowed)
        for entity_type, allowed, unlisted in cases
        for text in (allowed, unlisted)
    ]
    model_spans = [
        (n, 0, len(text), entity_type, 0.5, "m")
        for n, (entity_type, text, _) in enumerate(expected)
    ]
    word_lists_df.write.parquet(f"{tmp_path}/word_lists.parquet")
    make_docs(spark, *[text for _, text, _ in expected]).write.parquet(
        f"{tmp_path}/tickets.parquet"
    )
    spark.createDataFrame(model_spans, MODEL_SPANS).write.parquet(
        f"{tmp_path}/model_spans.parquet"
    )

    assert rows(detect_emails(spark, str(tmp_path)).select("matched")) == [
        ("desk100000@lab.org",)
    ]
    assert_same(
        apply_allow_lists(spark, str(tmp_path)).select(
            "entity_type", "matched", "suppressed"
        ),
        expected,
    )


def make_long_token_texts(size):
    """Return a hex dump containing a project code, a URL with many IP addresses, and a URL with many usernames."""
    hex_dump = random.Random(1).randbytes(size * 10).hex()
    ip_path = "/".join(f"10.1.{n // 250}.{n % 250}" for n in range(size))
    return (
        f"{hex_dump}zza0001{hex_dump}",
        f"ip https://lab.example.org/{ip_path}",
        f"https://lab.org{'/jroe' * size}",
    )


def test_long_tokens_are_analyzed_without_truncation(spark, analyzer):
    texts = make_long_token_texts(50_000)
    grouped_findings = analyzer.analyze(make_docs(spark, *texts)).groupBy(
        "doc_id", "entity_type", "score"
    )
    assert_same(
        grouped_findings.agg(count("*"), F.max(length("matched"))),
        [
            (0, "PROJECT_NUMBER", 0.7, 1, 2_000_007),
            (1, "SECRET_URL_IP", 0.95, 50_000, 12),
            (1, "PUBLIC_URL_IP", 0.6, 1, len(texts[1]) - 3),
            (2, "USERNAME", 0.7, 50_000, 4),
            (2, "SECRET_URL_IP", 0.9, 1, len(texts[2])),
        ],
    )


def test_candidate_size_scales_linearly_with_token_length(spark, dictionary_tables):
    lookups = Dictionaries(*dictionary_tables)
    searches = {detector.name: detector.rule(lookups).searches for detector in BUILT_IN}
    entries = lookups.lexicon(["usernames", "project_codes"]).searched
    inner_searches = {"detect_urls": searches}

    def measure_candidate_bytes(size):
        candidates_df = candidates.find_candidates(
            make_docs(spark, *make_long_token_texts(size)),
            searches,
            entries,
            inner_searches,
        )
        return candidates_df.toArrow().nbytes

    assert measure_candidate_bytes(8000) < 4.5 * measure_candidate_bytes(2000)


def test_built_in_word_lists_include_tlds_and_common_words(spark, help_desk, tmp_path):
    (tmp_path / "user_accounts.csv").write_text('"will"\n"test"\n"jroe"\n')
    emails = [f"a@b.{tld}" for tld in ("lk", "np", "qa", "email", "рф", "xn--p1ai")]
    docs_df = make_docs(spark, f"jroe will test {' '.join(emails)} a@b.invalid")
    findings_df = Analyzer(dictionaries.read_dictionaries(spark, str(tmp_path))).detect(
        docs_df, ["USERNAME", "EMAIL_ADDRESS"]
    )
    assert_same(findings_df.select("matched"), [(text,) for text in ("jroe", *emails)])

    merged_entries = rows(dictionaries.complete_word_lists(spark, help_desk.folder))
    custom_entries = {
        (kind, entry, False)
        for kind, entries in help_desk.words.items()
        for entry in entries
    }
    assert_same([row for row in merged_entries if not row[2]], custom_entries)
    assert (
        len({row[:2] for row in merged_entries})
        == len(merged_entries)
        > len(custom_entries) + 1400
    )
    assert {("tld", "museum"), ("common_word", "because")} <= {
        row[:2] for row in merged_entries
    }


def test_handles_empty_dictionaries_and_invalid_utf8(spark):
    empty_dictionaries = Dictionaries(
        spark.createDataFrame([], "kind string, entry string")
    )
    # Deliberately invalid UTF-8: the text starts with a multi-byte character truncated after its first byte.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"),
        lit(b"\xe2 code 482913.").cast("string").alias("text"),
    )
    assert (
        anonymize(docs_df, Analyzer(empty_dictionaries).spans(docs_df))
        .first()
        .anonymized_text
        == "\ufffd code <PASSWORD_CODE>."
    )


def test_accepts_spans_from_pretrained_model(spark, analyzer):
    docs_df = make_docs(spark, "Welsh team", None)
    predictions = [(0, 5, "NRP", 0.8), (0, 5, "DATE_TIME", 0.9), (3, 99, "NRP", 0.9)]
    model_spans_df = spark.createDataFrame(
        [(0, *span, "stub") for span in predictions], MODEL_SPANS
    )
    for entities in (None, ["NRP"]):
        assert rows(analyzer.analyze(docs_df, entities, model_spans_df)) == [
            (0, 0, 5, "NRP", 0.8, "Welsh", "model", "N/A")
        ]


def test_validates_phone_numbers_against_numbering_plans(
    spark, dictionary_tables, tmp_path
):
    def write_dataset(name, *texts):
        make_docs(spark, *texts).write.parquet(f"{tmp_path}/{name}/tickets.parquet")
        dictionary_tables[0].write.parquet(f"{tmp_path}/{name}/word_lists.parquet")
        return f"{tmp_path}/{name}"

    valid = {
        "+44 (0)20 7946 0958": ("GB", "+442079460958"),
        "020 7946 0958": ("GB", "+442079460958"),
        "0049 30 901820": ("DE", "+4930901820"),
        "06.39.98.12.34": ("FR", "+33639981234"),
        "011 61 2 5550 1234": ("AU", "+61255501234"),
        "+39 06 1234 5678": ("IT", "+390612345678"),
        "+1 (302) 555-0199": ("US", "+13025550199"),
        "612 34 56 78": ("ES", "+34612345678"),
        "302.555.0199": ("US", "+13025550199"),
    }
    invalid = [
        "+44 20 7946",
        "+999 1234 5678",
        "114-555-0199",
        "302-155-0199",
        "1700000000",
        "219-555-0100",
    ]
    hard_negatives = [
        "2024-02-20 11:11:55",
        "12:30,3025550199",
        "residual=0.8603351234",
    ]
    hard_negatives += [
        "Sent: 03/15/2024 10:30 AM",
        "02139-4307",
        "023-45-6789",
        "22.60.25.87",
        "0639 9812 34",
    ]
    data_dir = write_dataset(
        "mixed",
        *[f"ring {number} 2024 or so" for number in valid],
        *invalid,
        *hard_negatives,
        None,
    )
    phones_df = validate_phone_numbering(spark, data_dir).select(
        "start_pos", "end_pos", "matched", "region", "e164"
    )
    assert_same(
        phones_df,
        [(5, 5 + len(number), number, *parsed) for number, parsed in valid.items()],
    )

    ambiguous_dir = write_dataset("ambiguous", "0299001234")
    for regions in (["FR", "CH"], ["CH", "FR"]):
        assert (
            validate_phone_numbering(spark, ambiguous_dir, regions).first().region
            == regions[0]
        )


def test_detects_all_number_ranges_in_national_and_international_format(
    spark, dictionary_tables, tmp_path
):
    national, international = [], []
    for region, plan in PLANS.items():
        for pattern in plan.ranges:
            number = re.sub(r"\[(.).*?\]", r"\1", pattern).replace("#", "7")
            national += [prefix + number for prefix in plan.trunk_prefixes]
            international.append((f"+{plan.calling_code} {number}", region))
    make_docs(spark, *national, *dict(international)).write.parquet(
        f"{tmp_path}/tickets.parquet"
    )
    dictionary_tables[0].write.parquet(f"{tmp_path}/word_lists.parquet")
    actual = validate_phone_numbering(spark, str(tmp_path)).collect()
    assert_same(
        [(row.doc_id, row.matched) for row in actual if row.doc_id < len(national)],
        enumerate(national),
    )
    assert_same(
        [
            (row.matched, row.region, row.e164)
            for row in actual
            if row.doc_id >= len(national)
        ],
        [(number, region, number.replace(" ", "")) for number, region in international],
    )


def test_validates_phone_numbers_against_custom_numbering_plans(
    spark, dictionary_tables, tmp_path
):
    plans = [
        ("QM", "990", "0", "6# ## ## ##"),
        ("QR", "422", "06", "5### ####"),
        ("QV", "217", "", "2 ### ####"),
    ] * 2
    valid = {
        "061 23 45 67": ("QM", "+99061234567"),
        "0 (61) 23-45-67": ("QM", "+99061234567"),
        "+422\xa05123\xa04567": ("QR", "+42251234567"),
        "(065123) 4567": ("QR", "+42251234567"),
        "2.123.4567": ("QV", "+21721234567"),
    }
    invalid = [
        "071 23 45 67",
        "061 23 45",
        "0612 345 67",
        "+998 2 123 4567",
        "x061 23 45 67",
    ]
    invalid += ["7/2.123.4567", "21234567"]
    docs_df = make_docs(spark, " ".join(valid), *invalid, None, "")
    docs_df.union(docs_df).write.parquet(f"{tmp_path}/overseas_tickets.parquet")
    spark.createDataFrame(plans, NUMBERING_PLANS).write.parquet(
        f"{tmp_path}/numbering_plans.parquet"
    )
    dictionary_tables[0].write.parquet(f"{tmp_path}/word_lists.parquet")
    phones_df = validate_overseas_phones(spark, str(tmp_path)).select(
        "matched", "region", "e164"
    )
    assert_same(phones_df, [(number, *parsed) for number, parsed in valid.items()])


def test_validated_phones_mostly_match_baseline_detector(spark, help_desk):
    validated = validate_phone_numbering(spark, help_desk.folder).collect()
    baseline = {row[:2] for row in help_desk.detect("detect_phones")}
    assert all(
        help_desk.tickets[row.doc_id].text[row.start_pos : row.end_pos] == row.matched
        for row in validated
    )
    assert len(baseline.intersection(row[:2] for row in validated)) > 0.7 * max(
        len(baseline), len(validated)
    )
