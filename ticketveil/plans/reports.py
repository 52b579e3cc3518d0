"""Reports on PII in the ticket archive and on coverage gaps in the dictionaries and detection rules.

Each report pre-aggregates before shuffling and counts distinct values in two stages, so a high-volume
queue, requester or host does not cause task skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    date_from_unix_date,
    explode,
    first,
    flatten,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    instr,
    left,
    lit,
    lower,
    make_valid_utf8,
    percentile_approx,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    right,
    sequence,
    struct,
    substring,
    transform,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from ticketveil import schemas
from ticketveil.functions.candidates import find_candidates
from ticketveil.functions.containment import containment_join
from ticketveil.functions.skew import join_skewed
from ticketveil.functions.text import ALPHANUMERIC, NOT_BLANK, excerpts
from ticketveil.operators.detection import (
    KNOWN_USERNAMES,
    URL_HOST,
    USERNAME_CUES,
    Analyzer,
    analyze_tickets,
    detect_urls,
)
from ticketveil.operators.spans import resolve_span_conflicts, with_matched_text
from ticketveil.schemas import ANONYMIZED_TYPES
from ticketveil.sources.dictionaries import Dictionaries, english_words, term
from ticketveil.sources.storage import ensure_checkpoint_dir, spread

# Shorter values occur by chance too often to count as a leak.
MIN_LEAK_LENGTH = 4

# Matches a run of alphanumeric characters, or any other single character.
WORD_OR_SYMBOL_REGEX = f"(?s){ALPHANUMERIC}+|."

# Maximum candidate words per ticket for a linear search. Above this, all of the ticket's words are kept and sorted.
MAX_WORDS_COMPARED = 64

# Word list kinds whose entries are literals, spelled as they would appear in ticket text.
WRITTEN_SETTINGS = ("allow_email", "allow_address", "home_host")

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1 percent.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

SECONDS_PER_DAY = 86_400


def pii_profile_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Report redacted span and character counts, and the share of tickets affected, per queue and entity type."""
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
    # Pack queue and text into a struct so detection and conflict resolution share one scan and shuffle.
    deduped = (
        spread(tickets, "doc_id")
        .groupBy("doc_id")
        .agg(first(struct("queue", "text")).alias("ticket"))
    )
    docs = deduped.select("doc_id", "ticket.*")
    resolved = resolve_span_conflicts(
        docs, Analyzer(dictionaries).spans(docs, ANONYMIZED_TYPES, model_spans)
    )

    # Each ticket adds a sentinel row with a null entity type, so the queue size is counted in the same pass.
    queue_size = F.max(when(col("entity_type").isNull(), col("tickets"))).over(
        Window.partitionBy("queue")
    )
    return (
        resolved.select("doc_id", "queue", inline(concat("spans", array(lit(None)))))
        .groupBy("queue", "entity_type")
        .agg(
            count("*").alias("spans"),
            F.sum(col("end_pos") - col("start_pos")).alias("hidden_chars"),
            count_distinct("doc_id").alias("tickets"),
        )
        .withColumn("ticket_share", col("tickets") / queue_size)
        .dropna(subset="entity_type")
    )


def pii_exposure_by_requester(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII counts and the share of ticket text that is redacted, per requester."""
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
    # Pack requester and text into a struct so detection and conflict resolution share one scan and shuffle.
    deduped = (
        spread(tickets, "doc_id")
        .groupBy("doc_id")
        .agg(first(struct("requester", "text")).alias("ticket"))
    )
    docs = deduped.select("doc_id", "ticket.*")
    resolved = resolve_span_conflicts(
        docs, Analyzer(dictionaries).spans(docs, ANONYMIZED_TYPES, model_spans)
    )

    # A ticket without spans explodes to one row with a null position, so each ticket has exactly one first row.
    span = col("span")
    is_first_row = coalesce("place", lit(0)) == 0
    value_key = when(span.isNotNull(), array(span.entity_type, lower(span.matched)))
    redacted_share = try_divide(
        F.sum(span.end_pos - span.start_pos), F.sum(when(is_first_row, col("length")))
    )
    return (
        resolved.select(
            "requester", F.length("text"), excerpts(col("text"), col("spans"))
        )
        .toDF("requester", "length", "spans")
        .select("requester", "length", posexplode_outer("spans").alias("place", "span"))
        .groupBy("requester")
        .agg(
            count_if(is_first_row).alias("tickets"),
            count_if(col("place") == 0).alias("tickets_with_pii"),
            count(span).alias("spans"),
            count_distinct(value_key).alias("distinct_values"),
            coalesce(redacted_share, lit(0.0)).alias("hidden_share"),
        )
    )


def _filter_leak_candidate_words(segments: Column) -> Column:
    """Filter each segment's ``words`` to those that start a redacted value and also appear unredacted in the ticket.

    Each remaining ``word`` gets an ``advance``: its character offset from the start of the previous remaining word,
    or from the start of the segment for the first one.
    """

    def filter_segment(segment: Column, candidate_words: Column) -> Column:
        def index_if_candidate(word: Column, index: Column) -> Column:
            return when(
                (array_size(candidate_words) > MAX_WORDS_COMPARED)
                | array_contains(candidate_words, word),
                index,
            )

        def select_words(indices: Column) -> Column:
            def with_advance(index: Column, rank: Column) -> Column:
                word = get(segment.words, index)
                index_range = sequence(zeroifnull(get(indices, rank - 1)), index)
                end_offset = aggregate(
                    index_range,
                    lit(0),
                    lambda acc, i: acc + F.length(get(segment.words, i)),
                )
                return struct(
                    word.alias("word"), (end_offset - F.length(word)).alias("advance")
                )

            return transform(indices, with_advance)

        candidate_indices = array(
            array_compact(transform(segment.words, index_if_candidate))
        )
        return segment.withField("words", transform(candidate_indices, select_words)[0])

    def filter_segments(all_segments: Column) -> Column:
        groups = F.filter(all_segments, lambda seg: seg.hidden), F.filter(
            all_segments, lambda seg: ~seg.hidden
        )
        candidate_words = array(
            array_intersect(*(flatten(group.words) for group in groups))
        )
        return transform(
            candidate_words,
            lambda words: transform(
                all_segments, lambda seg: filter_segment(seg, words)
            ),
        )[0]

    return transform(array(segments), filter_segments)[0]


def residual_leak_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that are redacted in one part of a ticket but unredacted in another, as a pre-release check.

    A value can only occur where its first word does, so only those words are exploded. Each is paired with the shapes
    (first-word offset and length) of the values that start with it, and the substring that each shape covers is
    compared with the redacted values.
    """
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
    resolved = resolve_span_conflicts(
        docs, Analyzer(dictionaries).spans(docs, ANONYMIZED_TYPES, model_spans)
    )

    def to_segments(ranges: Column, is_redacted: bool) -> Column:
        bounds = arrays_zip(
            ranges.start_pos.alias("start_pos"), ranges.end_pos.alias("end_pos")
        )
        return transform(bounds, lambda seg: seg.withField("hidden", lit(is_redacted)))

    def tokenize_segment(segment: Column) -> Column:
        text = segment.matched
        first_word = coalesce(
            regexp_substr(text, lit(f"{ALPHANUMERIC}+")), left(text, lit(1))
        )
        all_words = regexp_extract_all(text, lit(WORD_OR_SYMBOL_REGEX), 0)
        words = when(segment.hidden, array(first_word)).otherwise(all_words)
        word_offset = instr(text, first_word) - 1
        length = segment.end_pos - segment.start_pos
        shape = when(
            segment.hidden, struct(word_offset.alias("lead"), length.alias("length"))
        )
        return (
            segment.withField("shape", shape)
            .withField("words", words)
            .dropFields("matched")
        )

    start = col("start_pos")
    end = col("end_pos")
    is_redacted = col("hidden")
    matched = col("matched")
    pii_segments = to_segments(
        F.filter(
            "spans", lambda span: span.end_pos - span.start_pos >= MIN_LEAK_LENGTH
        ),
        True,
    )
    segments = when(
        array_size(pii_segments) > 0,
        concat(pii_segments, to_segments(col("gaps"), False)),
    )
    filtered_segments = _filter_leak_candidate_words(
        transform(excerpts(col("text"), segments), tokenize_segment)
    )

    # Both windows reuse the doc_id partitioning from conflict resolution, so the words are never shuffled.
    segment_window = Window.partitionBy("doc_id", "start_pos", "hidden").orderBy(
        "place"
    )
    word_window = Window.partitionBy("doc_id", "word")
    candidate_start = when(is_redacted, start).otherwise(
        col("word_start") - col("shape.lead")
    )
    candidate_spans = (
        resolved.select("doc_id", inline_outer(filtered_segments))
        .select(
            "doc_id",
            start,
            end,
            is_redacted,
            "shape",
            posexplode("words").alias("place", "found"),
        )
        .select("doc_id", start, end, is_redacted, "shape", "place", "found.*")
        .withColumn("word_start", start + F.sum("advance").over(segment_window))
        .withColumn("shapes", collect_set("shape").over(word_window))
        .withColumn("shape", explode("shapes"))
        .filter(
            (candidate_start >= start) & (candidate_start + col("shape.length") <= end)
        )
        .select(
            "doc_id",
            is_redacted,
            candidate_start.cast("int").alias("start_pos"),
            "shape.length",
        )
    )

    # Read one extra character on each side to check word boundaries: for a leak, neither may be alphanumeric.
    padded_docs = docs.withColumn(
        "text", concat(lit(" "), make_valid_utf8("text"), lit(" "))
    )
    boundary_chars = concat(left(matched, lit(1)), right(matched, lit(1)))
    return (
        with_matched_text(
            candidate_spans.withColumn("end_pos", start + col("length") + 2),
            padded_docs,
        )
        .filter(is_redacted | ~boundary_chars.rlike(ALPHANUMERIC))
        .groupBy("doc_id", substring(matched, 2, col("length")).alias("hidden_value"))
        .agg(
            count_if(~is_redacted).cast("int").alias("leaks"),
            F.min(when(~is_redacted, start)).alias("first_pos"),
            F.max(is_redacted).alias("hidden"),
        )
        .filter(is_redacted & (col("leaks") > 0))
        .drop("hidden")
    )


def url_host_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and secret URL mentions per host, to help tune the URL detection rules."""
    return (
        detect_urls(spark, folder)
        .groupBy(lower(regexp_extract("matched", URL_HOST, 1)).alias("host"))
        .agg(
            count("*").alias("mentions"),
            count_if(col("entity_type") == "SECRET_URL_IP").alias("secret_mentions"),
            count_distinct("matched").alias("distinct_urls"),
            count_distinct("doc_id").alias("tickets"),
        )
        .withColumn("secret_share", col("secret_mentions") / col("mentions"))
    )


def dictionary_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report comment authors and companies that appear in tickets but not in the dictionaries, so they can be added."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    # Pack modified_at into the doc_id struct to avoid joining it back later.
    docs = spread(tickets, "doc_id").select(
        struct("doc_id", "modified_at").alias("doc_id"), "text"
    )
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    accounts = spark.read.schema(schemas.USER_ACCOUNTS).parquet(
        f"{folder}/user_accounts.parquet"
    )
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        f"{folder}/companies.parquet"
    )

    recognizers = [
        "detect_poster_usernames",
        "detect_company_suffixes",
        "detect_company_names",
    ]
    findings = Analyzer(Dictionaries(word_lists, accounts, companies)).detect(
        docs, only=recognizers
    )

    # Sort known companies by their start offset and other findings by their last character's offset. A known
    # company that sorts before a finding and ends after the finding's start overlaps it.
    is_poster, is_suffix_match, is_known_company = (
        col("recognizer") == name for name in recognizers
    )
    start, end = col("start_pos"), col("end_pos")
    doc_window = Window.partitionBy("doc_id").orderBy(
        when(is_known_company, start).otherwise(end - 1)
    )
    has_no_overlap = coalesce(
        F.max(when(is_known_company, end)).over(doc_window) <= start, lit(True)
    )

    ensure_checkpoint_dir(spark)
    mentions = (
        findings.withColumn(
            "kind",
            when(is_poster, "username").when(
                is_suffix_match & has_no_overlap, "company"
            ),
        )
        .dropna(subset="kind")
        .select("doc_id.*", "start_pos", "kind", lower("matched").alias("value"))
        .checkpoint()
    )
    known_usernames = accounts.select(lower("username").alias("value"))
    return (
        join_skewed(
            mentions.filter(col("kind") == "username"),
            known_usernames,
            "value",
            "left_anti",
        )
        .unionByName(mentions.filter(col("kind") == "company"))
        .groupBy(
            "kind",
            regexp_extract("value", f"{ALPHANUMERIC}(?s:.*{ALPHANUMERIC})?", 0).alias(
                "candidate"
            ),
        )
        .agg(
            count("*").alias("mentions"),
            count_distinct("doc_id").alias("tickets"),
            F.max("modified_at").alias("last_seen"),
        )
        .filter(col("candidate") != "")
    )


def listed_value_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ticket count and last-seen time for each public address, public host and account email.

    Uses case-insensitive substring matching, so a value also counts inside a longer token that no detector would split.
    Unused public values can be removed from the allow list; frequently mentioned account emails may belong on it.
    """
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    accounts = spark.read.schema(schemas.USER_ACCOUNTS).parquet(
        f"{folder}/user_accounts.parquet"
    )
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    values = (
        word_lists.filter(col("kind").isin(*WRITTEN_SETTINGS))
        .union(accounts.select(lit("account_email"), "email"))
        .filter(col("entry").rlike(NOT_BLANK))
        .select("kind", lower("entry").alias("entry"))
        .distinct()
    )
    docs = spread(tickets.select("doc_id", "modified_at", "text"), "doc_id").withColumn(
        "text", lower("text")
    )
    usage = (
        containment_join(docs, values)
        .groupBy("entry")
        .agg(
            count_distinct("doc_id").alias("tickets"),
            F.max("modified_at").alias("last_written"),
        )
    )
    return (
        values.join(usage, "entry", "left")
        .fillna({"tickets": 0})
        .select("kind", "entry", "tickets", "last_written")
    )


def screen_wordlike_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each username is a common English word (``is_common``) and how much text it would redact.

    ``occurrences`` counts case-insensitive token matches and ``tickets`` counts the tickets containing them. ``cued``
    counts matches that follow a context word such as "user", and so probably refer to the account. A low ``cued``
    count suggests treating the username as a common word.
    """
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    accounts = spark.read.schema(schemas.USER_ACCOUNTS).parquet(
        f"{folder}/user_accounts.parquet"
    )
    docs = spread(tickets.select("doc_id", "text"), "doc_id")
    dictionaries = Dictionaries(user_accounts=accounts)

    is_cued = lower(get("before", 0)).isin(*USERNAME_CUES)
    usage = (
        find_candidates(
            docs,
            {"usernames": [KNOWN_USERNAMES]},
            dictionaries.lexicon(["usernames"]).searched,
        )
        .select(
            KNOWN_USERNAMES.term.alias("term"),
            "doc_id",
            "start_pos",
            is_cued.alias("is_cued"),
        )
        .distinct()
        .groupBy("term", "doc_id")
        .agg(count("*").alias("occurrences"), count_if("is_cued").alias("cued"))
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("tickets"),
            F.sum("cued").alias("cued"),
        )
    )
    common_words = broadcast(english_words(spark).withColumn("is_common", lit(True)))
    return (
        dictionaries.usernames.distinct()
        .join(common_words, "entry", "left")
        .join(usage, term("any_case", lower("entry")) == col("term"), "left")
        .select(
            col("entry").alias("username"),
            "is_common",
            "occurrences",
            "tickets",
            "cued",
        )
        .fillna({"is_common": False, "occurrences": 0, "tickets": 0, "cued": 0})
    )


def approx_distinct_pii_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count findings and estimate distinct values per entity type, for each UTC month and overall (``all``)."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    utc_day = date_from_unix_date(
        floor(unix_seconds("modified_at") / SECONDS_PER_DAY).cast("int")
    )
    ticket_months = tickets.select(
        "doc_id", date_format(utc_day, "yyyy-MM").alias("month")
    ).distinct()
    return (
        analyze_tickets(spark, folder)
        .join(ticket_months, "doc_id")
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("period", "entity_type")
        .agg(
            count("*").alias("findings"),
            hll_sketch_estimate(hll_sketch_agg(lower("matched"), SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )
    )


def frequent_pii_values(
    spark: SparkSession, folder: str, min_percent: float = 1
) -> DataFrame:
    """Return values that account for at least ``min_percent`` of their entity type's findings, using exact counts.

    These tend to be public or machine-generated, and belong on an allow list.
    """
    ensure_checkpoint_dir(spark)
    counts = (
        analyze_tickets(spark, folder)
        .groupBy("entity_type", lower("matched").alias("pii_value"))
        .agg(count("*").alias("mentions"))
        .checkpoint()
    )
    # Safe to broadcast: the analyzer emits a fixed set of about twenty entity types.
    totals = broadcast(
        counts.groupBy("entity_type").agg(F.sum("mentions").alias("type_findings"))
    )
    return counts.join(totals, "entity_type").filter(
        col("mentions") * 100 >= col("type_findings") * min_percent
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p10, p50 and p90 scores per external model and entity type, to help choose thresholds."""
    model_spans = spark.read.schema(schemas.MODEL_SPANS).parquet(
        f"{folder}/model_spans.parquet"
    )
    quantiles = percentile_approx("score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        model_spans.filter(col("score").between(0, 1))
        .groupBy("model", "entity_type")
        .agg(
            count("*").alias("spans"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )
