"""Detect international phone numbers and validate them against national numbering plans.

A plan lists number ranges such as ``6## ## ## ##``. A digit matches itself, ``#`` matches any digit, ``[2-9]`` is a
character class, and a space separates groups. The grouping distinguishes a phone number from a date or a part number.
The built-in plans are coarser than a carrier's database: a valid number is possible, not necessarily assigned.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    translate,
    zeroifnull,
    zip_with,
)

from ticketveil import schemas
from ticketveil.functions.candidates import PatternSearch, find_candidates
from ticketveil.functions.offsets import Pattern
from ticketveil.functions.skew import join_skewed
from ticketveil.operators.detection import (
    CLOCK_TIME,
    EPOCH_SECONDS_RANGE,
    IPV4,
    PHONE_SCORE,
)
from ticketveil.sources.dictionaries import Dictionaries, has_lexicon_match
from ticketveil.sources.storage import ensure_checkpoint_dir, spread


class NumberingPlan(NamedTuple):
    """A country's calling code, its domestic trunk prefixes, and the number ranges that may follow either."""

    calling_code: str
    trunk_prefixes: Sequence[str]
    ranges: Sequence[str]


PLANS = {
    "AR": NumberingPlan(
        "54", ["0"], ["11 #### ####", "[23]## ### ####", "9 11 #### ####"]
    ),
    "AT": NumberingPlan(
        "43", ["0"], ["1 #######", "6[5-9]# #######", "[2-7]## ######"]
    ),
    "AU": NumberingPlan("61", ["0"], ["[2378] #### ####", "4## ### ###"]),
    "BE": NumberingPlan(
        "32", ["0"], ["4## ## ## ##", "[2349] ### ## ##", "[15-8]# ## ## ##"]
    ),
    "BR": NumberingPlan(
        "55", ["", "0"], ["[1-9][1-9] 9#### ####", "[1-9][1-9] [2-5]### ####"]
    ),
    "CH": NumberingPlan("41", ["0"], ["[2-9]# ### ## ##"]),
    "CN": NumberingPlan(
        "86",
        ["", "0"],
        ["1[3-9]# #### ####", "10 #### ####", "2# #### ####", "[3-9]## #### ####"],
    ),
    "DE": NumberingPlan(
        "49",
        ["0"],
        [
            "1[5-7]# #######",
            "1[5-7]# ########",
            "[3468][09] ######",
            "[3468][09] ########",
            "[2-9]#1 #######",
        ],
    ),
    "DK": NumberingPlan("45", [""], ["[2-9]# ## ## ##"]),
    "ES": NumberingPlan("34", [""], ["[6-9]## ## ## ##", "[6-9]## ### ###"]),
    "FR": NumberingPlan("33", ["0"], ["[1-9] ## ## ## ##"]),
    "GB": NumberingPlan(
        "44", ["0"], ["2# #### ####", "[1389]## ### ####", "[17]### ######"]
    ),
    "IE": NumberingPlan("353", ["0"], ["1 ### ####", "[24-9]# ### ####"]),
    "IL": NumberingPlan("972", ["0"], ["[57]# ### ####", "[2-489] ### ####"]),
    "IN": NumberingPlan("91", ["0"], ["[6-9]#### #####", "[1-8]# #### ####"]),
    "IT": NumberingPlan(
        "39", [""], ["0[26] #### ####", "0[1-9]# ### ####", "3## #######"]
    ),
    "JP": NumberingPlan(
        "81", ["0"], ["[5-9]0 #### ####", "[36] #### ####", "[1-9]# ### ####"]
    ),
    "KR": NumberingPlan(
        "82", ["0"], ["10 #### ####", "2 #### ####", "2 ### ####", "[3-6]# ### ####"]
    ),
    "MX": NumberingPlan("52", [""], ["[358][135] #### ####", "[2-9]## ### ## ##"]),
    "NL": NumberingPlan("31", ["0"], ["6 ########", "[1-57]# ### ####"]),
    "NO": NumberingPlan("47", [""], ["[235-7]# ## ## ##", "[49]## ## ###"]),
    "NZ": NumberingPlan("64", ["0"], ["2# ### ####", "[34679] ### ####"]),
    "PL": NumberingPlan("48", [""], ["[4-8]## ### ###", "[1-9]# ### ## ##"]),
    "RU": NumberingPlan("7", ["8"], ["[3489]## ### ## ##"]),
    "SE": NumberingPlan("46", ["0"], ["[1-79]# ### ## ##", "8 ### ### ##"]),
    "SG": NumberingPlan("65", [""], ["[3689]### ####"]),
    "TR": NumberingPlan("90", ["0"], ["[2-58]## ### ## ##"]),
    # Covers the whole North American Numbering Plan, including Canada.
    "US": NumberingPlan("1", ["", "1"], ["[2-9][0-8]# [2-9]## ####"]),
    "ZA": NumberingPlan("27", ["0"], ["[1-8]# ### ####"]),
}

# If a number matches several countries, these take priority, followed by the rest in alphabetical order.
HOME_REGIONS = ("US", "GB", "FR", "IL", "IN", "BR", "DE")

# Up to twenty grouped digits, from the start of any word. Matches overlap because numbers may be adjacent.
PHONE_CANDIDATE = Pattern(
    r"(?=[0-9+(])(?<![\w+/()-])(?<![0-9]\.)(?=(?P<span>[+(]?[0-9](?:\)?[ \xa0./-]?\(?[0-9]){6,19})(?!\w|[./-][0-9]))",
    hint=r"[0-9](?:[() \xa0./-]{0,3}[0-9]){6}",
)

# Dates, ZIP+4 codes, social security numbers, decimal fractions and IPv4 addresses.
FALSE_POSITIVE_PATTERNS = (
    r"[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}(?: .*)?",
    r"(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9](?: .*)?",
    r"[0-9]{5}-[0-9]{4}",
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    r"[0-9]\.[0-9]+",
    IPV4.regex,
)


def _expand_number_formats(plans: DataFrame) -> DataFrame:
    """Expand each range into its written formats: the group ``layout`` and the ``digits`` allowed at each position.

    A number may be grouped or ungrouped, and follows a trunk prefix or a calling code, with or without a space.
    """
    gap = col("gap")
    pattern = col("number_pattern")
    prefixes = array("trunk_prefix", concat(lit("+"), "calling_code"))
    formats = (
        plans.withColumn("prefix", explode(prefixes))
        .withColumn("gap", explode(lit(["", " "])))
        .withColumn(
            "number_pattern", explode(array(pattern, replace(pattern, lit(" "))))
        )
        .withColumn("form", ltrim(concat("prefix", gap, pattern)))
    )
    regexes = regexp_extract_all(
        replace("form", lit("#"), lit(".")), lit(r"\[.*?\]|[0-9.]"), 0
    )
    allowed = transform(
        regexes,
        lambda regex: array_join(regexp_extract_all(lit("0123456789"), regex, 0), ""),
    )
    return formats.select(
        "region",
        "calling_code",
        length(replace("prefix", lit("+"))).alias("prefix_digits"),
        regexp_replace("form", r"\[.*?\]|[0-9]", "#").alias("layout"),
        allowed.alias("digits"),
    ).distinct()


def find_valid_numbers(
    docs: DataFrame,
    plans: DataFrame,
    dictionaries: Dictionaries,
    home_regions: Sequence[str] = HOME_REGIONS,
) -> DataFrame:
    """Return PHONE_NUMBER spans that match a plan and are not allow-listed, with their ``region`` and ``e164`` form.

    Unrelated digits may follow a number after a space, so the longest valid sequence of groups is used. A number may
    start in the middle of a digit run only directly after another valid one. Digits with neither prefix nor
    grouping match only in the ``home_regions``. Duplicate rows are counted once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spaced = col("spaced")
    normalized = ltrim(
        regexp_replace(replace(spaced, lit("(0)"), lit(" ")), "[^0-9+]+", " ")
    )
    is_epoch = spaced.rlike("^[0-9]+$") & zeroifnull(spaced.try_cast("bigint")).between(
        *EPOCH_SECONDS_RANGE
    )
    # A leading 00 or 011 may be an international call prefix, or the start of a national number.
    variants = array_distinct(
        array(normalized, regexp_replace(normalized, "^(?:00|011) ?", "+"))
    )
    candidates = (
        find_candidates(
            docs,
            {
                "number": [
                    PatternSearch(PHONE_CANDIDATE, unless_word_has=CLOCK_TIME, lead=3)
                ]
            },
        )
        .withColumn("spaced", translate("matched", "\N{NO-BREAK SPACE}", " "))
        .withColumn("groups", explode(sequence(lit(1), array_size(split(spaced, " ")))))
        .withColumn(
            "spaced", call_function("substring_index", spaced, lit(" "), "groups")
        )
        .filter(~spaced.rlike(f"^(?:{'|'.join(FALSE_POSITIVE_PATTERNS)})$") & ~is_epoch)
        .select(
            "doc_id",
            "start_pos",
            left("matched", length(spaced)).alias("matched"),
            col("lead").rlike(r"[0-9]\)?[ \xa0]\z").alias("in_run"),
            explode(variants).alias("dialled"),
        )
        .withColumn("layout", translate("dialled", "0123456789", "#" * 10))
        .distinct()
        .checkpoint()
    )

    digits = translate("dialled", "+ ", "")
    matches = zip_with(
        "digits", split(digits, ""), lambda allowed, digit: allowed.contains(digit)
    )
    e164 = concat(lit("+"), "calling_code", substr(digits, col("prefix_digits") + 1))
    priority = array_position(
        lit(list(home_regions)[::-1]).cast("array<string>"), col("region")
    )
    sort_key = struct(
        -length("matched"), -priority, "region", e164.alias("e164"), "matched"
    )
    lookback = Window.partitionBy("doc_id").orderBy("start_pos").rangeBetween(-80, -1)
    numbers = (
        join_skewed(candidates, _expand_number_formats(plans), "layout")
        .filter(
            array_min(matches)
            & (
                (col("prefix_digits") > 0)
                | col("layout").contains(" ")
                | (priority > 0)
            )
        )
        .groupBy("doc_id", "start_pos", "in_run")
        .agg(F.min(sort_key).alias("best"))
        .withColumn("end_pos", col("start_pos") + length("best.matched"))
        .withColumn(
            "follows",
            array_contains(
                collect_list("end_pos").over(lookback), col("start_pos") - 1
            ),
        )
        .filter(~col("in_run") | col("follows"))
        .select(
            "doc_id", "start_pos", "end_pos", "best.matched", "best.region", "best.e164"
        )
    )
    return (
        dictionaries.lexicon(["settings"])
        .look_up(
            numbers,
            ["doc_id", "start_pos"],
            dictionaries.public_terms("PHONE_NUMBER", col("matched")),
        )
        .filter(~has_lexicon_match("allow_phone"))
        .withColumns({"entity_type": lit("PHONE_NUMBER"), "score": lit(PHONE_SCORE)})
        .select(*schemas.SPAN_COLUMNS, "matched", "region", "e164")
    )


def validate_phone_numbering(
    spark: SparkSession, folder: str, home_regions: Sequence[str] = HOME_REGIONS
) -> DataFrame:
    """Return the phone numbers in the tickets that are valid under one of the built-in plans."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet")
    )
    plan_rows = [
        {
            "region": region,
            "calling_code": plan.calling_code,
            "trunk_prefix": prefix,
            "number_pattern": pattern,
        }
        for region, plan in PLANS.items()
        for prefix in plan.trunk_prefixes
        for pattern in plan.ranges
    ]
    plans = spark.createDataFrame(pa.Table.from_pylist(plan_rows))
    return find_valid_numbers(
        spread(tickets.select("doc_id", "text"), "doc_id"),
        plans,
        dictionaries,
        home_regions,
    )


def validate_overseas_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the phone numbers in the overseas tickets that are valid under the ``numbering_plans`` table."""
    tickets = spark.read.schema(schemas.DOCUMENTS).parquet(
        f"{folder}/overseas_tickets.parquet"
    )
    plans = spark.read.schema(schemas.NUMBERING_PLANS).parquet(
        f"{folder}/numbering_plans.parquet"
    )
    dictionaries = Dictionaries(
        spark.read.schema(schemas.WORD_LISTS).parquet(f"{folder}/word_lists.parquet")
    )
    return find_valid_numbers(spread(tickets, "doc_id"), plans, dictionaries)
