"""Allow or block pages by host and path, using a sort-merge range join built from native DataFrame operations.

Reversing the labels of ``blog.example.org`` gives ``org.example.blog.``, so a host and all its subdomains form
one interval of the sorted keys. The same holds for paths with a common prefix. These intervals are either nested
or disjoint, so those containing a given key form a stack. One sweep finds the matching rule hosts for each
page, and a second finds the matching path prefixes under each of those hosts. Rules are never broadcast
or collected, so the rule set can be arbitrarily large.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    last,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from ticketveil.sources.storage import ensure_checkpoint_dir, get_parallelism

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Captures the host (group 1) and path (group 2) of a URL with a scheme.
URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)"

# Built-in rules for the corpus, as (verdict, host, path prefix).
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _reversed_host_key(host: Column) -> Column:
    """Build a sort key from the host's labels in reverse order, each followed by a dot."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _find_enclosing_intervals(
    points_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Return each ``page`` in ``points_df`` with the ``stack`` of intervals containing its ``key``, outermost first.

    Each interval has a ``value`` and covers all strings prefixed by its ``key``, which must be unique.
    The stack at an interval's start holds its enclosing intervals and itself. Each point inherits the stack of
    the latest preceding start event and drops the intervals that have since ended.
    """
    entries_df = intervals_df.select("key", struct("key", "value").alias("entry"))
    start_events_df = (
        intervals_df.select(
            col("key").alias("inner"),
            explode(sequence(lit(1), length("key"))).alias("length"),
        )
        .withColumn("key", left("inner", "length"))
        .join(entries_df, "key")
        .groupBy(col("inner").alias("key"))
        .agg(array_sort(collect_list("entry")).alias("stack"))
    )
    # Partition by page as well, so a hot key can span partitions. Start events have a null page and sort first.
    n_partitions = get_parallelism(points_df.sparkSession)
    events_df = (
        points_df.unionByName(start_events_df, allowMissingColumns=True)
        .repartitionByRange(n_partitions, "key", "page")
        .withColumn("range", spark_partition_id())
        .checkpoint()
    )
    # Seed each partition with the last start event before it. This global window sees only one row per partition.
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        events_df.groupBy("range")
        .agg(F.max(when(col("page").isNull(), struct("key", "stack"))).alias("opening"))
        .select("range", F.max("opening").over(preceding_partitions).alias("opening"))
        .select("range", "opening.*")
    )
    sweep_window = Window.partitionBy("range").orderBy("key", col("page").isNotNull())
    latest_stack = last("stack", ignorenulls=True).over(
        sweep_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events_df.unionByName(carryover_df, allowMissingColumns=True)
        .repartitionById(n_partitions, "range")
        .withColumn("stack", latest_stack)
        .filter(col("page").isNotNull())
        .select(
            "page",
            F.filter("stack", lambda entry: col("key").startswith(entry["key"])).alias(
                "stack"
            ),
        )
    )


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each page's ``url`` against ``rules_df``, which has ``verdict``, ``host`` and ``path`` columns.

    The host extends from the URL's first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path continues to the next ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's; a null path matches any path.
    The longest rule wins, with ties broken by the longer host and then in favor of ``block``. Rules without a host
    or verdict are ignored, and unmatched pages get ``default``. Pages are deduplicated by ID, host and path, even
    when the ID is null. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``page_id``, ``host``, ``path``, the winning ``rule`` (host plus path, or null if unmatched) and ``verdict``.
    """
    ensure_checkpoint_dir(pages_df.sparkSession)
    rules_df = (
        rules_df.filter((col("host") != "") & col("verdict").isNotNull())
        .groupBy(
            translate("host", ASCII_UPPERCASE, ASCII_UPPERCASE.lower()).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumns(
            {
                "host_key": _reversed_host_key(col("host")),
                "rule": concat("host", "path"),
            }
        )
    )
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, URL_PARTS_REGEX, 1),
        ASCII_UPPERCASE,
        ASCII_UPPERCASE.lower(),
    )
    page = struct(
        "page_id",
        host.alias("host"),
        regexp_extract(url, URL_PARTS_REGEX, 2).alias("path"),
    )
    host_matches_df = _find_enclosing_intervals(
        pages_df.select(page.alias("page")).withColumn(
            "key", _reversed_host_key(col("page.host"))
        ),
        rules_df.select(
            col("host_key").alias("key"), col("host").alias("value")
        ).distinct(),
    )

    # Hosts never contain "?", so it is a safe host/path delimiter. Pages with no matching host keep one row.
    matched_host_key = coalesce("listed.key", lit(""))
    precedence = struct(
        length("rule").alias("length"),
        length("host").alias("host_length"),
        "rule",
        "verdict",
    )
    rule_matches_df = _find_enclosing_intervals(
        host_matches_df.select("page", explode_outer("stack").alias("listed")).select(
            "page", concat(matched_host_key, lit("?"), "page.path").alias("key")
        ),
        rules_df.select(
            concat("host_key", lit("?"), "path").alias("key"), precedence.alias("value")
        ),
    )
    return (
        rule_matches_df.groupBy("page")
        .agg(F.max(try_element_at("stack", lit(-1))["value"]).alias("winner"))
        .select(
            "page.*",
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def filter_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``PAGE_RULES`` to every page's URL, allowing unmatched pages by default."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in PAGE_RULES))
    rules_df = spark.tvf.inline(rule_structs).toDF("verdict", "host", "path")
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules_df)
