"""Load a centre's accounts, client companies, project codes and word lists from CSV and build the detector lexicon."""

import json
import tomllib
import zipfile
from collections.abc import Collection, Sequence
from functools import cached_property, reduce
from importlib import resources
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    every,
    exists,
    explode,
    flatten,
    get,
    initcap,
    inline_outer,
    instr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    transform,
    when,
)

from ticketveil import schemas
from ticketveil.functions.containment import BROADCAST_BYTES, BYTES_PER_ROW, GramIndex
from ticketveil.functions.inflection import past, plural, progressive
from ticketveil.functions.offsets import tokenize
from ticketveil.functions.text import NOT_BLANK
from ticketveil.sources.storage import ensure_checkpoint_dir, list_folder_entries

ACCOUNTS_FILE = "user_accounts.csv"
COMPANIES_FILE = "companies.csv"
PROJECTS_FILE = "projects.csv"
WORD_LISTS_FILE = "word_lists.csv"
PROJECT_HEADER = "Project Code"

# Word lists that hold the centre's settings. Like all lists, they are looked up by join, so they have no size limit.
SETTING_KINDS = (
    "allow_email",
    "allow_phone",
    "allow_user",
    "allow_address",
    "home_host",
    "tld",
    "file_ext",
)

# Settings whose entries match as a substring anywhere in a finding.
SUBSTRING_MATCH_KINDS = ("allow_email", "allow_phone", "allow_address", "home_host")

# Up to this size (about 50 entries), a linear scan is faster than an index lookup.
SHORT_LIST_BYTES = 4096

# Prefix that marks a term as a substring query, which matches every entry of its kind contained in its value.
_SUBSTRING_MARKER = "~"

# Path of the Public Suffix List in a Java runtime: a ZIP archive with one member per top-level domain.
SUFFIX_ARCHIVE = "lib/security/public_suffix_list.dat"

# Legal suffixes of company names, and the placeholder for any other word in that position.
LEGAL_SUFFIXES = ("inc", "llc", "co", "ltd")
NO_SUFFIX = "-"

# Company words and tokens are lowercased and stripped of these characters before comparison.
IGNORED_IN_COMPANIES = "[^A-Za-z0-9]+"

# Number of salt buckets per term, to mitigate skew in the shuffle join.
LOOKUP_SALTS = 4096


def term(kind: str, value: Column) -> Column:
    """Format a value as a ``kind:value`` lexicon term."""
    return concat(lit(f"{kind}:"), value)


def has_lexicon_match(kind: str) -> Column:
    """Return whether :meth:`Lexicon.look_up` matched a term of this kind."""
    return exists("listed", lambda entry: entry.startswith(f"{kind}:"))


class Lexicon(NamedTuple):
    """A lookup table of dictionary terms.

    Attributes:
        terms: One distinct ``entry`` per row, formatted as ``kind:term``, with words separated by single spaces.
        fits_broadcast: Whether the table's measured size is small enough to broadcast.
        searched: The terms to search for in the texts, which excludes the word lists. None if there are none.
        gram_index: The n-gram index over the large lists in ``SUBSTRING_MATCH_KINDS``, if there are any.
    """

    terms: DataFrame
    fits_broadcast: bool
    searched: DataFrame | None
    gram_index: GramIndex | None = None

    def look_up(self, rows: DataFrame, key: Sequence[str], terms: Column) -> DataFrame:
        """Return one row per ``key``, with a ``listed`` array of its ``terms`` that are in the lexicon.

        Rows that share a key must be exact duplicates. Non-key columns are attached only to the first
        exploded row, so a long text is not replicated for each of its terms.
        """
        payload = array(struct(*rows.drop(*key).columns)).alias("payload")
        terms = coalesce(terms, array())
        if self.gram_index:
            # A substring query can expand to any number of terms, so give the payload its own row.
            terms = concat(array(lit(None)), terms)
        # Project the terms first: inside a generator, a single lambda would disable codegen for all of them.
        term_arrays_df = rows.select(*key, payload, terms.alias("term"))
        queries_df = term_arrays_df.select(
            *key, inline_outer(arrays_zip("payload", "term"))
        )
        if self.gram_index:
            queries_df = self._with_suspects(queries_df)
        is_match = col("term") == col("entry")
        if self.fits_broadcast:
            joined_df = queries_df.join(broadcast(self.terms), is_match, "left")
        else:
            # Salt to avoid skew on frequent terms: look up each (term, salt) once, then join the matches back on both.
            ensure_checkpoint_dir(rows.sparkSession)
            queries_df = (
                queries_df.withColumn("salt", pmod(F.hash(*key), LOOKUP_SALTS))
                .distinct()
                .checkpoint()
            )
            lookup_keys_df = (
                queries_df.select("term", "salt").toDF("entry", "entry_salt").distinct()
            )
            matches_df = lookup_keys_df.join(
                self.terms.hint("merge"), "entry", "left_semi"
            ).hint("merge")
            joined_df = queries_df.join(
                matches_df, is_match & (col("salt") == col("entry_salt")), "left"
            )
        # collect_set() copies the payload once, whereas first() would copy it again for every matched term.
        return (
            joined_df.filter(col("payload").isNotNull() | col("entry").isNotNull())
            .groupBy(*key)
            .agg(
                collect_set("payload")[0].alias("payload"),
                collect_set("entry").alias("listed"),
            )
            .select(*key, "payload.*", "listed")
        )

    def _with_suspects(self, queries_df: DataFrame) -> DataFrame:
        """Expand each substring query in ``term`` into the candidate substrings found by the n-gram index."""
        query = col("term")
        is_substring = query.startswith(_SUBSTRING_MARKER)
        colon_pos = instr(query, ":")
        kind = when(
            is_substring,
            substring(
                query, len(_SUBSTRING_MARKER) + 1, colon_pos - len(_SUBSTRING_MARKER)
            ),
        ).otherwise(query)
        parsed_df = queries_df.withColumns(
            {"searched": when(is_substring, substr(query, colon_pos + 1)), "term": kind}
        )
        candidates_df = self.gram_index.suspects(parsed_df, "searched")
        return candidates_df.withColumn(
            "term", concat(query, coalesce("part", lit("")))
        ).select(*queries_df.columns)


class Dictionaries:
    """The detectors' reference lists, each cleaned into a table of ``entry`` rows. Omitted lists default to empty.

    Args:
        word_lists: ``kind`` and ``entry`` columns; the kinds are ``SETTING_KINDS``, ``common_word`` and ``vocabulary``.
        user_accounts: ``username`` and ``full_name`` columns.
        companies: A ``company`` column.
        projects: A ``project_code`` column.
    """

    def __init__(
        self,
        word_lists: DataFrame | None = None,
        user_accounts: DataFrame | None = None,
        companies: DataFrame | None = None,
        projects: DataFrame | None = None,
    ):
        if word_lists is None:
            word_lists = (
                SparkSession.active().createDataFrame([], schemas.WORD_LISTS).limit(0)
            )

        def select_entries(df: DataFrame | None, column: str) -> DataFrame:
            if df is None:
                return word_lists.select("entry").limit(0)
            return df.select(col(column).alias("entry")).filter(
                col("entry").rlike(NOT_BLANK)
            )

        allowlist_df = word_lists.filter(col("kind").isin("allow_user", "common_word"))
        self.word_lists = word_lists
        self.usernames = select_entries(user_accounts, "username").join(
            allowlist_df, "entry", "left_anti"
        )
        self.full_names = select_entries(user_accounts, "full_name")
        self.companies = select_entries(companies, "company")
        self.project_codes = select_entries(projects, "project_code")
        self._looked_up = (
            word_lists.filter(col("kind").isin(*SETTING_KINDS, "vocabulary"))
            .select(
                "kind",
                when(col("kind") == "allow_address", lower("entry")).otherwise(
                    col("entry")
                ),
            )
            .toDF("kind", "entry")
            .dropna()
        )
        self._lexicons: dict[frozenset[str], Lexicon] = {}

    def catalogue(self) -> DataFrame:
        """Return each distinct ``kind`` and ``entry`` in use, with ``entry_lower`` and a ``source_rows`` count."""
        return (
            self.word_lists.filter(
                col("kind").isin("tld", "file_ext") & col("entry").rlike(NOT_BLANK)
            )
            .select("kind", "entry")
            .unionByName(self.usernames.withColumn("kind", lit("username")))
            .unionByName(self.companies.withColumn("kind", lit("company")))
            .unionByName(self.project_codes.withColumn("kind", lit("project")))
            .groupBy("kind", "entry")
            .agg(lower("entry").alias("entry_lower"), count("*").alias("source_rows"))
        )

    @cached_property
    def _measures(self) -> list[Row]:
        """Size statistics per lookup word list: its ``kind``, distinct entry ``sizes`` and total ``bytes``."""
        size = octet_length("entry")
        agg_exprs = collect_set(size).alias("sizes"), F.sum(size + BYTES_PER_ROW).alias(
            "bytes"
        )
        return self._looked_up.groupBy("kind").agg(*agg_exprs).collect()

    def entry_sizes(self, kind: str) -> list[int]:
        """Return the distinct entry sizes, in bytes, of a setting or the vocabulary.

        The result is small even for a large list: n distinct sizes require at least n^2 / 2 bytes of entries.
        """
        return sorted(
            size for row in self._measures if row.kind == kind for size in row.sizes
        )

    @cached_property
    def _indexed_kinds(self) -> list[str]:
        return [
            row.kind
            for row in self._measures
            if row.kind in SUBSTRING_MATCH_KINDS and row.bytes > SHORT_LIST_BYTES
        ]

    @cached_property
    def _gram_index(self) -> GramIndex | None:
        sizes = {
            size for kind in self._indexed_kinds for size in self.entry_sizes(kind)
        }
        return (
            GramIndex(
                self._looked_up.filter(col("kind").isin(self._indexed_kinds)), sizes
            )
            if sizes
            else None
        )

    @cached_property
    def _short_lists(self) -> list[Row]:
        """The ``kind`` and ``entry`` rows of the ``SUBSTRING_MATCH_KINDS`` lists that are too small to index."""
        kinds = [
            kind for kind in SUBSTRING_MATCH_KINDS if kind not in self._indexed_kinds
        ]
        return self._looked_up.filter(col("kind").isin(kinds)).collect()

    def contained_terms(self, kind: str, text: Column) -> Column:
        """Build the :meth:`Lexicon.look_up` terms that match every entry of a setting contained in ``text``.

        Large lists are searched through an inverted index, so time and memory are linear in the text length.
        """
        if kind not in SUBSTRING_MATCH_KINDS:
            raise ValueError(f"the entries of {kind} only count as a whole")
        if kind in self._indexed_kinds:
            return array(term(_SUBSTRING_MARKER + kind, text))
        entries = lit(
            sorted({row.entry for row in self._short_lists if row.kind == kind})
        ).cast("array<string>")
        # Bind the text to a lambda argument so that it is evaluated only once.
        matches = transform(
            array(text),
            lambda value: F.filter(entries, lambda entry: value.contains(entry)),
        )[0]
        return transform(matches, lambda entry: term(kind, entry))

    def public_terms(self, entity_type: str, text: Column) -> Column:
        """Build a finding's allowlist terms. Any match marks it as the centre's own address, phone number or account.

        Phone numbers are matched by substring, so a country code does not affect the result.
        """
        if entity_type == "EMAIL_ADDRESS":
            return array(term("allow_email", lower(text)))
        if entity_type == "USERNAME":
            return array(term("allow_user", text))
        if entity_type == "PHONE_NUMBER":
            return self.contained_terms(
                "allow_phone", regexp_replace(text, "[^0-9]+", "")
            )
        if entity_type == "ADDRESS":
            return self.contained_terms("allow_address", lower(text))
        raise ValueError(f"{entity_type} has no allow list")

    def _terms(self, name: str) -> DataFrame:
        """Expand a list's entries into the term variants that detectors look up."""
        entry = col("entry")
        if name == "usernames":
            variants = array(
                concat(lit("username:"), entry), concat(lit("any_case:"), lower(entry))
            )
            return self.usernames.select(explode(variants))
        if name == "project_codes":
            project_term = concat(lit("project:"), entry)
            return self.project_codes.select(
                explode(array(project_term, lower(project_term)))
            )
        if name == "full_names":
            words = F.filter(
                tokenize(entry).token, lambda token: token.rlike(NOT_BLANK)
            )
            return self.full_names.select(
                concat(lit("name:"), array_join(transform(words, lower), " "))
            )
        if name != "companies":
            raise ValueError(f"unknown dictionary: {name}")

        # A company also matches on the words before its legal suffix, followed by anything other than that suffix.
        words = regexp_extract_all(entry, lit(f"{NOT_BLANK}+"), 0)
        normalized_words = transform(
            words, lambda word: lower(regexp_replace(word, IGNORED_IN_COMPANIES, ""))
        )

        def build_short_terms(word: Column, index: Column) -> Column:
            stem = concat(
                lit("short_company:"), array_join(F.slice("keys", 1, index), " ")
            )
            other_suffixes = array_remove(lit([*LEGAL_SUFFIXES, NO_SUFFIX]), word)
            variants = transform(
                other_suffixes, lambda suffix: concat_ws(" ", stem, suffix)
            )
            return when((index > 0) & word.isin(*LEGAL_SUFFIXES), variants).otherwise(
                array()
            )

        full_term = concat(lit("company:"), array_join("keys", " "))
        return (
            self.companies.select(normalized_words.alias("keys"))
            .filter(get("keys", 0) != "")
            .select(
                explode(
                    array_append(
                        flatten(transform("keys", build_short_terms)), full_term
                    )
                )
            )
        )

    def lexicon(self, names: Collection[str]) -> Lexicon:
        """Return the lexicon for the named lists. It is built and sized on first use, then cached.

        Valid names: ``settings``, ``vocabulary``, ``usernames``, ``full_names``, ``companies`` and ``project_codes``.
        """
        requested = frozenset(names)
        if requested not in self._lexicons:
            dfs, total_bytes, terms_df = [], 0, None
            if searched_names := sorted(requested - {"settings", "vocabulary"}):
                terms_df, total_bytes = self._measured_terms(searched_names)
                dfs.append(terms_df)
            if len(searched_names) < len(requested):
                dfs.append(
                    self._looked_up.select(
                        concat_ws(":", "kind", "entry").alias("entry")
                    ).distinct()
                )
                total_bytes += sum(row.bytes for row in self._measures)
            index = self._gram_index if "settings" in requested else None
            self._lexicons[requested] = Lexicon(
                reduce(DataFrame.union, dfs),
                total_bytes <= BROADCAST_BYTES,
                terms_df,
                index,
            )
        return self._lexicons[requested]

    def _measured_terms(self, names: Sequence[str]) -> tuple[DataFrame, int]:
        """Return the distinct terms of the named lists and their total size in bytes."""
        variants_df = reduce(DataFrame.union, map(self._terms, names)).toDF("entry")
        ensure_checkpoint_dir(variants_df.sparkSession)
        terms_df = variants_df.distinct().checkpoint()
        return (
            terms_df,
            terms_df.agg(F.sum(octet_length("entry") + BYTES_PER_ROW)).first()[0] or 0,
        )


def english_words(spark: SparkSession) -> DataFrame:
    """Return over 5,000 common English words as distinct ``entry`` rows, both lowercase and capitalized.

    They are the regular inflections of a built-in list of base words, so the result is the same on every machine.
    """
    groups = tomllib.loads(
        resources.files(__package__).joinpath("english_words.toml").read_text()
    )
    word, group = col("word"), col("group")
    forms = array(
        word,
        when(group != "fixed", plural(word)),
        when(group.endswith("verbs"), progressive(word)),
        when(group == "verbs", past(word)),
    )
    return (
        spark.createDataFrame(
            pa.table(
                {
                    "group": list(groups),
                    "words": [text.split() for text in groups.values()],
                }
            )
        )
        .select("group", explode("words").alias("word"))
        .select(explode(array_compact(forms)).alias("word"))
        .select(explode(array(word, initcap(word))).alias("entry"))
        .distinct()
    )


def default_word_lists(spark: SparkSession) -> DataFrame:
    """Return the built-in ``kind`` and ``entry`` rows: top-level domains, file extensions and common English words.

    The domains come from the Public Suffix List bundled with the Java runtime, so they need no network access and
    are as recent as that runtime. Internationalized domains are included in both Unicode and Punycode.
    """
    defaults = json.loads(
        resources.files(__package__).joinpath("default_word_lists.json").read_text()
    )
    with zipfile.ZipFile(
        Path(spark.sparkContext.getSystemProperty("java.home"), SUFFIX_ARCHIVE)
    ) as archive:
        domains = archive.namelist()
    defaults["tld"] = domains + [
        f"xn--{name.encode('punycode').decode()}"
        for name in domains
        if not name.isascii()
    ]
    rows = [
        {"kind": kind, "entry": entry}
        for kind, entries in defaults.items()
        for entry in entries
    ]
    common_words_df = english_words(spark).select(lit("common_word"), "entry")
    return spark.createDataFrame(pa.Table.from_pylist(rows)).union(common_words_df)


def complete_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centre's word lists plus any missing top-level domains and common words, flagged as ``added``.

    If a domain is missing, e-mail addresses under it are not redacted. If a common word is missing, an account
    with that name causes the word to be redacted in every ticket.
    """
    word_lists_df = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    defaults_df = default_word_lists(spark).filter(
        col("kind").isin("tld", "common_word")
    )
    return (
        word_lists_df.withColumn("added", lit(False))
        .unionByName(defaults_df.withColumn("added", lit(True)))
        .groupBy("kind", "entry")
        .agg(every("added").alias("added"))
    )


def read_dictionaries(
    spark: SparkSession, folder: str | None, accounts_header: bool = False
) -> Dictionaries:
    """Load the CSV files in ``folder``, if given. Each file is optional; word lists default to the built-in ones."""
    file_names = list_folder_entries(spark, folder) if folder else []
    if folder and not {
        ACCOUNTS_FILE,
        COMPANIES_FILE,
        PROJECTS_FILE,
        WORD_LISTS_FILE,
    }.intersection(file_names):
        raise FileNotFoundError(f"{folder} holds no dictionaries")
    csv_options = {"multiLine": True, "escape": '"'}
    accounts_df = companies_df = projects_df = None

    if ACCOUNTS_FILE in file_names:
        accounts_df = spark.read.schema(schemas.USER_ACCOUNTS).csv(
            f"{folder}/{ACCOUNTS_FILE}",
            header=accounts_header,
            ignoreLeadingWhiteSpace=True,
            **csv_options,
        )

    if COMPANIES_FILE in file_names:
        # Every cell is a company name. Parse the raw text, since the CSV reader drops cells beyond the header's width.
        body = regexp_replace("value", r'\A(?:"[^"]*+"|[^"\r\n]++)*+', "")
        cell = col("cell")
        unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        companies_df = (
            spark.read.text(f"{folder}/{COMPANIES_FILE}", wholetext=True)
            .select(
                explode(
                    regexp_extract_all(body, lit(r'(?:"[^"]*+")++|[^,\r\n]++'), 0)
                ).alias("cell")
            )
            .select(when(cell.like('"%"'), unquoted).otherwise(cell).alias("company"))
        )

    if PROJECTS_FILE in file_names:
        raw_projects_df = spark.read.csv(
            f"{folder}/{PROJECTS_FILE}", header=True, **csv_options
        )
        if PROJECT_HEADER not in raw_projects_df.columns:
            raise ValueError(
                f"{folder}/{PROJECTS_FILE} has no column '{PROJECT_HEADER}'"
            )
        projects_df = raw_projects_df.select(col(PROJECT_HEADER).alias("project_code"))

    if WORD_LISTS_FILE in file_names:
        word_lists_df = spark.read.schema(schemas.WORD_LISTS).csv(
            f"{folder}/{WORD_LISTS_FILE}", header=True, **csv_options
        )
    else:
        word_lists_df = default_word_lists(spark)
    return Dictionaries(word_lists_df, accounts_df, companies_df, projects_df)
