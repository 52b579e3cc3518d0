"""Small test corpora. All texts are synthetic, including the corrupted one."""

import random
import re

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": ["th", "ing", "er", "ea", "wh", "ly", "sh", "ou"],
    "de": ["sch", "keit", "ü", "ß", "ein", "ge", "pf", "tz"],
    "ru": ["ни", "ко", "ств", "ая", "ый", "про", "же", "ть"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One\tTWO  three",
    "one two three",
    "É é \x00 \x1c \x85 a\xa0b 😀 日本語",
    "same line\nsame line\n\n\nsame line \n \nsame line",
    "12 345 -- #*$%&|<>",
    "it's <|endoftext|> here",
    "x" * 5000,
]

# Column names that the jobs use internally and that may also appear in the input.
CONFLICTING_COLUMNS = (
    "size score count length start offset ids kept distance label rank draw shard position epoch block row_block "
    "component_id n_shingles root groups vector peers quality row place key host path rule verdict page range _salt"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowercase_words(text):
    return words((text or "").encode().lower().decode())


def prose(generator: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate lines of random synthetic words, each line ending in a period."""
    tokens = [
        "".join(generator.choices(SYLLABLES[lang], k=generator.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 25]).capitalize() + "."
        for start in range(0, n_words, 25)
    )


def documents(spark, rows):
    """Build a DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )
    return (
        df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))
        .coalesce(3)
        .checkpoint()
    )


def make_invalid_utf8_docs(spark):
    """Build a single document that starts with a UTF-8 sequence truncated after its first byte."""
    text = lit(b"\xe2 cut off").cast("string").alias("text")
    return documents(spark, [(7, "", "en", "web")]).withColumn("text", text)
