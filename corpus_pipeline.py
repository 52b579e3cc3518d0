"""Five-stage pipeline that turns a raw text corpus into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the input tables. Every stage
except the last returns unmodified input rows and preserves all columns, regardless of their names. Empty input
produces empty output. See each operator for how it breaks ties and handles very long texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, crc32, desc, length, struct, to_json

from ticketveil.functions.skew import first_per_key, anti_join_keys
from ticketveil.llm.language_id import predicted_language, train_language_identifier
from ticketveil.llm.mixing import mix_sources, repeating_weights
from ticketveil.llm.near_duplicates import jaccard_components
from ticketveil.llm.quality import apply_quality_rules
from ticketveil.llm.tokenization import pack_sequences
from ticketveil.sources.storage import new_scratch_path, spread, get_parallelism

# Minimum probability of the predicted language for a document to be kept.
MIN_LANGUAGE_SCORE = 0.5

# Maximum number of times a document can be sampled into the mixture.
MAX_EPOCHS = 2


def _row_tiebreaker() -> Column:
    """Return a deterministic tiebreaker: all columns except ``text``, serialized as JSON and sorted descending."""
    return to_json(col("row").dropFields("text")).desc()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts with a low-confidence prediction.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a row, and duplicate rows are
    kept or dropped together. If there are no labelled documents to train on, every text containing a letter is kept.
    """
    docs = spread(docs, "doc_id")
    model = train_language_identifier(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        predicted_language(spark, model, col("text"))["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short or repetitive documents, and outliers within each language and source.

    Rows with null or empty text or a null ``doc_id`` are dropped. Rows with the same id are evaluated independently.
    """
    quality_df = apply_quality_rules(spread(docs, "doc_id"), with_rows=True)
    return quality_df.filter(col("kept") & col("doc_id").isNotNull()).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each connected component.

    Documents are connected when their five-word shingles have a Jaccard similarity of at least 80%. Null and empty
    texts never match and are kept. Rows with a null ``doc_id`` are dropped. Rows with the same id are deduplicated
    by keeping the text that sorts last; remaining ties are broken by :func:`_row_tiebreaker`.
    """
    docs = first_per_key(docs, "doc_id", desc("row.text"), _row_tiebreaker())
    duplicates_df = jaccard_components(docs, width=5, percent=80).filter(
        col("doc_id") != col("component_id")
    )
    return anti_join_keys(docs, duplicates_df, "doc_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the corpus word count with repeating source weights 5, 2, 1, using each document at most twice.

    The output has one row per draw, grouped by shard and in random order. A null ``source`` sorts last.
    Texts without words and rows with a null ``doc_id`` are dropped. Rows with the same id are deduplicated by keeping
    the longest text, with ties broken by source descending, text ascending, and then :func:`_row_tiebreaker`.
    """
    mixture = mix_sources(
        spread(docs, "doc_id"),
        repeating_weights(5, 2, 1),
        volume=1.5,
        max_epochs=MAX_EPOCHS,
    )
    dedup_order = (
        length("row.text").desc(),
        desc("row.source"),
        asc("row.text"),
        _row_tiebreaker(),
    )
    return (
        first_per_key(docs, "doc_id", *dedup_order)
        .select("doc_id", struct("*").alias("row"))
        .join(mixture.draws, "doc_id")
        .repartitionById(
            min(mixture.shards, get_parallelism(spark)), col("shard").cast("int")
        )
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 1,024-token sequences. A null or empty text becomes a single EOS token.

    The output has one row per document chunk, with its token ids. ``entry_id`` follows the row order within each file
    of the mixing output and distinguishes repeated draws of a document, which are never packed into the same sequence.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chunks_df = pack_sequences(docs, tokenizer_file, epochs=MAX_EPOCHS, in_order=True)
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "entry_id",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_well_formed),
    ("jaccard_join", keep_one_per_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each output to a new shared scratch directory as Parquet and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
