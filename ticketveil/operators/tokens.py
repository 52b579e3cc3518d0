"""Split tickets into tokens and sentences, and count out-of-vocabulary words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    explode,
    lower,
    posexplode,
)

from ticketveil import schemas
from ticketveil.functions.offsets import tokenize
from ticketveil.functions.text import sentences
from ticketveil.sources.storage import spread


def tokenize_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's tokens with their offsets, which context rules and token scores depend on."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    tokens = docs.select(
        "doc_id", posexplode(tokenize(col("text"))).alias("token_index", "found")
    )
    return tokens.select(
        "doc_id", "token_index", "found.start_pos", "found.end_pos", "found.token"
    )


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's sentences with their offsets, for showing findings in context."""
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    return (
        docs.withColumn("tokens", tokenize(col("text")))
        .select(
            "doc_id",
            posexplode(sentences(col("text"), col("tokens"))).alias(
                "sentence_index", "found"
            ),
        )
        .select(
            "doc_id",
            "sentence_index",
            "found.start_pos",
            "found.end_pos",
            array_size("found.tokens").alias("token_count"),
            col("found.matched").alias("sentence"),
        )
    )


def unknown_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each lowercased out-of-vocabulary word; many are names missing from the word lists.

    Words are aggregated before the vocabulary lookup, so a frequent word is a single row in the join.
    """
    tickets = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    docs = spread(tickets, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
    word_lists = spark.read.schema(schemas.WORD_LISTS).parquet(
        f"{folder}/word_lists.parquet"
    )
    vocabulary = word_lists.filter(col("kind") == "vocabulary").select(
        col("entry").alias("token")
    )
    return (
        docs.select("doc_id", explode(tokenize(col("text")).token).alias("token"))
        .groupBy(lower("token").alias("token"))
        .agg(count("*").alias("occurrences"), count_distinct("doc_id").alias("tickets"))
        .filter(col("token").rlike(r"\p{L}"))
        .join(vocabulary, "token", "left_anti")
    )
