"""Language identification: multinomial logistic regression on TF-IDF weights of hashed character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty keeps them sparse. A held-out split of the
sample is then used to calibrate the probabilities by temperature scaling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    crc32,
    floor,
    get,
    lit,
    make_valid_utf8,
    row_number,
    when,
    xxhash64,
)

from ticketveil.llm.arrays import counts_to_bounds, iter_text_slices
from ticketveil.sources.storage import ensure_checkpoint_dir, spread

LONGEST_NGRAM = 3
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS

# An odd multiplier for 32-bit hashes.
MULTIPLIER = np.uint32(0x9E3779B1)

# Size limit for the broadcast optimizer state, which takes 1 MiB per language.
MAX_STATE_BYTES = 512 << 20

# Target number of documents per training shard. One task processes each shard in a pass.
SHARD_DOCUMENTS = 1000

# Every Nth sampled document is held out for calibration.
CALIBRATION_EVERY = 5

UNDETERMINED = "und"


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams of each text in a slice, as CSR arrays: feature indices, counts and row offsets."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_prefix = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * MULTIPLIER
        in_same_text = row_prefix[offset:] == row_prefix[: len(hashes)]
        keys.append((row_prefix[offset:] | (hashes >> 32 - FEATURE_BITS))[in_same_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (keys % FEATURES).astype(np.int32),
        counts,
        counts_to_bounds(np.bincount(keys >> FEATURE_BITS)),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalized TF-IDF with sublinear TF, as CSR arrays: feature indices, values and row offsets."""
    features, counts, bounds = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, bounds[:-1]))
    return features, values / np.repeat(norms, np.diff(bounds)), bounds


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``weights`` has shape (languages, features)."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits with shape (texts, languages)."""
        logits = np.zeros((len(texts), len(self.languages)))
        for text_slice in iter_text_slices(texts):
            features, values, bounds = _tf_idf(texts[text_slice], self.idf)
            for lang_idx, weights in enumerate(self.weights):
                logits[text_slice, lang_idx] = np.add.reduceat(
                    values * weights[features], bounds[:-1]
                )
        return logits / self.temperature


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters: learning rate ``alpha / (beta + sqrt(sum of squared gradients))`` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, leader: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized loss, given FTRL's z (``leader``) and n (``squares``)."""
        thresholded = np.sign(leader) * np.maximum(np.abs(leader) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(squares)) / self.alpha + self.l2)


def _compute_idf(labelled_df: DataFrame, total: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                counts += np.bincount(
                    _ngram_counts(batch["text"][text_slice])[0], minlength=FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    feature_counts = (
        labelled_df.select("text")
        .mapInArrow(count_documents, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(FEATURES)
    doc_freq[feature_counts["feature"].to_numpy()] = feature_counts[
        "documents"
    ].to_numpy()
    return (1 + np.log((1 + total) / (1 + doc_freq))).astype(np.float32)


def _fit_weights(
    train_df: DataFrame, idf: np.ndarray, classes: int, ftrl: Ftrl, passes: int
) -> np.ndarray:
    """Fit the weights. Each pass runs FTRL on every ``shard`` from the same state, then averages the results."""
    n_shards = train_df.select("shard").distinct().count()
    state = np.zeros((2, FEATURES, classes), np.float32)

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_state, idf = broadcast_state.value
        leader, squares = initial_state.copy()
        shard = shard.sort_by("draw")
        for batch in (
            shard[text_slice] for text_slice in iter_text_slices(shard["text"])
        ):
            features, values, bounds = _tf_idf(batch["text"], idf)
            for label, start, end in zip(
                batch["label"].to_pylist(), bounds, bounds[1:]
            ):
                indices = features[start:end]
                row_values = values[start:end]
                old_squares = squares[indices]
                weights = ftrl.weights(leader[indices], old_squares)
                error = _softmax(row_values @ weights)
                error[label] -= 1
                gradient = np.outer(row_values, error)
                squares[indices] = new_squares = old_squares + gradient * gradient
                leader[indices] += (
                    gradient
                    - (np.sqrt(new_squares) - np.sqrt(old_squares))
                    / ftrl.alpha
                    * weights
                )
        deltas = (np.stack([leader, squares]) - initial_state).reshape(2, -1)
        changed_idx = np.flatnonzero(deltas.any(axis=0))
        return pa.table(
            {
                "cell": changed_idx,
                "leader": deltas[0, changed_idx],
                "squares": deltas[1, changed_idx],
            }
        )

    for _ in range(passes):
        broadcast_state = train_df.sparkSession.sparkContext.broadcast((state, idf))
        updates = (
            train_df.repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, "cell long, leader float, squares float")
            .groupBy("cell")
            .agg(
                (F.sum("leader") / n_shards).alias("leader"),
                (F.sum("squares") / n_shards).alias("squares"),
            )
            .toArrow()
        )
        changed_idx, *mean_deltas = (column.to_numpy() for column in updates.columns)
        state.reshape(2, -1)[:, changed_idx] += mean_deltas
        broadcast_state.unpersist()
    return ftrl.weights(*state).T.copy()


def _fit_temperature(holdout_df: DataFrame, model: LanguageIdentifier) -> float:
    """Find the temperature that minimizes cross-entropy on held-out examples.

    Labels are smoothed as in Platt scaling. Otherwise a perfectly classified set would drive the temperature to zero.
    """
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(LanguageIdentifier(**broadcast_model.value).logits(texts)),
            pa.list_(pa.float64()),
        )

    scored = holdout_df.select(
        "label", compute_logits("text").alias("logits")
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = np.array(scored["logits"].to_pylist())
    epsilon = 1 / (len(scored) + 2)
    targets = np.eye(len(model.languages))[scored["label"].to_numpy()] * (
        1 - epsilon
    ) + epsilon / len(model.languages)

    def cross_entropy(temperature: float) -> float:
        return -(
            targets * np.log(np.maximum(_softmax(logits / temperature), 1e-300))
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=cross_entropy))


def train_language_identifier(
    docs: DataFrame,
    sample_per_language: int = 2000,
    passes: int = 2,
    ftrl: Ftrl = Ftrl(),
) -> LanguageIdentifier:
    """Train a classifier that predicts ``lang`` from ``text``.

    Rows with a null ``lang`` or no letters in their text are skipped. If no rows remain, the model always
    predicts ``und``. Rows are not deduplicated. ``doc_id`` is used only for sampling.

    Args:
        sample_per_language: Maximum number of documents per language used to fit the weights and temperature.
        passes: Number of training passes over the sample.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        make_valid_utf8("text").alias("text"),
        (xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"),
    )
    max_languages = MAX_STATE_BYTES // (8 * FEATURES)
    lang_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values, too many for a model that can be broadcast"
        )
    if not lang_counts:
        return LanguageIdentifier(
            (), np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32)
        )
    idf = _compute_idf(labelled_df, sum(lang_counts.values()))

    # Downsample each language to about the sample size before the window shuffles its rows into one partition.
    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    sample_rates = lit([sample_per_language / count for count in lang_counts.values()])
    n_shards = math.ceil(
        sum(min(count, sample_per_language) for count in lang_counts.values())
        / SHARD_DOCUMENTS
    )
    sample_df = (
        labelled_df.withColumn("label", label)
        .withColumn("draw", col("draw") / get(sample_rates, col("label")))
        .filter(col("draw") <= 1)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("rank") <= sample_per_language)
        .withColumn(
            "shard",
            (floor((col("rank") - 1) / CALIBRATION_EVERY) % n_shards).cast("int"),
        )
        .coalesce(n_shards)
        .checkpoint()
    )
    is_holdout = col("rank") % CALIBRATION_EVERY == 0
    weights = _fit_weights(
        sample_df.filter(~is_holdout), idf, len(lang_counts), ftrl, passes
    )
    model = LanguageIdentifier(tuple(lang_counts), idf, weights)
    return replace(
        model, temperature=_fit_temperature(sample_df.filter(is_holdout), model)
    )


def predicted_language(
    spark: SparkSession, model: LanguageIdentifier, text: Column
) -> Column:
    """Return a struct of the full text's most likely language (``lang_pred``) and its probability (``score``).

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that sorts first.
    The prediction depends only on the text, so duplicate rows get the same result and other columns are unaffected.
    """
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        identifier = LanguageIdentifier(**broadcast_model.value)
        labels = np.array([*identifier.languages, UNDETERMINED])
        pred_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if identifier.languages:
            has_letter = texts.is_valid().to_numpy(zero_copy_only=False)
            probabilities = _softmax(identifier.logits(texts.drop_null()))
            pred_idx[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels[pred_idx]), pa.array(scores)], ["lang_pred", "score"]
        )

    return predict(when(text.rlike(r"\p{L}"), make_valid_utf8(text)))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    is_holdout = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_language_identifier(docs.filter(~is_holdout))
    prediction = predicted_language(spark, model, col("text"))
    return docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
