"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

Classes are learned with the exchange algorithm (Kneser and Ney, 1993), which reassigns every training word based on
its own bigram counts. A move depends only on how often each class occurs next to the word, so no word-pair table is
built: in each pass, the corpus blocks compute these few counts per word, and the word's shard aggregates them.
Words and classes stay in distributed tables of any size, and the result does not depend on their partitioning.

An out-of-vocabulary (OOV) word is assigned the most common class among the words with the same suffix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, lit, max_by, struct

from ticketveil.llm.arrays import counts_to_bounds
from ticketveil.llm.token_blocks import (
    END_TOKEN,
    TokenizedCorpus,
    decode_word_counts,
    field,
    gather_from_shards,
    compress_integers,
    read_block_rows,
    scatter_to_blocks,
    unsqueezed,
    word_hashes,
)
from ticketveil.sources.storage import new_scratch_path, spread

# OOV words are classified by a suffix of this many bytes. Suffixes are hashed into a fixed-size broadcast table.
ENDING_BYTES = 3
ENDING_SLOTS = 1 << 18

# A word is frequent if it accounts for at least one in this many tokens, which also caps the number of frequent words.
FREQUENT_WORD_RATIO = 1024

MAX_CLASSES = 1024

# Number of context counts evaluated per batch.
_STEP_CELLS = 1 << 18

# A word's *unit* is its class or, for a frequent word, the number of classes plus its rank.
_UNITS_SCHEMA = "block long, shard long, units binary"
_CONTEXTS_SCHEMA = f"{_UNITS_SCHEMA}, gaps binary, counts binary"
_RESPONSES_SCHEMA = "block long, shard long, counts binary, classes binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained class-based bigram model. Class 0 is reserved for the end token.

    Attributes:
        vocabulary: Each training ``word``, as bytes, with its ``count`` and ``word_class``.
        n_tokens, n_words: The number of training tokens and the vocabulary size.
        ending_classes: The OOV class for each suffix hash slot. Unused slots default to the class with the most words.
        log_transitions: Base-10 log transition probabilities, from the row's class to the column's.
        class_totals: Per class, the sum of the smoothed counts of its words and of one OOV word.
        smoothing: The additive smoothing constant applied to every count.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    ending_classes: np.ndarray
    log_transitions: np.ndarray
    class_totals: np.ndarray
    smoothing: float


def ending_slots(words: pa.Array) -> np.ndarray:
    """Return the hash slot of each word's suffix."""
    return (word_hashes(pc.binary_slice(words, -ENDING_BYTES)) % ENDING_SLOTS).astype(
        np.int64
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _log_likelihood(pairs: np.ndarray) -> float:
    """Compute the part of the bigram log likelihood that depends on the class bigram counts."""
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum()


def _likelihood_gains(
    pairs: np.ndarray,
    old_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log likelihood gain of adding each word to each class, after removing only that word from its class.

    Args:
        pairs: The class bigram counts.
        old_classes: The current class of each word.
        next_counts, prev_counts: Per word and class, how often another word of that class follows or precedes it.
        self_loops: How often each word follows itself.
    """
    word_ids = np.arange(len(old_classes))
    counts = next_counts.sum(axis=1) + self_loops
    is_old_class = old_classes[:, None] == np.arange(len(pairs))
    intra_class = next_counts + prev_counts + self_loops[:, None]
    diagonal = pairs.diagonal() - is_old_class * intra_class
    totals = pairs.sum(axis=1) - is_old_class * counts[:, None]
    gains = _x_log_x(diagonal + intra_class) - _x_log_x(diagonal)
    gains -= 2 * (_x_log_x(totals + counts[:, None]) - _x_log_x(totals))
    for context, opposite_context, matrix in (
        (next_counts, prev_counts, pairs.T.copy()),
        (prev_counts, next_counts, pairs),
    ):
        word_idx, class_idx = np.nonzero(context)
        cells = np.arange(len(word_idx))
        added_counts = context[word_idx, class_idx]
        base_counts = matrix[class_idx]
        base_counts[cells, old_classes[word_idx]] -= added_counts
        in_same_class = class_idx == old_classes[word_idx]
        base_counts[in_same_class] -= opposite_context[word_idx[in_same_class]]
        deltas = _x_log_x(base_counts + added_counts[:, None]) - _x_log_x(base_counts)
        deltas[cells, class_idx] = 0
        gains += np.add.reduceat(deltas, np.searchsorted(word_idx, word_ids))
    return gains


def _best_classes(
    pairs: np.ndarray, old_classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return each word's new class. ``contexts`` holds its next-class, previous-class and self-loop counts.

    With many classes, one will fit a rare word's few contexts by chance, and this overfitting hurts the scores of new
    texts. A move must therefore raise the bigram likelihood by a factor greater than the number of classes.
    """
    word_ids = np.arange(len(old_classes))
    gains = _likelihood_gains(
        pairs, old_classes, *np.hsplit(contexts[:, :-1], 2), contexts[:, -1]
    )
    best = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[word_ids, best] > gains[word_ids, old_classes] + math.log(len(pairs)),
        best,
        old_classes,
    )


def _may_move(
    pairs: np.ndarray, old_classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return a prefilter mask: true for every word that :func:`_best_classes` would move, and false for most others.

    The function x log x lies above its tangent at x, by at most d^2 / x after a change d. This bounds a move's gain
    with two matrix products and avoids per-word logarithms. Empty cells use x = 1/2.
    """
    clipped_pairs = np.maximum(pairs, 0.5)
    log_totals = np.log(np.maximum(pairs.sum(axis=1), 1 / math.e))
    cell_counts = np.vstack([clipped_pairs.T, clipped_pairs, clipped_pairs.diagonal()])
    linear_gains = contexts @ np.log(cell_counts) - np.outer(
        contexts.sum(axis=1) + contexts[:, -1], log_totals
    )
    # A cell may get counts from both sides of the word and its self-loops, and (a + b + c)^2 <= 3 (a^2 + b^2 + c^2).
    error_bounds = contexts**2 @ (3 / cell_counts)
    word_ids = np.arange(len(old_classes))
    min_stay_gains = (linear_gains - error_bounds)[word_ids, old_classes]
    max_move_gains = linear_gains + error_bounds
    max_move_gains[word_ids, old_classes] = -np.inf
    return max_move_gains[:, 1:].max(axis=1) > min_stay_gains + math.log(len(pairs))


def _reassign_frequent_words(
    bigrams: np.ndarray, class_of: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign frequent words sequentially using unit ``bigrams``. Return the unit classes and class bigram counts."""
    class_of, one_hot = class_of.copy(), np.eye(n_classes)
    pairs = one_hot[class_of].T @ bigrams @ one_hot[class_of]
    for unit in range(n_classes + 1, len(class_of)):
        old_class, self_loops = class_of[unit], bigrams[unit, unit]
        next_counts, prev_counts = (
            np.bincount(class_of, matrix[unit]) - self_loops * one_hot[old_class]
            for matrix in (bigrams, bigrams.T)
        )
        class_of[unit] = _best_classes(
            pairs,
            np.array([old_class]),
            np.hstack([next_counts, prev_counts, self_loops])[None],
        )[0]
        delta = one_hot[class_of[unit]] - one_hot[old_class]
        pairs += (
            np.outer(delta, next_counts)
            + np.outer(prev_counts, delta)
            + np.diag(self_loops * delta)
        )
    return class_of, pairs


def _training_tokens(block: pa.Table) -> np.ndarray:
    """Return a block's training tokens as one cyclic sequence, where each text's end token precedes the next text."""
    texts = read_block_rows(block)
    return unsqueezed(block["tokens"][0])[
        np.repeat(texts["counted"], texts["n_tokens"])
    ]


def _count_unit_bigrams(n_units: int, block: pa.Table, inbox: pa.Table) -> pa.Table:
    units = (
        gather_from_shards(inbox, "units")[0]
        .astype(np.uint16)
        .take(_training_tokens(block))
    )
    counts = np.bincount(units * np.int32(n_units) + np.roll(units, -1))
    return pa.table({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _count_contexts(
    class_of: np.ndarray, n_classes: int, block: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Append to each shard's message the sparse contexts of its words, as delta-encoded cell indices and counts."""
    (units, bounds), tokens, width = (
        gather_from_shards(inbox, "units"),
        _training_tokens(block),
        2 * n_classes + 1,
    )
    cell_dtype = np.min_scalar_type(max(len(units) * width, 1 << 16))
    classes = class_of[units].astype(np.uint16).take(tokens)
    row_offsets = tokens.astype(cell_dtype) * cell_dtype.type(width)
    is_self_loop = tokens == np.roll(tokens, -1)
    is_rare = (units < n_classes).take(tokens)
    next_cells = (
        row_offsets + np.where(is_self_loop, width - 1, np.roll(classes, -1))
    )[is_rare]
    prev_cells = (row_offsets + (n_classes + np.roll(classes, 1)))[
        is_rare & ~np.roll(is_self_loop, 1)
    ]
    cells, counts = np.unique(
        np.concatenate([next_cells, prev_cells]), return_counts=True
    )

    shard_ranges = list(
        zip(
            bounds * width,
            pairwise(np.searchsorted(cells, (bounds * width).astype(cell_dtype))),
        )
    )
    gaps = [
        compress_integers(np.diff(cells[start:end], prepend=offset))
        for offset, (start, end) in shard_ranges
    ]
    counts = [compress_integers(counts[start:end]) for _, (start, end) in shard_ranges]
    return inbox.append_column("gaps", [gaps]).append_column("counts", [counts])


def _get_shard_units(shard: pa.Table, inbox: pa.Table) -> np.ndarray:
    """Reconstruct the units of a shard's words from its messages to all blocks."""
    word_ids = field(shard, "places")
    units = np.zeros(word_ids.max() + 1, np.int64)
    units[word_ids] = np.concatenate(
        list(map(unsqueezed, inbox.sort_by("block")["units"]))
    )
    return units


def _reassign_rare_words(
    pairs: np.ndarray, turn: int, n_turns: int, shard: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Reassign a shard's rare words in hash bucket ``turn`` simultaneously, all against the same ``pairs`` counts."""
    units = _get_shard_units(shard, inbox)
    word_ids = field(shard, "places")
    width = 2 * len(pairs) + 1
    contexts = np.zeros(
        (len(units), width), np.min_scalar_type(field(shard, "counts").max())
    )
    inbox = inbox.sort_by("block")
    for offset, gaps, counts in zip(
        counts_to_bounds(field(shard, "sizes")), inbox["gaps"], inbox["counts"]
    ):
        rows, columns = np.divmod(np.cumsum(unsqueezed(gaps), dtype=np.int64), width)
        contexts.reshape(-1)[word_ids[offset + rows] * width + columns] += unsqueezed(
            counts
        )

    in_bucket = (
        word_hashes(decode_word_counts(shard)[0]) % n_turns == turn
        if n_turns > 1
        else True
    )
    eligible_ids = np.flatnonzero(contexts.any(axis=1) & in_bucket)
    batch_size = max(1, _STEP_CELLS // width)
    for batch_ids in (
        eligible_ids[start : start + batch_size]
        for start in range(0, len(eligible_ids), batch_size)
    ):
        if len(
            candidate_ids := batch_ids[
                _may_move(pairs, units[batch_ids], contexts[batch_ids].astype(float))
            ]
        ):
            units[candidate_ids] = _best_classes(
                pairs, units[candidate_ids], contexts[candidate_ids].astype(float)
            )
    return scatter_to_blocks(shard, units=units)


def _select_frequent_words(corpus: TokenizedCorpus, min_words: int) -> list[bytes]:
    """Return the end token, then the frequent words (at least the top ``min_words``) by descending count, then bytes."""

    def get_top_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in (
            decode_word_counts(batch[row : row + 1])
            for batch in batches
            for row in range(len(batch))
        ):
            table = pa.record_batch({"word": words.cast(pa.binary()), "count": counts})
            yield pa.record_batch([[None], [counts.sum()]], schema=table.schema)
            table = table.filter(pc.not_equal(words, END_TOKEN))
            sort_keys = [("count", "descending"), ("word", "ascending")]
            yield (
                table.take(pc.select_k_unstable(table, FREQUENT_WORD_RATIO, sort_keys))
                if len(table)
                else table
            )

    # The row with a null word holds the total token count.
    top_words = corpus.shards.select("letters", "lengths", "counts").mapInArrow(
        get_top_words, "word binary, count long"
    )
    totals = (
        top_words.filter(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    ranked = totals.orderBy(desc("count"), "word").take(1 + FREQUENT_WORD_RATIO)
    n_frequent = max(
        min_words,
        sum(count * FREQUENT_WORD_RATIO >= ranked[0][1] for _, count in ranked[1:]),
    )
    return [END_TOKEN, *(bytes(word) for word, _ in ranked[1 : 1 + n_frequent])]


def exchange_classes(
    corpus: TokenizedCorpus, n_classes: int, passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Move each word to the class that most improves the bigram likelihood, ``passes`` times or until convergence.

    Initially, frequent words are assigned to classes round-robin and all other words share the last class. Class 0 is
    reserved for the end token. Ties in gain go to the lowest class index.

    Moving a frequent word changes the class bigram counts substantially, so frequent words are reassigned sequentially.
    Rare words have little effect on the counts and are reassigned simultaneously. If their combined moves lower the
    likelihood, they are rolled back, and subsequent passes update one hash bucket of words at a time.

    Returns:
        Each training ``word`` with its ``count``, ``word_class`` and ``ending`` slot, and the class bigram counts.
    """
    frequent_words = pa.array(
        _select_frequent_words(corpus, n_classes - 2), pa.large_binary()
    )
    class_of = np.concatenate(
        [
            np.arange(n_classes),
            [0],
            1 + np.arange(len(frequent_words) - 1) % (n_classes - 1),
        ]
    )
    n_units = len(class_of)
    one_hot = np.eye(n_classes)

    def init_units(shard: pa.Table) -> pa.Table:
        ranks = (
            pc.index_in(decode_word_counts(shard)[0], frequent_words)
            .fill_null(-1)
            .to_numpy()
        )
        return scatter_to_blocks(shard, units=n_classes + ranks)

    proposed = corpus.shards.groupBy("shard").applyInArrow(init_units, _UNITS_SCHEMA)
    likelihood = -math.inf
    n_turns = 1
    for pass_idx in range(passes + 1):
        proposed = proposed.checkpoint()
        block_counts = corpus.at_blocks(
            proposed, partial(_count_unit_bigrams, n_units), "cell long, count long"
        )
        cells, counts = (
            column.to_numpy()
            for column in block_counts.groupBy("cell").sum("count").toArrow().columns
        )
        proposed_bigrams = np.bincount(cells, counts, n_units**2).reshape(
            n_units, n_units
        )
        proposed_likelihood = _log_likelihood(
            one_hot[class_of].T @ proposed_bigrams @ one_hot[class_of]
        )
        rare_words_converged = n_turns == 1 and proposed_likelihood == likelihood
        if proposed_likelihood >= likelihood:
            accepted = proposed
            bigrams = proposed_bigrams
            n_turns = max(1, n_turns // 2)
        else:
            n_turns *= 2
        class_of, pairs = _reassign_frequent_words(bigrams, class_of, n_classes)
        if rare_words_converged and _log_likelihood(pairs) == likelihood:
            break
        likelihood = _log_likelihood(pairs)
        contexts = corpus.at_blocks(
            accepted, partial(_count_contexts, class_of, n_classes), _CONTEXTS_SCHEMA
        )
        proposed = corpus.at_shards(
            contexts,
            partial(_reassign_rare_words, pairs, pass_idx % n_turns, n_turns),
            _UNITS_SCHEMA,
        )

    def build_vocabulary(shard: pa.Table, inbox: pa.Table) -> pa.Table:
        (words, counts), classes = (
            decode_word_counts(shard),
            class_of[_get_shard_units(shard, inbox)],
        )
        columns = {
            "word": words.cast(pa.binary()),
            "count": counts,
            "word_class": classes,
        }
        return pa.table(columns | {"ending": ending_slots(words)}).filter(counts > 0)

    return (
        corpus.at_shards(
            accepted,
            build_vocabulary,
            "word binary, count long, word_class long, ending long",
        ),
        pairs,
    )


def train_class_bigrams(
    docs: DataFrame | TokenizedCorpus,
    n_classes: int = 32,
    passes: int = 8,
    smoothing: float = 0.5,
) -> ClassBigramModel:
    """Train a model on the ``text`` column, or on the ``counted`` rows of a corpus, clustering the full vocabulary.

    Words are split on ASCII whitespace, and A-Z are lowercased. A null or blank text contributes only the end token,
    and duplicate rows are counted each time. With empty input, all classes are equally likely.
    """
    if not 2 <= n_classes <= MAX_CLASSES or smoothing <= 0:
        raise ValueError(
            f"there must be 2 to {MAX_CLASSES} classes, and smoothing must be positive"
        )
    corpus = docs if isinstance(docs, TokenizedCorpus) else TokenizedCorpus(docs)
    word_classes, pairs = exchange_classes(corpus, n_classes, passes)
    vocabulary_path = new_scratch_path(word_classes.sparkSession, "vocabulary")
    word_classes.write.parquet(vocabulary_path)
    vocabulary = word_classes.sparkSession.read.schema(word_classes.schema).parquet(
        vocabulary_path
    )

    class_counts = vocabulary.groupBy("word_class").count().toArrow()
    class_sizes = np.bincount(
        class_counts["word_class"].to_numpy(),
        class_counts["count"].to_numpy(),
        n_classes,
    )
    counts_by_ending = (
        vocabulary.groupBy("ending", "word_class").count().groupBy("ending")
    )
    endings, top_classes = (
        counts_by_ending.agg(max_by("word_class", struct("count", "word_class")))
        .toArrow()
        .columns
    )
    ending_classes = np.full(ENDING_SLOTS, 1 + class_sizes[1:].argmax(), np.uint16)
    ending_classes[endings.to_numpy()] = top_classes.to_numpy()
    return ClassBigramModel(
        vocabulary=vocabulary.drop("ending"),
        n_tokens=int(pairs.sum()),
        n_words=int(class_sizes.sum()),
        ending_classes=ending_classes,
        log_transitions=np.log10(
            (pairs + smoothing) / (pairs + smoothing).sum(axis=1, keepdims=True)
        ),
        class_totals=pairs.sum(axis=0) + smoothing * (class_sizes + 1),
        smoothing=smoothing,
    )


def score_texts(
    docs: DataFrame | TokenizedCorpus, model: ClassBigramModel
) -> DataFrame:
    """Compute the base-10 log probability of each text, including its end token.

    Each block looks up each of its distinct words once, so no word becomes a hot key and no text is shuffled.

    Every input row produces one output row, including duplicates and rows with a null ``doc_id``. A null or blank text
    consists of only the end token. Columns other than ``doc_id`` and ``text`` are ignored, and empty input stays empty.

    Returns:
        ``doc_id``; ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``base_score``, a unigram baseline
        from the same counts; the model's ``score``; and its per-token ``perplexity``.
    """
    corpus = docs if isinstance(docs, TokenizedCorpus) else TokenizedCorpus(docs)
    ending_classes = model.ending_classes
    smoothing = model.smoothing
    log_contexts = model.log_transitions - np.log10(model.class_totals)
    log_unigram_total = math.log10(model.n_tokens + smoothing * (model.n_words + 1))

    def look_up_words(shard: pa.Table, vocab: pa.Table) -> pa.Table:
        words = decode_word_counts(shard)[0]
        entries = vocab.select(["count", "word_class"]).take(
            pc.index_in(words, vocab["word"].cast(words.type))
        )
        counts, classes = (column.fill_null(0).to_numpy() for column in entries.columns)
        return scatter_to_blocks(
            shard,
            counts=counts,
            classes=np.where(counts, classes, ending_classes[ending_slots(words)]),
        )

    def score_block(block: pa.Table, inbox: pa.Table) -> pa.Table:
        texts = read_block_rows(block)
        tokens = unsqueezed(block["tokens"][0])
        counts, class_of = (
            gather_from_shards(inbox, name)[0] for name in ("counts", "classes")
        )
        n_tokens = texts["n_tokens"].to_numpy().astype(np.int64)
        classes = class_of.astype(np.uint16)[tokens]
        text_starts = counts_to_bounds(n_tokens)[:-1]
        log_count_sums = np.add.reduceat(
            np.log10(counts + smoothing)[tokens], text_starts
        )
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(
                    (counts > 0)[tokens], text_starts, dtype=np.int64
                ),
                "base_score": log_count_sums - n_tokens * log_unigram_total,
                "score": log_count_sums
                + np.add.reduceat(
                    log_contexts[np.roll(classes, 1), classes], text_starts
                ),
            }
        )

    responses = corpus.at_shards(
        corpus.addressed(model.vocabulary), look_up_words, _RESPONSES_SCHEMA
    )
    scores = corpus.at_blocks(responses, score_block, _SCORES_SCHEMA)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on an 80% split of the documents and score all of them."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    corpus = TokenizedCorpus(
        spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id"),
        counted=~held_out,
    )
    model = train_class_bigrams(corpus)
    return score_texts(corpus, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
