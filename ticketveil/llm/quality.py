"""Document quality scoring with unsupervised rules and a supervised classifier.

The rules reject short and repetitive documents, and those that are statistical outliers for their
language and source. The classifier labels each line as good or bad with a linear-chain conditional random field (CRF).
"""

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    crc32,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    percentile,
    posexplode,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ticketveil.functions.skew import join_skewed
from ticketveil.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_bounds,
    hash_ranges,
    mix64,
    pack,
    positions_in_runs,
    iter_text_slices,
    unpack,
)
from ticketveil.sources.storage import ensure_checkpoint_dir, spread

# Byte categories to count. Any other byte is a control character.
BYTE_KINDS = {
    "space": b" \t\n\v\f\r",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>",
    "punctuation": b".,;:'\"-()",
    "mark": b"!?+/=@[\\]^_`{}~",
    "foreign": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}
KIND_OF_BYTE = np.array(
    [
        next(
            (
                kind
                for kind, members in enumerate(BYTE_KINDS.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

COUNT_FIELDS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_upper", "n_letters", "n_punctuation"),
)

# Smallest meaningful difference for each transformed statistic. Its square is added to the variance.
# For the first three, this is a small ridge term relative to the fitted variance. The others are exactly 0 in most
# prose, so without it the covariance would be singular and one digit or duplicate line would give an infinite distance.
RESOLUTIONS = {
    "word_length": 0.004,
    "punctuation": 0.002,
    "capitals": 0.002,
    "symbols": 0.03,
    "other_signs": 0.1,
    "repeated_words": 0.15,
    "repeated_lines": 0.2,
}
DIMENSIONS = len(RESOLUTIONS)
PAIRS = list(combinations_with_replacement(range(DIMENSIONS), 2))

# Statistics are quantized to this many steps per resolution, so their sums are exact regardless of aggregation order.
STEPS = 4
RIDGE = STEPS**2 * np.eye(DIMENSIONS)

# After the concentration steps, the estimate is refitted on the vectors within this distance quantile.
REWEIGHTING_QUANTILE = 0.975

# Documents are ranked by distance in log-scale bins ("shells"), each about 6% wider than the previous one.
SHELLS_PER_E = 16

# Maximum number of estimates to broadcast, at about 400 bytes each.
MAX_BROADCAST_ESTIMATES = 50_000

ESTIMATE_SCHEMA = "peers long, centre array<double>, precision array<double>"


class _Lines(Words):
    """A batch of tokenized texts, with statistics for each line that contains a word.

    Attributes:
        hashes: The hash of each word.
        line_owner, line_number: Each line's text index, and its zero-based position among all lines of that text.
        first_word, line_words: The index of each line's first word, and the line's word count.
        kinds: Per-line counts for each byte category.
        chars: The number of code points in each line's words.
        is_repeat: Whether each line duplicates an earlier line of the same text.
    """

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.hashes = hash_ranges(self.data, self.starts, self.ends)
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.append(0, ends[:-1] + 1)
        n_kinds = len(BYTE_KINDS) + 1
        bin_indices = (
            np.repeat(np.arange(len(ends)) * n_kinds, ends + 1 - starts)
            + KIND_OF_BYTE[self.data]
        )
        kind_counts = np.bincount(bin_indices, minlength=len(ends) * n_kinds).reshape(
            -1, n_kinds
        )
        first_word = np.searchsorted(self.starts, starts)
        word_counts = np.diff(first_word, append=len(self.starts))

        nonblank = np.flatnonzero(word_counts)
        self.first_word = first_word[nonblank]
        self.line_words = word_counts[nonblank]
        self.line_owner = self.owner[self.first_word]
        self.line_number = (
            nonblank - np.searchsorted(starts, self.bounds)[self.line_owner]
        )
        self.kinds = dict(zip(BYTE_KINDS, kind_counts[nonblank, 1:].T))
        self.chars = (
            kind_counts[nonblank].sum(axis=1)
            - self.kinds["space"]
            - self.kinds["continuation"]
        )
        keys = hash_ranges(self.data, starts[nonblank], ends[nonblank]) + mix64(
            self.line_owner.view(np.uint64)
        )
        self.is_repeat = np.ones(len(nonblank), bool)
        self.is_repeat[np.unique(keys, return_index=True)[1]] = False


def _count_statistics(column: pa.Array) -> pa.Array:
    """Return a struct of ``COUNT_FIELDS`` for each text."""
    chunks = []
    for texts in (column[part] for part in iter_text_slices(column)):
        lines = _Lines(texts)
        hashes, text_ids = lines.hashes, lines.owner
        trigrams = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        keys = (
            mix64(hashes[:-2] + text_ids[:-2].view(np.uint64))
            + hashes[1:-1] * GOLDEN_RATIO_64
            + hashes[2:]
        )[trigrams]
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        in_repeated_trigram = np.zeros(len(text_ids), bool)
        in_repeated_trigram[
            trigrams[order[np.append(duplicates, duplicates + 1)], None] + np.arange(3)
        ] = True

        per_line = {
            "word_chars": lines.chars,
            "n_symbols": lines.kinds["symbol"],
            "n_dup_lines": lines.is_repeat,
            "n_lines": None,
            "n_upper": lines.kinds["upper"],
            "n_letters": lines.kinds["lower"]
            + lines.kinds["upper"]
            + lines.kinds["foreign"],
            "n_punctuation": lines.kinds["punctuation"],
        }
        counts = {
            name: np.bincount(lines.line_owner, values, len(texts))
            for name, values in per_line.items()
        }
        counts |= {
            "n_words": lines.counts,
            "n_repeat_words": np.bincount(
                text_ids[in_repeated_trigram], minlength=len(texts)
            ),
        }
        chunks.append(
            pa.StructArray.from_arrays(
                [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
            )
        )
    return pa.concat_arrays(chunks)


def _statistic_vector() -> Column:
    """Build a document's vector of statistics, transformed to be closer to normal and then quantized."""
    chars = greatest("word_chars", lit(1))
    transformed = {
        "word_length": log(chars / col("n_words")),
        "symbols": sqrt(col("n_symbols") / chars),
        "punctuation": sqrt(col("n_punctuation") / chars),
        "other_signs": sqrt(
            1 - (col("n_letters") + col("n_symbols") + col("n_punctuation")) / chars
        ),
        "capitals": sqrt(col("n_upper") / chars),
        "repeated_words": sqrt(col("n_repeat_words") / col("n_words")),
        # Duplicates per distinct line are unbounded, so this statistic alone can make a text an outlier.
        "repeated_lines": sqrt(
            col("n_dup_lines") / (col("n_lines") - col("n_dup_lines"))
        ),
    }
    return array(
        *(
            rint(transformed[name] * STEPS / resolution)
            for name, resolution in RESOLUTIONS.items()
        )
    )


def _with_distances(
    vectors: DataFrame, estimates: DataFrame, n_estimates: int
) -> DataFrame:
    """Join each ``vector`` to its group's estimate on ``peers`` and add the squared Mahalanobis distance."""
    if n_estimates <= MAX_BROADCAST_ESTIMATES:
        joined = vectors.join(broadcast(estimates), "peers", "left")
    else:
        joined = join_skewed(vectors, estimates, "peers", "left", payload=["row"])
    deviations = [
        col("vector")[axis] - col("centre")[axis] for axis in range(DIMENSIONS)
    ]
    terms = (
        col("precision")[i] * deviations[row] * deviations[column]
        for i, (row, column) in enumerate(PAIRS)
    )
    return joined.withColumn("squared_distance", sum(terms))


def _chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + k for k in range(500))
    return sum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _chi_square_quantile(probability: float) -> float:
    """Return the squared distance within which a normally distributed vector falls with the given probability."""
    return (
        bisect(
            range(1, 200_000),
            probability,
            key=lambda milli: _chi_square_cdf(milli / 1000, DIMENSIONS),
        )
        / 1000
    )


def _moment_sums() -> Column:
    axes = [col("vector")[axis] for axis in range(DIMENSIONS)]
    return array(
        *map(F.sum, axes), *(F.sum(axes[row] * axes[column]) for row, column in PAIRS)
    )


def _centre_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (rows, columns), second_moments = np.transpose(PAIRS), np.zeros(
        (DIMENSIONS, DIMENSIONS)
    )
    second_moments[rows, columns] = second_moments[columns, rows] = moments[DIMENSIONS:]
    return moments[:DIMENSIONS], second_moments - np.outer(
        moments[:DIMENSIONS], moments[:DIMENSIONS]
    )


def _precision(covariance: np.ndarray) -> np.ndarray:
    """Return the regularized precision matrix as one squared-distance coefficient per entry of ``PAIRS``."""
    rows, columns = np.transpose(PAIRS)
    return np.linalg.inv(covariance + RIDGE)[rows, columns] * np.where(
        rows == columns, 1, 2
    )


def _estimate_mcd(vectors: DataFrame, support: float, max_steps: int) -> DataFrame:
    """Fit minimum covariance determinant (MCD) estimates for all ``peers`` groups at once, without sampling.

    Estimates are initialized from each statistic's median and interquartile range. Each concentration step (Rousseeuw
    and Van Driessen, 1999) then takes the mean and covariance of the nearest ``support`` fraction of the vectors,
    which lowers the determinant. Vectors are pre-aggregated by distance bin before any shuffle, so a group of
    any size reduces to a few dozen rows. The boundary bin is weighted by the fraction needed to reach ``support``.
    """

    def run_concentration_step(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("shell")
        counts = bins["count"].to_numpy()
        weights = np.clip(
            (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
        )
        moments = (
            weights
            @ pc.list_flatten(bins["moments"]).to_numpy().reshape(len(counts), -1)
            / (weights @ counts)
        )
        centre, covariance = _centre_and_covariance(moments)
        log_determinant = np.linalg.slogdet(covariance + RIDGE).logabsdet
        estimate = {
            "peers": bins["peers"][0].as_py(),
            "centre": centre,
            "precision": _precision(covariance),
            "size": counts.sum(),
            "moments": moments * counts.sum(),
            "log_determinant": log_determinant,
            "gain": bins["before"][0].as_py() - log_determinant,
        }
        return pa.Table.from_pylist([estimate])

    schema = f"{ESTIMATE_SCHEMA}, size long, moments array<double>, log_determinant double, gain double"
    quartiles = [col("axes.quartiles")[axis] for axis in range(DIMENSIONS)]
    scales = [
        (quartile[2] - quartile[0]) / (2 * NormalDist().inv_cdf(0.75))
        for quartile in quartiles
    ]
    diagonal = [
        1 / (scales[row] ** 2 + STEPS**2) if row == column else lit(0.0)
        for row, column in PAIRS
    ]
    estimates = (
        vectors.select("peers", posexplode("vector").alias("axis", "value"))
        .groupBy("peers", "axis", "value")
        .count()
        .groupBy("peers", "axis")
        .agg(percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles"))
        .groupBy("peers")
        .agg(array_sort(collect_list(struct("axis", "quartiles"))).alias("axes"))
        .select(
            "peers",
            array(*(quartile[1] for quartile in quartiles)).alias("centre"),
            array(*diagonal).alias("precision"),
            lit(math.inf).alias("log_determinant"),
        )
        .checkpoint()
    )
    n_estimates = estimates.count()
    moments = _moment_sums()
    for _ in range(max_steps):
        estimates = (
            _with_distances(vectors, estimates, n_estimates)
            .groupBy(
                "peers", floor(SHELLS_PER_E * log1p("squared_distance")).alias("shell")
            )
            .agg(
                count("*").alias("count"),
                moments.alias("moments"),
                F.max("log_determinant").alias("before"),
            )
            .groupBy("peers")
            .applyInArrow(run_concentration_step, schema)
            .checkpoint()
        )
        # Stop once every improvement is within the sampling error of the log determinant.
        if not estimates.filter(col("gain") > sqrt(DIMENSIONS / col("size"))).count():
            break
    return estimates


def _shrinkage_estimates(
    hierarchy: DataFrame, group_stats: DataFrame, fraction: float, shrinkage_size: int
) -> DataFrame:
    """Compute each group's estimate from its own and its ancestors' ``size`` and ``moments``.

    The moments cover only the nearest ``fraction`` of the vectors, which understates the variance, so covariances are
    scaled to be consistent for a normal sample. The smaller a source is, the more its estimate is then shrunk
    towards its language's estimate, which is in turn shrunk towards the global one.
    """
    consistency_factor = fraction / _chi_square_cdf(
        _chi_square_quantile(fraction), DIMENSIONS + 2
    )

    def shrink_estimate(levels: pa.Table) -> pa.Table:
        groups = levels.sort_by([("level", "descending")]).to_pylist()
        centre = 0.0
        covariance = 0.0
        for group in groups:
            group_centre, group_covariance = _centre_and_covariance(
                np.array(group["moments"]) / group["size"]
            )
            weight = (
                1.0
                if group is groups[0]
                else 1 / (1 + (shrinkage_size / group["size"]) ** 2)
            )
            centre = centre + weight * (group_centre - centre)
            scatter = consistency_factor * group_covariance + np.outer(
                group_centre - centre, group_centre - centre
            )
            covariance = covariance + weight * (scatter - covariance)
        # The estimate is uninformative with no more texts than dimensions, and unreliable with only a few more.
        reliability = max(groups[0]["size"] - DIMENSIONS, 0) / (
            groups[0]["size"] + shrinkage_size
        )
        return pa.table(
            {
                "peers": levels["own"][:1],
                "centre": [centre],
                "precision": [reliability * _precision(covariance)],
            }
        )

    joined = join_skewed(
        hierarchy, group_stats.select("peers", "size", "moments"), "peers"
    )
    return (
        joined.groupBy("own")
        .applyInArrow(shrink_estimate, ESTIMATE_SCHEMA)
        .checkpoint()
    )


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-7,
    support: float = 0.75,
    shrinkage_size: int = 30,
    max_steps: int = 20,
    with_rows: bool = False,
) -> DataFrame:
    """Flag documents that are short, repetitive, or outliers for their language and source.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them belong to trigrams repeated within it. The rest are compared with a
    robust estimate for their peer group, which tolerates contamination of up to ``1 - support``. Texts are
    deduplicated before fitting, so duplicates cannot bias the estimate. A peer group consists of the documents with
    the same ``lang`` and ``source``, and has no minimum size.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``. A null text has no
    words. A null ``lang`` or ``source`` is grouped like any other value. A document exactly at a threshold is kept.
    Texts are never truncated, other columns do not affect the result, and empty input produces empty output.

    Args:
        false_positive_rate: The fraction of a normal sample that lies beyond the distance threshold. The default is
            small because short texts vary more than a normal distribution predicts.
        shrinkage_size: The group size at which a group's own estimate and its language's have equal weight.
        with_rows: Also return each input row as the struct ``row``. This reads the texts and computes their
            statistics a second time, but lets callers filter them without a shuffle join to the results.

    Returns:
        ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
        ``kept``, and the Mahalanobis ``distance``, which is null if it was not computed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # xxhash64 skips nulls, so add a null flag to keep a null source's key from colliding with its language's key.
    lang, source = (struct(col(name).isNull(), name) for name in ("lang", "source"))
    group_keys = array(xxhash64(lang, source), xxhash64(lang), lit(0).cast("long"))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    count_udf = arrow_udf(
        _count_statistics, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    ).asNondeterministic()
    stats_with_rows = (
        docs.select(
            struct("*").alias("row"),
            col("doc_id").cast("long"),
            group_keys.alias("groups"),
            xxhash64("text").alias("digest"),
            count_udf("text").alias("counts"),
        )
        .select("row", "doc_id", "groups", "digest", "counts.*")
        .withColumn("base_failed", (col("n_words") < max(min_words, 1)) | is_repetitive)
        .withColumn("vector", when(~col("base_failed"), _statistic_vector()))
    )
    stats = stats_with_rows.drop("row").checkpoint()
    passed = stats.filter(~col("base_failed"))
    deduplicated = (
        passed.select("groups", "digest", "vector")
        .distinct()
        .drop("digest")
        .checkpoint()
    )
    vectors = deduplicated.select(explode("groups").alias("peers"), "vector")
    group_paths = explode(
        array(*(F.slice("groups", level, 3) for level in (1, 2, 3)))
    ).alias("lineage")
    group_paths = deduplicated.select(group_paths).distinct().checkpoint()
    hierarchy = group_paths.select(
        col("lineage")[0].alias("own"), posexplode("lineage").alias("level", "peers")
    )
    n_groups = group_paths.count()

    raw_estimates = _shrinkage_estimates(
        hierarchy, _estimate_mcd(vectors, support, max_steps), support, shrinkage_size
    )
    inlier_stats = (
        _with_distances(vectors, raw_estimates, n_groups)
        .filter(col("squared_distance") <= _chi_square_quantile(REWEIGHTING_QUANTILE))
        .groupBy("peers")
        .agg(count("*").alias("size"), _moment_sums().alias("moments"))
    )
    reweighted_estimates = _shrinkage_estimates(
        hierarchy, inlier_stats, REWEIGHTING_QUANTILE, shrinkage_size
    )
    is_inlier = zeroifnull("squared_distance") <= _chi_square_quantile(
        1 - false_positive_rate
    )
    to_score, passthrough_columns = (
        (stats_with_rows, ["row"]) if with_rows else (stats, [])
    )
    return (
        _with_distances(
            to_score.withColumn("peers", col("groups")[0]),
            reweighted_estimates,
            n_groups,
        )
        .withColumns(
            {
                "kept": ~col("base_failed") & is_inlier,
                "distance": sqrt(F.abs("squared_distance")),
            }
        )
        .select(
            "doc_id",
            *COUNT_FIELDS[:5],
            "base_failed",
            "kept",
            "distance",
            *passthrough_columns,
        )
    )


def check_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return apply_quality_rules(
        spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    )


def _line_features(lines: _Lines) -> np.ndarray:
    """Build one row per line with its features, those of the previous and next lines, and first/last-line flags."""
    n_lines = len(lines.chars)
    chars = np.maximum(lines.chars, 1)
    word_counts = lines.line_words
    line_ids = np.repeat(np.arange(n_lines), word_counts)
    word_keys = np.sort(line_ids << 32 | (lines.hashes >> 32).view(np.int64))
    repeats = np.bincount(
        line_ids[1:][word_keys[1:] == word_keys[:-1]], minlength=n_lines
    )
    is_adjacent_repeat = (np.diff(lines.hashes) == 0) & (np.diff(line_ids) == 0)
    adjacent_repeats = np.bincount(line_ids[1:][is_adjacent_repeat], minlength=n_lines)
    single_byte_words = np.bincount(
        line_ids[lines.ends - lines.starts == 1], minlength=n_lines
    )
    features = np.column_stack(
        [
            *(
                np.sqrt(lines.kinds[kind] / chars)
                for kind in ("upper", "digit", "symbol", "punctuation", "mark")
            ),
            np.log(word_counts),
            np.log(chars / word_counts),
            repeats / word_counts,
            adjacent_repeats / word_counts,
            single_byte_words / word_counts,
            np.isin(
                lines.data[lines.starts[lines.first_word]], list(BYTE_KINDS["lower"])
            ),
            np.isin(
                lines.data[lines.ends[lines.first_word + word_counts - 1] - 1],
                list(b".?!"),
            ),
            lines.is_repeat,
        ]
    )
    # At document boundaries, use the line's own features in place of the missing neighbour's.
    is_first = np.diff(lines.line_owner, prepend=-1) != 0
    is_last = np.diff(lines.line_owner, append=-1) != 0
    prev_features = features[np.arange(n_lines) - ~is_first]
    next_features = features[np.arange(n_lines) + ~is_last]
    return np.column_stack(
        [features, prev_features, next_features, is_first, is_last, is_first & is_last]
    ).astype(np.float32)


def _forward_messages(
    evidence: np.ndarray, transitions: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Compute each line's forward message: the weights of bad and good given the earlier lines in its sequence.

    Matrix prefix products are computed by recursive doubling, so even long sequences need few array operations.
    """
    products = np.roll(evidence, 1, axis=0)[:, :, None] * transitions
    products[places == 0] = 1
    stride = 1
    while (indices := np.flatnonzero(places >= stride)).size:
        left = products[indices - stride]
        right = products[indices]
        combined = left[:, :, :1] * right[:, :1] + left[:, :, 1:] * right[:, 1:]
        products[indices] = combined / (combined[:, :1, :1] + combined[:, :1, 1:])
        stride *= 2
    return products[:, 0]


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's marginal probability of label 1 and the expected transition counts for binary sequences.

    Args:
        logits: Each element's unary log odds of label 1, with all sequences concatenated.
        transitions: The log weight of a transition from the row's label to the column's.
        lengths: The length of each sequence.
    """
    evidence = np.exp(np.clip(logits, -60, 60)[:, None] * [-0.5, 0.5])
    transitions = np.exp(transitions)
    positions = positions_in_runs(lengths)
    alpha = evidence * _forward_messages(evidence, transitions, positions)
    beta = _forward_messages(
        evidence[::-1], transitions.T, positions_in_runs(lengths[::-1])
    )[::-1]
    non_initial = np.flatnonzero(positions)
    pairwise = (
        alpha[non_initial - 1, :, None]
        * transitions
        * (evidence * beta)[non_initial, None, :]
    )
    unary = alpha * beta
    return unary[:, 1] / unary.sum(axis=1), (
        pairwise / pairwise.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)


@dataclass(frozen=True)
class LineModel:
    """Parameters of a trained CRF, where label 1 denotes a good line."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray


def _fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float,
    n_iter: int,
) -> LineModel:
    """Fit a CRF to labelled sequences by maximizing the L2-regularized conditional log likelihood with Rprop."""
    means = features.mean(axis=0)
    scales = features.std(axis=0) + 0.05
    design_matrix = np.column_stack(
        [(features - means) / scales, np.ones(len(features))]
    )
    non_initial = np.flatnonzero(positions_in_runs(lengths))
    observed = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    parameters = np.zeros(design_matrix.shape[1] + 4)
    step_sizes = np.full_like(parameters, 0.02)
    prev_direction = np.zeros_like(parameters)
    for _ in range(n_iter):
        p_good, expected = forward_backward(
            design_matrix @ parameters[:-4], parameters[-4:].reshape(2, 2), lengths
        )
        direction = np.sign(
            np.append((labels - p_good) @ design_matrix, observed - expected.ravel())
            - l2_penalty * parameters
        )
        step_sizes *= np.select(
            [direction * prev_direction > 0, direction * prev_direction < 0],
            [1.2, 0.5],
            1,
        )
        prev_direction = np.where(direction * prev_direction < 0, 0, direction)
        parameters += step_sizes * prev_direction
    weights = parameters[:-5] / scales
    return LineModel(
        weights, parameters[-5] - means @ weights, parameters[-4:].reshape(2, 2)
    )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 100_000,
    l2_penalty: float = 1.0,
    n_iter: int = 60,
) -> LineModel:
    """Train the line classifier on documents whose ``quality`` in ``labels`` is 0 or 1.

    Each line inherits its document's label. Documents are concatenated in pairs, so the CRF also sees transitions
    between good and bad lines. Other label values, labels without a document, and blank texts are ignored. If no
    training data remains, the model predicts 0.5 for every line. If a document has several labels, the lowest is used.

    Args:
        max_documents: The maximum number of training documents, sampled by a hash of ``doc_id``.
        max_lines: The maximum number of training lines. If the sample exceeds it, the longest documents are dropped.
        l2_penalty: The L2 regularization strength, which multiplies half the sum of the squared parameters.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_text_slices(batch["text"])
        ):
            lines = _Lines(rows["text"])
            features = _line_features(lines)
            n_lines = np.bincount(lines.line_owner, minlength=len(rows))
            packed = pack(
                features.ravel(), counts_to_bounds(n_lines) * features.shape[1]
            )
            columns = {
                "draw": rows["draw"],
                "quality": rows["quality"],
                "n_lines": n_lines,
                "features": packed,
            }
            yield pa.record_batch(columns)

    doc_features = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("draw", "quality", "text")
        .mapInArrow(
            extract_features, "draw long, quality int, n_lines long, features binary"
        )
        .filter(col("n_lines").between(1, max_lines))
        .distinct()
        .checkpoint()
    )
    cumulative_lines = F.sum("n_lines").over(Window.orderBy("n_lines", "draw"))
    within_limit = doc_features.select("draw", cumulative_lines.alias("so_far")).filter(
        col("so_far") <= max_lines
    )
    sample = (
        doc_features.join(broadcast(within_limit), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    n_lines = sample["n_lines"].to_numpy()
    if not len(sample):
        return LineModel(
            np.zeros(_line_features(_Lines(pa.array([""]))).shape[1]),
            0.0,
            np.zeros((2, 2)),
        )
    features = unpack(sample["features"], np.float32)[0].reshape(n_lines.sum(), -1)
    sequence_lengths = np.add.reduceat(n_lines, np.arange(0, len(n_lines), 2))
    return _fit_crf(
        features,
        np.repeat(sample["quality"].to_numpy(), n_lines),
        sequence_lengths,
        l2_penalty,
        n_iter,
    )


def label_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Predict the probability that each non-blank line is good, and score each document by the length-weighted mean.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``. A null or blank text
    has no lines and scores 0. Texts are never truncated, other columns are ignored, and empty input produces empty
    output.

    Returns:
        ``doc_id``; ``lines``, each with its zero-based ``number``, the ``chars`` in its words and its probability
        ``good``; and the document's ``score``.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_text_slices(batch["text"])
        ):
            lines = _Lines(rows["text"])
            n_lines = np.bincount(lines.line_owner, minlength=len(rows))
            p_good, _ = forward_backward(
                _line_features(lines) @ model.weights + model.bias,
                model.transitions,
                n_lines,
            )
            predictions = pa.StructArray.from_arrays(
                [lines.line_number, lines.chars, p_good], ["number", "chars", "good"]
            )
            per_document = pa.ListArray.from_arrays(
                counts_to_bounds(n_lines), predictions
            )
            yield pa.record_batch({"doc_id": rows["doc_id"], "lines": per_document})

    good_chars = aggregate(
        "lines", lit(0.0), lambda total, line: total + line["chars"] * line["good"]
    )
    total_chars = aggregate(
        "lines", lit(0.0), lambda total, line: total + line["chars"]
    )
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            predict_batches,
            "doc_id long, lines array<struct<number: long, chars: long, good: double>>",
        )
        .withColumn("score", good_chars / greatest(total_chars, lit(1.0)))
    )


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the documents and score all of them. A score of at least 0.5 is classified as good."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_line_model(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    )
    return label_lines(spread(docs, "doc_id"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
