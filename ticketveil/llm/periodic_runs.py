"""Detect and collapse periodic runs (tandem repeats) in text, such as the repetition loops of a text generator.

A *maximal pair* is two positions that start the same sequence of ``depth`` words, with different words before and
after it. If the positions are at most ``depth`` apart, the two occurrences together form a maximal run whose period
is their distance. Every run arises this way, so no extension step is needed.

The pairs are enumerated by a bottom-up traversal of the suffix array's LCP interval tree (Abouelhoda, Kurtz and
Ohlebusch, 2004). Each node groups its positions into lists by preceding word, arranged so that only positions within
the allowed distance are visited (Brodal et al., 1999). A text of n words takes about n log^2 n steps.

Texts are independent, so the job is a single pass with no shuffle. Words are compared exactly, not by hash.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_size,
    arrow_udf,
    call_function,
    col,
    concat,
    concat_ws,
    get,
    inline_outer,
    lit,
    make_valid_utf8,
    sha2,
    transform,
)

from ticketveil.llm.arrays import Words, counts_to_bounds, pack, iter_text_slices

RUN_FIELDS = ("start", "length", "period")
RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
SPAN_FIELDS = ("start_pos", "repeats_pos", "end_pos", "length", "period")
LOCATED_RUNS_SCHEMA = f"spans array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>, shortened string"


def _repeated_suffixes(
    symbols: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that may share a prefix of ``min_depth`` symbols, and each one's LCP with the next.

    Sorts by prefix doubling, dropping a suffix from later rounds once its rank is unique. The longest common prefix
    (LCP) lengths are then computed bit by bit from the ranks of all rounds. The last symbol must be a unique sentinel.
    """
    order = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    rank_levels = []
    active_slots = np.arange(len(symbols))
    keys = symbols
    repeated_slots = active_slots
    while len(active_slots):
        key_order = np.argsort(keys)
        prefix_length = 1 << len(rank_levels)
        order[active_slots] = suffixes = order[active_slots][key_order]
        is_group_start = np.append(np.diff(keys[key_order], prepend=-1) != 0, True)
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(active_slots * is_group_start[:-1])
        rank_levels.append(rank)

        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        active_slots = active_slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_length]
        if prefix_length <= min_depth:
            repeated_slots = active_slots

    suffixes = order[repeated_slots]
    lcp = np.zeros(len(suffixes), np.int64)
    for level, rank in reversed(list(enumerate(rank_levels))):
        lcp[:-1] += (
            rank[suffixes[:-1] + lcp[:-1]] == rank[suffixes[1:] + lcp[:-1]]
        ) * (1 << level)
    return suffixes, lcp


class _ClassLists:
    """The sorted positions under one tree node, split into lists wherever the preceding word (``left``) changes.

    Adjacent lists thus have different preceding words, so a search for other words skips at most every second list.
    """

    __slots__ = ("firsts", "left", "lists", "size")

    def __init__(self, pos: int, left: Sequence[int]):
        self.lists = [[pos]]
        self.firsts = [pos]
        self.size = 1
        self.left = left

    def partners(self, pos: int, max_distance: int) -> Iterator[int]:
        """Yield the positions within ``max_distance`` of ``pos`` that have a different preceding word."""
        start_idx = max(bisect_right(self.firsts, pos - max_distance) - 1, 0)
        for members in self.lists[
            start_idx : bisect_right(self.firsts, pos + max_distance)
        ]:
            if self.left[members[0]] != self.left[pos]:
                yield from members[
                    bisect_left(members, pos - max_distance) : bisect_right(
                        members, pos + max_distance
                    )
                ]

    def add(self, pos: int) -> None:
        lists = self.lists
        firsts = self.firsts
        left = self.left
        next_idx = bisect_right(firsts, pos)
        self.size += 1
        if next_idx and left[firsts[next_idx - 1]] == left[pos]:
            insort(lists[next_idx - 1], pos)
            return
        if next_idx and (prev_list := lists[next_idx - 1])[-1] > pos:
            split_idx = bisect_right(prev_list, pos)
            lists.insert(next_idx, prev_list[split_idx:])
            firsts.insert(next_idx, prev_list[split_idx])
            del prev_list[split_idx:]
        if next_idx == len(firsts) or left[firsts[next_idx]] != left[pos]:
            lists.insert(next_idx, [])
            firsts.insert(next_idx, pos)
        lists[next_idx].insert(0, pos)
        firsts[next_idx] = pos


def _maximal_pairs(
    suffixes: list[int], lcp: list[int], left: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(pos, other_pos, depth)`` for each maximal pair whose positions are at most ``depth`` apart.

    A stack holds the open LCP intervals. Children are merged into their parent small-to-large: the smaller side's
    positions are matched against the larger side and then inserted into it. Intervals of depth 0 are never opened.
    """
    stack = []
    for suffix, next_depth in zip(suffixes, lcp):
        child = _ClassLists(suffix, left)
        while stack and stack[-1][0] >= next_depth:
            depth, parent = stack.pop()
            smaller, child = (
                (child, parent) if child.size <= parent.size else (parent, child)
            )
            positions = list(chain.from_iterable(smaller.lists))
            yield from (
                (pos, other_pos, depth)
                for pos in positions
                for other_pos in child.partners(pos, depth)
            )
            for pos in positions:
                child.add(pos)
        if next_depth:
            stack.append((next_depth, child))


def _find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return a three-row array of each run's start, length and smallest period, sorted by start and period."""
    min_depth = max(1, -(-min_length // 2))
    suffixes, lcp = _repeated_suffixes(symbols, min_depth)
    lcp[lcp < min_depth] = 0

    # Skip intervals whose positions all have the same preceding word (the common case): they contain no maximal pair.
    left = np.roll(symbols, 1)
    interval_ids = np.cumsum(lcp == 0) - (lcp == 0)
    is_left_diverse = np.isin(
        interval_ids, interval_ids[:-1][(lcp[:-1] > 0) & (np.diff(left[suffixes]) != 0)]
    )
    pairs = _maximal_pairs(
        suffixes[is_left_diverse].tolist(),
        lcp[is_left_diverse].tolist(),
        memoryview(left),
    )
    positions, other_positions, depths = np.fromiter(pairs, (np.int64, 3)).T

    periods = np.abs(positions - other_positions)
    runs = np.stack([np.minimum(positions, other_positions), periods + depths, periods])
    runs = runs[:, np.lexsort(runs[::-1])]
    # Deduplicate runs also found at multiples of their period. For a given start, longer runs have longer periods.
    has_min_period = np.diff(runs[:2], prepend=-1).any(axis=0)
    return runs[:, has_min_period & (runs[1] >= min_length)]


def _analyze_runs(texts: pa.Array, min_length: int) -> pa.Array:
    """Return a ``RUNS_SCHEMA`` struct per text. Texts are searched as one sequence, each ending in a unique sentinel."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_idx = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_counts = np.bincount(text_idx, minlength=len(texts))
    positions = np.arange(len(words)) + text_idx
    text_bounds = counts_to_bounds(word_counts + 1)
    symbols = len(words) + np.arange(text_bounds[-1])
    symbols[positions] = words.dictionary_encode().indices.to_numpy()

    starts, lengths, periods = _find_runs(symbols, min_length)
    run_bounds = np.searchsorted(starts, text_bounds)
    text_starts = np.repeat(text_bounds[:-1], np.diff(run_bounds))
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, lengths, periods], RUN_FIELDS
    )

    n_opened, n_closed = (
        np.bincount(starts + offsets, minlength=len(symbols))
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(n_opened - n_closed)[positions] == 0
    collapsed = pa.ListArray.from_arrays(
        counts_to_bounds(np.bincount(text_idx[keep_mask], minlength=len(texts))),
        words.filter(keep_mask),
    )
    columns = [
        word_counts,
        pa.ListArray.from_arrays(run_bounds, runs),
        pc.binary_join(collapsed, pa.scalar(" ", words.type)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column, min_length: int = 12) -> Column:
    """Find all periodic runs in a text and collapse their repeats.

    Words are split on ASCII whitespace and compared case-sensitively. A run is a sequence of at least ``min_length``
    words that contains its smallest period at least twice and cannot be extended in either direction with that period.
    Runs may nest and overlap. All of them are returned, so no tie-breaking is needed.

    A null, empty or blank text has no words and no runs, and collapses to an empty string. Invalid UTF-8 is decoded
    with replacement characters. Texts are never truncated, and need a few hundred bytes of memory per word. As this is
    a column expression, duplicate rows get the same value, other columns are untouched, and empty input stays empty.

    Returns:
        A struct of ``n_words``; ``runs``, sorted by start and period, each with a 0-based ``start``, ``length`` and
        ``period`` in words; and ``collapsed``, the space-joined words left after dropping those past the first period
        of any run.
    """

    @arrow_udf(RUNS_SCHEMA)
    def analyze_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _analyze_runs(texts[chunk], min_length)
                for chunk in iter_text_slices(texts)
            ]
        )

    return analyze_batch(make_valid_utf8(text))


def _locate_runs(texts: pa.Array, min_length: int) -> pa.Array:
    """Return a ``LOCATED_RUNS_SCHEMA`` struct per text, with its run spans and shortened text."""
    runs = _analyze_runs(texts, min_length).field("runs")
    words = Words(texts)
    text_idx = runs.value_parent_indices().to_numpy()
    starts, lengths, periods = (field.to_numpy() for field in runs.flatten().flatten())
    start_idx = counts_to_bounds(words.counts)[text_idx] + starts
    byte_offsets = (
        words.starts[start_idx],
        words.ends[start_idx + periods - 1],
        words.ends[start_idx + lengths - 1],
    )

    byte_to_char = counts_to_bounds(words.data & 0xC0 != 0x80)
    char_offsets = [
        byte_to_char[offsets] - byte_to_char[words.bounds[text_idx]]
        for offsets in byte_offsets
    ]
    spans = pa.StructArray.from_arrays([*char_offsets, lengths, periods], SPAN_FIELDS)

    n_opened, n_closed = (
        np.bincount(offsets, minlength=len(words.data)) for offsets in byte_offsets[1:]
    )
    keep_mask = np.cumsum(n_opened - n_closed) == 0
    keep_mask[words.bounds[1:] - 1] = False
    shortened = pack(
        words.data[keep_mask], counts_to_bounds(keep_mask)[words.bounds]
    ).cast(pa.string())
    columns = [
        pa.ListArray.from_arrays(runs.offsets, spans),
        pc.if_else(texts.is_valid(), shortened, None),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "shortened"])


def located_runs(text: Column, min_length: int = 12) -> Column:
    """Find the character span of each run from :func:`periodic_runs` and remove its repeats, preserving formatting.

    Each dropped word is removed along with its leading whitespace. All other whitespace is kept, so a text without
    runs is unchanged. A null text has no spans and stays null. Other edge cases follow :func:`periodic_runs`.

    Returns:
        A struct of the ``spans`` and the ``shortened`` text. Each run extends from ``start_pos`` to ``end_pos``, in
        code points, and its first period ends at ``repeats_pos``. ``length`` and ``period`` are measured in words.
    """

    @arrow_udf(LOCATED_RUNS_SCHEMA)
    def locate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _locate_runs(texts[chunk], min_length)
                for chunk in iter_text_slices(texts)
            ]
        )

    return locate_batch(make_valid_utf8(text))


def list_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return one row per run, with its ``doc_id`` and its span from :func:`located_runs`. Other columns are ignored."""
    spans = docs.select(
        "doc_id", inline_outer(located_runs(col("text"), min_length).spans)
    )
    # With a plain ``inline``, Spark may infer a filter on the array and evaluate the UDF twice per text.
    return spans.dropna(subset="start_pos")


def remove_repeats(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Remove repeats from ``text`` using :func:`located_runs`. Keeps all rows and columns, and needs no shuffle."""
    return docs.withColumn("text", located_runs(col("text"), min_length).shortened)


def summarize_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return each row's ``doc_id``, ``n_runs``, longest run, and SHA-256 digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period. ``exponent_milli`` is that run's
    length divided by its period, in thousandths. These four columns are null if there are no runs. Rows with a null
    ``doc_id`` are processed normally and extra columns are ignored. Other edge cases follow :func:`periodic_runs`.
    """
    runs = col("found.runs")
    longest_run = get(
        runs, array_position(runs.length, array_max(runs.length)).cast("int") - 1
    )
    csv_lines = transform(
        runs,
        lambda run: concat(
            concat_ws(",", *(run[name] for name in RUN_FIELDS)), lit("\n")
        ),
    )
    return docs.select(
        "doc_id", periodic_runs(col("text"), min_length).alias("found")
    ).select(
        "doc_id",
        array_size(runs).cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in RUN_FIELDS),
        call_function("div", 1000 * longest_run.length, longest_run.period).alias(
            "exponent_milli"
        ),
        sha2(array_join(csv_lines, ""), 256).alias("runs_sha256"),
        sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
