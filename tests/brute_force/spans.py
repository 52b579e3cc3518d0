"""Span operations implemented by brute-force pairwise comparison. A span is ``(start, end, entity_type, score)``."""


def keep_highest_scores(spans):
    return [
        span
        for span in set(spans)
        if not any(other[:3] == span[:3] and other[3] > span[3] for other in spans)
    ]


def within(inner, outer):
    return outer[0] <= inner[0] and inner[1] <= outer[1]


def overlap(span, other):
    return span[0] < other[1] and other[0] < span[1]


def dedupe(spans):
    spans = keep_highest_scores(spans)
    return [
        span
        for span in spans
        if not any(
            other != span
            and other[2] == span[2]
            and within(span, other)
            and other[3] >= span[3]
            for other in spans
        )
    ]


def merge(spans):
    """Merge overlapping spans of the same entity type, appending the member count to each result."""
    groups = []
    for span in keep_highest_scores(spans):
        connected = [
            group
            for group in groups
            if any(span[2] == other[2] and overlap(span, other) for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            sum(connected, [span])
        ]
    columns = [list(zip(*group)) for group in groups]
    return [
        (min(starts), max(ends), types[0], max(scores), len(starts))
        for starts, ends, types, scores in columns
    ]


def supersedes(outer, inner):
    if outer[:2] == inner[:2]:
        return (-outer[3], outer[2]) < (-inner[3], inner[2])
    return within(inner, outer)


def drop_contained(spans):
    spans = keep_highest_scores(spans)
    return [
        span
        for span in spans
        if not any(other[2] != span[2] and supersedes(other, span) for other in spans)
    ]


def keep_longest(spans):
    selected = []
    for span in sorted(
        spans, key=lambda span: (span[0] - span[1], span[0], -span[3], span[2])
    ):
        if not any(overlap(span, other) for other in selected):
            selected.append(span)
    return selected


def merge_across_spaces(spans, text):
    merged = []
    for start, end, entity_type, score, *_ in sorted(spans):
        if (
            merged
            and merged[-1][2] == entity_type
            and set(text[merged[-1][1] : start]) == {" "}
        ):
            prev_start, _, _, prev_score, count = merged.pop()
            merged.append(
                (prev_start, end, entity_type, max(prev_score, score), count + 1)
            )
        else:
            merged.append((start, end, entity_type, score, 1))
    return merged


def resolve_overlaps(spans, text):
    merged = merge(spans)
    joined = merge_across_spaces(
        [
            span
            for span in merged
            if not any(supersedes(other, span) for other in merged)
        ],
        text,
    )
    max_ends = [span[0] for span in joined[1:]] + [len(text or "")]
    return [
        (start, min(end, max_end), entity_type, score)
        for (start, end, entity_type, score, _), max_end in zip(joined, max_ends)
    ]


def replace(text, resolved):
    for start, end, entity_type, _ in reversed(resolved):
        text = f"{text[:start]}<{entity_type}>{text[end:]}"
    return text
