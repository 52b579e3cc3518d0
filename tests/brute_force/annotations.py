"""Reference implementations of annotation parsing, label cleaning and token-level metrics, one sample at a time."""

import json
import re
from itertools import groupby

from tests.brute_force.text import overlapping_token_indices, tokens

LABEL_MAPPING = {
    "CLIENT_NAME": "PERSON",
    "ETHNICITY": "NRP",
    "ADDRESS": "LOCATION",
    "SSN": "US_SSN",
}


def offset(value):
    if type(value) is int or (
        isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value)
    ):
        return int(value) if -(2**31) <= int(value) < 2**31 else None
    return None


def entity(value):
    match value:
        case [start, end, str(label)] if (
            offset(start) is not None and offset(end) is not None
        ):
            return {"start_pos": offset(start), "end_pos": offset(end), "label": label}
    return None


def parse_samples(content):
    """Yield ``(entry_index, text, entities)`` for each valid entry in an annotation file."""
    try:
        document = json.loads(content or "")
    except ValueError:
        return
    entries = document.get("annotations") if isinstance(document, dict) else None
    for index, entry in enumerate(entries if isinstance(entries, list) else []):
        match entry:
            case [str(text), {"entities": list(raw_entities)}] if text not in (
                "",
                "\n",
            ) and all(map(entity, raw_entities)):
                yield index, text, [entity(value) for value in raw_entities]


def clean_labels(text, entities):
    """Return each label's cleaning outcome and flags, plus its token-aligned bounds if it overlaps any tokens."""
    all_tokens, results = tokens(text), []
    for index, annotation in enumerate(entities or []):
        result = {
            "index": index,
            "label": annotation and annotation["label"],
            "clamped": False,
            "trimmed": False,
            "snapped": False,
        }
        results.append(result)
        if text is None or annotation is None or None in annotation.values():
            result["outcome"] = "incomplete"
            continue
        clamped = tuple(
            min(max(annotation[name], 0), len(text))
            for name in ("start_pos", "end_pos")
        )
        result["clamped"] = clamped != (annotation["start_pos"], annotation["end_pos"])
        nonblank_offsets = [
            position for position in range(*clamped) if text[position] not in " \n\r"
        ]
        token_indices = nonblank_offsets and overlapping_token_indices(
            all_tokens, nonblank_offsets[0], nonblank_offsets[-1] + 1
        )
        if not token_indices:
            result["outcome"] = "no_token" if nonblank_offsets else "empty"
            continue
        trimmed = (nonblank_offsets[0], nonblank_offsets[-1] + 1)
        bounds = (all_tokens[token_indices[0]].start, all_tokens[token_indices[-1]].end)
        result.update(
            trimmed=trimmed != clamped,
            snapped=bounds != trimmed,
            places=token_indices,
            bounds=bounds,
        )
    covered_indices = set()
    aligned_results = [result for result in results if "places" in result]
    for result in sorted(
        aligned_results,
        key=lambda result: (
            -len(result["places"]),
            result["bounds"][0],
            result["index"],
        ),
    ):
        result["outcome"] = (
            "kept" if covered_indices.isdisjoint(result["places"]) else "overlap"
        )
        if result["outcome"] == "kept":
            covered_indices.update(result["places"])
    return results


def kept(text, entities):
    return sorted(
        (
            result
            for result in clean_labels(text, entities)
            if result["outcome"] == "kept"
        ),
        key=lambda result: result["bounds"],
    )


def find_label_runs(labels):
    """Return ``(label, first, last)`` for each run of consecutive identical labels other than O."""
    groups = [
        list(group)
        for label, group in groupby(range(len(labels)), labels.__getitem__)
        if label != "O"
    ]
    return [(labels[group[0]], group[0], group[-1]) for group in groups]


def labels_to_spans(texts, labels):
    """Convert each sample's label runs to ``(sample_id, start, end, label)`` character spans."""
    sample_tokens = {sample_id: tokens(texts[sample_id]) for sample_id in labels}
    return [
        (sid, sample_tokens[sid][i].start, sample_tokens[sid][j].end, label)
        for sid in labels
        for label, i, j in find_label_runs(labels[sid])
    ]


def entity_f1(gold, predicted):
    return 2 * len(set(gold) & set(predicted)) / (len(gold) + len(predicted))


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else 0.0


def pii_scores(gold_count, predicted_count, tp):
    return (
        safe_divide(tp, predicted_count),
        safe_divide(tp, gold_count),
        safe_divide(5 * tp, 4 * gold_count + predicted_count),
    )


def scores(rows):
    """Return the run metrics followed by the type-agnostic PII scores for ``(token, annotation, prediction)`` rows."""
    tagged_rows = [row for row in rows if row[1:] != ("O", "O")]
    is_correct = [
        gold == predicted
        for token, gold, predicted in tagged_rows
        if any(map(str.isalnum, token))
    ]
    pairs = [row[1:] for row in tagged_rows]
    gold_labels = [pair[0] for pair in pairs]
    predicted_labels = [pair[1] for pair in pairs]
    weighted_scores = [0.0] * 4
    for label in set(gold_labels):
        tp = pairs.count((label, label))
        p = safe_divide(tp, predicted_labels.count(label))
        r = tp / gold_labels.count(label)
        for k, score in enumerate(
            (p, r, safe_divide(2 * p * r, p + r), safe_divide(5 * p * r, 4 * p + r))
        ):
            weighted_scores[k] += score * gold_labels.count(label) / len(gold_labels)
    binary_scores = pii_scores(
        len(gold_labels) - gold_labels.count("O"),
        len(gold_labels) - predicted_labels.count("O"),
        sum("O" not in pair for pair in pairs),
    )
    return (
        len(rows),
        len(tagged_rows),
        is_correct.count(True),
        is_correct.count(False),
        *weighted_scores,
        *binary_scores,
    )
