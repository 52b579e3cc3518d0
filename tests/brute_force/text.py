"""Reference tokenization and sentence splitting for a single text."""

import re
import unicodedata
from typing import NamedTuple

TOKEN = re.compile(
    r"https?://\S+|[\w.+%-]+@[\w-]+(?:\.[\w-]+)*|@[\w.]+|\b(?ai:inc|llc|ltd|co|corp)\."
    r"|[^\W_]+(?:[._'][^\W_]+)*|\s*\n\s*|\s{2,}|\S"
)


class Token(NamedTuple):
    start: int
    end: int
    text: str


def mask_control_chars(text):
    """Mask the four control characters that Python treats as whitespace but Unicode does not."""
    return re.sub("[\x1c-\x1f]", "\x01", text or "")


def is_blank(text):
    return not mask_control_chars(text).strip()


def find(pattern, text):
    return [
        Token(*match.span(), text[slice(*match.span())])
        for match in re.finditer(pattern, mask_control_chars(text))
    ]


def tokens(text):
    return find(TOKEN, text)


def is_punctuation(token):
    return all(unicodedata.category(character).startswith("P") for character in token)


def overlapping_token_indices(all_tokens, start, end):
    return [
        i
        for i, token in enumerate(all_tokens)
        if token.start < end and token.end > start
    ]


def sentences(text):
    """Split the text into sentences, each a list of tokens."""
    result, sentence_ended = [], False
    for token in tokens(text):
        if not result or (sentence_ended and not is_punctuation(token.text)):
            result.append([])
            sentence_ended = False
        result[-1].append(token)
        sentence_ended = sentence_ended or token.text in (".", "!", "?")
    return result


def shape(token):
    def to_shape_char(character):
        category = unicodedata.category(character)
        return {"Lu": "X", "Nd": "d"}.get(
            category, "x" if category.startswith("L") else character
        )

    return re.sub(r"(?s)(.)\1{4,}", r"\1\1\1\1", "".join(map(to_shape_char, token)))
