"""Spark expressions for regular inflection and stemming of lowercase English words."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    regexp_replace,
    right,
    when,
)

# A suffix adds at most this many characters: a doubled consonant plus -ing.
MAX_SUFFIX_LENGTH = 4

# Words that double their final consonant: short-vowel monosyllables and longer words with a stressed final syllable.
_CONSONANT_DOUBLING_PATTERN = (
    "^(?:un|re|de)?(?:qu|[^aeiou])*[aeiou][b-df-hj-np-tvz](?<!^unit|^render|^reckon|^under|^debit)$"
    "|^(?:(?:ad|com|e|o|per|sub|resub|trans)mit|(?:con|in|pre|trans)fer|(?:con|in|oc)cur|(?:com|ex|pro)pel"
    "|begin|control|embed|equip|excel|forbid|forget|format|overlap|patrol|program|upset)$"
)


def _add_vowel_suffix(word: Column, suffix: str) -> Column:
    return concat(
        word,
        when(word.rlike(_CONSONANT_DOUBLING_PATTERN), right(word, lit(1))).otherwise(
            ""
        ),
        lit(suffix),
    )


def plural(word: Column) -> Column:
    """Return the plural of a noun or the third-person singular of a verb: ports, addresses, queries."""
    stem = regexp_replace(
        regexp_replace(word, "(?<=[^aeiou])y$", "ie"), "(?:[sxz]|[cs]h)$", "$0e"
    )
    return concat(stem, lit("s"))


def past(word: Column) -> Column:
    """Return the past tense of a verb: called, phoned, queried, logged."""
    inflected = regexp_replace(
        regexp_replace(word, "(?<=[^aeiou])y$", "ie"), "e$", "ed"
    )
    return when(inflected != word, inflected).otherwise(_add_vowel_suffix(word, "ed"))


def progressive(word: Column) -> Column:
    """Return the -ing form of a verb: calling, phoning, tying, agreeing, logging."""
    inflected = regexp_replace(
        regexp_replace(word, "ie$", "ying"), "(?<=.[^eoy])e$", "ing"
    )
    return when(inflected != word, inflected).otherwise(_add_vowel_suffix(word, "ing"))


def stems(word: Column) -> Column:
    """Return the word followed by every base form that regularly inflects to it.

    Each way of stripping a suffix is tried, and a base is kept only if inflecting it reproduces the word. For example,
    "phoned" may stem from "phone" but not from "phon", and neither "portal" nor "portes" stems from "port".
    """

    def find_bases(suffix: str, inflect: Callable[[Column], Column]) -> Column:
        stem = regexp_replace(word, f"{suffix}$", "")
        trimmed = left(stem, length(stem) - 1)
        candidates = array(
            stem,
            concat(stem, lit("e")),
            trimmed,
            *(concat(trimmed, lit(s)) for s in ("y", "ie")),
        )
        return when(
            word.rlike(f".{suffix}$"),
            F.filter(candidates, lambda base: inflect(base) == word),
        )

    bases = coalesce(
        find_bases("e?s", plural),
        find_bases("ed", past),
        find_bases("ing", progressive),
        array(),
    )
    return concat(array(word), bases)


def inflection_prefilter(bases: Collection[str]) -> str:
    """Build a case-insensitive RE2 prefilter that accepts the given lowercase words and their regular inflections."""
    # Inflection only changes a final e, ie or y. Non-ASCII characters are accepted because some lowercase to ASCII.
    prefixes = {
        re.match("[a-z0-9]*", re.sub("(?:i?e|y)$", "", base))[0] for base in bases
    }
    return rf"^(?i:{'|'.join(sorted(prefixes))})|[^\x00-\x7f]"


def lemma_among(word: Column, bases: Collection[str]) -> Column:
    """Return the base form in ``bases`` that equals the word or regularly inflects to it, or null if there is none."""
    # Inflection changes at most the last two letters, so a cheap prefix check filters out nearly every word.
    prefix_length = max(min(map(len, bases), default=0) - 2, 1)
    has_prefix = left(word, lit(prefix_length)).isin(
        sorted({base[:prefix_length] for base in bases})
    )
    return when(
        has_prefix,
        get(array_intersect(stems(word), lit(list(bases)).cast("array<string>")), 0),
    )
