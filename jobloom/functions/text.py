"""HTML cleaning, sentence splitting, tokenization and phrase matching."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    split,
    trim,
    unhex,
    when,
)

# Common English words excluded from keywords.
STOP_WORDS = tuple(
    "about all and are can for from has have into our that the there this was who will with you"
    " your".split()
)
MIN_TERM_LENGTH = 3

# Tags cannot span lines. The second alternative consumes and preserves the rest of a line that has
# no '>', which avoids quadratic rescanning of a long line full of '<'.
_TAG = r"<(?>[^>\n]*)>|(<[^\n]*)"
# Both patterns skip single spaces, which would be most matches and are no-ops to replace.
_WHITE_SPACE = r"(?U)(?! \S)\s+"
_TOKEN_SEPARATOR = r"(?! [\p{L}\p{N}])[^\p{L}\p{N}]+"
_SENTENCE_END = r"[.!?](?<![.!?]{2})[.!?]*+ "


def clean_html(html: Column | str) -> Column:
    """Replace HTML tags with spaces, then collapse and trim whitespace; null becomes ''.

    Entities and the contents of scripts and styles are left unchanged.
    """
    without_tags = regexp_replace(coalesce(html, lit("")), _TAG, "$1 ")
    return trim(regexp_replace(without_tags, _WHITE_SPACE, " "))


def split_sentences(clean_text: Column | str) -> Column:
    """Split cleaned text wherever a space follows '.', '!' or '?', dropping empty strings."""
    return array_remove(split(clean_text, _SENTENCE_END), "")


def normalize_token_spacing(text: Column | str) -> Column:
    """Return the text's alphanumeric tokens joined by single spaces."""
    return trim(regexp_replace(text, _TOKEN_SEPARATOR, " "))


def split_words(spaced_text: Column | str) -> Column:
    """Split space-separated text into words; '' yields an empty array."""
    return array_remove(split(spaced_text, " "), "")


def lower_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return split_words(lower(normalize_token_spacing(text)))


def _first_char_between(word: Column, min_char: str, max_char: str) -> Column:
    """Check if the first character is in an inclusive range, avoiding a regex for most tokens."""
    return (word >= min_char) & (word < chr(ord(max_char) + 1))


def is_capitalised(token: Column) -> Column:
    """Check whether a token starts with an uppercase letter."""
    has_non_ascii_capital = ~_first_char_between(token, "0", "z") & token.rlike(
        r"\A\p{Lu}"
    )
    return _first_char_between(token, "A", "Z") | has_non_ascii_capital


def is_acronym(token: Column) -> Column:
    """Check whether a token has at least one uppercase letter and no lowercase letters."""
    return ~_first_char_between(token, "a", "z") & token.rlike(
        r"\A(?=\P{Ll}*\z)\P{Lu}*\p{Lu}"
    )


def is_stop_word(word: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Check whether a lowercase token is too short, all digits, or in `stop_words`."""
    is_numeric = _first_char_between(word, "0", "9") & word.rlike(r"\A[0-9]+\z")
    return (length(word) < MIN_TERM_LENGTH) | word.isin(list(stop_words)) | is_numeric


def contains_any(text: Column | str, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring case and word boundaries."""
    lower_text = lower(text)
    return reduce(
        or_, (lower_text.contains(phrase.lower()) for phrase in phrases), lit(False)
    )


def find_first_phrase(text: Column | str, phrases: Sequence[str]) -> Column:
    """Return the first entry of `phrases` found in the text, ignoring case; null if none match."""
    lower_text = lower(text)
    matches = (when(lower_text.contains(phrase.lower()), phrase) for phrase in phrases)
    return coalesce(*matches, lit(None).cast("string"))


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash for equality checks on long text; null stays null."""
    return unhex(sha2(text, 256))
