"""Keyword matching and three tokenizers that produce lowercase tokens."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    transform,
)

from jobmart.functions.labels import string_array

WORD_CHAR = r"[\p{L}\p{N}_]"

# Java lookbehind counts UTF-16 code units, so it needs up to two to match a letter above U+FFFF.
_WORD_START = rf"(?<!{WORD_CHAR}{{1,2}})"

# A word, including internal dots and any trailing '+' or '#': react.js, c++, c#.
TECHNICAL_TOKEN = rf"{WORD_CHAR}+(?:\.{WORD_CHAR}+)*+[+#]*"

# English token patterns, tried in this order at each position.
_NOT_CLITIC = rf"(?!(?i:n['’]t)(?!{WORD_CHAR}))"
_ENGLISH_TOKEN = "|".join(
    (
        # Fast path for most tokens: a plain word before a space, comma or semicolon. No rule below would split it.
        r"\w+(?=[ ,;])",
        # A URL with a scheme or 'www.', excluding trailing punctuation.
        r"(?i:https?://|ftp://|www\.)[^\s<>\"]*[^\s<>\".,;:!?)\]']",
        # An email address.
        r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
        # A hostname with a path.
        r"(?<![\w.-])(?:[\w-]++\.)++(?i:com|org|net|edu|gov|io|dev)/[^\s<>\"]*[^\s<>\".,;:!?)\]']",
        # Initialisms such as 'e.g.' and 'U.S.', and abbreviations that keep their trailing period.
        r"(?:\p{L}\.){2,}+",
        r"(?i:etc|vs|approx|incl|dept|inc|ltd|corp|mr|mrs|ms|dr|prof|jr|sr|ph\.d)\.",
        # The suffix of a contraction or possessive.
        rf"(?<=[\p{{L}}\p{{N}}+#])(?i:n['’]t|['’](?:s|re|ve|ll|d|m))(?!{WORD_CHAR})",
        # A word, which may contain '&' and dots (R&D, Node.js, .NET). A dot between a lowercase letter
        # and a capitalized word is treated as a sentence boundary with a missing space.
        rf"(?:(?<![^\s(/])\.)?(?:{_NOT_CLITIC}[\p{{L}}\p{{M}}\p{{N}}_])++"
        rf"(?:(?:&|(?!(?<=\p{{Ll}})\.\p{{Lu}}\p{{Ll}})\.){WORD_CHAR}++)*+"
        r"(?:\+\+|#(?!\p{L})|\+(?![\p{L}\p{N}]))?",
        # Any other non-whitespace character, including hyphens and slashes, is its own token.
        r"[^\s\p{Z}]",
    )
)


def find_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return an array of the `keywords` found as whole words, ignoring case. Null text gives an empty array.

    Keywords must be single words. Use `jobmart.operators.matching` for phrases and symbols.
    """
    keyword_map = {keyword.lower(): keyword for keyword in keywords}
    if not keyword_map or not all(re.fullmatch(r"\w+", word) for word in keyword_map):
        raise ValueError(
            f"Keywords must be one or more single words, not {keywords!r}."
        )
    # The Unicode lookbehind and the alternation are slow, so only try them after an
    # ASCII non-word character and where the next few characters could be a keyword prefix.
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(chars)))}]" for chars in zip(*keyword_map)
    )
    pattern = (
        rf"\W(?={prefix_pattern}){_WORD_START}({'|'.join(keyword_map)})(?!{WORD_CHAR})"
    )
    matches = regexp_extract_all(concat_ws(" ", lit(""), lower(text)), lit(pattern), 1)
    canonical_names = map_from_arrays(
        string_array(keyword_map), string_array(keyword_map.values())
    )
    return transform(array_distinct(matches), lambda word: canonical_names[word])


def literal_tokens(text: Column) -> Column:
    """Tokenize text into whole words and the individual characters between them.

    A term's tokens match a text's tokens exactly where the term occurs in the text without
    splitting a word. A single space between two ASCII letters is omitted. This halves the token count
    and is lossless, because two word tokens cannot otherwise be adjacent.
    """
    return regexp_extract_all(
        lower(text), lit(f"(?s)({WORD_CHAR}+|.)(?:(?<=[a-z]) (?=[a-z])|)"), 1
    )


def technical_tokens(text: Column) -> Column:
    """Tokenize text into words, preserving terms such as react.js and c++. All other characters are delimiters."""
    return regexp_extract_all(lower(text), lit(TECHNICAL_TOKEN), 0)


def english_tokens(text: Column) -> Column:
    """Tokenize text into words, punctuation, contractions, abbreviations and whole URLs.

    Punctuation is kept as tokens, so phrases cannot match across a comma or sentence boundary. A
    skill inside a URL or email address does not count as a mention.
    """
    return transform(regexp_extract_all(text, lit(f"({_ENGLISH_TOKEN}) ?"), 1), lower)
