"""Text normalisation for name join keys and administrative codes."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions.expressions import evaluate_once, text_array

# Placeholders left when an upstream tool casts a missing code to a string.
BLANK_CODES = ["", "nan", "None", "<NA>"]


@cache
def _build_ascii_fold_map() -> dict[str, str]:
    """Map characters changed by NFKD or upper-casing to their ASCII form in a join key."""
    fold_map = {}
    for char in map(chr, range(sys.maxunicode + 1)):
        if "a" <= char <= "z" or unicodedata.decomposition(char):
            ascii_chars = filter(str.isascii, unicodedata.normalize("NFKD", char))
            if replacement := "".join(
                c.upper() if c.isalnum() else " " for c in ascii_chars
            ):
                fold_map[char] = replacement
    return fold_map


def _expand_ligatures(text: Column) -> Column:
    """Expand characters that fold to multiple characters, such as the fi ligature or fractions."""
    multi_char_map = {
        char: repl for char, repl in _build_ascii_fold_map().items() if len(repl) > 1
    }
    expansions = F.map_from_arrays(
        text_array(multi_char_map), text_array(multi_char_map.values())
    )
    expanded_tokens = F.transform(
        F.regexp_extract_all(text, F.lit(r"(?s)[\x00-\x7F]+|."), 0),
        lambda token: F.coalesce(F.try_element_at(expansions, token), token),
    )
    # No ASCII character or Latin-1 letter expands, so most names skip the slow lookup.
    may_expand = text.rlike(r"[^\x00-\x7F\xC0-\xFF]")
    return F.when(may_expand, F.array_join(expanded_tokens, "")).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Build a join key from a name: upper-case ASCII words separated by single spaces.

    Characters are decomposed following Unicode NFKD. Remaining non-ASCII characters are dropped
    (accents, curly apostrophes, ß), while ASCII punctuation separates words. Spark has no
    Unicode normalisation, so the decomposition is applied as a translation table.
    """
    char_map = {
        char: repl for char, repl in _build_ascii_fold_map().items() if len(repl) == 1
    }
    folded = F.translate(
        _expand_ligatures(name), "".join(char_map), "".join(char_map.values())
    )
    ascii_only = F.regexp_replace(folded, r"[^\x00-\x7F]+", "")
    join_key = F.trim(F.regexp_replace(ascii_only, "[^A-Z0-9]+", " "))
    # This form lets the null check that Spark infers for a join skip computing the key.
    return F.when(name.isNotNull(), F.coalesce(join_key, F.lit("")))


def zero_pad_code(code: Column, width: int) -> Column:
    """Zero-pad a code that was cast to a number: at width 5, ``1033.0`` becomes ``01033``.

    Every ``.0`` and any surrounding whitespace are removed. Zeros are inserted after any sign,
    and codes longer than ``width`` are never truncated.
    """

    def pad(text: Column) -> Column:
        zeros = F.repeat(F.lit("0"), width - F.length(text))
        insert_pos = F.when(text.rlike(r"\A[+-]"), 2).otherwise(1)
        return F.when(~text.isin(BLANK_CODES), F.overlay(text, zeros, insert_pos, 0))

    without_decimals = F.replace(code.cast("string"), F.lit(".0"))
    return evaluate_once(
        F.regexp_replace(without_decimals, r"(?U)\A\s+|(?<!\s)\s++\z", ""), pad
    )


def is_numeral(text: Column) -> Column:
    """Check that all characters are numeric: true for ``12`` and ``½``, false for ``1.5``."""
    return text.rlike(r"\A\p{N}++\z")


def trigrams(text: Column) -> Column:
    """Return the distinct three-character substrings, or an empty array for shorter strings."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def words(text: Column) -> Column:
    """Return the distinct whitespace-separated words in a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\S+"), 0))
