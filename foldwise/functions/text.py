"""String and tag features."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    greatest,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from foldwise.functions.columns import (
    ColumnLike,
    UnmappedPolicy,
    as_column,
    flag,
    evaluate_once,
    recode,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NO_BREAK_SPACE = "\xa0"
MISSING_MARKERS = ("", "NA")


def strip(column: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    return btrim(column, lit(WHITE_SPACE))


def normalize_text(column: ColumnLike) -> Column:
    """Strip and lowercase text so that comparisons ignore case and surrounding whitespace."""
    return lower(strip(column))


def missing_to_null(
    column: ColumnLike, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Strip the text and replace missing-value ``markers`` with null."""
    text = strip(column)
    return when(~text.isin(*markers), text)


def replace(column: ColumnLike, old: str, new: str) -> Column:
    return F.replace(column, lit(old), lit(new))


def remove(column: ColumnLike, *literals: str) -> Column:
    """Remove all occurrences of each literal, in the order given."""
    return apply_replacements(column, [(literal, "") for literal in literals])


def remove_punctuation(column: ColumnLike) -> Column:
    """Remove ASCII punctuation."""
    return regexp_replace(column, r"\p{Punct}+", "")


def apply_replacements(
    column: ColumnLike, rules: Iterable[tuple[str | re.Pattern, str]]
) -> Column:
    """Apply ``(old, new)`` replacement rules in order, each to the output of the previous one.

    ``old`` is a literal string or a compiled regex. Literal replacement skips decoding and is several times faster.
    """
    text = as_column(column)
    for old, new in rules:
        text = (
            replace(text, old, new)
            if isinstance(old, str)
            else regexp_replace(text, old.pattern, new)
        )
    return text


def find_all(column: ColumnLike, pattern: str) -> Column:
    return regexp_extract_all(column, lit(pattern), 0)


def words(column: ColumnLike) -> Column:
    """Split text into tokens on Unicode whitespace."""
    return find_all(column, r"\P{IsWhite_Space}+")


def remove_stop_words(tokens: ColumnLike, stop_words: Sequence[str]) -> Column:
    """Remove ``stop_words`` from an array. Unlike ``array_except``, this preserves duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else as_column(tokens)
    )


def occurrences(column: ColumnLike, character: str) -> Column:
    return F.length(column) - F.length(remove(column, character))


def word_count(column: ColumnLike, blank_is_zero: bool = False) -> Column:
    """Count words as the number of spaces plus one. Null returns 0, as does blank text if ``blank_is_zero`` is set."""
    has_text = strip(column) != "" if blank_is_zero else isnotnull(column)
    return when(has_text, occurrences(column, " ") + 1).otherwise(0)


def list_length(column: ColumnLike) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(column), lit(0))


def extract_trailing_code(column: ColumnLike) -> Column:
    """Extract the integer code from text such as ``type 7``. Null or non-matching text returns 0."""
    digits = regexp_extract(column, r"^[^ ]+ ([0-9]{1,9})\z", 1)
    return when(digits != "", digits.cast("int")).otherwise(0)


def prefix_category(column: ColumnLike, categories: Mapping[str, str]) -> Column:
    """Return the category of the first matching prefix, or null if none matches."""
    identifier = as_column(column)
    return coalesce(
        *[
            when(identifier.startswith(prefix), name)
            for prefix, name in categories.items()
        ]
    )


def cross_key(
    columns: Sequence[ColumnLike], null_marker: str | None = None, separator: str = "|"
) -> Column:
    """Concatenate columns into a feature cross. Without a ``null_marker``, any null input makes the key null."""
    parts = [
        coalesce(as_column(column).cast("string"), lit(null_marker))
        for column in columns
    ]
    return concat(parts[0], *[concat(lit(separator), part) for part in parts[1:]])


def expand_tokens(column: ColumnLike, expansions: Mapping[str, str]) -> Column:
    """Replace whole space-delimited tokens, such as ``st`` with ``street``. Whitespace is preserved."""
    tokens = transform(
        split(column, " "), lambda token: recode(token, expansions, UnmappedPolicy.KEEP)
    )
    return array_join(tokens, " ")


def keyword_flags(
    column: ColumnLike, keywords: Sequence[str], no_match_col: str
) -> dict[str, Column]:
    """Build a ``has_<keyword>`` substring flag per keyword, plus a ``no_match_col`` flag for text with no matches."""
    text = as_column(column)
    flags = {f"has_{keyword}": flag(text.contains(keyword)) for keyword in keywords}
    return {**flags, no_match_col: 1 - greatest(lit(0), *flags.values())}


def to_underscore_token(column: ColumnLike) -> Column:
    """Convert a phrase to a single token by replacing spaces with underscores."""
    return replace(column, " ", "_")


def normalize_tags(column: ColumnLike) -> Column:
    """Normalize a tag array: drop nulls, remove no-break spaces, strip, lowercase and replace spaces with ``_``."""
    return transform(
        array_compact(column),
        lambda tag: to_underscore_token(normalize_text(remove(tag, NO_BREAK_SPACE))),
    )


def merge_synonyms(terms: ColumnLike, groups: Sequence[Sequence[str]]) -> Column:
    """Collapse each synonym group found in an array into a single occurrence of the group's first term."""

    def canonicalize(terms: Column) -> Column:
        canonical_terms = [
            when(arrays_overlap(terms, lit(list(group))), group[0]) for group in groups
        ]
        other_terms = remove_stop_words(
            terms, [synonym for group in groups for synonym in group]
        )
        return concat(other_terms, array_compact(array(*canonical_terms)))

    return evaluate_once(terms, canonicalize) if groups else as_column(terms)


def term_counts(terms: ColumnLike) -> Column:
    """Return a map from each distinct array element to its number of occurrences."""

    def count_terms(terms: Column) -> Column:
        distinct = array_distinct(terms)
        counts = transform(
            distinct,
            lambda term: array_size(terms) - array_size(array_remove(terms, term)),
        )
        return map_from_arrays(distinct, counts)

    return evaluate_once(terms, count_terms)


def pad_left(ids: ColumnLike, length: int) -> Column:
    """Return the last ``length`` IDs of an array, left-padded with zeros if it is shorter."""
    zeros = array_repeat(lit(0), length)
    return coalesce(F.slice(concat(zeros, ids), -length, length), zeros)
