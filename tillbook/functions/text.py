"""Column functions for trimming, casing and normalising free text."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    from_json,
    initcap,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    transform,
    trim,
    try_element_at,
    when,
)

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
# Regex matching zero or more of those characters.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings, which CSV exports use for missing values, to null."""
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip whitespace and return null if the result is empty."""
    # Fast path: stripping is slow, and ids and timestamps rarely need it.
    return coalesce(
        when(matches_fully(text, "[!-~]++"), to_column(text)),
        empty_to_null(strip(text)),
    )


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids `$`, which allows a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return isnull(text) | matches_fully(text, PADDING_PATTERN)


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters, so that "d'SOUZA-rao" becomes "D'Souza-Rao".

    `initcap` alone treats only spaces as word boundaries.
    """
    segments = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(segments, initcap), "")


def tidy_name(text: Column | str) -> Column:
    """Title-case a name and collapse its whitespace. Return null if it is blank."""
    collapsed = regexp_replace(trimmed(text), r"\p{IsWhite_Space}+", " ")
    only_needs_casing = matches_fully(text, r"\p{L}++(?: \p{L}++)*+")
    return when(only_needs_casing, initcap(text)).otherwise(title_case(collapsed))


def lookup_canonical_value(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the stripped, lower-cased text in a small mapping. Return null if it is missing.

    Unicode stripping dominates the cost, so a plain trim is tried first.
    """
    lookup_map = from_json(lit(json.dumps(mapping)), "map<string, string>")
    lookups = (
        try_element_at(lookup_map, lower(trim_fn(text))) for trim_fn in (trim, strip)
    )
    return coalesce(*lookups)


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none hold."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
