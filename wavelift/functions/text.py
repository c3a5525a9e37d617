"""String functions with source database semantics: '' is null and concatenation skips nulls."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType

# Unicode ranges containing accented Latin letters.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in ``df``."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, preserving whitespace and case."""
    string_cols = string_columns(df)
    return df.selectExpr(
        *[
            f"nullif(`{name}`, '') AS `{name}`" if name in string_cols else name
            for name in df.columns
        ]
    )


def concat_non_null(*columns: Column | str) -> Column:
    """Concatenate the non-null values, returning null if the result is empty."""
    return nullif(concat_ws("", *columns), lit(""))


def decode_prefix(
    column: str, prefix_map: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the label for the first prefix that ``column`` starts with, or ``default``."""
    code = col(column)
    matches = [
        when(code.startswith(prefix), label) for prefix, label in prefix_map.items()
    ]
    return coalesce(*matches, lit(default))


def _build_accent_mapping() -> tuple[str, str]:
    """Return lowercase accented Latin letters and their base letters for ``F.translate``."""
    letters = (chr(code_point) for block in _LATIN_BLOCKS for code_point in block)
    mapping = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    mapping = {
        letter: base
        for letter, base in mapping.items()
        if letter.islower() and base != letter
    }
    return "".join(mapping), "".join(mapping.values())


def normalise_name(name: Column) -> Column:
    """Lowercase a name and strip accents, punctuation and extra whitespace; return null if empty.

    Consecutive single letters are joined, so 's.r.o.' and 's. r. o.' both become 'sro'.
    """
    unaccented = regexp_replace(
        translate(lower(name), *_build_accent_mapping()), r"\p{M}", ""
    )
    words = trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
    return nullif(
        regexp_replace(words, r"(?<!\S)(\p{L}) (?=\p{L}(?!\S))", "$1"), lit("")
    )
