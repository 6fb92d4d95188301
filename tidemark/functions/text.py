"""Tokenising text lines the way a word-count job splits them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def space_tokens(value: Column) -> Column:
    """Array of tokens: drop trailing U+0020 spaces, then split on every
    single space.

    An empty line gives one empty token, a line of only spaces gives none,
    and leading or doubled spaces give empty tokens.  Nothing but U+0020
    separates tokens; case, punctuation, tabs and accents are kept.
    """
    trimmed = F.rtrim(value)
    return F.when((value != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def tokenize(lines: DataFrame, value: str = "value", key: str = "line_id", token: str = "token") -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(key, F.posexplode(space_tokens(F.col(value))).alias("pos", token))
