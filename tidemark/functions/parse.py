"""Column expressions that parse the raw line formats.

All parsing is JVM-side (``split``, ``rlike``, ``try_cast``) so it stays in
whole-stage code generation and pushes nothing through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fifth behaviour field: an optional minus sign and 1 to 11 decimal digits
# (whole seconds since 1970 UTC).  ``\z`` anchors at the true end of the text.
EPOCH_SECONDS_PATTERN = r"^-?[0-9]{1,11}\z"
# Second field of a 'key seconds' line: optional minus sign, digits, and an
# optional fraction.
END_OF_TIME_SECONDS = 253_402_300_800  # 10000-01-01 00:00 UTC
DECIMAL_SECONDS_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior")


def behavior_fields(value: Column) -> dict[str, Column]:
    """Split a ``user,item,category,behavior,epoch_seconds`` line.

    Fields are never trimmed and fields after the fifth are ignored.
    Returns the four text fields, ``ts`` (null unless valid), ``valid`` and
    ``error`` ('bad_line' for fewer than five fields, 'bad_timestamp' for a
    malformed fifth field, null when valid).
    """
    return behavior_parts(F.split(value, ",", -1))


def behavior_parts(parts: Column) -> dict[str, Column]:
    """``behavior_fields`` of a line already split on ','."""
    enough = F.size(parts) >= 5
    fifth = F.get(parts, 4)
    valid = enough & fifth.rlike(EPOCH_SECONDS_PATTERN)
    out = {
        name: F.when(valid, F.get(parts, i)) for i, name in enumerate(BEHAVIOR_FIELDS)
    }
    out["ts"] = F.when(valid, F.timestamp_seconds(fifth.try_cast("long")))
    out["valid"] = F.coalesce(valid, F.lit(False))
    out["error"] = (
        F.when(valid, F.lit(None).cast("string"))
        .when(enough, F.lit("bad_timestamp"))
        .otherwise(F.lit("bad_line"))
    )
    return out


def parse_behavior(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """All lines with typed behaviour columns plus ``valid`` and ``error``.

    The line is split once into an array column; Catalyst keeps that
    projection separate (``split`` is not cheap enough to inline into every
    field), so each line is split a single time."""
    parts = lines.select(*keep, F.split(F.col(value), ",", -1).alias("__parts"))
    f = behavior_parts(F.col("__parts"))
    return parts.select(*keep, *[f[c].alias(c) for c in (*BEHAVIOR_FIELDS, "ts", "valid", "error")])


def valid_behavior(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Only the lines that parse, with their typed columns."""
    return parse_behavior(lines, value, keep).where("valid").drop("valid", "error")


def page_views(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid behaviour lines whose behaviour is exactly ``pv``."""
    return valid_behavior(lines, keep=keep).where(F.col("behavior") == "pv")


def decimal_seconds_to_millis(text: Column) -> Column:
    """Decimal seconds text to whole milliseconds, truncated toward zero.

    Works on the digits themselves, so '1.001' is 1001 and '1.0009' is 1000
    exactly, with no floating-point rounding.  Null beyond the year 9999,
    where timestamps end.
    """
    negative = text.startswith("-")
    whole = F.regexp_extract(text, r"^-?([0-9]+)", 1).try_cast("long")
    frac = F.rpad(F.regexp_extract(text, r"\.([0-9]+)", 1), 3, "0").substr(1, 3).try_cast("long")
    magnitude = F.when(whole < END_OF_TIME_SECONDS, whole) * 1000 + frac
    return F.when(negative, -magnitude).otherwise(magnitude)


def key_line_fields(value: Column) -> dict[str, Column]:
    """Parse a ``key seconds`` line.

    Trailing U+0020 spaces are removed, then the line is split on single
    spaces (a tab is not a separator).  Returns ``key``, ``ts`` (millisecond
    precision), ``valid`` and ``error`` ('bad_line' / 'bad_seconds').
    """
    return key_line_parts(F.split(F.rtrim(value), " ", -1))


def key_line_parts(parts: Column) -> dict[str, Column]:
    """``key_line_fields`` of a line already stripped and split."""
    enough = F.size(parts) >= 2
    second = F.get(parts, 1)
    ms = decimal_seconds_to_millis(second)
    valid = enough & second.rlike(DECIMAL_SECONDS_PATTERN) & ms.isNotNull()
    return {
        "key": F.when(valid, F.get(parts, 0)),
        "ts": F.when(valid, F.timestamp_millis(ms)),
        "valid": F.coalesce(valid, F.lit(False)),
        "error": F.when(valid, F.lit(None).cast("string"))
        .when(enough, F.lit("bad_seconds"))
        .otherwise(F.lit("bad_line")),
    }


def parse_key_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """All lines with ``key``, ``ts``, ``valid`` and ``error`` (the line is
    split once)."""
    parts = lines.select(*keep, F.split(F.rtrim(F.col(value)), " ", -1).alias("__parts"))
    f = key_line_parts(F.col("__parts"))
    return parts.select(*keep, *[f[c].alias(c) for c in ("key", "ts", "valid", "error")])


def valid_key_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return parse_key_lines(lines, value, keep).where("valid").drop("valid", "error")
