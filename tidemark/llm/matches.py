"""Regular-expression matches with their positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def found_matches(text: Column, hint: Column, pattern: str, kind: str, accept: Callable, build: Callable) -> Column:
    """What ``build(match, before, after, start, end)`` makes of each accepted
    match.  ``hint`` is a cheaper test that every text with a match passes.

    The pieces between matches give the positions: a fold over pieces and
    matches adds up their lengths in code points.  Each step of a fold copies
    the results before it, so matches are folded in blocks of bounded size."""
    pieces = F.split(text, pattern, -1)
    parts = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pieces, lambda m, gap: F.struct(m.alias("m"), gap.alias("gap"))
    )
    following = F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1)))
    parts = F.zip_with(parts, following, lambda p, gap: F.struct(p["m"].alias("m"), p["gap"].alias("gap"), gap.alias("next")))
    empty = F.array().cast(f"array<{kind}>")

    def end_of(part: Column, at: Column) -> Column:
        return at + F.length(part["gap"]) + F.coalesce(F.length(part["m"]), F.lit(0))

    def step(seen: Column, part: Column) -> Column:
        end = end_of(part, seen["at"])
        made = build(part["m"], part["gap"], part["next"], seen["at"] + F.length(part["gap"]), end)
        found = F.when(part["m"].isNotNull() & accept(part["m"]), F.array_append(seen["found"], made))
        return F.struct(end.alias("at"), found.otherwise(seen["found"]).alias("found"))

    def in_blocks(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.slice(parts, first, BLOCK))
        starts = F.aggregate(
            blocks,
            F.array(F.lit(0)),
            lambda ends, block: F.array_append(ends, F.aggregate(block, F.element_at(ends, -1), lambda at, part: end_of(part, at))),
        )

        def folded(block: Column, at: Column) -> Column:
            return F.aggregate(block, F.struct(at.alias("at"), empty.alias("found")), step, lambda s: s["found"])

        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), folded))

    # As the argument of a lambda the parts are computed once.
    return F.when(hint, F.get(F.transform(F.array(parts), in_blocks), F.lit(0))).otherwise(empty)
