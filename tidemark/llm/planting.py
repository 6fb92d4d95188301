"""Made-up values planted in excerpts of real texts, so that a classifier can
learn from examples whose kind is known.

A form is text with the value between ``<<`` and ``>>``.  ``{digit:4}`` stands
for four random digits, ``{word}`` for a word of the surrounding text, and
further names for a random one of the choices given for them.
"""

from __future__ import annotations

import json
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOICES = {
    "digit": list(string.digits),
    "hex": list("0123456789abcdef"),
    "capital": list(string.ascii_uppercase),
    "upper": list(string.ascii_uppercase + string.digits),
    "any": list(string.ascii_letters + string.digits),
    "sign": list(string.ascii_letters + string.digits + "!&%$#?*+@^~-"),
    "word": [],  # taken from the text
}
FORMS = "array<struct<label:int,pieces:array<struct<part:int,place:int,literal:string,choices:array<string>,n:int>>>>"
REACH = 100  # characters of real text on either side


def _pieces(form: str, choices: dict[str, list[str]]) -> list[dict]:
    pieces = []
    for part, text in enumerate(re.split("<<|>>", form)):
        for i, piece in enumerate(re.split(r"(\{\w+(?::\d+)?\})", text)):
            name, _, n = piece[1:-1].partition(":")
            drawn = {"choices": choices[name], "n": int(n or 1)} if i % 2 else {"literal": piece}
            pieces.append({"part": part, "place": len(pieces)} | drawn)
    return pieces


def planted(docs: DataFrame, forms: dict[int, list[str]], choices: dict[str, list[str]]) -> DataFrame:
    """One row for each text of ``docs`` and each form: ``doc_id``, ``label``
    (the form's key), the ``text`` of an excerpt with the value in it, and the
    value's place, ``planted_start`` and ``planted_end``.  The same input gives
    the same values."""
    known = CHOICES | choices
    listed = json.dumps([{"label": k, "pieces": _pieces(f, known)} for k, fs in forms.items() for f in fs])
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text"), F.lit(1))).cast("int")
    left = F.regexp_replace(F.substring("text", F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH))), r"\S+$", "")
    right = F.regexp_replace(F.substring("text", at + 1, F.lit(REACH)), r"^\S+", "")
    words = F.regexp_extract_all(F.lower(F.concat(left, right)), F.lit(r"\p{L}{3,}"), F.lit(0))
    # Columns out of inline and explode are computed once; Spark would copy
    # plain expressions into every place that reads them.
    excerpts = docs.filter("text is not null").select(
        "doc_id", F.inline(F.array(F.struct(left.alias("left"), right.alias("right"), words.alias("words"))))
    )

    def filled(pieces: Column, form: Column, part: int) -> Column:
        def drawn(piece: Column) -> Column:
            def pick(i: Column) -> Column:
                place = F.xxhash64("doc_id", form, piece["place"], i)
                word = F.get("words", F.pmod(place, F.greatest(F.size("words"), F.lit(1))).cast("int"))
                choice = F.get(piece["choices"], F.pmod(place, F.greatest(F.size(piece["choices"]), F.lit(1))).cast("int"))
                return F.coalesce(choice, word, F.lit("word"))

            return F.coalesce(piece["literal"], F.array_join(F.transform(F.sequence(F.lit(1), piece["n"]), pick), ""))

        return F.array_join(F.transform(F.filter(pieces, lambda p: p["part"] == part), drawn), "")

    def excerpt(f: Column, i: Column) -> Column:
        before, value, after = (filled(f["pieces"], i, part) for part in range(3))
        return F.struct(
            f["label"].alias("label"),
            F.concat("left", before).alias("before"),
            value.alias("value"),
            F.concat(after, "right").alias("after"),
        )

    rows = excerpts.select("doc_id", F.explode(F.transform(F.from_json(F.lit(listed), FORMS), excerpt)).alias("f"))
    start = F.length("f.before")
    return rows.select(
        "doc_id",
        "f.label",
        F.concat("f.before", "f.value", "f.after").alias("text"),
        start.alias("planted_start"),
        (start + F.length("f.value")).alias("planted_end"),
    )
