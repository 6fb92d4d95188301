"""Personal data in texts: finding it and redacting it.

Four formats are always taken: e-mail addresses, IPv4 addresses, payment card
numbers that pass the Luhn check, and international phone numbers.  Beyond
them, generators with high recall propose longer chains of digits, codes of
letters and digits, and spelled-out e-mail addresses; their spans may overlap.
Boosted trees decide from a span's format and the words around it whether it is
personal, such as a phone number without its country code.  They learn from
made-up personal data and look-alikes planted in texts of the corpus.

Everything is column expressions, so each text is read once, in place, with
no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import bounded_sample, documents, free_name, whole_text
from tidemark.llm.matches import found_matches
from tidemark.llm.planting import planted
from tidemark.llm.trees import Score, fit_boosted_trees, least_score

# Possessive quantifiers and lookbehinds keep these linear in the text's
# length; they match what the plain greedy forms match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CHAIN = r"(?<![0-9])\(?[0-9](?:[\x20().:/-]{0,2}+[0-9])++"
TIGHT = r"(?<![0-9])\(?[0-9](?:(?:\)[\x20]?|[.:/-])?+[0-9])++"
CODE = (
    r"(?<![A-Za-z0-9])[A-Z]{1,3}[0-9][A-Z0-9]*+(?![a-z])"
    r"(?:[\x20-](?:[A-Z]{4}(?=[\x20-][0-9])|[A-Z]{0,3}[0-9][A-Z0-9]*+)(?![a-z]))*+"
)
AT, DOT = (rf"(?:\x20?[\[({{]\x20?(?i:{w})\x20?[\])}}]\x20?|\x20(?i:{w})\x20)" for w in ("at", "dot"))
SPELLED = rf"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{{1,64}}(?:{DOT}[A-Za-z0-9_-]{{1,64}}){{0,3}}{AT}[A-Za-z0-9-]{{1,63}}(?:(?:{DOT}|\.)[A-Za-z0-9-]{{1,63}}){{1,4}}"

OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
KINDS = ("email", "ip", "card", "phone")
LEAST_DIGITS = 7

SPAN = "struct<kind:string,start:int,end:int>"
FEATURES = ["digits", "groups", "longest", "brackets", "hyphens", "dots", "spaces", "luhn", "glued", "quoted"]
FEATURES += ["slashes", "letters", "zero", "date", "spelled", "calls", "holder", "thing"]
CANDIDATE = f"struct<kind:string,start:int,end:int,{','.join(f'{f}:int' for f in FEATURES)}>"

DATE = r"^(?:1[5-9]|20)[0-9]{2}[./:-]?[01][0-9]|^[0-3]?[0-9][./-][0-3]?[0-9][./-](?:1[5-9]|20)?[0-9]{2}|^(?:1[5-9]|20)[0-9]{2}[\x20-]+(?:1[5-9]|20)[0-9]{2}(?![0-9])"
CALLS = r"(?i)\b(?:tel|t[ée]l[ée]|phone|call|mobile?|m[óo]vil|handy|fax|cell|whatsapp|sms)"
HOLDER = r"(?i)\b(?:ssn|social security|passport|reisepass|passeport|pasaporte|iban|account|konto|compte|cuenta|tax id|steuer|licen[cs]e|dni)"
THING = r"(?i)\b(?:isbn|issn|order|invoice|version|item|part|serial|model|ticket|article|doi|build|page|total|population|id\b)"

CHOICES = {
    "calls": ["tel.", "Telefon", "tél.", "phone", "call", "mobile", "móvil", "fax", "cell", "Handy"],
    "holder": ["SSN", "passport no.", "Reisepass", "passeport", "IBAN", "account", "Konto", "cuenta", "tax id", "driving license", "DNI"],
    "thing": ["ISBN", "order", "invoice", "version", "item", "part no.", "serial", "model", "ticket", "build", "total", "population", "id"],
    "year": [str(y) for y in range(1850, 2036)],
    "month": [f"{m:02}" for m in range(1, 13)],
    "day": [f"{d:02}" for d in range(1, 29)],
    "country": ["DE", "FR", "ES", "GB", "IT", "NL", "CH"],
    "domain": ["com", "org", "net", "de", "fr", "es"],
}
PHONES = ["({digit:3}) {digit:3}-{digit:4}", "{digit:3}-{digit:3}-{digit:4}", "{digit:3}.{digit:3}.{digit:4}", "0{digit:1} {digit:2} {digit:2} {digit:2} {digit:2}"]
PHONES += ["0{digit:2}/{digit:7}", "0{digit:3} {digit:6}", "0{digit:3}-{digit:7}", "0{digit:10}", "{digit:3} {digit:3} {digit:4}"]
HELD = ["{digit:3}-{digit:2}-{digit:4}", "{country}{digit:2} {digit:4} {digit:4} {digit:4} {digit:4} {digit:2}", "{country}{digit:20}", "GB{digit:2} {capital:4} {digit:4} {digit:4} {digit:4} {digit:2}"]
NAMED_ONLY = ["{digit:8}", "{digit:10}", "{digit:11}", "{capital:1}{digit:8}", "{capital:2}{digit:7}"]
SPELLINGS = ["{word} at {word} dot {domain}", "{word} dot {word} at {word} dot {domain}", "{word} [at] {word} [dot] {domain}", "{word}(at){word}.{domain}"]
THINGS = ["{year}-{month}-{day}", "{day}.{month}.{year}", "{day}/{month}/{year}", "{year}-{year}", "{year}{month}{day}", "{year}-{month}-{day} {day}:{day}:{day}"]
THINGS += ["978-{digit:1}-{digit:2}-{digit:6}-{digit:1}", "{digit:8}", "{digit:12}", "{digit:1}.{digit:2}.{digit:5}", "{capital:3}-{digit:5}", "{capital:2}{digit:6}"]


def _forms(contexts: list[str], values: list[str]) -> list[str]:
    return [c.replace("%s", v) for c in contexts for v in values]


PLANTED = {
    1: _forms(["<<%s>>", "{word} <<%s>>, {word}", "{calls} <<%s>>", "{calls}: <<%s>>"], PHONES)
    + _forms(["<<%s>>", "{holder} <<%s>>", "{holder}: <<%s>>"], HELD)
    + _forms(["{holder} <<%s>>", "{holder}: <<%s>>"], NAMED_ONLY)
    + _forms(["<<%s>>", "{word}: <<%s>>."], SPELLINGS),
    0: _forms(["<<%s>>", "{word} <<%s>>, {word}", "{thing} <<%s>>", "{thing}: <<%s>>"], THINGS)
    + _forms(["{thing} <<%s>>", "{thing}: <<%s>>"], NAMED_ONLY + ["{digit:10}", "0{digit:9}"]),
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, less 9 above 9; the sum
    must be a multiple of ten."""
    figures = F.split(F.reverse(digits), "")
    weighed = F.transform(
        F.filter(figures, lambda c: c != ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.when(c >= "5", 1).otherwise(0)),
    )
    return F.aggregate(weighed, F.lit(0), lambda total, figure: total + figure) % 10 == 0


def _is_ip(match: Column) -> Column:
    return match.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _span(kind: str) -> Callable:
    return lambda match, before, after, start, end: F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")
    )


def _candidate(kind: str) -> Callable:
    return lambda *place: _described(kind, *place)


def _described(kind: str, match: Column, before: Column, after: Column, start: Column, end: Column) -> Column:
    """A proposed span's position, format and neighbourhood."""
    near = F.right(before, F.lit(24))
    groups = F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")

    def count(mark: str) -> Column:
        return F.length(match) - F.length(F.replace(match, F.lit(mark), F.lit("")))

    values = {
        "digits": F.length(_digits(match)),
        "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "brackets": count("("),
        "hyphens": count("-"),
        "dots": count("."),
        "spaces": count(" "),
        "luhn": _passes_luhn(_digits(match)).cast("int"),
        "glued": (before.rlike(r"[\p{L}_]$") | after.rlike(r"^[\p{L}_]")).cast("int"),
        "quoted": (before.rlike("[\"'=/#:]$") | after.rlike("^[\"'=/#]")).cast("int"),
        "slashes": count("/"),
        "letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
        "zero": match.rlike(r"^\(?0").cast("int"),
        "date": match.rlike(DATE).cast("int"),
        "spelled": F.lit(int(kind == "address")),
        "calls": near.rlike(CALLS).cast("int"),
        "holder": near.rlike(HOLDER).cast("int"),
        "thing": near.rlike(THING).cast("int"),
    }
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), *[values[f].cast("int").alias(f) for f in FEATURES])


def _always(text: Column) -> list[Column]:
    """Spans of the four formats, one array for each."""
    return [
        found_matches(text, F.contains(text, F.lit("@")), EMAIL, SPAN, lambda m: F.lit(True), _span("email")),
        found_matches(text, text.rlike(IP), IP, SPAN, _is_ip, _span("ip")),
        found_matches(text, text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), CARD, SPAN, _is_card, _span("card")),
        found_matches(text, F.contains(text, F.lit("+")), PHONE, SPAN, _is_phone, _span("phone")),
    ]


def _proposed(text: Column) -> Column:
    """Digit chains with and without spaces, codes, all of at least seven
    digits or so, and spelled-out addresses, with their features."""
    long_enough = rf"[0-9](?:[\x20().:/-]{{0,2}}[0-9]){{{LEAST_DIGITS - 1}}}"
    enough = lambda m: F.length(_digits(m)) >= LEAST_DIGITS
    return F.concat(
        found_matches(text, text.rlike(long_enough), CHAIN, CANDIDATE, enough, _candidate("number")),
        found_matches(text, text.rlike(long_enough), TIGHT, CANDIDATE, enough, _candidate("number")),
        found_matches(text, text.rlike(CODE), CODE, CANDIDATE, enough, _candidate("account")),
        found_matches(text, text.rlike(AT), SPELLED, CANDIDATE, lambda m: F.lit(True), _candidate("address")),
    )


def _meets(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (start < s["end"]))


class NumberModel:
    """The score of a proposed span and the least score that makes it personal;
    without a threshold none is taken."""

    def __init__(self, score: Score | None, threshold: float | None):
        self.score, self.threshold = score, threshold

    def takes(self, chain: Column) -> Column:
        if self.score is None or self.threshold is None:
            return F.lit(False)
        return self.score([chain[f] for f in FEATURES]) >= self.threshold


def fit_numbers(docs: DataFrame, sample_rows: int = 150, precision: float = 0.999) -> NumberModel:
    """Fit the trees on personal data and look-alikes planted in at most
    ``sample_rows`` texts.  A third of the texts is held out to find the
    threshold that keeps ``precision``."""
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_rows)
    found = planted(sample, PLANTED, CHOICES).withColumn("c", F.explode(_proposed(F.col("text"))))
    rows = found.filter((F.col("c.start") < F.col("planted_end")) & (F.col("planted_start") < F.col("c.end"))).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part"),
        F.col("label").cast("double").alias("personal"),
        *[F.col(f"c.{f}").alias(f) for f in FEATURES],
    )
    rows = rows.persist()
    try:
        seen, held = rows.filter("part > 0"), rows.filter("part = 0")
        if seen.select("personal").distinct().count() < 2:
            return NumberModel(None, None)
        score = fit_boosted_trees(seen, FEATURES, "personal", trees=20, depth=5)
        scored = held.select("personal", score([F.col(f) for f in FEATURES]).alias("score"))
        return NumberModel(score, least_score(scored, "score", "personal", precision))
    finally:
        rows.unpersist()


def add_personal_spans(docs: DataFrame, model: NumberModel, into: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of each text in the column ``into``, a
    struct of arrays of spans (``kind``, ``start``, ``end`` in code points):
    one for each format in order of ``start``, and ``other`` for what the
    trees add, in order of ``kind`` and ``start``.

    Spans of one format never overlap; others may.  A null
    text has none."""
    sure, chains = free_name(docs, "sure"), free_name(docs, "chains")
    found = docs.withColumns(
        {
            sure: F.struct(*[c.alias(k) for k, c in zip(KINDS, _always(whole_text(text)))]),
            chains: _proposed(whole_text(text)),
        }
    )
    known = F.flatten(F.array(*[F.col(f"{sure}.{k}") for k in KINDS]))
    added = F.filter(F.col(chains), lambda c: model.takes(c) & ~_meets(known, c["start"], c["end"]))
    other = F.array_sort(F.array_distinct(F.transform(added, lambda c: F.struct(c["kind"], c["start"], c["end"]))))
    spans = F.struct(*[F.col(f"{sure}.{k}").alias(k) for k in KINDS], other.cast(f"array<{SPAN}>").alias("other"))
    return found.withColumn(into, spans).drop(sure, chains)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans of each format its text holds, all spans
    written as ``kind:start:end``, and a digest of those of the four
    formats."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = add_personal_spans(docs, fit_numbers(docs), "spans")
    base = F.flatten(F.array(*[F.col(f"spans.{k}") for k in KINDS]))
    return found.select(
        "doc_id",
        *[F.size(f"spans.{k}").cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.concat(base, F.col("spans.other"))).alias("spans"),
    )


def redact(docs: DataFrame, model: NumberModel) -> DataFrame:
    """``docs`` with each personal span of ``text`` replaced by its kind, such
    as ``[EMAIL]``; overlapping spans become one.  ``n_chars``, where there is
    such a column, is the new length.  Rows without personal data stay as they
    are."""
    name = free_name(docs, "personal")
    found = add_personal_spans(docs, model, name)
    spans = F.flatten(F.array(*[F.col(f"{name}.{k}") for k in (*KINDS, "other")]))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, s: Column) -> Column:
        piece = F.concat(
            F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")
        )
        pieces = F.when(s["start"] >= done["at"], F.array_append(done["pieces"], piece)).otherwise(done["pieces"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), pieces.alias("pieces"))

    def whole(done: Column) -> Column:
        rest = F.substring(F.col("text"), done["at"] + 1, F.length("text") - done["at"])
        return F.concat(F.array_join(done["pieces"], ""), rest)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    clean = F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, whole)).otherwise(F.col("text"))
    redacted = found.withColumn("text", clean)
    if "n_chars" in docs.columns:
        length = F.when(F.size(spans) > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        redacted = redacted.withColumn("n_chars", length.otherwise(F.col("n_chars")))
    return redacted.select(*docs.columns)
