"""Secret scan: credentials left in texts.

Two generators with high recall propose every token of 16 or more characters
that mixes letters and digits, and every value assigned to a name such as
``password``, whatever its length and characters.  A random forest then removes
false positives, judging by the value's length, its changes between kinds of characters, how
much of it common words cover, whether it belongs to a path, and the words
around it.  The forest is trained on labelled findings; without any, it learns
from made-up secrets and look-alikes planted in texts of the corpus.

A random string is a secret wherever it stands.  Hexadecimal digits may as well
be a file's hash: they are a secret after a name such as ``token``, unless a
word such as ``checksum`` stands there too.

Everything is column expressions, so each text is read once, in place, with
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import bounded_sample, documents, free_name, whole_text
from tidemark.llm.matches import found_matches
from tidemark.llm.planting import planted
from tidemark.llm.trees import Score, fit_forest

TOKEN = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+"
NAMES = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|credentials?|auth)"
ASSIGNED = NAMES + r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?$"
NAMED_NEAR = NAMES + r"[^A-Za-z0-9]{0,6}$"
ASSIGNMENT = NAMES + r"[\"']?\s{0,3}[=:]\s{0,3}"
# A value in quotes ends at the closing one.  Any other ends at white space, the
# next assignment, a tag, or the punctuation before one of them.
VALUE = (
    r"""(?:"(?:[^"\\\n]|\\.)++(?=")|'(?:[^'\\\n]|\\.)++(?=')|["']?+"""
    r"""(?:[^\s"'<>&,;.)\]}]|&(?![\w.-]{1,40}=)|<(?![/A-Za-z])"""
    r"""|["'>,;.)\]}](?!\s?[\w.-]{1,40}[=:]|["'<>)\]},;.]{0,8}(?:\s|$)))++)"""
)
REFERENCE = r"""^[$%]?[{(<]|\w[(\[]|^[A-Za-z_]+\.[A-Za-z_.]+$|^(.)\1*$|^(?i:none|null|nil|true|false|undefined|str|string|required|optional)$"""
DIGEST = r"(?i)(?:\bsha-?\d|\bmd5|checksum|digest|\bhash|commit|revision|etag|integrity|fingerprint)"

FEATURES = ["length", "digits", "capitals", "changes", "distinct", "hex", "covered", "path", "named", "digest", "quoted", "equals", "reference"]
FINDING = f"struct<start:int,end:int,assigned:int,{','.join(f'{f}:double' for f in FEATURES)}>"

CHOICES = {
    "name": ["password", "passwd", "pwd", "secret", "client_secret", "token", "access_token", "api_key", "API_KEY", "apikey", "auth"],
    "reference": ["None", "null", "true", "undefined", "string", "required", "${PASSWORD}", "{{ password }}", "<password>", "********", "xxxxxxxx"]
    + ["os.environ['PASSWORD']", "getpass()", "self.password", "config.auth.token", "request.form['pwd']", "get_token(user)"],
    "digest": ["sha1", "sha256", "SHA-256", "md5", "checksum", "digest", "file hash", "commit", "revision", "etag"],
}
NAMED = ['{name} = "<<%s>>"', "{name}: <<%s>>", "{name}='<<%s>>'", '{"{name}": "<<%s>>"}', "https://{word}.example.org/?{name}=<<%s>>"]
BARE = ["<<%s>>", '"<<%s>>",', "- <<%s>>\n", "{word}: <<%s>>", "https://{word}.example.org/{word}/<<%s>>", "https://{word}.example.org/?{word}=<<%s>>"]
DIGESTS = ["{digest}: <<%s>>", '{digest} = "<<%s>>"', '{digest} {name} = "<<%s>>"', "{digest} {name}: <<%s>>"]

RANDOM = ["{any:20}", "{any:32}", "{any:40}", "{any:64}", "AKIA{upper:16}", "ghp_{any:36}", "sk_live_{any:24}", "xoxb-{digit:11}-{any:24}"]
HEX = ["{hex:32}", "{hex:40}", "{hex:64}", "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}"]
PATHS = ["/{word}/{word}/{word}/{word}{digit:2}", "{word}/{word}{digit:1}/{word}/{word}_{word}", "/{word}/{word}-{digit:1}/{word}/{word}"]
IDS = ["{word}-{word}-{word}-{digit:6}", "{word}_{word}_{word}{digit:4}", "{capital:3}-{digit:4}-{digit:10}", "{digit:8}T{digit:6}Z-{digit:4}"]

PASSWORDS = ["{sign:6}", "{sign:9}", "{sign:12}", "{sign:20}", "{word}{digit:2}", "{word}&{word}{digit:1}!", "{capital:1}{word}{digit:4}"]
QUOTED = ['{name} = "<<%s>>"', "{name}: '<<%s>>'", '{"{name}": "<<%s>>"}']
PHRASES = ["{word}", "{word}{word}", "{word} {word} {word} {word}", "{word}-{word}-{word}"]
PROSE = ["{name}: <<{word}>> {word} {word}", "{word} {name}: <<{word}>>, {word}", "{name}: <<{word}>>."]


def _forms(contexts: list[str], values: list[str]) -> list[str]:
    return [c.replace("%s", v) for c in contexts for v in values]


PLANTED = {
    1: _forms(NAMED + BARE, RANDOM) + _forms(NAMED, HEX + PASSWORDS) + _forms(QUOTED, PHRASES),
    0: _forms(BARE + DIGESTS, HEX) + _forms(NAMED + BARE, PATHS) + _forms(BARE, IDS) + _forms(NAMED, ["{reference}"] * 3) + PROSE * 3,
}


def common_words(docs: DataFrame, share: float = 0.01) -> list[str]:
    """The words of four or more letters that stand in at least ``share`` of
    all texts, longest first."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}+"), F.lit(0)))
    least = share * docs.filter("text is not null").count()
    seen = docs.select(F.explode(words).alias("word")).groupBy("word").count().filter(F.col("count") >= least)
    return sorted((r.word for r in seen.collect()), key=lambda w: (-len(w), w))


def _finding(words: list[str]):
    known = F.lit(",".join(words))

    def build(match: Column, before: Column, after: Column, start: Column, end: Column) -> Column:
        length = F.length(match)
        near = F.right(before, F.lit(24))
        digest = F.right(before, F.lit(48)).rlike(DIGEST + r"[^\n]{0,24}$")

        def count(kind: str) -> Column:
            return length - F.length(F.regexp_replace(match, kind, ""))

        borders = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])"
        values = {
            "length": length,
            "digits": count("[0-9]") / length,
            "capitals": count("[A-Z]") / length,
            "changes": (F.length(F.regexp_replace(match, borders, " ")) - length) / length,
            "distinct": F.size(F.array_distinct(F.split(match, ""))),
            "hex": match.rlike("^(?:[0-9a-f-]+|[0-9A-F-]+)$").cast("int"),
            "covered": F.aggregate(
                F.regexp_extract_all(match, F.lit(r"\p{Lu}{4,}+|\p{Lu}?\p{Ll}{3,}+"), F.lit(0)),
                F.lit(0),
                lambda n, word: n + F.when(F.find_in_set(F.lower(word), known) > 0, F.length(word)).otherwise(0),
            )
            / length,
            "path": (F.contains(match, F.lit("/")) | before.rlike(r"[./\\]$")).cast("int"),
            "named": F.when(digest, 0).otherwise(near.rlike(NAMED_NEAR).cast("int") + near.rlike(ASSIGNED).cast("int")),
            "digest": digest.cast("int"),
            "quoted": (near.rlike("[\"'=]$") | after.rlike("^[\"']")).cast("int"),
            "equals": near.rlike("=\\s{0,3}[\"']?$").cast("int"),
            "reference": match.rlike(REFERENCE).cast("int"),
        }
        assigned = near.rlike(ASSIGNED).cast("int").alias("assigned")
        return F.struct(
            start.alias("start"), end.alias("end"), assigned, *[values[f].cast("double").alias(f) for f in FEATURES]
        )

    return build


def _findings(text: Column, words: list[str]) -> Column:
    """What both generators propose; their findings may overlap."""
    mixed = lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]")
    finding = _finding(words)

    def assigned(match: Column, before: Column, after: Column, start: Column, end: Column) -> Column:
        value = F.regexp_replace(match, f"^{ASSIGNMENT}[\"']?", "")
        name = F.left(match, F.length(match) - F.length(value))
        return finding(value, F.concat(before, name), after, end - F.length(value), end)

    return F.concat(
        found_matches(text, text.rlike(TOKEN), TOKEN, FINDING, mixed, finding),
        found_matches(text, text.rlike(ASSIGNMENT), ASSIGNMENT + VALUE, FINDING, lambda m: F.lit(True), assigned),
    )


def _outermost(spans: Column) -> Column:
    """The spans that lie in no other one, in order."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"))))

    def step(kept: Column, s: Column) -> Column:
        span = F.struct(s["start"].alias("start"), (-s["back"]).alias("end"))
        return F.when(-s["back"] > F.coalesce(F.get(kept, F.size(kept) - 1)["end"], F.lit(0)), F.array_append(kept, span)).otherwise(kept)

    return F.aggregate(ordered, F.array().cast("array<struct<start:int,end:int>>"), step)


def planted_findings(docs: DataFrame, words: list[str], sample_rows: int = 100) -> DataFrame:
    """The features of made-up secrets (``secret`` 1) and look-alikes (0),
    each planted in at most ``sample_rows`` texts."""
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_rows)
    rows = planted(sample, PLANTED, CHOICES).withColumn("f", F.explode(_findings(F.col("text"), words)))
    meets = (F.col("f.start") < F.col("planted_end")) & (F.col("planted_start") < F.col("f.end"))
    return rows.filter(meets).select("doc_id", F.col("label").alias("secret"), "f.*")


def fit_findings(docs: DataFrame, words: list[str], sample_rows: int = 20000, labels: DataFrame | None = None) -> Score | None:
    """Fit the forest on ``labels`` (``doc_id``, ``start``, ``secret`` 0 or 1),
    reviewed findings in at most ``sample_rows`` texts, or else on planted
    ones.  None is returned where the findings are all of one kind."""
    if labels is None:
        rows = planted_findings(docs, words)
    else:
        sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_rows)
        rows = sample.select("doc_id", F.explode(_findings(whole_text(), words)).alias("f")).select("doc_id", "f.*")
        rows = rows.join(labels.select("doc_id", "start", "secret"), ["doc_id", "start"])
    rows = rows.withColumn("secret", F.col("secret").cast("double")).persist()
    try:
        kinds = rows.select("secret").distinct().count()
        return fit_forest(rows, FEATURES, "secret") if kinds == 2 else None
    finally:
        rows.unpersist()


def add_secrets(docs: DataFrame, score: Score | None, words: list[str], into: str, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with the secrets of each text in ``into``, an array of
    ``start`` and ``end`` in code points.  Without a forest, assigned values
    are secrets.  A null text has none."""
    name = free_name(docs, "findings")
    found = docs.withColumn(name, _findings(whole_text(text), words))

    def is_secret(f: Column) -> Column:
        return f["assigned"] == 1 if score is None else score([f[n] for n in FEATURES]) >= threshold

    return found.withColumn(into, _outermost(F.filter(F.col(name), is_secret))).drop(name)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of its secrets and where they are,
    written as ``start:end``."""
    docs = documents(spark, folder).select("doc_id", "text")
    words = common_words(docs)
    found = add_secrets(docs, fit_findings(docs, words), words, "secrets")
    spans = F.transform("secrets", lambda s: F.concat_ws(":", s["start"], s["end"]))
    return found.select("doc_id", F.size("secrets").cast("long").alias("n_secrets"), F.array_join(spans, ",").alias("spans"))
