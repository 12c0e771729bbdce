"""Secrets in texts: known forms, and random strings told apart by character Markov models.

Everything is an SQL expression on the text column. One model is counted from
random strings and one from ordinary words and identifiers of the corpus. A string
is taken for a secret when it is likelier under the first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in the order in which spans at one place are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
#: Strings that the models judge, and the characters they may hold: "+" to "z".
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Parts of such strings, for a random one among ordinary ones.
PART = r"[A-Za-z0-9]{20,}"
_LOW, _WIDE = ord("+"), ord("z") - ord("+") + 1
_SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Start, kind, end and text of each match, in code points: gaps and matches alternate."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(
        F.split(text, pattern, -1),
        found,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("found")),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPANS)
    whole = F.filter(parts, lambda part: part["found"].isNotNull())
    spans = F.aggregate(whole, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _judged(word: Column) -> Column:
    """Whether the models decide on a string: it is long and has letters."""
    return (F.length(word) >= 20) & word.rlike("[A-Za-z]")


def _blanked(text: Column, spans: str) -> Column:
    """The text with spaces in place of the spans, as long as before."""

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        blank = F.repeat(F.lit(" "), F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["at"])))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], kept, blank).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def fit_model(docs: DataFrame, text: str = "text", sample: int = 2000) -> Column:
    """The log-likelihood ratio of each pair of characters, random over ordinary, as an array.

    Ordinary strings are the words and identifiers of about ``sample`` texts chosen by
    hash, as written and in capitals, without those of a known form and those still to
    be judged. Random strings are digests of numbers in the usual alphabets.
    """
    spark = docs.sparkSession
    total = max(1, docs.count())
    chosen = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).where(
        F.pmod(F.xxhash64("text", F.length("text")), F.lit(total)) < sample
    )
    plain = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    ordinary = chosen.select(F.explode(F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("word"))
    ordinary = ordinary.where(~_judged(F.col("word")))
    ordinary = ordinary.select(F.explode(F.array("word", F.upper("word"))).alias("word"), F.lit(0).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    forms = F.array(digest, F.upper(digest), F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", "-_"))
    random = spark.range(3000).select(F.explode(forms).alias("word"), F.lit(1).alias("random"))
    pairs = ordinary.union(random).select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("pair")
    )
    seen = {(row.random, row.pair): row.n for row in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    rows: dict[tuple[int, str], int] = {}
    for (kind, pair), n in seen.items():
        rows[kind, pair[0]] = rows.get((kind, pair[0]), 0) + n

    def share(kind: int, a: str, b: str) -> float:
        return (seen.get((kind, a + b), 0) + 0.5) / (rows.get((kind, a), 0) + 0.5 * _WIDE)

    letters = [chr(_LOW + i) for i in range(_WIDE)]
    ratios = [f"{math.log(share(1, a, b) / share(0, a, b)):.3f}" for a in letters for b in letters]
    return F.split(F.lit(" ".join(ratios)), " ").cast("array<double>")


def _ratio(word: Column, model: Column) -> Column:
    """The mean log-likelihood ratio over the pairs of neighbouring characters."""
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) - _LOW)
    before = F.slice(codes, F.lit(1), F.length(word) - 1)
    after = F.slice(codes, F.lit(2), F.length(word) - 1)
    ratios = F.zip_with(before, after, lambda a, b: F.get(model, a * _WIDE + b))
    return F.aggregate(ratios, F.lit(0.0), lambda total, ratio: total + ratio) / (F.length(word) - 1)


def with_spans(docs: DataFrame, model: Column, text: str = "text", least: float = 0.5) -> DataFrame:
    """Rows (doc, text, base, spans): the input row, its text, the spans of known forms, and all spans.

    A span has start and end in code points (end exclusive), kind (its place in KINDS)
    and the text found. What known forms leave of the text is searched for strings of 20
    characters or more with letters. They count as random when their mean ratio exceeds
    ``least``; if not, so may their parts between separators. A null text is an empty one.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    value = lambda span: F.length(F.regexp_extract(span["found"], ASSIGN, 2))
    rows = rows.select(
        "doc",
        "text",
        F.filter(_spans(F.col("text"), ASSIGN, 0), lambda span: value(span) >= 12).alias("assign"),
        _spans(F.col("text"), ACCESS, 1).alias("access"),
        _spans(F.col("text"), HEX, 2).alias("hex"),
    )
    rows = rows.select("doc", "text", F.array_sort(F.concat("assign", "access", "hex")).alias("base"))
    rows = rows.select("doc", "text", "base", _blanked(F.col("text"), "base").alias("left"))
    is_random = lambda span: _judged(span["found"]) & (_ratio(span["found"], model) > least)
    rows = rows.select(
        "doc",
        "text",
        "base",
        F.filter(_spans(F.col("left"), CANDIDATE, 3), is_random).alias("random"),
        _spans(F.col("left"), PART, 3).alias("parts"),
    )
    apart = lambda span: ~F.exists("random", lambda r: (r["start"] < span["end"]) & (span["start"] < r["end"]))
    random = F.concat("random", F.filter("parts", lambda span: apart(span) & is_random(span)))
    return rows.select("doc", "text", "base", F.array_sort(F.concat("base", random)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda span: F.concat_ws(":", F.get(kinds, span["kind"]), span["start"], span["end"])
    return F.array_join(F.transform(spans, one), ",")


def redact(docs: DataFrame, model: Column, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret replaced by ``mark``; other texts, null ones too, and all columns stay."""

    def step(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        new = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring("text", state["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(F.col("doc")[text])
    return with_spans(docs, model, text).select(
        *[clean.alias(name) if name == text else F.col("doc")[name].alias(name) for name in docs.columns]
    )
