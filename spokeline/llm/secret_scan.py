"""Secrets in texts: known forms by pattern, others by how random they look.

Two Markov models give the chance of each character after the one before it: one
for random strings, one for ordinary identifiers and words. The log-likelihood
ratio of a long token under the two tells which it resembles. Both are trained
on labelled tokens. All steps are SQL functions, so texts never leave the JVM.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Of the shorter runs none counts, so those that are long enough can be asked for directly.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
FIRST, CODES = 43, 80  # characters '+' to 'z'

# What may look random: long runs of these characters that are no value of a name.
LOOSE = rf"{ASSIGN[:-2]}{{6,}})|({TOKEN})"
# Runs that hold a known form, or are themselves such a name.
KNOWN = rf"{ACCESS}|{HEX}|(?i:password|passwd|secret|token|api_?key)(=|$)"

_SPANS = "array<struct<start: int, end: int>>"
BLOCK = 64  # matches; an array that grows match by match is copied each time


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Places of the pattern's matches whose ``group`` has at least ``least`` characters.

    A text is its matches and the gaps between them, so their lengths add up to
    the places: first within blocks of matches, then over the blocks.
    """
    p = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda t: F.char_length(t)).alias("gap"),
        F.transform(F.regexp_extract_all(text, p, 0), lambda t: F.char_length(t)).alias("match"),
        F.transform(F.regexp_extract_all(text, p, group), lambda t: F.char_length(t)).alias("group"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(done, part):
        begin = done["at"] + part["gap"]
        end = begin + F.coalesce(part["match"], F.lit(0))  # after the last match there is only a gap
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        found = F.when(part["group"] >= least, F.concat(done["found"], span)).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def in_blocks(parts):
        first = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        return F.transform(first, lambda k: F.aggregate(F.slice(parts, k, F.lit(BLOCK)), start, step))

    def joined(blocks):
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + b["at"])))
        moved = F.zip_with(
            blocks,
            F.slice(begins, F.lit(1), F.size(blocks)),
            lambda b, at: F.transform(b["found"], lambda s: F.struct((s["start"] + at).alias("start"), (s["end"] + at).alias("end"))),
        )
        return F.flatten(moved)

    return F.when(text.rlike(pattern), once(once(parts, in_blocks), joined)).otherwise(F.array().cast(_SPANS))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep inside other functions it is used."""
    return F.transform(F.array(value), use)[0]


def labelled_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(token, secret)`` for training: values of known forms, and the plain words of the same texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    values = F.concat(*(F.regexp_extract_all(text, F.lit(p), g) for p, g in ((ASSIGN, 2), (ACCESS, 0), (HEX, 0))))
    values = F.filter(values, lambda v: F.length(v) >= 16)
    plain = F.regexp_replace(F.regexp_replace(text, ASSIGN, " "), r"[A-Za-z]*[0-9][A-Za-z0-9]*", " ")
    words = F.regexp_extract_all(plain, F.lit(r"[A-Za-z_-]{6,}"), F.lit(0))
    return docs.select(F.explode(values).alias("token"), F.lit(True).alias("secret")).union(
        docs.select(F.explode(words).alias("token"), F.lit(False).alias("secret"))
    )


def train_ratios(tokens: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of characters, by ``CODES`` times the first plus the second.

    ``tokens`` is ``(token, secret)``. Only counts of character pairs, at most
    ``2 * CODES ** 2`` of them, reach the driver. Without tokens all ratios are 0.
    """
    codes = F.transform(F.split(F.regexp_replace("token", r"[^+-z]", ""), ""), lambda c: F.ascii(c) - FIRST)
    pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * CODES + b)
    rows = tokens.select("secret", F.explode(pairs).alias("pair")).where("pair is not null")
    counts = {(r.secret, r.pair): r.n for r in rows.groupBy("secret", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}

    def log_chances(secret: bool) -> list[float]:
        out = []
        for first in range(CODES):
            after = [counts.get((secret, first * CODES + second), 0) + 0.5 for second in range(CODES)]
            out += [math.log(n / sum(after)) for n in after]
        return out

    return [round(a - b, 4) for a, b in zip(log_chances(True), log_chances(False))]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """Sum of the ratios over the token's neighbouring characters."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(
        codes,
        start,
        lambda done, c: F.struct(
            c.alias("last"),
            (done["total"] + F.coalesce(F.get(table, done["last"] * CODES + c), F.lit(0.0))).alias("total"),
        ),
    )["total"]


def secret_spans(
    docs: DataFrame, ratios: list[float], least_ratio: float = 15.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, assign, access, hex, random)`` for every row of ``docs``: arrays of ``(start, end)``.

    ``assign`` are values given to a name such as ``password``, ``access`` and
    ``hex`` keys of known forms, ``random`` other tokens of 20 characters or more
    whose log-likelihood ratio reaches ``least_ratio``. The time grows with the length of a text. Null texts are empty and
    have no spans; repeated rows keep their own.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id",
        spans(text, ASSIGN, group=2, least=6).alias("assign"),
        spans(text, ACCESS).alias("access"),
        spans(text, HEX).alias("hex"),
        F.arrays_zip(
            spans(text, LOOSE, group=3, least=20).alias("place"),
            F.filter(F.regexp_extract_all(text, F.lit(LOOSE), F.lit(3)), lambda t: t != "").alias("token"),
        ).alias("loose"),
    )
    random = F.filter("loose", lambda t: ~t["token"].rlike(KNOWN) & (log_ratio(t["token"], ratios) >= least_ratio))
    new = F.transform(random, lambda t: t["place"])
    return found.select("id", "assign", "access", "hex", new.alias("random"))


def written_spans(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans in the given columns, by start, then in the order of ``kinds``."""

    def of_kind(n: int, kind: str) -> Column:
        return F.transform(
            kind,
            lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("n"), s["end"].alias("end"), F.lit(kind).alias("kind")),
        )

    in_order = F.sort_array(F.concat(*(of_kind(n, kind) for n, kind in enumerate(kinds))))
    return F.array_join(F.transform(in_order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
