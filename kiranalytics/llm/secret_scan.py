"""Find credentials in whole texts with column expressions alone.

Three patterns find assigned passwords, access keys and hexadecimal keys. On
top, a window slides over every long run of key-like characters: the counts of
the characters inside are updated for the one that enters and the one that
leaves, and with them the window's Shannon entropy. A run whose entropy
reaches the limit of its character class is a secret, unless it matches the
allow-list.

Positions are code points, ends exclusive. A null or empty text has no spans,
repeated rows each keep their own, and all other columns pass through. Column
names that start with two underscores are taken by intermediate results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Kinds of span in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_text")


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``characters`` (a regular expression's set) are secrets from ``limit`` bits per character on."""

    kind: str
    characters: str
    alphabet: str
    limit: float


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", "0123456789abcdefABCDEF", 3.0),
    CharacterClass("entropy_text", "A-Za-z0-9+/=_-", LETTERS + "0123456789+/=_-", 3.85),
)
WINDOW = 20

#: Runs that look random but are public by nature: UUIDs, paths of words that may end in a short number, and sample keys.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^/?([a-z]+[/_-])+([a-z]*|[0-9]{1,8})$",
    r"(?i)example|placeholder|changeme",
)

_SPAN = "struct<start:int,kind_no:int,end:int,value:string>"


def _positions(text: Column, hits: Column, pattern: str) -> Column:
    """Start, end and value of every match, from the lengths of the matches and of the text between them."""
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("found"))

    def step(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        found = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, start, step, lambda s: s["found"])


def _spans(found: Column, kind: str) -> Column:
    """Spans of one kind; matches of the assignment pattern need a value of six characters."""
    if kind == "assign":
        found = F.filter(found, lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    return F.transform(
        found, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind_no"), m["end"], m["value"])
    )


def _peak_entropy(value: Column, cls: CharacterClass, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters of ``value``."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(cls.alphabet), c) - 1)
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 2)]
    gain = F.array(*[F.lit(b - a) for a, b in zip(weight, weight[1:])])
    start = F.struct(
        F.array_repeat(F.lit(0), len(cls.alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(9e9).alias("low")
    )

    def step(s, pair):
        enters, leaves = pair["enters"], pair["leaves"]
        more = F.get(gain, F.get(s["counts"], enters))
        less = F.when(leaves >= 0, F.get(gain, F.get(s["counts"], leaves) - 1)).otherwise(0.0)
        total = F.when(enters == leaves, s["sum"]).otherwise(s["sum"] + more - less)
        counts = F.transform(s["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        low = F.when(pair["full"], F.least(s["low"], total)).otherwise(s["low"])
        return F.struct(counts.alias("counts"), total.alias("sum"), low.alias("low"))

    pairs = F.zip_with(
        codes,
        F.concat(F.array_repeat(F.lit(-1), window), F.slice(codes, 1, F.size(codes) - window)),
        lambda e, l: F.struct(e.alias("enters"), l.alias("leaves")),
    )
    pairs = F.transform(pairs, lambda p, i: F.struct(p["enters"], p["leaves"], (i >= window - 1).alias("full")))
    return F.aggregate(pairs, start, step, lambda s: F.lit(math.log2(window)) - s["low"] / window)


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    found: str = "secrets",
    classes: Sequence[CharacterClass] = CLASSES,
    window: int = WINDOW,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """Add ``found``: an array of (start, kind_no, end, value), by start and then kind.

    Matches of the three patterns always stay. Runs found by entropy are left
    out where they overlap one of those or an earlier character class, or match
    a pattern of ``allowed``.
    """
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    whole = F.coalesce(F.col(text), F.lit(""))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
    patterns |= {c.kind: f"[{c.characters}]{{{window},}}" for c in classes}
    hits = {f"__{k}": F.regexp_extract_all(whole, F.lit(p), F.lit(0)) for k, p in patterns.items()}
    places = {f"__{k}": F.when(F.size(f"__{k}") > 0, _positions(whole, F.col(f"__{k}"), p)) for k, p in patterns.items()}
    out = docs.withColumns(hits).withColumns(places)
    out = out.withColumn(found, F.concat(*[F.coalesce(_spans(F.col(f"__{k}"), k), none) for k in KINDS[:3]]))
    known = lambda m: F.exists(found, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    public = lambda m: reduce(or_, [m["value"].rlike(p) for p in allowed], F.lit(False))
    mixed = lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]")
    for cls in classes:
        peak = partial(_peak_entropy, cls=cls, window=window)
        runs = F.col(f"__{cls.kind}")
        more = _spans(F.filter(runs, lambda m: mixed(m) & ~known(m) & ~public(m) & (peak(m["value"]) >= cls.limit)), cls.kind)
        out = out.withColumn(found, F.when(runs.isNull(), F.col(found)).otherwise(F.concat(found, more)))
    return out.withColumn(found, F.array_sort(found)).drop(*hits)


def span_list(secrets: Column, kinds: Sequence[str] = KINDS) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, comma-joined in their order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    wanted = F.filter(secrets, lambda s: F.get(names, s["kind_no"]).isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret of ``text`` by ``mark``; overlapping spans are replaced once.

    The columns stay as they are. Texts without secrets, null ones included, are unchanged.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def put(state, span):
        fresh = span["start"] >= state["at"]
        kept = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["text"], kept, F.lit(mark))).otherwise(state["text"]).alias("text"),
        )

    clean = F.aggregate("__secrets", start, put, lambda s: F.concat(s["text"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    columns = docs.columns
    return scan_secrets(docs, text, "__secrets").withColumn(text, F.when(F.size("__secrets") > 0, clean).otherwise(F.col(text))).select(*columns)
