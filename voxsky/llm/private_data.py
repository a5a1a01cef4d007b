"""Finding personal data: checked patterns, and boosted trees for the spans that patterns miss.

Every text is searched for e-mail addresses, IP addresses, card and phone numbers by a
strict pattern and a check such as the card numbers' check digit.  Such patterns fail
where data runs together, as in two card numbers with a space between them.  So
looser generators propose further spans, which may overlap.  Boosted trees learn
from the whole corpus in which format and context a proposal is a checked match, and
those they are sure of are added.

Texts are searched and scored by Spark's own functions.  The trees are fitted to counts of
proposals by feature, a table of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import saved

KINDS = ["email", "ip", "card", "phone"]

# A match begins where the one before ended or where its first run of characters
# does; possessive quantifiers keep long runs from being tried again and again.
_NAME = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{13,19})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
}
# What a text must hold for a search of the kind to be worth while.
HINT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{11}", "phone": r"\+[0-9]"}

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
FEATURES = ["kind", "digits", "marks", "checked", "before", "after"]


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _holds(kind: str, body: Column) -> Column:
    """Whether a match of a kind's pattern passes the kind's check."""
    if kind == "ip":
        return body.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(_digits(body)).between(13, 19) & F.call_function("luhn_check", _digits(body))
    if kind == "phone":
        return F.length(_digits(body)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: ``start``, ``end`` (exclusive, in characters) and ``body``."""
    gaps, bodies = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.zip_with(gaps, bodies, lambda g, b: F.struct(F.length(g).alias("gap"), b.alias("body"))), lambda s: s["body"].isNotNull())
    spans = "array<struct<start:int,end:int,body:string>>"

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        end = start + F.length(s["body"])
        span = F.struct(start.alias("start"), end.alias("end"), s["body"].alias("body"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), step, lambda done: done["spans"])


def _side(char: Column) -> Column:
    """Class of the character beside a span: 0 none or white space, 1 letter, 2 digit, 3 quote or equals sign, 4 other."""
    return (
        F.when(char.isNull() | char.rlike(r"^\s*$"), 0).when(char.rlike(r"^\p{L}"), 1).when(char.rlike("^[0-9]"), 2).when(char.rlike("^[\"'=]"), 3).otherwise(4)
    )


def _checked(text: Column, number: int) -> Column:
    """Matches of a kind's strict pattern that pass its check."""
    kind = KINDS[number]
    found = F.filter(_matches(text, STRICT[kind]), lambda s: _holds(kind, s["body"]))
    spans = F.transform(found, lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.when(text.rlike(HINT[kind]), spans).otherwise(F.array())


def _proposed(text: Column, number: int) -> Column:
    """What a kind's loose generator proposes, with the features that the trees look at."""
    kind = KINDS[number]

    def features(s: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.least(F.length(_digits(s["body"])), F.lit(20)).alias("digits"),
            F.least(F.length(F.regexp_replace(s["body"], "[A-Za-z0-9]", "")), F.lit(9)).alias("marks"),
            _holds(kind, s["body"]).cast("int").alias("checked"),
            _side(F.when(s["start"] > 0, F.substring(text, s["start"], F.lit(1)))).alias("before"),
            _side(F.substring(text, s["end"] + 1, F.lit(1))).alias("after"),
        )

    return F.when(text.rlike(HINT[kind]), F.transform(_matches(text, LOOSE[kind]), features)).otherwise(F.array())


@dataclass
class Stump:
    """A tree of one or two cuts: ``feature <= cut``, then on the right ``second <= second_cut``."""

    feature: int
    cut: int
    second: int
    second_cut: int
    values: tuple[float, float, float]

    def column(self, row: Column) -> Column:
        right = F.when(row[FEATURES[self.second]] <= self.second_cut, self.values[1]).otherwise(self.values[2])
        return F.when(row[FEATURES[self.feature]] <= self.cut, self.values[0]).otherwise(right)

    def value(self, x: np.ndarray) -> np.ndarray:
        right = np.where(x[:, self.second] <= self.second_cut, self.values[1], self.values[2])
        return np.where(x[:, self.feature] <= self.cut, self.values[0], right)


def boost(x: np.ndarray, good: np.ndarray, total: np.ndarray, rounds: int = 12, rate: float = 0.5) -> list[Stump]:
    """Gradient boosting for log-loss over a table of counts: ``good`` of ``total`` rows have features ``x``."""
    score, trees = np.zeros(len(x)), []

    def best(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[float, int, int]:
        found = (-1.0, 0, int(x[rows, 0].max()))
        for f in range(x.shape[1]):
            for cut in np.unique(x[rows, f])[:-1]:
                left = rows & (x[:, f] <= cut)
                right = rows & ~left
                gain = sum(slope[s].sum() ** 2 / (bend[s].sum() + 1) for s in (left, right))
                if gain > found[0] + 1e-9:
                    found = (gain, f, int(cut))
        return found

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend = good - total * p, total * p * (1 - p)
        everything = np.ones(len(x), bool)
        _, first, cut = best(everything, slope, bend)
        right = x[:, first] > cut
        _, second, second_cut = best(right, slope, bend) if right.any() else (0.0, 0, 0)
        parts = [~right, right & (x[:, second] <= second_cut), right & (x[:, second] > second_cut)]
        values = tuple(float(np.clip(rate * slope[s].sum() / (bend[s].sum() + 1), -2, 2)) for s in parts)
        trees.append(Stump(first, cut, second, second_cut, values))
        score += trees[-1].value(x)
    return trees


def thresholds(x: np.ndarray, good: np.ndarray, total: np.ndarray, score: np.ndarray, precision: float) -> list[float]:
    """For each kind the lowest score from which on ``precision`` of the proposals are checked matches."""
    out = []
    for kind in range(len(KINDS)):
        limit = float("inf")
        rows = np.flatnonzero(x[:, 0] == kind)
        for s in np.unique(score[rows]):
            above = rows[score[rows] >= s]
            if good[above].sum() >= precision * total[above].sum() and good[above].sum() >= 3:
                limit = float(s) - 1e-6
                break
        out.append(limit)
    return out


def find_private_data(docs: DataFrame, precision: float = 0.97) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``doc_id``, ``checked`` (the matches of strict patterns that pass
    their check) and ``added`` (what the trees add), arrays of ``kind`` (a
    position in ``KINDS``), ``start`` and ``end`` (exclusive), in characters,
    ordered by kind and start, a row per input row.  A proposal is added if it
    overlaps no checked span of its kind and no earlier proposal, and scores
    where ``precision`` of all proposals are checked matches.

    A null or empty text has no spans.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    checked = F.concat(*(_checked(text, n) for n in range(len(KINDS)))).alias("checked")
    proposed = F.concat(*(_proposed(text, n) for n in range(len(KINDS)))).alias("proposed")
    found = saved(docs.select("doc_id", checked, proposed), "spans")

    hit = F.exists("checked", lambda c: (c["kind"] == F.col("p.kind")) & (c["start"] == F.col("p.start")) & (c["end"] == F.col("p.end")))
    seen = found.select("checked", F.explode("proposed").alias("p")).select(*(F.col(f"p.{f}").alias(f) for f in FEATURES), hit.cast("int").alias("good"))
    rows = sorted(seen.groupBy(*FEATURES).agg(F.sum("good"), F.count("*")).collect())
    free = F.lit(False)
    table = np.array(rows, np.int64).reshape(-1, len(FEATURES) + 2)
    x, good, total = table[:, : len(FEATURES)], table[:, -2], table[:, -1]
    trees = boost(x, good, total) if len(rows) else []
    limits = thresholds(x, good, total, sum((t.value(x) for t in trees), np.zeros(len(x))), precision)

    def sure(p: Column) -> Column:
        score = reduce(lambda a, b: a + b, (t.column(p) for t in trees))
        return reduce(lambda a, b: a | b, ((p["kind"] == k) & (score >= limit) for k, limit in enumerate(limits) if limit < float("inf")), free)

    def apart(p: Column) -> Column:
        return ~F.exists("checked", lambda c: (c["kind"] == p["kind"]) & (c["start"] < p["end"]) & (p["start"] < c["end"]))

    added = F.filter("proposed", lambda p: apart(p) & sure(p)) if trees else F.slice("proposed", 1, 0)
    plain = F.transform(added, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.select("doc_id", "checked", plain.alias("added"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
