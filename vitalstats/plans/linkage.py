"""Registrations of one person found without the person number, by probabilistic record linkage.

Pairs are compared only where date and postcode agree, or one of them is missing and other fields
stand in for it. How far cause, age and sex agree tells matches from chance (Fellegi and Sunter, 1969). How
often they agree by chance follows from how common their values are; how often they do in
matches, and how many pairs match, is learned by expectation maximisation over counted patterns.
"""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.plans.registry import bare_code

#: Comparisons of a pair. ``same_age`` only counts where ages are ``close``, as corrected ones are.
FIELDS = ("cause", "close", "same_age", "sex")
#: Years by which close ages differ at most.
CLOSE_AGES = 2
#: What must agree for a pair to be compared, and the field that is missing on one side at least.
RULES = ((("date", "postcode"), None), (("date", "area"), "postcode"), (("year", "postcode"), "date"))
LEAST_PROBABILITY = 0.5
_ROUNDS = 200
_AGREES = (False, True, None)


def _registrations(rows: DataFrame) -> DataFrame:
    """One row per person number and load time, with comparable values."""
    return (rows.dropDuplicates(["upi_number", "loaded_at"])
            .select("upi_number", "loaded_at", F.col("date_of_registration").alias("date"), F.col("year_of_registration").alias("year"),
                    bare_code("postcode").alias("postcode"), bare_code("council_area").alias("area"),
                    bare_code("underlying_cause_of_death").alias("cause"), "age", "sex"))


def _pattern() -> Column:
    """The agreement of a pair ``a``, ``b`` as a number, with a digit to base 3 for each of ``FIELDS``: an index of ``_AGREES``."""
    same = lambda field: F.col(f"a.{field}") == F.col(f"b.{field}")
    close = F.abs(F.col("a.age") - F.col("b.age")) <= CLOSE_AGES
    compared = [same("cause"), close, F.when(close, same("age")), same("sex")]
    return sum((F.coalesce(agrees.cast("int"), F.lit(2)) * 3 ** i for i, agrees in enumerate(compared)), F.lit(0))


def _agreement(pattern: int) -> tuple:
    return tuple(_AGREES[pattern // 3 ** i % 3] for i in range(len(FIELDS)))


def _pairs(rows: DataFrame, keys: tuple[str, ...], missing: str | None, *conditions: Column) -> DataFrame:
    """Pairs ``a``, ``b`` that a rule compares, once each but in either order.

    There are far more of them than links, so they are counted or filtered as they are joined and never written.
    """
    once = F.struct("a.loaded_at", "a.upi_number") < F.struct("b.loaded_at", "b.upi_number")
    first = rows
    if missing is not None:
        # Only the few rows without the field meet others.
        first, once = rows.where(F.col(missing).isNull()), F.col(f"b.{missing}").isNotNull() | once
    return first.alias("a").join(rows.alias("b"), [*(F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys), *conditions, once])


def chance_agreement(rows: DataFrame) -> tuple[float, ...]:
    """How often two registrations agree in each of ``FIELDS`` by chance, from how common the values are."""

    def agreement(field: str, within: int = 0) -> float:
        counts = rows.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).cast("double").alias("n"))
        total = counts.agg(F.sum("n")).first()[0] or 1.0
        near = F.explode(F.sequence(F.col(field) - within, F.col(field) + within)) if within else F.col(field)
        others = counts.select(near.alias(field), F.col("n").alias("others"))
        return min(max((counts.join(others, field).agg(F.sum(F.col("n") * F.col("others"))).first()[0] or 0.0) / total ** 2, 1e-9), 1 - 1e-9)

    close = agreement("age", CLOSE_AGES)
    return agreement("cause"), close, min(agreement("age") / close, 1 - 1e-9), agreement("sex")


def _likelihood(pattern: tuple, agreement: tuple[float, ...]) -> float:
    return prod(p if agrees else 1 - p for agrees, p in zip(pattern, agreement) if agrees is not None)


def learn(counts: dict[tuple, int], chance: tuple[float, ...], matching: tuple[float, ...] | None = None
          ) -> tuple[float, tuple[float, ...]]:
    """The share of matches among pairs, and how often each field agrees in them.

    ``counts`` has the number of pairs of each pattern of agreement. Given ``matching``, only the share
    is learned.
    """
    share, agreement = 0.5, matching or (0.9,) * len(chance)
    total = sum(counts.values())
    for _ in range(_ROUNDS):
        weights = {}
        for pattern, n in counts.items():
            match = share * _likelihood(pattern, agreement)
            weights[pattern] = n * match / (match + (1 - share) * _likelihood(pattern, chance))
        # Half a pair on either side keeps every chance above 0 and below 1.
        share = (sum(weights.values()) + 0.5) / (total + 1)
        if matching is None:
            known = lambda i, values: sum(w for pattern, w in weights.items() if pattern[i] in values)
            agreement = tuple((known(i, (True,)) + 0.5) / (known(i, (True, False)) + 1) for i in range(len(chance)))
    return share, agreement


def linked_registrations(registrations: DataFrame) -> DataFrame:
    """Pairs of registrations that are one person with a probability of ``LEAST_PROBABILITY`` or more.

    The one loaded first is ``upi_number`` and ``loaded_at``. Person numbers only name the rows.
    """
    rows = _registrations(registrations).checkpoint()
    chance = chance_agreement(rows)
    counts = [{_agreement(pattern): n for pattern, n in _pairs(rows, *rule).groupBy(_pattern()).count().collect()} for rule in RULES]
    _, agreement = learn(counts[0], chance)
    first, second = F.struct("a.loaded_at", "a.upi_number"), F.struct("b.loaded_at", "b.upi_number")
    found = []
    for rule, own in zip(RULES, counts):
        share, _ = learn(own, chance, agreement)
        probabilities = [0.0] * 3 ** len(FIELDS)
        for pattern in range(len(probabilities)):
            match, other = (x * _likelihood(_agreement(pattern), y) for x, y in ((share, agreement), (1 - share, chance)))
            probabilities[pattern] = match / (match + other)
        likely = [pattern for pattern, p in enumerate(probabilities) if p >= LEAST_PROBABILITY]
        # Fields that agree in all likely pairs join them, so that others don't meet again.
        keys, missing = rule
        always = tuple(field for field, name in (("cause", "cause"), ("age", "same_age"), ("sex", "sex"))
                       if all(_agreement(pattern)[FIELDS.index(name)] for pattern in likely))
        found.append(_pairs(rows, keys + always, missing, _pattern().isin(likely)).select(
            F.least(first, second).alias("one"), F.greatest(first, second).alias("other"),
            F.get(F.array(*map(F.lit, probabilities)), _pattern()).alias("probability")))
    return reduce(DataFrame.unionByName, found).select(
        "one.upi_number", "one.loaded_at", F.col("other.upi_number").alias("other_upi_number"),
        F.col("other.loaded_at").alias("other_loaded_at"), "probability")
