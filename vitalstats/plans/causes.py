"""Cause-of-death classification and the cause count tables.

A death is classified from its three-character code ``code1``: the dictionary heading, every
hierarchy row of the code, the computed chapter, every grouping rule whose pattern is found in
the code, and a summary label. Overlapping rules and codes listed twice in the hierarchy give a
death several rows, and every count counts those copies.

The rule join is a regex theta join. It is run on the *distinct* codes (a few thousand at most,
however many deaths) and joined back on ``code1``. The count tables go further: deaths are first
reduced to ``(area, year, band, code1, exact-cause label, n)``, classified, and ``n`` is summed,
so no per-death row is ever joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.ages import age_band, age_group
from vitalstats.functions.codes import (SPECIAL_PURPOSE_CATEGORY, cause_override,
                                        chapter_of_code, code_prefix, summary_label)
from vitalstats.functions.rates import crude_rate, period_label
from vitalstats.operators.joins import lookup_join, regex_left_join
from vitalstats.plans import PERIOD_YEARS
from vitalstats.plans.lookups import CauseLookups

#: Age bands of the children and young people table.
YOUNG_BANDS = ("0-9", "10-19")

CLASSIFIED_COLUMNS = [
    "upi_number", "year", "date_of_registration", "age", "underlying_cause_of_death", "postcode",
    "council_area", "council_area_2019", "sex", "age_band", "age_group", "code1",
    "code_description", "icd3_description", "icd_10_family", "icd_10_chapter", "icd_1digit",
    "icd_chapter", "rule_description", "nrs_sum_list",
]


def rule_matches(codes: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per code and matching rule (``code1, regex, rule_description``).

    ``codes`` holds a ``code1`` column; nulls are dropped and the rest made distinct here. A
    code no rule matches gives one row with null rule columns. A rule listed twice gives two.
    """
    distinct = codes.select("code1").where(F.col("code1").isNotNull()).distinct()
    return (regex_left_join(distinct, "code1", rules, "regex")
            .select("code1", "regex", F.col("description").alias("rule_description")))


def classify(rows: DataFrame, lookups: CauseLookups, per_death: bool = True) -> DataFrame:
    """Add the code lookups, chapter, rule label and summary label to rows with ``code1`` and
    ``cause_label`` (the exact-cause label, or null).

    Rows multiply by hierarchy matches times rule matches (at least one each). Lookup keys
    match nulls to nulls.

    ``per_death`` says the rows are registrations, as many as the data: then the rule matches
    are computed first and broadcast, so the rows stream through map-side joins only. Reduced
    rows (bounded by the key space) leave the choice to adaptive execution instead.
    """
    headings = lookups.headings.withColumnRenamed("description", "code_description")
    hierarchy = lookups.hierarchy
    matches = rule_matches(rows, lookups.rules).drop("regex")
    out = lookup_join(rows, headings, [("code1", "code1")])
    out = lookup_join(out, hierarchy, [("code1", "icd3")])
    if per_death:
        # The matches derive from the rows themselves: computed first from the rows' distinct
        # codes and written as a checkpoint, their size is known before the join is planned, so
        # under the bound they are broadcast and the rows are never shuffled for the join.
        out = lookup_join(out, matches.checkpoint(eager=True), [("code1", "code1")])
    else:
        out = (out.alias("_c").join(matches.alias("_m"),
                                    F.col("_c.code1").eqNullSafe(F.col("_m.code1")), "left")
               .select("_c.*", "_m.rule_description"))
    rule = F.coalesce(F.col("cause_label"), F.col("rule_description"))
    chapter = chapter_of_code(F.col("code1"))
    return (out.withColumn("icd_1digit", F.substring("code1", 1, 1))
            .withColumn("icd_chapter", chapter)
            .withColumn("rule_description", rule)
            .withColumn("nrs_sum_list", summary_label("code1", "rule_description", "icd_chapter")))


def with_cause_keys(cohort: DataFrame) -> DataFrame:
    """Cohort rows with age labels, ``code1`` and the exact-cause label."""
    return cohort.withColumns({
        "age_band": age_band(F.col("age")),
        "age_group": age_group(F.col("age")),
        "code1": code_prefix("underlying_cause_of_death"),
        "cause_label": cause_override("underlying_cause_of_death"),
    })


def classified_deaths(cohort: DataFrame, lookups: CauseLookups) -> DataFrame:
    """Every cohort registration with its labels and lookups, one row per lookup match."""
    return classify(with_cause_keys(cohort), lookups).select(*CLASSIFIED_COLUMNS)


def cause_counts(cohort: DataFrame, keys: tuple[str, ...] = ("council_area", "year", "age_band")
                 ) -> DataFrame:
    """Cohort reduced to ``keys + (code1, cause_label)`` with ``n`` registrations each.

    This is the only pass over registrations the count tables make; it is partially aggregated
    before the shuffle.
    """
    return (with_cause_keys(cohort).groupBy(*keys, "code1", "cause_label")
            .agg(F.count(F.lit(1)).alias("n")))


def classified_counts(cohort: DataFrame, lookups: CauseLookups,
                      keys: tuple[str, ...] = ("council_area", "year", "age_band")) -> DataFrame:
    """Classified rows of the reduced cohort; ``n`` counts the classified deaths of a row.

    The reduced cohort is read twice (for its distinct codes and for the join back), and the
    optimizer would answer the distinct codes with a second scan of the registrations. So it is
    written once as a reliable checkpoint in the cluster's checkpoint folder: its size is bounded
    by the key space (areas x years x bands x codes), the registrations are scanned once, and a
    lost executor does not send the job back to them.
    """
    return classify(cause_counts(cohort, keys).checkpoint(eager=True), lookups, per_death=False)


def with_letter_category(classified: DataFrame, letters: DataFrame) -> DataFrame:
    """Add ``condition_category``: the special-purpose letter's category, else the lookup's."""
    letter, category = SPECIAL_PURPOSE_CATEGORY
    joined = lookup_join(classified, letters, [("icd_1digit", "diag_1_letter")])
    return joined.withColumn("condition_category",
                             F.when(F.col("icd_1digit") == F.lit(letter), F.lit(category))
                             .otherwise(F.col("condition_category")))


def deaths_by(classified: DataFrame, label: str) -> DataFrame:
    """Yearly deaths per area, band and ``label`` from classified (reduced) rows."""
    return (classified.groupBy("council_area", "year", "age_band", label)
            .agg(F.sum("n").cast("bigint").alias("deaths")))


def period_by(classified: DataFrame, label: str,
              period: tuple[int, int] = PERIOD_YEARS) -> DataFrame:
    """Deaths over ``period`` per area, band and ``label`` (a total, not a mean)."""
    return (classified.where(F.col("year").between(*period))
            .groupBy("council_area", "age_band", label)
            .agg(F.sum("n").cast("bigint").alias("deaths"))
            .select("council_area", period_label(*period).alias("period"), "age_band", label,
                    "deaths"))


def _young(cohort: DataFrame, period: tuple[int, int], bands: tuple[str, ...]) -> DataFrame:
    """Cohort rows of the period within the ages that ``bands`` (``'0-9'``, ...) span."""
    ages = [int(age) for band in bands for age in band.split("-")]
    return cohort.where(F.col("year").between(*period) & F.col("age").between(min(ages), max(ages)))


def young_causes(cohort: DataFrame, lookups: CauseLookups,
                 period: tuple[int, int] = PERIOD_YEARS, bands: tuple[str, ...] = YOUNG_BANDS
                 ) -> DataFrame:
    """Table D: deaths at young ages over the period per area, band and code, with the
    hierarchy joined on after counting (so a code listed twice appears twice)."""
    return young_causes_of(classified_counts(_young(cohort, period, bands), lookups), lookups.hierarchy, period, bands)


def young_causes_of(classified: DataFrame, hierarchy: DataFrame,
                    period: tuple[int, int] = PERIOD_YEARS, bands: tuple[str, ...] = YOUNG_BANDS
                    ) -> DataFrame:
    """Table D from classified reduced rows (``council_area, year, age_band, code1,
    code_description, n``)."""
    counted = (classified.where(F.col("year").between(*period) & F.col("age_band").isin(*bands))
               .groupBy("council_area", "age_band", "code1", "code_description")
               .agg(F.sum("n").cast("bigint").alias("deaths"))
               .withColumn("period", period_label(*period)))
    joined = lookup_join(counted, hierarchy, [("code1", "icd3")])
    return joined.select("council_area", "period", "age_band", "code1", "code_description",
                         "deaths", "icd3_description", "icd_10_family", "icd_10_chapter")


def young_causes_by_summary(cohort: DataFrame, lookups: CauseLookups,
                            period: tuple[int, int] = PERIOD_YEARS,
                            bands: tuple[str, ...] = YOUNG_BANDS) -> DataFrame:
    """Deaths at young ages over the period per area, band and summary label."""
    return (classified_counts(_young(cohort, period, bands), lookups)
            .where(F.col("age_band").isin(*bands))
            .groupBy("council_area", "age_band", "nrs_sum_list")
            .agg(F.sum("n").cast("bigint").alias("deaths"))
            .select("council_area", period_label(*period).alias("period"), "age_band",
                    "nrs_sum_list", "deaths"))


def cause_rates_by_band(period_summary: DataFrame, person_years: DataFrame,
                        areas: DataFrame) -> DataFrame:
    """Cause-specific rates: period deaths per summary label over the band's person-years."""
    link = areas.select("council_area", "hscp2019name")
    pop = person_years.select("hscp2019name", "age_band", "pop")
    with_name = lookup_join(period_summary, link, [("council_area", "council_area")])
    joined = (with_name.alias("_d").join(
        pop.alias("_p"),
        (F.col("_d.hscp2019name") == F.col("_p.hscp2019name"))
        & (F.col("_d.age_band") == F.col("_p.age_band")), "left")
        .select("_d.*", "_p.pop"))
    return joined.select("council_area", "period", "age_band", "nrs_sum_list", "deaths", "pop",
                         crude_rate("deaths", "pop").alias("deaths_rate"))
