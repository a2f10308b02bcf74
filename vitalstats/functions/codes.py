"""Cause-of-death code labels: three-character prefix, ICD-10 chapter and summary label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-10 chapter labels of the published tables, tested in this order (first match wins).
# Each entry: first letters that select it, a pattern that selects it when found anywhere in
# the three-character code (or None), and the label, spaces included.
CHAPTERS: list[tuple[str, str | None, str]] = [
    ("AB", None, "I.  Certain infectious and parasitic diseases"),
    ("C", "D[0-4][0-9]", "II.  Neoplasms"),
    ("", "D[5-8][0-9]", "III. Diseases of the blood and blood-forming organs and certain disorders involving the immune mechanism"),
    ("E", None, "IV. Endocrine, nutritional and metabolic diseases"),
    ("F", None, "V. Mental and behavioural disorders"),
    ("GH", None, "VI-VIII.  Diseases of the nervous system and the sense organs"),
    ("I", None, "IX. Diseases of the circulatory system"),
    ("J", None, "X. Diseases of the respiratory system"),
    ("K", None, "XI. Diseases of the digestive system"),
    ("L", None, "XII. Diseases of the skin and subcutaneous tissue"),
    ("M", None, "XIII. Diseases of the musculoskeletal system and connective tissue"),
    ("N", None, "XIV. Diseases of the genitourinary system"),
    ("O", None, "XV. Pregnancy, childbirth and the puerperium"),
    ("P", None, "XVI. Certain conditions originating in the perinatal period"),
    ("Q", None, "XVII. Congenital malformations, deformations and chromosomal abnormalities"),
    ("R", None, "XVIII. Symptoms, signs and abnormal clinical and laboratory findings, not elsewhere classified"),
    ("VWXY", None, "XX.  External causes of morbidity and mortality"),
    ("U", None, "XXII. Codes for Special Purposes"),
]

# Summary labels fixed by the full four-character cause, ahead of any grouping rule.
EXACT_CAUSE_LABELS: dict[str, str] = {
    "Y870": "Intentional self-harm",
    "Y871": "Assault",
    "Y872": "Event of undetermined intent",
}

# Every code of this first letter has this summary label, whatever the rules say.
LETTER_LABEL = ("C", "Malignant neoplasms")

# Category of the special-purpose letter in the first-letter scheme (the lookup lacks it).
SPECIAL_PURPOSE_CATEGORY = ("U", "COVID-19 confirmed/suspected")


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def code_prefix(cause: Column | str, length: int = 3) -> Column:
    """First ``length`` characters of a cause as given (no trimming or case change)."""
    return F.substring(_col(cause), 1, length)


def csv_text(value: Column | str) -> Column:
    """A text field as a CSV reader gives it: trimmed, with empty or ``NA`` read as null."""
    trimmed = F.regexp_replace(_col(value), r"^\s+|\s+$", "")
    return F.when(trimmed.isin("", "NA"), F.lit(None).cast("string")).otherwise(trimmed)


def chapter_of_code(code1: Column | str) -> Column:
    """ICD-10 chapter label of a three-character code, or null (no default chapter).

    Letters test the first character, case-sensitively; a range pattern matches anywhere.
    """
    code1 = _col(code1)
    first = F.substring(code1, 1, 1)
    expr = None
    for letters, pattern, label in CHAPTERS:
        tests = []
        if letters:
            tests.append(first.isin(*list(letters)))
        if pattern:
            tests.append(code1.rlike(pattern))
        test = tests[0] if len(tests) == 1 else tests[0] | tests[1]
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def cause_override(cause: Column | str) -> Column:
    """The fixed summary label of an exact four-character cause, else null."""
    cause = _col(cause)
    expr = None
    for code, label in EXACT_CAUSE_LABELS.items():
        expr = (F.when(cause == F.lit(code), F.lit(label)) if expr is None
                else expr.when(cause == F.lit(code), F.lit(label)))
    return expr


def summary_label(code1: Column | str, rule_description: Column | str,
                  icd_chapter: Column | str) -> Column:
    """Summary cause label of a classified death.

    Null when there is no code; ``Malignant neoplasms`` for any ``C`` code; else the rule label
    (exact-cause labels already folded in); else ``'Other in '`` and the chapter, ``NA`` when the
    chapter is unknown.
    """
    code1 = _col(code1)
    letter, label = LETTER_LABEL
    other = F.concat(F.lit("Other in "), F.coalesce(_col(icd_chapter), F.lit("NA")))
    return (F.when(code1.isNull(), F.lit(None).cast("string"))
            .when(F.substring(code1, 1, 1) == F.lit(letter), F.lit(label))
            .otherwise(F.coalesce(_col(rule_description), other)))
