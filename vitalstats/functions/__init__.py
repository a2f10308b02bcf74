"""Column -> Column helpers. All are built from ``pyspark.sql.functions`` and stay in codegen."""

from vitalstats.functions.ages import (AGE_BANDS, AGE_GROUPS, UNDER_25_GROUPS, age_band,
                                       age_bands, age_group)
from vitalstats.functions.codes import (code_prefix, cause_override, chapter_of_code,
                                        csv_text, summary_label)
from vitalstats.functions.names import normalise_names, snake_case_names
from vitalstats.functions.rates import (PER_POPULATION, Z_95, byar_lower, byar_upper,
                                        crude_rate, period_label)

__all__ = [
    "AGE_BANDS", "AGE_GROUPS", "UNDER_25_GROUPS", "age_band", "age_bands", "age_group",
    "code_prefix", "cause_override", "chapter_of_code", "csv_text", "summary_label",
    "normalise_names", "snake_case_names",
    "PER_POPULATION", "Z_95", "byar_lower", "byar_upper", "crude_rate", "period_label",
]
