"""DataFrame -> DataFrame building blocks shared by the analysis plans."""

from vitalstats.operators.joins import (LOOKUP_MAX_BYTES, LOOKUP_MAX_ROWS, bounded_broadcast,
                                        lookup_join, lookup_size, regex_left_join)
from vitalstats.operators.reshape import complete_sum, pivot_measures, unpivot
from vitalstats.operators.windows import rolling_frame

__all__ = ["LOOKUP_MAX_BYTES", "LOOKUP_MAX_ROWS", "bounded_broadcast", "lookup_join",
           "lookup_size", "regex_left_join",
           "complete_sum", "pivot_measures", "unpivot", "rolling_frame"]
