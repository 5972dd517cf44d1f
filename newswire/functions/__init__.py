"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from newswire.functions.codes import classify_region, is_conflict, location_country
from newswire.functions.stats import safe_corr
from newswire.functions.time import (
    day_of,
    day_of_prefix,
    epoch_hour,
    hour_of_epoch,
    hour_of_prefix,
    hour_prefix,
    hour_start,
    time_of,
    year_of_prefix,
)
from newswire.functions.tokens import list_tokens

__all__ = [
    "classify_region",
    "day_of",
    "day_of_prefix",
    "epoch_hour",
    "hour_of_epoch",
    "hour_of_prefix",
    "hour_prefix",
    "hour_start",
    "is_conflict",
    "list_tokens",
    "location_country",
    "safe_corr",
    "time_of",
    "year_of_prefix",
]
