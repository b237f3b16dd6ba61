"""Column-level helpers, all built from JVM-side Spark SQL functions."""

from tidemark.functions.keys import (
    SERVICE_EPOCH,
    SERVICE_SPAN_DAYS,
    hash_bucket,
    offset_date,
    service_start_date,
    surrogate_key,
)
from tidemark.functions.text import (
    UNKNOWN_OPERATOR,
    composite_label,
    default_unknown,
    fold_spaces,
    is_digits,
    parse_decimal,
    parse_int,
    trimmed,
)

__all__ = [
    "SERVICE_EPOCH",
    "SERVICE_SPAN_DAYS",
    "UNKNOWN_OPERATOR",
    "composite_label",
    "default_unknown",
    "fold_spaces",
    "hash_bucket",
    "is_digits",
    "offset_date",
    "parse_decimal",
    "parse_int",
    "service_start_date",
    "surrogate_key",
    "trimmed",
]
