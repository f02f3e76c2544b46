"""Column expressions shared by the reports: rounding, null-safe sums, dates, text."""

from dockside.functions.numeric import (
    clip0,
    exact_mean,
    exact_sum,
    r2,
    rint_long,
    safe_ratio,
    sum0,
)
from dockside.functions.text import canonical_region, strip_unicode_space

__all__ = [
    "canonical_region",
    "clip0",
    "exact_mean",
    "exact_sum",
    "r2",
    "rint_long",
    "safe_ratio",
    "strip_unicode_space",
    "sum0",
]
