"""Text cleaning for free-form region fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five customer and warehouse regions, in their canonical spelling.
REGIONS = ("Midwest", "South", "Southeast", "West", "Northeast")

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space. Plain trim() removes only the ASCII space.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_unicode_space(x) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(x), _EDGE_SPACE, "")


def canonical_region(x, unknown: str = "Unknown") -> Column:
    """Map a region to its canonical spelling, ignoring case and edge space.

    Anything that is not one of REGIONS after cleaning, null and empty text
    included, becomes ``unknown``.
    """
    cleaned = F.lower(strip_unicode_space(x))
    expr = None
    for name in REGIONS:
        cond = cleaned == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(unknown))
