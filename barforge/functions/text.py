"""String clean-up shared by symbol, key and header handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, line breaks, no-break
# spaces and the other separators. Spark's trim() removes only ASCII spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, "(?U)" + _EDGE_SPACE, "")


def normalize_symbol(col: Column) -> Column:
    """Trimmed, upper-cased symbol; empty strings become null."""
    cleaned = F.upper(strip_space(col))
    return F.when(cleaned != "", cleaned)
