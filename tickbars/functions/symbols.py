"""Symbol normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode White_Space (tab, newline, no-break space, em space...).
# F.trim only strips ASCII spaces, so a Unicode-aware pattern is used instead.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def normalize_symbol(col: Column | str) -> Column:
    """Edge whitespace removed, then upper case; inner characters are kept, NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, EDGE_WHITESPACE, ""))
