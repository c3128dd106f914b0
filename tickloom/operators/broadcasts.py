"""Broadcast hints behind a size check.

A side is broadcast only when it is known to be small: either its row count
is already at hand (``hint_small``) or it is counted up to the limit
(``broadcast_if_small``).  A larger side gets no hint, and the join is left to
adaptive execution, which picks broadcast or sort-merge from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold (a few narrow columns, well under the
# executors' broadcast budget).
BROADCAST_MAX_ROWS = 1_000_000


def hint_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its known row count is at most ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows (counted up to the limit)."""
    return hint_small(df, df.limit(max_rows + 1).count(), max_rows)
