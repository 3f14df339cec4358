"""Column-level helpers shared by all jobs (pure Spark expressions)."""

from loanlens.functions.columns import (
    INTEGER_TEXT,
    PLAIN_DECIMAL,
    as_event_time,
    epoch_micros,
    lenient_cast,
    month_start,
    safe_ratio,
    wall_clock,
)

__all__ = [
    "INTEGER_TEXT",
    "PLAIN_DECIMAL",
    "as_event_time",
    "epoch_micros",
    "lenient_cast",
    "month_start",
    "safe_ratio",
    "wall_clock",
]
