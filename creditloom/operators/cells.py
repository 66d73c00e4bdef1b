"""Two-level range buckets for sorting a group's values without moving the whole group into one task.

A fine bucket spans a factor of exp(2^-32) and so holds at most about 2 million distinct doubles. A coarse bucket holds
4 million fine buckets, and there are 3 million coarse buckets. A window over the contents of one bucket is therefore
bounded regardless of ties or skew, and no sampling pass is needed to choose the boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log, shiftright, signum

MAX_WINDOW_ROWS = 250_000
LOG_OFFSET = (
    750  # Keeps log(x) + LOG_OFFSET positive even for the smallest positive double.
)


def nested_range_buckets(value: Column, max_rows: int | None = None) -> list[Column]:
    """Return the coarse and fine bucket ids of a finite value. Both are monotonically non-decreasing in the value.

    Return an empty list if a group is known to have at most ``max_rows`` rows and that many fit in one window.
    """
    if max_rows is not None and max_rows <= MAX_WINDOW_ROWS:
        return []
    log_magnitude = coalesce(log(F.abs(value)) + LOG_OFFSET, lit(0.0))
    fine_bucket = floor(signum(value) * log_magnitude * float(2**32))
    return [shiftright(fine_bucket, 22), fine_bucket]
