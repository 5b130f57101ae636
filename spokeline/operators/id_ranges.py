"""Look up a load's ids in a large stored table without reading all of it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 256


def rows_near(rows: DataFrame, ids: DataFrame, column: str = "order_id", parts: int = PARTS) -> DataFrame:
    """Rows of ``rows`` whose id may be in ``ids``; a join settles the rest.

    The span of ``ids`` is cut into equal parts, and only parts that hold an id pass. The filter reaches the
    Parquet scan, so that a few late ids among many recent ones don't open all that was stored between them.
    """
    low, high = ids.agg(F.min(column), F.max(column)).first()
    if low is None:
        return rows.limit(0)
    width = (high - low) // parts + 1
    part = F.expr(f"(`{column}` - {low}) div {width}")
    ranges: list[list[int]] = []
    for (k,) in sorted(ids.select(part).where(F.col(column).isNotNull()).distinct().collect()):
        start = low + k * width
        if ranges and ranges[-1][1] == start - 1:
            ranges[-1][1] += width
        else:
            ranges.append([start, start + width - 1])
    return rows.where(reduce(or_, [F.col(column).between(a, b) for a, b in ranges]))
