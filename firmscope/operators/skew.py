"""Joins in which a few keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is joined by broadcast; there can be at most 1 / HOT_SHARE such keys.
HOT_SHARE = 0.01


def join_values(rows: DataFrame, values: DataFrame, keys: list[str], size: str, n_rows: int) -> DataFrame:
    """Inner-join ``rows`` with ``values``, which has one row per key and the key's number of rows in ``size``.

    ``n_rows`` is at least the sum of all sizes. Rows of large keys stay where they are and get their values by broadcast;
    the others meet theirs in a shuffle. ``size`` is dropped.
    """
    large = F.col(size) > n_rows * HOT_SHARE
    hot, cold = F.broadcast(values.where(large).drop(size)), values.where(~large).drop(size)
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(cold, keys)
    return rows.join(hot, keys).unionByName(rest)
