"""The latest row per key, as an aggregate rather than a sort.

``max(struct(order..., values...))`` per key is a hash-partitioned aggregate with
a map-side partial step, so a key repeated many times is reduced inside each
task before the shuffle and never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Struct comparison is field by field, text by code points. Returned columns
    are the keys, then the order columns, then ``values``.
    """
    carried = [c for c in list(order) + list(values) if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in carried])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carried])
