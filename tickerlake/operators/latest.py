"""Pick one row per key by an ordering, as an aggregation.

``groupBy(keys).agg(max(struct(order..., payload...)))`` is planned as an
aggregate with a partial (map-side) step, which sorts, so a hot key collapses
to one row per input partition before the shuffle. A window with ``row_number`` would
instead pull every row of the hot key into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str], newest: bool) -> DataFrame:
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, order_names)], *[F.col(c) for c in payload])
    agg = F.max(packed) if newest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one that is greatest in ``order`` (NULL lowest), then in the payload columns.

    ``payload`` lists the columns to return besides the keys, in order; by
    default every other column. Ties on ``order`` fall to the greatest payload.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    return _pick(df, keys, order, payload, newest=True)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one that is smallest in ``order`` (NULL lowest), then in the payload columns."""
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    return _pick(df, keys, order, payload, newest=False)


def nulls_last_asc(c) -> list[Column]:
    """Order terms for 'smallest, NULL last' inside an ascending struct comparison."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]
