"""Join helpers that stay safe when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_split_join(facts: DataFrame, dim: DataFrame, key: str, weight_col: str,
                   hot_share: float = 1e-3) -> DataFrame:
    """Inner-join ``facts`` to ``dim`` on ``key`` without a straggler task on hot keys.

    ``dim.weight_col`` must count the fact rows of each key (for example a document
    frequency).  Keys holding more than ``hot_share`` of all fact rows are hot; there
    can be at most ``1 / hot_share`` of them, so that part of ``dim`` has a proven size
    bound and is broadcast.  The remaining keys each hold few rows and join by an
    ordinary shuffle.
    """
    total = dim.select(F.sum(weight_col)).scalar()
    is_hot = F.col(weight_col) > total * F.lit(hot_share)
    hot = F.broadcast(dim.filter(is_hot))
    cold = dim.filter(~is_hot)
    hot_keys = F.broadcast(dim.filter(is_hot).select(key))
    hot_part = facts.join(hot, key)
    cold_part = facts.join(hot_keys, key, "left_anti").join(cold, key)
    return hot_part.unionByName(cold_part)
