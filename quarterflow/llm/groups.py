"""Joining rows with what was found out about their group, whatever share of the rows a group holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that are broadcast: at most about 20 MB on every executor.
LARGE_GROUPS = 100_000


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """The rows of ``rows``, each with the columns of its group; rows without one are left out.

    ``groups`` has a row per value of ``on``, in which null is a value like any
    other, and in ``size`` how many rows it stands for. It should be stored
    already, since it is read several times.

    A group with at least one in 100,000 of all rows is large. There can't be
    more than 100,000 of those, so they are broadcast, and their rows stay where
    they are. Only rows of smaller groups are shuffled, and no group fills a task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_GROUPS >= total
    named = groups.select(*(F.col(c).alias(f"of_{c}") for c in on), *(c for c in groups.columns if c not in on))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in on))
    large, small = F.broadcast(named.where(is_large)), named.where(~is_large)
    kept = [*rows.columns, *(c for c in groups.columns if c not in on)]
    others = rows.join(F.broadcast(named.where(is_large).select(*(f"of_{c}" for c in on))), same, "left_anti")
    return rows.join(large, same).select(*kept).unionByName(others.join(small, same).select(*kept))
