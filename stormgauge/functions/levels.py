"""Risk-level expressions built from the limits of :mod:`stormgauge.scale`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormgauge.scale import LEVELS, LIMITS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def horizon_rank(total: Column | str, horizon: int) -> Column:
    """Rank (1-5) of the highest level whose limit for ``horizon`` (0 = 1h, 1 = 4h, 2 = 24h) the
    total reaches.  NULL and negative totals meet no limit and give rank 1."""
    t = _col(total)
    expr = F.lit(1)
    for rank, level in enumerate(LEVELS[1:], start=2):
        expr = F.when(t >= F.lit(LIMITS[level][horizon]), F.lit(rank)).otherwise(expr)
    return expr


def threshold_rank(p1: Column | str, p4: Column | str, p24: Column | str) -> Column:
    """Rank of the highest level any of the three trailing totals reaches."""
    return F.greatest(horizon_rank(p1, 0), horizon_rank(p4, 1), horizon_rank(p24, 2))


def level_of_rank(rank: Column | str) -> Column:
    """Level text of a rank 1-5; NULL for a NULL rank."""
    return F.element_at(F.array(*[F.lit(v) for v in LEVELS]), _col(rank).cast("int"))


def rank_of_level(level: Column | str) -> Column:
    """Rank 1-5 of an exactly matching level text, NULL for any other text."""
    lv = _col(level)
    expr = F.lit(None).cast("int")
    for rank, name in reversed(list(enumerate(LEVELS, start=1))):
        expr = F.when(lv == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def next_level(level: Column | str) -> Column:
    """The level one rank higher, with the top level wrapping round to the lowest."""
    return level_of_rank(F.pmod(rank_of_level(level), F.lit(len(LEVELS))) + 1)
