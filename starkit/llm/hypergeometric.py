"""Random counts of draws without replacement, as expressions over columns."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Standard deviations searched on either side of the likeliest count; what lies beyond is less likely than 2^-53.
REACH = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def uniform(*of: Column) -> Column:
    """A number from 0 to below 1 that depends on the given columns alone, so that a task run again draws the same."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(2.0**53)


def _walk(p: Column, up: bool, limit: Column) -> Column:
    """Step from the likeliest count: (chance relative to it, their sum, steps whose sum is within ``limit``)."""
    sign = 1 if up else -1
    steps = F.least(p["reach"], (p["high"] - p["mode"]) if up else (p["mode"] - p["low"]))
    offsets = F.when(steps > 0, F.sequence(F.lit(1).cast("long"), steps)).otherwise(F.array().cast("array<long>"))

    def step(state: Column, i: Column) -> Column:
        k = p["mode"] + i * sign - (1 if up else 0)  # the lower count of this step
        grow = (p["marked"] - k) * (p["picked"] - k).cast("double")
        shrink = (k + 1) * (p["total"] - p["marked"] - p["picked"] + k + 1).cast("double")
        chance = state["chance"] * (grow / shrink if up else shrink / grow)
        return F.struct(
            chance.alias("chance"),
            (state["sum"] + chance).alias("sum"),
            (state["passed"] + F.when(state["sum"] + chance <= limit, 1).otherwise(0)).alias("passed"),
        )

    start = F.struct(F.lit(1.0).alias("chance"), F.lit(0.0).alias("sum"), F.lit(0).alias("passed"))
    return F.aggregate(offsets, start, step)


def hypergeometric(marked: Column, total: Column, picked: Column, u: Column) -> Column:
    """How many of ``picked`` rows are marked, if ``marked`` of all ``total`` are: the quantile ``u`` of that law.

    Chances are taken relative to the likeliest count and summed outwards from it, so
    that no large factorials arise.
    """
    n = F.greatest(total, F.lit(1)).cast("double")
    spread = F.sqrt(picked * (marked / n) * (1 - marked / n) * F.greatest(1 - picked / n, F.lit(0.0)))
    limits = F.struct(
        marked.alias("marked"),
        total.alias("total"),
        picked.alias("picked"),
        F.greatest(F.lit(0).cast("long"), picked + marked - total).alias("low"),
        F.least(picked, marked).alias("high"),
        F.floor((picked + 1) / (n + 2) * (marked + 1)).cast("long").alias("mode"),
        (F.ceil(spread * REACH) + 4 * REACH).cast("long").alias("reach"),
    )
    inner = lambda p: p.withField("mode", F.greatest(p["low"], F.least(p["high"], p["mode"])))

    def drawn(p: Column) -> Column:
        everything = F.lit(math.inf)

        def choose(sums: Column) -> Column:
            at = u * (1 + sums["up"] + sums["down"])
            above = F.least(p["high"], p["mode"] + 1 + _walk(p, True, at - 1)["passed"])
            below = F.greatest(p["low"], p["mode"] - 1 - _walk(p, False, at - 1 - sums["up"])["passed"])
            return F.when(at < 1, p["mode"]).when(at < 1 + sums["up"], above).otherwise(below)

        return let(F.struct(_walk(p, True, everything)["sum"].alias("up"), _walk(p, False, everything)["sum"].alias("down")), choose)

    return let(let(limits, inner), drawn)
