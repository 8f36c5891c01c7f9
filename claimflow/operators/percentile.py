"""Exact percentiles of a column without gathering its values in one place."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that one pass over the rows counts for each interval.
RANGES = 1024


def exact_percentiles(df: DataFrame, column: str, fractions: Sequence[float]) -> list[float] | None:
    """Continuous percentiles of a numeric ``column``, interpolated between neighbouring ranks.

    Each pass counts the values per range, and the next one looks only into the
    ranges that hold a wanted rank, until such a range holds one value. A pass
    sends at most ``RANGES`` counts per wanted rank to the driver, and no task
    holds the distinct values. Every pass reads ``df`` again, so write it out first
    if it is costly to compute. Nulls are left out. Returns None without values.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where("x is not null")
    n, low, high = values.agg(F.count("x"), F.min("x"), F.max("x")).first()
    if not n:
        return None
    places = [f * (n - 1) for f in fractions]
    # Each open interval: (lowest value, highest value, values below it) with the ranks, from 0, that it holds.
    open_intervals = {(low, high, 0): sorted({int(r) for p in places for r in (math.floor(p), math.ceil(p))})}
    found: dict[int, float] = {}
    while open_intervals:
        for (low, high, _), ranks in [*open_intervals.items()]:
            if low == high:
                found |= dict.fromkeys(ranks, low)
        open_intervals = {k: r for k, r in open_intervals.items() if k[0] < k[1]}
        if not open_intervals:
            break
        keys = sorted(open_intervals)
        interval = F.coalesce(*(F.when(F.col("x").between(low, high), F.lit(i)) for i, (low, high, _) in enumerate(keys)))
        lows, widths = (F.array(*map(F.lit, v)) for v in ([k[0] for k in keys], [k[1] / RANGES - k[0] / RANGES for k in keys]))
        ranged = values.select("x", interval.alias("i")).where("i is not null").select(
            "x", "i", F.least(F.floor((F.col("x") - lows[F.col("i")]) / widths[F.col("i")]), F.lit(RANGES - 1)).alias("range"))
        counts = ranged.groupBy("i", "range").agg(F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("i", "low").collect()
        refined: dict[tuple[float, float, int], list[int]] = {}
        for i, key in enumerate(keys):
            below = key[2]
            for part in (c for c in counts if c.i == i):
                inside = [r for r in open_intervals[key] if below <= r < below + part.n]
                if inside:
                    refined[part.low, part.high, below] = inside
                below += part.n
        open_intervals = refined
    return [found[math.floor(p)] + (found[math.ceil(p)] - found[math.floor(p)]) * (p - math.floor(p)) for p in places]
