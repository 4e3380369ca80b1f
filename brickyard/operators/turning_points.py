"""Turning points of yearly series: stretches of years with a steady output.

A series is split so that the yearly counts of each stretch look like draws
around one level, with a charge for every stretch. The best split comes from
dynamic programming over the years; a series is one row with its yearly counts,
so all series are solved independently inside the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .releases import parent_releases

#: Scores closer than this share of their size count as equal.
TIE = 1e-9


def steady_stretches(counts: list[int]) -> list[int]:
    """The lengths of the stretches into which a series splits best.

    The score is the sum of S ln(S / L) over all stretches with S counts in L
    years, less ln(N) for each stretch of a series of N years. Of equally good
    splits the one with fewer stretches wins, then the one whose first
    different stretch is shorter.
    """
    n = len(counts)
    total = np.concatenate(([0], np.cumsum(counts)))
    # the best split of the years from i on: its score, stretches and first length
    score, stretches, length = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        s, years = total[i + 1 :] - total[i], np.arange(1, n - i + 1)
        reached = s * np.log(np.maximum(s, 1) / years) + score[i + 1 :] - np.log(n)
        best = np.flatnonzero(reached >= reached.max() - TIE * abs(reached.max()))
        j = best[np.lexsort((best, stretches[i + 1 :][best]))[0]]
        score[i], stretches[i], length[i] = reached[j], stretches[i + 1 + j] + 1, j + 1
    out, i = [], 0
    while i < n:
        out.append(int(length[i]))
        i += out[-1]
    return out


STRETCHES = "array<struct<stretch int, first_year int, last_year int, sets bigint, sets_per_year double>>"


def _stretches(series: pd.Series) -> pd.Series:
    def split(points) -> list[tuple]:
        released = {p["year"]: p["n"] for p in points}
        first, out = min(released), []
        counts = [released.get(y, 0) for y in range(first, max(released) + 1)]
        for years in steady_stretches(counts):
            sets, counts = sum(counts[:years]), counts[years:]
            out.append((len(out) + 1, first, first + years - 1, sets, sets / years))
            first += years
        return out

    return series.map(split)


def release_turning_points(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """The stretches of steady yearly releases of every parent theme.

    A theme's series runs from its first to its last year with releases, years
    without any counting 0. Its label is its smallest spelling over all years;
    parents without a name are left out.
    """
    named = parent_releases(sets, themes).filter(F.col("ParentTheme").isNotNull())
    series = named.groupBy("_k").agg(
        F.min("ParentTheme").alias("ParentTheme"), F.collect_list(F.struct("year", "n")).alias("series")
    )
    return series.select("ParentTheme", F.explode(F.pandas_udf(_stretches, STRETCHES)("series")).alias("s")).select("ParentTheme", "s.*")
