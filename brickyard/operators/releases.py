"""Release trends: sets per year, per theme and per parent theme.

Set-level joins to themes pre-aggregate the set table by ``theme_id`` first,
so the name grouping (which needs ``min(name)`` as its label) only ever sees
one row per theme, and the theme table is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import name_key, name_like
from ..sources.catalog import DIMENSION_ROW_BOUND
from .hierarchy import theme_roots
from .joins import bounded_broadcast


def _themes_small(themes: DataFrame) -> DataFrame:
    return bounded_broadcast(themes, DIMENSION_ROW_BOUND["themes"])


def releases_by_year(sets: DataFrame) -> DataFrame:
    """Sets per year value, NULL year included (counting 0), oldest first."""
    return (
        sets.groupBy("year")
        .agg(F.count("year").alias("SetsReleased"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def years_by_releases(sets: DataFrame) -> DataFrame:
    """Sets per year value, busiest first (ties by year, NULL lowest)."""
    counts = sets.groupBy("year").agg(F.count("year").alias("SetsReleased"))
    return counts.orderBy(F.col("SetsReleased").desc(), F.col("year").asc_nulls_first())


def peak_release_years(sets: DataFrame, k: int = 1) -> DataFrame:
    """The first ``k`` rows of the busiest-first ranking."""
    return years_by_releases(sets).limit(k)


def sets_with_themes(sets: DataFrame, themes: DataFrame) -> DataFrame:
    t = _themes_small(themes).select("id", F.col("name").alias("theme_name"), "parent_id")
    return sets.join(t, sets.theme_id == t.id).select(*[sets[c] for c in sets.columns], "id", "theme_name", "parent_id")


def sets_per_theme(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Named sets per theme name (case and trailing spaces ignored), most first."""
    per_theme = sets.groupBy("theme_id").agg(F.count("name").alias("n"))
    t = _themes_small(themes)
    return (
        per_theme.join(t, per_theme.theme_id == t.id)
        .groupBy(name_key(t["name"]).alias("_k"))
        .agg(F.min(t["name"]).alias("name"), F.sum("n").alias("NumberOfSets"))
        .select("name", F.col("NumberOfSets").cast("bigint"))
        .orderBy(F.col("NumberOfSets").desc(), F.col("name").asc_nulls_first())
    )


def sets_in_theme(sets: DataFrame, themes: DataFrame, pattern: str = "%Harbor%") -> DataFrame:
    t = _themes_small(themes).filter(name_like("name", pattern)).select("id", F.col("name").alias("Theme"))
    return sets.join(t, sets.theme_id == t.id).select(
        F.col("name").alias("SetName"), "Theme", F.col("num_parts").alias("NumberOfParts"), F.col("year").alias("Released")
    )


def average_parts_per_theme(sets: DataFrame, themes: DataFrame, truncate: bool = False) -> DataFrame:
    """Mean declared piece count per theme name, highest first.

    Sums and counts are carried per theme id, then merged per name, so the
    average is exact. ``truncate=True`` gives the integer quotient instead.
    """
    per_theme = sets.groupBy("theme_id").agg(F.sum("num_parts").alias("s"), F.count("num_parts").alias("c"))
    t = _themes_small(themes)
    merged = (
        per_theme.join(t, per_theme.theme_id == t.id)
        .groupBy(name_key(t["name"]).alias("_k"))
        .agg(F.min(t["name"]).alias("Theme"), F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    avg = (F.col("s") / F.when(F.col("c") > 0, F.col("c"))).cast("double")
    if truncate:
        avg = F.floor(F.col("s") / F.when(F.col("c") > 0, F.col("c"))).cast("double")
    return merged.select("Theme", avg.alias("AverageParts")).orderBy(
        F.col("AverageParts").desc_nulls_last(), F.col("Theme").asc_nulls_first()
    )


def theme_set_sizes(sets: DataFrame, themes: DataFrame, pattern: str = "%Patrol%") -> DataFrame:
    t = _themes_small(themes).filter(name_like("name", pattern)).select(F.col("id").alias("_tid"))
    return sets.join(t, sets.theme_id == t._tid).select("name", "year", "num_parts")


def sets_under_parent(sets: DataFrame, themes: DataFrame, parent: str = "Harbor") -> DataFrame:
    """Sets filed in the direct children of every theme named ``parent``."""
    small = _themes_small(themes)
    p = small.filter(name_key("name") == name_key(F.lit(parent))).select(
        F.col("id").alias("_pid"), F.col("name").alias("ParentTheme")
    )
    child = small.select(F.col("id").alias("_tid"), F.col("name").alias("SubTheme"), F.col("parent_id").alias("_tparent"))
    pairs = F.broadcast(child.join(p, child._tparent == p._pid))
    return sets.join(pairs, sets.theme_id == pairs._tid).select(
        F.col("name").alias("SetName"), F.col("year").alias("Released"), F.col("num_parts").alias("Parts"),
        "ParentTheme", "SubTheme",
    )


def parent_releases(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """``year, _k, ParentTheme, n`` per year and parent-theme name, which ``_k`` compares.

    Sets without a parent theme or year drop out; the label is the smallest spelling in that year.
    """
    small = _themes_small(themes)
    child = small.select(F.col("id").alias("_tid"), F.col("parent_id").alias("_tparent"))
    parent = small.select(F.col("id").alias("_pid"), F.col("name").alias("_pname"))
    theme_parent = F.broadcast(child.join(parent, child._tparent == parent._pid))
    per_theme_year = (
        sets.filter(F.col("year").isNotNull())
        .groupBy("theme_id", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_theme_year.join(theme_parent, per_theme_year.theme_id == theme_parent._tid)
        .groupBy("year", name_key("_pname").alias("_k"))
        .agg(F.min("_pname").alias("ParentTheme"), F.sum("n").cast("bigint").alias("n"))
    )


def releases_by_parent_theme(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Sets per year and immediate parent-theme name; sets without a parent or year drop out."""
    return parent_releases(sets, themes).select("year", "ParentTheme", F.col("n").alias("SetsReleased"))


def release_points(feed: DataFrame) -> DataFrame:
    return feed.select("year", "SetsReleased").dropna()


def release_series(feed: DataFrame) -> DataFrame:
    """Number each parent theme's series by its first year, then name."""
    rows = feed.filter(F.col("ParentTheme").isNotNull())
    firsts = rows.groupBy("ParentTheme").agg(F.min("year").alias("_first"))
    numbered = firsts.withColumn(
        "series_id",
        F.row_number().over(Window.orderBy(F.col("_first").asc_nulls_first(), F.col("ParentTheme"))).cast("int"),
    )
    return rows.join(numbered, "ParentTheme").select("series_id", "ParentTheme", "year", "SetsReleased")


def set_roots(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """``theme_id, root_id, root_name`` for the theme ids of sets; unknown themes give NULL roots."""
    roots = bounded_broadcast(theme_roots(themes), DIMENSION_ROW_BOUND["themes"])
    return roots.select(F.col("id").alias("theme_id"), "root_id", "root_name")


def release_rollup(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Sets per (year, root theme) with yearly subtotals and a grand total."""
    per = sets.filter(F.col("year").isNotNull()).groupBy("year", "theme_id").agg(F.count(F.lit(1)).alias("n"))
    roots = set_roots(sets, themes)
    base = (
        per.join(roots, "theme_id", "left")
        .groupBy("year", name_key("root_name").alias("_k"))
        .agg(F.min("root_name").alias("RootTheme"), F.sum("n").alias("n"))
    )
    return (
        base.rollup("year", "_k")
        .agg(F.min("RootTheme").alias("RootTheme"), F.sum("n").alias("SetsReleased"), F.grouping_id().alias("_g"))
        .select(
            F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int").alias("level"),
            "year",
            F.when(F.col("_g") == 0, F.col("RootTheme")).alias("RootTheme"),
            F.col("SetsReleased").cast("bigint"),
        )
    )


def theme_activity_span(sets: DataFrame, themes: DataFrame) -> DataFrame:
    per = sets.groupBy("theme_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("active_years"),
        F.count(F.lit(1)).alias("sets"),
    )
    t = _themes_small(themes).select("id", "name")
    return per.join(t, per.theme_id == t.id).select("id", "name", "first_year", "last_year", "active_years", "sets")


def _year_counts(sets: DataFrame) -> DataFrame:
    return sets.filter(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("SetsReleased"))


def release_growth(sets: DataFrame) -> DataFrame:
    """Year-over-year change; windows run on the per-year totals only."""
    w = Window.orderBy("year").rangeBetween(-1, -1)
    c = _year_counts(sets)
    prev = F.coalesce(F.sum("SetsReleased").over(w), F.lit(0)).cast("bigint")
    return (
        c.withColumn("previous", prev)
        .withColumn("change", F.col("SetsReleased") - F.col("previous"))
        .withColumn(
            "growth", F.when(F.col("previous") != 0, F.col("change").cast("double") / F.col("previous"))
        )
        .select("year", "SetsReleased", "previous", "change", "growth")
    )


def rolling_release_average(sets: DataFrame) -> DataFrame:
    w = Window.orderBy("year").rangeBetween(-2, 0)
    c = _year_counts(sets)
    return c.select("year", "SetsReleased", (F.sum("SetsReleased").over(w) / F.lit(3.0)).alias("avg3"))


def set_size_median_by_year(sets: DataFrame) -> DataFrame:
    """Lower median and maximum of declared piece counts per year.

    Values are first counted per (year, num_parts), so each year's window sees
    one row per distinct size, never one row per set.
    """
    vals = (
        sets.filter(F.col("year").isNotNull() & F.col("num_parts").isNotNull())
        .groupBy("year", "num_parts")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w_all = Window.partitionBy("year")
    w_cum = Window.partitionBy("year").orderBy("num_parts").rowsBetween(Window.unboundedPreceding, 0)
    ranked = vals.withColumn("n", F.sum("c").over(w_all)).withColumn("cum", F.sum("c").over(w_cum))
    target = F.ceil(F.col("n") / 2)
    return ranked.groupBy("year").agg(
        F.first("n").alias("sets"),
        F.min(F.when(F.col("cum") >= target, F.col("num_parts"))).alias("median_parts"),
        F.max("num_parts").alias("max_parts"),
    ).select("year", F.col("sets").cast("bigint"), "median_parts", "max_parts")


def top_sets_per_theme(sets: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest sets by declared pieces in each theme id.

    ``row_number`` with a filter lets Spark cut each group to ``k`` rows before
    the shuffle, so a theme holding many sets never lands whole in one task.
    """
    w = Window.partitionBy("theme_id").orderBy(F.col("num_parts").desc(), F.col("set_num"))
    return (
        sets.filter(F.col("theme_id").isNotNull() & F.col("num_parts").isNotNull())
        .select("theme_id", "set_num", "name", "num_parts", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("theme_id", F.col("rank").cast("int"), "set_num", "name", "num_parts")
    )


def set_variants(sets: DataFrame) -> DataFrame:
    """Set numbers sharing a base (text before the last '-') across two or more rows."""
    base = F.when(
        F.instr("set_num", "-") > 0,
        F.expr("substring(set_num, 1, length(set_num) - locate('-', reverse(set_num)))"),
    ).otherwise(F.col("set_num"))
    return (
        sets.select(base.alias("base"), "set_num", "year")
        .groupBy("base")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_list("set_num")).alias("set_nums"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .filter(F.col("variants") >= 2)
    )


def duplicate_name_groups(sets: DataFrame) -> DataFrame:
    """Set names equal after NFC, case folding and white-space normalising,
    but spelled in two or more ways. Folding runs once per distinct spelling."""
    from ..functions.text import folded_name

    spellings = sets.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.withColumn("norm_name", folded_name("name"))
        .groupBy("norm_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("sets"))
        .filter(F.col("spellings") >= 2)
        .select("norm_name", "spellings", F.col("sets").cast("bigint"))
    )
