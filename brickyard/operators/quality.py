"""Data-quality checks: NULL probes, key audits, profiles, integrity and duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import bounded_text
from .joins import bounded_broadcast


def null_key_probe(parts: DataFrame) -> DataFrame:
    """Counts non-NULL keys among rows whose key is NULL: always 0."""
    return parts.filter(F.col("part_num").isNull()).agg(F.count("part_num").alias("CountedKeys"))


def part_keys_as_text(parts: DataFrame, length: int = 20) -> DataFrame:
    return parts.select(bounded_text("part_num", length).alias("part_num"))


def rewrite_part_keys(parts: DataFrame, length: int = 20) -> DataFrame:
    """The parts table with each key cut to ``length`` characters, other columns unchanged."""
    return parts.withColumn("part_num", bounded_text("part_num", length))


_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def audit_key_column(df: DataFrame, column: str = "part_num", length: int = 20) -> DataFrame:
    """True NULLs, and keys an integer or bounded-text column would lose or alter.

    A key is an integer when it is an optional sign and ASCII digits that fit a
    signed 64-bit value; it is altered when that value, written back in plain
    decimal, is not the original text.
    """
    c = F.col(column)
    as_long = F.expr(f"try_cast(`{column}` AS BIGINT)")
    is_int = c.rlike(_INTEGER_TEXT) & as_long.isNotNull()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c.isNull()).alias("null_keys"),
        F.count_if(c.isNotNull() & ~is_int).alias("non_integer_keys"),
        F.count_if(is_int & (as_long.cast("string") != c)).alias("altered_keys"),
        F.count_if(F.length(c) > length).alias("too_long_keys"),
    )


def column_profile(
    tables: dict[str, DataFrame], catalog: str = "main", schema: str = "default"
) -> DataFrame:
    """One row per column of each table: type, row count and NULL count.

    Each table is scanned once with one aggregate over all its columns, then
    unpivoted to one row per column.
    """
    per_table = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)
        ]
        counted = df.agg(*aggs)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        stack = F.expr(
            "stack({n}, {args}) AS (COLUMN_NAME, DATA_TYPE, NULL_COUNT)".format(
                n=len(cols),
                args=", ".join(
                    f"'{c}', '{types[c]}', _n{i}" for i, c in enumerate(cols)
                ),
            )
        )
        per_table.append(
            counted.select(
                F.lit(catalog).alias("TABLE_CATALOG"),
                F.lit(schema).alias("TABLE_SCHEMA"),
                F.lit(name).alias("TABLE_NAME"),
                F.col("_rows").alias("ROW_COUNT"),
                stack,
            ).select(
                "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME", "DATA_TYPE",
                F.col("ROW_COUNT").cast("bigint"), F.col("NULL_COUNT").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, per_table)


def color_code_audit(colors: DataFrame) -> DataFrame:
    valid = F.col("rgb").rlike(r"^[0-9a-fA-F]{6}\z")
    problem = F.when(F.col("rgb").isNull(), "missing").when(~valid, "malformed")
    return colors.select("id", "name", "rgb", problem.alias("problem")).filter(F.col("problem").isNotNull())


def _dangling(child: DataFrame, col: str, parent: DataFrame, key: str, name: str, small: bool = False) -> DataFrame:
    """References are counted per distinct value before the anti-join, so a hot
    key crosses the shuffle once per partition, not once per row."""
    refs = child.select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull())
    keys = parent.select(F.col(key).alias("_ref")).distinct()
    if small:
        keys = bounded_broadcast(keys, 1_000_000)
    per_ref = refs.groupBy("_ref").agg(F.count(F.lit(1)).alias("n"))
    bad = per_ref.join(keys, "_ref", "left_anti")
    return bad.agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.count(F.lit(1)).alias("bad_keys"),
    )


def referential_integrity_report(t: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference matches nothing, per foreign key."""
    checks = [
        _dangling(t["themes"], "parent_id", t["themes"], "id", "themes_parent", small=True),
        _dangling(t["build_sets"], "theme_id", t["themes"], "id", "sets_theme", small=True),
        _dangling(t["inventories"], "set_num", t["build_sets"], "set_num", "inventories_set"),
        _dangling(t["inventory_parts"], "inventory_id", t["inventories"], "id", "lines_inventory"),
        _dangling(t["inventory_parts"], "part_num", t["parts"], "part_num", "lines_part"),
        _dangling(t["inventory_parts"], "color_id", t["colors"], "id", "lines_color", small=True),
        _dangling(t["inventory_sets"], "inventory_id", t["inventories"], "id", "bundles_inventory"),
        _dangling(t["inventory_sets"], "set_num", t["build_sets"], "set_num", "bundles_set"),
        _dangling(t["parts"], "part_cat_id", t["part_categories"], "id", "parts_category", small=True),
        _dangling(t["part_relationships"], "child_part_num", t["parts"], "part_num", "relationships_child"),
        _dangling(t["part_relationships"], "parent_part_num", t["parts"], "part_num", "relationships_parent"),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    cols = ["inventory_id", "part_num", "color_id", "quantity", "is_spare", "img_url"]
    # few lines recur, so counting before the shuffle would only hold a whole stretch of the file in memory
    return (
        lines.repartition(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
