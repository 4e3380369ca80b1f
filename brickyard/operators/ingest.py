"""Typed ingestion of the raw catalog with a quarantine for rejected rows.

Every table is read with its declared schema (keys stay text, nothing is
inferred), each row is checked, good rows go to the typed table and rejected
rows, with table name, reason and the row as JSON, go to the quarantine. Output
folders are overwritten, so running the job again replaces its earlier output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.catalog import DIMENSION_ROW_BOUND
from ..sources.storage import written

KEYED = ["themes", "colors", "part_categories", "parts", "build_sets", "inventories"]
INGESTED = [*KEYED, "inventory_parts", "inventory_sets", "part_relationships"]


def rejection_reason(name: str, df: DataFrame) -> Column:
    """NULL for a good row, otherwise why the row is rejected."""
    if name in KEYED:
        key = F.col(df.columns[0])
        copies = F.count(F.lit(1)).over(Window.partitionBy(key))
        return F.when(key.isNull(), "null_key").when(copies > 1, "duplicate_key")
    if name == "inventory_parts":
        return (
            F.when(F.col("inventory_id").isNull(), "null_inventory_id")
            .when(F.col("part_num").isNull(), "null_part_num")
            .when(F.col("quantity").isNull(), "null_quantity")
            .when(F.col("quantity") < 1, "quantity_below_1")
        )
    if name == "inventory_sets":
        return F.when(F.col("quantity") < 1, "quantity_below_1")
    if name == "part_relationships":
        return F.when(
            F.col("rel_type").isNull() | F.col("child_part_num").isNull() | F.col("parent_part_num").isNull(),
            "null_column",
        )
    return F.lit(None).cast("string")


def ingest_table(name: str, df: DataFrame, out: str) -> tuple[str, int, int, int]:
    """Write the good rows of ``df`` to ``out/tables/<name>`` and the rejected to the quarantine.

    Returns the table's name with the rows read, loaded and quarantined, counted while they are written.
    """
    cols = df.columns
    flagged = df.withColumn("_reason", rejection_reason(name, df))
    if name in KEYED and name not in DIMENSION_ROW_BOUND:
        # on tables that grow with the catalog the key check is a large shuffle: run it once for both
        # writes; row-level checks and the small fixed tables are cheaper to recompute than to store
        flagged = written(flagged, "ingest-checked")
    good, seen = F.col("_reason").isNull(), Observation()
    counted = flagged.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(good).alias("loaded"))
    counted.filter(good).select(*cols).write.mode("overwrite").parquet(f"{out}/tables/{name}")
    (
        flagged.filter(~good)
        .select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*cols)).alias("row")
        )
        .write.mode("overwrite")
        .parquet(f"{out}/quarantine/table_name={name}")
    )
    return name, seen.get["read"], seen.get["loaded"], seen.get["read"] - seen.get["loaded"]


def catalog_ingest(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Ingest all tables; returns ``table_name, rows_read, rows_loaded, rows_quarantined``."""
    report = [ingest_table(name, df, out) for name, df in tables.items()]
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_loaded long, rows_quarantined long")
