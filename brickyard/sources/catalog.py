"""Typed access to the catalog tables.

Every table is read with a declared schema, so part and set keys always stay
text and no type is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "themes": _struct(("id", _I), ("name", _S), ("parent_id", _I)),
    "colors": _struct(("id", _I), ("name", _S), ("rgb", _S), ("is_trans", _S)),
    "part_categories": _struct(("id", _I), ("name", _S)),
    "parts": _struct(("part_num", _S), ("name", _S), ("part_cat_id", _I), ("part_material", _S)),
    "build_sets": _struct(
        ("set_num", _S), ("name", _S), ("year", _I), ("theme_id", _I), ("num_parts", _I), ("img_url", _S)
    ),
    "inventories": _struct(("id", _L), ("version", _I), ("set_num", _S)),
    "inventory_parts": _struct(
        ("inventory_id", _L), ("part_num", _S), ("color_id", _I), ("quantity", _I), ("is_spare", _S), ("img_url", _S)
    ),
    "inventory_sets": _struct(("inventory_id", _L), ("set_num", _S), ("quantity", _I)),
    "part_relationships": _struct(("rel_type", _S), ("child_part_num", _S), ("parent_part_num", _S)),
    "part_list_changes": _struct(
        ("change_id", _L), ("list_id", _L), ("part_num", _S), ("color_id", _I), ("quantity", _I),
        ("changed_at", _TS), ("received_at", _TS),
    ),
    "part_stocks": _struct(("stock_id", _L), ("part_num", _S), ("color_id", _I), ("quantity", _I)),
    "archive_sets": _struct(("set_num", _S), ("theme_id", _I), ("year", _I)),
    "archive_set_parts": _struct(("set_num", _S), ("part_num", _S), ("color_id", _I), ("quantity", _I)),
}

# Tables whose size does not grow with the catalog (a theme tree, a palette and a
# category list), with a generous row bound used before broadcasting them.
DIMENSION_ROW_BOUND = {"themes": 100_000, "colors": 100_000, "part_categories": 100_000}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Catalog:
    """Lazily opened catalog tables under one folder.

    ``Catalog(spark, root).build_sets`` reads ``root/build_sets.parquet``. Each
    attribute is a plain DataFrame; nothing is cached or collected.
    """

    def __init__(self, spark: SparkSession, root: str):
        from ..runtime import ship_package

        self.spark = spark
        self.root = root
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
