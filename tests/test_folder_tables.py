"""Stream reports over tables stored as folders of several files."""

from __future__ import annotations

import os

from brickyard.operators.quality import color_code_audit
from brickyard.plans import catalog_queries, stream_queries

from .conftest import table_folder


def test_stream_reads_every_file_of_a_folder(spark, tmp_path):
    sets = spark.read.parquet(os.path.join(table_folder("sf0.001"), "build_sets.parquet"))
    sets.repartition(3).write.parquet(f"{tmp_path}/build_sets.parquet")
    streamed = stream_queries.release_counts_stream(spark, str(tmp_path)).collect()
    batch = catalog_queries.releases_by_year(spark, str(tmp_path)).collect()
    assert streamed and sorted(map(tuple, streamed), key=str) == sorted(map(tuple, batch), key=str)


def test_a_newline_makes_a_color_code_malformed(spark):
    colors = spark.createDataFrame([(1, "a", "ABCDEF\n"), (2, "b", "ABCDEF")], "id int, name string, rgb string")
    assert [r.id for r in color_code_audit(colors).collect()] == [1]
