"""Stream jobs survive stops and restarts: processing the files in several runs
from one checkpoint gives the same table as one batch job over all rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from brickyard.sources.catalog import SCHEMAS, read_table
from brickyard.streaming import jobs
from brickyard.plans.compare import same_rows

from .conftest import table_folder


def split_table(name: str, pieces: int) -> list[str]:
    """Write the table as ``pieces`` consecutive files in a fresh folder; return their paths."""
    src = pq.read_table(os.path.join(table_folder("odd"), f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-src.num_rows // pieces)
    paths = []
    for i in range(pieces):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(src.slice(i * step, step), p)
        paths.append(p)
    return paths


def staged_runs(spark, name, pieces, run):
    """Feed the pieces in two runs that share one checkpoint, then run once more with nothing new."""
    paths = split_table(name, pieces)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = len(paths) // 2
    results = []
    for batch in (paths[:half], paths[half:], []):
        for p in batch:
            shutil.copy(p, src)
        stream = jobs.file_stream(spark, src, SCHEMAS[name], files_per_batch=1)
        results.append(run(stream, work))
    return results


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_release_counts_stream_restart(spark):
    from brickyard.operators.releases import releases_by_year

    def run(stream, work):
        return jobs.release_counts_stream(stream, f"{work}/out", f"{work}/ckpt")

    results = staged_runs(spark, "build_sets", 3, run)
    want = collect(releases_by_year(read_table(spark, table_folder("odd"), "build_sets")))
    assert same_rows(collect(results[2]), want)


def test_part_frequency_stream_restart(spark):
    from brickyard.operators.parts import part_totals

    def run(stream, work):
        return jobs.part_frequency_stream(stream, f"{work}/out", f"{work}/ckpt")

    results = staged_runs(spark, "inventory_parts", 4, run)
    want = collect(part_totals(read_table(spark, table_folder("odd"), "inventory_parts")))
    assert same_rows(collect(results[1]), want)
    assert same_rows(collect(results[2]), want)


def test_changes_per_day_stream_counts_late_rows_in_their_day(spark):
    from pyspark.sql import functions as F

    def run(stream, work):
        return jobs.list_changes_per_day_stream(stream, f"{work}/out", f"{work}/ckpt")

    results = staged_runs(spark, "part_list_changes", 4, run)
    src = read_table(spark, table_folder("odd"), "part_list_changes").dropDuplicates(["change_id"])
    want = collect(
        src.groupBy(F.window("changed_at", "1 day").alias("w"), "list_id")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start"), F.col("w.end"), "list_id", "changes")
    )
    assert same_rows(collect(results[2]), want)


def test_watermarked_counts_never_exceed_exact_counts(spark):
    from pyspark.sql import functions as F

    def run(stream, work):
        return jobs.list_changes_watermarked(stream, f"{work}/out", f"{work}/ckpt", "1 hour")

    got = staged_runs(spark, "part_list_changes", 4, run)[2]
    src = read_table(spark, table_folder("odd"), "part_list_changes").dropDuplicates(["change_id"])
    exact = {
        (r[0], r[1]): r[2]
        for r in src.groupBy(F.window("changed_at", "1 hour").alias("w"), "list_id").agg(F.count(F.lit(1))).select(
            F.col("w.start"), "list_id", F.col("count(1)")
        ).collect()
    }
    rows = got.collect()
    assert rows, "closed windows are reported"
    for r in rows:
        assert 0 < r.changes <= exact[(r.window_start, r.list_id)]
