"""Reports over users' part lists and the streaming jobs of the catalog.

Each function takes ``(spark, root)`` like the batch reports. Stream jobs read
the table file under ``root`` as a stream, run until everything available is
processed (``availableNow``), and return the table their sink holds. Their
checkpoints and outputs live under the session's shared work folder.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import holdings, holdings_history
from ..sources.catalog import SCHEMAS, Catalog
from ..sources.storage import fresh_dir, stable_dir
from ..streaming import jobs


# Files per micro-batch: bounded, so one trigger never takes a whole backlog,
# yet large enough that per-batch sink writes (a holdings snapshot) are amortised.
FILES_PER_BATCH = 16


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    # A stream takes a single file only by a pattern; the same pattern also names a folder of files.
    return jobs.file_stream(spark, f"{root.rstrip('/')}/{table}.parque[t]", SCHEMAS[table], files_per_batch=FILES_PER_BATCH)


def _run_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = fresh_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def collection_holdings_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the change log into a holdings table kept for this source.

    The table lives in a folder derived from the source path, so running the
    job again on the same changes writes the same holdings (a no-op in content).
    """
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    base = stable_dir(spark, "collection_holdings", key)
    table = holdings.HoldingsTable(spark, f"{base}/table")
    table.merge(Catalog(spark, root).part_list_changes, quarantine_path=f"{base}/quarantine")
    return table.read()


def collection_holdings_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "collection_holdings_stream")
    return jobs.collection_holdings_stream(
        _stream(spark, root, "part_list_changes"), f"{base}/table", f"{base}/checkpoint", f"{base}/quarantine"
    )


def release_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "release_counts_stream")
    return jobs.release_counts_stream(_stream(spark, root, "build_sets"), out, ckpt)


def part_frequency_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "part_frequency_stream")
    return jobs.part_frequency_stream(_stream(spark, root, "inventory_parts"), out, ckpt)


def list_changes_per_day_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "list_changes_per_day_stream")
    return jobs.list_changes_per_day_stream(_stream(spark, root, "part_list_changes"), out, ckpt)


def list_changes_watermarked(spark: SparkSession, root: str, lateness: str = "1 hour") -> DataFrame:
    out, ckpt = _run_dirs(spark, "list_changes_watermarked")
    return jobs.list_changes_watermarked(_stream(spark, root, "part_list_changes"), out, ckpt, lateness)


def list_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return holdings.list_activity_sessions(Catalog(spark, root).part_list_changes)


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    return holdings.late_change_report(Catalog(spark, root).part_list_changes)


def list_holdings_history(spark: SparkSession, root: str) -> DataFrame:
    return holdings_history.list_holdings_history(Catalog(spark, root).part_list_changes)


def list_holdings_at_dates(spark: SparkSession, root: str, dates: list[date] = holdings_history.MONTH_STARTS) -> DataFrame:
    return holdings_history.list_holdings_at_dates(Catalog(spark, root).part_list_changes, dates)
