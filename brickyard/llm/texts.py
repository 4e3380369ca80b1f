"""What the text operators share: opening a table and running Python over texts batch by batch."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import ship_package
from ..sources.catalog import table_path

#: Texts handed to Python at once: enough to share work, little enough to hold.
BATCH_ROWS = 2_000
BATCH_BYTES = 16_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder`` with the columns it has; Python workers can import this package."""
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """``name`` in the folder of tokenizer files that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, n in enumerate(sizes):
        if i > start and (held + n > BATCH_BYTES or i - start >= BATCH_ROWS):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    keep: list[str],
    text: str,
    start: Callable[[], Callable[[list[str | None]], list]],
    columns: str,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and, computed from each whole text, ``columns``.

    ``start()`` runs once per task and returns the function from a list of
    texts (None for NULL) to one list of values per new column. Only the
    columns named here reach Python, so whatever else the table holds neither
    costs anything nor clashes with a new column.
    """
    spark = docs.sparkSession
    new = spark.createDataFrame([], columns).schema
    kept = docs.select(*keep).schema
    types = [_arrow_type(f.dataType) for f in new]
    names = [*kept.names, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in _slices(batch, len(keep)):
                made = work(part.column(len(keep)).to_pylist())
                arrays = [pa.array(v, t) for v, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *arrays], names)

    schema = type(new)([*kept.fields, *new.fields])
    return docs.select(*keep, F.col(text).cast("string").alias("__text")).mapInArrow(run, schema)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
