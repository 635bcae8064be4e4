"""Shared helpers: reading the corpus and running per-text Python inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleet_health.sources.tables import load_table

#: Rows handed to a text function at once; bounds what a Python worker holds besides the Arrow batch.
SLICE_ROWS = 512


def load_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text`` and, where asked for, other columns."""
    return load_table(spark, folder, "documents").select("doc_id", "text", *columns)


_kept: dict = {}
_asked: set = set()


def keep_in_worker(make: Callable, *args):
    """What ``make(*args)`` gives, kept by this Python worker until it runs a task that does not ask for it."""
    key = (make, args)
    _asked.add(key)
    if key not in _kept:
        _kept[key] = make(*args)
    return _kept[key]


def start_task(start: Callable[[], Callable]) -> Callable:
    """Call ``start`` for a new task and let go of what earlier tasks kept and this one does not need."""
    _asked.clear()
    compute = start()
    if spare := _kept.keys() - _asked:
        for key in spare:
            del _kept[key]
        gc.collect()
    pa.default_memory_pool().release_unused()
    return compute


def add_columns(
    df: DataFrame,
    inputs: Sequence[str],
    fields: str,
    start: Callable[[], Callable[..., Sequence[Sequence]]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that Python computes from whole texts, task by task.

    ``start`` runs once in each task and returns a function that takes one
    list per input column and returns one sequence per new column.
    ``fields`` declares the new columns (``"a long, b string"``).  ``keep``
    names the input columns to return, all by default; a kept column with the
    name of a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([df.schema[c] for c in kept] + list(new))
    types = [f.type for f in to_arrow_schema(new)]
    source = list(dict.fromkeys([*kept, *inputs]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start_task(start)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                got = compute(*(rows.column(source.index(c)).to_pylist() for c in inputs))
                made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(got, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(source.index(c)) for c in kept] + made, names=[*kept, *new.names]
                )

    return df.select(*source).mapInArrow(run, schema)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays, so positions do not move."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True for keys whose CRC-32 of the decimal text leaves this remainder; false for null keys."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))
