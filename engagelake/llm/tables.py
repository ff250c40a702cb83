"""Intermediate tables of corpus jobs, and how large ones meet small ones.

Tables are written to the shared folder that ``spark.checkpoint.dir`` names. That
cuts lineage, survives lost executors and gives an exact size, so a table is
broadcast only where its measured row count allows it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagelake.llm.fingerprints import BLOCK_BYTES, blocks
from engagelake.plans.storage import remove_folder, write_then_read
from engagelake.session import run_folder

BROADCAST_ROWS = 1_000_000
#: Rows go to Python tasks in batches of about so many bytes. Each is held several times at once, outside the heap and in Python.
BATCH_BYTES = 4 << 20
BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: The folders of the tables that ``saved`` has written.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "documents.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once and read it back from the shared folder."""
    df.sparkSession.conf.set(BATCHES, BATCH_BYTES)
    folder = run_folder(df.sparkSession, name)
    table = write_then_read(df.sparkSession, df, folder)
    _FOLDERS[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``saved`` returned, once nothing reads them any more; other frames are left alone."""
    for table in tables:
        folder = _FOLDERS.pop(table, None)
        if folder is not None:
            remove_folder(table.sparkSession, folder)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, items: str | None = None) -> DataFrame:
    """Mark a saved table for broadcast when it has at most ``rows`` rows; else Spark shuffles it.

    Meant for tables of a few numbers a row. Where rows also hold an array, ``items``
    names it, and its elements count too. The result of the join is the same.
    """
    if items:
        return F.broadcast(df) if (df.agg(F.sum(1 + F.size(items))).first()[0] or 0) <= rows else df
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def set_aside(docs: DataFrame, used: Iterable[str]) -> DataFrame:
    """The ``used`` columns, and all others within ``others``, where an operator's own columns can't overwrite them."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("others"))


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that joins a row's results back to it. Null ids and texts match themselves; repeated rows share a key."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("hash"))


def per_block(
    df: DataFrame,
    text: str,
    keep: Iterable[str],
    schema: str | StructType,
    work: Callable[..., dict[str, object]],
    aside: Iterable[str] = (),
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``work`` over blocks of whole texts and return its columns.

    ``work`` gets a block's bytes and offsets. It returns arrays by column name.
    With a column ``row`` (the text's index in the block) the ``keep`` columns are
    repeated for each output row; without it there is one output row a text.
    Columns named ``aside`` are further arguments: a value for each text. A block has
    about ``limit`` bytes, which bounds the memory that ``work`` takes.
    """
    keep, aside = list(keep), list(aside)
    df.sparkSession.conf.set(BATCHES, BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select(keep)
            for first, data, offsets in blocks(batch.column(batch.num_columns - 1), limit):
                more = [batch.column(len(keep) + i).slice(first, len(offsets) - 1) for i in range(len(aside))]
                out = dict(work(data, offsets, *more))
                rows = out.pop("row", None)
                rows = pa.array(np.asarray(rows) + first) if rows is not None else pa.array(np.arange(first, first + len(offsets) - 1))
                own = {name: kept.column(i).take(rows) for i, name in enumerate(keep)}
                yield pa.RecordBatch.from_pydict(own | {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in out.items()})

    return df.select(*keep, *[F.col(c).alias(f"__{c}") for c in aside], F.col(text).cast("binary").alias("__text")).mapInArrow(run, schema)
