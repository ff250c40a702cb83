"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure. Each batch
writes under its own ``batch_id=`` partition with dynamic partition overwrite,
so a re-run replaces what the failed attempt wrote instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagelake.plans.storage import path_exists, replace_partitions


def write_batch(df: DataFrame, batch_id: int, path: str, within: Sequence[str] = (), move: bool = True) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing a prior attempt.

    ``within`` names columns whose partitions hold those of the batches. Without
    ``move``, each task writes its own rows, in a file for each partition they belong to.
    """
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, [*within, "batch_id"], move=move)


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (optionally only batches before ``before``)."""
    full = StructType(list(schema.fields) + [StructType().add("batch_id", "long").fields[0]])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < F.lit(before))
    return df
