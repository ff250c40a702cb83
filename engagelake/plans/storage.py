"""Small storage helpers: existence checks and idempotent partition writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Without it, shuffle files stay until the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path`` (local, HDFS or object store), and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller made in the same run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame with ``schema`` if it was never written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows grouped by output partition before a partitioned write.

    Without this, every task writes one file per partition value it holds,
    which at scale means tasks x values small files. The rebalance hint hashes
    rows by the partition columns and lets AQE split a large partition value
    into several advisory-size tasks and merge small ones, so files stay few
    and evenly sized even when one value holds most rows.
    """
    return df.hint("rebalance", *partition_by)


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", move: bool = True, **options: str
) -> None:
    """Overwrite only the partitions present in ``df``; the others stay.

    Writing the same rows again replaces them rather than adding a copy, which
    makes a retried or restarted write idempotent. Without ``move``, rows are written
    where they are: for rows whose tasks hold few partitions each already.
    """
    writer = (clustered(df, partition_by) if move else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.partitionBy(*partition_by).format(fmt).save(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and schema as a whole."""
    if partition_by:
        df = clustered(df, partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def write_then_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back with the schema
    it was written with, so an empty table reads back empty instead of failing.
    The read cuts the lineage: later stages restart from the written files. So
    nothing needs the shuffle files of the write again, and they are removed at once."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        replace_table(df, path, partition_by=partition_by)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
