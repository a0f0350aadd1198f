"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def named(column: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + column.replace("`", "``") + "`")


def whole_row(df: DataFrame) -> Column:
    """All columns of a row as one struct."""
    return F.struct(*map(named, df.columns))


def lower_a_to_z(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone.

    Texts of single-byte characters take the built-in ``lower``, which agrees
    there and is far faster than a character mapping.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back, so that later steps start from the files."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table that the running job stored itself and has no more use for."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
