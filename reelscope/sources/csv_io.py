"""CSV sources and sinks.

CSV is written UTF-8 with a header and double-quote escaping, so fields may
hold commas, quotes and line breaks.  Reads use ``multiLine`` for the same
reason; each multi-line CSV file is then read by one task, so Parquet is the
format between stages and CSV only the exchange format at the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``df`` as UTF-8 CSV with a header.

    By default an existing ``path`` is an error; pass ``mode="overwrite"`` to
    replace earlier output there deliberately.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).options(**_CSV_OPTIONS)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             encoding: str = "UTF-8") -> DataFrame:
    """Read CSV with a header; quoted fields may span lines.  Types are declared or inferred."""
    reader = spark.read.options(**{**_CSV_OPTIONS, "encoding": encoding}).option("multiLine", "true")
    reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
