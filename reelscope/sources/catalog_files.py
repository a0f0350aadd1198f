"""Uploaded title-catalog CSV files: encoding detection and decoding.

The files arrive as rows of a table (``file_id, file_name, content``).  The
encoding is read from the bytes (byte-order marks, then UTF-8 validity,
else the Korean code page MS949), each file is decoded with Spark's
``decode`` and its CSV records and fields are split inside its row,
honouring quoted fields with commas, doubled quotes and line breaks.  Columns are mapped by the names in each file's own header, so
files with different column orders load correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FALLBACK_ENCODING = "MS949"

# Header names of the uploaded catalog files and the columns they load into:
# title, English title, production year, production country, genre, film type.
HEADER_COLUMNS = (
    ("영화명", "title"),
    ("영화명(영문)", "title_en"),
    ("제작연도", "production_year"),
    ("제작국가", "nation"),
    ("장르", "genre"),
    ("영화유형", "film_type"),
)
TITLE_HEADER = "영화명"

# Stand-ins for commas and line breaks inside quotes: code points that Unicode keeps out of texts.
_IN_QUOTES, _STAND_INS = ",\r\n", "\ufdd0\ufdd1\ufdd2"


def detect_encoding(content: Column, fallback: str = FALLBACK_ENCODING) -> Column:
    """Encoding name of a file from its bytes."""
    head = F.hex(F.substring(content, 1, 3))
    return (F.when(head.startswith("EFBBBF"), F.lit("UTF-8-BOM"))
            .when(head.startswith("FFFE"), F.lit("UTF-16LE-BOM"))
            .when(head.startswith("FEFF"), F.lit("UTF-16BE-BOM"))
            .when(F.is_valid_utf8(content.cast("string")), F.lit("UTF-8"))
            .otherwise(F.lit(fallback)))


def decoded_text(content: Column, encoding: Column, fallback: str = FALLBACK_ENCODING) -> Column:
    """File text in its detected encoding, byte-order mark removed."""
    n = F.length(content)
    text = (F.when(encoding == "UTF-8-BOM", F.decode(F.substring(content, 4, n), "UTF-8"))
            .when(encoding == "UTF-16LE-BOM", F.decode(F.substring(content, 3, n), "UTF-16LE"))
            .when(encoding == "UTF-16BE-BOM", F.decode(F.substring(content, 3, n), "UTF-16BE"))
            .when(encoding == "UTF-8", F.decode(content, "UTF-8"))
            .otherwise(F.decode(content, fallback)))
    return text


# A quoted part, with doubled marks inside; one that never closes runs to the end of the text.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"?'
# A text falls into quoted parts where fields start, text up to the next mark, and marks inside fields.
_PIECE = rf'(?<![^,\r\n]){_QUOTED}|[^"]++|"'


def _unquote(field: Column) -> Column:
    """Text of a field: its quoted part with single marks, and whatever follows that."""
    quoted, inner = (F.regexp_extract(field, _QUOTED, group) for group in (0, 1))
    value = F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.substr(field, F.length(quoted) + 1))).otherwise(field)
    return F.when(value != "", value)


def csv_records(text: Column) -> Column:
    """Records of a CSV text, with stand-ins for commas and line breaks inside quotes.

    Only a mark at the start of a field opens a quoted part; any other one is text.
    """
    pieces = F.transform(F.regexp_extract_all(text, F.lit(_PIECE), 0), lambda piece: F.when(
        piece.startswith('"'), F.translate(piece, _IN_QUOTES, _STAND_INS)).otherwise(piece))
    return F.split(F.array_join(pieces, ""), "\r\n|\r|\n")


def csv_fields(record: Column) -> Column:
    return F.transform(F.split(record, ","), lambda field: _unquote(F.translate(field, _STAND_INS, _IN_QUOTES)))


def enable_code_pages(spark: SparkSession) -> None:
    """Allow Spark's ``decode`` to use Java code pages such as MS949."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def file_encodings(files: DataFrame, fallback: str = FALLBACK_ENCODING) -> DataFrame:
    return files.select("file_id", "file_name", "received_at",
                        detect_encoding(F.col("content"), fallback).alias("encoding"))


def parse_catalog_files(files: DataFrame, fallback: str = FALLBACK_ENCODING) -> tuple[DataFrame, DataFrame]:
    """Decode and split every file; returns ``(rows, rejected)``.

    ``rows``: one per non-empty record after the header, with ``file_id``
    and the catalog columns.  ``rejected``: files whose header lacks the
    title column, with the reason.
    """
    enc = detect_encoding(F.col("content"), fallback)
    decoded = files.select("file_id", "file_name", decoded_text(F.col("content"), enc, fallback).alias("text"))
    records = decoded.select(
        "file_id", "file_name",
        F.filter(csv_records(F.col("text")), lambda r: r != "").alias("records"))
    headed = records.select("file_id", "file_name", csv_fields(F.get("records", 0)).alias("header"),
                            F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(1))).alias("body"),
                            F.size("records").alias("n_records"))
    positions = {col: F.array_position(F.col("header"), name) for name, col in HEADER_COLUMNS}
    ok = F.array_contains(F.coalesce(F.col("header"), F.array()), TITLE_HEADER)
    rejected = headed.where(~ok).select(
        "file_id", "file_name", F.lit(f"header lacks {TITLE_HEADER}").alias("reason"))
    body = headed.where(ok & (F.col("n_records") > 1)).select(
        "file_id", *[positions[c].alias(f"pos_{c}") for _, c in HEADER_COLUMNS],
        F.explode("body").alias("record"))
    fields = body.withColumn("fields", csv_fields(F.col("record")))

    def value(col: str) -> Column:
        p = F.col(f"pos_{col}")
        return F.when(p > 0, F.get(F.col("fields"), (p - 1).cast("int")))

    year = value("production_year")
    rows = fields.select(
        "file_id",
        value("title").alias("title"),
        value("title_en").alias("title_en"),
        F.when(year.rlike(r"^[+-]?[0-9]+$"), year.try_cast("int")).alias("production_year"),
        value("nation").alias("nation"),
        value("genre").alias("genre"),
        value("film_type").alias("film_type"),
    )
    return rows, rejected
