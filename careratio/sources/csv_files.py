"""Lossless reads and writes of RFC 4180 CSV files, in UTF-8 with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark config key for the compression codec (or `none`) of CSV datasets that grow with the release.
CSV_COMPRESSION = "spark.careratio.csvCompression"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark always reads an unquoted empty field as null, and a quoted one too unless `nullValue` is
# overridden. U+FFFF is a Unicode noncharacter, so it should never occur in text.
_SENTINEL_CHAR = "\uffff"

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
_RECORDS_PER_FILE = 1_000_000

# Hadoop's name for the highest of zlib's fast compression levels.
_GZIP_LEVEL = "THREE"


def write_csv(frame: DataFrame, path: str, bulk: bool = False) -> None:
    """Overwrite the CSV dataset at `path`, a directory of part files that each have a header.

    With `bulk`, part files are gzipped unless `CSV_COMPRESSION` overrides the codec.
    """
    writer = frame.write.mode("overwrite").option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    if bulk:
        codec = frame.sparkSession.conf.get(CSV_COMPRESSION, "gzip")
        writer = writer.option("compression", codec).option(
            "zlib.compress.level", _GZIP_LEVEL
        )
    writer.options(**_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output, failing on a header mismatch or a malformed record."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_SENTINEL_CHAR,
        mode="FAILFAST",
        enforceSchema=False,
    )


def write_and_read_csv(frame: DataFrame, path: str, bulk: bool = False) -> DataFrame:
    """Write a DataFrame as CSV and read it back."""
    write_csv(frame, path, bulk)
    return read_csv(frame.sparkSession, path, frame.schema)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_csv` output with every column as a string."""
    return spark.read.options(**_DIALECT).csv(path, multiLine=True, enforceSchema=False)
