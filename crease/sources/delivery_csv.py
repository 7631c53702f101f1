"""Loss-free CSV files of deliveries, whose true/false flags may be spelled differently from file to file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crease.schemas import DELIVERY_SCHEMA
from crease.sources.tables import FLAGS

# Text may hold quotes (doubled), line breaks and outer spaces; a missing value
# is left out and empty text is a pair of quotes; times keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# What the reader calls a value that was left out. Any text of a file that equals it would be
# taken for missing, so it is one that no file holds; the default would swallow empty text.
LEFT_OUT = "\0left out\0"


def spelled_flag(text: Column) -> Column:
    """``1`` or ``true`` in any case as true, ``0`` or ``false`` as false, anything else as NULL."""
    return F.when(F.lower(text).isin("1", "true"), True).when(F.lower(text).isin("0", "false"), False)


def write_delivery_csv(balls: DataFrame, path: str) -> None:
    """Write deliveries as CSV files with a header that ``read_delivery_csv`` reads back unchanged."""
    balls.write.options(**CSV_OPTIONS).csv(path)


def read_delivery_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """All delivery CSV files in the given folders as one typed table, with ``lbw`` and ``bowler_wicket`` as booleans.

    Files are read whole, one task each, as line breaks may stand inside text;
    a large table should come in many files.
    """
    fields = [StructField(f.name, StringType()) if f.name in FLAGS else f for f in DELIVERY_SCHEMA.fields]
    read = spark.read.schema(StructType(fields)).options(nullValue=LEFT_OUT, **CSV_OPTIONS).csv(list(paths))
    return read.withColumns({c: spelled_flag(F.col(c)) for c in FLAGS})
