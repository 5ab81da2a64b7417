"""Readers for the zone lookup, which maps trip location IDs to zone names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.sources.exports import read_csv
from farehouse.sources.storage import Storage

ZONE_TEXT_COLUMNS = ("borough", "zone", "service_zone")
ZONE_COLUMNS = ("locationid", *ZONE_TEXT_COLUMNS)

# A valid line has an ID of 1 to 18 digits and three text fields. Each field is fully quoted or contains no quotes.
_ID_FIELD_PATTERN = r'([0-9]{1,18}|"[0-9]{1,18}")'
_TEXT_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_ID_FIELD_PATTERN},{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN}\z"


def scan_csv_lookup(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a dimension table from a CSV file with a header. Raises ``FileNotFoundError`` if it is missing."""
    if not Storage(spark).exists(path):
        raise FileNotFoundError(f"No lookup file at {path}")
    return read_csv(spark, path, schema)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup, matching headers case-insensitively and keeping the text columns as strings."""
    header = scan_csv_lookup(spark, path).columns
    raw_df = read_csv(spark, path, ", ".join(f"`{name}` string" for name in header))
    text_columns = (F.col(name).alias(name) for name in ZONE_TEXT_COLUMNS)
    return raw_df.select(
        F.col("locationid").cast("long").alias("locationid"), *text_columns
    )


def read_lookup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup release file as ``line_no`` (1-based) and ``line_text``, for :func:`parse_zone_lines`."""
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", r"\r?\n"))
    )
    return lines.select(
        (F.col("pos") + 1).cast("long").alias("line_no"),
        F.col("col").alias("line_text"),
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the four lookup columns to raw CSV lines, skipping the header and empty lines.

    Spark's CSV reader silently repairs stray quotes. Because a release can rename zones, it is parsed strictly
    instead, and all lookup columns are null for a malformed line.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    records = lines.filter(
        (F.col("line_no") > header_line_no) & (F.col("line_text") != "")
    )
    fields = {
        name: _extract_field(position)
        for position, name in enumerate(ZONE_COLUMNS, start=1)
    }
    fields["locationid"] = fields["locationid"].cast("long")
    return records.withColumns(
        {"is_valid": F.col("line_text").rlike(_LINE_PATTERN), **fields}
    )


def _extract_field(position: int) -> Column:
    raw_field = F.regexp_extract("line_text", _LINE_PATTERN, position)
    unquoted = F.replace(
        F.regexp_replace(raw_field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(unquoted != "", unquoted)
