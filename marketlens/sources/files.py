"""Reading source files into the declared model and writing tables.

Sources arrive as headed CSV files (or Parquet) whose headers may be padded or
differently cased and whose values may not parse. Every table is read as text or
as stored, its column names are trimmed and lower-cased first, and each declared
column is then cast with ``try_cast`` so that a bad value becomes NULL instead of
failing the job. The two raw review date columns are parsed strictly. Reading is
lazy and splittable, except for the review file, whose free-text messages may
contain quoted line breaks (``multiLine`` makes that one file unsplittable, which
is why it is converted to Parquet once on load).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.orders import parse_raw_timestamp
from .folders import remove_folder, replace_folder
from .tables import TableSpec

# Text that means "no value" in the source files, besides an empty field.
NULL_TOKENS = ("", "NA", "NaN", "nan", "NULL", "null", "None")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def coerce_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn the listed text columns into zone-less timestamps; values that do not
    parse become NULL and listed columns that are absent are ignored."""
    present = set(df.columns)
    return df.withColumns({c: F.col(c).try_cast(T.TimestampNTZType()) for c in columns if c in present})


def _typed(col, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return col.cast("string")
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.LongType)):
        # Integers written as '40.0' parse through a decimal first.
        return col.try_cast(T.DecimalType(38, 6)).try_cast(dtype)
    return col.try_cast(dtype)


def conform(df: DataFrame, spec: TableSpec, null_tokens=NULL_TOKENS) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Columns are matched by (normalized) name; a declared column that is absent
    becomes NULL. Raw text timestamps of the spec are parsed strictly; text
    tokens that mean "missing" become NULL in typed columns.
    """
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        name = field.name
        if name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
            continue
        src = F.col(name)
        if name in spec.raw_timestamps:
            cols.append(parse_raw_timestamp(src.cast("string")).alias(name))
            continue
        if not isinstance(field.dataType, T.StringType) and dict(df.dtypes)[name] == "string":
            src = F.when(~F.trim(src).isin(*null_tokens), F.trim(src))
        cols.append(_typed(src, field.dataType).alias(name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec, encoding: str | None = None) -> DataFrame:
    """Read one headed CSV file (or folder of files) into the declared schema."""
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("encoding", encoding or spec.encoding)
              .option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE"))
    if spec.name == "order_reviews":
        reader = reader.option("multiLine", True)
    return conform(normalize_columns(reader.csv(path)), spec)


def read_parquet_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one stored Parquet table into the declared schema."""
    return conform(normalize_columns(spark.read.parquet(path)), spec)


def read_source(spark: SparkSession, base: str, spec: TableSpec, fmt: str = "csv") -> DataFrame | None:
    """Read ``<base>/<source>.<fmt>``; None when the source does not exist."""
    path = f"{base.rstrip('/')}/{spec.source}.{fmt}"
    try:
        if fmt == "csv":
            return read_csv_table(spark, path, spec)
        if fmt == "parquet":
            return read_parquet_table(spark, path, spec)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    raise ValueError(f"unsupported source format {fmt!r}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` in full and return the rows it now holds.

    The rows are first written to a hidden folder beside the table, which then takes its
    place by renaming. A write that fails leaves the table as it was, and ``df`` may read the very
    table that it replaces. An earlier version is not deleted but moved to ``_replaced/`` beside the
    table. The count comes from the footers of the written files.
    """
    spark = df.sparkSession
    beside, slash, name = path.rstrip("/").rpartition("/")
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    staged = f"{beside}{slash}_staged/{version}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staged)
        rows = spark.read.parquet(staged).count()
        replace_folder(spark, staged, path, f"{beside}{slash}_replaced/{version}")
    except BaseException:
        remove_folder(spark, staged)  # made above
        raise
    return rows
