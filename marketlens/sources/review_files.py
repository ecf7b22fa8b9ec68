"""Raw review CSV files, held as bytes in a table, turned into typed review rows.

A file is cut into pieces of equal size, which all tasks share. Quoted fields may hold line
breaks, so a piece alone cannot tell which breaks end a record: running sums over the pieces'
quotes tell whether a piece begins inside a field, and running sums over its record ends number
the records. Only the parts of a record at the borders of pieces are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.orders import parse_raw_timestamp
from ..session import store
from .files import write_table
from .tables import ORDER_REVIEWS

COLUMNS = ORDER_REVIEWS.schema.names
PIECE_BYTES = 1 << 20
#: Text up to a line break outside quotes, or what there is of it.
RECORD_PART = r'(?!\z)[^"\n]*+(?:"[^"]*+"[^"\n]*+)*+(?:"[^"]*+\z|\n|\z)'
#: A field after its comma, in quotes or plain.
FIELD = r',((?:"[^"]*+")++|[^,]*+)'


def _fields(record: Column) -> Column:
    """The fields of one record, without outer quotes and with doubled quotes halved."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def csv_records(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``file, file_name, record_no, record`` for the CSV records of ``files`` (file_name, content).

    ``content`` is ISO-8859-1 text, one byte a character. ``file`` tells rows of the same name apart, and
    ``record_no`` counts from 0 in each of them. Null and empty files have no records; a quote that is
    never closed makes the rest of its file one record.
    """
    starts = F.sequence(F.lit(1), F.length("content"), F.lit(piece_bytes))
    pieces = store(
        files.where(F.length("content") > 0)
        .withColumn("file", F.monotonically_increasing_id())
        .select("file_name", "file",
                F.posexplode(F.transform(starts, lambda at: F.substring("content", at, F.lit(piece_bytes)))).alias("piece", "bytes"))
        .repartition("file", "piece").withColumn("text", F.decode("bytes", "ISO-8859-1")).drop("bytes")
        .withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))), "file_pieces")

    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    quoted = pieces.select("file", "piece", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("quoted"))
    # A piece that begins inside a field gets the quote that opened it, and loses it again when cut.
    parts = F.regexp_extract_all(F.concat(F.when(F.col("quoted") == 1, '"').otherwise(""), "text"), F.lit(RECORD_PART), 0)
    closed = ((F.col("quoted") + F.col("quotes")) % 2 == 0) & F.col("text").endswith("\n")
    cut = store(pieces.join(quoted, ["file", "piece"]).withColumn("parts", parts)
                .withColumn("ends", F.size("parts") - F.when(closed, 0).otherwise(1)).drop("text"), "file_parts")
    numbered = cut.select("file", "piece", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before"))
    rows = (cut.join(numbered, ["file", "piece"])
            .select("file", "file_name", "piece", "quoted", F.size("parts").alias("size"), "before", F.posexplode("parts").alias("at", "part"))
            .select("file", "file_name", "piece", (F.col("before") + F.col("at")).alias("record_no"),
                    F.when((F.col("at") == 0) & (F.col("quoted") == 1), F.substr("part", F.lit(2))).otherwise(F.col("part")).alias("record"),
                    ((F.col("at") == 0) | (F.col("at") == F.col("size") - 1)).alias("at_border")))
    joined = (rows.where("at_border").groupBy("file", "file_name", "record_no")
              .agg(F.array_sort(F.collect_list(F.struct("piece", "record"))).alias("parts"))
              .withColumn("record", F.array_join("parts.record", "")))
    columns = ("file", "file_name", "record_no", "record")
    return rows.where("not at_border").select(*columns).union(joined.select(*columns))


def review_records(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``file_name, record, accepted`` and the seven review columns for each record of ``files``.

    ``files`` has file_name and content, the bytes of a headed CSV file in ISO-8859-1. A record is
    accepted if it has exactly seven fields and its score is all digits. Empty fields are null,
    and so are dates that name no real instant.
    """
    records = csv_records(files, piece_bytes).withColumn("record", F.regexp_replace("record", r"\r?\n\z", ""))
    headers = records.where("record_no = 0").select(
        "file", F.transform(_fields(F.col("record")), lambda n: F.lower(F.trim(n))).alias("header"))
    cut = records.where("record_no > 0 and record <> ''").join(headers, "file")
    parsed = cut.withColumn("fields", _fields(F.col("record")))

    def field(name: str) -> Column:
        value = F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
        return F.when(value != "", value)

    typed = {"review_score": field("review_score").try_cast("int")} | {
        name: parse_raw_timestamp(field(name)) for name in ORDER_REVIEWS.raw_timestamps}
    accepted = (F.size("fields") == len(COLUMNS)) & F.coalesce(field("review_score").rlike(r"\A[0-9]+\z"), F.lit(False))
    return parsed.select("file_name", "record", accepted.alias("accepted"), *(typed.get(n, field(n)).alias(n) for n in COLUMNS))


def import_review_files(files: DataFrame, target: str) -> DataFrame:
    """Load the files' reviews into ``<target>/reviews`` and return them.

    Rejected records go to ``<target>/rejected`` as they stand, with the name of their file.
    """
    records = store(review_records(files), "review_records")
    write_table(records.where("accepted").select("file_name", *COLUMNS), f"{target}/reviews")
    write_table(records.where("not accepted").select("file_name", "record"), f"{target}/rejected")
    return files.sparkSession.read.parquet(f"{target}/reviews")
