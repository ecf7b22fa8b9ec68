"""Reading source files, strict date parsing, loading and writing tables."""

import datetime as dt
import os
import tempfile

from compare import SF
from marketlens.functions.orders import parse_raw_timestamp
from marketlens.plans import jobs
from marketlens.sources.files import read_csv_table
from marketlens.sources.tables import CUSTOMERS, ORDER_REVIEWS, ORDERS, TABLE_SPECS


def test_strict_review_dates(spark):
    texts = ["2018-01-02 03:04:05", "2018-01-02T03:04:05", "", "0000-00-00 00:00:00", "02/01/2018",
             "2018-13-01 00:00:00", "2018-02-30 00:00:00", "2018-01-01 24:00:00", "2018-01-01 00:00:60",
             None, " 2018-01-02 03:04:05"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_raw_timestamp("t")).collect()]
    want = [dt.datetime(2018, 1, 2, 3, 4, 5)] * 2 + [None] * 9
    assert got == want


def test_csv_header_types_and_encoding(spark):
    folder = tempfile.mkdtemp(prefix="ml-csv-")
    # Made-up customer rows: padded, upper-case header and a zip with a leading zero.
    with open(os.path.join(folder, "customers.csv"), "w", encoding="utf-8") as f:
        f.write(' Customer_ID ,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n')
        f.write('c1,p1,01234,são paulo,SP\n')
    # Made-up review rows in Latin-1, one with a quoted line break and a bad date.
    with open(os.path.join(folder, "order_reviews.csv"), "w", encoding="latin-1") as f:
        f.write('review_id,order_id,review_score,review_comment_title,review_comment_message,'
                'review_creation_date,review_answer_timestamp\n')
        f.write('r1,o1,5,,"ótimo\r\nproduto",2018-01-02 00:00:00,13/01/2018\n')
        f.write('r2,o2,40.0,,,0000-00-00 00:00:00,\n')
    c = read_csv_table(spark, os.path.join(folder, "customers.csv"), CUSTOMERS).collect()
    assert c[0].customer_id == "c1" and c[0].customer_zip_code_prefix == "01234"
    assert c[0].customer_city == "são paulo"
    r = read_csv_table(spark, os.path.join(folder, "order_reviews.csv"), ORDER_REVIEWS).orderBy("review_id").collect()
    assert len(r) == 2
    assert r[0].review_comment_message == "ótimo\r\nproduto"
    assert r[0].review_creation_date == dt.datetime(2018, 1, 2) and r[0].review_answer_timestamp is None
    assert r[1].review_score == 40 and r[1].review_creation_date is None


def test_csv_bad_timestamp_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="ml-csv-")
    header = ",".join(ORDERS.schema.names)
    with open(os.path.join(folder, "market_orders.csv"), "w") as f:
        # Made-up order row with one unparseable timestamp.
        f.write(header + "\n")
        f.write("o1,c1,delivered,2018-01-01 10:00:00,not a date,,,\n")
    row = read_csv_table(spark, os.path.join(folder, "market_orders.csv"), ORDERS).collect()[0]
    assert row.order_purchase_timestamp == dt.datetime(2018, 1, 1, 10) and row.order_approved_at is None


def test_load_dataset_round_trip_and_missing_source(spark):
    target = tempfile.mkdtemp(prefix="ml-load-")
    source = tempfile.mkdtemp(prefix="ml-src-")
    # Sources: every stored table except geolocation, which is reported missing.
    for spec in TABLE_SPECS:
        if spec.name != "geolocation":
            spark.read.parquet(f"{SF}/{spec.source}.parquet").write.parquet(f"{source}/{spec.source}.parquet")
    status = {r.table_name: (r.rows, r.status) for r in
              jobs.load_dataset(spark, source, target, fmt="parquet").collect()}
    assert status["geolocation"] == (None, "missing")
    for spec in TABLE_SPECS:
        if spec.name == "geolocation":
            continue
        original = spark.read.parquet(f"{SF}/{spec.source}.parquet")
        loaded = spark.read.parquet(f"{target}/{spec.source}")
        assert status[spec.source] == (original.count(), "loaded")
        if spec.name != "order_reviews":
            assert original.exceptAll(loaded).count() == 0 and loaded.exceptAll(original).count() == 0
    reviews = spark.read.parquet(f"{target}/order_reviews")
    assert dict(reviews.dtypes)["review_creation_date"] == "timestamp_ntz"
    checks = {r.table_name: r.ok for r in spark.read.parquet(f"{target}/_row_counts").collect()}
    assert checks["geolocation"] is None and checks["customers"] is False
    # A rerun replaces the tables and gives the same result.
    again = {r.table_name: (r.rows, r.status) for r in
             jobs.load_dataset(spark, source, target, fmt="parquet").collect()}
    assert again == status


def test_declared_schema_matches_stored_tables(spark):
    from marketlens.sources.tables import read_marketplace
    declared = read_marketplace(spark, SF)
    discovered = read_marketplace(spark, SF, declared_schema=False)
    for name, df in declared.tables().items():
        other = getattr(discovered, name)
        assert df.dtypes == other.dtypes, name
        assert df.count() == other.count()


def test_coerce_timestamps_ignores_absent_columns(spark):
    from marketlens.sources.files import coerce_timestamps
    df = spark.createDataFrame([("2018-01-02 03:04:05", "x"), ("bad", "y")], "a string, b string")
    out = coerce_timestamps(df, ["a", "missing"])
    assert dict(out.dtypes)["a"] == "timestamp_ntz" and "missing" not in out.columns
    assert [r.a for r in out.orderBy("b").collect()] == [dt.datetime(2018, 1, 2, 3, 4, 5), None]
