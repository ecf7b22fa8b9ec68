"""CSV deliveries: all nine sources, and raw review files."""

import csv
import io
import random
from pathlib import Path

from pyspark.sql import functions as F

from builders import customer, d, item, make_market, order, payment, product, seller, ts
from marketlens.plans import jobs
from marketlens.sources.review_files import csv_records, import_review_files
from marketlens.sources.tables import SPECS_BY_NAME, TABLE_SPECS


def test_nine_csv_files_load_as_written(spark, tmp_path):
    # Made-up rows; the review has a quoted line break, quotes, a comma and accents.
    message = 'ótimo, "muito"\nbom'
    written = make_market(
        spark, customers=[customer("c1", city="são paulo"), customer("c2", zip_="00012")], orders=[order("o1", "c1", estimated="2018-02-01 00:00:00")],
        order_items=[item("o1", 1, price="10.50")], order_payments=[payment("o1", 1, "11.50")], products=[product("prod-1"), product("p2", None)],
        sellers=[seller("sel-1")], category_translation=[("cat_a", "a")],
        order_reviews=[("r1", "o1", 5, None, message, "2018-02-01 00:00:00", "33/01/2018")],
        geolocation=[("01234", d("-23.5"), d("-46.6"), "são paulo", "SP")]).tables()
    (tmp_path / "raw").mkdir()
    for spec in TABLE_SPECS:
        if spec.name == "sellers":
            continue  # not delivered
        with open(tmp_path / "raw" / f"{spec.source}.csv", "w", encoding=spec.encoding, newline="") as file:
            out = csv.writer(file)
            out.writerow(f" {name.upper()} " for name in spec.schema.names)
            out.writerows(written[spec.name].collect())
    status = {r.table_name: (r.rows, r.status) for r in jobs.load_dataset(spark, str(tmp_path / "raw"), str(tmp_path / "tables"), fmt="csv").collect()}
    assert status.pop("sellers") == (None, "missing")
    for source, result in status.items():
        spec = next(s for s in TABLE_SPECS if s.source == source)
        loaded = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/tables/{source}").collect()))
        expected = sorted(map(tuple, written[spec.name].collect()))
        if spec is SPECS_BY_NAME["order_reviews"]:
            expected = [("r1", "o1", 5, None, message, ts("2018-02-01 00:00:00"), None)]
        assert result == (len(expected), "loaded") and loaded == expected


def test_review_files(spark, tmp_path):
    # Made-up files: quoted line breaks, doubled quotes, another column order, records cut short, and only a header.
    names = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp"]
    plain = io.StringIO()
    out = csv.writer(plain, lineterminator="\r\n")
    out.writerows([names, ["r1", "o1", "5", "", ' só "um",\r\n\\ dois ', "2018-01-02 03:04:05", "2018-01-02T03:04:05"],
                   ["r1", "o1", "5", "", ' só "um",\r\n\\ dois ', "2018-01-02 03:04:05", "2018-01-02T03:04:05"],
                   ["r2", "o2", "n/a", "", "", "", ""], ["r3", "o3"]])
    quoted = io.StringIO()
    out = csv.writer(quoted, lineterminator="\n", quoting=csv.QUOTE_ALL)
    out.writerows([[f" {n.upper()} " for n in reversed(names)], ["2018-13-01 00:00:00", "", '""', "t", "0", "o4", "r4"]])
    content = {"a.csv": plain.getvalue(), "b.csv": quoted.getvalue().rstrip("\n"), "c.csv": ",".join(names), "d.csv": ""}
    files = spark.createDataFrame([(n, bytearray(t.encode("latin-1"))) for n, t in content.items()], "file_name string, content binary")
    got = sorted(map(tuple, import_review_files(files, str(tmp_path)).collect()))
    at = ts("2018-01-02 03:04:05")
    assert got == [("a.csv", "r1", "o1", 5, None, ' só "um",\r\n\\ dois ', at, at)] * 2 + [("b.csv", "r4", "o4", 0, "t", '""', None, None)]
    rejected = spark.read.parquet(str(Path(tmp_path) / "rejected"))
    assert sorted(map(tuple, rejected.collect())) == [("a.csv", "r2,o2,n/a,,,,"), ("a.csv", "r3,o3")]


def test_records_across_pieces_equal_the_csv_module(spark):
    # Made-up records whose quotes and line breaks fall on every place of a piece.
    pick = random.Random(3)
    content = {}
    for name in ("a", "b", "c", "c "):
        out = io.StringIO()
        csv.writer(out, lineterminator=pick.choice(("\n", "\r\n"))).writerows(
            ["".join(pick.choices('x",\né ', k=pick.randint(1, 30))) for _ in range(3)] for _ in range(60))
        content[name] = out.getvalue() if name != "b" else out.getvalue().rstrip("\r\n")
    rows = [(n.strip(), bytearray(t.encode("latin-1"))) for n, t in content.items()] + [("none", None), ("empty", bytearray())]
    files = spark.createDataFrame(rows, "file_name string, content binary").repartition(1)
    for size in (1, 7, 64, 1 << 20):
        got = {}
        for r in csv_records(files, size).orderBy("file", "record_no").collect():
            got.setdefault(r.file, []).append(r.record)
        assert sorted("".join(g) for g in got.values()) == sorted(content.values())
        for records in got.values():
            whole = list(csv.reader(io.StringIO("".join(records), newline="")))
            assert [next(csv.reader(io.StringIO(r, newline=""))) for r in records] == whole


def test_one_large_file_is_cut_by_many_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        files = spark.createDataFrame([("f", bytearray(b"a,b\n" + b'"x\ny",1\n' * 20_000))], "file_name string, content binary")
        tasks = csv_records(files, 4096).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(t["count"] for t in tasks) == 20_001 and len(tasks) > 4
