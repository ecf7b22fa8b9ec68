"""Data-quality checks: the model's declared keys, column rules and foreign keys,
checked as set-based Spark jobs that report violations instead of rejecting rows.

Every check reads each table once. Key and reference checks aggregate each key
value to a count first (map-side), so a value carried by a third of the rows is one
partial aggregate per task, not a hot partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import FOREIGN_KEYS, SPECS_BY_NAME, TABLE_SPECS, Marketplace

# Expected row counts of the full marketplace extract the model was designed on.
DEFAULT_EXPECTED_ROWS = {
    "customers": 99441, "sellers": 3095, "products": 32951, "category_translation": 71,
    "geolocation": 1000163, "market_orders": 99441, "order_items": 112650,
    "order_payments": 103886, "order_reviews": 104719,
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_keys(m: Marketplace) -> DataFrame:
    """Per declared primary key: rows with a NULL key column, key values found on
    more than one row, and the surplus rows those duplicates add."""
    frames = []
    for spec in TABLE_SPECS:
        if not spec.key:
            continue
        df = getattr(m, spec.name)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.key])
        groups = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
        frames.append(groups.agg(
            F.lit(spec.source).alias("table_name"),
            F.lit(", ".join(spec.key)).alias("key_columns"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.count(F.when(~F.col("_null") & (F.col("n") > 1), 1)).cast("long").alias("duplicated_values"),
            F.coalesce(F.sum(F.when(~F.col("_null"), F.col("n") - 1)), F.lit(0)).cast("long")
            .alias("extra_rows")))
    return _union(frames)


def _column_rules(spec) -> list[tuple[str, str, object]]:
    rules = [(c, "not_null", F.col(c).isNull()) for c in spec.not_null]
    rules += [(c, "max_length", F.length(F.col(c)) > n) for c, n in spec.max_length.items()]
    if spec.name == "customers":
        rules.append(("customer_state", "exact_length", F.length(F.col("customer_state")) != 2))
    if spec.name == "order_reviews":
        rules.append(("review_score", "range", ~F.col("review_score").between(1, 5)))
    return rules


def check_columns(m: Marketplace) -> DataFrame:
    """Violations per (table, column, rule) for NOT NULL, maximum text length,
    exact state length and the review score range; rules never broken are omitted."""
    frames = []
    for spec in TABLE_SPECS:
        rules = _column_rules(spec)
        df = getattr(m, spec.name)
        counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(spec.source).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
            for i, (col, rule, _) in enumerate(rules)])).alias("v")).select("v.*")
        frames.append(stacked)
    return _union(frames).where(F.col("violations") > 0)


def check_references(m: Marketplace) -> DataFrame:
    """Per declared foreign key: child rows (and distinct values) whose non-NULL
    value matches no parent key."""
    frames = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        values = (getattr(m, child).where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("n")))
        keys = getattr(m, parent).select(F.col(parent_col).alias("_v")).distinct()
        orphans = values.join(keys, "_v", "left_anti")
        frames.append(orphans.agg(
            F.lit(SPECS_BY_NAME[child].source).alias("child_table"),
            F.lit(col).alias("child_column"),
            F.lit(SPECS_BY_NAME[parent].source).alias("parent_table"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).cast("long").alias("orphan_values")))
    return _union(frames)


def validate_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None],
                        expected: dict[str, int] | None = None) -> DataFrame:
    """Compare each table's row count with an expectation. A missing table gives
    a NULL count and a NULL verdict; a mismatch is reported, never raised."""
    expected = DEFAULT_EXPECTED_ROWS if expected is None else expected
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("expected", T.LongType()),
                           T.StructField("actual", T.LongType())])
    frames = []
    for name, want in expected.items():
        df = tables.get(name)
        if df is None:
            frames.append(spark.createDataFrame([(name, int(want), None)], schema))
        else:
            frames.append(df.agg(F.lit(name).alias("table_name"), F.lit(int(want)).cast("long").alias("expected"),
                                 F.count(F.lit(1)).cast("long").alias("actual")))
    out = _union(frames)
    return out.withColumn("ok", F.when(F.col("actual").isNotNull(), F.col("actual") == F.col("expected")))


def marketplace_tables(m: Marketplace) -> dict[str, DataFrame]:
    """The bundle keyed by stored table name."""
    return {SPECS_BY_NAME[n].source: df for n, df in m.tables().items()}


# --------------------------------------------------------------------------- SQL statements

def _keys_sql() -> str:
    parts = []
    for spec in TABLE_SPECS:
        if not spec.key:
            continue
        cols = ", ".join(spec.key)
        any_null = " OR ".join(f"{c} IS NULL" for c in spec.key)
        parts.append(f"""SELECT '{spec.source}' AS table_name, '{", ".join(spec.key)}' AS key_columns,
       CAST(coalesce(sum(CASE WHEN nul THEN n END), 0) AS BIGINT) AS null_rows,
       count(CASE WHEN NOT nul AND n > 1 THEN 1 END) AS duplicated_values,
       CAST(coalesce(sum(CASE WHEN NOT nul THEN n - 1 END), 0) AS BIGINT) AS extra_rows
FROM (SELECT {cols}, count(*) AS n, ({any_null}) AS nul FROM {spec.source} GROUP BY {cols})""")
    return "\nUNION ALL\n".join(parts)


CHECK_KEYS_SQL = _keys_sql()


def _columns_sql() -> str:
    parts = []
    for spec in TABLE_SPECS:
        conds = [(c, "not_null", f"{c} IS NULL") for c in spec.not_null]
        conds += [(c, "max_length", f"length({c}) > {n}") for c, n in spec.max_length.items()]
        if spec.name == "customers":
            conds.append(("customer_state", "exact_length", "length(customer_state) <> 2"))
        if spec.name == "order_reviews":
            conds.append(("review_score", "range", "NOT (review_score BETWEEN 1 AND 5)"))
        for col, rule, cond in conds:
            parts.append(f"SELECT '{spec.source}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
                         f"count(*) FILTER (WHERE {cond}) AS violations FROM {spec.source}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


CHECK_COLUMNS_SQL = _columns_sql()


def _references_sql() -> str:
    parts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        c, p = SPECS_BY_NAME[child].source, SPECS_BY_NAME[parent].source
        parts.append(f"""SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_values
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {parent_col} FROM {p} WHERE {parent_col} IS NOT NULL)""")
    return "\nUNION ALL\n".join(parts)


CHECK_REFERENCES_SQL = _references_sql()


VALIDATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {want} AS expected, count(*) AS actual, count(*) = {want} AS ok FROM {name}"
    for name, want in DEFAULT_EXPECTED_ROWS.items())
