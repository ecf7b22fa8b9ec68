"""The marketplace data model: nine tables, their declared schemas and keys.

Orders sit at the centre of a star. Items, payments and reviews are one-to-many
children of an order; customers, sellers, products, category names and zip
coordinates are dimensions. ``customer_id`` is issued per order, while
``customer_unique_id`` identifies the person.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(15, 8)


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


@dataclass(frozen=True)
class TableSpec:
    """What the model declares about one table."""

    name: str                      # name used in the bundle and catalog
    source: str                    # file stem of the stored table
    schema: T.StructType
    key: tuple[str, ...] = ()      # declared primary key, empty if none
    not_null: tuple[str, ...] = ()  # declared NOT NULL columns besides the key
    max_length: dict = field(default_factory=dict)  # text column -> max characters
    encoding: str = "UTF-8"        # encoding of delimited source files
    raw_timestamps: tuple[str, ...] = ()  # text columns parsed to timestamps on load


STR = T.StringType()

CUSTOMERS = TableSpec(
    "customers", "customers",
    T.StructType([
        _f("customer_id", STR), _f("customer_unique_id", STR),
        _f("customer_zip_code_prefix", STR), _f("customer_city", STR),
        _f("customer_state", STR)]),
    key=("customer_id",),
    not_null=("customer_unique_id", "customer_zip_code_prefix", "customer_state"),
    max_length={"customer_id": 50, "customer_unique_id": 50,
                "customer_zip_code_prefix": 10, "customer_city": 100,
                "customer_state": 2},
)

SELLERS = TableSpec(
    "sellers", "sellers",
    T.StructType([
        _f("seller_id", STR), _f("seller_zip_code_prefix", STR),
        _f("seller_city", STR), _f("seller_state", STR)]),
    key=("seller_id",),
    max_length={"seller_id": 50, "seller_zip_code_prefix": 10,
                "seller_city": 100, "seller_state": 2},
)

PRODUCTS = TableSpec(
    "products", "products",
    T.StructType([
        _f("product_id", STR), _f("product_category_name", STR),
        _f("product_name_lenght", T.IntegerType()),
        _f("product_description_lenght", T.IntegerType()),
        _f("product_photos_qty", T.IntegerType()),
        _f("product_weight_g", MONEY), _f("product_length_cm", MONEY),
        _f("product_height_cm", MONEY), _f("product_width_cm", MONEY)]),
    key=("product_id",),
    max_length={"product_id": 50, "product_category_name": 100},
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation", "category_translation",
    T.StructType([
        _f("product_category_name", STR), _f("product_category_name_english", STR)]),
    key=("product_category_name",),
    not_null=("product_category_name_english",),
    max_length={"product_category_name": 100, "product_category_name_english": 100},
)

GEOLOCATION = TableSpec(
    "geolocation", "geolocation",
    T.StructType([
        _f("geolocation_zip_code_prefix", STR), _f("geolocation_lat", COORD),
        _f("geolocation_lng", COORD), _f("geolocation_city", STR),
        _f("geolocation_state", STR)]),
    not_null=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
              "geolocation_state"),
    max_length={"geolocation_zip_code_prefix": 10, "geolocation_city": 100,
                "geolocation_state": 2},
)

ORDERS = TableSpec(
    "orders", "market_orders",
    T.StructType([
        _f("order_id", STR), _f("customer_id", STR), _f("order_status", STR),
        _f("order_purchase_timestamp", T.TimestampNTZType()),
        _f("order_approved_at", T.TimestampNTZType()),
        _f("order_delivered_carrier_date", T.TimestampNTZType()),
        _f("order_delivered_customer_date", T.TimestampNTZType()),
        _f("order_estimated_delivery_date", T.TimestampNTZType())]),
    key=("order_id",),
    not_null=("customer_id", "order_status"),
    max_length={"order_id": 50, "customer_id": 50, "order_status": 20},
)

ORDER_ITEMS = TableSpec(
    "order_items", "order_items",
    T.StructType([
        _f("order_id", STR), _f("order_item_id", T.IntegerType()),
        _f("product_id", STR), _f("seller_id", STR),
        _f("shipping_limit_date", T.TimestampNTZType()),
        _f("price", MONEY), _f("freight_value", MONEY)]),
    key=("order_id", "order_item_id"),
    not_null=("product_id", "seller_id", "price", "freight_value"),
    max_length={"order_id": 50, "product_id": 50, "seller_id": 50},
)

ORDER_PAYMENTS = TableSpec(
    "order_payments", "order_payments",
    T.StructType([
        _f("order_id", STR), _f("payment_sequential", T.IntegerType()),
        _f("payment_type", STR), _f("payment_installments", T.IntegerType()),
        _f("payment_value", MONEY)]),
    key=("order_id", "payment_sequential"),
    not_null=("payment_type", "payment_value"),
    max_length={"order_id": 50, "payment_type": 30},
)

ORDER_REVIEWS = TableSpec(
    "order_reviews", "order_reviews",
    T.StructType([
        _f("review_id", STR), _f("order_id", STR), _f("review_score", T.ShortType()),
        _f("review_comment_title", STR), _f("review_comment_message", STR),
        _f("review_creation_date", STR), _f("review_answer_timestamp", STR)]),
    key=("review_id",),
    not_null=("order_id", "review_score"),
    max_length={"review_id": 50, "order_id": 50},
    encoding="ISO-8859-1",
    raw_timestamps=("review_creation_date", "review_answer_timestamp"),
)

# Parents before children: the order in which tables load and validate.
TABLE_SPECS: tuple[TableSpec, ...] = (
    CUSTOMERS, SELLERS, PRODUCTS, CATEGORY_TRANSLATION, GEOLOCATION,
    ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
)
SPECS_BY_NAME = {s.name: s for s in TABLE_SPECS}

# Declared foreign keys: (child, column, parent, parent column).
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
)


@dataclass
class Marketplace:
    """The nine marketplace DataFrames. Operators take this bundle."""

    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    category_translation: DataFrame
    geolocation: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def source_name(self, name: str) -> str:
        return SPECS_BY_NAME[name].source


def table_path(base: str, spec: TableSpec) -> str:
    return f"{base.rstrip('/')}/{spec.source}.parquet"


def stream_path(base: str, spec: TableSpec) -> str:
    """The path of a stored table for ``readStream``, which takes one file only as a pattern."""
    return f"{base.rstrip('/')}/{{{spec.source}.parquet}}"


def read_marketplace(spark: SparkSession, base: str, declared_schema: bool = True) -> Marketplace:
    """Read the nine Parquet tables stored under ``base`` as ``<source>.parquet``.

    By default each table is read with its declared schema (the model is the
    contract), which also spares the footer scan that schema discovery costs on
    every read; ``declared_schema=False`` discovers the schema from the files.
    Reading is lazy; scans prune columns and take pushed-down filters per query.
    """
    def read(spec):
        reader = spark.read.schema(spec.schema) if declared_schema else spark.read
        return reader.parquet(table_path(base, spec))

    return Marketplace(**{spec.name: read(spec) for spec in TABLE_SPECS})


def read_present_tables(spark: SparkSession, base: str) -> dict[str, DataFrame | None]:
    """The tables stored under ``base`` by stored name; None for one that is absent."""
    found: dict[str, DataFrame | None] = {}
    for spec in TABLE_SPECS:
        try:
            found[spec.source] = spark.read.schema(spec.schema).parquet(table_path(base, spec))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            found[spec.source] = None
    return found
