"""Order-level predicates, durations, calendar parts and category naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Order statuses that do not count as active, and the delivered status.
INACTIVE_STATUSES = ("canceled", "unavailable")
DELIVERED = "delivered"


def is_active(status: Column | None = None) -> Column:
    """Status is neither canceled nor unavailable (undelivered orders count)."""
    status = F.col("order_status") if status is None else status
    return ~status.isin(*INACTIVE_STATUSES)


def is_delivered(status: Column | None = None) -> Column:
    status = F.col("order_status") if status is None else status
    return status == F.lit(DELIVERED)


def is_dated() -> Column:
    """Both the actual and the estimated delivery are known."""
    return (F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull())


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end - start in microseconds of wall-clock time; NULL if either side is NULL.

    Subtracting two zone-less timestamps gives an interval computed without any
    time zone; ``timestamp_diff`` would pass through the session zone and lose or
    gain an hour around daylight-saving gaps (a midnight that does not exist).
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    seconds = (end - start).cast("interval second").cast(DecimalType(24, 6))
    return (seconds * 1_000_000).cast("long")


def delivery_micros() -> Column:
    """Delivered minus purchased."""
    return micros_between("order_purchase_timestamp", "order_delivered_customer_date")


def delay_micros() -> Column:
    """Delivered minus estimated; positive means late."""
    return micros_between("order_estimated_delivery_date", "order_delivered_customer_date")


def promised_micros() -> Column:
    """Estimated minus purchased."""
    return micros_between("order_purchase_timestamp", "order_estimated_delivery_date")


def fulfilment_micros() -> Column:
    """Carrier hand-off minus purchased."""
    return micros_between("order_purchase_timestamp", "order_delivered_carrier_date")


def month_start(ts: str | Column = "order_purchase_timestamp") -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def week_start(ts: str | Column = "order_purchase_timestamp") -> Column:
    """Monday of the week."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "week")


def day_of_week_sunday0(ts: str | Column = "order_purchase_timestamp") -> Column:
    """Sunday 0 ... Saturday 6."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofweek(ts) - 1


def category_name(english: str = "product_category_name_english",
                  original: str = "product_category_name") -> Column:
    """English name, else the original name, else 'Unknown'."""
    return F.coalesce(F.col(english), F.col(original), F.lit("Unknown"))


# Strict raw date text: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS'.
RAW_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"


def parse_raw_timestamp(text: str | Column) -> Column:
    """Parse strict date-time text to ``timestamp_ntz``; anything else becomes NULL.

    Empty, zero, day-first and impossible values (month 13, 30 February, hour 24)
    give NULL instead of an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    part = [F.regexp_extract(text, RAW_TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]
    parsed = F.try_make_timestamp_ntz(*part)
    # make_timestamp rolls second 60 into the next minute; such text names no instant.
    return F.when(text.rlike(RAW_TIMESTAMP_PATTERN) & (part[5] < 60), parsed).cast("timestamp_ntz")
