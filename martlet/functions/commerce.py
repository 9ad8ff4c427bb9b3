"""Business definitions shared by marts, reports, streams and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column
from martlet.functions.measures import as_money
from martlet.schemas import DELIVERY_TS, PURCHASE_TS

UNKNOWN = "Unknown"
DELIVERED = "delivered"
CANCELED = "canceled"
OPEN_STATUSES = ("created", "processing", "shipped")
POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")


def has_status(status: str) -> Column:
    """Return whether `order_status` equals `status`; false for a null status."""
    return F.col("order_status").eqNullSafe(status)


def is_billable() -> Column:
    """Flag orders that count as revenue: with a purchase time and not known to be canceled."""
    return F.col(PURCHASE_TS).isNotNull() & ~has_status(CANCELED)


def is_timed_delivery() -> Column:
    """Flag orders that count in delivery metrics: delivered, with purchase and delivery times."""
    return (
        has_status(DELIVERED)
        & F.col(PURCHASE_TS).isNotNull()
        & F.col(DELIVERY_TS).isNotNull()
    )


def on_time_flag(delivered_at: ColumnOrName, estimated_at: ColumnOrName) -> Column:
    """Flag on-time deliveries; null if undelivered, false if delivered without an estimate."""
    delivered_at = as_column(delivered_at)
    return F.when(
        delivered_at.isNotNull(),
        _null_to_false(delivered_at <= as_column(estimated_at)),
    )


def installment_flag(installments: ColumnOrName) -> Column:
    return _null_to_false(as_column(installments) > 1)


def has_text(text: ColumnOrName) -> Column:
    """Return whether `text` is neither null nor empty. Whitespace counts as text."""
    return _null_to_false(as_column(text) != "")


def review_sentiment(score: ColumnOrName) -> Column:
    """Map a score to a sentiment. Scores outside 1 to 5 get the nearest label; null stays null."""
    score = as_column(score)
    return (
        F.when(score > 3, POSITIVE).when(score == 3, NEUTRAL).when(score < 3, NEGATIVE)
    )


def default_label(label: ColumnOrName) -> Column:
    return F.coalesce(label, F.lit(UNKNOWN))


def category_key(raw_category: ColumnOrName) -> Column:
    """Return the join key for the category lookup, treating null and '' as the same key."""
    return F.coalesce(raw_category, F.lit(""))


def surrogate_key(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Build a string key for a two-column grain; null if either is null, so checks catch it."""
    return F.concat(
        as_column(first).cast("string"), F.lit("-"), as_column(second).cast("string")
    )


def item_total(price: ColumnOrName, freight: ColumnOrName) -> Column:
    """Return a line item's price plus freight; null if either amount is null."""
    return as_money(as_column(price) + as_column(freight))


def product_volume(
    length: ColumnOrName, height: ColumnOrName, width: ColumnOrName
) -> Column:
    """Multiply three 32-bit dimensions; null if any is null or the result overflows 64 bits."""
    return F.try_multiply(as_column(length).cast("long") * as_column(height), width)


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
