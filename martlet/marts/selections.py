"""Order filters and joins shared by reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.commerce import is_billable, is_timed_delivery
from martlet.marts.facts import with_payments, with_timing

PERSON = "customer_unique_id"


def billable_orders(orders: DataFrame) -> DataFrame:
    """Return non-canceled orders with a purchase timestamp. A null status counts as billable."""
    return orders.filter(is_billable())


def deliveries(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a known delivery time, adding the timing columns."""
    return with_timing(orders.filter(is_timed_delivery()))


def with_customer(orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Left join the given customer columns onto orders. Unmatched orders get nulls."""
    return orders.join(customers.select("customer_id", *columns), "customer_id", "left")


def with_known_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_state` and drop orders where it is null."""
    joined = with_customer(orders, customers, "customer_state")
    return joined.filter(F.col("customer_state").isNotNull())


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The billable orders of known persons, with `customer_unique_id`."""
    joined = with_customer(billable_orders(orders), customers, PERSON)
    return joined.filter(F.col(PERSON).isNotNull())


def paid_purchases(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return `purchases` with `payment_total`, which is null for orders without payments."""
    return purchases(with_payments(orders, payments), customers)
