"""Synthetic shop data with six orders, small enough to calculate expected results by hand."""


def _order(number, status, *timestamps):
    """Build an order row. `timestamps` are purchase, approval, delivery and estimate, all in 2020."""
    purchase_ts, approved_ts, delivered_ts, estimated_ts = (
        ts and f"2020-{ts}" for ts in timestamps
    )
    return (
        f"o{number}",
        f"c{number}",
        status,
        purchase_ts,
        approved_ts,
        None,
        delivered_ts,
        estimated_ts,
    )


TABLES = {
    "raw_orders": [
        _order(1, "delivered", "01-01", "01-01 01:30", "01-11", "01-11"),
        _order(2, "delivered", "01-31 12:00", None, "02-13", "02-10"),
        _order(3, "delivered", "02-01", "02-01 00:30", "04-02", None),
        _order(4, "canceled", "02-05", None, None, "02-20"),
        _order(5, "delivered", "03-01", None, None, "03-20"),
        _order(6, "shipped", None, None, None, None),
    ],
    "raw_customers": [
        ("c1", "u1", "01000", "Alder", "AA"),
        ("c2", "u1", "02000", "Birch", "BB"),
        ("c3", "u2", "01000", "Alder", "AA"),
        ("c4", "u2", None, None, None),
        ("c5", "u3", "01000", "Alder", "AA"),
        ("c6", "u4", "02000", "Birch", "BB"),
        ("c7", "u5", "01000", "Alder", "AA"),
    ],
    "raw_order_items": [
        ("o1", 1, "p1", "s1", None, 10, 1),
        ("o1", 2, "p1", "s1", None, 10, 1),
        ("o1", 3, "p2", "s2", None, 5, None),
        ("o2", 1, "p3", "s1", None, 40, 4),
        ("o3", 1, "p4", "s2", None, 20, 2),
        ("o4", 1, "p1", "s2", None, 7, 1),
    ],
    "raw_payments": [
        ("o1", 1, "card", 3, 20),
        ("o1", 2, "voucher", 1, 7),
        ("o2", 1, "card", None, 44),
        ("o3", 1, "card", 0, 22),
        ("o4", 1, "card", 1, 8),
    ],
    "raw_order_reviews": [
        ("r1", "o1", 5, "ok", "2020-01-12", "2020-01-12 06:00"),
        ("r2", "o1", 2, "", "2020-01-13", None),
        ("r2", "o2", 3, " ", "2020-02-12", None),
    ],
    "raw_products": [("p1", "tools"), ("p2", None), ("p3", ""), ("p4", "TOOLS")],
    "raw_sellers": [("s1", "01000", "Alder", "AA"), ("s2", "02000", "Birch", "BB")],
    "category_map": [("tools", "Tools", "Hardware"), (None, "Blank", "Blank")],
}
