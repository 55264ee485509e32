"""Store-day gaps between sales and tenders on small frames with odd rows."""

import datetime as dt
from decimal import Decimal

from storelens.operators.audit import store_day_gaps

from tests.frames import frame

D = dt.date


def test_store_day_gaps_both_ways(spark):
    sales = frame(spark, [("A", D(2025, 1, 1), 10), ("A", D(2025, 1, 2), 20), ("B", D(2025, 1, 1), 5),
                          (None, D(2025, 1, 1), 7), ("C", None, 1)],
                  "pc_number string, date date, net_sales decimal(18,2)")
    tenders = frame(spark, [("A", D(2025, 1, 1), 4), ("A", D(2025, 1, 1), 6), ("B", D(2025, 1, 3), None),
                            ("B", D(2025, 1, 3), 2), ("Z", None, 9)],
                    "pc_number string, date date, detail_amount decimal(18,2)")
    got = sorted(tuple(r) for r in store_day_gaps(sales, tenders).collect())
    assert got == [("A", D(2025, 1, 2), "sales without tenders", Decimal("20.00"), 0, None),
                   ("B", D(2025, 1, 1), "sales without tenders", Decimal("5.00"), 0, None),
                   ("B", D(2025, 1, 3), "tenders without sales", None, 2, Decimal("2.00"))]


def test_duplicate_keys_null_copies(spark):
    from storelens.operators.tenders import duplicate_keys

    df = frame(spark, [("A", 1, 5), ("A", 2, 5),            # same value twice
                       ("B", 3, None), ("B", 4, None),      # NULL twice: equal
                       ("C", 5, None), ("C", 6, 5),         # NULL and a value
                       ("D", 7, 1), ("D", 8, 2), ("D", 9, 1),
                       ("E", 10, 3)],                       # single copy
               "k string, seq bigint, amount decimal(18,2)")
    got = {r.k: (r.copies, r.first_seq, r.last_seq, r.amounts_differ)
           for r in duplicate_keys(df, ["k"], "seq", "amount").collect()}
    assert got == {"A": (2, 1, 2, False), "B": (2, 3, 4, False), "C": (2, 5, 6, True), "D": (3, 7, 9, True)}
