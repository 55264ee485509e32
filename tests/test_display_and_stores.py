"""Display formats, label search and store-name renaming on small frames
built here, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions.columns import matches_any, name_key
from storelens.functions.display import format_report
from storelens.operators.stores import rename_stores, resolve_locations, store_name_aliases

from tests.frames import frame

STORES = "pc_number string, store string, ordinal int"


def test_format_report_texts_and_missing(spark):
    df = frame(spark, [(Decimal("1234.5"), 12345, 12.345, 83.6, dt.date(2025, 3, 1), "x"),
                       (Decimal("-5"), 0, None, None, None, None)],
                "amount decimal(18,2), guests bigint, pct double, secs double, day date, other string")
    out = format_report(df, {"amount": "money", "guests": "count", "pct": "percent", "secs": "seconds",
                             "day": "date"}).collect()
    assert tuple(out[0]) == ("$1,234.50", "12,345", "12.35%", "84 sec", "03/01/25", "x")
    assert tuple(out[1]) == ("$-5.00", "0", "N/A", "N/A", "N/A", None)


def test_format_report_rejects_unknown_kind(spark):
    df = frame(spark, [(1,)], "n int")
    try:
        format_report(df, {"n": "roman"})
    except ValueError as e:
        assert "roman" in str(e)
    else:
        raise AssertionError("unknown format accepted")


def test_matches_any_include_exclude_and_null(spark):
    df = frame(spark, [("GC Redeem - Kiosk",), ("Gift Card Redeem",), ("Visa",), (None,)], "label string")
    pats = ["%gc%redeem%", "%gift%card%redeem%"]
    got = [(r.label, r.hit, r.miss) for r in df.select(
        "label", matches_any("label", pats).alias("hit"), matches_any("label", pats, negate=True).alias("miss"))
        .collect()]
    assert got == [("GC Redeem - Kiosk", True, False), ("Gift Card Redeem", True, False),
                   ("Visa", False, True), (None, False, False)]


def test_name_key_joins_spellings(spark):
    df = frame(spark, [("Harlow Creek",), ("HARLOW CREEK",), ("HarlowCreek",), (" harlow creek ",)], "s string")
    assert {r.k for r in df.select(name_key("s").alias("k")).collect()} == {"harlowcreek"}


def test_rename_stores_by_name_then_number(spark):
    stores = frame(spark, [("100001", "Harlow Creek", 1), ("100002", "Mt Joy", 2),
                           ("100002", "Mt Joy old", 9)], STORES)  # repeated store number
    facts = frame(spark, [("HarlowCreek", "100001", 1), ("MT JOY", "100002", 2), ("mt joy", "100001", 3),
                          ("Somewhere", "100002", 4), ("Nowhere", "999999", 5), (None, "100001", 6)],
                  "store string, pc_number string, n int")
    got = {r.n: r.store for r in rename_stores(facts, stores).collect()}
    assert got == {1: "Harlow Creek", 2: "Mt Joy", 3: "Mt Joy", 4: "Mt Joy", 5: "Nowhere", 6: "Harlow Creek"}


def test_store_name_aliases_counts(spark):
    stores = frame(spark, [("100001", "Harlow Creek", 1), ("100002", "Mt Joy", 2)], STORES)
    sales = frame(spark, [("Harlow Creek", "100001"), ("Harlow Creek", "100001"), ("HARLOW CREEK", "100002"),
                          ("Unknown", "100002"), ("Unknown", "100003")], "store string, pc_number string")
    tender = frame(spark, [("Mt Joy", "100002")], "store string, pc_number string")
    out = store_name_aliases({"sales_day": sales, "tender_lines": tender}, stores)
    rows = sorted(tuple(r) for r in out.fillna("-", ["canonical_store", "matched_by"]).collect())
    assert rows == [("sales_day", "HARLOW CREEK", "Harlow Creek", "name", 1, 1, 1),
                    ("sales_day", "Harlow Creek", "Harlow Creek", "name", 2, 0, 0),
                    ("sales_day", "Unknown", "-", "-", 1, 0, 0),
                    ("sales_day", "Unknown", "Mt Joy", "pc_number", 1, 1, 0),
                    ("tender_lines", "Mt Joy", "Mt Joy", "name", 1, 0, 0)]
    assert out.filter(F.col("rows") <= 0).count() == 0


def test_locations_resolve_by_the_first_rule_that_fits(spark):
    # Made-up stores and texts; the expected store follows the rules in turn.
    stores = frame(spark, [("100001", 2, "100001 - 1 Oak St."), ("100002", 1, "100002 - 22 Main St"),
                           ("100003", 3, "100003 - 1 Oak St"), ("100004", 4, None), ("100005", 5, "Depot")],
                   "pc_number string, ordinal int, location string")
    expected = {"100003 -  1 OAK st": "100003",          # the whole location
                "1 oak st": "100001", "Store B - 1 Oak St": "100001",  # the address, lowest in display order
                "oak": "100001", "the depot gate": "100005",           # part of a location, and the reverse
                "near 22 Main St, rear": "100002",                     # the address within the text
                "st": "100002", "nowhere": None, " ": None, None: None}
    texts = frame(spark, [(t,) for t in [*expected, "oak"]], "location string")
    assert {r.location: r.pc_number for r in resolve_locations(texts, stores).collect()} == expected
