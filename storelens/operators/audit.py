"""Data audits: profiles, freshness, coverage, constraints and value traces.

Each audit is an aggregation or an anti/semi join that Spark runs in one
pass; failed rows are returned as rows with reasons rather than raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.sales import MONEY_SUM


def sign_profile(df: DataFrame, col: str) -> DataFrame:
    """Counts by sign, NULL count, min, max, sum and mean of one measure."""
    c = F.col(col)
    return df.agg(
        F.count_if(c > 0).alias("positive"), F.count_if(c < 0).alias("negative"),
        F.count_if(c == 0).alias("zero"), F.count_if(c.isNull()).alias("nulls"),
        F.min(c).alias("min"), F.max(c).alias("max"),
        F.sum(c).cast(MONEY_SUM).alias("total"), F.avg(c).cast("double").alias("mean"))


def table_profile(tables: dict[str, DataFrame], date_cols: dict[str, str] | None = None) -> DataFrame:
    """Rows, first and last date, distinct dates and stores per table."""
    date_cols = date_cols or {}
    parts = []
    for name, df in tables.items():
        d = F.col(date_cols.get(name, "date"))
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                            F.count_distinct(d).alias("dates"),
                            F.count_distinct("pc_number").alias("stores")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_freshness(stores: DataFrame, facts: DataFrame) -> DataFrame:
    """Latest date, rows (duplicates included) and distinct days per store of
    the dimension; stores without rows get NULL and zeros."""
    per = facts.groupBy("pc_number").agg(F.max("date").alias("last_date"),
                                         F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("date").alias("days"))
    return (stores.select("pc_number").distinct().join(per, "pc_number", "left")
            .select("pc_number", "last_date", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("days", F.lit(0)).alias("days")))


def missing_stores(stores: DataFrame, facts: DataFrame) -> DataFrame:
    """Stores of the dimension that have no fact row."""
    return stores.select("pc_number", "store").join(facts.select("pc_number"), "pc_number", "left_anti")


def failed_rules(rules_: Sequence[tuple[str, Column]]) -> Column:
    """The names of the rules that a row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules_]))


def check_constraints(df: DataFrame, rules_: Sequence[tuple[str, Column]], key: str) -> DataFrame:
    """Per row: the names of the failed rules, in rule order, and ``valid``.

    A rule is a (name, condition that must hold) pair; a condition that is
    NULL passes, so only not-NULL rules catch NULL values."""
    return df.select(key, failed_rules(rules_).alias("failed")).withColumn("valid", F.size("failed") == 0)


def review_rules() -> list[tuple[str, Column]]:
    """Rules of the stored review table, in reporting order."""
    return [
        ("pc_number_null", F.col("pc_number").isNotNull()),
        ("report_date_null", F.col("report_date").isNotNull()),
        ("response_null", F.col("response_datetime").isNotNull()),
        ("pc_number_length", F.length("pc_number") <= 10),
        ("channel_length", F.length("order_channel") <= 20),
        ("accuracy_length", F.length("accuracy") <= 10),
        ("osat_range", F.col("osat").between(1, 5)),
        ("ltr_range", F.col("ltr").between(0, 10)),
    ]


def delivery_completeness(catalog: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per business date: how many of the required report types arrived, and
    the sorted list of those missing."""
    req = F.array(*[F.lit(t) for t in sorted(required)])
    per = (catalog.filter(F.col("report_type").isin(list(required)) & F.col("business_date").isNotNull())
           .groupBy("business_date").agg(F.collect_set("report_type").alias("types")))
    return per.select("business_date", F.size("types").cast("int").alias("present"),
                      F.array_sort(F.array_except(req, "types")).alias("missing")) \
        .withColumn("complete", F.size("missing") == 0)


def trace_values(stages: dict[str, DataFrame], key: Sequence[str], anchor: Sequence[str]) -> DataFrame:
    """One measure side by side across pipeline stages.

    Each stage frame has the key columns and one value column named after
    the stage.  Rows are the keys present in any ``anchor`` stage; the other
    stages are attached by left join.  ``<a>_vs_<b>`` flags tell whether two
    consecutive stages agree (NULL equals NULL)."""
    names = list(stages)
    keys = None
    for name in anchor:
        k = stages[name].select(*key)
        keys = k if keys is None else keys.unionByName(k)
    out = keys.distinct()
    for name in names:
        out = out.join(stages[name].groupBy(*key).agg(F.max(name).alias(name)), list(key), "left")
    for a, b in zip(names, names[1:]):
        out = out.withColumn(f"{a}_vs_{b}", F.col(a).eqNullSafe(F.col(b)))
    return out


def differing_rows(new: DataFrame, old: DataFrame, key: Sequence[str], columns: Sequence[str],
                   groups: dict[str, Column]) -> DataFrame:
    """Rows of two tables that differ in ``columns`` or stand in one of them
    only, as ``key``, ``new`` and ``old`` (structs, NULL where absent).

    Both tables are first reduced to a count and a checksum per group
    (``groups``: names and expressions over the key, such as store and month).
    Only groups where these differ are compared row by row, so finding one
    changed value in a large table shuffles one group.  ``key`` is unique."""
    values = [part for c in (*key, *columns) for part in (F.col(c).isNull(), F.col(c))]

    def sums(df: DataFrame) -> DataFrame:
        return df.groupBy(*[column.alias(name) for name, column in groups.items()]).agg(
            F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*values)).alias("check"))

    # Equal groups cancel out: what remains occurs on one side only.
    both = sums(new).withColumn("side", F.lit(1)).union(sums(old).withColumn("side", F.lit(2)))
    differ = both.groupBy(*groups, "rows", "check").agg(F.count(F.lit(1)).alias("sides")).filter("sides = 1").select(
        *groups).distinct()

    def within(df: DataFrame, side: str) -> DataFrame:
        return (df.select(*key, F.struct(*columns).alias(side)).withColumns(groups)
                .join(differ, list(groups), "left_semi").select(*key, side))

    return within(new, "new").join(within(old, "old"), list(key), "full").filter(~F.col("new").eqNullSafe(F.col("old")))


def store_day_gaps(sales: DataFrame, tenders: DataFrame) -> DataFrame:
    """Store-days present in only one of the loaded sales and tender tables:
    sales with no tender row (the accounting report shows zero tenders) and
    tender rows with no sales row (the report drops them).  Rows with a NULL
    store or date are left to the constraint checks.

    Both sides are reduced to one row per store-day with map-side-combined
    aggregations before the single full outer join on (store, date)."""
    key = ["pc_number", "date"]
    s = (sales.filter(F.col("pc_number").isNotNull() & F.col("date").isNotNull())
         .groupBy(*key).agg(F.sum("net_sales").alias("net_sales"), F.lit(True).alias("has_sales")))
    t = (tenders.filter(F.col("pc_number").isNotNull() & F.col("date").isNotNull())
         .groupBy(*key).agg(F.count(F.lit(1)).alias("tender_rows"),
                            F.sum("detail_amount").alias("tender_amount"), F.lit(True).alias("has_tenders")))
    j = s.join(t, key, "full")
    gap = (F.when(F.col("has_tenders").isNull(), F.lit("sales without tenders"))
           .when(F.col("has_sales").isNull(), F.lit("tenders without sales")))
    return (j.withColumn("gap", gap).filter(F.col("gap").isNotNull())
            .select(*key, "gap", "net_sales", F.coalesce("tender_rows", F.lit(0)).alias("tender_rows"),
                    "tender_amount"))
