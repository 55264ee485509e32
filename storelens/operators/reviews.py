"""Guest survey reports over the stored reviews (re-deliveries dropped).

All figures are aggregations with map-side combining, so the very busy
travel-plaza store, which holds a large share of all reviews, only costs a
partial row per task.  Exact quartiles use ``percentile``, whose state is a
value-to-count map: scores take at most eleven values, so it stays tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import ltr_band, nps_group, osat_band

SCORES = ["osat", "ltr"]


def _pct(cond) -> F.Column:
    return F.try_divide(F.lit(100.0) * F.count_if(cond), F.count(F.lit(1)).cast("double"))


def review_kpis(reviews: DataFrame) -> DataFrame:
    return reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("osat").cast("double").alias("avg_osat"),
        F.avg("ltr").cast("double").alias("avg_ltr"),
        _pct(F.col("accuracy") == "Yes").alias("pct_accurate"),
        _pct(F.col("ltr") >= 9).alias("pct_ltr_9_10"),
    )


def score_distribution(reviews: DataFrame) -> DataFrame:
    long = reviews.select(*SCORES).unpivot([], SCORES, "score_name", "score")
    return (long.filter(F.col("score").isNotNull())
            .groupBy("score_name", F.col("score").cast("int").alias("score"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def daily_scores(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("osat").cast("double").alias("avg_osat"),
        F.avg("ltr").cast("double").alias("avg_ltr"))


def store_scores(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("pc_number").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("osat").cast("double").alias("avg_osat"),
        F.avg("ltr").cast("double").alias("avg_ltr"),
        _pct(F.col("accuracy") == "Yes").alias("pct_accurate"))


def net_promoter(reviews: DataFrame) -> DataFrame:
    """% promoters (ltr 9-10) minus % detractors (0-6); reviews without an
    answer count in the denominator."""
    per = reviews.groupBy("pc_number").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("ltr") >= 9).alias("promoters"),
        F.count_if(F.col("ltr").between(0, 6)).alias("detractors"))
    n = F.col("reviews").cast("double")
    return per.withColumn("nps", F.lit(100.0) * F.col("promoters") / n - F.lit(100.0) * F.col("detractors") / n)


def score_statistics(reviews: DataFrame) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max of each
    score; a score that no review has keeps its row."""
    def figures(name: str):
        quartiles = F.percentile(name, [0.25, 0.5, 0.75])
        return F.struct(
            F.lit(name).alias("score_name"), F.count(name).alias("n"), F.avg(name).cast("double").alias("mean"),
            F.stddev_samp(name).cast("double").alias("stddev"), F.min(name).cast("int").alias("min"),
            F.get(quartiles, 0).alias("p25"), F.get(quartiles, 1).alias("median"), F.get(quartiles, 2).alias("p75"),
            F.max(name).cast("int").alias("max"))

    return reviews.agg(F.array(*map(figures, SCORES)).alias("scores")).select(F.inline("scores"))


def review_segments(reviews: DataFrame) -> DataFrame:
    """Positive, negative and accuracy-issue flags and score bands per review."""
    osat, ltr = F.col("osat"), F.col("ltr")
    return reviews.select(
        "review_id", "pc_number",
        F.coalesce((osat >= 4) & (ltr >= 7), F.lit(False)).alias("positive"),
        (F.coalesce(osat <= 2, F.lit(False)) | F.coalesce(ltr <= 5, F.lit(False))).alias("negative"),
        F.coalesce(F.col("accuracy") == "No", F.lit(False)).alias("accuracy_issue"),
        osat_band("osat").alias("osat_band"), ltr_band("ltr").alias("ltr_band"),
        nps_group("ltr").alias("nps_group"))


def latest_reviews(reviews: DataFrame, k: int = 50) -> DataFrame:
    """The k newest reviews (a top-k report, planned as TakeOrderedAndProject)."""
    return (reviews.orderBy(F.col("response_datetime").desc(), F.col("review_id").desc()).limit(k)
            .select("review_id", "pc_number", "response_datetime", "osat", "ltr", "accuracy", "comment"))


def filter_reviews(reviews: DataFrame, start=None, end=None, pcs=None, min_osat: int = 1, min_ltr: int = 0,
                   accuracy=("Yes", "No"), channels=("In-store", "Other")) -> DataFrame:
    """The dashboard's six-way filter.  Even the defaults exclude NULL scores
    and blank accuracy, as the dashboard does."""
    cond = (F.col("osat") >= min_osat) & (F.col("ltr") >= min_ltr) & F.col("accuracy").isin(list(accuracy)) \
        & F.col("order_channel").isin(list(channels))
    if start is not None:
        end = start if end is None else end
        cond = cond & F.col("report_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if pcs is not None:
        cond = cond & F.col("pc_number").isin(list(pcs))
    return reviews.filter(cond)
