"""Guest survey jobs over the stored review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import audit, reviews as ops
from storelens.operators.calendar import bounds
from storelens.operators.stores import resolve_locations
from storelens.plans.feeds import feed, reviews


def review_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean scores, accuracy rate and share of top likelihood-to-return scores."""
    return ops.review_kpis(reviews(spark, base_dir, ["osat", "ltr", "accuracy"]))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per satisfaction score and per likelihood-to-return score."""
    return ops.score_distribution(reviews(spark, base_dir, ["osat", "ltr"]))


def daily_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scores and review count per report date."""
    return ops.daily_scores(reviews(spark, base_dir, ["report_date", "osat", "ltr"]))


def store_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scores, review count and accuracy rate per store."""
    return ops.store_scores(reviews(spark, base_dir, ["osat", "ltr", "accuracy"]))


def net_promoter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net promoter score per store."""
    return ops.net_promoter(reviews(spark, base_dir, ["ltr"]))


def score_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of both scores."""
    return ops.score_statistics(reviews(spark, base_dir, ["osat", "ltr"]))


def review_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive, negative and accuracy-issue flags and score bands per review."""
    return ops.review_segments(reviews(spark, base_dir, ["osat", "ltr", "accuracy"]))


def latest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty newest reviews with their comments."""
    return ops.latest_reviews(reviews(spark, base_dir, ["osat", "ltr", "accuracy"]))


def filter_guest_reviews(spark: SparkSession, base_dir: str, start=None, end=None, stores=None, min_osat: int = 1,
                         min_ltr: int = 0, accuracy=("Yes", "No"), channels=("In-store", "Other")) -> DataFrame:
    """Reviews that meet all conditions of the review page; by default those
    of the latest 30 days of data."""
    found = reviews(spark, base_dir, ["report_date", "order_channel", "osat", "ltr", "accuracy"])
    if start is None:
        first, last = bounds(found, "report_date")
        start, end = F.greatest(first, F.date_sub(last, 30)), last
    return ops.filter_reviews(found, start, end, stores, min_osat, min_ltr, accuracy, channels).select(
        "review_id", "report_date", "pc_number", "order_channel", "response_datetime", "osat", "ltr", "accuracy",
        "comment")


def check_review_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored review, the table rules it fails and whether it is valid."""
    return audit.check_constraints(feed(spark, base_dir, "guest_reviews"), audit.review_rules(), "review_id")


def resolve_store_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store number of every distinct review address."""
    stores = feed(spark, base_dir, "store_master", ["pc_number", "ordinal", "location"])
    addresses = feed(spark, base_dir, "guest_reviews", ["restaurant_address"])
    return resolve_locations(addresses, stores, "restaurant_address")


def filter_survey_mail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey alert messages by subject or sender within the latest month of mail."""
    from storelens.operators.survey import filter_mail

    mail = feed(spark, base_dir, "survey_mail", ["message_id", "received_at", "subject", "sender"])
    hi = mail.agg(F.max("received_at")).scalar()
    start = F.trunc(F.to_date(hi), "month").cast("timestamp_ntz")
    end = F.date_add(F.to_date(hi), 1).cast("timestamp_ntz")
    return filter_mail(mail, "Guest feedback alert", "alerts@feedback.invalid", start, end) \
        .select("message_id", "received_at", "subject")
