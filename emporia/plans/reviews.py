"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emporia.functions.text import strip
from emporia.operators.dedup import latest_per_key
from emporia.plans.typed import type_table
from emporia.sources.feeds import REVIEWS

#: A letter with the letters and combining marks that follow it.
TERM = r"\p{L}[\p{L}\p{M}]*"
#: The highest score that counts as low.
LOW_SCORE = 2


def reviews_current(landed_reviews: DataFrame) -> DataFrame:
    """Typed reviews: the newest landed row of each review of an order."""
    return type_table(latest_per_key(landed_reviews, [strip("review_id"), strip("order_id")]), REVIEWS)


def review_terms() -> Column:
    """The distinct lower-case terms of a review's title and message, an empty array if it has none."""
    found = [F.coalesce(F.regexp_extract_all(c, F.lit(TERM), F.lit(0)), F.array().cast("array<string>"))
             for c in ("review_comment_title", "review_comment_message")]
    return F.array_distinct(F.transform(F.concat(*found), F.lower))


def review_terms_by_score(reviews: DataFrame) -> DataFrame:
    """Every term of the reviews that have a score: how many reviews hold it, and how many of those have a low one."""
    terms = reviews.where("review_score is not null").select("review_score", F.explode(review_terms()).alias("term"))
    low = F.count_if(F.col("review_score") <= LOW_SCORE)
    return terms.groupBy("term").agg(
        F.count("*").alias("reviews"), low.alias("low_reviews"), (low / F.count("*")).alias("low_share"),
        F.avg("review_score").alias("avg_score"))
