"""Predictions learnt from the order tables with logistic regression.

Rows are split by time.  A model learns from what was known by a certain day and predicts the rows after it, so its
quality on those is what it would have been in use.  Sellers, categories and words are hashed into a vector of fixed
length: a model stays the same size however many there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emporia.functions.calendar import day_of, elapsed_days
from emporia.plans.reviews import LOW_SCORE, review_terms
from emporia.sources.layout import shared_work_dir

#: Share of the rows, the latest, that are predicted.
LATER_SHARE = 0.2
#: Length of the hashed vectors.
FEATURES = 1 << 14
#: Weight of the penalty on large coefficients.
PENALTY = 0.01


def day_number(timestamp: str) -> Column:
    return F.unix_date(day_of(timestamp))


def predict_later(rows: DataFrame, features: list[str], words: str | None = None) -> DataFrame:
    """The later ``rows`` with ``probability``, the chance that their ``label`` is 1.

    ``rows`` need ``day``, by which they are split, ``known_day``, when the label became known, and ``label`` (1, 0, or
    null if unknown).  ``features`` may be numbers or text, null where missing; ``words`` is an array of words.
    The probability is null if no label was known before the later rows.
    """
    rows = rows.where("day is not null").checkpoint()  # read once for each step
    cut = rows.agg(F.percentile_approx("day", 1 - LATER_SHARE, 10000)).first()[0]
    later = rows.where(F.col("day") > F.lit(cut))
    known = rows.where((F.col("known_day") <= F.lit(cut)) & F.col("label").isNotNull())
    if known.isEmpty():
        return later.withColumn("probability", F.lit(None).cast("double"))
    steps = [FeatureHasher(inputCols=features, outputCol="hashed", numFeatures=FEATURES)]
    if words:
        steps.append(HashingTF(inputCol=words, outputCol="hashed_words", numFeatures=FEATURES, binary=True))
    parts = [step.getOutputCol() for step in steps]
    model = Pipeline(stages=[*steps, VectorAssembler(inputCols=parts, outputCol="features"),
                             LogisticRegression(regParam=PENALTY, probabilityCol="chances")]).fit(known)
    model.stages[-1] = _without_summary(model.stages[-1], rows.sparkSession)
    chance = F.get(vector_to_array("chances"), F.lit(1))  # missing if every known label is 0
    return model.transform(later).withColumn("probability", F.coalesce(chance, F.lit(0.0))).select(*rows.columns, "probability")


def _without_summary(model: LogisticRegressionModel, spark: SparkSession) -> LogisticRegressionModel:
    """The model as stored, which leaves out the summary of its training.  The summary holds the session, and that cannot be
    sent to tasks once an ``Observation`` was used in it."""
    path = shared_work_dir(spark, "model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def dearest_items(items: DataFrame) -> DataFrame:
    """The dearest item of each order: one row per order, whatever its number of items."""
    item = F.max(F.struct("price", "freight_value", "product_id", "seller_id")).alias("item")
    return items.where("order_id is not null").groupBy("order_id").agg(item).select("order_id", "item.*")


def late_deliveries(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                    sellers: DataFrame) -> DataFrame:
    """The chance of each later order to arrive after its estimated date, from what is known at its purchase.

    ``is_late`` tells what happened, null for orders not delivered.  Orders without a purchase or estimated date are left
    out.  Whether an order is late is known by its estimated date, so the model learns from orders whose date had passed.
    ``customers``, ``products`` and ``sellers`` hold one row per id.
    """
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    promised = elapsed_days("order_purchase_timestamp", "order_estimated_delivery_date")
    rows = (
        orders.where("order_estimated_delivery_date is not null")
        .select("order_id", "customer_id", "order_purchase_timestamp", late.alias("is_late"), late.cast("double").alias("label"),
                day_number("order_purchase_timestamp").alias("day"), day_number("order_estimated_delivery_date").alias("known_day"),
                promised.alias("promised_days"), F.floor(promised / 3).cast("string").alias("promise"))
        .join(dearest_items(items), "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .withColumn("route", F.concat_ws(">", "seller_state", "customer_state"))
    )
    found = predict_later(rows, ["promised_days", "promise", "price", "freight_value", "customer_state", "seller_state", "route",
                                 "seller_id", "product_category_name"])
    return found.select("order_id", "order_purchase_timestamp", F.col("probability").alias("late_probability"), "is_late")


def low_reviews(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The chance of each later review to have a low score, from its words, the delivery, price and freight.

    ``is_low`` tells its score, null for a review without one.  Reviews without a creation date are left out.  ``orders`` hold
    one row per id.
    """
    low = F.col("review_score") <= LOW_SCORE
    deliveries = orders.where("order_id is not null").select(
        "order_id", elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
        F.when(F.col("order_delivered_customer_date").isNull(), "none")
        .when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), "late")
        .otherwise("in time").alias("delivery"))
    day = day_number("review_creation_date")
    rows = (
        reviews.select("review_id", "order_id", "review_creation_date", low.alias("is_low"), low.cast("double").alias("label"),
                       day.alias("day"), day.alias("known_day"), review_terms().alias("terms"))
        .join(deliveries, "order_id", "left").join(dearest_items(items), "order_id", "left")
    )
    found = predict_later(rows, ["delay_days", "delivery", "price", "freight_value"], "terms")
    return found.select("review_id", "order_id", "review_creation_date", F.col("probability").alias("low_probability"), "is_low")
