import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation, functions as F

from emporia import jobs
from emporia.plans import learning
from emporia.plans.geo import city_name_dictionary
from emporia.plans.reviews import review_terms_by_score
from tests.conftest import data_dir


def area_under_curve(predictions, probability: str, label: str) -> float:
    known = predictions.where(F.col(label).isNotNull()).withColumn("y", F.col(label).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol="y").evaluate(known)


def test_terms_are_letters_with_their_marks(spark):
    """Made-up reviews: accents in both forms, emoji, digits, line breaks, a word in title and message."""
    rows = [(1.0, "Péssimo", "péssimo!\nNão\tchegou"), (5.0, None, "ótimo👍ótimo 10x"), (4.0, "é bom", None),
            (2.0, None, None), (None, "sem", "nota")]
    reviews = spark.createDataFrame(rows, "review_score double, review_comment_title string, review_comment_message string")
    found = {r.term: tuple(r)[1:] for r in review_terms_by_score(reviews).collect()}
    assert found == {"péssimo": (1, 1, 1.0, 1.0), "não": (1, 1, 1.0, 1.0), "chegou": (1, 1, 1.0, 1.0),
                     "ótimo": (1, 0, 0.0, 5.0), "x": (1, 0, 0.0, 5.0), "é": (1, 0, 0.0, 4.0), "bom": (1, 0, 0.0, 4.0)}


def test_cities_agree_on_the_commonest_spelling(spark):
    buyers = spark.createDataFrame([("São Paulo", "SP"), ("São Paulo", "sp"), ("SAO  PAULO", "SP"), ("sao paulo", "RJ"),
                                    ("", "SP"), (None, "SP"), ("x", None)], "customer_city string, customer_state string")
    shops = spark.createDataFrame([("São Paulo", "SP"), ("são-paulo", "SP")], "seller_city string, seller_state string")
    found = {tuple(r) for r in city_name_dictionary([buyers, shops]).collect()}
    assert found == {("SP", "sao paulo", "São Paulo", 3, 4), ("RJ", "sao paulo", "sao paulo", 1, 1),
                     ("SP", "sao-paulo", "são-paulo", 1, 1)}


def test_late_deliveries_are_foreseen(spark):
    folder = data_dir("sf0.01")
    found = jobs.late_delivery_model(spark, folder).cache()
    base = found.agg(F.avg(F.col("is_late").cast("double"))).first()[0]
    error = found.agg(F.avg((F.col("is_late").cast("double") - F.col("late_probability")) ** 2)).first()[0]
    assert area_under_curve(found, "late_probability", "is_late") > 0.8 and error < 0.9 * base * (1 - base)


def test_delivery_tells_low_reviews(spark):
    found = jobs.review_score_model(spark, data_dir("sf0.01")).cache()
    assert area_under_curve(found, "low_probability", "is_low") > 0.6


def test_words_tell_low_reviews(spark):
    """Made-up reviews whose score depends on one of their words; without their text nothing tells them apart."""
    rng = random.Random(3)
    start = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(400):
        word, score = rng.choice([("quebrado", 1.0), ("perfeito", 5.0)])
        rows.append((f"r{i}", f"o{i}", start + dt.timedelta(days=i // 2), score, None, f"produto {word}, chegou ontem"))
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_creation_date timestamp_ntz, "
                                          "review_score double, review_comment_title string, review_comment_message string")
    lay = jobs.layers(spark, data_dir("sf0.001"))
    silent = reviews.withColumn("review_comment_message", F.lit(None).cast("string"))
    with_words, without = (area_under_curve(learning.low_reviews(lay.orders, lay.items, r), "low_probability", "is_low")
                           for r in (reviews, silent))
    assert with_words > 0.99 and without < 0.6


def test_no_known_outcome_gives_no_prediction(spark):
    rows = spark.createDataFrame([(day, day, None, 1.0) for day in range(10)], "day int, known_day int, label double, x double")
    found = learning.predict_later(rows, ["x"]).collect()
    assert found and all(r.probability is None for r in found)
    assert learning.predict_later(rows.limit(0), ["x"]).count() == 0


@pytest.mark.parametrize("words", [None, "terms"])
def test_predictions_after_an_observation(spark, words):
    """Jobs that count the rows they write use observations, in the same session."""
    counted = Observation()
    spark.range(5).observe(counted, F.count("*").alias("n")).collect()
    rows = spark.createDataFrame([(day, day, day % 2.0, day % 2.0) for day in range(60)], "day int, known_day int, label double, x double")
    rows = rows.withColumn("terms", F.array(F.col("x").cast("string")))
    found = learning.predict_later(rows, ["x"], words).collect()
    assert counted.get == {"n": 5} and len(found) == 12 and all((r.probability > 0.5) == (r.label == 1) for r in found)


def test_low_reviews_after_an_observation(spark):
    """The whole query, with reviews and orders as they are landed."""
    counted = Observation()
    spark.range(5).observe(counted, F.count("*").alias("n")).collect()
    found = jobs.review_score_model(spark, data_dir("sf0.001")).collect()
    assert counted.get == {"n": 5} and found and all(0 <= r.low_probability <= 1 for r in found)
