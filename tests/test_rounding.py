"""Floating-point error in large sums must not affect rankings or the detection of collinear terms."""

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from shelfscore.plans import exploration, models


def test_developers_with_equal_scores_are_ranked_by_name(spark):
    games = spark.range(300).select(
        format_string("Studio %02d", col("id") % 30).alias("developer"),
        (100 + col("id") * 37 % 1009).alias("positive_ratings"),
        lit(7).alias("negative_ratings"),
        lit(0.7).alias("wilson_score"),
    )
    ranking = exploration.rank_developers(games, top=20, shown=[]).orderBy("rank_no")
    assert [row.developer for row in ranking.collect()] == [
        f"Studio {i:02d}" for i in range(20)
    ]


@pytest.mark.parametrize("price", [0.99, 9.99, 14.99, 59.9])
def test_collinear_term_is_detected_with_millions_of_rows(spark, price):
    is_free = col("id") % 7 == 0
    games = spark.range(0, 4_000_000, numPartitions=1).select(
        when(is_free, 0.0).otherwise(price).alias("price"),
        is_free.cast("int").alias("is_free"),
        lit(2023).alias("year"),
        (col("id") % 100 / 100).alias("wilson_score"),
        (col("id") % 2).alias("genre_cozy"),
        ((col("id") % 2 == 1) | (col("id") == 2))
        .cast("int")
        .alias("genre_nearly_cozy"),
    )
    fitted_terms = [
        row.term
        for row in models.fit_price_regression(games).collect()
        if row.coefficient is not None
    ]
    assert fitted_terms == ["intercept", "price", "genre_cozy", "genre_nearly_cozy"]
