"""Measure data drift between newly cleaned games and the current release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    transform,
    try_divide,
)

from shelfscore.functions.games import flag_columns, total_ratings
from shelfscore.functions.numeric import is_finite
from shelfscore.operators.reshape import fill_missing_variables
from shelfscore.operators.two_samples import kolmogorov_smirnov
from shelfscore.schemas import FLAG_PREFIX, stored_name
from shelfscore.session import checkpoint

NUMERIC_COLUMNS = ("price", "total_ratings", "wilson_score")
# Beyond this precision, floating-point evaluation order can give different scores for identical counts.
SCORE_DECIMALS = 9
# Constant variable emitted for every game, so that the value counts also give the total game count.
ALL_GAMES_KEY = "games"


def compute_release_drift(new_games: DataFrame, old_games: DataFrame) -> DataFrame:
    """Compare counts, means and Kolmogorov-Smirnov distance for each numeric column and genre in either input.

    Genres are treated as 0/1 indicators, so their distance is the absolute difference between the two
    shares. Each input is scanned once. If an input has no values, its mean and the distance are null.
    """
    is_new = col("is_new")
    variable = col("column_name")
    values = (
        _unpivot_features(new_games)
        .withColumn("is_new", lit(True))
        .union(_unpivot_features(old_games).withColumn("is_new", lit(False)))
    )
    count_exprs = count_if(is_new).alias("first"), count_if(~is_new).alias("second")
    value_counts = checkpoint(values.groupBy(variable, "value").agg(*count_exprs))

    ks_results = kolmogorov_smirnov(
        value_counts.filter(variable.isin(*NUMERIC_COLUMNS)), ["column_name"]
    )
    numeric_drift = fill_missing_variables(
        ks_results, NUMERIC_COLUMNS, ["n_first", "n_second"]
    )
    game_counts = value_counts.filter(variable == ALL_GAMES_KEY).select(
        "first", "second"
    ).first() or (0, 0)
    n_new, n_old = (lit(count).cast("bigint") for count in game_counts)
    share_new = try_divide("first", n_new)
    share_old = try_divide("second", n_old)
    genre_drift = value_counts.filter(variable.startswith(FLAG_PREFIX))
    genre_drift = genre_drift.select(
        variable, n_new, n_old, share_new, share_old, F.abs(share_new - share_old)
    )
    return numeric_drift.union(genre_drift).toDF(
        "variable", "n_new", "n_old", "mean_new", "mean_old", "ks_distance"
    )


def diff_flag_columns(drift: DataFrame, old_games: DataFrame) -> dict[str, list[str]]:
    """Return the flag columns that publishing the new data in ``drift`` would add to or drop from ``old_games``."""
    present_genres = drift.filter(
        col("variable").startswith(FLAG_PREFIX) & (col("mean_new") > 0)
    )
    new_flags = {row.variable for row in present_genres.select("variable").collect()}
    old_flags = set(map(stored_name, flag_columns(old_games)))
    return {
        "added_flags": sorted(new_flags - old_flags),
        "dropped_flags": sorted(old_flags - new_flags),
    }


def _unpivot_features(games: DataFrame) -> DataFrame:
    """Unpivot each game's finite numeric values, plus a 1 per genre, into ``column_name`` and ``value``."""
    numeric_exprs = (
        col("price"),
        total_ratings(),
        F.round("wilson_score", SCORE_DECIMALS),
    )
    scalar_features = {
        **dict(zip(NUMERIC_COLUMNS, numeric_exprs, strict=True)),
        ALL_GAMES_KEY: lit(1),
    }
    scalar_records = array(
        *(_record(lit(name), value) for name, value in scalar_features.items())
    )
    labels = coalesce(array_distinct(array_compact("genres")), array())
    genre_records = transform(
        labels, lambda label: _record(concat(lit(FLAG_PREFIX), label), lit(1))
    )
    return games.select(inline(concat(scalar_records, genre_records))).filter(
        is_finite(col("value"))
    )


def _record(name: Column, value: Column) -> Column:
    return struct(name.alias("column_name"), value.cast("double").alias("value"))
