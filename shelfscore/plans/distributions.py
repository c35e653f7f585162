"""Distribution statistics for the numeric variables of a release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    when,
)

from shelfscore.functions.games import facet_labels, genre_conditions, total_ratings
from shelfscore.functions.numeric import correlation, is_finite
from shelfscore.operators import normality, shapes
from shelfscore.operators.reshape import (
    unpivot_finite_values,
    fill_missing_variables,
    explode_by_conditions,
    with_empty_groups,
    explode_facets,
)

NUMERIC_VARIABLES = (
    "year",
    "price",
    "discount",
    "positive_ratings",
    "negative_ratings",
    "rating_ratio",
    "wilson_score",
    "owners_min",
    "owners_max",
    "owners_midpoint",
    "ccu",
    "total_ratings",
)
SCORE_COLUMNS = ("rating_ratio", "wilson_score")
PLOTTED_VARIABLES = ("rating_ratio", "price", "wilson_score")
MAIN_VARIABLES = (*PLOTTED_VARIABLES, "total_ratings")

# Higher-priced games are rare bundles and special editions that would compress the rest into a few bins.
HISTOGRAM_PRICE_LIMIT = 60
PRICE_BINS = 40

BY_VARIABLE = ["column_name"]
BY_FACET = ["facet", "label"]


def unpivot_variables(
    games: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of the named columns, or the derived ``total_ratings``, to long format."""
    columns = {
        name: total_ratings() if name == "total_ratings" else col(name)
        for name in names
    }
    return unpivot_finite_values(games, columns, keep)


def explode_scores_by_facet(
    games: DataFrame, *facets: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each finite Wilson score as ``value``, with one labelled row per game and facet."""
    scored = games.filter(is_finite(col("wilson_score")))
    exploded = explode_facets(scored, facet_labels(*facets).items())
    return exploded.select(*by, *BY_FACET, "row_no", col("wilson_score").alias("value"))


def describe_variables(
    games: DataFrame, names: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each variable."""
    return fill_missing_variables(
        shapes.describe(unpivot_variables(games, names), BY_VARIABLE), names
    )


def describe_free_and_paid(games: DataFrame) -> DataFrame:
    """Compute summary statistics of the Wilson score for free and paid games."""
    return shapes.describe(explode_scores_by_facet(games, "is_free"), ["label"])


def compute_histograms(
    games: DataFrame,
    names: Sequence[str] = PLOTTED_VARIABLES,
    bins: int = 30,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count games in ``bins`` equal-width bins for each variable."""
    return shapes.histogram(
        unpivot_variables(games, names, by), [*by, *BY_VARIABLE], bins
    ).withColumnRenamed("count", "games")


def compute_price_histogram(games: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    """Compute the histogram of prices below ``HISTOGRAM_PRICE_LIMIT``."""
    return compute_histograms(
        games.filter(col("price") < HISTOGRAM_PRICE_LIMIT), ["price"], bins
    ).drop("column_name")


def compute_score_box_stats(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot statistics of the Wilson score by price group, free or paid status, and tier."""
    return shapes.box_plot(
        explode_scores_by_facet(games, "price_group", "is_free", "tier", by=by),
        [*by, *BY_FACET],
    )


def estimate_score_density(games: DataFrame) -> DataFrame:
    """Estimate Wilson score density curves for free and paid games."""
    return shapes.density_curves(explode_scores_by_facet(games, "is_free"), ["label"])


def estimate_variable_density(
    games: DataFrame, names: Sequence[str] = PLOTTED_VARIABLES
) -> DataFrame:
    """Estimate a density curve for each variable to overlay on its histogram."""
    return shapes.density_curves(unpivot_variables(games, names), BY_VARIABLE)


def compute_qq_points(
    games: DataFrame, names: Sequence[str] = PLOTTED_VARIABLES
) -> DataFrame:
    """Compute normal Q-Q plot points for each variable, using all rows."""
    return shapes.normal_qq(unpivot_variables(games, names), BY_VARIABLE)


def compute_moments(
    games: DataFrame, names: Sequence[str] = MAIN_VARIABLES
) -> DataFrame:
    """Compute the skewness and excess kurtosis of each variable."""
    return fill_missing_variables(
        shapes.moments(unpivot_variables(games, names), BY_VARIABLE), names
    )


def run_normality_tests(
    games: DataFrame, names: Sequence[str] = MAIN_VARIABLES
) -> DataFrame:
    """Compute Jarque-Bera and Kolmogorov-Smirnov statistics for each variable, using all rows."""
    return fill_missing_variables(
        normality.full_sample_normality_tests(
            unpivot_variables(games, names), BY_VARIABLE
        ),
        names,
    )


def run_shapiro_tests(
    games: DataFrame, names: Sequence[str] = MAIN_VARIABLES
) -> DataFrame:
    """Run the Shapiro-Wilk test on a deterministic sample of each variable."""
    return normality.shapiro_wilk_tests(
        unpivot_variables(games, names, keep=["row_no"]), BY_VARIABLE, "row_no"
    )


def assess_normality(games: DataFrame) -> DataFrame:
    """Join each main variable's moments to its Shapiro-Wilk test result."""
    # One row per variable, so this is small enough to broadcast.
    shapiro_results = run_shapiro_tests(games).select(
        "column_name", "p_value", "is_normal"
    )
    return compute_moments(games).join(
        broadcast(shapiro_results), "column_name", "left"
    )


def assess_normality_by_group(
    games: DataFrame, by: Sequence[str], names: Sequence[str] = MAIN_VARIABLES
) -> DataFrame:
    """Return moments and full Shapiro-Wilk results for each group and variable with at least three values."""
    values = unpivot_variables(games, names, keep=[*by, "row_no"])
    group_keys = [*by, *BY_VARIABLE]
    shapiro_results = normality.shapiro_wilk_tests(values, group_keys, "row_no").drop(
        "n", "sample_size"
    )
    return shapes.moments(values, group_keys).join(shapiro_results, group_keys)


def compute_score_divergence(games: DataFrame) -> DataFrame:
    """Summarize the absolute difference between the rating ratio and the Wilson score.

    Games are grouped by the number of ``digits`` in their rating count; group 0 covers all games.
    """
    ratio = col("rating_ratio")
    wilson = col("wilson_score")
    digits = when(total_ratings() > 0, length(total_ratings().cast("string")))
    scored = games.filter(is_finite(ratio) & is_finite(wilson))
    exploded = scored.select(
        ratio, wilson, explode(array(lit(0), digits)).alias("digits")
    ).dropna()
    abs_diff = F.abs(ratio - wilson)
    return (
        with_empty_groups(exploded, ["digits"], [(0,)])
        .groupBy("digits")
        .agg(
            count(abs_diff).alias("n"),
            F.max(abs_diff).alias("max_gap"),
            avg(abs_diff).alias("mean_gap"),
            correlation(ratio, wilson).alias("correlation"),
        )
    )


def estimate_genre_quartiles(
    games: DataFrame, names: Sequence[str] = ("wilson_score", "price", "total_ratings")
) -> DataFrame:
    """Estimate quartiles per genre and variable in one scan using mergeable sketches.

    Counts, minimums and maximums are exact.
    """
    values = unpivot_variables(
        explode_by_conditions(games, "genre", genre_conditions(games)),
        names,
        keep=["genre"],
    )
    return shapes.approximate_quartiles(values, ["genre", *BY_VARIABLE])
