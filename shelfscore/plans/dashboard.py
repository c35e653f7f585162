"""Tables for the dashboard's front page, filter widgets and search."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    grouping,
    isnotnull,
    lit,
    log10,
)

from shelfscore.functions.games import genre_conditions, total_ratings
from shelfscore.functions.logic import column, alias_columns
from shelfscore.functions.numeric import (
    correlation,
    finite_or_null,
    finite_pair,
    is_finite,
    nan_to_null,
)
from shelfscore.operators.inference import correlation_test_from_coefficients
from shelfscore.operators.ordering import with_row_numbers
from shelfscore.operators.reshape import literal_table, explode_by_conditions
from shelfscore.operators.sampling import sample_rows
from shelfscore.plans.selection import (
    Selection,
    apply_saved_filters_keep_empty,
    apply_saved_filters,
)
from shelfscore.session import checkpoint

DETAIL_COLUMNS = (
    "name",
    "price",
    "price_group",
    "rating_ratio",
    "wilson_score",
    "year",
    "developer",
    "genres",
    "total_ratings",
)
SCATTER_SAMPLE_SIZE = 2000
SCATTER_COLUMNS = (
    "name",
    "price",
    "price_group",
    "owners_midpoint",
    "rating_ratio",
    "wilson_score",
    "total_ratings",
)
HOVER_COLUMNS = ("year", "owners_min", "owners_max")


def build_overview_tables(games: DataFrame, filters: DataFrame) -> dict[str, DataFrame]:
    """Build ``overview``, ``games_by_year`` and ``price_correlation`` per filter in one scan of the games.

    Overview metrics are 0 for filters that match no games.
    """
    # Add a match-all filter (null id, no settings) to get the total game count in the same scan.
    match_all_filter = literal_table(
        games.sparkSession, [(None,)], {"filter_id": "bigint"}
    )
    filters = filters.unionByName(match_all_filter, allowMissingColumns=True)
    price = col("price")
    score = col("wilson_score")
    aggregates = checkpoint(
        apply_saved_filters_keep_empty(games.withColumn("matched", lit(True)), filters)
        .groupingSets([["filter_id"], ["filter_id", "year"]], "filter_id", "year")
        .agg(
            (grouping("year") == 1).alias("all_years"),
            count("matched").alias("games"),
            avg(finite_or_null(price)).alias("avg_price"),
            avg(finite_or_null(score)).alias("avg_wilson"),
            F.sum(total_ratings()).alias("total_ratings"),
            count(finite_pair(price, score)[0]).alias("n"),
            correlation(price, score).alias("r"),
        )
    )
    games_total = (
        lit(aggregates.agg(F.max("games")).first()[0])
        .cast("bigint")
        .alias("games_total")
    )
    saved_filter_stats = aggregates.filter(isnotnull("filter_id"))
    filter_totals = saved_filter_stats.filter("all_years")
    overview = filter_totals.select(
        "filter_id", "games", games_total, "avg_price", "avg_wilson", "total_ratings"
    )
    return {
        "overview": overview.fillna(0),
        "games_by_year": saved_filter_stats.filter(isnotnull("year")).select(
            "filter_id", "year", "games"
        ),
        "price_correlation": correlation_test_from_coefficients(
            filter_totals, ["filter_id"]
        ),
    }


def games_by_year(games: DataFrame, filters: DataFrame) -> DataFrame:
    """Count games per filter and release year."""
    games_with_year = games.filter(col("year").isNotNull())
    return (
        apply_saved_filters(games_with_year, filters)
        .groupBy("filter_id", "year")
        .agg(count("*").alias("games"))
    )


def get_filter_options(games: DataFrame) -> DataFrame:
    """Return the options for each ``setting``: numbered years, genres and developers, and the maximum price."""
    years = games.select(lit("year").alias("setting"), "year").dropna().distinct()
    years = years.withColumn("choice", col("year").cast("string"))
    developers = games.select(
        lit("developer").alias("setting"), col("developer").alias("choice")
    )
    choices = years.unionByName(
        developers.dropna().distinct(), allowMissingColumns=True
    )
    option_tables = [
        with_row_numbers(choices, "choice_no", ["year", "choice"], by=["setting"]),
        literal_table(
            games.sparkSession,
            [
                ("genre", choice_no, genre)
                for choice_no, genre in enumerate(
                    sorted(genre_conditions(games)), start=1
                )
            ],
            {"setting": "string", "choice_no": "bigint", "choice": "string"},
        ),
        games.agg(
            *alias_columns(
                {
                    "setting": "price_max",
                    "choice_no": 1,
                    "amount": F.max(finite_or_null("price")),
                }
            )
        ),
    ]
    options = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), option_tables
    )
    return options.select("setting", "choice_no", "choice", "amount")


def build_detail_table(games: DataFrame, selection: Selection) -> DataFrame:
    """Rank all selected games by descending score, with the ``DETAIL_COLUMNS`` present in the release."""
    formatted = _format_for_display(selection.apply(games))
    columns = [name for name in DETAIL_COLUMNS if name in formatted.columns]
    return _rank_by_score(formatted.select("row_no", *columns)).select(
        "row_no", "rank_no", *columns
    )


def search(games: DataFrame, searches: Mapping[int, Selection]) -> DataFrame:
    """Return all matches for each search, with every column, ranked by score. Patterns must be valid."""
    matches = explode_by_conditions(
        games,
        "filter_id",
        {
            filter_id: selection.finds(games)
            for filter_id, selection in searches.items()
        },
        "bigint",
    )
    return _rank_by_score(_format_for_display(matches), by=["filter_id"])


def sample_scatter_points(
    games: DataFrame,
    sample_size: int = SCATTER_SAMPLE_SIZE,
    by: Sequence[str] = (),
    hover: Sequence[str] = (),
) -> DataFrame:
    """Return a deterministic sample of scored games per group, with the scatter plot columns."""
    scored = games.filter(
        is_finite(col("rating_ratio")) & is_finite(col("wilson_score"))
    )
    points = _format_for_display(scored).select(*by, "row_no", *SCATTER_COLUMNS, *hover)
    return (
        sample_rows(points, "row_no", sample_size, by)
        .drop("n")
        .withColumn("log_ratings", log10("total_ratings"))
    )


def developer_choices(games: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the developer search options for each group, numbered in name order, with game counts."""
    developers = (
        games.filter(isnotnull("developer"))
        .groupBy(*by, "developer")
        .agg(count("*").alias("games"))
    )
    return with_row_numbers(developers, "choice_no", ["developer"], by)


def _format_for_display(games: DataFrame) -> DataFrame:
    display_columns = {
        name: nan_to_null(column(name))
        for name, data_type in games.dtypes
        if data_type == "double"
    }
    if {"positive_ratings", "negative_ratings"} <= set(games.columns):
        display_columns["total_ratings"] = total_ratings()
    return games.withColumns(display_columns)


def _rank_by_score(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    score_order = (
        [desc_nulls_last("wilson_score")] if "wilson_score" in games.columns else []
    )
    return with_row_numbers(games, "rank_no", [*score_order, "row_no"], by)
