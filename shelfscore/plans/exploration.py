"""Compare published games by genre, price group, popularity tier and developer.

Functions with a ``by`` parameter group their results by those columns, such as the
``filter_id`` from ``selection.apply_saved_filters``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    substring,
    when,
    zeroifnull,
)

from shelfscore import study
from shelfscore.functions.games import (
    PRICE_GROUPS,
    TIER_NAMES,
    facet_labels,
    genre_conditions,
    in_study_period,
    tier_no,
    total_ratings,
)
from shelfscore.functions.logic import first_matching_label, is_true
from shelfscore.functions.numeric import (
    finite_or_null,
    percentage,
    sample_std,
    weighted_mean,
)
from shelfscore.operators.least_squares import cross_products
from shelfscore.operators.ordering import top_k
from shelfscore.operators.reshape import explode_by_conditions, explode_facets


def build_aggregations(*names: str) -> list[Column]:
    """Build the named aggregate expressions. Weighted means use rating counts, so popular games weigh more."""
    agg_builders = {
        "games": lambda: count("*"),
        "total_ratings": lambda: F.sum(total_ratings()),
        "avg_price": lambda: avg(finite_or_null("price")),
        "avg_rating": lambda: avg(finite_or_null("rating_ratio")),
        "avg_wilson": lambda: avg(finite_or_null("wilson_score")),
        "std_wilson": lambda: sample_std(finite_or_null("wilson_score")),
        "weighted_rating": lambda: weighted_mean(col("rating_ratio"), total_ratings()),
        "weighted_wilson": lambda: weighted_mean(col("wilson_score"), total_ratings()),
    }
    return [agg_builders[name]().alias(name) for name in names]


def build_facet_report(games: DataFrame) -> DataFrame:
    """Aggregate price and scores in one scan for each genre, price group, tier and developer with enough games."""
    labels = [
        *(
            ("genre", when(has_genre, genre))
            for genre, has_genre in genre_conditions(games).items()
        ),
        *facet_labels("price_group", "tier").items(),
        ("developer", col("developer")),
    ]
    facet = col("facet")
    min_games = when(facet == "genre", study.MIN_GENRE_GAMES).when(
        facet == "developer", study.MIN_DEVELOPER_GAMES
    )
    return (
        explode_facets(games, labels)
        .groupBy("facet", "label")
        .agg(
            *build_aggregations(
                "games", "avg_price", "avg_rating", "avg_wilson", "weighted_wilson"
            )
        )
        .filter(col("games") >= min_games.otherwise(1))
    )


def assign_popularity_tiers(games: DataFrame) -> DataFrame:
    """Assign each game a popularity tier number and name based on its estimated owner count."""
    tiers = games.select(
        "row_no", "appid", "owners_midpoint", tier_no().alias("tier_no")
    )
    return tiers.withColumn(
        "popularity_tier", element_at(lit(list(TIER_NAMES)), col("tier_no"))
    )


def summarize_price_groups(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize scores and price for each of the four price groups, rounded to three decimals.

    The game count only includes games with a non-null name.
    """
    metrics = ("avg_rating", "avg_wilson", "std_wilson", "avg_price")
    group_no = first_matching_label(
        {i: col("price_group") == name for i, name in enumerate(PRICE_GROUPS, start=1)}
    )
    return (
        games.filter(col("price_group").isin(*PRICE_GROUPS))
        .groupBy(*by, "price_group")
        .agg(
            group_no.alias("group_no"),
            count("name").alias("games"),
            *build_aggregations(*metrics)
        )
        .withColumns({name: bround(name, 3) for name in metrics})
    )


def genre_counts(games: DataFrame, top: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``top`` genres by game count. Genres with no games have a count of 0."""
    conditions = genre_conditions(games)
    counts = games.groupBy(*by).agg(
        array(*map(count_if, conditions.values())).cast("array<bigint>").alias("counts")
    )
    exploded_counts = explode(
        map_from_arrays(lit(list(conditions)).cast("array<string>"), "counts")
    )
    return top_k(
        counts.select(*by, exploded_counts.alias("genre", "games")),
        top,
        [desc("games"), "genre"],
        by,
    )


def genre_scores(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate scores and price for each genre with enough games. A game counts toward all of its genres."""
    return (
        explode_by_conditions(games, "genre", genre_conditions(games))
        .groupBy(*by, "genre")
        .agg(
            *build_aggregations(
                "games", "avg_wilson", "weighted_rating", "weighted_wilson", "avg_price"
            )
        )
        .filter(col("games") >= study.MIN_GENRE_GAMES)
    )


def rank_genres(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank all ``genre_scores`` rows by weighted Wilson score."""
    return top_k(
        genre_scores(games, by),
        len(games.columns),
        [_order_by_score_desc(), "genre"],
        by,
    )


def genre_metrics_long(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each genre's two weighted scores to one row per ``metric``, for grouped bar charts."""
    metric_labels = {
        "weighted_rating": "Weighted Rating",
        "weighted_wilson": "Weighted Wilson",
    }
    scores = genre_scores(games, by).withColumnsRenamed(metric_labels)
    unpivoted = scores.unpivot(
        [*by, "genre", "games"], list(metric_labels.values()), "metric", "score"
    )
    return unpivoted.select(*by, "genre", "metric", "games", "score")


def genre_cooccurrence(
    games: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Count games per genre pair, as the lower triangle of the flags' X'X matrix including the diagonal.

    Pairs are generated from that matrix, which has one row per flag, rather than from individual games.
    Within a ``by`` group, rows for a ``genre_a`` with no games are omitted unless ``groups``
    lists the groups to report.
    """
    conditions = genre_conditions(games)
    genres = sorted(conditions)
    genre_array = lit(genres).cast("array<string>")
    matrix = cross_products(
        games,
        [is_true(conditions[genre]).cast("int") for genre in genres] or [lit(0)],
        by,
    )
    if groups is not None:
        group_genre_grid = groups.select(
            *by, posexplode(genre_array).alias("term_no", "genre")
        )
        matrix = group_genre_grid.join(matrix, [*by, "term_no"], "left")
    genre_pairs = matrix.select(
        "*",
        posexplode(F.slice(genre_array, 1, col("term_no") + 1)).alias("no", "genre_b"),
    )
    pair_count = zeroifnull(get("products", "no"))
    return genre_pairs.select(
        *by,
        get(genre_array, "term_no").alias("genre_a"),
        "genre_b",
        pair_count.alias("games")
    )


def compute_genre_trends(games: DataFrame) -> DataFrame:
    """Compute each genre's release count, share of releases, price and score per year of the study period."""
    year, game_count = col("year"), col("games")
    in_period = games.filter(in_study_period(year))
    # One row per study year, so this is small enough to broadcast.
    yearly_totals = in_period.groupBy("year").agg(count("*").alias("releases"))
    previous_year_window = (
        Window.partitionBy("genre").orderBy(year).rangeBetween(-1, -1)
    )
    return (
        explode_by_conditions(in_period, "genre", genre_conditions(games))
        .groupBy("genre", "year")
        .agg(*build_aggregations("games", "avg_price", "weighted_wilson"))
        .join(broadcast(yearly_totals), "year")
        .select(
            "genre",
            year,
            game_count,
            percentage(game_count, col("releases")).alias("share_pct"),
            "avg_price",
            "weighted_wilson",
            when(
                year > study.FIRST_YEAR,
                game_count - zeroifnull(F.sum(game_count).over(previous_year_window)),
            ).alias("games_change"),
        )
    )


def rank_developers(
    games: DataFrame,
    top: int = 20,
    shown: Sequence[str] = ("games", "weighted_rating", "weighted_wilson", "avg_price"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top`` developers with enough games by weighted Wilson score, with the ``shown`` metrics."""
    developer_stats = (
        games.filter(col("developer").isNotNull())
        .groupBy(*by, "developer")
        .agg(*build_aggregations(*dict.fromkeys(["games", "weighted_wilson", *shown])))
        .filter(col("games") >= study.MIN_DEVELOPER_GAMES)
    )
    top_developers = top_k(
        developer_stats, top, [_order_by_score_desc(), "developer"], by
    )
    return top_developers.select(*by, "developer", "rank_no", *shown)


def developer_treemap(
    games: DataFrame,
    by: Sequence[str] = (),
    max_tiles: int = 30,
    label_length: int = 30,
) -> DataFrame:
    """Return the top developers, with names truncated to fit a treemap tile."""
    top_developers = rank_developers(games, max_tiles, ["games", "weighted_wilson"], by)
    short_name = substring("developer", 1, label_length).alias("developer_short")
    return top_developers.select(
        *by, "rank_no", "developer", short_name, "games", "weighted_wilson"
    )


def _order_by_score_desc() -> Column:
    """Return a descending sort order on the weighted Wilson score.

    Rounding makes means that differ only by floating-point summation order tie; callers break ties by name.
    """
    return F.round("weighted_wilson", 12).desc_nulls_last()
