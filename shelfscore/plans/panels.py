"""Build dashboard panels for all saved filters at once or for a single selection."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    sqrt,
    when,
)

from shelfscore import study
from shelfscore.functions.games import total_ratings
from shelfscore.functions.logic import alias_columns
from shelfscore.functions.numeric import finite_or_null, is_finite, nan_to_null
from shelfscore.operators import inference, shapes
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.ordering import top_k
from shelfscore.operators.reshape import literal_table
from shelfscore.plans import dashboard, distributions, exploration
from shelfscore.plans.distributions import BY_FACET, PRICE_BINS, explode_scores_by_facet
from shelfscore.plans.selection import ANY_DEVELOPER, Selection, apply_saved_filters
from shelfscore.session import checkpoint

BY_FILTER = ["filter_id"]
SELECTION_FILTER_ID = 0
BOX_METRICS = ("n", "q25", "q50", "q75", "whisker_low", "whisker_high")
TESTED_VARIABLES = ("wilson_score", "price", "total_ratings")


@dataclass(frozen=True)
class FilteredGames:
    """A release filtered by a table of saved filters, or by a single selection with ``filter_id`` 0."""

    release: DataFrame
    filters: DataFrame | Selection

    @cached_property
    def ids(self) -> DataFrame:
        """The ``filter_id`` of every filter."""
        if isinstance(self.filters, Selection):
            return literal_table(
                self.release.sparkSession,
                [(SELECTION_FILTER_ID,)],
                {"filter_id": "bigint"},
            )
        return self.filters.select("filter_id")

    @cached_property
    def matches(self) -> DataFrame:
        """One row per game and matching filter."""
        if isinstance(self.filters, Selection):
            return self.filters.apply(self.release).withColumn(
                "filter_id", lit(SELECTION_FILTER_ID).cast("bigint")
            )
        return apply_saved_filters(self.release, self.filters)

    @cached_property
    def counts(self) -> DataFrame:
        """Each filter's match count (``games``) and whether it meets the minimum for analysis (``enough``)."""
        match_counts = self.matches.groupBy("filter_id").agg(count("*").alias("games"))
        counts = self.ids.join(match_counts, BY_FILTER, "left").fillna({"games": 0})
        return checkpoint(
            counts.withColumn("enough", col("games") >= study.MIN_GAMES_TO_ANALYSE)
        )

    @cached_property
    def analysable_ids(self) -> DataFrame:
        """The ``filter_id`` of each filter with enough games to analyse."""
        return self.counts.filter("enough").select("filter_id")

    @cached_property
    def analysable(self) -> DataFrame:
        """The matches for filters with enough games. Other filters are pruned before being applied to the release."""
        if isinstance(self.filters, Selection):
            return self.matches.filter(lit(self.counts.first().enough))
        return apply_saved_filters(
            self.release,
            checkpoint(self.filters.join(self.analysable_ids, BY_FILTER, "left_semi")),
        )


def genre_pairs(games: FilteredGames) -> DataFrame:
    """Count genre co-occurrences, including zero counts. A genre paired with itself gives its total game count."""
    return exploration.genre_cooccurrence(
        games.analysable, BY_FILTER, games.analysable_ids
    )


def common_genres(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return each filter's most common genres, using the diagonal of ``genre_pairs``."""
    diagonal = pairs.filter(col("genre_a") == col("genre_b"))
    counts = diagonal.select("filter_id", col("genre_a").alias("genre"), "games")
    return top_k(counts, limit, [desc("games"), "genre"], BY_FILTER)


def price_bins(games: FilteredGames, num_bins: int = PRICE_BINS) -> DataFrame:
    """Compute an equal-width price histogram per filter. With no finite prices, bins are empty and have null edges."""
    histograms = distributions.compute_histograms(
        games.analysable, ["price"], num_bins, BY_FILTER
    ).drop("column_name")
    all_bins = games.analysable_ids.withColumn(
        "bin_no", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    return all_bins.join(histograms, [*BY_FILTER, "bin_no"], "left").fillna(
        {"games": 0}
    )


def tier_boxes(games: FilteredGames) -> DataFrame:
    """Compute box plot statistics of the score for each popularity tier with at least one score."""
    return shapes.box_plot(
        explode_scores_by_facet(games.analysable, "tier", by=BY_FILTER),
        [*BY_FILTER, "label"],
    )


def build_exploration_panels(
    pairs: DataFrame, bins: DataFrame, box_stats: DataFrame
) -> DataFrame:
    """Union ``genre_pairs``, ``price_bins`` and ``tier_boxes`` in long format.

    The result has one ``metric_value`` per filter, panel, subject and metric.
    """
    box_metrics = box_stats.unpivot(
        [*BY_FILTER, "label"], list(BOX_METRICS), "metric", "figure"
    )
    panels = {
        "genres": (pairs, "genre_a", col("genre_b"), "games"),
        "price": (bins, "bin_no", lit("games"), "games"),
        "tier": (box_metrics, "label", col("metric"), "figure"),
    }
    panel_dfs = (
        df.select(
            *BY_FILTER,
            lit(panel).alias("panel"),
            col(subject).cast("string").alias("subject"),
            metric.alias("metric"),
            col(value).cast("double").alias("metric_value"),
        )
        for panel, (df, subject, metric, value) in panels.items()
    )
    return reduce(DataFrame.unionByName, panel_dfs)


def build_statistics_panels(
    games: FilteredGames,
    confidence_pct: int = 95,
    min_group_size: int = inference.MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the mean score by price group, tier and free/paid status, with the ANOVA for each facet.

    The free/paid facet is included only if both groups have at least ``min_group_size`` scores. It has no
    ANOVA because Welch's t-test covers it. Confidence intervals and tests all come from one aggregation.
    """
    facet_keys = [*BY_FILTER, "facet"]
    is_free_facet = col("facet") == "is_free"
    scores = explode_scores_by_facet(
        games.analysable, "price_group", "is_free", "tier", by=BY_FILTER
    )
    level_stats = inference.level_moments(
        scores, col("value"), col("label"), facet_keys
    )
    both_meet_min_size = count_if(col("size") >= min_group_size) == 2
    visible_facets = (
        level_stats.groupBy(*facet_keys)
        .agg((~is_free_facet | both_meet_min_size).alias("shown"))
        .filter("shown")
        .drop("shown")
    )
    anova_metrics = {
        name: when(~is_free_facet, col(name))
        for name in ("f_stat", "p_value", "eta_squared")
    }
    anovas = (
        inference.anova_from_moments(level_stats, facet_keys)
        .join(visible_facets, facet_keys)
        .select(*facet_keys, *alias_columns(anova_metrics))
    )

    moments = {
        "label": col("level"),
        "n": col("size"),
        "mean": col("mean"),
        "std": sqrt("variance"),
    }
    intervals = inference.with_t_intervals(
        level_stats.select(*facet_keys, *alias_columns(moments)), [confidence_pct]
    )
    columns = [
        *BY_FILTER,
        *BY_FACET,
        "n",
        "mean",
        "std",
        "ci_low",
        "ci_high",
        *anova_metrics,
    ]
    return lookup_join(intervals, anovas, facet_keys).select(*columns)


def build_normality_table(games: FilteredGames) -> DataFrame:
    """Compute skewness, kurtosis and a sampled Shapiro-Wilk test for each tested variable with at least three values."""
    return distributions.assess_normality_by_group(
        games.analysable, BY_FILTER, TESTED_VARIABLES
    )


def fit_price_trends(games: FilteredGames) -> DataFrame:
    """Fit a trend line of score on price for each price group, with its sample size and R squared."""
    games_with_price_group = games.analysable.filter(isnotnull("price_group"))
    trends = inference.fit_trend_line(
        games_with_price_group,
        col("price"),
        col("wilson_score"),
        [*BY_FILTER, "price_group"],
    )
    return trends.filter(col("n") > 0)


def build_scatter_feed(games: FilteredGames, trends: DataFrame) -> DataFrame:
    """Return every scored match with its tooltip fields and, where a trend line exists, its fitted ``trend_score``."""
    join_keys = [*BY_FILTER, "price_group"]
    scored = games.matches.filter(is_finite(col("wilson_score")))
    points = scored.select(
        *BY_FILTER,
        "row_no",
        "name",
        "year",
        nan_to_null("price").alias("price"),
        "price_group",
        nan_to_null("rating_ratio").alias("rating_ratio"),
        "wilson_score",
        total_ratings().alias("total_ratings"),
        "owners_min",
        "owners_max",
        "owners_midpoint",
    )
    trend_score = finite_or_null(
        col("intercept") + col("slope") * finite_or_null("price")
    )
    points_with_trends = lookup_join(
        points, trends.select(*join_keys, "slope", "intercept"), join_keys, "left"
    )
    return points_with_trends.select(*points.columns, trend_score.alias("trend_score"))


def developer_choices(games: FilteredGames) -> DataFrame:
    """Build each filter's drop-down options: ``ANY_DEVELOPER`` at index 0, then matching developers in code point order."""
    developers = dashboard.developer_choices(
        games.matches, BY_FILTER
    ).withColumnRenamed("developer", "choice")
    any_developer = games.ids.select(
        *BY_FILTER, *alias_columns({"choice_no": 0, "choice": ANY_DEVELOPER})
    )
    return developers.select(*any_developer.columns).unionByName(any_developer)
