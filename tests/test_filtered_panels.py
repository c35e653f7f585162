"""Compare dashboard panels with reference computations on the games matching each saved filter."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from shelfscore.functions.shapiro_wilk import shapiro_wilk
from shelfscore.queries import dashboard
from tests import brute_force
from tests.helpers import assert_same_rows

TOLERANCE = 1e-7
VARIABLES = {"price": "p", "wilson_score": "w", "total_ratings": "total_ratings"}


def get_genre_flags(games: pd.DataFrame) -> pd.DataFrame:
    return (
        games.filter(regex="^genre_")
        .isin([1])
        .astype(bool)
        .rename(columns=lambda name: name[len("genre_") :])
    )


def group_scores_by_facet(
    slices: dict[int, pd.DataFrame], facets: list[str]
) -> dict[tuple, np.ndarray]:
    groups = {}
    for filter_id, games in slices.items():
        labelled_games = games.assign(
            is_free=games.is_free.map({0: "paid", 1: "free"})
        ).dropna(subset="w")
        for facet in facets:
            groups |= {
                (filter_id, facet, str(label)): rows.w.to_numpy()
                for label, rows in labelled_games.groupby(facet)
            }
    return groups


def filter_slices_by_min_games(
    slices: dict[int, pd.DataFrame],
) -> dict[int, pd.DataFrame]:
    return {filter_id: games for filter_id, games in slices.items() if len(games) >= 5}


def test_genre_counts(spark, data_dir, slices):
    expected = []
    for filter_id, games in slices.items():
        ranked_genres = sorted(
            (-int(count), genre)
            for genre, count in get_genre_flags(games).sum().items()
            if len(games)
        )
        expected += [
            (filter_id, genre, -neg_count, rank)
            for rank, (neg_count, genre) in enumerate(ranked_genres[:15], start=1)
        ]
    assert_same_rows(dashboard.genre_counts_by_filter(spark, data_dir), expected)


def test_genre_pairs(spark, data_dir, slices):
    expected = [
        (filter_id, second_genre, first_genre, count)
        for filter_id, flags in (
            (filter_id, get_genre_flags(games)) for filter_id, games in slices.items()
        )
        for first_genre, second_genre in combinations_with_replacement(sorted(flags), 2)
        if (
            count := int(
                (flags[first_genre].to_numpy() & flags[second_genre].to_numpy()).sum()
            )
        )
    ]
    assert_same_rows(dashboard.genre_pairs_by_filter(spark, data_dir), expected)


def test_score_box_plots(spark, data_dir, slices):
    expected = []
    for group_key, scores in group_scores_by_facet(
        slices, ["price_group", "is_free", "tier"]
    ).items():
        q1, median, q3 = np.quantile(scores, [0.25, 0.5, 0.75])
        inliers = scores[
            (scores >= q1 - 1.5 * (q3 - q1)) & (scores <= q3 + 1.5 * (q3 - q1))
        ]
        expected.append(
            (
                *group_key,
                len(scores),
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(scores) - len(inliers),
            )
        )
    assert_same_rows(dashboard.score_boxes_by_filter(spark, data_dir), expected)


def test_price_histogram(spark, data_dir, slices):
    expected = []
    for filter_id, games in slices.items():
        if len(prices := games.p.dropna().to_numpy()):
            margin = 0 if brute_force.varies(games.p) else 0.5
            low = prices.min() - margin
            high = prices.max() + margin
            counts = np.bincount(
                np.minimum((prices - low) / (high - low) * 40, 39).astype(int),
                minlength=40,
            )
            edges = np.linspace(low, high, 41)
            expected += [
                (filter_id, i, edges[i], edges[i + 1], int(counts[i]))
                for i in range(40)
            ]
    assert_same_rows(dashboard.price_histogram_by_filter(spark, data_dir), expected)


def test_scatter_sample(spark, data_dir, slices):
    sample = dashboard.scatter_sample_by_filter(spark, data_dir).toPandas()
    for filter_id, games in slices.items():
        eligible_games = games.dropna(subset=["r", "w"]).set_index("row_no")
        sampled_games = sample[sample.filter_id == filter_id]
        assert (
            len(sampled_games)
            == sampled_games.row_no.nunique()
            == min(2000, len(eligible_games))
        )
        for column in ("wilson_score", "year", "owners_min", "owners_max"):
            np.testing.assert_array_equal(
                sampled_games[column].astype(float),
                eligible_games.loc[sampled_games.row_no, column].astype(float),
            )


def test_trend_lines(spark, data_dir, slices):
    expected = []
    for filter_id, games in slices.items():
        games_with_owners = games[
            (games.owners_min_known.isin([True]) & (games.owners_midpoint > 0)).fillna(
                False
            )
        ]
        predictors = {
            ("price", "all"): games.p,
            ("log_owners", "all"): np.log10(
                games_with_owners.owners_midpoint.astype(float)
            ),
        }
        predictors |= {
            ("price_by_group", label): rows.p
            for label, rows in games.groupby("price_group")
        }
        for line_key, x in predictors.items():
            if len(points := pd.DataFrame({"x": x, "y": games.w}).dropna()):
                fit = (
                    np.polyfit(points.x, points.y, 1)
                    if brute_force.varies(points.x)
                    else (None, None)
                )
                r_squared = (
                    points.x.corr(points.y) ** 2
                    if points.apply(brute_force.varies).all()
                    else None
                )
                expected.append((filter_id, *line_key, len(points), *fit, r_squared))
    assert_same_rows(
        dashboard.trend_lines_by_filter(spark, data_dir), expected, TOLERANCE
    )


def test_anova_by_tier(spark, data_dir, slices):
    expected = [
        (filter_id, *brute_force.compute_anova(games, "tier"))
        for filter_id, games in slices.items()
    ]
    assert_same_rows(
        dashboard.anova_tiers_by_filter(spark, data_dir), expected, TOLERANCE
    )


def test_mean_confidence_intervals(spark, data_dir, slices):
    expected = []
    for group_key, scores in group_scores_by_facet(
        slices, ["price_group", "is_free"]
    ).items():
        for level in (90, 95, 99):
            n = len(scores)
            mean = scores.mean()
            std_and_ci = (None, None, None)
            if n > 1:
                margin = (
                    brute_force.t_quantile((1 + level / 100) / 2, n - 1)
                    * scores.std(ddof=1)
                    / math.sqrt(n)
                )
                std_and_ci = (scores.std(ddof=1), mean - margin, mean + margin)
            expected.append((*group_key, level, n, mean, *std_and_ci))
    assert_same_rows(
        dashboard.mean_intervals_by_filter(spark, data_dir), expected, TOLERANCE
    )


def test_statistics_panels(spark, data_dir, slices):
    eligible_slices = filter_slices_by_min_games(slices)
    expected = []
    groups = group_scores_by_facet(eligible_slices, ["price_group", "is_free", "tier"])
    for (filter_id, facet, label), scores in groups.items():
        n = len(scores)
        mean = scores.mean()
        std_and_ci = (None, None, None)
        anova = (None, None, None)
        if facet != "is_free":
            anova = brute_force.compute_anova(eligible_slices[filter_id], facet)[4:7]
        elif (
            min(
                len(groups.get((filter_id, facet, category), ()))
                for category in ("free", "paid")
            )
            < 30
        ):
            continue
        if n > 1:
            margin = (
                brute_force.t_quantile(0.975, n - 1) * scores.std(ddof=1) / math.sqrt(n)
            )
            std_and_ci = (scores.std(ddof=1), mean - margin, mean + margin)
        expected.append((filter_id, facet, label, n, mean, *std_and_ci, *anova))
    assert_same_rows(
        dashboard.statistics_panels_by_filter(spark, data_dir), expected, TOLERANCE
    )


def test_normality(spark, data_dir, slices):
    result = {
        row[:2]: row for row in dashboard.normality_by_filter(spark, data_dir).collect()
    }
    groups = {
        (filter_id, variable): games.set_index("row_no")[column].dropna().astype(float)
        for filter_id, games in filter_slices_by_min_games(slices).items()
        for variable, column in VARIABLES.items()
        if games[column].count() >= 3
    }
    assert set(result) == set(groups)
    for group_key, values in groups.items():
        row = result[group_key]
        skewness, kurtosis = (
            (values.skew(), values.kurt()) if brute_force.varies(values) else (0.0, 0.0)
        )
        assert_same_rows(
            [row[2:5]],
            [(len(values), skewness, kurtosis if len(values) > 3 else None)],
            TOLERANCE,
        )
        assert row.sample_rows == sorted(set(row.sample_rows)) and len(
            row.sample_rows
        ) == min(len(values), 3000)
        sample = values.loc[row.sample_rows]
        expected_shapiro = (None, None, None)
        if brute_force.varies(sample):
            w_stat, p_value = shapiro_wilk(np.sort(sample))
            expected_shapiro = (w_stat, p_value, p_value >= 0.05)
        assert_same_rows([row[6:]], [expected_shapiro], TOLERANCE)


def test_developer_options(spark, data_dir, slices):
    expected = [
        (filter_id, developer, count, position)
        for filter_id, games in slices.items()
        for position, (developer, count) in enumerate(
            sorted(games.developer.value_counts().items()), start=1
        )
    ]
    assert_same_rows(dashboard.developers_by_filter(spark, data_dir), expected)
