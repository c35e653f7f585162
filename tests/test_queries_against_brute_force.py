"""Check queries that have no reference SQL against brute-force implementations or expected invariants."""

import ast
import csv
import io
import json
import math
import re
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from shelfscore.functions.shapiro_wilk import shapiro_wilk
from shelfscore.queries import dashboard, distributions, exports, inference, quality
from shelfscore.queries.distributions_sql import VARIABLES
from shelfscore.queries.shared_sql import FACETED_SCORES, PUBLISHED_GAMES
from tests import brute_force
from tests.helpers import assert_same_rows

PLOTTED_COLUMNS = ("rating_ratio", "price", "wilson_score")
MAIN_COLUMNS = (*PLOTTED_COLUMNS, "total_ratings")
P_VALUE_TOLERANCE = 1e-7


@pytest.fixture(scope="session")
def games(sql) -> pd.DataFrame:
    return sql.sql(f"WITH {PUBLISHED_GAMES} FROM games").df()


@pytest.fixture(scope="session")
def flags(games) -> pd.DataFrame:
    return games.filter(regex="^genre_").isin([1]).astype(float)


@pytest.fixture(scope="session")
def scores(sql) -> dict[tuple[str, str], np.ndarray]:
    faceted = sql.sql(f"WITH {FACETED_SCORES} FROM faceted").df()
    return {
        key: group.w.to_numpy() for key, group in faceted.groupby(["facet", "label"])
    }


@pytest.fixture(scope="session")
def variables(sql) -> dict[str, np.ndarray]:
    long_df = sql.sql(f"WITH {VARIABLES} FROM variables").df()
    return {
        name: long_df.x[long_df.column_name == name].to_numpy() for name in MAIN_COLUMNS
    }


def test_welch_test(spark, data_dir, slices):
    expected = [(key, *brute_force.welch(games)) for key, games in slices.items()]
    assert_same_rows(
        dashboard.welch_free_vs_paid(spark, data_dir), expected, P_VALUE_TOLERANCE
    )


def test_anova_price_groups(spark, data_dir, slices):
    anova_tables = {
        key: brute_force.compute_anova(games, "price_group")
        for key, games in slices.items()
    }
    expected = [(key, *anova[:2], *anova[4:]) for key, anova in anova_tables.items()]
    assert_same_rows(
        dashboard.anova_price_groups(spark, data_dir), expected, P_VALUE_TOLERANCE
    )


def test_anova_popularity_tiers(spark, data_dir, games):
    games_by_year = games.dropna(subset="w").groupby("year")
    expected = [
        (int(year), *brute_force.compute_anova(rows, "tier"))
        for year, rows in games_by_year
    ]
    assert_same_rows(
        inference.anova_popularity_tiers(spark, data_dir), expected, P_VALUE_TOLERANCE
    )


def test_price_correlation(spark, data_dir, slices):
    expected = []
    for key, games in slices.items():
        n, r, p = brute_force.pearson(games.p, games.w)
        strength = ["No correlation", "Weak", "Moderate", "Strong"][
            np.digitize(abs(r), [0.1, 0.3, 0.5])
        ]
        expected.append(
            (key, n, r, r * r, p, strength, "negative" if r < 0 else "positive")
        )
    assert_same_rows(
        dashboard.price_score_correlation(spark, data_dir), expected, P_VALUE_TOLERANCE
    )


def test_popularity_correlation(spark, data_dir, games):
    expected = brute_force.compute_popularity_correlations(games)
    assert_same_rows(
        inference.popularity_correlation(spark, data_dir), expected, P_VALUE_TOLERANCE
    )


def test_popularity_correlation_by_filter(spark, data_dir, slices):
    expected = [
        (key, *row)
        for key, games in slices.items()
        for row in brute_force.compute_popularity_correlations(games)
    ]
    assert_same_rows(
        dashboard.popularity_correlation_by_filter(spark, data_dir),
        expected,
        P_VALUE_TOLERANCE,
    )


def test_statistics_report(spark, data_dir, games):
    n_free, n_paid, t, _, p, cohens_d, _ = brute_force.welch(games)
    n, r, pearson_p = brute_force.pearson(games.p, games.w)
    expected = [
        ("welch", n_free + n_paid, t, p, cohens_d),
        ("pearson", n, r, pearson_p, r * r),
    ]
    for name, factor in {
        "anova_price": "price_group",
        "anova_popularity": "tier",
    }.items():
        anova = brute_force.compute_anova(games, factor)
        expected.append((name, anova[0], *anova[4:7]))
    report = inference.statistics_report(spark, data_dir).drop("interpretation")
    assert_same_rows(
        report, [(*row, row[3] < 0.05) for row in expected], P_VALUE_TOLERANCE
    )


def test_confidence_intervals(spark, data_dir, scores):
    expected = []
    for (facet, label), values in scores.items():
        for level in (90, 95, 99) if facet != "tier" else ():
            n = len(values)
            mean = values.mean()
            std_and_ci = (None, None, None)
            if n > 1:
                margin = (
                    brute_force.t_quantile((1 + level / 100) / 2, n - 1)
                    * values.std(ddof=1)
                    / math.sqrt(n)
                )
                std_and_ci = (values.std(ddof=1), mean - margin, mean + margin)
            expected.append((facet, label, level, n, mean, *std_and_ci))
    assert_same_rows(inference.mean_confidence_intervals(spark, data_dir), expected)


def test_bootstrap_intervals_are_close_to_normal_approximation(spark, data_dir, scores):
    result = inference.bootstrap_mean_intervals(spark, data_dir).collect()
    assert {(row.facet, row.label) for row in result} == {
        key for key in scores if key[0] != "is_free"
    }
    for row in result:
        values = scores[row.facet, row.label]
        assert (row.n, row.mean) == (len(values), pytest.approx(values.mean()))
        assert values.min() <= row.ci_low <= row.ci_high <= values.max()
        if row.n >= 100:
            std_error = values.std(ddof=1) / math.sqrt(row.n)
            normal_ci = [row.mean - 1.96 * std_error, row.mean + 1.96 * std_error]
            assert [row.ci_low, row.ci_high] == pytest.approx(
                normal_ci, abs=0.5 * std_error
            )


def assert_density_curves(
    result: pd.DataFrame, group_col: str, groups: dict[str, np.ndarray]
) -> None:
    groups = {name: values for name, values in groups.items() if len(set(values)) > 1}
    assert set(result[group_col]) == set(groups)
    for name, values in groups.items():
        curve = result[result[group_col] == name].sort_values("point_no")
        h = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
        exact_kde = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).mean(axis=1) / (
            h * math.sqrt(2 * math.pi)
        )
        assert list(curve.point_no) == list(range(200)) and set(curve.n) == {
            len(values)
        }
        np.testing.assert_allclose(curve.bandwidth, h)
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact_kde, atol=0.001 * exact_kde.max()
        )


def test_score_density(spark, data_dir, scores):
    groups = {
        label: values for (facet, label), values in scores.items() if facet == "is_free"
    }
    assert_density_curves(
        distributions.score_density(spark, data_dir).toPandas(), "label", groups
    )


def test_variable_density(spark, data_dir, variables):
    groups = {name: variables[name] for name in PLOTTED_COLUMNS}
    assert_density_curves(
        distributions.variable_density(spark, data_dir).toPandas(),
        "column_name",
        groups,
    )


def test_qq_points(spark, data_dir, variables):
    probabilities = np.arange(1, 1001) / 1001
    z_scores = [NormalDist().inv_cdf(p) for p in probabilities]
    expected = [
        (
            name,
            i + 1,
            z_scores[i],
            observed,
            variables[name].mean() + variables[name].std() * z_scores[i],
        )
        for name in PLOTTED_COLUMNS
        if len(variables[name])
        for i, observed in enumerate(np.quantile(variables[name], probabilities))
    ]
    assert_same_rows(distributions.qq_points(spark, data_dir), expected)


def test_normality_tests(spark, data_dir, variables):
    expected = []
    for name, values in variables.items():
        stats = (None,) * 4
        if len(values) >= 3 and len(set(values)) > 1:
            z = (values - values.mean()) / values.std()
            jarque_bera = (
                len(z) / 6 * ((z**3).mean() ** 2 + ((z**4).mean() - 3) ** 2 / 4)
            )
            p = math.exp(-jarque_bera / 2)
            stats = (jarque_bera, p, p >= 0.05, brute_force.ks_distance(values))
        expected.append((name, len(values), *stats))
    assert_same_rows(distributions.normality_tests(spark, data_dir), expected)


def test_shapiro_wilk_uses_exactly_the_reported_sample_rows(
    spark, data_dir, games, variables
):
    result = distributions.shapiro_normality(spark, data_dir).collect()
    assert {row.column_name: row.n for row in result} == {
        name: len(v) for name, v in variables.items() if len(v) >= 3
    }
    for row in result:
        assert row.sample_rows == sorted(
            set(row.sample_rows)
        ) and row.sample_size == min(row.n, 3000)
        sample = (
            games.set_index("row_no")
            .loc[row.sample_rows, row.column_name]
            .to_numpy(float)
        )
        w, p = shapiro_wilk(sample)
        expected = (w, p, p >= 0.05) if len(set(sample)) > 1 else (None, None, None)
        assert_same_rows(
            [(row.w_stat, row.p_value, row.is_normal)], [expected], P_VALUE_TOLERANCE
        )


def test_scatter_sample_is_unbiased_and_preserves_values(spark, data_dir, sql, games):
    sample = dashboard.scatter_sample(spark, data_dir).collect()
    eligible = games.dropna(subset=["r", "w"])
    sampled_ids = {row.row_no for row in sample}
    assert len(sample) == len(sampled_ids) == min(2000, len(eligible))
    source_cols = "row_no, name, if(isnan(price), NULL, price), price_group, owners_midpoint, r, w, total_ratings"
    log_ratings = "CASE WHEN total_ratings > 0 THEN log10(total_ratings) END"
    rows = sql.sql(
        f"WITH {PUBLISHED_GAMES} SELECT {source_cols}, {log_ratings} FROM games"
    ).fetchall()
    assert_same_rows(sample, [row for row in rows if row[0] in sampled_ids])
    for name in ("row_no", "wilson_score") if sampled_ids else ():
        mean = np.mean([row[name] for row in sample])
        assert mean == pytest.approx(
            eligible[name].mean(),
            abs=5 * eligible[name].std() / math.sqrt(2000) + 1e-12,
        )


def test_approx_quartile_rank_error_is_within_one_percent(
    spark, data_dir, games, flags
):
    groups = {
        (flag.removeprefix("genre_"), name): games[source_col][flags[flag] == 1]
        .dropna()
        .to_numpy(float)
        for flag in flags
        for name, source_col in {
            "wilson_score": "w",
            "price": "p",
            "total_ratings": "total_ratings",
        }.items()
    }
    result = distributions.approx_genre_quartiles(spark, data_dir).collect()
    assert {(row.genre, row.column_name) for row in result} == {
        key for key, values in groups.items() if len(values)
    }
    for row in result:
        values = groups[row.genre, row.column_name]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.q25 <= row.q50 <= row.q75 <= row.max_value
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert (values < estimate).sum() <= (quantile + 0.01) * row.n + 1
            assert (values > estimate).sum() <= (1.01 - quantile) * row.n + 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, sql):
    raw_df = sql.sql("FROM raw_games").df()
    result = quality.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(raw_df.columns)
    for row in result:
        values = raw_df[row.column_name]
        assert (row.non_null, row.null_count) == (
            values.notna().sum(),
            values.isna().sum(),
        )
        assert (
            row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)
            and row.approx_distinct <= row.non_null
        )


def test_variance_inflation_factors(spark, data_dir, flags):
    expected = []
    for name in flags:
        flag = flags[name].to_numpy()
        other_flags = flags.drop(columns=name).to_numpy()
        rss = ((flag - other_flags @ np.linalg.lstsq(other_flags, flag)[0]) ** 2).sum()
        vif = flag.sum() / rss if rss > 1e-9 else None
        status = (
            "unused"
            if not flag.any()
            else "dependent" if vif is None else "high" if vif > 5 else "ok"
        )
        expected.append((name.removeprefix("genre_"), int(flag.sum()), vif, status))
    assert_same_rows(inference.genre_vif(spark, data_dir), expected)


def test_price_effect_regression(spark, data_dir, games, flags):
    base_terms = {
        "intercept": 1.0,
        "price": games.p,
        "is_free": games.is_free.isin([1]),
        "year": games.year - 2022,
    }
    design = (
        pd.DataFrame(base_terms)
        .join(flags)[games[["w", "p", "year"]].notna().all(axis=1)]
        .astype(float)
    )
    y, fitted_terms = games.w[design.index], []
    for term in design if len(design) else ():
        fitted_terms += [term] * int(
            np.linalg.matrix_rank(design[[*fitted_terms, term]]) > len(fitted_terms)
        )
    x = design[fitted_terms].to_numpy()
    coefficients = np.linalg.lstsq(x, y)[0]
    rss = ((y - x @ coefficients) ** 2).sum()
    dof = len(y) - len(fitted_terms)
    std_errors = (
        np.sqrt(np.linalg.inv(x.T @ x).diagonal() * rss / dof)
        if dof
        else [None] * len(fitted_terms)
    )
    r_squared = 1 - rss / ((y - y.mean()) ** 2).sum() if brute_force.varies(y) else None
    estimates = dict(zip(fitted_terms, zip(coefficients, std_errors)))
    expected = [
        (term, *estimates.get(term, (None, None)), len(y), r_squared) for term in design
    ]
    assert_same_rows(inference.price_effect_regression(spark, data_dir), expected, 1e-7)


def test_out_of_fold_error_is_close_to_in_sample_error(spark, data_dir, games, flags):
    result = games.merge(
        inference.predict_wilson_score(spark, data_dir).toPandas(),
        on="row_no",
        validate="1:1",
    )
    assert (
        len(result) == len(games)
        and result.predicted.between(0, 1).all()
        and result.fold.isin(range(5)).all()
    )
    assert (result.groupby("appid").fold.nunique() == 1).all()
    np.testing.assert_array_equal(result.actual, result.w)
    labelled = result.dropna(subset="actual")
    if len(labelled) >= 5000:
        x = flags.loc[labelled.index].assign(intercept=1.0).to_numpy()
        in_sample_residuals = (
            labelled.actual - x @ np.linalg.lstsq(x, labelled.actual)[0]
        )
        assert np.linalg.norm(
            labelled.actual - labelled.predicted
        ) <= 1.03 * np.linalg.norm(in_sample_residuals)
        assert (
            (result.groupby("fold").appid.nunique() / result.appid.nunique())
            .between(0.15, 0.25)
            .all()
        )


def test_fingerprints_report_row_and_column_counts(spark, data_dir, sql):
    result = quality.dataset_fingerprint(spark, data_dir).collect()
    assert {row.table_name for row in result} == {"raw_games", "published_games"}
    for row in result:
        assert (row.row_count, row.column_count + 1) == sql.sql(
            f"FROM {row.table_name}"
        ).shape
        assert re.fullmatch("[0-9a-f]{16}", row.fingerprint)


def test_violation_samples_serialize_rows_as_valid_json(spark, data_dir):
    samples = quality.violation_samples(spark, data_dir).orderBy("sample_no").collect()
    for sample in samples:
        row = json.loads(sample.row_json, parse_constant=pytest.fail)
        assert (row["row_no"], row["appid"], row["name"]) == (
            sample.row_no,
            sample.appid,
            sample.name,
        )
    for finding in (
        quality.audit_report(spark, data_dir).where("category = 'logic'").collect()
    ):
        expected = [
            json.loads(sample.row_json)
            for sample in samples
            if sample.rule_name == finding.detail
        ]
        assert json.loads(finding.sample_json) == expected


def parse_record(row: dict[str, str]) -> tuple:
    def parse_field(name, pattern, convert):
        try:
            return (
                convert(row[name])
                if re.fullmatch(pattern, row.get(name, ""), re.DOTALL | re.IGNORECASE)
                else None
            )
        except (ValueError, SyntaxError):
            return None

    genres = parse_field("genres", r"\s*\[.*", ast.literal_eval)
    return (
        parse_field("appid", r"-?\d+", int),
        parse_field("name", ".+", str),
        parse_field("developer", ".+", str),
        parse_field("release_date", r"\d{4}-\d\d-\d\d", date.fromisoformat),
        parse_field("price", r"[\d.e+-]+", float),
        parse_field("positive_ratings", r"-?\d+", int),
        parse_field(
            "owners_min_known", "true|false", lambda text: text.lower() == "true"
        ),
        genres if all(isinstance(label, str) for label in genres or ()) else None,
    )


def test_export_file_parsing_matches_python_csv_module(spark, data_dir, sql):
    expected = []
    for file_id, content in sql.sql(
        "SELECT file_id, coalesce(content, '') FROM export_files"
    ).fetchall():
        header, *records = list(
            filter(None, csv.reader(io.StringIO(content, newline="")))
        ) or [[]]
        for record_no, record in enumerate(records, start=1):
            malformed = len(record) != len(header)
            first_value_by_column = (
                {} if malformed else dict(zip(header[::-1], record[::-1]))
            )
            expected.append(
                (file_id, record_no, malformed, *parse_record(first_value_by_column))
            )
    assert_same_rows(exports.scan_export_files(spark, data_dir), expected)
