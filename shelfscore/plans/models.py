"""Linear models on a release: genre flag collinearity, price regression and score prediction."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    log10,
    log1p,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from shelfscore import study
from shelfscore.functions.games import genre_conditions, known_owners
from shelfscore.functions.logic import is_true
from shelfscore.functions.numeric import clip, finite_or_null, is_finite, varies
from shelfscore.operators.least_squares import (
    cross_product_matrices,
    cross_product_matrix,
    fit_ols,
    ridge_coefficients,
    residual_sums_of_squares,
)
from shelfscore.operators.reshape import literal_table
from shelfscore.schemas import FLAG_PREFIX

HIGH_VIF_THRESHOLD = 5
NUM_FOLDS = 5
RIDGE_PENALTY = 1.0
PRIOR_SCORE = 0.5

# Floating-point sums vary slightly with row order; rounding keeps the coefficients reproducible.
COEFFICIENT_DECIMALS = 9


def genre_vif(games: DataFrame) -> DataFrame:
    """Compute each genre flag's variance inflation factor by regressing it on the other flags without an intercept.

    ``status`` is ok, high, dependent (an exact linear combination of the other flags) or unused.
    """
    flags = _build_genre_indicators(games)
    gram_matrix = cross_product_matrix(games, list(flags.values()))
    rows = []
    for genre, count, rss in zip(
        flags,
        map(int, gram_matrix.diagonal()),
        residual_sums_of_squares(gram_matrix).tolist(),
    ):
        if rss == 0:
            rows.append((genre, count, None, "dependent" if count else "unused"))
        else:
            vif = max(1.0, count / rss)
            rows.append(
                (
                    genre,
                    count,
                    vif,
                    "high" if round(vif, 9) > HIGH_VIF_THRESHOLD else "ok",
                )
            )
    schema = {"genre": "string", "games": "bigint", "vif": "double", "status": "string"}
    return literal_table(games.sparkSession, rows, schema)


def fit_price_regression(games: DataFrame) -> DataFrame:
    """Fit an OLS regression of score on price, controlling for ``is_free``, year and genre.

    A term that is linearly dependent on earlier terms is excluded from the fit and gets a null coefficient.
    """
    score = col("wilson_score")
    price = col("price")
    year = col("year").cast("double") - study.FIRST_YEAR
    valid_games = games.filter(is_finite(score) & is_finite(price) & year.isNotNull())
    n, score_varies, *means = valid_games.agg(
        F.count("*"), varies(score), avg(score), avg(price), avg(year)
    ).first()
    mean_score, mean_price, mean_year = (mean or 0.0 for mean in means)

    # Mean-center the continuous variables so that large values do not cause precision loss in the sums.
    terms = {
        "intercept": lit(1.0),
        "price": price - mean_price,
        "is_free": _to_indicator(col("is_free") == 1),
        "year": year - mean_year,
        **{
            FLAG_PREFIX + genre: flag
            for genre, flag in _build_genre_indicators(games).items()
        },
    }
    gram_matrix = cross_product_matrix(
        valid_games, [*terms.values(), score - mean_score]
    )
    fit = fit_ols(
        gram_matrix,
        len(terms),
        flags=[i for i, name in enumerate(terms) if name not in ("price", "year")],
    )

    # Undo the centering of price and year, which only affects the intercept.
    uncentering_matrix = np.eye(len(terms))
    uncentering_matrix[0, :4] = 1, -mean_price, 0, -mean_year
    uncentering_matrix = uncentering_matrix[np.ix_(fit.terms, fit.terms)]
    coefficients = dict(
        zip(fit.terms, (uncentering_matrix @ fit.coefficients).tolist(), strict=True)
    )
    if n:
        coefficients[0] += mean_score
    std_errors = {}
    if n > len(fit.terms):
        variances = (
            (uncentering_matrix @ fit.inverse @ uncentering_matrix.T).diagonal()
            * fit.residual_squares
            / (n - len(fit.terms))
        )
        std_errors = dict(zip(fit.terms, np.sqrt(variances).tolist(), strict=True))

    r_squared = 1 - fit.residual_squares / gram_matrix[-1, -1] if score_varies else None
    return literal_table(
        games.sparkSession,
        [
            (term, coefficients.get(i), std_errors.get(i), n, r_squared)
            for i, term in enumerate(terms)
        ],
        {
            "term": "string",
            "coefficient": "double",
            "std_error": "double",
            "n": "bigint",
            "r_squared": "double",
        },
    )


def predict_scores(games: DataFrame) -> DataFrame:
    """Return out-of-fold ridge regression predictions of each game's score.

    All rows of a game share a ``fold``. ``baseline`` is the mean score of the model's training rows.
    A single scan aggregates the cross products per fold, which is enough to fit every fold's model.
    """
    game_hash = when(isnull("appid"), xxhash64(lit("row"), "row_no")).otherwise(
        xxhash64("appid")
    )
    features = {
        f"feature_{i}": feature for i, feature in enumerate(_build_features(games))
    }
    examples = games.select(
        "row_no",
        pmod(game_hash, lit(NUM_FOLDS)).cast("int").alias("fold"),
        finite_or_null("wilson_score").alias("actual"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    labelled = examples.filter(col("actual").isNotNull())
    fold_matrices = cross_product_matrices(
        labelled, [*map(col, features), col("actual")], col("fold"), NUM_FOLDS
    )

    weight_columns = {name: f"weight_of_{name}" for name in features}
    models = literal_table(
        games.sparkSession,
        [
            (fold, *_fit_ridge(np.delete(fold_matrices, fold, axis=0).sum(axis=0)))
            for fold in range(NUM_FOLDS)
        ],
        {
            "fold": "int",
            **dict.fromkeys(["baseline", *weight_columns.values()], "double not null"),
        },
    )
    raw_prediction = sum(
        col(feature) * col(weight) for feature, weight in weight_columns.items()
    )
    predicted = least(greatest(raw_prediction, lit(0.0)), lit(1.0)).alias("predicted")
    return examples.join(broadcast(models), "fold").select(
        "row_no", "fold", "actual", predicted, "baseline"
    )


def compute_holdout_rmse(predictions: DataFrame) -> DataFrame:
    """Return a single row with the RMSE of the model and of the mean baseline."""
    prediction_columns = {"model_rmse": "predicted", "baseline_rmse": "baseline"}
    return predictions.agg(
        F.count("actual").alias("labelled_rows"),
        *(
            sqrt(avg((col(col_name) - col("actual")) ** 2)).alias(metric)
            for metric, col_name in prediction_columns.items()
        ),
    )


def _build_features(games: DataFrame) -> list[Column]:
    """Build the intercept and the features, none of which depend on ratings. All are bounded and non-null."""
    price = clip(finite_or_null("price"), 0, study.PRICE_LIMIT_CENTS / 100)
    owners = known_owners()
    numeric_features = [
        log1p(price),
        clip(col("discount"), 0, 100) / 100,
        clip(col("year"), study.FIRST_YEAR - 1, study.LAST_YEAR + 1) - study.FIRST_YEAR,
        log10(owners),
    ]
    return [
        lit(1.0),
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in numeric_features),
        *(_to_indicator(feature.isNull()) for feature in numeric_features),
        _to_indicator(col("is_free") == 1),
        *_build_genre_indicators(games).values(),
    ]


def _fit_ridge(gram_matrix: np.ndarray) -> list[float]:
    """Return the mean label followed by the ridge weights, given X'X with the intercept first and the label last."""
    row_count = gram_matrix[0, 0]
    label_sum = gram_matrix[0, -1]
    if row_count == 0:
        return [PRIOR_SCORE, PRIOR_SCORE] + [0.0] * (len(gram_matrix) - 2)
    weights = ridge_coefficients(gram_matrix, RIDGE_PENALTY).tolist()
    return [
        label_sum / row_count,
        *(round(weight, COEFFICIENT_DECIMALS) for weight in weights),
    ]


def _build_genre_indicators(games: DataFrame) -> dict[str, Column]:
    return {
        genre: _to_indicator(has_genre)
        for genre, has_genre in genre_conditions(games).items()
    }


def _to_indicator(condition: Column) -> Column:
    return is_true(condition).cast("double")
