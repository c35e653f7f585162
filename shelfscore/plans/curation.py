"""Build a release from the raw table by filtering rows and deriving columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    least,
    lit,
    size,
    try_divide,
    when,
    year,
)

from shelfscore import schemas, study
from shelfscore.functions.games import (
    cents_to_dollars,
    in_study_period,
    parse_owner_range,
    price_group,
    rating_ratio,
    wilson_score,
)
from shelfscore.functions.list_literals import parse_list_literal
from shelfscore.functions.logic import all_of, is_not_true, first_matching_label
from shelfscore.functions.parsing import parse_iso_date
from shelfscore.operators import labels
from shelfscore.operators.ordering import with_row_numbers
from shelfscore.operators.reshape import aggregate_to_rows, build_funnel


def rating_count() -> Column:
    """Return the total number of ratings for a raw game or reading."""
    return col("positive") + col("negative")


def parse_release_year() -> Column:
    """Extract the year from the raw release date. The stored ``year`` is unreliable and never used."""
    return year(parse_iso_date(col("release_date"))).cast("bigint")


def parse_genres() -> Column:
    """Parse the raw ``genres`` text, returning an empty array if it is not a list of strings."""
    return coalesce(parse_list_literal(col("genres")), array())


def build_rating_rules() -> dict[str, Column]:
    """Return the price and count rules a raw game or reading must pass to be scored. Nulls never pass."""
    return {
        "valid_price": (col("initialprice") >= 0)
        & (col("initialprice") < study.PRICE_LIMIT_CENTS),
        "valid_counts": (col("positive") >= 0) & (col("negative") >= 0),
        "enough_ratings": rating_count() > study.MIN_RATINGS,
    }


def build_publication_rules() -> dict[str, Column]:
    """Return the rules a raw game must pass to be published, in filter order."""
    return {**build_rating_rules(), "in_period": in_study_period(parse_release_year())}


def quarantined(raw: DataFrame) -> DataFrame:
    """Return corrupt raw rows with a ``reason`` column. Rows that are only out of scope are excluded."""
    error_conditions = {
        "bad_price": is_not_true(build_rating_rules()["valid_price"]),
        "negative_count": least("positive", "negative") < 0,
    }
    reason = concat_ws(
        ", ", *(when(condition, name) for name, condition in error_conditions.items())
    )
    return raw.withColumn("reason", reason).filter(col("reason") != "")


def curate(raw: DataFrame) -> DataFrame:
    """Apply the publication rules and derive the core columns, keeping ``row_no`` first if present."""
    price = cents_to_dollars(col("initialprice"))
    positive = col("positive")
    negative = col("negative")
    games = raw.filter(all_of(build_publication_rules().values())).withColumns(
        {
            "release_date": parse_iso_date(col("release_date")),
            "year": parse_release_year(),
            "developer": coalesce("developer_y", "developer_x"),
            "publisher": coalesce("publisher_y", "publisher_x"),
            "price": price,
            "is_free": (price == 0).cast("int"),
            "price_group": price_group(price),
            "positive_ratings": positive,
            "negative_ratings": negative,
            "rating_ratio": rating_ratio(positive, negative),
            "wilson_score": wilson_score(positive, negative),
            **parse_owner_range(col("owners")),
            "genres": parse_genres(),
        }
    )
    return games.select(
        *(name for name in ("row_no", *schemas.RELEASE_CORE) if name in games.columns)
    )


def to_release_schema(games: DataFrame) -> DataFrame:
    """Select the core columns, followed by one flag column per observed genre in name order."""
    vocabulary = labels.vocabulary(games, col("genres"))
    encoded = games.select(
        *schemas.RELEASE_CORE,
        labels.one_hot_encode(col("genres"), vocabulary).alias("flags")
    )
    return labels.with_flag_columns(
        encoded, "flags", vocabulary, schemas.FLAG_PREFIX
    ).drop("flags")


def build_curation_funnel(raw: DataFrame) -> DataFrame:
    """Return the row count, game count and price range after each publication rule."""
    steps = ["raw", *build_publication_rules()]
    last_passed_step = first_matching_label(
        {
            step_no: is_not_true(rule)
            for step_no, rule in enumerate(build_publication_rules().values())
        },
        otherwise=len(steps) - 1,
    )
    # A game passes a step if any of its rows does. Only its max step is shuffled; rows are counted map-side.
    rows = raw.select(
        last_passed_step.alias("row_reach"),
        cents_to_dollars(col("initialprice")).alias("price"),
    )
    games = (
        raw.groupBy("appid")
        .agg(F.max(last_passed_step).alias("game_reach"))
        .drop("appid")
    )

    def build_step_metrics(step_no: int) -> dict[str, Column]:
        passes_step = col("row_reach") >= step_no
        return {
            "row_count": count_if(passes_step),
            "games": count_if(col("game_reach") >= step_no),
            "min_price": F.min(when(passes_step, col("price"))),
            "max_price": F.max(when(passes_step, col("price"))),
        }

    rows_and_games = rows.unionByName(games, allowMissingColumns=True)
    funnel = build_funnel(
        rows_and_games,
        {step: build_step_metrics(step_no) for step_no, step in enumerate(steps)},
    )
    return funnel.select(
        "step_no",
        "step_name",
        "row_count",
        "games",
        "dropped",
        "min_price",
        "max_price",
    )


def gate(raw: DataFrame) -> DataFrame:
    """Run the data quality checks for strict cleaning. Publishing is allowed only if all of them pass."""
    price_cents = col("initialprice")
    rules = build_publication_rules()
    is_scored = rules["enough_ratings"] & rules["in_period"]
    checks = {
        "price_non_negative": (lit(True), is_not_true(price_cents >= 0)),
        "price_below_1000": (lit(True), price_cents >= study.PRICE_LIMIT_CENTS),
        "ratio_in_bounds": (
            is_scored,
            ~try_divide("positive", rating_count()).between(0, 1) & is_scored,
        ),
    }
    all_passed = all_of(
        count_if(is_violation) == 0 for _, is_violation in checks.values()
    )
    check_results = (
        {
            "check_name": name,
            "rows_checked": count_if(is_checked),
            "violations": count_if(is_violation),
            "first_row_no": F.min(when(is_violation, col("row_no"))),
            "passed": count_if(is_violation) == 0,
            "publish_allowed": all_passed,
        }
        for name, (is_checked, is_violation) in checks.items()
    )
    return aggregate_to_rows(raw, check_results)


def compute_rating_scores(raw: DataFrame) -> DataFrame:
    """Compute the rating ratio and Wilson score of every raw game, with no threshold or period filter."""
    positive = col("positive")
    negative = col("negative")
    return raw.select(
        "row_no",
        "appid",
        rating_count().alias("total_ratings"),
        rating_ratio(positive, negative).alias("rating_ratio"),
        wilson_score(positive, negative).alias("wilson_score"),
    )


def build_genre_vocabulary(raw: DataFrame) -> DataFrame:
    """Return the distinct genre labels, numbered in code point order, with flag column name and game count."""
    numbered = with_row_numbers(
        labels.count_labels(raw, parse_genres()), "label_no", ["label"]
    )
    return numbered.select(
        "label",
        col("label_no").cast("int"),
        concat(lit(schemas.FLAG_PREFIX), "label").alias("column_name"),
        col("count").alias("games"),
    )


def encode_genres(raw: DataFrame) -> DataFrame:
    """One-hot encode genres over the table's vocabulary, as a ``flags`` array and one column per genre."""
    vocabulary = labels.vocabulary(raw, parse_genres())
    genres = col("genres")
    encoded = raw.select("row_no", "appid", parse_genres().alias("genres")).withColumns(
        {
            "flags": labels.one_hot_encode(genres, vocabulary),
            "no_genre": size(genres) == 0,
        }
    )
    return labels.with_flag_columns(encoded, "flags", vocabulary, schemas.FLAG_PREFIX)
