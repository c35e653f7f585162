"""Data quality checks and reports for a published release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    forall,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sort_array,
    try_divide,
    when,
    year,
)

from shelfscore import schemas, study
from shelfscore.functions.games import (
    PRICE_GROUPS,
    flag_columns,
    genre_conditions,
    in_study_period,
    total_ratings,
)
from shelfscore.functions.logic import (
    all_of,
    column,
    is_not_true,
    first_matching_label,
    is_true,
    alias_columns,
    matching_labels,
)
from shelfscore.functions.numeric import correlation, nan_to_null
from shelfscore.operators import profiling
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.ordering import top_k
from shelfscore.operators.reshape import aggregate_to_tables
from shelfscore.operators.rules import (
    Check,
    build_check_aggregates,
    expect_no_rows_where,
    run_checks,
    expect_unique,
    expect_unique_from_counts,
    within,
    expect_columns_absent,
)
from shelfscore.plans.audit import free_but_priced

APPID_UNIQUENESS_CHECK = "AppID Uniqueness"
MAX_NAME_LENGTH = 255
RATIO_TOLERANCE = 1e-9

# Columns that cleaning must drop, grouped by the step responsible for them.
DERIVABLE_COLUMNS = ("owners", "total_ratings", "initialprice", "store_name")
UNMERGED_SOURCE_COLUMNS = ("developer_x", "publisher_x")
INTERMEDIATE_COLUMNS = (
    "temp_total",
    *(
        f"{name}_{source}"
        for name in ("developer", "publisher", "price")
        for source in ("spy", "store")
    ),
)

NULL_HANDLING = {
    "owners_min": "Left null and marked by the flag owners_min_known",
    "publisher": "Nulls are accepted",
}


def release_reports(games: DataFrame) -> dict[str, DataFrame]:
    """Build the checklist, integrity, missingness, redundancy and checksum reports in one aggregation.

    To avoid shuffling keys, the checklist omits the appid uniqueness check; ``with_appid_check`` adds it.
    """
    checks = {
        name: check
        for name, check in build_core_checks(games).items()
        if name != APPID_UNIQUENESS_CHECK
    }
    listed_genres, flagged_genres = _get_genre_sets(games)
    encoding_check = expect_no_rows_where(
        listed_genres != flagged_genres,
        "Flags and genre list must name the same labels",
    )
    reports = aggregate_to_tables(
        games,
        checklist=build_check_aggregates({**checks, "Genre Encoding": encoding_check}),
        integrity=build_check_aggregates(_build_integrity_checks(games)),
        missingness=profiling.non_missing_aggregates(games),
        redundancy=[_build_redundancy_record(games)],
        checksum=[profiling.fingerprint_aggregates(games.drop("row_no"))],
    )
    missingness_report = _explain_missing_values(
        profiling.missing_counts_from_aggregates(reports["missingness"]),
        len(games.columns),
    )
    return {**reports, "missingness": missingness_report}


def with_appid_check(
    reports: dict[str, DataFrame], distinct_appid_count: int
) -> dict[str, DataFrame]:
    """Add the appid uniqueness check to the output of ``release_reports``, completing the ten-item checklist."""
    row_count = col("row_count")
    (record,) = build_check_aggregates(
        {
            APPID_UNIQUENESS_CHECK: expect_unique_from_counts(
                "appid", row_count, lit(distinct_appid_count)
            )
        }
    )
    uniqueness_result = reports["checksum"].select(
        *alias_columns({**record, "rows_checked": row_count})
    )
    return {**reports, "checklist": uniqueness_result.unionByName(reports["checklist"])}


def build_core_checks(games: DataFrame) -> dict[str, Check]:
    """Build the checks for a release's core columns. A missing value fails its column's check."""
    return {
        APPID_UNIQUENESS_CHECK: expect_unique("appid"),
        "Price Non-Negativity": within(nan_to_null("price"), 0),
        "Rating Ratio Bounds": within(nan_to_null("rating_ratio"), 0, 1),
        "Wilson Score Bounds": within(nan_to_null("wilson_score"), 0, 1),
        "Year Range": within(col("year"), study.FIRST_YEAR, study.LAST_YEAR),
        "Min Ratings Threshold": within(total_ratings(), study.MIN_RATINGS),
        "Redundant Columns": expect_columns_absent(
            games, DERIVABLE_COLUMNS + UNMERGED_SOURCE_COLUMNS
        ),
        "MNAR owners_min": _check_unknown_owners_null(),
        "is_free/price Consistency": _check_free_games_zero_price(),
    }


def run_slice_checks(games: DataFrame, group_cols: list[str]) -> DataFrame:
    """Run the dashboard's nine checks per slice. Unlike the release checks, null years and rating counts pass."""
    checks = {
        "appid_unique": expect_unique("appid"),
        "price": within(nan_to_null("price"), 0),
        "rating_ratio": within(nan_to_null("rating_ratio"), 0, 1),
        "wilson_score": within(nan_to_null("wilson_score"), 0, 1),
        "year": within(col("year"), study.FIRST_YEAR, study.LAST_YEAR, nulls_pass=True),
        "total_ratings": within(total_ratings(), study.MIN_RATINGS, nulls_pass=True),
        "owners_masked": _check_unknown_owners_null(),
        "free_price": _check_free_games_zero_price(),
        "redundant_columns": expect_columns_absent(
            games, DERIVABLE_COLUMNS + INTERMEDIATE_COLUMNS
        ),
    }
    return run_checks(games, checks, group_cols).select(
        *group_cols, "check_name", "violations", "status"
    )


def run_integrity_checks(games: DataFrame) -> DataFrame:
    """Run the final checks before publishing: column order, and a non-null appid and name for every game."""
    return run_checks(games, _build_integrity_checks(games))


def profile_release_columns(games: DataFrame) -> DataFrame:
    """Compute an exact profile of the stored columns and the derived ``total_ratings``."""
    return profiling.exact_profile(
        games.drop("row_no").withColumn("total_ratings", total_ratings())
    )


def missingness(games: DataFrame) -> DataFrame:
    """Report columns with missing values, highest count first, with their missingness mechanism and handling.

    Only ``owners_min`` is missing not at random (MNAR): it is unknown because it is small.
    """
    return _explain_missing_values(profiling.missing_counts(games), len(games.columns))


def redundancy(games: DataFrame) -> DataFrame:
    """Report in one row whether derivable columns were dropped and the remaining ones match their source columns."""
    return games.agg(*alias_columns(_build_redundancy_record(games)))


def find_flag_mismatches(games: DataFrame) -> DataFrame:
    """Return games whose genre flags differ from their genre list, with the labels found on only one side."""
    listed_genres, flagged_genres = _get_genre_sets(games)
    return games.filter(listed_genres != flagged_genres).select(
        "row_no",
        "appid",
        array_except(listed_genres, flagged_genres).alias("only_listed"),
        array_except(flagged_genres, listed_genres).alias("only_flagged"),
    )


def split_by_constraints(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split games into valid and invalid rows according to the codebook constraints.

    Invalid rows get a ``failed`` column with the sorted names of the constraints they violate.
    """
    price = nan_to_null("price")
    is_free = col("is_free")
    owners_min = col("owners_min")
    is_min_known = col("owners_min_known")
    constraints = {
        "appid": (col("appid") > 0) & isnull("appid_rows"),
        "name": length("name") <= MAX_NAME_LENGTH,
        "developer": isnotnull("developer"),
        "period": in_study_period(year("release_date"))
        & (col("year") == year("release_date")),
        "price": price >= 0,
        "is_free": is_free == (price == 0).cast("int"),
        "discount": isnull("discount") | col("discount").between(0, 100),
        "price_group": col("price_group").isin(*PRICE_GROUPS),
        "ratings": (least("positive_ratings", "negative_ratings") >= 0)
        & (total_ratings() >= study.MIN_RATINGS),
        "scores": col("rating_ratio").between(0, 1) & col("wilson_score").between(0, 1),
        "owners": (~is_min_known & owners_min.isNull())
        | (is_min_known & owners_min.between(0, col("owners_max"))),
        "ccu": isnull("ccu") | (col("ccu") >= 0),
        "flags": forall(
            array(*map(column, flag_columns(games))), lambda flag: flag.isin(0, 1)
        ),
    }
    duplicate_ids = (
        games.groupBy("appid")
        .agg(count("appid").alias("appid_rows"))
        .filter(col("appid_rows") > 1)
    )
    failed = matching_labels(
        {name: is_not_true(constraints[name]) for name in sorted(constraints)}
    )
    joined = lookup_join(games, duplicate_ids, ["appid"], "left")
    is_valid = is_true(all_of(constraints.values()))
    columns = [column(name) for name in games.columns]
    return joined.filter(is_valid).select(*columns), joined.filter(~is_valid).select(
        *columns, failed.alias("failed")
    )


def _build_integrity_checks(games: DataFrame) -> dict[str, Check]:
    actual = [name for name in games.columns if name != "row_no"]
    expected = [
        *schemas.RELEASE_CORE,
        *sorted(flag_columns(games), key=schemas.stored_name),
    ]
    return {
        "column_order": Check(
            int(actual != expected),
            f"{len(actual)} columns stored, {len(expected)} expected",
        ),
        "appid_present": expect_no_rows_where(
            isnull("appid"), "Every game needs an appid"
        ),
        "name_present": expect_no_rows_where(isnull("name"), "Every game needs a name"),
    }


def _explain_missing_values(missing_counts: DataFrame, num_columns: int) -> DataFrame:
    name = col("column_name")
    labelled = missing_counts.filter(col("missing") > 0).select(
        name,
        "missing",
        "missing_pct",
        when(name == "owners_min", "MNAR").otherwise("MCAR").alias("mechanism"),
        first_matching_label(
            {text: name == key for key, text in NULL_HANDLING.items()},
            "Nothing is done",
        ).alias("handling"),
    )
    return top_k(labelled, num_columns, [desc("missing"), name])


def _build_redundancy_record(games: DataFrame) -> dict[str, object]:
    year_mismatches = count_if(is_not_true(col("year") == year("release_date")))
    ratio_error = F.abs(
        col("rating_ratio") - try_divide("positive_ratings", total_ratings())
    )
    return {
        "row_count": count("*"),
        "has_total_ratings": "total_ratings" in games.columns,
        "has_owners_text": "owners" in games.columns,
        "totals_underivable": count_if(total_ratings().isNull()),
        "year_mismatches": year_mismatches,
        "year_redundant": year_mismatches == 0,
        "ratio_mismatches": count_if(
            (total_ratings() > 0) & is_not_true(ratio_error <= RATIO_TOLERANCE)
        ),
        "score_correlation": correlation(col("rating_ratio"), col("wilson_score")),
    }


def _check_unknown_owners_null() -> Check:
    has_unexpected_value = ~col("owners_min_known") & isnotnull("owners_min")
    return expect_no_rows_where(
        has_unexpected_value, "owners_min must be null where it is not known"
    )


def _check_free_games_zero_price() -> Check:
    return expect_no_rows_where(free_but_priced(), "Free games must not have a price")


def _get_genre_sets(games: DataFrame) -> tuple[Column, Column]:
    """Return the labels in a game's genre list and those whose flag is 1, as sorted, deduplicated arrays."""
    listed_genres = sort_array(
        array_except(coalesce("genres", array()), array(lit(None)))
    )
    flags = genre_conditions(games)
    return listed_genres, matching_labels(
        {label: flags[label] for label in sorted(flags)}
    )
