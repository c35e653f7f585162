"""Column expressions for game scores, price groups, popularity tiers and genre flags."""

import math
from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    replace,
    split,
    sqrt,
    trim,
    try_divide,
    when,
)

from shelfscore import study
from shelfscore.functions.logic import bucketize_inclusive, column
from shelfscore.functions.numeric import floor_midpoint
from shelfscore.functions.parsing import parse_integer
from shelfscore.schemas import FLAG_PREFIX, stored_name

# z-score for a two-sided 95% confidence interval.
WILSON_Z = 1.96

# Price groups in ascending order, mapped to their inclusive upper bounds in dollars.
PRICE_GROUPS = {"Free": 0, "<$10": 10, "$10-30": 30, ">$30": math.inf}

# Labels for popularity tiers 1 to 5, and the maximum owners midpoint of each tier that has one.
TIER_NAMES = (
    "1. Very Low (<20k)",
    "2. Low (20k-100k)",
    "3. Medium (100k-500k)",
    "4. High (500k-2M)",
    "5. Very High (>2M)",
)
TIER_LIMITS = {2: 75_000, 3: 350_000, 4: 1_500_000, 5: math.inf}

# The statistics service's catch-all range for games with few owners. The 0 is a placeholder, not a measurement.
LOWEST_OWNER_RANGE = "0 .. 20,000"


def cents_to_dollars(cents: Column) -> Column:
    """Convert cents to dollars."""
    return cents / 100


def in_study_period(year: Column) -> Column:
    """Check whether the year is within the study period. Return null for null input."""
    return year.between(study.FIRST_YEAR, study.LAST_YEAR)


def rating_ratio(positive: Column, negative: Column) -> Column:
    """Return the fraction of positive ratings, or null if there are no ratings or a count is null or negative."""
    return when(
        (positive >= 0) & (negative >= 0), try_divide(positive, positive + negative)
    )


def wilson_score(positive: Column, negative: Column, z: float = WILSON_Z) -> Column:
    """Return the lower bound of the Wilson score interval for ``rating_ratio``, which penalises small samples."""
    n = (positive + negative).cast("double")
    margin = z * sqrt(rating_ratio(positive, negative) * negative + z * z / 4)
    lower_bound = (positive + z * z / 2 - margin) / (n + z * z)
    return when((positive == 0) & (negative > 0), 0.0).otherwise(lower_bound)


def price_group(price: Column) -> Column:
    """Return the price group label for a price in dollars."""
    return bucketize_inclusive(price, PRICE_GROUPS)


def parse_owner_range(owner_range: Column) -> dict[str, Column]:
    """A range such as ``20,000 .. 50,000`` as the four owner columns of a release."""
    bounds = split(owner_range, r" \.\. ")
    low, high = (
        parse_integer(trim(replace(get(bounds, index), lit(",")))) for index in (0, 1)
    )
    is_min_known = ~owner_range.eqNullSafe(LOWEST_OWNER_RANGE)
    low = when(is_min_known, low)
    return {
        "owners_min": low,
        "owners_max": high,
        "owners_midpoint": floor_midpoint(low, high),
        "owners_min_known": is_min_known,
    }


def total_ratings() -> Column:
    """Return a published game's total rating count, which is derived on read rather than stored in releases."""
    return col("positive_ratings") + col("negative_ratings")


def tier_no() -> Column:
    """Return a published game's popularity tier, from 1 to 5. The result is never null."""
    is_measured = ~col("owners_min_known").eqNullSafe(False)
    return coalesce(
        when(is_measured, bucketize_inclusive(col("owners_midpoint"), TIER_LIMITS)),
        lit(1),
    )


def known_owners() -> Column:
    """Return a published game's owners midpoint if it is measured and positive, otherwise null."""
    midpoint = col("owners_midpoint")
    return when(col("owners_min_known") & (midpoint > 0), midpoint)


def facet_labels(*facets: str) -> dict[str, Column]:
    """Map each requested facet (``price_group``, ``is_free`` or ``tier``) to a published game's group label."""
    labels = {
        "price_group": col("price_group"),
        "is_free": when(col("is_free") == 1, "free").when(col("is_free") == 0, "paid"),
        "tier": tier_no().cast("string"),
    }
    return {facet: labels[facet] for facet in facets}


def flag_columns(games_df: DataFrame) -> list[str]:
    """Return the names of a release's genre flag columns, in schema order."""
    return [name for name in games_df.columns if name.startswith(FLAG_PREFIX)]


def genre_names(games_df: DataFrame) -> list[str]:
    """Return the genres that have a flag column in a release, in schema order."""
    return [
        stored_name(name).removeprefix(FLAG_PREFIX) for name in flag_columns(games_df)
    ]


def genre_conditions(
    games_df: DataFrame, only: Container[str] | None = None
) -> dict[str, Column]:
    """Map each genre in a release to a ``flag == 1`` predicate, optionally restricted to the genres in ``only``."""
    genre_flags = zip(genre_names(games_df), flag_columns(games_df))
    return {
        genre: column(name) == 1
        for genre, name in genre_flags
        if only is None or genre in only
    }
