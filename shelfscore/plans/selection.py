"""Dashboard filters, expressed as simple predicates that Spark can push down to the scan."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from shelfscore.functions.games import genre_conditions, genre_names
from shelfscore.functions.logic import all_of, any_of, column, is_true
from shelfscore.functions.numeric import nan_to_null
from shelfscore.operators.joins import BYTES_PER_CELL, broadcast_limit

ANY_DEVELOPER = "All"
GENRES_PER_MASK = 62
MIN_BATCH_BYTES = 1024

# Ignore case, make classes such as \w Unicode-aware, and treat only \n as a line terminator.
REGEX_FLAGS = "(?iUd)"


@dataclass(frozen=True)
class Selection:
    """A dashboard user's filter settings. Settings that are ``None`` or empty are ignored."""

    years: Sequence[int] | None = None
    price_min: float | None = None
    price_max: float | None = None
    genres: Sequence[str] | None = None
    chart_year: int | None = None
    name_pattern: str | None = None
    developer: str | None = None

    @property
    def _names_a_developer(self) -> bool:
        return bool(self.developer) and self.developer != ANY_DEVELOPER

    def matches(self, games: DataFrame) -> Column:
        """Build the predicate for the year, price and genre filters.

        A game needs only one of the selected genres. Genres absent from the release are ignored.
        """
        conditions = []
        if self.years:
            conditions.append(col("year").isin(*self.years))
        if self.chart_year is not None:
            conditions.append(col("year") == self.chart_year)
        if self.price_min is not None or self.price_max is not None:
            # Default a missing bound to infinity so that NaN prices are still excluded.
            low = -math.inf if self.price_min is None else self.price_min
            high = math.inf if self.price_max is None else self.price_max
            conditions.append(
                col("price").between(low, high) if low <= high else lit(False)
            )
        if genre_flags := genre_conditions(games, only=self.genres or ()):
            conditions.append(any_of(genre_flags.values()))
        return all_of(conditions)

    def finds(self, games: DataFrame) -> Column:
        """Build the search predicate: ``matches`` plus the developer and name pattern filters."""
        conditions = [self.matches(games)]
        if self._names_a_developer:
            conditions.append(col("developer") == self.developer)
        if self.name_pattern:
            conditions.append(col("name").rlike(REGEX_FLAGS + self.name_pattern))
        return all_of(conditions)

    def pattern_error(self, spark: SparkSession) -> str | None:
        """Return the error message if the name pattern is not a valid Java regex, otherwise ``None``."""
        try:
            spark._jvm.java.util.regex.Pattern.compile(
                REGEX_FLAGS + (self.name_pattern or "")
            )
        except IllegalArgumentException as error:
            return str(error).splitlines()[0].split(" near index")[0]
        return None

    def apply(self, games: DataFrame) -> DataFrame:
        """Filter games by all settings, including the developer and name pattern."""
        if error := self.pattern_error(games.sparkSession):
            raise ValueError(f"The name pattern is invalid: {error}.")
        return games.filter(self.finds(games))


SELECT_ALL = Selection()


def is_search_filter() -> Column:
    """Return whether a saved filter specifies a name pattern or a particular developer."""
    return is_true(col("name_pattern") != "") | is_true(
        ~col("developer").isin("", ANY_DEVELOPER)
    )


def selections(saved: Iterable[Row]) -> dict[int, Selection]:
    """Convert saved filter rows to ``Selection`` objects, keyed by ``filter_id``."""
    rows = (row.asDict() for row in saved)
    return {settings.pop("filter_id"): Selection(**settings) for settings in rows}


def apply_saved_filters(games: DataFrame, saved: DataFrame) -> DataFrame:
    """Return one row per game and matching saved filter, tagged with the ``filter_id``.

    The filters are broadcast, so they share one scan and the games are never shuffled. If their
    estimated size exceeds the broadcast limit (a few hundred thousand filters), they are applied
    in batches, with one scan per batch.
    """
    known_genres = array_intersect(
        "genres", lit(genre_names(games)).cast("array<string>")
    )
    exploded_genres = saved.select(
        "years", posexplode_outer(known_genres).alias("place", "genre")
    )
    rows_per_filter = when(
        coalesce("place", lit(0)) == 0, greatest(size("years"), lit(1))
    )
    row_count, genres = exploded_genres.agg(
        F.sum(rows_per_filter), collect_set("genre")
    ).first()

    masks = {
        f"mask_{i}": mask_genres
        for i, mask_genres in enumerate(batched(sorted(genres), GENRES_PER_MASK))
    }
    filters = _explode_filters_by_year(saved, masks)
    estimated_bytes = (row_count or 0) * len(filters.columns) * BYTES_PER_CELL
    num_batches = max(
        1,
        math.ceil(
            estimated_bytes / max(broadcast_limit(games.sparkSession), MIN_BATCH_BYTES)
        ),
    )
    batches = (
        filters.filter(pmod(xxhash64("filter_id"), num_batches) == i)
        for i in range(num_batches)
    )
    return reduce(
        DataFrame.union,
        (_join_matching_filters(games, batch, masks) for batch in batches),
    )


def apply_saved_filters_keep_empty(games: DataFrame, saved: DataFrame) -> DataFrame:
    """Apply the saved filters and add a null placeholder row for each, so filters with no matches still appear."""
    return apply_saved_filters(games, saved).unionByName(
        saved.select("filter_id"), allowMissingColumns=True
    )


def _explode_filters_by_year(
    saved: DataFrame, masks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each filter into one row per selected year, with its genres encoded as bitmasks."""
    return saved.select(
        "filter_id",
        "chart_year",
        coalesce("price_min", "price_max").isNull().alias("any_price"),
        coalesce("price_min", lit(-math.inf)).alias("price_min"),
        nan_to_null(coalesce("price_max", lit(math.inf))).alias("price_max"),
        *(
            _to_bitmask(array_contains("genres", genre) for genre in genres).alias(name)
            for name, genres in masks.items()
        ),
        is_true(size("years") > 0).alias("names_years"),
        explode(
            when(size("years") > 0, array_distinct("years")).otherwise(lit([0]))
        ).alias("year_key"),
    )


def _join_matching_filters(
    games: DataFrame, filters: DataFrame, masks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Evaluate ``Selection.matches`` as a broadcast join.

    Year is part of the join key, so a game is compared only with filters that allow its year.
    """
    flags = genre_conditions(
        games, only=[genre for genres in masks.values() for genre in genres]
    )
    join_keys = array(
        struct(lit(True), col("year").cast("bigint").alias("col2")),
        struct(lit(False), lit(0)),
    )
    encoded = games.select(
        "*",
        *(
            _to_bitmask(map(flags.get, genres)).alias(f"own_{name}")
            for name, genres in masks.items()
        ),
    )
    no_genre_filter = all_of(col(name) == 0 for name in masks)
    return (
        encoded.select("*", inline(join_keys).alias("names_years", "year_key"))
        .join(broadcast(filters), ["names_years", "year_key"])
        .filter(isnull("chart_year") | (col("year") == col("chart_year")))
        .filter(
            col("any_price") | col("price").between(col("price_min"), col("price_max"))
        )
        .filter(
            no_genre_filter
            | any_of(col(name).bitwiseAND(col(f"own_{name}")) != 0 for name in masks)
        )
        .select(*map(column, games.columns), "filter_id")
    )


def _to_bitmask(conditions: Iterable[Column]) -> Column:
    return sum(
        is_true(condition).cast("bigint") * 2**bit
        for bit, condition in enumerate(conditions)
    )
