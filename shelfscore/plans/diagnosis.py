"""Data quality reports on the raw table and the effects of cleaning."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    try_divide,
)

from shelfscore.functions.games import cents_to_dollars, parse_owner_range
from shelfscore.functions.numeric import clip, finite_or_null, percentage
from shelfscore.operators.profiling import missing_counts
from shelfscore.operators.reshape import (
    aggregate_to_rows,
    unpivot_finite_values,
    fill_missing_variables,
)
from shelfscore.operators.shapes import box_plot, describe
from shelfscore.plans.curation import rating_count, parse_release_year

SMALL_SAMPLE_THRESHOLD = 10
TOP_N_OWNER_RANGES = 5
DEVELOPER_PUBLISHER_COLUMNS = (
    "developer_x",
    "developer_y",
    "publisher_x",
    "publisher_y",
)

# Clip chart prices at this value so that a few unit errors do not distort the scale.
CHART_PRICE_LIMIT = 200


def diagnose(raw: DataFrame) -> DataFrame:
    """Report the five known data quality issues as ``topic``, ``subject``, ``metric`` and ``metric_value``.

    The issues are mixed price units, untracked playtime, owner counts given as ranges, games with
    very few ratings, and developers or publishers missing from one of the sources.
    """
    prices = unpivot_finite_values(
        raw, {name: col(name) for name in ("price", "initialprice")}
    )
    playtime = (
        _filter_with_release_year(raw)
        .groupBy(col("year").alias("subject"))
        .agg(*(avg(name).alias(name) for name in ("average_forever", "median_forever")))
    )
    owner_range_counts = raw.groupBy(col("owners").alias("subject")).count().dropna()
    zero_playtime_pct = percentage(count_if(col("average_forever") == 0), count("*"))
    totals = aggregate_to_rows(
        raw,
        [
            _build_metric_record("playtime", "all", "zero_pct", zero_playtime_pct),
            _build_metric_record(
                "ratings",
                "all",
                "small_sample",
                count_if(rating_count() < SMALL_SAMPLE_THRESHOLD),
            ),
            *(
                _build_metric_record("credits", name, "nulls", count_if(isnull(name)))
                for name in DEVELOPER_PUBLISHER_COLUMNS
            ),
        ],
    )
    metric_tables = [
        _unpivot_metrics(
            "price", _compute_summary_stats(prices, ["price", "initialprice"])
        ),
        _unpivot_metrics("playtime", playtime),
        _unpivot_metrics(
            "owners",
            owner_range_counts.orderBy(desc("count"), "subject").limit(
                TOP_N_OWNER_RANGES
            ),
        ),
        totals,
    ]
    return reduce(DataFrame.unionByName, metric_tables)


def quality_overview(raw: DataFrame | None, games: DataFrame) -> DataFrame:
    """Report missing raw values, prices before and after cleaning, and summary metrics.

    The schema matches ``diagnose``. If ``raw`` is None, only the release metrics are returned.
    """
    stages = ["published"] if raw is None else ["raw", "published"]
    summary = games.agg(
        lit("published").alias("subject"),
        count("*").alias("records"),
        avg(finite_or_null("price")).alias("avg_price"),
        avg(finite_or_null("wilson_score")).alias("avg_wilson"),
    )
    metric_tables = [
        _unpivot_metrics(
            "price",
            _compute_summary_stats(_get_chart_prices(raw, games), stages).drop(
                "mean", "std"
            ),
        ),
        _unpivot_metrics("summary", summary),
    ]
    if raw is not None:
        missing_stats = (
            missing_counts(raw)
            .filter(col("missing") > 0)
            .select("column_name", "missing", "missing_pct")
        )
        metric_tables.append(
            _unpivot_metrics(
                "missing", missing_stats.toDF("subject", "nulls", "null_pct")
            )
        )
        metric_tables.append(
            aggregate_to_rows(
                raw, [_build_metric_record("summary", "raw", "records", count("*"))]
            )
        )
    return reduce(DataFrame.unionByName, metric_tables)


def price_boxes(raw: DataFrame | None, games: DataFrame) -> DataFrame:
    """Compute box plot statistics of the price for each ``stage``: raw and published."""
    return box_plot(_get_chart_prices(raw, games), ["column_name"]).withColumnRenamed(
        "column_name", "stage"
    )


def summarize_playtime_by_year(raw: DataFrame) -> DataFrame:
    """Compute average playtime and the percentage of zero playtimes and player counts per release year.

    Years with no nonzero playtime are flagged as ``untracked``.
    """
    game_count = count("*")
    playtime = col("average_forever")
    return (
        _filter_with_release_year(raw)
        .groupBy("year")
        .agg(
            game_count.alias("games"),
            avg(playtime).alias("avg_playtime"),
            avg("median_forever").alias("avg_median_playtime"),
            percentage(count_if(playtime == 0), game_count).alias("zero_playtime_pct"),
            percentage(count_if(col("ccu") == 0), game_count).alias("zero_ccu_pct"),
            (count_if(playtime != 0) == 0).alias("untracked"),
        )
    )


def summarize_owner_ranges(raw: DataFrame) -> DataFrame:
    """Return each distinct ``owners`` string with its share of all rows and its parsed range."""
    range_counts = (
        raw.dropna(subset=["owners"]).groupBy("owners").agg(count("*").alias("games"))
    )
    share = percentage(col("games"), lit(raw.count()))
    return range_counts.withColumns(
        {"share_pct": share, **parse_owner_range(col("owners"))}
    )


def find_small_sample_games(raw: DataFrame) -> DataFrame:
    """Return games with too few ratings for their raw positive ratio to be reliable."""
    raw_ratio = try_divide("positive", rating_count()).alias("raw_ratio")
    return raw.filter(rating_count() < SMALL_SAMPLE_THRESHOLD).select(
        "row_no", "appid", "name", "positive", "negative", raw_ratio
    )


def _filter_with_release_year(raw: DataFrame) -> DataFrame:
    return raw.withColumn("year", parse_release_year()).dropna(subset=["year"])


def _get_chart_prices(raw: DataFrame | None, games: DataFrame) -> DataFrame:
    published_prices = unpivot_finite_values(
        games, {"published": clip(finite_or_null("price"), high=CHART_PRICE_LIMIT)}
    )
    if raw is None:
        return published_prices
    return published_prices.unionByName(
        unpivot_finite_values(
            raw,
            {
                "raw": clip(
                    cents_to_dollars(col("initialprice")), high=CHART_PRICE_LIMIT
                )
            },
        )
    )


def _compute_summary_stats(values: DataFrame, subjects: list[str]) -> DataFrame:
    column_renames = {
        "column_name": "subject",
        "n": "count",
        "min_value": "min",
        "max_value": "max",
    }
    return fill_missing_variables(
        describe(values, ["column_name"]), subjects
    ).withColumnsRenamed(column_renames)


def _build_metric_record(
    topic: str, subject: str, metric: str, value: Column
) -> dict[str, object]:
    return {
        "topic": topic,
        "subject": subject,
        "metric": metric,
        "metric_value": value.cast("double"),
    }


def _unpivot_metrics(topic: str, wide_df: DataFrame) -> DataFrame:
    """Unpivot a table with a ``subject`` column and one column per metric to long format."""
    metrics = [name for name in wide_df.columns if name != "subject"]
    typed_df = wide_df.select(
        lit(topic).alias("topic"),
        col("subject").cast("string"),
        *(col(name).cast("double") for name in metrics)
    )
    return typed_df.unpivot(["topic", "subject"], metrics, "metric", "metric_value")
