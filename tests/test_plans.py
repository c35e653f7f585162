"""Tests for the physical plan properties that queries need to scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from shelfscore import schemas
from shelfscore.operators.reshape import literal_table
from shelfscore.plans import dashboard, pages
from shelfscore.plans.selection import Selection
from shelfscore.queries.registry import get_all_queries
from shelfscore.session import temporary_setting
from shelfscore.sources.catalog import release, table
from shelfscore.sources.tables import read_release


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_selection_filters_are_pushed_down_to_scan(spark, data_dirs, plan_of):
    selection = Selection(
        years=[2023, 2024], price_min=5, price_max=30, genres=["puzzle"]
    )
    plan = plan_of(selection.apply(release(spark, data_dirs["sample"])).select("name"))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert all(
        expr in pushed_filters
        for expr in ("In(year", "LessThanOrEqual(price,30", "EqualTo(genre_puzzle,1)")
    )
    assert "struct<name:string,year:bigint,price:double,genre_puzzle:int>" in plan


def test_ranking_from_raw_prunes_columns_and_uses_top_k_with_one_shuffle(
    spark, data_dirs, plan_of
):
    plan = plan_of(
        get_all_queries()["top_developers_from_raw"](spark, data_dirs["sample"])
    )
    assert (
        count_plan_nodes(plan, "Exchange")
        == count_plan_nodes(plan, "TakeOrderedAndProject")
        == 1
    )
    assert "genres" not in plan and "owners" not in plan


def test_filtering_parsed_pages_does_not_reparse_json(spark, data_dirs, plan_of):
    valid_df = pages.parse_pages(
        table(spark, data_dirs["sample"], "stats_pages"), ["name"]
    ).filter(pages.is_valid_page())
    assert plan_of(pages.listings(valid_df)).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "games_by_year",
        "genre_metrics_long",
        "genre_cooccurrence",
        "genre_performance",
        "welch_free_vs_paid",
        "trend_lines",
        "moment_profile",
        "missingness_report",
    ],
)
def test_all_filters_genres_and_columns_share_one_scan_and_one_shuffle(
    spark, data_dirs, plan_of, name
):
    plan = plan_of(get_all_queries()[name](spark, data_dirs["sample"]))
    assert (
        plan.count("published_games.parquet") == count_plan_nodes(plan, "Exchange") == 1
    )
    assert (
        count_plan_nodes(plan, "BroadcastNestedLoopJoin")
        == count_plan_nodes(plan, "CartesianProduct")
        == 0
    )


@pytest.mark.parametrize("name", ["approx_genre_quartiles", "approx_column_profile"])
def test_sketches_use_one_scan_and_two_stage_merge(spark, data_dirs, plan_of, name):
    plan = plan_of(get_all_queries()[name](spark, data_dirs["sample"]))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 2)


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("dedupe_first_reading", "partial_min_by"),
        ("developer_treemap", "30, Partial"),
        ("violation_samples", "3, Partial"),
    ],
)
def test_skewed_groups_are_reduced_before_shuffle(
    spark, data_dirs, plan_of, name, reduction
):
    assert reduction in plan_of(get_all_queries()[name](spark, data_dirs["sample"]))


def test_many_filters_use_broadcast_join_without_shuffling_games(
    spark, data_dirs, plan_of
):
    rows = [
        (i, [2022 + i % 5] * (i % 2), float(i % 30), None, None, None, None, None)
        for i in range(500)
    ]
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        filters_df = literal_table(spark, rows, schemas.SAVED_FILTERS)
        plan = plan_of(
            dashboard.games_by_year(release(spark, data_dirs["sample"]), filters_df)
        )
    assert (
        count_plan_nodes(plan, "Exchange")
        == count_plan_nodes(plan, "BroadcastHashJoin")
        == 1
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- HashAggregate", plan)


def test_selection_filters_are_pushed_down_for_release_without_row_numbers(
    spark, tmp_path, data_dirs, plan_of
):
    release_path = str(tmp_path / "no numbers, 100%")
    release(spark, data_dirs["awkward"]).drop("row_no").repartition(3).write.parquet(
        release_path
    )
    games_df = read_release(spark, release_path)
    assert (
        "In(year"
        in re.search(
            "PushedFilters: (.*)",
            plan_of(Selection(years=[2023, 2024]).apply(games_df)),
        )[1]
    )
    assert games_df.select("row_no").dropna().distinct().count() == games_df.count() > 0


def collect_file_scans(spark, query_name: str, data_dir: str) -> list[str]:
    """Run a query and return the file scan descriptions from its executed plans, including its job's writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        get_all_queries()[query_name](spark, data_dir).collect()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(baseline_id + 1, status_store.executionsList().last().executionId() + 1),
    )
    plans = (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    return re.findall(
        r"\(\d+\) Scan (?:parquet|csv).*?ReadSchema: \S+", "\n".join(plans), re.DOTALL
    )


@pytest.mark.parametrize(
    ("name", "table_name"),
    [("dashboard_overview", "published_games"), ("scan_export_files", "export_files")],
)
def test_job_scans_input_table_once(spark, data_dirs, name, table_name):
    assert (
        sum(
            f"{table_name}.parquet" in scan
            for scan in collect_file_scans(spark, name, data_dirs["uniform"])
        )
        == 1
    )


def test_validation_scans_each_column_once_for_profiling_and_once_for_other_checks(
    spark, data_dirs
):
    scans = collect_file_scans(spark, "validate_published_games", data_dirs["uniform"])
    read_schemas = (
        scan.partition("ReadSchema")[2]
        for scan in scans
        if "published_games.parquet" in scan
    )
    assert max(Counter(re.findall(r"[<,](\w+):", "".join(read_schemas))).values()) == 2


def test_rebuild_scans_release_csv_once_and_never_scans_raw_csv(spark, data_dirs):
    csv_scans = [
        scan
        for scan in collect_file_scans(
            spark, "rebuild_from_landing", data_dirs["uniform"]
        )
        if "Scan csv" in scan
    ]
    assert [
        sum(f"/{name}]" in scan for scan in csv_scans)
        for name in ("release", "raw_games")
    ] == [1, 0]
