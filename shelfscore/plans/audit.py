"""Audit a release for type mismatches against the codebook and for row-level inconsistencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from shelfscore import study
from shelfscore.functions.games import flag_columns, in_study_period, total_ratings
from shelfscore.functions.logic import column, is_not_true
from shelfscore.functions.numeric import floor_midpoint, nan_to_null
from shelfscore.operators.reshape import literal_table
from shelfscore.operators.rules import sample_violations
from shelfscore.plans.codebook import build_data_dictionary
from shelfscore.schemas import stored_name
from shelfscore.session import checkpoint

FLAG_RULE_PREFIX = "Invalid one-hot values in "
SAMPLES_PER_RULE = 3
SAMPLES_PER_FLAG = 2


def free_but_priced() -> Column:
    """Return whether a game is flagged as free but has a positive price."""
    return (col("is_free") == 1) & (nan_to_null("price") > 0)


def consistency_rules(games: DataFrame) -> dict[str, Column]:
    """Map each rule name to its violation condition. Only the flag rules treat nulls as violations."""
    owners_min = col("owners_min")
    owners_max = col("owners_max")
    return {
        "Free but price > 0": free_but_priced(),
        "Paid but price == 0": (col("is_free") == 0) & (col("price") == 0),
        f"Total ratings < {study.MIN_RATINGS}": total_ratings() < study.MIN_RATINGS,
        "Year out of range": ~in_study_period(col("year")),
        "owners_min > owners_max": owners_min > owners_max,
        "owners_midpoint mismatch": col("owners_midpoint")
        != floor_midpoint(owners_min, owners_max),
        **{
            FLAG_RULE_PREFIX + stored_name(name): is_not_true(column(name).isin(0, 1))
            for name in flag_columns(games)
        },
    }


def violation_samples(games: DataFrame) -> DataFrame:
    """Return the first rows that violate each rule, with the rule's total ``violations`` count."""
    samples_df = sample_violations(
        games, consistency_rules(games), "row_no", SAMPLES_PER_RULE
    )
    within_limit = ~col("rule_name").startswith(FLAG_RULE_PREFIX) | (
        col("sample_no") <= SAMPLES_PER_FLAG
    )
    return samples_df.filter(within_limit).select(
        "rule_name", "sample_no", "violations", "row_no", "appid", "name", "row_json"
    )


def audit(games: DataFrame, docs: DataFrame) -> DataFrame:
    """Return all findings by ``category`` and ``detail``, or a single summary row if there are none."""
    mismatches_df = (
        build_data_dictionary(games, docs)
        .filter(col("type_status") == "mismatch")
        .select(
            lit("type_mismatch").alias("category"),
            col("column_name").alias("detail"),
            col("actual_kind").alias("actual"),
            col("doc_type").alias("documented"),
            "description",
        )
    )
    samples = sort_array(collect_list(struct("sample_no", "row_json")))["row_json"]
    inconsistencies_df = (
        violation_samples(games)
        .groupBy(
            lit("logic").alias("category"),
            col("rule_name").alias("detail"),
            "violations",
        )
        .agg(concat(lit("["), array_join(samples, ","), lit("]")).alias("sample_json"))
    )
    findings_df = checkpoint(
        mismatches_df.unionByName(inconsistencies_df, allowMissingColumns=True)
    )
    if not findings_df.isEmpty():
        return findings_df
    summary_df = literal_table(
        games.sparkSession,
        [("summary", "All checks passed")],
        {"category": "string", "detail": "string"},
    )
    return findings_df.unionByName(summary_df, allowMissingColumns=True)
