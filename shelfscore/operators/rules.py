"""Declarative data quality checks, batched to share a scan."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    nanvl,
    struct,
    to_json,
    when,
)

from shelfscore.functions.logic import column
from shelfscore.operators.ordering import top_k
from shelfscore.operators.reshape import (
    Records,
    aggregate_to_rows,
    explode_by_conditions,
)
from shelfscore.schemas import stored_name


@dataclass(frozen=True)
class Check:
    """A ``violations`` count and a ``details`` message, each an aggregate expression or a literal.

    Checks with ``shuffles`` set run separately, to avoid shuffling the other checks' counters with every key.
    """

    violations: Column | int
    details: Column | str
    shuffles: bool = False


def expect_no_rows_where(condition: Column, details: Column | str) -> Check:
    """Build a check that counts rows matching ``condition`` as violations."""
    return Check(count_if(condition), details)


def within(
    value: Column, low: float, high: float = float("inf"), nulls_pass: bool = False
) -> Check:
    """Build a range check for ``[low, high]``. Nulls count as violations unless ``nulls_pass`` is set."""
    out_of_range = coalesce(~value.between(low, high), lit(not nulls_pass))
    details = format_string(
        f"Allowed from {low} to {high}; found from %s to %s", F.min(value), F.max(value)
    )
    return expect_no_rows_where(out_of_range, details)


def expect_unique(key: str) -> Check:
    """Build a uniqueness check. Null keys and duplicates after the first occurrence count as violations."""
    return replace(
        expect_unique_from_counts(key, count("*"), count_distinct(key)), shuffles=True
    )


def expect_unique_from_counts(key: str, row_count: Column, keys: Column) -> Check:
    """Build the ``expect_unique`` check from precomputed row and distinct key counts."""
    return Check(
        row_count - keys,
        format_string(f"%d different values of {key} in %d rows", keys, row_count),
    )


def expect_columns_absent(df: DataFrame, forbidden_cols: Sequence[str]) -> Check:
    """Build a check that counts each forbidden column in ``df`` as a violation."""
    present_cols = [name for name in forbidden_cols if name in df.columns]
    return Check(
        len(present_cols), f"Still stored: {', '.join(present_cols) or 'none'}"
    )


def status(violations: Column) -> Column:
    """Return ``PASS`` if there are no violations, otherwise ``FAIL``."""
    return when(violations == 0, "PASS").otherwise("FAIL")


def build_check_aggregates(checks: Mapping[str, Check]) -> Records:
    """Yield the aggregate expressions for each output row of ``run_checks``."""
    for name, check in checks.items():
        violations = lit(check.violations).cast("bigint")
        yield {
            "check_name": name,
            "status": status(violations),
            "violations": violations,
            "rows_checked": count("*"),
            "details": check.details,
        }


def run_checks(
    df: DataFrame, checks: Mapping[str, Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``status``, ``violations``, ``rows_checked`` and ``details`` for each group and ``check_name``."""
    check_batches = defaultdict(dict)
    for name, check in checks.items():
        check_batches[check.shuffles][name] = check
    return reduce(
        DataFrame.unionByName,
        (
            aggregate_to_rows(df, build_check_aggregates(batch), group_cols)
            for batch in check_batches.values()
        ),
    )


def sample_violations(
    df: DataFrame, rules: Mapping[str, Column], order_by: str, max_samples: int
) -> DataFrame:
    """Return the first rows that violate each rule, with ``rule_name``, ``sample_no`` and ``row_json``.

    ``rules`` maps each rule name to its violation condition. ``violations`` counts
    all rows that violate the rule, not only the sampled ones.
    """
    violations_df = explode_by_conditions(df, "rule_name", rules)
    counts_df = violations_df.groupBy("rule_name").agg(count("*").alias("violations"))
    samples_df = top_k(
        violations_df, max_samples, [order_by], ["rule_name"]
    ).withColumnRenamed("rank_no", "sample_no")
    row_json = to_json(
        struct(*(_json_safe(*field) for field in df.dtypes)),
        {"ignoreNullFields": "false"},
    )
    return samples_df.join(broadcast(counts_df), "rule_name").withColumn(
        "row_json", row_json
    )


def _json_safe(name: str, data_type: str) -> Column:
    """Replace NaN with null in double columns, since JSON cannot represent NaN."""
    return (
        nanvl(column(name), lit(None)) if data_type == "double" else column(name)
    ).alias(stored_name(name))
