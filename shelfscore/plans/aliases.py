"""Entity resolution for developer names that differ between the two source services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    min_by,
    struct,
    trim,
    when,
)

from shelfscore.operators.components import connected_components
from shelfscore.operators.joins import lookup_join
from shelfscore.session import checkpoint


def resolve_developers(raw_df: DataFrame) -> DataFrame:
    """Map each ``spelling`` to a ``canonical_name``, the developer's most frequent spelling.

    Two spellings listed for the same game are treated as the same developer, and matches are transitive.
    """
    name_a, name_b = (
        when(trim(col_name) != "", col(col_name))
        for col_name in ("developer_x", "developer_y")
    )
    pairs_df = checkpoint(raw_df.groupBy(name_a.alias("a"), name_b.alias("b")).count())
    mentions_df = (
        pairs_df.select(
            explode(array_distinct(array("a", "b"))).alias("spelling"), "count"
        )
        .dropna()
        .groupBy("spelling")
        .agg(F.sum("count").alias("mentions"))
    )
    components_df = connected_components(pairs_df).withColumnRenamed("node", "spelling")
    spellings_df = checkpoint(
        mentions_df.join(components_df, "spelling", "left").withColumn(
            "component", coalesce("component", "spelling")
        )
    )
    canonical_df = spellings_df.groupBy("component").agg(
        min_by("spelling", struct(-col("mentions"), "spelling")).alias(
            "canonical_name"
        ),
        count("*").alias("firm_spellings"),
    )
    return lookup_join(spellings_df, canonical_df, ["component"]).select(
        "spelling", "mentions", "canonical_name", "firm_spellings"
    )
