"""Near-duplicate detection using sketches, LSH banding and verification on the full shingle sets.

Documents with equal shingle sets become one *node*. Nodes that share a band share a *bucket*. Any two
in a bucket might match, but only edges between different connected components can change the result.
The search is therefore iterative. In each pass, a node selects a few candidates that an exact bound does
not rule out, those pairs are verified, and buckets that have become one component are resolved. The
rest are retried with a higher ``effort``, until every pair is connected, pruned or fails verification.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count, groupby, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    explode,
    first,
    flatten,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscore.functions.logic import column
from shelfscore.llm.rows import (
    WHITESPACE_CHARS,
    utf8_bytes,
    deduplicate_by_key,
    pack_rows,
    row_key,
    salted_join,
    text_or_empty,
    unpack_rows,
)
from shelfscore.llm.similarity_sketch import (
    SimilarityConfig,
    symmetric_difference_lower_bound,
)
from shelfscore.operators.components import connected_components
from shelfscore.staging import Stage, materialize, staging_area
from shelfscore.tasks import map_rows, map_values

NODES_PER_BLOCK = 128
EFFORT_GROWTH = 16
SUMMARY = (
    "struct<content: binary, size: bigint, buckets: array<bigint>, parity: binary>"
)


class _BucketMember(NamedTuple):
    node: int
    component: int
    size: int
    parity: int
    cells: int


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is
    the row's own id. Null ids sort last. A text that is null or has no words matches nothing.
    """
    groups = _assign_groups(docs, similarity, id_column, text_column)
    is_canonical = F.col("id").eqNullSafe(F.col("winner.id"))
    return groups.select("id", "size", "winner.id", is_canonical).toDF(
        id_column, "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, plus all rows without words."""
    groups = _assign_groups(docs, similarity, id_column, text_column)
    canonical_rows = groups.filter(
        (F.col("key") == F.col("winner.key")) & (F.col("size") > 0)
    )
    canonical_keys = canonical_rows.groupBy("key").agg(F.count("*").alias("group_size"))
    has_words = text_or_empty(text_column).rlike(f"[^{WHITESPACE_CHARS}]")
    rows = pack_rows(docs.filter(has_words), key=row_key(id_column, text_column))
    return unpack_rows(deduplicate_by_key(rows, canonical_keys)).union(
        docs.filter(~has_words)
    )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``id``, ``key`` and ``size``, and the id and key of its group's canonical row (``winner``)."""
    rows = docs.select(
        column(id_column), row_key(id_column, text_column), utf8_bytes(text_column)
    )
    rows = rows.toDF("id", "key", "data")
    sort_key = struct(isnull("id").alias("nameless"), "id", "key")
    summary = map_values(F.col("data"), lambda: similarity.summarise, SUMMARY)
    with staging_area(docs.sparkSession) as stage:
        sketches = stage(
            rows.select("id", "key", summary.alias("summary")).select(
                "id", "key", "summary.*"
            )
        )
        distinct_sets = (
            sketches.filter(F.col("size") > 0)
            .groupBy("content")
            .agg(
                F.count("*").alias("group_size"),
                F.min(sort_key).alias("first"),
                *(first(name).alias(name) for name in ("size", "buckets", "parity")),
            )
        )
        nodes = stage(distinct_sets.withColumn("node", monotonically_increasing_id()))

        key_counts = sketches.groupBy("key").agg(F.count("*").alias("group_size"))
        components = _cluster_nodes(nodes, rows, key_counts, similarity, stage)
        clustered = nodes.join(components, "node").select(
            "content", "component", "first"
        )
        canonical_rows = clustered.groupBy("component").agg(
            F.count("*").alias("group_size"), F.min("first").alias("winner")
        )
        canonical_by_content = salted_join(
            clustered, stage(canonical_rows), "component", F.col("content")
        ).select("content", "winner")
        assignments = nodes.join(canonical_by_content, "content", "left").withColumn(
            "winner", coalesce("winner", "first")
        )
        assignments = stage(assignments.select("content", "group_size", "winner"))

        nonempty_docs = salted_join(
            sketches.filter(F.col("size") > 0), assignments, "content", F.col("key")
        )
        empty_docs = sketches.filter(F.col("size") == 0).withColumn("winner", sort_key)
        return materialize(
            nonempty_docs.unionByName(empty_docs, allowMissingColumns=True).select(
                "id", "key", "size", "winner"
            )
        )


def _cluster_nodes(
    nodes: DataFrame,
    rows: DataFrame,
    repeats: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge. ``repeats`` holds the row count per key."""
    banded = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("group_size"), F.min("node").alias("largest")
    )
    buckets = stage(
        bucket_sizes.filter(F.col("group_size") > 1).withColumn(
            "outsiders", F.col("group_size") - 1
        )
    )
    members = stage(
        salted_join(banded, buckets, "bucket", F.col("node")).withColumn(
            "component", F.col("node")
        )
    )

    member_keys = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.key"
    )
    texts = stage(
        deduplicate_by_key(rows, stage(member_keys.join(repeats, "key"))).select(
            "node", "data"
        )
    )
    results = None
    for effort in (EFFORT_GROWTH**iteration for iteration in count()):
        candidates = stage(
            _generate_candidate_pairs(members, nodes, similarity, effort)
        )
        pairs = candidates.filter(isnotnull("a")).select("a", "b").distinct()
        new_pairs = (
            pairs if results is None else pairs.join(results, ["a", "b"], "left_anti")
        )
        new_results = stage(_verify_pairs(stage(new_pairs), texts, similarity))
        results = new_results if results is None else results.union(new_results)
        components = connected_components(results.filter("linked"))

        incomplete_buckets = (
            candidates.filter(isnull("a"))
            .groupBy("bucket")
            .agg(F.max("group_size").alias("group_size"))
        )
        members = salted_join(
            members.select("bucket", "node"),
            stage(incomplete_buckets),
            "bucket",
            F.col("node"),
        )
        members = _find_unresolved_members(members, components, stage)
        if (
            effort == 1
            and not members.filter(
                F.col("outsiders") > EFFORT_GROWTH * NODES_PER_BLOCK
            ).isEmpty()
        ):
            members = _find_unresolved_members(
                _prune_unmatchable_nodes(members, texts, nodes, similarity),
                components,
                stage,
            )
        if members.isEmpty():
            return components


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    Adds each bucket's ``largest`` component and the number of nodes outside it (``outsiders``).
    """
    labelled = members.select("bucket", "node").join(components, "node", "left")
    labelled = stage(
        labelled.select(
            "bucket", "node", coalesce("component", "node").alias("component")
        )
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("group_size"),
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return stage(
        salted_join(
            labelled,
            stage(buckets.filter(F.col("outsiders") > 0)),
            "bucket",
            F.col("node"),
        )
    )


def _prune_unmatchable_nodes(
    members: DataFrame, texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes with too many unshared shingles to reach the similarity threshold with any other member.

    Boilerplate fills huge buckets with such nodes, and comparing them pairwise would be quadratic.
    """
    hashes = map_values(
        F.col("data"),
        lambda: lambda data: similarity.shingle_hashes(data).view("i8"),
        "array<bigint>",
    )
    shingle_sets = texts.join(members.select("node").distinct(), "node").select(
        "node", hashes.alias("hashes")
    )
    shingles = shingle_sets.select("node", explode("hashes").alias("shingle"))
    frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("owners")
    )
    unshared_counts = (
        frequencies.filter(F.col("owners") == 1)
        .groupBy("node")
        .count()
        .join(nodes, "node")
    )
    numerator, denominator = similarity.ratio
    unmatchable = unshared_counts.filter(
        (F.col("size") - F.col("count")) * denominator < F.col("size") * numerator
    )
    return members.join(unmatchable, "node", "left_anti")


def _generate_candidate_pairs(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, effort: int
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``), plus a null-pair marker row for each partially searched ``bucket``.

    Only nodes outside a bucket's largest component probe for matches. Probes and members are split
    into blocks, and a tile pairs one block of each. Each member block is compared with
    ``effort`` probe blocks, so a pass is linear in the bucket size and tiles stay small.
    """
    num_probe_blocks, num_member_blocks = (
        ceil(F.col(name) / NODES_PER_BLOCK) for name in ("outsiders", "group_size")
    )
    probe_block = when(
        F.col("component") != F.col("largest"),
        pmod(xxhash64("bucket", "node"), num_probe_blocks),
    )
    member_block = pmod(xxhash64("node", "bucket"), num_member_blocks)
    offsets = sequence(lit(0).cast("long"), least(num_probe_blocks, lit(effort)) - 1)

    def build_tile(row: Column, col: Column) -> Column:
        return struct(row.alias("row"), col.alias("col"))

    def build_probe_tiles(offset: Column) -> Column:
        columns = sequence(
            pmod(probe_block - offset, num_probe_blocks),
            num_member_blocks - 1,
            num_probe_blocks,
        )
        return transform(columns, lambda col: build_tile(probe_block, col))

    member_tiles = transform(
        offsets,
        lambda offset: build_tile(
            pmod(member_block + offset, num_probe_blocks), member_block
        ),
    )
    tiles = coalesce(
        array_union(member_tiles, flatten(transform(offsets, build_probe_tiles))),
        member_tiles,
    )
    assignments = members.join(nodes.select("node", "size", "parity"), "node").select(
        "*", inline(tiles)
    )
    assignments = assignments.select(
        *("bucket", "row", "col", "group_size"),
        (num_probe_blocks > effort).alias("partial"),
        F.col("row").eqNullSafe(probe_block).alias("asks"),
        (F.col("col") == member_block).alias("answers"),
        *("node", "component", "size", "parity"),
    )
    sorted_rows = assignments.repartition("bucket", "row", "col").sortWithinPartitions(
        "bucket", "row", "col", "node"
    )
    search = partial(_search_tiles, ratio=similarity.ratio, effort=effort)
    return map_rows(
        sorted_rows, search, "a bigint, b bigint, bucket bigint, group_size bigint"
    )


def _search_tiles(
    seats: Iterator[tuple], ratio: tuple[int, int], effort: int
) -> Iterator[tuple]:
    numerator, denominator = ratio

    def is_candidate_pair(left: _BucketMember, right: _BucketMember) -> bool:
        max_difference = (
            (left.size + right.size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        return (
            left.component != right.component
            and abs(left.size - right.size) <= max_difference
            and symmetric_difference_lower_bound(
                left.parity, left.cells, right.parity, right.cells
            )
            <= max_difference
        )

    for (bucket, _, _, group_size, is_incomplete), tile in groupby(
        seats, lambda assignment: assignment[:5]
    ):
        probes, targets = [], []
        for *_, is_probe, is_target, node, component, size, parity in tile:
            member = _BucketMember(
                node, component, size, int.from_bytes(parity, "little"), 8 * len(parity)
            )
            probes += [member] * is_probe
            targets += [member] * is_target
        for probe in probes:
            candidates = list(
                islice(filter(partial(is_candidate_pair, probe), targets), effort + 1)
            )
            is_incomplete |= len(candidates) > effort
            for candidate in candidates[:effort]:
                yield *sorted((probe.node, candidate.node)), None, None
        if is_incomplete:
            yield None, None, bucket, group_size


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each pair as ``linked`` if its Jaccard similarity meets the threshold.

    High-degree nodes are on side ``a``, whose text is joined last to minimize shuffling.
    """
    joined = pairs
    for side, other_side in ("ba", "ab"):
        degrees = pairs.groupBy(side).agg(F.count("*").alias("group_size"))
        joined = salted_join(
            joined,
            texts.toDF(side, f"data_{side}"),
            side,
            F.col(other_side),
            sizes=degrees,
        )
    compare = partial(_compare_shingle_sets, similarity=similarity)
    return map_rows(
        joined.select("a", "b", "data_a", "data_b"),
        compare,
        "a bigint, b bigint, linked boolean",
    )


def _compare_shingle_sets(
    pairs: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    (numerator, denominator), get_cached_shingles = similarity.ratio, lru_cache(
        maxsize=1
    )(similarity.shingles)
    for a, b, data_a, data_b in pairs:
        shingles_a = get_cached_shingles(data_a)
        shingles_b = similarity.shingles(data_b)
        overlap = len(shingles_a & shingles_b)
        yield a, b, overlap * denominator >= (
            len(shingles_a) + len(shingles_b) - overlap
        ) * numerator
