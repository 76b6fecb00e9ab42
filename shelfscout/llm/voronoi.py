"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

Each region samples pivots and assigns every member to the cell of its nearest pivot (its home
cell). If two members are within distance e of each other, then by the triangle inequality each is
at most 2e farther from the other's pivot than from its own. Replicating a member to every cell
within that window that has a lower index than its home cell therefore puts each similar pair in a
common cell. Cells are partitioned recursively until they are small enough to join in one task.

Replicas are tagged with a mark identifying the cell they were copied to. Two members that share a
mark are compared in another region, so every link is counted once.

Pivots cannot split a large cluster of near-duplicates. However, its members lie close to a centre
made of their majority shingles, and any two within e/2 of that centre are within e of each other.
Their links can therefore be counted without pairwise comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.columns import let
from shelfscout.llm.kernels.regions import self_join_region
from shelfscout.llm.staging import Workspace
from shelfscout.operators.ordering import collect_ordered, top_k
from shelfscout.sources.scratch import MeasuredFrame

# A set has ``size`` elements, of which only those in ``core`` can appear in any other set.
MEMBER_COLUMNS = ("point", "size", "weight", "core")
# Tolerance so that floating-point error cannot exclude a member from a replication window.
_EPSILON = 1e-9


@dataclass(frozen=True)
class RegionLimits:
    """Tuning limits for region splitting. None of them affects the result.

    A split is accepted only if its cells contain at most ``max_pairs_left`` of the region's pairs.
    Otherwise, members that the triangle inequality cannot resolve are divided into blocks
    (``strips``) and compared two strips per task.
    """

    leaf_members: int = 32
    pivots: int = 8
    max_pairs_left: float = 0.7
    strip_members: int = 512
    strip_elements: int = 1 << 20


def find_linked_points(
    members: DataFrame, threshold: Fraction, limits: RegionLimits, workspace: Workspace
) -> DataFrame:
    """Self-join the rows (region, marks, ``MEMBER_COLUMNS``) within each region.

    Returns rows (point, root, links). A point's ``links`` sum to the total weight of its neighbours,
    and the (point, root) edges have the same connected components as the full similarity graph.
    """
    leaves, unsplit = [], []
    members = workspace.stage(members).frame
    while (oversized := _find_oversized_regions(members, limits, workspace)).rows:
        leaves.append(members.join(oversized.join_side, "region", "left_anti"))
        assigned = workspace.stage(
            _with_cells(members.join(oversized.join_side, "region"), threshold)
        )
        splits = workspace.stage(
            assigned.frame.select(
                "region", "members", "strips", F.explode("cells").alias("cell")
            )
            .groupBy("region", "members", "strips", "cell")
            .count()
            .groupBy("region", "strips")
            .agg(
                (
                    F.sum(F.expr("pow(count / members, 2)")) <= limits.max_pairs_left
                ).alias("pays")
            ),
            dense=F.expr("count_if(NOT pays AND strips > 1)"),
        )
        evaluated = assigned.frame.join(splits.join_side, ["region", "strips"])
        leaves.append(
            evaluated.filter("NOT pays AND strips = 1").select(*members.columns)
        )
        if splits.totals["dense"]:
            unsplit.append(evaluated.filter("NOT pays AND strips > 1"))
        members = _cells(evaluated.filter("pays"))

    def join_region(region: pa.Table) -> pa.Table:
        return self_join_region(threshold, region)

    inferred_links = []
    if unsplit:
        dense = _with_resolved_members(
            reduce(DataFrame.unionByName, unsplit), threshold, workspace
        )
        leaves.append(_strip_pairs(dense))
        inferred_links.append(
            dense.filter("links > 0").select("point", "root", "links")
        )
    regions = reduce(DataFrame.unionByName, leaves, members).groupBy("region")
    pairwise_links = regions.applyInArrow(
        join_region, "point bigint, root bigint, links bigint"
    )
    return reduce(DataFrame.union, inferred_links, pairwise_links)


def _find_oversized_regions(
    members: DataFrame, limits: RegionLimits, workspace: Workspace
) -> MeasuredFrame:
    """Return (region, members, strips, pivots) for regions that are too large to be leaves."""
    num_strips = F.greatest(
        F.ceil(F.count("*") / limits.strip_members),
        F.ceil(F.sum("size") / limits.strip_elements),
    )
    region_sizes = workspace.stage(
        members.groupBy("region")
        .agg(
            F.count("*").alias("members"),
            F.least(num_strips, F.count("*")).alias("strips"),
        )
        .filter((F.col("members") > limits.leaf_members) | (F.col("strips") > 1))
    )
    if not region_sizes.rows:
        return region_sizes
    oversized = members.join(region_sizes.join_side, "region")
    sampled = top_k(
        oversized, ["region"], [F.xxhash64("region", "point"), "point"], limits.pivots
    )
    pivots = collect_ordered(F.struct("size", "core")).alias("pivots")
    return workspace.stage(sampled.groupBy("region", "members", "strips").agg(pivots))


def _with_cells(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``cells``: the indices of the cells a member is replicated to, then its home cell."""

    def jaccard_distance(pivot: Column) -> Column:
        overlap = F.size(F.array_intersect("core", pivot["core"]))
        return let(
            overlap,
            lambda common: 1 - common / (F.col("size") + pivot["size"] - common),
        )

    def assign_cells(distances: Column) -> Column:
        min_distance = F.array_min(distances)
        max_distance = min_distance + float(2 * (1 - threshold)) + _EPSILON
        candidate_cells = F.sequence(
            F.lit(0), F.array_position(distances, min_distance).cast("int") - 1
        )
        return F.filter(candidate_cells, lambda cell: distances[cell] <= max_distance)

    return members.withColumn(
        "cells", let(F.transform("pivots", jaccard_distance), assign_cells)
    ).drop("pivots")


def _cells(placed: DataFrame) -> DataFrame:
    cell_id = F.xxhash64("region", "cell")
    is_replica = F.col("cell") != F.element_at("cells", -1)
    return _reassign_region(
        placed.withColumn("cell", F.explode("cells")),
        cell_id,
        F.when(is_replica, cell_id),
    )


def _with_resolved_members(
    members: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Flag a group of ``n_settled`` members per region that need not be compared with each other.

    The larger of two groups is used: members with the most frequent mark, which are compared in
    another region, or central members that have this mark or no marks. The latter are all similar
    to each other, so their ``links`` and ``root`` are assigned directly.
    """

    def count_elements(array_column: str) -> DataFrame:
        exploded = members.select(
            "region", "members", F.explode(array_column).alias("element")
        )
        return exploded.groupBy("region", "members", "element").count()

    majority = count_elements("core").filter("2 * count > members").groupBy("region")
    top_marks = (
        count_elements("marks")
        .groupBy("region")
        .agg(F.max_by("element", "count").alias("mark"))
    )
    centres = workspace.stage(
        majority.agg(F.collect_list("element").alias("centre")).join(
            top_marks, "region", "full"
        )
    )
    min_similarity = (1 + threshold) / 2
    overlap = F.size(F.array_intersect("core", "centre")).cast("long")
    size_sum = F.col("size") + F.size("centre")
    is_close = (
        min_similarity.denominator + min_similarity.numerator
    ) * overlap >= min_similarity.numerator * size_sum
    is_marked = F.array_contains("marks", F.col("mark")).eqNullSafe(True)
    is_central = is_close.eqNullSafe(True) & (is_marked | (F.size("marks") == 0))
    flagged = workspace.stage(
        members.join(centres.join_side, "region", "left")
        .withColumns({"marked": is_marked, "central": is_central})
        .drop("centre")
    ).frame
    region_stats = flagged.groupBy("region").agg(
        F.expr("count_if(central) > count_if(marked) AS by_centre"),
        F.expr("greatest(count_if(central), count_if(marked)) AS n_settled"),
        F.expr("sum(weight) FILTER (WHERE central) AS central_weight"),
        F.expr("sum(weight) FILTER (WHERE central AND NOT marked) AS unmarked_weight"),
        F.expr("min(point) FILTER (WHERE central AND NOT marked) AS root"),
    )
    neighbour_weight = "if(marked, unmarked_weight, central_weight - weight)"
    return flagged.join(workspace.stage(region_stats).join_side, "region").selectExpr(
        "*",
        "if(by_centre, central, marked) AS settled",
        f"if(by_centre AND central, {neighbour_weight}, 0) AS links",
    )


def _strip_pairs(members: DataFrame) -> DataFrame:
    """Pair each strip of unresolved members with every strip, skipping pairs of resolved strips."""
    n_unresolved = F.expr("ceil(strips * (1 - n_settled / members))")
    n_resolved = F.expr("ceil(strips * (n_settled / members))")
    point_hash = F.xxhash64("point")
    is_resolved = F.col("settled")
    other_strip = F.col("other")
    strip = F.when(
        is_resolved, n_unresolved + F.pmod(point_hash, n_resolved)
    ).otherwise(F.pmod(point_hash, n_unresolved))
    other_strips = F.sequence(
        F.lit(0),
        F.when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved) - 1,
    )
    paired = members.filter(n_unresolved > 0).withColumn(
        "other", F.explode(other_strips)
    )
    pair_id = F.xxhash64(
        "region", F.least(strip, other_strip), F.greatest(strip, other_strip)
    )
    return _reassign_region(
        paired, pair_id, F.when(strip != other_strip, F.xxhash64(pair_id, strip))
    )


def _reassign_region(members: DataFrame, region: Column, mark: Column) -> DataFrame:
    marks = F.concat("marks", F.array_compact(F.array(mark)))
    return members.select(region.alias("region"), marks.alias("marks"), *MEMBER_COLUMNS)
