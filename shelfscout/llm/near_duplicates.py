"""Cluster near-duplicate documents with an exact metric-space join on word shingle sets.

Unrelated documents are all at Jaccard distance 1 from each other, so pivots cannot separate them.
The Voronoi join therefore starts from regions of documents that share one of their rarest shingles.
Three steps reduce the input beforehand without losing any matches:

1. Deduplicate documents with identical shingle sets.
2. Prune a set if too many of its lowest-hash shingles are unique to it.
3. Collapse sets that differ only in unique shingles into one point, since they are equidistant from
   every other set. This reduces a template with a million serial numbers to a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.columns import utf8_bytes
from shelfscout.llm.kernels.hashing import (
    LOWER_CASE,
    to_list_array,
    shingle_sets,
    split_batches,
)
from shelfscout.llm.shingles import as_fraction, with_shingles
from shelfscout.llm.staging import Workspace, stage, workspace
from shelfscout.llm.voronoi import MEMBER_COLUMNS, RegionLimits, find_linked_points
from shelfscout.operators.components import find_component_roots
from shelfscout.operators.ordering import first_per_group


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and shingle size used to match near duplicates."""

    threshold: float = 0.8
    shingle_words: int = 5


def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each row with a non-null ID.

    Words are compared after ASCII lowercasing, and a text shorter than the shingle size forms one
    shingle. Two rows are linked if their Jaccard similarity is at or above the threshold.
    ``component_id`` is the smallest ID in the connected component, and ``n_links`` is the row's
    number of direct links. Null texts and texts with no words have no links. Duplicate rows count
    as copies of each other, other columns are ignored, and empty input produces an empty result.
    """
    threshold = as_fraction(similarity.threshold)
    shingle_size = similarity.shingle_words
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        utf8_bytes("text").alias("text"),
    )
    with workspace(documents.sparkSession) as work:
        sketches = work.stage(_build_sketches(texts, threshold, shingle_size)).frame
        distinct_sets = work.stage(_deduplicate_sets(sketches)).frame
        candidates = work.stage(_filter_candidate_sets(distinct_sets))
        candidate_texts = texts.join(
            candidates.join_side, ["doc_id", "version"]
        ).dropDuplicates(["set_id"])
        full_sets = with_shingles(
            candidate_texts.select("set_id", "text"), LOWER_CASE, shingle_size
        )
        cores = work.stage(
            _extract_shared_shingles(
                work.stage(full_sets).frame, candidates.frame, threshold, work
            )
        ).frame
        points = work.stage(_group_into_points(cores)).frame
        regions = _assign_initial_regions(points, threshold, work)
        links = work.stage(find_linked_points(regions, threshold, limits, work)).frame
        components = _find_linked_components(points, links, threshold, work)
        clusters = work.stage(
            _assign_duplicate_classes(distinct_sets, cores, components)
        )
        return stage(
            sketches.join(clusters.join_side, "digest", "left").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
            )
        ).frame


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original row with the smallest ID in each :func:`near_duplicate_classes` cluster.

    Rows with a null ID are dropped. Ties on the smallest ID are broken by text order.
    """
    # Collect only IDs with rows to drop, so this side of the join scales with the duplicate count.
    duplicate_ids = stage(
        near_duplicate_classes(documents, similarity)
        .groupBy("doc_id")
        .agg(
            F.expr("any(doc_id = component_id) AS leads"),
            F.expr("count(*) > 1 AS shared"),
        )
        .filter("shared OR NOT leads")
        .drop("shared"),
        leaders=F.count_if("leads"),
    )
    keyed_rows = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    joined = keyed_rows.join(duplicate_ids.join_side, "doc_id", "left")
    deduplicated = joined.filter("leads IS NULL")
    if duplicate_ids.totals["leaders"]:
        deduplicated = deduplicated.unionByName(
            first_per_group(joined.filter("leads"), ["doc_id"], ["row.text"])
        )
    return deduplicated.select("row.*")


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of ``size`` must share with any match."""
    return F.expr(f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1")


def _build_sketches(
    texts: DataFrame, threshold: Fraction, shingle_size: int
) -> DataFrame:
    """Summarize each row's shingle set as a size, a digest and a ``sketch`` of its lowest hashes.

    If at most s of a set's shingles can be missing from a match, the k lowest shared shingles are
    among its s + k lowest. All but at most ``spare`` shingles in its sketch must therefore also
    appear in the matching set's sketch.
    """

    def compute_margin(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes // 24 + 4, sizes)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in split_batches(batches):
            sets = shingle_sets(batch_texts, LOWER_CASE, shingle_size)
            sizes = np.array([len(shingles) for shingles in sets])
            min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
            lengths = sizes - min_overlaps + compute_margin(sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "size": sizes,
                    "digest": [
                        hashlib.blake2b(s, digest_size=16).digest() for s in sets
                    ],
                    "sketch": to_list_array(
                        [s[:n] for s, n in zip(sets, lengths, strict=True)]
                    ),
                    "spare": np.minimum(lengths, sizes) - compute_margin(min_overlaps),
                }
            )

    schema = "doc_id long, version long, size long, digest binary, sketch array<long>, spare long"
    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its first document and copy count."""
    return (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "version")).alias("first"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "sketch", "spare")),
        )
        .select("*", "first.*", F.monotonically_increasing_id().alias("set_id"))
        .drop("first")
    )


def _filter_candidate_sets(distinct_sets: DataFrame) -> DataFrame:
    """Keep sets whose sketch has at most ``spare`` shingles that appear in no other sketch."""
    singleton_counts = (
        distinct_sets.select("set_id", F.explode("sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter("holders = 1")
        .groupBy("set_id")
        .count()
    )
    return (
        distinct_sets.join(singleton_counts.hint("merge"), "set_id", "left")
        .filter("coalesce(count, 0) <= spare")
        .select("set_id", "doc_id", "version", "size", "copies")
    )


def _extract_shared_shingles(
    full_sets: DataFrame, candidates: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Return sets that can still match, with their shared shingles in ``core``, rarest first."""
    postings = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles = work.stage(
        postings.groupBy("shingle").count().filter("count > 1")
    ).frame
    shape_hashes = (F.xxhash64(F.lit(salt), "size", "core") for salt in (1, 2))
    return (
        postings.join(shared_shingles.hint("merge"), "shingle")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "core"
            )
        )
        .join(candidates.hint("merge"), "set_id")
        .filter(F.size("core") >= _min_overlap(threshold))
        .select(
            "set_id",
            "doc_id",
            "size",
            "copies",
            "core",
            F.struct(*shape_hashes).alias("shape"),
        )
    )


def _group_into_points(cores: DataFrame) -> DataFrame:
    return cores.groupBy("shape").agg(
        F.min("set_id").alias("point"),
        F.min("doc_id").alias("first"),
        F.sum("copies").alias("weight"),
        *(F.first(name).alias(name) for name in ("size", "core")),
    )


def _assign_initial_regions(
    points: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Assign points to their initial regions using prefix filtering.

    A point joins the region of every shingle that could be the rarest one it shares with a match.
    Regions are keyed by the smallest point ID containing the shingle, so a group of near duplicates
    forms one region instead of one per shingle. ``marks`` lists the point's preceding regions.
    """
    prefix_length = (F.size("core") - _min_overlap(threshold) + 1).cast("int")
    prefix_shingles = points.select(
        "point", F.explode(F.slice("core", F.lit(1), prefix_length)).alias("shingle")
    )
    shingle_regions = prefix_shingles.groupBy("shingle").agg(
        F.min("point").alias("owner"), F.count("*").alias("n")
    )
    return (
        prefix_shingles.join(
            work.stage(shingle_regions.filter("n > 1")).frame.hint("merge"), "shingle"
        )
        .groupBy("point")
        .agg(F.sort_array(F.collect_set("owner")).alias("regions"))
        .join(points.hint("merge"), "point")
        .select("*", F.posexplode("regions").alias("earlier", "region"))
        .select(
            "region",
            F.slice("regions", F.lit(1), "earlier").alias("marks"),
            *MEMBER_COLUMNS,
        )
    )


def _find_linked_components(
    points: DataFrame, links: DataFrame, threshold: Fraction, work: Workspace
) -> DataFrame:
    """Return (shape, component_id, outer, inner) for points whose sets match any other set.

    ``outer`` is the total weight of the linked points. ``inner`` is the point's own weight if its
    sets match each other, and null otherwise.
    """
    roots = find_component_roots(links.select("point", "root")).toDF("point", "root")
    neighbor_weights = links.groupBy("point").agg(F.sum("links").alias("outer"))
    overlap = F.size("core").cast("long")
    meets_threshold = threshold.denominator * overlap >= threshold.numerator * (
        2 * F.col("size") - overlap
    )
    labeled_points = work.stage(
        points.select(
            "shape",
            "point",
            "first",
            F.when(meets_threshold, F.col("weight")).alias("inner"),
        )
        .join(neighbor_weights.hint("merge"), "point", "left")
        .filter(F.isnotnull("inner") | F.isnotnull("outer"))
        .join(roots.hint("merge"), "point", "left")
        .withColumn("root", F.coalesce("root", "point"))
    ).frame
    component_ids = work.stage(
        labeled_points.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    return labeled_points.join(component_ids.join_side, "root").select(
        "shape", "component_id", "outer", "inner"
    )


def _assign_duplicate_classes(
    distinct_sets: DataFrame, cores: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (digest, component_id, n_links) for sets that have exact or near duplicates."""
    set_components = cores.select("set_id", "shape").join(
        components.hint("merge"), "shape"
    )
    return (
        distinct_sets.join(set_components.hint("merge"), "set_id", "left")
        .select(
            "digest",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("outer", F.lit(0)) + F.coalesce("inner", "copies") - 1).alias(
                "n_links"
            ),
        )
        .filter("n_links > 0")
    )
