"""Mix a corpus to target shares by iterative proportional fitting, in built-in functions only.

Tokens are summed per cell, such as (source, language, topic). Raking scales the cells to one
dimension's targets after the other until they settle. The share of its tokens that a cell is left
with is the probability with which each of its documents is kept.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.columns import WORD, let, deterministic_uniform
from shelfscout.llm.staging import Workspace, stage, workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Marginal:
    """The wanted token shares along one column.

    The values in ``weights`` divide the share that they hold together in those proportions; every
    other value, null included, keeps its own. Shares are taken from token counts raised to
    ``exponent``: 1 leaves them as they are, and 0 makes them equal.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0


@dataclass(frozen=True)
class MixConfig:
    """A mix: its marginals, and the part of all tokens that it keeps."""

    marginals: Sequence[Marginal]
    token_fraction: float
    seed: int = 7
    tolerance: float = 1e-3
    max_sweeps: int = 30

    def __post_init__(self) -> None:
        if not self.marginals or not 0 < self.token_fraction <= 1:
            raise ValueError(
                "A recipe needs a marginal, and a token fraction above 0 and up to 1"
            )
        if any(
            weight < 0
            for marginal in self.marginals
            for weight in marginal.weights.values()
        ):
            raise ValueError("Weights cannot be negative")


BALANCED_MIX = MixConfig(
    (
        Marginal("source", exponent=0.7),
        Marginal("lang", {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}),
        Marginal("topic", exponent=0.95),
    ),
    token_fraction=0.6,
)

# The words that hint at each topic, in lower case.
TOPIC_WORDS = {
    "commerce": ("price", "order", "payment", "shipping"),
    "health": ("doctor", "patient", "disease", "treatment"),
    "legal": ("license", "licensed", "copyright", "rights", "court"),
    "science": ("theorem", "experiment", "hypothesis", "equation"),
    "software": ("function", "server", "password", "token", "api"),
}


def with_tokens_and_topic(
    documents: DataFrame, topics: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Every row with ``n_tokens`` and ``topic``, for corpora that bring neither.

    Tokens are the words of the whole text. The topic is the one whose words occur most often, the
    first listed in a tie, or 'general' without any, as for null and empty texts.
    """
    return documents.withColumns(_token_count_and_topic_columns(topics))


def _token_count_and_topic_columns(
    topics: Mapping[str, Sequence[str]],
) -> dict[str, Column]:
    text = F.coalesce("text", F.lit(""))
    vocabulary = "|".join(
        re.escape(word) for words in topics.values() for word in words
    )
    mentions = F.regexp_extract_all(
        F.concat(F.lit(" "), text),
        F.lit(rf"[^\w\x80-\x{{10FFFF}}](?i)({vocabulary})\b"),
        1,
    )

    def count_of(words: Sequence[str], found: Column) -> Column:
        return F.size(F.filter(found, lambda word: F.lower(word).isin(*words)))

    def best(counts: Column) -> Column:
        place = F.array_position(counts, F.array_max(counts)).cast("int")
        return F.element_at(F.lit(["general", *topics]), place)

    counts = let(
        mentions,
        lambda found: F.array(F.lit(0), *(count_of(w, found) for w in topics.values())),
    )
    return {
        "n_tokens": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "topic": let(counts, best),
    }


def calibrated_sample(
    documents: DataFrame, recipe: MixConfig = BALANCED_MIX
) -> DataFrame:
    """Every row with ``probability`` and ``sampled``, which replace any columns of those names.

    The rows need ``doc_id``, ``n_tokens`` and the marginals' columns, and are read twice. Nothing
    is drawn twice: where a target asks for more tokens than there are, all are kept and the target
    is missed. Null is a value like any other in a marginal, and null tokens count 0; a cell without
    tokens is not sampled. The draw depends on the seed and ``doc_id`` alone, so repeated rows share
    their fate, as do rows without an id. An empty table gives no rows.
    """
    added = ("probability", "sampled")
    kept = [name for name in documents.columns if name.lower() not in added]
    drawn = _compute_sampling_decisions(documents, recipe, derived={})
    return drawn.select(*(F.col("row")[name].alias(name) for name in kept), *added)


def mix_decisions(documents: DataFrame, recipe: MixConfig = BALANCED_MIX) -> DataFrame:
    """:func:`calibrated_sample` of raw documents without their texts, which are read once."""
    columns = [
        "doc_id",
        *(marginal.column for marginal in recipe.marginals),
        "n_tokens",
    ]
    return calibrated_sample(
        stage(with_tokens_and_topic(documents).select(columns)).frame, recipe
    )


def sample_mix(documents: DataFrame, recipe: MixConfig = BALANCED_MIX) -> DataFrame:
    """The rows, unchanged, that :func:`mix_decisions` samples. Rows without an id go.

    The texts are read twice, and each is decided where it lies, from the table of cells alone.
    """
    drawn = _compute_sampling_decisions(
        documents, recipe, _token_count_and_topic_columns(TOPIC_WORDS)
    )
    return drawn.filter("sampled AND row.doc_id IS NOT NULL").select("row.*")


def _compute_sampling_decisions(
    documents: DataFrame, recipe: MixConfig, derived: Mapping[str, Column]
) -> DataFrame:
    """(row, probability, sampled). ``derived`` values stand in for the columns of their names."""

    def value(name: str) -> Column:
        return derived.get(name, F.col(name))

    cell = F.array(
        *(value(own.column).cast("string") for own in recipe.marginals)
    ).alias("cell")
    counted = documents.select(cell, value("n_tokens").alias("tokens"))
    cells = (
        counted.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    with workspace(documents.sparkSession) as work:
        fitted = stage(_rake(cells, recipe, work).select("cell", "probability"))
    probability = F.coalesce("probability", F.lit(0.0))
    rows = documents.select(cell, F.struct("*").alias("row"))
    return rows.join(fitted.join_side, "cell", "left").select(
        "row",
        probability.alias("probability"),
        (deterministic_uniform(recipe.seed, "row.doc_id") < probability).alias(
            "sampled"
        ),
    )


def _rake(cells: DataFrame, recipe: MixConfig, work: Workspace) -> DataFrame:
    """The cells with their ``probability``, swept until hardly any tokens move."""
    kept = F.col("tokens") * F.col("probability")
    state = work.stage(
        cells.withColumn("probability", F.lit(float(recipe.token_fraction))),
        budget=F.sum(kept),
    )
    if not state.rows:
        return state.frame
    budget = state.totals["budget"]
    targets = [
        _compute_token_targets(state.frame, axis, marginal, budget, work)
        for axis, marginal in enumerate(recipe.marginals)
    ]
    # No table of factors is larger than that of the cells.
    strategy = "broadcast" if state.fits_broadcast else "merge"
    for _ in range(recipe.max_sweeps):
        cells = state.frame.withColumn("before", kept)
        for axis, wanted in enumerate(targets):
            cells = cells.withColumn("value", _marginal_join_key(axis))
            reached = cells.groupBy("value").agg(F.sum(kept).alias("reached"))
            factors = reached.join(wanted.hint(strategy), "value").select(
                "value", F.expr("coalesce(try_divide(target, reached), 0) AS factor")
            )
            cells = cells.join(factors.hint(strategy), "value").select(
                "cell",
                "tokens",
                "before",
                F.expr("least(probability * factor, 1) AS probability"),
            )
        state = work.stage(cells, moved=F.sum(F.abs(kept - F.col("before"))))
        if state.totals["moved"] <= recipe.tolerance * budget:
            break
    else:
        log.warning("The mix has not settled after %d sweeps", recipe.max_sweeps)
    return state.frame


def _marginal_join_key(axis: int) -> Column:
    """A cell's value along one marginal, in a list so that null joins with null."""
    return F.slice("cell", axis + 1, 1)


def _compute_token_targets(
    cells: DataFrame, axis: int, marginal: Marginal, budget: float, work: Workspace
) -> DataFrame:
    """(value, target): the tokens that the mix should hold of each value."""
    weight = F.lit(None).cast("double")
    if marginal.weights:
        names = list(marginal.weights)
        weights = [float(w) for w in marginal.weights.values()]
        weight = F.map_from_arrays(F.lit(names), F.lit(weights))[F.col("value")[0]]
    values = work.stage(
        cells.groupBy(_marginal_join_key(axis).alias("value"))
        .agg(F.pow(F.sum("tokens"), marginal.exponent).alias("mass"))
        .withColumn("weight", weight),
        mass=F.sum("mass"),
        unnamed_mass=F.expr("coalesce(sum(if(weight IS NULL, mass, 0)), 0)"),
        weight=F.expr("coalesce(sum(weight), 0)"),
    )
    mass, unnamed, weights = (
        values.totals[name] for name in ("mass", "unnamed_mass", "weight")
    )
    # If every named value has the weight 0, the others take over their share.
    per_weight, whole = (
        ((mass - unnamed) / weights, mass) if weights else (0.0, unnamed or 1.0)
    )
    share = F.coalesce(F.col("weight") * per_weight, "mass") / whole
    return values.frame.select("value", (budget * share).alias("target"))
