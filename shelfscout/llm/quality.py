"""Document quality filtering based on compression ratio bands.

The compression ratio of prose decreases slowly with length. Text far below the expected band is
repetitive, and text above it is encoded data or noise. Fixed-size chunks are checked too, since a
repetitive half and a random half can average out to a normal ratio. Documents are never shuffled.
The band depends on the vocabulary, so its lower bounds are fitted to each corpus's clean documents.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.kernels.ragged import parent_indices
from shelfscout.llm.columns import utf8_bytes
from shelfscout.llm.kernels.hashing import (
    PRESERVE_CASE,
    mix_hash,
    split_batches,
    window_hashes,
    word_hashes,
)
from shelfscout.llm.staging import workspace
from shelfscout.sources.scratch import MeasuredFrame

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompressionBand:
    """Allowed range of compressed-to-raw size ratios for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    lowest: float
    highest: float


# Short prose barely compresses, so it has no upper bound. Base64 stays at 0.75 at any length.
# These lower bounds are safe for any vocabulary, so they only catch heavy repetition until fitted.
PROSE_BANDS = (
    CompressionBand(0, 0.42, 1.00),
    CompressionBand(256, 0.36, 0.90),
    CompressionBand(512, 0.31, 0.80),
    CompressionBand(1024, 0.26, 0.74),
    CompressionBand(4096, 0.21, 0.68),
    CompressionBand(16384, 0.17, 0.63),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. Chunks use the band for the chunk size."""

    bands: Sequence[CompressionBand] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "reason", "ratio", "n_chunks", "n_odd_chunks")

# Minimum number of clean documents required to fit the bounds.
MIN_CLEAN_DOCUMENTS = 50
# A fitted lower bound is this many mean absolute deviations below the expected ratio. It is lowered
# further if more than this fraction of the clean documents would fall below it.
_DEVIATIONS, _STRAY_SHARE = 4.25, 0.001
# Decay factor of the lower bound per doubling of length, where clean samples are too sparse.
_DECAY = 0.95
# Fitted bands are log-spaced: eight per doubling up to 64 KB, then one per doubling.
_FITTED_EDGES = tuple(
    round(2 ** (step / 8)) for step in (*range(56, 128), *range(128, 249, 8))
)

_METRICS_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in COUNT_COLUMNS)},"
    " n_bytes bigint, compressed bigint, chunks array<bigint>"
)
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``VERDICT_COLUMNS``, replacing any columns with the same names.

    ``base_failed`` flags too few words or too many words in repeated windows. ``reason`` names the
    first failed rule and is null for ``kept`` rows. Only ``text`` is read, always in full, and rows
    are evaluated independently, so duplicates get the same verdict. Null and empty texts have zero
    counts and a null ratio, and fail as too short.
    """
    metrics = F.col("ratio")
    chunk_ratios = F.transform(metrics["chunks"], lambda size: size / rules.chunk_bytes)
    min_ratio, max_ratio = _ratio_bounds(rules.bands, metrics["n_bytes"])
    min_chunk_ratio, max_chunk_ratio = _ratio_bounds(
        rules.bands, F.lit(rules.chunk_bytes)
    )
    n_repetitive = F.size(
        F.filter(chunk_ratios, lambda ratio: ratio < min_chunk_ratio)
    ).cast("long")
    n_noisy = F.size(
        F.filter(chunk_ratios, lambda ratio: ratio > max_chunk_ratio)
    ).cast("long")
    n_chunks = F.size(metrics["chunks"]).cast("long")
    fails_chunk_check = (
        100 * (n_repetitive + n_noisy) > rules.max_odd_chunk_percent * n_chunks
    )
    ratio = F.try_divide(metrics["compressed"], metrics["n_bytes"])
    too_short = metrics["n_words"] < rules.min_words
    too_many_repeats = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < min_ratio, "repetitive")
        .when(ratio > max_ratio, "incompressible")
        .when(fails_chunk_check & (n_repetitive >= n_noisy), "repetitive_chunks")
        .when(fails_chunk_check, "incompressible_chunks")
    )
    # Store the metrics under an output column's name to avoid overwriting any other input column.
    return documents.withColumn(
        "ratio", _quality_metrics(utf8_bytes("text"), rules)
    ).withColumns(
        {name: metrics[name] for name in COUNT_COLUMNS}
        | {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
        | {"ratio": ratio, "n_chunks": n_chunks, "n_odd_chunks": n_repetitive + n_noisy}
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, unchanged."""
    packed_df = documents.select("text", F.struct("*").alias("row"))
    return judge_quality(packed_df, rules).filter("kept").select("row.*")


def fit_rules(
    documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return ``rules`` with each lower bound raised to just below the ratios of clean documents.

    A document is clean if all of its non-null ``labels`` (doc_id, quality) are 1. The fit uses
    every clean document that passes ``rules``, deduplicated by text, and collects only aggregates.
    With fewer than ``MIN_CLEAN_DOCUMENTS``, log a warning and return ``rules`` unchanged.
    """
    min_quality_df = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    with workspace(documents.sparkSession) as ws:
        clean_ids = ws.stage(min_quality_df.filter("quality = 1").select("doc_id"))
        samples = ws.stage(
            _measure_clean_documents(documents, clean_ids, rules),
            shortest=F.min("size"),
        )
        if samples.rows < MIN_CLEAN_DOCUMENTS:
            LOG.warning(
                "%d clean documents are too few to fit the quality floors", samples.rows
            )
            return rules
        return replace(rules, bands=_fit_bands(samples, rules.bands))


def _measure_clean_documents(
    documents: DataFrame, clean_ids: MeasuredFrame, rules: QualityRules
) -> DataFrame:
    """Return (size, ratio) for each distinct text that matches ``clean_ids`` and passes ``rules``.

    If there are too many IDs to broadcast, compute metrics before the join to avoid shuffling text.
    """

    def filter_by_ids(df: DataFrame) -> DataFrame:
        return df.join(clean_ids.join_side, "doc_id", "semi")

    def compute_metrics(df: DataFrame) -> DataFrame:
        valid_df = judge_quality(df, rules).filter("kept")
        return valid_df.selectExpr(
            "doc_id", "xxhash64(text) hash", "octet_length(text) size", "ratio"
        )

    texts_df = documents.select("doc_id", "text")
    clean_df = (
        compute_metrics(filter_by_ids(texts_df))
        if clean_ids.fits_broadcast
        else filter_by_ids(compute_metrics(texts_df))
    )
    return clean_df.drop("doc_id").distinct().drop("hash")


def _fit_bands(
    samples: MeasuredFrame, bands: Sequence[CompressionBand]
) -> tuple[CompressionBand, ...]:
    """Split the bands into narrower ones, each with the lower bound for its maximum length."""
    sorted_bands = sorted(bands, key=lambda band: band.from_bytes)
    starts = sorted({*_FITTED_EDGES, *(band.from_bytes for band in sorted_bands)})
    lower_bounds = _fit_lower_bounds(
        samples, np.array([*starts[1:], 2 * starts[-1]], float)
    )
    fitted_bands = []
    for start, lower_bound in zip(starts, lower_bounds.tolist(), strict=True):
        if candidates := [band for band in sorted_bands if band.from_bytes <= start]:
            fitted_bands.append(
                CompressionBand(
                    start,
                    max(lower_bound, candidates[-1].lowest),
                    candidates[-1].highest,
                )
            )
    return tuple(fitted_bands)


def _fit_lower_bounds(samples: MeasuredFrame, lengths: np.ndarray) -> np.ndarray:
    """Compute the lower bound per length from smooth fits of the expected ratio and its deviation.

    Lengths below the shortest sample get no bound. Beyond the tenth-longest sample, the bound
    decays faster than the ratio of prose does, so that very long documents are not rejected.
    """
    features = [F.lit(1.0), F.log("size"), F.pow("size", -0.5)]
    coefs = _fit_expected_ratio(samples.frame, features)
    expected_ratio = sum(
        feature * coef for feature, coef in zip(features, coefs.tolist(), strict=True)
    )
    residual = expected_ratio - F.col("ratio")
    knots = _deviation_by_size(samples, residual)
    margin = _estimate_margin(
        samples, residual / F.greatest(_interpolate(knots, F.log("size")), F.lit(1e-3))
    )
    longest_samples = samples.frame.orderBy(F.desc("size")).take(10)
    clipped_lengths = np.minimum(lengths, longest_samples[-1]["size"])
    deviations = np.maximum(
        np.interp(np.log(clipped_lengths), *zip(*knots, strict=True)), 1e-3
    )
    lower_bounds = (
        coefs[0]
        + coefs[1] * np.log(clipped_lengths)
        + coefs[2] * clipped_lengths**-0.5
        - margin * deviations
    )
    lower_bounds *= _DECAY ** np.log2(lengths / clipped_lengths)
    return np.where(lengths > samples.totals["shortest"], lower_bounds, 0.0)


def _fit_expected_ratio(
    samples_df: DataFrame, features: Sequence[Column]
) -> np.ndarray:
    """Fit coefficients by weighted least squares. Short texts are noisier, so get less weight."""
    weight = F.least("size", F.lit(4096))
    sums = (
        _deterministic_sum(weight * feature * other)
        for feature in features
        for other in (*features, F.col("ratio"))
    )
    normal_equations = np.array(samples_df.agg(*sums).first()).reshape(
        len(features), -1
    )
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0]


def _deviation_by_size(
    samples: MeasuredFrame, residual: Column
) -> list[tuple[float, float]]:
    """Return (mean log size, mean absolute deviation) for up to ten quantile bins of size."""
    n_bins = min(samples.rows // 25, 10)
    rows_per_bin, remainder = divmod(samples.rows, n_bins)
    quantiles = [
        (n * rows_per_bin + min(n, remainder) - 0.5) / (samples.rows - 1)
        for n in range(1, n_bins)
    ]
    bin_edges = samples.frame.agg(F.percentile("size", quantiles)).first()[0]
    bin_id = sum((F.col("size") > edge).cast("int") for edge in bin_edges)
    means = (
        _deterministic_sum(value) / F.count("*")
        for value in (F.log("size"), F.abs(residual))
    )
    return sorted(
        tuple(row[1:]) for row in samples.frame.groupBy(bin_id).agg(*means).collect()
    )


def _estimate_margin(samples: MeasuredFrame, scaled_residual: Column) -> float:
    """Estimate the gap between expected ratio and lower bound, in mean absolute deviations."""
    tail_size = samples.rows - math.ceil((samples.rows - 1) * (1 - _STRAY_SHARE))
    outliers_df = samples.frame.select(scaled_residual.alias("far")).filter(
        F.col("far") > _DEVIATIONS
    )
    n_outliers, cutoff = (
        outliers_df.orderBy(F.desc("far"))
        .limit(tail_size)
        .agg(F.count("*"), F.min("far"))
        .first()
    )
    return cutoff if n_outliers == tail_size else _DEVIATIONS


def _interpolate(knots: Sequence[tuple[float, float]], x: Column) -> Column:
    """Interpolate linearly between (x, y) knots sorted by x, clamping outside their range."""
    y = F.when(x <= knots[0][0], knots[0][1])
    for (x0, y0), (x1, y1) in pairwise(knots):
        y = y.when(x <= x1, y0 + (x - x0) * (y1 - y0) / (x1 - x0))
    return y.otherwise(knots[-1][1])


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 18)")).cast("double")


def _ratio_bounds(
    bands: Sequence[CompressionBand], n_bytes: Column
) -> tuple[Column, Column]:
    """Return the minimum and maximum ratio for a length, or nulls below the first band."""
    min_ratio = max_ratio = F.when(n_bytes.isNull(), F.lit(None).cast("double"))
    for band in reversed(sorted(bands, key=lambda band: band.from_bytes)):
        min_ratio = min_ratio.when(n_bytes >= band.from_bytes, band.lowest)
        max_ratio = max_ratio.when(n_bytes >= band.from_bytes, band.highest)
    return min_ratio, max_ratio


def _quality_metrics(text: Column, rules: QualityRules) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def measure_texts(column: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        batches = split_batches([pa.record_batch({"text": column})])
        return pa.concat_arrays(
            [_compute_batch_metrics(texts, rules, compressor) for _, texts in batches]
        )

    # Prevent filters on the verdict from being pushed down, which would evaluate the UDF again.
    return measure_texts.asNondeterministic()(text)


def _compute_batch_metrics(
    texts: list[bytes], rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> pa.StructArray:
    frame_overhead = len(compressor.compress(b""))
    chunk_bytes = rules.chunk_bytes

    def compressed_size(text: bytes) -> int:
        return len(compressor.compress(text)) - frame_overhead

    def compressed_chunk_sizes(text: bytes) -> list[int]:
        """Return each chunk's compressed size. The last chunk overlaps to keep lengths equal."""
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [compressed_size(text[start : start + chunk_bytes]) for start in starts]

    hashed_words, word_counts = word_hashes(texts, PRESERVE_CASE)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return pa.record_batch(
        {
            "n_words": word_counts,
            "word_chars": [
                len(text.translate(None, _NON_WORD_BYTES)) for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
            "n_repeat_words": _count_repeated_words(
                hashed_words, word_counts, rules.repeat_window
            ),
            "n_bytes": [len(text) for text in texts],
            "compressed": [compressed_size(text) for text in texts],
            "chunks": pa.array(
                [compressed_chunk_sizes(text) for text in texts], pa.list_(pa.int64())
            ),
        }
    ).to_struct_array()


def _count_repeated_words(
    hashed_words: np.ndarray, word_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Count, per text, the words covered by a window that occurs at least twice in that text."""
    text_indices = parent_indices(word_counts)
    hashes = window_hashes(hashed_words, window_size)
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[window_size - 1 :]
    )
    keys = mix_hash(hashes[starts], text_indices[starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        np.union1d(order[duplicate_indices], order[duplicate_indices + 1])
    ]
    covered_counts = np.minimum(
        np.diff(repeat_starts, append=len(hashed_words)), window_size
    )
    return np.bincount(
        text_indices[repeat_starts], covered_counts, len(word_counts)
    ).astype(np.int64)
