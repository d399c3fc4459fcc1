"""Quality filtering using count-based heuristics followed by per-language perplexity bands."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.arrays import Words, from_binary_array, lengths_to_offsets, find_runs
from hourcast.llm.batches import arrow_schema, map_batches
from hourcast.llm.distributed import join_salted, stash, materialize_lookup
from hourcast.llm.documents import (
    DOCUMENT_KEY,
    WORD,
    null_safe_key,
    join_results_by_key,
    select_keyed_text,
)
from hourcast.llm.language_model import (
    LanguageModel,
    train_bigram_model,
    compute_perplexities,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ("perplexity", "word_perplexity", "n_words")

# The median, and the quantile that lies one standard deviation above it in a normal distribution.
# Duplicates cluster below the median, so the spread is estimated from the upper side only.
_QUANTILES = (0.5, 0.8413)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A language's band extends `band_width` times the spread from its median log-perplexity, and at
    least a factor of `min_band_ratio`. It widens for texts shorter than the median, whose scores
    are noisier, and for languages with too few texts to estimate the spread reliably. The median
    and spread are computed on the language's inliers, which must be the majority of its texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    band_width: float = 3.0
    min_band_ratio: float = 2.0


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return each row's `compute_text_counts` columns, `base_failed`, perplexities, bands and `kept`.

    Texts that are null, empty, too short or too repetitive fail the base checks. The rest are
    rejected if their `perplexity` is above `upper_band`, or their `word_perplexity` is outside
    `word_lower_band` and `word_upper_band`. Only the latter has a lower bound, because a good text
    with many duplicates has a very low `perplexity`, and duplicates are left to deduplication.

    Bands are computed from all distinct texts of the same `lang` that pass the base checks, with
    null treated as its own language. The model is trained on `docs` unless one from another corpus
    is given, in which case only the base checks apply to languages it does not cover.
    """
    scores = compute_perplexities(
        docs, model or train_bigram_model(docs), counted=model is None
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = join_results_by_key(
        compute_text_counts(docs), stash(scores, "perplexities"), "language"
    )
    scored = scored.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )
    scored = stash(scored, "scored")

    lower, upper = _band_bounds("word_perplexity", rules)
    bands = {
        "upper_band": _band_bounds("perplexity", rules)[1],
        "word_lower_band": lower,
        "word_upper_band": upper,
    }
    within_bands = """perplexity <= upper_band
        AND word_perplexity BETWEEN word_lower_band AND word_upper_band"""
    return (
        join_salted(
            scored, _compute_language_stats(scored, rules), "language", DOCUMENT_KEY
        )
        .withColumns(bands)
        .withColumn(
            "kept", F.expr(f"NOT base_failed AND ({within_bands}) IS NOT FALSE")
        )
        .drop("norms", "n_texts")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, unchanged."""
    rejected = (
        assess_quality(docs, rules)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY, "language", "kept")
    )
    keyed_docs = select_keyed_text(
        docs, null_safe_key("lang").alias("language"), F.struct("*").alias("row")
    )
    annotated = join_results_by_key(
        keyed_docs, materialize_lookup(rejected.distinct(), "rejected"), "language"
    )
    return annotated.filter("kept IS NULL").select("row.*")


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each row's key and `language`, with `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an earlier line) and
    `n_repeat_words` (words covered by a trigram that occurs more than once in the text).
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        words = Words.split(batch["text"])
        offsets, data = from_binary_array(texts)
        lengths = pc.utf8_length(words.values.view(pa.string())).to_numpy()
        return [
            *batch.select([*DOCUMENT_KEY, "language"]).columns,
            words.counts,
            np.diff(lengths_to_offsets(lengths)[words.offsets]),
            np.diff(np.flatnonzero(_IS_SYMBOL[data]).searchsorted(offsets)),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
        ]

    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    ddl = f"doc_id long, text_hash long, language string, {count_fields}"
    return map_batches(
        select_keyed_text(docs, null_safe_key("lang").alias("language")),
        count_batch,
        ddl,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.binary()), "\n")
    has_word = pc.match_substring_regex(lines.values, WORD)
    row_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_keys = np.sort(
        row_ids << 32 | lines.values.filter(has_word).dictionary_encode().indices
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of `width` words.

    N-grams are grouped one word at a time, and unique ones are dropped after each step.
    """
    codes = words.values.dictionary_encode().indices.to_numpy()
    starts = words.window_starts(width)
    group_ids = words.owners()[starts].astype(np.int64)
    for offset in range(width):
        group_keys = group_ids << 32 | codes[starts + offset]
        order = group_keys.argsort()
        run_starts, run_lengths = find_runs(group_keys[order])
        is_repeated = np.repeat(run_lengths > 1, run_lengths)
        starts = starts[order][is_repeated]
        group_ids = run_starts.repeat(run_lengths)[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(width)] = True
    return np.diff(lengths_to_offsets(is_covered)[words.offsets])


def _compute_language_stats(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute `n_texts` and the `_QUANTILES` of each measure's logarithm per language."""

    def summarise(bins: pa.Table) -> pa.Table:
        def get_bins(measure: str) -> tuple[np.ndarray, np.ndarray]:
            measure_bins = bins.filter(pc.equal(bins["measure"], measure)).sort_by(
                "value"
            )
            return measure_bins["value"].to_numpy(), measure_bins["count"].to_numpy()

        unigram = _trimmed_quantiles(*get_bins("word_perplexity"), rules)
        # Duplicates have a very low perplexity. However numerous, they must not become the only
        # inliers, so include every text at least as predictable as the median unigram perplexity.
        bigram = _trimmed_quantiles(
            *get_bins("perplexity"), rules, ordinary_below=unigram[0]
        )
        stats = dict(
            zip(_MEASURES, (bigram, unigram, _weighted_quantiles(*get_bins("n_words"))))
        )
        row = {"language": bins["language"][0].as_py(), "norms": stats}
        return pa.Table.from_pylist(
            [row | {"n_texts": int(get_bins("n_words")[1].sum())}], schema
        )

    log_measures = (F.round(F.log(name), 3).alias(name) for name in _MEASURES)
    histogram = (
        scored.filter("NOT base_failed AND perplexity IS NOT NULL")
        .select("language", "text_hash", *log_measures)
        .distinct()
        .unpivot("language", list(_MEASURES), "measure", "value")
        .groupBy("language", "measure", "value")
        .count()
    )
    fields = ", ".join(f"{name}: array<double>" for name in _MEASURES)
    ddl = f"language string, norms struct<{fields}>, n_texts long"
    schema = arrow_schema(ddl)
    return histogram.groupBy("language").applyInArrow(summarise, ddl)


def _trimmed_quantiles(
    values: np.ndarray,
    counts: np.ndarray,
    rules: QualityRules,
    ordinary_below: float | None = None,
) -> list[float]:
    """Return a histogram's `_weighted_quantiles`, excluding outliers that would inflate the spread.

    The inlier set starts as the narrowest band around the median and grows to include its own band
    until it converges. Trimming from the outside in would not work: if a sixth of the values are
    outliers, the upper quantile falls among them and the band would cover them from the start.
    """
    min_margin = math.log(rules.min_band_ratio)
    initial_median = values[counts.cumsum().searchsorted(counts.sum() / 2)]
    if ordinary_below is None:
        is_inlier = abs(values - initial_median) <= min_margin
    else:
        is_inlier = values <= max(initial_median, ordinary_below) + min_margin
    while True:
        median, upper = _weighted_quantiles(values[is_inlier], counts[is_inlier])
        in_band = abs(values - median) <= max(
            rules.band_width * (upper - median), min_margin
        )
        if is_inlier[in_band].all():
            return [median, upper]
        is_inlier |= in_band


def _weighted_quantiles(values: np.ndarray, counts: np.ndarray) -> list[float]:
    """Return the interpolated `_QUANTILES` of the sorted `values`, weighted by `counts`."""
    cumulative = counts.cumsum()
    ranks = np.multiply(_QUANTILES, cumulative[-1] - 1)
    lower, upper = (
        values[cumulative.searchsorted(fn(ranks), "right")]
        for fn in (np.floor, np.ceil)
    )
    return (lower + (upper - lower) * (ranks % 1)).tolist()


def _band_bounds(measure: str, rules: QualityRules) -> tuple[Column, Column]:
    median, upper = (F.col("norms")[measure][i] for i in range(2))
    margin = F.greatest(
        rules.band_width * (upper - median), F.lit(math.log(rules.min_band_ratio))
    )
    length_ratio = F.try_divide(F.exp(F.col("norms")["n_words"][0]), "n_words")
    margin *= F.sqrt(F.greatest(length_ratio, F.lit(1.0))) * (
        1 + rules.band_width / F.sqrt("n_texts")
    )
    return F.exp(median - margin), F.exp(median + margin)
