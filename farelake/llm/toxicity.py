"""Score toxicity by comparing how well two Zstandard dictionaries compress windows of a text.

One dictionary is trained on ordinary text. Toxic text differs in only a few percent of its words,
so a dictionary trained on it the same way would differ mostly by noise. The toxic dictionary is
instead built by prepending the most discriminative toxic words to the ordinary dictionary.
Before compression, every word is replaced by an 8-byte hash, so that short and long words carry
equal weight and no word matches a substring of another.

A window counts as evidence if the bytes saved by the toxic dictionary reach a threshold. The
threshold and the logistic regression from evidence to probability are calibrated on all labelled
rows, each compressed with out-of-fold dictionaries.
"""

from __future__ import annotations

import heapq
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farelake.llm.batches import (
    SLAB_BYTES,
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    hash_words,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    chunk_bounds,
    split_words,
)
from farelake.llm.frames import materialize, text_or_empty, texts
from farelake.operators.skew import lookup_join

_WINDOW_WORDS = 32
_THRESHOLDS = (2, 4, 8, 12)
_NUM_FOLDS = 5
_DICTIONARY_BYTES = 16 * 2**10
# Minimum ratio of a discriminative word's frequency in toxic texts to that in ordinary texts.
_MIN_LIFT = 10
# Tolerate one false positive among words in this share of toxic texts, far fewer among rarer words.
_COMMON_SHARE, _RARE_FALSE_WORDS = 0.01, 0.01
# Zstandard stores a window uncompressed unless it saves enough, and skips matching the last bytes.
# Padding each window prevents either behaviour from masking a single-word match.
_HEAD, _TAIL = bytes(32), bytes(range(1, 17))
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Return each text's window count, then the bytes saved in windows meeting each threshold."""
        bounds = chunk_bounds(pc.binary_length(column).to_numpy(), SLAB_BYTES)
        chunk_results = [
            self._slab_evidence(column[start:end]) for start, end in bounds
        ]
        return np.vstack([np.zeros((0, 1 + len(_THRESHOLDS)), int), *chunk_results])

    def _slab_evidence(self, column: pa.Array) -> np.ndarray:
        word_hashes, offsets = _hash_text_words(column)
        window_counts = np.maximum(-(-np.diff(offsets) // _WINDOW_WORDS), 1)
        starts = np.repeat(offsets[:-1], window_counts) + _WINDOW_WORDS * concat_ranges(
            0 * window_counts, window_counts
        )
        ends = np.minimum(starts + _WINDOW_WORDS, np.repeat(offsets[1:], window_counts))
        bounds = zip(starts.tolist(), ends.tolist())
        windows = [
            _HEAD + word_hashes[start:end].tobytes() + _TAIL for start, end in bounds
        ]
        savings = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        thresholded_savings = savings[:, None] * (savings[:, None] >= _THRESHOLDS)
        return np.column_stack(
            [
                window_counts,
                np.add.reduceat(
                    thresholded_savings, sizes_to_offsets(window_counts)[:-1]
                ),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-window savings threshold and logistic regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null is treated as empty, non-toxic text."""
        savings_index = 1 + _THRESHOLDS.index(self.threshold)

        @F.arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            log_evidence = np.log1p(self.dictionaries.evidence(column))
            return pa.array(
                _sigmoid(
                    _build_features(log_evidence[:, 0], log_evidence[:, savings_index])
                    @ self.weights
                )
            )

        return toxicity(F.coalesce(text.cast("string"), F.lit("")))


def train(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = 12 * 2**20
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The dictionaries are trained on a sample of whole texts, about ``sample_bytes`` per class.
    Calibration uses every labelled row. Null labels, null ids and extra columns are ignored, and a
    document with conflicting labels is treated as toxic. If there are no labelled rows or no toxic
    rows, all texts score near 0.
    """
    labels_df = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    fold = F.pmod(F.xxhash64(text_or_empty()), F.lit(_NUM_FOLDS))
    labelled_df = materialize(
        lookup_join(texts(docs), labels_df, ["doc_id"]).withColumn("fold", fold)
    )

    sample = _bounded_sample(labelled_df, sample_bytes)
    hashed_texts = [np.frombuffer(row.codes, np.uint64) for row in sample]
    is_toxic = np.array([row.toxic for row in sample], bool)
    folds = np.array([row.fold for row in sample], int)
    is_representative = _deduplicate_similar_texts(hashed_texts)

    def train_on_subset(mask: np.ndarray) -> CompressionDictionaries:
        indices_by_class = (
            np.flatnonzero(mask & class_mask) for class_mask in (is_toxic, ~is_toxic)
        )
        return _train_dictionaries(
            *(
                [hashed_texts[index] for index in indices]
                for indices in indices_by_class
            )
        )

    out_of_fold_dictionaries = [
        train_on_subset(is_representative & (folds != fold_id))
        for fold_id in range(_NUM_FOLDS)
    ]
    return ToxicityModel(
        train_on_subset(is_representative),
        *_calibrate(labelled_df, out_of_fold_dictionaries),
    )


def _bounded_sample(labelled_df: DataFrame, sample_bytes: int) -> list[Row]:
    """Collect a stratified sample as word hashes (``codes``), in a partition-independent order."""

    @F.arrow_udf("binary")
    def encode_texts(column: pa.Array) -> pa.Array:
        return to_binary_array(*_hash_text_words(column))

    row_bytes = F.octet_length("text") + 100
    eligible_df = labelled_df.filter(row_bytes <= sample_bytes)
    bytes_by_label = dict(eligible_df.groupBy("toxic").agg(F.sum(row_bytes)).collect())
    fraction = F.lit([sample_bytes / bytes_by_label.get(label, 1) for label in (0, 1)])[
        F.col("toxic")
    ]
    sampled_df = eligible_df.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < fraction * 2**40
    )
    encoded_df = sampled_df.distinct().select(
        encode_texts("text").alias("codes"), "toxic", "fold"
    )
    return sorted(encoded_df.collect())


def _hash_text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(pc.utf8_lower(column))
    words, offsets = split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], byte_offsets).view(pa.string())
    )
    return hash_words(words), offsets


def _compressed_sizes(windows: list[bytes], dictionary_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=16,
        hash_log=16,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), int, len(windows))


def _deduplicate_similar_texts(hashed_texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask that keeps the first text of each group of near-duplicates.

    Duplicates of a toxic text would otherwise make its rare words look discriminative.
    """
    seen: set[int] = set()
    is_representative = np.zeros(len(hashed_texts), bool)
    for text_index, word_hashes in enumerate(hashed_texts):
        trigram_hashes = combine_hashes(
            combine_hashes(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:]
        )
        sketch = set(np.sort(trigram_hashes)[:8].tolist())
        is_representative[text_index] = 2 * len(sketch & seen) <= len(sketch)
        seen |= sketch
    return is_representative


def _train_dictionaries(
    toxic: list[np.ndarray], ordinary: list[np.ndarray]
) -> CompressionDictionaries:
    samples = [word_hashes.tobytes() for word_hashes in ordinary if len(word_hashes)]
    if len(samples) < 10 or sum(map(len, samples)) < 4 * _DICTIONARY_BYTES:
        base_content = b"".join(samples)[:_DICTIONARY_BYTES]
    else:
        base_dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=8, accel=10
        )
        base_content = base_dictionary.as_bytes()
    toxic_content = _select_discriminative_words(toxic, ordinary).tobytes()[
        :_DICTIONARY_BYTES
    ]
    return CompressionDictionaries(
        toxic=_HEAD + toxic_content + base_content + _HEAD,
        ordinary=_HEAD + base_content + _HEAD,
    )


def _select_discriminative_words(
    toxic: list[np.ndarray], ordinary: list[np.ndarray]
) -> np.ndarray:
    """Select word hashes that identify toxic texts by greedy set cover, highest coverage first.

    A word is selected if its lift is significant after correcting for multiple testing, or if it
    covers at least two toxic texts that no previously selected word covers.
    """
    if not toxic:
        return np.zeros(0, np.uint64)
    words, is_significant = _find_high_lift_words(toxic, ordinary)
    inverted_index: dict[int, list[int]] = {word: [] for word in words.tolist()}
    for text_index, word_hashes in enumerate(toxic):
        for word in inverted_index.keys() & word_hashes.tolist():
            inverted_index[word].append(text_index)

    is_uncovered = np.ones(len(toxic), bool)
    selected = []
    heap = sorted(
        (-len(postings), word_index, postings)
        for word_index, postings in enumerate(inverted_index.values())
    )
    while heap:
        neg_cached_gain, word_index, postings = heapq.heappop(heap)
        gain = is_uncovered[postings].sum()
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, word_index, postings))
        elif gain >= 2 or is_significant[word_index]:
            selected.append(word_index)
            is_uncovered[postings] = False
    return words[selected]


def _find_high_lift_words(
    toxic: list[np.ndarray], ordinary: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with high lift in toxic texts and a statistical significance mask."""
    vocabulary, total_counts = _document_frequencies(toxic + ordinary)
    num_words_by_min_count = np.cumsum(np.bincount(total_counts)[::-1])[::-1]
    words, toxic_counts = _document_frequencies(toxic)
    total_counts = total_counts[vocabulary.searchsorted(words)]
    has_high_lift = (toxic_counts >= 2) & (
        toxic_counts * len(ordinary)
        >= _MIN_LIFT * (total_counts - toxic_counts) * len(toxic)
    )
    words, toxic_counts, total_counts = (
        words[has_high_lift],
        toxic_counts[has_high_lift],
        total_counts[has_high_lift],
    )

    prior = len(toxic) / (len(toxic) + len(ordinary) + 1)
    class_stats = (toxic_counts, prior), (total_counts - toxic_counts, 1 - prior)
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (total_counts * class_prior))
        for n, class_prior in class_stats
    )
    max_false_positives = np.where(
        toxic_counts >= _COMMON_SHARE * len(toxic), 1, _RARE_FALSE_WORDS
    )
    return words, log_likelihood_ratio >= np.log(
        num_words_by_min_count[total_counts] / max_false_positives
    )


def _document_frequencies(
    hashed_texts: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct word hashes and their document counts. Sorts one buffer in place."""
    buffer = np.empty(sum(map(len, hashed_texts)), np.uint64)
    size = 0
    for word_hashes in map(np.sort, hashed_texts):
        unique_hashes = word_hashes[run_starts(word_hashes)]
        buffer[size : size + len(unique_hashes)] = unique_hashes
        size += len(unique_hashes)
    buffer[:size].sort()
    starts = run_starts(buffer[:size])
    return buffer[starts], np.diff(starts, append=size)


def _calibrate(
    labelled_df: DataFrame, out_of_fold_dictionaries: Sequence[CompressionDictionaries]
) -> tuple[int, tuple[float, ...]]:
    """Return the threshold and regression weights with the lowest log loss.

    Only a histogram of log-scaled features is collected to the driver.
    """

    @F.arrow_udf("array<double>")
    def compute_log_evidence(column: pa.Array, folds: pa.Array) -> pa.Array:
        evidence = np.zeros((len(column), 1 + len(_THRESHOLDS)))
        for fold_id, dictionaries in enumerate(out_of_fold_dictionaries):
            in_fold = folds.to_numpy() == fold_id
            evidence[in_fold] = dictionaries.evidence(column.filter(in_fold))
        return pa.array(np.log1p(evidence).round(1).tolist(), pa.list_(pa.float64()))

    evidence_df = labelled_df.select(
        "toxic", compute_log_evidence("text", "fold").alias("levels")
    )
    savings = F.posexplode(F.slice("levels", 2, len(_THRESHOLDS)))
    binned_df = evidence_df.select("toxic", F.col("levels")[0].alias("length"), savings)
    histogram = np.array(
        sorted(binned_df.groupBy(binned_df.columns).count().collect()), float
    ).reshape(-1, 5)

    fits = []
    for threshold_index, threshold in enumerate(_THRESHOLDS):
        labels, log_length, _, log_savings, row_counts = histogram[
            histogram[:, 2] == threshold_index
        ].T
        loss, weights = _fit_logistic_regression(
            _build_features(log_length, log_savings), labels, row_counts
        )
        fits.append((loss, threshold, tuple(weights.tolist())))
    return min(fits)[1:]


def _build_features(log_length: np.ndarray, log_savings: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(log_savings)), log_length, log_savings])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression by damped Newton steps, with a weak prior toward non-toxic."""
    prior = np.array([-3.0, 0.0, 0.0])
    l2_penalty = 0.2
    weights = prior
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(features @ step).max(initial=0) / 2)
    logits = features @ weights
    return float(sample_weights @ (np.logaddexp(0, logits) - labels * logits)), weights
