"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. Each window of a
document is classified as toxic if it compresses well with the toxic dictionary and clearly worse
with the ordinary one. The count and density of toxic windows are calibrated to a probability.

Abuse is typically a few words in a long document, which affects both windowing and training. A
window is a single word or stem: longer windows would dilute the signal, and stems aggregate counts
across inflections and compounds while also matching unseen variants. Although labels are per
document, the toxic dictionary is trained only on windows that are far more frequent in toxic
documents. If trained on whole documents, both dictionaries would contain the same common
vocabulary.
"""

import re
import sys
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    WordCache,
    to_binary_array,
    get_bytes_and_offsets,
    offsets,
    broadcast_model,
    split_batches,
    split_words,
)
from ordermart.llm.calibration import fit_logistic, sigmoid
from ordermart.llm.shingles import compute_shingle_sets
from ordermart.llm.tables import balanced_sample, select_texts

# Matches a run of letters. Very long runs are split into multiple words.
WORD = re.compile(r"[^\W\d_]{1,24}")
SPACE_UNLESS_LETTER = np.array(
    [code if chr(code).isalpha() or code >= 128 else ord(" ") for code in range(256)],
    np.uint8,
)

# A stem is a word prefix that is followed by several distinct letters in toxic texts.
STEM_LENGTHS = range(4, 11)
MIN_STEM_ENDINGS = 3
STEM_MARK = "-"
STEM_CACHE_SIZE = 1 << 17

DICTIONARY_WINDOWS = 4_000
# Candidate thresholds for calibration, in bytes.
THRESHOLDS = range(1, 7)
CALIBRATION_FOLDS = 3

# Per-text counts: total words, toxic words (whole-word or stem match), and whole-word matches.
COUNTS_TYPE = pa.list_(pa.int32(), 3)


class Compressor:
    """Measures compressed length using a dictionary of `windows`, given highest priority first."""

    # Zstandard stores tiny inputs uncompressed. This padding ensures every window is compressed.
    FRAME = (b"\x01", bytes(32))

    def __init__(self, windows: Sequence[str]):
        padding = b"\x02" * 8
        body = b"".join(map(self._spelled, reversed(windows)))
        dictionary = zstandard.ZstdCompressionDict(
            padding + body + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTLAZY2,
            window_log=20,
            hash_log=17,
            chain_log=20,
            search_log=7,
            min_match=6,
        )
        dictionary.precompute_compress(compression_params=settings)
        self._zstd = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=settings
        )
        self._overhead = len(self._zstd.compress(b"".join(self.FRAME)))

    def length(self, window: str) -> int:
        """Return the compressed length of a window in bytes, excluding frame overhead."""
        framed = self._spelled(window).join(self.FRAME)
        return len(self._zstd.compress(framed)) - self._overhead

    @staticmethod
    def _spelled(window: str) -> bytes:
        # At four bytes per character, one mismatch changes the compressed length in any script.
        return f"<{window}>".encode("utf-32-le")


@dataclass
class WindowClassifier:
    """Classifies windows by their compressed lengths under the toxic and ordinary dictionaries."""

    toxic_content: list[str]
    ordinary_content: list[str]
    max_toxic_length: int
    min_gap: int

    def is_toxic(self, window: str) -> bool:
        """Return whether a window's compressed lengths satisfy `max_toxic_length` and `min_gap`."""
        toxic_compressor, ordinary_compressor = self._compressors
        length = toxic_compressor.length(window)
        return (
            length <= self.max_toxic_length
            and ordinary_compressor.length(window) - length >= self.min_gap
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return one `COUNTS_TYPE` row per text. Word results are cached to avoid recompression."""
        counts = [np.zeros((0, COUNTS_TYPE.list_size), np.int64)]
        for batch in split_batches([pa.record_batch({"text": texts.fill_null("")})]):
            data, byte_offsets = get_bytes_and_offsets(pc.ascii_lower(batch["text"]))
            words = split_words(
                to_binary_array(SPACE_UNLESS_LETTER[data], byte_offsets).view(
                    pa.string()
                )
            )
            vocab_counts = (
                self._memo(words.vocabulary)
                .flatten()
                .to_numpy()
                .reshape(-1, COUNTS_TYPE.list_size)
            )
            sums = [
                np.diff(offsets(column[words.codes])[words.bounds])
                for column in vocab_counts.T
            ]
            counts.append(np.column_stack(sums))
        return np.concatenate(counts)

    @cached_property
    def _compressors(self) -> tuple[Compressor, Compressor]:
        return Compressor(self.toxic_content), Compressor(self.ordinary_content)

    @cached_property
    def _memo(self) -> WordCache:
        stem_lengths = _stem_lengths(self.toxic_content)
        is_toxic_stem = lru_cache(STEM_CACHE_SIZE)(
            lambda prefix: self.is_toxic(prefix + STEM_MARK)
        )

        def count_words(segment: str) -> tuple[int, int, int]:
            words = _extract_words(segment)
            word_matches = 0
            stem_matches = 0
            for word in words:
                if self.is_toxic(word):
                    word_matches += 1
                    continue
                for length in stem_lengths:
                    if length < len(word) and is_toxic_stem(word[:length]):
                        stem_matches += 1
                        break
            return len(words), word_matches + stem_matches, word_matches

        return WordCache(
            lambda segments: pa.array(map(count_words, segments), COUNTS_TYPE)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A window classifier and the logistic coefficients mapping its counts to a probability."""

    judge: WindowClassifier
    coefficients: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 6_000,
    sample_bytes: int = 32 << 20,
    min_lift: float = 10.0,
    calibration_documents: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on `documents` joined by `doc_id` to `labels`, where `toxic` is 1 or 0.

    The sample is capped at `sample_documents` untruncated texts and `sample_bytes`, half per class.
    A window qualifies for the toxic dictionary if it is at least `min_lift` times as frequent in
    toxic documents and the difference is statistically significant. Probabilities are calibrated by
    three-fold cross-validation, which stops early once `calibration_documents` of each class have
    been scored.

    Null labels are ignored, and a document with conflicting labels counts as toxic. If either class
    has no examples, no window is classified as toxic and every text gets the same score.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("label"))
    )
    class_counts = Counter(dict(doc_labels.groupBy("label").count().collect()))
    window_spec = f"PARTITION BY label ORDER BY xxhash64(doc_id, {seed}), text ROWS UNBOUNDED PRECEDING"
    sample = (
        select_texts(documents)
        .join(
            F.broadcast(balanced_sample(doc_labels, sample_documents, seed)), "doc_id"
        )
        .fillna({"text": ""})
        .withColumn(
            "bytes", F.expr(f"sum(octet_length(text) + 1) OVER ({window_spec})")
        )
        .filter(F.col("bytes") <= sample_bytes // 2)
        .toArrow()
        .sort_by([("label", "ascending"), ("bytes", "ascending")])
    )
    return _fit(
        *_deduplicate_sample(sample), class_counts, min_lift, calibration_documents
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of the toxicity probability (`score`) and the `toxic_windows` count.

    Null or empty text has no windows and gets the lowest score. Texts are never truncated.
    """
    get_classifier = broadcast_model(model.judge)
    coefficients = model.coefficients

    @F.arrow_udf("score double, toxic_windows long")
    def score_texts(texts: pa.Array) -> pa.Array:
        counts = get_classifier().count(texts)
        scores = sigmoid(coefficients[0] + _compute_features(counts) @ coefficients[1:])
        return pa.StructArray.from_arrays(
            [scores, counts[:, 1]], ["score", "toxic_windows"]
        )

    return score_texts(text.cast("string"))


def _extract_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _extract_stems(word: str) -> list[str]:
    return [word[:length] + STEM_MARK for length in STEM_LENGTHS if length < len(word)]


def _stem_lengths(windows: Iterable[str]) -> list[int]:
    return sorted({len(window) - 1 for window in windows if window.endswith(STEM_MARK)})


def _deduplicate_sample(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Deduplicate by label and minimum shingle; duplicates would make all their words look toxic."""
    texts, labels, seen = [], [], set()
    for batch in split_batches(sample.to_batches()):
        shingles, shingle_offsets = compute_shingle_sets(batch["text"], n=5)
        for row, row_shingles in zip(
            batch.to_pylist(), np.split(shingles, shingle_offsets[1:-1])
        ):
            if (key := (row["label"], row_shingles[:1].tobytes())) not in seen:
                seen.add(key)
                texts.append(row["text"])
                labels.append(row["label"])
    return pa.array(texts, pa.string()), np.array(labels, bool)


def _fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    class_counts: Counter,
    min_lift: float,
    calibration_documents: int,
) -> ToxicityModel:
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    toxic_freqs, ordinary_freqs = (
        _count_document_frequencies(texts.filter(mask))
        for mask in (is_toxic, ~is_toxic)
    )
    counts = np.zeros((len(texts), COUNTS_TYPE.list_size), np.int64)
    is_scored = np.zeros_like(is_toxic)
    for is_holdout in (folds == fold for fold in range(CALIBRATION_FOLDS)):
        counts[is_holdout] = _train_window_classifier(
            toxic_freqs
            - _count_document_frequencies(texts.filter(is_toxic & is_holdout)),
            ordinary_freqs
            - _count_document_frequencies(texts.filter(~is_toxic & is_holdout)),
            is_toxic[~is_holdout],
            min_lift,
        ).count(texts.filter(is_holdout))
        is_scored |= is_holdout
        if (
            min(is_toxic[is_scored].sum(), (~is_toxic[is_scored]).sum())
            >= calibration_documents
        ):
            break
    classifier = _train_window_classifier(
        toxic_freqs, ordinary_freqs, is_toxic, min_lift
    )
    return ToxicityModel(
        classifier, _calibrate(counts[is_scored], is_toxic[is_scored], class_counts)
    )


def _train_window_classifier(
    toxic_freqs: Counter, ordinary_freqs: Counter, is_toxic: np.ndarray, min_lift: float
) -> WindowClassifier:
    """Select dictionary contents and thresholds from per-class document frequencies."""
    stems = _find_productive_stems(toxic_freqs)
    for counts in (toxic_freqs, ordinary_freqs):
        counts.update(_count_stems(counts, stems))
    toxic_windows = _select_toxic_windows(
        toxic_freqs, ordinary_freqs, is_toxic.sum(), (~is_toxic).sum(), min_lift
    )
    if not toxic_windows:
        return WindowClassifier([], [], max_toxic_length=0, min_gap=1)
    for window in toxic_windows:
        del ordinary_freqs[window]
    ordinary_windows = _sort_by_frequency(ordinary_freqs)
    toxic_windows, common = (
        _drop_redundant_windows(toxic_windows)[:DICTIONARY_WINDOWS],
        ordinary_windows[: DICTIONARY_WINDOWS // 2],
    )
    toxic_compressor = Compressor(toxic_windows)
    ordinary_compressor = Compressor(common)
    hard_negatives = [
        window
        for window in ordinary_windows
        if toxic_compressor.length(window) <= THRESHOLDS[-1]
    ]

    # Grid-search the thresholds to minimize frequency-weighted false negatives and false positives.
    windows = toxic_windows + hard_negatives
    gains = np.array(
        [toxic_freqs[w] for w in toxic_windows]
        + [-ordinary_freqs[w] for w in hard_negatives]
    )
    toxic_lengths = np.array([toxic_compressor.length(window) for window in windows])
    gaps = (
        np.array([ordinary_compressor.length(window) for window in windows])
        - toxic_lengths
    )
    thresholds = max(
        ((length, gap) for length in THRESHOLDS for gap in reversed(THRESHOLDS)),
        key=lambda limits: gains[
            (toxic_lengths <= limits[0]) & (gaps >= limits[1])
        ].sum(),
    )
    # Prioritize the remaining false positives in the ordinary dictionary.
    false_positives = [
        window
        for window in hard_negatives
        if toxic_compressor.length(window) <= thresholds[0]
    ]
    return WindowClassifier(
        toxic_windows, (false_positives + common)[:DICTIONARY_WINDOWS], *thresholds
    )


def _count_document_frequencies(texts: pa.Array) -> Counter:
    counts = Counter()
    for text in texts:
        counts.update(set(_extract_words(text.as_py())))
    return counts


def _find_productive_stems(word_counts: Counter) -> set[str]:
    """Return the stems that are followed by at least `MIN_STEM_ENDINGS` distinct letters."""
    ending_counts = Counter()
    for length in STEM_LENGTHS:
        prefixes = {word[: length + 1] for word in word_counts if length < len(word)}
        ending_counts.update(prefix[:-1] + STEM_MARK for prefix in prefixes)
    return {stem for stem, count in ending_counts.items() if count >= MIN_STEM_ENDINGS}


def _count_stems(word_counts: Counter, stems: set[str]) -> Counter:
    """Sum word counts per stem. Words that share a stem are contiguous when sorted."""
    sorted_words = sorted(word_counts)
    cumulative_counts = [0, *accumulate(map(word_counts.get, sorted_words))]

    def count_with_prefix(prefix: str) -> int:
        start, end = (
            bisect_right(sorted_words, prefix + suffix)
            for suffix in ("", chr(sys.maxunicode))
        )
        return cumulative_counts[end] - cumulative_counts[start]

    return +Counter({stem: count_with_prefix(stem.rstrip(STEM_MARK)) for stem in stems})


def _drop_redundant_windows(windows: list[str]) -> list[str]:
    """Drop windows that are already covered by a shorter stem in the list."""
    window_set = set(windows)
    return [
        window
        for window in windows
        if window_set.isdisjoint(_extract_stems(window.rstrip(STEM_MARK)))
    ]


def _sort_by_frequency(
    counts: Counter, windows: Iterable[str] | None = None
) -> list[str]:
    return sorted(
        sorted(counts if windows is None else windows), key=counts.get, reverse=True
    )


def _select_toxic_windows(
    toxic_freqs: Counter,
    ordinary_freqs: Counter,
    num_toxic_docs: int,
    num_ordinary_docs: int,
    min_lift: float,
) -> list[str]:
    """Return the windows overrepresented in toxic documents, most frequent first.

    Significance is tested with the Chernoff bound and corrected for multiple comparisons, allowing
    about one false positive among all windows that are at least as frequent.
    """
    if not toxic_freqs or not num_ordinary_docs:
        return []
    toxic_counts = np.array(list(toxic_freqs.values()))
    ordinary_counts = np.array([ordinary_freqs[window] for window in toxic_freqs])
    totals = toxic_counts + ordinary_counts
    base_rate = num_toxic_docs / (num_toxic_docs + num_ordinary_docs)
    log_likelihood_ratio = toxic_counts * np.log(toxic_counts / (totals * base_rate))
    log_likelihood_ratio += ordinary_counts * np.log(
        np.maximum(ordinary_counts, 1) / (totals * (1 - base_rate))
    )
    num_comparisons = len(totals) - np.sort(totals).searchsorted(totals)
    meets_min_lift = (
        toxic_counts / num_toxic_docs >= min_lift * ordinary_counts / num_ordinary_docs
    )
    is_selected = meets_min_lift & (log_likelihood_ratio >= np.log(num_comparisons))
    return _sort_by_frequency(
        toxic_freqs,
        (window for window, selected in zip(toxic_freqs, is_selected) if selected),
    )


def _compute_features(counts: np.ndarray) -> np.ndarray:
    """Compute per-text features in [0, 1]. All are 0 for a text with no toxic words.

    Density is included because longer texts are more likely to contain false positive matches.
    """
    num_words, num_toxic, word_matches = counts.T
    density = np.log1p(1000 * num_toxic / np.maximum(num_words, 1)) / np.log1p(1000)
    return np.column_stack(
        [word_matches >= 1, num_toxic >= 1, num_toxic >= 2, num_toxic >= 3, density]
    )


def _calibrate(
    counts: np.ndarray, is_toxic: np.ndarray, class_counts: Counter
) -> np.ndarray:
    """Fit the logistic intercept and coefficients, reweighting to the true class distribution.

    Features with a negative coefficient are dropped, so a toxic word never lowers a score.
    """
    labels = is_toxic.astype(int)
    priors = np.array([class_counts[False], class_counts[True]]) / max(
        class_counts.total(), 1
    )
    weights = priors * len(labels) / np.maximum(np.bincount(labels, minlength=2), 1)
    features = _compute_features(counts)
    while (coefficients := fit_logistic(features, labels, weights[labels]))[
        1:
    ].min() < 0:
        features[:, coefficients[1:].argmin()] = 0
    return coefficients
