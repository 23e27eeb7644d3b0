"""Language identification with a small byte-level convolutional neural network.

Each text is split into fixed-size windows of UTF-8 bytes. A window passes through a byte embedding,
convolution filters of several widths, global max pooling and a softmax classifier. A document's
language probabilities are averaged over all of its windows. The model is trained on a bounded
sample, and inference runs in a single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import get_bytes_and_offsets, offsets, concat_ranges
from ordermart.llm.tables import balanced_sample

UNDETERMINED = "und"

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Padding id for positions past the end of a text.
PAD_ID = 256
# Windows per matrix multiplication, kept small so the activations fit in the CPU cache.
BATCH_WINDOWS = 16

# Bytes that can be part of a letter: ASCII letters and every byte of a multi-byte character.
IS_LETTER = np.array(
    [chr(code).isalpha() or code >= 128 for code in range(256)] + [False]
)


@dataclass
class ByteConvNet:
    """Weights of a byte-level CNN. Narrow filters are zero-padded to the maximum filter width."""

    languages: Sequence[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embedded convolution inputs, with shape (position, window, input)."""
        byte_ids = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        return self.embedding.take(byte_ids, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )

    def responses(self, patches: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (position, window, filter)."""
        flat = patches.reshape(-1, len(self.filters)) @ self.filters
        return flat.reshape(*patches.shape[:2], -1)

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each window's features and language probabilities from max-pooled activations."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict language probabilities for each window."""
        pooled = [
            self.responses(self.patches(windows[start : start + BATCH_WINDOWS])).max(
                axis=0
            )
            for start in range(0, len(windows), BATCH_WINDOWS)
        ]
        return self.head(np.concatenate(pooled))[1]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Average window probabilities per text, weighted by letter count (zero if no letters)."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, windows in _iter_window_batches(texts):
            letter_counts = IS_LETTER[windows[:, :WINDOW_BYTES]].sum(
                axis=1, keepdims=True
            )
            np.add.at(
                totals, text_idx, self.window_probabilities(windows) * letter_counts
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def train_language_model(
    labeled_docs: DataFrame,
    sample_documents: int = 8_000,
    excerpt_chars: int = 512,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> ByteConvNet:
    """Train a language classifier on the `text` and `lang` columns of `labeled_docs`.

    Samples up to `sample_documents` documents by a hash of `doc_id`, balanced across languages, and
    takes `excerpt_chars` characters at a random offset in each. Rows with a null text or language
    are ignored. With no training data, the model has no languages and classifies every text as
    undetermined. Training is deterministic for the same input rows.
    """
    text = F.col("text").cast("string")
    num_offsets = F.greatest(F.length(text) - excerpt_chars, F.lit(0)) + 1
    start = F.pmod(F.hash("doc_id", F.lit(seed)), num_offsets) + 1
    excerpts = labeled_docs.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(
        "doc_id",
        F.col("lang").cast("string").alias("label"),
        F.substring(text, start, excerpt_chars).alias("text"),
    )
    sample = balanced_sample(excerpts, sample_documents, seed).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = _init_network(languages.tolist(), filters_per_width, rng)
    if len(sample):
        text_idx, windows = map(
            np.concatenate, zip(*_iter_window_batches(sample["text"].combine_chunks()))
        )
        _fit(model, windows, labels[text_idx], steps, rng)
    return model


def predict_language(text: Column, model: ByteConvNet) -> Column:
    """Return a struct of the most likely language (`lang`) and its probability (`score`).

    Texts that are null or have no letters get `und` with score 0. Texts of any length are processed
    in full, in bounded batches of windows. Ties are broken alphabetically by language.
    """
    class_names = np.array([UNDETERMINED, *model.languages], object)

    @F.arrow_udf("lang string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(class_names)))
        if model.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            probs[:, 1:] = model.probabilities(texts) * np.array(has_letter)[:, None]
        predictions = [
            pa.array(class_names[probs.argmax(axis=1)], pa.string()),
            probs.max(axis=1),
        ]
        return pa.StructArray.from_arrays(predictions, ["lang", "score"])

    return predict_batch(text.cast("string"))


def filter_by_language(
    documents: DataFrame,
    model: ByteConvNet,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose `text` is classified as one of `languages` with at least `min_score`.

    `languages` defaults to all of the model's languages. Undetermined texts are always dropped.
    Rows are evaluated independently, regardless of their other columns, and returned unchanged.
    Empty input produces an empty result.
    """
    prediction = predict_language(F.col("text"), model)
    allowed_languages = list(model.languages if languages is None else languages)
    return documents.filter(
        prediction["lang"].isin(allowed_languages)
        & (prediction["score"] >= max(min_score, 1e-9))
    )


def _iter_window_batches(
    texts: pa.Array, batch_size: int = 4096
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (source text indices, byte windows) covering all texts.

    Each window overlaps the next by a few bytes, so every filter position is covered exactly once.
    """
    data, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
    counts = -(-np.diff(text_offsets) // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = text_offsets[text_idx] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    window_offsets = np.arange(WINDOW_BYTES + MAX_FILTER_WIDTH - 1)
    for batch_start in range(0, offsets(counts)[-1], batch_size):
        batch_slice = slice(batch_start, batch_start + batch_size)
        positions = starts[batch_slice, None] + window_offsets
        windows = data.take(positions, mode="clip").astype(np.int16)
        windows[positions >= text_offsets[text_idx[batch_slice] + 1, None]] = PAD_ID
        yield text_idx[batch_slice], windows


def _init_network(
    languages: list[str], filters_per_width: int, rng: np.random.Generator
) -> ByteConvNet:
    fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * EMBEDDING_SIZE
    filter_mask = np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < fan_in
    weights = [
        rng.normal(size=(PAD_ID + 1, EMBEDDING_SIZE)),
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(scale=0.05, size=(len(fan_in), len(languages))),
        np.zeros(len(languages)),
    ]
    return ByteConvNet(languages, *(values.astype(np.float32) for values in weights))


def compute_gradients(
    model: ByteConvNet, windows: np.ndarray, labels: np.ndarray
) -> dict:
    """Compute gradients of the mean cross-entropy loss over `windows`, keyed by parameter name."""
    rows = np.arange(len(windows))
    patches = model.patches(windows)
    activations = model.responses(patches)
    features, grad_logits = model.head(activations.max(axis=0))
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)
    # Max pooling backpropagates the gradient only to each filter's argmax position.
    max_positions = activations.argmax(axis=0)
    grad_pooled = grad_logits @ model.output.T * (features > 0)
    byte_ids = windows[
        rows[:, None, None], max_positions[:, :, None] + np.arange(MAX_FILTER_WIDTH)
    ]
    grad_embedding = np.zeros_like(model.embedding)
    grad_patches = grad_pooled[:, :, None] * model.filters.T
    np.add.at(
        grad_embedding, byte_ids.ravel(), grad_patches.reshape(-1, EMBEDDING_SIZE)
    )
    grad_filters = np.einsum(
        "wfi,wf->if", patches[max_positions, rows[:, None]], grad_pooled
    )
    return {
        "embedding": grad_embedding,
        "filters": grad_filters * (model.filters != 0),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": features.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def _fit(
    model: ByteConvNet,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> None:
    """Train in place on class-balanced batches, using Adam with linear learning rate decay.

    About half of the windows are randomly truncated so that the model also handles short texts.
    """
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(windows), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    exp_avg, exp_avg_sq = {}, {}
    for step, window_idx in enumerate(batches, 1):
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        max_lengths = WINDOW_BYTES * 2 ** rng.uniform(-3.5, 3.5, (batch_size, 1))
        inputs = np.where(
            np.arange(windows.shape[1]) < max_lengths, windows[window_idx], PAD_ID
        )
        for name, gradient in compute_gradients(
            model, inputs, labels[window_idx]
        ).items():
            exp_avg[name] = 0.9 * exp_avg.get(name, 0) + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq.get(name, 0) + 0.01 * gradient**2
            getattr(model, name)[...] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
