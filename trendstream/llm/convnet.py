"""A small byte-level CNN text classifier, with training and inference in NumPy.

Each text is split into fixed-length windows. Each window passes through a byte embedding,
convolution filters of several widths, and max pooling over positions. One hidden layer maps the
pooled features to a logit per class. See Kim, "Convolutional Neural Networks for Sentence
Classification", 2014.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendstream.llm import arrays

_PADDING_ID = 256

# Sized so that the activations of one pass fit in the CPU cache.
_POSITIONS_PER_PASS = 4096

_ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters. Lengths are in bytes."""

    window: int = 128
    overlap: int = 0
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding: int = 8
    hidden: int = 32
    training_windows: int = 2
    steps: int = 300
    batch: int = 48
    learning_rate: float = 0.01
    seed: int = 0

    def excerpts(self, text: Column) -> Column:
        """Extract up to `training_windows` windows, centered on equal-sized segments of `text`.

        Training uses these instead of the full text, so long texts do not inflate the sample.
        """
        num_bytes = F.octet_length(text)
        max_windows = F.greatest(F.floor(num_bytes / self.window), F.lit(1))
        count = F.least(max_windows, F.lit(self.training_windows))

        def extract_window(index: Column) -> Column:
            start = F.greatest(
                (index + 0.5) * num_bytes / count - self.window / 2, F.lit(0)
            )
            return F.substring(
                text.cast("binary"), start.cast("int") + 1, F.lit(self.window)
            )

        return F.transform(F.sequence(F.lit(0), count - 1), extract_window)


class ByteNet:
    """A byte-level CNN with a few thousand parameters, regardless of training set size."""

    def __init__(self, design: NetworkConfig, classes: int) -> None:
        self._design = design
        self._span = max(design.widths)
        self._random = np.random.default_rng(design.seed)
        # All filters share one matrix; rows beyond a filter's width are masked to zero.
        widths = np.repeat(design.widths, design.filters_per_width)
        self._in_width = (
            np.arange(self._span).repeat(design.embedding)[:, None] < widths
        )
        self.weights = {
            "embedding": self._normal((_PADDING_ID + 1, design.embedding), 0.5),
            "filters": self._normal(self._in_width.shape, 0.2) * self._in_width,
            "hidden": self._normal((len(widths), design.hidden), len(widths) ** -0.5),
            "hidden_bias": np.zeros(design.hidden, np.float32),
            "output": np.zeros((design.hidden, classes), np.float32),
            "output_bias": np.zeros(classes, np.float32),
        }

    def fit(self, excerpts: pa.ListArray, labels: np.ndarray) -> ByteNet:
        """Train with Adam on per-document `excerpts` and class `labels`.

        With no training data, all classes stay equally likely.
        """
        if not len(labels):
            return self
        config = self._design
        windows, _ = self.windows(excerpts.flatten())
        counts = arrays.row_lengths(excerpts)
        offsets = arrays.sizes_to_offsets(counts)
        moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in self.weights.items()
        }
        for step in range(1, config.steps + 1):
            doc_idx = self._random.integers(len(labels), size=config.batch)
            batch = windows[arrays.concat_ranges(offsets[doc_idx], counts[doc_idx])]
            lr = config.learning_rate * min(1.0, 2 * (1 - (step - 1) / config.steps))
            for name, gradient in self.gradients(
                batch, counts[doc_idx], labels[doc_idx]
            ).items():
                self.weights[name] -= lr * _adam_direction(
                    moments[name], gradient, step
                )
        return self

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return windows covering every byte of `texts`, and the count per text (at least one).

        The last window is aligned to the end of its text. Only texts shorter than a window are
        padded.
        """
        length = self._design.window
        stride = length - self._design.overlap
        data, offsets = arrays.flatten_bytes(texts)
        sizes = np.diff(offsets)
        last_starts = np.maximum(sizes - length, 0)
        counts = (last_starts + stride - 1) // stride + 1
        starts = np.minimum(
            arrays.concat_ranges(0, counts) * stride, last_starts.repeat(counts)
        )
        byte_ids = np.concatenate((data, np.zeros(length, np.int16)))
        windows = sliding_window_view(byte_ids, length)[
            offsets[:-1].repeat(counts) + starts
        ]
        windows[np.arange(length) >= sizes.repeat(counts)[:, None]] = _PADDING_ID
        return windows, counts

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per window."""
        batch_size = max(_POSITIONS_PER_PASS // self._design.window, 1)
        pooled = [
            self._responses(self._patches(windows[start : start + batch_size])).max(
                axis=0
            )
            for start in range(0, len(windows), batch_size)
        ]
        return self._head(np.concatenate(pooled))[1]

    def gradients(
        self, windows: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy, averaging window logits per document."""
        weights = self.weights
        patches = self._patches(windows)
        activations = self._responses(patches)
        pooled = activations.max(axis=0)
        max_positions = activations.argmax(axis=0)
        hidden, logits = self._head(pooled)

        errors = softmax(mean_pool_by_document(logits, counts))
        errors[np.arange(len(labels)), labels] -= 1
        d_logits = (errors / (len(labels) * counts[:, None])).repeat(counts, axis=0)
        d_hidden = (d_logits @ weights["output"].T) * (1 - hidden**2)
        d_pooled = d_hidden @ weights["hidden"].T

        # Max pooling passes gradients only to the bytes at each filter's maximum activation.
        max_patches = patches[max_positions, np.arange(len(windows))[:, None]]
        inputs = weights["embedding"][max_patches].reshape(*max_positions.shape, -1)
        d_inputs = (d_pooled[:, :, None] * weights["filters"].T).reshape(
            max_patches.size, -1
        )
        d_embedding = [
            np.bincount(max_patches.ravel(), col, _PADDING_ID + 1) for col in d_inputs.T
        ]
        return {
            "embedding": np.stack(d_embedding, axis=1),
            "filters": np.einsum("wfi,wf->if", inputs, d_pooled) * self._in_width,
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte ids in the widest filter's receptive field, by position and window."""
        padded = np.full((windows.shape[1] + self._span - 1, len(windows)), _PADDING_ID)
        padded[: windows.shape[1]] = windows.T
        return np.stack(
            [padded[n : n + windows.shape[1]] for n in range(self._span)], axis=2
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (position, window, filter)."""
        filters = self.weights["filters"]
        inputs = (
            self.weights["embedding"].take(patches, axis=0).reshape(-1, len(filters))
        )
        return (inputs @ filters).reshape(*patches.shape[:2], -1)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]

    def _normal(self, shape: tuple[int, ...], std: float) -> np.ndarray:
        return self._random.normal(0, std, shape).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def mean_pool_by_document(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Average `rows` per document, where `counts` gives each one's number of consecutive rows."""
    starts = arrays.sizes_to_offsets(counts)[:-1]
    return np.add.reduceat(rows.astype(np.float64), starts) / counts[:, None]


def _adam_direction(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update the first and second `moments` in place and return the bias-corrected direction."""
    for moment, beta, value in zip(moments, _ADAM_BETAS, (gradient, gradient**2)):
        moment += (1 - beta) * (value - moment)
    m_hat, v_hat = (
        moment / (1 - beta**step) for moment, beta in zip(moments, _ADAM_BETAS)
    )
    return m_hat / (np.sqrt(v_hat) + 1e-8)
