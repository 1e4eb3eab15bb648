"""Extract the main text of web pages with a recurrent block labeller (after Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks, each encoded from its tag path, its hashed words and a few numeric
features. A bidirectional LSTM processes the whole sequence, so each block is classified in the context of the
entire page. The model has a fixed size and is serialized with the tasks, so inference needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8, xxhash64

from lotledger.llm.frames import named
from lotledger.llm.html_blocks import PATH_BUCKETS, TextBlock, extract_blocks
from lotledger.llm.lstm import gradients, init_weights, run_forward, sigmoid
from lotledger.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_batches,
    spaced_words,
)

WORD_BUCKETS = 2**16
PATH_WIDTH = 16
WORD_WIDTH = 4
MEASURES = 4
HIDDEN = 24

# Limits on the pages and total characters collected to the driver for training.
MAX_TRAINING_PAGES = 5000
MAX_TRAINING_CHARS = 2**26

_PAGES_PER_BATCH = 32
_LEARNING_RATE = 0.02


class _Bags(NamedTuple):
    """Bags of hashed features. Bag i is `buckets[bounds[i]:bounds[i + 1]]` and is never empty."""

    buckets: np.ndarray
    bounds: np.ndarray

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        return np.add.reduceat(embeddings.take(self.buckets, axis=0), self.bounds[:-1])

    def take(self, bag_indices: np.ndarray) -> "_Bags":
        sizes = self.bounds[bag_indices + 1] - self.bounds[bag_indices]
        return _Bags(
            self.buckets[concat_ranges(self.bounds[bag_indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def spread(self, grad_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through `sums`, returning the buckets in use and the gradients of their embeddings."""
        unique_buckets, inverse = np.unique(self.buckets, return_inverse=True)
        grad_tokens = np.repeat(grad_sums, np.diff(self.bounds), axis=0)
        return unique_buckets, np.column_stack(
            [np.bincount(inverse, column) for column in grad_tokens.T]
        )


class _Pages(NamedTuple):
    """Block features for a batch of pages. Page j spans blocks `bounds[j]` to `bounds[j + 1]` (exclusive)."""

    paths: _Bags
    words: _Bags
    measures: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[list[TextBlock]]) -> "_Pages":
        blocks = list(chain.from_iterable(pages))
        path_buckets = np.fromiter(
            chain.from_iterable(block.path for block in blocks), np.int64
        )
        paths = _Bags(
            path_buckets, lengths_to_offsets([len(block.path) for block in blocks])
        )
        word_buckets = [np.empty(0, np.int32)]
        word_counts = []
        for tokens in map(
            spaced_words,
            iter_text_batches(
                pa.array([block.text for block in blocks], pa.large_string())
            ),
        ):
            word_buckets.append((tokens.hashes() % WORD_BUCKETS).astype(np.int32))
            word_counts += np.diff(tokens.bounds).tolist()
        words = _Bags(np.concatenate(word_buckets), lengths_to_offsets(word_counts))
        link_density, num_closed, num_opened = np.reshape(
            [block[2:] for block in blocks], (-1, 3)
        ).T
        log_length = np.log(np.diff(words.bounds).clip(max=200)) / 2 - 1
        numeric_features = np.column_stack(
            [
                log_length,
                2 * link_density,
                num_closed.clip(max=4) - 1,
                num_opened.clip(max=4) - 1,
            ]
        )
        return cls(
            paths,
            words,
            numeric_features.astype(np.float32),
            lengths_to_offsets(list(map(len, pages))),
        )

    def take(self, page_indices: np.ndarray) -> tuple["_Pages", np.ndarray]:
        """Return the selected pages and the original indices of their blocks."""
        sizes = self.bounds[page_indices + 1] - self.bounds[page_indices]
        block_indices = concat_ranges(self.bounds[page_indices], sizes)
        return (
            _Pages(
                self.paths.take(block_indices),
                self.words.take(block_indices),
                self.measures[block_indices],
                lengths_to_offsets(sizes),
            ),
            block_indices,
        )


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier with `paths` and `words` embeddings, `forward` and `backward` LSTMs, and an `output` layer."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "BlockLabeller":
        """Initialize a model. Embeddings start at zero, so tags and words not seen in training have no effect."""
        input_size = PATH_WIDTH + WORD_WIDTH + MEASURES
        return cls(
            {
                "paths": np.zeros((PATH_BUCKETS, PATH_WIDTH), np.float32),
                "words": np.zeros((WORD_BUCKETS, WORD_WIDTH), np.float32),
                "forward": init_weights(input_size, HIDDEN, rng),
                "backward": init_weights(input_size, HIDDEN, rng),
                "output": rng.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32),
            }
        )

    def _states(self, pages: _Pages, traces: tuple = (None, None)) -> np.ndarray:
        mean_word_embeddings = (
            pages.words.sums(self.weights["words"])
            / np.diff(pages.words.bounds).astype(np.float32)[:, None]
        )
        inputs = np.hstack(
            [
                pages.paths.sums(self.weights["paths"]),
                mean_word_embeddings,
                pages.measures,
            ]
        )
        forward = run_forward(
            self.weights["forward"], inputs, pages.bounds, False, traces[0]
        )
        backward = run_forward(
            self.weights["backward"], inputs, pages.bounds, True, traces[1]
        )
        return np.hstack([forward, backward, np.ones((len(inputs), 1), np.float32)])

    def chances(self, pages: _Pages) -> np.ndarray:
        """Return the probability that each block is main text."""
        return sigmoid(self._states(pages) @ self.weights["output"])

    def gradients(
        self, pages: _Pages, is_main: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return the gradients of the mean log loss, as (affected rows, gradient) for each weight array."""
        traces = ([], [])
        output_weights = self.weights["output"]
        states = self._states(pages, traces)
        grad_logits = (sigmoid(states @ output_weights) - is_main) / len(is_main)
        grads = {"output": (slice(None), grad_logits @ states)}
        grad_inputs = 0
        for name, trace, output_slice in zip(
            ("forward", "backward"), traces, np.split(output_weights[:-1], 2)
        ):
            grad_weights, grad_lstm_inputs = gradients(
                self.weights[name], trace, np.outer(grad_logits, output_slice)
            )
            grads[name], grad_inputs = (
                slice(None),
                grad_weights,
            ), grad_inputs + grad_lstm_inputs
        grad_words = (
            grad_inputs[:, PATH_WIDTH : PATH_WIDTH + WORD_WIDTH]
            / np.diff(pages.words.bounds)[:, None]
        )
        return grads | {
            "paths": pages.paths.spread(grad_inputs[:, :PATH_WIDTH]),
            "words": pages.words.spread(grad_words),
        }

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        blocks = [extract_blocks(html) for html in htmls]
        pages = _Pages.of(blocks)
        is_main = (self.chances(pages) >= 0.5).tolist()
        return [
            " ".join(block.text for block in compress(page, is_main[start:end]))
            for page, (start, end) in zip(blocks, pairwise(pages.bounds))
        ]


def fit_labeller(
    examples: Sequence[tuple[str, Sequence[str]]], steps: int = 300, seed: int = 0
) -> BlockLabeller:
    """Train a labeller with Adam on (HTML, main block texts) pairs. The texts must be in document order."""
    pages, labels = [], []
    for html, main_blocks in examples:
        if blocks := extract_blocks(html):
            pages.append(blocks)
            unmatched = list(reversed(main_blocks))
            labels += [
                bool(unmatched and unmatched[-1] == block.text and unmatched.pop())
                for block in blocks
            ]
    if not pages:
        raise ValueError("There is no labelled page with any text to learn from")
    dataset = _Pages.of(pages)
    is_main = np.array(labels, np.float32)

    rng = np.random.default_rng(seed)
    labeller = BlockLabeller.untrained(rng)
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in labeller.weights.items()
    }
    for step in range(1, steps + 1):
        batch, block_indices = dataset.take(
            rng.choice(len(pages), min(_PAGES_PER_BATCH, len(pages)), replace=False)
        )
        step_size = (
            _LEARNING_RATE
            * min(2 - 2 * (step - 1) / steps, 1)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, (rows, grad) in labeller.gradients(
            batch, is_main[block_indices]
        ).items():
            first_moment, second_moment = moments[name]
            first_moment[rows] = 0.9 * first_moment[rows] + 0.1 * grad
            second_moment[rows] = 0.99 * second_moment[rows] + 0.01 * grad**2
            # The epsilon keeps rare words and attribute tokens from getting full-size updates from tiny gradients.
            labeller.weights[name][rows] -= (
                step_size * first_moment[rows] / (np.sqrt(second_moment[rows]) + 1e-5)
            )
    return labeller


def train_labeller(
    labelled: DataFrame,
    *,
    max_pages: int = MAX_TRAINING_PAGES,
    max_chars: int = MAX_TRAINING_CHARS,
    steps: int = 300,
) -> BlockLabeller:
    """Train on a bounded sample of the `html` and `main_blocks` columns, skipping rows where either is null."""
    pages_df = labelled.dropna(subset=["html", "main_blocks"]).withColumn(
        "lot", xxhash64("html", "main_blocks")
    )
    sampled_hashes = []
    for row_hash, num_chars in (
        pages_df.select("lot", length("html"))
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
        .collect()
    ):
        if num_chars <= max_chars:
            max_chars -= num_chars
            sampled_hashes.append(row_hash)
    sample = (
        pages_df.filter(col("lot").isin(sampled_hashes))
        .select("html", "main_blocks")
        .distinct()
        .collect()
    )
    return fit_labeller(sorted(sample), steps)


def with_main_text(
    pages_df: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's main blocks in document order, joined by spaces. Duplicate rows are kept.

    Pages are parsed in full, even if long or malformed. Null or empty pages and pages with no main block yield ''.
    """

    @arrow_udf("string")
    def extract_main_text(htmls: pa.Array) -> pa.Array:
        texts = [
            text
            for batch in iter_text_batches(htmls)
            for text in labeller.main_texts(batch.to_pylist())
        ]
        return pa.array(texts, pa.string())

    return pages_df.withColumn(
        "text", extract_main_text(make_valid_utf8(named(html_column)))
    )
