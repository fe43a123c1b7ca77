"""Finds the main text of web pages with a recurrent labeller of their blocks.

A bidirectional LSTM reads all blocks of a page in order and decides for each whether it
belongs to the main text, so a block is judged by what stands before and after it. A block
comes in as two vectors: one sums up the elements around it, the other its hashed words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martflow.llm.hashing import text_blocks, word_hashes
from martflow.llm.page_blocks import PLACES, Block, page_blocks
from martflow.llm.page_samples import sample_pages

WORDS = 4096
SIZE = 16
# Blocks that run through the network at once, padding included.
BATCH_BLOCKS = 1 << 14
SAMPLE_PAGES = 2000
ROUNDS = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Direction:
    """An LSTM's weights; the gates are input, forget, output and new value, side by side."""

    taken: np.ndarray
    kept: np.ndarray
    bias: np.ndarray

    def run(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of ``x`` (steps, rows, values); padding leaves zeros."""
        steps, rows, _ = x.shape
        entered = x @ self.taken + self.bias
        state = memory = np.zeros((rows, SIZE), dtype=np.float32)
        states, trace = np.empty((steps, rows, SIZE), dtype=np.float32), []
        for t in range(steps):
            gates = entered[t] + state @ self.kept
            opened, new = _sigmoid(gates[:, :3 * SIZE]), np.tanh(gates[:, 3 * SIZE:])
            into, forget, out = np.split(opened, 3, axis=1)
            before, earlier = state, memory
            memory = (forget * memory + into * new) * real[t]
            shown = np.tanh(memory)
            state = out * shown * real[t]
            states[t] = state
            trace.append((before, earlier, into, forget, out, new, shown))
        return states, trace

    def gradients(self, x: np.ndarray, real: np.ndarray, trace: list, wanted: np.ndarray) -> tuple:
        """Gradients of the weights and of ``x`` from those of the states."""
        change = np.empty((*x.shape[:2], 4 * SIZE), dtype=np.float32)
        kept = np.zeros_like(self.kept)
        state = memory = np.zeros_like(wanted[0])
        for t in range(len(x) - 1, -1, -1):
            before, earlier, into, forget, out, new, shown = trace[t]
            state = (state + wanted[t]) * real[t]
            memory = (memory + state * out * (1 - shown ** 2)) * real[t]
            change[t] = np.concatenate([memory * new * into * (1 - into), memory * earlier * forget * (1 - forget),
                                        state * shown * out * (1 - out), memory * into * (1 - new ** 2)], axis=1)
            kept += before.T @ change[t]
            state, memory = change[t] @ self.kept.T, memory * forget
        flat = change.reshape(-1, 4 * SIZE)
        return x.reshape(len(flat), -1).T @ flat, kept, flat.sum(0), change @ self.taken.T


@dataclass
class Labeller:
    """Vectors of places and words, two directions, and the weights of their states."""

    places: np.ndarray
    words: np.ndarray
    forward: Direction
    backward: Direction
    weights: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        both = [w for d in (self.forward, self.backward) for w in (d.taken, d.kept, d.bias)]
        return [self.places, self.words, *both, self.weights, self.bias]


def _new_labeller(chance: np.random.Generator) -> Labeller:
    draw = lambda *shape: (chance.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    direction = lambda: Direction(draw(2 * SIZE, 4 * SIZE), draw(SIZE, 4 * SIZE),
                                  np.repeat([0, 1, 0, 0], SIZE).astype(np.float32))
    return Labeller(draw(PLACES, SIZE) * 10, draw(WORDS, SIZE) * 10, direction(), direction(),
                    draw(2 * SIZE), np.zeros(1, dtype=np.float32))


@dataclass
class Encoded:
    """Blocks as hashed places and words, flat, with where those of each block start."""

    places: np.ndarray
    place_starts: np.ndarray
    words: np.ndarray
    word_starts: np.ndarray


def _encode(blocks: Sequence[Block]) -> Iterator[Encoded]:
    """The blocks in runs whose texts take a few megabytes."""
    counts = np.append(0, np.cumsum([len(b.places) for b in blocks]))
    places = np.fromiter((p for b in blocks for p in b.places), np.int64, counts[-1])
    for row, data, offsets in text_blocks(pa.array([b.text for b in blocks], pa.large_string())):
        words, starts = word_hashes(data, offsets)
        end = row + len(offsets) - 1
        yield Encoded(places[counts[row]:counts[end]], counts[row:end + 1] - counts[row],
                      (words % np.uint64(WORDS)).astype(np.int64), starts)


def _sums(vectors: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each block; zeros for a block without any."""
    total = np.zeros((len(starts) - 1, SIZE), dtype=np.float32)
    some = np.flatnonzero(np.diff(starts))
    if len(some):
        total[some] = np.add.reduceat(vectors[numbers], starts[some])
    return total


def _spread(values: np.ndarray, numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The reverse of ``_sums``: for each vector, the values of all blocks that use it."""
    total = np.zeros((size, SIZE), dtype=np.float32)
    order = np.argsort(numbers, kind="stable")
    used, first = np.unique(numbers[order], return_index=True)
    if len(used):
        block = np.repeat(np.arange(len(values)), np.diff(starts))
        total[used] = np.add.reduceat(values[block[order]], first)
    return total


def _inputs(model: Labeller, part: Encoded) -> np.ndarray:
    count = np.maximum(np.diff(part.word_starts), 1)[:, None]
    return np.hstack([_sums(model.places, part.places, part.place_starts),
                      _sums(model.words, part.words, part.word_starts) / count]).astype(np.float32)


def _padded(starts: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block numbers of ``pages`` as (steps, pages), and which of them are real."""
    length = starts[pages + 1] - starts[pages]
    step = np.arange(length.max())[:, None]
    real = step < length
    return np.where(real, starts[pages] + step, 0), real


def _groups(starts: np.ndarray) -> Iterator[np.ndarray]:
    """Pages with blocks, those of about the same length together."""
    length = np.diff(starts)
    pages = np.argsort(length, kind="stable")[np.count_nonzero(length == 0):]
    while len(pages):
        # The last page is the longest, so this many fit when padded to its length.
        count = max(1, BATCH_BLOCKS // int(length[pages[-1]]))
        yield pages[-count:]
        pages = pages[:-count]


def _logits(model: Labeller, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
    mask = real[:, :, None].astype(np.float32)
    ahead, first = model.forward.run(x, mask)
    back, second = model.backward.run(x[::-1], mask[::-1])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    return states @ model.weights + model.bias, (mask, first, second, states)


def label_blocks(model: Labeller, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the main text."""
    starts = np.append(0, np.cumsum([len(p) for p in pages])).astype(np.int64)
    blocks = [b for page in pages for b in page]
    if not blocks:
        return [np.zeros(0, dtype=bool) for _ in pages]
    inputs = np.concatenate([_inputs(model, part) for part in _encode(blocks)])
    chosen = np.zeros(len(blocks), dtype=bool)
    for group in _groups(starts):
        numbers, real = _padded(starts, group)
        chosen[numbers[real]] = _logits(model, inputs[numbers], real)[0][real] > 0
    return np.split(chosen, starts[1:-1])


def _learn(model: Labeller, part: Encoded, starts: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of all parameters for some pages, in the order of ``parameters``."""
    inputs = _inputs(model, part)
    numbers, real = _padded(starts, np.arange(len(starts) - 1))
    x = inputs[numbers]
    logits, (mask, first, second, states) = _logits(model, x, real)
    error = ((_sigmoid(logits) - truth[numbers]) * real / real.sum()).astype(np.float32)
    wanted = error[:, :, None] * model.weights
    *ahead, x_ahead = model.forward.gradients(x, mask, first, wanted[:, :, :SIZE])
    *back, x_back = model.backward.gradients(x[::-1], mask[::-1], second, wanted[::-1, :, SIZE:])
    change = np.zeros_like(inputs)
    change[numbers[real]] = (x_ahead + x_back[::-1])[real]
    share = change[:, SIZE:] / np.maximum(np.diff(part.word_starts), 1)[:, None]
    places = _spread(change[:, :SIZE], part.places, part.place_starts, PLACES)
    words = _spread(share, part.words, part.word_starts, WORDS)
    return [places, words, *ahead, *back, np.tensordot(error, states, 2), error.sum(keepdims=True)[0]]


def fit(samples: Sequence[tuple[str, Sequence[str]]], rounds: int = ROUNDS, seed: int = 7,
        pages_at_once: int = 25, rate: float = 0.01) -> Labeller:
    """Learns from pages and the blocks of their main text, with Adam steps that get smaller."""
    chance = np.random.default_rng(seed)
    model = _new_labeller(chance)
    pages = [(page_blocks(page), set(texts)) for page, texts in samples]
    pages = [(blocks, texts) for blocks, texts in pages if blocks]
    parameters = model.parameters()
    mean, spread = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step, steps = 0, rounds * -(-len(pages) // pages_at_once)
    for _ in range(rounds):
        # Steps take pages of like length, in any order, as padding costs time.
        order = np.argsort([len(page) + 5 * chance.random() for page, _ in pages])
        for at in chance.permutation(np.arange(0, len(order), pages_at_once)):
            some = [pages[i] for i in order[at:at + pages_at_once]]
            blocks = [b for page, _ in some for b in page]
            starts = np.append(0, np.cumsum([len(page) for page, _ in some]))
            truth = np.array([b.text in texts for page, texts in some for b in page], dtype=np.float32)
            step += 1
            for part in _encode(blocks):
                for p, g, m, v in zip(parameters, _learn(model, part, starts, truth), mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (1 - (step - 1) / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def main_texts(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """``page``, the whole row as a struct, and ``text``, the main text of its ``html``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and comments of readers: its blocks in page order, one per line. It is
    empty for a null or empty page and for one without such blocks. Rows are independent of
    each other, repeated ones give the same text again, and an empty table stays empty.

    Without a ``model``, one is fitted to ``SAMPLE_PAGES`` pages written for that purpose.
    """
    model = model or fit(sample_pages(SAMPLE_PAGES))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [page_blocks(page) for page in batch["html"].to_pylist()]
            texts = ["\n".join(b.text for b, kept in zip(page, chosen) if kept)
                     for page, chosen in zip(blocks, label_blocks(model, blocks))]
            yield pa.RecordBatch.from_arrays([batch["page"], pa.array(texts, pa.string())], ["page", "text"])

    rows = pages.select(F.struct("*").alias("page"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, StructType([rows.schema["page"], StructField("text", StringType())]))
