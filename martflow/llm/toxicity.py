"""Scores texts for toxicity with a support vector machine on a subsequence string kernel.

The kernel compares two short stretches of text by the triples of letters they share in
order, with gaps allowed and weighed down. So an insult with letters put in, or with
other endings, stays close to the one that was learned. The Nystroem method describes a
stretch by its kernel values with a few landmarks: pieces of words that stand in toxic
and hardly in other documents.

Only documents have labels, and one stretch makes a document toxic. Training therefore
takes the highest-scoring stretches of each document, fits the machine, and looks for
the highest-scoring stretches again. In the end the machine is a table with one weight
per triple, and a text is scored by looking up its triples, whatever the number of
landmarks. The score of a text is that of its most toxic stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martflow.llm.hashing import text_blocks
from martflow.llm.near_duplicates import shingle_sets

# Letters are 1 to 26, other letters' last bytes 27 to 31, and all else is a word end, 0.
LETTERS = 32
_code = np.zeros(256, dtype=np.int32)
_code[65:91] = _code[97:123] = np.arange(1, 27)
_code[128:192] = 27 + np.arange(64) % 5
_code[192:] = -1

STRETCH = 8
GAP_WEIGHT = 0.6
# The second and third letter of a triple, counted from the first, with the triple's weight.
TRIPLES = [(j, k, GAP_WEIGHT ** (k - 2)) for k in range(2, 6) for j in range(1, k)]
PIECE = 5
MARGIN = 2.0
BLOCK = 1 << 18
CODED_BYTES = 1 << 21


def letter_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in one array of bytes, and where each text starts.

    Texts are taken some at a time, as the steps in between need many times their size.
    """
    ends = np.cumsum([len(t) for t in texts])
    parts, starts, size, low = [], [], 0, 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - len(texts[low]) + CODED_BYTES, "right")))
        codes, begin = _letter_codes(texts[low:high])
        parts.append(codes.astype(np.uint8))
        starts.append(begin + size)
        size, low = size + len(codes), high
    return np.concatenate(parts), np.concatenate(starts)


def _letter_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a few texts and where they start.

    A run of other characters is one word end. Letters that stand alone one after the
    other are joined to a word. Word ends as long as a stretch part the texts.
    """
    gap = b"\0" * STRETCH
    data = np.frombuffer(gap.join([b"", *texts, b""]), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts])
    begin = STRETCH * np.arange(1, len(texts) + 1) + np.cumsum(lengths) - lengths
    codes = _code[data]
    end = codes == 0
    keep = codes >= 0
    keep[1:] &= ~(end[1:] & end[:-1]) | (data[1:] == 0)
    starts = np.cumsum(keep)[begin - 1]
    codes = codes[keep]
    end = codes == 0
    alone = np.zeros(len(codes), dtype=bool)
    alone[2:-2] = end[2:-2] & end[:-4] & end[4:] & ~end[1:-3] & ~end[3:-1]
    return codes[~alone], starts - np.cumsum(alone)[starts - 1]


def triple_codes(codes: np.ndarray, j: int, k: int) -> np.ndarray:
    """The triple that starts at each place; the last ones reach into word ends."""
    padded = np.append(codes, np.zeros(k, dtype=codes.dtype))
    size = len(codes)
    return (codes * LETTERS + padded[j:j + size]) * LETTERS + padded[k:k + size]


def stretch_scores(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of the weights of the triples that start in the stretch from each place on."""
    scores = np.empty(len(codes), dtype=np.float32)
    for low in range(0, len(codes), BLOCK):
        part = codes[low:low + BLOCK + 2 * STRETCH].astype(np.int32)
        own = np.zeros(len(part) + STRETCH, dtype=np.float32)
        for j, k, weight in TRIPLES:
            own[:len(part)] += np.float32(weight) * weights[triple_codes(part, j, k)]
        total = np.append(0, np.cumsum(own, dtype=np.float64))
        stop = min(BLOCK, len(codes) - low)
        scores[low:low + stop] = (total[STRETCH:] - total[:-STRETCH])[:stop]
    return scores


def triple_counts(pieces: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For pieces as rows: the triples at each place, with their weight."""
    for j, k, weight in TRIPLES:
        for at in range(pieces.shape[1] - k):
            yield (pieces[:, at] * LETTERS + pieces[:, at + j]) * LETTERS + pieces[
                :, at + k], weight


def landmark_pieces(codes: np.ndarray, starts: np.ndarray, toxic: np.ndarray,
                    count: int) -> np.ndarray:
    """The pieces of five letters that tell toxic documents best, as rows of codes."""
    size = len(codes) - PIECE + 1
    piece = np.zeros(size, dtype=np.int32)
    for i in range(PIECE):
        piece = piece * LETTERS + codes[i:i + size]
    own = [np.unique(part) for part in np.split(piece, starts[1:])]
    pieces, total = np.unique(np.concatenate(own), return_counts=True)
    found, times = np.unique(np.concatenate([o for o, t in zip(own, toxic) if t]),
                             return_counts=True)
    with_piece = np.zeros(len(pieces))
    with_piece[np.searchsorted(pieces, found)] = times
    without = total - with_piece
    share = toxic.mean()
    expected = np.maximum(with_piece + without, 1) * share
    gain = with_piece * np.log(np.maximum(with_piece, 1e-9) / expected) + without * np.log(
        np.maximum(without, 1e-9) / (expected / share * (1 - share)))
    gain[with_piece <= expected] = 0
    best = np.lexsort((pieces, -gain))[:count]
    # Chance alone lifts one of n pieces to a gain of about log(n).
    best = pieces[best[gain[best] > max(MARGIN + np.log(len(pieces)), gain[best[0]] / 20)]
                  if gain[best[0]] > MARGIN + np.log(len(pieces)) else best[:8]]
    return np.stack([best // LETTERS ** i % LETTERS for i in range(PIECE)][::-1], axis=1)


def support_vector_weights(points: np.ndarray, signs: np.ndarray, ridge: float) -> np.ndarray:
    """A linear machine with squared hinge loss; the last column of ``points`` is constant."""
    weights = np.zeros(points.shape[1])
    inside = np.ones(len(points), dtype=bool)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    for _ in range(50):
        near, cost = points[inside], share[inside, None]
        weights = np.linalg.solve(near.T @ (near * cost) + ridge * np.eye(points.shape[1]),
                                  near.T @ (signs[inside] * cost[:, 0]))
        now = signs * (points @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


@dataclass(frozen=True)
class Model:
    """Weights of the triples, and the score at which a stretch counts as toxic."""

    weights: np.ndarray
    bias: float
    steepness: float = 4.0

    def decisions(self, texts: list[bytes]) -> np.ndarray:
        """Above 0 for toxic texts, below for others."""
        if not texts:
            return np.zeros(0)
        codes, starts = letter_codes(texts)
        return np.maximum.reduceat(stretch_scores(codes, self.weights), starts) + self.bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.steepness * np.clip(self.decisions(texts), -50, 50)))


def first_of_copies(texts: list[bytes]) -> np.ndarray:
    """Rows of texts whose lowest shingle no earlier text has: near copies mostly share it."""
    lowest = [s[0] if len(s) else 0 for s in shingle_sets(pa.array(texts, pa.binary()).cast(
        pa.string()))]
    return np.sort(np.unique(np.array(lowest, dtype=np.uint64), return_index=True)[1])


def fit(texts: list[bytes], toxic: np.ndarray, landmarks: int = 192, rounds: int = 4,
        hardest: int = 3, ridge: float = 1e-3) -> Model:
    """Learns from whole texts; without both labels every text scores below 0.5."""
    own = first_of_copies(texts) if len(texts) else []
    texts, toxic = [texts[i] for i in own], toxic[own]
    if toxic.all() or not toxic.any():
        return Model(np.zeros(LETTERS ** 3, dtype=np.float32), -1.0)
    codes, starts = letter_codes(texts)
    pieces = landmark_pieces(codes, starts, toxic, landmarks)
    columns = np.zeros((LETTERS ** 3, len(pieces)), dtype=np.float32)
    for triple, weight in triple_counts(pieces):
        columns[triple, np.arange(len(pieces))] += weight
    columns /= np.linalg.norm(columns, axis=0)
    values, vectors = np.linalg.eigh(columns.T @ columns)
    whiten = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    ends = np.append(starts[1:], len(codes))
    padded = np.append(codes, np.zeros(2 * STRETCH, dtype=codes.dtype))
    weights, calm = columns.max(axis=1), np.zeros(0, dtype=np.int64)
    for _ in range(rounds):
        score = stretch_scores(codes, weights)
        highest = [start + np.argpartition(-score[start:end], most - 1)[:most]
                   for start, end, most in zip(starts, ends, np.where(toxic, 1, hardest))]
        top = np.maximum.reduceat(score, starts)
        # A toxic text without a stretch that stands out among clean ones teaches nothing.
        clear = toxic & (top > np.quantile(top[~toxic], 0.9))
        if not clear.any():
            clear = toxic
        insults = np.concatenate([h for h, t in zip(highest, clear) if t])
        calm = np.union1d(calm, np.concatenate([h for h, t in zip(highest, toxic) if not t]))
        at = np.concatenate([insults, calm])
        stretches = padded[at[:, None] + np.arange(STRETCH + 5)].astype(np.int32)
        kernel = np.zeros((len(at), len(pieces)), dtype=np.float32)
        for j, k, weight in TRIPLES:
            for i in range(STRETCH):
                kernel += np.float32(weight) * columns[(stretches[:, i] * LETTERS + stretches[
                    :, i + j]) * LETTERS + stretches[:, i + k]]
        found = support_vector_weights(
            np.column_stack([kernel @ whiten, np.ones(len(at))]),
            np.repeat([1.0, -1.0], [len(insults), len(calm)]), ridge)
        weights = (columns @ (whiten @ found[:-1])).astype(np.float32)
    return Model(weights, float(found[-1]))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[
        list[bytes], np.ndarray]:
    """Whole texts of up to ``most`` ids of each label with that label, chosen by a hash."""
    marks = labels.select("doc_id", F.col(label).alias("mark")).distinct()
    chosen = [marks.where(F.col("mark") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for value in (0, 1)]
    rows = docs.select("doc_id", "text").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
    return [(r["text"] or "").encode() for r in rows], np.array([r["mark"] == 1 for r in rows], bool)


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Every document as the struct ``doc`` with a ``score`` from 0 to 1; toxic from 0.5 on.

    Whole texts are scored. A null text counts as empty. Repeated rows score alike.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field("text")
            found: list[float] = []
            for _, data, offsets in text_blocks(texts):
                whole = data.tobytes()
                found += model.scores([whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])]).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.float64())], names=["doc", "score"])

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
