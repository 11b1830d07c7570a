"""Document quality from a chain of line labels.

A linear-chain conditional random field labels every line of a text good or
bad from what the line and its neighbours look like.  The forward-backward
marginals, weighted by line length, give the bad share of the document, and a
one-variable calibration turns that share into the probability that the
document is good.

Only documents carry labels, so lines are labelled in two steps: a line model
first learns from its document's label; in bad documents, lines that look like
good text are then relabelled good (at least the worst one stays bad), and
the chain is trained on the result.

Training uses at most ``TRAINING_DOCS`` labelled documents, picked by a hash of
their id.  The model is a few hundred numbers; scoring is one pass over the texts.

Edge cases: a NULL or empty text scores the share of good training documents;
without training rows of both kinds every text scores that share, or 0.5 with none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.words import SpanHasher
from billwise.session import ship_package

TRAINING_DOCS = 6000
# Texts are taken up in pieces of about this size, which bounds the memory of a task.
_PIECE_BYTES = 1 << 19

# Kinds of bytes whose shares describe a line.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c",
          b".,;:?'\"()-", b"!", b"|", b"#$%&*@^~+=<>\\/_{}[]`"]
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _kind, _members in enumerate(_KINDS):
    _KIND_OF[list(_members)] = _kind


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line lengths in bytes, and the number of lines of each text.

    An empty text has one empty line.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    n_lines = np.array([t.count(b"\n") + 1 for t in texts])
    doc = np.repeat(np.arange(len(texts)), n_lines)
    line = np.repeat(np.arange(len(ends)), lengths + 1)
    kinds = len(_KINDS) + 1
    counts = np.bincount(line * kinds + _KIND_OF[data], minlength=len(ends) * kinds).reshape(-1, kinds).astype(float)
    counts[:, -1] -= 1  # its line end
    shares = counts / np.maximum(lengths, 1)[:, None]
    blank = (data == 32) | (data == 10)
    word_start = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    word_end = np.flatnonzero(blank & np.concatenate([[False], ~blank[:-1]]))
    hasher = SpanHasher(data)
    words, at = hasher(word_start, word_end), line[word_start]
    n_words = np.bincount(at, minlength=len(ends))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (at[1:] == at[:-1])
    repeats = np.bincount(at[again], minlength=len(ends)) / np.maximum(n_words, 1)
    _, same, times = np.unique(hasher(starts, ends) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                               return_inverse=True, return_counts=True)
    own = np.column_stack([shares, repeats, np.log1p(lengths) / 8, np.minimum(lengths / np.maximum(n_words, 1), 30) / 10,
                           (times[same] > 1) & (lengths > 0)])
    first = np.zeros(len(ends), bool)
    first[np.cumsum(n_lines) - n_lines] = True
    last = np.roll(first, -1)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    return np.column_stack([own, before, after, first, last, np.ones(len(ends))]), lengths, n_lines


def forward_backward(good: np.ndarray, moves: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each move between neighbours.

    ``good`` is each line's score for good over bad; ``moves[a, b]`` the score of b following a.
    All documents advance together, one line a step, longest first.
    """
    order = np.argsort(-n_lines, kind="stable")
    sizes, starts = n_lines[order], (np.cumsum(n_lines) - n_lines)[order]
    local = np.column_stack([np.zeros(len(good)), good])
    ahead, behind = local.copy(), np.zeros_like(local)
    active = [starts[:np.searchsorted(-sizes, -t, "left")] + t for t in range(1, int(sizes.max(initial=0)))]
    for at in active:
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + moves[0], ahead[at - 1, 1:] + moves[1])
    for at in reversed(active):
        next_line = local[at] + behind[at]
        behind[at - 1] = np.logaddexp(moves[:, 0] + next_line[:, :1], moves[:, 1] + next_line[:, 1:])
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    later = np.concatenate([np.zeros(0, np.int64), *active])
    pairs = np.exp(ahead[later - 1][:, :, None] + moves + (local[later] + behind[later])[:, None, :]
                   - total[later][:, None, None])
    return np.exp(both[:, 1] - total), pairs.sum(0)


@dataclass
class QualityModel:
    """Weights of the chain and the calibration of its bad share."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float
    prior: float

    def bad_share(self, features: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        """Length-weighted share of bad lines of each document."""
        good, _ = forward_backward(features @ self.weights, self.moves, n_lines)
        starts = np.cumsum(n_lines) - n_lines
        return np.add.reduceat((1 - good) * lengths, starts) / np.maximum(np.add.reduceat(lengths, starts), 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of every text to be good."""
        out = np.full(len(texts), self.prior)
        filled = [i for i, t in enumerate(texts) if t.strip()]
        if filled and self.slope:
            share = self.bad_share(*line_features([texts[i] for i in filled]))
            out[filled] = _sigmoid(self.offset + self.slope * _spread(share))
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _spread(share: np.ndarray) -> np.ndarray:
    """Log odds of a share, kept finite."""
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def _ascend(gradient, size: int, steps: int, rate: float = 0.1) -> np.ndarray:
    """Maximise by Adam steps of a falling rate."""
    x, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        x += rate * (1 - t / (steps + 1)) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-9)
    return x


def train(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Fit the model to documents labelled 1 (good) or 0 (bad)."""
    keep = [i for i, t in enumerate(texts) if t.strip()]
    labels = np.asarray(labels, float)
    prior = float(labels.mean()) if len(labels) else 0.5
    y_doc = labels[keep]
    if not len(y_doc) or y_doc.min() == y_doc.max():
        return QualityModel(np.zeros(1), np.zeros((2, 2)), 0.0, 0.0, prior)
    filled = [texts[i] for i in keep]  # 100 at a time, which bounds the memory
    x, lengths, n_lines = (np.concatenate(c) for c in zip(*(line_features(filled[i:i + 100]) for i in range(0, len(filled), 100))))
    spread_of = x.std(0) + 0.01  # so that all features learn at the same pace
    x = x / spread_of
    width, y = x.shape[1], np.repeat(y_doc, n_lines)
    line_weights = _ascend(lambda w: x.T @ (y - _sigmoid(x @ w)) / len(y) - 1e-4 * w, width, 400)
    looks = x @ line_weights
    starts = np.cumsum(n_lines) - n_lines
    worst = looks == np.repeat(np.minimum.reduceat(looks, starts), n_lines)
    y = np.where((y == 0) & (looks > 0) & ~worst, 1.0, y)
    inner = np.ones(len(y), bool)
    inner[starts] = False
    later = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[later - 1].astype(int), y[later].astype(int)), 1)

    def gradient(v: np.ndarray) -> np.ndarray:
        good, expected = forward_backward(x @ v[:width], v[width:].reshape(2, 2), n_lines)
        return np.concatenate([x.T @ (y - good), (seen - expected).ravel()]) / len(y) - 1e-4 * v

    fitted = _ascend(gradient, width + 4, 300)
    model = QualityModel(fitted[:width], fitted[width:].reshape(2, 2), 1.0, 0.0, prior)
    spread = _spread(model.bad_share(x, lengths, n_lines))
    model.weights = model.weights / spread_of
    line = np.column_stack([np.ones(len(spread)), spread])
    model.offset, model.slope = map(float, _ascend(
        lambda w: line.T @ (y_doc - _sigmoid(line @ w)) / len(y_doc), 2, 1500, 0.2))
    return model


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_docs: int = TRAINING_DOCS) -> QualityModel:
    """Train on at most ``max_docs`` of the labelled documents."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key"))
              .agg(F.max(label).alias("_label")).orderBy(F.xxhash64("_key"), "_key").limit(max_docs))
    # At most ``max_docs`` short rows, so the texts need not be shuffled.
    rows = (docs.select(F.col(key).alias("_key"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("_text"))
            .join(F.broadcast(chosen), "_key").groupBy("_key").agg(F.min("_text"), F.min("_label")).orderBy("_key").collect())
    return train([bytes(r[1]) for r in rows], np.array([r[2] for r in rows]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, piece, size = [], [], 0
            for value in batch:
                piece.append(value.as_py() or b"")
                size += len(piece[-1])
                if size >= _PIECE_BYTES:
                    out.append(model.score(piece))
                    piece, size = [], 0
            out.append(model.score(piece) if piece else np.zeros(0))
            yield pa.array(np.concatenate(out), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double").asNondeterministic()(F.encode(text, "UTF-8"))


def with_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each text is good."""
    ship_package(docs.sparkSession)
    return docs.withColumn(into, quality_score(F.col(text), model))
