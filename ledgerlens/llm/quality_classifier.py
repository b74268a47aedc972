"""Document quality from lines labelled good or bad by a linear-chain conditional random field.

Each line is described by its own shape and that of its neighbours. The field adds how likely good and
bad lines follow each other. Forward-backward gives each line's probability of being good, and the
document's score is their mean weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of the training sample.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 400
STEPS = 200
SYMBOLS = str.maketrans("", "", "#*$%&|<>{}[]=+~^@_\\/")
MARKS = str.maketrans("", "", "!?.,;:")
DIGITS = str.maketrans("", "", "0123456789")
N_SHAPE = 9


def line_shape(line: str, before: str) -> tuple[float, ...]:
    """Numbers between 0 and about 1 that tell prose from tables, shouting, symbols and repetition."""
    words = line.split()
    size, n = max(len(line), 1), max(len(words), 1)
    distinct = len(set(words))
    return (
        min(len(words), 100) / 100,
        (size - len(line.translate(SYMBOLS))) / size,
        (size - len(line.translate(MARKS))) / size * 5,
        (size - len(line.translate(DIGITS))) / size,
        sum(map(str.isupper, words)) / n,
        1 - distinct / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        min(len(line) / n, 20) / 20,
        float(line == before),
    )


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with a word, neighbours' included, and the lines' lengths."""
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    shapes = np.array([line_shape(line, before) for line, before in zip(lines, ["", *lines])], dtype=float).reshape(-1, N_SHAPE)
    # The first and last line stand in for the neighbour they lack.
    before, after = np.concatenate([shapes[:1], shapes[:-1]]), np.concatenate([shapes[1:], shapes[-1:]])
    features = np.concatenate([shapes, before, after, np.ones((len(lines), 1))], axis=1)
    return features, np.array([len(line) for line in lines], dtype=float)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis=axis))


@dataclass
class LineField:
    """``weights`` give a line's score for good; ``follow[a, b]`` the score of b after a."""

    weights: np.ndarray
    follow: np.ndarray

    def marginals(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For the lines of all documents one after the other: each one's probabilities of bad and good.
        Also the expected number of times that each label follows each."""
        lengths = np.array([len(lines) for lines in documents])
        order = np.argsort(-lengths, kind="stable")
        starts = np.append(0, np.cumsum(lengths))[:-1][order]
        lengths = lengths[order]
        emit = np.zeros((int(lengths.sum()), 2))
        emit[:, 1] = np.concatenate(documents) @ self.weights
        forward, backward = emit.copy(), np.zeros_like(emit)
        most = int(lengths[0]) if len(lengths) else 0
        active = [int(np.searchsorted(-lengths, -step, side="left")) for step in range(most + 1)]
        for step in range(1, most):
            at = starts[: active[step]] + step
            forward[at] += _log_sum(forward[at - 1][:, :, None] + self.follow, 1)
        pairs = np.zeros((2, 2))
        for step in range(most - 1, 0, -1):
            at = starts[: active[step]] + step
            ahead = self.follow + (emit[at] + backward[at])[:, None, :]
            backward[at - 1] = _log_sum(ahead, 2)
            joint = forward[at - 1][:, :, None] + ahead
            pairs += np.exp(joint - _log_sum(joint.reshape(-1, 4), 1)[:, None, None]).sum(axis=0)
        both = forward + backward
        return np.exp(both - _log_sum(both, 1)[:, None]), pairs


def fit_line_field(documents: list[np.ndarray], labels: list[int]) -> LineField:
    """Maximise the likelihood of the documents' line labels, each line having its document's label.
    Documents count alike whatever their length."""
    kept = [(lines, label) for lines, label in zip(documents, labels) if len(lines)]
    field = LineField(np.zeros(3 * N_SHAPE + 1), np.zeros((2, 2)))
    if not kept:
        return field
    lines = np.concatenate([x for x, _ in kept])
    weight = np.concatenate([np.full(len(x), 1 / len(x)) for x, _ in kept])
    good = np.concatenate([np.full(len(x), label, dtype=float) for x, label in kept])
    follows = np.zeros((2, 2))
    for x, label in kept:
        follows[label, label] += len(x) - 1
    n_pairs = max(follows.sum(), 1.0)
    moments = [np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4)]
    for step in range(1, STEPS + 1):
        chance, pairs = field.marginals([x for x, _ in kept])
        slope = lines.T @ (weight * (good - chance[:, 1])) / len(kept) - 1e-4 * field.weights
        turn = (follows - pairs) / n_pairs - 1e-2 * field.follow
        slope = np.append(slope, turn.ravel())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.2 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        field = LineField(field.weights + move[:-4], field.follow + move[-4:].reshape(2, 2))
    return field


def fit_quality_model(labelled: DataFrame, text_column: str = "text", label_column: str = "quality") -> LineField:
    """Learn from texts labelled 0 or 1; other rows are left out.

    Uses at most TRAINING_DOCUMENTS documents, those with the smallest text hashes, of at most
    TRAINING_LINES lines each; longer ones are passed over. Only line features reach the driver.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    rows = rows.where("text is not null and label in (0, 1)").where(F.size(F.split("text", "\n")) <= TRAINING_LINES)
    places = rows.select(F.xxhash64("text").alias("place"), "label").distinct().orderBy("place").limit(TRAINING_DOCUMENTS)
    most = places.agg(F.max("place")).first()[0]
    sample = rows.where(F.xxhash64("text") <= F.lit(most)).withColumn("place", F.xxhash64("text")).dropDuplicates(["place", "label"])

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([document_features(text.as_py())[0].astype("<f4").tobytes() for text in texts], pa.binary())

    found = sample.select("place", "label", F.arrow_udf(features, "binary")("text").alias("lines")).toArrow().sort_by("place").to_pylist()
    shape = (-1, 3 * N_SHAPE + 1)
    return fit_line_field([np.frombuffer(row["lines"], "<f4").reshape(shape).astype(float) for row in found], [row["label"] for row in found])


def quality_of(model: LineField):
    """A function from a text column to its quality, 0 to 1. A text without words gets 0."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for begin in range(0, len(texts), 500):
                found = [document_features(text.as_py() or "") for text in texts.slice(begin, 500)]
                chance, _ = model.marginals([lines for lines, _ in found])
                ends = np.cumsum([len(lengths) for _, lengths in found])
                for (_, lengths), end in zip(found, ends):
                    good = chance[end - len(lengths) : end, 1]
                    out.append(min(1.0, float(good @ lengths / lengths.sum())) if len(lengths) else 0.0)
            yield pa.array(out, pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()
