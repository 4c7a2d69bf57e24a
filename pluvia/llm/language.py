"""Language identification by a convolutional network over bytes.

Filters of several widths slide over windows of a text; each filter's highest response
in a window is a feature, and a softmax layer turns the features into probabilities.  The
network is trained in numpy on labelled rows.  For prediction the filters' weights are
summed up in advance for every pair of characters, so that two look-ups serve all widths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
# Bytes as the network sees them: 0 for ASCII characters that are no letters, 1 to 26 for
# a to z, and a class for each byte of other characters.
_CLASS = np.array([b - 96 if 97 <= b <= 122 else b - 101 if b > 127 else 0 for b in range(256)], np.int32)
CLASSES = int(_CLASS.max()) + 1


def text_windows(texts: pa.Array, size: int, block: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of all texts, in blocks: rows of classes, and the text that each belongs to.

    A text has at least one window; its last one is filled up with class 0.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _CLASS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    data = np.concatenate((data, np.zeros(1, np.int32)))
    ends = ends - ends[0]
    count = np.maximum(1, -(-np.diff(ends) // size))
    owner = np.repeat(np.arange(len(texts)), count)
    start = ends[owner] + size * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    for i in range(0, len(owner), block):
        own = owner[i : i + block]
        places = start[i : i + block, None] + np.arange(size)
        yield data[np.where(places < ends[own + 1][:, None], places, len(data) - 1)], own


class ByteNetwork:
    """Filters for each width (width, class, filter), and the softmax layer over their maxima."""

    def __init__(self, labels: list[str], filters: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.5, (w, CLASSES, filters)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * filters, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01, seed: int = 5) -> None:
        """Minimise cross-entropy with Adam; a maximum passes its gradient to the window's best place."""
        rng = np.random.default_rng(seed)
        params = [*self.filters, self.weights, self.bias]
        m, v, t = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), batch):
                own, want = x[order[i : i + batch]], y[order[i : i + batch]]
                n, length = own.shape
                best, peaks = [], []
                for f in self.filters:
                    span = length - len(f) + 1
                    response = sum(f[k][own[:, k : k + span]] for k in range(len(f)))
                    peak = response.argmax(1)
                    peaks.append(peak)
                    best.append(np.take_along_axis(response, peak[:, None], 1)[:, 0])
                features = np.concatenate(best, 1)
                active = np.maximum(features, 0)
                error = self._softmax(active @ self.weights + self.bias)
                error[np.arange(n), want] -= 1
                error /= n
                back = (error @ self.weights.T) * (features > 0)
                grads = []
                for j, (f, peak) in enumerate(zip(self.filters, peaks)):
                    grad, width = np.zeros_like(f), f.shape[2]
                    own_back = back[:, j * width : (j + 1) * width]
                    for k in range(len(f)):
                        np.add.at(grad[k], (np.take_along_axis(own, peak + k, 1), np.arange(width)[None]), own_back)
                    grads.append(grad)
                grads += [active.T @ error, error.sum(0)]
                t += 1
                for p, g, a, b in zip(params, grads, m, v):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    p -= rate * (a / (1 - 0.9**t)) / (np.sqrt(b / (1 - 0.999**t)) + 1e-8)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to a pair of classes at their start, and two places on."""
        first, second = [], []
        for f in self.filters:
            parts = [*f, *[np.zeros_like(f[0])] * (4 - len(f))]
            first.append(parts[0][:, None] + parts[1][None])
            second.append(parts[2][:, None] + parts[3][None])
        return tuple(np.concatenate(t, 2).reshape(CLASSES * CLASSES, -1) for t in (first, second))

    def predict(self, x: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probabilities for each window."""
        padded = np.pad(x, ((0, 0), (0, 3)))
        pairs = padded[:, :-1] * CLASSES + padded[:, 1:]
        features = np.empty((len(x), tables[0].shape[1]), np.float32)
        for i in range(0, len(x), 32):  # small blocks stay in the processor's cache
            own = pairs[i : i + 32]
            response = tables[0].take(own[:, :-2], 0)
            response += tables[1].take(own[:, 2:], 0)
            features[i : i + 32] = response.max(1)
        return self._softmax(np.maximum(features, 0) @ self.weights + self.bias)


def train_language_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", rows_per_label: int = 1500, window: int = 128, epochs: int = 6
) -> ByteNetwork:
    """Train on about ``rows_per_label`` distinct texts of each label, chosen by their hash.

    Copies of a text count once.  Rows without a label or without a letter are not used.  From
    each chosen text the network sees the window in the middle.  The sample is the only thing
    the driver receives.
    """
    text = F.lower(F.col(text_col).cast("string"))
    rows = labelled.select(text.alias("text"), F.col(label_col).cast("string").alias("label")).filter(r"label is not null and text rlike '\\p{L}'")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = {r["label"]: r["count"] for r in rows.select("label", "hash").distinct().groupBy("label").count().collect()}
    labels = sorted(sizes)
    if not labels:
        return ByteNetwork(["und"])
    share = F.create_map(*[F.lit(x) for k in labels for x in (k, min(1.0, rows_per_label / sizes[k]))])
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - window / 2).cast("int"))
    chosen = rows.filter(F.pmod("hash", F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)
    sample = chosen.select(F.substring("text", middle, F.lit(window)).alias("text"), "label", "hash").distinct().toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")]).combine_chunks()
    network = ByteNetwork(labels)
    if len(sample):
        blocks = list(text_windows(sample.column("text").combine_chunks(), window))
        x, owner = (np.concatenate(b) for b in zip(*blocks))
        network.train(x, np.searchsorted(labels, sample.column("label").to_pylist())[owner], epochs)
    return network


def predict_language(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text", window: int = 128) -> DataFrame:
    """One row for each document: ``doc_id, lang_pred, score``.

    Every window of the text is classified; the probabilities are averaged, weighted by the
    letters in each window, and the best label wins.  A text that is null or has no letter is
    ``und`` with score 0.  Rows are never merged or dropped, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, tables = model.value, model.value.pair_tables()
        labels = np.array([*network.labels, "und"], object)
        for batch in batches:
            chance = np.zeros((batch.num_rows, len(network.labels)))
            total = np.full(batch.num_rows, 1e-9)
            for x, owner in text_windows(batch.column(1), window):
                letters = (x > 0).sum(1)
                np.add.at(chance, owner, network.predict(x, tables) * letters[:, None])
                np.add.at(total, owner, letters)
            chance /= total[:, None]
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(known, chance.argmax(1), len(network.labels))
            score = np.where(known, np.minimum(chance.max(1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(labels[best], pa.string()), pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    text = F.col(text_col).cast("string")
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(text).alias("text"), known.alias("known"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
