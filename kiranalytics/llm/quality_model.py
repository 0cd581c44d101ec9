"""Score the quality of whole documents with a calibrated kernel classifier.

A document is described by statistics of its text (lengths, shares of kinds of
characters, repetition). Random Fourier features of these approximate a
Gaussian kernel. Partitions sum up the normal equations of a ridge regression on
the labels, which one small solve turns into weights. Isotonic regression on a
part of the labelled rows kept out of that fit turns raw scores into
probabilities.

Null and empty texts have zero statistics and get a score like any other. Of
repeated or conflicting labels for one id the mean counts. Without labels every
score is 0.5; labels of one kind give their mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiranalytics.llm.tree_sum import tree_sum
from kiranalytics.llm.words import slices, words_of
from kiranalytics.sources.storage import cut_lineage

#: Kinds of byte whose shares of a text are statistics.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n\r",
    "stop": b".,;:",
    "shout": b"!?",
    "mark": b"#$%&*@^~+=",
    "bar": b"|<>{}[]\\/_",
    "quote": b"'\"()-",
    "other": bytes(range(128, 256)),
}
STATISTICS = ("words", "word_length", "length_spread", *BYTE_KINDS, "distinct", "repeated")
WAVES = 256
RIDGE = 1e-3
BINS = 1000


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    kinds = np.zeros((256, len(BYTE_KINDS)))
    for i, members in enumerate(BYTE_KINDS.values()):
        kinds[list(members), i] = 1
    out = np.zeros((len(column), len(STATISTICS)))
    row = 0
    for part in slices(column):
        words = words_of(part)
        lengths = (words.ends - words.starts).astype(float)
        for a, b in zip(words.bounds, words.bounds[1:]):
            if b > a:
                hashes, length = words.hashes[a:b], lengths[a:b]
                raw = words.data[words.starts[a] : words.ends[b - 1]]
                shares = np.bincount(raw, minlength=256) @ kinds / len(raw)
                ordered = np.sort(hashes)
                distinct = 1 + np.count_nonzero(ordered[1:] != ordered[:-1])
                repeated = np.count_nonzero(hashes[1:] == hashes[:-1])
                out[row] = [np.log1p(b - a), length.mean(), length.std(), *shares, distinct / (b - a), repeated / (b - a)]
            row += 1
    return out


@dataclass
class QualityModel:
    """Means and spreads of the statistics, random waves, their weights, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        cosines = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / self.waves.shape[1])
        return np.hstack([cosines, np.ones((len(scaled), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.curve), 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence nearest to ``values`` by weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools[-1]
            pools[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, calibrate: Column, text: str = "text", width: float = 3.0) -> QualityModel:
    """Learn from all rows of ``labels`` (``doc_id``, ``quality``) that have a document.

    ``calibrate`` is a condition on ``doc_id``: those rows shape the calibration
    curve and the others the regression. ``width`` is the kernel's.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    statistics = F.arrow_udf(lambda column: pa.array(list(text_statistics(column))), "array<double>")
    described = docs.select("doc_id", statistics(F.col(text)).alias("statistics"))  # so that no text is shuffled
    rows = described.join(known, "doc_id").select(calibrate.alias("calibrate"), F.col("quality").cast("double"), "statistics")
    rows = cut_lineage(rows, "quality-statistics")

    n = len(STATISTICS)
    every = [F.get("statistics", i) for i in range(n)]
    sums = rows.agg(F.count(F.lit(1)), F.avg("quality"), *[F.avg(c) for c in every], *[F.stddev_pop(c) for c in every]).first()
    rng = np.random.default_rng(11)
    model = QualityModel(
        mean=np.zeros(n), spread=np.ones(n), waves=rng.normal(size=(n, WAVES)) / width,
        phases=rng.uniform(0, 2 * np.pi, WAVES), weights=np.zeros(WAVES + 1), curve=(np.array([0.0]), np.array([0.5])),
    )
    if not sums[0]:
        return model
    model.mean = np.array(sums[2 : 2 + n], float)
    model.spread = np.maximum(np.array(sums[2 + n :], float), 1e-6)
    size = WAVES + 1

    def equations(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(np.array(batch.column("statistics").to_pylist()).reshape(-1, n))
            total += z.T @ np.column_stack([z, batch.column("quality").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    total = tree_sum(rows.where("not calibrate").mapInArrow(equations, "total binary"), size * (size + 1)).reshape(size, -1)
    model.weights = np.linalg.solve(total[:, :-1] + np.eye(size) * RIDGE * max(1.0, total[-1, -2]), total[:, -1])

    raw = F.arrow_udf(lambda s: pa.array(model.raw(np.array(s.to_pylist()).reshape(-1, n))), "double")
    binned = (
        rows.where("calibrate").select(F.round(raw("statistics") * BINS / 4).alias("bin"), "quality")
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("quality").alias("mean")).orderBy("bin").collect()
    )
    if binned:
        fitted = isotonic(np.array([r["mean"] for r in binned]), np.array([float(r["n"]) for r in binned]))
        model.curve = (np.array([r["bin"] for r in binned]) * 4 / BINS, fitted)
    else:
        model.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality."""
    return F.arrow_udf(lambda column: pa.array(model.score(text_statistics(column))), "double")(text)
