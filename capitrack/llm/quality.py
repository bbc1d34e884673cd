"""Text quality from document statistics by kernel ridge regression.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of a text.  Every
partition sums its share of the normal equations, Spark adds the shares up, and the driver solves one
small system.  Isotonic regression turns the fitted values into shares of good documents.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capitrack.llm.examples import label_per_document
from capitrack.session import cut_lineage

FEATURES = 256
KERNEL_WIDTH = 3.0  # in standard deviations of the statistics
RIDGE = 1e-3  # per labelled document
CALIBRATION_STEPS = 1_000
WORD = re.compile(r"\S+")
STATISTICS = ("length", "word_length", "upper", "digits", "signs", "spaces", "other_signs", "distinct_words",
              "repeated_words", "plain_words", "line_length", "distinct_lines")
PROSE_SIGNS = np.frombuffer(b".,;:'\"-?()", np.uint8)


def text_statistics(text: str) -> list[float]:
    """The STATISTICS of a text: logarithms of lengths, and shares between 0 and 1; zeros for an empty one."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = counts.sum()
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    signs, spaces, high = counts[33:127].sum() - upper - lower - digits, counts[:33].sum(), counts[128:].sum()
    lines = [x for x in text.split("\n") if x]
    return [np.log1p(len(words)), np.log(size / len(words)), upper / max(1, upper + lower + high), digits / size,
            signs / size, spaces / size, (signs - counts[PROSE_SIGNS].sum()) / size,
            len(set(words)) / len(words), sum(map(str.__eq__, words, words[1:])) / len(words),
            sum(map(str.isalpha, words)) / len(words), np.log(size / max(1, len(lines))),
            len(set(lines)) / max(1, len(lines))]


class FourierMap:
    """Features whose inner products approximate a Gaussian kernel over standardised statistics."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        draw = np.random.default_rng(20_240)
        self.mean, self.scale = mean, np.where(deviation > 1e-9, deviation, 1.0) * KERNEL_WIDTH
        self.directions = draw.standard_normal((len(mean), FEATURES - 1))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES - 1)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([np.ones((len(waves), 1)), waves * np.sqrt(2 / FEATURES)])


def isotonic(values: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares that fit best: steps' mean ``values`` and shares, for rows sorted by value."""
    blocks: list[list[float]] = []
    for v, p, n in zip(values, positives, counts, strict=True):
        blocks.append([v * n, p, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last, strict=True)]
    total = np.array(blocks).reshape(-1, 3)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def _sum_vectors(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``.

    Learns from all texts of ``docs`` whose ``doc_id`` has a ``quality`` label in ``labels``.  Only a
    row's text sets its score; missing and empty texts score as a text whose statistics are all 0.
    Without labels every score is 0.5.
    """
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t or "") for t in texts], dtype=object)

    measured = cut_lineage(docs.select("doc_id", measure("text").alias("statistics")))
    known = measured.join(label_per_document(labels, "quality"), "doc_id").select("statistics", "label")
    each = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = known.agg(F.count(F.lit(1)), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not moments[0]:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    fourier = FourierMap(*np.array(moments[1:], float).reshape(2, -1))

    def normal_equations(batches):
        sums = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            z = fourier(np.stack(batch["statistics"]))
            sums += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"row": range(FEATURES), "sums": list(sums)})

    summed = (known.mapInPandas(normal_equations, "row long, sums array<double>")
              .groupBy("row").applyInPandas(_sum_vectors, "row long, sums array<double>").orderBy("row").collect())
    system = np.array([r["sums"] for r in summed])
    weights = np.linalg.solve(system[:, :-1] + RIDGE * moments[0] / FEATURES * np.eye(FEATURES), system[:, -1])

    @F.pandas_udf("double")
    def fitted(statistics: pd.Series) -> pd.Series:
        return pd.Series(fourier(np.stack(statistics)) @ weights if len(statistics) else [], dtype=float)

    step = F.round(fitted("statistics") * CALIBRATION_STEPS)
    steps = (known.select(step.alias("step"), "label").groupBy("step")
             .agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("step").collect())
    at, share = isotonic(*np.array([tuple(r) for r in steps], float).T)

    @F.pandas_udf("double")
    def calibrated(statistics: pd.Series) -> pd.Series:
        values = fourier(np.stack(statistics)) @ weights if len(statistics) else np.zeros(0)
        return pd.Series(np.interp(values * CALIBRATION_STEPS, at, share))

    return measured.select("doc_id", calibrated("statistics").alias("score"))
