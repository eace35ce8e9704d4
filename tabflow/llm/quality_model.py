"""Document quality by a factorisation machine.

The score is a linear function of the features plus all their pairwise products, whose
weights are inner products of short factor vectors.  The pairs cost no more than the
features themselves, since

    sum over i<j of <v_i, v_j> x_i x_j  =  1/2 sum over f of (sum v_if x_i)^2 - sum v_if^2 x_i^2.

Features are hashed words, statistics of the text's structure, and its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import free_name

WORD_BUCKETS = 1024
_BYTES = np.arange(256)
#: Byte values whose share of the text is a feature.
BYTE_CLASSES = (
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"#*$%&")),
    np.isin(_BYTES, list(b"|<>{}[]\\~^_=")),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b".,;:")),
    _BYTES == 10,
)
N_FEATURES = WORD_BUCKETS + len(BYTE_CLASSES) + 6


class Features:
    """Feature vectors of texts; the buckets of words seen before are kept."""

    LIMIT = 500_000

    def __init__(self) -> None:
        self.buckets: dict[str, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """The features of one whole text; a null text counts as empty."""
        text = text or ""
        out = np.zeros(N_FEATURES, np.float32)
        words = text.lower().split()
        counts = Counter(words)
        if len(self.buckets) > self.LIMIT:
            self.buckets = {}
        known = self.buckets
        for word in set(counts).difference(known):
            known[word] = crc32(word.encode("utf-8", "surrogatepass")) % WORD_BUCKETS
        if words:
            buckets = np.fromiter(map(known.__getitem__, counts), np.int64, len(counts))
            weights = np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)))
            own = np.bincount(buckets, weights, WORD_BUCKETS)
            out[:WORD_BUCKETS] = own / np.sqrt((own**2).sum())
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        sizes = np.bincount(raw, minlength=256)
        shares = [sizes[c].sum() / max(len(raw), 1) for c in BYTE_CLASSES]
        lines = [line for line in text.split("\n") if line]
        out[WORD_BUCKETS:] = [
            *[min(1.0, 5 * share) for share in shares],
            np.log1p(len(words)) / 8,
            np.log1p(len(text)) / 10,
            min(len(text) / max(len(words), 1) / 12, 2.0),
            len(counts) / max(len(words), 1),
            len(set(lines)) / max(len(lines), 1),
            1.0 if words else 0.0,
        ]
        return out


@dataclass
class FactorisationMachine:
    """Weights of single features and factor vectors of their pairs."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x**2) @ (self.factors**2)
        return self.bias + x @ self.linear + 0.5 * pairs.sum(axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, passes: int = 30, rate: float = 0.02, seed: int = 1) -> FactorisationMachine:
    """Fit by Adam steps on the logistic loss, over mini-batches of 256 rows.

    Without rows of both labels the machine scores everything alike, at the share of
    label 1 (one half without any row).
    """
    rng = np.random.default_rng(seed)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(x.shape[1], np.float32), np.zeros((x.shape[1], rank), np.float32))
    if len(np.unique(y)) < 2:
        return model
    params = [np.array([model.bias], np.float32), model.linear, rng.normal(0, 0.05, model.factors.shape).astype(np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(passes):
        order = rng.permutation(len(y))
        for start in range(0, len(y), 256):
            rows = x[order[start : start + 256]]
            model = FactorisationMachine(float(params[0][0]), params[1], params[2])
            error = ((model.scores(rows) - y[order[start : start + 256]]) / len(rows)).astype(np.float32)
            sums = rows @ params[2]
            slopes = [
                np.array([error.sum()]),
                rows.T @ error + 1e-5 * params[1],
                rows.T @ (error[:, None] * sums) - ((rows**2).T @ error)[:, None] * params[2] + 1e-5 * params[2],
            ]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                params[i] = params[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for checks: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> FactorisationMachine:
    """Fit on documents whose ``labels.quality`` is known and not held out.

    At most ``most_rows`` of them are used, picked by a hash of doc_id; their features
    are all that reaches the driver.
    """
    picked = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in batches:
            rows = [features.of(t).astype(np.float16).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": rows, "y": batch["quality"]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # most_rows short rows
        .mapInPandas(work, f"doc_id {kind}, x binary, y int")
        .toPandas()
        .sort_values(["doc_id", "x"])
        .head(most_rows)
    )
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, N_FEATURES).astype(np.float32)
    return fit(x, rows["y"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, column: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and the score, from 0 to 1, in ``column``; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for texts in batches:
            out = [np.zeros(0)]
            for start in range(0, len(texts), 512):
                block = np.stack([features.of(t) for t in texts.iloc[start : start + 512]])
                out.append(model.scores(block))
            yield pd.Series(np.concatenate(out), dtype="float64")

    return docs.withColumn(column, score("text"))


def classify_quality(docs: DataFrame, labels: DataFrame, least: float = 0.7, most_rows: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    ``predicted`` is 1 from a score of ``least`` on.  Repeated rows are scored alike; a
    null doc_id is never held out; an empty table gives an empty result.
    """
    scored = score_quality(docs.select("doc_id", "text"), train_quality_model(docs, labels, most_rows))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= least).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7, most_rows: int = 20_000) -> DataFrame:
    """``docs`` without the documents that score below ``least``, columns unchanged.

    Null texts are scored like empty ones and repeated rows alike.
    """
    score = free_name(docs, "quality_score")
    return score_quality(docs, train_quality_model(docs, labels, most_rows), score).where(F.col(score) >= least).select(*docs.columns)
