"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit for each bit position that is set in over half of
its shingle hashes.  Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

Fingerprints within ``max_bits`` of each other are found by the generalised pigeonhole
principle: cut the 64 bits into m partitions with thresholds t_i >= -1 that sum to
``max_bits - m + 1``; then any such pair differs in at most t_i bits in some partition i.
Correlated bits go into the same partition, and m and the thresholds are those with the
least estimated work for this corpus, so larger corpora get wider keys and more probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.components import connected_components
from tabflow.llm.storage import stored, without

BITS = 64
SEED = 42
#: Work of writing and shuffling one probe row, in candidate comparisons.
ROW_COST = 50.0


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer
    words than a shingle hashes its whole word sequence; a null text or one without
    words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        hashes = digest(joined, SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-shingle_words]])
        spans = zip(starts.tolist(), (ends[shingle_words - 1 :] - 1).tolist())
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(rows), 65536):
        ones += np.unpackbits(rows[start : start + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(rows)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; other columns are left out."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(codes, np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(work, f"doc_id {kind}, fingerprint long")


@dataclass(frozen=True)
class Partition:
    """Bit positions (0 is the highest bit) and the most bits that may differ in them."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(self.bits)

    def flips(self) -> list[int]:
        """Every change of at most ``threshold`` of the bits, none included."""
        return [_signed(c) for k in range(self.threshold + 1) for c in combinations(self.bits, k)]


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _joint_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, how many have both set."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            raw = batch["fingerprint"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n).astype(np.int64)})

    rows = prints.select("fingerprint").mapInPandas(work, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in rows.collect():  # 4,097 sums, whatever the number of documents
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _grouped_bits(joint: np.ndarray) -> list[int]:
    """All bit positions, each followed by the one most correlated with it that is left."""
    p = np.diag(joint)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    strength = np.abs((joint - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    order = [int(strength.sum(axis=0).argmax())]
    while len(order) < BITS:
        near = strength[order[-4:]].sum(axis=0)
        near[order] = -1
        order.append(int(near.argmax()))
    return order


def _difference_odds(bits: list[int], joint: np.ndarray) -> np.ndarray:
    """P(two fingerprints differ in k of ``bits``), taking the bits two by two as independent."""
    odds = np.ones(1)
    for start in range(0, len(bits), 2):
        pair = bits[start : start + 2]
        if len(pair) == 1:
            p = joint[pair[0], pair[0]]
            own = np.array([p * p + (1 - p) ** 2, 2 * p * (1 - p)])
        else:
            a, b = pair
            both, x, y = joint[a, b], joint[a, a] - joint[a, b], joint[b, b] - joint[a, b]
            none = max(0.0, 1 - both - x - y)
            own = np.array([both**2 + x**2 + y**2 + none**2, 2 * (both + none) * (x + y), 2 * (both * none + x * y)])
        odds = np.convolve(odds, own)
    return odds


def plan_partitions(n: int, joint: np.ndarray, max_bits: int) -> list[Partition]:
    """The partitions and thresholds of least estimated work for ``n`` fingerprints.

    ``joint`` has the share of fingerprints with both bits set.  For each number of
    partitions, dynamic programming over them gives the cheapest thresholds with the
    required sum; work counts candidate comparisons and probe rows.
    """
    order = _grouped_bits(joint)
    best: tuple[float, list[Partition]] | None = None
    for m in range(2 if max_bits else 1, max_bits + 2):
        parts = [[int(b) for b in x] for x in np.array_split(order, m)]
        budget = max_bits - m + 1
        # (thresholds so far) by their sum, with the least work.
        plans: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for part in parts:
            odds = _difference_odds(part, joint)
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for total, (work, chosen) in plans.items():
                for t in range(-1, max_bits + 1):
                    rows = sum(comb(len(part), k) for k in range(t + 1))
                    pairs = n * n / 2 * float(odds[: t + 1].sum())
                    more = work + (pairs + ROW_COST * n * (1 + rows) if t >= 0 else 0.0)
                    if total + t not in step or more < step[total + t][0]:
                        step[total + t] = (more, (*chosen, t))
            plans = step
        work, chosen = plans[budget]
        if best is None or work < best[0]:
            best = work, [Partition(tuple(p), t) for p, t in zip(parts, chosen) if t >= 0]
    return best[1]


def _keys(parts: list[Partition], probe: bool) -> Column:
    """One row for each partition: its number and the fingerprint's bits in it.

    With ``probe``, also a row for every allowed change of those bits.
    """

    def keys(number: int, part: Partition) -> Column:
        own = F.col("fingerprint").bitwiseAND(F.lit(part.mask))
        flips = F.array(*[F.lit(f) for f in (part.flips() if probe else [0])])
        return F.transform(flips, lambda flip: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(flip).alias("key")))

    return F.explode(F.concat(*[keys(i, part) for i, part in enumerate(parts)]))


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links that one task finds, as one link from each fingerprint to the least it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    yield pd.DataFrame({"a": list(parent), "b": [root(x) for x in list(parent)]}, dtype=np.int64)


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` of each other.

    Each task compares all candidates that share a key, but passes on one link for each
    fingerprint, so a dense group costs links in proportion to its size.
    """
    n, joint = _joint_counts(prints)
    parts = plan_partitions(n, joint / max(n, 1), max_bits)
    own = prints.select(F.col("fingerprint").alias("a"), _keys(parts, False).alias("k")).select("a", "k.*")
    probes = prints.select(F.col("fingerprint").alias("b"), _keys(parts, True).alias("k")).select("b", "k.*")
    near = own.join(probes, ["part", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    return near.select("a", "b").mapInPandas(_stars, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, a document's own
    included.  Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are returned as often as given; a null doc_id never names a group
    unless the whole group has none.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    members = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = stored(grouped.groupBy("component").agg(F.min("least_id").alias("component_id")), "component-names")
    named = stored(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each near-duplicate group.

    Documents are told apart by doc_id: rows that repeat one count as one document, of
    which one row stays, and so do all rows without a doc_id.
    """
    groups = stored(near_duplicate_groups(docs, shingle_words, max_bits), "near-duplicates")
    own = F.col("doc_id").eqNullSafe(F.col("component_id"))
    members = groups.groupBy("doc_id").agg(F.max(own).alias("stays"), F.count(F.lit(1)).alias("n"))
    dropped = stored(members.where("not stays").select("doc_id"), "dropped-ids")
    repeated = stored(members.where("stays and n > 1").select("doc_id"), "repeated-ids")
    return without(docs, dropped, repeated, ["doc_id"])
