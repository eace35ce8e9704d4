"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from min-max hashing: under each of ``PERMUTATIONS`` hash functions a
document keeps both its smallest and its largest shingle hash, which gives two signature
values for one evaluation.  Signatures are cut into bands, and documents that share a band
fall into one candidate group.  Within a candidate group, links are decided on the full
shingle sets, so a band can only propose a link, never make one.

Two documents at the similarity limit of 0.85 share none of the 32 bands of six values with
a chance of 3 in 10 million, and more alike ones with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.components import connected_components
from tabflow.llm.storage import key_filter, stored

SHINGLE_WORDS = 5
PERMUTATIONS = 96
BAND_VALUES = 6
#: A block of a candidate group holds about this many sets, and this many shingles, at most.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 4_000_000

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 2**31, (PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RNG.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32)
_PLACES = _RNG.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer words
    than a shingle has its whole word sequence as its only shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    sums = np.full(count, width, np.uint64)
    for place in range(width):
        sums += codes[place : place + count] * _PLACES[place]
    return np.unique(_scrambled(sums))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the min-max signature of a non-empty shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = [], []
    for start in range(0, len(short), 512):
        hashed = short[start : start + 512] * _FACTORS + _OFFSETS
        low.append(hashed.min(axis=1))
        high.append(hashed.max(axis=1))
    signature = np.concatenate([np.min(low, axis=0), np.max(high, axis=0)]).astype(np.uint64)
    bands = signature.reshape(-1, BAND_VALUES)
    keys = (bands * _PLACES[:BAND_VALUES]).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64) * _PLACES[-1]
    return _scrambled(keys).view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every row; the last two are null without words."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles) if len(shingles) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": keys, "bands": bands})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>"
    return docs.select("doc_id", "text").mapInPandas(work, schema)


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(set_key, group) of every set that shares a band with another one.

    Each set is tied to the least set of each of its bands, so a crowded band costs as many
    ties as it has sets.
    """
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("set_key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(least.select("band", "first"), "shared-bands")
    ties = banded.where(key_filter(shared.select("band"))("band")).join(shared, "band")
    groups = connected_components(ties.select(F.col("set_key").alias("a"), F.col("first").alias("b")))
    return groups.select(F.col("node").alias("set_key"), F.col("component").alias("group"))


def links_between(shingles: list[np.ndarray], percent: int) -> np.ndarray:
    """Square matrix: which sets share at least ``percent`` percent of their union."""
    sizes = np.array([len(s) for s in shingles], np.int64)
    owner = np.repeat(np.arange(len(shingles)), sizes)
    _, code, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    # Only shingles of several sets count; they are renumbered and taken in slabs of columns.
    number = np.cumsum(times > 1) - 1
    shared = times[code] > 1
    owner, code = owner[shared], number[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(shingles), len(shingles)))
    for start in range(0, int(number[-1]) + 1, 4096):
        a, b = np.searchsorted(code, [start, start + 4096])
        held = np.zeros((len(shingles), 4096), np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    return linked


def _confirmed(percent: int):
    """Links of the sets in one pair of blocks, as one link from each set to the first it reaches."""

    def work(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_key")
        linked = links_between([np.frombuffer(s, np.uint64) for s in block["shingles"]], percent)
        reached = np.arange(len(block))
        while True:
            step = np.where(linked, reached[None, :], len(block)).min(axis=1)
            if (step == reached).all():
                break
            reached = step
        keys = block["set_key"].to_numpy()
        moved = reached != np.arange(len(block))
        return pd.DataFrame({"a": keys[moved], "b": keys[reached[moved]]})

    return work


def _links(docs: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join all alike sets of each candidate group.

    A large group is cut into blocks, and each two blocks meet in a task of their own, so no
    task holds more than two blocks whatever the group's size.
    """
    members = stored(groups.join(sets.select("set_key", "least_id", "n_shingles"), "set_key"), "group-members")
    totals = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("words"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("words") / BLOCK_SHINGLES)).cast("int")
    wanted = stored(
        members.join(totals.select("group", blocks.alias("blocks")), "group").drop("n_shingles"), "wanted-sets"
    )

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text).tobytes() for text in batch["text"]]
            # A doc_id may stand for several texts; only the one that was asked for counts.
            right = [xxhash.xxh3_128_digest(f) == key for f, key in zip(found, batch["set_key"])]
            yield batch[["group", "blocks", "set_key"]].assign(shingles=found)[right]

    texts = docs.select("doc_id", "text").where(key_filter(wanted.select("least_id"))("doc_id"))
    rows = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["least_id"])).select("text", "group", "blocks", "set_key")
    full = rows.mapInPandas(work, "group binary, blocks int, set_key binary, shingles binary")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        full.select("group", "set_key", "shingles", own.alias("own"), other.alias("other"))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .groupBy("group", "x", "y")
        .applyInPandas(_confirmed(percent), "a binary, b binary")
    )


def near_duplicate_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Two documents are linked if their distinct five-word shingles have at least ``percent``
    percent of their union in common.  ``component_id`` is the smallest doc_id reachable over
    links, a document's own included, and only documents that bear it are ``kept``.

    Null texts and texts without words have no shingles and are linked with nothing, not even
    with each other.  Repeated rows are returned as often as given.  A null doc_id never names
    a group unless the whole group has none; such rows are not kept.  Other columns are left
    out, and an empty table gives an empty result.
    """
    rows = stored(_sketches(docs), "sketches")
    sets = stored(
        rows.where("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        ),
        "shingle-sets",
    )
    linked = connected_components(_links(docs, sets, _candidate_groups(sets), percent))
    grouped = stored(
        sets.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
        .where("copies > 1 or component is not null")
        .select("set_key", "least_id", F.coalesce("component", "set_key").alias("component")),
        "linked-sets",
    )
    names = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(grouped.join(names, "component").select("set_key", "component_id"), "named-sets")
    component_id = F.coalesce("component_id", "doc_id")
    return rows.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
    )
