"""Packing tokenised documents into sequences of bounded length, best fit decreasing.

The longest pieces are placed first, each into the open sequence with the least room
that still holds it.  Pieces of equal length are alike to that rule, so the placement is
worked out once for the whole corpus from the number of pieces of each length: a table
no longer than a sequence.  Every piece then finds its place from its length and its
rank among the pieces of that length.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm.storage import free_name

END_OF_DOCUMENT = 1
#: Pieces of one length are ranked in so many separate groups.
SPREAD = 256


class WordTokenizer(dict):
    """Token ids of whole texts, with the ids of words seen before kept.

    The vocabulary's splitting rule never joins characters across a space or a line
    break, so a text's ids are those of its words in a row.  Plain Latin words are split
    into letters, digits and signs first, which repeat far more often than whole words.
    """

    LIMIT = 500_000
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    PLAIN = regex.compile(r"[\x21-\x7E\xA1-\xFF]+")

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        # The vocabulary spells bytes as characters: visible ones as themselves, the
        # others as the characters from 256 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        self.spelling = {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}

    def _part(self, part: str) -> bytes:
        spelt = part.encode("utf-8").decode("latin-1").translate(self.spelling)
        ids = [token.id for token in self.tokenizer.model.tokenize(spelt)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._word(word)
        return ids

    def _word(self, word: str) -> bytes:
        if "<|" in word or not self.PLAIN.fullmatch(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        out = b""
        for part in self.PARTS.findall(word.lower()):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self._part(part)
            out += ids
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if len(self) > self.LIMIT:
            self.clear()
        if len(self.parts) > self.LIMIT:
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """(doc_id, piece, start, length, tokens) of every row of ``docs``.

    A document's ids end with one end-of-document id; a null text counts as empty.  Only
    documents longer than ``capacity`` are cut, into pieces of that length and a rest.
    ``tokens`` holds little-endian unsigned 32-bit ids.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    tokens = ids[start * 4 : (start + capacity) * 4]
                    rows.append((doc_id, piece, start, len(tokens) // 4, tokens))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, tokens binary"
    return docs.select("doc_id", "text").mapInPandas(work, schema)


class OpenSequences:
    """Sequences with room left: a segment tree over the room finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)  # ranges of sequences below each node
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.tree[node] += change
            node //= 2

    def add(self, room: int, first: int, n: int) -> None:
        """``n`` sequences numbered from ``first`` have ``room`` left."""
        if n and room:
            self.ranges[room].append((first, n))
            self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take out (room, first, n): the sequences with the least room of at least ``length``."""
        node = self.leaves + length
        while not self.tree[node]:
            while node % 2:  # a right child: nothing is further right below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.tree[node]
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.ranges[room].pop()


def best_fit(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Placement of ``counts[length]`` pieces of each length, best fit decreasing.

    A row of the result covers a run of equal pieces: length, rank of the first among the
    pieces of its length, first sequence, pieces in each sequence, and the first piece's
    offset there.  Rows are ordered by length and rank.
    """
    runs, open_ones, used = [], OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = open_ones.tightest(length)
            if found is None:
                n = -(-left // (capacity // length))
                found, used = (capacity, used, n), used + n
            room, first, n = found
            each = room // length  # the tightest sequence stays the tightest until it is full
            full = min(n, left // each)
            if full:
                runs.append((length, rank, first, each, capacity - room))
                open_ones.add(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:
                runs.append((length, rank, first + full, left, capacity - room))
                open_ones.add(room - left * length, first + full, 1)
                full, left = full + 1, 0
            open_ones.add(room, first + full, n - full)
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) plus sequence_id and offset.

    ``pieces`` is read three times and should be a stored table.  Sequences are filled
    from offset 0 without gaps.  Repeated rows are packed as often as given; an empty
    table gives an empty result.
    """
    part, own, earlier, place_name = (free_name(pieces, n) for n in ("part", "own", "earlier", "place"))
    split = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SPREAD))
    groups = pieces.groupBy("length", split.alias(part)).count()
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = best_fit(counts, capacity)
    keys = runs[:, 0] << 44 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame(
            {"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * length.to_numpy()}
        )

    before = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(earlier))
    number = F.row_number().over(Window.partitionBy("length", part).orderBy("doc_id", "piece"))
    ranked = pieces.withColumn(part, split).withColumn(own, number).join(starts, ["length", part])
    placed = ranked.withColumn(place_name, place("length", F.col(earlier) + F.col(own) - 1))
    return placed.select(*pieces.columns, f"{place_name}.*")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, tokens) with the ids of each sequence's pieces in their places."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    tokens = F.aggregate(pieces, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["tokens"]))
    return packed.groupBy("sequence_id").agg(tokens.alias("tokens"))
