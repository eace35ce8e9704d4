"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it; a document's
score is the sum of the log-probabilities of its words.

Words are spelled in three symbols of an alphabet of 32, and the network predicts one
symbol after another.  Spellings follow how often words occur in the whole corpus: words
are laid out by frequency, and each of the 32,768 spellings covers about the same share of
all text.  So a frequent word has a spelling of its own, and rare ones share it with a few
others of like frequency, from which counts tell them apart.  Before any training, the
probabilities are those of the counts; the network learns what the neighbours change.

Training runs where the data lie: every task goes over its own documents, starting from
the same parameters, and the results are averaged by the number of examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import stored

SYMBOLS = 32
LEVELS = 3
SPELLINGS = SYMBOLS**LEVELS
#: Stands for the space around a text.
SPACE = SPELLINGS
#: A word is listed if its share of all words is at least one in this many, so there are
#: never more listed words than this, however large the corpus.
MOST_LISTED = 2**20
#: Neighbours of a word that the network sees, by distance.  It sees their first two symbols.
WINDOW = (-2, -1, 1, 2)
SEEN = SPELLINGS // SYMBOLS + 1
WIDTH = 24
#: Words in one training step: few at first, more as the network settles.
FIRST_BATCH, BATCH = 256, 4096
ONES = np.ones((SYMBOLS, 1), np.float32)
SAME = np.eye(SYMBOLS, dtype=np.float32)
#: Words that a task holds before it works on them.
AT_ONCE = 1_000_000
#: Tasks that add up the parameters of all others.
ADDERS = 16


class WordKeys(dict):
    """64-bit keys of words, kept once they are worked out.

    Even among a billion words, two that share a key are unlikely.
    """

    LIMIT = 500_000

    def __missing__(self, word: str) -> int:
        key = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        key = self[word] = key - (key >> 63 << 64)
        return key

    def of(self, text: str | None) -> np.ndarray:
        """The key of each word of a whole text, lower-cased; a null text has none."""
        words = (text or "").lower().split()
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def word_keys() -> WordKeys:
    """One table a process, so that later tasks find the words of earlier ones."""
    return WordKeys()


def with_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, words) of every row: the keys of the text's words, eight bytes each."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = word_keys()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [keys.of(text).tobytes() for text in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(work, f"doc_id {kind}, words binary")


def _in_parts(values: Iterable[bytes], width: int) -> Iterator[list[bytes]]:
    """The same values in lists of about ``AT_ONCE`` words."""
    part, size = [], 0
    for value in values:
        part.append(value)
        size += len(value) // width
        if size >= AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts, by its key."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _in_parts((words for batch in batches for words in batch["words"]), 8):
            words, n = np.unique(np.frombuffer(b"".join(part), np.int64), return_counts=True)
            yield pd.DataFrame({"word": words, "n": n})

    return texts.select("words").mapInPandas(work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The spelling of every word, and its log-probability among the words spelled alike.

    Listed words are held by key.  The others, each rarer than one word in a million, take
    their spelling from their key, behind those of the listed words.
    """

    words: np.ndarray
    spellings: np.ndarray
    within: np.ndarray
    rare_from: int  # first spelling of the words that are not listed
    rare_within: np.ndarray  # by spelling, from there on
    shares: np.ndarray  # of all text, by spelling

    @staticmethod
    def rare_spellings(listed: int, rare: int) -> int:
        """Number of spellings left to words that are not listed, by both groups' occurrences."""
        if not rare:
            return 0
        return min(max(round(SPELLINGS * rare / (listed + rare)), 1), SPELLINGS - (listed > 0))

    @staticmethod
    def of(words: np.ndarray, counts: np.ndarray, rare: int, rare_words: np.ndarray) -> Vocabulary:
        """From the listed words, the others' occurrences, and their number by spelling."""
        order = np.lexsort((words, -counts))
        seen = counts[order].astype(np.float64)
        first = SPELLINGS - len(rare_words)
        before = np.cumsum(seen) - seen
        spellings = np.minimum(before / max(seen.sum(), 1) * first, first - 1).astype(np.int64)
        total = np.bincount(spellings, seen, SPELLINGS)
        within = np.log(seen) - np.log(total[spellings])
        total[first:] = rare * rare_words / max(rare_words.sum(), 1)
        by_key = np.argsort(words[order])
        return Vocabulary(
            words[order][by_key], spellings[by_key].astype(np.uint16), within[by_key].astype(np.float32),
            first, -np.log(np.maximum(rare_words, 1)).astype(np.float32), total / max(total.sum(), 1),
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The spelling of each word, and its log-probability among those spelled alike."""
        spellings, within = np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.float32)
        if len(self.rare_within):
            place = keys % len(self.rare_within)
            spellings, within = (self.rare_from + place).astype(np.uint16), self.rare_within[place]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
            listed = self.words[at] == keys
            spellings, within = np.where(listed, self.spellings[at], spellings), np.where(listed, self.within[at], within)
        return spellings, within


def read_vocabulary(texts: DataFrame) -> Vocabulary:
    """The vocabulary of all texts, from the keys of their words."""
    counts = stored(word_counts(texts), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_listed = F.col("n") * MOST_LISTED >= total
    found = counts.where(is_listed).toArrow()
    words, n = found["word"].to_numpy(), found["n"].to_numpy()
    rare = total - int(n.sum())
    rare_words = np.zeros(Vocabulary.rare_spellings(total - rare, rare), np.int64)
    if rare:
        place = F.pmod("word", F.lit(len(rare_words))).alias("place")
        by_place = counts.where(~is_listed).groupBy(place).count().toArrow()  # one row a spelling
        rare_words[by_place["place"].to_numpy()] = by_place["count"].to_numpy()
    return Vocabulary.of(words, n, rare, rare_words)


def spelled(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, spellings, within) of every row: two bytes for each word, and the sum of the
    words' log-probabilities among those spelled alike."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            found = [known.look_up(np.frombuffer(words, np.int64)) for words in batch["words"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spellings": [s.tobytes() for s, _ in found], "within": np.array([w.sum(dtype=np.float64) for _, w in found], np.float64)})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(work, f"doc_id {kind}, spellings binary, within double")


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The spellings of several texts with space around each, and the places of their words."""
    space = np.full(2, SPACE, np.uint16).tobytes()
    row = np.frombuffer(space + space.join(texts) + space, np.uint16)
    return row, np.flatnonzero(row != SPACE)


class WindowNetwork:
    """One hidden layer over the neighbours, from which a word's symbols are predicted in turn.

    The symbols before it scale the hidden layer for the next one.  Each prediction starts
    from the symbol's share among all words that begin alike.
    """

    def __init__(self, shares: np.ndarray, seed: int = 1) -> None:
        self.inputs = np.random.default_rng(seed).normal(0, 0.2, (len(WINDOW) * SEEN, WIDTH)).astype(np.float32)
        self.scales = [np.ones((SYMBOLS, WIDTH), np.float32) for _ in range(1, LEVELS)]
        self.outputs = [np.zeros((WIDTH, SYMBOLS), np.float32) for _ in range(LEVELS)]
        self.starts: list[np.ndarray] = []
        with np.errstate(divide="ignore"):
            for level in range(LEVELS):
                parts = shares.reshape(SYMBOLS**level, SYMBOLS, -1).sum(axis=2)
                parts /= np.maximum(parts.sum(axis=1, keepdims=True), 1e-300)
                self.starts.append(np.log(parts).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        """All trained parameters."""
        return [self.inputs, *self.scales, *self.outputs]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def set_flat(self, values: np.ndarray) -> None:
        for part, new in zip(self.parts(), np.split(values, np.cumsum([p.size for p in self.parts()])[:-1])):
            part[:] = new.reshape(part.shape)

    def hidden(self, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which inputs the neighbours of each word switch on, and the hidden layer."""
        cells = np.concatenate([(row[at + shift] >> 5) + np.uint16(i * SEEN) for i, shift in enumerate(WINDOW)])
        return cells, np.tanh(self.inputs.take(cells, axis=0).reshape(len(WINDOW), len(at), WIDTH).sum(axis=0))

    def symbol(self, level: int, hidden: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """exp(logits) of the symbol at ``level`` and their sums, given the symbols before."""
        logits = hidden @ self.outputs[level]
        np.minimum(logits, 40, out=logits)
        logits += self.starts[level].take(before, axis=0)
        np.exp(logits, out=logits)
        return logits, logits @ ONES

    def log_probabilities(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the spelling at each place, given the words around it."""
        own = row[at].astype(np.int64)
        hidden, total, each = self.hidden(row, at)[1], np.zeros(len(at)), np.arange(len(at))
        for level in range(LEVELS):
            upto = own >> 5 * (LEVELS - 1 - level)
            if level:
                hidden = hidden * self.scales[level - 1].take(upto >> 5 & 31, axis=0)
            parts, sums = self.symbol(level, hidden, upto >> 5)
            total += np.log(np.maximum(parts[each, upto & 31], 1e-30) / sums[:, 0])
        return total


class Trainer:
    """Gradient steps with a rate for each parameter that falls with its past slopes."""

    def __init__(self, network: WindowNetwork, rate: float = 0.3) -> None:
        self.network, self.rate = network, rate
        self.past = {id(p): np.full_like(p, 1e-4) for p in network.parts()}

    def move(self, part: np.ndarray, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        past = self.past[id(part)]
        seen = past[rows] + slope**2
        past[rows] = seen
        part[rows] -= self.rate * slope / np.sqrt(seen)

    def move_rows(self, part: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
        """A step for the named rows only; slopes of the same row are summed."""
        order = np.argsort(rows, kind="stable")
        rows = rows.take(order)
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        self.move(part, np.add.reduceat(slopes.take(order % len(slopes), axis=0), first, axis=0), rows.take(first))

    def step(self, row: np.ndarray, at: np.ndarray) -> None:
        net, own, each = self.network, row[at], np.arange(len(at))
        cells, first = net.hidden(row, at)
        layers, errors = [first], []
        for level in range(LEVELS):
            upto = own >> 5 * (LEVELS - 1 - level)
            if level:
                layers.append(layers[-1] * net.scales[level - 1].take(upto >> 5 & 31, axis=0))
            error, sums = net.symbol(level, layers[-1], upto >> 5)
            error /= sums * len(at)
            error[each, upto & 31] -= 1 / len(at)
            errors.append(error)
        back = 0
        for level in reversed(range(LEVELS)):
            back = back + errors[level] @ net.outputs[level].T
            self.move(net.outputs[level], layers[level].T @ errors[level])
            if level:
                before = own >> 5 * (LEVELS - level) & 31
                scale = net.scales[level - 1].take(before, axis=0)
                self.move(net.scales[level - 1], SAME.take(before, axis=0).T @ (back * layers[level - 1]))
                back *= scale
        self.move_rows(net.inputs, cells, back * (1 - first**2))


def train_network(texts: DataFrame, shares: np.ndarray, rounds: int = 2) -> WindowNetwork:
    """The network after ``rounds`` passes over every word of ``texts``, averaged over tasks.

    ``texts`` has the ``spellings`` of each text's words, ``shares`` those of all spellings.
    """
    network = WindowNetwork(shares)
    for turn in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(network)

        def work(batches: Iterator[pd.DataFrame], shared=shared, turn: int = turn) -> Iterator[pd.DataFrame]:
            own = WindowNetwork(shares)
            own.set_flat(shared.value.flat())
            trainer, examples = Trainer(own), 0
            for part in _in_parts((s for batch in batches for s in batch["spellings"]), 2):
                row, at = _joined(part)
                at = np.random.default_rng(turn).permutation(at)
                i = 0
                while i < len(at):
                    size = min(max(examples // 32, FIRST_BATCH), BATCH)
                    trainer.step(row, at[i : i + size])
                    i, examples = i + size, examples + len(at[i : i + size])
            if examples:
                yield pd.DataFrame({"total": [(own.flat().astype(np.float64) * examples).tobytes()], "n": [examples]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, n = 0.0, 0
            for batch in batches:
                for values in batch["total"]:
                    total = total + np.frombuffer(values)
                n += int(batch["n"].sum())
            if n:
                yield pd.DataFrame({"total": [total.tobytes()], "n": [n]})

        kind = "total binary, n long"
        sums = texts.select("spellings").mapInPandas(work, kind).repartition(ADDERS).mapInPandas(add, kind).collect()
        if sums:
            network.set_flat(sum(np.frombuffer(s.total) for s in sums) / sum(s.n for s in sums))
    return network


def score_documents(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_probability) of every row of ``docs``.

    Counts, spellings and the network come from all texts of ``docs`` themselves.  A null
    text or one without words has likelihood 0 (log 1) and a null mean.  Repeated rows
    are scored alike, other columns are left out, and an empty table gives an empty
    result.
    """
    keyed = stored(with_keys(docs), "word-keys")
    vocabulary = read_vocabulary(keyed)
    texts = stored(spelled(keyed, vocabulary), "word-spellings")
    shared = docs.sparkSession.sparkContext.broadcast(train_network(texts, vocabulary.shares, rounds))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = shared.value
        for batch in batches:
            n, totals = batch["spellings"].map(len).to_numpy(np.int64) // 2, []
            for part in _in_parts(batch["spellings"], 2):
                row, at = _joined(part)
                text = np.repeat(np.arange(len(part)), [len(s) // 2 for s in part])
                found = [network.log_probabilities(row, at[i : i + BATCH]) for i in range(0, len(at), BATCH)]
                totals.append(np.bincount(text, np.concatenate([*found, np.zeros(0)]), len(part)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n, "log_likelihood": np.concatenate([*totals, np.zeros(0)]) + batch["within"]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInPandas(work, f"doc_id {kind}, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_probability", F.try_divide("log_likelihood", "n_words"))
