"""Scores texts by the likelihood of all their segmentations into vocabulary pieces.

The vocabulary is an existing one; its scores start the piece probabilities,
which expectation maximisation then fits to the training texts. A word's
probability is the sum over every way to write it in pieces, by a forward
recursion in log space; a word seen in training is one more such way, as a
piece of its own. No piece crosses a word, so within one language a text's
probability is the product over its words and one end. Each language has its
own probabilities, and a text's is the sum over the languages it may be in:
what language a scored text is said to have plays no part.
"""

from __future__ import annotations

import copy
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize

#: Most frequent words, which every task keeps in memory; rarer ones are joined.
FREQUENT_WORDS = 200_000
#: Fitting rounds; more of them change held-out scores by less than 0.2 %.
ROUNDS = 2
#: Groups of training texts with piece probabilities of their own. Texts of all smaller groups share one more.
GROUPS = 8
#: What each word seen in training gives up to unseen ones, in occurrences.
DISCOUNT = 0.75

_BAR = "▁"
_BASE = np.uint64(0x100000001B3)
_CELLS = 1 << 21


def tokens_of(text: str | None) -> list[str]:
    """Words between ASCII white space, with A-Z in lower case."""
    return [w.decode() for w in (text or "").encode().lower().split()]


class PieceLattice:
    """Piece probabilities (natural logarithms) and the sums over segmentations."""

    def __init__(self, pieces: list[str], log_p: np.ndarray, byte_log_p: float):
        self.pieces, self.log_p, self.byte_log_p = pieces, log_p, byte_log_p
        self.longest = max(map(len, pieces))
        chars = np.zeros((len(pieces), self.longest), np.uint64)
        for k, p in enumerate(pieces):
            chars[k, :len(p)] = np.frombuffer(p.encode("utf-32-le"), np.uint32)
        keys = self._prefix(chars)[np.arange(len(pieces)), [len(p) for p in pieces]]
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, _BASE)))
        self.maybe = np.zeros(1 << 20, bool)  # whether any key starts with these 20 bits: most strings need no search
        self.maybe[self.keys >> np.uint64(44)] = True

    def refitted(self, counts: np.ndarray) -> PieceLattice:
        """The same pieces with probabilities in proportion to ``counts``, whose last entry is for single bytes."""
        new, log_p = copy.copy(self), np.log(counts / counts.sum())
        new.log_p, new.byte_log_p = log_p[:-1], float(log_p[-1] - np.log(256))
        return new

    @staticmethod
    def _prefix(chars: np.ndarray) -> np.ndarray:
        """Rolling values of each row's first 0, 1, ... characters."""
        out = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
        for k in range(chars.shape[1]):
            out[:, k + 1] = out[:, k] * _BASE + (chars[:, k] + np.uint64(7)) * np.uint64(0x9E3779B97F4A7C15)
        return out

    def _edges(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """For words of one length: the bytes of each character, and per piece length the piece (or -1) at each place."""
        size = len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)
        prefix = self._prefix(chars)
        ids = []
        for n in range(1, min(self.longest, size) + 1):
            key = prefix[:, n:] - prefix[:, :-n] * self.powers[n]
            found = np.full(key.shape, -1)
            places = np.nonzero(self.maybe[key >> np.uint64(44)])
            key = key[places]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found[places] = np.where(self.keys[at] == key, self.ids[at], -1)
            ids.append(found)
        return 1 + (chars > 0x7F).astype(int) + (chars > 0x7FF) + (chars > 0xFFFF), ids

    def _logs(self, wide: np.ndarray, ids: list[np.ndarray]) -> list[np.ndarray]:
        """Log probabilities of the edges. Characters that are no piece count as their bytes."""
        log_p = np.append(self.log_p, -np.inf)
        logs = [log_p[found] for found in ids]
        logs[0] = np.where(ids[0] >= 0, logs[0], wide * self.byte_log_p)
        return logs

    @staticmethod
    def _sums(logs: list[np.ndarray]) -> np.ndarray:
        """Log sums over all segmentations of each word's first 0, 1, ... characters."""
        count, size = logs[0].shape
        total = np.zeros((count, size + 1))
        for end in range(1, size + 1):
            ways = np.stack([total[:, end - n] + logs[n - 1][:, end - n] for n in range(1, min(end, len(logs)) + 1)])
            most = ways.max(axis=0)
            total[:, end] = most + np.log(np.exp(ways - most).sum(axis=0))
        return total

    def _groups(self, words: list[str]) -> Iterator[np.ndarray]:
        """Places of words of equal length, few enough to hold their lattice."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            step = max(1, _CELLS // (sizes[same[0]] * self.longest))
            yield from (same[k:k + step] for k in range(0, len(same), step))

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """The log of each word's probability."""
        return self.log_likelihoods(words, [self])[0]

    def log_likelihoods(self, words: list[str], fits: list[PieceLattice]) -> np.ndarray:
        """The log of each word's probability under each of several fits of these pieces."""
        words = [_BAR + w for w in words]
        out = np.zeros((len(fits), len(words)))
        for own in self._groups(words) if words else ():
            edges = self._edges([words[k] for k in own])
            for row, one in zip(out, fits, strict=True):
                row[own] = self._sums(one._logs(*edges))[:, -1]
        return out

    def expected_counts(self, words: list[str]) -> np.ndarray:
        """How often each piece, and at the end a single byte, is expected in the words."""
        words = [_BAR + w for w in words]
        counts = np.zeros(len(self.pieces) + 1)
        for own in self._groups(words) if words else ():
            wide, ids = self._edges([words[k] for k in own])
            logs, size = self._logs(wide, ids), wide.shape[1]
            ahead = self._sums(logs)
            back = self._sums([x[:, ::-1] for x in logs])[:, ::-1]
            for n, (found, log) in enumerate(zip(ids, logs, strict=True), 1):
                share = np.exp(ahead[:, :size + 1 - n] + log + back[:, n:] - ahead[:, -1:])
                known = found >= 0
                counts[:-1] += np.bincount(found[known], share[known], len(self.pieces))
                if n == 1:
                    counts[-1] += (share * wide)[~known].sum()
        return counts


def start_lattice(model_file: str | os.PathLike) -> PieceLattice:
    """The pieces of a vocabulary, with probabilities that fall with the rank of their scores."""
    import sentencepiece

    lib = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special = lambda i: lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i) or lib.is_unused(i)
    ids = sorted((i for i in range(lib.vocab_size()) if not special(i)), key=lambda i: (-lib.get_score(i), i))
    p = 1 / (np.arange(len(ids)) + 10.0)
    return PieceLattice([lib.id_to_piece(i) for i in ids], np.log(p / p.sum() * 0.99), float(np.log(0.01 / 256)))


def with_groups(docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """Number the groups of the training texts, the largest first, and count the texts of each.

    Column ``group`` becomes that number, or -1 in rows that aren't learned from.
    """
    largest = docs.where("learn").groupBy("group").count().orderBy(F.desc("count"), "group").limit(GROUPS + 1).collect()
    number = F.lit(max(len(largest) - 1, 0))
    for k, row in reversed(list(enumerate(largest[:-1]))):
        number = F.when(F.col("group").eqNullSafe(F.lit(row["group"])), k).otherwise(number)
    docs = docs.withColumn("group", F.when(F.col("learn"), number).otherwise(-1).cast("int"))
    texts = {row["group"]: row["count"] for row in docs.where("learn").groupBy("group").count().collect()}
    return docs, [texts.get(k, 0) for k in range(max(len(largest), 1))]


def count_words(docs: DataFrame, groups: int) -> DataFrame:
    """How often each word occurs in all documents (``n``) and in the training texts of each group (``c0``, ``c1``, ...)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(Counter)
            for text, group in zip(batch["text"], batch["group"], strict=True):
                found[group.as_py()].update(tokens_of(text.as_py()))
            for group, counts in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.string()), pa.array([group] * len(counts), pa.int32()),
                     pa.array(counts.values(), pa.int64())], names=["word", "group", "n"])

    of = lambda k: F.sum(F.when(F.col("group") == k, F.col("n")).otherwise(0)).alias(f"c{k}")
    return docs.select("text", "group").mapInArrow(count, "word string, group int, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"), *map(of, range(groups)))


def fit(lattice: PieceLattice, words: DataFrame, groups: int, rounds: int = ROUNDS) -> list[PieceLattice]:
    """Fit the piece probabilities of each group to all words seen in its training texts.

    Each distinct word counts once, as the pieces stand for words yet unseen.
    """
    size = len(lattice.pieces) + 1
    start = 100 * np.append(np.exp(lattice.log_p), 256 * np.exp(lattice.byte_log_p))
    fits = [lattice] * groups
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], fits: list[PieceLattice] = fits) -> Iterator[pa.RecordBatch]:
            total = np.zeros((groups, size))
            for b in batches:
                for k, one in enumerate(fits):
                    total[k] += one.expected_counts(b["word"].filter(pa.array(b[f"c{k}"].to_numpy() > 0)).to_pylist())
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["piece", "n"])

        counts = np.tile(start, groups)
        found = words.drop("n").mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        found = found.toArrow()  # one row per group and vocabulary piece at most
        counts[found["piece"].to_numpy()] += found["n"].to_numpy()
        fits = [lattice.refitted(own) for own in counts.reshape(groups, size)]
    return fits


def score_documents(docs: DataFrame, learn: Column, model_file: str | os.PathLike, doc_id: str = "doc_id",
                    text: str = "text", group: str | None = None, frequent: int = FREQUENT_WORDS,
                    rounds: int = ROUNDS) -> DataFrame:
    """The log10 probability of every whole text, learned from the rows where ``learn`` holds.

    ``group`` names a column, such as the language, by which the training
    texts are told apart; scores don't depend on a scored text's own value.

    Returns a row per document: ``doc_id``, ``learned`` (whether it was learned
    from), ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    learning), ``train_tokens``, ``base_score`` (add-one word frequencies)
    and ``score``. Null and empty texts are an end alone. Repeated rows are
    scored, and learned from, each on its own. Rows without a group form one.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       (F.col(group) if group else F.lit(None)).cast("string").alias("group"))
    docs, texts = with_groups(docs)
    groups, texts = len(texts), np.array(texts)
    columns = [f"c{k}" for k in range(groups)]
    words = materialize(count_words(docs, groups), "lattice_lm")
    known = sum(map(F.col, columns[1:]), F.col("c0"))
    row = words.agg(F.count_if(known > 0), *(F.coalesce(F.sum(c), F.lit(0)) for c in columns),
                    *(F.count_if(F.col(c) > 0) for c in columns)).first()
    tokens, kinds = np.array(row[1:groups + 1]), np.array(row[groups + 1:])
    ends = int(texts.sum())
    seen, distinct = int(tokens.sum()) + ends, row[0] + (ends > 0)
    lattice = start_lattice(model_file)
    fits = fit(lattice, words, groups, rounds)
    end = (texts + 1) / (tokens + texts + 2)  # how likely a text of each group ends at any place
    scores = [f"s{k}" for k in range(groups)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            c = np.stack([b[name].to_numpy() for name in columns])
            new = lattice.log_likelihoods(b["word"].to_pylist(), fits) + np.log(DISCOUNT * kinds + 1)[:, None]
            with np.errstate(divide="ignore"):
                log_p = np.logaddexp(np.log(np.maximum(c - DISCOUNT, 0)), new) + np.log((1 - end) / (tokens + 1))[:, None]
            yield pa.RecordBatch.from_arrays([b["word"], b["n"], pa.array(c.sum(axis=0)), *map(pa.array, log_p)],
                                             names=["word", "n", "c", *scores])

    doubles = ", ".join(f"{s} double" for s in scores)
    words = materialize(words.mapInArrow(rate, f"word string, n bigint, c bigint, {doubles}"), "lattice_lm")
    base = lambda c: np.log10((c + 1) / (seen + distinct + 1))
    top = words.orderBy(F.desc("n"), "word").limit(frequent).drop("n").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (top["word"].to_pylist(), top["c"].to_numpy(), np.stack([top[s].to_numpy() for s in scores], axis=1)))
    # A text starts by falling into a group, and ends once.
    last = np.log((texts + 1) / (ends + groups)) + np.log(end)
    place: dict[str, int] = {}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts, log_p = shared.value
        place.update(zip(names, range(len(names)), strict=True))
        bases, is_known = base(counts), counts > 0
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = tokens_of(text.as_py())
                at = np.fromiter((place.get(t, -1) for t in tokens), np.int64, len(tokens))
                rare = [tokens[k] for k in np.flatnonzero(at < 0).tolist()]
                at = at[at >= 0]
                rows.append((len(tokens) + 1, int(is_known[at].sum()) + int(ends > 0), bases[at].sum() + base(ends),
                             rare, *(log_p[at].sum(axis=0) + last)))
            types = pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string()), *[pa.float64()] * groups
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["learn"], *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))],
                names=["doc_id", "learn", "n_tokens", "n_known", "base_score", "rare", *scores])

    kind = docs.schema["doc_id"].dataType.simpleString()
    part = docs.select("doc_id", "learn", "text").mapInArrow(
        add_up, f"doc_id {kind}, learn boolean, n_tokens bigint, n_known bigint, base_score double, rare array<string>, {doubles}")
    part = materialize(part.withColumn("row", F.monotonically_increasing_id()), "lattice_lm")
    # A rare word has fewer occurrences than each frequent one, so no join key is hot.
    rare = part.select("row", F.explode("rare").alias("word")).join(words.drop("n"), "word")
    rare = rare.groupBy("row").agg(
        F.count_if(F.col("c") > 0).alias("more_n_known"), *(F.sum(s).alias(f"more_{s}") for s in scores),
        F.sum(F.log10((F.col("c") + 1) / F.lit(float(seen + distinct + 1)))).alias("more_base_score"))
    whole = part.drop("rare").join(rare, "row", "left").withColumns(
        {a: F.col(a) + F.coalesce(f"more_{a}", F.lit(0)) for a in ("n_known", "base_score", *scores)})
    most = F.array_max(F.array(*scores))
    total = most + F.log(sum((F.exp(F.col(s) - most) for s in scores[1:]), F.exp(F.col("s0") - most)))
    return whole.select("doc_id", F.col("learn").alias("learned"), "n_tokens", "n_known",
                        F.lit(seen).cast("bigint").alias("train_tokens"), "base_score", (total / float(np.log(10))).alias("score"))
