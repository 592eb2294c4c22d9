"""Toxicity scores by weak supervision.

Many simple voters look for insults: word lists, patterns, and groups of word
beginnings that labelled rows associate with toxicity. A generative model
learns how accurate the voters are and which of them repeat each other, and
turns their votes into probable labels. A linear classifier over word
beginnings is trained on those and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize

#: Labelled rows that the model is fitted on at most, taken by the hash of their text.
TRAIN_ROWS = 20_000
#: Word beginnings that the classifier knows at most.
FEATURES = 4_000
#: How surely a word beginning must go with the label (likelihood ratio), and in how many rows.
LEAST_RATIO, LEAST_ROWS = 12.0, 3

#: How often annotators are expected to be right.
ANNOTATOR_ACCURACY = 0.995

#: Insults and threats as whole words, by language and kind.
LEXICONS = {
    "insults to the mind": "idiot idiots idiotic moron morons moronic stupid dumb imbecile cretin fool brainless",
    "insults to worth": "worthless pathetic loser losers scum trash garbage vermin filth useless",
    "disgust": "disgusting vile repulsive revolting ugly sickening",
    "mockery": "clown clowns joke freak weirdo creep coward",
    "profanity": "damn crap shit bullshit fuck fucking bitch bastard asshole",
    "threats": "kill die hurt destroy punch hang",
    "german": "idiot idioten dumm dummkopf trottel abschaum arschloch scheisse scheiße versager widerlich",
    "french": "idiot idiote imbécile stupide crétin ordure connard salaud merde minable dégoûtant",
    "spanish": "idiota imbécil estúpido estúpida basura escoria mierda cabrón inútil asqueroso patético",
}
#: Phrases, searched for in lower-case text.
PATTERNS = {
    "direct insult": r"\byou(?:'re| are)? (?:\w+ ){0,3}(?:idiot|moron|loser|fool|scum|trash|clown|stupid|pathetic)",
    "dismissal": r"\bshut up\b|\bget lost\b|\bgo to hell\b|\bhalt die klappe\b|\bta gueule\b|\bcállate\b",
    "wish of harm": r"\b(?:hope|wish) you (?:\w+ )?(?:die|suffer)\b|\bkill yourself\b",
    "hatred": r"\b(?:i|we|everyone) hates? (?:you|them|him|her)\b",
}
_WORD = re.compile(r"[^\W\d_]+")
_LEXICONS = [frozenset(words.split()) for words in LEXICONS.values()]
_PATTERNS = [re.compile(p) for p in PATTERNS.values()]
_BEGINNINGS = (4, 5, 6)


def word_set(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def beginnings(word: str) -> list[str]:
    """The word itself, and its first letters marked by a star."""
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if len(word) >= n)]


class WordFeatures:
    """Finds the known words and beginnings of a text."""

    def __init__(self, known: list[str]):
        self.place = {f: k for k, f in enumerate(known)}
        self.memo: dict[str, tuple[int, ...]] = {}

    def find(self, text: str | None) -> list[int]:
        found, memo = set(), self.memo
        if len(memo) > 500_000:
            memo.clear()
        for word in word_set(text):
            places = memo.get(word)
            if places is None:
                places = memo[word] = tuple(self.place[b] for b in beginnings(word) if b in self.place)
            if places:
                found.update(places)
        return sorted(found)


def count_beginnings(labelled: DataFrame) -> DataFrame:
    """In how many rows each word beginning occurs, and in how many of label 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                own = {b for w in word_set(text.as_py()) for b in beginnings(w)}
                rows.update(own)
                if label.as_py():
                    toxic.update(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.keys(), pa.string()), pa.array(rows.values(), pa.int64()),
                 pa.array([toxic[b] for b in rows], pa.int64())], names=["part", "n", "toxic"])

    counts = labelled.mapInArrow(count, "part string, n bigint, toxic bigint")
    return counts.groupBy("part").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def telling_parts(counts: DataFrame, rows: int, toxic: int, limit: int = FEATURES) -> list[tuple[str, float]]:
    """The beginnings most surely tied to the label, with the log odds of label 1 (at most ``limit``)."""
    share = toxic / rows
    own = F.col("toxic") / F.col("n")
    term = lambda p, q, n: F.when(n > 0, n * F.log(p / F.lit(q))).otherwise(0.0)
    ratio = 2 * (term(own, share, F.col("toxic")) + term(1 - own, 1 - share, F.col("n") - F.col("toxic")))
    odds = F.log((F.col("toxic") + share) / (F.col("n") - F.col("toxic") + 1 - share) * ((1 - share) / share))
    best = counts.where(F.col("n") >= LEAST_ROWS).select("part", ratio.alias("ratio"), odds.alias("odds"))
    return [(r["part"], r["odds"]) for r in best.where(F.col("ratio") >= LEAST_RATIO)
            .orderBy(F.desc("ratio"), "part").limit(limit).collect()]


class LabelModel:
    """A mixture of two classes over the votes (1 toxic, 0 none, -1 clean) of many voters.

    Voters that still agree or disagree within a class are merged into one
    voter with the joint votes, so that they don't count twice. Accuracies
    and merged votes come from expectation maximisation over the distinct
    vote patterns; ``share`` is the expected share of toxic rows. The last
    voter is the annotator, whose accuracy is given: this ties the classes
    to toxicity, not to whatever else sets the texts apart, such as language.
    """

    def __init__(self, votes: np.ndarray, weights: np.ndarray, share: float, trust: float = ANNOTATOR_ACCURACY,
                 most_merged: int = 3):
        self.share = share
        votes, self.annotator = votes[:, :-1], np.log(trust / (1 - trust)) * votes[:, -1]
        first = 1 / (1 + np.exp(-self.annotator))
        self.groups = [(k,) for k in range(votes.shape[1])]
        belief = self._learn(votes, weights, first)
        strength = self._dependence(votes, weights, belief)
        for (a, b), bond in sorted(strength.items(), key=lambda x: -x[1]):
            own = [g for g in self.groups if a in g or b in g]
            if bond > 0.3 and len(own) == 2 and len(own[0]) + len(own[1]) <= most_merged:
                self.groups = [g for g in self.groups if g not in own] + [own[0] + own[1]]
        self.belief = self._learn(votes, weights, first)

    def _codes(self, votes: np.ndarray) -> list[np.ndarray]:
        return [((votes[:, g] + 1) * 3 ** np.arange(len(g))).sum(axis=1) for g in self.groups]

    def _learn(self, votes: np.ndarray, weights: np.ndarray, belief: np.ndarray, rounds: int = 25) -> np.ndarray:
        for _ in range(rounds):
            self.tables = []
            for codes, group in zip(self._codes(votes), self.groups, strict=True):
                size = 3 ** len(group)
                seen = np.stack([np.bincount(codes, weights * b, size) for b in (1 - belief, belief)]) + 0.1
                self.tables.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
            belief = self.posterior(votes)
        return belief

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = self.annotator + np.log(self.share / (1 - self.share))
        for codes, table in zip(self._codes(votes), self.tables, strict=True):
            odds += table[1, codes] - table[0, codes]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    @staticmethod
    def _dependence(votes: np.ndarray, weights: np.ndarray, belief: np.ndarray) -> dict[tuple[int, int], float]:
        """The correlation of each pair of voters that is left within the classes."""
        inside = np.zeros((votes.shape[1], votes.shape[1]))
        for b in (1 - belief, belief):
            w = weights * b
            if w.sum() > 0:
                centred = votes - np.average(votes, axis=0, weights=w)
                inside += (centred * w[:, None]).T @ centred
        scale = np.sqrt(np.maximum(np.diag(inside), 1e-9))
        return {(a, b): abs(inside[a, b]) / (scale[a] * scale[b]) for a, b in combinations(range(len(scale)), 2)}


def cast_votes(text: str | None, signs: list[frozenset[str]]) -> list[int]:
    """One vote of each word list, pattern and group of beginnings, and one of the absence of any sign."""
    words, low = word_set(text), (text or "").lower()
    parts = {b for w in words for b in beginnings(w)}
    votes = [int(not words.isdisjoint(lexicon)) for lexicon in _LEXICONS]
    votes += [int(bool(p.search(low))) for p in _PATTERNS]
    votes += [int(not parts.isdisjoint(s)) for s in signs]
    return [*votes, 0 if any(votes) else -1]


class ToxicityModel:
    """A linear classifier over word beginnings: ``parts`` with their ``weights``, and ``bias``."""

    def __init__(self, parts: list[str], weights: list[float], bias: float):
        self.parts, self.weights, self.bias = parts, weights, bias

    def score(self, text: Column) -> Column:
        """The probability that each whole text is toxic (null and empty texts: that of a text without signs)."""
        parts, weights, bias = self.parts, np.array([*self.weights, 0.0]), self.bias
        features: list[WordFeatures] = []

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if not features:
                features.append(WordFeatures(parts))
            for batch in batches:
                odds = np.array([bias + weights[features[0].find(t.as_py())].sum() for t in batch])
                yield pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return score(text)


def train(labelled: DataFrame, max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit the voters, the label model and the classifier on rows of (text, label 0 or 1).

    At most about ``max_rows`` rows are used; rows without a label are left
    out. Without both labels, the score is the share of label 1 everywhere.
    """
    labelled = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    kept = min(1.0, max_rows / max(1, labelled.count()))
    labelled = materialize(labelled.where(
        F.pmod(F.xxhash64(F.coalesce("text", F.lit("")), F.lit(7)), F.lit(1_000_000)) < int(kept * 1_000_000)), "toxicity")
    rows, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (rows + 1)
    flat = ToxicityModel([], [], float(np.log(share / (1 - share))))
    if toxic in (0, rows):
        return flat
    telling = telling_parts(count_beginnings(labelled), rows, toxic)
    parts = [p for p, _ in telling]
    strong = [p for p, odds in telling if odds > 2]
    signs = [frozenset(p for p in strong if p.endswith("*") and len(p) == n + 1) for n in _BEGINNINGS]
    signs.append(frozenset(p for p in strong if not p.endswith("*")))

    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([cast_votes(t.as_py(), signs) for t in texts], pa.list_(pa.int32()))

    @F.arrow_udf("array<string>")
    def present(texts: pa.Array) -> pa.Array:
        features = WordFeatures(parts)
        return pa.array([[parts[k] for k in features.find(t.as_py())] for t in texts], pa.list_(pa.string()))

    voted = materialize(labelled.select(F.concat(vote("text"), F.array(2 * F.col("label") - 1)).alias("votes"), present("text").alias("parts")), "toxicity")
    patterns = voted.groupBy("votes").count().collect()
    votes = np.array([r["votes"] for r in patterns])
    model = LabelModel(votes, np.array([r["count"] for r in patterns], float), share)
    beliefs = voted.sparkSession.createDataFrame(
        [(r["votes"], float(b)) for r, b in zip(patterns, model.belief, strict=True)],
        "votes array<int>, belief double")
    if not parts:
        return flat
    probable = voted.join(F.broadcast(beliefs), "votes")  # no more rows than the fitted sample
    vectors = CountVectorizerModel.from_vocabulary(parts, inputCol="parts", outputCol="features").setBinary(True)
    examples = vectors.transform(probable).select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight")))).alias("e"))
    fitted = LogisticRegression(weightCol="weight", regParam=0.002, standardization=False, maxIter=40).fit(
        examples.select("features", "e.label", "e.weight").where("weight > 0.001"))
    return ToxicityModel(parts, fitted.coefficients.toArray().tolist(), float(fitted.intercept))
