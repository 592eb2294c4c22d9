"""Finds words that differ by one code point, and points rare spellings to common ones.

Two words that differ by one inserted, deleted or replaced code point share
the first or the last half of either. So every word is searched twice: one
half must match exactly, the other allows one error. Each search runs over an
FM-index of the words that share such a half: one index reads words from
their end, the other (over reversed words) from their start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.text_batches import CHUNK_BYTES, text_chunks
from faultline.session import materialize

#: Code points of the words in one index, about. Halves that more words share are split over several.
INDEX_CHARS = 1_000_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000

_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_GAP = re.compile(rb"[^a-z\x80-\xff]")


def count_words(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in the texts, with A-Z in lower case: (word, n).

    Null texts hold none. Shorter words than ``min_chars`` code points and
    rarer ones than ``min_count`` are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        packed = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                raw, start = b"\n".join(texts).lower(), 0
                while start < len(raw):
                    gap = _GAP.search(raw, start + CHUNK_BYTES)
                    end = gap.start() if gap else len(raw)
                    counts.update(_RUN.findall(raw, start, end))
                    start = end
                if len(counts) > HELD_WORDS:
                    yield packed()
                    counts.clear()
        yield packed()

    parts = docs.select("text").mapInArrow(run, "word string, n bigint").where(F.char_length("word") >= min_chars)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class WordIndex:
    """FM-index over distinct words, each closed by a delimiter, that is read from the words' ends.

    Suffixes are ranked up to their delimiter, equal ones by word. An interval
    of ranks stands for the words that end alike; the symbols before them lie
    in a wavelet matrix, so that one more symbol narrows many intervals at once.
    """

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(lengths) - 1
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        letter = np.ones(len(chars), bool)
        letter[ends] = False
        self.alphabet = np.unique(chars[letter])
        text = np.where(letter, np.searchsorted(self.alphabet, chars) + 1, 0)
        place, word = np.arange(len(text)), np.repeat(np.arange(len(words)), lengths)
        left, rank, known = ends[word] - place, text, 1
        while known < lengths.max():
            after = np.where(left >= known, rank[np.minimum(place + known, len(text) - 1)] + 1, 0)
            rank = np.unique(rank * (rank.max() + 2) + after, return_inverse=True)[1]
            known *= 2
        order = np.argsort(rank, kind="stable")
        before = text[order - 1]
        self.whole = word[order[before == 0]]
        self.bits = int(len(self.alphabet) + 1).bit_length()
        counts = np.bincount(text, minlength=1 << self.bits)
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = before >> level & 1
            self.ones.append(np.append(0, np.cumsum(bit)))
            self.zeros.append(len(bit) - int(bit.sum()))
            before = np.concatenate([before[bit == 0], before[bit == 1]])
        start = np.full(1 << self.bits, 0)
        symbols, first = np.unique(before, return_index=True) if len(before) else (before, before)
        start[symbols] = first
        self.shift = np.cumsum(counts) - counts - start

    def codes(self, chars: np.ndarray) -> np.ndarray:
        """Symbols of code points; those in no word share one that nothing matches."""
        at = np.minimum(np.searchsorted(self.alphabet, chars), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == chars, at + 1, len(self.alphabet) + 1)

    def narrowed(self, low, high, symbol):
        """The intervals after one given symbol each."""
        for ones, zeros, level in zip(self.ones, self.zeros, reversed(range(self.bits))):
            bit, a, b = (symbol >> level & 1).astype(bool), ones[low], ones[high]
            low, high = np.where(bit, zeros + a, low - a), np.where(bit, zeros + b, high - b)
        return low + self.shift[symbol], high + self.shift[symbol]

    def branches(self, low, high):
        """Every letter that precedes each interval: (interval's number, letter, narrowed low, narrowed high)."""
        number, symbol = np.arange(len(low)), np.zeros(len(low), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            a, b = ones[low], ones[high]
            low, high = np.concatenate([low - a, zeros + a]), np.concatenate([high - b, zeros + b])
            number, symbol = np.tile(number, 2), np.concatenate([symbol * 2, symbol * 2 + 1])
            some = high > low
            number, symbol, low, high = number[some], symbol[some], low[some], high[some]
        some = symbol > 0
        number, symbol, low, high = number[some], symbol[some], low[some], high[some]
        return number, symbol, low + self.shift[symbol], high + self.shift[symbol]

    def near(self, chars: np.ndarray, lengths: np.ndarray, exact: np.ndarray, indexed: np.ndarray, wider: bool):
        """Pairs (query, word) where the word ends like the query and differs by one code point before that.

        Row k of ``chars`` holds query k from its end, then zeros. Its first
        ``exact[k]`` code points must match. ``indexed`` says whether the query
        is a word of the index itself. An insertion or deletion can often be
        placed in several ways; it counts where it is met first. One that could
        also be placed between the halves is found only if ``wider``, so that a
        search from either side gives each pair once.
        """
        codes = np.where(np.arange(chars.shape[1]) < lengths[:, None], self.codes(chars), 0)
        none = np.zeros(0, np.int64)
        query, low, high = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), np.full(len(lengths), len(self.whole))
        wrong, found = (none, none, none), []
        for step in range(int(lengths.max()) + 1):
            more = high - low > indexed[query]  # else no other word ends like this
            query, low, high = query[more], low[more], high[more]
            if not len(query) and not len(wrong[0]):
                break
            free = step >= exact[query]
            closed = query[~free], low[~free], high[~free]
            query, low, high = query[free], low[free], high[free]
            number, letter, new_low, new_high = self.branches(low, high)
            of, edge = query[number], step == exact[query]
            same = letter == codes[of, step]
            moved = np.where(edge, wider, codes[query, step] != codes[query, step - 1]) if step else np.full(len(query), wider)
            added = np.where(edge[number], wider, letter != codes[of, step - 1]) if step else np.full(len(of), wider)
            if not wider:
                moved |= edge & (codes[query, step] != codes[query, step - 1])
            moved &= step < lengths[query]
            q, a, b = (np.concatenate(p) for p in zip(wrong, (of[added], new_low[added], new_high[added])))
            a, b = self.narrowed(a, b, codes[q, step])
            done = (codes[q, step] == 0) & (b > a)
            found.append((q[done], self.whole[a[done]]))
            on, swap = (codes[q, step] > 0) & (b > a), ~same & (step < lengths[of])
            wrong = tuple(np.concatenate(p) for p in zip(
                (q[on], a[on], b[on]), (of[swap], new_low[swap], new_high[swap]), (query[moved], low[moved], high[moved])))
            a, b = self.narrowed(*closed[1:], codes[closed[0], step])
            query, low, high = (np.concatenate(p) for p in zip((closed[0], a, b), (of[same], new_low[same], new_high[same])))
        return tuple(map(np.concatenate, zip(*found))) if found else (none, none)


def _search(rows: pa.Table) -> pa.Table:
    """Searches one index: per queried word, its near words' number and the most frequent one."""
    side, is_query = rows["from_start"][0].as_py(), rows["is_query"].to_numpy()
    counts = dict(zip(*(rows.filter(~is_query)[c].to_pylist() for c in ("word", "n"))))
    queries = sorted(set(rows.filter(is_query)["word"].to_pylist()), key=len)
    out = []
    if counts and queries:
        words = sorted(counts)
        index, n = WordIndex([w[::-1] for w in words] if side else words), np.array([counts[w] for w in words])
        start = 0
        while start < len(queries):
            # Alike long words go together, so that the table of their letters stays small.
            size = max(1, min(20_000, 2_000_000 // (2 * len(queries[start]) + 1)))
            part = [w for w in queries[start:start + size] if len(w) <= 2 * len(queries[start])]
            start += len(part)
            lengths = np.array(list(map(len, part)))
            chars = np.zeros((len(part), lengths[-1] + 1), np.uint32)
            chars[np.arange(chars.shape[1]) < lengths[:, None]] = np.frombuffer(
                "".join(part if side else [w[::-1] for w in part]).encode("utf-32-le"), np.uint32)
            exact = lengths // 2 if side else lengths - lengths // 2
            query, word = index.near(chars, lengths, exact, np.array([w in counts for w in part]), side)
            order = np.lexsort((word, -n[word], query))
            each, first, near = np.unique(query[order], return_index=True, return_counts=True)
            best = word[order[first]]
            out += [(part[q], int(k), int(n[b]), words[b]) for q, k, b in zip(each, near, best)]
    columns = list(zip(*out)) or [()] * 4
    return pa.table({"word": pa.array(columns[0], pa.string()), "n_near": pa.array(columns[1], pa.int64()),
                     "near_n": pa.array(columns[2], pa.int64()), "near": pa.array(columns[3], pa.string())})


def near_words(words: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with near ones: their number ``n_near`` and the most frequent, ``near``.

    Equal counts go to the first in code-point order; ``near_n`` is its count.
    """
    size, word = F.char_length("word"), F.col("word")
    place = lambda start, query, length: F.struct(
        F.lit(start).alias("from_start"), F.lit(query).alias("is_query"),
        (F.left(word, length) if start else F.right(word, length)).alias("half"))
    half = lambda n: F.floor(n / 2).cast("int")
    # A word may be near to queries one code point shorter or longer, whose halves differ in length.
    rows = words.select("word", "n", F.inline(F.array(
        place(True, True, half(size)), place(False, True, size - half(size)),
        place(True, False, half(size - 1)), place(True, False, half(size - 1) + 1),
        place(False, False, half(size)), place(False, False, half(size) + 1))))
    indexed = rows.where(~F.col("is_query")).groupBy("from_start", "half").agg(F.sum(size + 1).alias("chars"))
    # Few halves are crowded: at most one per index_chars of the words.
    crowded = indexed.where(F.col("chars") > index_chars).select(
        "from_start", "half", F.ceil(F.col("chars") / index_chars).cast("int").alias("blocks"))
    total = words.agg(F.sum(size + 1)).first()[0] or 0
    # Every block of a crowded half's queries meets every block of its words, in an index of its own.
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = rows.join(F.broadcast(crowded), ["from_start", "half"], "left").select(
        "*", F.pmod(F.xxhash64("word"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cell = F.when(F.col("is_query"), F.xxhash64("half", "own", F.col("other").cast("bigint"))).otherwise(
        F.xxhash64("half", F.col("other").cast("bigint"), "own"))
    shard = F.when(F.col("blocks") > 1, cell).otherwise(F.pmod(F.xxhash64("half"), F.lit(1 + 2 * total // index_chars)))
    parts = dealt.select("from_start", shard.alias("shard"), "is_query", "word", "n").groupBy("from_start", "shard").applyInArrow(
        _search, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near"), (-F.col("best.less")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Follows each word's ``form`` to the last: (word, root) of all words that have one. Forms must not lead back."""
    links = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "spelling")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_forms(words: DataFrame, ratio: float = 2, index_chars: int = INDEX_CHARS) -> DataFrame:
    """Each word's common spelling: (word, form, root, n, n_near, form_n).

    ``words`` has distinct words and their counts ``n``; rows without a word
    are left out, other columns ignored. The form is the most frequent word
    that differs by one code point (equal counts: the first in code-point
    order), if it occurs at least ``ratio`` (more than 1) times as often, else
    null. The root is the last one that forms lead to, or the word itself.
    An empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError(f"ratio={ratio!r} must be above 1, or forms could lead in circles")
    words = materialize(words.where("word is not null").select("word", "n"), "spelling")
    near, is_form = near_words(words, index_chars), F.col("near_n") >= ratio * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "spelling")
    return forms.join(with_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
