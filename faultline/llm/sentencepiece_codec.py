"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All distinct words of a batch are merged together. Their symbols lie in one
flat array; each round finds every word's best pair, merges it, and closes
the gaps, until no word has a pair that is in the vocabulary.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.llm.text_batches import text_chunks

RESULT = "ids array<int>, decoded string"
#: Words whose ids a Python worker remembers between batches.
REMEMBERED_WORDS = 400_000

#: Words with more characters are merged one by one, by ``PieceModel.merge_long``.
LONG_WORD = 1_000

_BAR = "\u2581"  # stands for a space inside pieces
_NONE = np.iinfo(np.int32).max
codecs.register_error("each invalid byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a byte-fallback BPE model and their merges.

    Supports models that keep texts as they are (no Unicode normalisation),
    put a space before the text and write spaces as U+2581.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = " a  \ufb01 "
        if lib.normalize(probe) != _BAR + probe.replace(" ", _BAR):
            raise ValueError("only models that keep the text as it is and add a leading space are supported")
        ids = range(lib.vocab_size())
        self.size = len(ids)
        self.bytes_at = lib.piece_to_id("<0x00>")
        self.output = [b"" if lib.is_control(i) else bytes([i - self.bytes_at]) if lib.is_byte(i)
                       else b" \xe2\x81\x87 " if lib.is_unknown(i) else lib.id_to_piece(i).replace(_BAR, " ").encode()
                       for i in ids]
        self.spaced = {i for i in ids if lib.id_to_piece(i).startswith(_BAR)}
        plain = {lib.id_to_piece(i): i for i in ids
                 if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i) or lib.is_unused(i))}
        scores = {i: lib.get_score(i) for i in plain.values()}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rank = {i: order[s] for i, s in scores.items()}

        # Symbols: ids of pieces, then single characters that are no piece but could become part of one.
        symbol = dict(plain)
        for piece in plain:
            for c in piece:
                symbol.setdefault(c, self.size + len(symbol))
        self.of_char = np.full(0x110000, -1, np.int32)
        for c, i in symbol.items():
            if len(c) == 1:
                self.of_char[ord(c)] = i
        pairs = sorted((symbol[p[:k]] << 32 | symbol[p[k:]], i) for p, i in plain.items() for k in range(1, len(p))
                       if p[:k] in symbol and p[k:] in symbol)
        self.pair_keys = np.array([k for k, _ in pairs], np.int64)
        self.pair_ids = np.array([i for _, i in pairs], np.int32)
        self.rank = np.full(self.size, _NONE, np.int32)
        self.rank[list(rank)] = list(rank.values())
        # After merging such a piece, a better or equal pair can appear beside it: one merge at a time then.
        ranks = list(rank.values())
        ties = set(np.flatnonzero(np.bincount(ranks) > 1).tolist())
        self.alone = np.zeros(self.size, bool)
        self.alone[[i for i, r in rank.items() if r in ties]] = True
        for p, i in plain.items():
            for k in range(1, len(p)):
                for part in (p[:k], p[k:]):
                    if (j := plain.get(part)) is not None and rank[j] >= rank[i]:
                        self.alone[j] = True
        # No merge crosses a character that no longer piece has, or a space after another character.
        joined = {c for p in plain if len(p) > 1 for c in p}
        self.splits_at_spaces = not any(_BAR in p.lstrip(_BAR) for p in plain)
        single = "".join(c for c in "\n\r\t" if c not in joined)
        self.pattern = re.compile(f"[{single}]|{_BAR}*[^{_BAR}{single}]+|{_BAR}+" if single
                                  else f"{_BAR}*[^{_BAR}]+|{_BAR}+") if self.splits_at_spaces else re.compile("(?s).+")

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded on their own."""
        return self.pattern.findall(_BAR + text.replace(" ", _BAR)) if text else []

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ids[at], -1)

    def merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of one word after all merges, and where each begins.

        Pairs wait under their rank. A round merges those of the best rank and
        looks up only the pairs beside them, so its cost doesn't depend on the
        length of the word.
        """
        size = len(symbols)
        symbols, after, before = symbols.copy(), np.arange(1, size + 1), np.arange(-1, size)
        pair, alive = np.full(size + 1, -1, np.int32), np.ones(size, bool)
        waiting, ranks = {}, []

        def look_at(at: np.ndarray) -> None:
            at = at[after[at] < size]
            pair[at] = found = self._look_up(symbols[at], symbols[after[at]])
            at, rank = at[found >= 0], self.rank[found[found >= 0]]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            ends = np.append(np.flatnonzero(rank[1:] != rank[:-1]) + 1, len(rank)).tolist()
            for a, b in zip([0, *ends], ends, strict=False):
                if b > a:
                    r = int(rank[a])
                    if r not in waiting:
                        waiting[r] = []
                        heapq.heappush(ranks, r)
                    waiting[r].append(at[a:b])

        def first_to_check(hit: np.ndarray, r: int) -> int:
            """The first merge that may put a pair of rank ``r`` or better beside it, or else the last one."""
            made, end = pair[hit], after[after[hit]]
            if (made != made[0]).any():
                return 0
            start = before[hit]
            beside = [self._look_up(symbols[start], made), self._look_up(made, symbols[np.minimum(end, size - 1)])]
            better = [(p >= 0) & (self.rank[p] <= r) for p in beside]
            risky = better[0] & (start >= 0) | better[1] & (end < size)
            risky[:-1] |= end[:-1] == hit[1:]
            return int(risky.argmax()) if risky.any() else len(hit) - 1

        look_at(np.arange(size))
        while ranks:
            r = heapq.heappop(ranks)
            hit = waiting.pop(r)
            hit = np.unique(np.concatenate(hit)) if len(hit) > 1 else hit[0]
            hit = hit[(pair[hit] >= 0) & (self.rank[pair[hit]] == r)]
            if not len(hit):
                continue
            # Of overlapping pairs, every second one counts from the left.
            run = np.flatnonzero(np.append(True, after[hit[:-1]] != hit[1:]))
            every = hit
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))) % 2 == 0]
            if self.alone[pair[hit[0]]] and len(every) > 1:
                last = first_to_check(hit, r)
                if len(rest := every[every > hit[last]]):
                    waiting[r] = [rest]
                    heapq.heappush(ranks, r)
                hit = hit[:last + 1]
            gone = after[hit]
            symbols[hit] = pair[hit]
            alive[gone], pair[gone], pair[hit] = False, -1, -1
            after[hit] = after[gone]
            before[after[hit]] = hit
            left = before[hit]
            left = left[left >= 0]
            pair[left] = -1
            look_at(np.unique(np.concatenate([left, hit])))
        return symbols[alive], np.flatnonzero(alive)

    def merge(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word (none may be empty), as the bytes of 32-bit numbers."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, word = self.of_char[chars], np.repeat(np.arange(len(words)), [len(w) for w in words])
        origin = np.arange(len(chars))  # each symbol's first character
        done = []
        long_ = np.array([len(w) > LONG_WORD for w in words])
        if long_.any():
            first = np.searchsorted(word, np.arange(len(words) + 1))
            for k in np.flatnonzero(long_):
                made, at = self.merge_long(symbols[first[k]:first[k + 1]])
                done.append((np.full(len(made), k), made, at + first[k]))
            symbols, word, origin = (x[~long_[word]] for x in (symbols, word, origin))
        pair = np.append(self._look_up(symbols[:-1], symbols[1:]), -1)
        pair = pair[:len(symbols)]
        pair[np.append(word[1:] != word[:-1], True)[:len(symbols)]] = -1
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            rank = np.where(pair >= 0, self.rank[pair], _NONE)
            best = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(symbols)))
            going = np.repeat(best != _NONE, length)
            if not going.all():  # finished words leave
                done.append((word[~going], symbols[~going], origin[~going]))
                symbols, word, origin, pair, rank = (x[going] for x in (symbols, word, origin, pair, rank))
                length, best = length[best != _NONE], best[best != _NONE]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, length))
            leftmost = np.append(True, word[hit[1:]] != word[hit[:-1]])
            hit = hit[leftmost | ~self.alone[pair[hit]]]
            # Of overlapping pairs, as in a run of one letter, every second one counts from the left.
            run = np.flatnonzero(np.append(True, np.diff(hit) != 1))
            odd = (np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))) % 2
            hit = hit[odd == 0]
            symbols[hit] = pair[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            moved = (np.cumsum(keep) - 1)[hit]
            symbols, word, origin, pair = symbols[keep], word[keep], origin[keep], pair[keep]
            for at in (moved, moved[moved > 0] - 1):  # the pairs that changed
                after = np.minimum(at + 1, len(symbols) - 1)
                same = (after > at) & (word[after] == word[at])
                pair[at] = np.where(same, self._look_up(symbols[at], symbols[after]), -1)
        word, symbols, origin = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(origin, kind="stable")
        word, symbols, origin = word[order], symbols[order], origin[order]
        unknown = (symbols < 0) | (symbols >= self.size)
        if unknown.any():  # such a character is written as its bytes
            coded = [chr(c).encode() for c in chars[origin[unknown]]]
            repeat = np.ones(len(symbols), np.int64)
            repeat[unknown] = [len(c) for c in coded]
            word, symbols, spread = np.repeat(word, repeat), np.repeat(symbols, repeat), np.repeat(unknown, repeat)
            symbols[spread] = np.frombuffer(b"".join(coded), np.uint8).astype(np.int32) + self.bytes_at
        flat = symbols.astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(word))).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends, strict=False))

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """The ids of each text. ``known`` keeps the ids of words, as bytes, between calls."""
        split = [self.words(t) for t in texts]
        used = set().union(*split)
        new = list(used.difference(known))
        if len(known) + len(new) > REMEMBERED_WORDS:
            for word in known.keys() - used:
                del known[word]
        if new:
            known.update(zip(new, self.merge(new), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no valid UTF-8 become U+FFFD each."""
        raw = b"".join(map(self.output.__getitem__, ids.tolist()))
        if len(ids) and int(ids[0]) in self.spaced:
            raw = raw[1:]
        return raw.decode("utf-8", "each invalid byte")


_models: dict[bytes, tuple[PieceModel, dict]] = {}


def round_trip(text: Column, model_file: str | os.PathLike) -> Column:
    """A struct column with the piece ids of each whole text and the text decoded from them.

    ``model_file`` is read on the driver and sent along (a vocabulary has a
    fixed size). No begin or end ids are added. A null text counts as empty:
    no ids, and an empty decoded text.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf(RESULT)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if model not in _models:
            _models[model] = PieceModel(model), {}
        pieces, known = _models[model]
        for batch in batches:
            ids, texts = [], []
            for chunk in text_chunks(batch):
                part = pieces.encode([t.decode() for t in chunk], known)
                ids += part
                texts += map(pieces.decode, part)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                                              pa.array(texts, pa.string())], names=["ids", "decoded"])

    return code(text)
