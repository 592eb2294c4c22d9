"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

The search follows the generalised pigeonhole principle. The 64 bits are dealt
into parts, correlated bits together, and each part gets its own threshold, so
that two fingerprints within the distance must agree in some part up to its
threshold. Dynamic programming picks the thresholds with the fewest expected
candidates; every candidate is then verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.text_batches import text_chunks
from faultline.session import materialize

SHINGLE = 3
SEED = 42
MAX_BITS = 3
#: Fingerprints sampled to plan the parts; the search itself covers all.
PLAN_SAMPLE = 2_000
#: Masks of one part at most: each is a column expression and a row per fingerprint.
MOST_MASKS = 64
#: Fingerprints of one bucket that a task compares at once; larger buckets are compared in blocks.
BLOCK = 20_000


def fingerprint_of(text: bytes, shingle: int = SHINGLE) -> int:
    """The majority bits of the hashes of a text's word shingles, repeats included (no words: 0)."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
        count = len(words) - shingle + 1
    elif words:
        parts, count = [b" ".join(words)], 1
    else:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for k in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The 64-bit fingerprint of each whole text, as a bigint (null: that of an empty text)."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [fingerprint_of(t, shingle) for chunk in text_chunks(batch) for t in chunk]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprint(text)


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits, and in how many of them a candidate pair may differ."""

    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> list[int]:
        """Pairs within the threshold agree under one of these masks at least."""
        whole = sum(1 << b for b in self.bits)
        return [whole - sum(1 << b for b in out) for out in combinations(self.bits, self.threshold)]


def group_bits(bits: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the 64 columns of ``bits`` into equal parts, the most correlated columns together."""
    spread = bits.std(axis=0) > 0
    tie = np.zeros((64, 64))
    if spread.sum() > 1:
        tie[np.ix_(spread, spread)] = np.abs(np.corrcoef(bits[:, spread], rowvar=False))
    left, groups = set(range(64)), []
    for k in range(parts):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < 64 * (k + 1) // parts - 64 * k // parts:
            group.append(max(left, key=lambda b: (tie[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def plan_parts(sample: np.ndarray, total: int, max_bits: int = MAX_BITS) -> list[Part]:
    """Parts and thresholds with the least expected work for ``total`` fingerprints.

    ``sample`` estimates how many pairs agree in a part up to each threshold.
    Thresholds plus one add up to ``max_bits`` + 1, which finds every pair; a
    part may be left out.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    best = (np.inf, [])
    for count in range(1, max_bits + 2):
        groups = group_bits(bits, count)
        cost = np.empty((count, max_bits + 2))
        for k, group in enumerate(groups):
            own = bits[:, group]
            same = own @ own.T + (1 - own) @ (1 - own).T
            apart = np.bincount(np.rint(len(group) - same[np.triu_indices(len(own), 1)]).astype(int), minlength=64)
            near = np.cumsum(apart)[:max_bits + 1] / pairs + 2.0 ** -len(group)
            probes = np.array([comb(len(group), t) for t in range(max_bits + 1)], float)
            probes[probes > MOST_MASKS] = np.inf
            cost[k] = [0, *(near * total * total / 2 + 20 * probes * total)]
        plans = {0: (0.0, [])}  # by the sum of thresholds plus one
        for k in range(count):
            plans = {spent: min((plans[spent - own][0] + cost[k, own], [*plans[spent - own][1], own])
                                for own in range(max_bits + 2) if spent - own in plans)
                     for spent in range(max_bits + 2) if any(spent - own in plans for own in range(max_bits + 2))}
        price, chosen = plans[max_bits + 1]
        if price < best[0]:
            best = price, [Part(g, own - 1) for g, own in zip(groups, chosen, strict=True) if own]
    return best[1]


def forest(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links (places of two fingerprints) that connect all that chains of near pairs connect."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            k = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[k]) <= max_bits
            if near.any():
                found = left[near].tolist()
                links += [(k, f) for f in found]
                queue += found
                left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect the same ``node``s as all pairs of near fingerprints do.

    ``prints`` has one row (node bigint, print bigint) per distinct fingerprint.
    """
    total = prints.count()
    wanted = min(1.0, PLAN_SAMPLE / max(total, 1))
    sample = prints.where(F.abs(F.xxhash64("print", F.lit(1)) % 1_000_000) < int(wanted * 1_000_000) + 1).select("print")
    values = np.array([r[0] for r in sample.limit(2 * PLAN_SAMPLE).collect()], np.int64).view(np.uint64)
    masks = [m for part in plan_parts(values, total, max_bits) for m in part.masks()]
    signed = [int(np.uint64(m).astype(np.int64)) for m in masks]
    keyed = prints.select("node", "print", F.posexplode(F.array(
        *(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("slot", "value"))
    sizes = keyed.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    keyed = keyed.join(sizes, ["slot", "value"])
    # A large bucket becomes blocks, and each pair of blocks a bucket of its own.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    keyed = keyed.withColumns({"blocks": blocks, "own": own}).withColumn("other", F.explode(
        F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
    keyed = keyed.select("slot", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "node", "print")
    key = ["slot", "value", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*batches, None):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest or batch else None
            if table is None or not table.num_rows:
                continue
            columns = [table[c].to_numpy() for c in key]
            first = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))
            if batch is None:
                first = np.append(first, table.num_rows)
            nodes, prints_ = table["node"].to_numpy(), table["print"].to_numpy().view(np.uint64)
            found = [(nodes[a + i], nodes[a + j]) for a, b in zip(first.tolist(), first[1:].tolist(), strict=False)
                     if b > a + 1 for i, j in forest(prints_[a:b], max_bits)]
            rest = None if batch is None else table.slice(int(first[-1])).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                             names=["src", "dst"])

    return keyed.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, its ``print`` and the smallest id of its group as ``component_id``.

    Two documents belong together if a chain of fingerprints, each at most
    ``max_bits`` bits from the next, leads from one to the other. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated
    ids give a row each; rows without an id keep their fingerprint and get
    the group of that fingerprint, or null if no row with an id has it.
    """
    marked = materialize(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                                     fingerprints(F.col(text), shingle).alias("print")), "simhash")
    return grouped(marked, max_bits).select("doc_id", "print", "component_id")


def grouped(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Adds ``component_id`` to a stored table with ``doc_id`` (bigint) and ``print``, as ``near_duplicates`` does."""
    prints = materialize(marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")),
                         "simhash")
    groups = connected_components(near_links(prints, max_bits))
    of_print = prints.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return marked.join(of_print, "print", "left")
