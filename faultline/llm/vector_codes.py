"""Compresses vectors to one byte per part: the number of the nearest entry in that part's codebook.

Components become integers first, so that results are exact and the same on
any cluster. Nearest entries are found through a grid: for each cell that a
part falls into, the entries that can be nearest anywhere in the cell are
worked out once and remembered, and only those are compared with the part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize

#: Integer steps per unit of a component.
STEPS = 1024
#: Components of this size or more, in steps, have no code: their squares could overflow.
TOO_LARGE = 1 << 26
#: Width of a grid cell, in steps.
CELL = 32
#: Cells that a task remembers at once.
HELD_CELLS = 200_000


class NearestEntries:
    """The nearest entry of a codebook (entries, components) for many parts, equal distances to the lower number."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell, self.candidates = entries, cell, {}

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, packed bits: entries whose least distance to it isn't above another one's greatest."""
        least, most = np.zeros((2, len(cells), len(self.entries)), np.int64)
        for column, entry in zip(cells.T, self.entries.T):
            values, at = np.unique(column, return_inverse=True)
            low = values[:, None] * self.cell
            below, above = low - entry, entry - (low + self.cell - 1)
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[at]
            most += (np.maximum(-below, -above) ** 2)[at]
        return np.packbits(least <= most.min(axis=1, keepdims=True), axis=1)

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the nearest entries, and the squared distances."""
        cells = parts // self.cell
        keys = [row.tobytes() for row in cells]
        new = {key: k for k, key in enumerate(keys) if key not in self.candidates}
        if len(self.candidates) + len(new) > HELD_CELLS:
            self.candidates, new = {}, {key: k for k, key in enumerate(keys)}
        if new:
            self.candidates.update(zip(new, map(bytes, self._not_dominated(cells[list(new.values())]))))
        bits = np.frombuffer(b"".join(self.candidates[key] for key in keys), np.uint8).reshape(len(keys), -1)
        part, entry = np.nonzero(np.unpackbits(bits, axis=1, count=len(self.entries)))
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(part, np.arange(len(parts))))
        equal = np.flatnonzero(distance == least[part])
        return entry[equal[np.unique(part[equal], return_index=True)[1]]], least


def _part_rows(column: pa.Array, parts: int, rows: int = 4096) -> Iterator[np.ndarray]:
    """Vectors of an Arrow column as arrays (parts, vectors, components), some at a time."""
    for start in range(0, len(column), rows):
        some = column.slice(start, rows)
        yield some.flatten().to_numpy().reshape(len(some), parts, -1).swapaxes(0, 1)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, size), np.int64)
        nearest = [NearestEntries(book) for book in books]
        for batch in batches:
            for rows in _part_rows(batch["steps"], parts):
                for k in range(parts):
                    entry, _ = nearest[k](rows[k])
                    np.add.at(sums[k], entry, rows[k])
                    counts[k] += np.bincount(entry, minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))], ["entry", "n", "sums"])

    found = vectors.select("steps").mapInArrow(run, "entry bigint, n bigint, sums array<bigint>").groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums")).collect()
    moved = books.reshape(-1, width).copy()
    for row in found:
        moved[row["entry"]] = [total // row["n"] for total in row["sums"]]
    return moved.reshape(books.shape)


def fit_codebooks(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> np.ndarray | None:
    """Codebooks (parts, entries, components), or None if no vector can be used.

    ``vectors`` has ids and integer components (vec_id, steps). Entries start
    as the parts of the ``size`` smallest ids (of rows with equal ids, the
    smallest vector) and are moved ``rounds`` times. All vectors take part.
    """
    named = vectors.where("vec_id is not null")
    last = named.select("vec_id").distinct().orderBy("vec_id").limit(size).agg(F.max("vec_id")).first()[0]
    if last is None:
        return None
    first = named.where(F.col("vec_id") <= last).groupBy("vec_id").agg(F.min("steps").alias("steps")).orderBy("vec_id").collect()
    books = np.array([row["steps"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def to_steps(vector: Column) -> Column:
    """Components as whole steps, rounded down; null if one is too large."""
    fits = F.forall(vector, lambda x: F.abs(x) < TOO_LARGE / STEPS)
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))


def compress(table: DataFrame, vector: str = "embedding", parts: int = 4, size: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray | None]:
    """Codes and codebooks: (vec_id, label, code, error) of each vector, and all final entries.

    ``code`` has two hex digits per part and ``error`` is the squared distance
    in steps. Null vectors and those with null or non-finite components are
    dropped. Vectors of another length than the first id's, or with a
    component of 65,536 or more, stay without a code. Other columns are ignored.
    """
    if not 0 < size <= 256:
        raise ValueError(f"size={size!r} doesn't fit into a byte")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = materialize(table.where(F.isnotnull(vector) & finite).select("vec_id", "label", to_steps(F.col(vector)).alias("steps")), "vectors")
    first = kept.where("steps is not null and vec_id is not null").agg(F.min(F.struct("vec_id", F.size("steps").alias("length")))["length"]).first()[0]
    if first is not None and (first == 0 or first % parts):
        raise ValueError(f"vectors of {first} components can't be cut into {parts} equal parts")
    usable = F.coalesce(F.size("steps") == F.lit(first), F.lit(False))
    books = fit_codebooks(kept.where(usable), parts, size, rounds)
    without = kept.where(~usable).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    if books is None:
        return without, books

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(book) for book in books]
        for batch in batches:
            codes, errors = [], []
            for rows in _part_rows(batch["steps"], parts):
                found = [near(part) for near, part in zip(nearest, rows)]
                codes += [row.tobytes().hex() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
                errors.append(sum(distance for _, distance in found))
            if codes:
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes), pa.array(np.concatenate(errors))], ["vec_id", "label", "code", "error"])

    types = ", ".join(f"{name} {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    return kept.where(usable).mapInArrow(run, f"{types}, code string, error bigint").union(without), books


def codebooks_digest(books: np.ndarray | None) -> str:
    """SHA-256 of all components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the sum of the errors of all vectors with the same label; null is a label too."""
    stored = materialize(coded, "vector_codes")
    totals = stored.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return stored.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
