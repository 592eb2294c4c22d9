"""Helpers for functions that receive Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

CHUNK_BYTES = 8 << 20


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes (null: empty), in runs of about ``limit`` bytes, at least one text each.

    Working memory then follows the run, not the batch, however long the texts are.
    """
    run, size = [], 0
    for text in texts.cast(pa.binary()):
        raw = text.as_py() or b""
        if run and size + len(raw) > limit:
            yield run
            run, size = [], 0
        run.append(raw)
        size += len(raw)
    if run:
        yield run
