import hashlib
import math
import random

import pytest

from faultline.llm.vector_codes import codebooks_digest, compress, with_label_error

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error int"


def coded_plainly(rows, parts, size, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    steps = {k: [math.floor(x * 1024) for x in vector] for k, vector in rows.items()}
    width = len(next(iter(steps.values()))) // parts
    codes, errors, books = {k: "" for k in rows}, dict.fromkeys(rows, 0), []
    for part in range(parts):
        cut = {k: v[part * width:(part + 1) * width] for k, v in steps.items()}
        book = [cut[k] for k in sorted(cut)[:size]]
        nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
        for _ in range(rounds):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v)[1], []).append(v)
            book = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
        for k, v in cut.items():
            distance, entry = nearest(v)
            codes[k] += f"{entry:02x}"
            errors[k] += distance
        books += [x for e in book for x in e]
    return codes, errors, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_codes_equal_those_of_all_comparisons(spark):
    rng = random.Random(2)
    rows = {k: [rng.choice([-0.5, 0.25, rng.gauss(0, 0.1)]) for _ in range(8)] for k in range(150)}
    rows |= {k: rows[3] for k in range(200, 240)}  # copies
    rows = {k: [float(x) for x in map(lambda v: round(v * 4096) / 4096, v)] for k, v in rows.items()}
    labels = {k: rng.choice([None, 1, 2]) for k in rows}
    table = [(k, v, labels[k], "x", 0) for k, v in rows.items()]
    table += [(-1, None, 1, "x", 0), (-2, [None] * 8, 1, "x", 0), (-3, [float("nan")] * 8, 1, "x", 0), (-4, [math.inf] * 8, 1, "x", 0)]
    coded, books = compress(spark.createDataFrame(table, SCHEMA).repartition(5), parts=4, size=20, rounds=3)
    codes, errors, digest = coded_plainly(rows, 4, 20, 3)
    got = with_label_error(coded).collect()
    totals = {label: sum(e for k, e in errors.items() if labels[k] == label) for label in (None, 1, 2)}
    assert len(got) == len(rows) and codebooks_digest(books) == digest
    for r in got:
        k = r["vec_id"]
        assert (r["code"], r["error"], r["label"], r["label_error"]) == (codes[k], errors[k], labels[k], totals[labels[k]])


def test_vectors_without_a_code(spark):
    good = [0.5] * 4
    rows = [(1, good), (1, good), (2, [0.5] * 8), (3, [3e38] * 4), (None, good), (4, [])]
    table = spark.createDataFrame([(k, v, None, "x", 0) for k, v in rows], SCHEMA)
    got = sorted((str(r["vec_id"]), r["code"], r["error"]) for r in compress(table)[0].collect() if r["code"])
    assert got == [("1", "00" * 4, 0), ("1", "00" * 4, 0), ("None", "00" * 4, 0)]
    assert compress(table)[0].count() == len(rows)
    for odd in (table.where("vec_id > 9"), table.where("vec_id is null")):
        coded, books = compress(odd)
        assert books is None and coded.where("code is not null").count() == 0 and coded.count() == odd.count()
    with pytest.raises(ValueError):
        compress(table, parts=3)
