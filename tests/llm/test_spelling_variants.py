import random
import re
from collections import Counter

from faultline.llm.spelling_variants import count_words, spelling_forms


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_forms_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = list({"".join(rng.choices("abé的", weights=[5, 5, 2, 1], k=rng.randrange(1, 9))) for _ in range(250)} | {"q" * 3000, "q" * 3001})
    n = {w: rng.choice([3, 5, 8, 20, 100]) for w in words}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in words}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    rows = [(w, n[w], "x") for w in words] + [(None, 7, "x")]
    table = spark.createDataFrame(rows, "word string, n bigint, form string")
    # One index for all, and halves that are split over many.
    for size in (1_000_000, 60):
        got = {r["word"]: r for r in spelling_forms(table, index_chars=size).collect()}
        assert got.keys() == set(words)
        for w, r in got.items():
            assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (form[w], root(w), n[w], len(near[w]), n.get(form[w])), w


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "1 2", "Été été ÉTÉ 的étés", "Haus,haus\nHAUS×ab", "one " * 9000, "word" * 5000, "one"]
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    want = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(map(tuple, count_words(table, 1, 1).collect())) == want
    assert dict(map(tuple, count_words(table, 4, 1).collect())) == {w: k for w, k in want.items() if len(w) >= 4}
    assert dict(map(tuple, count_words(table, 1, 3).collect())) == {w: k for w, k in want.items() if k >= 3}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n bigint")).collect() == []
    assert spelling_forms(spark.createDataFrame([("a", 3), ("b", 9)], "word string, n bigint")).count() == 2
