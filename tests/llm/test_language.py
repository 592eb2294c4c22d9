import random

import zstandard
from pyspark.sql import functions as F

from faultline.llm import language

PARTS = {"xa": ["ka", "lu", "mi", "to"], "xb": ["shr", "oen", "wei", "ft"], "xc": ["ça", "née", "où", "ai"]}


def made_up_text(rng, lang, words):
    """Words of an invented language, made of its own syllables."""
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randrange(1, 5))) for _ in range(words))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(6)
    rows = [(lang, made_up_text(rng, lang, rng.randrange(5, 300)), "x") for lang in PARTS for _ in range(60)]
    rows += [("xa", rows[0][1], "x")] * 50 + [(None, "shroen weift", "x"), ("xd", None, "x"), ("xe", "12 !", "x")]
    learned = language.learn(spark.createDataFrame(rows, "lang string, text string, score string"))
    assert list(learned) == ["xa", "xb", "xc"]
    held_out = [(lang, made_up_text(rng, lang, rng.choice([8, 40, 5000])).upper()) for lang in PARTS for _ in range(30)]
    found = spark.createDataFrame(held_out, "lang string, text string").select("lang", language.language(F.col("text"), learned).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["language"] for r in found) >= 88
    assert all(0 <= r["f"]["score"] <= 1 for r in found)


def test_the_smallest_packing_wins(spark):
    raw = {"xa": b"kalu mito " * 9, "xb": b"shroen weift " * 9}
    text = "kalumi shroen weift oenwei"
    sizes = {k: len(zstandard.ZstdCompressor(level=language.LEVEL, write_content_size=False, write_dict_id=False, dict_data=zstandard.ZstdCompressionDict(
        v, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress(text.encode())) for k, v in raw.items()}
    found = language.classifier(raw)(text)
    assert found["language"] == min(sizes, key=sizes.get)


def test_texts_without_a_language(spark):
    texts = spark.createDataFrame([(None,), ("",), ("12 + 3 = _",), ("的",)], "text string")
    told = lambda learned: [r["f"]["language"] for r in texts.select(language.language(F.col("text"), learned).alias("f")).collect()]
    assert told({}) == [None] * 4
    assert told({"xa": b"kalu"}) == [None, None, None, "xa"]
    assert language.learn(spark.createDataFrame([], "lang string, text string")) == {}
    # Equal sizes: the language that was learned first, the more frequent one.
    assert told({"xb": b"kalu", "xa": b"mito"})[3] == "xb"
