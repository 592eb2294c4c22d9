"""Tells the language of texts by compression: a text is shortest when packed with text of its own language at hand.

Each language has a raw dictionary of sampled passages. A text is packed with
every dictionary, and the smallest result names its language. If the next one
is hardly larger, the choice counts as doubtful.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Passages in a language's dictionary at most, and code points of each.
PASSAGES, PASSAGE_CHARS = 128, 1000
#: Long texts are packed in blocks of so many bytes, so that the dictionary counts throughout.
BLOCK_BYTES = 16_384
LEVEL = 6
#: Choices with a lower score are doubtful.
NARROW = 0.02

RESULT = "language string, score double, doubtful boolean"
_GAP = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """The words in lower case with one space between them: marks, digits and capitals say little of the language."""
    return _GAP.sub(" ", text.lower()).strip().encode()


def learn(docs: DataFrame, passages: int = PASSAGES, chars: int = PASSAGE_CHARS) -> dict[str, bytes]:
    """A dictionary for each language in ``docs`` (text, lang), most frequent language first.

    It holds a passage each of at most ``passages`` different texts, chosen
    by hash from all of them. Rows without language or letters aren't used.
    """
    usable = docs.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").collect()}
    if not counts:
        return {}
    # Several times as many rows as needed, since copies of a text count once.
    share = F.element_at(F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, 16 * passages / n))]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.hash("text"), F.greatest(F.char_length("text") - chars, F.lit(0)) + 1) + 1
    drawn = usable.where(draw < share).select("lang", F.substring("text", start, F.lit(chars)).alias("passage")).distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    chosen = drawn.withColumn("number", F.row_number().over(order)).where(F.col("number") <= passages).orderBy("lang", "number").collect()
    return {lang: b" ".join(letters_only(row["passage"]) for row in chosen if row["lang"] == lang) for lang in counts}


def classifier(dictionaries: dict[str, bytes]) -> Callable[[str | None], dict]:
    """A function that names the language of one text."""
    packers = {}
    for lang, raw in dictionaries.items():
        shared = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        packers[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)

    def language_of(text: str | None) -> dict:
        raw = letters_only(text or "")
        if not raw or not packers:
            return {"language": None, "score": 0.0, "doubtful": True}
        blocks = [raw[k:k + BLOCK_BYTES] for k in range(0, len(raw), BLOCK_BYTES)]
        sizes = {lang: sum(len(packer.compress(block)) for block in blocks) for lang, packer in packers.items()}
        best, *others = sorted(sizes, key=sizes.get)
        score = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        return {"language": best, "score": score, "doubtful": score < NARROW}

    return language_of


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """The language of a text, by how much it is packed smaller than with the next one (0 to 1), and whether that is doubtful.

    The whole text counts. Null texts and those without letters have no
    language and score 0, as have all texts if nothing was learned; with a
    single language, all others have it and score 1. Of equal sizes, the more
    frequent language wins.
    """
    @F.arrow_udf(RESULT)
    def told(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        language_of = classifier(dictionaries)
        kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("doubtful", pa.bool_())])
        for texts in columns:
            yield pa.array((language_of(text.as_py()) for text in texts), kind)

    return told(text)
