"""Fingerprints of weighted terms by consistent weighted sampling.

Each of the samples of a text is drawn from its terms in proportion to their
weights, with random numbers that depend on the term alone. Two texts then
draw the same sample as often as their generalised Jaccard similarity, the
sum of the smaller weights of each term over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.session import shuffle_partitions

SAMPLES = 64
#: Words of a term. Its weight is how often it occurs in the text.
TERM_WORDS = 2
#: Rows of the table of random draws. A term takes one row for step and offset and another for its level.
_DRAWS = 4096
#: Samples that one row carries through the aggregation; the compiled code of more would be too long to be optimised.
_PART = 8
#: Versions of a text: as it is, edited, and both of them.
_PLAIN, _EDITED, _BOTH = 0, 1, 2


def random_draws(spark: SparkSession, samples: int = SAMPLES) -> DataFrame:
    """``_DRAWS`` rows for each part of the samples: gamma-distributed steps and levels (as logarithms), uniform offsets.

    ``once`` is what the level of a term that occurs once is lowered by.
    """
    def uniform(k: int, kind: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("draw", F.col("part") * _PART + k, F.lit(kind)), 11)
        return (bits.cast("double") + 0.5) / float(1 << 53)

    gamma = lambda k, kind: -F.log(uniform(k, kind) * uniform(k, kind + 1))  # the sum of two exponential draws
    rows = spark.range(_DRAWS * -(-samples // _PART)).select(
        (F.col("id") % _DRAWS).cast("int").alias("draw"), F.floor(F.col("id") / _DRAWS).cast("int").alias("part"))
    known = lambda value: F.coalesce(value, F.lit(0.0))  # never null, which spares a check for every term and sample
    return rows.select("draw", "part", *(known(gamma(k, 0)).alias(f"step{k}") for k in range(_PART)),
                       *(uniform(k, 2).alias(f"offset{k}") for k in range(_PART)),
                       *(known(F.log(gamma(k, 3))).alias(f"level{k}") for k in range(_PART))).withColumns(
        {f"once{k}": known(lowered(F.lit(0.0), k)) for k in range(_PART)})


def lowered(steps: Column, k: int) -> Column:
    """What the level of a term is lowered by for the whole ``steps`` in its log weight."""
    return F.col(f"step{k}") * (steps - F.col(f"offset{k}") + 1)


def words_of(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def terms(found: Column, words: int = TERM_WORDS) -> Column:
    """Hashes of each run of ``words`` words of those ``found`` (fewer are one term, and so are none).

    ``found`` should be a stored column, as it is read several times.
    """
    runs = F.transform(found, lambda w: F.xxhash64(w))
    for n in range(1, words):  # a lambda that looked into the array itself would make it again for each word
        later = F.slice(found, F.lit(n + 1), F.greatest(F.size(found) - n, F.lit(0)))
        runs = F.zip_with(runs, later, lambda h, w: F.xxhash64(h, w))
    return F.when(F.size(found) == 0, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.slice(runs, F.lit(1), F.greatest(F.size(found) - (words - 1), F.lit(1))))


def sample_parts(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """Samples of each distinct ``keys`` of ``texts`` (keys, ``text`` and ``edited``), in rows with ``part``, ``samples`` and ``edited_samples``.

    A term that is as frequent in both versions of a text is drawn for once.
    Nothing moves between tasks if the rows are already dealt out by some of the keys.
    """
    draws = random_draws(texts.sparkSession, samples)  # a table of fixed size
    version = lambda name, number: F.struct(words_of(F.col(name)).alias("words"), F.lit(number).alias("version"))
    bag = texts.select(*keys, F.inline(F.array(version("text", _PLAIN), version("edited", _EDITED))))
    bag = bag.select(*keys, "version", F.explode(terms(F.col("words"))).alias("term"))
    bag = bag.groupBy(*keys, "term").agg(F.count_if(F.col("version") == _PLAIN).alias("plain"),
                                         F.count_if(F.col("version") == _EDITED).alias("edited"))
    times = lambda name, number: F.struct(F.col(name).alias("times"), F.lit(number).alias("version"))
    counts = F.when(F.col("plain") == F.col("edited"), F.array(times("plain", _BOTH))).when(
        F.col("edited") == 0, F.array(times("plain", _PLAIN))).when(F.col("plain") == 0, F.array(times("edited", _EDITED))).otherwise(
        F.array(times("plain", _PLAIN), times("edited", _EDITED)))
    bag = bag.select(*keys, F.pmod("term", F.lit(_DRAWS)).cast("int").alias("first"),
                     F.pmod(F.shiftright("term", 20), F.lit(_DRAWS)).cast("int").alias("second"), F.inline(counts))
    bag = bag.withColumn("weight", F.log("times"))
    steps = draws.select(F.col("draw").alias("first"), "part", *(f"{n}{k}" for n in ("once", "step", "offset") for k in range(_PART)))
    levels = draws.select(F.col("draw").alias("second"), "part", *(f"level{k}" for k in range(_PART)))
    bag = bag.join(F.broadcast(steps), "first").join(F.broadcast(levels), ["second", "part"])

    def rank(k: int) -> Column:
        steps = F.floor(F.col("weight") / F.col(f"step{k}") + F.col(f"offset{k}")).cast("double")
        return F.col(f"level{k}") - F.when(F.col("times") == 1, F.col(f"once{k}")).otherwise(lowered(steps, k))

    # The least value tells the term and its weight step apart from all others, so it stands for the sample.
    least = bag.groupBy(*keys, "version", "part").agg(*(F.min(rank(k)).alias(f"s{k}") for k in range(_PART)))
    of = lambda other: F.array(*(F.hash(F.min(F.when(F.col("version") != other, F.col(f"s{k}")))) for k in range(_PART)))
    return least.groupBy(*keys, "part").agg(of(_EDITED).alias("samples"), of(_PLAIN).alias("edited_samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples: an estimate of the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(samples: Column) -> Column:
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, and how alike they are.

    In the copy, the last quarter of the characters gives way to as many from
    the start of the next document in order of id (after the last, the first).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, the two arrays
    ``samples`` and ``edited_samples``, ``near_edited`` and ``near_next``.
    Null texts are empty; empty texts are alike. Repeated ids are ordered by
    text and each give a row; rows without an id come last.
    """
    spark = docs.sparkSession
    last_place = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(doc_id).cast("bigint"), F.lit(last_place)).alias("place"))
    # Ranges of ids become shards. The first document of each also goes to the shard before, as the next of its last.
    count = 4 * shuffle_partitions(spark)
    least, cuts = docs.agg(F.min("place"), F.percentile_approx(
        "place", [k / count for k in range(1, count)], 100 * count)).first()
    starts = sorted({least, *(cuts or [])}) if least is not None else [0]
    bounds = F.array(*map(F.lit, starts)).cast("array<bigint>")
    own = F.greatest(F.size(F.filter(bounds, lambda b: b <= F.col("place"))) - 1, F.lit(0))
    guest = F.struct(F.pmod(F.col("own") - 1, F.lit(len(starts))).alias("shard"), F.lit(True).alias("guest"))
    home = F.struct(F.col("own").alias("shard"), F.lit(False).alias("guest"))
    dealt = docs.withColumn("own", own).withColumn("to", F.explode(F.when(
        F.array_contains(bounds, F.col("place")), F.array(home, guest)).otherwise(F.array(home))))
    # Both uses below need all four columns, so Spark deals the texts out once.
    dealt = dealt.select("text", "place", "to.shard", "to.guest").repartition(count, "shard")
    order = Window.partitionBy("shard").orderBy("guest", "place", "text")
    n, cut = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    rows = dealt.withColumns({"row": F.row_number().over(order), "next": F.lead("text").over(order)})
    rows = rows.withColumn("edited", F.when(~F.col("guest"), F.concat(
        F.substring("text", F.lit(1), n - cut), F.substring("next", F.lit(1), cut))))
    prints = sample_parts(rows.select("shard", "row", "text", "edited"), ["shard", "row"], samples)
    prints = prints.groupBy("shard", "row").agg(F.array_sort(F.collect_list(F.struct("part", "samples", "edited_samples"))).alias("p"))
    of = lambda name: F.slice(F.flatten(F.col("p")[name]), 1, samples).alias(name)
    prints = prints.select("shard", "row", of("samples"), of("edited_samples"))
    prints = prints.withColumn("following", F.lead("samples").over(Window.partitionBy("shard").orderBy("row")))
    facts = rows.where("not guest").select("shard", "row", F.nullif("place", F.lit(last_place)).alias("doc_id"), n.cast("bigint").alias("n_chars"),
                                           F.sha2("edited", 256).alias("edited_sha256"))
    return facts.join(prints, ["shard", "row"]).select(
        "doc_id", "n_chars", "edited_sha256", "samples", "edited_samples",
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("following")).alias("near_next"))
