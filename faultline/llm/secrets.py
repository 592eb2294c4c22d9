"""Finds credentials in texts and drops false alarms with a random forest.

Candidates are all long unbroken strings, and values of any length that are
given to a name such as ``password``. The forest looks at their length, how
often the kind of character changes, how much of them common words cover,
whether they look like a path, and which words stand around them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize

#: Labelled findings that the forest is trained on at most (about), taken by the hash of the finding.
TRAIN_ROWS = 50_000
LEAST_LENGTH = 16
MASK = "[secret]"

#: Web tokens are taken whole, with their dots.
_LONG = r"eyJ[A-Za-z0-9_-]{13,}(?:\.[A-Za-z0-9_-]+){1,4}|[A-Za-z0-9+/_-]{16,}={0,2}"
#: A credential's name with = or :, up to its value or the quote before it.
_GIVEN = (r"(?i:token(?!i[sz]|s)|secret(?!ar)|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|credential|bearer"
          r"""|auth(?!or(?!iz)))[\w-]{0,64}\\*["']?\s*[:=]+>?\s*(?:(?i:bearer|basic|token)\s+)?""")
#: All up to such a value; ahead of it the value in quotes (2), or without them up to a space or the next name (3).
_ASSIGNED = (r"\G(?s:.*?)" + _GIVEN + r"""(?:(\\*["'])(?=((?:(?!\1)(?:\\.|[^\\\n]))++)\1)"""
             r"""|\\*["']?(?=((?:[^\s"'&,;]++|[&,;](?![\w"'-]{1,64}[=:]))++)))""")
#: Values that stand for one: literals, variables, calls and masks.
_PLACEHOLDER = (r"(?i)^(null|none|nil|true|false|undefined|required|optional|string|str|\W+|[a-z_][\w.]*[(\[]|\$[({]?[a-z_]+[)}]?"
                r"|%\w+%|<.*|\{.*|x+|\[secret\]?)$")
_CREDENTIAL = r"(?i)(token|secret|passw(or)?d|passwd|pwd|api.?key|access.?key|private.?key|credential|bearer|auth)"
_HARMLESS = r"(?i)\b(commit|sha\d*|md5|checksum|digest|hash|uuid|guid|revision|example|sample|placeholder|isbn|card|phone)\b"
_KNOWN_FORMS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|eyJ[A-Za-z0-9_-]{16,})"
#: Common parts of identifiers and prose, to tell readable strings from random ones.
_WORDS = ("the|and|ing|tion|ment|for|with|that|this|from|have|not|are|was|user|name|file|data|test|http|www|com|org|path|"
          "home|index|value|type|list|get|set|new|old|main|config|default|version|image|page|text|date|time|number|class")
FEATURES = ["length", "digits", "capitals", "kind_changes", "letter_runs", "covered", "path", "credential_near", "harmless_near",
            "assigned", "placeholder"]


def long_strings(text: Column) -> Column:
    """The long strings of a text, several to a word if need be, as an array of (word_number, value, before, after)."""
    words = F.split(text, r"\s+")
    around = F.arrays_zip(*(F.concat(F.array_repeat(F.lit(""), k), words).alias(f"b{k}") for k in (4, 3, 2, 1)),
                          words.alias("word"), F.slice(words, 2, 1 << 30).alias("next"))
    around = F.transform(around, lambda w, k: F.struct(k.cast("bigint").alias("place"), w.alias("w")))
    long_ = F.filter(around, lambda x: (F.length(x["w"]["word"]) >= LEAST_LENGTH) & x["w"]["word"].rlike(_LONG))

    def of_word(x: Column) -> Column:
        w = x["w"]
        gaps, values = (F.regexp_extract_all(w["word"], F.lit(rf"\G(.*?)({_LONG})"), F.lit(k)) for k in (1, 2))
        parts = F.arrays_zip(gaps.alias("gap"), values.alias("value"), F.concat(F.array(F.lit("")), values).alias("last"))
        return F.transform(F.filter(parts, lambda m: m["value"].isNotNull()), lambda m: F.struct(
            x["place"].alias("word_number"), m["value"].alias("value"),
            F.concat_ws(" ", w["b4"], w["b3"], w["b2"], w["b1"], F.concat(m["last"], m["gap"])).alias("before"),
            F.coalesce(w["next"], F.lit("")).alias("after")))

    return F.flatten(F.transform(long_, of_word))


def given_values(text: Column) -> Column:
    """The values given to a credential's name that aren't long strings themselves, in the form of ``long_strings``."""
    ahead, quoted, bare = (F.regexp_extract_all(text, F.lit(_ASSIGNED), F.lit(k)) for k in (0, 2, 3))
    places = F.aggregate(ahead, F.array(F.lit(0).cast("bigint")), lambda done, a: F.concat(
        done, F.array(F.element_at(done, -1) + F.regexp_count(a, F.lit(r"\s+")))))
    found = F.transform(
        F.arrays_zip(ahead.alias("ahead"), quoted.alias("quoted"), bare.alias("bare"), F.slice(places, 2, 1 << 30).alias("place")),
        lambda m: F.struct(
            m["place"].alias("word_number"),
            F.when(m["quoted"] != "", m["quoted"]).otherwise(F.regexp_replace(m["bare"], r"[.,;:)\]}>]+$", "")).alias("value"),
            F.right(m["ahead"], F.lit(200)).alias("before"), F.lit("").alias("after")))
    return F.filter(found, lambda m: m["value"].rlike(r"\S") & ~m["value"].rlike(f"^(?:{_LONG})$"))


def has_candidates(text: Column) -> Column:
    """Whether a text may hold a credential at all; most don't (null: null)."""
    return text.rlike(_LONG) | text.rlike(_GIVEN)


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate with its word number and the words around it (null and empty texts have none)."""
    none = F.array().cast("array<struct<word_number:bigint,value:string,before:string,after:string>>")
    either = F.concat(*(F.when(F.col(text).rlike(pattern), find(F.col(text))).otherwise(none)
                        for pattern, find in ((_LONG, long_strings), (_GIVEN, given_values))))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(either).alias("x")).select("doc_id", "x.*")


def with_features(found: DataFrame) -> DataFrame:
    """Adds the columns ``FEATURES`` to candidates."""
    value, size = F.col("value"), F.length("value").cast("double")
    share = lambda pattern: 1 - F.length(F.regexp_replace(value, pattern, "")) / size
    near = F.concat_ws(" ", "before", "after")
    # "secret: never" may be prose, and "token_count=5" is a number.
    clear = F.col("before").rlike(r"""(["':]|=>?\s*)$""") | ~value.rlike("^[A-Za-z]+$")
    clear &= F.col("before").rlike(r"(?i)(pass\w*|pwd)\W*$") | ~value.rlike("^[0-9]+$")
    return found.withColumns({
        "length": size,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "kind_changes": F.regexp_count(value, F.lit(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")) / size,
        "letter_runs": share("[a-z]{5,}|[A-Z]{5,}"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), _WORDS, "")) / size,
        "path": F.regexp_count(value, F.lit("/|-|_")) / size,
        "credential_near": F.col("before").rlike(_CREDENTIAL).cast("double"),
        "harmless_near": near.rlike(_HARMLESS).cast("double"),
        "assigned": (F.col("before").rlike(_GIVEN + r"""\\*["']?$""") & clear).cast("double"),
        "placeholder": value.rlike(_PLACEHOLDER).cast("double"),
    })


def likely_labels(found: DataFrame) -> DataFrame:
    """Labels the clear cases among candidates with features: 1 secret, 0 harmless, null unclear.

    Stands in for findings that people have reviewed, where there are none.
    """
    random = (F.col("digits") > 0.05) & (F.col("kind_changes") > 0.1)
    secret = F.col("value").rlike(_KNOWN_FORMS) | ((F.col("credential_near") > 0) & random)
    harmless = (F.col("digits") == 0) | (F.col("digits") == 1) | (F.col("harmless_near") > 0) | (F.col("letter_runs") > 0.6)
    return found.withColumn("label", F.when(F.col("placeholder") == 1, 0).when(
        (F.col("assigned") == 1) | secret & (F.col("harmless_near") == 0), 1).when(harmless, 0))


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest, or none if the labelled findings were all of one kind (``only``)."""

    forest: PipelineModel | None
    only: float

    def score(self, found: DataFrame) -> DataFrame:
        """Adds ``score``, the probability that a candidate with features is a secret."""
        if self.forest is None:
            return found.withColumn("score", F.lit(self.only))
        scored = self.forest.transform(found)
        return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def train_filter(labelled: DataFrame, max_rows: int = TRAIN_ROWS) -> SecretFilter:
    """Train on findings with features and a label (0 or 1; others are left out)."""
    labelled = labelled.where("label is not null").select(*FEATURES, F.col("label").cast("double").alias("label"), "value")
    rows, secrets = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if secrets in (0, rows):
        return SecretFilter(None, float(secrets > 0))
    # Secrets are rare, so each kind has a share of the bound.
    kept = F.when(F.col("label") == 1, max_rows / 2 / secrets).otherwise(max_rows / 2 / (rows - secrets))
    sample = labelled.where(F.pmod(F.xxhash64("value", F.lit(3)), F.lit(1_000_000)) < kept * 1_000_000)
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=1, labelCol="label", featuresCol="features")
    return SecretFilter(Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample), 0.0)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """One row per candidate: doc_id, word_number, value, before, after, features, ``score`` and ``is_secret``.

    Trains on ``labelled`` findings, or on the clear cases of the scanned
    texts. Repeated rows give repeated findings.
    """
    found = materialize(with_features(candidates(docs, doc_id, text)), "secrets")
    return train_filter(likely_labels(found) if labelled is None else labelled).score(found).withColumn(
        "is_secret", F.col("score") >= 0.5)


def redact(text: Column, values: Column) -> Column:
    """The text with each of an array of secrets masked, the longest first (null: none).

    Short ones may be common words, so they are masked only as the value of a credential's name.
    """
    ordered = F.reverse(F.array_sort(F.transform(values, lambda v: F.struct(F.length(v).alias("size"), v.alias("value")))))
    given = lambda v: F.concat(F.lit(f"""({_GIVEN}\\\\*["']?)\\Q"""), F.replace(v, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.aggregate(F.coalesce(ordered["value"], F.array().cast("array<string>")), text, lambda t, v: F.when(
        F.length(v) >= LEAST_LENGTH, F.replace(t, v, F.lit(MASK))).otherwise(F.regexp_replace(t, given(v), F.lit(f"$1{MASK}"))))
