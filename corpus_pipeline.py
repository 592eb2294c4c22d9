"""Cleans a document corpus and encodes what remains.

Each stage takes the documents that its predecessor kept. All but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import secrets
from faultline.llm.contamination import find_passages
from faultline.llm.jobs import TOXIC_FROM, piece_model, toxicity_model
from faultline.llm.sentencepiece_codec import round_trip
from faultline.llm.simhash import fingerprints, grouped
from faultline.session import materialize, new_output_dir
from faultline.sources.tables import load


def placed(docs: DataFrame) -> DataFrame:
    """The documents (``doc``) with their place in the files they are read from (``row``), as ids may be missing or repeated.

    Documents that aren't read from files, one row to a document, are stored first.
    """
    def with_place(docs: DataFrame) -> DataFrame:
        file = docs.metadataColumn("_metadata")
        return docs.select(F.struct(file["file_path"].alias("file"), file["row_index"].alias("number")).alias("row"),
                           F.struct(*docs.columns).alias("doc"))

    try:
        return with_place(docs)
    except AnalysisException:
        return with_place(materialize(docs, "documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose toxicity score is below the threshold."""
    score = toxicity_model(docs, load(spark, sf_dir, "labels")).score(F.col("text"))
    return docs.where(score < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest id, if any has one."""
    rows = placed(docs)
    marked = materialize(rows.select("row", F.col("doc.doc_id").alias("id"), F.monotonically_increasing_id().alias("doc_id"),
                                     fingerprints(F.col("doc.text")).alias("print")), "prints")
    first = F.min(F.struct(F.isnull("id"), "id", "row"))["row"]
    kept = grouped(marked).groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without any passage of the benchmark."""
    found = find_passages(F.col("text"), load(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found["hits"]) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks the credentials in all documents and keeps every document."""
    rows, suspect = placed(docs), F.coalesce(secrets.has_candidates(F.col("doc.text")), F.lit(False))
    suspects = rows.where(suspect)
    found = secrets.scan(suspects.select("row", "doc.text"), "row").where("is_secret").groupBy(F.col("doc_id").alias("row")).agg(
        F.collect_set("value").alias("secrets"))
    text = secrets.redact(F.col("doc.text"), F.col("secrets"))
    masked = suspects.join(found, "row", "left").select(F.col("doc").withField("text", text).alias("doc"))
    # Most documents hold no candidate, so their texts need not move.
    whole = masked.union(rows.where(~suspect).select("doc")).select("doc.*")
    return whole.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, ready for training."""
    coded = docs.select("doc_id", "lang", "source", round_trip(F.col("text"), piece_model()).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, storing what each one returns."""
    docs, folder = load(spark, sf_dir, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
