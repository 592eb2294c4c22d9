"""The corpus jobs: each reads its stored tables below a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import language, secrets, toxicity, vector_codes
from faultline.llm.contamination import find_passages, hit_words
from faultline.llm.html_text import article_text
from faultline.llm.lattice_lm import score_documents
from faultline.llm.sentencepiece_codec import round_trip
from faultline.llm.simhash import near_duplicates
from faultline.llm.warc import read_archives, write_archives
from faultline.llm.weighted_sampling import as_text, compare_with_edits
from faultline.session import new_output_dir
from faultline.sources.tables import load


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def joined_sha256(values: Column) -> Column:
    """SHA-256 of the values joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them, to compare corpora by."""
    coded = load(spark, root, "documents").select("doc_id", round_trip(F.col("text"), piece_model()).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
                        joined_sha256(F.col("coded.ids")).alias("ids_sha256"),
                        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    return near_duplicates(load(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = load(spark, root, "documents").select("doc_id", find_passages(
        F.col("text"), load(spark, root, "benchmark")).alias("found"))
    n_hit = hit_words(F.col("found"))
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.item_ids").cast("bigint").alias("n_items"),
                        joined_sha256(F.col("found.item_ids")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def held_out(doc_id: Column, parts: int, part: int = 2) -> Column:
    """Whether a document belongs to the part, of ``parts`` equal ones, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learns from the labelled documents that aren't held out."""
    labels = labels.where(~held_out(F.col("doc_id"), 4)).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(documents.select("doc_id", "text").join(labels, "doc_id"))


#: Documents are toxic from this score on.
TOXIC_FROM = 0.3


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = load(spark, root, "documents")
    score = toxicity_model(documents, load(spark, root, "labels")).score(F.col("text"))
    return documents.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page as WARC in a new folder and lists the records read back from there."""
    folder = new_output_dir(spark, "warc")
    write_archives(load(spark, root, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = load(spark, root, "pages")
    return pages.select("page_id", "url", article_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under a piece model learned from those that aren't held out."""
    scored = score_documents(load(spark, root, "documents"), ~held_out(F.col("doc_id"), 7), piece_model(), group="lang")
    return scored.select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def fingerprint_stability(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weighted fingerprint, and how it moves when a quarter of the text is replaced."""
    return compare_with_edits(load(spark, root, "documents")).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("samples")).alias("fingerprint"),
        as_text(F.col("edited_samples")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every string in the documents that could be a credential, without showing it, and whether it is one."""
    found = secrets.scan(load(spark, root, "documents"))
    return found.select("doc_id", "word_number", F.sha2("value", 256).alias("value_sha256"),
                        F.col("length").cast("bigint").alias("length"), "score", "is_secret")


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, and that of all embeddings with the same label."""
    coded, books = vector_codes.compress(load(spark, root, "embeddings"))
    return vector_codes.with_label_error(coded).select("vec_id", "code", "error", "label_error").withColumn(
        "codebooks_sha256", F.lit(vector_codes.codebooks_digest(books)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, told by its text alone; ``und`` if it has no letters."""
    documents, unseen = load(spark, root, "documents"), held_out(F.col("doc_id"), 3, part=1)
    found = language.language(F.col("text"), language.learn(documents.where(F.coalesce(~unseen, F.lit(True)))))
    return documents.select("doc_id", unseen.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.coalesce("found.language", F.lit("und")).alias("lang_pred"), "found.score", "found.doubtful")
