"""The corpus jobs over a folder of tables, each returning its full result.

Every function takes (spark, folder), applies one operator of this package
with its production settings to the whole table, and derives plain columns
(counts, digests, labels) that are easy to store and compare.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import decontaminate, license_scan, quality, tokens, vector_search, warc
from billwise.llm import personal_data as pii
from billwise.llm.centroid_clustering import cluster_vectors
from billwise.llm.near_duplicates import near_duplicate_groups
from billwise.llm.projection_forest import nearest
from billwise.llm.repeated_passages import without_repeated_passages
from billwise.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined_sha(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_benchmark_hits(docs, _table(spark, folder, "benchmark"), into="found")
    hits = F.col("found")
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        _joined_sha(hits["items"]).alias("items_sha256"),
                        decontaminate.is_contaminated(hits).alias("contaminated"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses each document states, with the places of the base phrases."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("found")
    starts = F.transform(found["base"], lambda p: p["first"].cast("long"))
    return license_scan.scan_licenses(docs, into="found").select(
        "doc_id", found["n_words"].alias("n_words"), F.size(found["base"]).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(found["base_labels"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"), found["score"].alias("score"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = tokens.Vocabulary.load(tokenizer_file())
    encoded = tokens.encode(_table(spark, folder, "documents"), vocabulary, decoded="decoded")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product to every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record says, after writing all pages to archives and reading them back."""
    target = work_path(spark, "archives", uuid.uuid4().hex)
    records = warc.read_archives(warc.write_archives(_table(spark, folder, "pages"), target), target, payloads=False)

    def page(record: str) -> Column:
        return F.regexp_extract(record, "^urn:page:(.*)$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def held_out(doc_id: Column) -> Column:
    """The third of all ids that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from a model that saw only documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = quality.with_quality(docs, model, into="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are cut out."""
    cut = without_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(pii.describe(F.col("base")), 256).alias("base_sha256"),
                        pii.describe(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings that have 64 components, after ten rounds."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", vector_search.whole_components(F.col("embedding"), 1024).alias("vector"))
    return cluster_vectors(vectors, 64)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
