"""Prepare a training corpus: from raw documents to token ids.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
stored as a table and read again as the next stage's documents.  Documents that a
stage rejects are gone for the stages after it.

Rows are judged one by one, also where ids are NULL or repeated; further columns are
kept as they are, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import decontaminate, personal_data, quality, tokens
from billwise.llm.near_duplicates import near_duplicate_groups
from billwise.llm.queries import held_out, tokenizer_file
from billwise.session import stored, work_path


def unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` does not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    score = unused(docs, "quality_score")
    scored = quality.with_quality(docs, quality.fit(docs, labels), into=score)
    return scored.where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id; documents without words all stay."""
    number = unused(docs, "row_number")
    # The numbers are stored with the rows, as a later reading might number them in another way.
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()))
    groups = near_duplicate_groups(numbered.select(F.col(number).alias("row"), "text"), key="row")
    ids = numbered.select(F.col(number).alias("row"), F.col("doc_id").alias("id"))
    kept = (groups.join(ids, "row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("kept")).select("kept"))
    return numbered.join(kept, F.col(number) == F.col("kept"), "left_semi").drop(number)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is copied from benchmark items."""
    hits = unused(docs, "hits")
    found = decontaminate.with_benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into=hits)
    return found.where(~decontaminate.is_contaminated(F.col(hits))).drop(hits)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    content, spans = unused(docs, "content"), unused(docs, "spans")
    digest = F.unhex(F.sha2("text", 256))
    found = (personal_data.find_personal_data(docs.select("text", digest.alias(content)), keep=[content])
             .where(F.size("spans") > 0).select(content, F.col("spans").alias(spans)).dropDuplicates([content]))
    clean = docs.withColumn(content, digest).join(found, content, "left").withColumn(
        "text", personal_data.masked(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, as little-endian 32-bit numbers, and the text they decode to."""
    vocabulary = tokens.Vocabulary.load(tokenizer_file())
    return tokens.encode(docs, vocabulary, decoded="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("tokens", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; every stage's result is stored in the shared work folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
