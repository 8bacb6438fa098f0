"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns what the next one gets;
all but the last return whole rows of ``documents``. ``run`` writes every
stage's result below the session's shared checkpoint folder, so that a stage
starts from a finished table.

Edge cases: a null id or text is a value like any other; null and empty texts
are scored and packed like other documents, of which exact deduplication
leaves one; columns beyond those used are passed on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.llm.exact_dedup import exact_duplicates
from lapidary.llm.mixing import mix_documents
from lapidary.llm.near_dedup import near_duplicates
from lapidary.llm.packing import pack_documents, read_tokenizer
from lapidary.llm.quality_model import score_quality
from lapidary.session import new_work_dir


def _only(docs: DataFrame, chosen: DataFrame, *keys: tuple[Column, str]) -> DataFrame:
    """One row of ``docs`` for each of its distinct keys that ``chosen`` has; nulls match nulls."""
    whole = docs.select(F.struct("*").alias("document"), *(key.alias(f"key{n}") for n, (key, _) in enumerate(keys)))
    names = [f"key{n}" for n in range(len(keys))]
    chosen = chosen.select(*(F.col(name).alias(f"chosen{n}") for n, (_, name) in enumerate(keys)))
    alike = [F.col(f"key{n}").eqNullSafe(F.col(f"chosen{n}")) for n in range(len(keys))]
    kept = whole.join(chosen, alike if len(alike) > 1 else alike[0], "left_semi")
    if len(keys) > 1:
        kept = kept.withColumn("copy", F.row_number().over(Window.partitionBy(*names).orderBy(*names))).where("copy = 1")
    return kept.select("document.*")


def _id() -> tuple[Column, str]:
    return F.col("doc_id").cast("long"), "doc_id"


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _only(docs, scores.where("predicted = 1"), _id())


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    solid = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)
    return _only(docs, exact_duplicates(docs).where("kept"), _id(), (solid, "text_sha256"))


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where("kept"), _id())


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A draw of documents with flatter shares of sources, languages and topics."""
    return _only(docs, mix_documents(docs).where("kept"), _id())


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("good quality", good_quality),
    ("distinct texts", distinct_texts),
    ("no near copies", no_near_copies),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
