"""From raw documents to packed training sequences.

Each stage gets the session, what the stage before it kept, and the folder of
tables, and returns the documents it keeps, in the same columns. The last one
returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiranalytics.llm import jobs, packing, quality_model, secret_scan, shingle_join, source_mix
from kiranalytics.sources.storage import cut_lineage
from kiranalytics.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = jobs.quality_model_of(spark, docs, sf_dir)
    return docs.where(quality_model.quality_score(model, F.col("text")) >= jobs.QUALITY_LIMIT)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: that with the smallest id, null last.

    Repeated and null ids are told apart by their texts; of rows that share both, one stays.
    Documents without words belong to no group and all stay.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = shingle_join.near_duplicates(docs.select(identity.alias("identity"), "text"), key="identity")
    counted = groups.where("n_shingles > 0").groupBy("identity", "component_id").count()
    dropped = cut_lineage(
        counted.where("identity <> component_id or count > 1").select("identity.*", (F.col("identity") == F.col("component_id")).alias("repeated")),
        "dropped-duplicates",
    )
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    repeated = docs.join(dropped.where("repeated"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(dropped, same, "left_anti").unionByName(repeated)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark, and count the characters anew."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources have their target weights; some come more than once."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
