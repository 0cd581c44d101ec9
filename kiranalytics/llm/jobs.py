"""Named jobs over a folder of tables: each applies one operation to a whole table.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings``, ``labels`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiranalytics.llm import (
    chat_format, hamming_search, language_model, merkle_manifest, orchard_clusters, packing, quality_model, search_blocks,
    secret_scan, shingle_join, source_mix, token_counts, url_filter, vantage_search,
)
from kiranalytics.sources.storage import cut_lineage
from kiranalytics.sources.tables import read_table

#: Host and path rules for crawled pages: hosts of a whole domain, or parts of one.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

NEAREST = 20
QUALITY_LIMIT = 0.3

#: Vectors are clustered with 8 bits behind the point.
CLUSTERS, CLUSTER_ROUNDS, VECTOR_WIDTH, VECTOR_SCALE = 40, 5, 64, 256

#: Texts with more tokens than this don't fit the context window.
CONTEXT_TOKENS = 4096


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; the word vocabulary by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string")) % folds


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern and the places of all."""
    found = secret_scan.scan_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    base = secret_scan.KINDS[:3]

    def count(kind: str) -> Column:
        number = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind_no"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in base],
        F.sha2(secret_scan.span_list(F.col("secrets"), base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their shingles."""
    return shingle_join.near_duplicates(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def _vectors(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable vectors, and every twentieth of them as queries."""
    vectors = search_blocks.usable_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return vectors, vectors.where("id % 20 = 0")


def nearest_sign_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors by the signs of their components, for every twentieth vector."""
    vectors, _ = _vectors(spark, base_dir)
    width = vectors.select(F.max(F.size("vector"))).first()[0] or 1
    codes = hamming_search.sign_codes(vectors, width)
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), width, NEAREST)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages to keep by their URL.

    Beside the rules, addresses whose pages are all junk are listed and blocked.
    """
    pages = read_table(spark, base_dir, "pages")
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    junk = cut_lineage(url_filter.junk_addresses(pages), "junk-addresses")
    return url_filter.judge_urls(pages.select("page_id", "url"), rules, junk).select("page_id", "host", "path", "rule", "verdict", "listed")


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document; one fold in seven is held out from learning."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return language_model.score_documents(docs, _fold("doc_id", 7) != 2)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences: where the tokens of every document went, with a checksum of each piece."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vectors with the largest inner product, for every twentieth vector."""
    return vantage_search.nearest_vectors(*_vectors(spark, base_dir), NEAREST)


def quality_model_of(spark: SparkSession, docs: DataFrame, base_dir: str) -> quality_model.QualityModel:
    """Learn quality from the labelled documents, except for the held-out fold."""
    labels = read_table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0)
    return quality_model.fit_quality(docs, labels, _fold("doc_id", 4) == 1)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is of good quality; one fold in five is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    score = quality_model.quality_score(quality_model_of(spark, docs, base_dir), F.col("text"))
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_LIMIT).cast("int"))


def formatted_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations with repaired roles, rendered turn by turn."""
    return chat_format.format_chats(read_table(spark, base_dir, "conversations"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the mix takes every document, and the words that makes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = source_mix.mix_sources(docs)
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, and how tight its cluster and the whole clustering are.

    Vectors of another width or with null or non-finite components take no part.
    """
    whole = orchard_clusters.whole_components(F.col("embedding"), VECTOR_SCALE, VECTOR_WIDTH)
    rows = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), whole.alias("vector"))
    vectors = cut_lineage(rows.where("vector is not null"), "cluster-vectors")
    dealt = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    starts = vectors.orderBy(dealt.asc_nulls_last(), "vector").limit(CLUSTERS).collect()
    starts = np.array([row.vector for row in starts], np.int64).reshape(-1, VECTOR_WIDTH)
    assigned, centroids = orchard_clusters.cluster_vectors(vectors, starts, CLUSTER_ROUNDS)
    assigned = cut_lineage(assigned, "clusters")
    spread = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, inertia, sum(spread.values()), digests[c]) for c, inertia in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for the context window."""
    docs = read_table(spark, base_dir, "documents")
    tokens = token_counts.count_tokens(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def sealed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seal the documents of every language in a hash tree, and prove each against the root.

    For about one document in seven the presented row has another number of characters, so that
    its proof must fail.
    """
    docs = read_table(spark, base_dir, "documents")
    changed = F.coalesce(_fold("doc_id", 7) == 0, F.lit(False))
    shown = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))

    def digest(n_chars: Column) -> Column:
        return merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"),
                       digest(F.col("n_chars")).alias("digest"), digest(shown).alias("claimed"))
    proofs = merkle_manifest.prove_rows(rows)
    return proofs.select(
        F.col("key").alias("doc_id"), "leaf", F.col("group_root").alias("subroot"), "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
