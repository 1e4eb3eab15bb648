"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log,
    octet_length,
    size,
    xxhash64,
)

from lotledger.llm.embeddings import find_near_duplicate_vectors
from lotledger.llm.fingerprints import with_fingerprints
from lotledger.llm.html_examples import starter_labeller
from lotledger.llm.html_extraction import with_main_text
from lotledger.llm.jaccard import JaccardJoin, JoinSettings
from lotledger.llm.mixing import SourceMixer, assign_cyclic_weights
from lotledger.llm.packing import pack_documents
from lotledger.llm.secret_examples import generate_synthetic_findings
from lotledger.llm.secret_scan import scan_secrets, train_forest
from lotledger.llm.sharding import assign_shards
from lotledger.llm.toxicity import build_insult_categories, train_chain, with_toxicity
from lotledger.llm.url_filter import ALLOW, BLOCK, build_index, classify_urls
from lotledger.operators.relational import create_literal_df
from lotledger.sources.tables import read_table

NUM_SHARDS = 24
# Per-document storage overhead in addition to the text (the document id).
RECORD_BYTES = 8
WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, falling back to the TOKENIZER_DIR env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_production_mix(docs: DataFrame) -> SourceMixer:
    """Build a mix targeting the corpus word count, with cyclic 1:2:3 source weights and at most 3x upsampling."""
    return SourceMixer(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add toxicity probabilities using a classifier chain trained on the `toxic` column of `labels`."""
    is_toxic = col("toxic") == 1
    return with_toxicity(
        docs,
        train_chain(
            docs, labels, is_toxic, build_insult_categories(is_toxic, col("text"))
        ),
    )


def scan_with_baseline_forest(docs: DataFrame) -> DataFrame:
    """Scan documents for secrets with a random forest trained on synthetic findings, using `source` as the path."""
    return scan_secrets(
        docs,
        train_forest(generate_synthetic_findings(docs.sparkSession)),
        path_column="source",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of 24 byte-balanced shards, assigned by language, source and length, grouping identical texts."""
    text = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    dimensions = [col("lang"), col("source"), log("size")]
    sharded = assign_shards(
        manifest, col("size"), dimensions, shards=NUM_SHARDS, group=col("text_hash")
    )
    # Shards are balanced by bytes, so a row's assignment after adding a shard is not guaranteed.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    plan = build_production_mix(read_table(spark, data_dir, "documents")).plan()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def build_chunk_manifest(chunks: DataFrame) -> DataFrame:
    """Return the packed chunks with their token ids replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    return build_chunk_manifest(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(tokenizer_dir),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    index = build_index(
        create_literal_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    return classify_urls(read_table(spark, data_dir, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per abuse category and whether it is rejected."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "p_insult", "p_other_abuse", "p_toxic", "rejected")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group within its label, at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint for each document, so documents can be compared without their text."""
    return with_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard threshold of 0.9 over three-word shingles."""
    settings = JoinSettings(words=3, threshold=Fraction(9, 10))
    return JaccardJoin(read_table(spark, data_dir, "documents"), settings).components()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, along with its redacted text."""
    scanned = scan_with_baseline_forest(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"), starter_labeller())
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
