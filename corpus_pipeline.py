"""Turn raw documents into packed training sequences: filter toxic text, deduplicate, redact, mix and pack.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared
directory and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from lotledger.llm import queries
from lotledger.llm.frames import materialize
from lotledger.llm.jaccard import JaccardJoin
from lotledger.llm.packing import pack_documents
from lotledger.sources.tables import read_table


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that protects the original columns from being overwritten by operators."""
    return docs.select(*columns, struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier chain. Keep null and empty texts, and all rows if none is labeled."""
    scored = queries.score_toxicity(
        _select_with_row_struct(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "labels"),
    )
    return scored.filter(~col("rejected")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each near-duplicate group, with one row per id.

    Near duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    Documents with no words or no id are not grouped and are always kept.
    """
    return JaccardJoin(docs).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. Documents without credentials pass through unchanged."""
    scanned = queries.scan_with_baseline_forest(
        _select_with_row_struct(docs, "source", "text")
    )
    n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
    updated = (
        col("row").withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    return scanned.select(
        when(size("secrets") > 0, updated).otherwise(col("row")).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document zero to three times with its original id.

    A null source is treated as a separate source. Documents with no words contribute nothing and are dropped.
    """
    return queries.build_production_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token `ids` and sequence positions. A null text yields only the EOS token."""
    return pack_documents(docs, queries.resolve_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, run_stage in STAGES:
        docs = materialize(run_stage(spark, docs, sf_dir))
    return docs
