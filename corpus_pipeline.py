"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. All stages but the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, secret_scan
from quayside.llm.dataset import read_benchmark, read_documents
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.quality import filter_documents
from quayside.llm.vocabulary import Vocabulary
from quayside.scratch import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents from rejected hosts or failing a quality rule, such as null or empty text."""
    return filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity).

    Documents with no words never match another document and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    model = secret_scan.train(secret_scan.generate_training_samples(docs))
    redacted_df = secret_scan.redact_secrets(docs, model)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return redacted_df.withColumn("n_chars", n_chars)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token ids and token count. Null and empty texts have no tokens."""
    return bpe.encode(docs, Vocabulary.load()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
