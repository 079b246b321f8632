"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the full output of the
previous stage. Its result is written as Parquet to the shared checkpoint directory and read back for the next stage.
"""

from pyspark.sql import DataFrame, SparkSession

from wishlens.llm import bpe
from wishlens.llm.corpus import read_corpus
from wishlens.llm.decontamination import drop_contaminated
from wishlens.llm.exact_dedup import drop_exact_duplicates
from wishlens.llm.near_dedup import drop_near_duplicates
from wishlens.llm.quality import drop_low_quality, fit_quality_model
from wishlens.llm.queries import training_labels
from wishlens.scaling.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier fit on the corpus labels. Null text counts as empty; without labels, keep all rows."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, with digests of the IDs and the decoded text. Null text has no tokens."""
    return bpe.round_trip(docs, bpe.load_vocabulary()).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
