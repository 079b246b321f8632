"""Named queries that each run one operator with production settings on the full tables in a corpus directory.

Large outputs such as texts and token IDs are reported as digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wishlens.llm import bpe
from wishlens.llm.chat import format_chats
from wishlens.llm.corpus import in_fold, read_corpus, text_or_empty
from wishlens.llm.decontamination import find_contamination
from wishlens.llm.exact_dedup import mark_exact_duplicates
from wishlens.llm.language import fit_language_filters, identify_languages
from wishlens.llm.lm_scoring import fit_context_model, score_documents
from wishlens.llm.near_dedup import find_near_duplicates
from wishlens.llm.quality import fit_quality_model, score_quality
from wishlens.llm.style_tree import extract_main_text
from wishlens.llm.substring_dedup import remove_repeated_passages
from wishlens.llm.unigram import unigram_scores
from wishlens.scaling.joins import join_null_safe


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the number of documents with the same text."""
    return mark_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item IDs."""
    contamination = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with JSON training spans, dropping any that are a prefix of a longer one."""
    chats = format_chats(read_corpus(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", F.to_json("trained_spans"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document. One third of the documents are held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select("doc_id", _classifier_holdout(), "score", "predicted")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One third of the documents are held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    filters = fit_language_filters(docs.filter(~_classifier_holdout()))
    return identify_languages(docs, filters).select(
        "doc_id", _classifier_holdout(), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token IDs and the decoded bytes."""
    return bpe.round_trip(
        read_corpus(spark, data_dir, "documents"), bpe.load_vocabulary()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a unigram model and a context-mixing model.

    One seventh of the documents are held out from training. Each row is scored on its own text, even if its ID is
    null or duplicated.
    """
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(2, folds=7)
    train_docs = docs.filter(~is_held_out)
    hashed_docs = docs.withColumn("digest", F.unhex(F.sha2(text_or_empty(), 256)))
    join_keys = ["doc_id", "digest"]
    scored = score_documents(
        hashed_docs, fit_context_model(train_docs), keep=["digest"]
    )
    context_scores = scored.select(*join_keys, "score", "bits_per_byte").dropDuplicates(
        join_keys
    )
    joined = join_null_safe(
        unigram_scores(hashed_docs, train_docs, keep=["digest"]),
        context_scores,
        join_keys,
    ).drop("digest")
    return joined.select("doc_id", is_held_out.alias("held_out"), *joined.columns[1:])


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~_classifier_holdout())


def _classifier_holdout() -> Column:
    return in_fold(1, folds=3).alias("held_out")


QUERIES = (
    html_extraction,
    language_id,
    quality_classifier,
    lm_scoring,
    exact_dedup,
    near_dedup,
    substring_dedup,
    decontamination,
    chat_formatting,
    bpe_round_trip,
)
