"""Cluster desire texts to find product gaps that the theme rules do not cover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.terms import matches_any
from wishlens.functions.text import sentences
from wishlens.learning.features import (
    distinct_words,
    stop_words,
    get_distinct_desire_texts,
)
from wishlens.rules import TermRules
from wishlens.scaling.ranking import top_per_group
from wishlens.scaling.scratch import cached, materialize_with_totals

HASHED_FEATURES = 2**13

# K-means initialization samples per partition, so for reproducibility partitioning depends only on text IDs and count.
TEXTS_PER_PARTITION, LEAST_PARTITIONS = 200_000, 8

# Minimum document frequency. Rarer words are mostly typos and get zero weight.
MIN_TEXTS_PER_WORD = 5


def cluster_desires(
    facts: DataFrame, terms: TermRules, num_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Assign each distinct desire text a ``cluster_id`` using spherical k-means on TF-IDF vectors of its ``words``.

    ``words`` comes from sentences that match a desire term, with desire verbs and stop words removed, so clusters
    reflect what is being requested. Clustering is independent of the theme rules and the input partitioning.
    """
    desire_sentences = F.filter(
        sentences(F.lower("review_text")),
        lambda sentence: matches_any(sentence, terms.desire),
    )
    desire_verbs = sorted({term.partition(" ")[0] for term in terms.desire})
    tokens = F.array_except(
        distinct_words(F.array_join(desire_sentences, " ")),
        stop_words(also=desire_verbs),
    )
    texts, totals = materialize_with_totals(
        get_distinct_desire_texts(facts).select(
            "text_id", "review_count", "desire_category", tokens.alias("words")
        ),
        texts=F.count("*"),
    )
    if not totals["texts"]:
        return texts.withColumn("cluster_id", F.lit(0))

    tf_df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=HASHED_FEATURES
    ).transform(texts)
    tfidf_df = (
        IDF(inputCol="counts", outputCol="weights", minDocFreq=MIN_TEXTS_PER_WORD)
        .fit(tf_df)
        .transform(tf_df)
    )
    # Add a small constant feature to avoid zero vectors, for which cosine distance is undefined.
    assembler = VectorAssembler(inputCols=["weights", "constant"], outputCol="features")
    vectors = assembler.transform(tfidf_df.withColumn("constant", F.lit(0.001)))
    # Unlike the block solver, the row solver handles fewer distinct texts than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        distanceMeasure="cosine",
        solver="row",
        predictionCol="cluster_id",
    )
    num_partitions = LEAST_PARTITIONS + totals["texts"] // TEXTS_PER_PARTITION
    partitioned_df = vectors.repartition(
        num_partitions, "text_id"
    ).sortWithinPartitions("text_id")
    with cached(partitioned_df.select("features")) as train_df:
        model = kmeans.fit(train_df)
    return model.transform(vectors).select(*texts.columns, "cluster_id")


def describe_clusters(clustered: DataFrame, num_words: int = 8) -> DataFrame:
    """Return each cluster's size and top words, favouring words that are frequent in it and rare elsewhere."""
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("text_count"), F.sum("review_count").alias("review_count")
    )
    word_counts = (
        clustered.select("cluster_id", F.explode("words").alias("word"))
        .groupBy("cluster_id", "word")
        .count()
    )
    cluster_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    word_scores = word_counts.withColumn("score", F.col("count") * cluster_share)
    top_words = (
        top_per_group(
            word_scores,
            ["cluster_id"],
            [F.desc("score"), F.asc("word")],
            num_words,
            "rank",
        )
        .groupBy("cluster_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "typical_words"
            )
        )
    )
    return cluster_sizes.join(top_words, "cluster_id", "left")
