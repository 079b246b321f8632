"""Tests for the partitioning of model training data. All reviews are synthetic."""

from unittest import mock

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.builders import values
from wishlens.learning import classifiers
from wishlens.scaling import sizes


def test_training_uses_all_examples_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "BYTES_PER_TASK", 8_000)
    reviews = spark.range(0, 2_000, 1, 1).selectExpr(
        "'f' || id AS review_id",
        "IF(id % 2 = 0, 1, 5) AS rating",
        "IF(id % 2 = 0, 'awful', 'great') AS review_text",
    )
    with mock.patch.object(
        LogisticRegression, "fit", autospec=True, side_effect=LogisticRegression.fit
    ) as fit_spy:
        classifiers.train_and_score_negative_reviews(reviews, str(tmp_path))
    partition_sizes = values(
        fit_spy.call_args.args[1].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 400
