"""Tests for ML models and iterative solvers against closed-form solutions and held-out data."""

import datetime
import itertools
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.builders import TERMS, day, review, build_star_schema, table, values
from tests.comparison import fetch_reference_rows, get_physical_plan
from wishlens.learning import classifiers, clusters, forecast, suggestions, topics
from wishlens.learning.ratings import adjusted_product_ratings
from wishlens.plans import learning
from wishlens.plans.dataset import Dataset
from wishlens.scaling import sizes
from wishlens.sources.models import load_model
from wishlens.sources.tables import read_table


def test_adjusted_ratings_match_closed_form_ridge_regression(spark, data_dir):
    rated_reviews = (
        fetch_reference_rows("fct_reviews", data_dir)
        .dropna(subset="author_id")
        .query("1 <= rating <= 5")
    )
    design_matrix = pd.get_dummies(
        rated_reviews[["product_id", "author_id"]], dtype=float
    )
    global_mean = rated_reviews.rating.mean()
    normal_matrix = design_matrix.T.to_numpy() @ design_matrix.to_numpy() + 5 * np.eye(
        design_matrix.shape[1]
    )
    offsets = pd.Series(
        np.linalg.solve(
            normal_matrix, design_matrix.T @ (rated_reviews.rating - global_mean)
        ),
        design_matrix.columns,
    )

    result = (
        learning.adjusted_product_ratings(spark, data_dir)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )

    ratings_by_product = rated_reviews.groupby("product_id").rating
    assert result.rated_count.to_dict() == ratings_by_product.size().to_dict()
    assert result.mean_rating.to_numpy() == pytest.approx(
        ratings_by_product.mean().to_numpy()
    )
    expected = global_mean + offsets["product_id_" + result.index].to_numpy()
    assert result.adjusted_rating.to_numpy() == pytest.approx(expected, abs=1e-7)


def test_adjusted_ratings_are_exact_when_author_spans_multiple_shards(spark):
    shared_account_rows = [("shared", f"p{i}", 1 + i % 3) for i in range(30)]
    other_rows = [(f"a{i // 2}", f"p{i * 7 % 32}", 1 + i % 5) for i in range(41)]
    rows = [*shared_account_rows, *other_rows, ("loner", "unlinked", 5)]
    ratings_pdf = pd.DataFrame(rows, columns=["author_id", "product_id", "rating"])
    design_matrix = pd.get_dummies(
        ratings_pdf[["product_id", "author_id"]], dtype=float
    )
    global_mean = ratings_pdf.rating.mean()
    normal_matrix = design_matrix.T.to_numpy() @ design_matrix.to_numpy() + 5 * np.eye(
        design_matrix.shape[1]
    )
    offsets = pd.Series(
        np.linalg.solve(
            normal_matrix, design_matrix.T @ (ratings_pdf.rating - global_mean)
        ),
        design_matrix.columns,
    )

    ratings = table(spark, "author_id string, product_id string, rating int", rows)
    result = adjusted_product_ratings(ratings, pairs_per_shard=4).select(
        "product_id", "adjusted_rating"
    )

    expected = {
        product_id: global_mean + offsets[f"product_id_{product_id}"]
        for product_id in ratings_pdf.product_id
    }
    assert dict(result.collect()) == pytest.approx(expected, abs=1e-7)


def test_rating_drivers_match_closed_form_ridge_regression(spark, data_dir):
    rated_reviews = fetch_reference_rows("fct_reviews", data_dir).query(
        "1 <= rating <= 5"
    )
    matches = fetch_reference_rows("term_matches", data_dir).query(
        "rule_set == 'theme'"
    )
    themes = set(
        fetch_reference_rows("classifier_terms", data_dir)
        .query("rule_set == 'theme'")
        .label
    )
    design_matrix = pd.DataFrame(
        {
            theme: rated_reviews.review_text.isin(
                matches.review_text[matches.label == theme]
            )
            for theme in themes
        }
    )
    design_matrix = design_matrix.assign(
        desire=rated_reviews.desire_flag, intercept=True
    ).astype(float)
    penalty = np.eye(design_matrix.shape[1])[:-1]
    coefficients, *_ = np.linalg.lstsq(
        np.vstack([design_matrix, penalty]),
        np.r_[rated_reviews.rating, np.zeros(len(penalty))],
    )

    result = (
        learning.theme_rating_drivers(spark, data_dir).toPandas().set_index("feature")
    )

    assert result.review_count.to_dict() == design_matrix.sum().to_dict()
    assert result.coefficient.to_dict() == pytest.approx(
        dict(zip(design_matrix.columns, coefficients)), abs=1e-9
    )


def test_clustering_recovers_themes_without_labels(spark, sample_dir, tmp_path):
    result = learning.cluster_desires(spark, sample_dir, str(tmp_path)).toPandas()

    wishes = fetch_reference_rows("fct_reviews", sample_dir).query("desire_flag")
    assert result.text_id.is_unique and sorted(result.review_count) == sorted(
        wishes.review_text.value_counts()
    )
    assert (
        set(result.cluster_id) <= set(range(20)) and result.cluster_id.nunique() >= 15
    )
    contingency = pd.crosstab(result.cluster_id, result.desire_category, normalize=True)
    assert contingency.max(axis=1).sum() >= contingency.sum().max() + 0.2
    cluster_summary = (
        read_table(spark, f"{tmp_path}/desire_clusters")
        .toPandas()
        .set_index("cluster_id")
    )
    assert (
        cluster_summary.text_count.to_dict()
        == result.cluster_id.value_counts().to_dict()
    )
    assert "spf" in set(itertools.chain(*cluster_summary.typical_words))


def test_clustering_is_independent_of_input_partitioning(spark, odd_dir, monkeypatch):
    dataset = Dataset(spark, odd_dir)
    facts = dataset.market_facts(wishes_only=True)
    expected = clusters.cluster_desires(facts, dataset.terms).collect()
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    assert sorted(
        clusters.cluster_desires(facts.repartition(3), dataset.terms).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "texts", [["Wish"], ["I wish it had SPF", "I WISH IT HAD SPF", "Needs a pump"]]
)
def test_clustering_handles_fewer_texts_than_clusters(spark, texts):
    facts, _ = build_star_schema(spark, map(review, texts))
    cluster_ids = values(clusters.cluster_desires(facts, TERMS), "cluster_id")
    assert len(cluster_ids) == len(texts) and set(cluster_ids) <= set(range(20))


def test_predicted_themes_agree_with_rules_on_held_out_wishes(
    spark, sample_dir, tmp_path
):
    result = learning.learned_theme_labels(spark, sample_dir, str(tmp_path)).toPandas()

    held_out = result.query("split == 'test'")
    unthemed = result.query("split == 'unthemed'")
    assert (
        len(held_out) + len(unthemed) == len(result)
        and result.confidence.between(0, 1).all()
    )
    assert (
        set(held_out.text_id.str[0]) == set("012") and unthemed.rule_theme.isna().all()
    )
    assert (held_out.predicted_theme == held_out.rule_theme).mean() >= 0.7

    new_reviews = table(
        spark,
        "review_text string",
        [("I wish it were better for sunny walks",), (None,)],
    )
    model = load_model(spark, f"{tmp_path}/theme_model")
    predictions = classifiers.predict_themes(
        model, new_reviews, Dataset(spark, sample_dir).terms
    )
    assert values(predictions, "predicted_theme")[0] == "SPF & Sun Protection"


def test_negative_model_meets_auc_and_calibration_thresholds_on_held_out_reviews(
    spark, sample_dir, tmp_path
):
    result = learning.negative_review_model(spark, sample_dir, str(tmp_path)).toPandas()

    valid_reviews = (
        fetch_reference_rows("fct_reviews", sample_dir)
        .dropna(subset="review_text")
        .query("1 <= rating <= 5")
    )
    assert Counter(result.review_id) == Counter(
        review_id for review_id in valid_reviews.review_id if review_id[0] in "012"
    )
    negative_count = result.is_negative.sum()
    concordant_pairs = (
        result.score.rank()[result.is_negative].sum()
        - negative_count * (negative_count + 1) / 2
    )
    assert concordant_pairs / (negative_count * (len(result) - negative_count)) >= 0.85
    assert result.score.mean() == pytest.approx(result.is_negative.mean(), abs=0.03)

    new_reviews = table(
        spark,
        "review_text string",
        [("Total waste of money",), ("TOTAL WASTE OF MONEY",), ("A keeper",)],
    )
    model = load_model(spark, f"{tmp_path}/negative_model")
    complaint_score, uppercase_score, praise_score = values(
        classifiers.score_negative_reviews(model, new_reviews), "score"
    )
    assert complaint_score == uppercase_score > praise_score


@pytest.mark.parametrize("rating", [1, 5])
def test_negative_model_handles_single_class(spark, tmp_path, rating):
    reviews = table(
        spark,
        "review_id string, rating int, review_text string",
        [("a", rating, "x"), ("0", 3, "y")],
    )
    assert values(
        classifiers.train_and_score_negative_reviews(reviews, str(tmp_path)), "score"
    ) == [float(rating == 1)]


def test_theme_prediction_is_null_without_training_data(spark, tmp_path):
    facts, _ = build_star_schema(spark, [review("I wish for more")])
    (row,) = classifiers.train_and_label_themes(facts, TERMS, str(tmp_path)).collect()
    assert row[1:] == ("unthemed", None, None, None)


def test_single_training_theme_is_predicted_for_all_rows(spark, tmp_path):
    facts, _ = build_star_schema(
        spark,
        [
            review("I wish for more"),
            *(review(f"Needs SPF {factor}") for factor in range(9)),
        ],
    )
    predictions = classifiers.train_and_label_themes(facts, TERMS, str(tmp_path))
    assert set(predictions.select("predicted_theme", "confidence").collect()) == {
        ("Sun", 1.0)
    }


@pytest.mark.parametrize(
    "query",
    [
        learning.cluster_desires,
        learning.learned_theme_labels,
        learning.negative_review_model,
        learning.complaint_topics,
        learning.forecast_theme_demand,
    ],
)
def test_models_return_non_null_results_on_edge_case_data(spark, odd_dir, query):
    rows = query(spark, odd_dir).collect()
    assert rows and all(row[-1] is not None for row in rows)


def test_forecast_outperforms_trailing_year_mean(spark, sample_dir):
    result = learning.forecast_theme_demand(spark, sample_dir).toPandas()

    facts = fetch_reference_rows("fct_reviews", sample_dir)
    wishes = facts.query("desire_flag").dropna(
        subset=["review_date", "desire_category"]
    )
    actual_counts = Counter(
        zip(
            wishes.desire_category, (date.replace(day=1) for date in wishes.review_date)
        )
    )
    assert (
        len(result) == 6 * wishes.desire_category.nunique()
        and (result.forecast >= 0).all()
    )
    assert list(result.actual_count) == [
        actual_counts[key] for key in zip(result.desire_category, result.review_month)
    ]
    backtest = result[result.review_month < day("2026-01-01")]
    trailing_year_counts = wishes[
        wishes.review_date.between(day("2024-10-01"), day("2025-09-30"))
    ].desire_category.value_counts()
    absolute_error = (backtest.forecast - backtest.actual_count).abs().sum()
    assert absolute_error <= backtest.actual_count.sum() / 2
    assert (
        absolute_error
        < (
            backtest.desire_category.map(trailing_year_counts / 12)
            - backtest.actual_count
        )
        .abs()
        .sum()
    )


def test_forecast_extends_constant_series_and_ignores_data_after_cutoff(spark):
    constant_rows = [
        (True, "Sun", datetime.date(year, month, 9))
        for year in (2023, 2024)
        for month in range(1, 13)
    ] * 4
    post_cutoff_rows = [(True, "Sun", day("2025-01-31"))] * 50 + [
        (True, "New", day("2025-02-01"))
    ]
    facts = table(
        spark,
        "desire_flag boolean, desire_category string, review_date date",
        constant_rows + post_cutoff_rows,
    )
    result = forecast.forecast_theme_demand(
        facts, day("2024-12-01"), horizon=2
    ).orderBy("review_month")
    assert [tuple(row) for row in result.collect()] == [
        ("Sun", day("2025-01-01"), 50, pytest.approx(4)),
        ("Sun", day("2025-02-01"), 0, pytest.approx(4)),
    ]


def test_forecast_trains_on_full_history(spark):
    rows = [(True, "Sun", day("2024-12-09"))] * 50 + [
        (True, "Wear", day("2018-01-09"))
    ] * 50
    schema = "desire_flag boolean, desire_category string, review_date date"
    result = forecast.forecast_theme_demand(
        table(spark, schema, rows), day("2024-12-01"), horizon=1
    )
    forecast_by_theme = dict(result.select("desire_category", "forecast").collect())
    assert 0 < forecast_by_theme["Wear"] < forecast_by_theme["Sun"] / 50


def test_topics_retain_all_distinctive_words_and_cover_all_complaints(spark):
    def generate_words(letters: str, count: int) -> str:
        return " ".join(
            "".join(word)
            for word in itertools.islice(itertools.product(letters, repeat=5), count)
        )

    alphabets = "abc def ghi jkl mno pqr stu vwx".split()
    common_complaints = [
        review(generate_words(letters, 130), 1)
        for letters in alphabets
        for _ in range(4)
    ]
    rare_complaints = [review("zit zone", 1) for _ in range(3)]
    facts, products = build_star_schema(
        spark,
        [*common_complaints, *rare_complaints, review("Meh", 1), review("Lovely", 5)],
    )

    result = (
        topics.complaint_topics(facts, products).toPandas().set_index("topic_words")
    )

    assert set(result.complaint_count) == {
        36
    } and result.topic_weight.sum() == pytest.approx(1)
    assert result.topic_weight[
        ["zit, zone", topics.UNASSIGNED]
    ].to_list() == pytest.approx([3 / 36, 1 / 36])


def test_brands_with_different_complaints_have_distinct_dominant_topics(spark):
    packaging_complaints = [
        review("Bought online. Pump cracked, bottle leaked everywhere", 1)
        for _ in range(60)
    ]
    competitor_fields = {"product_id": "P2", "brand_name": "Acme"}
    irritation_complaints = [
        review("Bought online. Itchy cheeks, redness, hives", 1, **competitor_fields)
        for _ in range(60)
    ]
    positive_reviews = [review("Bought online. Lovely", 5) for _ in range(60)]

    facts, products = build_star_schema(
        spark,
        [
            *packaging_complaints,
            *irritation_complaints,
            *positive_reviews,
            review(None, 1),
        ],
    )
    result = topics.complaint_topics(facts, products, topics=2).toPandas()

    dominant_topics = result.sort_values("topic_weight").groupby("brand_key").last()
    assert (
        dominant_topics.topic_weight.min() > 0.8
        and dominant_topics.topic_id.is_unique
        and set(dominant_topics.complaint_count) == {60}
    )
    assert set(dominant_topics.topic_words["acme"].split(", ")[:4]) == {
        "itchy",
        "cheeks",
        "redness",
        "hives",
    }
    assert not result.topic_words.str.contains("online").any()
    assert result.groupby("brand_key").topic_weight.sum().to_list() == pytest.approx(
        [1, 1]
    )


def test_suggestions_detect_misspellings_and_related_words(spark):
    text_counts = {
        "It has no sunscreen for the beach. My cat likes it.": 6,
        "It has no sunscren for the beach.": 1,
        "It has no sunscrene for it. It has no handle for it.": 1,
        "My cat likes it.": 9,
        "": 1,
        None: 1,
    }
    reviews = table(
        spark,
        "review_text string",
        [(text,) for text in Counter(text_counts).elements()],
    )

    result = suggestions.rule_term_suggestions(reviews, TERMS)

    assert sorted(
        result.select("kind", "suggested_term", "nearest_term", "new_matches").collect()
    ) == [
        ("misspelling", "sunscren", "sunscreen", 1),
        ("misspelling", "sunscrene", "sunscreen", 1),
        ("related", "beach", "sunscreen", 1),
    ]


def test_suggestions_pair_only_misspellings_when_all_words_share_context(spark):
    filler_texts = [f"It has no filler{i} here." for i in range(20_000)]
    texts = [
        *filler_texts,
        *["It has no sunscreen here."] * 3,
        "It has no sunscrean here.",
    ]
    result = suggestions.rule_term_suggestions(
        table(spark, "review_text string", zip(texts)), TERMS
    )
    assert not re.search(r"Join \[context#\d+L\]", get_physical_plan(result))
    assert result.select("kind", "suggested_term", "score").collect() == [
        ("misspelling", "sunscrean", 1.0)
    ]
