"""Tests evaluating ML models against exact solutions, baselines and held-out data."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from starloom.learning import communities, queries, recommender, segments
from starloom.learning.classifier import TextClassifier
from starloom.learning.recommender import recommend
from starloom.learning.segments import FEATURES
from tests.support import (
    assert_same_rows,
    plan,
    read_rows,
    supplied,
    collect_tuples,
    write_data_folder,
)

CUTOFF = datetime(2025, 1, 1)


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request):
    if request.param == "supplied":
        return supplied("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


def read_valid_reviews(data_dir):
    return [
        row for row in read_rows(data_dir, "landed_reviews") if 1 <= row["rating"] <= 5
    ]


def test_adjusted_ratings_match_least_squares_solution(spark, data_dir):
    reviews = read_valid_reviews(data_dir)
    mean = float(sum(row["rating"] for row in reviews)) / len(reviews)
    id_cols = ("product_id", "reviewer_id")
    bias_keys = sorted({(col, row[col]) for row in reviews for col in id_cols})
    index = {key: i for i, key in enumerate(bias_keys)}
    normal_matrix = 5 * np.eye(len(index))
    rhs = np.zeros(len(index))
    product_ratings = defaultdict(list)
    for row in reviews:
        indices = [index[col, row[col]] for col in id_cols]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += float(row["rating"]) - mean
        product_ratings[row["product_id"]].append(row["rating"])
    biases = np.linalg.solve(normal_matrix, rhs)

    rows = queries.bias_adjusted_ratings(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        [(k, len(v), sum(v)) for k, v in product_ratings.items()],
    )
    for row in rows:
        expected = mean + biases[index["product_id", row.product_id]]
        assert row.adjusted_rating == pytest.approx(expected, abs=5e-4)


def test_predicted_ratings_beat_mean_baseline(spark):
    reviews = read_valid_reviews(supplied("sf0.01"))
    train_ratings = [
        float(row["rating"]) for row in reviews if row["unix_review_timestamp"] < CUTOFF
    ]

    result = queries.predict_ratings(spark, supplied("sf0.01")).toPandas()

    assert len(result) == len(reviews) - len(train_ratings)
    assert result.predicted_rating.between(1, 5).all()
    rmse = ((result.rating - result.predicted_rating) ** 2).mean() ** 0.5
    assert rmse <= 0.95 * ((result.rating - np.mean(train_ratings)) ** 2).mean() ** 0.5


def test_sentiment_classifier_is_accurate_and_reloadable(spark, tmp_path):
    path = str(tmp_path / "scorer")
    result = queries.learn_sentiment_classifier(
        spark, supplied("sf0.01"), model_path=path
    )

    labelled = result.toPandas().dropna(subset="true_label")
    is_correct = labelled.true_label == labelled.predicted_label
    assert len(labelled) >= 1000 and is_correct.mean() >= 0.8
    assert is_correct.groupby(labelled.true_label).mean().mean() >= 0.65
    texts = spark.createDataFrame(
        [("Great jacket",), ("Not good",), (None,)], "text string"
    )
    predictions = TextClassifier.load(spark, path).predict(texts, "text")
    assert dict(collect_tuples(predictions)) == {
        "Great jacket": "Positive",
        "Not good": "Negative",
        None: None,
    }


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_category_predictions_meet_accuracy_threshold(spark, scale, accuracy):
    result = queries.predict_product_category(spark, supplied(scale)).toPandas()
    expected = [
        row["product_id"]
        for row in read_rows(supplied(scale), "landed_products")
        if row["first_category"] is None
        or row["ingestion_timestamp"] >= datetime(2024, 1, 1)
    ]
    assert sorted(result.product_id) == sorted(expected)
    assert result.predicted_category.notna().all()
    labelled = result.dropna(subset="known_category")
    assert (labelled.known_category == labelled.predicted_category).mean() >= accuracy


def test_models_predict_defaults_without_training_data(spark, awkward_dir):
    early_cutoff = datetime(1900, 1, 1)
    for job, default in [
        (queries.learn_sentiment_classifier, "Neutral"),
        (queries.predict_product_category, None),
        (queries.predict_ratings, 3.0),
    ]:
        assert {row[-1] for row in job(spark, awkward_dir, early_cutoff).collect()} == {
            default
        }


def test_classifier_trains_on_single_example_without_tokens(spark):
    examples = spark.createDataFrame([("…", "")], "text string, label string")
    predictions = TextClassifier.train(examples).predict(examples, "text", "guess")
    assert collect_tuples(predictions) == [("…", "", "")]


def test_rare_term_determines_label_when_vocabulary_exceeds_262144_terms(spark):
    common_df = spark.range(3000).selectExpr(
        "array_join(sequence(100 * id, 100 * id + 99), ' ') AS text",
        "explode(array('one', 'other')) AS label",
    )
    rare_df = spark.createDataFrame(
        [("left", "one"), ("right", "other")], common_df.schema
    )
    classifier = TextClassifier.train(common_df.union(rare_df))
    assert classifier.model.counts.select("term").distinct().count() > 300_000
    assert_same_rows(
        collect_tuples(classifier.predict(rare_df, "text", "label")),
        collect_tuples(rare_df),
    )


def split_user_histories(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(data_dir, "landed_reviews"):
        split = train if row["unix_review_timestamp"] < CUTOFF else holdout
        split[row["reviewer_id"]].add(row["product_id"])
    return train, holdout


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for row in sorted(queries.recommend_products(spark, data_dir).collect()):
        recommendations[row.reviewer_id].append(row)
    return recommendations


def test_recommends_up_to_ten_unseen_products_per_reviewer(spark, data_dir):
    train, _ = split_user_histories(data_dir)
    all_products = set().union(*train.values())
    recommendations = collect_recommendations(spark, data_dir)
    assert set(recommendations) <= set(train)
    for reviewer, seen in train.items():
        rows, expected_count = recommendations[reviewer], min(
            10, len(all_products - seen)
        )
        assert [row.rank_no for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (all_products - seen))
            == expected_count
        )
        scores = [row.score for row in rows]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark):
    train, holdout = split_user_histories(supplied("sf0.1"))
    popularity = Counter(product for seen in train.values() for product in seen)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    recommendations = collect_recommendations(spark, supplied("sf0.1"))
    hits = baseline_hits = 0
    for reviewer in train.keys() & holdout.keys():
        seen = train[reviewer]
        baseline = [
            product
            for product in ranked_products[: len(seen) + 10]
            if product not in seen
        ][:10]
        baseline_hits += not holdout[reviewer].isdisjoint(baseline)
        hits += any(
            row.product_id in holdout[reviewer] for row in recommendations[reviewer]
        )
    assert hits > 1.2 * baseline_hits


def test_recommendations_can_cover_entire_community(spark):
    """A new reviewer in the less popular of two 30-product communities gets its other 29 first."""
    pairs = [
        (f"{c}{p}", f"{c} fan {r}") for c in "ab" for p in range(30) for r in range(20)
    ]
    pairs += [(f"b{p}", f"extra {r}") for p in range(30) for r in range(2)] + [
        ("a0", "newcomer")
    ]
    reviews = spark.createDataFrame(pairs, "product_id string, reviewer_id string")
    recommendations = (
        recommend(reviews, count=29).where("reviewer_id = 'newcomer'").collect()
    )
    assert {row.product_id for row in recommendations} == {
        f"a{p}" for p in range(1, 30)
    }


def create_synthetic_reviews(spark):
    rng = random.Random(3)
    review_counts = [70, 40, *[rng.randrange(1, 9) for _ in range(200)]]
    pairs = [
        (f"p{product + 60 * (reviewer % 3)}", f"r{reviewer}")
        for reviewer, review_count in enumerate(review_counts)
        for product in rng.sample(range(80), review_count)
    ]
    return spark.createDataFrame(pairs, "product_id string, reviewer_id string")


def test_ranking_avoids_shuffle_after_explode_and_hot_key_path_matches(
    spark, monkeypatch
):
    recommendations = recommend(create_synthetic_reviews(spark))
    assert "Exchange" not in plan(recommendations).split("Generate")[0]

    def fake_hot_keys(df, keys):
        return dict(
            collect_tuples(
                df.where("member IN ('r0', 'r1')").selectExpr("hash(member)", "1")
            )
        )

    for module in (communities, recommender):
        monkeypatch.setattr(module, "hot_keys", fake_hot_keys)
    monkeypatch.setattr(recommender, "_RANKS_PER_PAGE", 1)
    assert sorted(collect_tuples(recommend(create_synthetic_reviews(spark)))) == sorted(
        collect_tuples(recommendations)
    )


def test_segmentation_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        queries.reviewer_segments(spark, awkward_dir)


def test_segments_are_converged_with_low_inertia(spark, data_dir):
    reviews = pd.DataFrame(read_rows(data_dir, "landed_reviews")).astype(
        {"rating": float}
    )
    expected = reviews.groupby("reviewer_id").agg(
        log_reviews=("rating", lambda ratings: math.log(len(ratings))),
        avg_rating=("rating", "mean"),
        negative_share=("sentiment", lambda labels: (labels == "Negative").mean()),
    )

    result = (
        queries.reviewer_segments(spark, data_dir).toPandas().set_index("reviewer_id")
    )

    features = result[list(FEATURES)]
    pd.testing.assert_frame_equal(features.sort_index(), expected)
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_distances.sum() <= 0.42 * (points.values**2).sum()


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    # Synthetic review templates for three topics, each tied to one rating.
    templates = {
        "1": "The courier delayed the parcel delivery by {}.",
        "3": "Sizes run narrow around the waist, {}!",
        "5": "Stitching survived washing machine cycles, {}.",
    }
    fillers = ["sadly", "honestly", "twice", "apparently", "clearly"]
    feed = [
        {
            "line_id": line_id,
            "delivered_at": CUTOFF,
            "reviewerid": f"R{line_id}",
            "asin": "P1",
            "overall": rating,
            "reviewtext": template.format(fillers[line_id % 5]) + " It is so.",
        }
        for line_id, (rating, template) in enumerate(list(templates.items()) * 20)
    ]
    products = [{"product_id": "P1", "first_category": "Shoes"}]
    input_dir = write_data_folder(tmp_path, review_feed=feed, landed_products=products)

    rows = (
        queries.review_topics(spark, input_dir, count=3).orderBy("avg_rating").collect()
    )

    assert [(row.review_count, row.avg_rating, row.rating_gap) for row in rows] == [
        (20, 1.0, -2.0),
        (20, 3.0, 0.0),
        (20, 5.0, 2.0),
    ]
    for row, word in zip(rows, ["parcel", "sizes", "stitching"]):
        assert word in row.topic_words and row.review_share == pytest.approx(1 / 3)


def test_finds_topic_outside_1000_most_frequent_words(spark, tmp_path):
    # Synthetic reviews: each of the 1,200 noise words is more frequent than the three topic words.
    rng = random.Random(0)
    noise_words = [
        "zz" + "".join(suffix) for suffix in itertools.product("abcdefghijk", repeat=3)
    ][:1200]
    words = [word for _ in range(16) for word in rng.sample(noise_words, 1200)]
    texts = [" ".join(words[start : start + 4]) for start in range(0, len(words), 4)]
    texts += ["The zipper snagged the lining."] * 12 + ["👍", "It is."]
    feed = [
        {"line_id": n, "reviewerid": f"R{n}", "asin": "P", "reviewtext": text}
        for n, text in enumerate(texts)
    ]
    input_dir = write_data_folder(
        tmp_path, review_feed=feed, landed_products=[{"product_id": "P"}]
    )

    rows = queries.review_topics(spark, input_dir, count=4).collect()

    counts = {
        frozenset(row.topic_words.split(", ")[:3]): row.review_count for row in rows
    }
    assert counts[frozenset(["zipper", "snagged", "lining"])] == 12
    assert counts[frozenset([""])] == 2 and sum(counts.values()) == len(texts)


def test_supplied_review_topics_include_fit_durability_and_delivery(spark):
    result = queries.review_topics(spark, supplied("sf0.01")).toPandas()
    assert not result.duplicated(["category", "topic_no"]).any()
    assert result.review_share.between(0, 1).all()
    topics = [set(words.split(", ")) for words in result.topic_words.unique()]
    fit = {"sizes", "run"}
    durability = {"still", "wash"}
    delivery = {"parcel", "reach"}
    matches = [
        [words <= topic for words in (fit, durability, delivery)] for topic in topics
    ]
    assert (
        np.sum(matches, axis=0).tolist() == [1, 1, 1]
        and np.sum(matches, axis=1).max() == 1
    )
