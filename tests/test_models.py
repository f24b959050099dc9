"""Model tests: accuracy on held-out data and checks for data leakage."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations
from math import log

import numpy as np
import pytest

from kithlex.models.embeddings import RANKING_DIMENSIONS, embed
from kithlex.models.genres import predict_genres
from kithlex.models.neighbours import find_nearest_non_friends
from kithlex.models.topics import infer_dataset_topics
from kithlex.operators.friends.network import Network
from kithlex.plans import models
from kithlex.sources.tables import load
from kithlex.storage.scratch import materialize
from tests import plain
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_data_dir,
    read_table_rows,
    write_tables,
)

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
LAST_WEEK = datetime(2024, 7, 22, tzinfo=UTC)


def generate_topic_lines(n_files: int) -> list[tuple]:
    """Generate one line per file, alternating between two synthetic vocabularies."""
    rng = random.Random(2)
    vocabularies = [
        [f"{topic}{letter}" for letter in "abcdefghijkl"] for topic in ("sea", "farm")
    ]
    return [
        (f"{n}.txt", 1, " ".join(rng.choices(vocabularies[n % 2], k=60)))
        for n in range(n_files)
    ]


def test_link_prediction_beats_mutual_friend_baseline(spark):
    rows = collect_sorted_rows(
        models.link_prediction(spark, get_sample_data_dir("sf0.01"))
    )
    _, _, mutual_counts, labels, scores = zip(*rows)
    assert 0 <= min(scores) and max(scores) <= 1
    auc_gain = plain.area_under_curve(scores, labels) - plain.area_under_curve(
        mutual_counts, labels
    )
    assert auc_gain > 0.02


def test_future_friendships_do_not_leak_into_link_scores(spark, data_dir, tmp_path):
    past_links = [
        row
        for row in read_table_rows(data_dir, "friend_links")
        if not row[2] or row[2] < NEW_YEAR
    ]
    with_future = collect_sorted_rows(models.link_prediction(spark, data_dir))
    without_future = collect_sorted_rows(
        models.link_prediction(spark, write_tables(tmp_path, friend_links=past_links))
    )
    assert [row[:3] for row in with_future] == [row[:3] for row in without_future]
    assert [row[4] for row in with_future] == pytest.approx(
        [row[4] for row in without_future], abs=1e-9
    )
    graph = plain.build_graph(read_table_rows(data_dir, "friend_links"))
    assert all(
        became_friends == (other in graph[user])
        for user, other, _, became_friends, _ in with_future
    )


def test_friends_have_more_similar_embeddings_than_average_pair(spark):
    data_dir = get_sample_data_dir("sf0.01")
    graph = plain.build_graph(read_table_rows(data_dir, "friend_links"))
    rows = collect_sorted_rows(models.user_embeddings(spark, data_dir))
    assert {user: n for user, n, _ in rows} == {
        user: len(graph[user]) for user in graph
    }
    vectors = np.array([vector for _, _, vector in rows])
    assert vectors.shape[1] == 32
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-4)
    assert len(np.unique(vectors, axis=0)) > 0.9 * len(vectors)
    cosines = vectors @ vectors.T
    index = {row[0]: n for n, row in enumerate(rows)}
    mean_friend_cosine = np.mean(
        [
            cosines[index[user], index[friend]]
            for user in graph
            for friend in graph[user]
        ]
    )
    assert mean_friend_cosine - cosines[np.triu_indices(len(rows), 1)].mean() > 0.3


def test_latent_recommendations_recover_held_out_friendships(spark, tmp_path):
    rng = random.Random(4)
    communities = [range(start, start + 12) for start in range(0, 600, 12)]
    links = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.5
    ]
    held_out_links = set(rng.sample(links, len(links) // 10))
    train_links = [link for link in links if link not in held_out_links]
    graph = plain.build_graph(train_links)
    recs_by_user = defaultdict(set)
    data_dir = write_tables(tmp_path, friend_links=[*train_links, (None, 1), (2, 2)])
    for user, _, candidate, _ in collect_sorted_rows(
        models.recommendations_latent(spark, data_dir)
    ):
        recs_by_user[user].add(candidate)
    assert all(len(recs_by_user[user] - graph[user] - {user}) == 10 for user in graph)
    assert sum(
        other in recs_by_user[user] for user, other in held_out_links
    ) > 0.8 * len(held_out_links)
    assert any(
        not graph[user] & graph[other] for user in graph for other in recs_by_user[user]
    )


def recall_at_k(recs, vectors, graph, k=10):
    """Return recall against each user's exact k nearest non-friends, counting ties as hits."""
    users, _, matrix = zip(*vectors)
    index = {user: n for n, user in enumerate(users)}
    cosines = np.array(matrix) @ np.array(matrix).T
    for user, friends in graph.items():
        cosines[index[user], [index[other] for other in (user, *friends)]] = -np.inf
    top_k = np.sort(cosines, axis=1)[:, -k:]
    rec_indices = np.array(
        [(index[user], index[other]) for user, _, other, _ in recs]
    ).T
    assert [row[3] for row in recs] == pytest.approx(cosines[*rec_indices].tolist())
    return (
        cosines[*rec_indices] >= top_k[rec_indices[0], 0] - 1e-9
    ).sum() / np.isfinite(top_k).sum()


def test_latent_recommendations_have_high_nearest_neighbour_recall(spark):
    data_dir = get_sample_data_dir("sf0.01")
    vectors = embed(
        Network.from_links(load(spark, data_dir, "friend_links")), RANKING_DIMENSIONS
    )
    recs = collect_sorted_rows(models.recommendations_latent(spark, data_dir))
    graph = plain.build_graph(read_table_rows(data_dir, "friend_links"))
    assert recall_at_k(recs, collect_sorted_rows(vectors), graph) >= 0.95


def test_tiling_preserves_recall_and_search_expands_beyond_clique(spark):
    links = [*combinations(range(80), 2), *((n, n + 1) for n in range(100, 140))]
    network = Network.from_links(create_df(spark, "friend_links", links))
    vectors = materialize(embed(network, 8))
    recs = collect_sorted_rows(
        find_nearest_non_friends(network, vectors, 10, probes=99, tile_size=7)
    )
    assert (
        recall_at_k(recs, collect_sorted_rows(vectors), plain.build_graph(links)) == 1
    )
    recs = collect_sorted_rows(find_nearest_non_friends(network, vectors, 10, probes=1))
    assert list(Counter(row[0] for row in recs).values()) == [10] * network.n_users


@pytest.mark.parametrize(
    "scatter, options", [(100, {}), (0.1, {"probes": 1, "tile_size": 32})]
)
def test_finds_nearest_neighbours_outside_probed_cells(spark, scatter, options):
    # Scattered vectors can have neighbours in any cell; tight clusters let most cells be pruned.
    rng, n_users = np.random.default_rng(1), 2500
    points = rng.normal(size=(100, 32))[rng.integers(100, size=n_users)]
    points += scatter * rng.normal(size=points.shape)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    rows = [(user, 1, point) for user, point in enumerate(points.tolist())]
    links = [(user, user + 1) for user in range(0, n_users, 2)]
    network = Network.from_links(create_df(spark, "friend_links", links))
    vectors = spark.createDataFrame(
        rows, "user_id long, n_friends long, embedding array<float>"
    )
    recs = collect_sorted_rows(
        find_nearest_non_friends(network, materialize(vectors), 10, **options)
    )
    assert len({(row[0], row[2]) for row in recs}) == len(recs) == 10 * n_users
    assert recall_at_k(recs, rows, plain.build_graph(links)) == 1


def test_run_time_prediction_beats_engine_median_without_leakage(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    timings = read_table_rows(data_dir, "run_timings")
    rows = collect_sorted_rows(models.run_time_prediction(spark, data_dir))
    assert len(rows) >= 500
    train_durations = defaultdict(list)
    for _, _, engine, _, started, seconds, error in set(timings):
        if started and started < LAST_WEEK and not error and seconds and seconds > 0:
            train_durations[engine].append(seconds)
    median = {
        engine: statistics.median(durations)
        for engine, durations in train_durations.items()
    }
    model_error = sum(
        abs(log(predicted / seconds)) for _, _, seconds, predicted in rows
    )
    assert model_error < 0.8 * sum(
        abs(log(median[engine] / seconds)) for _, engine, seconds, _ in rows
    )

    held_out_ids = {row[0] for row in rows}
    perturbed_timings = [
        (*row[:5], 1e4, row[6]) if row[0] in held_out_ids else row for row in timings
    ]
    write_tables(
        tmp_path,
        run_timings=perturbed_timings,
        book_lines=read_table_rows(data_dir, "book_lines"),
    )
    rerun_predictions = models.run_time_prediction(spark, str(tmp_path)).select(
        "run_id", "predicted_s"
    )
    assert_same_rows(rerun_predictions, [(row[0], row[3]) for row in rows])


def test_genre_prediction_beats_majority_class_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = collect_sorted_rows(models.genre_prediction(spark, data_dir))
    datasets = {row[0] for row in read_table_rows(data_dir, "book_lines")}
    assert [row[0] for row in rows] == sorted(datasets)
    label_counts = Counter(genre for _, genre, _ in rows if genre)
    assert {predicted for _, _, predicted in rows} <= label_counts.keys()
    n_correct = sum(genre == predicted for _, genre, predicted in rows)
    assert (n_correct - max(label_counts.values())) / label_counts.total() > 0.4


def test_file_label_does_not_leak_into_its_own_prediction(spark, tiny_limits):
    # Leakage would show here: the first file best fits its unique label, and the second is mislabelled.
    rows = [
        ("0.txt", 1, "seaa " * 60),
        *generate_topic_lines(16)[1:],
        ("blank.txt", 1, None),
    ]
    lines = create_df(spark, "book_lines", rows)
    labels = {f"{n}.txt": ("sea", "farm")[n % 2] for n in range(3, 16)}
    labels |= {"0.txt": "unique", "1.txt": "sea", "2.txt": None, "absent.txt": "unused"}
    rows = collect_sorted_rows(
        predict_genres(lines, create_df(spark, "book_genres", labels.items()))
    )
    predicted = {dataset: prediction for dataset, _, prediction in rows}
    assert predicted.pop("blank.txt") in ("sea", "farm")
    assert predicted == {f"{n}.txt": ("sea", "farm")[n % 2] for n in range(16)}


def test_topics_recover_disjoint_vocabularies(spark):
    lines = create_df(
        spark, "book_lines", [*generate_topic_lines(20), ("blank.txt", 1, None)]
    )
    mixtures = defaultdict(list)
    for dataset, _, share, top_words in collect_sorted_rows(
        infer_dataset_topics(lines, n_topics=2)
    ):
        mixtures[dataset].append((share, top_words))
    assert [share for share, _ in mixtures.pop("blank.txt")] == [0.5, 0.5]
    assert len(mixtures) == 20
    for number in range(20):
        share, top_words = max(mixtures[f"{number}.txt"])
        assert share > 0.9
        assert all(
            word.startswith(("sea", "farm")[number % 2])
            for word in top_words.split(",")
        )


def test_recovers_topic_of_low_document_frequency_words(spark):
    rng = random.Random(3)
    true_topics = ["common"] * 70 + ["rare"] * 50
    texts = (
        rng.sample(range(3000), 1200 if topic == "common" else 400)
        for topic in true_topics
    )
    rows = [
        (f"{topic}{n}.txt", 1, " ".join(f"{topic}{word}" for word in text))
        for n, (topic, text) in enumerate(zip(true_topics, texts))
    ]
    mixtures = collect_sorted_rows(
        infer_dataset_topics(create_df(spark, "book_lines", rows), n_topics=2)
    )
    dominant_topics = {
        dataset: top_words for dataset, _, share, top_words in mixtures if share > 0.8
    }
    assert len(dominant_topics) == len(rows)
    for dataset, top_words in dominant_topics.items():
        assert [word[:4] for word in top_words.split(",")] == [dataset[:4]] * 10


def test_mixed_topic_file_has_proportional_topic_shares(spark):
    rows = generate_topic_lines(24)
    mixed_row = ("mixed.txt", 1, " ".join(rows[n][2] for n in (0, 2, 4, 1)))
    lines = create_df(spark, "book_lines", [*rows, mixed_row, ("blank.txt", 1, None)])
    shares = [
        row[2]
        for row in collect_sorted_rows(infer_dataset_topics(lines, 2))
        if row[0] == "mixed.txt"
    ]
    assert sorted(shares) == pytest.approx([0.25, 0.75], abs=0.03)


def test_unsupervised_topics_align_with_genre_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    by_share = sorted(
        collect_sorted_rows(models.dataset_topics(spark, data_dir)),
        key=lambda row: row[2],
    )
    dominant_topics = {row[0]: row[1] for row in by_share}
    genres_by_topic = defaultdict(Counter)
    for dataset, genre in read_table_rows(data_dir, "book_genres"):
        if genre and dataset in dominant_topics:
            genres_by_topic[dominant_topics[dataset]][genre] += 1
    genre_totals = sum(genres_by_topic.values(), Counter())
    n_matches = sum(max(counts.values()) for counts in genres_by_topic.values())
    assert (n_matches - max(genre_totals.values())) / genre_totals.total() > 0.25


def test_corpus_without_informative_words_has_uniform_topic_shares(spark):
    actual = infer_dataset_topics(
        create_df(spark, "book_lines", [("a.txt", 1, "alone")]), n_topics=2
    )
    assert collect_sorted_rows(actual) == [("a.txt", 1, 0.5, ""), ("a.txt", 2, 0.5, "")]
