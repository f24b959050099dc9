"""Brute-force Python reference implementations for results that have no SQL reference query."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

Graph = dict[int, set[int]]


def decode(data: bytes) -> tuple[str, str]:
    try:
        return data.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        return data.decode("iso-8859-1"), "ISO-8859-1"


def get_latest_files(downloads: list[tuple]) -> dict[str, bytes]:
    oldest_first = sorted(downloads, key=lambda row: (row[2], row[0]))
    return {
        url.rpartition("/")[2]: data
        for _, url, _, data in oldest_first
        if data is not None
    }


def corpus_lines(downloads: list[tuple]) -> list[tuple]:
    return [
        (dataset, line_no, *decode(line))
        for dataset, data in get_latest_files(downloads).items()
        for line_no, line in enumerate(
            data.removeprefix(b"\xef\xbb\xbf").splitlines(), 1
        )
    ]


def ascii_words(line: str | None) -> list[str]:
    return re.findall("[^ \t\n\r\f]+", line or "")


def merged_word_counts(downloads: list[tuple]) -> list[tuple]:
    lines = corpus_lines(downloads)
    occurrences = [
        (dataset, word) for dataset, _, line, _ in lines for word in ascii_words(line)
    ]
    doc_freq = Counter(word for _, word in set(occurrences))
    return [
        (word, n, doc_freq[word])
        for word, n in Counter(word for _, word in occurrences).items()
    ]


def raw_word_counts(downloads: list[tuple]) -> list[tuple[str, int]]:
    counts = Counter()
    for data in get_latest_files(downloads).values():
        counts.update(split_raw_words(data))
    return sorted(counts.items(), key=lambda item: item[0].encode())


def split_raw_words(data: bytes) -> list[str]:
    tokens = data.replace(b" ", b"\n").split(b"\n")
    return [decode(token)[0] for token in (tokens if tokens[-1] else tokens[:-1])]


def engine_counts(named_files) -> list[tuple]:
    counts = Counter()
    for name, data in named_files:
        counts.update((name, "linux", word) for word in split_raw_words(data))
        for line, _ in map(decode, data.removeprefix(b"\xef\xbb\xbf").splitlines()):
            counts.update((name, "spark", word) for word in line.split(" "))
            counts.update((name, "hadoop", word) for word in ascii_words(line))
    return [(*key, n) for key, n in counts.items()]


def build_graph(edges) -> Graph:
    graph = defaultdict(set)
    for src, dst, *_ in edges:
        if None not in (src, dst) and src != dst:
            graph[src].add(dst)
            graph[dst].add(src)
    return dict(graph)


def shortest_path_lengths(graph: Graph, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in graph[user] - distances.keys():
            distances[friend] = distances[user] + 1
            queue.append(friend)
    return distances


def core_numbers(graph: Graph) -> dict[int, int]:
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        degree, user = min((len(graph[user] & remaining), user) for user in remaining)
        cores[user] = k = max(k, degree)
        remaining.remove(user)
    return cores


def personalized_pagerank(graph: Graph) -> dict[int, dict[int, float]]:
    """Compute personalized PageRank from every source user by solving the linear system."""
    users = sorted(graph)
    transition_matrix = np.array(
        [[(dst in graph[src]) / len(graph[src]) for dst in users] for src in users]
    )
    scores = 0.15 * np.linalg.inv(np.eye(len(users)) - 0.85 * transition_matrix)
    return {user: dict(zip(users, row)) for user, row in zip(users, scores)}


def clustering_by_band(graph: Graph) -> dict[int, tuple[int, int, float]]:
    degree_bands = defaultdict(list)
    for friends in graph.values():
        if len(friends) > 1:
            wedge_is_closed = [
                dst in graph[src] for src, dst in combinations(friends, 2)
            ]
            degree_bands[1 << (len(friends).bit_length() - 1)].append(wedge_is_closed)
    return {
        band: (
            len(user_wedges),
            sum(map(len, user_wedges)),
            sum(map(sum, user_wedges)) / sum(map(len, user_wedges)),
        )
        for band, user_wedges in degree_bands.items()
    }


def area_under_curve(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    negative_scores = np.sort(scores[~labels])
    mean_ranks = [
        np.searchsorted(negative_scores, scores[labels], side).mean()
        for side in ("left", "right")
    ]
    return sum(mean_ranks) / 2 / len(negative_scores)
