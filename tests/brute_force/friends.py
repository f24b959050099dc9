"""Reference implementations of queries on adjacency lines, friendships and events."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from itertools import combinations

from tests.plain import build_graph, shortest_path_lengths
from tests.support import read_table_rows

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


def _lists(data_dir):
    for _, line in read_table_rows(data_dir, "adjacency_lines"):
        user, *rest = (line or "").split("\t")
        ids = [user, *rest[0].split(",")] if rest and rest[0] else [user]
        if rest and all(re.fullmatch(" *[+-]?[0-9]+ *", raw_id) for raw_id in ids):
            if all(-(2**63) <= int(raw_id) < 2**63 for raw_id in ids):
                yield int(user), [int(raw_id) for raw_id in ids[1:]]


def _count_listed_edges(data_dir):
    lists = _lists(data_dir)
    return Counter(
        tuple(sorted((user, friend))) for user, friends in lists for friend in friends
    )


def _load_graph(data_dir):
    return build_graph(read_table_rows(data_dir, "friend_links"))


def _get_requested_users(data_dir):
    return {user for _, user, _ in read_table_rows(data_dir, "lookup_requests")} - {
        None
    }


def _get_friends_of_friends(graph, user):
    friends = graph.get(user, set())
    return (
        {candidate for friend in friends for candidate in graph[friend]}
        - friends
        - {user}
    )


def _get_top_ten_candidates(graph, user, score=None, barred=()):
    score = score or (lambda user, candidate: len(graph[user] & graph[candidate]))
    candidates = _get_friends_of_friends(graph, user).difference(barred)
    return sorted(
        candidates, key=lambda candidate: (-score(user, candidate), candidate)
    )[:10]


def _generate_recommendations(graph, score=None):
    for user in graph:
        for rank, candidate in enumerate(
            _get_top_ten_candidates(graph, user, score), 1
        ):
            yield user, rank, candidate


def _get_friendship_start_times(data_dir):
    times_by_pair = defaultdict(list)
    for user_a, user_b, start_ts in read_table_rows(data_dir, "friend_links"):
        if None not in (user_a, user_b) and user_a != user_b:
            times_by_pair[frozenset((user_a, user_b))].append(
                start_ts or _MIN_TIMESTAMP
            )
    return {pair: min(times) for pair, times in times_by_pair.items()}


def _load_valid_events(data_dir):
    events = set(read_table_rows(data_dir, "friend_events"))
    valid_events = (
        e for e in events if None not in (e[1], e[2], e[4]) and e[1] != e[2]
    )
    return sorted(valid_events, key=lambda event: (event[4], event[0]))


def direct_edges(data_dir):
    return [(*pair, n) for pair, n in _count_listed_edges(data_dir).items()]


def pair_evidence(data_dir):
    mutual = Counter(
        p for _, friends in _lists(data_dir) for p in combinations(sorted(friends), 2)
    )
    edges = _count_listed_edges(data_dir)
    return [(*pair, mutual[pair], pair in edges) for pair in mutual | edges]


def friend_candidates(data_dir):
    requested_users = _get_requested_users(data_dir)
    for user_a, user_b, n_mutual, is_direct in pair_evidence(data_dir):
        for row in ((user_a, user_b, n_mutual), (user_b, user_a, n_mutual)):
            if not is_direct and row[0] in requested_users:
                yield row


def adjacency_audit(data_dir):
    line_counts = Counter()
    adjacency = defaultdict(list)
    for user, friends in _lists(data_dir):
        line_counts[user] += 1
        adjacency[user] += friends
    for user in {
        *line_counts,
        *(friend for friends in adjacency.values() for friend in friends),
    }:
        entries = adjacency[user]
        n_asymmetric = sum(user not in adjacency[friend] for friend in set(entries))
        metrics = (
            line_counts[user],
            len(entries) - len(set(entries)),
            user in entries,
            n_asymmetric,
        )
        if metrics != (1, 0, False, 0):
            yield user, *metrics


def friendship_snapshot_diff(data_dir):
    before = {(u, v) for u, v in _count_listed_edges(data_dir) if u != v}
    after = {tuple(sorted(pair)) for pair in _get_friendship_start_times(data_dir)}
    return [(*pair, "added" if pair in after else "dropped") for pair in before ^ after]


def recommendations_explained(data_dir):
    graph = _load_graph(data_dir)
    requested_users = _get_requested_users(data_dir)
    for user, rank, candidate in _generate_recommendations(graph):
        if user in requested_users:
            mutual = sorted(graph[user] & graph[candidate])
            yield user, rank, candidate, len(mutual), ",".join(map(str, mutual))


def recommendations_cold_start(data_dir):
    graph = _load_graph(data_dir)
    linked_users = {
        user for link in read_table_rows(data_dir, "friend_links") for user in link[:2]
    } - {None}
    popular = sorted(graph, key=lambda user: (-len(graph[user]), user))
    for user in linked_users | _get_requested_users(data_dir):
        personalized, friends = _get_top_ten_candidates(graph, user), graph.get(
            user, set()
        )
        fallbacks = [
            other for other in popular if other not in {user, *friends, *personalized}
        ]
        for rank, candidate in enumerate((personalized + fallbacks)[:10], 1):
            yield user, rank, candidate, len(friends & graph[candidate])


def recommendations_adamic_adar(data_dir):
    graph = _load_graph(data_dir)

    def score(user, candidate):
        return math.fsum(
            1 / math.log(len(graph[f])) for f in graph[user] & graph[candidate]
        )

    recs = _generate_recommendations(graph, lambda *pair: round(score(*pair), 9))
    return [
        (user, rank, candidate, score(user, candidate))
        for user, rank, candidate in recs
    ]


def recommendations_jaccard(data_dir):
    graph = _load_graph(data_dir)

    def score(user, candidate):
        return Fraction(
            len(graph[user] & graph[candidate]), len(graph[user] | graph[candidate])
        )

    for user, rank, candidate in _generate_recommendations(graph, score):
        yield user, rank, candidate, len(graph[user] & graph[candidate]), float(
            score(user, candidate)
        )


def recommendations_not_dismissed(data_dir):
    graph = _load_graph(data_dir)
    excluded = defaultdict(set)
    for _, user, candidate, kind, _, _ in read_table_rows(data_dir, "friend_events"):
        if kind in ("dismiss", "request"):
            excluded[user].add(candidate)
    for user in graph:
        for rank, candidate in enumerate(
            _get_top_ten_candidates(graph, user, barred=excluded[user]), 1
        ):
            yield user, rank, candidate, len(graph[user] & graph[candidate])


def approx_recommendations(data_dir):
    graph = _load_graph(data_dir)

    def score(user, candidate):
        return sum(
            len(graph[friend]) <= 200 for friend in graph[user] & graph[candidate]
        )

    recs = (
        (*rec, score(rec[0], rec[2])) for rec in _generate_recommendations(graph, score)
    )
    return [rec for rec in recs if rec[3]]


def second_degree_reach(data_dir):
    graph = _load_graph(data_dir)
    return [
        (user, len(graph[user]), len(_get_friends_of_friends(graph, user)))
        for user in graph
    ]


def recommendation_exposure(data_dir):
    graph = _load_graph(data_dir)
    recs_by_user = {user: _get_top_ten_candidates(graph, user) for user in graph}
    for user, candidates in recs_by_user.items():
        positions = [recs.index(user) for recs in recs_by_user.values() if user in recs]
        n_reciprocal = sum(user in recs_by_user[candidate] for candidate in candidates)
        yield user, len(graph[user]), len(positions), positions.count(0), n_reciprocal


def recommendation_backtest(data_dir):
    start_times = _get_friendship_start_times(data_dir)
    holdout = {
        pair
        for pair in start_times
        if start_times[pair] >= datetime(2024, 1, 1, tzinfo=UTC)
    }
    recs = list(_generate_recommendations(build_graph(start_times.keys() - holdout)))
    for k in range(1, 11):
        hits = [
            frozenset((user, candidate)) in holdout
            for user, rank, candidate in recs
            if rank <= k
        ]
        precision_recall = (
            sum(hits) / n if n else None for n in (len(hits), 2 * len(holdout))
        )
        yield k, len(hits), sum(hits), *precision_recall


def degree_distribution(data_dir):
    degree_counts = Counter(map(len, _load_graph(data_dir).values()))
    pairs = Counter(
        {degree: n * math.comb(degree, 2) for degree, n in degree_counts.items()}
    )
    for degree, n in degree_counts.items():
        yield degree, n, pairs[degree], sum(
            pairs[d] for d in pairs if d >= degree
        ) / pairs.total()


def friend_clustering(data_dir):
    graph = _load_graph(data_dir)
    for user, friends in graph.items():
        closed = [v in graph[u] for u, v in combinations(friends, 2)]
        yield user, len(friends), sum(closed), (
            sum(closed) / len(closed) if closed else None
        )


def friend_circles(data_dir):
    graph = _load_graph(data_dir)
    for user, friends in graph.items():
        ego_graph = {friend: graph[friend] & friends for friend in friends}
        components = Counter(
            min(shortest_path_lengths(ego_graph, friend)) for friend in friends
        )
        yield from ((user, *component) for component in components.items())


def friend_communities(data_dir):
    graph = _load_graph(data_dir)
    labels = {user: user for user in graph}
    for _ in range(10):
        votes = {
            user: Counter(labels[node] for node in (user, *graph[user]))
            for user in graph
        }
        labels = {
            user: max(sorted(counts), key=counts.get) for user, counts in votes.items()
        }
    sizes = Counter(labels.values())
    return [(user, label, sizes[label]) for user, label in labels.items()]


def approx_similar_users(data_dir):
    graph = _load_graph(data_dir)
    for user_a, user_b in combinations(
        sorted(user for user in graph if len(graph[user]) >= 5), 2
    ):
        jaccard = len(graph[user_a] & graph[user_b]) / len(
            graph[user_a] | graph[user_b]
        )
        if jaccard >= 0.5:
            yield user_a, user_b, jaccard


def network_growth(data_dir):
    graph = _load_graph(data_dir)
    start_times = _get_friendship_start_times(data_dir)

    def to_month(ts):
        return ts.date().replace(day=1)

    prior_mutuals = defaultdict(list)
    for (user_a, user_b), ts in start_times.items():
        mutual = graph[user_a] & graph[user_b]
        paths = (
            [frozenset((user, friend)) for user in (user_a, user_b)]
            for friend in mutual
        )
        prior_mutuals[to_month(ts)].append(
            sum(max(map(start_times.get, p)) < ts for p in paths)
        )
    join_months = [
        to_month(min(start_times[frozenset((u, v))] for v in graph[u])) for u in graph
    ]
    for month, counts in prior_mutuals.items():
        if month != to_month(_MIN_TIMESTAMP):
            metrics = (
                len(counts),
                sum(map(bool, counts)),
                sum(counts) / len(counts),
                join_months.count(month),
            )
            n_friendships = sum(to_month(ts) <= month for ts in start_times.values())
            yield month, *metrics, n_friendships, sum(
                joined <= month for joined in join_months
            )


def stream_lookup_answers(data_dir):
    graph = _load_graph(data_dir)
    for request in set(read_table_rows(data_dir, "lookup_requests")):
        yield *request, ",".join(map(str, _get_top_ten_candidates(graph, request[1])))


def stream_friend_counts(data_dir):
    initial_state = dict.fromkeys(_get_friendship_start_times(data_dir), "add")
    events = (
        event for event in _load_valid_events(data_dir) if event[3] in ("add", "remove")
    )
    changes = {frozenset(event[1:3]): event[3] for event in events}
    counts = [
        Counter(user for pair, kind in state.items() if kind == "add" for user in pair)
        for state in (initial_state, initial_state | changes)
    ]
    return [
        (user, counts[0][user], counts[1][user]) for user in frozenset().union(*changes)
    ]


def stream_request_acceptance(data_dir):
    events = _load_valid_events(data_dir)
    for event_id, user, friend, kind, request_ts, _ in events:
        if kind == "request":
            add_times = (
                event[4] for event in events if event[1:4] == (friend, user, "add")
            )
            matches = (
                ts
                for ts in add_times
                if request_ts <= ts <= request_ts + timedelta(hours=24)
            )
            yield event_id, user, friend, min(matches, default=None)
