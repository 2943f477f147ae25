"""Sequential reference implementations of the library's algorithms, written for clarity, to validate the Spark jobs."""

from collections import Counter, defaultdict, deque
from itertools import combinations, permutations

import numpy as np


def replay_likes(likes, ttl):
    """Map the id of each (time, id, user, target) like to its outcome and the id of the pair's pending like."""
    pending_likes, outcomes = {}, {}
    for time, like_id, user, target in sorted(likes):
        pair = frozenset((user, target))
        pending_user, pending_since, pending_id = pending_likes.get(
            pair, (None, None, None)
        )
        if pending_user is None or (ttl is not None and time - pending_since >= ttl):
            pending_likes[pair] = (user, time, like_id)
            outcomes[like_id] = ("stored", like_id)
        elif pending_user == user:
            outcomes[like_id] = ("duplicate", pending_id)
        else:
            del pending_likes[pair]
            outcomes[like_id] = ("matched", pending_id)
    return outcomes


def successors(edges):
    graph = defaultdict(set)
    for src, dst in edges:
        graph[src].add(dst)
        graph.setdefault(dst, set())
    return dict(graph)


def neighbours(edges):
    return successors([*edges, *[(dst, src) for src, dst in edges]])


def distances(graph, start):
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in graph[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def strong_components(edges):
    """Map each node to the minimum node id and the size of its strongly connected component."""
    forward = successors(edges)
    backward = successors([(dst, src) for src, dst in edges])
    result = {}
    for node in sorted(
        forward, key=lambda node: -len(forward[node]) * len(backward[node])
    ):
        if node not in result:
            members = (
                distances(forward, node).keys() & distances(backward, node).keys()
            ) - result.keys()
            result.update(dict.fromkeys(members, (min(members), len(members))))
            for member in members:
                forward[member] = backward[member] = set()
    return result


def connected_components(edges):
    return strong_components([*edges, *[(dst, src) for src, dst in edges]])


def core_numbers(edges):
    """Map each node to its degree and k-core number by repeatedly removing the lowest-degree nodes."""
    graph = neighbours(edges)
    remaining_degrees, result, k = (
        {node: len(adjacent) for node, adjacent in graph.items()},
        {},
        0,
    )
    while remaining_degrees:
        k = max(k, min(remaining_degrees.values()))
        for node in [node for node, degree in remaining_degrees.items() if degree <= k]:
            del remaining_degrees[node]
            result[node] = (len(graph[node]), k)
            for neighbour in graph[node] & remaining_degrees.keys():
                remaining_degrees[neighbour] -= 1
    return result


def hops_from_hub(edges):
    graph = neighbours(edges)
    hops = (
        distances(graph, min(graph, key=lambda node: (-len(graph[node]), node)))
        if graph
        else {}
    )
    return {
        node: (
            hops.get(node),
            min(
                (
                    neighbour
                    for neighbour in graph[node]
                    if node in hops and hops[neighbour] < hops[node]
                ),
                default=None,
            ),
        )
        for node in graph
    }


def pagerank(edges, iterations=20):
    graph = successors(edges)
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(iterations if graph else 0):
        dangling_mass = sum(scores[node] for node in graph if not graph[node])
        next_scores = dict.fromkeys(graph, (0.15 + 0.85 * dangling_mass) / len(graph))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / len(graph[src])
        scores = next_scores
    return scores


def triangles(edges):
    graph = successors(edges)
    predecessors = successors([(dst, src) for src, dst in edges])
    return {
        (a, b, c)
        for a, b in edges
        for c in graph[b] & predecessors[a]
        if a < b and a < c
    }


def similar_targets(edges, min_shared, top_k):
    in_degrees = Counter(dst for _, dst in edges)
    cooccurrences = Counter(
        pair
        for targets in successors(edges).values()
        for pair in permutations(targets, 2)
    )
    candidates_by_target = defaultdict(list)
    for (target, candidate), count in cooccurrences.items():
        if count >= min_shared:
            candidates_by_target[target].append((-count, candidate))
    return {
        (
            target,
            rank,
            candidate,
            -neg_count,
            -neg_count / (in_degrees[target] + in_degrees[candidate] + neg_count),
        )
        for target, candidates in candidates_by_target.items()
        for rank, (neg_count, candidate) in enumerate(sorted(candidates)[:top_k], 1)
    }


def lookalikes(edges, min_targets, min_jaccard):
    liked = {
        user: targets
        for user, targets in successors(edges).items()
        if len(targets) >= min_targets
    }
    overlaps = [
        (a, b, len(liked[a] & liked[b]), len(liked[a] | liked[b]))
        for a, b in combinations(sorted(liked), 2)
    ]
    return {
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared / n_union >= min_jaccard
    }


def exclusive_pairs(likes):
    """Compute a greedy matching over mutual (user, target, microseconds) likes, most recent pair first."""
    latest_times = {}
    for user, target, time in likes:
        latest_times[user, target] = max(time, latest_times.get((user, target), time))
    candidates = [
        (-max(time, latest_times[b, a]), a, b)
        for (a, b), time in latest_times.items()
        if a < b and (b, a) in latest_times
    ]
    matched_users, matching = set(), set()
    for neg_time, a, b in sorted(candidates):
        if not matched_users & {a, b}:
            matched_users |= {a, b}
            matching.add((a, b, -neg_time))
    return matching


def ratings(decisions):
    """Map each user to (appeal, choosiness), fitted by gradient descent with step sizes small enough to converge."""
    user_index = {
        user: i for i, user in enumerate({user for pair in decisions for user in pair})
    }
    swiper, target = (
        np.array([user_index[pair[side]] for pair in decisions], int) for side in (0, 1)
    )
    liked = np.array(list(decisions.values()), float)
    appeal, choosiness = np.zeros((2, len(user_index)))
    out_degrees, in_degrees = (
        np.bincount(indices, minlength=len(user_index)) for indices in (swiper, target)
    )
    for _ in range(1500):
        residuals = 1 / (1 + np.exp(choosiness[swiper] - appeal[target])) - liked
        appeal -= (appeal + np.bincount(target, residuals, len(user_index))) / (
            1 + in_degrees / 2
        )
        choosiness -= (choosiness - np.bincount(swiper, residuals, len(user_index))) / (
            1 + out_degrees / 2
        )
    return {user: (appeal[i], choosiness[i]) for user, i in user_index.items()}


def encode_swipe(user_id, target_id, is_like, event_timestamp):
    """Return the shortest proto3 encoding of a swipe."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_string_field(tag, value):
        return (
            bytes([tag]) + encode_varint(len(value.encode())) + value.encode()
            if value
            else b""
        )

    timestamp_field = (
        b"\x20" + encode_varint(event_timestamp % 2**64) if event_timestamp else b""
    )
    return (
        encode_string_field(0x0A, user_id)
        + encode_string_field(0x12, target_id)
        + (b"\x18\x01" if is_like else b"")
        + timestamp_field
    )
