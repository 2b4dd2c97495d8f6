"""Brute-force reference implementations of the operators on plain Python values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np


def vertices(edges):
    return {vertex for edge in edges for vertex in edge}


def simple_edges(edges):
    return {(src, dst) for src, dst in edges if src != dst}


def undirected_edges(edges):
    return simple_edges(edges) | {(dst, src) for src, dst in simple_edges(edges)}


def neighbors(edges):
    adj = defaultdict(set)
    for src, dst in edges:
        adj[src].add(dst)
    return adj


def paths(edges):
    return [(a, c) for a, b in edges for middle, c in edges if middle == b]


def closed_paths(edges, join_type):
    edge_counts = Counter(edges if join_type == "inner" else set(edges))
    return [(a, c) for a, c in paths(edges) for _ in range(edge_counts[c, a])]


def cycles(edges):
    adj = neighbors(simple_edges(edges))
    walks = (
        (a, b, c) for a in list(adj) for b in adj[a] for c in adj[b] if a in adj[c]
    )
    return {walk for walk in walks if walk[0] == min(walk)}


def all_distances(edges, sources):
    adj, dist_by_source = neighbors(edges), {}
    for source in sources:
        dist, queue = {source: 0}, [source]
        for account in queue:
            for neighbor in adj[account].difference(dist):
                dist[neighbor] = dist[account] + 1
                queue.append(neighbor)
        dist_by_source[source] = dist
    return dist_by_source


def distances(edges, source):
    return all_distances(edges, [source])[source]


def strong_components(edges):
    reachable = all_distances(edges, vertices(edges))
    components = {a: [b for b in reachable[a] if a in reachable[b]] for a in reachable}
    return {
        account: (min(members), len(members)) for account, members in components.items()
    }


def weak_components(edges):
    return strong_components([*edges, *undirected_edges(edges)])


def betweenness(edges, sources):
    adj = neighbors(simple_edges(edges))
    scores = dict.fromkeys(vertices(simple_edges(edges)), 0.0)
    for source in set(sources) & scores.keys():
        dist, shortest_paths = distances(edges, source), [(source,)]
        for path in shortest_paths:
            shortest_paths += [
                (*path, dst) for dst in adj[path[-1]] if dist[dst] == len(path)
            ]
        path_counts = Counter(path[-1] for path in shortest_paths)
        for path in shortest_paths:
            for vertex in path[1:-1]:
                scores[vertex] += 1 / path_counts[path[-1]]
    return scores


def core_numbers(edges):
    adj = neighbors(undirected_edges(edges))
    cores = {}
    k = 0
    while adj:
        account = min(adj, key=lambda a: len(adj[a]))
        cores[account] = k = max(k, len(adj[account]))
        for neighbor in adj.pop(account):
            adj[neighbor].discard(account)
    return cores


def truss(edges, min_support):
    remaining_edges = undirected_edges(edges)
    while True:
        adj = neighbors(remaining_edges)
        support = {(a, b): len(adj[a] & adj[b]) for a, b in remaining_edges}
        if min(support.values(), default=min_support) >= min_support:
            return sorted((a, b, count) for (a, b), count in support.items() if a < b)
        remaining_edges = {
            edge for edge in remaining_edges if support[edge] >= min_support
        }


def pagerank(edges, iterations, damping=1.0):
    ids = vertices(edges)
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(iterations):
        dangling_mass = sum(
            ranks[account] for account in ids if not out_degree[account]
        )
        new_ranks = dict.fromkeys(
            ids, (1 - damping + damping * dangling_mass) / len(ids)
        )
        for src, dst in edges:
            new_ranks[dst] += damping * ranks[src] / out_degree[src]
        ranks = new_ranks
    return ranks


def repair_centroids(model, points, k):
    """Return the next centroids for a model given as a list of ``(centroid, mse, ...)``.

    If there are fewer than ``k`` clusters, split the one with the highest MSE.
    """
    centroids = [cluster[0] for cluster in model]
    if len(model) >= k:
        return centroids
    worst = max(model, key=lambda cluster: (cluster[1], cluster[0]))[0]
    has_one_cluster = len(model) == 1
    left = max(
        (c for c in centroids if c < worst),
        default=min(points) if has_one_cluster else worst,
    )
    right = min(
        (c for c in centroids if c > worst),
        default=max(points) if has_one_cluster else worst,
    )
    return [c for c in centroids if c != worst] + [
        (left + worst) / 2,
        (worst + right) / 2,
    ]


def kmeans(points, centroids, k, first_iteration=0, score=10):
    """Run k-means and return rows of iteration, cluster number, centroid, MSE, size and score."""
    history = []
    for iteration in range(first_iteration, 11):
        assignments = defaultdict(list)
        for point in points:
            assignments[min(centroids, key=lambda c: (abs(c - point), c))].append(point)
        model = sorted(
            (fmean(members), fmean((p - c) ** 2 for p in members), len(members))
            for c, members in assignments.items()
        )
        previous_score, score = score, sum(math.floor(mse) for _, mse, _ in model)
        history += [
            (iteration, index, *cluster, score) for index, cluster in enumerate(model)
        ]
        if abs(score - previous_score) <= 7:
            break
        centroids = repair_centroids(model, points, k)
    return history


def sse(points):
    return (len(points) * sum(p * p for p in points) - sum(points) ** 2) / len(points)


def min_sse(points, k):
    """Return the minimum SSE for k contiguous ranges, trying every cut between distinct values."""
    points = sorted(points)
    cuts = [i for i in range(len(points)) if i == 0 or points[i] != points[i - 1]]
    cost = {
        span: sse(points[slice(*span)])
        for span in combinations([*cuts, len(points)], 2)
    }
    min_cost = {0: 0.0}
    for _ in range(k):
        candidates = defaultdict(list)
        for (start, end), error in cost.items():
            if start in min_cost:
                candidates[end].append(min_cost[start] + error)
        min_cost = {end: min(errors) for end, errors in candidates.items()}
    return min_cost[len(points)]


def log_loss(probabilities, labels):
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def min_logistic_loss(features, labels):
    inputs = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(inputs.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
        weights += (
            np.linalg.pinv(hessian) @ inputs.T @ (np.asarray(labels) - probabilities)
        )
    return log_loss(probabilities, labels)
