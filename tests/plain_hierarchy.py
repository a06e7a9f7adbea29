"""The cluster hierarchy built point by point in memory, to compare the library's result with."""

from __future__ import annotations

import numpy as np


def _lam(dist: float) -> float:
    return np.inf if dist <= 0.0 else 1.0 / dist


def condense(n, weights, core, edges_u, edges_v, edges_w, min_cluster_size):
    """Condensed tree rows (parent, child, lambda, size, child_is_cluster).

    Points are 0..n-1; clusters are numbered from n (the root).
    """
    order = np.lexsort((edges_v, edges_u, edges_w))
    parent = np.arange(2 * n - 1)
    size = np.zeros(2 * n - 1)
    size[:n] = weights
    left = np.full(2 * n - 1, -1)
    right = np.full(2 * n - 1, -1)
    height = np.zeros(2 * n - 1)

    def find(x):
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    nxt = n
    for e in order:
        a, b = find(edges_u[e]), find(edges_v[e])
        if a == b:
            continue
        parent[a] = parent[b] = nxt
        left[nxt], right[nxt] = a, b
        size[nxt] = size[a] + size[b]
        height[nxt] = edges_w[e]
        nxt += 1
    top = nxt - 1 if n > 1 else 0

    rows = []
    next_label = n + 1
    stack = [(top, n)]
    while stack:
        node, label = stack.pop()
        if node < n:
            # A leaf carrying a cluster: its copies separate at its core distance.
            rows.append((label, node, _lam(core[node]), weights[node], False))
            continue
        lam = _lam(height[node])
        a, b = left[node], right[node]
        big_a, big_b = size[a] >= min_cluster_size, size[b] >= min_cluster_size
        if big_a and big_b:
            for child in (a, b):
                rows.append((label, next_label, lam, size[child], True))
                stack.append((child, next_label))
                next_label += 1
        elif big_a or big_b:
            keep, drop = (a, b) if big_a else (b, a)
            for point in _leaves(drop, n, left, right):
                rows.append((label, point, lam, weights[point], False))
            stack.append((keep, label))
        else:
            for child in (a, b):
                for point in _leaves(child, n, left, right):
                    rows.append((label, point, lam, weights[point], False))
    return rows


def _leaves(node, n, left, right):
    out, stack = [], [node]
    while stack:
        x = stack.pop()
        if x < n:
            out.append(x)
        else:
            stack.extend((left[x], right[x]))
    return out


def select(rows, n, weights):
    """Excess-of-mass selection; returns (labels, probabilities, persistence).

    Labels are -1 for noise; clusters are numbered by the order of their
    smallest point index (callers give points in a stable order).
    """
    births = {n: 0.0}
    children: dict[int, list[int]] = {}
    for parent, child, lam, _size, is_cluster in rows:
        if is_cluster:
            births[child] = lam
            children.setdefault(parent, []).append(child)
    stability = {c: 0.0 for c in births}
    deaths = {c: 0.0 for c in births}
    for parent, child, lam, size, _ in rows:
        # A point leaving at the same infinite level its cluster was born at
        # adds nothing (inf - inf).
        if lam != births[parent]:
            stability[parent] += (lam - births[parent]) * size
        deaths[parent] = max(deaths[parent], lam)

    chosen = {c: True for c in births}
    chosen[n] = False
    for c in sorted(births, reverse=True):
        if c == n:
            continue
        sub = sum(stability[k] for k in children.get(c, []))
        if sub > stability[c]:
            chosen[c] = False
            stability[c] = sub
        else:
            stack = list(children.get(c, []))
            while stack:
                k = stack.pop()
                chosen[k] = False
                stack.extend(children.get(k, []))

    owner = {}
    for c in sorted(births):
        if chosen.get(c):
            stack = [c]
            while stack:
                k = stack.pop()
                owner[k] = c
                stack.extend(children.get(k, []))

    point_rows = [(p, child, lam) for p, child, lam, _s, is_c in rows if not is_c]
    first_point: dict[int, int] = {}
    for parent, child, _lam_ in point_rows:
        c = owner.get(parent)
        if c is not None:
            first_point[c] = min(first_point.get(c, child), child)
    numbering = {c: i for i, c in enumerate(sorted(first_point, key=first_point.get))}

    labels = np.full(n, -1, dtype=np.int64)
    probs = np.zeros(n)
    for parent, child, lam in point_rows:
        c = owner.get(parent)
        if c is None:
            continue
        labels[child] = numbering[c]
        top = deaths[c]
        probs[child] = 1.0 if (top == 0.0 or not np.isfinite(lam)) else min(lam, top) / top

    max_lambda = max((lam for _p, _c, lam, _s, _i in rows if np.isfinite(lam)), default=0.0)
    persistence = {}
    for c, label in numbering.items():
        members = float(weights[labels == label].sum())
        if not np.isfinite(stability[c]) or max_lambda == 0.0 or members == 0:
            persistence[label] = 1.0
        else:
            persistence[label] = stability[c] / (members * max_lambda)
    return labels, probs, persistence
