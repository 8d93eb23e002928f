"""Suffix sorting by grouping suffixes that begin with the same Lyndon word.

The first phase takes the groups from the largest to the smallest. Every suffix of a finished group
hands its group to the nearest smaller suffix on its left, whose Lyndon word it extends; that suffix
moves to a new group directly above its old one. The second phase takes the groups from the smallest
to the largest and orders each by the suffixes that follow the Lyndon word, which are ordered by then.
Nothing is renamed and no shorter text is sorted first.

Neighbouring groups that don't depend on each other are taken together as one set of numpy
operations.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer array, in lexicographic order."""
    order, group, size, follower = lyndon_groups(np.asarray(text))
    return ordered_groups(order, group, size, follower) - 1


def lyndon_groups(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions (from 1) sorted by Lyndon word, their group's start there, group sizes, and what follows each word."""
    n = len(text)
    order = np.argsort(text, kind="stable") + 1
    place = np.full(n + 2, -1, np.int64)
    place[order] = np.arange(n)
    group, size = np.full(n + 2, -1, np.int64), np.zeros(n + 1, np.int64)
    if n:
        ranked = text[order - 1]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        size[starts] = np.diff(np.append(starts, n))
        group[order] = np.repeat(starts, size[starts])
    left, right = np.arange(-1, n + 1), np.arange(1, n + 3)
    follower, moving = np.zeros(n + 2, np.int64), np.zeros(n + 2, bool)
    top, width = n, 256
    while top:
        low = independent_groups(order, group, size, right, top, width)
        width = 2 * (top - low) + 64
        batch = np.sort(order[low:top])
        top = low
        follower[batch] = right[batch]
        # Batch members that are neighbours among the unfinished suffixes share one smaller suffix.
        before = left[batch]
        heads = np.flatnonzero(place[before] < low)
        parents, after = before[heads], right[batch[np.append(heads[1:], len(batch)) - 1]]
        right[parents], left[after] = after, parents
        keys = children_keys(group[batch], heads)
        if parents[0] == 0:
            parents, keys = parents[1:], keys[:, 1:]
        if len(parents):
            regroup(parents, keys, order, place, group, size, moving)
    return order, group, size, follower


def independent_groups(order: np.ndarray, group: np.ndarray, size: np.ndarray, right: np.ndarray, top: int,
                       width: int) -> int:
    """Where the topmost groups begin that can be finished together.

    A suffix whose unfinished right neighbour is larger still waits for it, so its group stays.
    """
    low = max(0, top - width)
    seen = order[low:top]
    waiting = np.flatnonzero(group[right[seen]] > group[seen])
    first = group[seen[waiting[-1]]] if len(waiting) else group[seen[0]]
    if len(waiting) or first < low:
        low = first + size[first]
    return int(low if low < top else group[seen[-1]])


def children_keys(groups: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """One column per run of ``groups``: its groups and their repetitions in turn, filled up with zeros."""
    starts = np.concatenate([[True], groups[1:] != groups[:-1]])
    starts[heads] = True
    starts = np.flatnonzero(starts)
    repeats = np.diff(np.append(starts, len(groups)))
    run = np.searchsorted(heads, starts, "right") - 1
    turn = np.arange(len(starts)) - np.searchsorted(run, run)
    keys = np.zeros((int(turn.max()) + 1, len(heads)), np.int64)
    keys[turn, run] = (groups[starts] + 1) * (repeats.max() + 1) + repeats
    return keys


def regroup(parents: np.ndarray, keys: np.ndarray, order: np.ndarray, place: np.ndarray, group: np.ndarray,
            size: np.ndarray, moving: np.ndarray) -> None:
    """Move ``parents`` to new groups at the upper end of their old ones, sorted by ``keys``."""
    old = group[parents]
    by_key = np.lexsort((*keys[::-1], old)) if len(parents) > 1 else np.zeros(1, np.int64)
    parents, old, keys = parents[by_key], old[by_key], keys[:, by_key]
    new_old = np.concatenate([[True], old[1:] != old[:-1]])
    starts = np.flatnonzero(new_old)
    moved = np.diff(np.append(starts, len(old)))
    tail = old[starts] + size[old[starts]] - moved
    target = np.repeat(tail - starts, moved) + np.arange(len(old))
    held = place[parents]
    moving[parents] = True
    sitting = order[target]
    evicted = sitting[~moving[sitting]]
    moving[parents] = False
    free = np.sort(held[held < np.repeat(tail, moved)])
    order[free], place[evicted] = evicted, free
    order[target], place[parents] = parents, target
    size[old[starts]] -= moved
    begins = np.flatnonzero(new_old | np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
    members = np.diff(np.append(begins, len(old)))
    size[target[begins]] = members
    group[parents] = np.repeat(target[begins], members)


def ordered_groups(order: np.ndarray, group: np.ndarray, size: np.ndarray, follower: np.ndarray) -> np.ndarray:
    """The positions in suffix order: each group sorted by the rank of what follows its Lyndon word."""
    n = len(order)
    rank = np.full(n + 2, -1, np.int64)
    rank[n + 1] = 0
    done, width = 0, 256
    while done < n:
        seen = order[done : done + width]
        waiting = np.flatnonzero(rank[follower[seen]] < 0)
        high = group[seen[waiting[0]]] if len(waiting) else done + len(seen)
        if not len(waiting) and high < n and group[order[high]] < high:
            high = group[order[high]]
        if high > done:
            seen = order[done:high]
            ranked = seen[np.lexsort((rank[follower[seen]], group[seen]))]
            order[done:high], rank[ranked] = ranked, np.arange(done + 1, high + 1)
        else:
            high = done + size[done]
            order_repeated_words(order[done:high], done, rank, group, follower)
        width = 2 * (int(high) - done) + 64
        done = int(high)
    return order


def order_repeated_words(members: np.ndarray, start: int, rank: np.ndarray, group: np.ndarray,
                         follower: np.ndarray) -> None:
    """Order one group in place whose word can follow itself: the fewer repetitions, the smaller."""
    length = follower[members[0]] - members[0]
    ready, done = members[rank[follower[members]] >= 0], 0
    while len(ready):
        ready = ready[np.argsort(rank[follower[ready]], kind="stable")]
        rank[ready] = np.arange(start + done + 1, start + done + len(ready) + 1)
        members[done : done + len(ready)] = ready
        done += len(ready)
        earlier = ready[ready > length] - length
        ready = earlier[group[earlier] == start]
