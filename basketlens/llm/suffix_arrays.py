"""Suffix arrays of byte strings and their common prefixes, in numpy."""

from __future__ import annotations

import numpy as np

WORD = 8


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(WORD, np.uint8)]).astype(np.uint64)
    words = padded
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    return words[: len(text)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a uint8 array in their sorted order.

    Larsson-Sadakane refinement: suffixes are first grouped by eight bytes. Then
    each group that still has several members is sorted by the group in which its
    members continue, which doubles the compared length every time.
    """
    n = len(text)
    first = eight_bytes(text)
    order = np.argsort(first)
    opens = np.concatenate([[True], first[order][1:] != first[order][:-1]]) if n else np.empty(0, bool)
    group = np.empty(n, dtype=np.int64)
    group[order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    length = WORD
    while True:
        closes = np.concatenate([opens[1:], [True]]) if n else opens
        open_slots = np.nonzero(~(opens & closes))[0]
        if not len(open_slots):
            return order
        members = order[open_slots]
        after = members + length
        beyond = after >= n
        follow = np.where(beyond, n - after - 1, group[np.where(beyond, 0, after)])
        own = group[members]
        by_follow = np.argsort(own * (2 * n) + follow + n)
        members, follow, own = members[by_follow], follow[by_follow], own[by_follow]
        order[open_slots] = members
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (follow[1:] != follow[:-1])])
        opens[open_slots] = new
        group[members] = np.maximum.accumulate(np.where(new, open_slots, 0))
        length *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of the suffix array, the length of the prefix shared with the suffix before it.

    Kasai's observation: walking through the text, a shared prefix loses exactly
    one byte per step as long as both suffixes are preceded by the same byte. So
    bytes are compared only where that fails, and all other lengths follow.
    """
    n = len(text)
    if not n:
        return np.empty(0, dtype=np.int64)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    starts = (at == 0) | (before <= 0)
    starts[~starts] = text[at[~starts] - 1] != text[before[~starts] - 1]
    starts[1:] |= before[:-1] < 0
    shared = np.zeros(n, dtype=np.int64)
    words = eight_bytes(text)
    a = np.nonzero(starts & (before >= 0))[0]
    b = before[a]
    live = np.arange(len(a))
    depth = np.zeros(len(a), dtype=np.int64)
    while len(live):
        x, y = a[live] + depth[live], b[live] + depth[live]
        inside = np.maximum(x, y) + WORD <= n
        equal = inside.copy()
        equal[inside] = words[x[inside]] == words[y[inside]]
        depth[live[equal]] += WORD
        live = live[equal]
    live = np.arange(len(a))
    while len(live):
        x, y = a[live] + depth[live], b[live] + depth[live]
        inside = np.maximum(x, y) < n
        equal = inside.copy()
        equal[inside] = text[x[inside]] == text[y[inside]]
        depth[live[equal]] += 1
        live = live[equal]
    shared[a] = depth
    origin = np.maximum.accumulate(np.where(starts, at, 0))
    walked = np.where(before >= 0, shared[origin] - (at - origin), 0)
    return walked[order]
