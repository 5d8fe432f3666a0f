"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort is fastest when suffixes differ early, but it rescans long common prefixes for
every partition. It therefore stops at a shallow depth, and each group that is still tied is sorted
with a blind trie, where inserting a suffix takes a single comparison.
"""

import numpy as np

from offermill.llm import arrays

SHALLOW_DEPTH = 32


def sort_suffixes(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, zero-padding past the end.

    Returns the suffix array, as indices into ``starts``, and the LCP array: the length of each
    entry's longest common prefix with the previous entry. The sort is stable.
    """
    text += bytes(depth)
    data = np.frombuffer(text, np.uint8)
    order, group_starts, sizes = _multikey_quicksort(
        data, starts, min(SHALLOW_DEPTH, depth - depth % 8)
    )
    for group_start, size in zip(group_starts.tolist(), sizes.tolist()):
        tied = order[group_start : group_start + size]
        strings = [text[start : start + depth] for start in starts[tied].tolist()]
        tied[:] = tied[_blind_sort(strings)]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)[starts[order]]
    is_mismatch = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :-1])
    return order, is_mismatch.argmax(axis=1)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Sort to depth ``limit`` using 8-byte keys, partitioning all active groups in each pass.

    Returns the sort order, and the start index and size of each group that is still tied.
    """
    keys_by_offset = arrays.sliding_uint64(data, ">")
    order = np.arange(len(starts))
    group_starts = np.array([0])
    sizes = np.array([len(starts)])
    depths = np.array([0])
    tied_groups = []
    while len(group_starts):
        is_deep = (sizes > 1) & (depths >= limit)
        is_active = (sizes > 1) & (depths < limit)
        tied_groups.append((group_starts[is_deep], sizes[is_deep]))
        group_starts = group_starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        offsets = arrays.lengths_to_offsets(sizes)
        indices = arrays.concat_ranges(group_starts, sizes)
        group_ids = arrays.offsets_to_row_indices(offsets)
        keys = keys_by_offset[starts[order[indices]] + depths[group_ids]].astype(
            np.uint64
        )
        pivots = keys[
            offsets[:-1]
            + (arrays.mix64(group_starts + sizes) >> 1).view(np.int64) % sizes
        ]
        partition_ids = (
            3 * group_ids + (keys >= pivots[group_ids]) + (keys > pivots[group_ids])
        )
        order[indices] = order[indices[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        group_starts = (
            group_starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 8, 0]).ravel()
    return order, *map(np.concatenate, zip(*tied_groups))


def _blind_sort(strings: list[bytes]) -> list[int]:
    """Return the sort order of equal-length strings, using a trie that stores only branch points.

    An internal node is a (depth, children) tuple, with children keyed by their byte at that depth.
    A leaf lists the indices of equal strings. Following only those bytes reaches a leaf with the
    longest common prefix, and one comparison against it finds where the new string branches off.
    """
    root = {0: [0]}
    for index, string in enumerate(strings[1:], 1):
        node = root[0]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth]) or next(iter(children.values()))
        nearest = strings[node[0]]
        if string == nearest:
            node.append(index)
            continue
        diff_bits = int.from_bytes(string) ^ int.from_bytes(nearest)
        lcp = len(string) - (diff_bits.bit_length() + 7) // 8
        siblings, byte = root, 0
        while isinstance(node := siblings.get(byte), tuple) and node[0] <= lcp:
            siblings, byte = node[1], string[node[0]]
        branch = lcp, {nearest[lcp]: node, string[lcp]: [index]}
        siblings[byte] = [index] if node is None else branch
    order, stack = [], [root[0]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order
