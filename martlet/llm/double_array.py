"""Double-array trie (Aoe, 1989) of byte strings, with vectorised lookup from many start offsets."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

ROOT = 0
NOT_FOUND = -1


class DoubleArrayTrie:
    """Trie in which byte b transitions from node s to `t = base[s] + b` if `check[t] == s`."""

    def __init__(self, entries: Mapping[bytes, int]):
        bases, parents, values = {}, {}, {}
        occupied, search_start = bytearray(b"\1" * 256), 0
        queue = deque([(ROOT, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            if not keys:
                continue
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            bases[node] = _allocate_base(occupied, list(branches), search_start)
            # Skip free slots far behind the latest allocations to keep each search short.
            search_start = max(search_start, bases[node] - 256)
            for byte, group in branches.items():
                parents[bases[node] + byte] = node
                queue.append((bases[node] + byte, depth + 1, group))

        def to_dense_array(sparse: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied) + 256, fill_value, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        self.base = to_dense_array(bases, 0)
        self.check = to_dense_array(parents, NOT_FOUND)
        self.value = to_dense_array(values, NOT_FOUND)

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find keys in `data` at `starts`, yielding (length, matching starts, values) from length 1.

        `data` must end with a sentinel byte that appears in no key.
        """
        nodes = np.full(len(starts), ROOT, np.int32)
        length = 0
        while len(starts):
            next_nodes = self.base.take(nodes) + data[length:].take(starts)
            active = np.flatnonzero(self.check.take(next_nodes) == nodes)
            starts = starts.take(active)
            nodes = next_nodes.take(active)
            length = length + 1
            values = self.value.take(nodes)
            matched = np.flatnonzero(values != NOT_FOUND)
            yield length, starts.take(matched), values.take(matched)


def _allocate_base(occupied: bytearray, branches: list[int], start: int) -> int:
    """Reserve the first free slots from `start` that fit all branches, and return their base."""
    occupied.extend(bytes(max(0, occupied.rfind(1) + 2 + 256 - len(occupied))))
    slot = occupied.find(0, start)
    while any(occupied[slot + byte - branches[0]] for byte in branches):
        slot = occupied.find(0, slot + 1)
    for byte in branches:
        occupied[slot + byte - branches[0]] = 1
    return slot - branches[0]
