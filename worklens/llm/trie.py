"""A double-array trie over bytes (Aoe, 1989) with vectorized prefix search from many start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NONE = -1
# Sentinel that never occurs in UTF-8, so it terminates every traversal.
STOP_BYTE = 0xFF
# A node with several children rarely fits the gaps early in the array, so only this many trailing cells are searched.
MAX_SEARCH_CELLS = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie where byte b leads from node s to t = base[s] + b if check[t] == s.

    value[t] holds the value of the key that ends at node t.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        base = {}
        check = {}
        value = {}
        used = bytearray([1])
        queue = deque([(ROOT, 0, sorted(entries))])
        first_free = 1
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                label: list(child_keys)
                for label, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            end = used.rindex(1) + 1
            used.extend(bytes(end + 2 * 256 - len(used)))
            first_free = used.index(0, first_free)
            start = (
                first_free
                if len(children) == 1
                else max(first_free, end - MAX_SEARCH_CELLS)
            )
            base[node] = _find_free_base(used, list(children), start)
            for label, child_keys in children.items():
                child = base[node] + label
                used[child], check[child] = 1, node
                queue.append((child, depth + 1, child_keys))
        size = len(used) + 256
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, NONE),
            _to_dense_array(value, size, NONE),
        )

    def matches(
        self, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, values) of matching keys, shortest first. `text` must end with STOP_BYTE."""
        nodes, length = np.full(len(starts), ROOT), 0
        while len(starts):
            children = self.base[nodes] + text[length:][starts]
            active = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            length = length + 1
            values = self.value[nodes]
            terminal = np.flatnonzero(values != NONE)
            yield length, starts[terminal], values[terminal]


def _find_free_base(used: bytearray, labels: list[int], start: int) -> int:
    cell = used.index(0, max(start, labels[0]))
    while any(used[cell - labels[0] + label] for label in labels):
        cell = used.index(0, cell + 1)
    return cell - labels[0]


def _to_dense_array(cells: Mapping[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value)
    array[list(cells)] = list(cells.values())
    return array
