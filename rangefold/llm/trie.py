"""A double-array trie (Aoe, 1989) that stores a vocabulary in three flat integer lists."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie rooted at node 0. A byte transitions from `node` to `child = base[node] + byte` if
    `check[child] == node`. `value[node]` is the value of the key ending at that node, or NO_VALUE.
    """

    base: list[int]
    check: list[int]
    value: list[int]

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        trie = cls([], [], [])
        occupied = bytearray()

        def ensure_capacity(size: int) -> None:
            extra_slots = size - len(occupied)
            occupied.extend([0] * extra_slots)
            trie.base.extend([0] * extra_slots)
            trie.check.extend([NO_VALUE] * extra_slots)
            trie.value.extend([NO_VALUE] * extra_slots)

        ensure_capacity(512)
        # Non-root nodes start at index 256 so that no base is negative.
        first_free = multi_child_start = 256
        pending = [(0, 0, sorted(entries))]
        while pending:
            node, depth, keys = pending.pop()
            if keys and len(keys[0]) == depth:
                trie.value[node], keys = entries[keys[0]], keys[1:]
            if not keys:
                continue
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            min_byte = keys[0][depth]
            # A single child takes the first free slot. Multiple children rarely fit earlier gaps, so skip those.
            first_free = occupied.index(0, first_free)
            slot = (
                first_free
                if len(children) == 1
                else occupied.index(0, multi_child_start)
            )
            ensure_capacity(slot + 512)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
                ensure_capacity(slot + 512)
            if len(children) > 1:
                multi_child_start = slot
            trie.base[node] = slot - min_byte
            for byte, group in children.items():
                child = trie.base[node] + byte
                occupied[child], trie.check[child] = 1, node
                pending.append((child, depth + 1, group))
        return trie
