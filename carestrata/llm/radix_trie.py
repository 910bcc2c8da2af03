"""An in-memory radix trie of full texts (Morrison's PATRICIA, JACM 1968), for use within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field


@dataclass(slots=True)
class Node:
    """A trie node. `label` holds the bytes on the edge from its parent; `rows` lists the rows whose text ends here."""

    label: memoryview
    children: dict[int, Node] = field(default_factory=dict)
    rows: list[int] = field(default_factory=list)
    first_id: int | None = None


class RadixTrie:
    """A trie with one terminal node per distinct text, which stores the smallest non-null id for that text."""

    def __init__(self):
        self.root = Node(memoryview(b""))

    def insert(self, text: bytes, doc_id: int | None, row: int) -> Node:
        """Insert a text in time linear in its length and return its terminal node."""
        node, depth = self.root, 0
        while depth < len(text):
            next_byte = text[depth]
            child = node.children.get(next_byte)
            if child is None:
                child = node.children[next_byte] = Node(memoryview(text)[depth:])
            elif not text.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, memoryview(text)[depth:]
                )
                split_node = node.children[next_byte] = Node(
                    child.label[:prefix_length], {child.label[prefix_length]: child}
                )
                child.label, child = child.label[prefix_length:], split_node
            node, depth = child, depth + len(child.label)
        node.rows.append(row)
        if doc_id is not None and (node.first_id is None or doc_id < node.first_id):
            node.first_id = doc_id
        return node

    def terminals(self) -> Iterator[Node]:
        """Yield the terminal nodes in depth-first order."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.rows:
                yield node


def _common_prefix_length(left: memoryview, right: memoryview) -> int:
    """Find the common prefix length by XORing growing chunks; the highest set bit marks the first differing byte."""
    length, start = min(len(left), len(right)), 0
    while start < length:
        end = min(4 * start + 16, length)
        if diff_bits := int.from_bytes(left[start:end]) ^ int.from_bytes(
            right[start:end]
        ):
            return end - (diff_bits.bit_length() + 7) // 8
        start = end
    return length
