"""CRUSH-style shard assignment over a tree of regions, racks and shards (Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child gets an exponentially distributed score from a hash
of the document id and the child's name, with its weight as the rate, and the lowest score wins. A child
therefore receives its parent's documents in proportion to its weight. Scores are independent of siblings, so
changing a weight only moves documents into or out of that subtree, never between its unchanged siblings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tidecast.operators.ordering import number_within_groups, sort_in_ranges
from tidecast.workspace import materialize

# Bytes per record in addition to its text, used by the id.
RECORD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class TopologyNode:
    """A node in the storage hierarchy. A leaf node is a shard, and its name is the shard id.

    Attributes:
        name: seeds the node's hash, so it must be unique among siblings and stable over time.
        weight: its weight relative to its siblings.
    """

    name: int
    weight: float = 1.0
    children: tuple[TopologyNode, ...] = ()

    def __post_init__(self) -> None:
        if not self.weight > 0:
            raise ValueError("weights must be positive; leave a node out to drain it")
        if len({child.name for child in self.children}) < len(self.children):
            raise ValueError("siblings must have different names")

    @classmethod
    def over(cls, name: int, children: Sequence[TopologyNode]) -> TopologyNode:
        """Create a parent node whose weight is the sum of its children's weights."""
        return cls(name, sum(child.weight for child in children), tuple(children))

    def with_child(self, path: Sequence[int], child: TopologyNode) -> TopologyNode:
        """Return a copy with ``child`` added or replaced under the node at ``path``, keeping ancestor weights.

        Documents then move only within that node, and only into or out of ``child``.
        """
        children_by_name = {node.name: node for node in self.children}
        if path:
            child = children_by_name[path[0]].with_child(path[1:], child)
        return replace(
            self, children=tuple((children_by_name | {child.name: child}).values())
        )

    def levels(self) -> Iterator[list[TopologyNode]]:
        """Yield the nodes at each level, from this node down to the shards."""
        level = [self]
        while level:
            if len({bool(node.children) for node in level}) > 1:
                raise ValueError("all shards must lie at the same depth")
            yield level
            level = [child for node in level for child in node.children]


def build_balanced_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> TopologyNode:
    """Build a tree of equally weighted shards 0 to ``num_shards - 1``, filling racks and regions in order.

    If all regions are full, adding a shard creates a new region and documents move only to the new shard.
    Otherwise the last region gains weight, and some of the documents that move there land on its
    existing shards. :meth:`TopologyNode.with_child` avoids this, at the cost of an uneven load.
    """
    level = [TopologyNode(shard_id) for shard_id in range(num_shards)]
    for fan_out in (shards_per_rack, racks_per_region):
        level = [
            TopologyNode.over(node_id, group)
            for node_id, group in enumerate(batched(level, fan_out))
        ]
    return TopologyNode.over(0, level)


def shard_for_key(key: Column, tree: TopologyNode, seed: int = 0) -> Column:
    """Return the shard id for ``key`` by traversing the tree. Null is treated like any other key."""
    *inner_levels, shards = tree.levels()
    children_by_level = array(*[_children_by_node(level) for level in inner_levels])

    def select_child(parent_index: Column, depth: Column) -> Column:
        def score_child(child: Column) -> Column:
            hash_bits = shiftrightunsigned(
                xxhash64(lit(seed), key, depth, child["name"]), 11
            )
            score = -log((hash_bits + 0.5) / 2**53) / child["weight"]
            return struct(score.alias("wait"), child["place"].alias("place"))

        return array_min(
            transform(children_by_level[depth][parent_index], score_child)
        )["place"]

    shard_index = aggregate(lit(list(range(len(inner_levels)))), lit(0), select_child)
    return expr(f"array({', '.join(f'{shard.name:d}' for shard in shards)})")[
        shard_index
    ]


def _children_by_node(level: Sequence[TopologyNode]) -> Column:
    """Build an array of each node's children, where ``place`` is the child's index in the next level."""
    array_exprs, offset = [], 0
    for node in level:
        children = [
            f"named_struct('name', {child.name:d}L, 'weight', {float(child.weight)!r}D, 'place', {index})"
            for index, child in enumerate(node.children, offset)
        ]
        array_exprs.append(f"array({', '.join(children)})")
        offset += len(children)
    return expr(f"array({', '.join(array_exprs)})")


def _with_shard(
    docs: DataFrame, tree: TopologyNode, seed: int, *extra_cols: Column
) -> DataFrame:
    content = coalesce("text", lit("")).cast("binary")
    key = col("doc_id").cast("bigint")
    return docs.select(
        key,
        (octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        shard_for_key(key, tree, seed).alias("shard"),
        *extra_cols,
    )


def _slot_order(seed: int) -> list[Column | str]:
    return [xxhash64("doc_id", lit(seed)), "doc_id", "text_crc32"]


def assign_shards(docs: DataFrame, tree: TopologyNode, seed: int = 0) -> DataFrame:
    """Return the shard manifest: each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The shard depends only on the id, so duplicate and very long texts need no special handling. Slots number
    a shard's rows from 0 in a deterministic shuffled order. Null text is treated as empty. Rows with the same
    id, including null, share a shard but get distinct slots. Empty input returns no rows.
    """
    assigned = materialize(_with_shard(docs, tree, seed), "placed")
    return number_within_groups(assigned, ["shard"], _slot_order(seed), "slot")


def write_shards(
    docs: DataFrame, tree: TopologyNode, output_dir: str, seed: int = 0
) -> None:
    """Write ``doc_id`` and ``text`` as Parquet to a new directory, partitioned by ``shard`` and in slot order."""
    sorted_docs = sort_in_ranges(
        _with_shard(docs, tree, seed, col("text")), [col("shard"), *_slot_order(seed)]
    )
    sorted_docs.select("doc_id", "text", "shard").write.partitionBy("shard").parquet(
        output_dir
    )
