"""The tree of conversation beginnings: which turns can be stored or computed once.

Every different sequence of first turns is a node; the conversations that begin with it
are its members.

Conversations are sorted by their turns and cut into shards of similar size, wherever
a cut falls, so a beginning that very many share is spread over shards. A shard has
vertical bitmaps: for each position and turn, one bit for each conversation that has it there.
From the root down, a node's members and the bitmaps of the next position give its children.
Nodes that a cut goes through are met in several shards. Each of their facts is counted in
one of them only, or adds up, so shards are merged by sums.
"""

from __future__ import annotations

import hashlib
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.expressions import words
from orderlens.llm.workspace import written

#: Turns and conversations of one shard.
SHARD_ROWS = 30_000
NODE = "path binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
_NODE = pa.schema(
    [("path", pa.binary()), ("parent", pa.binary())]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.list_(pa.int64()))]
)


def _below(path: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(path + turn, digest_size=16).digest()


def _paths(turns: list[bytes] | None) -> set[bytes]:
    """All nodes that a conversation belongs to."""
    if turns is None:
        return set()
    out = [b""]
    for turn in turns:
        out.append(_below(out[-1], turn))
    return set(out)


def _bits(members: int):
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def _nodes_of_shard(key, conversations, neighbours):
    """The part of each node that lies in this shard."""
    conversations = conversations.sort_by("conv_id")
    ids, turns, sizes = (conversations[c].to_pylist() for c in ("conv_id", "turns", "n_words"))
    before, after = (_paths(neighbours[c][0].as_py()) for c in ("before", "after"))
    having: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, sequence in enumerate(turns):
        for position, turn in enumerate(sequence):
            having[position, turn] = having.get((position, turn), 0) | 1 << i
        ending[len(sequence)] = ending.get(len(sequence), 0) | 1 << i

    nodes, places, waiting = [], [], [(b"", None, 0, (1 << len(ids)) - 1, 0)]
    while waiting:
        path, up, depth, members, n_words = waiting.pop()
        ends = members & ending.get(depth, 0)
        rest, here = members ^ ends, len(nodes)
        # A node counts as new in its first shard only, and as a leaf in its last one.
        new, n = path not in before, members.bit_count()
        nodes.append({
            "path": path, "parent": None if up is None else nodes[up]["path"], "depth": depth,
            "conv_id": ids[next(_bits(members))], "n_convs": n, "n_children": 0, "n_leaves": int(not rest and path not in after),
            "saved_tokens": (n - new) * n_words, "ends": [ids[i] for i in _bits(ends)],
        })
        places.append(up)
        if up is not None:
            nodes[up]["n_children"] += new
        while rest:
            first = next(_bits(rest))
            turn = turns[first][depth]
            children = rest & having[depth, turn]
            waiting.append((_below(path, turn), here, depth + 1, children, sizes[first][depth]))
            rest ^= children
    for node, up in zip(reversed(nodes), reversed(places)):
        if up is not None:
            for total in ("n_leaves", "saved_tokens"):
                nodes[up][total] += node[total]
    return pa.Table.from_pylist(nodes, _NODE)


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """One row for each different beginning of conversations, the empty one included.

    ``sequences`` has conv_id and turns, an array of records with role and text; nulls
    in them count as empty. Conversations may have no turns. Those without an id are left
    out, and repeated rows count once. Without conversations there are no nodes.

    path: key of the node. conv_id: its smallest member. depth: number of turns.
    parent_conv_id: smallest member of the node one turn shorter. n_convs, n_children,
    n_leaves: members, nodes one turn longer, and nodes below (or this one) that none
    continues. saved_tokens: words that need not be repeated if each turn of this node
    and those below is stored once. ends: members that end here, in order.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType))
    keyed = sequences.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.length(role(t)), F.lit(":"), role(t), text(t))))).alias("turns"),
        F.transform(turns, lambda t: F.size(words(text(t)))).alias("n_words"),
    )
    keyed = written(keyed.distinct(), "turn-keys")
    shards = max(1, ceil((keyed.agg(F.sum(F.size("turns") + 1)).first()[0] or 0) / SHARD_ROWS))
    # The shard is written down, as a range partition may be cut elsewhere when it is computed again.
    keyed = written(keyed.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()), "turn-shards")
    in_order = Window.orderBy("shard")  # one row for each shard
    neighbours = keyed.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    parts = keyed.groupBy("shard").cogroup(neighbours.groupBy("shard")).applyInArrow(_nodes_of_shard, NODE)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy("path", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.sort_array(F.flatten(F.collect_list("ends"))).alias("ends"))
    nodes = written(nodes, "tree-nodes")
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"
    )
