"""The tree of shared conversation starts, built as a burst trie.

A conversation is a path of turn ids. Containers hold the rest of all paths below one
node of the tree, at first below the root. A container that outgrows ``CONTAINER_BYTES``
bursts: the turns that all its paths share become nodes at once, and what follows is dealt to
new containers by the next turn id. Containers that fit are sorted and swept into nodes, each
within one task. The nodes of burst containers are then summed up from below. Copies of a conversation
enter the tree once, with their number, so copies can't fill a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, join_small

TURN = 16  # bytes of a turn id: 12 of its digest, then the length of its text
CONTAINER_BYTES = 64 << 10
ROW_BYTES = 64  # what a path takes in a container besides its turns
IDS = 2000  # ids joined in one row
NOBODY = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, above binary, level int")
NODE_ARROW = pa.schema([(x, pa.int64()) for x in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                  "saved_tokens")] + [("ends_sha256", pa.string()), ("above", pa.binary()), ("level", pa.int32())])
ROW = ["box", "above", "up", "level", "depth", "bytes", "path", "conv_id", "n", "ends", "children", "leaves", "saved"]


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` (the ids of its turns) for each conversation in ``conv_id, turn, role, text``.

    Turns are in ascending order, null first; those that share a number follow by role, then by id. A null
    role or text counts as empty. Other columns are ignored. A conversation's ids must fit into
    one row, which holds 100 million turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 24)
    turn = F.struct("turn", role.alias("role"), F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("id"))
    path = F.array_join(F.transform(F.sort_array(F.collect_list(turn)), lambda x: x["id"]), "")
    return turns.groupBy("conv_id").agg(F.unhex(path).alias("path"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids with one key, joined by commas, in rows of up to ``IDS`` ids."""
    out = []
    for batch in batches:
        rows = zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist())
        for key, run in groupby(rows, itemgetter(0)):
            ids = [x for _, x in run]
            out += [(key, ids[i], len(ids[i:i + IDS]), ",".join(map(str, ids[i:i + IDS]))) for i in range(0, len(ids), IDS)]
        yield pa.RecordBatch.from_pylist([dict(zip(("key", "conv_id", "n", "ids"), x)) for x in out])
        out = []


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each key its smallest id, the number of ids, and the SHA-256 of all of them in order."""
    names = ("key", "conv_id", "n", "ids")
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in names)))
    out = []
    for _, run in groupby(rows, itemgetter(0)):
        _, first, n, ids = next(run)
        digest = hashlib.sha256(ids.encode())
        for _, _, more, ids in run:
            n += more
            digest.update(b"," + ids.encode())
        out.append({"conv_id": first, "n": n, "ends": digest.hexdigest()})
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out)


def _distinct(scratch: Scratch, paths: DataFrame) -> DataFrame:
    """Each distinct path once: its smallest ``conv_id``, their number ``n`` and the digest ``ends`` of their ids.

    Ids are joined in order where they lie after a sort over all rows, so that a path that
    many conversations share reaches its last task as a few long rows.
    """
    keys = paths.select(F.unhex(F.sha2("path", 256)).alias("key"), "conv_id")
    joined = (keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .mapInArrow(_joined, "key binary, conv_id long, n long, ids string"))
    ends = (joined.repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_hashed, "conv_id long, n long, ends string"))
    return scratch.keep("distinct", paths.join(ends, "conv_id"))


def _container(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes of one container, whose rows come in the order of their paths."""
    nodes, trail, last = [], [], b""
    for _, above, up, level, depth, size, path, conv, n, ends, children, leaves, saved in rows:
        if not nodes:
            nodes.append([depth, None, size, conv, 0, 0, 0, 0, None])
            trail.append(nodes[0])
            top = above, up, level
        same = 0
        while same < len(last) and path[same:same + TURN] == last[same:same + TURN]:
            same += TURN
        del trail[same // TURN + 1:]
        for at in range(same, len(path), TURN):
            size = int.from_bytes(path[at + 12:at + TURN], "big")
            nodes.append([trail[-1][0] + 1, trail[-1], size, conv, 0, 0, 0, 0, None])
            trail.append(nodes[-1])
        node = trail[-1]
        node[3:] = min(node[3], conv), node[4] + n, node[5] + children, node[6] + leaves, node[7] + saved, ends
        last = path
    for node in reversed(nodes):  # a node comes after its parent
        _, parent, size, conv, n, _, leaves, _, _ = node
        node[6] = leaves or 1
        node[7] += (n - 1) * size
        if parent:
            parent[3:8] = min(parent[3], conv), parent[4] + n, parent[5] + 1, parent[6] + node[6], parent[7] + node[7]
    for depth, parent, _, conv, n, children, leaves, saved, ends in nodes:
        above, up, level = (None, parent[3], None) if parent else top
        yield conv, depth, up, n, children, leaves, saved, ends, above, level


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ROW)))
    out = []
    for _, container in groupby(rows, itemgetter(0)):
        for node in _container(container):
            out.append(node)
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), NODE_ARROW)], schema=NODE_ARROW)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), NODE_ARROW)], schema=NODE_ARROW)


def _swept(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW).repartition("box").sortWithinPartitions("box", "path").mapInArrow(_sweep, NODE)


def _burst(scratch: Scratch, level: int, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of all containers, and the containers among them that are too large.

    A large container's ``shared`` is the start that all its paths have in common. Its rows get ``far``,
    the length of that start; the others' is null.
    """
    sizes = rows.groupBy("box").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.length("path") + ROW_BYTES).alias("size"), F.min("path").alias("low"),
        F.max("path").alias("high"), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"),
        *(F.first(c).alias(c) for c in ("above", "up", "level", "depth", "bytes")))
    large = sizes.where((F.col("rows") > 1) & (F.col("size") > CONTAINER_BYTES))
    apart = F.expr(f"""array_position(transform(sequence(0, greatest(least(length(low), length(high)) div {TURN}, 0)),
        i -> substring(low, i * {TURN} + 1, {TURN}) = substring(high, i * {TURN} + 1, {TURN})), false) - 1""")
    large = scratch.keep(f"large-{level}", large.withColumn("far", apart * TURN)
                         .withColumn("shared", F.expr("substring(low, 1, int(far))")).drop("low", "high", "rows", "size"))
    if large.isEmpty():
        return rows, None
    heads = large.select("box", F.col("far").cast("int").alias("far"), F.col("conv_id").alias("head"))
    return scratch.keep(f"rows-{level}", join_small(rows, heads, "box")), large


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The tree of all starts that the conversations in ``conv_id, path`` have, one row for each node.

    A node is a distinct sequence of first turns; its members are the conversations that begin with it.
    ``conv_id`` is the smallest member and ``depth`` the number of turns (the root's is 0), which together
    name the node; ``parent_conv_id`` and ``depth - 1`` name its parent. ``n_convs`` counts the members, ``n_children``
    and ``n_leaves`` the nodes right below and the childless ones in the subtree. ``saved_tokens`` is the
    UTF-8 bytes of text that the subtree stores once instead of for each member. ``ends_sha256``
    is the SHA-256 of the ids of the members that end at the node, ascending and joined by commas. No conversations
    give no nodes.
    """
    scratch = Scratch(paths.sparkSession, "burst-trie")
    rows = _distinct(scratch, scratch.keep("paths", paths.select("conv_id", "path"))).select(
        F.lit(b"").alias("box"), F.lit(None).cast("binary").alias("above"), F.lit(None).cast("long").alias("up"), F.lit(0).alias("level"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), "path", "conv_id", "n", "ends")
    nothing = {c: F.lit(0).cast("long") for c in ("children", "leaves", "saved")}
    fitting, burst = [], []
    while True:
        rows, large = _burst(scratch, len(burst), rows)
        if large is None:
            fitting.append(rows)
            break
        fitting.append(rows.where("far is null").drop("far", "head"))
        burst.append((large, rows.where("length(path) = far").select("box", "ends")))
        turn, level = F.expr(f"substring(path, far + 1, {TURN})"), len(burst)
        rows = rows.where("length(path) > far").select(
            F.unhex(F.md5(F.concat("box", turn))).alias("box"), F.col("box").alias("above"), F.col("head").alias("up"),
            F.lit(level).alias("level"), (F.col("depth") + F.col("far") / TURN + 1).cast("long").alias("depth"),
            F.conv(F.hex(F.expr("substring(path, far + 13, 4)")), 16, 10).cast("long").alias("bytes"),
            F.expr(f"substring(path, far + {TURN + 1})").alias("path"), "conv_id", "n", "ends")

    boxes = fitting[0]
    for more in fitting[1:]:
        boxes = boxes.unionByName(more)
    nodes = scratch.keep("nodes", _swept(boxes.withColumns(nothing)))
    for level in range(len(burst), 0, -1):
        large, ends = burst[level - 1]
        below = (nodes.where(F.col("level") == level).groupBy(F.col("above").alias("box"))
                 .agg(F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")))
        heads = large.join(below, "box").join(ends, "box", "left").withColumn("path", F.col("shared"))
        nodes = nodes.unionByName(scratch.keep(f"heads-{level}", _swept(heads)))
    return nodes.drop("above", "level").fillna({"ends_sha256": NOBODY})
