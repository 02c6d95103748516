"""A prefix trie over conversations, built as a burst trie.

1. Every prefix of a conversation gets a key, a digest chained over its turns. Conversations with
   equal turns collapse to one sequence with a count, however many there are.
2. A container holds the sequences that share a prefix. One that is too large bursts: its prefix
   becomes a node of the trie's head, and its sequences move to containers named by their next turn.
   Only the counts of large containers are shuffled, several levels at a time.
3. The remaining containers fit a task. Each is sorted and swept once, which gives its nodes with
   their members, leaves and savings.
4. The nodes of the head add up what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import materialize
from tidepool.session import ship_package

# Turns that a container of several sequences holds at most.
CONTAINER_TURNS = 1 << 17
# Decimal ids that are hashed as one piece of text.
IDS_PER_PIECE = 1 << 16
NO_MEMBERS = hashlib.sha256().hexdigest()
KEYED = "conv_id long, ending binary, keys array<binary>, sizes array<long>"
PIECES = "ending binary, first long, members long, ids binary, keys array<binary>, sizes array<long>"
SEQUENCES = "ending binary, first long, members long, ends string, keys array<binary>, sizes array<long>"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation from one per turn: ``conv_id`` and ``path``, each turn's digest and length.

    Turns are ordered by ``turn``, null first, then by digest. A null role or text is empty. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(" "), role, text))).alias("id"), F.length(text).cast("long").alias("size"))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(F.sort_array(F.collect_list(turn)), lambda x: F.struct(x.id.alias("id"), x.size.alias("size"))).alias("path")))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the turns' digests to prefix keys."""
    for batch in batches:
        rows = []
        for conv_id, path in zip(*(column.to_pylist() for column in batch.columns)):
            key, keys = b"", []
            for turn in path or ():
                key = hashlib.md5(key + turn["id"]).digest()
                keys.append(key)
            rows.append((conv_id, key, keys, [turn["size"] for turn in path or ()]))
        yield _batch(rows, KEYED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of equal conversations, which stand in order, to pieces of text."""
    ending, ids, first = None, [], None
    for batch in batches:
        found = []
        for conv_id, end, keys, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and (end != ending or len(ids) == IDS_PER_PIECE):
                found.append((ending, int(ids[0]), len(ids), ",".join(ids).encode(), *first))
                ids = []
            if not ids:
                ending, first = end, (keys, sizes)
            ids.append(str(conv_id))
        yield _batch(found, PIECES)
    if ids:
        yield _batch([(ending, int(ids[0]), len(ids), ",".join(ids).encode(), *first)], PIECES)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces of each sequence one after another."""
    held = None
    done = lambda: (*held[:3], held[3].hexdigest(), *held[4:])
    for batch in batches:
        found = []
        for end, first, members, ids, keys, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held[0] == end:
                held[2] += members
                held[3].update(b"," + ids)
            else:
                if held:
                    found.append(done())
                held = [end, first, members, hashlib.sha256(ids), keys, sizes]
        yield _batch(found, SEQUENCES)
    if held:
        yield _batch([done()], SEQUENCES)


def distinct_sequences(paths: DataFrame) -> DataFrame:
    """Each different sequence of turns with its conversations: the smallest, how many, and a digest of all ids.

    The ids of one sequence are spread over many tasks and joined there to pieces; the task that hashes
    them reads only these.
    """
    keyed = paths.select("conv_id", "path").mapInArrow(_keyed, KEYED)
    pieces = keyed.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id").mapInArrow(_pieces, PIECES)
    return materialize(pieces.repartition("ending").sortWithinPartitions("ending", "first").mapInArrow(_sequences, SEQUENCES), "turn-sequences")


def burst(sequences: DataFrame, container_turns: int) -> DataFrame:
    """The sequences with ``heads``: how many of their first prefixes (the empty one included) are nodes of the head."""
    found, begin, levels = None, 1, 4
    deep = sequences.select("ending", "keys")
    while True:
        steps = deep.select("ending", F.size("keys").alias("n"), F.posexplode(F.slice("keys", begin, levels)).alias("at", "key"))
        large = (steps.groupBy("key").agg(F.count("*").alias("sequences"), F.sum(F.col("n") - F.col("at") - begin + 1).alias("turns"))
                 .where((F.col("sequences") > 1) & (F.col("turns") > container_turns)).select("key"))
        moved = materialize(steps.join(large, "key").groupBy("ending").agg((F.max("at") + begin + 1).alias("heads")), "burst-sequences")
        found = found.unionAll(moved) if found else moved
        begin += levels
        further = moved.where(F.col("heads") == begin)
        if further.isEmpty():
            break
        deep, levels = deep.join(further, "ending", "left_semi"), 2 * levels
    heads = found.groupBy("ending").agg(F.max("heads").alias("heads"))
    return materialize(sequences.join(heads, "ending", "left").withColumn("heads", F.coalesce("heads", F.lit(1))), "placed-sequences")


SWEPT = NODE + ", above array<binary>"


def swept(rows: list[tuple]) -> list[tuple]:
    """The nodes of one container from its sorted sequences (``keys, sizes, heads, first, members, ends``).

    The container's top comes first. It has no parent yet, but names the prefixes above it.
    """
    depth, parent, size, least, members, ends, children = [], [], [], [], [], [], []
    path: list[int] = []  # nodes of the sequence before
    before: list[bytes] = []
    heads = rows[0][2]
    for keys, sizes, _, first, n, digest in rows:
        shared = 0
        while shared < min(len(path), len(keys) - heads + 1) and before[heads - 1 + shared] == keys[heads - 1 + shared]:
            shared += 1
        del path[shared:]
        for at in range(heads - 1 + shared, len(keys)):
            parent.append(path[-1] if path else -1)
            path.append(len(depth))
            depth.append(at + 1)
            size.append(sizes[at])
            least.append(first)
            members.append(0)
            children.append(0)
            ends.append(NO_MEMBERS)
        members[path[-1]], ends[path[-1]], before = n, digest, keys
        least[path[-1]] = min(least[path[-1]], first)
    leaves, saved = [0] * len(depth), [0] * len(depth)
    # Children stand behind their parents, so a walk backwards adds up whole subtrees.
    for i in range(len(depth) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += (members[i] - 1) * size[i]
        if (up := parent[i]) >= 0:
            members[up] += members[i]
            least[up] = min(least[up], least[i])
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    above = [b"", *rows[0][0][:heads - 1]]
    return [(least[i], depth[i], least[parent[i]] if i else None, members[i], children[i], leaves[i], saved[i], ends[i], None if i else above)
            for i in range(len(depth))]


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    container, held = None, []
    for batch in batches:
        found = []
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and key != container:
                found += swept(held)
                held = []
            container = key
            held.append(row)
        yield _batch(found, SWEPT)
    if held:
        yield _batch(swept(held), SWEPT)


def head_nodes(sequences: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of the head with their ``key`` and that of their parent (``up``)."""
    keys = F.concat(F.array(F.lit(b"")), "keys")
    steps = sequences.select("first", "members", "ends", keys.alias("keys"), F.concat(F.array(F.lit(0).cast("long")), "sizes").alias("sizes"),
                             F.explode(F.sequence(F.lit(1), F.least("heads", F.size("keys") + 1))).alias("at"))
    edges = steps.groupBy(F.element_at("keys", F.col("at")).alias("key"), F.try_element_at("keys", F.col("at") + 1).alias("next")).agg(
        F.sum("members").alias("members"), F.min("first").alias("first"), F.max("at").alias("at"), F.max(F.element_at("sizes", F.col("at"))).alias("size"),
        F.max(F.when(F.col("at") == F.size("keys"), F.col("ends"))).alias("ends"), F.max(F.slice("keys", F.lit(1), F.col("at"))).alias("above"))
    nodes = edges.groupBy("key").agg(
        F.min("first").alias("conv_id"), (F.max("at") - 1).cast("long").alias("depth"), F.sum("members").alias("n_convs"), F.count("next").alias("n_children"),
        F.max("size").alias("size"), F.coalesce(F.max("ends"), F.lit(NO_MEMBERS)).alias("ends_sha256"), F.max("above").alias("above"))
    nodes = materialize(nodes, "head-nodes")
    # A head node without a container below it is a leaf: the root of conversations without turns.
    own = nodes.select("above", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    below = (tops.select("above", "n_leaves", "saved_tokens").unionAll(own).select(F.explode("above").alias("key"), "n_leaves", "saved_tokens")
             .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    return nodes.join(below, "key").withColumn("up", F.try_element_at("above", F.lit(-2)))


def conversation_trie(paths: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the prefix trie over conversations (``conv_id, path`` as :func:`conversation_paths` gives them).

    A node of depth d is a different sequence of first d turns; the root has none. Returns, per node,
    ``conv_id`` (its smallest member, of the conversations that start with it), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree),
    ``saved_tokens`` (characters of text that its subtree holds once instead of once per member) and
    ``ends_sha256`` (digest of the comma-joined ids of the conversations that end at it).

    A null or empty path is a member of the root alone. Of rows with equal ``conv_id``, each counts as
    a member. An empty table has no nodes. A conversation's keys are held in one row, 24 bytes a turn.
    """
    ship_package(paths.sparkSession)
    sequences = burst(distinct_sequences(paths), container_turns)
    container: Column = F.expr("keys[heads - 1]")
    nodes = materialize(
        sequences.where("heads <= size(keys)").select(container.alias("container"), "keys", "sizes", "heads", "first", "members", "ends")
        .repartition("container").sortWithinPartitions("container", "keys").mapInArrow(_swept, SWEPT), "container-nodes")
    tops = nodes.where("above is not null")
    head = materialize(head_nodes(sequences, tops), "trie-head")
    parents = head.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    columns = [field.split(" ")[0] for field in NODE.split(", ")]
    open_ends = (tops.withColumn("up", F.element_at("above", -1)).drop("parent_conv_id")
                 .unionByName(head.drop("key", "size")))
    return open_ends.join(parents, "up", "left").select(columns).unionAll(nodes.where("above is null").select(columns))
