"""Resharding that moves as few bytes as possible.

The documents of each old shard are grouped into blocks. How many bytes should
go from which old shard to which new one is a minimum-cost flow: staying costs
nothing, moving costs one per byte, and no new shard may exceed its capacity.
Blocks are then picked to match the flow, and the shards written anew.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.columns import with_plain_names

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16
_BLOCK = ["_old", "_class", "_group"]


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts to send from each source to each sink at least total cost.

    All of ``supply`` is sent, so the capacities must hold it. Amounts are
    sent along cheapest paths, which may take back earlier ones.
    """
    m, n = cost.shape
    flow = np.zeros((m, n), np.int64)
    left, room = supply.astype(np.int64).copy(), capacity.astype(np.int64).copy()
    if left.sum() > room.sum():
        raise ValueError("the capacities cannot hold all data")
    while left.any():
        from_source = np.where(left > 0, 0.0, np.inf)
        to_sink, via, back = np.full(n, np.inf), np.full(n, -1), np.full(m, -1)
        while True:
            paths = from_source[:, None] + cost
            best = paths.argmin(axis=0)
            closer = paths[best, np.arange(n)] < to_sink - 1e-9
            to_sink[closer], via[closer] = paths[best, np.arange(n)][closer], best[closer]
            returns = np.where(flow > 0, to_sink[None, :] - cost, np.inf)
            undo = returns.argmin(axis=1)
            nearer = returns[np.arange(m), undo] < from_source - 1e-9
            if not nearer.any():
                break
            from_source[nearer], back[nearer] = returns[np.arange(m), undo][nearer], undo[nearer]
        end = int(np.where(room > 0, to_sink, np.inf).argmin())
        steps, sink = [], end
        while True:
            source = int(via[sink])
            steps.append((source, sink, 1))
            if back[source] < 0:
                break
            sink = int(back[source])
            steps.append((source, sink, -1))
        amount = min([left[source], room[end], *[flow[i, j] for i, j, sign in steps if sign < 0]])
        for i, j, sign in steps:
            flow[i, j] += sign * amount
        left[source] -= amount
        room[end] -= amount
    return flow


def place_blocks(sizes: dict[tuple, int], capacity: np.ndarray) -> dict[tuple, int]:
    """The new shard of each block ``(old shard, ...)``; old shard i lives on as new shard i.

    Blocks are whole, so the flow is matched up to the smallest ones. Last,
    blocks move from the fullest to the emptiest shard while that evens them out.
    """
    own = defaultdict(list)
    for block in sorted(sizes, key=lambda b: (-sizes[b], b)):
        own[block[0]].append(block)
    old = sorted(own)
    cost = np.array([[0.0 if i == j else 1.0 for j in range(len(capacity))] for i in old]).reshape(len(old), len(capacity))
    flow = cheapest_flow(np.array([sum(sizes[b] for b in own[i]) for i in old], np.int64), capacity, cost)
    placed: dict[tuple, int] = {}
    for row, i in enumerate(old):
        wanted = {j: int(flow[row, j]) for j in np.flatnonzero(flow[row]) if j != i}
        for block in own[i]:
            j = max(wanted, key=wanted.get, default=None)
            if j is not None and 0 < sizes[block] <= wanted[j]:
                wanted[j] -= sizes[block]
                placed[block] = int(j)
            else:
                placed[block] = i if i < len(capacity) else int(np.argmax(flow[row]))
    held = defaultdict(list)
    for block, shard in placed.items():
        held[shard].append(block)
    over = np.array([sum(sizes[b] for b in held[j]) for j in range(len(capacity))]) - capacity
    while True:
        full, empty = int(over.argmax()), int(over.argmin())
        fitting = [b for b in held[full] if 0 < sizes[b] < over[full] - over[empty]]
        if not fitting:
            return placed
        block = min(fitting, key=lambda b: (abs(2 * sizes[b] - over[full] + over[empty]), b))
        held[full].remove(block)
        held[empty].append(block)
        placed[block] = empty
        over[full] -= sizes[block]
        over[empty] += sizes[block]


_ADDED = ["size", "shard", "slot"]


def reshard(
    docs: DataFrame, old_shard: Column, shards: int, folder: str, id_col: str = "doc_id", text_col: str = "text", groups: int = 64, file_bytes: int = 128 << 20
) -> DataFrame:
    """Write ``docs`` into ``shards`` shards of near equal size and return the stored rows.

    A row's size is that of its text in UTF-8 (null: none) and ``ROW_OVERHEAD``.
    Adds ``size``, ``shard`` and ``slot``, the row's number within its shard,
    gapless from 0. ``old_shard`` says where each row lies now, from 0. Blocks
    are told apart by old shard, order of magnitude of the row size and one of
    ``groups`` hash groups, so their number, and with it all that reaches the
    driver, does not grow with the data. Input columns named like the added
    ones are replaced. An empty input gives an empty result.
    """
    own = [c for c in docs.columns if c not in _ADDED or c in (id_col, text_col)]
    placed = docs.select(*[f"`{c}`" for c in own], F.coalesce(old_shard, F.lit(0)).cast("int"))
    plain, names = with_plain_names(placed.toDF(*own, ""))
    return _reshard(plain, names[""], shards, folder, names[id_col], names[text_col], groups, file_bytes, own).toDF(*own, *_ADDED)


def _reshard(
    docs: DataFrame, old_col: str, shards: int, folder: str, id_col: str, text_col: str, groups: int, file_bytes: int, stored_names: list[str]
) -> DataFrame:
    spark, columns = docs.sparkSession, [c for c in docs.columns if c != old_col]
    size = F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("bigint") + ROW_OVERHEAD
    blocks = docs.select(
        *columns,
        size.alias("size"),
        F.col(old_col).alias("_old"),
        F.log2(size.cast("double")).cast("int").alias("_class"),
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), F.lit(groups)).cast("int").alias("_group"),
    )
    sizes = {(r["_old"], r["_class"], r["_group"]): r["n"] for r in blocks.groupBy(*_BLOCK).agg(F.sum("size").alias("n")).collect()}
    total = sum(sizes.values())
    capacity = np.full(shards, total // shards, np.int64)
    capacity[: total % shards] += 1
    placed = place_blocks(sizes, capacity)
    places = spark.createDataFrame([(*block, shard) for block, shard in placed.items()], "_old int, _class int, _group int, shard int")
    pieces = max(1, -(-total // (shards * file_bytes)))
    # Each piece of a shard goes to a task of its own, so that tasks are as even as the shards.
    piece = F.col("shard") * pieces + F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.lit(1)), F.lit(pieces))
    target = blocks.join(F.broadcast(places), _BLOCK).drop(*_BLOCK).withColumn("_piece", piece.cast("int"))
    target.repartitionById(shards * pieces, "_piece").drop("_piece").toDF(*stored_names, *_ADDED[:2]).write.partitionBy("shard").parquet(folder)

    stored = spark.read.schema(target.drop("_piece").toDF(*stored_names, *_ADDED[:2]).schema).parquet(folder)
    numbered = stored.select("*", F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    rows = numbered.toDF(*columns, *_ADDED[:2], "_file", "_row")
    before = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("_n"))
    starts = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return rows.join(starts, "_file").select(*columns, "size", "shard", (F.col("_start") + F.col("_row")).alias("slot"))
