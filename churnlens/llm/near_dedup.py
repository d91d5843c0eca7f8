"""Near duplicates by consistent weighted sampling.

A text is the weighted set of its five-word shingles. The weight of a shingle
is how often it occurs times the mean inverse document frequency of its words.
(The frequency of the shingle itself would mark the shared text of a large
group of copies as common, and so hide the group.) Improved consistent
weighted sampling draws shingles such that two texts draw the same one with
the probability of their weighted Jaccard similarity. Texts that agree in a
whole band of draws are candidates, and candidates are compared in full.

Candidates are first gathered into groups that no candidate pair leaves, so
each text is sent to its group once. Large groups are cut into blocks, and
every pair of blocks is a task of bounded size. A task returns just enough
links to connect what belongs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import broadcast_if_small, stored, with_plain_names
from churnlens.llm.components import connected_components
from churnlens.llm.text_hashing import Texts, mix, shingles, whole_texts, words
from churnlens.session import work_path

SHINGLE = 5
#: With these, a pair at the threshold of 0.8 is missed once in a thousand, and one at 0.3 is compared once in ten.
BANDS, ROWS = 13, 4
#: Pairs that agree in fewer draws are not compared in full; at the threshold, this passes over one in a thousand.
LEAST_DRAWS = 33
#: Texts in a block of a large group, and about as many in a task of small groups.
BLOCK = 500
#: Document frequencies are counted for hashed words, so their table has the same size for any corpus.
WORD_BITS = 18


def word_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The inverse document frequency of every hashed word over all texts, scaled to lie between 1 and 2."""

    def count(batches):
        total, n = np.zeros(2**WORD_BITS, np.int64), 0
        for batch in batches:
            for texts in whole_texts(batch.column(0), lower=True):
                own = words(texts)
                row = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(own.offsets))
                pairs = np.sort(row << WORD_BITS | (own.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
                first = np.ones(len(pairs), bool)
                first[1:] = pairs[1:] != pairs[:-1]
                total += np.bincount(pairs[first] & (2**WORD_BITS - 1), minlength=2**WORD_BITS)
                n += len(texts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(total[used], n))], names=["word", "n"]
        )

    counts = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    every = max(int(found.loc[found["word"] == -1, "n"].sum()), 1)
    seen = np.zeros(2**WORD_BITS)
    found = found[found["word"] >= 0]
    seen[found["word"].to_numpy()] = found["n"].to_numpy()
    return (1 + np.log((1 + every) / (1 + seen)) / np.log(1 + every)).astype(np.float32)


def weighted_shingles(texts: Texts, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, weights, and where each text's begin.

    A text of one to four words is one shingle. A text without words is one
    shingle of its bytes, so it only resembles exact copies.
    """
    own = words(texts)
    rare = rarity[(own.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
    sums = np.concatenate([[0.0], np.cumsum(rare, dtype=np.float64)])
    every = shingles(own.hashes, SHINGLE)
    hashes, weights = [], []
    for i, (a, b) in enumerate(zip(own.offsets[:-1], own.offsets[1:])):
        if b - a >= SHINGLE:
            part = every[a : b - SHINGLE + 1]
            order = np.argsort(part)
            ordered = part[order]
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            at = order[first] + a
            times = np.diff(np.append(first, len(part)))
            hashes.append(ordered[first])
            weights.append(times * (sums[at + SHINGLE] - sums[at]) / SHINGLE)
        else:
            whole = own.hashes[a:b] if b > a else texts.data[texts.offsets[i] : texts.offsets[i + 1]].astype(np.uint64)
            hashes.append(shingles(np.append(whole, np.uint64(b - a)), len(whole) + 1))
            weights.append(np.ones(1))
    sizes = np.array([len(h) for h in hashes])
    return np.concatenate(hashes), np.concatenate(weights), np.concatenate([[0], np.cumsum(sizes)])


def _uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """Numbers between 0 and 1 from 21 of the 64 bits."""
    return ((bits >> np.uint64(shift) & np.uint64(2**21 - 1)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-21)


def draw_samples(hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every text a row of ``BANDS`` band hashes, and a row with one byte of each draw.

    For each draw, every shingle gets two gamma-distributed numbers and a
    shift from its own hash. They place its weight on a grid of its own and
    give it a rank, and the lowest rank in a text is drawn.
    """
    logs, starts = np.log(weights).astype(np.float32), offsets[:-1]
    rows = np.repeat(np.arange(len(starts)), np.diff(offsets))
    bands = np.zeros((len(starts), BANDS), np.uint64)
    draws = np.zeros((len(starts), BANDS * ROWS), np.uint8)
    for draw in range(BANDS * ROWS):
        one = mix(hashes + np.uint64((2 * draw + 1) * 0x9E3779B97F4A7C15 % 2**64))
        two = mix(one + np.uint64(1))
        step = -np.log(_uniform(one, 0) * _uniform(one, 21))
        rank = np.log(-np.log(_uniform(two, 0) * _uniform(two, 21)))
        shift = _uniform(one, 42)
        level = np.floor(logs / step + shift)
        rank -= step * (level - shift + 1)
        lowest = np.minimum.reduceat(rank, starts)
        at = np.flatnonzero(rank == lowest[rows])
        drawn = np.zeros(len(starts), np.uint64)
        drawn[rows[at]] = mix(hashes[at] + level[at].astype(np.int64).view(np.uint64))
        bands[:, draw // ROWS] = mix(bands[:, draw // ROWS] * np.uint64(3) + drawn)
        draws[:, draw] = drawn >> np.uint64(56)
    return bands, draws


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over total weight of two weighted sets with sorted hashes."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    same = b[0][at] == a[0]
    shared = np.minimum(a[1][same], b[1][at[same]]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _text_sets(column: pa.Array, rarity: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    found = []
    for texts in whole_texts(column, lower=True):
        hashes, weights, offsets = weighted_shingles(texts, rarity)
        found += [(hashes[a:b], weights[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return found


def _sketches(docs: DataFrame, rarity) -> DataFrame:
    """``key``, ``bands`` and ``draws`` of every distinct text."""

    def run(batches):
        for batch in batches:
            for texts in whole_texts(batch.column(1), lower=True):
                bands, draws = draw_samples(*weighted_shingles(texts, rarity.value))
                offsets = pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
                        pa.array([d.tobytes() for d in draws], pa.binary()),
                    ],
                    names=["key", "bands", "draws"],
                )

    rows = docs.select("key", "text").mapInArrow(run, "key string, bands array<bigint>, draws binary")
    return rows.groupBy("key").agg(F.first("bands").alias("bands"), F.first("draws").alias("draws"))


def _links(members: DataFrame, rarity, threshold: float) -> DataFrame:
    """Links between texts of the same group that connect all that are similar."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("group")
        groups = np.unique(table.column("group").to_numpy(), return_index=True)[1]
        keys, found = table.column("key").to_pylist(), []
        sets = _text_sets(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()), rarity.value)
        draws = np.frombuffer(b"".join(table.column("draws").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
        side = table.column("side").to_numpy()
        for start, stop in zip(groups, [*groups[1:], table.num_rows]):
            found += _connect(sets[start:stop], draws[start:stop], side[start:stop], threshold, start)
        return pa.table({"a": pa.array([keys[i] for i, _ in found], pa.string()), "b": pa.array([keys[j] for _, j in found], pa.string())})

    return members.groupBy("task", "first", "second").applyInArrow(run, "a string, b string")


def _connect(sets: list, draws: np.ndarray, side: np.ndarray, threshold: float, start: int) -> list[tuple[int, int]]:
    """Similar pairs, the likeliest first, leaving out those already connected.

    With two blocks at hand (sides 0 and 1) only pairs across them count.
    """
    n, parent, found = len(sets), list(range(len(sets))), []
    agree = np.zeros((n, n), np.uint8)
    for column in draws.T:
        agree += column[:, None] == column[None, :]
    across = side[:, None] != side[None, :] if side.any() else True
    left, right = np.nonzero(np.triu((agree >= LEAST_DRAWS) & across, 1))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for k in np.argsort(-agree[left, right].astype(np.int16), kind="stable"):
        i, j = int(left[k]), int(right[k])
        a, b = root(i), root(j)
        if a != b and weighted_jaccard(sets[i], sets[j]) >= threshold:
            parent[a] = b
            found.append((start + i, start + j))
    return found


_ADDED = ["text_key", "class_id", "class_size", "class_key"]


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Every row's ``text_key`` and class of near duplicates, with the columns of ``docs``.

    Adds ``class_id`` (the smallest id in the class), ``class_size`` (rows) and
    ``class_key`` (the text that stands for the class: that of the smallest
    id). A class holds all texts that are linked by a chain of pairs with a
    weighted Jaccard similarity of ``threshold`` or more. Identical texts share
    a class; null counts as empty. ``class_id`` is null only if all ids of the
    class are. Input columns named like an added one are replaced.
    """
    own = [c for c in docs.columns if c not in _ADDED or c in (id_col, text_col)]
    plain, names = with_plain_names(docs.select(*[f"`{c}`" for c in own]))
    return _near_copies(plain, names[id_col], names[text_col], threshold).toDF(*own, *_ADDED)


def _near_copies(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "near_copies", fresh=True)
    columns, text = docs.columns, F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(*columns, F.md5(text.cast("binary")).alias("text_key"))
    texts = docs.select(F.md5(text.cast("binary")).alias("key"), text.alias("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(texts))

    _sketches(texts, rarity).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    buckets = sketches.select("key", F.posexplode("bands").alias("band", "value"))
    leaders = buckets.groupBy("band", "value").agg(F.min("key").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(buckets.join(leaders, ["band", "value"]).select("key", "leader"), "key", "leader")

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    tasks = max(1, groups.count() // BLOCK)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = groups.join(sizes, "component").join(sketches.select(F.col("key").alias("node"), "draws"), "node").select(
        F.col("node").alias("key"),
        "draws",
        F.xxhash64("component").alias("group"),
        F.when(blocks > 1, F.xxhash64("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("task"),
        blocks.alias("blocks"),
        F.pmod(F.xxhash64("key"), blocks).cast("int").alias("block"),
    )
    # Only texts that have a candidate move, unless there are very many of them.
    candidates = broadcast_if_small(groups.select(F.col("node").alias("key")))
    own_text = texts.join(candidates, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    members = placed.join(own_text, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "text", "draws", "group", "task",
        F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
    )
    _links(members, rarity, threshold).write.parquet(f"{folder}/links")
    classes = broadcast_if_small(connected_components(spark.read.parquet(f"{folder}/links")).withColumnRenamed("node", "text_key"))

    identity, class_of = F.col(id_col), F.coalesce("component", "text_key")
    member = keyed.select(identity.alias("_id"), "text_key").join(classes, "text_key", "left")
    summary = member.groupBy(class_of.alias("_class")).agg(
        F.min("_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"), F.min_by("text_key", F.struct(F.col("_id").isNull(), "_id", "text_key")).alias("class_key")
    )
    shared = broadcast_if_small(stored(summary.where("class_size > 1"), f"{folder}/classes"))
    joined = keyed.join(classes, "text_key", "left").withColumn("_class", class_of).join(shared, "_class", "left")
    return joined.select(
        *columns,
        "text_key",
        F.when(F.col("class_size").isNull(), identity).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("bigint")).alias("class_size"),
        F.coalesce("class_key", "text_key").alias("class_key"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row of each class of near duplicates, with the columns of ``docs``."""
    plain, names = with_plain_names(docs)
    found = _near_copies(plain, names[id_col], names[text_col], threshold)
    alone = found.where("class_size = 1")
    chosen = found.where("class_size > 1 AND text_key = class_key").dropDuplicates(["text_key"])
    return alone.unionByName(chosen).select(*plain.columns).toDF(*docs.columns)
