"""Removal of long passages that occur earlier in the corpus.

A byte goes if it lies in a stretch of 100 bytes that also starts earlier, in
a document with a smaller id or further up in the same one. Such stretches are
found with suffix arrays: of the suffixes that share their first 100 bytes,
all but the one at the smallest position have an earlier match.

One suffix array over the whole corpus would not fit anywhere, so stretches
are first dealt out by content. Each is keyed by the smallest hash among the
20-byte strings in it; equal stretches have equal keys. Neighbours mostly share
their key and travel together as one slice of text. Only slices whose key
occurs more than once are sent, and of equal slices in one batch only the first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.text_hashing import Texts, running_sum, span_hashes, whole_texts, window_hashes

WIDTH = 100
KEY_BYTES = 20
KEYS_IN = WIDTH - KEY_BYTES + 1
#: Bytes of slices in one suffix array.
BLOCK_BYTES = 2_000_000
_SLICE = "group bigint, id bigint, key binary, start int, windows int, slice binary"


@dataclass
class Slices:
    """Runs of stretches with the same key: text number, first start, number of stretches, key.

    A run can repeat itself, as a drawn-out "ha ha ha" does. It then holds the
    string behind its key more than once, which the last two arrays tell.
    """

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    texts_again: np.ndarray
    keys_again: np.ndarray


def _over_windows(values: np.ndarray, span: int, lowest: np.ufunc) -> np.ndarray:
    """The lowest (or highest) of every ``span`` values in a row."""
    size = 1
    while 2 * size <= span:
        values = lowest(values[:-size], values[size:])
        size *= 2
    return lowest(values[: len(values) - span + size], values[span - size :])


def keyed_slices(texts: Texts) -> Slices:
    """All stretches of the texts, in runs of equal key."""
    counts = np.maximum(np.diff(texts.offsets) - WIDTH + 1, 0)
    if not counts.any():
        none = np.zeros(0, np.int64)
        return Slices(none, none, none, none, none, none)
    hashes = window_hashes(texts.data, KEY_BYTES)
    low = _over_windows(hashes, KEYS_IN, np.minimum)
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    key = low[start + texts.offsets[owner]].view(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]))

    padded = np.concatenate([np.zeros(KEYS_IN - 1, np.uint64), low, np.zeros(KEYS_IN - 1, np.uint64)])
    used = np.flatnonzero(hashes == _over_windows(padded, KEYS_IN, np.maximum))
    again = used[1:][(hashes[used[1:]] == hashes[used[:-1]]) & (np.diff(used) <= KEYS_IN)]
    within = np.searchsorted(texts.offsets, again, "right") - 1
    return Slices(owner[first], start[first], np.diff(np.append(first, len(key))), key[first], within, hashes[again].view(np.int64))


def _rank(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.uint64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks


def has_earlier_match(data: np.ndarray, starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which starts share their next 100 bytes with a start at a smaller position.

    Suffixes are ranked by their first 8 bytes, then 16, 32 and 64, and last
    by two overlapping 64s. With ties in order of position, the smallest
    position with a long enough match leads each run of equal ranks.
    """
    wide = np.zeros(len(data) + 8, np.uint64)
    wide[: len(data)] = data
    rank = np.zeros(len(data), np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | wide[i : i + len(data)]
    rank = _rank(rank)
    for size in (8, 16, 32):
        ahead = np.zeros_like(rank)
        ahead[:-size] = rank[size:]
        rank = _rank(rank << np.uint64(32) | ahead)
    full = rank[starts] << np.uint64(32) | rank[starts + WIDTH - 64]
    order = np.argsort(positions, kind="stable")
    order = order[np.argsort(full[order], kind="stable")]
    lead = np.flatnonzero(np.concatenate([[True], full[order[1:]] != full[order[:-1]]]))
    smallest = np.repeat(positions[order[lead]], np.diff(np.append(lead, len(order))))
    found = np.zeros(len(starts), bool)
    found[order] = positions[order] > smallest  # a row that was delivered twice is no earlier match of itself
    return found


def _order(table: pa.Table) -> np.ndarray:
    """The rank of each row's document by id, then by the 16 bytes of its text's hash."""
    if not table.num_rows:
        return np.zeros(0, np.int64)
    keys = np.frombuffer(b"".join(table.column("key").to_pylist()), ">u8").reshape(-1, 2).astype(np.uint64)
    return np.unique(np.rec.fromarrays([table.column("id").to_numpy(), keys[:, 0], keys[:, 1]]), return_inverse=True)[1]


def _cut_slices(batches):
    """The slices of each first text whose key is among the repeated ones that came with it."""
    for batch in _first_texts(batches):
        wanted = np.unique(batch.column(3).flatten().to_numpy(zero_copy_only=False))
        ranks = _order(pa.Table.from_batches([batch]))
        for texts in whole_texts(batch.column(2)):
            found = keyed_slices(texts)
            chosen = np.flatnonzero(np.isin(found.keys, wanted))
            if not len(chosen):
                continue
            owner, start, windows = found.texts[chosen], found.starts[chosen], found.windows[chosen]
            begin = start + texts.offsets[owner]
            end = begin + windows + WIDTH - 1
            content = span_hashes(running_sum(texts.data), begin, end)
            order = np.lexsort((start, ranks[texts.first + owner], content))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (
                (ranks[texts.first + owner[order[1:]]] != ranks[texts.first + owner[order[:-1]]]) | (start[order[1:]] != start[order[:-1]])
            )
            data = texts.data.tobytes()
            rows = pa.array(owner + texts.first)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.keys[chosen]),
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(start, pa.int32()),
                    pa.array(windows, pa.int32()),
                    pa.array([None if x else data[a:b] for a, b, x in zip(begin, end, again)], pa.binary()),
                ],
                names=["group", "id", "key", "start", "windows", "slice"],
            )


def _match_slices(batches):
    """Removed byte ranges of the slices, which come sorted by group and position.

    A group may be longer than a block. Slices that held the first occurrence
    of some stretch then stay for the next block; their copies don't.
    """
    waiting, held, old = [], 0, 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        known = table.filter(pc.is_null(table.column("slice")))
        if known.num_rows:
            yield _ranges(known, known.column("start").to_numpy(), known.column("start").to_numpy() + known.column("windows").to_numpy())
        table = table.filter(pc.is_valid(table.column("slice")))
        for at in range(0, table.num_rows, 5000):
            part = table.slice(at, 5000)
            waiting.append(part)
            held += pc.sum(pc.binary_length(part.column("slice"))).as_py()
            if held >= BLOCK_BYTES + 2 * old:
                block = pa.concat_tables(waiting)
                found, kept = _match_block(block)
                yield found
                waiting = [kept]
                held = old = pc.sum(pc.binary_length(kept.column("slice"))).as_py() or 0
    if waiting:
        yield _match_block(pa.concat_tables(waiting))[0]


def _match_block(block: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    block = block.combine_chunks()
    windows, first = block.column("windows").to_numpy().astype(np.int64), block.column("start").to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(block.column("slice").to_pylist()), np.uint8)
    offsets = np.concatenate([[0], np.cumsum(windows + WIDTH - 1)])
    owner = np.repeat(np.arange(len(windows)), windows)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    position = (_order(block)[owner].astype(np.int64) << 32) + first[owner] + inner
    matched = has_earlier_match(data, offsets[owner] + inner, position) if len(owner) else np.zeros(0, bool)
    edge = np.diff(np.concatenate([[False], matched, [False]]).astype(np.int8))
    border = np.zeros(len(matched) + 1, bool)
    border[np.cumsum(windows)[:-1]] = True
    inside = np.concatenate([[False], matched]) & np.concatenate([matched, [False]]) & border
    begin, stop = np.flatnonzero((edge == 1) | inside), np.flatnonzero((edge == -1) | inside) - 1
    rows = owner[begin]
    ranges = _ranges(block.take(pa.array(rows)), first[rows] + inner[begin], first[rows] + inner[stop] + 1)
    groups = block.column("group").to_numpy()
    new = np.bincount(owner[~matched], minlength=len(windows)) > 0
    return ranges, block.filter(pa.array(new & (groups == groups[-1])))


def _ranges(rows: pa.Table, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    keys = rows.column("key").combine_chunks() if rows.num_rows else pa.array([], pa.binary())
    return pa.RecordBatch.from_arrays([keys, pa.array(start, pa.int32()), pa.array(stop + WIDTH - 1, pa.int32())], names=["key", "start", "stop"])


def _first_texts(batches):
    """Without later copies. (Filtered here, so that all steps read the same shuffled texts.)"""
    return (batch.filter(batch.column(batch.num_columns - 1)) for batch in batches)


def _all_keys(batches):
    for batch in _first_texts(batches):
        for texts in whole_texts(batch.column(1)):
            found = keyed_slices(texts)
            rows = np.concatenate([found.texts, found.texts_again]) + texts.first
            keys = np.concatenate([found.keys, found.keys_again])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(keys)], names=["key", "group"])


def _remove(batches):
    """Texts without the given ranges, which may overlap."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column(batch.num_columns - 2).cast(pa.binary()).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            parts, end, n, gone = [], 0, 0, 0
            for r in sorted(ranges or [], key=lambda r: r["start"]):
                if r["start"] > end or n == 0:
                    parts.append(text[end : r["start"]])
                    n += 1
                    gone += r["stop"] - r["start"]
                elif r["stop"] > end:
                    gone += r["stop"] - end
                end = max(end, r["stop"])
            parts.append(text[end:])
            kept.append(b"".join(parts))
            removed.append(gone)
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=[*batch.schema.names[:-2], "kept_bytes", "n_removed", "n_spans"],
        )


def cut_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``kept_bytes``, ``n_removed`` and ``n_spans``.

    Texts are judged as UTF-8 bytes and as they came in, not as what is left of
    others. What is kept need not be valid UTF-8. Null counts as empty; null
    ids come before all others; documents that share an id are ordered by
    their text's hash, and rows equal in both are one document.

    An exact copy of an earlier text loses everything (if it has 100 bytes),
    so only the first text of each kind takes part in the search.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("key"))
    order = F.coalesce(F.col("doc"), F.lit(-(2**63)))
    firsts = rows.groupBy("key").agg(F.min(order).alias("id"))
    dealt = rows.repartition("key").join(firsts, "key").withColumn("first", order == F.col("id"))

    groups = dealt.select("key", "text", "first").mapInArrow(_all_keys, "key binary, group bigint")
    repeated = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    wanted = groups.join(repeated, "group").groupBy("key").agg(F.collect_set("group").alias("groups"))
    slices = dealt.join(wanted, "key").select("id", "key", "text", "groups", "first").mapInArrow(_cut_slices, _SLICE)
    ordered = slices.repartition("group").sortWithinPartitions("group", "id", "key", "start")
    ranges = ordered.mapInArrow(_match_slices, "key binary, start int, stop int")
    of_text = ranges.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    size = F.octet_length("text")
    whole = F.array(F.struct(F.lit(0).alias("start"), size.alias("stop")))
    copy = ~F.col("first") & (size >= WIDTH)
    found = dealt.join(of_text, "key", "left").select(
        F.col("doc").alias(id_col), size.cast("bigint").alias("n_bytes"), "text", F.when(copy, whole).when(F.col("first"), F.col("ranges")).alias("ranges")
    )
    return found.mapInArrow(_remove, f"`{id_col}` bigint, n_bytes bigint, kept_bytes binary, n_removed bigint, n_spans bigint")
