"""Benchmark questions in a corpus, also with other numbers, names and units.

Questions and documents are compared in windows of eight words, joined by hash,
in two ways. Literal windows find what was copied word for word, and shorter
questions as a whole. For template windows, numbers, names and units become
typed placeholders and all other words stay. They find questions that were only
given other values; the names in them must then correspond one to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import broadcast_if_small, stored, with_plain_names
from churnlens.llm.text_hashing import Texts, mix, running_sum, shingles, span_hashes, whole_texts, words
from churnlens.session import work_path

WINDOW = 8
#: Windows of a benchmark up to this number (8 bytes each) are sent to all tasks, which then emit only windows that match.
SHARED_WINDOWS = 4_000_000
#: A question with other values is told from common phrasing only by most of its windows.
LARGE_SHARE = 0.8
UNITS = (
    "mm cm m km inch inches ft foot feet yard yards mile miles mg g kg gram grams ton tons lb lbs pound pounds oz ounce ounces "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks "
    "month months year years percent dollar dollars cent cents euro euros usd eur degree degrees mph kmh watt watts volt volts"
).split()

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DIGIT = np.isin(np.arange(256), range(48, 58))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STOP = np.isin(np.arange(256), list(b".!?:;\n\"'()[]|-*"))


def _word_hashes(texts: list[str]) -> np.ndarray:
    return np.concatenate([words(t).hashes for t in whole_texts(pa.array(texts))])


_UNIT_HASHES = np.sort(_word_hashes(UNITS))
_NUMBER, _NAME, _UNIT = mix(np.array([1, 2, 3], np.uint64))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, values), max(len(ordered) - 1, 0))
    return ordered[at] == values if len(ordered) else np.zeros(len(values), bool)


@dataclass
class Windows:
    """Windows of a run of texts.

    ``at`` numbers the windows of a kind in their text. ``lines`` is the place
    of the last word, counting a name of several words once, so that it moves
    alike in copies with longer names. ``sizes`` is the length of literal
    windows and 0 for templates, whose placeholders' words are in ``values``.
    """

    texts: np.ndarray
    at: np.ndarray
    lines: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    slots: np.ndarray

    def values(self, chosen: np.ndarray) -> list[np.ndarray]:
        """The hashes of the words behind the placeholders of the chosen windows, odd for names only."""
        none = np.zeros(0, np.int64)
        found = zip(self.starts[chosen], self.sizes[chosen])
        return [none if size else self.words[i : i + WINDOW][self.slots[i : i + WINDOW]].view(np.int64) for i, size in found]


def _joined(follows: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and hashes of words after joining those that follow on the one before."""
    first = np.flatnonzero(~follows)
    last = np.append(first[1:], len(follows)) - 1
    hashes, several = hashes[first], last > first
    hashes[several] = span_hashes(sums, starts[first[several]], ends[last[several]])
    return first, starts[first], ends[last], hashes


def text_windows(texts: Texts, sizes: list[int] | None = None) -> Windows:
    """The literal windows of the given sizes and the template windows of the texts.

    Without ``sizes``, the texts are questions: those shorter than a window are
    one literal window as a whole, and those that are mostly placeholders have
    no templates.

    Numbers are words with a digit, and decimals count as one. Names are
    capitalised words inside a sentence. Units stand right after a number.
    Template windows with fewer than half their words left as they are say too
    little and are left out.
    """
    data = _LOWER[texts.data]
    accented = np.flatnonzero((texts.data[:-1] == 0xC3) & (texts.data[1:] >= 0x80) & (texts.data[1:] <= 0x9E)) + 1
    data[accented] += 32
    own = words(Texts(texts.first, data, texts.offsets))
    if not len(own.hashes):
        none = np.zeros(0, np.int64)
        return Windows(none, none, none, none.view(np.uint64), none, none, none.view(np.uint64), none.astype(bool))
    digits = np.concatenate([[0], np.cumsum(_DIGIT[texts.data], dtype=np.int32)])
    number = digits[own.ends] > digits[own.starts]
    row = np.repeat(np.arange(len(texts)), np.diff(own.offsets))
    first = texts.data[own.starts]
    second = texts.data[np.minimum(own.starts + 1, len(texts.data) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    one_before, two_before = texts.data[own.starts - 1], texts.data[own.starts - 2]
    inside = _SPACE[one_before] & (one_before != 10) & ~_STOP[two_before] & ~_SPACE[two_before]
    inside[own.offsets[:-1][np.diff(own.offsets) > 0]] = False
    name = capital & inside & ~number
    decimal = np.zeros(len(number), bool)
    decimal[1:] = number[1:] & number[:-1] & (own.starts[1:] == own.ends[:-1] + 1) & np.isin(texts.data[own.ends[:-1]], [44, 46]) & (row[1:] == row[:-1])
    sums = running_sum(data)
    used, starts, ends, literal = _joined(decimal, own.starts, own.ends, own.hashes, sums)
    number, name, row = number[used], name[used], row[used]
    longer = np.zeros(len(name), bool)
    longer[1:] = name[1:] & name[:-1] & (row[1:] == row[:-1])
    line = np.cumsum(~longer) - 1
    texts_first = np.searchsorted(row, np.arange(len(texts) + 1))
    counts = np.diff(texts_first)
    literal_row, literal_at = row, np.arange(len(row)) - texts_first[row]

    used, _, _, values = _joined(longer, starts, ends, literal, sums)
    number, name, row = number[used], name[used], row[used]
    unit = np.zeros(len(number), bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1]) & _among(values[1:], _UNIT_HASHES)
    slot = number | name | unit
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    hashes = shingles(template, WINDOW)
    n = len(hashes)
    slots = np.concatenate([[0], np.cumsum(slot, dtype=np.int32)])
    good = np.flatnonzero((row[:n] == row[WINDOW - 1 : WINDOW - 1 + n]) & (2 * (slots[WINDOW:][:n] - slots[:n]) <= WINDOW)) if n else np.zeros(0, int)
    if sizes is None:
        told = np.zeros(len(row) + 1, np.int64)
        np.add.at(told, good, 1)
        np.add.at(told, good + WINDOW, -1)
        share = np.bincount(row, np.cumsum(told)[:-1] > 0, len(texts)) / np.maximum(np.bincount(row, minlength=len(texts)), 1)
        good = good[share[row[good]] >= 0.5]
    begins = np.searchsorted(row, np.arange(len(texts)))
    position = np.arange(len(row)) - begins[row]
    found = [(row[good], position[good], position[good] + WINDOW - 1, hashes[good], np.zeros(len(good), np.int64), good)]
    for size in sizes if sizes is not None else range(1, WINDOW + 1):
        hashes = shingles(literal, size)
        at = np.flatnonzero(literal_row[: len(hashes)] == literal_row[size - 1 :])
        if sizes is None and size < WINDOW:
            at = at[counts[literal_row[at]] == size]
        end = line[at + size - 1] - begins[literal_row[at]]
        found.append((literal_row[at], literal_at[at], end, mix(hashes[at] + np.uint64(size)), np.full(len(at), size), at))
    return Windows(*[np.concatenate(part) for part in zip(*found)], values & ~np.uint64(1) | name.astype(np.uint64), slot)


def _windows(table: DataFrame, id_col: str, text_col: str, sizes: list[int] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """``id``, ``at``, ``line``, ``size``, ``hash`` and ``slots`` of the windows of a table, or only of ``wanted`` hashes."""
    shared = None if wanted is None else table.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        for batch in batches:
            for texts in whole_texts(batch.column(1)):
                found = text_windows(texts, sizes)
                chosen = np.arange(len(found.hashes)) if shared is None else np.flatnonzero(_among(found.hashes, shared.value))
                short = (found.sizes[chosen] > 0) & (found.sizes[chosen] < WINDOW)
                if short.any():  # once in a text is enough
                    once = np.unique(mix(found.hashes[chosen[short]] + found.texts[chosen[short]].astype(np.uint64)), return_index=True)[1]
                    chosen = np.concatenate([chosen[~short], chosen[short][once]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(found.texts[chosen] + texts.first)),
                        pa.array(found.at[chosen], pa.int64()),
                        pa.array(found.lines[chosen], pa.int64()),
                        pa.array(found.sizes[chosen], pa.int32()),
                        pa.array(found.hashes[chosen].view(np.int64)),
                        pa.array(found.values(chosen), pa.list_(pa.int64())),
                    ],
                    names=["id", "at", "line", "size", "hash", "slots"],
                )

    source = table.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, at bigint, line bigint, size int, hash bigint, slots array<bigint>")


def _leaks(docs: DataFrame, benchmark: DataFrame, id_col: str, item_col: str, text_col: str, in_a_row: int) -> DataFrame:
    """``id``, ``item``, ``windows``, ``share``, ``same_values`` and ``words``, the item's length up to that of a window."""
    items = _windows(benchmark, item_col, text_col)
    counts = {r["size"]: r["count"] for r in items.groupBy("size").count().collect()}
    wanted = None
    if sum(counts.values()) <= SHARED_WINDOWS:
        wanted = np.unique(np.array([r["hash"] for r in items.select("hash").distinct().collect()], np.int64).view(np.uint64))
    literal = F.col("size") > 0
    sizes = items.groupBy(F.col("id").alias("item")).agg(
        F.size(F.collect_set(F.when(literal, F.col("at")))).alias("_literal"),
        F.size(F.collect_set(F.when(~literal, F.col("at")))).alias("_template"),
        F.max("size").alias("_words"),
    )
    asked = items.select(F.col("id").alias("item"), F.col("at").alias("_at"), F.col("line").alias("_line"), "hash", F.col("slots").alias("_asked"))
    found = _windows(docs, id_col, text_col, sorted(s for s in counts if s), wanted).join(asked.join(sizes, "item"), "hash")
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "_asked"))))
    places = found.groupBy("id", "item", (F.col("line") - F.col("_line")).alias("_shift"), "_literal", "_template", "_words").agg(
        F.size(F.collect_set(F.when(literal, F.col("_at")))).alias("_copied"),
        F.collect_set(F.when(~literal, F.col("_at"))).alias("_alike"),
        pairs.alias("_pairs"),
    )
    places = places.withColumn("_names", F.filter("_pairs", lambda p: p["slots"] % 2 != 0))
    one_to_one = (F.size(F.array_distinct("_names.slots")) == F.size("_names")) & (F.size(F.array_distinct("_names._asked")) == F.size("_names"))
    copied = (F.col("_copied") > 0) & (
        (F.col("_copied") >= LARGE_SHARE * F.col("_literal")) | (one_to_one & (F.col("_copied") >= F.least(F.lit(in_a_row), F.col("_literal"))))
    )
    same = F.forall("_pairs", lambda p: p["slots"] == p["_asked"])
    share = F.greatest(F.col("_copied") / F.col("_literal"), F.coalesce(F.size("_alike") / F.when(F.col("_template") > 0, F.col("_template")), F.lit(0.0)))
    best = places.where(one_to_one | copied).groupBy("id", "item", "_template", "_words").agg(
        F.max(F.struct(copied.alias("_copied"), F.greatest("_copied", F.size("_alike")).alias("windows"), share.alias("share"), same.alias("same_values"))).alias("_best"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_alike")))).alias("_alike"),
    )
    changed = (F.col("_alike") > 0) & (F.col("_alike") >= LARGE_SHARE * (F.col("_template") - 1))
    whole = F.col("_best._copied")
    return best.where(whole | changed).select(
        "id",
        "item",
        F.when(whole, F.col("_best.windows")).otherwise(F.col("_alike")).cast("bigint").alias("windows"),
        F.when(whole, F.col("_best.share")).otherwise(F.col("_alike") / F.col("_template")).alias("share"),
        (whole & F.col("_best.same_values")).alias("same_values"),
        F.col("_words").alias("words"),
    )


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", in_a_row: int = 3
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: ``id_col``, ``item_col``, ``windows`` (in common), ``share`` (of
    the item's windows) and ``same_values``, false if the question was given
    other values. A match word for word needs ``in_a_row`` windows, or all that
    the item has; an item of fewer than eight words must be there as a whole.
    One with other values needs ``LARGE_SHARE`` of the item's windows, not
    counting one, as the capital of an item's first word tells nothing about
    names. Null and empty texts are never reported. Documents that share an id
    count as one.
    """
    found = _leaks(docs, benchmark, id_col, item_col, text_col, in_a_row)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "windows", "share", "same_values")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", certain_words: int = 4) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item.

    An item of fewer than ``certain_words`` words may be a phrase that anyone
    writes. It counts only where few texts hold it: at most ten, or one in a
    thousand. A single word, such as "yes", drops none. Rows with a null or
    empty text stay; equal texts stay or go together.
    """
    plain, names = with_plain_names(docs)
    key = F.md5(F.coalesce(F.col(names[text_col]), F.lit("")).cast("binary")).alias("key")
    found = _leaks(plain.select(key, F.col(names[text_col]).alias("text")), benchmark, "key", "item_id", "text", 3)
    leaks = stored(found.select(F.col("id").alias("key"), "item", "words").where("words > 1"), work_path(docs.sparkSession, "leaks", fresh=True))
    few = max(10, docs.count() // 1000)
    rare = leaks.groupBy("item").count().where(F.col("count") <= few).select("item")
    leaking = leaks.where(F.col("words") >= certain_words).select("key").union(leaks.where(F.col("words") < certain_words).join(rare, "item").select("key"))
    gone = broadcast_if_small(stored(leaking.distinct(), work_path(docs.sparkSession, "leaking_texts", fresh=True)))
    return plain.select("*", key).join(gone, "key", "left_anti").select(*plain.columns).toDF(*docs.columns)
