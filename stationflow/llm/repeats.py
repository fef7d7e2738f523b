"""Removes passages that an earlier document already has, to the byte.

A byte goes if a string of ``length`` bytes that covers it also stands in a document
with a smaller id.  Equal strings must meet to be found, wherever they stand, yet a
corpus has one string a byte.  Each string is therefore known by its *anchor*, the
run of bytes inside it that has the smallest hash.  Neighbouring strings mostly
share their anchor, so a document is written as few anchors, and only around anchors
that different texts share are the bytes themselves compared: all strings with one
anchor go to the same task, which sorts their suffixes (:mod:`stationflow.llm.suffixes`)
and finds equal ones side by side.

Repeated texts are compared once, as the text of the first document that has them.
Anchors with very many occurrences are compared inside each batch of documents
first; each different string then goes on only once, to a task of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import mixed, ranges
from stationflow.llm.suffixes import equal_neighbours, sorted_suffixes
from stationflow.llm.tables import stored

#: Starting places whose anchors are looked for at one time.
_BLOCK = 1 << 20
#: Bytes of text that one task should compare at one time.
_GROUP = 2_000_000
_PIECES = "bucket long, id long, text_key long, starts array<long>, size int, piece binary"
_SPANS = "id long, text_key long, start long, end long"
_NO_ID = (1 << 63) - 1


class _Runs(NamedTuple):
    """Neighbouring strings with the same anchor: where the first begins, how many there are, and whose they are."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    owner: np.ndarray


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every string of ``length`` bytes in ``data``."""
    grams = length // 16
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)
    n = len(data) - 8 * grams + 1
    least = words[:n]
    for i in range(1, grams):
        least = (least ^ (least >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[8 * i : 8 * i + n]
    least, wide, window = mixed(least), 1, length - 8 * grams + 1
    while 2 * wide <= window:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    return np.minimum(least[: n - window + 1], least[window - wide :][: n - window + 1])


def _runs(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[_Runs]:
    """All strings of ``length`` bytes inside the texts that end at ``ends``, block by block."""
    for first in range(0, len(data) - length + 1, _BLOCK):
        block = data[first : first + _BLOCK + length - 1]
        anchors = _anchors(block, length)
        owners = np.arange(np.searchsorted(ends, first, "right"), np.searchsorted(ends, first + len(anchors), "left") + 1)
        owners = owners[owners < len(ends)]
        begins = np.concatenate(([0], ends))[owners]
        low, high = np.clip(begins - first, 0, len(anchors)), np.clip(ends[owners] - length + 1 - first, 0, len(anchors))
        counts = np.maximum(high - low, 0)
        places = ranges(low, counts)
        if not len(places):
            continue
        own = anchors[places]
        new = np.concatenate(([True], (own[1:] != own[:-1]) | (np.diff(places) != 1)))
        # a pattern that repeats itself has equal anchors all along; such runs are cut
        runs = np.flatnonzero(new)
        new |= (np.arange(len(places)) - np.repeat(runs, np.diff(np.append(runs, len(places))))) % length == 0
        runs = np.flatnonzero(new)
        yield _Runs(first + places[runs], np.diff(np.append(runs, len(places))), own[runs], np.repeat(owners, counts)[runs])


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = texts.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum(np.array([len(v) for v in values], np.int64))


class _Compared(NamedTuple):
    """Strings in order: place in the data, number of the piece, whether it is the first of its equals, and whether to remove it."""

    place: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    later: np.ndarray


def _compare(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int) -> _Compared:
    """Sort all strings of the pieces; those of which a document with a smaller id has an equal one are ``later``."""
    place = sorted_suffixes(data, starts, sizes, length)
    piece = np.searchsorted(starts, place, "right") - 1
    new = np.concatenate((np.ones(min(len(place), 1), bool), ~equal_neighbours(data, place, length)))
    groups = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[piece], groups) if len(groups) else ids[:0]
    return _Compared(place, piece, new, ids[piece] > np.repeat(least, np.diff(np.append(groups, len(place)))))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values are in ``known``, which is sorted."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces one after another, and where each begins."""
    return data[ranges(starts, sizes)], np.cumsum(sizes) - sizes


def _piece_batch(bucket: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                 pieces: np.ndarray | None = None, places: np.ndarray | None = None) -> pa.RecordBatch:
    """One row a piece, whose bytes stand one after another in ``pieces``; without them, rows that say which bytes to remove.

    ``places`` says how many of the ``starts`` belong to each row; one if it is left out.
    """
    column = pa.nulls(len(sizes), pa.binary())
    if pieces is not None:
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(pieces)])
    lists = np.arange(len(sizes) + 1) if places is None else np.concatenate(([0], np.cumsum(places)))
    columns = [pa.array(bucket.astype(np.int64)), pa.array(ids), pa.array(keys), pa.ListArray.from_arrays(lists.astype(np.int32), starts),
               pa.array(sizes.astype(np.int32)), column]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PIECES.split(", ")])


def _joined(places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring places inside one piece: the piece, its first place and its last."""
    places = np.sort(places)
    piece = np.searchsorted(starts, places, "right") - 1
    new = np.flatnonzero(np.concatenate((np.ones(min(len(places), 1), bool), (np.diff(places) != 1) | (np.diff(piece) != 0))))
    last = np.append(new[1:], len(places))[: len(new)] - 1
    return piece[new], places[new], places[last]


def _shared_anchors(texts: DataFrame, length: int, many: int) -> DataFrame:
    """Anchors that different texts have, each with the texts; ``common`` if they occur more than ``many`` times."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _flat(batch["text"])
            keys = batch["text_key"].to_numpy()
            for runs in _runs(data, ends, length):
                yield pa.RecordBatch.from_arrays([pa.array(runs.anchor.view(np.int64)), pa.array(keys[runs.owner])], ["anchor", "text_key"])

    same = Window.partitionBy("anchor")
    found = texts.select("text", "text_key").mapInArrow(anchors, "anchor long, text_key long")
    return (found.withColumns({"_least": F.min("text_key").over(same), "_most": F.max("text_key").over(same), "common": F.count("*").over(same) > many})
            .filter("_least != _most").select("anchor", "text_key", "common").distinct())


def _pieces(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """The bytes around shared anchors, with the bucket in which equal strings meet."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _flat(batch["text"])
            begins = np.concatenate(([0], ends))
            ids, keys = batch["id"].to_numpy(), batch["text_key"].to_numpy()
            rare, common = (np.unique(batch[c].flatten().to_numpy().view(np.uint64)) for c in ("anchors", "common_anchors"))
            held = []
            for runs in _runs(data, ends, length):
                def rows(chosen: np.ndarray) -> _Runs:
                    return _Runs(*(x[chosen] for x in runs))

                mine = rows(_among(runs.anchor, rare))
                if len(mine.start):
                    size = mine.count + length - 1
                    yield _piece_batch(mine.anchor % np.uint64(buckets), ids[mine.owner], keys[mine.owner],
                                       mine.start - begins[mine.owner], size, _gather(data, mine.start, size)[0])
                if len(common):
                    held.append(rows(_among(runs.anchor, common)))
            if held:
                held = _Runs(*(np.concatenate(x) for x in zip(*held)))
            if held and len(held.start):
                flat, at = _gather(data, held.start, held.count + length - 1)
                found = _compare(flat, at, held.count + length - 1, ids[held.owner], length)
                piece, low, high = _joined(found.place[found.later], at)
                low, size = low - at[piece] + held.start[piece], high - low + length
                owner = held.owner[piece]
                yield _piece_batch(mixed(low.astype(np.uint64)) % np.uint64(buckets), ids[owner], keys[owner], low - begins[owner], size)
                # of equal strings, those with the smallest id go on: one row a document, with all places
                stay = np.flatnonzero(~found.later)
                group, owner = np.cumsum(found.first)[stay], held.owner[found.piece[stay]]
                order = np.lexsort((owner, group))
                stay, group, owner = stay[order], group[order], owner[order]
                start = held.start[found.piece[stay]] + found.place[stay] - at[found.piece[stay]]
                rows = np.flatnonzero((np.diff(group, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))
                places, size, one = np.diff(np.append(rows, len(stay))), np.full(len(rows), length), found.place[stay[rows]]
                text = np.ndarray((len(flat) - 7,), "<u8", flat, strides=(1,))
                spread = mixed(text[one] ^ mixed(text[one + length - 8])) % np.uint64(buckets)
                yield _piece_batch(spread, ids[owner[rows]], keys[owner[rows]], start - begins[owner], size, _gather(data, start[rows], size)[0], places)

    return texts.select("id", "text_key", "text", "anchors", "common_anchors").mapInArrow(cut, _PIECES)


def _later_spans(pieces: DataFrame, length: int) -> DataFrame:
    """The spans that documents with smaller ids have too."""

    def judge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        told = table.filter(pc.is_null(table["piece"]))
        told_start = told["starts"].combine_chunks().flatten().to_numpy()
        table = table.filter(pc.is_valid(table["piece"]))
        ids, keys = table["id"].to_numpy(), table["text_key"].to_numpy()
        # equal pieces are compared once, as the piece of the smallest id; in other documents all of it goes
        pieces = table["piece"].combine_chunks().dictionary_encode()
        number, pieces = pieces.indices.to_numpy(), pieces.dictionary.to_pylist()
        size = np.array([len(p) for p in pieces], np.int64)
        at = np.cumsum(size) - size
        least = np.full(len(pieces), _NO_ID)
        np.minimum.at(least, number, ids)
        whole = ids > least[number]
        found = _compare(np.frombuffer(b"".join(pieces), np.uint8), at, size, least, length)
        piece, low, high = _joined(found.place[found.later], at)
        rows = np.flatnonzero(~whole)
        rows, times = rows[np.argsort(number[rows], kind="stable")], np.bincount(number[rows], minlength=len(pieces))
        own = np.concatenate([np.flatnonzero(whole), rows[ranges((np.cumsum(times) - times)[piece], times[piece])]])
        low = np.concatenate([np.zeros(whole.sum(), np.int64), np.repeat(low - at[piece], times[piece])])
        high = np.concatenate([size[number[whole]], np.repeat(high - at[piece] + length, times[piece])])
        # a piece can stand at several places of its document
        starts, times = table["starts"].combine_chunks(), pc.list_value_length(table["starts"]).to_numpy()
        start = starts.flatten().to_numpy()[ranges((np.cumsum(times) - times)[own], times[own])]
        low, high, own = (np.repeat(x, times[own]) for x in (low, high, own))
        join = lambda column, values: np.concatenate([told[column].to_numpy(), values])
        return pa.table({"id": join("id", ids[own]), "text_key": join("text_key", keys[own]), "start": np.concatenate([told_start, start + low]),
                         "end": np.concatenate([told_start + told["size"].to_numpy(), start + high])})

    return pieces.groupBy("bucket").applyInArrow(judge, _SPANS)


def _stripped() -> Column:
    def strip(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(text.to_pylist(), spans.to_pylist()):
            merged, kept, end = [], [], 0
            for span in sorted(found or [], key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            for span in merged:
                kept.append(value[end : span["start"]])
                end = span["end"]
            out.append({"spans": merged, "kept": b"".join([*kept, value[end:]]) if merged else value})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(out, pa.struct([("spans", span), ("kept", pa.binary())]))

    return F.arrow_udf(strip, "spans array<struct<start: long, end: long>>, kept binary")


def without_repeats(docs: DataFrame, length: int = 50, many: int = 1000) -> DataFrame:
    """``docs`` with ``removed``, the byte spans that earlier documents have too, and ``kept``, the other bytes.

    ``length`` is the least number of bytes that makes a repeat, 16 or more.  Documents
    are ordered by ``doc_id``; those without an id come last, and none of several with
    the same id is earlier than another.  A null text is empty.  ``kept`` is binary, as
    a cut can fall inside a character.  Columns of the two names are replaced, others kept.
    Anchors with more than ``many`` occurrences take the way for common ones; the
    result is the same.
    """
    if length < 16:
        raise ValueError("repeats need 16 bytes or more")
    docs = docs.drop("removed", "kept")
    text = F.coalesce("text", F.lit("")).cast("binary")
    keys = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "_text_key": F.xxhash64(text)}
    texts = docs.select(keys["_id"].alias("id"), keys["_text_key"].alias("text_key"), text.alias("text"))
    firsts = texts.groupBy("text_key", F.md5("text").alias("_digest")).agg(F.min("id").alias("id")).select("id", "text_key")
    texts = texts.filter(F.octet_length("text") >= length)

    shared = stored(_shared_anchors(texts, length, many), "repeats", free_shuffles=True)
    buckets = 1 + shared.count() * 3 * length // (2 * _GROUP)
    anchors = lambda which: F.collect_list(F.when(which, F.col("anchor")))
    wanted = shared.join(firsts, "text_key").groupBy("id", "text_key").agg(
        anchors(~F.col("common")).alias("anchors"), anchors(F.col("common")).alias("common_anchors"))
    spans = _later_spans(_pieces(texts.join(wanted, ["id", "text_key"]), length, buckets), length)
    spans = spans.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    found = stored(firsts.join(spans, ["id", "text_key"], "left"), "repeats", free_shuffles=True)

    found = found.select(F.col("id").alias("_id"), F.col("text_key").alias("_text_key"), "_spans", F.lit(True).alias("_first"))
    size = F.octet_length(text).cast("long")
    # a text without an entry repeats that of an earlier document
    whole = F.when(size >= length, F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))))
    out = docs.withColumns(keys).join(found, ["_id", "_text_key"], "left")
    out = out.withColumn("_stripped", _stripped()(text, F.when(F.col("_first"), F.col("_spans")).otherwise(whole)))
    return out.select(*docs.columns, F.col("_stripped.spans").alias("removed"), F.col("_stripped.kept").alias("kept"))
