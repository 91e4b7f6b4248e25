"""Removal of text that occurs more than once in the corpus, exact to the byte.

Every byte goes that lies in a string of 200 bytes which also starts somewhere
else, in the same document or another one. Matches never cross documents.

1. Each 200-byte window picks an anchor: of its 100-byte strings, the one with
   the smallest hash. Equal windows pick equal anchors, so an anchor that
   occurs once rules out all windows that picked it. Neighbouring windows with
   one anchor are a stretch. Anchors that occur more than once are noted in a bitmap of
   fixed size, by which tasks leave out most other stretches before anything is shuffled.
2. Stretches with equal text are repeated as a whole. They are told by two 64-bit hashes.
3. Stretches that share an anchor but not all their text are compared byte for
   byte: the Burrows-Wheeler transforms of their texts are merged, which brings
   windows with a common prefix together, and those that agree on all 200 bytes are
   repeated. Parts of stretches whose middle occurs once are left out before.

Stretches that share an anchor and differ elsewhere meet in one task, with about 300 bytes each.

Null and empty texts, and those under 200 bytes, stay whole. Of repeated rows,
each is removed, as its text also starts in the other. Rows that share a doc_id but not
the text lose the spans found in either. Rows without a doc_id stay whole and aren't compared.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewgate.llm.burrows_wheeler import repeated, transform
from reviewgate.llm.tables import read
from reviewgate.llm.text_arrays import Texts, blocks, from_arrow, hash_sums, mix, span_hashes
from reviewgate.session import materialized

LENGTH = 200
#: Parts of stretches that are ruled out together have so many windows.
PART = 16
#: Texts are merged in lots of about so many bytes, from shards of a quarter of that.
LOT_BYTES = 64_000
_PLACE = np.uint64((1 << 28) - 1)
#: A stretch that makes up more than one in so many is looked up in each task instead of being gathered in one.
MOST_COMMON = 1_000
#: The bitmap of repeated anchors has 2**27 bits (16 MB), made in parts of 2**20.
BITMAP_BITS, BITMAP_PART = 27, 20


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring keys."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    lots = padded.reshape(-1, width)
    up_to = np.minimum.accumulate(lots, axis=1).ravel()
    onward = np.minimum.accumulate(lots[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:len(keys) - width + 1], up_to[width - 1:len(keys)])


def stretches(texts: Texts, length: int = LENGTH) -> dict[str, np.ndarray]:
    """The stretches of windows with one anchor: the text's number ``owner``, the first window's ``start`` in it, the
    number of ``windows``, the ``reach`` from there to the anchor, and hashes of the ``anchor`` and of the whole ``content``."""
    data, size = texts.data, length // 2
    n = len(data)
    none = {k: np.zeros(0, np.int64) for k in ("owner", "start", "windows", "reach", "anchor", "content")}
    if n < length:
        return none
    sums = hash_sums(data)
    every = np.arange(n - size + 1)
    hashes = span_hashes(data, every, every + size, sums)
    place = (_sliding_least((hashes & ~_PLACE) | every.astype(np.uint64), length - size + 1) & _PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    window = np.flatnonzero(owner[:n - length + 1] == owner[length - 1:])
    if not len(window):
        return none
    place = place[window]
    new = np.concatenate(([True], (place[1:] != place[:-1]) | (window[1:] != window[:-1] + 1)))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(window)])) - 1
    start, end, place = window[first], window[last] + length, place[first]
    content = mix(span_hashes(data, start, end, sums) + (place - start).astype(np.uint64))
    return {"owner": owner[start], "start": start - texts.offsets[owner[start]], "windows": window[last] - start + 1,
            "reach": place - start, "anchor": hashes[place].astype(np.int64), "content": content.astype(np.int64)}


def _anchors(length: int):
    """For batches of (id, text): the anchor of each stretch."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(from_arrow(batch.column(1))):
                yield pa.RecordBatch.from_arrays([pa.array(stretches(block, length)["anchor"])], names=["anchor"])

    return anchors


def _bits(anchors: np.ndarray) -> np.ndarray:
    """The place of each anchor in the bitmap."""
    return (mix(anchors.astype(np.uint64)) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _repeated_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """A bitmap with the places of all anchors that occur more than once. Each task makes a part of its own."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _bits(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(at >> BITMAP_PART), pa.array(at)], names=["part", "place"])

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            part, at = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for k in np.unique(part).tolist():
                parts.setdefault(k, np.zeros(1 << BITMAP_PART, bool))[at[part == k] - (k << BITMAP_PART)] = True
        rows = [pa.array([*parts], pa.int64()), pa.array([np.packbits(p).tobytes() for p in parts.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, names=["part", "bits"])

    found = docs.mapInArrow(_anchors(length), "anchor bigint").groupBy("anchor").agg(F.count("*").alias("n"))
    noted = found.where("n > 1").select("anchor").mapInArrow(places, "part bigint, place bigint").distinct()
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in noted.repartition("part").mapInArrow(filled, "part bigint, bits binary").toLocalIterator():
        start = row.part << (BITMAP_PART - 3)
        bitmap[start:start + (1 << (BITMAP_PART - 3))] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _found(length: int, noted: Broadcast):
    """For batches of (id, text): the stretches whose anchor is noted in the bitmap."""
    names = ["start", "windows", "reach", "anchor", "content"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = noted.value
        for batch in batches:
            done = 0
            for block in blocks(from_arrow(batch.column(1))):
                own = stretches(block, length)
                place = _bits(own["anchor"])
                likely = np.flatnonzero(bitmap[place >> 3] & (128 >> (place & 7)))
                columns = [pa.array(own[c][likely], pa.int32() if c in names[:3] else pa.int64()) for c in names]
                ids = batch.column(0).take(pa.array(own["owner"][likely] + done))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", *names])
                done += len(block)

    return found


def _likely_parts(texts: Texts, windows: np.ndarray, reach: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that others may equal: number of the stretch, first and last window.

    Windows are parted by their distance to the anchor. All windows of a part have a
    middle in common; if no other stretch has that middle, none of them is repeated.
    """
    count = (length - length // 2) // PART + 1
    stretch, part = (x.ravel() for x in np.meshgrid(np.arange(len(texts)), np.arange(count), indexing="ij"))
    first = np.maximum(reach[stretch] - part * PART - PART + 1, 0)
    last = np.minimum(reach[stretch] - part * PART, windows[stretch] - 1)
    real = last >= first
    stretch, part, first, last = (x[real] for x in (stretch, part, first, last))
    middle = texts.offsets[stretch] + reach[stretch] - part * PART
    hashes = span_hashes(texts.data, middle, middle + length - PART + 1)
    _, own, counts = np.unique(mix(hashes + part.astype(np.uint64)), return_inverse=True, return_counts=True)
    likely = np.flatnonzero(counts[own] > 1)
    stretch, first, last = stretch[likely][::-1], first[likely][::-1], last[likely][::-1]  # by text and first window
    new = np.concatenate(([True], (stretch[1:] != stretch[:-1]) | (first[1:] != last[:-1] + 1)))[:len(stretch)]
    starts = np.flatnonzero(new)
    return stretch[starts], first[starts], last[np.concatenate((starts[1:], [len(new)]))[:len(starts)] - 1]


def _repeated_windows(texts: Texts, groups: np.ndarray, windows: np.ndarray, reach: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated windows among stretches: number of the stretch, first and last window. Stretches of a group come together."""
    stretch, first, last = _likely_parts(texts, windows, reach, length)
    order = np.lexsort((first, stretch, groups[stretch]))
    stretch, first, last = stretch[order], first[order], last[order]
    data = texts.data.tobytes()
    begin = texts.offsets[stretch] + first
    size = last - first + length
    filled = np.cumsum(size)
    results = []
    at = 0
    while at < len(stretch):
        full = int(np.searchsorted(filled, filled[at] + LOT_BYTES))
        if full < len(stretch):  # up to the end of that group
            full = int(np.searchsorted(groups[stretch], groups[stretch[full]], side="right"))
        lot = [data[b:b + s] for b, s in zip(begin[at:full].tolist(), size[at:full].tolist())]
        step = max(LOT_BYTES // 4 // length, 1)
        shards = [transform(lot[k:k + step]) for k in range(0, len(lot), step)]
        for k, starts in zip(range(at, full, step), repeated(shards, length)):
            own = slice(k, min(k + step, full))
            edges = np.concatenate(([0], np.cumsum(size[own] + 1)))
            starts = np.sort(starts)
            text = np.searchsorted(edges, starts, side="right") - 1
            window = starts - edges[text]
            inside = window <= size[own][text] - length  # others run over the end
            results.append(np.stack((stretch[own][text], first[own][text] + window))[:, inside])
        at = full
    if not results:
        return (np.zeros(0, np.int64),) * 3
    text, window = np.concatenate(results, axis=1)
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (window[1:] != window[:-1] + 1)))[:len(text)]
    starts = np.flatnonzero(new)
    return text[starts], window[starts], window[np.concatenate((starts[1:], [len(new)]))[:len(starts)] - 1]


def _compared(length: int):
    """For batches of (anchor, id, start, windows, reach, text) by anchor: spans (id, first, end) of repeated windows."""
    def spans(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks()
        anchor, start, windows, reach = (table[c].to_numpy() for c in ("anchor", "start", "windows", "reach"))
        text, first, last = _repeated_windows(from_arrow(table["text"].chunk(0)), anchor, windows, reach, length)
        ids = table["id"].chunk(0).take(pa.array(text))
        yield pa.RecordBatch.from_arrays([ids, pa.array(start[text] + first, pa.int32()), pa.array(start[text] + last + length, pa.int32())],
                                         names=["id", "first", "end"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch.column(0).to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on in the next batch
            if whole or held and held[-1].column(0)[-1].as_py() != anchor[0]:
                yield from spans([*held, batch.slice(0, whole)])
                held = []
            held.append(batch.slice(whole))
        if held:
            yield from spans(held)

    return compared


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, first, end) in bytes of spans that cover every repeated window of ``docs`` (id, text); they may overlap."""
    noted = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, length))
    likely = materialized(docs.mapInArrow(
        _found(length, noted), "id bigint, start int, windows int, reach int, anchor bigint, content bigint"))
    contents = likely.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("id", "start", "windows", "reach")))
    equal = contents.where("copies > 1").select("anchor", "content", "copies")
    common = F.col("copies") * MOST_COMMON > likely.count()  # so there are fewer than MOST_COMMON of them
    marked = likely.join(F.broadcast(equal.where(common)), ["anchor", "content"], "left")
    rest = marked.where(F.col("copies").isNull()).drop("copies").join(equal.where(~common), ["anchor", "content"])
    whole = (marked.where(F.col("copies").isNotNull()).unionByName(rest)
             .select("id", F.col("start").alias("first"), (F.col("start") + F.col("windows") + F.lit(length - 1)).alias("end")))
    differing = contents.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
    text = F.col("text").cast("binary").substr(F.col("start") + 1, F.col("windows") + F.lit(length - 1))
    texts = differing.join(docs, "id").select("anchor", "id", "start", "windows", "reach", text.alias("text"))
    parts = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared(length), "id bigint, first int, end int")
    return whole.unionByName(parts)


def merged_spans(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Spans within ``size`` bytes, with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        end = min(end, size)
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        elif first < end:
            out.append((first, end))
    return out


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document its id, ``n_bytes``, ``n_removed`` bytes in ``n_spans`` runs, and the ``kept`` bytes."""
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    known = docs.where(F.col("id").isNotNull())  # both joins read this, shuffled once
    spans = repeated_spans(known, length).groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.cast(pa.binary()), lists):
            data = text.as_py()
            away = merged_spans([(s["first"], s["end"]) for s in spans.as_py() or ()], len(data))
            kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in away)], [*(s for s, _ in away), len(data)]))
            out.append({"n_removed": len(data) - len(kept), "n_spans": len(away), "kept": kept})
        return pa.array(out, kind)

    none = F.lit(None).cast("array<struct<first:int,end:int>>")
    rows = known.join(spans, "id", "left").unionByName(docs.where(F.col("id").isNull()).withColumn("spans", none))
    result = rows.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "spans").alias("cut"))
    return result.select(F.col("id").alias(id_column), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every whole document, and a digest of what stays."""
    kept = remove_repeated_text(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
