"""Best-fit packing of documents into training sequences of several permitted lengths.

Lengths are counted in words. Longest pieces go first; each goes where the
least room is left after it. If no open sequence has room, a new one is
opened, of the permitted length that costs least for each word it can hold.
At the end every sequence shrinks to the shortest permitted length that
holds its contents, so a sequence is long only where that pays.

Documents are dealt to shards of bounded size by a hash, and each shard is
packed by itself; a shard has thousands of sequences, of which only the last
few stay underfull. A document longer than the longest sequence is cut into
pieces between words, and its pieces joined in order give its whole text.

Null and empty texts, and texts of separators only, hold no word and are in
no sequence. Repeated rows are packed as often as they come; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.tables import read
from reviewgate.llm.text_arrays import blocks, from_arrow, words

CAPACITIES = (512, 1024, 2048, 4096)
SHARD_BYTES = 48 << 20


def sequence_cost(capacity: int) -> float:
    """The cost of training on a sequence: its words, a fixed part, and attention that grows with the square."""
    return capacity + 64 + capacity**2 / 65_536


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES,
             cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and the capacity of each sequence. No length may exceed the largest capacity."""
    capacities = tuple(sorted(capacities))
    by_price = sorted(capacities, key=lambda c: (cost(c) / c, -c))
    place, used = np.zeros(len(lengths), np.int64), []
    room: list[tuple[int, int]] = []  # of the open sequences, with their numbers, least first
    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = next(c for c in by_price if c >= length), len(used)
            used.append(0)
        place[piece] = number
        used[number] += length
        if left > length:
            insort(room, (left - length, number))
    return place, np.array(capacities)[np.searchsorted(capacities, used)]


def _pieces(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[int | None, int, int, bytes]]:
    """(document, first word, words, text) of each piece of the texts of a batch of (shard, id, text)."""
    ids = batch.column(1).to_pylist()
    done = 0
    for block in blocks(from_arrow(batch.column(2))):
        starts, _, first = words(block)
        data = block.data.tobytes()
        for i in range(len(block)):
            n = int(first[i + 1] - first[i])
            cuts = [int(block.offsets[i]), *starts[first[i] + longest:first[i + 1]:longest].tolist(), int(block.offsets[i + 1])]
            for k in range(-(-n // longest)):
                yield ids[done + i], k * longest, min(longest, n - k * longest), data[cuts[k]:cuts[k + 1]]
        done += len(block)


def pack(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, cost: Callable[[int], float] = sequence_cost,
         id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each training sequence: ``sequence_id``, ``capacity``, ``n_words``, and for
    its pieces in order ``doc_ids``, ``first_words``, ``piece_words`` and ``texts``."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    shards = -(-size // shard_bytes) or 1
    dealt = docs.select(F.pmod(F.xxhash64(id_column, text_column), F.lit(shards)).alias("shard"),
                        F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    schema = ("sequence_id bigint, capacity int, n_words int, doc_ids array<bigint>, first_words array<int>, "
              "piece_words array<int>, texts array<string>")
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string())]
    names = [part.split()[0] for part in schema.split(", ")]

    def sequences(shard: int, pieces: list[tuple[int | None, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        pieces.sort(key=lambda p: (-p[2], p[0] is None, p[0] or 0, p[1], p[3]))
        lengths = np.array([p[2] for p in pieces], np.int64)
        place, sizes = best_fit(lengths, capacities, cost)
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(len(sizes) + 1))
        for at in range(0, len(sizes), 1_000):
            rows = []
            for k in range(at, min(at + 1_000, len(sizes))):
                own = [pieces[p] for p in order[bounds[k]:bounds[k + 1]]]
                ids, starts, counts, texts = zip(*own)
                rows.append((shard << 32 | k, int(sizes[k]), sum(counts), ids, starts, counts, [t.decode() for t in texts]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, int, int, bytes]] = []
        last = None
        for batch in batches:
            shard = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1), len(shard)] if len(shard) else []
            for start, end in zip(cuts, cuts[1:]):
                if held and shard[start] != last:
                    yield from sequences(last, held)
                    held = []
                held += _pieces(batch.slice(start, end - start), max(capacities))
                last = int(shard[start])
        if held:
            yield from sequences(last, held)

    return dealt.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard").mapInArrow(packed, schema)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All whole documents packed into training sequences."""
    return pack(read(spark, folder, "documents"))
