"""Near-duplicate documents by SuperMinHash signatures and exact set comparison.

Two documents are linked if they share at least 75 % of the distinct
five-word shingles that either has (A-Z read as a-z). Documents tied by
links form a component, named by its smallest doc_id.

1. Every document gets the digest of its shingle set and a SuperMinHash
   signature: each shingle ranks the signature's places by a permutation of its
   own, one place after the other, until no place can still get a smaller
   value. Documents with equal sets go on as one.
2. Signatures are cut into bands. Documents that agree on a band are
   candidates, unless fewer than half of the places of their signatures agree. This
   drops documents that share no more than a licence text, before any text moves.
   Candidates of candidates form a cluster.
3. Within a cluster, documents are compared on their full shingle sets. A
   large cluster is cut into blocks, and each block also gets the document with the
   smallest id. Most copies are near that one, which settles them. The rest is then
   compared with all blocks. No task holds more than two blocks, and tasks return a
   spanning forest of the links, never all pairs.

With 32 bands of 4 rows, a pair at the threshold is missed as a candidate
with a chance of 5 in a million, and less through its neighbours.

Null and empty texts, and texts of separators only, have no shingles and no
links. Repeated rows count as equal texts. Rows that repeat a doc_id are taken for one
document with the shingles of either, and a null doc_id is never linked:
its component is null and the row is kept. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.components import connected_components
from reviewgate.llm.tables import read, small_batches
from reviewgate.llm.text_arrays import blocks, from_arrow, mix, shingle_hashes, shingle_sets, word_hashes
from reviewgate.session import materialized

SHINGLE_WORDS, PERCENT = 5, 75
BANDS, ROWS = 32, 4
#: A block holds about so many shingles; a document counts as so many more.
BLOCK_SHINGLES, DOCUMENT_SHINGLES = 300_000, 300
#: So many signatures are compared at once.
BLOCK_SIGNATURES = 50_000
_LEVEL = np.uint64(50)  # a signature value is the rank (place in the permutation), then 50 random bits


def signatures(sets: np.ndarray, offsets: np.ndarray, places: int) -> np.ndarray:
    """The SuperMinHash signature of each set of 64-bit hashes; sets i is sets[offsets[i]:offsets[i + 1]].

    All sets advance together, rank by rank. A set drops out when all of its
    places have values below the next rank, which large sets reach at once.
    """
    sizes = np.diff(offsets)
    out = np.full(len(sizes) * places, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    element, order = sets, None
    for rank in range(places):
        if not len(element):
            break
        drawn = mix(element + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = rank + (drawn >> np.uint64(50)).astype(np.int64) % (places - rank)
        row = np.arange(len(element))
        place = at if order is None else order[row, at]
        value = (np.uint64(rank) << _LEVEL) | (drawn & np.uint64((1 << 50) - 1))
        np.minimum.at(out, owner * places + place, value)
        going = (out.reshape(-1, places).max(axis=1) >= (np.uint64(rank + 1) << _LEVEL))[owner]
        if order is None:
            element, owner, at = element[going], owner[going], at[going]
            order = np.broadcast_to(np.arange(places, dtype=np.min_scalar_type(places)), (len(element), places)).copy()
            order[np.arange(len(element)), at] = 0
        else:
            order[row, at] = order[:, rank]
            if going.mean() < 0.9:
                element, owner, order = element[going], owner[going], order[going]
    return out.reshape(-1, places)


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    keys = np.zeros((len(signature), bands), np.uint64)
    for part in signature.reshape(len(signature), bands, -1).transpose(2, 0, 1):
        keys = mix(keys + part + np.uint64(1))
    return mix(keys + np.arange(bands, dtype=np.uint64)).astype(np.int64)


def _described(bands: int, rows: int, words: int):
    """For batches of (id, text): the id, set size, digest of the set, band keys, and one byte for each place of the signature."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(from_arrow(batch.column(1))):
                found, offsets = shingle_hashes(*word_hashes(block, lower=True), words)
                sets = [np.unique(found[a:b]) for a, b in zip(offsets, offsets[1:])]
                sizes = np.array([len(s) for s in sets])
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                places = signatures(np.concatenate(sets), bounds, bands * rows)
                keys = _band_keys(places, bands)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sets)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists,
                     pa.array([p.tobytes() for p in places.astype(np.uint8)], pa.binary())],
                    names=["id", "n_shingles", "digest", "bands", "signature"])
                done += len(sets)

    return described


def _linked(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among the documents of a tile; with
    ``side``, only links between its two sides are looked for."""
    n, sizes = len(ids), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, group = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(group, kind="stable")
    holders, starts = owner[order], np.concatenate(([0], np.cumsum(np.bincount(group))))
    bounds, label = np.concatenate(([0], np.cumsum(sizes))), np.arange(n)
    for x in range(n):
        own = group[bounds[x]:bounds[x + 1]]
        lengths = starts[own + 1] - starts[own]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(starts[own] - ends + lengths, lengths)
        shared = np.bincount(holders[at], minlength=n)
        near = 100 * shared >= percent * (sizes + sizes[x] - shared)
        if side is not None:
            near &= side != side[x]
        near[x] = True
        labels = np.unique(label[near])
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
            if not label.any():
                break
    for x in np.flatnonzero(label != np.arange(n)):
        yield int(ids[x]), int(ids[label[x]])


def _pairs(found: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in [*zip(*found)] or [(), ()]], names=["a", "b"])


def _tiles(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each tile, which stand together and agree on the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = np.stack([batch.column(k).to_numpy() for k in range(keys)])
        cuts = [0, *(np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if held and last != tuple(tile[:, start]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(tile[:, start])
    if held:
        yield pa.Table.from_batches(held)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (band, tile, id, signature) in order: ids that tie together
    all signatures of a tile of which half of the places agree."""
    for tile in _tiles(batches, 2):
        ids = tile["id"].to_numpy()
        places = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        left, found = np.arange(len(ids)), []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                x = reached.pop()
                near = 2 * (places[left] == places[x]).sum(axis=1) >= places.shape[1]
                reached += left[near].tolist()
                found += [(int(ids[x]), int(y)) for y in ids[left[near]]]
                left = left[~near]
        yield _pairs(found)


def _compared(words: int, percent: int):
    """For batches of (cluster, tile, side, id, text) in order: linked ids. A
    tile with rows on side 1 is compared across its sides only."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches, 2):
            side = tile["side"].to_numpy()
            sets = [s for chunk in tile["text"].chunks for s in shingle_sets(from_arrow(chunk), words, lower=True)]
            yield _pairs(_linked(tile["id"].to_numpy(), sets, side if side.any() else None, percent))

    return compared


def _candidates(documents: DataFrame) -> DataFrame:
    """Pairs of ids that tie together documents with a common band and like signatures.

    ``documents`` has id, bands and signature. Bands that the same documents
    share count once. A band with many documents is cut into blocks.
    """
    banded = documents.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
    shared = shared.groupBy("n", "members").agg(F.min("band").alias("band"))
    n_blocks = F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int")
    placed = banded.join(shared.select("band", n_blocks.alias("n_blocks")), "band")
    block = F.pmod(F.xxhash64("id"), "n_blocks").cast("int")
    tiles = _tile_numbers(placed.withColumn("block", block)).join(documents.select("id", "signature"), "id")
    return (tiles.select("band", "tile", "id", "signature").repartition("band", "tile").sortWithinPartitions("band", "tile")
            .mapInArrow(_alike, "a bigint, b bigint"))


def _tile_numbers(placed: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks that its own block is part of, with the pair's number as ``tile``."""
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return placed.withColumn("other", other).withColumn("tile", low.cast("bigint") * F.col("n_blocks") + high)


def _links(tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the documents of each tile (cluster, tile, side, id, text)."""
    return (tiles.select("cluster", "tile", "side", "id", "text").repartition("cluster", "tile").sortWithinPartitions("cluster", "tile")
            .mapInArrow(_compared(words, percent), "a bigint, b bigint"))


def _confirmed(clusters: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of documents linked on full sets. ``clusters``: cluster, id and n_shingles."""
    def blocks_of(rows: DataFrame, name: str) -> DataFrame:
        n = F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_SHINGLES) / BLOCK_SHINGLES).cast("int")
        return rows.groupBy("cluster").agg(n.alias(name))

    clusters = materialized(clusters)
    sized = clusters.join(blocks_of(clusters, "n_blocks"), "cluster")
    members = materialized(sized.withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks").cast("int")).join(texts, "id"))
    everywhere = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    first = F.when(F.col("id") == F.col("cluster"), everywhere).otherwise(F.array("block"))
    near = connected_components(_links(members.withColumn("tile", F.explode(first)).withColumn("side", F.lit(0)), words, percent))

    # What isn't tied to the first document of a large cluster may be linked with any other block.
    several = members.where("n_blocks > 1")
    rest = several.select("id", "cluster", "n_shingles").distinct().join(near, "id", "left")
    rest = materialized(rest.where(F.coalesce("component_id", "id") != F.col("cluster")).select("id", "cluster", "n_shingles"))
    if rest.isEmpty():
        return near
    parts = blocks_of(rest, "n_parts")
    tile = F.col("part").cast("bigint") * F.col("n_blocks") + F.col("block")
    part = F.pmod(F.xxhash64("id", F.lit(1)), "n_parts").cast("int")
    ones = (several.join(rest.select("id").distinct(), "id", "left_semi").join(parts, "cluster")
            .withColumn("part", part).withColumn("block", F.explode(everywhere)).withColumn("side", F.lit(1)))
    others = (several.join(parts, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
              .withColumn("side", F.lit(0)))
    across = _links(ones.select(*others.columns).unionByName(others).withColumn("tile", tile), words, percent)
    return connected_components(across.unionByName(near.select(F.col("id").alias("a"), F.col("component_id").alias("b"))))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """For each document its id, ``n_shingles``, ``component_id`` and whether it is
    the one ``kept`` of its component. Ids are integers."""
    with small_batches(docs.sparkSession):
        texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
        described = materialized(texts.mapInArrow(
            _described(bands, rows, words), "id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature binary"))
        some = described.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
        sets = materialized(some.groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles")))

        # The document with the smallest id stands for all that have the same set.
        documents = some.join(sets.select("digest", F.col("id").alias("first")), "digest").where(F.col("id") == F.col("first"))
        clusters = connected_components(_candidates(documents)).withColumnRenamed("component_id", "cluster")
        clusters = clusters.unionByName(clusters.select(F.col("cluster").alias("id"), "cluster").distinct())
        components = _confirmed(clusters.join(sets.drop("digest"), "id"), texts, words, percent).withColumnRenamed("id", "node")

        named = (sets.join(components, F.col("id") == F.col("node"), "left")
                 .select("digest", F.coalesce("component_id", "id").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return described.join(named, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents over all whole texts."""
    return near_duplicates(read(spark, folder, "documents"))
