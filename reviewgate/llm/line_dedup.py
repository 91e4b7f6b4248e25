"""Line de-duplication by overlapping pairs of lines.

A passage is a run of lines, with 50 words or more, that an earlier document
has too, or the same document further up. Every pair of neighbouring lines and every line of 50
words is looked up in all documents, together with the first place where it occurs. Pairs that follow
each other here and there make up one match, so a passage is found at its full length, wherever it
starts and ends. Shorter matches stay, such as closing brackets in source code, unless they directly
continue a passage that goes.

The document in which a pair comes first (by doc_id) keeps both lines, also if other lines around
them go. So whatever is removed still stands whole elsewhere, and of a later copy of a whole
document with 50 words nothing is left.

Pairs are told by 128-bit digests. Equal ones meet within each task before they are
shuffled, so a passage in a third of all documents sends one row from each task.

Blank lines are not counted, and go only with the lines on both sides of them. Null and
empty texts stay as they are, as do documents without a doc_id, whose lines count nowhere.
Repeated rows with one doc_id keep the same lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.tables import read
from reviewgate.session import materialized

#: A passage has so many words.
PASSAGE_WORDS = 50


def full_lines(text: str) -> tuple[list[bytes], list[int]]:
    """All lines of a text, and the numbers of those with a word."""
    lines = text.encode().split(b"\n")
    return lines, [k for k, line in enumerate(lines) if line and not line.isspace()]


def parts(lines: list[bytes], full: list[int]) -> Iterator[tuple[int, int, bytes]]:
    """For each pair of neighbouring lines and each long line its place among the
    lines with words, how many lines it has, and a digest."""
    for place, k in enumerate(full):
        if place + 1 < len(full):
            yield place, 2, blake2b(lines[k] + b"\n" + lines[full[place + 1]], digest_size=16).digest()
        if len(lines[k]) >= 2 * PASSAGE_WORDS - 1 and len(lines[k].split(None, PASSAGE_WORDS - 1)) == PASSAGE_WORDS:
            yield place, 1, blake2b(lines[k], digest_size=16).digest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (id, text): id, place and digest of each different part of a text."""
    for batch in batches:
        owners, places, digests = [], [], []
        for k, text in enumerate(batch.column(1)):
            if text.is_valid:
                found: dict[bytes, int] = {}
                for place, _, digest in parts(*full_lines(text.as_py())):
                    found.setdefault(digest, place)
                owners += [k] * len(found)
                places += found.values()
                digests += found
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), pa.array(places, pa.int32()),
                                          pa.array(digests, pa.binary())], names=["id", "place", "digest"])


def _runs(places: list[int], follows: Callable[[int, int], bool]) -> Iterator[list[int]]:
    """The places cut where one doesn't follow the one before."""
    run: list[int] = []
    for place in places:
        if run and not follows(run[-1], place):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def without_repeats(text: str, own: int, known: dict[bytes, tuple[int, int]]) -> tuple[str, int]:
    """The text of document ``own`` without passages that stand elsewhere; the number of lines removed.

    ``known`` has the first place (document, place in it) of each part that several documents have.
    """
    lines, full = full_lines(text)
    kept, away, pairs, seen = set(), set(), {}, {}
    for place, size, digest in parts(lines, full):
        first = known.get(digest) or (own, seen.setdefault(digest, place))
        if first != (own, place):
            if size == 1:
                away.add(place)
            else:
                pairs[place] = first
        if first[0] == own and (digest in known or first[1] != place):
            kept.update(range(first[1], first[1] + size))

    words = {p: len(lines[full[p]].split()) for q in pairs for p in (q, q + 1)}
    for run in _runs(list(pairs), lambda a, b: b == a + 1):
        matches = _runs(run, lambda a, b: pairs[b] == (pairs[a][0], pairs[a][1] + 1))
        if any(sum(words[p] for p in (*match, match[-1] + 1)) >= PASSAGE_WORDS for match in matches):
            away.update((*run, run[-1] + 1))
    away -= kept
    gone = {k for p in away for k in (range(full[p], full[p + 1]) if p + 1 in away else [full[p]])}
    return (b"\n".join(line for k, line in enumerate(lines) if k not in gone).decode() if gone else text), len(gone)


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          removed_column: str | None = None) -> DataFrame:
    """``docs`` with repeated passages removed from the text, all other columns as they are.

    ``removed_column`` names a column to add with the number of lines removed.
    """
    keyed = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    places = keyed.mapInArrow(_digests, "id bigint, place int, digest binary")
    place = F.struct("id", "place")
    repeated = places.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("last.id > first.id")
    marks = places.select("id", "digest").join(repeated, "digest").groupBy("id").agg(
        F.collect_set(F.struct("digest", F.col("first.id").alias("id"), F.col("first.place").alias("place"))).alias("known"))

    @F.arrow_udf("struct<text:string,lines:bigint>")
    def cleaned(column: pa.Array, ids: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for text, own, marks in zip(column, ids, known):
            found, lines = text.as_py(), 0
            if found and own.is_valid:
                found, lines = without_repeats(found, own.as_py(), {m["digest"]: (m["id"], m["place"]) for m in marks.as_py() or ()})
            out.append({"text": found, "lines": lines})
        return pa.array(out, pa.struct([("text", pa.string()), ("lines", pa.int64())]))

    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("bigint").alias("id"))
    once = cleaned.asNondeterministic()  # or each use of the result would clean the text again
    joined = rows.join(materialized(marks), "id", "left").select("row", once(F.col("row")[text_column], "id", "known").alias("clean"))
    columns = [F.col("clean.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, *([F.col("clean.lines").alias(removed_column)] if removed_column else []))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that it repeats from earlier ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_column="n_removed_lines")
