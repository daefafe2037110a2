"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text and ends chunks where its value says so,
always after white space. A chunk depends only on the bytes near its ends, so an
insertion changes the chunks around it and no others. From each chunk on, the shortest
run of whole chunks that is long enough to be a passage is compared. The document with the
smallest id keeps its first one of equal passages. The others lose theirs, and longer runs
if the same document has all of it in the same order. What is removed thus still stands
in one piece elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, join_small
from paddock.llm.words import mix, slices, texts_of, word_blocks

GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
ENDS = np.uint32(3 << 30)  # a chunk ends after one in four words, on average
LONGEST = 64  # words in a chunk
PASSAGE = 12  # words in a run of chunks that is compared, and in one that is removed
BASE = 0x9E3779B97F4A7C15


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the last 32 bytes: ``h = 2 * h + gear[byte]``, doubled up in five steps."""
    h = GEAR[data]
    for k in (1, 2, 4, 8, 16):
        h[k:] = h[k:] + (h[:-k] << np.uint32(k))
    return h


def chunks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first byte and number of words of each chunk; a text without words has none."""
    digests, places, words, base = [], [], [], 0
    for block in word_blocks([text]):
        if len(block.hashes):
            h = gear_hashes(np.frombuffer(block.data, dtype=np.uint8))
            cut = np.flatnonzero((h[block.ends[:-1]] & ENDS) == 0) + 1  # at the white space behind a word
            first = np.concatenate(([0], cut))
            size = np.diff(np.append(first, len(block.hashes)))
            more = -(-size // LONGEST)
            first = np.repeat(first, more) + LONGEST * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
            step = np.uint64(0x9E3779B97F4A7C15)
            order = np.arange(len(block.hashes)) - np.repeat(first, np.diff(np.append(first, len(block.hashes))))
            mixed = (block.hashes ^ (order.astype(np.uint64) * step)) * (order.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * step
            digests.append(np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), first))
            places.append(block.starts[first] + base)
            words.append(np.diff(np.append(first, len(block.hashes))))
        base += len(block.data)
    if not digests:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(digests), np.concatenate(places), np.concatenate(words)


def passages(digests: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digest and end of the shortest run of chunks with ``PASSAGE`` words from each chunk on, as long as there is one."""
    total = np.append(0, np.cumsum(words))
    end = np.searchsorted(total, total[:-1] + PASSAGE)
    end = end[end <= len(words)]
    n = len(end)
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(words), x, np.uint64))) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(digests * up[:-1]))
    return mix((sums[end] - sums[:n]) * down[:n] + (end - np.arange(n)).astype(np.uint64)), end


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different passages of each text, with the chunk where each one first begins."""
    for part in (x for b in batches for x in slices(b, "text")):
        digests, at = [], []
        for digest, _, words in map(chunks, texts_of(part.column("text"))):
            own, first = np.unique(passages(digest, words)[0], return_index=True)
            digests.append(own)
            at.append(first.astype(np.int32))
        row = pa.array(np.repeat(np.arange(len(at)), [len(x) for x in at]))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(digests).view(np.int64)), part.column("id").take(row), part.column("key").take(row),
            pa.array(np.concatenate(at))], ["digest", "id", "key", "at"])


def without_repeats(text: bytes, at: np.ndarray, lines: np.ndarray) -> tuple[bytes, int, int, int]:
    """The text less its repeated passages; then the number of chunks, of repeated ones and of removed ones.

    ``at`` has the first chunks of passages that other documents have too. Their ``lines`` are 0 if this
    document keeps the passage, and else equal for passages that follow each other where they are kept.
    """
    digests, places, words = chunks(text)
    digest, end = passages(digests, words)
    order = np.arange(len(digest))
    _, first, same = np.unique(digest, return_index=True, return_inverse=True)
    first = first[same]
    line = np.zeros(len(digest), dtype=np.int64)
    line[at] = lines
    again = (line[first] != 0) | (first < order)
    kept = np.zeros(len(digest), dtype=bool)
    kept[at] = True
    kept[first[again]] = True
    kept &= ~again
    line = line[first] + first - order

    def within(some: np.ndarray) -> np.ndarray:
        n = len(digests) + 1
        return np.cumsum(np.bincount(order[some], minlength=n) - np.bincount(end[some], minlength=n))[:-1] > 0

    n_repeated = int(within(kept | again).sum())
    if not again.any():
        return text, len(digests), n_repeated, 0
    stays, total, ends = within(kept), np.append(0, np.cumsum(words)), np.append(places, len(text))
    found = np.flatnonzero(again)
    cut = np.flatnonzero((np.diff(found) > 1) | (np.diff(line[found]) != 0)) + 1
    pieces, last, removed = [], 0, 0  # ``last`` is the chunk after the last removed one
    for a, b in zip(found[np.append(0, cut)].tolist(), end[found[np.append(cut, len(found)) - 1]].tolist()):
        a = max(a, last)
        if total[b] - total[min(a, b)] < PASSAGE:
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([1], stays[a:b].astype(np.int8), [1])))) + a
        for x, y in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if total[y] - total[x] >= PASSAGE:
                pieces.append(text[ends[last] if last else 0:ends[x]])
                last, removed = y, removed + y - x
    return b"".join([*pieces, text[ends[last] if last else 0:]]), len(digests), n_repeated, removed


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc_id``, ``text`` without repeats, ``n_chunks``, ``n_repeated`` and ``n_removed``.

    A passage has at least ``PASSAGE`` words; it stays in the document with the smallest id, where it
    comes first. A null text counts as empty. Equal rows are one document.
    Null ids come first. Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "chunks")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"), F.xxhash64("text").alias("key"), "text")
    # Half of the key tells apart texts that share an id.
    found = (rows.select("id", "key", "text").mapInArrow(_passage_rows, "digest long, id long, key long, at int")
             .withColumn("place", F.expr("shiftleft(shiftright(key, 32), 32) | at")))
    repeated = scratch.keep("repeated", found.groupBy("digest").agg(
        F.min("id").alias("first"), F.min_by("place", "id").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n"))
    line = F.expr("""case when first = id and first_place = place then 0L
        else xxhash64(first, shiftright(first_place, 32), (first_place & 4294967295L) - at) end""")
    marks = scratch.keep("marks", join_small(found, repeated, "digest", "inner").select("id", "key", F.struct("at", line.alias("line")).alias("mark"))
                         .groupBy("id", "key").agg(F.collect_set("mark").alias("marks")))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for b in batches for x in slices(b, "text")):
            own = [pa.array([], part.column("marks").type.value_type) if x.values is None else x.values for x in part.column("marks")]
            out = [without_repeats(t, *(m.field(k).to_numpy() for k in ("at", "line"))) for t, m in zip(texts_of(part.column("text")), own)]
            text, n, again, removed = zip(*out)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([x.decode() for x in text]), pa.array(n, pa.int64()), pa.array(again, pa.int64()),
                pa.array(removed, pa.int64())], ["doc_id", "text", "n_chunks", "n_repeated", "n_removed"])

    # Both sides grow with the corpus, so neither is ever broadcast.
    return rows.join(marks.hint("merge"), ["id", "key"], "left").select("doc_id", "text", "marks").mapInArrow(
        cleaned, f"doc_id {kind}, text string, n_chunks long, n_repeated long, n_removed long")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with each repeated passage left in one place."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
