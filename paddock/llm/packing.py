"""Best-fit packing of token sequences by linear grouping.

What a plan needs to know of the corpus is how many pieces have each length, a table
of at most 2,048 rows. Large lengths are put into groups of equal size and rounded up
to their group's largest. Over these few sizes, linear programming finds how often to
use each configuration. Actual pieces then take the places of the rounded ones, and the
remaining pieces go to the fullest sequence that still holds them, longest first. The
plan describes runs of equal sequences, so it stays small however many there are; each
piece finds its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, join_small
from paddock.llm.tokens import tokenizer_path, word_encoder
from paddock.llm.words import slices, texts_of

CAPACITY = 2048
END = (0).to_bytes(4, "little")
GROUPS = 64


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids with an end id, cut only where they exceed ``capacity``.

    ``ids`` are little-endian unsigned 32-bit integers; ``part`` and ``local`` number the
    pieces of each length within the task that made them. A null text counts as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made, task = word_encoder(tokenizer), np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for part in (x for b in batches for x in slices(b, "text")):
            rows = []
            for i, ids in enumerate(encoder.encode(texts_of(part.column("text")))):
                ids += END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((i, piece, at // 4, len(own) // 4, made[len(own) // 4], own))
                    made[len(own) // 4] += 1
            place, piece, start, length, local, own = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(place)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(own, pa.binary()), pa.array([task] * len(rows), pa.int32()),
                pa.array(local, pa.int64())], ["doc_id", "piece", "start", "length", "ids", "part", "local"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, local long")


def configurations(sizes: list[int], wanted: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """How often to fill a sequence with which of the sizes (by index), to cover ``wanted`` in few sequences.

    Solved without whole numbers by the simplex method, then rounded down; what is missing is left over.
    """
    most = capacity // min(sizes)
    fits = [x for k in range(1, most + 1) for x in combinations_with_replacement(range(len(sizes)), k)
            if sum(sizes[i] for i in x) <= capacity]
    columns = np.array([np.bincount(x, minlength=len(sizes)) for x in fits], dtype=float)
    chosen = [max((j for j, x in enumerate(fits) if set(x) == {i}), key=lambda j: len(fits[j])) for i in range(len(sizes))]
    while True:
        inverse = np.linalg.inv(columns[chosen].T)
        values = columns @ inverse.sum(axis=0)  # what the sequence is worth at the sizes' present prices
        enters = int(np.argmax(values))
        times = inverse @ np.array(wanted, dtype=float)
        if values[enters] <= 1 + 1e-9:
            return [(list(fits[j]), int(t + 1e-9)) for j, t in zip(chosen, times)]
        change = inverse @ columns[enters]
        ratios = np.where(change > 1e-9, np.maximum(times, 0) / np.maximum(change, 1e-9), np.inf)
        chosen[int(np.argmin(ratios))] = enters


class _Plan:
    """Runs of sequences with equal contents, and which pieces go into them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.next = dict(counts), dict.fromkeys(counts, 0)
        self.capacity, self.sequences = capacity, 0
        self.room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs (first sequence, number)
        self.rooms: list[int] = []
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, pieces for each sequence, first sequence, offset

    def put(self, length: int, each: int, first: int, number: int, free: int) -> int:
        """``each`` pieces into each sequence of a run; returns what is then free."""
        self.places.append((length, self.next[length], each, first, self.capacity - free))
        self.next[length] += each * number
        self.left[length] -= each * number
        return free - each * length

    def keep(self, free: int, first: int, number: int) -> None:
        if free not in self.room:
            self.room[free] = []
            insort(self.rooms, free)
        self.room[free].append((first, number))

    def large(self, groups: list[list[int]]) -> None:
        """Fill configurations of rounded sizes with actual pieces of the groups."""
        waiting = [[[x, self.left[x]] for x in sorted(g, reverse=True)] for g in groups]
        wanted = [sum(n for _, n in g) for g in waiting]
        for pattern, times in configurations([max(g) for g in groups], wanted, self.capacity):
            while times:
                need: dict[tuple[int, int], int] = {}  # (group, run of it): pieces for each sequence
                taken = [0] * len(groups)
                for g in pattern:
                    at = next((i for i, (_, n) in enumerate(waiting[g]) if n > need.get((g, i), 0)), None)
                    if at is None:
                        break
                    need[g, at] = need.get((g, at), 0) + 1
                    taken[g] += 1
                if sum(taken) < len(pattern):
                    break
                number = min([times, *(waiting[g][i][1] // n for (g, i), n in need.items())])
                free = self.capacity
                for (g, i), n in need.items():
                    free = self.put(waiting[g][i][0], n, self.sequences, number, free)
                    waiting[g][i][1] -= n * number
                waiting = [[x for x in g if x[1]] for g in waiting]
                self.keep(free, self.sequences, number)
                self.sequences += number
                times -= number

    def best_fit(self) -> None:
        """The remaining pieces, longest first, each to the sequence with the least sufficient room."""
        for length in sorted(self.left, reverse=True):
            while (n := self.left[length]) > 0:
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    each = self.capacity // length
                    self.keep(self.capacity, self.sequences, -(-n // each))
                    self.sequences += -(-n // each)
                    at = bisect_left(self.rooms, length)
                free = self.rooms[at]
                first, number = self.room[free].pop()
                if not self.room[free]:
                    del self.room[free], self.rooms[at]
                each = min(free // length, n)
                used = min(number, n // each)
                if number > used:
                    self.keep(free, first + used, number - used)
                self.keep(self.put(length, each, first, used, free), first, used)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> tuple[np.ndarray, int]:
    """Places as rows (length, first rank, pieces for each sequence, first sequence, offset), and the number of sequences."""
    plan = _Plan(counts, capacity)
    plan.room[0], plan.rooms = [], []
    del plan.room[0]
    large = sorted((x for x in counts if 4 * x > capacity and x < capacity), reverse=True)
    if large:
        share, grouped, seen = max(1, sum(counts[x] for x in large) / groups), {}, 0
        for x in large:
            grouped.setdefault(int(seen / share), []).append(x)
            seen += counts[x]
        plan.large(list(grouped.values()))
    plan.best_fit()
    return np.array(sorted(plan.places), dtype=np.int64).reshape(-1, 5), plan.sequences


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Stored ``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity`` ids."""
    counts = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    counts = Scratch(pieces.sparkSession, "packing").keep("counts", counts.withColumn("before", before))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places, _ = packing_plan(lengths, capacity)
    keys = places[:, 0] << 44 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = places[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 2], "offset": found[:, 4] + nth % found[:, 2] * length.to_numpy()})

    return (join_small(pieces, counts.drop("count"), ["length", "part"], "inner")
            .withColumn("at", place("length", F.col("before") + F.col("local"))).select("*", "at.*")
            .drop("at", "before", "part", "local"))


PACKED = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each row of ``docs`` with its place: ``PACKED`` and its token ``ids``, little-endian unsigned 32-bit integers.

    Repeated rows are packed as often as they come; an empty table gives no pieces.
    """
    pieces = Scratch(docs.sparkSession, "packing").keep("pieces", token_pieces(docs, tokenizer, capacity))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity).select(*PACKED, "ids")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of the whole corpus into sequences of at most 2,048."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path()).select(*PACKED)
