"""Quality rules: an isolation forest over the statistics that rules look at.

Two fixed rules reject documents outright: fewer than 50 words, or more than half
of the words inside three-word windows that the text repeats. The others are judged
by how quickly random splits isolate their statistics from those of good documents.
The forest is fitted on a bounded sample of labelled documents, and the score beyond
which a document goes is calibrated on the same rows; every document is then scored
on its whole text, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import slices, texts_of, windows, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_SMALL = np.isin(np.arange(256), range(97, 123))
_MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
_WORD_START = np.array([i not in (32, 9, 10, 11, 12, 13) and i & 0xC0 != 0x80 for i in range(256)])


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    found = windows(hashes, 3)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.isin(found, twice)
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(3):
        covered[i:len(hit) + i] |= hit
    return int(covered.sum())


def statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the counts named in ``COUNTS``, and the features the forest splits on."""
    counts = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    more = np.zeros((len(texts), 3))
    for first, hashes, at in word_hashes(texts):
        for i in range(len(at) - 1):
            own = hashes[at[i]:at[i + 1]]
            counts[first + i, 0] = len(own)
            counts[first + i, 4] = repeated_words(own)
    for i, text in enumerate(texts):
        tally = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        lines = [x for x in text.split(b"\n") if x.strip()]
        counts[i, 1:4] = tally[_WORD_START].sum(), tally[_SYMBOLS].sum(), len(lines) - len(set(lines))
        more[i] = tally[_CAPITALS].sum(), tally[_SMALL].sum(), tally[_MARKS].sum()
    # Each share is drawn towards a usual value by 50 words, as it varies much in short texts.
    words = counts[:, 0] + 50
    features = np.column_stack([
        (counts[:, 1] + 250) / words, np.sqrt(counts[:, 2] / words), np.maximum(counts[:, 4] / words - 0.25, 0),
        (more[:, 0] + 10) / (more[:, :2].sum(axis=1) + 250), (more[:, 2] + 5) / words,
    ])
    return counts, features


def rule_failures(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def _expected_path(n: int) -> float:
    """Mean depth at which a random tree over ``n`` rows isolates one of them."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random trees as arrays; node 0 is a tree's root and a leaf is its own child."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    usual: float
    threshold: float = np.inf

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        size = 2 ** (depth + 1)
        feature, value = np.zeros((trees, size), dtype=np.int64), np.zeros((trees, size))
        child, path = np.tile(np.arange(size), (trees, 1)), np.zeros((trees, size))
        for t in range(trees):
            todo, used = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])], 1
            while todo:
                node, level, own = todo.pop()
                low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
                open_to = np.flatnonzero(high > low)
                if level == depth or not len(open_to):
                    path[t, node] = level + _expected_path(len(own))
                    continue
                f = rng.choice(open_to)
                cut = rng.uniform(low[f], high[f])
                feature[t, node], value[t, node], child[t, node] = f, cut, used
                todo += [(used, level + 1, own[own[:, f] <= cut]), (used + 1, level + 1, own[own[:, f] > cut])]
                used += 2
        return cls(feature, value, child, path, depth, max(_expected_path(sample), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: short paths give high scores."""
        trees, at = np.arange(len(self.child)), np.zeros((len(rows), len(self.child)), dtype=np.int64)
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            below = self.child[trees, at]
            right = rows[line, self.feature[trees, at]] > self.value[trees, at]
            at = np.where(below == at, at, below + right)
        return 2 ** (-self.path[trees, at].mean(axis=1) / self.usual)

    def calibrate(self, scores: np.ndarray, good: np.ndarray, care: float = 30.0) -> None:
        """Put the threshold where the share of bad rows above it, less ``care`` times that of good rows, is largest."""
        if good.all() or not good.any():
            return
        order = np.argsort(-scores, kind="stable")
        bad_above = np.cumsum(~good[order]) / (~good).sum()
        good_above = np.cumsum(good[order]) / good.sum()
        gain = bad_above - care * good_above
        ordered = scores[order]
        gain[:-1][ordered[:-1] == ordered[1:]] = -np.inf  # equal scores stay together
        best = int(np.argmax(gain))
        if gain[best] > 0:
            below = ordered[best + 1] if best + 1 < len(ordered) else ordered[best]
            self.threshold = float((ordered[best] + below) / 2) if below < ordered[best] else float(np.nextafter(below, 0))


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> IsolationForest | None:
    """A calibrated forest from at most ``max_labelled`` labelled documents, or None without any good one.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). The rows with
    the smallest hashes of their ids are taken, so that reruns agree.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for b in batches for x in slices(b, "text")):
            counts, features = statistics(texts_of(part.column("text")))
            left = ~rule_failures(counts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").filter(pa.array(left)),
                "quality": part.column("quality").cast(pa.int32()).filter(pa.array(left)),
                "features": pa.array(list(features[left]), pa.list_(pa.float64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (found.mapInArrow(measured, f"doc_id {kind}, quality int, features array<double>")
            .orderBy("doc_id", "features").limit(max_labelled).collect())
    good = np.array([r.quality == 1 for r in rows], dtype=bool)
    if not good.any():
        return None
    features = np.array([r.features for r in rows])
    # Anomalies must be rare for random splits to isolate them: bad rows are thinned to a twentieth of the good.
    rare = np.flatnonzero(~good)[:max(1, int(good.sum()) // 20)]
    forest = IsolationForest.fit(np.concatenate([features[good], features[rare]]))
    forest.calibrate(forest.scores(features), good)
    return forest


def _verdict(forest: IsolationForest | None, texts: list[bytes]):
    counts, features = statistics(texts)
    failed = rule_failures(counts)
    scores = forest.scores(features) if forest else np.zeros(len(texts))
    return counts, failed, scores, ~failed & (scores <= (forest.threshold if forest else np.inf))


def judge_documents(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """Per document: its id, the counts, ``base_failed``, the anomaly ``score`` and ``kept``.

    A null text counts as empty and fails; without a forest only the fixed rules decide.
    Repeated rows are judged alike; other columns of ``docs`` are not read.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for b in batches for x in slices(b, "text")):
            counts, failed, scores, kept = _verdict(forest, texts_of(part.column("text")))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | dict(zip(COUNTS, counts.T))
                                             | {"base_failed": failed, "kept": kept, "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """The rows of ``docs`` that are kept, with all of their columns as they are."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for b in batches for x in slices(b, "text")):
            yield part.filter(pa.array(_verdict(forest, texts_of(part.column("text")))[3]))

    return docs.mapInArrow(kept, docs.schema)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every document, with rules calibrated on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(docs, fit_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
