"""Token ids in binary files, each packed into as many bits as the vocabulary needs.

A file holds blocks of ``BLOCK`` ids, then an index: where each block and each document
starts. Any range of ids can be read by itself, and a block is unpacked by numpy at once.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, open_folder, spread
from paddock.llm.tokens import tokenizer_path, word_encoder
from paddock.llm.words import slices, texts_of

MAGIC = b"BITIDS01"
BLOCK = 1 << 16  # ids; a multiple of 8, so that each block ends with a whole byte
END = 2
FOOTER = "<8sIIQQQ"  # magic, bits, ids in a block, ids, blocks, documents
FOOTER_SIZE = struct.calcsize(FOOTER)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, least significant bit first; eight ids fill ``bits`` bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits + 8), dtype=np.uint8)
    for i in range(8):
        at, shift = divmod(i * bits, 8)
        out[:, at:at + 8] |= (rows[:, i] << np.uint64(shift)).astype("<u8")[:, None].view(np.uint8)
    return out[:, :bits].tobytes()


def unpack_bits(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of :func:`pack_bits`."""
    rows = np.frombuffer(data, dtype=np.uint8).reshape(-1, bits)
    rows = np.concatenate([rows, np.zeros((len(rows), 8), dtype=np.uint8)], axis=1)
    out = np.empty((len(rows), 8), dtype=np.uint32)
    for i in range(8):
        at, shift = divmod(i * bits, 8)
        word = np.ascontiguousarray(rows[:, at:at + 8]).view("<u8")[:, 0]
        out[:, i] = (word >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:n]


class TokenFile:
    """Random access to the ids and documents of one file."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        magic, self.bits, self.block, self.n, blocks, docs = struct.unpack(FOOTER, file.read_at(FOOTER_SIZE, size - FOOTER_SIZE))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        index = file.read_at(8 * (blocks + 1 + docs + 1 + docs) + docs, size - FOOTER_SIZE - 8 * (blocks + 2 * docs + 2) - docs)
        self.offsets = np.frombuffer(index, "<u8", blocks + 1)
        self.starts = np.frombuffer(index, "<u8", docs + 1, 8 * (blocks + 1)).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 8 * (blocks + docs + 2))
        self.missing = np.frombuffer(index, "u1", docs, 8 * (blocks + 2 * docs + 2)).astype(bool)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``, reading only the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, dtype=np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        return unpack_bits(data, self.bits, stop - first * self.block)[start - first * self.block:]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode ``docs`` in ascending order of ``doc_id`` into files under ``folder``; one row for each file.

    ``part`` orders the files. Files of failed attempts may remain in the folder but have no row.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (files, path) = word_encoder(tokenizer), open_folder(folder)
        bits = max(1, (encoder.vocabulary - 1).bit_length())
        name = f"{path}/ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.bin"
        offsets, starts, doc_ids, waiting, held, n = [0], [0], [], [], 0, 0
        with files.open_output_stream(name) as out:
            def flush(all_left: bool) -> None:
                nonlocal waiting, held
                ids = np.concatenate(waiting) if waiting else np.zeros(0, np.uint32)
                end = len(ids) if all_left else len(ids) // BLOCK * BLOCK
                for at in range(0, end, BLOCK):
                    data = pack_bits(ids[at:min(end, at + BLOCK)], bits)
                    out.write(data)
                    offsets.append(offsets[-1] + len(data))
                waiting, held = [ids[end:]], len(ids) - end

            for part in (x for b in batches for x in slices(b, "text")):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts_of(part.column("text")))):
                    waiting += [np.frombuffer(ids, "<u4"), np.array([END], np.uint32)]
                    n += len(ids) // 4 + 1
                    held += len(ids) // 4 + 1
                    starts.append(n)
                    doc_ids.append(doc_id)
                    if held >= 16 * BLOCK:
                        flush(False)
            flush(True)
            out.write(np.array(offsets, "<u8").tobytes() + np.array(starts, "<u8").tobytes()
                      + np.array([x or 0 for x in doc_ids], "<i8").tobytes() + bytes(x is None for x in doc_ids)
                      + struct.pack(FOOTER, MAGIC, bits, BLOCK, n, len(offsets) - 1, len(doc_ids)))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [name], "ids": [n]})

    text = F.xxhash64("text")  # parts documents that share an id
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id", text)
            .sortWithinPartitions("doc_id", text).mapInArrow(write, "part int, path string, ids long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document in ``files``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(folder)[0]
        for path, before in ((r["path"], r["before"]) for b in batches for r in b.to_pylist()):
            with store.open_input_file(path) as file:
                tokens, first = TokenFile(file), 0
                while first < len(tokens.doc_ids):
                    last = max(first + 1, int(np.searchsorted(tokens.starts, tokens.starts[first] + 16 * BLOCK)) - 1)
                    at = tokens.starts[first:last + 1]
                    ids = tokens.ids(int(at[0]), int(at[-1])).astype("<u4").tobytes()
                    cuts = (4 * (at - at[0])).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(tokens.doc_ids[first:last], mask=tokens.missing[first:last]), pa.array(at[:-1] + before),
                        pa.array(np.diff(at)), pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    return (spread(files.select("path", before.alias("before")))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def encode_to_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all ``docs`` to files of packed ids and read them back.

    A null text counts as empty and has only the end id; a null ``doc_id`` comes first.
    Repeated rows are written as often as they come; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "token-files")
    folder = scratch.folder("files")
    return read_token_files(scratch.keep("list", write_token_files(docs, tokenizer, folder)), folder)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's ids as the files give them back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_to_files(docs, tokenizer_path()).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
