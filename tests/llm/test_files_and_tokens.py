"""Token ids against the library, files that are read side by side, and rows that share an id."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import token_files, tokens, warc
from paddock.llm.scratch import Scratch


def test_ids_of_random_unicode_equal_the_library():
    """Short made-up words of letters, marks, digits and signs, many of which change when lower-cased or normalised."""
    pick = random.Random(6)
    signs = [chr(c) for c in (*range(33, 127), *range(0xA1, 0x250), *range(0x300, 0x310), 0x345, 0x37A, 0x3A3, 0x3C2, 0x1E9E, 0x1F88, 0x2126, 0x212A,
                              0xFB01, 0x4E2D, 0xAC00, 0x0E33, 0x0661, 0x1F600, 0xA0, 0x85, 0x1C, 0x200D, 0x10400)]
    words = ["".join(pick.choices(signs, k=pick.randint(1, 5))) + pick.choice(["", ".", ",", "..", ".,"]) for _ in range(30_000)]
    words += [x + stop for x in signs for stop in ".,"] + ["İ.", "DİYARBAKIR'DAKİ,", "Kİ."]
    texts = [" ".join(words[i:i + 20]) for i in range(0, len(words), 20)]
    path = tokens.tokenizer_path()
    got = tokens.WordEncoder(path).encode([x.encode() for x in texts])
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    wrong = [x for x, a, b in zip(texts, got, want) if np.frombuffer(a, "<u4").tolist() != b.ids]
    assert wrong == []


def tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_files_are_read_side_by_side(spark):
    scratch = Scratch(spark, "test")
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("http://a.b/c").alias("url"), F.col("id").cast("string").alias("html"))
    archives = scratch.keep("archives", warc.write_archives(pages.repartition(8), scratch.folder("warc")))
    assert archives.count() == 8 and tasks(warc.read_archives(archives, f"{scratch.path}/warc")) >= 5
    docs = pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"))
    files = scratch.keep("files", token_files.write_token_files(docs, tokens.tokenizer_path(), scratch.folder("tokens")))
    assert files.count() == 1 or tasks(token_files.read_token_files(files, f"{scratch.path}/tokens")) > files.count() / 2


def test_archives_give_back_every_page(spark, workdir):
    rows = [(1, None), (2, ""), (3, "<p>é</p>"), (4, "<p>é</p>"), (5, "x" * 100_000), (7, "<p>é</p>")]
    spark.createDataFrame([(i, "http://a.b/", h, 1) for i, h in rows], "page_id long, url string, html string, digest int").write.parquet(f"{workdir}/pages.parquet")
    last = {h or "": i for i, h in rows}
    want = {(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
             "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else last[h or ""]) for i, h in rows}
    assert {tuple(r)[:5] for r in warc.archived_pages(spark, workdir).collect()} == want


@pytest.fixture()
def texts():
    pick = random.Random(8)
    return [" ".join(f"w{pick.randrange(5000)}" for _ in range(80)) for _ in range(4)]
