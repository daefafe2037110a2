"""Exact deduplication: the state of the stream and the full comparison behind it."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from paddock.llm import seen_texts

TEXTS = [(7, "a b"), (3, "a \t\n b"), (9, None), (4, ""), (5, " a b"), (6, "A b"), (8, "a b"), (1, "é" * 70_000), (2, "é" * 70_000),
         (10, " "), (11, "\n")]


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    return {(key, min(ids), len(ids), key == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for key in ids}


def found(df):
    return {tuple(x) for x in df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}


def test_equal_texts_keep_the_smallest_id(spark, workdir):
    spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("file", F.lit("x")) \
        .repartition(3).write.parquet(f"{workdir}/documents.parquet")
    assert found(seen_texts.exact_copies(spark, workdir)) == expected(TEXTS)


def test_shared_digests_are_told_apart_by_the_whole_text(spark, workdir):
    """With a digest of one byte most texts collide."""
    rows = TEXTS + [(20 + i, f"text {i % 400}") for i in range(900)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/t")
    weak = seen_texts.find_copies(spark, f"{workdir}/t", digest=lambda text: F.unhex(F.substring(F.md5(text), 1, 2)))
    got = {(x.place.id, x.first.id, x.copies) for x in weak.collect()}
    assert got == {x[:3] for x in expected(rows)}


def test_later_files_meet_what_was_seen_before(spark, workdir):
    table, state = f"{workdir}/t", f"{workdir}/state"
    for part in ([(5, "x"), (6, "y")], [(2, "x"), (9, "y"), (7, "z")]):
        spark.createDataFrame(part, "doc_id long, text string").write.mode("append").parquet(table)
        seen_texts.remember(spark, table, state)
    seen_texts.remember(spark, table, state)  # nothing new: nothing counts twice
    assert sorted((x["first"].id, x.copies) for x in seen_texts.remembered(spark, state).collect()) == [(2, 2), (6, 2), (7, 1)]


def test_rows_that_also_share_their_id_leave_one(spark, workdir):
    spark.createDataFrame([(1, "x"), (1, "x"), (2, "x")], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    assert sorted(x.kept for x in seen_texts.exact_copies(spark, workdir).collect()) == [False, False, True]


def test_empty_table(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    assert seen_texts.exact_copies(spark, workdir).count() == 0


def test_session_settings_are_left_as_they_were(spark, workdir):
    key = next(iter(seen_texts.ON_DISK))
    before = spark.conf.get(key, None)
    spark.createDataFrame([(1, "x")], "doc_id long, text string").write.parquet(f"{workdir}/t")
    seen_texts.remember(spark, f"{workdir}/t", f"{workdir}/state")
    assert spark.conf.get(key, None) == before


def test_missing_column_fails(spark, workdir):
    spark.range(3).write.parquet(f"{workdir}/t")
    with pytest.raises(Exception, match="doc_id"):
        seen_texts.find_copies(spark, f"{workdir}/t")
