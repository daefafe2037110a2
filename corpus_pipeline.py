"""Prepare a training corpus: filter, deduplicate, redact, mix and pack.

Each stage takes what its predecessor kept, with the columns of ``documents``; the
last one returns the packed sequences, a row for each piece of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.jaccard_join import keep_one_of_each
from paddock.llm.packing import pack_documents
from paddock.llm.personal_data import find_spans, redacted, train_classifier
from paddock.llm.rule_forest import fit_rules, keep_good
from paddock.llm.scratch import Scratch
from paddock.llm.source_mixture import mix_sources
from paddock.llm.tokens import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, fit_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; texts without any stay as they are, null included."""
    found = find_spans(docs, train_classifier(docs))
    text = F.when(F.size("spans") > 0, redacted()).otherwise(F.col("doc.text"))
    length = F.when(F.size("spans") > 0, F.length(redacted())).otherwise(F.col("doc.n_chars"))
    changed = {"text": text, "n_chars": length.cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": text}
    return found.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    copies = F.explode(F.expr("sequence(1, copies)"))
    return mix_sources(docs).where("copies > 0").select("doc", copies.alias("copy")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mix and pack it: the rows of a sequence lie together, in order, with their token ids."""
    return pack_documents(docs, tokenizer_path()).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's rows stored before the next one reads them."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(name, stage(spark, docs, tables_dir))
    return docs
