"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents its predecessor kept and returns them with the
columns of ``documents``; the last returns the packed pieces. Between stages the
documents are written as Parquet and read again, so no stage repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.benchmark_search import benchmark_passages
from spokeline.llm.corpus import read_table, tokenizer_file
from spokeline.llm.exact_copies import exact_copies
from spokeline.llm.key_filter import without_rows
from spokeline.llm.near_copies import near_copies
from spokeline.llm.packing import pack_documents
from spokeline.llm.queries import fitted_severity
from spokeline.llm.toxicity import severity
from spokeline.operators.stored import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model = fitted_severity(docs, read_table(spark, sf_dir, "labels"))
    scores = store(severity(docs, model).select("row", "p_toxic"), "severities").rows
    return without_rows(docs, scores.where("p_toxic > 0.5").select("row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id stays."""
    return without_rows(docs, exact_copies(docs).where("not kept").select("row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, the document with the smallest id stays."""
    return without_rows(docs, near_copies(docs).where("not kept").select("row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a passage of the benchmark go."""
    found = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    hits = store(found.where(F.size("ranges") > 0).select("row"), "contaminated").rows
    return without_rows(docs, hits)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids with their places in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-")).rows
    return docs
