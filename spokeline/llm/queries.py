"""The text operators applied to the corpus tables ``documents``, ``benchmark``, ``pages`` and ``labels`` in a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.benchmark_search import benchmark_passages, words_in
from spokeline.llm.corpus import ROW, numbered, read_table, tokenizer_file
from spokeline.llm.exact_copies import exact_copies, normalised
from spokeline.llm.key_filter import MATCHED, key_filter, matched
from spokeline.llm.main_text import main_texts
from spokeline.llm.near_copies import near_copies
from spokeline.llm.packing import pack_documents
from spokeline.llm.phrases import collocations, frequent_phrases
from spokeline.llm.reply_trees import format_trees, read_loss, read_turns, turns_as_replies
from spokeline.llm.secret_scan import labelled_tokens, secret_spans, train_ratios, written_spans
from spokeline.llm.token_counts import token_counts
from spokeline.llm.toxicity import SeverityModel, fit_severity, severity
from spokeline.llm.vector_copies import vector_copies
from spokeline.llm.web_archive import read_payloads, read_records, whole_records, with_revisits, write_archive
from spokeline.operators.stored import store
from spokeline.session import checkpoint_dir


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    docs = read_table(spark, root, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1, keep_ids=False)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of which items."""
    found = benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        words_in("ranges").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("ranges") > 0).alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, with a digest of every normalised text."""
    docs = read_table(spark, root, "documents")
    digests = numbered(docs.select("text")).select(
        F.col(ROW).alias("row"), F.sha2(normalised("text"), 256).alias("text_sha256")
    )
    return (
        exact_copies(docs)
        .join(digests, "row")
        .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    found = near_copies(read_table(spark, root, "documents"), shingle=4, percent=80)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept")
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def graded_documents(docs: DataFrame, labels: DataFrame, most: int | None = None) -> DataFrame:
    """``(text, grade)`` of all labelled documents, or of up to ``most``, picked by a hash of their ids.

    Grade 0 is not toxic, 1 toxic, 2 toxic without any quality to weigh against it.
    Of rows that repeat an id, the first one counts.
    """
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade")
    graded = labels.where("doc_id is not null and toxic is not null").select("doc_id", grade).distinct()
    texts = numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = graded.join(texts.groupBy("doc_id").agg(F.min(ROW).alias(ROW)), "doc_id")
    if most is None:
        rows = store(rows.select(ROW, "grade"), "graded-rows").rows
        labelled = matched(texts.select(ROW, "text"), F.xxhash64(ROW), key_filter(rows.select(F.xxhash64(ROW))))
        return labelled.where(MATCHED).drop(MATCHED).join(rows, ROW).drop(ROW)
    some = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    return texts.select(ROW, "text").join(F.broadcast(some.select(ROW, "grade")), ROW).drop(ROW)


def fitted_severity(docs: DataFrame, labels: DataFrame, most: int = 5_000) -> SeverityModel:
    """Severity model with features counted over all labelled documents and weights fitted on up to ``most``."""
    return fit_severity(graded_documents(docs, labels), sample=graded_documents(docs, labels, most))


def toxicity_model(spark: SparkSession, root: str, most: int = 5_000) -> SeverityModel:
    """Severity model of the labelled documents, fitted on at most ``most`` of them."""
    return fitted_severity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), most)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it is more likely toxic than not."""
    scores = severity(read_table(spark, root, "documents"), toxicity_model(spark, root))
    return scores.select(F.col("id").alias("doc_id"), "severity", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given turn by turn, and digest what is read back from the formatted text."""
    formatted = format_trees(turns_as_replies(conversations, "conv_id", "turn", "role", "text"))
    read = formatted.select(
        F.col("tree").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learnt"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_secrets(spark: SparkSession, root: str, training_docs: int = 20_000) -> DataFrame:
    """Secrets in every document: counts and digest of the known forms, and the places of all.

    The character models are trained on tokens of up to ``training_docs``
    documents, picked by a hash of their ids.
    """
    docs = read_table(spark, root, "documents")
    some = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(training_docs)
    ratios = train_ratios(labelled_tokens(docs.join(F.broadcast(some), "doc_id", "left_semi")))
    known = ["assign", "access", "hex"]
    return secret_spans(docs, ratios).select(
        F.col("id").alias("doc_id"),
        *(F.size(k).cast("bigint").alias(f"n_{k}") for k in known),
        F.sha2(written_spans(known), 256).alias("base_sha256"),
        written_spans([*known, "random"]).alias("spans"),
    )


def archived_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every page to WARC archives in a new folder and list the records that are read back.

    Without a ``path`` the archives go to the shared checkpoint folder.
    """
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/page-archive-{uuid.uuid4().hex}"
    pages = numbered(read_table(spark, root, "pages").select("page_id", "url", "html")).select(
        F.col(ROW).alias("row"), F.col("page_id").alias("id"), "url",
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    )
    write_archive(with_revisits(pages), path)

    def page_id(name: str):
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*)\.", 1), F.lit("")).cast("bigint")

    read = read_payloads(whole_records(read_records(spark, path))).select(
        "record_id", "type", "refers_to", "complete",
        F.octet_length("payload").cast("bigint").alias("bytes"), F.sha2("payload", 256).alias("digest"),
    )
    read = store(read, "archive-records").rows  # used three times, without the payloads
    stored = read.where("type = 'response'")
    responses = stored.select(
        page_id("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.lit(None).cast("bigint").alias("refers_to"), "complete",
    )
    revisits = read.where("type = 'revisit'").select("record_id", F.col("refers_to").alias("stored_id"), "complete")
    return responses.union(
        revisits.join(stored.select(F.col("record_id").alias("stored_id"), "bytes", "digest"), "stored_id", "left").select(
            page_id("record_id"), "bytes", "digest", F.lit("revisit"), page_id("stored_id"), "complete"
        )
    )


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(frequent_phrases(read_table(spark, root, "documents"), longest=4, least=30), top=2000)


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    found = vector_copies(read_table(spark, root, "embeddings"), least=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.expr("id <=> component_id").alias("kept"))
