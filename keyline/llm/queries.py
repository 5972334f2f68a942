"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import (chat, collocations, embeddings, jaccard, langid, lexical, mixing, packing, quality,
                         secrets, toxicity, urls, warc)
from keyline.llm.storage import possible_matches, stored
from keyline.plans.tables import table
from keyline.session import fresh_dir


def fold(parts: int):
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into pieces and packed into sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity models, learned from the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").filter((fold(5) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    labelled = possible_matches(table(spark, folder, "documents").select("doc_id", "text"), labels, "doc_id")
    # One plan for all sizes: labels grow with the documents and are never sent to all tasks.
    return toxicity.train_toxicity(labelled.join(labels.hint("merge"), "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, folder))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from seekable WARC bundles."""
    bundles = fresh_dir(spark, "warc")
    records = warc.read_records(warc.archive_pages(table(spark, folder, "pages"), bundles), bundles)
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    documents = table(spark, folder, "documents")
    network = langid.train_languages(documents.filter(fold(3) != 1).select("doc_id", "text", "lang"))
    return (langid.identify_languages(documents.select("doc_id", "text"), network)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl or keep each page, by its URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = urls.filter_urls(pages, urls.train_urls(urls.labelled_urls(spark)), rules=URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "probability")


def random_string_ratios(spark: SparkSession, documents: DataFrame, *, texts: int = 1000):
    """The character models, with ordinary words from about ``texts`` of the texts, or all if fewer."""
    share = texts / max(documents.count(), 1)
    drawn = documents.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{3,}\b"), F.lit(0))).alias("word"))
    return secrets.train_random_strings(secrets.sample_strings(spark, words))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as counts and spans."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(documents, random_string_ratios(spark, documents))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether base limits and learned rules keep it."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    # The statistics are taken once; only these numbers meet the labels.
    statistics = stored(quality.text_statistics(documents).drop("text"), "statistics")
    rules = quality.learn_rules(statistics.join(table(spark, folder, "labels").select("doc_id", "quality"), "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    long = lambda *names: [F.col(n).cast("long").alias(n) for n in names]
    return (statistics.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & quality.decide(rules))
            .select("doc_id", *long("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
                    "base_failed", "kept"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word runs agree to nine tenths."""
    return jaccard.jaccard_components(table(spark, folder, "documents"), words=3, percent=90)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled embeddings whose cosine reaches 0.93."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, as digests of what is read back from the output."""
    read = chat.format_chats(conversations).withColumn("turns", chat.read_chat(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.withColumn("learned", chat.learned_text(F.col("turns"), F.col("mask")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in the documents of each language."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return lexical.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
