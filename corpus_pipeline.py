"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written and read again as
the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import jaccard, mixing, packing, queries, secrets, toxicity
from keyline.llm.storage import stored
from keyline.plans.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, folder), score="_toxic")
    return scored.filter("_toxic < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word runs.

    Id and text together stand for a document, so ids may repeat or be null. Of rows that are equal in
    both, one stays.
    """
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = stored(jaccard.jaccard_components(keyed, id_column="_key"), "near-copies")
    copies = groups.filter("_key <> component_id").select("_key")
    repeated = groups.groupBy("_key").count().filter("count > 1").select("_key")
    single = keyed.join(copies.unionByName(repeated), "_key", "left_anti")
    one_of_each = (keyed.join(repeated, "_key", "left_semi").join(copies, "_key", "left_anti")
                   .dropDuplicates(["_key"]))
    return single.unionByName(one_of_each).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    found = secrets.find_secrets(docs, queries.random_string_ratios(spark, docs))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights.

    Id and text together stand for a document, so ids may repeat or be null. Rows that are equal
    in both share their copies.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    copies = (mixing.mix_sources(keyed, id_column="_key").groupBy("_key")
              .agg((F.sum("copies") / F.count("*")).alias("_copies")).filter("_copies > 0"))
    # A share of a copy becomes a whole one by chance; without repeated rows there is none.
    number = F.floor(F.col("_copies") + F.rand(0)).cast("int")
    return (keyed.join(copies, "_key").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), number)))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents and the training sequence that holds each."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scan", redact_secrets),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
