"""Turn raw documents into token sequences for training, in five stages.

Each stage works on what the one before kept, and is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table, stored
from lendscope.llm.decontamination import find_leaks
from lendscope.llm.language import UNKNOWN, held_out, predict_language, train_network
from lendscope.llm.lines import drop_repeated_lines, empty_index
from lendscope.llm.near_duplicates import near_duplicate_groups
from lendscope.llm.pieces import encode_documents, model_path


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without text in any language; the others get a language if they had none."""
    network = train_network(docs.where(~held_out()), F.col("lang"))
    predicted = predict_language(docs, network)
    if network is not None:
        predicted = predicted.where(F.col("lang_pred") != UNKNOWN)
    return predicted.withColumn("lang", F.coalesce("lang", F.expr(f"nullif(lang_pred, '{UNKNOWN}')"))).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave lines that ten or more documents hold in the first of them only.

    Documents of which nothing is left go: all they said stands in others.
    """
    cleaned = drop_repeated_lines(docs, empty_index(spark, 10).add(docs))
    cleaned = cleaned.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S"))
    return cleaned.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows with the same text and the same id, or none, are one document, of which one row stays.
    """
    groups = near_duplicate_groups(docs).where("doc_id <=> component_id and text_hash = component_hash")
    kept = stored(groups.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies")), "first-of-groups")

    def rows(condition: str) -> DataFrame:
        keys = kept.where(condition)
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_hash"]), "left_semi")

    return rows("copies = 1").unionByName(rows("copies > 1").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Id and text together tell which: a document without an id goes too, another text under the same id stays.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    leaks = find_leaks(docs.select(key.alias("key"), "text"), read_table(spark, source_dir, "benchmark"), "key")
    leaked = leaks.select("key").distinct()
    return docs.join(leaked, key == leaked["key"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the texts, and tell whether the ids decode to them."""
    encoded = encode_documents(docs, model_path())
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-").lower())
    return docs
