"""Every text operator applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.fingerprint_groups import group_near_duplicates
from orderflow.llm.language_mixture import detect_languages, fit_language_model
from orderflow.llm.length_packing import pack_by_length
from orderflow.llm.line_windows import drop_repeated_lines
from orderflow.llm.merge_codec import encode_merges
from orderflow.llm.ngram_perplexity import judge_quality
from orderflow.llm.one_bit_search import index_vectors, nearest
from orderflow.llm.piece_codec import encode_pieces
from orderflow.llm.secret_parts import find_secrets
from orderflow.llm.shard_placement import place_in_shards, rendezvous_shard
from orderflow.llm.shared import cut_lineage, table
from orderflow.llm.surrogates import replace_personal_data


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth whose labels are never learned from, so that
    accuracy can be measured on it.
    """
    docs = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    found = detect_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                        F.col("language.languages").alias("languages"))


def unrepeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier passages, with the number removed."""
    docs = table(spark, base_dir, "documents")
    return drop_repeated_lines(docs).select("doc_id", "text", "lines_removed")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets, with a digest of those that are secrets by themselves."""
    found = find_secrets(table(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        own = F.filter("secrets", lambda s: s["strong"] & (s["kind"] == F.lit(kind)))
        return F.size(own).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["strong"])
    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Every document's place in equal shards, and its shard if there were one more."""
    placed = place_in_shards(table(spark, base_dir, "documents").select("doc_id", "text"), [1.0] * shards)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Every document cut into training sequences of power-of-two lengths, with a checksum of each one's tokens.

    ``tokenizer_file`` defaults to the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_by_length(table(spark, base_dir, "documents"), file, end_id)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's SentencePiece token ids, and whether decoding them gives the text back.

    ``model_file`` defaults to the model in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, base_dir, "documents").select("doc_id", "text"), file)
    return encoded.select("doc_id", "encoded.*")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    grouped = group_near_duplicates(table(spark, base_dir, "documents"), words=4, radius=4)
    return grouped.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                          F.col("first.id").alias("component_id"))


def nearest_embeddings(spark: SparkSession, base_dir: str, count: int = 20) -> DataFrame:
    """The nearest embeddings of each twentieth one by inner product."""
    indexed = cut_lineage(index_vectors(table(spark, base_dir, "embeddings").where("vec_id is not null")))
    return nearest(indexed, indexed.where("id % 20 = 0"), count)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every document is kept by plain rules and by its language's perplexity band."""
    judged = judge_quality(table(spark, base_dir, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "perplexity", "lower", "upper")


def documents_with_surrogates(spark: SparkSession, base_dir: str, key: str = "replace this key by a secret one") -> DataFrame:
    """Every document with its personal data replaced by surrogates under ``key``."""
    return replace_personal_data(table(spark, base_dir, "documents"), key).select("doc_id", "text", "n_replaced")


def merged_tokens(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's byte-pair token ids and the text decoded from them, as digests.

    ``tokenizer_file`` defaults to the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_merges(table(spark, base_dir, "documents").select("doc_id", "text"), file)
    return encoded.select("doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("encoded.ids", " "), 256).alias("ids_sha256"),
                          F.sha2("encoded.decoded", 256).alias("decoded_sha256"))
