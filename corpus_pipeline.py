"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns training sequences. ``run`` applies
all stages and stores the documents between them, so that no stage runs twice.
"""

import os

from pyspark.sql import functions as F

from orderflow.llm.fingerprint_groups import keep_first_of_groups
from orderflow.llm.language_mixture import UNDETERMINED, fit_language_model, language_of
from orderflow.llm.length_packing import pack_by_length
from orderflow.llm.line_windows import drop_repeated_lines
from orderflow.llm.secret_parts import mask_secrets
from orderflow.llm.shared import stored

END_OF_TEXT = 2


def with_known_language(spark, docs, sf_dir):
    """Drop documents without a recognisable language; the rest carry the language found."""
    language = language_of(fit_language_model(docs), F.col("text"), spark.sparkContext)
    found = docs.select(F.struct("*").alias("row"), language.alias("language")).where(F.col("language.lang") != UNDETERMINED)
    return found.select(*[F.col("language.lang") if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def without_repeated_lines(spark, docs, sf_dir):
    """Remove lines of repeated passages, and documents of which nothing is left."""
    left = drop_repeated_lines(docs).where((F.col("lines_removed") == 0) | (F.trim("text", F.lit(" \n\t\r")) != ""))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark, docs, sf_dir):
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_first_of_groups(docs, words=4, radius=4)


def with_masked_secrets(spark, docs, sf_dir):
    """Replace credentials in the texts by a mask."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed_sequences(spark, docs, sf_dir):
    """Cut the documents into training sequences of power-of-two lengths."""
    return pack_by_length(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("language identification", with_known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("secret masking", with_masked_secrets),
    ("packing", packed_sequences),
]


def run(spark, sf_dir):
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    *filters, (_, last) = STAGES
    for _, stage in filters:
        docs = stored(stage(spark, docs, sf_dir))
    return last(spark, docs, sf_dir)
