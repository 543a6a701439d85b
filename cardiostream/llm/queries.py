"""The document operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (cotraining, fill_middle, host_quality, mixing, near_dedup, packing, pseudonyms, repeated_passages,
               simhash, token_files, toxicity, vector_codes)
from .tables import read
from .tokens import tokenizer_path

#: Key of the pseudonyms that the query makes; jobs pass a secret of their own.
EXAMPLE_KEY = "example key"


def host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules by document and by host."""
    return host_quality.apply_rules(read(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of its sources."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and mailboxes replaced."""
    return pseudonyms.pseudonymize(read(spark, tables_dir, "documents"), EXAMPLE_KEY)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in packed sequences."""
    packed = packing.pack(read(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.drop("ids")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their edited texts."""
    return simhash.fingerprint_documents(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores learned from the labelled documents by co-training."""
    return cotraining.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to compact files and read back."""
    return token_files.write_and_read(read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out third."""
    return toxicity.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that each group keeps."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"))


def fill_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut for filling in its middle, with digests of the example and of the text rebuilt from it."""
    examples = fill_middle.fill_in_middle(read(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.withColumns({
        "output_sha256": digest(F.col("output")),
        "restored_sha256": digest(fill_middle.restored(F.col("output"), F.col("form"))),
    }).drop("output")


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors compressed to one byte for each of their four parts."""
    return vector_codes.compress(read(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a digest of what is left."""
    cut = repeated_passages.cut_repeats(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
