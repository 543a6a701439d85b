"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote.  Toxic documents go first, then all
but one of each group of near duplicates; personal data is replaced in what stays;
the documents are put in an order that mixes their sources; and their tokens are
packed in that order into sequences of fixed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiostream.llm import mixing, near_dedup, packing, pseudonyms, toxicity
from cardiostream.llm.queries import EXAMPLE_KEY
from cardiostream.llm.tables import read, stored
from cardiostream.llm.tokens import tokenizer_path

#: Documents whose word shingles overlap by so much of their union count as near duplicates.
SHARED_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs, SHARED_PERCENT)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pseudonyms.pseudonymize(docs, EXAMPLE_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed in the mixed order, which is worked out again: files are not read back in the order of their rows."""
    return packing.pack(mixing.in_mixed_order(docs), tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
