"""Token totals kept up to date by signed changes.

A batch brings new, revised and deleted documents.  What the ledger last said about
them is taken off, what holds now is added, and the difference is summed by source,
language and tokenizer version.  Totals are the sum of all differences, so counting
never starts anew.  A batch counts once its name stands in the commit log: a batch
that failed half-way left files that nobody reads, and one that is sent again finds
its name and changes nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import encoder

KEYS = ["source", "lang", "tokenizer_version"]
ENTRY = "doc_id long, source string, lang string, tokenizer_version string, docs long, tokens long"
COMMIT = "batch string, folder string"


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text; null counts as empty."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer).encode
        parts = np.array_split(np.arange(len(texts)), len(texts) // 500 + 1)
        return pd.Series([len(ids) for part in parts for ids in encode(texts.iloc[part].tolist())], dtype="int64")

    return count(text.cast("string"))


class TokenLedger:
    """Signed per-document entries and their sums, in a folder of the shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], COMMIT).write.mode("append").parquet(f"{path}/commits")

    def _commits(self) -> dict[str, str]:
        """Folder of each committed batch; one short row per batch."""
        rows = self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits").collect()
        return {row.batch: row.folder for row in sorted(rows, reverse=True)}

    def _read(self, part: str, schema: str) -> DataFrame:
        folders = [f"{self.path}/{folder}/{part}" for folder in self._commits().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def apply(self, batch: str, changes: DataFrame, tokenizer: str, version: str) -> bool:
        """Commit `changes` (doc_id, text, source, lang, deleted) under the name `batch`; False if it is known.

        Each doc_id should come once in a batch; of several rows the one with the
        largest text holds, and any that is not deleted before one that is.  Deleting
        an unknown document changes nothing.  Null sources and languages are groups
        of their own; rows without doc_id are left out.
        """
        if batch in self._commits():
            return False
        folder = f"batches/{uuid.uuid4().hex}"
        alive = ~F.coalesce(F.col("deleted"), F.lit(False))
        text = F.when(alive, F.col("text"))
        new = changes.where("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.col("lang").cast("string"),
            F.lit(version).alias("tokenizer_version"),
            alive.cast("long").alias("docs"),
            token_count(text, tokenizer).alias("tokens"),
        )
        fields = F.struct("docs", "tokens", "source", "lang", "tokenizer_version")
        new = new.groupBy("doc_id").agg(F.max(fields).alias("now")).select("doc_id", "now.*")
        new.write.parquet(f"{self.path}/{folder}/now")
        new = self.spark.read.schema(new.schema).parquet(f"{self.path}/{folder}/now")

        before = self._read("entries", ENTRY).join(new.select("doc_id"), "doc_id", "left_semi")
        before = before.groupBy("doc_id", *KEYS).agg((-F.sum("docs")).alias("docs"), (-F.sum("tokens")).alias("tokens"))
        entries = before.where("docs <> 0 OR tokens <> 0").unionByName(new.where("docs > 0"))
        entries.write.parquet(f"{self.path}/{folder}/entries")
        written = self.spark.read.schema(ENTRY).parquet(f"{self.path}/{folder}/entries")
        sums = written.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{self.path}/{folder}/sums")
        commit = self.spark.createDataFrame([(batch, folder)], COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer_version, docs and tokens of all that is there now."""
        sums = self._read("sums", "source string, lang string, tokenizer_version string, docs long, tokens long")
        return sums.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs > 0")
