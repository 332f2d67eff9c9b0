"""Token totals of a corpus by source, language and tokenizer, kept up to date by signed changes.

A batch of changes is summed to one signed row per source, language and tokenizer and appended; totals are
the sum over committed batches. Nothing is counted again when documents come, go or are re-counted. A
batch has an id: committed twice, by a replay or by two attempts at once, it counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
COMMITS = "batch string, attempt string, committed_at timestamp"


def signed_changes(changes: DataFrame) -> DataFrame:
    """One row per source, language and tokenizer with the batch's change in documents and tokens.

    ``changes`` has ``change`` (``insert``, ``delete`` or ``revise``), ``tokens``, for a revision also ``tokens_before``, and the
    keys. A null count is zero; null keys are keys of their own; another kind of change is an error.
    """
    tokens, before = F.coalesce("tokens", F.lit(0)), F.coalesce("tokens_before", F.lit(0))
    kind = F.col("change")
    wrong = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(wrong.cast("int"))
    signed = F.when(kind == "insert", tokens).when(kind == "delete", -tokens).otherwise(tokens - before)
    return changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(signed).cast("bigint").alias("tokens"))


class TokenTotals:
    """The totals kept in one folder: signed rows of every attempt, and a log of commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def committed(self) -> DataFrame:
        """The attempt that counts for each batch: the first committed."""
        return self._table("commits", COMMITS).groupBy("batch").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes; False if it is committed already.

        The rows are written first and count only once the log names their attempt, so a job that dies between leaves totals as they were.
        """
        if self.committed().where(F.col("batch") == batch).count():
            return False
        attempt = self.spark.sql("SELECT uuid()").first()[0]
        signed_changes(changes).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(f"{self.folder}/deltas")
        commit = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens now, per source, language and tokenizer; keys without documents and tokens are left out."""
        rows = self._table("deltas", DELTAS + ", attempt string").join(self.committed(), "attempt", "left_semi")
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
