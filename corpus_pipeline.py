"""Prepare a document table for training: fit documents, one of each near copy, free of test items, as token ids.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``, ``labels.parquet`` and
``benchmark.parquet`` and the environment variable ``TOKENIZER_DIR`` names the folder of the tokenizer file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftload.llm import bpe, decontaminate, quality, simhash
from driftload.session import written

#: Each stage takes (spark, documents, folder). All but the last return the columns of the documents.
STAGES = [
    ("quality classifier", quality.drop_unfit),
    ("near-duplicate removal", simhash.keep_one_of_each),
    ("benchmark decontamination", decontaminate.drop_contaminated),
    ("tokenization", bpe.tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the whole document table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
