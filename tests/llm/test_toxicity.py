"""Toxicity on held-out documents. The insults and all other words are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftload.llm import toxicity

STEMS, ENDINGS = ["zwock", "brunft"], ["", "en", "isch", "ü", "ling", "haft"]


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(6)
    parts = ["an", "el", "ro", "ti", "mu", "sen", "ka", "do", "li", "ver"]
    texts, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(rng.integers(5, 200))]
        if i % 6 == 0:
            for at in rng.integers(len(words), size=1 + len(words) // 40):
                words[at] = (rng.choice(STEMS) + rng.choice(ENDINGS)).upper()
        texts.append(" ".join(words))
        labels.append((i, int(i % 6 == 0)))
    return texts, labels


def test_held_out_insults_are_found_and_named(spark, corpus):
    texts, labels = corpus
    long = " ".join(texts[1:6] * 300)
    insulting = " ".join("zwockhaft" if i % 40 == 0 else w for i, w in enumerate(long.split()))
    odd = [(None, None), (1000, None), (1001, ""), (1002, " \n!"), (1003, insulting), (1004, long)]
    docs = spark.createDataFrame([*enumerate(texts), *odd], "doc_id bigint, text string").withColumn("toxic", F.lit("clashing")).withColumn("_toxic", F.lit(1))
    known = spark.createDataFrame([*labels[:600], (None, 1), (5, None), (0, 0)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r for r in toxicity.rate(docs, known).collect()}
    assert len(found) == len(texts) + 6
    right = [(found[i]["probability"] >= 0.7) == bool(y) for i, y in labels[600:]]
    assert np.mean(right) > 0.97
    assert found[1003]["probability"] > 0.7 > found[1004]["probability"] and found[1003]["word"] == "zwockhaft"
    assert {found[i]["word"] for i in (None, 1000, 1001, 1002)} == {None}
    assert all(found[i]["probability"] < 0.1 for i in (None, 1000, 1001, 1002))


def test_labels_of_one_kind_or_none(spark, corpus):
    docs = spark.createDataFrame(list(enumerate(corpus[0][:40])), "doc_id bigint, text string")
    for known in ([], [(i, 0) for i in range(40)]):
        rated = toxicity.rate(docs, spark.createDataFrame(known, "doc_id bigint, toxic int")).collect()
        assert len({round(r["probability"], 6) for r in rated}) == 1 and rated[0]["probability"] < 0.5
    assert toxicity.rate(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int")).count() == 0


def test_shared_probabilities_stay_within_one():
    letters = toxicity.Letters(pa.array([b"aba", b"abc", b"b", b"cab", b"abab"]))
    assert letters.starts.tolist() == [0, 4, 8, 10, 14] and len(letters.sequence) == len("aba abc b cab abab ")
    distinct = np.unique(letters.sequence, return_index=True)[1]
    shared, context = toxicity.backoff(letters.windows(distinct)), letters.context[distinct]
    assert (shared > 0).all() and all(shared[context == c].sum() <= 1 + 1e-9 for c in np.unique(context))
