"""Collocations equal SQL that counts every word sequence."""

from __future__ import annotations

import random

import duckdb
import pytest

from clickcredit.llm import phrases
from clickcredit.llm.phrases_sql import COLLOCATIONS_SQL

DOCS = "doc_id long, text string, lang string, n string, rank int"


def assert_equals_sql(documents, folder: str):
    documents.write.mode("overwrite").parquet(folder)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/*.parquet')")
        expected = con.execute(COLLOCATIONS_SQL)
        columns, rows = [c[0] for c in expected.description], expected.fetchall()
    found = phrases.collocations(documents)
    assert found.columns == columns
    assert sorted(map(tuple, found.collect())) == sorted(rows)
    return rows


def made_up(seed: int = 1) -> list[tuple]:
    """Words that follow each other often or seldom, with odd white space, breaks and very frequent words."""
    rng = random.Random(seed)
    words = ["the"] * 8 + ["New", "york", "City", "of", "a", "a", "é\u0001", "é", "naïve", "x y"] + [f"w{k}" for k in range(8)]
    gaps = [" "] * 12 + ["  ", "\t", ", ", "\n", "\r\n", ".", " ; ", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice((3, 50, 400)))) for _ in range(120)]
    texts += ["ha " * 500, "new york city hall " * 40, "ta ta " * 900, "", " .,\n", None, "one"]
    return [(k, text, rng.choice(["en", "en", "de", None]), "other", k) for k, text in enumerate(texts + texts[:9])]


@pytest.mark.parametrize("partitions", [None, 23])
def test_odd_texts(spark, scratch, partitions):
    conf = {"spark.sql.shuffle.partitions": str(partitions or 8), "spark.sql.adaptive.coalescePartitions.enabled": str(not partitions).lower()}
    previous = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        rows = assert_equals_sql(spark.createDataFrame(made_up(), DOCS).repartition(partitions or 2), f"{scratch}/docs")
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert len(rows) > 50 and {r[0] for r in rows} == {"en", "de", "und"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, test_data_dir, scratch, folder):
    assert_equals_sql(spark.read.parquet(f"{test_data_dir}/{folder}/documents.parquet"), f"{scratch}/docs")


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)], [(1, "only a few words", "en", None, None)]])
def test_no_phrases(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, DOCS)).collect() == []


def test_unseen_pairs_taken_for_frequent_ones_change_nothing(spark, monkeypatch):
    documents = spark.createDataFrame(made_up(2), DOCS)
    exact = sorted(map(tuple, phrases.collocations(documents).collect()))
    found = phrases._Frequent.__init__

    def everything(self, *args):
        found(self, *args)
        self.bitmap |= 255

    monkeypatch.setattr(phrases._Frequent, "__init__", everything)
    assert sorted(map(tuple, phrases.collocations(documents).collect())) == exact
