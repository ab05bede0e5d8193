"""Every stage of the corpus pipeline on rows without ids, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clickcredit.llm import decontamination

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"


def prose(rng: random.Random, n: int) -> str:
    syllables = "ka lo mi ne tu ra si po de ga".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents (good ones, junk, copies, one with a benchmark passage), some without an id."""
    rng = random.Random(9)
    good = [prose(rng, rng.choice((40, 120))) for _ in range(120)]
    passage = prose(rng, 40)
    texts = [*good, *good[:10], f"{prose(rng, 30)} {passage} {prose(rng, 30)}", *(f"{k}### $$$ %%% &&& " * 30 for k in range(30)), None, ""]
    rows = [(None if k % 11 == 0 else k, t, "en", f"s{k % 2}", 0, "x", "y") for k, t in enumerate(texts)]
    rows += rows[1:4]
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(k, 0 if t and "###" in t else 1, 0) for k, t in enumerate(texts) if t]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, good[50].split()[3])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, good, passage


def test_each_stage_keeps_what_it_should(spark, corpus):
    folder, good, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    kept = stages["quality classifier"](spark, docs, folder)
    assert kept.schema == docs.schema
    texts = [r.text for r in kept.collect()]
    assert not [t for t in texts if t and "###" in t] and set(good) <= set(texts)

    texts = [r.text for r in stages["quality rules"](spark, docs, folder).collect()]
    assert None not in texts and "" not in texts and set(good) <= set(texts)

    kept = stages["near-copies"](spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(t for t in texts if t in good) == sorted(good)  # one of each, rows without an id included

    texts = [r.text for r in stages["benchmark decontamination"](spark, docs, folder).collect()]
    assert len(texts) == docs.count() - 1 and not [t for t in texts if t and passage in t]  # a single word is no leak

    mix = stages["source mix"](spark, docs.where("text is not null and text <> ''"), folder)
    assert mix.columns == [*docs.columns, "size", "source_size", "target", "taken", "copies"]
    assert [r for r in mix.collect() if r.doc_id is None]


def test_whole_run(spark, corpus):
    folder, good, _ = corpus
    texts = [r.text for r in corpus_pipeline.run(spark, folder).collect()]
    assert len(texts) == len(set(texts)) and set(texts) <= set(good) and len(texts) > 0.6 * len(good)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents(spark, corpus, stage):
    assert stage(spark, spark.createDataFrame([], DOCS), corpus[0]).collect() == []


def test_short_passages_stand_word_for_word(spark):
    documents = spark.createDataFrame([(1, "as said Jean of calvin college"), (2, "the works of jean calvin . " * 3)], "doc_id long, text string")
    found = decontamination.leaks(documents, spark.createDataFrame([(7, "Jean Calvin")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 7)}
