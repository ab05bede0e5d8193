"""Languages are told apart on documents that were never learned from."""

from __future__ import annotations

import random
import zlib

import pytest

from clickcredit.llm.languages import languages

DOCS = "doc_id long, text string, lang string, score string"
# Made-up languages: close relatives share most of their syllables.
SYLLABLES = {
    "en": "the ing ton ly wh er st",
    "de": "der ung ton sch er st ch",
    "fr": "le eau tion é ment ou re",
    "es": "el ado tion ñ mente os re",
    "qq": "xa xo xi zz qu kk",
}


def sentence(rng: random.Random, language: str, words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_held_out_documents(spark):
    rng = random.Random(2)
    texts = [(language, sentence(rng, language, rng.choice((6, 40, 300)))) for language in SYLLABLES for _ in range(80)]
    texts.append(("fr", sentence(rng, "fr", 100_000)))
    rng.shuffle(texts)
    rows = [(k, text, language, None) for k, (language, text) in enumerate(texts)]
    # What the held-out fold says about its languages must not matter.
    fold = {k for k, *_ in rows if zlib.crc32(str(k).encode()) % 4 == 2}
    told = [(k, text, "xx" if k in fold else language, None) for k, text, language, _ in rows]
    odd = [(9001, None, "en", None), (9002, "", "en", None), (9003, "12 + 3 = 15!", "de", None), (None, "the thing", None, None), rows[0]]
    found = languages(spark.createDataFrame(told + odd, DOCS)).collect()
    assert len(found) == len(told) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert {k for k, r in by_id.items() if r.held_out and k is not None and k < 9000} == fold
    right = [by_id[k].lang_pred == language for k, _, language, _ in rows if k in fold]
    assert len(right) > 50 and sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in found)
    assert [by_id[k].lang_pred for k in (9001, 9002, 9003)] == ["und"] * 3
    assert by_id[None].lang_pred == "en"


@pytest.mark.parametrize("language", ["en", None])
def test_one_language_or_none(spark, language):
    rows = [(k, "some words", language, None) for k in range(20)]
    found = languages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.lang_pred for r in found} == {language or "und"} and len(found) == 20


def test_no_documents(spark):
    assert languages(spark.createDataFrame([], DOCS)).collect() == []
