"""The language of a text, told in two steps: its family first, then the language within it.

Languages of one family share most of their letter sequences, so a single decision between
all languages spends its effort on telling families apart. Here linear support vector
machines first choose the family. Then others, one for each pair of languages, vote
within that family only; they have learned nothing but what separates close relatives.

A text is described by the shares of its hashed letter sequences. A machine's value for a text is the mean
weight of these sequences, so texts of any length are scored in one pass over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.words import Texts, pieces
from clickcredit.sources.tables import table_path

# Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "turkic": ("tr", "az", "kk", "uz"),
}
UNKNOWN = "und"
PER_LANGUAGE = 1500  # documents of each language that the machines are fitted on
HELD_OUT_FOLDS, HELD_OUT = 4, 2  # documents with this remainder of their id's checksum are never learned from
BUCKETS = 1 << 14
SCALE = 100.0  # shares are small; on this scale a penalty of one suits them
ROUNDS = 30

_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
# Everything but letters becomes a space; bytes over 127 belong to letters nearly always.
_FOLDED = np.where(_ASCII_LETTER | (np.arange(256) > 127), np.arange(256), 0x20).astype(np.uint8)


def _sequences(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three bytes that start at each byte, and which of them lie within one text and aren't blank."""
    data = _FOLDED[texts.data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    packed = data[2:] << 16 | data[1:-1] << 8 | data[:-2]
    use = packed != 0x202020
    for back in (1, 2):
        cut = texts.bounds[1:-1] - back
        use[cut[(cut >= 0) & (cut < len(use))]] = False
    return ((packed * _MULTIPLIER) >> np.uint32(18)).astype(np.int64), use


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its distinct buckets and their shares."""
    for batch in pieces(batches, "text"):
        texts = Texts(batch["text"], lower=True)
        found, use = _sequences(texts)
        buckets, shares = [], []
        for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
            own, counts = np.unique(found[a:b][use[a:b]], return_counts=True)
            buckets.append(own)
            shares.append(counts / max(1, counts.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["lang"], pa.array(buckets, pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))], ["lang", "buckets", "shares"]
        )


def support_vector_machine(rows: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray) -> np.ndarray:
    """Weights of a linear machine, the constant last, that tell the ``positive`` rows from the others.

    Dual coordinate descent on the squared hinge loss; both sides weigh the same in total.
    """
    signs = np.where(positive, 1.0, -1.0)
    cost = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * len(rows)
    weights, duals = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    rows = [(np.append(at, BUCKETS), np.append(shares * SCALE, 1.0)) for at, shares in rows]
    squares = np.array([shares @ shares for _, shares in rows]) + 0.5 / cost
    order = np.random.default_rng(1)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            at, shares = rows[i]
            slope = signs[i] * (weights[at] @ shares) - 1 + duals[i] * 0.5 / cost[i]
            dual = max(0.0, duals[i] - slope / squares[i])
            weights[at] += (dual - duals[i]) * signs[i] * shares
            duals[i] = dual
    return weights


@dataclass
class LanguageModel:
    """Machines between families and between the languages of each family, by pairs of names."""

    families: dict[str, list[str]]
    between_families: dict[tuple[str, str], np.ndarray]
    between_languages: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) for each text."""
        found, use = _sequences(texts)
        at = np.minimum(texts.bounds, len(found))
        known = np.maximum(1, np.diff(np.concatenate(([0], np.cumsum(use)))[at]))

        def values(weights: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0.0], np.cumsum(np.where(use, weights[found], 0.0))))
            return np.diff(sums[at]) / known * SCALE + weights[BUCKETS]

        families = sorted(self.families)
        family, score = _elected(families, self.between_families, values, len(texts))
        names = np.empty(len(texts), object)
        for k, members in enumerate(self.families[f] for f in families):
            own = family == k
            if own.any():
                language, certain = _elected(members, self.between_languages, values, len(texts))
                names[own] = np.array(members, object)[language[own]]
                score[own] *= certain[own]
        return names, score


def _elected(names: list[str], machines: dict, values, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the name with most votes of the machines, then the largest margins, and how sure its closest duel was."""
    votes, margins, surest = np.zeros((len(names), size)), np.zeros((len(names), size)), np.full((len(names), size), np.inf)
    for i, j in combinations(range(len(names)), 2):
        value = values(machines[names[i], names[j]])
        for k, own in ((i, value), (j, -value)):
            votes[k] += own > 0
            margins[k] += np.tanh(own)
            surest[k] = np.minimum(surest[k], own)
    best = np.argmax(votes + margins / (2 * len(names) + 1), axis=0)
    return best, 1 / (1 + np.exp(-3 * np.clip(surest[best, np.arange(size)], -10, 10)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training; one without id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == HELD_OUT, F.lit(False))


def train(documents: DataFrame) -> LanguageModel | None:
    """Fit on at most ``PER_LANGUAGE`` documents of each language outside the held-out fold; None if there are none."""
    known = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    spread = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.groupBy("doc_id").agg(F.min("lang").alias("lang")).withColumn("place", F.row_number().over(spread))
    ids = ids.where(F.col("place") <= PER_LANGUAGE).select(F.col("doc_id").alias("sample_id"), F.col("lang").alias("sample_lang"))
    same = (F.col("doc_id") == F.col("sample_id")) & (F.col("lang") == F.col("sample_lang"))
    # Of repeated rows with one id, one text counts.
    sample = known.join(F.broadcast(ids), same).groupBy("doc_id", "lang").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    rows = sample.select("lang", "text").mapInArrow(_examples, "lang string, buckets array<long>, shares array<double>")
    found = rows.orderBy("lang", "buckets", "shares").toArrow()
    examples: dict[str, list] = {}
    for lang, buckets, shares in zip(*(found[c] for c in ("lang", "buckets", "shares")), strict=True):
        examples.setdefault(lang.as_py(), []).append((buckets.values.to_numpy(), shares.values.to_numpy()))
    if not examples:
        return None
    family_of = {language: family for family, members in FAMILIES.items() for language in members}
    families: dict[str, list[str]] = {}
    for language in sorted(examples):
        families.setdefault(family_of.get(language, language), []).append(language)
    by_family = {family: [x for language in members for x in examples[language]] for family, members in families.items()}
    return LanguageModel(
        families,
        _machines(by_family, combinations(sorted(families), 2)),
        _machines(examples, (pair for members in families.values() for pair in combinations(members, 2))),
    )


def _machines(examples: dict[str, list], pairs) -> dict[tuple[str, str], np.ndarray]:
    return {
        (a, b): support_vector_machine(examples[a] + examples[b], np.arange(len(examples[a]) + len(examples[b])) < len(examples[a]))
        for a, b in pairs
    }


def languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each row of ``documents`` (``doc_id``, ``text``, ``lang``).

    Only the text decides. A text without any letter, also a NULL or empty one, is ``und`` with score 0, and so is
    every text if no document has a language to learn from. Repeated rows are predicted alike;
    other columns are ignored. The model is fitted on at most ``PER_LANGUAGE`` documents per language.
    """
    model = train(documents.select("doc_id", "text", "lang"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if model is None:
                names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            else:
                names, score = model.predict(Texts(batch["text"], lower=True))
            blank = ~pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names[blank], score[blank] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    found = documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of the ``documents`` table."""
    return languages(spark.read.parquet(table_path(data_dir, "documents")))
