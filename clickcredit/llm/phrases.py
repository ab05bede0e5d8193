"""Word sequences that occur together more often than their parts: collocations of two to four words.

Counts come from suffix trees that are cut at four words and built piece by piece,
after vertical partitioning:

1. Every place in a text opens a suffix, the next words up to the end of its piece.
   A suffix is cut where a phrase can no longer be frequent: at a word or pair of
   neighbours that is rare in the whole corpus. A bitmap of fixed size tells; it may take a rare pair for a
   frequent one, which costs a longer suffix, never a wrong count.
2. Suffixes are grouped by their first word. If a word is so common that its suffixes could fill
   half a group, they are grouped by two words, and if such a pair is as common, by all their words. So no
   group outgrows a task.
3. Each group is sorted on its own. Suffixes with equal openings are then
   neighbours, the leaves below one node of the tree, and a phrase occurs as often as these leaves
   say in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.store import saved
from clickcredit.llm.words import Texts, grams, mix, pieces
from clickcredit.sources.tables import table_path

LONGEST = 4  # words in a phrase
LEAST = 30  # occurrences of a phrase
FIRST = 2000  # phrases reported per language
SCALE = 2_000_000
COVERED = 80  # percent of a phrase's occurrences that a longer one must have to replace it
MAP_BITS = 26  # the bitmap of frequent words and pairs takes 8 MB
PLACE_BITS = 40  # of a hash, by which words and pairs are counted
COUNT_BYTES, SUFFIX_BYTES = 2_000_000, 1_000_000  # of text that a task looks at together
HELD_ROWS = 300_000  # suffixes that a task adds up before it passes them on

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_GAP = _BREAK | np.isin(np.arange(256), [0x20, 0x09])


class _Words:
    """All words of a batch of texts in one language: hashes and, for each, how many words its piece still has."""

    def __init__(self, column: pa.Array, language: str):
        texts = Texts(column, lower=True)
        self.starts, self.ends, first = texts.cut(_GAP[texts.data])
        self.data = texts.data
        self.hashes = texts.hashes(self.starts, self.ends) ^ np.uint64(hash_of(language))
        # A word follows the one before it if no text ends and no piece breaks between them.
        breaks = np.cumsum(_BREAK[texts.data], dtype=np.int32)[self.starts] if len(self.starts) else np.zeros(0, np.int32)
        self.follows = np.zeros(len(self.starts) + LONGEST, bool)
        self.follows[1 : len(breaks)] = breaks[1:] == breaks[:-1]
        self.follows[first[:-1]] = False

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one; of no meaning where the next one doesn't follow."""
        return np.append(grams(self.hashes, 2), np.zeros(min(1, len(self.hashes)), np.uint64))


def hash_of(text: str) -> int:
    """A 64-bit hash of one string, the same in every process."""
    data = Texts(pa.array([text]))
    return int(data.hashes(np.zeros(1, np.int64), np.array([len(data.data)]))[0]) if text else 0


def _by_language(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[str, _Words]]:
    for batch in pieces(batches, "text", most_bytes):
        languages = batch["lang"].dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            yield language, _Words(batch["text"].filter(pc.equal(languages.indices, code)), language)


def _place_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words and pairs occur, by the first bits of their hash."""
    for _, words in _by_language(batches, COUNT_BYTES):
        found = np.concatenate([words.hashes, words.pairs()[words.follows[1 : len(words.hashes) + 1]]])
        places, counts = np.unique(found >> np.uint64(64 - PLACE_BITS), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64)), pa.array(counts.astype(np.int32))], ["place", "n"])


class _Frequent:
    """What the corpus says about words and pairs, in a size that does not follow the corpus.

    ``bitmap`` marks those that occur ``least`` times. ``heavy`` has the few that occur more often than ``most``,
    half an average group of suffixes.
    """

    def __init__(self, documents: DataFrame, least: int, groups: int):
        counts = documents.mapInArrow(_place_counts, "place long, n int").groupBy("place").agg(F.sum("n").alias("n"))
        counts = saved(counts.where(F.col("n") >= least), "phrases")
        most = (counts.agg(F.sum("n")).first()[0] or 0) // (4 * groups)
        # At most four for each group: none is counted in more than a word and two pairs.
        heavy = counts.where(F.col("n") > most).select("place").toArrow()["place"].to_numpy()
        self.heavy = np.sort(heavy).astype(np.uint64)
        bit = F.shiftright("place", PLACE_BITS - MAP_BITS) + 1  # Spark's bitmap functions count from 1
        parts = counts.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        self.bitmap = np.zeros((1 << MAP_BITS) // 8, np.uint8)
        for row in parts.toLocalIterator():
            self.bitmap[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    def marked(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - MAP_BITS)
        return (self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def is_heavy(self, hashes: np.ndarray) -> np.ndarray:
        return np.isin(hashes >> np.uint64(64 - PLACE_BITS), self.heavy)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All whole numbers of the runs that begin at ``starts`` and have these sizes."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _suffixes(frequent: _Frequent):
    """A function that lists the distinct suffixes of its texts and, as an empty one, the number of all words.

    ``by`` tells by how many words a suffix is grouped: one, two after a heavy word, all after a heavy pair.
    """

    def of(language: str, words: _Words) -> pa.RecordBatch:
        size = len(words.hashes)
        hashes, pairs = np.append(words.hashes, np.zeros(LONGEST, np.uint64)), words.pairs()
        on = np.zeros(size + LONGEST, bool)
        on[:size] = words.follows[1 : size + 1] & frequent.marked(pairs)
        at = np.flatnonzero(frequent.marked(words.hashes))
        length, key, goes_on = np.ones(len(at), np.int64), hashes[at], np.ones(len(at), bool)
        for k in range(1, LONGEST):
            goes_on = goes_on & on[at + k - 1]
            key = np.where(goes_on, mix(key, k) + hashes[at + k], key)
            length += goes_on
        _, which, counts = np.unique(key, return_index=True, return_counts=True)
        at, length = at[which], length[which]
        by = np.where(frequent.is_heavy(hashes[at]), np.where((length > 1) & frequent.is_heavy(pairs[at]), LONGEST, 2), 1)
        # Each word of the suffix and one space after it.
        own = _spread(at, length)
        sizes = words.ends[own] - words.starts[own] + 1
        text = words.data[np.minimum(_spread(words.starts[own], sizes), max(0, len(words.data) - 1))]
        closes = np.concatenate(([0], np.cumsum(sizes)))
        text[closes[1:] - 1] = 0x20
        bounds = np.concatenate(([0], closes[np.cumsum(length)], closes[-1:])).astype(np.int32)
        suffixes = pa.StringArray.from_buffers(len(at) + 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(text)))
        columns = [pa.repeat(language, len(at) + 1), suffixes, pa.array(np.append(by, 1).astype(np.int32)), pa.array(np.append(counts, size))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "suffix", "by", "n"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for language, words in _by_language(batches, SUFFIX_BYTES):
            held.append(of(language, words))
            rows += held[-1].num_rows
            if rows > HELD_ROWS:
                yield from _added_up(held)
                held, rows = [], 0
        if held:
            yield from _added_up(held)

    return listed


def _added_up(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = pa.Table.from_batches(batches).group_by(["lang", "suffix", "by"], use_threads=False).aggregate([("n", "sum")])
    return sums.select(["lang", "suffix", "by", "n_sum"]).rename_columns(["lang", "suffix", "by", "n"]).to_batches(1 << 16)


def _nodes(least: int):
    """A function that reads phrase counts off sorted suffixes.

    A phrase whose leaves may go on in another batch or group is listed with what is known here.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, by = Texts(batch["suffix"]), batch["n"].to_numpy(), batch["by"].to_numpy()
            languages = batch["lang"].dictionary_encode()
            codes, names = languages.indices.to_numpy(), languages.dictionary.to_pylist()
            spaces = np.flatnonzero(texts.data == 0x20)
            first = np.searchsorted(spaces, texts.bounds)
            found = []
            for row in np.flatnonzero(np.diff(first) == 0).tolist():
                found.append((names[codes[row]], "", 0, int(counts[row])))
            for depth in range(1, LONGEST + 1):
                rows = np.flatnonzero(np.diff(first) >= depth)
                if not len(rows):
                    break
                starts, ends = texts.bounds[rows], spaces[first[rows] + depth - 1]
                keys = mix(texts.hashes(starts, ends) ^ codes[rows].astype(np.uint64))
                runs = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                totals = np.add.reduceat(counts[rows], runs)
                listed = (totals >= least) | (by[rows[runs]] > depth)
                listed[[0, -1]] = True
                for run, total in zip(runs[listed].tolist(), totals[listed].tolist(), strict=True):
                    phrase = texts.data[starts[run] : ends[run]].tobytes().decode()
                    found.append((names[codes[rows[run]]], phrase, depth, total))
            columns = list(zip(*found, strict=True)) or [[]] * 4
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["lang", "phrase", "words", "a"]
            )

    return read


def phrase_counts(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, a`` of all phrases of one to four words with ``a >= least`` occurrences, and ``lang, n``, the words of each language."""
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    groups = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = _Frequent(documents, least, groups)
    suffixes = documents.mapInArrow(_suffixes(frequent), "lang string, suffix string, by int, n long")
    # The empty suffixes, which hold the number of words, form a group like any other.
    nodes = suffixes.repartition(groups, "lang", F.expr("substring_index(suffix, ' ', by)")).sortWithinPartitions("lang", "suffix")
    nodes = nodes.mapInArrow(_nodes(least), "lang string, phrase string, words int, a long")
    counts = nodes.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("words") == 0))
    counts = saved(counts, "phrases")
    return counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("a").alias("n"))


def collocations(documents: DataFrame, least: int = LEAST, first: int = FIRST) -> DataFrame:
    """The ``first`` phrases of each language whose words belong together most, from ``documents`` (``lang``, ``text``).

    A phrase of two to four words is as good as its worst cut into two parts: its occurrences
    ``a`` against those of the parts, ``l`` and ``r``. ``score`` is ``2000000 * a / (l + r)``, rounded down. Of cuts with equal scores the one
    with the shortest first part counts. Phrases that mostly occur inside one longer phrase are left out.
    Equal scores are ranked by ``a``, then by the phrase.

    Words are lower-cased (A-Z) and phrases don't reach over punctuation or lines. A NULL text is empty, a NULL language
    is ``und``. Repeated rows count each time; other columns are ignored. Languages without phrases have no rows.
    """
    counts, totals = phrase_counts(documents, least)
    phrases = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def part(start, size) -> Column:
        return F.array_join(F.slice("parts", start, size), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    # Products may pass 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (l + r)")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("within"))
    own = worst.join(inner, ["lang", "phrase"], "left").where(f"within is null or 100 * within < {COVERED} * a")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = own.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
