"""Ranked lexical search: the best documents for each text of a query table, by word rarity and frequency.

One pass over the documents counts the words that queries ask for.  Each task then turns
the counted documents it reads into impact lists, one per word, best document first, and
searches them with the Best Position Algorithm: the lists are read from the top in
parallel; a document met in one list is looked up directly in all others, which gives
its whole score and marks its position in each of them.  The positions of a list that
are marked without a gap end at its best position.  No document not yet met can score
higher than the sum of the impacts just behind the best positions, so a search ends once
that sum is strictly below the score of the last result.  The tasks' results are merged.

Scores are whole numbers.  A word's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``,
and one document gives it ``weight * (10**9 * tf // (1000 * tf + 8 * m))``, where ``m``
grows from 25 with the document's length in words relative to the average.

Defined results: texts that are null or without a word match nothing and do not count as
documents; documents without id are counted but never returned; repeated rows are ranked
each on their own; a word that a query repeats counts as often as it stands there; equal
scores go by ascending id; an empty table on either side gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import materialise, portions

BLOCK_CHARACTERS = 8_000_000
SHARD_POSTINGS = 2_000_000
FIRST_READ = 64

# ASCII letters and digits, letters in lower case, and all bytes of other characters are parts of words.
WORD_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

COUNTED_NAMES = ["doc_id", "n_words", "words", "counts"]
COUNTED = "doc_id long, n_words long, words array<int>, counts array<int>"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, in lower case as far as they are ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


class ImpactLists:
    """The documents of one shard, per word in the order of their ids and of their impacts."""

    def __init__(self, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        by_doc = np.lexsort((docs, words))
        words, self.docs, self.impacts = words[by_doc], docs[by_doc], impacts[by_doc]
        self.best_first = np.lexsort((-self.impacts, words))
        self.position = np.empty(len(words), np.int64)
        self.position[self.best_first] = np.arange(len(words))
        names, starts = np.unique(words, return_index=True)
        self.slices = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(words)])))
        self.size = int(docs.max()) + 1 if len(docs) else 0

    def search(self, query: dict[int, int], count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best documents for words with their weights in the query, and their scores."""
        lists = [(*self.slices[word], times) for word, times in query.items() if word in self.slices]
        marked = [np.zeros(end - start + 1, bool) for start, end, _ in lists]
        best = [0] * len(lists)
        seen = np.zeros(self.size, bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_READ
        while any(depth < end - start for start, end, _ in lists):
            read = [self.docs[self.best_first[start + depth : min(start + depth + step, end)]] for start, end, _ in lists]
            new = np.unique(np.concatenate(read))
            new = new[~seen[new]]
            seen[new] = True
            score = np.zeros(len(new), np.int64)
            limit = 0
            for number, (start, end, times) in enumerate(lists):
                at = start + np.searchsorted(self.docs[start:end], new)
                held = (at < end) & (self.docs[np.minimum(at, end - 1)] == new)
                score[held] += times * self.impacts[at[held]]
                marked[number][self.position[at[held]] - start] = True
                best[number] += int(marked[number][best[number] :].argmin())
                if start + best[number] < end:
                    limit += times * int(self.impacts[self.best_first[start + best[number]]])
            docs, scores = np.concatenate((docs, new)), np.concatenate((scores, score))
            order = np.lexsort((docs, -scores))[:count]
            docs, scores = docs[order], scores[order]
            if len(docs) == count and limit < scores[-1]:
                break
            depth, step = depth + step, 2 * step
        return docs[scores > 0], scores[scores > 0]


def _count_words(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document its number of words, and how often it holds each word of ``vocabulary`` that it has."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {word: at for at, word in enumerate(shared.value)}
        for part in portions(batches, 1):
            texts = [words_of(text) for text in part.column(1).cast(pa.binary()).to_pylist()]
            sizes = np.array([len(words) for words in texts], np.int64)
            found = np.concatenate([np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words)) for words in texts])
            keys = np.repeat(np.arange(len(texts)), sizes) * len(number) + found
            keys, counts = np.unique(keys[found >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(number)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (keys % max(len(number), 1), counts)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *lists], COUNTED_NAMES)

    return docs.mapInArrow(count, COUNTED)


def _search_block(docs: DataFrame, queries: pa.Table, count: int) -> DataFrame:
    """Best documents per task for the queries, a bounded number of them, by their ``number``."""
    asked = [Counter(words_of(text)) for text in queries["text"].cast(pa.binary()).to_pylist()]
    vocabulary = sorted(set().union(*asked))
    counted = materialise(_count_words(docs, vocabulary), "word-counts")
    totals = counted.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    n_docs, n_words = totals
    held = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(at, 0) + 1))) for at in range(len(vocabulary))], np.int64
    )
    number = {word: at for at, word in enumerate(vocabulary)}
    wanted = [{number[word]: times for word, times in words.items()} for words in asked]
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted, queries["number"].to_pylist()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted, numbers = shared.value
        for shard in _shards(batches):
            ids, lengths, words, counts, docs = shard
            counts = counts.astype(np.int64)
            damping = 25 + 75 * lengths * n_docs // n_words
            impacts = weights[words] * (10**9 * counts // (1000 * counts + 8 * damping[docs]))
            lists = ImpactLists(words, docs, impacts)
            for query, own in zip(numbers, wanted):
                found, scores = lists.search(own, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(found), pa.int64()), ids[found], scores], ["number", "doc_id", "score"]
                )

    return counted.where("doc_id IS NOT NULL AND size(words) > 0").mapInArrow(search, "number long, doc_id long, score long")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids in ascending order, lengths, and the postings (word, count, document) of many documents at a time."""
    parts, postings = [], 0
    for batch in batches:
        parts.append(batch)
        postings += pc.sum(pc.list_value_length(batch.column(2))).as_py() or 0
        if postings >= SHARD_POSTINGS:
            yield _postings(parts)
            parts, postings = [], 0
    if postings:
        yield _postings(parts)


def _postings(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
    words, counts = (table[name].combine_chunks() for name in ("words", "counts"))
    docs = np.repeat(np.arange(len(table)), pc.list_value_length(words).to_numpy())
    return table["doc_id"].to_numpy(), table["n_words"].to_numpy(), *(x.flatten().to_numpy() for x in (words, counts)), docs


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
) -> DataFrame:
    """The ``count`` best documents for each row of ``queries``: item_id, rank from 1, doc_id and score.

    Queries are taken in blocks of about ``BLOCK_CHARACTERS``, each with a pass over the documents.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    numbered = materialise(
        queries.select(
            F.monotonically_increasing_id().alias("number"), F.col(query_id_column).alias("item_id"), F.col(text_column).alias("text")
        ),
        "queries",
    )
    characters = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    found = None
    for block in range(blocks):
        own = numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "text").toArrow()
        hits = _search_block(docs, own, count)
        found = hits if found is None else found.unionAll(hits)
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
    return best.join(numbered.drop("text"), "number").select("item_id", "rank", "doc_id", "score")
