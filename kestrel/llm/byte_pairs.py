"""Byte-pair encoding of whole texts, and decoding, as relational work inside each task.

A text is split into words by ``SPLIT``.  The bytes of all new words of a portion of
documents become rows of (word, position, token).  A recursive query joins neighbouring
rows with the table of merges and contracts, in every word at once, the leftmost pair of
the lowest rank, until no word has a pair left.  Decoding joins the ids with the
vocabulary and puts the pieces together again in an ordered aggregation.

Spark deals the documents to the tasks and nothing is shuffled.  Each Python worker
remembers the ids of the words that it met lately.

Words without a break may be very long.  They are contracted in several zones at a time:
a merge made within a zone, and farther from its ends than two tokens are long, cannot
meet the merges of another zone.  The zones move by half their width from round to round.

Defined results: a null or empty text has no ids and decodes to nothing; null ids decode
like an empty list; repeated rows are encoded each on their own; other columns stay.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import portions

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

WORD = regex.compile(SPLIT)

# White space at the end or beside other white space.
LOOSE_SPACE = re.compile(r"\s(?:\s|\Z)|\0")
# In the keys of remembered ids a leading space is left out, and its absence is marked.
BARE = "\0"

REMEMBERED = 800_000
QUERY_BYTES = 200_000
ROUNDS = 24
PORTION = 2_000_000

CONTRACT = """
WITH RECURSIVE parts AS (
    SELECT word, spot, token, next_spot, follower, long, 0 AS round FROM open_parts
  UNION ALL (
    WITH best AS MATERIALIZED (
        SELECT word, (spot + round % 2 * $half) // (2 * $half) AS zone,
            min(merged << 32 | spot) AS pair, arg_min(next_spot, merged << 32 | spot) AS gone,
            any_value(round) % 2 * $half AS shift
        FROM parts JOIN merges ON pair = token::BIGINT << 32 | follower
        WHERE round < $rounds GROUP BY ALL
    ), made AS MATERIALIZED (
        SELECT best.word, zone, (pair & 4294967295)::INTEGER AS spot, (pair >> 32)::INTEGER AS merged, gone,
            parts.next_spot AS after_spot, parts.follower AS after_token
        FROM parts JOIN best ON parts.word = best.word AND parts.spot = gone
        WHERE (zone = 0 OR ((pair & 4294967295) + shift) % (2 * $half) >= $half // 2)
            AND ((pair & 4294967295) + shift) % (2 * $half) < 2 * $half - $half // 2
    )
    SELECT parts.word, parts.spot,
        CASE WHEN parts.spot = made.spot THEN merged ELSE token END,
        CASE WHEN parts.spot = made.spot THEN after_spot ELSE next_spot END,
        CASE WHEN parts.spot = made.spot THEN after_token WHEN next_spot = made.spot THEN merged ELSE follower END,
        long, round + 1
    FROM parts JOIN made ON parts.word = made.word AND (parts.spot + round % 2 * $half) // (2 * $half) = zone
    WHERE parts.spot <> gone
  UNION ALL
    SELECT word, spot, token, next_spot, follower, long, round + 1
    FROM parts SEMI JOIN best USING (word)
        ANTI JOIN made ON parts.word = made.word AND (parts.spot + round % 2 * $half) // (2 * $half) = zone
    WHERE long
  )
)
SELECT parts.* FROM parts JOIN (SELECT word, max(round) AS round FROM parts GROUP BY word) USING (word, round)
"""

# One thread aggregates rows in the order that the subquery gives them.
DECODE = """
SELECT text, string_agg(piece, '') AS bytes FROM (
    SELECT text, piece
    FROM (SELECT text, unnest(ids) AS token, generate_subscripts(ids, 1) AS place FROM encoded)
    JOIN vocabulary USING (token) ORDER BY text, place
) GROUP BY text
"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a rank file (base64 and rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BytePairCoder:
    """Encodes and decodes texts with the ranks of one vocabulary."""

    def __init__(self, content: bytes):
        self.ranks = read_ranks(content)
        self.single = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.half = 4 * max(map(len, self.ranks))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        pairs = [
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        self._store("merges", pa.table([pa.array(side) for side in zip(*pairs)], ["pair", "merged"]))
        pieces = [token.decode("latin-1") for token in self.ranks]
        tokens = pa.array(self.ranks.values(), pa.int32())
        self._store("vocabulary", pa.table([tokens, pieces], ["token", "piece"]))

    def _store(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        units = [self._units(text) for text in texts]
        new = {}
        for unit in set().union(*units) - self.known.keys():
            if unit in self.older:
                self.known[unit] = self.older[unit]
            else:
                new[unit] = WORD.findall(unit[1:] if unit[:1] == BARE else f" {unit}")
        learnt = self._learn({word for words in new.values() for word in words})
        self.known.update({unit: b"".join([learnt[word] for word in words]) for unit, words in new.items()})
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, own)), np.int32) for own in units]

    @staticmethod
    def _units(text: str) -> list[str]:
        """Keys of parts of ``text`` over whose ends no word reaches."""
        if LOOSE_SPACE.search(text):
            return [BARE + word for word in WORD.findall(text)]
        return f"{BARE}{text}".replace("\n", f" {BARE}\n {BARE}").split(" ")

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of new words: whole tokens at once, the others by contraction."""
        learnt: dict[str, bytes] = {}
        waiting: list[tuple[str, bytes]] = []
        size = 0
        for word in words:
            data = word.encode()
            if data in self.ranks:
                learnt[word] = np.int32(self.ranks[data]).tobytes()
                continue
            waiting.append((word, data))
            size += len(data)
            if size >= QUERY_BYTES:
                self._contract(waiting, learnt)
                waiting, size = [], 0
        if waiting:
            self._contract(waiting, learnt)
        return learnt

    def _contract(self, words: list[tuple[str, bytes]], learnt: dict[str, bytes]) -> None:
        sizes = np.array([len(data) for _, data in words])
        token = self.single[np.frombuffer(b"".join(data for _, data in words), np.uint8)]
        last = np.cumsum(sizes) - 1
        spot = np.arange(len(token)) - np.repeat(last + 1 - sizes, sizes)
        ends = np.zeros(len(token), bool)
        ends[last] = True
        rows = pa.table(
            {
                "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
                "spot": spot.astype(np.int32),
                "token": token,
                "next_spot": pa.array((spot + 1).astype(np.int32), mask=ends),
                "follower": pa.array(np.roll(token, -1), mask=ends),
                "long": np.repeat(sizes > self.half // 2, sizes),
            }
        )
        while len(rows):
            self._store("open_parts", rows)
            found = self.db.sql(CONTRACT, params={"half": self.half, "rounds": ROUNDS}).to_arrow_table()
            done = found["round"].to_numpy() < ROUNDS
            word, spot, token = (found[name].to_numpy()[done] for name in ("word", "spot", "token"))
            order = np.lexsort((spot, word))
            word, data = word[order], token[order].astype(np.int32).tobytes()
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            for own, start, end in zip(word[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(word)]):
                learnt[words[own][0]] = data[4 * start : 4 * end]
            rows = found.filter(pa.array(~done)).drop_columns(["round"])

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        self.db.register("encoded", pa.table([pa.array(range(len(ids)), pa.int32()), ids], ["text", "ids"]))
        found = self.db.sql(DECODE).to_arrow_table()
        self.db.unregister("encoded")
        out = [b""] * len(ids)
        for text, data in zip(found["text"].to_pylist(), found["bytes"]):
            out[text] = data.as_py().encode("latin-1")
        return out


@lru_cache(maxsize=1)
def _coder(content: bytes) -> BytePairCoder:
    return BytePairCoder(content)


def _with_coder(
    rows: DataFrame, ranks: bytes, column: str, added: dict[str, str], convert: Callable[[BytePairCoder, pa.Array], list[pa.Array]]
) -> DataFrame:
    """``rows`` with the columns that ``convert`` makes of ``column``."""
    at = rows.columns.index(column)
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for part in portions(batches, at, PORTION):
            made = convert(coder, part.column(at))
            yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *added])

    return rows.mapInArrow(run, rows.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema)


def _encoded(coder: BytePairCoder, texts: pa.Array) -> pa.Array:
    found = coder.encode([text or "" for text in texts.to_pylist()])
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))


def encode_texts(docs: DataFrame, ranks: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text as one more column.

    ``ranks`` is the content of a rank file that holds a token for every single byte.
    """
    return _with_coder(docs, ranks, text_column, {ids_column: "array<int>"}, lambda coder, texts: [_encoded(coder, texts)])


def decode_ids(tokens: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each list of ids stands for as one more column.

    Unknown and null ids stand for nothing.
    """
    return _with_coder(
        tokens, ranks, ids_column, {bytes_column: "binary"}, lambda coder, ids: [pa.array(coder.decode(ids), pa.binary())]
    )


def encode_and_decode(
    docs: DataFrame, ranks: bytes, text_column: str = "text", ids_column: str = "ids", bytes_column: str = "decoded"
) -> DataFrame:
    """Both of the above in one pass, to check that no text is changed."""

    def both(coder: BytePairCoder, texts: pa.Array) -> list[pa.Array]:
        ids = _encoded(coder, texts)
        return [ids, pa.array(coder.decode(ids), pa.binary())]

    return _with_coder(docs, ranks, text_column, {ids_column: "array<int>", bytes_column: "binary"}, both)
