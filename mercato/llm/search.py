"""Rank documents for queries by their words, with the scores of a BM25 formula in whole numbers.

Scoring every document exactly for every query would compare all words. Instead
each document has a Bloom signature, and the signatures of about a thousand
documents of like size lie together as bit slices: one row of bits for each
signature bit, one column for each document. A few rows tell for all these
documents at once which of them may hold a word, and how often. A signature
may claim a word that the document lacks, never the reverse, so the weighted sum
of these claims is an upper bound of the score.

The documents with the highest bounds are scored exactly; the k-th best of their
scores is what a document must reach. Every document whose bound reaches it is
then scored exactly as well. What is left out is proven not to belong to the
best k, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import shared_dir

#: Bits of a signature for each of its entries, and how many of them an entry sets.
BITS_PER_ENTRY = 12
BITS_SET = 5
#: A word has an entry for its first, second, third and fourth occurrence in a document.
LEVELS = 4
#: Documents whose signatures lie together, at most, and the bits that they may take.
BLOCK_DOCS = 1024
BLOCK_BITS = 1 << 27
#: Different words of the queries that are searched in one pass, unless a single query has more.
TERMS_AT_ONCE = 8192
#: Found documents up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 20_000

#: ASCII signs part words; the letters A to Z count as small ones.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and everything beyond ASCII."""
    return (text or b"").translate(_PLAIN).split()


def term_hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), dtype=np.uint64, count=len(terms))


def signature_bits(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """For each hashed word, the bits that its entry for an occurrence sets."""
    mixed = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    steps = np.arange(BITS_SET, dtype=np.uint64)
    return ((low[:, None] + high[:, None] * steps) % np.uint64(width)).astype(np.int64)


def length_factor(length, docs: int, words: int):
    """Percent by which a document's length, against the mean, slows the gain from repeated words."""
    return 25 + 75 * length * docs // words


def bit_slices(counted: list[Counter], hashes: dict[bytes, int], width: int) -> bytes:
    """The signatures of documents, given by their word counts, as ``width`` rows of one bit per document."""
    rows = np.repeat(np.arange(len(counted)), [len(counts) for counts in counted])
    found = np.fromiter((hashes[term] for counts in counted for term in counts), dtype=np.uint64, count=len(rows))
    often = np.fromiter((n for counts in counted for n in counts.values()), dtype=np.int64, count=len(rows))
    bits = np.zeros((width, -len(counted) % 8 + len(counted)), dtype=bool)
    for level in range(1, LEVELS + 1):
        held = often >= level
        bits[signature_bits(found[held], level, width), rows[held, None]] = True
    return np.packbits(bits, axis=1).tobytes()


def _entries(counts: Counter) -> int:
    return sum(min(n, LEVELS) for n in counts.values())


def _blocks(docs: list[tuple]) -> Iterator[tuple[list[tuple], int]]:
    """(documents, width) of blocks; ``docs`` are (entries, id, counts), the smallest first."""
    block = []
    for doc in docs:
        width = BITS_PER_ENTRY * doc[0]
        if block and (len(block) == BLOCK_DOCS or width * (len(block) + 1) > BLOCK_BITS):
            yield block, BITS_PER_ENTRY * block[-1][0]
            block = []
        block.append(doc)
    if block:
        yield block, BITS_PER_ENTRY * block[-1][0]


def signature_blocks(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of all documents that have words.

    ``doc_ids``, ``lengths`` (words) and ``most`` (occurrences of the most frequent word) have one entry per document.
    Some rows also carry ``terms`` and ``holders``: words, and how many of the documents nearby hold them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_ids array<{kind}>, lengths array<bigint>, most array<bigint>, width int, slices binary, "
              "terms array<string>, holders array<bigint>")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            counted = [Counter(terms_of(text)) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            holders = Counter()
            for counts in counted:
                holders.update(counts.keys())
            hashes = dict(zip(holders, term_hashes(list(holders)).tolist()))
            sized = sorted(((_entries(counts), k, counts) for k, counts in enumerate(counted) if counts),
                           key=lambda doc: doc[:2])
            for block, width in _blocks(sized):
                counts = [doc[2] for doc in block]
                columns = [
                    pa.array([ids.take([doc[1] for doc in block]).to_pylist()], pa.list_(ids.type)),
                    pa.array([[c.total() for c in counts]], pa.list_(pa.int64())),
                    pa.array([[max(c.values()) for c in counts]], pa.list_(pa.int64())),
                    pa.array([width], pa.int32()),
                    pa.array([bit_slices(counts, hashes, width)], pa.binary()),
                    pa.array([list(holders)], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                    pa.array([list(holders.values())], pa.list_(pa.int64())),
                ]
                holders = Counter()
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(signed, schema)


@dataclass(frozen=True)
class Searched:
    """Queries that are searched in one pass: per query the weight of each of its words, repeats included."""

    weights: list[dict[bytes, int]]
    docs: int
    words: int

    def score(self, query: int, counts: Counter) -> int:
        """The exact score of a document with these words."""
        slow = 8 * length_factor(counts.total(), self.docs, self.words)
        return sum(weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + slow))
                   for term, weight in self.weights[query].items() if term in counts)

    def matrix(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the weight of each (column) in each query (row)."""
        places = {term: k for k, term in enumerate(dict.fromkeys(t for query in self.weights for t in query))}
        weights = np.zeros((len(self.weights), len(places)), np.float32)
        for row, query in zip(weights, self.weights):
            row[[places[term] for term in query]] = list(query.values())
        return term_hashes(list(places)), weights


def upper_bounds(hashes: np.ndarray, weights: np.ndarray, docs: int, words: int, block: dict) -> np.ndarray:
    """For each query (row) and document of the block (column), a number that its score can't exceed."""
    lengths, most = np.array(block["lengths"]), np.array(block["most"])
    # What a word adds by its first, second and third occurrence, and by all further ones that it may have.
    often = np.minimum(np.stack([*(np.full_like(most, level) for level in range(1, LEVELS)), most]), most)
    gained = 1e9 * often / (1000 * often + 8 * length_factor(lengths, docs, words))
    gained = np.diff(gained, axis=0, prepend=0).astype(np.float32)
    slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
    gain = np.zeros((len(hashes), len(most)), np.float32)
    for level in range(1, LEVELS + 1):
        held = np.bitwise_and.reduce(slices[signature_bits(hashes, level, block["width"])], axis=1)
        gain += np.unpackbits(held, axis=1, count=len(most)) * gained[level - 1]
    # The sum of n numbers is off by n roundings at most.
    return weights @ gain * np.float32(1 + 1e-6 + len(hashes) * 2.0 ** -23)


def _reaching(blocks: DataFrame, searched: Searched, least: np.ndarray | None, k: int) -> DataFrame:
    """(query, doc_id, bound) of documents whose bound is positive and reaches ``least``.

    Without ``least``, those of the ``k`` highest bounds of each block.
    """
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    hashes, weights = searched.matrix()
    docs, words = searched.docs, searched.words

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_ids")
            for number in range(batch.num_rows):
                block = batch.slice(number, 1).drop_columns(["doc_ids"]).to_pylist()[0]
                bounds = upper_bounds(hashes, weights, docs, words, block)
                if least is None:
                    count = min(k, bounds.shape[1])
                    best = np.argpartition(bounds, -count, axis=1)[:, -count:]
                    query, doc = np.repeat(np.arange(len(bounds)), count), best.ravel()
                    held = bounds[query, doc] > 0
                    query, doc = query[held], doc[held]
                else:
                    query, doc = np.nonzero((bounds > 0) & (bounds >= least[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int32()), ids[number].values.take(pa.array(doc)),
                     pa.array(bounds[query, doc], pa.float32())], ["query", "doc_id", "bound"])

    return blocks.select("doc_ids", "lengths", "most", "width", "slices").mapInArrow(
        bounded, f"query int, doc_id {kind}, bound float")


def _scored(docs: DataFrame, found: DataFrame, searched: Searched) -> DataFrame:
    """(query, doc_id, score) of the found documents, by their whole texts."""

    @F.arrow_udf("array<struct<query: int, score: bigint>>")
    def scores(texts: pa.Array, queries: pa.Array) -> pa.Array:
        rows = []
        for text, asked in zip(texts.cast(pa.binary()).to_pylist(), queries.to_pylist()):
            counts = Counter(terms_of(text))
            rows.append([{"query": query, "score": searched.score(query, counts)} for query in asked])
        return pa.array(rows, pa.list_(pa.struct([("query", pa.int32()), ("score", pa.int64())])))

    asked = found.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_set("query").alias("queries")).checkpoint()
    asked = F.broadcast(asked) if asked.count() <= BROADCAST_ROWS else asked
    rows = docs.select("doc_id", "text").join(asked, F.col("doc_id").eqNullSafe(F.col("found_id")))
    return rows.select("doc_id", F.explode(scores("text", "queries")).alias("s")).select(
        "s.query", "doc_id", "s.score").where("score > 0")


def _best(rows: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows of each query with the highest ``by``, then the smallest doc_id, numbered from 1."""
    order = Window.partitionBy("query").orderBy(F.desc(by), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _weighted_queries(queries: DataFrame, blocks: DataFrame, docs: int) -> DataFrame:
    """(item_id, weights) of all queries that share a word with any document; equal rows are one query."""

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array(map(terms_of, texts.cast(pa.binary()).to_pylist()), pa.list_(pa.binary())).cast(
            pa.list_(pa.string()))

    asked = queries.select("item_id", "text").distinct().select(
        "item_id", F.xxhash64("text").alias("content"), F.explode(terms("text")).alias("term"))
    asked = asked.groupBy("item_id", "content", "term").agg(F.count("*").alias("times"))
    held = blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("h")).select("h.terms", "h.holders")
    held = held.join(asked.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi").groupBy("terms").agg(
        F.sum("holders").alias("holders"))

    @F.arrow_udf("bigint")
    def weight(holders: pa.Array) -> pa.Array:
        return pa.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in holders.to_pylist()],
                        pa.int64())

    return asked.join(held, F.col("term") == F.col("terms")).groupBy("item_id", "content").agg(
        F.collect_list(F.struct("term", (F.col("times") * weight("holders")).alias("weight"))).alias("weights"))


def _portions(queries: DataFrame) -> Iterator[list]:
    """The queries in lists of up to ``TERMS_AT_ONCE`` words, or one longer query; one partition at a time."""
    portion, size = [], 0
    for query in queries.toLocalIterator():
        if portion and size + len(query.weights) > TERMS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(query)
        size += len(query.weights)
    if portion:
        yield portion


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the text of each query: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns don't matter. Only scores above 0 count,
    so a query may have fewer rows or none; null and empty texts have none. Equal scores are in the order of doc_id,
    null last. Rows of ``docs`` count one by one even if their ids or texts repeat. Equal rows of ``queries`` are one
    query; different texts with one item_id are ranked apart.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    blocks = signature_blocks(docs).checkpoint()
    found_docs, found_words = blocks.agg(
        F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    kind = queries.schema["item_id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                         "score bigint")]
    for portion in _portions(_weighted_queries(queries, blocks, found_docs or 0).checkpoint()):
        searched = Searched([{term.encode(): weight for term, weight in query.weights} for query in portion],
                            found_docs, found_words)
        likely = _best(_reaching(blocks, searched, None, k), "bound", k)
        reached = _best(_scored(docs, likely, searched), "score", k).where(F.col("rank") == k)
        least = np.zeros(len(portion), np.float64)
        for row in reached.collect():
            least[row.query] = row.score
        best = _best(_scored(docs, _reaching(blocks, searched, least, k), searched), "score", k)
        names = spark.createDataFrame([(k, query.item_id) for k, query in enumerate(portion)], f"query int, item_id {kind}")
        results.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
