"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

A fingerprint has 64 bits, one vote per shingle and bit. Fingerprints within
``MAX_DISTANCE`` = 4 bits are linked. Cut into three segments, two linked
fingerprints differ by at most one bit in at least one segment (4 // 3 = 1), so
both own the same *variant* of it: the segment with that bit wiped out. Every
distinct fingerprint is indexed under its 64 one-wildcard variants, an equality
join brings the partners together, and the join condition checks the real
distance, so no unverified pair leaves the join.

Copies cost nothing: texts with one fingerprint become one row before the index.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.identity import component_labels
from mercato.session import shared_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: (first bit, width) of the segments; one more than half of the allowed distance is enough.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Bits of every byte value, least significant first, to turn byte counts into bit counts.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)
_BYTE_OFFSETS = np.arange(8) * 256
#: Shingles that are hashed at once, so that a very long text needs no more memory than others.
_BLOCK = 1 << 16


def shingle_hashes(words: list[bytes], shingle_words: int = SHINGLE_WORDS):
    """XXH64 of every run of ``shingle_words`` words, repeats included, in blocks of unsigned integers.

    Fewer words make one shingle of all of them; no words make none.
    """
    width = min(shingle_words, len(words))
    for start in range(0, len(words) - width + 1 if width else 0, _BLOCK):
        block = words[start : start + _BLOCK + width - 1]
        runs = map(b" ".join, zip(*(block[i:] for i in range(width))))
        yield np.array([xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs], dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as an unsigned integer; zero without words."""
    counts, total = np.zeros((8, 256)), 0
    for hashes in shingle_hashes((text or b"").lower().split(), shingle_words):
        values = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        counts += np.bincount(values.ravel(), minlength=2048).reshape(8, 256)
        total += len(hashes)
    votes = (counts @ _BITS).ravel()
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a string column as BIGINT (the same 64 bits, signed).

    ASCII letters count as lower case; words are runs of anything but ASCII white space.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return hashed(text)


def hex_fingerprint(value: Column) -> Column:
    """16 lower-case hex digits of a BIGINT fingerprint."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _mask(first: int, width: int) -> int:
    value = ((1 << width) - 1) << first
    return value - (1 << 64) if value >= 1 << 63 else value


def _variants(value: Column) -> Column:
    """The 64 index keys: number of the wiped bit, then the rest of its segment."""
    return F.array(*[
        F.shiftrightunsigned(value, first).bitwiseAND(F.lit(((1 << width) - 1) & ~(1 << bit)))
        + F.lit((first + bit) << 32)
        for first, width in SEGMENTS
        for bit in range(width)
    ])


def _first_meeting(key: Column, difference: Column) -> Column:
    """True for the lowest variant that a pair shares, so that a pair is returned once."""
    wiped = F.shiftright(key, 32)
    parts = [difference.bitwiseAND(F.lit(_mask(*segment))) for segment in SEGMENTS]
    cases = []
    for i, (first, width) in enumerate(SEGMENTS):
        apart = [F.bit_count(part) > 1 for part in parts[:i]]
        own = (parts[i] != 0) | (wiped == first)
        cases.append((wiped >= first) & (wiped < first + width) & reduce(lambda a, b: a & b, apart, own))
    return reduce(lambda a, b: a | b, cases)


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs (low, high) of distinct BIGINT fingerprints at ``MAX_DISTANCE`` bits or fewer, each once.

    ``fingerprints`` has one column ``fingerprint`` without repeats.
    """
    index = fingerprints.select("fingerprint", F.explode(_variants(F.col("fingerprint"))).alias("key"))
    left, right = index.alias("l"), index.alias("r")
    difference = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    return left.join(
        right,
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(difference) <= MAX_DISTANCE)
        & _first_meeting(F.col("l.key"), difference),
    ).select(F.col("l.fingerprint").alias("low"), F.col("r.fingerprint").alias("high"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair (low, high) as two edges (src, dst)."""
    ends = F.array(F.struct(F.col("low").alias("src"), F.col("high").alias("dst")),
                   F.struct(F.col("high").alias("src"), F.col("low").alias("dst")))
    return pairs.select(F.explode(ends).alias("edge")).select("edge.*")


def linked_groups(links: DataFrame) -> DataFrame:
    """(fingerprint, label) for all fingerprints in ``links``; a label names one connected component.

    Every fingerprint first moves to its smallest neighbour. In a dense group of near copies nearly all links then
    fall together, and only those that still join two different places go through the label rounds.
    """
    links = links.checkpoint()
    moved = _both_ways(links).groupBy(F.col("src").alias("fingerprint")).agg(
        F.least(F.min("dst"), F.first("src")).alias("place")).checkpoint()
    low = moved.select(F.col("fingerprint").alias("low"), F.col("place").alias("low_place"))
    high = moved.select(F.col("fingerprint").alias("high"), F.col("place").alias("high_place"))
    between = links.join(low, "low").join(high, "high").where("low_place != high_place").select(
        F.least("low_place", "high_place").alias("low"), F.greatest("low_place", "high_place").alias("high")).distinct()
    labels = component_labels(_both_ways(between)).withColumnRenamed("node", "place")
    return moved.join(labels, "place", "left").select("fingerprint", F.coalesce("label", "place").alias("label"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """Per row: doc_id, content (a hash of the text), fingerprint, label of its group and component_id."""
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("content"), fingerprint_column(
        F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    labels = linked_groups(linked_fingerprints(distinct.select("fingerprint")))
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    return marked.join(labelled.join(smallest, "label").drop("smallest"), "fingerprint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``.

    ``component_id`` is the smallest doc_id that links reach from the row, itself included. Null and empty
    texts share fingerprint zero and are linked like any others. Repeated rows stay and share a component.
    A null doc_id never names a component unless all of its component's ids are null. Other columns are ignored.
    """
    return _grouped(docs, doc_id, text, shingle_words).select("doc_id", "fingerprint", "component_id")


def first_of_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each near-duplicate group, with all columns of ``docs`` (doc_id, text and any others).

    The smallest doc_id stays; null ids go first only where the group has no other, and of rows that share the id
    the one with the smallest text hash stays, of equal rows any one.
    """
    grouped = _grouped(docs, "doc_id", "text", shingle_words)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("content"))
    kept = grouped.groupBy("label").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.content").alias("kept_content"))
    # Packed, columns of ``docs`` can't clash with those of the join.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("content"))
    matches = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("kept_content"))
    return rows.join(kept, matches).dropDuplicates(["doc_id", "content"]).select("row.*")
