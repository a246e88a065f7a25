"""Find passages of benchmark items inside documents.

A window as long as an item slides over every document. Windows without a single
word shingle of any item cannot resemble one, so only the others get a SimHash.
Fingerprints are looked up in Hamming blocks: eight bytes, of which at least one
differs by ``BYTE_BITS`` bits or fewer between any two fingerprints within
``RADIUS`` bits, so the index misses none of those. Each candidate is then
verified by the exact weighted similarity of its shingles to the item's.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.simhash import HASH_SEED, shingle_hashes
from mercato.session import shared_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Bits that a byte of two fingerprints may differ by to be looked up, and the distance that this covers in full.
BYTE_BITS = 2
RADIUS = 8 * (BYTE_BITS + 1) - 1
#: Text of benchmark items that one pass over the documents searches for; more items take more passes. The index in
#: each task takes some fifty times as much memory.
PASS_BYTES = 4 << 20

PASSAGES = "array<struct<item_id: bigint, first_word: int, words: int, similarity: double>>"

_NEAR_BYTES = [[b for b in range(256) if (a ^ b).bit_count() <= BYTE_BITS] for a in range(256)]


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per hash."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _fingerprint(votes: np.ndarray, total: int) -> bytes:
    return np.packbits(2 * votes > total, bitorder="little").tobytes()


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shingles in common over shingles in either, each as often as it occurs."""
    common = sum((a & b).values())
    return common / (a.total() + b.total() - common) if common else 0.0


@dataclass
class ItemIndex:
    """Benchmark items by shingle, by size and by the bytes of their fingerprints."""

    shingles: dict[int, Counter] = field(default_factory=dict)
    by_shingle: dict[int, set[int]] = field(default_factory=lambda: defaultdict(set))
    by_byte: dict[tuple[int, int], set[int]] = field(default_factory=lambda: defaultdict(set))
    vocabulary: set[bytes] = field(default_factory=set)
    #: Items of fewer words than a shingle, by their number of words and their text.
    short: dict[int, dict[bytes, list[int]]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[int, bytes]]) -> ItemIndex:
        """Index (item number, text); items without words can't be found."""
        index = cls()
        for item, text in items:
            words = text.lower().split()
            if not words:
                continue
            index.vocabulary.update(words)
            if len(words) < SHINGLE_WORDS:
                index.short.setdefault(len(words), {}).setdefault(b" ".join(words), []).append(item)
                continue
            hashes = _hashes(words)
            index.shingles[item] = Counter(hashes.tolist())
            for shingle in index.shingles[item]:
                index.by_shingle[shingle].add(item)
            for place, byte in enumerate(_fingerprint(_bits(hashes).sum(0), len(hashes))):
                for near in _NEAR_BYTES[byte]:
                    index.by_byte[place, near].add(item)
        return index

    def search(self, text: bytes) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for every item that the text holds."""
        words = text.lower().split()
        if not words:
            return []
        # Only runs of words that all occur in items can be shingles of items; nothing else is hashed.
        known = np.cumsum(np.fromiter(map(self.vocabulary.__contains__, words), dtype=np.int64, count=len(words)))

        def known_runs(width: int) -> list[int]:
            if len(words) < width:
                return []
            return np.flatnonzero(known[width - 1 :] - np.append(0, known[:-width]) == width).tolist()

        whole: dict[int, tuple[int, int, int, float]] = {}
        for width, items in self.short.items():
            for place in known_runs(width):
                for item in items.get(b" ".join(words[place : place + width]), ()):
                    whole.setdefault(item, (item, place, width, 1.0))
        width = SHINGLE_WORDS
        sizes = defaultdict(set)
        for place in known_runs(width):
            shingle = xxhash.xxh64_intdigest(b" ".join(words[place : place + width]), HASH_SEED)
            for item in self.by_shingle.get(shingle, ()):
                sizes[self.shingles[item].total()].add(place)
        best: dict[int, tuple[int, int, int, float]] = {}
        latest = len(words) - width
        for size, places in sizes.items():
            # All windows of this size that hold a shared shingle, in unbroken stretches.
            starts = sorted({s for p in places for s in range(max(0, p - size + 1), min(p, max(0, latest + 1 - size)) + 1)})
            for first, last in _stretches(starts):
                self._slide(_hashes(words[first : last + size + width - 1]), first, size, best)
        return [*whole.values(),
                *((item, start, count + width - 1, similarity) for item, start, count, similarity in best.values())]

    def _slide(self, hashes: np.ndarray, first: int, size: int, best: dict) -> None:
        """Verify the candidates of every window of ``size`` shingles in a stretch."""
        sums = np.concatenate([np.zeros((1, 64), dtype=np.int32), np.cumsum(_bits(hashes), axis=0, dtype=np.int32)])
        width = min(size, len(hashes))
        prints = np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1, bitorder="little")
        for start, print_ in enumerate(prints.tolist()):
            candidates = set().union(*(self.by_byte.get(key, ()) for key in enumerate(print_)))
            window = None
            for item in candidates:
                if self.shingles[item].total() != size:
                    continue
                window = window or Counter(hashes[start : start + width].tolist())
                similarity = weighted_similarity(window, self.shingles[item])
                if similarity >= MIN_SIMILARITY and (item not in best or similarity > best[item][3]):
                    best[item] = (item, first + start, width, similarity)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint64), *shingle_hashes(words, SHINGLE_WORDS)])


def _stretches(numbers: list[int]) -> list[tuple[int, int]]:
    """First and last number of every unbroken run of a sorted list."""
    found: list[tuple[int, int]] = []
    for n in numbers:
        if found and n == found[-1][1] + 1:
            found[-1] = (found[-1][0], n)
        else:
            found.append((n, n))
    return found


def _item_passes(items: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """The usable items, dealt out by hash to as many tables as keep each below a bounded size."""
    usable = items.select("item_id", "text").where("text is not null").distinct()
    total = usable.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = -(-total // pass_bytes)
    return [usable.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == number) for number in range(passes)]


def benchmark_passages(docs: DataFrame, items: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` plus ``passages``: (item_id, first_word, words, similarity) per item found.

    ``items`` has item_id and text. An item is found where a window of its size has a similarity of
    ``MIN_SIMILARITY`` or more; the best window is given, the first one on ties. Items of fewer than
    ``SHINGLE_WORDS`` words are found where all their words stand in a row. Null and empty texts
    hold nothing, repeated rows are searched each. An older column ``passages`` is replaced.

    Items beyond ``pass_bytes`` take further passes, which run one after another: whatever the benchmark's size, a
    task and the driver hold the index of one pass. Each pass stores only what it finds.
    """
    none = F.array().cast(PASSAGES)
    parts = _item_passes(items, pass_bytes)
    if len(parts) < 2:
        return docs.withColumn("passages", _search(parts[0])(F.col("text")) if parts else none)
    shared_dir(docs.sparkSession)
    # A digest stands for the text, so that copies are stored once and the passes move no texts.
    digest = F.md5("text").alias("digest")
    found = [
        docs.select(digest, _search(part)(F.col("text")).alias("found")).where(F.size("found") > 0)
        .dropDuplicates(["digest"]).checkpoint()
        for part in parts
    ]
    by_text = reduce(DataFrame.unionAll, found).groupBy("digest").agg(
        F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "passages"]
    rows = docs.select(F.struct(*kept).alias("row"), digest).join(by_text, "digest", "left")
    return rows.select("row.*", F.coalesce("found", none).alias("passages"))


def _search(part: DataFrame):
    """A function from a text column to the passages of the items of one pass."""
    items = [(row.item_id, row.text.encode("utf-8", "replace")) for row in part.collect()]
    index = ItemIndex.of([(number, text) for number, (_, text) in enumerate(items)])
    ids = [item_id for item_id, _ in items]
    fields = [("item_id", pa.int64()), ("first_word", pa.int32()), ("words", pa.int32()), ("similarity", pa.float64())]

    @F.arrow_udf(PASSAGES)
    def search(texts: pa.Array) -> pa.Array:
        rows = [
            [{"item_id": ids[item], "first_word": first, "words": words, "similarity": similarity}
             for item, first, words, similarity in sorted(index.search(text or b""))]
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return search.asNondeterministic()


def without_benchmark_passages(docs: DataFrame, items: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a benchmark item, with their columns.

    An item of fewer than ``SHINGLE_WORDS`` words, such as a one-word answer, stands in many texts by chance. It
    rejects only documents that consist of it.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    searched = benchmark_passages(docs.select(F.struct(*kept).alias("row"), "text"), items, pass_bytes)
    text_words = F.size(F.split(F.btrim("text", F.lit(" \t\n\v\f\r")), r"[ \t-\r]+"))
    leaked = F.exists("passages", lambda p: (p["words"] >= SHINGLE_WORDS) | (p["words"] == text_words))
    return searched.where(~leaked).select("row.*")
