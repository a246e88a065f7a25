"""Batches of token sequences with little padding.

Sequences of like length share a bucket and are padded to its longest length.
A dynamic program over the histogram of all lengths finds the bucket boundaries
that need the least padding in total. Inside each bucket, batches take as many
sequences as the token budget allows.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import shared_dir

MAX_TOKENS = 4096
BUCKETS = 16
BATCH_TOKENS = 1 << 16
RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary cuts a text before it merges bytes.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose token counts a task remembers, at most.
_MEMORY = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_count(text: Column, ranks: dict[bytes, int]) -> Column:
    """Tokens of a string column under a byte-pair vocabulary; 0 for null and empty texts."""
    import tiktoken

    pieces, known = regex.compile(PIECE), {}
    encoder: list[tiktoken.Encoding] = []

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        if not encoder:
            encoder.append(tiktoken.Encoding("ranks", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={}))

        def tokens(piece: str) -> int:
            found = known.get(piece)
            if found is None:
                if len(known) >= _MEMORY:
                    known.clear()
                found = known[piece] = len(encoder[0].encode_ordinary(piece))
            return found

        return pa.array([sum(map(tokens, pieces.findall((text or b"").decode("utf-8", "replace"))))
                         for text in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return counted.asNondeterministic()(text)


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding over a histogram {length: sequences}.

    ``cost[j]`` is the least number of padded tokens for the first j lengths; a bucket more is tried in each round.
    """
    lengths = np.array(sorted(histogram), dtype=np.float64)
    if not len(lengths):
        return []
    before = np.concatenate([[0.0], np.cumsum([histogram[int(n)] for n in lengths])])
    cost = np.where(np.arange(len(lengths) + 1) == 0, 0.0, np.inf)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        longer, choice = np.full(len(cost), np.inf), np.zeros(len(cost), dtype=np.int64)
        longer[0] = 0.0
        for j in range(1, len(cost)):
            # The last bucket holds the lengths i to j - 1, all padded to the longest.
            total = cost[:j] + (before[j] - before[:j]) * lengths[j - 1]
            choice[j] = np.argmin(total)
            longer[j] = total[choice[j]]
        cost = longer
        choices.append(choice)
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(choice[j])
    return bounds[::-1]


def sequences(docs: DataFrame, tokens: Column, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per sequence of a document: (doc_id, part, first_token, length).

    Longer documents are cut into parts of ``max_tokens`` and a rest, so no token is lost. A document without tokens
    is one sequence of length 0.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("tokens") / max_tokens)).cast("bigint")
    first = F.col("part") * max_tokens
    return docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part")
    ).select("doc_id", F.col("part").cast("int").alias("part"), first.alias("first_token"),
             F.least(F.col("tokens") - first, F.lit(max_tokens)).cast("int").alias("length"))


def pack(rows: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         max_tokens: int = MAX_TOKENS) -> DataFrame:
    """All sequences (doc_id, part, first_token, length) plus ``bucket_length``, ``batch`` and ``padding``.

    A batch is numbered within its bucket; its sequences times ``bucket_length`` fit in ``batch_tokens`` (a longer
    sequence is a batch of its own). Batches are filled in the order of a hash of the document, so repeated rows and
    ties fall as they come; only the last batch of a bucket may be short.
    """
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    # At most max_tokens + 1 lengths, whatever the corpus.
    histogram = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    bounds = optimal_boundaries(histogram, buckets)
    bucket = F.lit(None).cast("int")
    for bound in reversed(bounds):
        bucket = F.when(F.col("length") <= bound, bound).otherwise(bucket)
    # Number the sequences of each bucket: within one of many slices, then from the slice's offset.
    slices = max(1, sum(histogram.values()) // 50_000)
    draw = F.xxhash64("doc_id", "part")
    sliced = rows.withColumn("bucket_length", bucket).withColumn("draw", draw).withColumn(
        "slice", F.pmod(F.xxhash64("draw", F.monotonically_increasing_id()), F.lit(slices)))
    group = Window.partitionBy("bucket_length", "slice")
    counts = sliced.groupBy("bucket_length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("bucket_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket_length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = sliced.withColumn("place", F.row_number().over(group.orderBy("draw", "first_token")) - 1)
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1))))
    # The slices grow with the corpus, so their offsets meet the sequences where those already lie.
    return numbered.join(offsets.hint("shuffle_hash"), ["bucket_length", "slice"]).select(
        "doc_id", "part", "first_token", "length", "bucket_length",
        F.floor((F.col("offset") + F.col("place")) / per_batch).alias("batch"),
        (F.col("bucket_length") - F.col("length")).alias("padding"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE) -> DataFrame:
    """Pack the documents' token sequences; the vocabulary file lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file))
    return pack(sequences(docs, token_count(F.col("text"), ranks)))
