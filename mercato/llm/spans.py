"""Remove passages that documents share, found as runs of consecutive sentences.

A window slides over the sentences of every document: each sentence starts one
run of at least ``RUN_SENTENCES`` sentences and ``RUN_WORDS`` words, and ends
one. Long sentences are cut into pieces that count like sentences, so a passage
inside one is found too. The runs' hashes meet in one global join. Of equal runs the first one stays; what any later
one covers is removed.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import shared_dir

RUN_SENTENCES = 2
RUN_WORDS = 16
#: A sentence of more words is cut into pieces, and repeated passages of more words are found inside it.
LONG_SENTENCE = 50
#: Of so many words in a row at least one begins a piece.
CUT_WINDOW = 8
#: Words of long sentences that are enough for a run: what whole pieces surely hold of a passage of over
#: ``LONG_SENTENCE`` words.
LONG_RUN_WORDS = LONG_SENTENCE + 2 - 2 * CUT_WINDOW

#: A sentence ends after its closing marks and white space, or at a line break.
_SENTENCE = re.compile(rb"[^.!?\n]*(?:[.!?]+(?=[ \t\r\n]|$)[ \t\r]*\n?|[.!?]+|\n|$)")


def sentences(text: bytes) -> list[bytes]:
    """The sentences of a text, each with what follows it up to the next; joined they are the text."""
    begins, open_end = [], False
    for match in _SENTENCE.finditer(text):
        if part := match[0]:
            if not open_end:
                begins.append(match.start())
            # A mark inside a word, as in a number or an address, ends no sentence.
            open_end = part[-1:] in (b".", b"!", b"?") and match.end() < len(text)
    return [text[a:b] for a, b in pairwise([*begins, len(text)])]


def pieces(text: bytes) -> list[tuple[int, bytes]]:
    """(number of the sentence, piece) of every sentence; long ones have several pieces. Joined they are the text.

    Every word with the least hash of some ``CUT_WINDOW`` words in a row begins a piece, so equal passages are cut
    alike whatever stands around them.
    """
    found = []
    for number, sentence in enumerate(sentences(text)):
        words = sentence.split()
        if len(words) <= LONG_SENTENCE:
            found.append((number, sentence))
            continue
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        # Of equal hashes the last counts.
        least = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WINDOW)[:, ::-1].argmin(1)
        cuts = set((np.arange(len(least)) + CUT_WINDOW - 1 - least).tolist()) - {0}
        begins = [word.start() for k, word in enumerate(re.finditer(rb"\S+", sentence)) if k in cuts]
        found.extend((number, sentence[a:b]) for a, b in zip([0, *begins], [*begins, len(sentence)]))
    return found


def sentence_runs(text: bytes, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS
                  ) -> list[tuple[int, int, int]]:
    """(hash, first piece, pieces) of every run; white space between words doesn't count.

    A run has just enough sentences (whole or in part) and words, or just enough words of long sentences: it is the
    shortest one from its first piece, or the shortest one up to its last. Together they cover a repeated passage to
    both of its ends.
    """
    parts = pieces(text)
    per_sentence = Counter(number for number, _ in parts)
    full = [(k, number, words) for k, (number, words) in enumerate((n, piece.split()) for n, piece in parts) if words]
    order = list(accumulate((a[1] != b[1] for a, b in pairwise(full)), initial=0))
    total = [0, *accumulate(len(words) for *_, words in full)]
    long = [0, *accumulate(len(words) * (per_sentence[number] > 1) for _, number, words in full)]
    plain = [b" ".join(words) for *_, words in full]

    def enough(first: int, last: int) -> bool:
        return (order[last] - order[first] + 1 >= run_sentences and total[last + 1] - total[first] >= run_words
                or long[last + 1] - long[first] >= LONG_RUN_WORDS)

    def content(first: int, last: int) -> bytes:
        marks = (b"\n" if order[k] != order[k - 1] else b" " for k in range(first + 1, last + 1))
        return plain[first] + b"".join(chain.from_iterable(zip(marks, plain[first + 1 : last + 1])))

    found, first = {}, 0
    for last in range(len(full)):
        begun = first
        while first <= last and enough(first, last):
            found[first, last] = None
            first += 1
        if first == begun and first:
            found[first - 1, last] = None
    return [(xxhash.xxh64_intdigest(content(a, b)) - (1 << 63), full[a][0], full[b][0] + 1 - full[a][0])
            for a, b in found]


def remove_pieces(text: bytes, covered: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the pieces of the given runs (first piece, pieces), and how many sentences lost words."""
    gone = {k for first, count in covered for k in range(first, first + count)}
    parts = pieces(text)
    return b"".join(piece for k, (_, piece) in enumerate(parts) if k not in gone), len({parts[k][0] for k in gone})


def remove_repeated_passages(docs: DataFrame, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS
                             ) -> DataFrame:
    """All rows and columns of ``docs``; ``text`` loses every passage that stands earlier in the corpus.

    Documents are in the order of doc_id, then of a hash of their text; positions in a document follow. A passage
    repeated within one document goes as well. Rows with the same doc_id and text are one document: they keep and
    lose the same. Null texts stay null; texts may become empty; rows never go. The column ``removed_sentences``
    tells how many sentences were removed, whole or in part; an older one is replaced.
    """
    shared_dir(docs.sparkSession)

    # Three plain lists per document take a fraction of the space of one row per run.
    @F.arrow_udf("struct<run: array<bigint>, first: array<int>, count: array<int>>")
    def runs_of(texts: pa.Array) -> pa.Array:
        found = [sentence_runs(text or b"", run_sentences, run_words) for text in texts.cast(pa.binary()).to_pylist()]
        kinds = (pa.int64(), pa.int32(), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array([[run[i] for run in runs] for runs in found], pa.list_(kind)) for i, kind in enumerate(kinds)],
            ["run", "first", "count"])

    listed = docs.select("doc_id", F.xxhash64("text").alias("content"), runs_of("text").alias("r")).select(
        "doc_id", "content", "r.run", "r.first", "r.count").checkpoint()
    runs = listed.select("doc_id", "content", F.explode(F.arrays_zip("run", "first", "count")).alias("r")).select(
        "r.run", F.struct("doc_id", "content", "r.first", "r.count").alias("place"))
    # Most runs stand once; where the others stand is compared only after those are gone.
    often = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    repeated = runs.join(often, "run", "left_semi")
    origins = repeated.groupBy("run").agg(F.min("place").alias("origin"))
    later = repeated.join(origins, "run").where(~F.col("place").eqNullSafe(F.col("origin")))
    covered = later.groupBy(F.col("place.doc_id").alias("_id"), F.col("place.content").alias("_content")).agg(
        F.collect_set(F.struct("place.first", "place.count")).alias("covered"))

    @F.arrow_udf("struct<text: string, removed: int>")
    def shortened(texts: pa.Array, covered: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, runs in zip(texts.cast(pa.binary()).to_pylist(), covered.to_pylist()):
            spans = [(run["first"], run["count"]) for run in runs or ()]
            shorter, sentences_cut = remove_pieces(text, spans) if spans and text else (text, 0)
            kept.append(shorter)
            removed.append(sentences_cut)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    columns = [c for c in docs.columns if c != "removed_sentences"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("row"), "doc_id", "text",
                       F.xxhash64("text").alias("content"))
    joined = rows.join(covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), "left")
    cut = joined.withColumn("cut", F.when(
        F.col("covered").isNotNull(), shortened("text", "covered")))
    return cut.select(
        *[F.coalesce("cut.text", "text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in columns],
        F.coalesce("cut.removed", F.lit(0)).alias("removed_sentences"))
