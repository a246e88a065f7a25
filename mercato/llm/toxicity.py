"""Toxicity of documents whose authors may hide words from filters.

Writers disguise insults with look-alike signs (``1d10t``), spacing (``i d i o t``)
and repetition (``idiooot``). A noisy-channel model undoes that: every disguised
word becomes a lattice of the letters that each sign may stand for, and a
Viterbi search picks the path that a trigram model of the corpus's own letters
finds likeliest. The restored words and their stems then score the document.

Few words of a text can be a telling one in disguise. Those are found first, in
one pass over the text with look-alikes folded, repeats and blanks taken out;
only they are restored.

What is learned: letter trigrams of all documents, and from labelled documents
how much each word or stem tells about toxicity.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.quality import labelled_sample
from mercato.session import shared_dir

#: Letters of the character model: a to z, those with marks in Latin-1, and everything else as one sign.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_CODE = {letter: i + 1 for i, letter in enumerate(LETTERS)}
_SIZE = len(LETTERS) + 1

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
#: Signs that only separate letters.
SEPARATORS = frozenset(".-_*~'`^:/\\#%&=,")

#: Labelled documents that the word shares are taken from, at most.
TRAINING_ROWS = 20_000
#: Words and stems that the model keeps, at most: those of the most toxic documents.
MODEL_TERMS = 100_000
STEM_LETTERS = (4, 5, 6, 7, 8)
#: Penalties of the two regressions: the first keeps few terms, the second lets one of them decide a text.
CHOOSING_PENALTY, WEIGHING_PENALTY = 0.0005, 0.000001
LEAST_TOXIC_DOCUMENTS = 3

#: Bytes whose letters are counted at once.
_BLOCK = 1 << 21
#: Tokens that a task remembers, at most.
_MEMORY = 300_000

_WORD = re.compile(r"\w+")
_SPACED = re.compile(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)")
_REPEATED = re.compile(r"(\w)\1\1")
_DOUBLED = re.compile(r"([^\W_])\1")
#: Log probabilities that a writer doubles a letter: of one who does so often, and of one who does so once.
DOUBLING = (math.log(0.1), math.log(0.001))
#: Letters of a word parted by blanks that may lie beyond the telling stem.
_SPLIT_REST = 2
_EDGE = "\"'“”„«»()[]{}<>.,;:!?¿¡*#%&$~-_=|/\\…"


def letter_trigrams(text: str) -> np.ndarray:
    """Codes of the letter trigrams of a text; whatever is no letter separates words."""
    table = _letter_table()
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = table[np.minimum(points, len(table) - 1)]
    codes = codes[(codes > 0) | (np.append(1, codes[:-1]) > 0)]
    padded = np.concatenate([[0], codes, [0]]).astype(np.int64)
    return (padded[:-2] * _SIZE + padded[1:-1]) * _SIZE + padded[2:]


@lru_cache(1)
def _letter_table() -> np.ndarray:
    table = np.zeros(257, dtype=np.uint8)
    for letter, code in _CODE.items():
        table[ord(letter)] = code
    return table


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Letter trigram counts over all documents: a table of fixed size, whatever the corpus."""

    def count(batches):
        total = np.zeros(_SIZE**3, dtype=np.int64)
        for batch in batches:
            texts = b"\n".join(text or b"" for text in batch.column(0).cast(pa.binary()).to_pylist())
            for start in range(0, len(texts), _BLOCK):
                codes = letter_trigrams(texts[start : start + _BLOCK].decode("utf-8", "replace"))
                total += np.bincount(codes, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "n"])

    counted = docs.select("text").mapInArrow(count, "trigram bigint, n bigint").groupBy("trigram").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(_SIZE**3)
    counts[counted["trigram"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.float64)
    return counts


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a letter after two others, smoothed with pair and single frequencies."""
    cube = counts.reshape(_SIZE, _SIZE, _SIZE)
    single = (cube.sum((0, 1)) + 1) / (cube.sum() + _SIZE)
    pair = (cube.sum(0) + 5 * single) / (cube.sum((0, 2))[:, None] + 5)
    return np.log((cube + 5 * pair[None]) / (cube.sum(2)[:, :, None] + 5)).astype(np.float32)


def restore(token: str, model: np.ndarray, least: int = 0, doubling: float | None = None) -> str:
    """The likeliest plain word behind a disguised one (lower case), by Viterbi search over its lattice.

    Look-alikes become one of their letters, separators vanish, and a letter that stands three times or more in a
    row may stand once or twice; so may one that stands twice, given the log probability ``doubling``. With ``least``, the token may be several
    words of at least one or two letters, which blanks then part. States are the last two letters, so time grows with
    the token's length only.
    """
    paths = {(0, 0): (0.0, None)}
    for sign, length in ((m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", token, re.S)):
        spellings = sign_spellings(sign, length, doubling)
        if not spellings:
            continue
        if least:
            spellings += [(" ".join(spelling), cost) for spelling, cost in spellings if len(spelling) == 2]
            spellings += [(" " + spelling, cost) for spelling, cost in spellings if paths.keys() != {(0, 0)}]
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (before, path) in paths.items():
            for spelling, cost in spellings:
                if spelling[0] == " " and a == 0 and least > 1:
                    continue
                x, y, score = a, b, before + cost
                for letter in spelling:
                    code = _CODE.get(letter, 0)
                    score += float(model[x, y, code])
                    x, y = y, code
                if (x, y) not in best or score > best[x, y][0]:
                    best[x, y] = (score, (path, spelling))
        paths = best
    _, path = max(((score + float(model[a, b, 0]), path) for (a, b), (score, path) in paths.items()),
                  key=lambda end: end[0])
    letters = []
    while path:
        path, spelling = path
        letters.append(spelling)
    return "".join(reversed(letters))


def sign_spellings(sign: str, length: int, doubling: float | None = None) -> list[tuple[str, float]]:
    """What ``length`` equal signs in a row may stand for, with log probabilities; nothing for a separator."""
    if sign in SEPARATORS or (sign not in _CODE and sign not in LOOKALIKES):
        return []
    counts = [(min(length, 2), 0.0)]
    if length > 2 or length == 2 and doubling is not None:
        counts.append((1, 0.0 if length > 2 else doubling))
    return [(letter * n, cost) for letter in LOOKALIKES.get(sign, sign) for n, cost in counts]


def disguised(token: str) -> bool:
    """Whether a lower-case token mixes letters with other signs, or repeats a letter three times."""
    if token.isalpha():
        return bool(_REPEATED.search(token))
    return any(c in _CODE for c in token) and len(token) > 2


def terms(word: str) -> list[str]:
    """A word and its stems, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) >= n)]


@dataclass
class Restorer:
    """Cuts texts into plain words; remembers what it restored, up to a bound."""

    model: np.ndarray
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def words(self, token: str) -> tuple[str, ...]:
        """The plain words of one token as it stands in a text."""
        found = self.known.get(token)
        if found is None and token[1:2].isspace():
            run = "".join(token.split())
            # Words of one letter are common in some texts and break up others, so both readings are taken.
            parts = {run, run[1:], run[:-1], *(word for least in (1, 2) for word in restore(run.lower(), self.model, least).split())}
            found = tuple({word for part in parts for word in self.words(part)})
            self.known[token] = found
        elif found is None:
            # Signs at the edges may be punctuation or letters, so both readings are restored.
            bare = token.lower().strip(_EDGE)
            readings = {bare, token.lower().strip("\"'.,;:?!"), token.lower().strip("\"'.,;:?")}
            restored = {restore(reading, self.model) for reading in readings if disguised(reading)}
            restored.update(restore(reading, self.model, doubling=doubling)
                            for reading in readings if _DOUBLED.search(reading) for doubling in DOUBLING)
            found = (*_WORD.findall(bare), *sorted(restored - {bare}))
            if len(self.known) >= _MEMORY:
                self.known.clear()
            self.known[token] = found
        return found

    def text_words(self, text: str) -> set[str]:
        """The distinct plain words of a text; letters spaced out one by one count as one word and as several."""
        return {word for token in self.tokens(text) for word in self.words(token)}

    @staticmethod
    def tokens(text: str) -> set[str]:
        """The distinct tokens of a text, and its runs of spaced letters, which keep their blanks."""
        return {*text.split(), *_SPACED.findall(text)}

    def __getstate__(self):
        return {"model": self.model, "known": {}}


def telling_terms(sample: DataFrame, restorer: Restorer) -> list[str]:
    """Words and stems that more toxic than clean documents of the sample hold, at most ``MODEL_TERMS``.

    A stem counts by its completions except the commonest, so that one word does not speak for its stem.
    """

    def count(batches):
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                for word in restorer.text_words((text or b"").decode("utf-8", "replace")):
                    seen.setdefault(word, [0, 0])[toxic] += 1
            clean, toxic = zip(*seen.values()) if seen else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(clean, pa.int64()),
                                              pa.array(toxic, pa.int64())], ["term", "clean", "toxic"])

    words = sample.mapInArrow(count, "term string, clean bigint, toxic bigint").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    cuts = F.array(*[F.when(F.length("term") >= n, F.concat(F.substring("term", 1, n), F.lit("*")))
                     for n in STEM_LETTERS])
    stems = words.select(F.explode(F.array_compact(cuts)).alias("term"), "clean", "toxic").groupBy("term").agg(
        F.sum("clean").alias("clean"), (F.sum("toxic") - F.max("toxic")).alias("toxic"))
    telling = words.unionByName(stems).where((F.col("toxic") >= LEAST_TOXIC_DOCUMENTS) & (F.col("toxic") > F.col("clean")))
    return [row.term for row in telling.orderBy(F.desc("toxic"), "term").limit(MODEL_TERMS).select("term").collect()]


@lru_cache(1)
def _folding() -> np.ndarray:
    """For every character the class of letters that it may stand for, or 0; letters and digits add 128.

    Letters that one sign may stand for, such as i and l, are in one class.
    """
    classes = dict(_CODE)
    for letters in LOOKALIKES.values():
        merged = {classes[letter] for letter in letters}
        classes = {letter: min(merged) if c in merged else c for letter, c in classes.items()}
    classes |= {sign: classes[letters[0]] for sign, letters in LOOKALIKES.items()}
    table = np.zeros(0x110000, dtype=np.uint8)
    # No letter beyond this point has a letter of the model as its lower case.
    for point in range(0x2200):
        sign = chr(point).lower()[0]
        if sign in classes:
            table[point] = classes[sign] + 128 * sign.isalnum()
    return table


def folded(text: str) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """A text as classes of letters, without repeats, blanks and separators.

    With it, for each sign that is left: where its run begins and ends in the text, and whether a word may begin there.
    """
    signs = _folding()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    used = np.flatnonzero(signs)
    if not len(used):
        return "", used, used, used
    begins = np.append(True, signs[:-1] < 128)[used]
    classes = signs[used] & 127
    runs = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    return (classes[runs].tobytes().decode("latin-1"), used[runs], used[np.append(runs[1:], len(used)) - 1],
            np.logical_or.reduceat(begins, runs))


@dataclass
class ToxicityModel:
    """Weights of the telling terms, added up over the distinct terms of a text."""

    restorer: Restorer
    weights: dict[str, float]
    intercept: float
    known: dict[str, dict[str, float]] = field(default_factory=dict, repr=False)

    @cached_property
    def _patterns(self) -> tuple[ahocorasick.Automaton, bool]:
        """The folded telling terms, and whether some have letters that folding leaves out."""
        found, foreign = ahocorasick.Automaton(), False
        for term in self.weights:
            plain = term.rstrip("*")
            foreign |= not all(_folding()[ord(sign)] for sign in plain if sign != "_")
            if pattern := folded(plain)[0]:
                found.add_word(pattern, len(pattern))
        found.make_automaton()
        return found, foreign

    def __getstate__(self):
        return {"restorer": self.restorer, "weights": self.weights, "intercept": self.intercept, "known": {}}

    def suspects(self, text: str) -> set[str]:
        """The tokens of a text that may be telling terms, disguised or not; those parted by blanks keep them."""
        patterns, foreign = self._patterns
        if not len(patterns):
            return self.restorer.tokens(text) if foreign else set()
        signs, begins, ends, word_begins = folded(text)
        # A run may reach over blanks: a longer term begins at its end, one of a single run anywhere in it.
        places = {(int(ends[last - size + 1]), int(begins[last])) if size > 1 else (int(begins[last]), int(ends[last]))
                  for last, size in patterns.iter(signs) if word_begins[last - size + 1]}
        found = set(self.restorer.tokens(text)) if foreign else set()
        if places:
            blanks = np.array([-1, *(m.start() for m in re.finditer(r"\s", text)), len(text)])
            first, last = (np.searchsorted(blanks, side) for side in zip(*places))
            found.update(text[a:b] for a, b in zip((blanks[first - 1] + 1).tolist(), blanks[last].tolist()))
        return found

    def _token_terms(self, token: str) -> dict[str, float]:
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= _MEMORY:
                self.known.clear()
            found = self.known[token] = {
                term: self.weights[term] for word in self.restorer.words(token) for term in terms(word)
                if term in self.weights}
        return found

    def found_terms(self, text: str) -> dict[str, float]:
        """The telling terms of a text and their weights."""
        found: dict[str, float] = {}
        parted = False
        for token in self.suspects(text):
            pieces = token.split()
            for piece in pieces:
                found.update(self._token_terms(piece))
            if len(pieces) < 2:
                continue
            # Blanks inside a word: by chance neighbours may begin like a telling term, but hardly make a whole one.
            parted = True
            joined = "".join(pieces)
            whole = len(joined.strip(_EDGE)) - _SPLIT_REST
            found.update((term, weight) for term, weight in self._token_terms(joined).items() if len(term.rstrip("*")) >= whole)
        for run in _SPACED.findall(text) if parted else ():
            found.update(self._token_terms(run))
        return found

    def score(self, text: str) -> float:
        """Probability of toxicity; that of a text without telling terms where there are none."""
        margin = self.intercept + sum(self.found_terms(text).values())
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, margin))))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the letters from all ``docs`` and the terms from up to ``rows`` that ``labels`` (doc_id, toxic) covers.

    A sparse logistic regression chooses among the telling terms: words that merely stand beside an insult, as in
    copies of one toxic text, fall out. A second one weighs the chosen terms. Without labels of both classes every
    text scores the same.
    """
    restorer = Restorer(letter_model(trigram_counts(docs)))
    shared_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", rows).select(F.col("label").alias("toxic"), "text").checkpoint()
    classes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    vocabulary = telling_terms(sample, restorer) if len(classes) == 2 else []
    if not vocabulary:
        clean, toxic = classes.get(0, 0) + 1, classes.get(1, 0) + 0.5
        return ToxicityModel(restorer, {}, math.log(toxic / clean))
    chosen, _ = _weights(sample, restorer, vocabulary, CHOOSING_PENALTY, absolute=True)
    return ToxicityModel(restorer, *_weights(sample, restorer, list(chosen), WEIGHING_PENALTY, absolute=False))


def _weights(sample: DataFrame, restorer: Restorer, vocabulary: list[str], penalty: float, absolute: bool
             ) -> tuple[dict[str, float], float]:
    """Weights other than zero of a logistic regression on the presence of terms, and its intercept."""
    if not vocabulary:
        return {}, math.log(0.5 / (sample.where("toxic = 0").count() + 1))
    finder = ToxicityModel(restorer, {term: float(i) for i, term in enumerate(vocabulary)}, 0.0)

    @F.udf(VectorUDT())
    def presence(text):
        places = sorted(int(i) for i in finder.found_terms(text or "").values())
        return Vectors.sparse(len(vocabulary), places, [1.0] * len(places))

    features = sample.select(F.col("toxic").cast("double").alias("label"), presence("text").alias("features")).persist()
    try:
        fitted = LogisticRegression(regParam=penalty, elasticNetParam=float(absolute), standardization=False,
                                    maxIter=40).fit(features)
    finally:
        features.unpersist()
    return {term: float(w) for term, w in zip(vocabulary, fitted.coefficients.toArray()) if w}, float(fitted.intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a string column from 0 to 1. Null texts score like empty ones."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score((text or b"").decode("utf-8", "replace"))
                         for text in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return scored(text)
