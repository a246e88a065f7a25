"""Find credentials in texts: fixed patterns, and a small convolutional network for what they miss.

Three patterns find assigned values (``token = "..."``), access keys and long
hexadecimal numbers. Everything else that might be a secret, such as a long sign
sequence with digits or whatever follows a word like ``password``, is a
candidate. The network reads the characters of every candidate with those around
it. It learns from labelled findings: all candidates of the corpus, labelled by
the patterns, and made-up values of well-known credential formats and of harmless
look-alikes. Every task trains on a part of them, and the networks are averaged
several times. The outputs are calibrated on findings held back from training,
and the thresholds are the highest that still keep a given share of the secrets.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import shared_dir

#: Findings of the patterns: kind, pattern, and the least length of its last group. The first is searched in small letters.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"(AKIA[A-Z0-9]+)")
HEX = re.compile(rb"([0-9a-f]{24,})")
LEAST_LENGTH = {"assign": 6, "access": 20, "hex": 24}
#: The kinds in the order in which findings at one place are listed; the last holds what only the network finds.
KINDS = ("assign", "access", "hex", "learned")

#: Candidates: long sequences with a digit, and values named by a word that announces a credential.
BARE = re.compile(rb"[A-Za-z0-9+/_.=~-]{12,}")
NAMED = re.compile(rb"""(?:pass(?:word|phrase|wd|code)?|pwd|secret|token|bearer|authorization|credentials?|(?:api|access|"""
                   rb"""private|account)[ _-]?key)["']?(?: is)?[ \t]{0,8}[:= ][ \t]{0,8}["']?([^\s"'<>,;]{6,})""")
BEFORE, AFTER = 32, 8

#: Findings of the corpus that one task learns from, about, and made-up ones that it adds.
PART_FINDINGS = 6000
MADE_FINDINGS = 3000
#: Longer findings are scored whole, but learned from in pieces.
PIECE_CHARS = 1000
#: How often the networks of all parts are averaged, and how often each part is read before that.
TURNS, ROUNDS = 5, 5
#: Share of the held-back secrets that the thresholds must keep.
RECALL = 0.98

#: Characters that the network reads at once.
CHARS_AT_ONCE = 1 << 17
WIDTH, DIMENSIONS, FILTERS = 5, 8, 32

_ALNUM = string.ascii_letters + string.digits
_LOWER_HEX = string.digits + "abcdef"
#: Made-up values that look like credentials: fixed text, or an alphabet and a length.
SECRET_FORMATS = [
    ["ghp_", (_ALNUM, 36)],
    ["glpat-", (_ALNUM, 20)],
    ["xoxb-", (string.digits, 12), "-", (_ALNUM, 24)],
    ["sk_live_", (_ALNUM, 24)],
    ["AIza", (_ALNUM, 35)],
    ["AKIA", (string.ascii_uppercase + string.digits, 16)],
    ["eyJ", (_ALNUM, 30), ".eyJ", (_ALNUM, 60), ".", (_ALNUM, 43)],
    [(_ALNUM + "+/", 40)],
    [(_ALNUM, 32)],
    [(_LOWER_HEX, 32)],
    [(_LOWER_HEX.upper(), 40)],
]
#: Passwords of people are secrets only where a word names them.
PASSWORD_FORMATS = [
    [(string.ascii_lowercase, 5), (string.digits, 3), ("!#%&*?", 1)],
    [(_ALNUM + "!#%&*?", 10)],
    [(string.ascii_uppercase, 1), (string.ascii_lowercase, 6), (string.digits, 4)],
]
#: Made-up values that look similar and are harmless.
HARMLESS_FORMATS = [
    [(string.digits, 16)],
    [(string.digits, 4), "-", (string.digits, 4), "-", (string.digits, 4), "-", (string.digits, 4)],
    ["+", (string.digits, 2), "-", (string.digits, 3), "-", (string.digits, 7)],
    ["20", (string.digits, 2), "-", ("01", 2), "-", ("012", 2), "T", ("01", 2), ".", (string.digits, 2)],
    [(string.digits, 3), ".", (string.digits, 3), ".", (string.digits, 2), ".", (string.digits, 3)],
    ["mail", (string.digits, 1), ".", (string.ascii_lowercase, 7), ".com"],
    ["/usr/lib/", (string.ascii_lowercase, 8), "-", (string.digits, 1), ".", (string.digits, 1), ".so"],
    [(string.ascii_lowercase, 7), "_", (string.ascii_lowercase, 6), "_", (string.digits, 2)],
    ["ORDER-2026-", (string.digits, 6)],
    [(_LOWER_HEX, 8), "-", (_LOWER_HEX, 4), "-", (_LOWER_HEX, 4), "-", (_LOWER_HEX, 4), "-", (_LOWER_HEX, 12)],
]
ANNOUNCEMENTS = ["password: ", "passwd=", "pwd = ", "the password is ", 'secret: "', "token=", "Bearer ", "api key: ",
                 "access_key = '", "credentials: "]


def pattern_findings(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes of what the patterns find; of each kind the findings don't overlap."""
    found = []
    for kind, pattern, searched in (("assign", ASSIGNED, text.lower()), ("access", ACCESS_KEY, text), ("hex", HEX, text)):
        found.extend((kind, match.start(), match.end()) for match in pattern.finditer(searched)
                     if match.end(1) - match.start(1) >= LEAST_LENGTH[kind])
    return sorted(found, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def candidates(text: bytes) -> list[tuple[int, int, bool]]:
    """(start, end, whether a word names it) in bytes of everything that might be a secret."""
    named = {match.span(1): True for match in NAMED.finditer(text.lower())}
    bare = {match.span(): False for match in BARE.finditer(text) if re.search(rb"\d", match[0])}
    return [(*span, by_name) for span, by_name in sorted((bare | named).items())]


@dataclass(frozen=True)
class Finding:
    """A candidate with the characters around it."""

    before: bytes
    value: bytes
    after: bytes
    named: bool

    @classmethod
    def at(cls, text: bytes, start: int, end: int, named: bool) -> Finding:
        return cls(text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER], named)


def character_codes(findings: list[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all findings, those of the values apart from the others, and the length of each finding.

    Findings are parted and framed by two zeros, so a filter never sees two of them.
    """
    signs = np.frombuffer(b"\0\0" + b"".join(f.before + f.value + f.after + b"\0\0" for f in findings), np.uint8)
    parts = [n for f in findings for n in (len(f.before), len(f.value), len(f.after) + 2)]
    inside = np.repeat(np.tile([0, 256, 0], len(findings)), parts)
    lengths = np.array([len(f.before) + len(f.value) + len(f.after) + 2 for f in findings], np.int64)
    return signs.astype(np.int64) + np.r_[0, 0, inside], lengths


@dataclass
class SecretModel:
    """Embedded characters, filters of ``WIDTH`` characters, their highest and mean output per finding, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    least_named: float = 0.5
    least_bare: float = 0.5

    @classmethod
    def random(cls, rng: np.random.Generator) -> SecretModel:
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
        return cls(draw(512, DIMENSIONS) * 8, draw(WIDTH, DIMENSIONS, FILTERS) / 2, np.zeros(FILTERS, np.float32),
                   np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32))

    def values(self) -> list[np.ndarray]:
        """What is learned by gradients, in the order of the fields."""
        return [self.embedding, self.filters, self.offsets, self.weights, self.intercept]

    def with_values(self, flat: np.ndarray) -> SecretModel:
        """A network with other values, given as one sequence."""
        parts = np.split(flat.astype(np.float32), np.cumsum([v.size for v in self.values()])[:-1])
        return SecretModel(*(part.reshape(v.shape) for part, v in zip(parts, self.values())))

    def margins(self, findings: list[Finding]) -> np.ndarray:
        """The network's output for each finding; long ones are read in parts."""
        codes, lengths = character_codes(findings)
        ends = np.cumsum(lengths)
        tables = self.embedding @ self.filters
        highest, total = np.zeros((len(findings), FILTERS), np.float32), np.zeros((len(findings), FILTERS), np.float64)
        for begin in range(0, int(lengths.sum()), CHARS_AT_ONCE):
            seen = codes[begin : begin + CHARS_AT_ONCE + WIDTH - 1]
            size = min(CHARS_AT_ONCE, int(ends[-1]) - begin)
            seen = np.r_[seen, np.zeros(size + WIDTH - 1 - len(seen), np.int64)]
            out = np.maximum(sum(tables[k][seen[k : k + size]] for k in range(WIDTH)) + self.offsets, 0)
            first, last = np.searchsorted(ends, [begin, begin + size - 1], side="right")
            starts = np.maximum(np.r_[0, ends[:-1]][first : last + 1] - begin, 0)
            highest[first : last + 1] = np.maximum(highest[first : last + 1], np.maximum.reduceat(out, starts))
            total[first : last + 1] += np.add.reduceat(out, starts)
        pooled = np.concatenate([highest, total / lengths[:, None]], axis=1) if len(findings) else np.zeros((0, 2 * FILTERS))
        return pooled @ self.weights + self.intercept

    def probabilities(self, findings: list[Finding]) -> np.ndarray:
        """Calibrated probability of each finding being a secret."""
        return _chance(self.scale * self.margins(findings) + self.shift)

    def least(self, named: bool) -> float:
        return self.least_named if named else self.least_bare

    def gradients(self, findings: list[Finding], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, in the order of the fields."""
        codes, lengths = character_codes(findings)
        size = int(lengths.sum())
        codes = np.r_[codes, np.zeros(size + WIDTH - 1 - len(codes), np.int64)]
        of = np.repeat(np.arange(len(findings)), lengths)
        starts = np.cumsum(lengths) - lengths
        read = [self.embedding[codes[k : k + size]] for k in range(WIDTH)]
        out = np.maximum(sum(x @ kernel for x, kernel in zip(read, self.filters)) + self.offsets, 0)
        highest = np.maximum.reduceat(out, starts)
        pooled = np.concatenate([highest, np.add.reduceat(out, starts) / lengths[:, None]], axis=1)
        wrong = ((_chance(pooled @ self.weights + self.intercept) - labels) / len(labels)).astype(np.float32)
        back = wrong[:, None] * self.weights
        per_sign = (back[:, FILTERS:] / lengths[:, None])[of] + back[of, :FILTERS] * (out == highest[of])
        per_sign = (per_sign * (out > 0)).astype(np.float32)
        embedding = np.zeros_like(self.embedding)
        for k, kernel in enumerate(self.filters):
            for dimension, column in enumerate((per_sign @ kernel.T).T):
                embedding[:, dimension] += np.bincount(codes[k : k + size], column, 512)
        return [embedding, np.stack([x.T @ per_sign for x in read]), per_sign.sum(0), pooled.T @ wrong, wrong.sum(keepdims=True)]


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def train(findings: list[Finding], labels: np.ndarray, rounds: int = 25, seed: int = 7) -> SecretModel:
    """Fit the network, then calibrate it and set its thresholds on every fifth finding."""
    rng = np.random.default_rng(seed)
    model = SecretModel.random(rng)
    (learned, wanted), (held, truth) = _parted(findings, labels)
    _learn(model, learned, wanted, rounds, rng)
    _calibrate(model, model.margins(held), truth, np.array([f.named for f in held], bool), np.ones(len(held)))
    return model


def _parted(findings: list[Finding], labels: np.ndarray) -> list[tuple[list[Finding], np.ndarray]]:
    """The findings to learn from and every fifth, held back, each with their labels."""
    held = np.arange(len(findings)) % 5 == 0
    return [([findings[k] for k in np.flatnonzero(part)], labels[part]) for part in (~held, held)]


def _learn(model: SecretModel, findings: list[Finding], labels: np.ndarray, rounds: int, rng: np.random.Generator) -> None:
    """Train the network further (Adam, batches of 128)."""
    values = model.values()
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(rounds):
        for chosen in np.array_split(rng.permutation(len(findings)), max(1, len(findings) // 128)):
            step += 1
            for value, mean, square, slope in zip(values, means, squares, model.gradients(
                    [findings[k] for k in chosen], labels[chosen])):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def _calibrate(model: SecretModel, margins: np.ndarray, labels: np.ndarray, named: np.ndarray, counts: np.ndarray) -> None:
    """Scale and shift the margins to probabilities; then the highest thresholds that keep ``RECALL`` of the secrets.

    Each margin stands for ``counts`` findings.
    """
    features = np.stack([margins, np.ones_like(margins)], axis=1)
    line = np.array([1.0, 0.0])

    def loss(line: np.ndarray) -> float:
        out = features @ line
        return counts @ (np.logaddexp(0, out) - labels * out) + 0.005 * np.sum((line - [1.0, 0.0]) ** 2)

    for _ in range(25):
        chance = _chance(features @ line)
        bend = features.T @ (features * (counts * chance * (1 - chance))[:, None]) + 0.01 * np.eye(2)
        move = np.linalg.solve(bend, features.T @ (counts * (chance - labels)) + 0.01 * (line - [1.0, 0.0]))
        # Where the network parts the findings well, whole steps may lead away from the best line.
        shorter = (line - move / 2**halvings for halvings in range(40))
        line = next((tried for tried in shorter if loss(tried) <= loss(line)), line)
    model.scale, model.shift = map(float, line)
    chance = _chance(model.scale * margins + model.shift)
    for name, of_kind in (("least_named", named), ("least_bare", ~named)):
        secrets = np.flatnonzero(of_kind & (labels == 1))
        if len(secrets):
            secrets = secrets[np.argsort(chance[secrets])]
            reached = np.cumsum(counts[secrets])
            lost = int((1 - RECALL) * reached[-1])
            setattr(model, name, float(chance[secrets[np.searchsorted(reached, lost, side="right")]]))


def made_findings(surroundings: list[tuple[bytes, bytes]], count: int, seed: int | list[int]
                  ) -> tuple[list[Finding], np.ndarray]:
    """Made-up secrets (1) and look-alikes (0) inside the given surroundings."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    value = lambda parts: "".join(
        part if isinstance(part, str) else "".join(rng.choice(list(part[0]), part[1])) for part in parts).encode()
    findings, labels = [], []
    for number in range(count):
        before, after = pick(surroundings)
        named, secret = bool(number & 1), bool(number & 2)
        if named:
            before = before[: rng.integers(BEFORE)] + b" " + pick(ANNOUNCEMENTS).encode()
        if secret:
            made = value(pick(SECRET_FORMATS + PASSWORD_FORMATS if named else SECRET_FORMATS))
        else:
            made = pick(before.split() or [b"nothing"]) if named and number & 4 else value(pick(HARMLESS_FORMATS))
        findings.append(Finding(before[-BEFORE:], made, (pick([b"", b'"', b",", b"."]) + b" " + after)[:AFTER], named))
        labels.append(secret)
    return findings, np.array(labels, np.float32)


def labelled_findings(docs: DataFrame) -> DataFrame:
    """The different candidates of all texts, long ones in pieces, and whether a pattern finds them."""

    @F.arrow_udf("array<struct<before: binary, value: binary, after: binary, named: boolean, secret: boolean>>")
    def labelled(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()).to_pylist():
            text = text or b""
            known = pattern_findings(text)
            starts, reached = [start for _, start, _ in known], list(accumulate((end for *_, end in known), max))
            found = []
            for first, last, named in candidates(text):
                for a in range(first, last, PIECE_CHARS):
                    b = min(last, a + PIECE_CHARS)
                    earlier = bisect_left(starts, b)
                    found.append(vars(Finding.at(text, a, b, named)) | {"secret": earlier > 0 and reached[earlier - 1] > a})
            rows.append(found)
        kind = pa.struct([(c, pa.binary()) for c in ("before", "value", "after")] + [
            (c, pa.bool_()) for c in ("named", "secret")])
        return pa.array(rows, pa.list_(kind))

    return docs.select(F.explode(labelled("text")).alias("found")).select("found.*").distinct()


def _part_findings(batches: Iterator[pa.RecordBatch], seed: int) -> tuple[int, list[Finding], np.ndarray]:
    """Number of a part, its findings with made-up ones in the same surroundings, and their labels."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return 0, [], np.zeros(0, np.float32)
    part = rows[0]["part"]
    known = [Finding(row["before"], row["value"], row["after"], row["named"]) for row in rows]
    made, labels = made_findings([(f.before, f.after) for f in known], MADE_FINDINGS, [seed, part])
    return part, known + made, np.r_[np.array([row["secret"] for row in rows], np.float32), labels]


def _trained_further(parts: DataFrame, model: SecretModel, seed: int, turn: int) -> SecretModel:
    """Train the network on every part by itself and average the results."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, findings, labels = _part_findings(batches, seed)
        if findings:
            own = deepcopy(model)
            _learn(own, *_parted(findings, labels)[0], ROUNDS, np.random.default_rng([seed, part, turn]))
            flat = np.concatenate([v.ravel() for v in own.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    averages = parts.mapInArrow(learned, "place bigint, value double").groupBy("place").agg(F.avg("value")).collect()
    return model.with_values(np.array([value for _, value in sorted(averages)]))


def fit_secret_model(docs: DataFrame, seed: int = 7) -> SecretModel:
    """Train on the candidates of all documents and on made-up ones.

    The candidates are dealt to parts of about ``PART_FINDINGS``. Every part trains the network by itself, then all go on
    from the average. Scale and thresholds come from the held-back findings of all parts, counted by their margin.
    """
    shared_dir(docs.sparkSession)
    found = labelled_findings(docs).checkpoint()
    count = found.count()
    if not count:
        return train(*made_findings([(b"", b"")], MADE_FINDINGS, seed), seed=seed)
    # Dealt by number, so that more partitions don't make smaller parts. The order makes the training repeatable.
    number = -(-count // PART_FINDINGS)
    parts = found.withColumn("part", F.pmod(F.xxhash64("value", "before", "after", "named"), F.lit(number))).repartition(
        number, "part").sortWithinPartitions(
        "part", F.xxhash64("value", "before"), "value", "before", "after", "named", "secret").checkpoint()
    model = SecretModel.random(np.random.default_rng(seed))
    for turn in range(TURNS):
        model = _trained_further(parts, model, seed, turn)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, findings, labels = _part_findings(batches, seed)
        if findings:
            held, truth = _parted(findings, labels)[1]
            margins = np.floor(np.clip(model.margins(held), -50, 50) * 1000) / 1000
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.named for f in held]), pa.array(truth == 1), pa.array(margins)], ["named", "secret", "margin"])

    judgements = parts.mapInArrow(judged, "named boolean, secret boolean, margin double")
    named, secret, margins, counts = map(np.array, zip(*sorted(
        judgements.groupBy("named", "secret", "margin").count().collect())))
    _calibrate(model, margins, secret.astype(np.float64), named, counts)
    return model


def all_findings(texts: list[bytes], model: SecretModel) -> Iterator[list[tuple[str, int, int, float]]]:
    """(kind, start, end, probability) in bytes for each text: what the patterns find and what the network adds."""
    known = [pattern_findings(text) for text in texts]
    possible = [candidates(text) for text in texts]
    spans = [(text, a, b, named) for text, found, more in zip(texts, known, possible)
             for a, b, named in [*((start, end, kind == "assign") for kind, start, end in found), *more]]
    chances = iter(model.probabilities([Finding.at(*span) for span in spans]).tolist())
    for found, more in zip(known, possible):
        listed = [(*finding, next(chances)) for finding in found]
        taken = sorted((start, end) for _, start, end in found)
        place = reached = 0
        for start, end, named in more:
            chance = next(chances)
            while place < len(taken) and taken[place][0] < end:
                reached = max(reached, taken[place][1])
                place += 1
            if chance >= model.least(named) and start >= reached:
                listed.append(("learned", start, end, chance))
                reached = end
        yield sorted(listed, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def code_points(text: bytes, places: list[int]) -> list[int]:
    """Numbers of characters before the given places in bytes."""
    if text.isascii() or not places:
        return places
    begins = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return np.searchsorted(begins, places).tolist()


def secrets_in(text: Column, model: SecretModel) -> Column:
    """Array of the findings in a text: kind, start and end (characters, end exclusive), probability."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, probability: double>>")
    def scanned(texts: pa.Array) -> pa.Array:
        whole = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
        rows = []
        for text, found in zip(whole, all_findings(whole, model)):
            starts, ends = (code_points(text, [finding[k] for finding in found]) for k in (1, 2))
            rows.append([{"kind": finding[0], "start": a, "end": b, "probability": finding[3]}
                         for finding, a, b in zip(found, starts, ends)])
        return pa.array(rows, pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))

    return scanned.asNondeterministic()(text)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """All rows and columns of ``docs`` plus ``secrets``, the findings by place; an older column of this name is replaced.

    Kinds are those of ``KINDS``. Findings of different patterns may overlap; ``learned`` ones overlap no other. Null and
    empty texts have none; equal texts have equal findings.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    return docs.select(*columns, secrets_in(F.col("text"), model).alias("secrets"))


def secret_summary(found: DataFrame) -> DataFrame:
    """Per row of ``scan_secrets``: findings of each pattern, their digest, and all findings as ``kind:start:end``."""
    listed = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda f: f.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("secrets", lambda f: f.kind != "learned")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
