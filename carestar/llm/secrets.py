"""Find secrets in texts by fixed patterns and a linear-chain conditional random field.

The patterns find assignments, access keys and long hexadecimal runs.  The
field tags every word of a text as the begin of a secret, inside one or
outside, from the word's shape, its neighbours and figures of the whole text.
It learns from what the patterns mark in a bounded sample and so also finds
secrets of the same look that no pattern covers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import hash_sample, read_table

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
TAGGED = "tagged"
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
WINDOW_ARROW = pa.schema([("draw", pa.int64()), ("features", pa.list_(pa.list_(pa.string()))), ("tags", pa.list_(pa.int32()))])
OUT, BEGIN, IN = range(3)
#: Texts that are looked at for training, and windows of words that are learned from.
SAMPLE_TEXTS, SAMPLE_WINDOWS, WINDOW = 20_000, 6_000, 15
#: Words whose scores a task remembers; then it starts afresh.
REMEMBERED = 50_000


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every pattern match that is long enough, in order of start and kind."""
    found = [(m.start(), 0, "assign", m.end()) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in PATTERNS["access"].finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in PATTERNS["hex"].finditer(text)]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


class _Kinds(dict):
    """For str.translate: digits to 0, capitals to A, other letters to a, signs of assignments and names as they are, the rest to !."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c if c in "=:_-./+@\"'" else "!"
        return self[code]


KINDS = _Kinds()


def shape_features(kinds: str) -> list[str]:
    """What a word looks like, from its kinds of characters: length, changes between kinds, share of digits."""
    runs, size = re.sub(r"(.)\1+", r"\1", kinds[:200]), len(kinds).bit_length()
    return [f"length {size}", f"runs {min(len(runs), 12)}", f"shape {runs[:6]}", f"digits {4 * kinds.count('0') // max(1, len(kinds))} {size}"]


def own_features(word: str) -> list[str]:
    """A word's shape, and the name that it assigns to, if any."""
    named = re.match(r"\W*([A-Za-z_]+)[\"']?[=:]", word) if "=" in word or ":" in word else None
    return shape_features(word.translate(KINDS)) + ([f"name {named[1].lower()[-12:]}"] if named else [])


def word_name(word: str) -> str:
    """A word as its neighbours see it: letters in lower case, or its signs."""
    return (word if word.isalpha() else re.sub(r"[^\w=:]|\d", "", word)).lower()[:16] or "-"


def file_feature(with_digits: float) -> str:
    """The share of a text's words that hold digits, in steps."""
    return f"file {int(np.searchsorted([0.0001, 0.01, 0.05, 0.2], with_digits))}"


def word_features(words: list[str], at: int, file: str) -> list[str]:
    """All features of the word at a position."""
    near = ((1, "before"), (2, "second before"), (-1, "after"))
    return [*own_features(words[at]), *(f"{name} {word_name(words[at - d])}" for d, name in near if 0 <= at - d < len(words)), file]


def training_window(text: str, seed: int) -> tuple[list[list[str]], list[int]] | None:
    """Features and tags of some words around a match, else around a word with digits, else around any word."""
    places = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
    if not places:
        return None
    words = [text[a:b] for a, b in places]
    tags, starts = np.zeros(len(words), int), np.array([a for a, _ in places])
    for start, _, end in pattern_spans(text):
        first, last = np.searchsorted(starts, start, "right") - 1, np.searchsorted(starts, end, "left")
        tags[first:last] = np.where(tags[first:last] == OUT, IN, tags[first:last])
        tags[first] = BEGIN
    digits = np.array([any(map(str.isdigit, w)) for w in words])
    centres = np.flatnonzero(tags == BEGIN) if seed % 2 else np.flatnonzero(digits & (tags == OUT))
    centre = centres[seed // 2 % len(centres)] if len(centres) else seed // 2 % len(words)
    part = range(max(0, centre - WINDOW // 2), min(len(words), centre + WINDOW // 2 + 1))
    file = file_feature(digits.mean())
    return [word_features(words, i, file) for i in part], [int(tags[i]) for i in part]


def fit(windows: Iterable[tuple[list[list[str]], list[int]]], steps: int = 60, penalty: float = 1e-4, least: int = 5) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Weights per feature and scores per pair of tags that maximise the penalised likelihood of the tags.

    Features seen fewer than ``least`` times are left out.  Without windows the
    weights are empty and tag nothing.
    """
    windows = list(windows)
    seen_names = Counter(name for features, _ in windows for f in features for name in f)
    ids = {name: i for i, name in enumerate(["", *(name for name, n in seen_names.items() if n >= least)])}
    if not windows:
        return {}, np.zeros((3, 3))
    most = max(len(f) for features, _ in windows for f in features)
    x = np.zeros((len(windows), WINDOW, most), np.int32)
    y, real = np.zeros((len(windows), WINDOW), int), np.zeros((len(windows), WINDOW), bool)
    for i, (features, tags) in enumerate(windows):
        y[i, : len(tags)], real[i, : len(tags)] = tags, True
        for t, f in enumerate(features):
            x[i, t, : len(f)] = [ids.get(name, 0) for name in f]
    pairs = real[:, 1:]
    seen, seen_pairs = np.eye(3)[y] * real[..., None], np.zeros((3, 3))
    np.add.at(seen_pairs, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    theta = np.zeros((len(ids) + 3, 3))  # the last three rows are the scores of pairs
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        emit, move = theta[x].sum(axis=2) * real[..., None], np.exp(theta[-3:])
        likely = np.exp(emit - emit.max(axis=2, keepdims=True))
        ahead, behind = np.ones_like(likely), np.ones_like(likely)
        ahead[:, 0] = likely[:, 0]
        for t in range(1, WINDOW):
            ahead[:, t] = likely[:, t] * (ahead[:, t - 1] @ move)
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(WINDOW - 2, -1, -1):
            behind[:, t] = np.where(pairs[:, t, None], (likely[:, t + 1] * behind[:, t + 1]) @ move.T, 1)
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        marginal = ahead * behind
        marginal /= marginal.sum(axis=2, keepdims=True)
        joint = ahead[:, :-1, :, None] * move * (likely * behind)[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        slope = np.zeros_like(theta)
        missing = seen - marginal * real[..., None]
        for tag in range(3):
            slope[:-3, tag] = np.bincount(x.ravel(), np.repeat(missing[..., tag].ravel(), most), len(ids))
        slope[-3:] = seen_pairs - (joint * pairs[..., None, None]).sum(axis=(0, 1))
        slope = slope / len(windows) - penalty * theta
        slope[0] = 0  # stands for no feature
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return {name: theta[i].astype(np.float32) for name, i in ids.items() if i}, theta[-3:]


class Tagger(dict):
    """Tags texts by a fitted field; remembers the scores that a word gives itself and its neighbours."""

    NOTHING = np.zeros(3, np.float32)
    PLACES = ("before", "second before", "after")

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray):
        super().__init__()
        self.weights, self.moves = weights, moves
        self.table = np.zeros((1024, 4, 3), np.float32)  # own, before, second before, after
        self.digits = np.zeros(1024, bool)
        self.shapes: dict[str, np.ndarray] = {}
        named = {f.split(" ")[-1] for f in weights if f.startswith(self.PLACES)}
        self.names = {name: np.array([weights.get(f"{place} {name}", self.NOTHING) for place in self.PLACES]) for name in named}

    def _sum(self, features: list[str]) -> np.ndarray:
        return sum((self.weights.get(f, self.NOTHING) for f in features), self.NOTHING)

    def __missing__(self, word: str) -> int:
        at, kinds = len(self), word.translate(KINDS)
        if at == len(self.table):
            self.table, self.digits = np.concatenate([self.table, np.zeros_like(self.table)]), np.concatenate([self.digits, np.zeros_like(self.digits)])
        if "=" in kinds or ":" in kinds:
            own = self._sum(own_features(word))
        elif (own := self.shapes.get(kinds)) is None:
            own = self.shapes[kinds] = self._sum(shape_features(kinds))
        self.table[at, 0] = own
        self.table[at, 1:] = self.names.get(word_name(word), 0)
        self.digits[at] = "0" in kinds
        self[word] = at
        return at

    def tags(self, words: list[str]) -> np.ndarray:
        """The likeliest tags of a whole text.

        Where the score for outside leads by more than any change of the
        neighbours' tags can win back, the best path must pass through outside.
        Such words cut the chain, and only the stretches between need a search.
        """
        if len(self) > REMEMBERED:
            self.clear()
            self.shapes.clear()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        scores = self.table[at, 0] + self.weights.get(file_feature(self.digits[at].mean()), self.NOTHING)
        scores[1:] += self.table[at[:-1], 1]
        scores[2:] += self.table[at[:-2], 2]
        scores[:-1] += self.table[at[1:], 3]
        tags = np.zeros(len(words), np.int8)
        open_words = np.flatnonzero(scores[:, OUT] - scores[:, 1:].max(axis=1) <= 2 * np.ptp(self.moves))
        for part in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1) if len(open_words) else []:
            tags[part] = self._best_path(scores[part], part[0] > 0, part[-1] + 1 < len(words))
        return tags

    def _best_path(self, scores: np.ndarray, after_out: bool, before_out: bool) -> list[int]:
        best, back = scores[0] + (self.moves[OUT] if after_out else 0), []
        for own in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        path = [int((best + (self.moves[:, OUT] if before_out else 0)).argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """Pattern matches, and tagged stretches that meet none of them, in order of start."""
        known, words = pattern_spans(text), text.split()
        if not words or not (tags := self.tags(words)).any():
            return known
        places, added = [m.span() for m in re.finditer(r"\S+", text)], []
        for i in np.flatnonzero(tags):
            if tags[i] == IN and i and tags[i - 1] and added:
                added[-1][1] = places[i][1]
            else:
                added.append([*places[i]])
        return sorted(known + [(a, TAGGED, b) for a, b in added if not any(a < end and start < b for start, _, end in known)], key=lambda s: s[0])


def masked(text: str, spans: list[tuple[int, str, int]], mark: str) -> str | None:
    """The text with each stretch of overlapping spans replaced by one mark; None without spans."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else None


def learn(docs: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit the field on at most SAMPLE_WINDOWS windows from about SAMPLE_TEXTS texts, chosen by hash."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for part in (batch.slice(at, 100) for batch in batches for at in range(0, batch.num_rows, 100)):
            made = ((s.as_py(), training_window(t.as_py() or "", s.as_py() >> 1 & 0xFFFFFF)) for t, s in zip(*part.columns))
            yield pa.RecordBatch.from_pylist([{"draw": s, "features": w[0], "tags": w[1]} for s, w in made if w], WINDOW_ARROW)

    sample = hash_sample(docs.select("text"), SAMPLE_TEXTS)
    rows = sample.mapInArrow(windows, "draw long, features array<array<string>>, tags array<int>").orderBy("draw").limit(SAMPLE_WINDOWS)
    return fit((r.features, r.tags) for r in rows.collect())


def span_finder(docs: DataFrame) -> Callable[[str], list[tuple[int, str, int]]]:
    """Fit the field on ``docs``; the function finds a text's spans and can be sent to tasks."""
    model, taggers = learn(docs), []

    def spans(text: str) -> list[tuple[int, str, int]]:
        if not taggers:
            taggers.append(Tagger(*model))
        return taggers[0].spans(text)

    return spans


def secret_spans(docs: DataFrame) -> Column:
    """A column of (kind, start, end) for ``text``, fitted on ``docs``: code points, end exclusive, in order.

    Kinds are assign, access and hex for patterns, tagged for the field.  Null
    and empty texts have none.
    """
    find = span_finder(docs)

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in find(t.as_py() or "")] for t in texts], SPAN_ARROW)

    return spans("text")


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All documents with ``mark`` in place of every secret, and ``n_chars`` counted anew; null texts stay null."""
    find = span_finder(docs)

    @F.arrow_udf("string")
    def changed(texts: pa.Array) -> pa.Array:
        return pa.array((masked(text, find(text), mark) for text in (t.as_py() or "" for t in texts)), pa.string())

    clean = docs.select(F.struct("*").alias("doc"), F.coalesce(changed("text"), "text").alias("clean"))
    size = F.length("clean").cast(docs.schema["n_chars"].dataType)
    return clean.select(F.col("doc").withField("text", F.col("clean")).withField("n_chars", size).alias("doc")).select("doc.*")


def secret_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: pattern matches by kind, a digest of them, and all spans as text."""
    docs = read_table(spark, location, "documents")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", secret_spans(docs).alias("found")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
