"""Toxicity scores from a small bidirectional gated recurrent network.

Every word of a text enters as three numbers: how much its whole form, and how
much its character runs (on average and at most), speak for toxic text.  The
network reads windows of words in both directions, pools its states by
attention and gives each window a probability; all overlapping windows of the
whole text are scored, and the highest counts.

The word and character tables and the network are fitted in numpy on at most
2 * MOST_LABELLED labelled texts, an equal bound for each label.  Scoring is a map over the
documents, in any number of tasks.

Defined results: a text without words (or null) scores 0; repeated rows score
alike; without labels of both kinds every text scores 0; an empty table gives
an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.llm.text import pass_few_texts
from tracksift.llm.tokens import slices

MOST_LABELLED = 2000
WINDOW = 32
STRIDE = 16
TABLE_BITS = 19
TABLE = 1 << TABLE_BITS
HIDDEN = 6
REMEMBERED = 300_000


def split_words(text: str | None) -> list[bytes]:
    """Words, A-Z in lower case, as bytes."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def char_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the four-byte runs of `<word>`, end to end, and each word's first run."""
    data = np.frombuffer(b"".join(b"<" + w + b">>" for w in words) + b">>>", np.uint8).astype(np.uint64)
    runs = data[:-3] | (data[1:-2] << np.uint64(8)) | (data[2:-1] << np.uint64(16)) | (data[3:] << np.uint64(24))
    sizes = np.array([len(w) for w in words])
    firsts = np.cumsum(sizes + 3) - (sizes + 3)
    keep = np.arange(int(sizes.sum())) + np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes)
    rows = (runs[keep] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
    return rows.astype(np.int64), np.cumsum(sizes) - sizes


@dataclass
class Evidence:
    """How strongly word forms and character runs speak for a label, by share of documents."""

    words: np.ndarray
    runs: np.ndarray
    known: dict = field(default_factory=dict)
    rows: list = field(default_factory=list)

    @staticmethod
    def count(texts: list[list[bytes]]) -> np.ndarray:
        """Number of texts with each table row: word forms, then character runs."""
        total = np.zeros((2, TABLE), np.float32)
        for words in texts:
            if distinct := list(set(words)):
                total[0, np.unique([zlib.crc32(w) % TABLE for w in distinct])] += 1
                total[1, np.unique(char_runs(distinct)[0])] += 1
        return total

    @classmethod
    def of(cls, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, prior: float = 4.0) -> Evidence:
        a, b = toxic / max(n_toxic, 1), clean / max(n_clean, 1)
        weight = (toxic + clean) / (toxic + clean + prior)
        floor = 1.0 / (n_toxic + n_clean + 1)
        return cls(*(np.log((a + floor) / (b + floor)) * weight).astype(np.float32))

    def features(self, words: list[bytes]) -> np.ndarray:
        """One row of three inputs per word."""
        new = list({w for w in words if w not in self.known})
        if new:
            if len(self.known) > REMEMBERED:
                self.known, self.rows, new = {}, [], list(set(words))
            runs, firsts = char_runs(new)
            worth = self.runs[runs]
            sizes = np.diff(np.append(firsts, len(runs)))
            made = np.stack([
                self.words[[zlib.crc32(w) % TABLE for w in new]],
                np.add.reduceat(worth, firsts) / sizes, np.maximum.reduceat(worth, firsts),
            ], 1)
            start = sum(map(len, self.rows))
            self.known.update(zip(new, range(start, start + len(new))))
            self.rows = [np.concatenate([*self.rows, made])]
        return self.rows[0][np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]


def windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of texts laid end to end: text, first word and number of words of each."""
    each = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n_words)), each)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    begin = np.minimum(turn * STRIDE, np.maximum(n_words[text] - WINDOW, 0))
    return text, (np.cumsum(n_words) - n_words)[text] + begin, np.minimum(n_words[text], WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers (one for each direction), attention pooling, one output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = lambda *s: (draw.normal(size=s) / np.sqrt(s[0])).astype(np.float32)
        self.p = {f"{name}{d}": v for d in "fb" for name, v in (
            ("W", shape(3, 3 * HIDDEN)), ("U", shape(HIDDEN, 3 * HIDDEN)), ("c", np.zeros(3 * HIDDEN, np.float32)),
        )} | {"attend": shape(2 * HIDDEN), "out": shape(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one direction; x is (steps, windows, inputs)."""
        drive = x @ self.p["W" + d] + self.p["c" + d]
        u, n = self.p["U" + d], HIDDEN
        h, states, tape = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            gates = _sigmoid(drive[t, :, :2 * n] + h @ u[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(drive[t, :, 2 * n:] + (r * h) @ u[:, 2 * n:])
            step = z * mask[t]
            if keep:
                tape.append((t, h, z, r, new))
            h = h + step * (new - h)
            states[t] = h
        return states, tape

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logit of every window."""
        (f, tape_f), (b, tape_b) = (self._read(x, mask, d, keep) for d in "fb")
        states = np.concatenate([f, b], 2)
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * mask[:, :, 0]
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"][0], (states, weight, pooled, tape_f, tape_b)

    def gradients(self, x: np.ndarray, mask: np.ndarray, wrong: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradients of the loss whose derivative by the logits is `wrong`."""
        states, weight, pooled, *tapes = kept
        n, g = HIDDEN, {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"][0] = wrong @ pooled, wrong.sum()
        by_pool = wrong[:, None] * self.p["out"]
        by_score = weight * np.einsum("tbh,bh->tb", states - pooled, by_pool)
        g["attend"] = np.einsum("tb,tbh->h", by_score, states)
        by_state = weight[:, :, None] * by_pool + by_score[:, :, None] * self.p["attend"]
        for d, tape, part in (("f", tapes[0], by_state[:, :, :n]), ("b", tapes[1], by_state[:, :, n:])):
            u, back = self.p["U" + d], np.zeros_like(part[0])
            for t, h, z, r, new in reversed(tape):
                back = back + part[t]
                moved = back * mask[t]
                by_new = moved * z * (1 - new * new)
                by_reset = by_new @ u[:, 2 * n:].T
                by_gates = np.concatenate([moved * (new - h) * z * (1 - z), by_reset * h * r * (1 - r)], 1)
                g["U" + d][:, :2 * n] += h.T @ by_gates
                g["U" + d][:, 2 * n:] += (r * h).T @ by_new
                by_drive = np.concatenate([by_gates, by_new], 1)
                g["W" + d] += x[t].T @ by_drive
                g["c" + d] += by_drive.sum(0)
                back = back - moved * z + by_reset * r + by_gates @ u[:, :2 * n].T
        return g

    def fit(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.02) -> None:
        """Minimize the log loss by Adam."""
        draw = np.random.default_rng(1)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in "ab")
        for step in range(1, steps + 1):
            rows = draw.choice(len(y), batch)
            logit, kept = self.forward(x[:, rows], mask[:, rows], keep=True)
            g = self.gradients(x[:, rows], mask[:, rows], ((_sigmoid(logit) - y[rows]) / batch).astype(np.float32), kept)
            for k, v in self.p.items():
                first[k] = 0.9 * first[k] + 0.1 * g[k]
                second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
                v -= rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6
                )


def cut_windows(features: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (steps, windows, 3) and mask of windows over words laid end to end."""
    steps = np.arange(WINDOW)[:, None]
    inside = steps < size
    at = np.where(inside, begin + steps, 0)
    mask = inside[:, :, None].astype(np.float32)
    return features[at] * mask, mask


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: Network

    def score(self, texts: list[str | None], most_words: int = 200_000) -> np.ndarray:
        """Highest window probability of each text."""
        out = np.zeros(len(texts))
        words = [split_words(t) for t in texts]
        sizes = np.array([len(w) for w in words])
        groups = np.cumsum(sizes) // most_words
        for g in np.unique(groups):
            rows = np.flatnonzero(groups == g)
            text, begin, size = windows(sizes[rows])
            if not len(text):
                continue
            features = self.evidence.features([w for i in rows for w in words[i]])
            for a in range(0, len(text), 4096):
                part = slice(a, a + 4096)
                logit, _ = self.network.forward(*cut_windows(features, begin[part], size[part]))
                np.maximum.at(out, rows[text[part]], _sigmoid(logit.astype(np.float64)))
        return out


def train(texts: list[str | None], toxic: list[int], folds: int = 4) -> ToxicityModel | None:
    """Fit on labelled texts; None without both labels.

    The network learns from evidence counted on other texts than those it reads,
    so that it meets new texts as it will when scoring.  Of each text it sees the
    windows with the strongest evidence.
    """
    y = np.array(toxic)
    words = [split_words(t) for t in texts]
    y = y[[i for i, w in enumerate(words) if w]] if len(y) else y
    words = [w for w in words if w]
    if len(set(y.tolist())) < 2:
        return None
    fold = np.zeros(len(y), int)
    for label in (0, 1):
        fold[y == label] = np.arange((y == label).sum()) % folds
    count = {(k, label): Evidence.count([w for w, f, v in zip(words, fold, y) if (f, v) == (k, label)])
             for k in range(folds) for label in (0, 1)}
    total = {label: sum(count[k, label] for k in range(folds)) for label in (0, 1)}
    size = {label: int((y == label).sum()) for label in (0, 1)}
    inputs, masks, labels = [], [], []
    for k in range(folds):
        own = {label: int(((fold == k) & (y == label)).sum()) for label in (0, 1)}
        others = Evidence.of(total[1] - count[k, 1], total[0] - count[k, 0], size[1] - own[1], size[0] - own[0])
        for i in np.flatnonzero(fold == k):
            features = others.features(words[i])
            _, begin, length = windows(np.array([len(features)]))
            x, mask = cut_windows(features, begin, length)
            best = np.argsort(-x.sum(2).max(0), kind="stable")[:2]
            inputs.append(x[:, best]), masks.append(mask[:, best]), labels.extend([y[i]] * len(best))
    network = Network()
    network.fit(np.concatenate(inputs, 1), np.concatenate(masks, 1), np.array(labels))
    return ToxicityModel(Evidence.of(total[1], total[0], size[1], size[0]), network)


def train_on_labels(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    most_labelled: int = MOST_LABELLED,
) -> ToxicityModel | None:
    """Fit on at most `most_labelled` rows of each label, chosen by a hash of their key."""
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col(label) == value).select(F.col(key).alias("label_key"), F.lit(value).alias("label_value"))
        part = part.orderBy(F.xxhash64("label_key"), "label_key").limit(most_labelled)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = documents.join(F.broadcast(chosen), F.col(key) == F.col("label_key")).select(
        F.col("label_key"), F.col(text).alias("label_text"), "label_value"
    ).collect()
    rows.sort(key=lambda r: (r.label_key, r.label_text or ""))
    return train([r.label_text for r in rows], [r.label_value for r in rows])


def score_texts(documents: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """The input rows packed as `row`, with the toxicity of their whole text as `score`."""
    pass_few_texts(documents.sparkSession)
    packed = documents.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch.column("row"), text)
            for a, b in slices(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), 2_000_000):
                part = texts.slice(a, b - a).to_pylist()
                scores = np.zeros(len(part)) if model is None else model.score(part)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(a, b - a), pa.array(scores)], ["row", "score"])

    return packed.mapInArrow(run, packed.select("row").schema.add("score", "double"))


def keep_civil(documents: DataFrame, model: ToxicityModel | None, text: str = "text", most: float = 0.5) -> DataFrame:
    """The input rows, unchanged, whose toxicity is below the threshold."""
    return score_texts(documents, model, text).where(F.col("score") < most).select("row.*")
