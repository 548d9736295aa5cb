"""Toxicity of whole texts by a small recurrent network over overlapping word windows.

Each word enters as the sum of a vector of its own, if it is common, and the mean vector of
its character sequences.  A gated recurrent network reads a window in both directions and
attention pools its states into one score.  A text's score comes from its worst window.

The network is trained with numpy on a bounded sample of labelled texts.  Labels belong to
texts, not windows: after a first pass with every window of a toxic text as an example, only
those that the network itself finds toxic are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from provender.llm.words import Words, mix, slices

WINDOW, STRIDE = 32, 24
VECTOR, STATE = 16, 8
GRAMS = 1 << 14  # rows for character sequences
COMMON = 8  # texts of the sample that must hold a word for a vector of its own
SAMPLE = 4000  # labelled texts of each class to learn from, at most


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def squash(x: np.ndarray) -> np.ndarray:
    """Softsign: bounded like tanh, at a fraction of its cost."""
    return x / (1 + np.abs(x))


def slope(gate: np.ndarray) -> np.ndarray:
    """Derivative of a gate 0.5 + 0.5 * squash(x) by x, from its value."""
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each key's rows."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[first]], np.add.reduceat(values[order], first)


class Lexicon:
    """The distinct words of a slice, each with its character sequences.

    Sequences are all runs of four bytes and the first three and six bytes of the word.
    """

    def __init__(self, column: pa.Array):
        words = Words(column, lower=True)
        self.docs = words.docs
        self.hashes, first, self.tokens = np.unique(words.hashes(), return_index=True, return_inverse=True)
        starts = words.starts[first]
        sizes = words.ends[first] - starts
        data = np.concatenate([words.data, np.zeros(8, np.uint8)])
        long = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        runs = np.maximum(sizes - 3, 0)
        counts = runs + 2
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        place = np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], counts)
        at = np.repeat(starts, counts) + np.maximum(place - 2, 0)
        width = np.where(place == 0, 3, np.where(place == 1, 6, 4))
        width = np.minimum(width, np.repeat(sizes, counts)).astype(np.uint64)
        cut = (np.uint64(1) << (width * np.uint64(8))) - np.uint64(1)
        kind = np.minimum(place, 2).astype(np.uint64)
        self.grams = (mix((long[at] & cut) * np.uint64(4) + kind) % np.uint64(GRAMS)).astype(np.int32)

    @classmethod
    def of_slices(cls, texts: list[str]) -> Lexicon:
        """One lexicon of many texts, built slice by slice to save memory."""
        parts = [cls(part.column("text")) for part in slices(pa.record_batch({"text": pa.array(texts, pa.string())}))]
        whole = cls.__new__(cls)
        whole.hashes, first, number = np.unique(
            np.concatenate([p.hashes for p in parts]), return_index=True, return_inverse=True)
        words = np.cumsum([0, *(len(p.hashes) for p in parts)])
        tokens = np.cumsum([0, *(len(p.tokens) for p in parts)])
        grams = np.cumsum([0, *(len(p.grams) for p in parts)])
        whole.tokens = np.concatenate([number[p.tokens + at] for p, at in zip(parts, words, strict=False)])
        whole.docs = np.concatenate([[0], *(p.docs[1:] + at for p, at in zip(parts, tokens, strict=False))])
        starts = np.concatenate([p.bounds[:-1] + at for p, at in zip(parts, grams, strict=False)])[first]
        counts = np.concatenate([np.diff(p.bounds) for p in parts])[first]
        whole.bounds = np.concatenate([[0], np.cumsum(counts)])
        whole.grams = np.concatenate([p.grams for p in parts])[
            np.arange(whole.bounds[-1]) + np.repeat(starts - whole.bounds[:-1], counts)]
        return whole


def windows(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and document of all windows; the last window of a text ends with it."""
    sizes = np.diff(docs)
    counts = np.where(sizes > WINDOW, -(-(sizes - WINDOW) // STRIDE) + 1, np.minimum(sizes, 1))
    doc = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(number * STRIDE, np.maximum(sizes[doc] - WINDOW, 0))
    return docs[:-1][doc] + start, np.minimum(sizes[doc], WINDOW), doc


class Network:
    """Parameters, forward pass and gradients."""

    def __init__(self, common: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.common = common  # hashes of words with a vector of their own, sorted
        shapes = {"word": (len(common) + 1, VECTOR), "gram": (GRAMS, VECTOR), "into": (VECTOR, 6 * STATE),
                  "bias": (6 * STATE,), "again": (2, 3, STATE, STATE), "look": (2 * STATE,), "out": (2 * STATE,), "base": (1,)}
        scale = {"word": 0.0, "gram": 0.1, "into": 0.3, "bias": 0.0, "again": 0.3, "look": 0.3, "out": 0.3, "base": 0.0}
        self.p = {k: (rng.standard_normal(s) * scale[k]).astype(np.float32) for k, s in shapes.items()}
        self.scale = np.array([1.0, 0.0, 0.0])

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word among the common ones; others share the last row, which stays zero."""
        at = np.searchsorted(self.common, hashes)
        known = self.common[np.minimum(at, len(self.common) - 1)] == hashes if len(self.common) else at > at
        return np.where(known, at, len(self.common))

    def vectors(self, rows: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        out = self.p["word"][rows]
        for low in range(0, len(rows), 1 << 15):
            edge = bounds[low: low + (1 << 15) + 1]
            total = np.add.reduceat(self.p["gram"][grams[edge[0]: edge[-1]]], edge[:-1] - edge[0])
            out[low: low + (1 << 15)] += total / np.diff(edge)[:, None].astype(np.float32)
        return out

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each word feeds into both directions' three gates: ``[direction, gate, word, state]``."""
        flat = vectors @ self.p["into"] + self.p["bias"]
        return np.ascontiguousarray(flat.reshape(-1, 2, 3, STATE).transpose(1, 2, 0, 3))

    def run(self, gates: np.ndarray, index: np.ndarray, sizes: np.ndarray, keep: bool = False):
        """Scores of windows; ``index`` holds their words by place."""
        length, count = index.shape
        given = gates.take(index, axis=2)
        state, states, trace = np.zeros((2, count, STATE), np.float32), [], []
        full = bool((sizes == length).all())
        for t in range(length):
            fed = np.stack([given[0, :, t], given[1, :, length - 1 - t]])
            own = state[:, None] @ self.p["again"]
            r, z = (0.5 + 0.5 * squash(fed[:, i] + own[:, i]) for i in (0, 1))
            new = squash(fed[:, 2] + r * own[:, 2])
            following = new + z * (state - new)
            inside = None
            if not full:
                inside = np.stack([t < sizes, length - 1 - t < sizes])[..., None]
                following = np.where(inside, following, state)
            if keep:
                trace.append((state, r, z, new, own[:, 2], inside))
            state = following
            states.append(state)
        both = np.concatenate([np.stack([s[0] for s in states]), np.stack([s[1] for s in states[::-1]])], axis=2)
        look = both @ self.p["look"]
        look = np.where(np.arange(length)[:, None] < sizes, look, np.float32(-1e9))
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[..., None] * both).sum(axis=0)
        score = pooled @ self.p["out"] + self.p["base"][0]
        return (score, both, share, pooled, trace) if keep else score

    def gradients(self, index: np.ndarray, sizes: np.ndarray, wanted: np.ndarray, lexicon: Lexicon, rows: np.ndarray):
        """Gradients of the mean logistic loss: of the network, and of the word and character rows used."""
        used, local = np.unique(index, return_inverse=True)
        local = local.reshape(index.shape)
        counts = np.diff(lexicon.bounds)[used]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        grams = lexicon.grams[np.arange(bounds[-1]) + np.repeat(lexicon.bounds[:-1][used] - bounds[:-1], counts)]
        vectors = self.vectors(rows[used], grams, bounds)
        score, both, share, pooled, trace = self.run(self.gates(vectors), local, sizes, keep=True)
        error = ((sigmoid(score) - wanted) / len(wanted)).astype(np.float32)
        grad = {"out": error @ pooled, "base": error.sum(keepdims=True)}
        toward = error[:, None] * self.p["out"]
        pull = (both * toward).sum(axis=2)
        pull = share * (pull - (share * pull).sum(axis=0))
        grad["look"] = (pull[..., None] * both).sum(axis=(0, 1))
        d_both = share[..., None] * toward + pull[..., None] * self.p["look"]
        length, h = len(index), STATE
        back = np.zeros((2, index.shape[1], h), np.float32)
        grad["again"] = np.zeros_like(self.p["again"])
        flow = np.zeros((length, index.shape[1], 2, 3, h), np.float32)
        for t in range(length - 1, -1, -1):
            state, r, z, new, own, inside = trace[t]
            d = back + np.stack([d_both[t, :, :h], d_both[length - 1 - t, :, h:]])
            live = d if inside is None else d * inside
            d_new = live * (1 - z) * (1 - np.abs(new)) ** 2
            d_r, d_z = d_new * own * slope(r), live * (state - new) * slope(z)
            d_own = np.stack([d_r, d_z, d_new * r], axis=1)
            grad["again"] += state.transpose(0, 2, 1)[:, None] @ d_own
            back = live * z + (d_own @ self.p["again"].transpose(0, 1, 3, 2)).sum(axis=1) + (d - live)
            fed = np.stack([d_r, d_z, d_new], axis=2)
            flow[t, :, 0], flow[length - 1 - t, :, 1] = fed[0], fed[1]
        _, d_gates = summed(local.ravel(), flow.reshape(-1, 6 * h))
        grad["into"], grad["bias"] = vectors.T @ d_gates, d_gates.sum(axis=0)
        d_vectors = d_gates @ self.p["into"].T
        own = rows[used] < len(self.common)
        return grad, {"word": summed(rows[used][own], d_vectors[own]),
                      "gram": summed(grams, np.repeat(d_vectors / counts[:, None].astype(np.float32), counts, axis=0))}

    def window_scores(self, lexicon: Lexicon, chosen: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        start, size = chosen or windows(lexicon.docs)[:2]
        gates = self.gates(self.vectors(self.rows(lexicon.hashes), lexicon.grams, lexicon.bounds))
        out = np.zeros(len(start), np.float32)
        order = np.argsort(-size, kind="stable")
        for low in range(0, len(start), 2048):
            own = order[low: low + 2048]
            out[own] = self.run(gates, gather(lexicon.tokens, start[own], size[own]), size[own])
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Toxicity of whole texts, 0 to 1; a text without words has 0."""
        lexicon = Lexicon(column)
        found, doc = self.window_scores(lexicon), windows(lexicon.docs)[2]
        out = np.zeros(len(column))
        filled = np.flatnonzero(np.diff(lexicon.docs))
        if len(filled):
            out[filled] = sigmoid(features(found, doc) @ self.scale)
        return out


def gather(tokens: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Words of each window by place; short windows repeat their last word, which is masked."""
    return tokens[start + np.minimum(np.arange(WINDOW)[:, None], size - 1)]


def features(scores: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Worst window, share of toxic windows and a constant, for each text with words."""
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    count = np.diff(np.append(first, len(doc)))
    share = np.add.reduceat(sigmoid(scores), first) / count
    return np.stack([np.clip(np.maximum.reduceat(scores, first), -10, 10), 10 * share, np.ones(len(first))], axis=1)


def _fit_scale(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a slight pull to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + 0.1 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def train(texts: list[str], toxic: np.ndarray, weight: np.ndarray, steps: int = 700, batch: int = 128) -> Network:
    """Learn from texts labelled 1 or 0; ``weight`` restores the share of each class."""
    rng = np.random.default_rng(3)
    if not texts:
        return Network(np.zeros(0, np.uint64))
    lexicon = Lexicon.of_slices(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(lexicon.docs))
    pairs = np.unique(lexicon.tokens * len(texts) + owner) // len(texts)
    net = Network(lexicon.hashes[np.bincount(pairs, minlength=len(lexicon.hashes)) >= COMMON])
    start, size, doc = windows(lexicon.docs)
    rows = net.rows(lexicon.hashes)
    spared = rng.random(len(texts)) < 0.2  # these set the final scale
    good, bad = (np.flatnonzero((toxic[doc] == x) & ~spared[doc]) for x in (0, 1))
    if not len(good) or not len(bad):
        net.scale = np.array([0.0, 0.0, 5.0 if len(bad) else -5.0])
        return net
    first = {k: np.zeros_like(v) for k, v in net.p.items()}
    second = {k: np.zeros_like(v) for k, v in net.p.items()}
    for step in range(steps):
        if step in (steps // 3, 2 * steps // 3):
            some = rng.choice(good, min(len(good), 20000), replace=False)
            every = np.concatenate([np.flatnonzero((toxic[doc] == 1) & ~spared[doc]), some])
            found = np.full(len(doc), -np.inf)
            found[every] = net.window_scores(lexicon, (start[every], size[every]))
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, doc[every], found[every])
            bad = every[(toxic[doc[every]] == 1) & (found[every] >= np.minimum(worst[doc[every]], 1.0))]
            hard = some[np.argsort(-found[some])[:len(some) // 20]]
            good = np.concatenate([good, np.repeat(hard, max(1, len(good) // (4 * len(hard) + 1)))])
        own = np.concatenate([rng.choice(good, batch // 2), rng.choice(bad, batch // 2)])
        wanted = toxic[doc[own]].astype(np.float32)
        grad, sparse = net.gradients(gather(lexicon.tokens, start[own], size[own]), size[own], wanted, lexicon, rows)
        rate = min(1.0, 2 * (1 - step / steps))
        for k, g in grad.items():  # Adam for the network, AdaGrad for the rows that took part
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net.p[k] -= 0.01 * rate * first[k] / (1 - 0.9 ** (step + 1)) / (np.sqrt(second[k] / (1 - 0.99 ** (step + 1))) + 1e-6)
        for k, (at, g) in sparse.items():
            second[k][at] += g * g
            net.p[k][at] -= 0.05 * rate * g / (np.sqrt(second[k][at]) + 1e-6)
    own = np.flatnonzero(spared[doc])
    kept = np.unique(doc[own])
    if len(set(toxic[kept])) < 2:
        own, kept = np.arange(len(doc)), np.unique(doc)
    scores = net.window_scores(lexicon, (start[own], size[own]))
    net.scale = _fit_scale(features(scores, doc[own]), toxic[kept], weight[kept])
    return net


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on up to ``sample`` labelled documents of each class, chosen by a hash of their id."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("_toxic").count().collect()}
    chosen = [known.filter(F.col("_toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for x in (0, 1)]
    rows = docs.select("doc_id", "text").filter("text is not null").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "_toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    toxic = rows["_toxic"].to_numpy(np.int64)
    share = np.array([counts.get(x, 0) / max(1, min(counts.get(x, 0), sample)) for x in (0, 1)])
    return train(rows["text"].tolist(), toxic, share[toxic])


def add_toxicity(docs: DataFrame, net: Network, out: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``out`` (0 for texts without words).

    Whole texts are scored from their words alone; an input column named ``out`` is replaced.
    """
    rows, shared = docs.drop(out), docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.append_column(out, pa.array(shared.value.score(part.column("text"))))

    return rows.mapInArrow(score, StructType([*rows.schema, StructField(out, DoubleType())]))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in four, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2
