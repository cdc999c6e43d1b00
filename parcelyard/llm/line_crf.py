"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own measures and those of the lines next to it
speak for one label, and the chain favours runs of equal labels.  A document's
score is the mean probability of its lines to be good, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.textarrays import Texts, slices

SAMPLE = 3000
LONGEST = 100_000
STEPS = 150
MEASURES = 10


@lru_cache(maxsize=1)
def _signs() -> np.ndarray:
    """Per code point: 1 capital letter, 2 other letter, 3 digit, 4 usual mark, 5 any other sign, 0 blank."""
    code = np.arange(0x110000, dtype="<u4")
    every = code[(code < 0xD800) | (code >= 0xE000)].tobytes().decode("utf-32-le")
    out = np.full(0x110000, 5, dtype=np.uint8)
    for kind, pattern in ((2, r"[\p{L}\p{M}]+"), (1, r"\p{Lu}+"), (3, r"\p{N}+"), (4, r"[.,;:?'\"()\-]+"), (0, r"[\p{White_Space}\p{Cc}]+")):
        for run in regex.finditer(pattern, every):
            out[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return out


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines with a word, and where each text's lines start.

    Each line carries its own measures, then those of the previous and of the
    next line of its text (zeros where there is none).
    """
    code, words = texts.code, texts.words()
    if not len(words.starts):
        return np.zeros((0, 3 * MEASURES)), np.zeros(0), np.zeros(len(texts) + 1, dtype=np.int64)
    breaks = np.cumsum(code == 10)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    line = breaks[words.starts]
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (text_of[1:] != text_of[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(line))).astype(float)

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(float), first)

    sign = _signs()[code]
    length = total(words.ends - words.starts)

    def share(kind: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(sign == kind)])
        return total(sums[words.ends] - sums[words.starts]) / length

    same = np.zeros(len(line), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & ~new[1:]
    # Words seen before in the same text, by (text, word) in order of place.
    order = np.lexsort((np.arange(len(line)), words.hashes, text_of))
    seen = np.zeros(len(line), dtype=bool)
    seen[order[1:]] = (words.hashes[order[1:]] == words.hashes[order[:-1]]) & (text_of[order[1:]] == text_of[order[:-1]])
    short = (words.ends - words.starts) <= 3
    own = np.column_stack([
        share(1), share(3), share(4), share(5), length / count / 10, total(same) / count, total(seen) / count,
        total(short) / count, np.log1p(count) / 5, total(sign[words.ends - 1] == 5) / count])
    bounds = np.searchsorted(text_of[first], np.arange(len(texts) + 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts = bounds[:-1][np.diff(bounds) > 0]
    before[starts] = 0
    after[np.append(starts[1:], len(own)) - 1] = 0
    return np.hstack([own, before, after]), length, bounds


@dataclass
class Chain:
    """Weights of the field: lines speak for "good" by ``weights``, neighbours by ``pairs``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    pairs: np.ndarray

    def lean(self, features: np.ndarray) -> np.ndarray:
        return np.clip(((features - self.mean) / self.scale) @ self.weights + self.bias, -30, 30)


def marginals(lean: np.ndarray, bounds: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``lean`` is each line's log odds to be good by itself, and ``pairs`` the
    log weights of (bad, good) x (bad, good) neighbours.  Returns each line's
    probabilities and the expected number of each pair.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = bounds[:-1][order], sizes[order]
    node = np.exp(np.column_stack([-lean / 2, lean / 2]))
    move = np.exp(pairs)
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest + 1), side="left")  # chains longer than t
    ahead, back = np.empty_like(node), np.ones_like(node)
    expected = np.zeros((2, 2))
    for t in range(longest):
        at = start[:active[t]] + t
        now = node[at] * (ahead[at - 1] @ move if t else 1.0)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = start[:active[t + 1]] + t
        after = node[at + 1] * back[at + 1]
        now = after @ move.T
        back[at] = now / now.sum(axis=1, keepdims=True)
        both = ahead[at][:, :, None] * move * after[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    out = ahead * back
    return out / out.sum(axis=1, keepdims=True), expected


def fit(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = STEPS, decay: float = 1e-3) -> Chain:
    """Maximum likelihood by gradient ascent; every line takes its document's label."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - mean) / scale
    sizes = np.diff(bounds)
    label = np.repeat(good.astype(float), sizes)
    links = np.maximum(sizes - 1, 0)
    observed = np.diag([links[good == 0].sum(), links[good == 1].sum()]).astype(float)
    theta = np.zeros(x.shape[1] + 5)
    speed, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        chain = Chain(np.zeros_like(mean), np.ones_like(scale), theta[:-5], theta[-5], theta[-4:].reshape(2, 2))
        chance, expected = marginals(chain.lean(x), bounds, chain.pairs)
        miss = label - chance[:, 1]
        slope = np.concatenate([x.T @ miss, [miss.sum()], (observed - expected).ravel()]) / len(x) - decay * theta
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        theta = theta + 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Chain(mean, scale, theta[:-5], float(theta[-5]), theta[-4:].reshape(2, 2))


def held_out() -> F.Column:
    """Rows whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, longest: int = LONGEST) -> Chain | None:
    """Fit on at most ``sample`` labelled documents of at most ``longest`` characters, chosen by hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Held-out rows
    are left out.  Returns None where both labels don't occur.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                features, _, bounds = line_features(part)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(part)), batch["quality"].slice(first, len(part)),
                     pa.array([features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["doc_id", "quality", "features"])

    # At most ``sample`` rows, so they fit any executor.
    known = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
             .where(F.length("text") <= longest).select("doc_id", "quality", "text"))
    rows = known.mapInArrow(measure, "doc_id bigint, quality int, features binary").orderBy("doc_id", "quality", "features").limit(sample).collect()
    blocks = [np.frombuffer(bytes(r["features"])).reshape(-1, 3 * MEASURES) for r in rows]
    used = [k for k, b in enumerate(blocks) if len(b)]
    good = np.array([rows[k]["quality"] for k in used])
    if len(set(good.tolist())) < 2:
        return None
    blocks = [blocks[k] for k in used]
    return fit(np.vstack(blocks), np.concatenate([[0], np.cumsum([len(b) for b in blocks])]), good)


def _scores(texts: pa.Array, chain: Chain | None) -> np.ndarray:
    scores = [np.zeros(0)]
    for _, part in slices(texts):
        features, length, bounds = line_features(part)
        chance = marginals(chain.lean(features), bounds, chain.pairs)[0][:, 1] if chain else np.full(len(length), 0.5)
        sums = [np.concatenate([[0.0], np.cumsum(v)])[bounds] for v in (chance * length, length)]
        scores.append(np.clip(np.diff(sums[0]) / np.maximum(np.diff(sums[1]), 1), 0, 1))
    return np.concatenate(scores)


def keep_good(docs: DataFrame, chain: Chain, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``threshold`` or more, with all their columns.

    Rows are judged one by one in the pass that reads them, so ids may repeat or
    be null and no text is shuffled.  A null text scores 0.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], chain) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def score(docs: DataFrame, chain: Chain | None, threshold: float = 0.7) -> DataFrame:
    """Quality of every ``text`` from 0 to 1.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on).  A null text or one without words scores 0.  Without a
    trained chain every other text scores 0.5.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch["text"], chain), pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(rate, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
