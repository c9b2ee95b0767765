"""Scores texts for toxicity with a subsequence string kernel and a support vector machine.

The kernel compares short stretches of text by the subsequences of four characters that they
share. Characters between them lower a subsequence's weight but don't break it, so an insult
still counts with signs put into it or another ending. Labels mark whole documents. The
stretch that scores highest in a toxic document is therefore taken as its labelled sentence,
the machine is trained, and that is repeated. Kernel values are taken against a set of landmark
stretches only (Nyström); the trained machine is then a sum over subsequences, so one pass over
a text's characters scores every stretch of it exactly as the kernel would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a subsequence, of the part of the text that holds it, and of a stretch.
LENGTH, SPAN, STRETCH = 4, 6, 10
#: Weight of a subsequence for each character that it skips.
DECAY = 0.5
#: Subsequences are told apart by so many bits of a hash.
BITS = 20
#: Documents of each class that the model is fitted on at most, picked by a hash of their ids, and their greatest length.
SAMPLE, SAMPLE_CHARS = 1000, 20_000
LANDMARKS, ROUNDS, MARGIN_COST = 600, 3, 10.0
#: So many of a text's highest stretches that don't overlap decide about it.
PEAKS = 3
#: Characters whose subsequences are looked up at once.
CHARS_AT_ONCE = 1 << 20

PATTERNS = [(0, *rest) for rest in combinations(range(1, SPAN), LENGTH - 1)]
WEIGHTS = np.array([DECAY ** (p[-1] + 1 - LENGTH) for p in PATTERNS], np.float32)


@dataclass(frozen=True)
class Model:
    """Weight of each subsequence, and how a text's peaks give a score."""

    table: np.ndarray
    peaks: np.ndarray


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts with a gap after each, and where each text ends with its gap."""
    gap = " " * SPAN
    joined = [t.lower() + gap for t in texts]
    return np.frombuffer("".join(joined).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64), np.cumsum([*map(len, joined)])


def _subsequences(characters: np.ndarray) -> Iterator[np.ndarray]:
    """For each pattern of positions the hashed subsequence that starts at each character (along the last axis)."""
    n = max(0, characters.shape[-1] - SPAN)
    for pattern in PATTERNS:
        found = np.zeros((*characters.shape[:-1], n), np.uint64)
        for at in pattern:
            found = found * np.uint64(1_000_003) ^ characters[..., at : at + n]
        yield (found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)


def _values(characters: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Weighted sum over the subsequences that start at each character."""
    out = np.zeros(len(characters), np.float32)
    for at in range(0, len(characters), CHARS_AT_ONCE):
        part = characters[at : at + CHARS_AT_ONCE + SPAN]
        for weight, found in zip(WEIGHTS, _subsequences(part), strict=True):
            out[at : at + len(found)] += weight * table[found]
    return out


def _peaks(values: np.ndarray, n: int = PEAKS) -> tuple[np.ndarray, int]:
    """Sums of the n highest stretches that don't overlap (0 where there is none), and the start of the highest."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    width = min(STRETCH, len(values))
    sums = total[width:] - total[:-width] if width else np.zeros(1)
    out, best = np.zeros(n), int(sums.argmax())
    for k in range(n):
        at = int(sums.argmax())
        if sums[at] <= 0:
            break
        out[k] = sums[at]
        sums[max(0, at - width + 1) : at + width] = 0
    return out, best


def _all_peaks(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, list[int]]:
    characters, ends = _characters(texts)
    values = _values(characters, table)
    found = [_peaks(values[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
    return np.array([p for p, _ in found]).reshape(-1, PEAKS), [at for _, at in found]


def _newton(rows: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Support vector machine with squared hinge loss; the last column of ``rows`` is the constant."""
    sign = np.where(toxic, 1.0, -1.0)
    solution = np.zeros(rows.shape[1])
    for _ in range(30):
        inside = sign * (rows @ solution) < 1
        weighted = rows[inside].T * (MARGIN_COST * weights[inside])
        new = np.linalg.solve(weighted @ rows[inside] + np.diag([1.0] * (rows.shape[1] - 1) + [1e-3]), weighted @ sign[inside])
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    return solution


def _logistic(peaks: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of the peaks and a constant, with which a text's probability is the logistic function of their sum."""
    rows = np.c_[np.log1p(peaks), np.ones(len(peaks))]
    solution = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(rows @ solution)))
        slope = rows.T * (weights * chance * (1 - chance))
        step = np.linalg.solve(slope @ rows + np.eye(len(solution)) * 1e-2, rows.T @ (weights * (toxic - chance)) - 1e-2 * solution)
        solution += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return solution


def fit(texts: list[str], toxic: np.ndarray, prevalence: float) -> Model:
    """Fits the model to texts of both classes; every fourth text only serves to find probabilities."""
    fitted = np.arange(len(texts)) % 4 > 0
    if len(set(toxic[fitted])) < 2 or len(set(toxic[~fitted])) < 2:
        fitted[:] = True
    label = toxic[fitted]
    learned = [t for t, use in zip(texts, fitted, strict=True) if use]
    characters, ends = _characters(learned)
    starts = np.append(0, ends[:-1])
    characters = np.append(characters, np.full(SPAN + STRETCH, 32, np.uint64))
    # First guess: how much more often a subsequence stands in toxic texts than in others.
    seen = np.zeros((2, 1 << BITS))
    for a, b, is_toxic in zip(starts, ends, label, strict=True):
        seen[int(is_toxic), np.unique(np.concatenate([*_subsequences(characters[a : b + SPAN])]))] += 1
    table = np.log((seen[1] + 0.5) / (label.sum() + 1)) - np.log((seen[0] + 0.5) / ((~label).sum() + 1))
    table[seen[1] < 3] = np.minimum(table[seen[1] < 3], 0)
    rng = np.random.default_rng(0)
    clean = np.flatnonzero(~label)
    others = starts[clean] + (rng.random(len(clean)) * np.maximum(1, ends[clean] - starts[clean] - STRETCH)).astype(int)
    weight = np.repeat(WEIGHTS, STRETCH)
    for _ in range(ROUNDS):
        peaks = starts + _all_peaks(learned, table)[1]
        at = np.concatenate([peaks, others])
        marks = np.concatenate([label, np.zeros(len(others), bool)])
        others = np.concatenate([others, peaks[clean]])  # what was mistaken once stays an example
        stretches = np.concatenate([*_subsequences(characters[at[:, None] + np.arange(STRETCH + SPAN)])], axis=1)
        landmarks = np.concatenate([rng.permutation(np.flatnonzero(marks))[: LANDMARKS // 2], rng.permutation(np.flatnonzero(~marks))[: LANDMARKS // 2]])
        used, place = np.unique(stretches[landmarks], return_inverse=True)
        held = np.zeros((len(used) + 1, len(landmarks)), np.float32)
        np.add.at(held, (place.reshape(len(landmarks), -1), np.arange(len(landmarks))[:, None]), weight)
        slots = np.full(1 << BITS, len(used))  # the last row of ``held`` stands for what no landmark has
        slots[used] = np.arange(len(used))
        kernel = np.array([weight @ held[slots[row]] for row in stretches])
        values, vectors = np.linalg.eigh((held.T @ held).astype(float))
        large = values > values[-1] * 1e-4
        scale = np.sqrt((held**2).sum(0).mean())
        basis = (vectors[:, large] / np.sqrt(values[large]) / scale).astype(np.float32)
        share = np.where(marks, 0.5 / marks.sum(), 0.5 / (~marks).sum()) * len(marks)
        solution = _newton(np.c_[(kernel @ basis).astype(float), np.ones(len(kernel))], marks, share)
        table = np.zeros(1 << BITS)
        table[used] = held[:-1] @ (basis @ solution[:-1].astype(np.float32))
    table = table.astype(np.float32)
    judged = [t for t, use in zip(texts, fitted, strict=True) if not use or fitted.all()]
    label = toxic[~fitted] if not fitted.all() else toxic
    share = np.where(label, prevalence / label.mean(), (1 - prevalence) / (1 - label.mean()))
    return Model(table, _logistic(_all_peaks(judged, table)[0], label, share))


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model | None:
    """Learns from the documents that ``labels`` marks with 0 or 1; None unless both occur.

    At most SAMPLE documents of each class are read, whatever the size of the tables.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).alias("toxic"))
    counts = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    order = F.xxhash64(F.lit(1), "doc_id"), "doc_id"
    picked = marked.where("toxic = 1").orderBy(*order).limit(SAMPLE).union(marked.where("toxic = 0").orderBy(*order).limit(SAMPLE))
    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    # Both the ids sent to the tasks and the texts that come back are bounded by SAMPLE.
    rows = sorted(read.join(F.broadcast(picked), "doc_id").select(F.xxhash64(F.lit(2), "doc_id", "text"), "text", "toxic").collect())
    toxic = np.array([r.toxic == 1 for r in rows])
    if len(set(toxic)) < 2:
        return None
    return fit([r.text for r in rows], toxic, counts[1] / (counts[0] + counts[1]))


def toxicity(docs: DataFrame, text: str, model: Model | None) -> Column:
    """How likely each whole text is toxic, from 0 to 1.

    NULL and empty texts have no stretches and get the model's lowest score. Without a model every
    score is 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = known.value
        for texts in batches:
            scores, block, chars = [], [], 0

            def flush() -> None:
                peaks = _all_peaks(block, model.table)[0]
                scores.append(1 / (1 + np.exp(-(np.log1p(peaks) @ model.peaks[:-1] + model.peaks[-1]))))

            for t in texts:
                block.append((t.as_py() or "") if model else "")
                chars += len(block[-1])
                if model and chars >= CHARS_AT_ONCE:
                    flush()
                    block, chars = [], 0
            if model and block:
                flush()
            yield pa.array(np.concatenate(scores) if scores else np.zeros(len(texts)))

    return run(F.col(text))
