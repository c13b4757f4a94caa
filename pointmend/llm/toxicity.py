"""Toxicity scores from a bidirectional recurrent network with attention over words.

Each word enters with its own vector and with the mean of its character
trigrams' vectors, so unseen word forms are read by their parts. The network
scores every overlapping window of a text, attention weighs the words in a
window, and the text's score is that of its worst window: a short insult in a
long text counts in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.llm import gru
from pointmend.llm.arrow_text import lower_ascii, mix, slices, span_hashes, utf8, words
from pointmend.llm.samples import sample_by_label

HIDDEN = 8
VECTOR = 8
TRIGRAM_ROWS = 8192
STEPS = 24
STRIDE = 12
WIDTH = 2048
SAMPLE_PER_CLASS = 4000
COMMON = 10
FADING = 0.002
DAMPING = 1e-4
RATE = 0.03
SAMPLE_CHARS = 3000
SIDES = ("ahead", "back")


@dataclass
class Words:
    """The words of some texts: hashes, table rows of their trigrams, and the windows over them."""

    word: np.ndarray
    trigram: np.ndarray
    first_trigram: np.ndarray
    windows: np.ndarray
    text_of_window: np.ndarray


def read_words(column: pa.Array) -> Words:
    """Runs of letters and digits (any byte above 127 counts as one), lower-cased, and all windows of STEPS of them.

    Windows start every STRIDE words; a window's free places hold -1. A text without words has no window.
    """
    raw, bounds = utf8(column)
    data = lower_ascii(raw)
    letter = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    data = np.where(letter, data, np.uint8(32))
    first, end, of_text = words(data, bounds)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint64)
    trigram = (mix((padded[:-2] << np.uint64(16)) | (padded[1:-1] << np.uint64(8)) | padded[2:]) % np.uint64(TRIGRAM_ROWS)).astype(np.int32)
    inside = data != 32
    counts = np.diff(of_text)
    windows = np.where(counts > 0, np.maximum(0, -(-(counts - STEPS) // STRIDE)) + 1, 0)
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.repeat(of_text[:-1], windows) + place * STRIDE + np.arange(STEPS)[:, None]
    at = np.where(at < np.repeat(of_text[1:], windows), at, -1)
    return Words(
        span_hashes(data, first, end),
        trigram[inside],
        np.concatenate([[0], np.cumsum(end - first)]).astype(np.int64),
        at,
        np.repeat(np.arange(len(counts)), windows),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Learned weights, and the sorted hashes of the words that have vectors of their own."""

    weights: dict[str, np.ndarray]
    vocabulary: np.ndarray

    def rows(self, word: np.ndarray) -> np.ndarray:
        """Each word's row in the word table; unknown words share the last, which stays zero."""
        if not len(self.vocabulary):
            return np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, word), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == word, at, len(self.vocabulary))

    def vectors(self, found: Words) -> np.ndarray:
        """(2 * VECTOR, words + 1) input vectors; the last column, for free places, is zero."""
        w, n = self.weights, len(found.word)
        out = np.zeros((2 * VECTOR, n + 1), np.float32)
        if n:
            np.take(w["word"], self.rows(found.word), axis=1, out=out[:VECTOR, :n], mode="clip")
            first = found.first_trigram[:-1]
            size = np.diff(found.first_trigram)
            for row, target in zip(w["trigram"], out[VECTOR:]):
                target[:n] = np.add.reduceat(row[found.trigram], first) / size
        return out

    def windows(self, vectors: np.ndarray, at: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """The probability that each window (a column of ``at``) is toxic."""
        w = self.weights
        states = []
        for side in SIDES:
            inputs = w[f"in_{side}"] @ vectors + w[f"bias_{side}"]

            def take(t: int, out: np.ndarray, inputs: np.ndarray = inputs) -> None:
                np.take(inputs, at[t], axis=1, out=out, mode="wrap")

            keep = None if kept is None else kept.setdefault(side, [])
            states.append(gru.run(w[f"recurrent_{side}"], take, *at.shape, side == "back", keep))
        both = np.concatenate(states, axis=1)
        focus = np.where(at >= 0, np.clip(np.matmul(w["focus"], both)[:, 0], -30, 30), -60.0).astype(np.float32)
        focus -= focus.max(axis=0)
        np.exp(focus, out=focus)
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,thn->hn", focus, both)
        if kept is not None:
            kept |= {"both": both, "focus": focus, "pooled": pooled}
        return _sigmoid(w["out"] @ pooled + w["bias"])[0]

    def all_windows(self, found: Words) -> np.ndarray:
        """The probability of every window, computed from the vectors near it."""
        if not len(found.word):
            return np.zeros(0)
        vectors, p = self.vectors(found), []
        for a in range(0, found.windows.shape[1], WIDTH):
            at = found.windows[:, a : a + WIDTH]
            low, high = at[0, 0], at.max() + 1
            near = np.concatenate([vectors[:, low:high], vectors[:, -1:]], axis=1)
            p.append(self.windows(near, np.where(at >= 0, at - low, -1)))
        return np.concatenate(p)

    def score(self, column: pa.Array) -> np.ndarray:
        """Each text's highest window probability; 0 for a text without words."""
        found = read_words(column)
        scores = np.zeros(len(column))
        np.maximum.at(scores, found.text_of_window, self.all_windows(found))
        return scores


def fit(texts: list[str], toxic: list[int], updates: int = 240, batch: int = 256, seed: int = 0) -> ToxicityModel:
    """Train on labelled texts.

    A toxic text's label doesn't say where it is toxic. The first passes learn
    from short texts, all of whose windows count as toxic; later ones from each
    text's highest window. Of the other texts' windows, each pass
    takes the highest, which are mistakes, and as many at random.
    All vectors start at zero and move only for words and trigrams that matter
    often and fade otherwise, and words seen fewer than ``COMMON`` times have none of their own,
    so that the network doesn't learn single texts by heart.
    """
    rng = np.random.default_rng(seed)
    found = read_words(pa.array(texts, pa.string()))
    distinct, seen = np.unique(found.word, return_counts=True)
    vocabulary = distinct[seen >= COMMON]
    w = {
        "word": np.zeros((VECTOR, len(vocabulary) + 1), np.float32),
        "trigram": np.zeros((VECTOR, TRIGRAM_ROWS), np.float32),
        "focus": gru.start_weights(rng, 1, 2 * HIDDEN),
        "out": gru.start_weights(rng, 1, 2 * HIDDEN),
        "bias": np.zeros((1, 1), np.float32),
    }
    for side in SIDES:
        w[f"in_{side}"] = gru.start_weights(rng, 3 * HIDDEN, 2 * VECTOR)
        w[f"bias_{side}"] = np.zeros((3 * HIDDEN, 1), np.float32)
        w[f"recurrent_{side}"] = gru.start_weights(rng, 3 * HIDDEN, HIDDEN)
    model = ToxicityModel(w, vocabulary)
    count = found.windows.shape[1]
    if not count:
        return model
    label = np.array(toxic, np.float32)[found.text_of_window]
    adam = gru.Adam(w, damping={"word": DAMPING, "trigram": DAMPING})
    p = np.zeros(count)
    passes = int(np.clip(updates * batch // max(1, 5 * sum(toxic)), 12, 80))
    in_text = np.bincount(found.text_of_window)[found.text_of_window]
    for done in range(passes):
        adam.rate = RATE * (1 - done / passes)
        yes, no = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
        if done < 2:
            yes = yes[in_text[yes] <= max(2, in_text[yes].min(initial=count))]
        else:
            p = model.all_windows(found)
            best = np.zeros(len(texts))
            np.maximum.at(best, found.text_of_window, p)
            yes = yes[p[yes] >= best[found.text_of_window[yes]]]
        size = min(len(no), max(2 * len(yes), batch))
        worst = no[np.argpartition(-p[no], size - 1)[:size]] if done > 1 and size else no[:0]
        order = np.concatenate([yes, worst, rng.choice(no, size, replace=False)]) if size else yes
        rng.shuffle(order)
        share = float(np.clip(label[order].mean(), 0.02, 0.98))
        for a in range(0, len(order), batch):
            _step(model, adam, found, order[a : a + batch], label, share)
    return model


def _step(model: ToxicityModel, adam: gru.Adam, found: Words, pick: np.ndarray, label: np.ndarray, share: float) -> None:
    """One update from some windows, both classes weighing the same."""
    w = model.weights
    at = found.windows[:, pick]
    used, places = np.unique(at, return_inverse=True)
    used = used[used >= 0]
    places = places.reshape(at.shape) - (at.min() < 0)
    sizes = np.diff(found.first_trigram)[used]
    own = np.repeat(np.arange(len(used)), sizes)
    trigrams = found.trigram[np.repeat(found.first_trigram[used] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())]
    part = Words(found.word[used], trigrams, np.concatenate([[0], np.cumsum(sizes)]), at, pick)
    vectors, kept = model.vectors(part), {}
    truth = label[pick]
    error = (model.windows(vectors, places, kept) - truth) * np.where(truth > 0, 0.5 / share, 0.5 / (1 - share)) / len(pick)
    error = error.astype(np.float32)
    both, focus, pooled = kept["both"], kept["focus"], kept["pooled"]
    grads = {"out": (pooled @ error)[None], "bias": error.sum()[None, None]}
    to_pooled = w["out"].T * error
    to_focus = np.einsum("hn,thn->tn", to_pooled, both)
    to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
    grads["focus"] = np.einsum("tn,thn->h", to_focus, both)[None]
    above = focus[:, None] * to_pooled + to_focus[:, None] * w["focus"].T
    to_vectors = np.zeros((2 * VECTOR, len(used) + 1), np.float32)
    flat_places = np.where(places < 0, len(used), places).ravel()
    for k, side in enumerate(SIDES):
        grads[f"recurrent_{side}"], x = gru.gradients(w[f"recurrent_{side}"], kept[side], above[:, k * HIDDEN : (k + 1) * HIDDEN])
        flat = x.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
        by_word = np.stack([np.bincount(flat_places, row, len(used) + 1) for row in flat]).astype(np.float32)
        grads[f"in_{side}"] = by_word @ vectors.T
        grads[f"bias_{side}"] = by_word.sum(axis=1, keepdims=True)
        to_vectors += w[f"in_{side}"].T @ by_word
    rows = model.rows(part.word)
    grads["word"] = np.stack([np.bincount(rows, row, w["word"].shape[1]) for row in to_vectors[:VECTOR, :-1]]).astype(np.float32)
    grads["word"][:, -1] = 0
    spread = to_vectors[VECTOR:, :-1] / sizes
    grads["trigram"] = np.stack([np.bincount(trigrams, row[own], TRIGRAM_ROWS) for row in spread]).astype(np.float32)
    adam.step(grads)
    w["word"] *= 1 - FADING
    w["trigram"] *= 1 - FADING


def learn(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", per_class: int = SAMPLE_PER_CLASS
) -> ToxicityModel:
    """Fit on at most ``per_class`` texts of each label with up to ``SAMPLE_CHARS`` characters, chosen by a hash of their ids.

    Longer texts say too little about where they are toxic to learn from. Rows
    without text or label are left out.
    """
    short = labelled.filter(F.length(text_column) <= SAMPLE_CHARS).select(
        F.col(label_column).cast("int").alias("label"), F.xxhash64(id_column).alias("chosen"), F.col(text_column).alias("text")
    )
    sample = sample_by_label(short, per_class)
    return fit([r.text for r in sample], [r.label for r in sample])


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; null texts and texts without words get 0. A column of that name is replaced."""
    known = [c for c in docs.columns if c != "toxicity"]
    rows = docs.select(*known)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, 2 << 20):
                columns = [*part.columns, pa.array(model.score(part.column(known.index(text_column))))]
                yield pa.RecordBatch.from_arrays(columns, names=[*known, "toxicity"])

    return rows.mapInArrow(add, docs.select(*known).schema.add("toxicity", "double"))
