"""Language identification by a bidirectional recurrent network over bytes.

The network labels every byte of a text with a probability for each language;
a document's probabilities are the means over all its bytes. It is trained
here, on a bounded sample of labelled text, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.llm import gru
from pointmend.llm.arrow_text import slices, utf8
from pointmend.llm.samples import sample_by_label
from pointmend.llm.token_ids import release_encoders

HIDDEN = 8
STEPS = 64
WIDTH = 2048
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_CHARS = 320
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Learned languages and weights."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def _inputs(self, side: str, data: np.ndarray):
        table = self.weights[f"byte_{side}"]
        return lambda t, out: np.take(table, data[t], axis=1, out=out, mode="clip")

    def probabilities(self, data: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """(steps, languages, width) for bytes laid out as (steps, width)."""
        w = self.weights
        states = {}
        for side in ("ahead", "back"):
            keep = None if kept is None else kept.setdefault(side, [])
            states[side] = gru.run(w[f"recurrent_{side}"], self._inputs(side, data), *data.shape, side == "back", keep)
        scores = w["out_ahead"] @ states["ahead"]
        scores += w["out_back"] @ states["back"]
        scores += w["bias"]
        np.clip(scores, -30, 30, out=scores)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        if kept is not None:
            kept["states"] = states
        return scores

    def label_positions(self, text: str) -> list[str]:
        """The likeliest language at each byte of a text."""
        data, bounds = utf8(pa.array([text]))
        windows, _ = _windows(data, bounds)
        best = self.probabilities(windows).argmax(axis=1).T.ravel()[: len(data)]
        return [self.languages[i] for i in best]

    def documents(self, column: pa.Array) -> np.ndarray:
        """Each text's mean probabilities over all its bytes; zeros for an empty text."""
        data, bounds = utf8(column)
        windows, sizes = _windows(data, bounds)
        sums = np.zeros((len(self.languages), windows.shape[1] + 1))
        steps = np.arange(STEPS)[:, None]
        for a in range(0, windows.shape[1], WIDTH):
            part = np.ascontiguousarray(windows[:, a : a + WIDTH])
            p = self.probabilities(part)
            if (sizes[a : a + WIDTH] < STEPS).any():
                p *= (steps < sizes[a : a + WIDTH])[:, None, :]
            sums[:, a : a + part.shape[1]] = p.sum(axis=0)
        length = np.diff(bounds)
        first = np.concatenate([[0], np.cumsum(-(-length // STEPS))])[:-1]
        total = np.add.reduceat(sums, first, axis=1) if len(length) else sums[:, :0]
        return np.where(length > 0, total / np.maximum(length, 1), 0).T


def _windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of STEPS bytes, as (STEPS, windows), and the bytes in each; none spans two texts."""
    counts = -(-np.diff(bounds) // STEPS)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(bounds[:-1], counts) + place * STEPS
    sizes = np.minimum(np.repeat(bounds[1:], counts) - start, STEPS)
    at = start[None, :] + np.arange(STEPS)[:, None]
    padded = np.concatenate([data, np.full(STEPS, 32, np.uint8)])
    return np.where(np.arange(STEPS)[:, None] < sizes, padded[at], 32).astype(np.uint8), sizes


def fit(texts: list[str], labels: list[str], rounds: int = 240, batch: int = 256, seed: int = 0) -> LanguageModel:
    """Train on labelled texts; every byte of a text carries the text's label."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    w = {"bias": np.zeros((len(languages), 1), np.float32)}
    for side in ("ahead", "back"):
        w[f"byte_{side}"] = gru.start_weights(rng, 3 * HIDDEN, 256) * 8
        w[f"recurrent_{side}"] = gru.start_weights(rng, 3 * HIDDEN, HIDDEN)
        w[f"out_{side}"] = gru.start_weights(rng, len(languages), HIDDEN)
    model = LanguageModel(languages, w)
    if not texts:
        return model
    data, bounds = utf8(pa.array(texts))
    windows, sizes = _windows(data, bounds)
    truth = np.repeat(np.searchsorted(languages, labels), -(-np.diff(bounds) // STEPS))
    full = np.flatnonzero(sizes >= min(STEPS, 24))
    adam = gru.Adam(w)
    for _ in range(rounds if len(full) else 0):
        pick = rng.choice(full, batch)
        part, kept = np.ascontiguousarray(windows[:, pick]), {}
        error = model.probabilities(part, kept)
        error[:, truth[pick], np.arange(batch)] -= 1
        error *= 1 / error.shape[0] / batch
        found = {"bias": error.sum(axis=(0, 2))[:, None]}
        for side in ("ahead", "back"):
            found[f"out_{side}"] = np.einsum("tln,thn->lh", error, kept["states"][side])
            above = w[f"out_{side}"].T @ error
            found[f"recurrent_{side}"], x = gru.gradients(w[f"recurrent_{side}"], kept[side], above)
            flat = x.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
            found[f"byte_{side}"] = np.stack([np.bincount(part.ravel(), row, 256) for row in flat]).astype(np.float32)
        adam.step(found)
    return model


def learn(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on at most ``per_language`` labelled texts of each language, a fragment of ``SAMPLE_CHARS`` characters of each.

    The texts are those with the smallest hashes of id and text, so the sample doesn't depend on
    how the table is stored. Rows without text or label teach nothing.
    """
    text, chosen = F.col(text_column), F.xxhash64(id_column, F.octet_length(text_column))
    start = F.pmod(chosen, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1)).cast("long")).cast("int") + 1
    usable = labelled.filter(text.isNotNull()).select(
        F.col(language_column).alias("label"), chosen.alias("chosen"), F.substr(text, start, F.lit(SAMPLE_CHARS)).alias("fragment")
    )
    sample = sample_by_label(usable, per_language)
    return fit([r.fragment for r in sample], [r.label for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the mean probability of that language over the whole text.

    Texts that are null or hold no letter get 'und' and 0. Columns of these names are replaced.
    """
    known = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    rows = docs.select(*known, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_has_letter"))
    schema = docs.select(*known).schema.add("lang_pred", "string").add("lang_score", "double")
    text_at = known.index(text_column)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch, text_column, 2 << 20):
                p = model.documents(part.column(text_at))
                certain = part.column(len(known)).to_numpy(zero_copy_only=False) & (p.shape[1] > 0)
                best = np.where(certain, p.argmax(axis=1) if p.shape[1] else 0, len(model.languages))
                score = np.where(certain, p.max(axis=1, initial=0), 0.0)
                columns = [*part.columns[: len(known)], pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))]
                yield pa.RecordBatch.from_arrays(columns, names=[*known, "lang_pred", "lang_score"])

    return rows.mapInArrow(label, schema)
