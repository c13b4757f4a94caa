"""Token counts of whole texts under a sentencepiece model.

Texts are encoded in batches of about equal bytes, and only the counts leave
the Python worker. A long text is cut where no piece of the vocabulary could
reach across, so its parts' counts add up to that of the whole text. A run in
which every two neighbours can merge, such as a million dashes, has no such place and is
encoded in one go.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 18
SPACE = "▁"  # how pieces write a space
GUARD = "\n"  # stands before every later part of a text, so that the part isn't taken for the start of one


class TokenCounter:
    """Counts tokens with a model whose normaliser leaves texts as they are."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        if self.model.normalize("Å  ﬁ ") != f"{SPACE}Å{SPACE * 2}ﬁ{SPACE}":
            raise ValueError(f"{path} rewrites texts, so they can't be cut")
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i))
        self.joined = {a + b for piece in pieces for a, b in pairwise(piece)}
        if any(GUARD in pair for pair in self.joined):
            raise ValueError(f"{path} has pieces that hold a line break")
        self.guard_tokens = len(self.model.encode(GUARD))

    def parts(self, text: str, size: int) -> list[str]:
        """The text cut after about every ``size`` characters, where no piece holds both neighbours."""
        bounds, at = [0], size
        while at < len(text):
            while at < len(text) and text[at - 1 : at + 1].replace(" ", SPACE) in self.joined:
                at += 1
            bounds.append(at)
            at += size
        return [text[a:b] for a, b in pairwise([*bounds, len(text)]) if a < b or a == 0]

    def count(self, texts: list[str], batch_chars: int = BATCH_CHARS) -> list[int]:
        """Each text's number of tokens, without begin, end or added special tokens."""
        counts = [0] * len(texts)
        owners, parts = [], []
        for i, text in enumerate(texts):
            first, *later = self.parts(text, batch_chars)
            owners += [i] * (1 + len(later))
            parts += [first, *(GUARD + part for part in later)]
            counts[i] = -self.guard_tokens * len(later)
        ends = list(accumulate(map(len, parts)))
        start = 0
        while start < len(parts):
            stop = max(start + 1, bisect_right(ends, (ends[start - 1] if start else 0) + batch_chars))
            for i, ids in zip(owners[start:stop], self.model.encode(parts[start:stop], num_threads=1)):
                counts[i] += len(ids)
            start = stop
        return counts


_counters: dict[str, TokenCounter] = {}


def token_count(text: Column, model: str) -> Column:
    """The number of tokens of a text column, a long; a null text has none."""

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        if model not in _counters:
            _counters[model] = TokenCounter(model)
        return pa.array(_counters[model].count([t or "" for t in column.to_pylist()]), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row; ``over_limit`` marks more than ``limit`` tokens.

    ``model`` is the path of a sentencepiece model that executors can read. Null
    texts count as empty. Repeated rows and null ids are kept as they are, and
    other columns are left out.
    """
    text = F.col(text_column)
    counted = docs.select(
        id_column, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), token_count(text, model).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
