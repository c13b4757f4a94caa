"""Token ids of whole texts, exactly as the tokenizers library gives them, at several times its speed.

The vocabulary splits text at white space before anything else, so a text's
ids are the ids of its space-separated words in a row. Each worker keeps the
ids of the words it has met and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, chain, compress, pairwise

import numpy as np

END_ID = 1
MAX_CACHED_WORDS = 1_200_000
# Words and the library's results take far more memory than texts and ids.
CHARS_AT_ONCE = 1 << 20
LEARNT_AT_ONCE = 1 << 13

# A full stop or comma after a letter or digit starts a pre-token of its own, so the word before it can stand alone.
_STOP = re.compile(rb"[.,](?<=[a-z0-9].)|[.,](?<=\xc3[\x98-\xb6\xb8-\xbf].)")


class WordEncoder:
    """Encodes texts with a tokenizer file whose pre-tokens never hold white space."""

    def __init__(self, path: str, most_words: int = MAX_CACHED_WORDS) -> None:
        self.most_words = most_words
        # One that is to remember fewer words also works on a part of them at a time.
        sparing = most_words < MAX_CACHED_WORDS
        self.chars_at_once = CHARS_AT_ONCE if sparing else sys.maxsize
        self.learnt_at_once = LEARNT_AT_ONCE if sparing else sys.maxsize
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # The same model without the steps that a normal word of letters doesn't need.
        self.word_tokenizer = Tokenizer.from_file(path)
        self.word_tokenizer.normalizer = None
        self.word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {b"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, new: set[bytes]) -> None:
        todo = list(new)
        for start in range(0, len(todo), self.learnt_at_once):
            self._learn_some(todo[start : start + self.learnt_at_once])

    def _learn_some(self, todo: list[bytes]) -> None:
        known = self.known
        texts = [w.decode() for w in todo]
        plain = [t.isalpha() and (t.isascii() or (t == t.lower() and unicodedata.is_normalized("NFC", t))) for t in texts]
        ids = [e.ids for e in self.word_tokenizer.encode_batch_fast(list(compress(texts, plain)), add_special_tokens=False)]
        raw = np.fromiter(chain.from_iterable(ids), self.dtype).tobytes()
        ends = list(accumulate(map(len, ids), initial=0))
        size = self.dtype.itemsize
        known.update(zip(compress(todo, plain), [raw[a * size : b * size] for a, b in pairwise(ends)]))
        known.update((w, self._whole(t)) for w, t, p in zip(todo, texts, plain) if not p)

    def encode_all(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text without special tokens; null counts as empty."""
        ends, found, start = list(accumulate(len(t or "") for t in texts)), [], 0
        while start < len(texts):
            stop = max(start + 1, bisect_right(ends, (ends[start - 1] if start else 0) + self.chars_at_once))
            found += self._encode_some(texts[start:stop])
            start = stop
        return found

    def _encode_some(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        parts = [
            # The name of a special token counts in its own case only, so texts that may hold one go whole.
            None if t and "<|" in t else _STOP.sub(rb" \g<0>", (t or "").encode().lower().replace(b"\n", b" ")).split(b" ")
            for t in texts
        ]
        if len(self.known) > self.most_words:
            self.known = {b"": b""}
        if new := set(chain.from_iterable(filter(None, parts))).difference(self.known):
            self._learn(new)
        ids_of = self.known.__getitem__
        return [
            np.frombuffer(self._whole(t) if p is None else b"".join(map(ids_of, p)), self.dtype)
            for t, p in zip(texts, parts)
        ]


_encoders: dict[tuple[str, int], WordEncoder] = {}


def encoder(path: str, most_words: int = MAX_CACHED_WORDS) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it and up to ``most_words`` words outlive a task."""
    if (path, most_words) not in _encoders:
        _encoders[path, most_words] = WordEncoder(path, most_words)
    return _encoders[path, most_words]


def release_encoders() -> None:
    """Free the encoders that earlier tasks left in this worker; for operators that need the memory themselves."""
    _encoders.clear()
