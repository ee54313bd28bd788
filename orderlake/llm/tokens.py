"""Token ids of whole texts, tokenising each distinct word once per worker."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from orderlake.llm.text import words_of

MAX_CACHED_WORDS = 1_000_000


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins across white space.

    The ids of a text then are those of its words in a row. Natural text repeats
    its words, so most are looked up instead of tokenised. At most about
    ``MAX_CACHED_WORDS`` words are held between calls."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.empty(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Append the ids of new words to the flat table of known ones."""
        ids, lengths = [self._ids], []
        for part in range(0, len(words), 1024):
            batch = [w.decode("utf-8", "surrogatepass") for w in words[part : part + 1024]]
            found = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids.append(np.array(found.ids, dtype=np.int32))
            # A token belongs to the last word that starts at or before it.
            word_starts = np.cumsum([0, *(len(w) + 1 for w in batch)])
            token_starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            lengths.append(np.histogram(token_starts, word_starts)[0])
        self._ids = np.concatenate(ids)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null and for texts without words."""
        if len(self._numbers) > MAX_CACHED_WORDS:
            self._forget()
        words = [words_of(t) for t in texts]
        known = len(self._numbers)
        total = sum(map(len, words))
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(words)), np.int64, total)
        if len(self._numbers) > known:
            self._learn(list(self._numbers)[known:])
        starts, lengths = self._ends[numbers], self._ends[numbers + 1] - self._ends[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[np.cumsum([0, *map(len, words)])]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer stored at ``path``, one per Python worker."""
    return WordTokenizer(path)
