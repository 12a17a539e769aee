"""Per-worker memory of encoded words, so that a tokenizer sees each frequent word once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from supplyscope.llm.rows import ranges

#: Distinct words remembered inside a Python worker; the memory restarts beyond it.
REMEMBERED_WORDS = 600_000


class WordIds(dict):
    """Maps words to codes, and codes to token ids held in one flat array.

    ``encode`` turns a list of new words into their ids in one array and the
    bounds of each word's ids in it.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = REMEMBERED_WORDS) -> None:
        super().__init__()
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.fresh.append(word)
        return code

    def lookup(self, words: pa.Array, counts: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where the ids of each text start (with the end last).

        ``counts`` says how many of the words belong to each text. Most words
        of a slice repeat, so only its distinct ones are looked up here.
        """
        if len(self) > self.most:
            self.forget()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        if self.fresh:
            ids, bounds = self.encode(self.fresh)
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + bounds[1:]))
            self.fresh = []
        starts = self.bounds[codes]
        lengths = self.bounds[codes + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[ranges(starts, lengths)], ends[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
