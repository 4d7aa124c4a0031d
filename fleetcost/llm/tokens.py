"""Token ids of whole texts, computed inside Spark tasks with the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# The end-of-document id appended to every document.
END_ID = 0

# Words kept per Python worker; beyond it the cache starts anew, which bounds its memory.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class KnownWords(dict):
    """Ids of words as bytes; a word that isn't known yet is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def ids(self, words: list[str]) -> bytes:
        """The ids of all words in a row."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words))


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    A byte-level BPE tokenizer cuts a text before every space that follows another character,
    so the ids of a text are the ids of its words, each with its leading space, in a row. Long
    runs of white space, also at the end, and strings of special tokens are the exception: such
    texts are encoded whole.
    """

    _gap = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._words = KnownWords(self._encode_word)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _encode_word(self, word: str) -> bytes:
        return array(self._code, self._tokenizer.encode(f" {word}", add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as an array of ``dtype``; an empty text has none."""
        whole = {i for i, t in enumerate(texts) if self._gap.search(t) or any(s in t for s in self._special)}
        split = [[t] if i in whole else t.split(" ") for i, t in enumerate(texts)]
        heads = self._encode_whole([words[0] for words in split])
        return [np.frombuffer(head + self._words.ids(words[1:]), self.dtype) for head, words in zip(heads, split)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that its remembered words outlast a task."""
    return WordEncoder(path)


def encode_documents(texts: list[str | None], path: str, end_id: int = END_ID) -> list[np.ndarray]:
    """Ids of each text followed by ``end_id``; a missing text counts as empty."""
    encoder = word_encoder(path)
    end = np.array([end_id], encoder.dtype)
    return [np.concatenate((ids, end)) for ids in encoder.encode([t or "" for t in texts])]
