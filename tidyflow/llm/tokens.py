"""Token ids of whole texts: each distinct word is encoded once and looked up afterwards."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidyflow.llm.hashing import run_hashes, text_bytes

IDS = np.dtype("<u4")
#: Encoded words kept by one Python worker; beyond it, the collection starts anew.
REMEMBERED_WORDS = 2_000_000
#: An encoded word is found by the first bits of its hash. The last one with these bits is found, others are encoded anew.
SLOT_BITS = 22
#: Texts given to the tokenizer at a time; what it returns takes far more memory than the ids.
TEXTS_AT_ONCE = 1_000
#: Words that are encoded as one text. White space after a word is where the tokenizer begins a new piece.
WORDS_PER_TEXT = 100
WHITE = np.zeros(256, bool)
WHITE[[*range(9, 14), *range(28, 33)]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b".,:;!?|()")] = True


def default_tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _wide_space(data: np.ndarray) -> np.ndarray:
    """Places of the bytes of non-ASCII white space: U+0085, U+00A0, U+1680, U+2000 to U+3000."""
    a, b, c = data[:-2], data[1:-1], data[2:]
    found = []
    if len(two := np.flatnonzero(data[:-1] == 0xC2)):
        two = two[np.isin(data[two + 1], (0x85, 0xA0))]
        found += [two, two + 1]
    if len(three := np.flatnonzero((a >= 0xE1) & (a <= 0xE3))):
        code = ((a[three] & 15).astype(int) << 12) | ((b[three] & 63).astype(int) << 6) | (c[three] & 63)
        spaces = [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
        three = three[np.isin(code, spaces)]
        found += [three, three + 1, three + 2]
    return np.concatenate(found) if found else np.zeros(0, int)


def part_starts(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a byte-level tokenizer surely begins a new piece, and which bytes are white space.

    Its pieces hold white space only at their start, and at most one space
    before a word; so one begins where white space follows something else,
    and at the last space before a word. One begins too where ASCII
    punctuation follows an ASCII letter. Texts begin a piece of course.
    """
    white = WHITE[data]
    white[_wide_space(data)] = True
    begins = np.zeros(len(data), bool)
    begins[1:] = white[1:] & ~white[:-1]
    begins[1:-1] |= (data[1:-1] == 32) & ~white[2:]
    begins[1:] |= PUNCTUATION[data[1:]] & LETTER[data[:-1]]
    begins[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(begins), white


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        # a byte-level vocabulary writes each byte as one character
        self._bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(self.vocabulary_size)])
        self._forget()

    def _forget(self) -> None:
        # word 0 stands for none; the ids of word i are those from first[i] to first[i + 1]
        self._hashes, self._first, self._ids = np.zeros(1, np.uint64), np.zeros(2, np.int64), np.zeros(0, IDS)
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(x.ids, IDS)
            for at in range(0, len(texts), TEXTS_AT_ONCE)
            for x in self._tokenizer.encode_batch_fast(texts[at : at + TEXTS_AT_ONCE], add_special_tokens=False)
        ]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, together: int) -> None:
        """Encode parts of ``data``, of which the first ``together`` begin with white space and don't end with it.

        Those can be encoded as one text, which takes less time. The ids'
        lengths in bytes tell where each part ends.
        """
        ends = np.cumsum(lengths)
        raw = data[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes()
        cuts = [0, *ends[[*range(WORDS_PER_TEXT - 1, together - 1, WORDS_PER_TEXT), *range(max(0, together - 1), len(ends))]].tolist()]
        ids = np.concatenate(self._plain([raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
        self._first = np.append(self._first, len(self._ids) + np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1)
        self._hashes = np.append(self._hashes, hashes)
        self._ids = np.append(self._ids, ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts, and the number of ids before each text and before the end."""
        data, text_starts = text_bytes(column)
        if not len(data):
            return np.zeros(0, IDS), np.zeros(len(column) + 1, np.int64)
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        starts, white = part_starts(data, text_starts)
        lengths = np.diff(starts, append=len(data))
        hashes = run_hashes(data, starts)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at = self._slots[slots].astype(np.int64)
        new = np.flatnonzero(self._hashes[at] != hashes)
        if len(new):
            _, where, word = np.unique(hashes[new], return_index=True, return_inverse=True)
            where = new[where]
            together = white[starts[where]] & ~white[starts[where] + lengths[where] - 1]
            order = np.argsort(~together, kind="stable")
            at[new] = len(self._hashes) + np.argsort(order)[word]
            self._slots[slots[new]] = at[new]
            where = where[order]
            self._learn(hashes[where], data, starts[where], lengths[where], int(together.sum()))
        begin = self._first[at]
        before = np.concatenate(([0], np.cumsum(self._first[at + 1] - begin)))
        ids = self._ids[np.repeat(begin - before[:-1], np.diff(before)) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, text_starts)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return TextEncoder(path)
