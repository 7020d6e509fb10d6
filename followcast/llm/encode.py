"""Token ids of whole texts with a public tokenizer, which sees each distinct word once.

Tokenizers of this kind never join text across the start of white space that follows other
characters, nor from an ASCII letter or digit to punctuation, so a text's ids are those of its
pieces cut there, one after another. Pieces repeat a lot; a Python worker encodes the new ones of
many texts in one go and looks the others up.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from followcast.llm.samples import ids_and_texts
from followcast.llm.words import NON_SPACE, Texts, Words, packed, text_slices

#: What the tokenizers take for white space beyond ASCII, as the UTF-8 bytes read as one number.
_WIDE_SPACES = [
    int.from_bytes(chr(c).encode())
    for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_PUNCTUATION = NON_SPACE & ~_ALNUM & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
#: Bits of a piece's hash that choose its place in a worker's memory, and ids held there at most.
PLACES, REMEMBERED = 21, 12_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer in ``folder``, which defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position (1 or more) is white space."""
    found = ~NON_SPACE[data[at - 1]]
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    two = data[at[wide] - 1] + (data[at[wide] - 2].astype(np.int64) << 8)
    found[wide] = np.isin(two, _WIDE_SPACES) | np.isin(two + (data[at[wide] - 3].astype(np.int64) << 16), _WIDE_SPACES)
    return found


def _rows_with(texts: Texts, strings: list[bytes]) -> np.ndarray:
    """Rows that hold any of the strings."""
    data, at = texts.data.tobytes(), []
    for string in strings:
        found = data.find(string)
        while found >= 0:
            at.append(found)
            found = data.find(string, found + 1)
    return np.unique(np.searchsorted(texts.offsets, np.array(at, dtype=np.int64), side="right") - 1)


def _pieces(texts: Texts, whole: np.ndarray) -> Words:
    """All of the texts, cut where no token can go on; the rows in ``whole`` are not cut."""
    data, space = texts.data, ~NON_SPACE[texts.data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = _PUNCTUATION[data[1:]] & _ALNUM[data[:-1]]
    begins = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    cut[begins[~_after_space(data, begins)]] = True
    for row in whole:
        cut[texts.offsets[row] : texts.offsets[row + 1]] = False
    cut[texts.offsets[texts.offsets < len(data)]] = True
    start = np.flatnonzero(cut)
    first = np.searchsorted(start, texts.offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), first, start, np.append(start[1:], len(data)), data)


def spans(values: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` values from each position ``at`` on, one span after another."""
    before = np.cumsum(size) - size
    return values[np.repeat(at - before, size) + np.arange(size.sum())]


class TextEncoder:
    """Encodes texts as :meth:`Tokenizer.encode` would without special tokens, and ends each with ``end_id``.

    The string of a special token in a text becomes that token, as the library has it by default, or
    counts as ordinary text with ``special_as_text``. Pieces are told apart by 64-bit hashes of their
    bytes. A new piece takes the place of an older one whose hash begins alike.
    """

    def __init__(self, definition: str, end_id: int, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: Strings that are found before a text is split, so texts with them are not cut.
        self.special = [x.content.encode() for x in added if not (special_as_text and x.special)]
        self.dtype = id_type(max(self.tokenizer.get_vocab_size(), end_id + 1))
        self.end_id = end_id
        #: Bytes of text behind each id, where ids cover all of a text unchanged.
        self.covers = None
        before = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer is None and isinstance(before, ByteLevel) and not before.add_prefix_space:
            self.covers = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
            for token, k in self.tokenizer.get_vocab().items():
                self.covers[k] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << PLACES, dtype=[("hash", np.uint64), ("at", np.int32), ("size", np.int32)])
        self.ids = np.array([self.end_id], dtype=self.dtype)

    def encode(self, texts: Texts) -> pa.Array:
        """Each text's ids as one binary value of fixed-width little-endian numbers."""
        if len(self.ids) > REMEMBERED:
            self._forget()
        pieces = _pieces(texts, _rows_with(texts, self.special))
        hashes = pieces.hashes()
        found = self.known[hashes >> np.uint64(64 - PLACES)]
        new = np.flatnonzero(found["hash"] != hashes)
        if len(new):
            values, one, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            learned = np.zeros(len(values), dtype=self.known.dtype)
            learned["hash"] = values
            learned["at"], learned["size"] = self._learn(texts.data, pieces.start[new[one]], pieces.end[new[one]])
            found[new] = learned[same]
            self.known[values >> np.uint64(64 - PLACES)] = learned
        # The end id is the first that is held.
        at = np.insert(found["at"].astype(np.int64), pieces.first[1:], 0)
        size = np.insert(found["size"].astype(np.int64), pieces.first[1:], 1)
        ends = np.cumsum(size)[pieces.first[1:] + np.arange(len(texts))]
        return packed(spans(self.ids, at, size), np.diff(ends, prepend=0))

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, and return where their ids are held and how many they are."""
        size, held = np.zeros(len(start), dtype=np.int64), len(self.ids)
        at = size.copy()
        # Pieces that begin with white space and go on after it can follow each other in one text.
        follow = ~NON_SPACE[data[start]] & ~_after_space(data, end)
        which = np.flatnonzero(follow)
        if len(which):
            joined = spans(data, start[which], (end - start)[which])
            ids, last = self._encode_joined(joined, np.cumsum((end - start)[which]))
            size[which] = np.diff(last, prepend=0)
            at[which] = held + last - size[which]
            self.ids, held = np.concatenate([self.ids, ids]), held + len(ids)
        which = np.flatnonzero(~follow)
        if len(which):
            alone = [data[low:high].tobytes().decode() for low, high in zip(start[which], end[which], strict=True)]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
            size[which] = [len(x) for x in ids]
            at[which] = held + np.cumsum(size[which]) - size[which]
            self.ids = np.concatenate([self.ids, np.array([k for x in ids for k in x], dtype=self.dtype)])
        return at, size

    def _encode_joined(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one text, and how many of them lie before each of some ends of its pieces, in bytes."""
        text = data.tobytes().decode()
        if self.covers is not None:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.dtype)
            return ids, np.searchsorted(np.cumsum(self.covers[ids]), ends) + 1
        found = self.tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, dtype=self.dtype)
        begin = np.fromiter((x[0] for x in found.offsets), dtype=np.int64, count=len(ids))
        characters = np.cumsum(data & 0xC0 != 0x80)
        return ids, np.searchsorted(begin, characters[ends - 1])


@lru_cache(maxsize=2)
def worker_encoder(definition: str, end_id: int, special_as_text: bool = False) -> TextEncoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return TextEncoder(definition, end_id, special_as_text)


def id_type(vocabulary: int) -> str:
    """The narrowest of the two types that ids travel in."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def encode_texts(
    docs: DataFrame, definition: str, end_id: int, special_as_text: bool = False
) -> tuple[DataFrame, str]:
    """``doc_id`` and ``ids`` of each row's whole text and ``end_id`` after it, and the type of the ids.

    ``ids`` is binary: one fixed-width little-endian value per id. A null text counts as empty. The
    string of a special token in a text becomes that token unless ``special_as_text``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    dtype = id_type(max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(sent.value, end_id, special_as_text)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, encoder.encode(texts)], ["doc_id", "ids"])

    docs = ids_and_texts(docs)
    return docs.mapInArrow(encode, "doc_id long, ids binary"), dtype
