"""Token ids of whole texts, with a dictionary of the pieces between spaces.

Byte-level vocabularies never join what stands on both sides of a space that a
visible character follows, so a text's ids are those of its pieces in order.
Each worker keeps the ids of pieces it has met and works out only those of new
ones, from units that many pieces share.  Frequent pieces come early, so a full
dictionary is kept as it is and other pieces are worked out each time; it starts
anew only after very many of them, when the texts have changed.  Memory stays
bounded and results never depend on the dictionary.

Tokens that the file adds to its vocabulary, such as an end-of-text mark, keep
their own ids wherever a text spells them out; such texts go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: Pieces, and units of pieces, that a worker remembers at most: about 100 MB each.
REMEMBERED = 500_000
#: Unknown pieces after which a full dictionary starts anew, as a multiple of its size.
PATIENCE = 8
#: Characters tokenized at a time.
SLICE_CHARS = 8_000_000

_CUT = re.compile("(?s) (?=[^\\s᠎])")
_SPACE_KEPT = re.compile("(?s) (?=[\\s᠎]|$)")


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in the given folder or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

# How byte-level vocabularies split a text into units that merges never cross.
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._pieces: dict[str, bytes] = {}
        self._units: dict[str, bytes] = {}
        self._unknown = 0

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _ids_of(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of pieces as they are when a space stands before them."""
        out = {}
        plain = [p for p in pieces if " " not in p]
        spaced = [p for p in pieces if " " in p]
        for p, found in zip(spaced, self._tokenizer.encode_batch([" " + p for p in spaced], add_special_tokens=False)):
            out[p] = self._packed(found.ids)
        if not plain:
            return out
        tokenize, units, at, parts = self._tokenizer.model.tokenize, self._units, -1, []
        for unit in _UNITS.findall(" " + " ".join(plain)):
            if unit[0] == " ":  # a space begins each piece, and stands nowhere else
                if at >= 0:
                    out[plain[at]] = b"".join(parts)
                at, parts = at + 1, []
            ids = units.get(unit)
            if ids is None:
                letters = unit.encode().decode("latin-1").translate(_LETTERS)
                ids = self._packed([t.id for t in tokenize(letters)])
                if len(units) < REMEMBERED:
                    units[unit] = ids
            parts.append(ids)
        out[plain[at]] = b"".join(parts)
        return out

    def _tail(self, pieces: list[str]) -> bytes:
        """The ids of pieces, some of which are unknown."""
        known = self._pieces
        new = self._ids_of({p for p in pieces if p not in known})
        if len(known) + len(new) <= REMEMBERED:
            known.update(new)
            return b"".join([known[p] for p in pieces])
        out = b"".join([new[p] if p in new else known[p] for p in pieces])
        self._unknown += len(new)
        if self._unknown > PATIENCE * REMEMBERED:
            self._pieces, self._units, self._unknown = {}, {}, 0
        return out

    def _split(self, text: str) -> list[str]:
        """The pieces of a text; one that holds an added token is a single piece."""
        if self._added.search(text):
            return [text]
        return _CUT.split(text) if _SPACE_KEPT.search(text) else text.split(" ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text; a null text has none."""
        split = [self._split(t or "") for t in texts]
        heads = self._tokenizer.encode_batch([s[0] for s in split], add_special_tokens=False)
        out = []
        for head, pieces in zip(heads, split):
            del pieces[0]
            known = self._pieces
            try:
                tail = b"".join([known[p] for p in pieces])
            except KeyError:
                tail = self._tail(pieces)
            out.append(np.frombuffer(self._packed(head.ids) + tail, self.dtype))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process and file."""
    return PieceEncoder(path)


def slices(texts, most: int = SLICE_CHARS):
    """Ranges of rows whose texts hold about `most` characters, at least one row each."""
    begin, size = 0, 0
    for i, n in enumerate(texts):
        if size and size + n > most:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)
