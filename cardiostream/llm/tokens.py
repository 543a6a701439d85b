"""Token ids of whole texts, fast: every distinct piece between spaces is encoded once.

The byte-pair tokenizers used here never merge across the start of a run of white
space that follows a visible character.  A text can therefore be cut there, and
the ids of the pieces put together are the ids of the text.  Text repeats its
words, so a memo of pieces saves most of the work.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np

#: White space as Unicode defines it, which is what the tokenizers' patterns split on.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Characters that Python folds or splits at otherwise than the tokenizers do.
_UNUSUAL = re.compile("[\x1c-\x1f\u03a3\u0130]")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it is printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(256 + n) for n, byte in enumerate(rest)}


_BYTE_LETTERS = _byte_letters()
#: Pieces a memo holds before it starts anew (about 220 MB), and the longest piece it keeps.
MEMO_PIECES = 900_000
MEMO_CHARS = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Memo(dict):
    """Ids of pieces as bytes; a piece that is missing is encoded and, unless it is long, remembered."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= MEMO_CHARS:
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts with a tokenizer file and remembers the pieces it has seen."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.memo = _Memo(self._encode)
        #: Whether case and white space mean nothing to this tokenizer, so that words can be looked up bare.
        self.folds = self._whole(" A\n") == self._whole("a")

    def _pieces(self, text: str) -> list[str]:
        if self.folds and not _UNUSUAL.search(text):
            return text.lower().split()
        return _PIECE.findall(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; null counts as empty."""
        if len(self.memo) > MEMO_PIECES:
            self.memo.clear()
        ids = self.memo.__getitem__
        return [np.frombuffer(b"".join(map(ids, self._pieces(text or ""))), "<u4") for text in texts]

    def _encode(self, piece: str) -> bytes:
        """Ids of a piece that is not in the memo.

        Most are a word of letters, perhaps after a line break or before punctuation,
        which are tokens apart.  The model takes such words as they are; the rest needs
        the whole tokenizer.
        """
        word = piece.rstrip(punctuation)
        lead = "\n" if word[:1] == "\n" else ""
        bare = word[1:] if lead or (word[:1] == " " and not self.folds) else word
        if not bare.isalpha() or (self.folds and bare != bare.lower()) or not (bare.isascii() or is_normalized("NFC", bare)):
            return self._whole(piece)
        if lead or word != piece:
            memo = self.memo
            end = piece[len(word) :]
            return (memo[lead] if lead else b"") + memo[word[len(lead) :]] + (memo[end] if end else b"")
        if word.isascii():
            letters = word.replace(" ", _BYTE_LETTERS[32])
        else:
            letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each tokenizer file and Python worker, shared by its tasks."""
    return PieceEncoder(path)
