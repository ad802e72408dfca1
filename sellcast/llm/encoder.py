"""Byte-level BPE encoding of long texts from cached pieces.

The split pattern of byte-level BPE always starts a new match at a blank that
follows a non-blank, and looks at nothing before it.  Text cut there can be
encoded piece by piece, and natural text repeats most of its pieces, so nearly
all of the work becomes dictionary lookups.
"""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from functools import lru_cache
from string import punctuation

#: White space followed by a blank: texts that hold one are cut more carefully.
_LOOSE = tuple(c + " " for c in map(chr, range(0x3001)) if c.isspace())
_CUT = re.compile(r"(?<=\S)(?= )")
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")


def is_loose(text: str) -> bool:
    return any(pair in text for pair in _LOOSE)


def safe_pieces(text: str) -> list[str]:
    """text cut wherever a blank follows a non-blank; the pieces join to text."""
    return _CUT.split(text)


class _Pieces(dict):
    """Ids of pieces met lately: a full table becomes the older one, which is asked before a piece is encoded again."""

    def __init__(self, encode, prefix: str, most: int):
        self.encode, self.prefix, self.most, self.older = encode, prefix, most, {}

    def ids(self, piece: str) -> bytes:
        return array("I", self.encode(self.prefix + piece)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = self.ids(piece)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if len(piece) < 100:  # long pieces hardly ever return
            self[piece] = found
        return found


class _PartedPieces(_Pieces):
    """Pieces of a split pattern that parts letters from the signs after them and lines from each other.

    New pieces are mostly known words with other signs or lines around them, so they are put
    together from those.  `plain` holds what no blank stands before."""

    plain: _Pieces

    def ids(self, piece: str) -> bytes:
        if "\n" in piece:
            first, *rest = _LINE_END.split(piece)
            if rest:
                return self.plain["\n"].join([self[first], *map(self.plain.__getitem__, rest)])
        stem = piece.rstrip(punctuation)
        if len(stem) < len(piece) and stem.removeprefix(" ").isalpha():
            return self[stem] + self.plain[piece[len(stem):]]
        return super().ids(piece)


class PieceEncoder:
    """Ids of a text as little-endian unsigned 32-bit integers; keeps at most 4 x `most` pieces."""

    def __init__(self, encode, most: int = 50_000, table: type[_Pieces] = _Pieces):
        self.after_blank, self.whole = table(encode, " ", most), table(encode, "", most)
        self.after_blank.plain = self.whole.plain = self.whole

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if is_loose(text):
            return b"".join(map(self.whole.__getitem__, safe_pieces(text)))
        first, *rest = text.split(" ")
        return (self.whole[first] if first else b"") + b"".join(map(self.after_blank.__getitem__, rest))


#: Byte-level vocabularies write printable bytes as they are and the others as the signs from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = sorted({*range(256)} - _PRINTABLE)
_SIGNS = "".join(chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256))


class _FileWords:
    """Ids of a piece from the JSON form of a byte-level BPE tokenizer.

    Plain words, most of all pieces, go straight to the merges."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model.tokenize

    def __call__(self, piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha():
            return [token.id for token in self.merges(charmap_decode(piece.encode(), "strict", _SIGNS)[0])]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def file_encoder(content: str, most: int = 400_000) -> PieceEncoder:
    """Encoder for the JSON form of a byte-level BPE tokenizer; special tokens in a text are plain text.

    One is kept for the tasks that a worker process runs after another.  Large corpora have
    hundreds of thousands of words that return now and then; remembering them takes about 130 MB."""
    return PieceEncoder(_FileWords(content), most, _PartedPieces)
