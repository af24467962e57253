"""Token ids of whole texts, through the ``tokenizers`` library.

Both supported kinds of vocabulary treat text between spaces independently,
so each distinct piece is encoded once per worker and texts are assembled
from remembered pieces.  The result equals encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

#: Pieces a worker remembers before it starts afresh (about 250 bytes each).
REMEMBERED = 500_000

#: Words of a text that are encoded before the memory is checked again.
SLICE_WORDS = 200_000

#: A Latin word and the punctuation behind it.
_WORD = re.compile(r"([A-Za-zªµºÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

#: A line end within text, which is a token of its own or dropped.
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")

_SPACES = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class Pieces(dict):
    """Ids of the pieces met so far; a new piece is encoded when it is looked up.

    Words with punctuation behind them, capitals and line ends are put together
    from pieces that other texts have as well.  ``before`` is a space that stands
    before each piece and counts as part of it; ``plain`` has pieces without it.
    """

    def __init__(self, tokenizer, before: str = "", plain: Pieces | None = None):
        super().__init__()
        from tokenizers import pre_tokenizers

        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.lowers = self.model.end_of_word_suffix is not None
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.alphabet = str.maketrans({c: in_bytes(c)[0][0] for c in map(chr, range(256)) if c.isalpha()})
        self.before, self.lead = before, in_bytes(before)[0][0] if before else ""
        self.plain = self if plain is None else plain

    def __missing__(self, piece: str) -> bytes:
        if found := _WORD.fullmatch(piece):
            word, marks = found.groups()
            if marks:
                ids = self[word] + self.plain[marks]
            elif self.lowers and word != word.lower():
                ids = self[word.lower()]
            else:
                ids = array("I", [t.id for t in self.model.tokenize(self.lead + word.translate(self.alphabet))]).tobytes()
        elif found := _LINE_END.search(piece):
            ids = self[piece[:found.start()]] + self.plain["\n"] + self.plain[piece[found.end():]]
        else:
            ids = array("I", self.tokenizer.encode_batch_fast([self.before + piece], add_special_tokens=False)[0].ids).tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """Texts to token ids, as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.first = Pieces(self.tokenizer)
        self.later = self.first if self.first.lowers else Pieces(self.tokenizer, " ", self.first)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, in order."""
        for text in texts:
            first, *later = self._split(text)
            parts = [self.first[first]]
            for start in range(0, len(later), SLICE_WORDS):
                if max(len(self.first), len(self.later)) > REMEMBERED:
                    self.first.clear()
                    self.later.clear()
                parts.append(b"".join(map(self.later.__getitem__, later[start:start + SLICE_WORDS])))
            yield b"".join(parts)

    def _split(self, text: str) -> list[str]:
        """Pieces between single spaces.  Byte-level vocabularies have tokens for
        runs of white space, which stay within a piece; others drop white space."""
        if self.first.lowers:
            return text.replace("\n", " ").split(" ")
        return _SINGLE_SPACE.split(text) if _SPACES.search(text) else text.split(" ")


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition (its JSON text)."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
