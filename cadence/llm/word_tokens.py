"""Fast whole-text encoding: ids by word, remembered, from the model of a tokenizers tokenizer.

Tokenizers cut a text into words before they merge anything, and texts repeat
their words. So a text's ids are those of its words, looked up one by one, and
only unseen words go through the tokenizer. The ids equal those of encoding the
whole text.
"""

from __future__ import annotations

import string
import unicodedata
from array import array

#: Words remembered before the memory is emptied; about 300 bytes each.
REMEMBERED = 250_000
#: Longer words are rarely seen again, and would make the memory large.
LONGEST_REMEMBERED = 100
#: Signs that can end a word without being part of a contraction or of a special token.
_ENDINGS = "".join(set(string.punctuation) - set("'<>|"))
#: Python splits words at these control characters; tokenizers do not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


def byte_characters() -> list[str]:
    """A printable character for every byte: itself if it has one, else the next free one from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


_SPELL = dict(enumerate(byte_characters()))


def spell(text: str) -> str:
    """The UTF-8 bytes of ``text`` as printable characters."""
    return text.encode().decode("latin-1").translate(_SPELL)


def plain_letters(word: str) -> bool:
    """Whether all of ``word`` is composed Latin letters, which no normalizer changes but for their case."""
    return word.isalpha() and (word.isascii() or max(word) < "ɐ" and "İ" not in word and unicodedata.is_normalized("NFC", word))


class WordIds(dict):
    """Packed little-endian unsigned 32-bit ids by word.

    ``encode`` gives the ids of an unseen word. A word that ends in punctuation
    is its stem followed by the ids that ``endings`` has for the punctuation.
    """

    def __init__(self, encode, endings: "WordIds | None" = None):
        self.encode, self.endings = encode, self if endings is None else endings

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_ENDINGS)
        if stem and len(stem) < len(word) and stem[-1].lower()[-1].isalnum():
            ids = self[stem] + self.endings[word[len(stem) :]]
        else:
            ids = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


def packed(ids) -> bytes:
    out = array("I", ids)
    if out.itemsize != 4:
        out = array("L", ids)
    return out.tobytes()


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins text across white space."""

    _latest: tuple[str, "WordEncoder"] | None = None

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.ids = WordIds(self._word)

    @classmethod
    def of(cls, tokenizer_json: str) -> "WordEncoder":
        """The process's encoder for this tokenizer, with the words it remembers."""
        if cls._latest is None or cls._latest[0] != tokenizer_json:
            cls._latest = (tokenizer_json, cls(tokenizer_json))
        return cls._latest[1]

    def _word(self, word: str) -> bytes:
        if plain_letters(word):
            lower = word.lower()
            return packed(t.id for t in self.model.tokenize(spell(lower))) if lower == word else self.ids[lower]
        return packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, texts: list[str | None]):
        """Yield each text's packed ids; a null text has none."""
        for text in texts:
            if len(self.ids) > REMEMBERED:
                self.ids.clear()
            if not text:
                yield b""
            elif any(sign in text for sign in _NOT_SPACE):
                yield packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
            else:
                yield b"".join(map(self.ids.__getitem__, text.split()))
