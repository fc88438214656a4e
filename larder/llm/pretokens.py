"""Texts as pre-tokens: the units within which a byte-level BPE merges."""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

FILE_NAME = "byte_bpe_50k.json"
# The alternatives start with different characters, so the most frequent comes first.
_UNITS = re.compile(
    r" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
# Numbers other than digits, four separators, and characters that recent versions of
# Unicode assigned: the pattern above may class them unlike the tokenizer. All beyond
# U+FFFF are one range, because each single one would be tried at every place of a text.
_NUMBERS = "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("Nl", "No"))
_UNSETTLED = re.compile(
    rf"[{_NUMBERS}\x1c-\x1f\u1c89\u1c8a\ua7cb-\ua7cd"
    r"՘֋֌࢏౜೜₏₝-₟꟎-꟱꭬꭭"
    r"\U00010000-\U0010ffff]"
)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: its own, or the next beyond 255 if it has none."""
    letters = sorted(ByteLevel.alphabet())
    beyond = iter(c for c in letters if ord(c) > 255)
    return {byte: chr(byte) if chr(byte) in letters else next(beyond) for byte in range(256)}


_BYTE_LETTERS = _byte_letters()


def default_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE_NAME)


_MARKS = 1 << 20


class PreTokens(dict):
    """Token ids of pre-tokens, worked out by the tokenizer and kept from their second use on.

    Most pre-tokens of a corpus occur once; kept, they would take most of the memory.
    After ``most_kept`` entries it starts afresh, but takes over what it still needs of
    them, so frequent pre-tokens are not worked out again.
    """

    def __init__(self, path: str, most_kept: int = 250_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.most_kept = most_kept
        self.earlier: dict[str, bytes] = {}
        # Marks by hash which pre-tokens were used; one that shares a mark is kept at once.
        self.used = bytearray(_MARKS)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder()
        self.added_ids = {token.content: i for i, token in added.items()}
        self.added = re.compile(f"({'|'.join(map(re.escape, self.added_ids))})") if added else None

    def __missing__(self, unit: str) -> bytes:
        packed = self.earlier.get(unit)
        if packed is None:
            ids = self.encode(unit)
            packed = struct.pack(f"<{len(ids)}I", *ids)
            mark = hash(unit) % _MARKS
            if not self.used[mark]:
                self.used[mark] = 1
                return packed
        if len(self) >= self.most_kept:
            self.earlier = dict(self)
            self.clear()
            self.used = bytearray(_MARKS)
        self[unit] = packed
        return packed

    def encode(self, unit: str) -> list[int]:
        """The token ids of one pre-token."""
        if unit in self.added_ids:
            return [self.added_ids[unit]]
        letters = unit.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [token.id for token in self.model.tokenize(letters)]

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text in order; a special string in it is one of them."""
        if self.added and (parts := self.added.split(text))[1:]:
            return [
                unit
                for i, part in enumerate(parts)
                for unit in ([part] if i % 2 else self._units(part))
            ]
        return self._units(text)

    def _units(self, text: str) -> list[str]:
        if _UNSETTLED.search(text):
            found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in found]
        return _UNITS.findall(text)

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=2)
def kept_pretokens(path: str) -> PreTokens:
    """One for each process and file, so a task finds the ids that earlier tasks worked out."""
    return PreTokens(path)
