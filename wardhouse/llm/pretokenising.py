"""Pre-tokenisation for byte-level tokenizers, as configured in ``tokenizer.json``.

Normalisation and classification of rare characters vary between Unicode versions, so text outside
the Latin blocks falls back to the ``tokenizers`` library, whose Unicode tables were used to build
the vocabulary.
"""

import json
import re
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

# The word pattern used by a ``ByteLevel`` pre-tokenizer with ``use_regex`` enabled.
BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-to-symbol table: visible Latin-1 bytes map to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_SYMBOLS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# The Latin blocks contain no combining marks, so NFC normalisation is a no-op on such text.
_LATIN_END = 0x250
_NON_LATIN = re.compile(f"[^\0-{chr(_LATIN_END - 1)}]")
_CLASS_OR_ESCAPE = re.compile(
    r"(?P<class>\[(?:\\.|[^]\\])+\]|\\[pP]\{\w+\}|\\[sSwWdD])|\\."
)
# Split chunks just before a space followed by visible ASCII, since no word spans that boundary.
_TEXT_CHUNK = re.compile(r".{1,2000}.*?(?= [!-~]|\Z)", re.DOTALL)


def to_symbols(text: str) -> str:
    """Encode text as byte-level symbols, one per UTF-8 byte."""
    return text.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def from_symbols(symbols: str) -> bytes:
    """Decode byte-level symbols back to bytes."""
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Normalises text and splits it into words."""

    def __init__(self, config: dict):
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._fold = str.lower if self._normalise("A") == "a" else str
        pattern = _word_pattern(config, drops_space=not self._declared_words(" \n\xa0"))
        self._find_words = _compile_latin_pattern(pattern).findall if pattern else None

    def words(self, text: str) -> Iterator[list[str]]:
        """Yield the words of ``text`` in order, one list per chunk."""
        for chunk in _TEXT_CHUNK.findall(text) if self._find_words else [text]:
            if self._find_words and not _NON_LATIN.search(
                normalised := self._fold(chunk)
            ):
                yield self._find_words(normalised)
            else:
                yield self._declared_words(chunk)

    def _declared_words(self, text: str) -> list[str]:
        return [
            from_symbols(word).decode()
            for word, _ in self._split(self._normalise(text))
        ]


def _compile_latin_pattern(pattern: str) -> re.Pattern[str]:
    """Compile with character classes expanded to their Latin members, for 2x faster matching."""
    latin_chars = "".join(map(chr, range(_LATIN_END)))

    def expand_char_class(match: re.Match[str]) -> str:
        if not match["class"]:
            return match[0]
        members = "".join(regex.findall(match["class"], latin_chars))
        return f"[{re.escape(members)}]" if members else "(?!)"

    return re.compile(_CLASS_OR_ESCAPE.sub(expand_char_class, pattern))


def _word_pattern(config: dict, drops_space: bool) -> str | None:
    """Return the configured word regex if it and lowercasing suffice for Latin text, else None."""
    normaliser = config["normalizer"] or {"normalizers": []}
    for step in normaliser.get("normalizers", [normaliser]):
        match step:
            case {"type": "NFC" | "Lowercase"}:
                continue
            case {"pattern": {"Regex": r"\s+"}, "content": " "} if drops_space:
                continue
        return None
    pre_tokenizer = config["pre_tokenizer"]
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            drops_space and not regex.compile(pattern).groups
        ):
            return pattern
    return None
