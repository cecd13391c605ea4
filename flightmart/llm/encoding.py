"""Token ids of whole texts, with repeated parts of words encoded once per Python worker."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Encoded parts of words, and whole words of texts with unusual characters, that a worker keeps; beyond this many it forgets
#: the half that it met last.
CACHED_PARTS, CACHED_WORDS = 700_000, 100_000

#: How byte-level tokenizers split text unless their file has a pattern.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text of ASCII and Latin-1 characters, which need no normalisation but lower case.
_PLAIN = re.compile(r"[\n\x20-\x7e\u00a1-\u00ff]+")
#: The letters and numbers among these.
_CLASSES = {r"\p{L}": "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", r"\p{N}": "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"}
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Byte-level vocabularies write each byte as a printable character: itself, or the next one from U+0100.
BYTE_NAMES = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}

_SPACE = chr(BYTE_NAMES[0x20])

_ENCODERS: dict[tuple[str, bool, bool], "WordEncoder"] = {}


def plain_pattern(pattern: str) -> re.Pattern[str]:
    """A tokenizer's split pattern for plain words, with its letter and number classes spelt out for the faster ``re``."""
    for name, members in _CLASSES.items():
        pattern = re.sub(r"\[[^\]]*\]", lambda found: found.group().replace(name, members), pattern).replace(name, f"[{members}]")
    return re.compile(pattern)


class _Parts(dict[str, bytes]):
    """Ids of the parts that a tokenizer's pattern splits plain text into, each encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            named = part.replace(" ", _SPACE)
        else:
            named = part.encode().decode("latin-1").translate(BYTE_NAMES)
        self[part] = ids = array("I", [t.id for t in self.tokenize(named)]).tobytes()
        return ids


def trim(known: dict, most: int) -> None:
    """Forget the later half of ``known`` once it holds more than ``most``; frequent entries come early."""
    if len(known) > most:
        early = dict(islice(known.items(), most // 2))
        known.clear()
        known.update(early)


class WordEncoder:
    """Encodes texts from the ids of their parts, each of which is encoded once.

    Plain text, of ASCII and Latin-1 characters, is split by the tokenizer's own
    pattern, and no token crosses two of its parts. Other texts go space by
    space: in both supported kinds of tokenizer no token crosses a single
    space that stands between two visible characters. Byte-level vocabularies
    join it to the word behind it (``spaces_join=True``), others drop it. Where
    the space is part of a token, such texts are encoded whole if they have
    other runs of white space.

    The string of a special token inside a text gives that token's id, as in
    the tokenizers library, or is plain text with ``plain_special=True``.
    """

    def __init__(self, tokenizer_json: str, spaces_join: bool, plain_special: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain_special
        self.spaces_join = spaces_join
        self.words: dict[str, bytes] = {}
        self.parts = _Parts(self.tokenizer)
        spec = json.loads(tokenizer_json)
        steps = [spec["pre_tokenizer"], *spec["pre_tokenizer"].get("pretokenizers", [])]
        self.split = plain_pattern(next((p["pattern"]["Regex"] for p in steps if p["type"] == "Split"), BYTE_LEVEL_PATTERN)).findall
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.special = [] if plain_special else [t["content"] for t in spec["added_tokens"]]

    def encode(self, text: str) -> bytes:
        """The ids of one text, straight from the tokenizer."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split(text.lower() if self.lower else text)))

    def _encode_words(self, text: str) -> bytes:
        """The ids of a text with unusual characters; only words that have any go through the whole tokenizer."""
        head, lead, rest = b"", "", text.split(" ")
        if self.spaces_join:
            first, lead = rest.pop(0), " "
            if first[-1:].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in rest):
                return self.encode(text)
            head = self.encode(first) if first else b""
        for word in rest:
            if word not in self.words:
                self.words[word] = (self._encode_plain if _PLAIN.fullmatch(word) else self.encode)(lead + word)
        return head + b"".join(map(self.words.__getitem__, rest))

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.encode(text)
        found = self._encode_plain(text) if _PLAIN.fullmatch(text) else self._encode_words(text)
        trim(self.parts, CACHED_PARTS)
        trim(self.words, CACHED_WORDS)
        return found


def word_encoder(tokenizer_json: str, spaces_join: bool, plain_special: bool = False) -> WordEncoder:
    """This process's encoder for a tokenizer, made on first use."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest(), spaces_join, plain_special
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json, spaces_join, plain_special)
    return _ENCODERS[key]


def forget_encoders() -> None:
    """Free the encoders of this process, which Spark may reuse for a later stage that encodes nothing."""
    _ENCODERS.clear()


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job starts and shipped to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
