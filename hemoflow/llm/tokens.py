"""Whole texts to token ids with the `tokenizers` library.

A byte-level tokenizer never joins a blank-led word to what stands before it,
so a text is encoded word by word and each worker remembers the ids of the
words it has met: common words are looked up instead of being merged anew.
The name of an added token in a text, such as that of the end of a text, becomes
that token's id, as in a plain call of the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from string import punctuation

from pyspark import SparkContext
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Words each worker remembers. Further words are encoded at every use.
REMEMBERED_WORDS = 600_000

# A blank between two other white-space characters (or at the end after one)
# may belong to a longer run, which the tokenizer keeps together.
_LONG_BLANK = re.compile(r"\s (?:\s|\Z)")


def tokenizer_json(spark_context: SparkContext, folder: str | None = None, name: str = TOKENIZER_FILE):
    """A broadcast of the tokenizer file (a fixed file of 1.6 MB), read on the driver.

    `folder` defaults to the one the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark_context.broadcast(file.read())


def _byte_characters() -> dict[int, int]:
    """The characters by which a byte-level vocabulary spells bytes: printable ones stand for
    themselves, the others for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others)}


class KnownWords(dict):
    """The ids of words behind a blank (or, with `lead` empty, at the start of a line), found when first
    asked for. Only words that are not put together from others are remembered."""

    SPELLING = _byte_characters()

    def __init__(self, tokenizer: Tokenizer, lead: str):
        super().__init__()
        self.tokenizer, self.lead = tokenizer, lead
        self.merge = tokenizer.model.tokenize
        self.line_starts = KnownWords(tokenizer, "") if lead else self
        self.marks: dict[str, bytes] = {}
        self.new_line = self.plain("\n")

    def plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # one unit to the tokenizer, so only its merges are needed
            spelled = (self.lead + word).encode().decode("latin-1").translate(self.SPELLING)
            ids = array("I", [t.id for t in self.merge(spelled)]).tobytes()
        else:
            stem = word.rstrip(punctuation)
            if stem.isalpha():  # a unit of letters and one of marks
                marks = word[len(stem):]
                tail = self.marks.get(marks) or self.plain(marks)
                if len(marks) < 4:
                    self.marks[marks] = tail
                return self[stem] + tail
            before, _, after = word.partition("\n")
            if before and after and not before[-1].isspace() and not after[0].isspace():
                return self[before] + self.new_line + self.line_starts[after]
            ids = self.plain(self.lead + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, held as bytes."""

    _by_file: dict[bytes, "TextEncoder"] = {}

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model)
        self.names = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.words = KnownWords(tokenizer, " ")

    @classmethod
    def of(cls, model: str) -> "TextEncoder":
        """The worker's encoder for a tokenizer file."""
        key = blake2b(model.encode()).digest()
        if key not in cls._by_file:
            cls._by_file[key] = cls(model)
        return cls._by_file[key]

    def encode(self, text: str) -> bytes:
        if " " in text and _LONG_BLANK.search(text) or any(name in text for name in self.names):
            return self.words.plain(text)
        first, *rest = text.split(" ")
        return (self.words.line_starts[first] if first else b"") + b"".join(map(self.words.__getitem__, rest))


def encoded(model: str, texts: Iterable[str | None]) -> Iterator[bytes]:
    """The ids of each text (null: none)."""
    return map(TextEncoder.of(model).encode, (t or "" for t in texts))
