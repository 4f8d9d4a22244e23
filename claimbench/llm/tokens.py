"""Token ids of whole texts by a tokenizer file, each distinct word encoded once per process."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Tokenizer file that the jobs use, in the folder named by TOKENIZER_DIR.
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Bytes of pieces with their ids kept per process in each of two generations, what a piece takes beside
#: its text and ids, and letters of the longest piece kept; longer ones hardly ever come again.
CACHE_BYTES, PIECE_BYTES, LONGEST = 72 << 20, 190, 32

#: Pieces whose ids, in a row, are those of the text: white space with the letters after it, if
#: ASCII that is no letter follows, or else with all up to the next white space. Byte-level
#: splitting never joins a letter with such a character, nor any character with white space after it.
PIECE = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ʯ]+(?![^\s!-@\[-`{-~])|\s*\S+|\s+")

#: White space for Python, but not for the tokenizer; texts that hold any are encoded whole.
SEPARATORS = re.compile("[\x1c-\x1f]")


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder(dict):
    """Maps pieces of text to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.older, self.size = {}, 0
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        splitter = config.get("pre_tokenizer") or {}
        self.by_piece = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in config["added_tokens"])
        )

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.whole(piece)
        if len(piece) <= LONGEST:
            if self.size >= CACHE_BYTES:
                self.older, self.size = dict(self), 0
                self.clear()
            self[piece] = ids
            self.size += PIECE_BYTES + len(piece) + len(ids)
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``, the same as the tokenizer gives for it in one go; none for null."""
        if not text:
            return b""
        if not self.by_piece or SEPARATORS.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per process."""
    return TextEncoder(path)
