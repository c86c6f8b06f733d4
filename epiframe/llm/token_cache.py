"""Encoding of whole texts with a public tokenizer, through a bounded cache of text pieces.

White space separates tokens in both vocabularies that this module serves, so a text's
ids are those of its pieces between safe blanks, joined.  Pieces repeat far more
often than texts; each is encoded by the tokenizers library once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
CACHED_PIECES = 1_000_000
WORD = re.compile("[a-zß-öø-ÿ]+")
BEYOND_LATIN = re.compile("[^\x00-\xff]")
SAFE_BLANK = re.compile(r"(?<=\S) (?=\S)")
UNSAFE = re.compile(r"\s\s")


class PieceCache:
    """Ids of text pieces, as bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        # A plain dict: a set's difference from a subclass would walk the whole cache every time.
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A byte-level vocabulary without a normaliser keeps the blank before a word.
        self.blank = " " if self.tokenizer.normalizer is None else ""
        # Words of plain lower-case letters need no normalising and no cutting but at blanks.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])

    def pieces(self, text: str) -> list[str]:
        """Cut where a single blank stands between two characters that are not white space."""
        if not self.blank:
            # This vocabulary drops white space and lower-cases; Latin letters fold alike everywhere.
            return (text if BEYOND_LATIN.search(text) else text.lower()).replace("\n", " ").split(" ")
        unsafe = UNSAFE.search(text) or text[:1] == " " or text[-1:] == " "
        parts = SAFE_BLANK.split(text) if unsafe else text.split(" ")
        return [parts[0], *(" " + p for p in parts[1:])]

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the pieces that are not cached yet; an overfull cache starts anew."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = set().union(*texts).difference(self.known)
        ended = []
        if not self.blank:
            # A full stop or comma after plain letters is a token of its own.
            ended = [p for p in new if p[-1:] in (".", ",") and WORD.fullmatch(p, 0, len(p) - 1)]
            new = new.difference(ended).union(p[:-1] for p in ended).union((".", ",")).difference(self.known)
            words = [p for p in new if WORD.fullmatch(p)]
            new.difference_update(words)
            for at in range(0, len(words), 10_000):
                part = words[at:at + 10_000]
                encoded = self.words.encode(part, is_pretokenized=True, add_special_tokens=False)
                ids, owner = np.array(encoded.ids, "<u4").tobytes(), np.array(encoded.word_ids)
                edges = (4 * np.searchsorted(owner, np.arange(len(part) + 1))).tolist()
                self.known.update(zip(part, (ids[a:b] for a, b in zip(edges, edges[1:]))))
        rest = list(new)
        for at in range(0, len(rest), 10_000):
            part = rest[at:at + 10_000]
            for piece, encoded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[piece] = array("I", encoded.ids).tobytes()
        self.known.update((p, self.known[p[:-1]] + self.known[p[-1]]) for p in ended)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Every text's ids, in batches small enough to bound the cache."""
        out = []
        for at in range(0, len(texts), 200):
            cut = [self.pieces(t) for t in texts[at:at + 200]]
            self.learn(cut)
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        return out


@lru_cache(maxsize=2)
def piece_cache(path: str) -> PieceCache:
    """The worker's cache for the tokenizer file at ``path``."""
    return PieceCache(path)
