"""Token ids of texts as packed bytes, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np

ID_BYTES = 4
TEXTS_AT_ONCE = 256
#: A space between two white-space characters, or after one at the end of a text.
SPACE_RUN = re.compile(r"\s (?:\s|\Z)")


class TokenPacker:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of frequent pieces.

    The tokenizer's split pattern never joins characters across a single space between words, so a
    text's ids are those of its pieces, each with its leading space. Texts with runs of white space
    that the pattern treats as one token are encoded whole. Strings that look like special tokens
    are ordinary text. At most twice ``remembered`` pieces are kept in memory.
    """

    def __init__(self, tokenizer_path: str, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.model._resize_cache(0)  # the pieces kept here take its place
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.remembered = remembered
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def learn(self, new: set[str]) -> None:
        """Remember the ids of pieces that follow a space. Plain words are encoded in one text and cut at their spaces."""
        if len(self.pieces) > self.remembered:
            self.pieces, self.older = {}, self.pieces
        known = {x for x in new if x in self.older}
        self.pieces.update((x, self.older[x]) for x in known)
        plain = [x for x in new - known if x.split() == [x]]
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = [*(np.flatnonzero(self.after_space[ids]) * ID_BYTES).tolist(), len(ids) * ID_BYTES]
            if len(ends) == len(plain) + 1:
                packed = ids.tobytes()
                self.pieces.update((x, packed[a:b]) for x, a, b in zip(plain, ends, ends[1:]))
        rest = list(new.difference(self.pieces))
        self.pieces.update(zip(rest, self.encode([f" {x}" for x in rest]), strict=True))

    def pack(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text in turn, as ``encode`` gives them; null texts are empty."""
        texts = iter(texts)
        while some := [x or "" for x in islice(texts, TEXTS_AT_ONCE)]:
            split = [[x] if SPACE_RUN.search(x) else x.split(" ") for x in some]
            pieces = set(chain.from_iterable(islice(x, 1, None) for x in split))
            self.learn(pieces.difference(self.pieces))
            self.pieces.update((x, self.older[x]) for x in pieces.difference(self.pieces))
            for first, rest in zip(self.encode([x[0] for x in split]), split, strict=True):
                yield first + b"".join(map(self.pieces.__getitem__, islice(rest, 1, None)))


@lru_cache(maxsize=1)
def packer(tokenizer_path: str) -> TokenPacker:
    """The process's packer for a tokenizer file; a reused worker keeps its remembered pieces."""
    return TokenPacker(tokenizer_path)
