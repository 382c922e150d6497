"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-level and word-level vocabularies never merge across the blank before a
word, nor from a word into the punctuation after it, so a text can be encoded
piece by piece.  The library sees each distinct piece once, and the ids of a text
are put together from those of its pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Pieces a worker remembers before it forgets those it seldom saw.
REMEMBERED = 250_000
#: Pieces in one call of the library.
TOGETHER = 1000
#: White space other than single blanks and line ends.
RARE_SPACE = re.compile(r"[^\S \n]|\s\s")
LETTERS = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: With common white space only: words before a blank or plain punctuation, other runs, and white space on its own.
PIECE = re.compile(rf" ?[{LETTERS}]++(?=[ \n.,;:!?|]|\Z)| ?[^ \n]+|[ \n]")
#: Safe in every text: the last blank before a visible character.
CUT = re.compile(r"(?= \S)")


class Pieces(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class TextEncoder:
    """Encodes blocks of texts with a tokenizer file, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # A special token stands between pieces that go to the library together.
        self.mark, token = max(self.tokenizer.get_added_tokens_decoder().items())
        self.between = token.content
        self.pieces = Pieces()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the pieces seen most often, half of what is remembered at most."""
        least = 2
        while (self.uses >= least).sum() > REMEMBERED // 2:
            least *= 2
        kept = np.flatnonzero(self.uses >= least)
        length = np.diff(self.starts)[kept]
        ends = np.cumsum(length)
        self.ids = self.ids[np.arange(length.sum()) + np.repeat(self.starts[kept] - ends + length, length)]
        self.starts = np.concatenate(([0], ends))
        names = list(self.pieces)
        self.pieces = Pieces()
        self.pieces.update((names[k], number) for number, k in enumerate(kept.tolist()))
        self.uses = self.uses[kept] // 2

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts; null counts as empty."""
        if len(self.pieces) > REMEMBERED:
            self.forget()
        number = self.pieces.__getitem__
        found: list[int] = []
        ends = [0]
        for text in texts:
            if text:
                found.extend(map(number, CUT.split(text) if RARE_SPACE.search(text) else PIECE.findall(text)))
            ends.append(len(found))
        if self.pieces.new:
            self.learn(self.pieces.new)
            self.pieces.new = []
        piece = np.array(found, np.int64)
        self.uses += np.bincount(piece, minlength=len(self.uses))
        begin = self.starts[piece]
        length = self.starts[piece + 1] - begin
        stop = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.arange(stop[-1]) + np.repeat(begin - stop[:-1], length)]
        return ids, stop[np.array(ends)]

    def learn(self, new: list[str]) -> None:
        """Encode pieces and append their ids to the table."""
        plain = [p if self.between not in p else "" for p in new]
        joined = [self.between.join(plain[k : k + TOGETHER]) + self.between for k in range(0, len(plain), TOGETHER)]
        flat = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        marks = flat == self.mark
        ids, ends = flat[~marks], np.flatnonzero(marks) - np.arange(len(new))
        for k in reversed([k for k, p in enumerate(new) if self.between in p]):
            own = self.tokenizer.encode(new[k], add_special_tokens=False).ids
            ids = np.insert(ids, ends[k], np.array(own, np.uint32))
            ends[k:] += len(own)
        self.ids = np.concatenate((self.ids, ids))
        self.starts = np.concatenate((self.starts, self.starts[-1] + ends))
        self.uses = np.concatenate((self.uses, np.zeros(len(new), np.int64)))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One for each worker process, so that its tasks share the words it has learnt."""
    return TextEncoder(path)
