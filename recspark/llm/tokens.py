"""Token ids of whole texts, encoding each distinct white-space unit once.

A byte-pair encoder never merges across the borders its pre-tokenizer sets.
White space and common marks always set one, so a text is cut there, every distinct
unit is encoded by the tokenizers library once, and its ids are kept in the
worker's memory. Texts with characters on which Python and the tokenizer
disagree about white space are encoded whole.
"""

from __future__ import annotations

import codecs
import itertools
import os
import re
from functools import lru_cache

import numpy as np

# Latin letters before one of these marks: the encoder always parts the two.
LATIN_WORD = r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[.,;:!?\s]|$)"
# A run of white space gives its last character to the next word if that is a space.
SPACED_UNITS = re.compile(rf" ?{LATIN_WORD}| ?\S+|\s+(?!\S)|\s")
PLAIN_UNITS = re.compile(rf"{LATIN_WORD}|\S+")
# White space for Python only.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Units kept per worker process, about 250 bytes each.
KEPT = 900_000
# Longer units are encoded each time and not kept.
LONGEST_KEPT = 200


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The letters by which byte-level vocabularies write the bytes 0 to 255: itself if visible, else the next from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = itertools.count(256)
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class UnitEncoder(dict):
    """The ids of units by one tokenizers file, as little-endian unsigned 32-bit bytes, encoded when first asked for.

    spaced is true for byte-level vocabularies whose words hold their leading space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A vocabulary that drops white space gives a lone space no id.
        self.spaced = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.letters = _byte_letters()
        # The tokenizer finds its added tokens first, and cuts the text there before it looks at white space.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = sorted((t.content for t in added), key=len, reverse=True)
        self.at_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        # Those that take white space along, or are found in normalized text, are left to the tokenizer with all around them.
        self.plainly_added = not any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added)
        # What was kept before, so that common units outlive the many rare ones.
        self.older: dict[str, bytes] = {}
        # Words of letters need no normalizer or pre-tokenizer, if a trial agrees.
        trial = (" the", " Été", "Übermäßigkeiten", "a")
        self.direct = all(self._word_ids(u) == self._unit_ids(u) for u in trial if self.spaced or u[0] != " ")

    def _unit_ids(self, unit: str) -> list[int]:
        return self.tokenizer.encode(unit, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        data = (word if self.spaced else word.lower()).encode()
        return [t.id for t in self.tokenizer.model.tokenize(codecs.charmap_decode(data, "strict", self.letters)[0])]

    def units(self, text: str) -> list[str]:
        """The units of a text that the tokenizer treats independently, in order."""
        if any(c in text for c in SEPARATORS):
            return [text]
        find = (SPACED_UNITS if self.spaced else PLAIN_UNITS).findall
        if not any(t in text for t in self.added):
            return find(text)
        if not self.plainly_added:
            return [text]
        parts = self.at_added.split(text)  # every second one is an added token
        return [unit for k, part in enumerate(parts) for unit in ([part] if k % 2 else find(part))]

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit)
        if ids is None:
            found = self._word_ids(unit) if self.direct and LETTERS.fullmatch(unit) else self._unit_ids(unit)
            ids = np.array(found, "<u4").tobytes()
        if len(unit) <= LONGEST_KEPT:
            if len(self) >= KEPT // 2:
                self.older = {}  # frees the oldest before the copy is made
                self.older = dict(self)
                self.clear()
            self[unit] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text counts as empty."""
        return b"".join(map(self.__getitem__, self.units(text or "")))

    def count(self, units: list[str]) -> list[int]:
        """The number of ids of each unit."""
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]


@lru_cache(maxsize=2)
def unit_encoder(path: str) -> UnitEncoder:
    """The encoder of a file, one per worker process."""
    return UnitEncoder(path)
