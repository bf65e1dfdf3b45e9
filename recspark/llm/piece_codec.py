"""Token ids of texts by a SentencePiece merge vocabulary, and texts from ids.

Merging starts from single characters and always joins the neighbours that form
the best-scored piece. Its result can be found without merging: a row of pieces
is the result exactly if every two neighbours, merged again by themselves, come
out as the same two pieces. So the text is walked from left to right, taking
the longest piece that goes with the one before it. Where none does, that place
is marked as failed, the last piece is taken back, and a shorter one is tried.

Vocabulary pieces hold the space mark only at their start, and no letter beside
a mark. A text is therefore cut there, and each distinct unit is encoded once
per worker.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.common import per_text
from recspark.llm.tokens import default_tokenizer

SPACE = "▁"
# Ways to cut a text, finest first: before space marks and where letters meet other characters; before space marks; not at all.
LETTER = r"[^\W\d_¹²³]"
UNITS = (rf"▁*{LETTER}+|▁*(?:(?!▁|{LETTER})[\s\S])+|▁+", r"▁*[^▁]+|▁+", r"[\s\S]+")
# Units and pairs of pieces that a worker keeps.
KEPT = 400_000
# Each byte that belongs to no character decodes to a mark of its own.
codecs.register_error("mark_each", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceCodec(dict):
    """Encodes and decodes by one model file. As a dict, it holds the ids of units as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.ids = {
            model.id_to_piece(i): i for i in every
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.surfaces = np.array([self._surface(i) for i in every], object)
        self.trie = ahocorasick.Automaton()
        for piece in self.ids:
            self.trie.add_word(piece, len(piece))
        self.trie.make_automaton()
        self.units = next(u for u in map(re.compile, UNITS) if all(len(u.findall(piece)) == 1 for piece in self.ids))
        self.fitting: dict[tuple[str, str], bool] = {}

    def _surface(self, i: int) -> bytes:
        """What an id adds to a decoded text."""
        if self.model.is_control(i):
            return b""
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[1:-1], 16)])
        if self.model.is_unknown(i):
            return " ⁇ ".encode()
        return self.model.id_to_piece(i).replace(SPACE, " ").encode()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best score first, then the leftmost."""
        parts = list(text)
        while True:
            joined = ((self.scores.get(a + b), -at) for at, (a, b) in enumerate(zip(parts, parts[1:])))
            best = max((j for j in joined if j[0] is not None), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Do two neighbouring pieces stay as they are when merged again? An empty one before means the start."""
        pair = before, piece
        known = self.fitting.get(pair)
        if known is None:
            if len(self.fitting) >= KEPT:
                self.fitting.clear()
            known = self.fitting[pair] = self.merged(before + piece) == [p for p in pair if p]
        return known

    def split(self, unit: str) -> list[str]:
        """The pieces of a unit; characters outside the vocabulary stand alone."""
        # The lengths of the pieces from each place, ascending, since matches come in the order of their ends.
        lengths: list[list[int]] = [[] for _ in unit]
        for end, length in self.trie.iter(unit):
            lengths[end + 1 - length].append(length)
        failed = bytearray(len(unit) + 1)
        pieces, at = [""], 0
        while at < len(unit):
            options = lengths[at] or ([1] if unit[at] not in self.ids and not failed[at + 1] else [])
            while options:
                piece = unit[at : at + options.pop()]
                if not failed[at + len(piece)] and self.fits(pieces[-1], piece):
                    pieces.append(piece)
                    at += len(piece)
                    break
            else:
                failed[at] = True
                at -= len(pieces.pop())
        return pieces[1:]

    def __missing__(self, unit: str) -> bytes:
        found = []
        for piece in self.split(unit):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        ids = np.array(found, "<i4").tobytes()
        if len(self) >= KEPT:
            self.clear()
        self[unit] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.units.findall(self.model.normalize(text)))), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before the first piece."""
        text = b"".join(self.surfaces[ids].tolist()).decode(errors="mark_each")
        return text[1:] if len(ids) and self.model.id_to_piece(int(ids[0])).startswith(SPACE) else text


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, one per worker process."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add a struct: the ids of each whole text, and the text decoded from them.

    A null or empty text has no ids and decodes to an empty text. All rows and
    columns stay; a column that has the result's name is replaced.
    """

    def compute(texts: list) -> dict:
        codec = piece_codec(model)
        ids = [codec.encode(t or "") for t in texts]
        return {"ids": ids, "decoded": list(map(codec.decode, ids))}

    return docs.withColumn(into, per_text("ids array<int>, decoded string", compute)(text))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, default_tokenizer("piece_bpe_32k.model")).select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )
