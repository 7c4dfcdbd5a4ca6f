"""Encode texts into the pieces of a SentencePiece model, and decode them again.

The best-scoring segmentation is found in a single pass: an Aho-Corasick
automaton over all pieces reports, at each position, every piece that ends
there (following its output links), and each relaxes the best score of that
position.  A character that no piece covers falls back to its UTF-8 bytes.

White space becomes part of the pieces, as the model's vocabulary asks for, so
decoding gives back the exact text (except that the sign U+2581, which stands
for a space in all such models, comes back as one).  No piece reaches over the
start of a word, which lets a text be cut there and the pieces of frequent
words be remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Score of an uncovered character below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose pieces a worker remembers at a time.
REMEMBERED_WORDS = 300_000
_ADDED = ("piece_ids", "n_pieces")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ids of the byte pieces 0 to 255; whether a leading space is added."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    normal: tuple[int, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a model with byte fallback; by default ``piece_bpe_32k.model`` in folder ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple(model.id_to_piece(i) for i in ids)
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    normal = tuple(i for i in ids if i not in special)
    if any(SPACE in pieces[i].lstrip(SPACE) for i in normal):
        raise ValueError("the model has pieces that reach over the start of a word")
    return Vocabulary(pieces, tuple(model.get_score(i) for i in ids), normal, byte_ids)


class Segmenter(dict):
    """Piece ids of a word, as the bytes of an int32 array, found on first use and remembered."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.byte_ids = vocabulary.byte_ids
        self.unknown = min(vocabulary.scores[i] for i in vocabulary.normal) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for i in vocabulary.normal:
            piece = vocabulary.pieces[i]
            self.automaton.add_word(piece, (len(piece), vocabulary.scores[i], i))
        self.automaton.make_automaton()
        breaks_line = any("\n" in vocabulary.pieces[i] for i in vocabulary.normal)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*" if breaks_line else f"{SPACE}+[^{SPACE}\n]*|\n+[^{SPACE}\n]*")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = np.array(self.best_pieces(word), dtype=np.int32).tobytes()
        self[word] = found
        return found

    def best_pieces(self, word: str) -> list[int]:
        """Ids of the best-scoring segmentation; of equal ones the one with the longest last piece."""
        n = len(word)
        best = [0.0] + [None] * n
        came = [(0, -1)] * (n + 1)
        done = 0

        def settle(upto: int) -> None:
            """Give each position up to ``upto`` the fallback of one unknown character if none covers it alone."""
            nonlocal done
            while done < upto:
                done += 1
                if not alone[done]:
                    score = best[done - 1] + self.unknown
                    if best[done] is None or score > best[done]:
                        best[done], came[done] = score, (done - 1, -1)

        alone = [False] * (n + 1)
        for last, (length, score, piece) in self.automaton.iter(word):
            end = last + 1
            settle(last)
            start = end - length
            if length == 1:
                alone[end] = True
            total = best[start] + score
            if best[end] is None or total > best[end]:
                best[end], came[end] = total, (start, piece)
        settle(n)
        ids: list[int] = []
        while n > 0:
            start, piece = came[n]
            if piece < 0:
                ids.extend(self.byte_ids[b] for b in reversed(word[start:n].encode("utf-8", "surrogatepass")))
            else:
                ids.append(piece)
            n = start
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """Piece ids of a whole text as the bytes of an int32 array; an empty text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        raw = [p.replace(SPACE, " ").encode("utf-8") for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.byte_ids):
            raw[i] = bytes([value])
        self.raw = raw

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of the text; the space that encoding put in front is taken off."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:]


_workers: dict[int, tuple[Segmenter, Decoder]] = {}


def _tools(vocabulary: Vocabulary) -> tuple[Segmenter, Decoder]:
    """One automaton per Python worker, kept between tasks."""
    key = hash(vocabulary.scores) ^ hash(vocabulary.pieces)
    if key not in _workers:
        _workers.clear()
        _workers[key] = (Segmenter(vocabulary), Decoder(vocabulary))
    return _workers[key]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array of int) and ``n_pieces`` to every row of ``docs``.

    A null text has null ids and count 0, an empty one no ids.  Columns of
    those names that ``docs`` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter, _ = _tools(shared.value)
        for texts in batches:
            found = [None if t is None else segmenter.encode(t) for t in texts.to_pylist()]
            sizes = np.fromiter((len(f) // 4 if f else 0 for f in found), dtype=np.int64, count=len(found))
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(f for f in found if f), dtype=np.int32))
            nulls = pa.array([f is None for f in found], pa.bool_())
            yield pa.ListArray.from_arrays(pa.array(offsets), values, mask=nulls)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in _ADDED]
    found = docs.withColumn("_ids", encode(F.col(f"`{text}`")))
    n = F.when(F.col("_ids").isNull(), F.lit(0)).otherwise(F.size("_ids"))
    return found.select(*kept, F.col("_ids").alias("piece_ids"), n.cast("long").alias("n_pieces"))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text that the piece ids stand for; null ids give null, no ids an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, decoder = _tools(shared.value)
        for lists in batches:
            starts = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False)
            known = lists.is_valid().to_pylist()
            texts = [
                decoder.decode(values[a:b]).decode("utf-8", "replace") if ok else None
                for a, b, ok in zip(starts[:-1], starts[1:], known)
            ]
            yield pa.array(texts, pa.string())

    return encoded.withColumn(out, decode(F.col(f"`{ids}`")))
