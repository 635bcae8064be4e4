"""Encoding and decoding with SentencePiece BPE models, by backtracking instead of merging.

Merging a whole text pair by pair is slow.  The result can be found from left
to right: at each position take the longest piece, and keep it if it and the
piece before it would also come out side by side when their characters alone
are merged.  Otherwise try the next shorter piece, and when none is left, mark
the position as failed and step back.  A sequence whose neighbours all pass
that test is exactly what merging gives, and there is only one, so a failed
position never needs a second visit.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from fleet_health.llm.texts import add_columns, keep_in_worker, load_documents

#: Stands for a space in pieces.
SPACE = "▁"
#: Distinct word-like segments, and the longest ones, that a Python worker remembers.
REMEMBERED, LONGEST = 300_000, 48
#: Pairs of neighbouring pieces that a Python worker remembers.
PAIRS = 200_000
#: Marks, by hash, for segments met once; a power of two.
MARKS = 1 << 21
#: Ranks below that of every piece.
NEVER = float("-inf")


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel with the job, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


class PieceCodec(dict):
    """Encoder and decoder of one model; as a dictionary, the ids of the segments met repeatedly of late.

    Most distinct segments of a corpus occur once, so the first time only
    leaves a mark.  When half of what may be remembered is reached, the
    dictionary starts anew, and segments that are met again come over from the
    older half.
    """

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        super().__init__()
        self._library = sp = SentencePieceProcessor(model_proto=model)
        self._half, self._older = max(1, remembered // 2), {}
        self._met = bytearray(MARKS)
        ids = range(sp.vocab_size())
        self.decimal = list(map(str, ids))
        special = {i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        if not any(map(sp.is_byte, ids)) or any(map(sp.is_unused, ids)):
            raise ValueError("the model needs byte fallback and no unused pieces")
        self._bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._ids = {sp.id_to_piece(i): i for i in ids if i not in special}
        self._ranks = {piece: sp.get_score(i) for piece, i in self._ids.items()}
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merge(piece) == [piece]:  # others can never come out of merging
                self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        self.fits = lru_cache(maxsize=PAIRS)(self._fits)
        # no piece goes on after a space or holds these characters: texts can be cut there
        apart = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self._ids))
        whole = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._segments = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|[{apart or SPACE}]+")

    def _merge(self, text: str) -> list[str]:
        """Merge a short string: the best-ranked neighbours first, the leftmost of equals."""
        parts, rank = list(text), self._ranks.get
        ranks = [rank(a + b, NEVER) for a, b in pairwise(parts)]
        while ranks and (best := max(ranks)) > NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def _fits(self, left: str, right: str) -> bool:
        return self._merge(left + right) == [left, right]

    def _pieces(self, text: str) -> list[str]:
        """Pieces of one segment, by backtracking."""
        size = len(text)
        options: list[list[str]] = [[] if c in self._ids else [c] for c in text]
        for end, piece in self._matches.iter(text):
            options[end - len(piece) + 1].append(piece)  # the longest comes last
        path: list[str] = []
        failed, at, fits = bytearray(size + 1), 0, self.fits
        while at < size:
            left = options[at]
            while left:
                piece = left.pop()
                if not failed[at + len(piece)] and (not path or fits(path[-1], piece)):
                    path.append(piece)
                    at += len(piece)
                    break
            else:
                failed[at] = 1
                at -= len(path.pop())
        return path

    def __missing__(self, segment: str) -> bytes:
        ids = self._older.get(segment)
        if ids is None:
            ids, mark = self._encode_segment(segment), hash(segment) & (MARKS - 1)
            if not self._met[mark]:
                self._met[mark] = 1
                return ids
        if len(segment) <= LONGEST:
            if len(self) >= self._half:
                self._older, self._met = dict(self), bytearray(MARKS)
                self.clear()
            self[segment] = ids
        return ids

    def _encode_segment(self, segment: str) -> bytes:
        out = array("i")
        for piece in self._pieces(segment):
            known = self._ids.get(piece)
            if known is None:
                out.extend(self._bytes[b] for b in piece.encode("utf-8"))
            else:
                out.append(known)
        return out.tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without begin and end ids; null counts as empty."""
        normal = self._library.normalize(text or "")
        return np.frombuffer(b"".join(map(self.__getitem__, self._segments.findall(normal))), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        return self._library.decode(ids)


def worker_codec(model: bytes) -> PieceCodec:
    """The codec of this Python worker, which goes on from one encoding task to the next with what it remembers."""
    return keep_in_worker(PieceCodec, model)


def encode_texts(
    df: DataFrame, model: bytes, text: str = "text", ids: str = "ids", keep: list[str] | None = None
) -> DataFrame:
    """Add the piece ids of each row's whole text as an integer array.

    The ids equal those of the SentencePiece library without begin and end
    ids.  Null and empty texts have an empty array.  An input column with the
    new column's name is replaced.
    """

    def start():
        codec = worker_codec(model)
        return lambda texts: [[codec.encode(t) for t in texts]]

    return add_columns(df, [text], f"`{ids}` array<int>", start, keep)


def decode_ids(df: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that each id array stands for; a null array gives an empty text."""

    def start():
        codec = SentencePieceProcessor(model_proto=model)
        return lambda rows: [[codec.decode(r or []) for r in rows]]

    return add_columns(df, [ids], f"`{text}` string", start)


def encode_and_decode(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add each row's piece ids and replace its text by what they decode to, in one pass over the texts.

    Null and empty texts get an empty array and an empty text.  An input
    column named like ``ids`` is replaced.
    """

    def start():
        codec = worker_codec(model)

        def both(texts):
            encoded = [codec.encode(t) for t in texts]
            return [encoded, [codec.decode(i.tolist()) for i in encoded]]

        return both

    return add_columns(df, [text], f"`{ids}` array<int>, `{text}` string", start)


def piece_round_trip(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again; returns token counts and digests of both results.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  Decoding may differ from
    the text where the model normalises white space.
    """
    model = read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def start():
        codec = worker_codec(model)

        def both(texts):
            ids = [codec.encode(t).tolist() for t in texts]
            listed = [digest(",".join(map(codec.decimal.__getitem__, i))) for i in ids]
            return [[len(i) for i in ids], listed, [digest(codec.decode(i)) for i in ids]]

        return both

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return add_columns(load_documents(spark, folder), ["text"], fields, start, keep=["doc_id"])
