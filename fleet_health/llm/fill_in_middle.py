"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A text is stored as independent zstandard frames with the number of units (runs
of letters, or single other characters) and of characters before each frame.
Finding a cut decompresses only the frame that holds it, and a digest streams
the frames in order, so a long text is never unpacked as a whole for either.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from struct import unpack

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.texts import add_columns, load_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters of a frame.
FRAME_CHARS = 65_536
#: Columns that hold a stored text.
FRAME_FIELDS = "frames array<binary>, frame_units array<long>, frame_chars array<long>"


def unit_starts(text: str) -> np.ndarray:
    """True where a unit ``[A-Za-z]+|[^A-Za-z]`` starts, for a text seen on its own."""
    letter = ((np.frombuffer(text.encode("utf-32-le"), np.uint32) | 32) - np.uint32(97)) < 26
    starts = ~letter
    starts[1:] |= ~letter[:-1]
    starts[:1] = True
    return starts


def _letter(char: str) -> bool:
    return char.isascii() and char.isalpha()


@dataclass
class FramedText:
    """A text as frames, with the units and characters before each one and, last, in all."""

    frames: list[bytes]
    units: list[int]
    chars: list[int]

    @classmethod
    def of(cls, text: str, packer: zstandard.ZstdCompressor, frame_chars: int = FRAME_CHARS) -> FramedText:
        frames, units, chars = [], [0], [0]
        for at in range(0, len(text), frame_chars):
            part = text[at : at + frame_chars]
            goes_on = at > 0 and _letter(text[at - 1]) and _letter(part[0])
            frames.append(packer.compress(part.encode()))
            units.append(units[-1] + int(np.count_nonzero(unit_starts(part))) - goes_on)
            chars.append(at + len(part))
        return cls(frames, units, chars)

    def char_of(self, unit: int, opener: zstandard.ZstdDecompressor) -> int:
        """The character at which a unit starts, or the text's length for the unit after the last."""
        if unit >= self.units[-1]:
            return self.chars[-1]
        frame = bisect_right(self.units, unit) - 1
        starts = np.flatnonzero(unit_starts(opener.decompress(self.frames[frame]).decode()))
        goes_on = len(starts) - (self.units[frame + 1] - self.units[frame])  # 1 if a unit began in the frame before
        return self.chars[frame] + int(starts[unit - self.units[frame] + goes_on])

    def stream(self, start: int, stop: int, opener: zstandard.ZstdDecompressor) -> Iterator[str]:
        """The characters from ``start`` to ``stop``, frame by frame."""
        for frame in range(max(0, bisect_right(self.chars, start) - 1), len(self.frames)):
            first = self.chars[frame]
            if first >= stop:
                return
            yield opener.decompress(self.frames[frame]).decode()[max(0, start - first) : stop - first]


def store_frames(df: DataFrame, text: str = "text", frame_chars: int = FRAME_CHARS, level: int = 1) -> DataFrame:
    """Add each text as ``frames``, with ``frame_units`` and ``frame_chars`` before each frame and in all.

    Null and empty texts have no frames and one count of 0.  Input columns
    with the new columns' names are replaced.
    """

    def start():
        packer = zstandard.ZstdCompressor(level=level)

        def store(texts):
            framed = [FramedText.of(t or "", packer, frame_chars) for t in texts]
            return [f.frames for f in framed], [f.units for f in framed], [f.chars for f in framed]

        return store

    return add_columns(df, [text], FRAME_FIELDS, start)


def draws(key: object, seed: int = 1) -> tuple[int, int, int, int]:
    """Four whole numbers below 2**32 that depend on the seed and the key only."""
    return unpack(">4I", sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])


def fill_in_middle(
    stored: DataFrame, key: str = "doc_id", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Turn stored texts into training texts whose middle comes last.

    Two cuts between units, drawn from the seed and the key, part a text into
    prefix, middle and suffix.  Adds ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and ``output_sha256``.  ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` for the text
    as it was: for ``plain_percent`` of texts, for empty ones and for those
    that hold a mark already; their two lengths are null.  A null key draws
    like an empty one, and rows that repeat a key are cut alike.  The frame
    columns go, and input columns with the new columns' names are replaced.
    """
    def start():
        opener = zstandard.ZstdDecompressor()

        def transform(frames, units, chars, keys):
            rows = [cut_text(*row) for row in zip(map(FramedText, frames, units, chars), keys, strict=True)]
            return list(zip(*rows, strict=True))

        def cut_text(text: FramedText, own_key: object) -> tuple:
            h1, h2, h3, h4 = draws(own_key, seed)
            n, size = text.units[-1], text.chars[-1]
            if not size or h3 % 100 >= 100 - plain_percent or holds_mark(text):
                form, lengths, pieces = "plain", (None, None), [(0, size)]
            else:
                a, b = (text.char_of(unit, opener) for unit in sorted((h1 % (n + 1), h2 % (n + 1))))
                prefix, middle, suffix = (PREFIX, (0, a)), (MIDDLE, (a, b)), (SUFFIX, (b, size))
                form = "spm" if h4 % 100 < suffix_first_percent else "psm"
                lengths = a, b - a
                order = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
                pieces = [x for part in order for x in part]
            digest, output = sha256(), []
            for piece in pieces:
                for part in [piece] if isinstance(piece, str) else text.stream(*piece, opener):
                    digest.update(part.encode())
                    output.append(part)
            return n, form, *lengths, "".join(output), digest.hexdigest()

        def holds_mark(text: FramedText) -> bool:
            tail = ""  # a mark may lie across two frames
            for part in text.stream(0, text.chars[-1], opener):
                part = tail + part
                if any(mark in part for mark in (PREFIX, SUFFIX, MIDDLE)):
                    return True
                tail = part[-2:]
            return False

        return transform

    fields = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    keep = [c for c in stored.columns if c not in ("frames", "frame_units", "frame_chars")]
    return add_columns(stored, ["frames", "frame_units", "frame_chars", key], fields, start, keep)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which a training text was made."""

    def between(left: str, right: str | None) -> Column:
        rest = F.substring_index(output, left, -1)
        return F.substring_index(rest, right, 1) if right else rest

    in_order = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    suffix_first = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", in_order).when(form == "spm", suffix_first).otherwise(output)


def middle_last_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of every document's training text and of the text restored from it."""
    made = fill_in_middle(store_frames(load_documents(spark, folder)))
    restored = F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256)
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return made.select(*columns, restored.alias("restored_sha256"))
