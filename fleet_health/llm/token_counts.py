"""Token counts of a document's sections, from encoding the whole document once.

Encoding each section on its own gives other tokens at the edges, so the
counts do not add up to what a model sees.  Here the whole text is encoded, the
tokens' byte spans are laid over the sections' spans, and a token that crosses
a border goes to the section that ``rule`` names.  The sections' counts then
always add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.texts import add_columns, load_documents

#: Splits text before byte pairs are merged; it belongs to the rank files of this vocabulary family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a border-crossing token counts: where it begins, where it ends, or where most of its bytes lie.
RULES = ("first", "last", "most")
#: Sections of plain documents: lines, each with its line break.
LINE = re.compile(rb"[^\n]*\n|[^\n]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, which travel with the job."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TokenCounter:
    """Counts tokens by section for one vocabulary and one border rule."""

    def __init__(self, ranks: dict[bytes, int], rule: str = "first"):
        if rule not in RULES:
            raise ValueError(f"unknown rule {rule!r}; choose from {RULES}")
        self._rule = rule
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def count(self, text: str | None, ends: list[int]) -> np.ndarray:
        """Tokens of each section; ``ends`` are the sections' rising end offsets in UTF-8 bytes."""
        ids = np.array(self._encoding.encode_ordinary(text or ""), dtype=np.int64)
        end = np.cumsum(self._sizes[ids])
        begin = end - self._sizes[ids]
        borders = np.asarray(ends, dtype=np.int64)
        first, last = np.searchsorted(borders, begin, "right"), np.searchsorted(borders, end - 1, "right")
        section = last if self._rule == "last" else first
        if self._rule == "most":
            section = first.copy()
            for t in np.flatnonzero(first != last):  # the earlier section wins a tie
                inner = borders[first[t] : last[t]]
                shares = np.diff([begin[t], *inner, end[t]])
                section[t] += int(shares.argmax())
        return np.bincount(section, minlength=len(borders))[: len(borders)] if len(borders) else np.zeros(0, np.int64)


def count_line_tokens(
    df: DataFrame, ranks: dict[bytes, int], text: str = "text", rule: str = "first", keep: list[str] | None = None
) -> DataFrame:
    """Add ``line_tokens``, the tokens of each line of the whole text, line breaks included.

    Null and empty texts have an empty array.  An input column of that name is
    replaced.
    """

    def start():
        counter = TokenCounter(ranks, rule)

        def count(texts):
            return [[counter.count(t, [m.end() for m in LINE.finditer((t or "").encode("utf-8"))]) for t in texts]]

        return count

    return add_columns(df, [text], "line_tokens array<long>", start, keep)


def count_field_tokens(
    df: DataFrame, ranks: dict[bytes, int], fields: list[str], between: str = "\n", rule: str = "first"
) -> DataFrame:
    """Add ``field_tokens``: tokens by field when the fields are joined into one text.

    The text between two fields counts with the earlier one.  Null fields
    count as empty.
    """

    def start():
        counter = TokenCounter(ranks, rule)

        def count(*columns):
            out = []
            for row in zip(*columns, strict=True):
                parts = [(v or "") + (between if i < len(row) - 1 else "") for i, v in enumerate(row)]
                out.append(counter.count("".join(parts), np.cumsum([len(p.encode("utf-8")) for p in parts])))
            return [out]

        return count

    return add_columns(df, fields, "field_tokens array<long>", start)


def section_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every line of every document: (doc_id, line, n_tokens), lines from 0.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    counted = count_line_tokens(load_documents(spark, folder), ranks, keep=["doc_id"])
    return counted.select("doc_id", F.posexplode_outer("line_tokens").alias("line", "n_tokens"))
