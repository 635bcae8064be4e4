"""Language identification: known words first, shorter and shorter letter groups for the rest.

A word seen in training counts by its log frequency in each language.  An
unseen word is judged by its longest letter groups that training has seen,
from ``MAX_GRAM`` letters down to one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_health.llm.texts import add_columns, in_fold, load_documents

MAX_GRAM = 5
#: Letters only: word characters without digits and underscore.
WORD = re.compile(r"[^\W\d_]+")
#: Words a task remembers before it starts its memory anew.
REMEMBERED = 400_000
#: Words after which more text no longer raises the confidence.
SURE_WORDS = 20


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of numbers for each word and each letter group."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def _log_frequencies(counts: dict[str, np.ndarray]) -> tuple[dict[str, int], np.ndarray]:
    """Row of each key, and the rows: smoothed log frequency in each language."""
    table = np.array(list(counts.values()) or np.empty((0, 1)), dtype=float) + 0.1
    return {key: row for row, key in enumerate(counts)}, np.log(table / table.sum(0)).astype(np.float32)


def train_languages(
    df: DataFrame, text: str = "text", lang: str = "lang", rows_each: int = 2000, words_each: int = 30_000
) -> LanguageModel:
    """Count words in a bounded sample: ``rows_each`` texts of each language, the ``words_each`` commonest words.

    The texts with the lowest key hashes are taken.  Rows without text or
    language are left out.
    """
    key = F.xxhash64(text)
    known = df.select(F.col(lang).alias("lang"), F.col(text).alias("text"), key.alias("key"))
    known = known.filter("lang is not null and text is not null")
    lowest = Window.partitionBy("lang").orderBy("key")
    keys = known.select("lang", "key").distinct().withColumn("n", F.row_number().over(lowest))
    chosen = known.join(F.broadcast(keys.filter(F.col("n") <= rows_each).drop("n")), ["lang", "key"])
    sample = chosen.groupBy("lang", "key").agg(F.first("text").alias("text"))  # copies count once
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    common = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = counts.withColumn("n", F.row_number().over(common)).filter(F.col("n") <= words_each).collect()
    languages = sorted({r["lang"] for r in rows})
    column = {name: i for i, name in enumerate(languages)}
    seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for r in sorted(rows, key=lambda r: (r["lang"], r["word"])):
        word, at, count = r["word"], column[r["lang"]], r["count"]
        seen[word][at] += count
        for gram in {word[i : i + n] for n in range(1, MAX_GRAM + 1) for i in range(len(word) - n + 1)}:
            grams[gram][at] += count
    return LanguageModel(languages, *_log_frequencies(seen), *_log_frequencies(grams))


class WordScores(dict):
    """Row of each word in a table of scores by language; unseen words are added as they come."""

    def __init__(self, model: LanguageModel, size: int = REMEMBERED):
        super().__init__()
        self._model, self._size = model, size
        self._table = np.zeros((size, max(1, len(model.languages))), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        known = self._model.words.get(word)
        self[word] = row = len(self)
        self._table[row] = self.back_off(word) if known is None else self._model.word_scores[known]
        return row

    def back_off(self, word: str) -> np.ndarray | float:
        """Mean score of the longest known letter groups; 0 for words of unknown letters."""
        grams = self._model.grams
        for n in range(min(MAX_GRAM, len(word)), 0, -1):
            found = [g for i in range(len(word) - n + 1) if (g := grams.get(word[i : i + n])) is not None]
            if found:
                return self._model.gram_scores[found].mean(0)
        return 0.0

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the words' scores by language, in steps that fit the table."""
        out = np.zeros(self._table.shape[1])
        step = self._size // 2
        for at in range(0, len(words), step):
            part = words[at : at + step]
            if len(self) + len(part) > self._size:
                self.clear()
            out += self._table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(0, dtype=np.float64)
        return out


def guess_language(text: str | None, model: LanguageModel, scores: WordScores) -> tuple[str, float]:
    """Language and confidence of one text; ``und`` and 0 without letters."""
    words = [w for w in WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]
    if not words or not model.languages:
        return "und", 0.0
    total = scores.total(words)
    odds = np.exp((total - total.max()) / len(words) * min(len(words), SURE_WORDS))
    best = int(total.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def identify_language(
    df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each row's whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything under a model that saw no text.  Ties go to the language first
    in the alphabet.  Input columns of these names are replaced.
    """

    def start():
        scores = WordScores(model)

        def predict(texts):
            got = [guess_language(t, model, scores) for t in texts]
            return [[g[0] for g in got], [g[1] for g in got]]

        return predict

    return add_columns(df, [text], "lang_pred string, score double", start, keep)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one fold in three is never learned from and serves as the test."""
    docs = load_documents(spark, folder, "lang")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = train_languages(docs.filter(~held_out))
    predicted = identify_language(docs, model, keep=["doc_id"])
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
