"""Language of whole texts by words first, with character n-grams for words never seen.

The model counts words by language in labelled documents. A text's known words add their logarithmic
frequency in each language. An unknown word falls back to its longest character n-grams that the model
knows, then to shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.worker_memory import releasing

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4
# Labelled documents a language that the model learns from, which also bounds the words and n-grams it knows.
DOCUMENTS_PER_LANGUAGE = 1000
REMEMBERED_WORDS = 1 << 17


@dataclass
class LanguageModel:
    """``places`` has the row of every known word, then those of the n-grams of each length, in the table
    ``logs`` of the same place: log frequencies, a column a language."""

    languages: list[str]
    places: list[dict[str, int]]
    logs: list[np.ndarray]


def word_grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with marked ends."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@releasing
def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (size 0) and n-grams by language within each batch."""
    for batch in batches:
        counts: dict[tuple[str, int, str], int] = {}
        for lang, text in zip(batch.column(0), batch.column(1)):
            lang = lang.as_py()
            for word in LETTERS.findall(text.as_py().lower()):
                counts[lang, 0, word] = counts.get((lang, 0, word), 0) + 1
        for (lang, _, word), times in list(counts.items()):
            for size in range(1, LONGEST_GRAM + 1):
                for gram in word_grams(word, size):
                    counts[lang, size, gram] = counts.get((lang, size, gram), 0) + times
        langs, sizes, terms = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(terms, pa.string()), pa.array(counts.values(), pa.int64())],
            names=["lang", "size", "term", "times"],
        )


def fit_language_model(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn from texts with a language; rows without either are left out.

    At most DOCUMENTS_PER_LANGUAGE documents of a language are used, picked by a hash of the text, so
    the same rows give the same model.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    picked = rows.withColumn("place", F.xxhash64("text"))
    chosen = (
        picked.select("lang", "place")
        .distinct()
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
        .where(F.col("rank") <= DOCUMENTS_PER_LANGUAGE)
        .select("lang", "place")
    )
    sample = picked.join(F.broadcast(chosen), ["lang", "place"]).dropDuplicates(["lang", "place"]).select("lang", "text")
    terms = sample.mapInArrow(_term_rows, "lang string, size int, term string, times long")
    terms = terms.groupBy("lang", "size", "term").agg(F.sum("times").alias("times"))
    totals = terms.groupBy("size", "term").agg(
        F.sum("times").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by_lang")
    ).checkpoint()

    languages = sorted(row["lang"] for row in chosen.select("lang").distinct().collect())
    by_lang = F.array(*(F.coalesce(F.try_element_at("by_lang", F.lit(lang)), F.lit(0)) for lang in languages))
    model = LanguageModel(languages, [], [])
    for size in range(LONGEST_GRAM + 1 if languages else 0):
        kept = totals.where(F.col("size") == size).orderBy("term").select("term", by_lang.alias("times")).toArrow().combine_chunks()
        times = kept.column("times").combine_chunks()
        counts = (times.flatten().to_numpy() + 0.5).reshape(-1, len(languages))
        model.places.append({term: place for place, term in enumerate(kept.column("term").to_pylist())})
        model.logs.append(np.log(counts / counts.sum(axis=0)))
    return model


class WordScorer:
    """Log frequencies of words, remembering those of unknown words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.places = dict(self.model.places[0])
        self.scores = np.zeros((len(self.places) + REMEMBERED_WORDS, len(self.model.languages)))
        self.scores[: len(self.places)] = self.model.logs[0]

    def unknown(self, word: str) -> np.ndarray | float:
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            places = self.model.places[size]
            known = [places[gram] for gram in word_grams(word, size) if gram in places]
            if known:
                return self.model.logs[size][known].mean(axis=0)
        return 0.0

    def total(self, words: list[str]) -> np.ndarray:
        counts = Counter(words)
        if len(self.places) == len(self.scores):
            self.reset()
        total = np.zeros(len(self.model.languages))
        for word in [word for word in counts if word not in self.places]:
            score = self.unknown(word)
            if len(self.places) < len(self.scores):
                self.scores[len(self.places)] = score
                self.places[word] = len(self.places)
            else:
                total += counts.pop(word) * score
        places = list(map(self.places.__getitem__, counts))
        return total + np.fromiter(counts.values(), dtype=float, count=len(counts)) @ self.scores[places]


def language_of(model: LanguageModel):
    """A function from a text column to ``lang`` and ``score``.

    The score is the language's probability among those of the model, 0 to 1. A text that is null or has
    no letters is ``und`` with score 0, and so is every text if the model has no languages. Languages
    that tie go to the first by name.
    """

    @releasing
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WordScorer(model) if model.languages else None
        for texts in batches:
            langs, scores = [], []
            for text in texts:
                words = LETTERS.findall((text.as_py() or "").lower())
                if scorer is None or not any(char.isalpha() for word in words for char in word):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = scorer.total(words)
                best = int(np.argmax(total))
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return F.arrow_udf(identify, "struct<lang: string, score: double>").asNondeterministic()
