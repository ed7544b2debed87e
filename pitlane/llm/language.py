"""Language identification: sparse multinomial logistic regression on TF-IDF of character n-grams.

The weights are trained by follow-the-regularised-leader with an elastic-net penalty, which leaves most of them at
zero. A temperature, fitted on texts kept out of training, turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.words import Texts, code_points, fold_table, mix, pieces
from pitlane.plans.storage import cut_lineage

#: Hashed n-grams, and rows and bytes of text whose counts are held at once.
FEATURES, _ROWS, _BYTES = 1 << 13, 256, 1 << 19
UNDETERMINED = "und"


_LETTERS = fold_table(str.isalpha)


def count_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashed counts for each text, and whether it has a letter.

    N-grams of 1 to 3 letters; all else counts as a space, and runs of spaces count once.
    """
    code, at = code_points(texts, _LETTERS)
    rare = code >= 1 << 16
    if rare.any():  # letters and emoji beyond the basic plane
        kinds, kind = np.unique(code[rare], return_inverse=True)
        code[rare] = np.where([chr(c).isalpha() for c in kinds], kinds, 32)[kind]
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    doubled = np.zeros(len(code), bool)
    doubled[1:] = (code[1:] == 32) & (code[:-1] == 32) & (owner[1:] == owner[:-1])
    code, owner = code[~doubled].astype(np.uint64), owner[~doubled]
    has_letter = np.bincount(owner[code != 32], minlength=len(texts)) > 0
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    gram = np.zeros(len(code), np.uint64)
    for n in range(1, 4):
        gram = (gram[:-1] if n > 1 else gram) * np.uint64(1 << 21) + code[n - 1 :]
        inside = owner[n - 1 :] == owner[: len(owner) - n + 1]
        place = owner[n - 1 :] * FEATURES + (mix(gram + np.uint64(n)) >> np.uint64(51)).astype(np.int64)
        counts += np.bincount(place[inside], minlength=len(counts)).astype(np.float32)
    return counts.reshape(len(texts), FEATURES), has_letter


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def features(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF rows of length 1 and a constant."""
        rows = np.log1p(counts) * self.idf
        rows /= np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), 1e-9)
        return np.concatenate([rows, np.ones((len(rows), 1), np.float32)], 1)

    def predict(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.features(counts) @ self.weights / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def follow_regularised_leader(rows, labels: np.ndarray, classes: int, l1: float = 1e-3, l2: float = 1e-3, rate: float = 1.0, epochs: int = 4, batch: int = 32, seed: int = 0) -> np.ndarray:
    """Train weights; ``rows(indices)`` gives feature rows. Weights whose summed gradient stays small are exactly 0."""
    width = rows(np.arange(1)).shape[1]
    lead, squares, weights = (np.zeros((width, classes)) for _ in range(3))
    random, seen = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for i in range(0, len(order), batch):
            part = order[i : i + batch]
            x = rows(part)
            error = _softmax(x @ weights)
            error[np.arange(len(part)), labels[part]] -= 1
            gradient = x.T @ error / len(part)
            seen += 1
            grown = squares + gradient * gradient
            lead += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            weights = -np.sign(lead) * np.maximum(np.abs(lead) - l1 * seen, 0) / (np.sqrt(squares) / rate + l2 * seen + 1e-3)
    return weights


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the highest likelihood of held-out labels, between 0.1 and 10."""
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.1, 10, 41), key=loss)) if len(labels) else 1.0


def train_language_model(docs: DataFrame, most_documents: int = 4000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows of ``docs`` that have both.

    Document frequencies cover all rows. The weights are fitted on about ``most_documents`` rows, as many of each
    language where there are enough, picked by a hash of the text; a fifth of them sets the temperature. Only their
    sparse counts reach the driver.
    """
    usable = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = {lang: min(1.0, most_documents / len(sizes) / n) for lang, n in sizes.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, n = np.zeros(FEATURES), 0
        row = lambda lang, places, values: pa.RecordBatch.from_pydict({"lang": pa.array([lang], pa.string()), "places": pa.array([places.astype(np.int32)]), "counts": pa.array([values.astype(np.float32)])})
        for batch in batches:
            for start, to, texts in pieces(batch["text"], _BYTES, _ROWS):
                counts, _ = count_ngrams(texts)
                present += (counts > 0).sum(0)
                n += len(texts)
                for i in np.flatnonzero(batch["picked"][start:to].to_numpy(zero_copy_only=False)):
                    yield row(batch["lang"][start + int(i)].as_py(), places := np.flatnonzero(counts[i]), counts[i][places])
        yield row(None, np.arange(FEATURES + 1), np.append(present, n))

    limit = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(s)) for lang, s in share.items()), F.lit(0.0)) if share else F.lit(0.0)
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limit * (1 << 20)
    found = cut_lineage(usable.withColumn("picked", picked).mapInArrow(count, "lang string, places array<int>, counts array<float>"), "language-counts")
    present = np.zeros(FEATURES + 1)
    totals = found.where("lang is null").select(F.explode(F.arrays_zip("places", "counts")).alias("x")).groupBy("x.places").agg(F.sum(F.col("x.counts").cast("double")).alias("n"))
    for r in totals.collect():
        present[r["places"]] = r["n"]
    rows = found.where("lang is not null").toPandas()
    order = [(lang, np.asarray(places).tobytes(), np.asarray(counts).tobytes()) for lang, places, counts in zip(rows["lang"], rows["places"], rows["counts"])]
    rows = rows.iloc[sorted(range(len(rows)), key=order.__getitem__)].reset_index(drop=True)  # the same training whenever it runs
    languages = sorted(sizes)
    idf = np.log((1 + present[-1]) / (1 + present[:-1])).astype(np.float32) + 1
    blank = LanguageModel(languages, idf, np.zeros((FEATURES + 1, max(1, len(languages))), np.float32), 1.0)
    if len(rows) == 0:
        return blank

    def dense(indices: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(indices), FEATURES), np.float32)
        for k, i in enumerate(indices):
            counts[k, rows["places"][i]] = rows["counts"][i]
        return blank.features(counts)

    labels = np.searchsorted(languages, rows["lang"].to_numpy(str))
    fifth = np.arange(len(rows)) % 5 == 4
    train, rest = np.flatnonzero(~fifth), np.flatnonzero(fifth)
    weights = follow_regularised_leader(lambda i: dense(train[i]), labels[train], len(languages)).astype(np.float32)
    scores = np.concatenate([dense(rest[i : i + _ROWS]) @ weights for i in range(0, len(rest), _ROWS)] or [np.zeros((0, len(languages)))])
    return LanguageModel(languages, idf, weights, _calibrate(scores, labels[rest]))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to every row of ``docs``.

    Texts that are NULL or have no letter get ``und`` and score 0, as does everything where nothing could be learned. Columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, texts in pieces(batch["text"], _BYTES, _ROWS):
                counts, letters = count_ngrams(texts)
                chances = model.predict(counts)
                known = letters & bool(model.languages)
                best = np.where(known, chances.argmax(1), len(names) - 1)
                part = batch.slice(row, to - row)
                score = np.where(known, chances.max(1), 0.0).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, lang_pred string, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept out of learning: the checksum of its id, as text, falls into this part."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def identify_languages(docs: DataFrame, parts: int = 4, part: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, whether it was ``held_out`` of learning, ``lang_pred`` and ``score``."""
    out = held_out(docs["doc_id"], parts, part)
    model = train_language_model(docs.where(~out))
    return predict_language(docs.select("doc_id", out.alias("held_out"), "text"), model).drop("text")


def drop_unidentified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` without texts in no language that the table's own labels teach: no letter, or no language with ``least_score``.

    Where no row names a language, nothing can be learned, and only texts without letters go.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return predict_language(docs, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select(docs.columns)
