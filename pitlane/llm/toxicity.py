"""Scoring texts for toxicity by a learned lexicon whose terms are also found when misspelled.

The lexicon's trie is intersected with Levenshtein automata: one deterministic automaton reads every word once and ends
in a state that tells whether it is within one edit of a term. What stands around a hit tells quotation from abuse.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.language import held_out
from pitlane.llm.words import Texts, code_points, fold_table, pieces
from pitlane.plans.storage import cut_lineage

#: Terms of this length or more also match with one letter changed, added or left out.
MISSPELLED_FROM = 5
_STEM_LETTERS = (4, 5, 6, 7)
#: Terms that begin with the same letters, so many, are counted in one place. Fewer letters would bring too many terms together.
_BEGIN = 5
LEAST_DOCUMENTS = 3
_WORD = re.compile(r"[^\W_]{2,}")
_COUNTED_AT_ONCE = 1 << 19
_FOLD = fold_table(str.isalnum)
#: Words that report what somebody else said, and words that address the reader, within this many words of a hit.
REPORTING = ("said", "says", "called", "quote", "quoted", "word", "term", "sagte", "wort", "dit", "mot", "dijo", "palabra")
ADDRESS = ("you", "your", "youre", "du", "dich", "ihr", "tu", "toi", "vous", "usted", "eres")
CONTEXT = 5
_REPORTING, _ADDRESS = set(REPORTING), set(ADDRESS)
_QUOTES = np.isin(np.arange(1 << 16), [ord(c) for c in '"“”„«»'])
FEATURES = 5


class Automaton:
    """Accepts words within one edit of a term, or beginning with a stem (a term that ends in ``*``).

    States are sets of (trie node, edits so far). ``grade``: 2 for an exact match, 1 for a misspelled one, else 0.
    """

    def __init__(self, terms: list[str]):
        children, grades, deep = [{}], [0], [0]  # deep: the longest term below a node
        for term in terms:
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                deep[node] = max(deep[node], 0 if term.endswith("*") else len(letters))
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    grades.append(0)
                    deep.append(0)
                node = children[node][letter]
            deep[node] = max(deep[node], 0 if term.endswith("*") else len(letters))
            grades[node] = 3 if term.endswith("*") else max(grades[node], 2 if len(letters) < MISSPELLED_FROM else 1)
        alphabet = sorted({c for below in children for c in below})
        self.letter = np.ones(1 << 16, np.int16)  # 0: the word ends; 1: a letter of no term
        self.letter[32] = 0
        for i, c in enumerate(alphabet):
            self.letter[ord(c)] = i + 2
        may_err = lambda node: deep[node] >= MISSPELLED_FROM

        def close(states: set) -> frozenset:
            """With letters of the term left out."""
            return frozenset(states | {(n, 1) for node, edits in states if not edits and may_err(node) for n in children[node].values() if may_err(n)})

        def step(states: frozenset, letter: str | None) -> frozenset:
            after = set()
            for node, edits in states:
                if grades[node] == 3 and not edits:
                    return frozenset({(node, 0)})
                if letter in children[node] and (not edits or may_err(children[node][letter])):
                    after.add((children[node][letter], edits))
                if not edits and may_err(node):
                    after |= {(node, 1)} | {(n, 1) for n in children[node].values() if may_err(n)}
            return close(after)

        def grade(states: frozenset) -> int:
            exact = any(grades[node] and not edits for node, edits in states)
            return 2 if exact else int(any(grades[node] == 1 for node, _ in states))

        begin = close({(0, 0)})
        number, rows, queue = {frozenset(): 0, begin: 1}, {0: [0] * (len(alphabet) + 2)}, deque([begin])
        while queue:
            states = queue.popleft()
            row = [0]
            for letter in (None, *alphabet):
                after = step(states, letter)
                if after not in number:
                    number[after] = len(number)
                    queue.append(after)
                row.append(number[after])
            rows[number[states]] = row
        self.next = np.array([rows[i] for i in range(len(number))], np.int32)
        self.grade = np.array([grade(states) for states in number], np.int8)

    def read(self, code: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The grade of the word that begins at each start; all words advance together until they fail or end."""
        letter = np.append(self.letter[np.minimum(code, (1 << 16) - 1)], 0)
        out, word, at = np.zeros(len(start), np.int8), np.arange(len(start)), start
        state = np.ones(len(start), np.int32)
        while len(word):
            now = letter[at]
            ended = now == 0
            out[word[ended]] = self.grade[state[ended]]
            state = self.next[state, now]
            on = (state > 0) & ~ended
            word, at, state = word[on], at[on] + 1, state[on]
        return out


def context_features(texts: Texts, automaton: Automaton) -> np.ndarray:
    """A row per text: logarithms of 1 plus its exact, misspelled, quoted, and reader-addressing hits, and of hits per 100 words.

    A hit is quoted if an odd number of quotation marks precedes it in its text, or a reporting word stands shortly before.
    """
    apart = Texts(np.insert(texts.data, texts.starts[1:], 32), texts.starts + np.arange(len(texts.starts)))
    code, at = code_points(apart, _FOLD)
    inside = code != 32
    start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    first = np.searchsorted(start, at)
    grade = automaton.read(code, start)
    hit = np.flatnonzero(grade)
    owner = np.searchsorted(first, hit, "right") - 1
    quoted, address = np.zeros(len(hit), bool), np.zeros(len(hit), bool)
    if len(hit):
        plain, _ = code_points(apart, np.arange(1 << 16, dtype=np.uint32))
        marks = np.concatenate([[0], np.cumsum(_QUOTES[np.minimum(plain, (1 << 16) - 1)])])
        quoted = (marks[start[hit]] - marks[at[owner]]) % 2 == 1
        for i, (word, text) in enumerate(zip(hit.tolist(), owner.tolist())):
            low, high = max(word - CONTEXT, first[text]), min(word + CONTEXT + 1, first[text + 1])
            around = code[start[low] : start[high] if high < len(start) else None].tobytes().decode("utf-32-le", "replace").split()
            quoted[i] |= not _REPORTING.isdisjoint(around[: word - low])
            address[i] = not _ADDRESS.isdisjoint(around)
    count = lambda which: np.bincount(owner[which], minlength=len(texts))
    hits = np.stack([count((grade[hit] == 2) & ~quoted), count((grade[hit] == 1) & ~quoted), count(quoted), count(address & ~quoted)], 1)
    return np.log1p(np.concatenate([hits, 100 * hits[:, :2].sum(1, keepdims=True) / np.maximum(np.diff(first), 1)[:, None]], 1))


@dataclass(frozen=True)
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, l2: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights and constant of a weighted logistic regression, by Newton's method."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1)
    w, keep = np.zeros(x.shape[1]), l2 * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + keep, x.T @ (weight * (y - p)) - keep @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _least_evidence(bounds: dict[float, int]) -> float:
    """The evidence from which on less than one term is expected by chance.

    ``bounds``: how many terms could reach which evidence at most. Chance gives a term evidence e at most once in exp(e)
    times, and terms too rare to reach it can't mislead, so few documents ask for less than many.
    """
    able = 0
    for bound in sorted(bounds, reverse=True):
        able += bounds[bound]
        if np.log(able) > bound:
            return float(np.log(able))
    return float(np.log(max(able, 1)))


def _evidence(n_toxic: Column, n_clean: Column, base: float) -> Column:
    """The log-likelihood gain from knowing a term that is in so many documents; NULL if most of them are clean."""
    share = n_toxic / (n_toxic + n_clean)
    clean = F.when(n_clean > 0, n_clean * F.log((1 - share) / (1 - base))).otherwise(0.0)
    return F.when(share > max(0.5, base), n_toxic * F.log(share / base) + clean)


def _story(text: str, words: list[str]) -> int:
    """The smallest hash of a text's pairs of neighbouring words, which near copies mostly share."""
    coded = " ".join(words).encode().split(b" ")
    return min(map(zlib.crc32, map(b" ".join, zip(coded, coded[1:]))), default=zlib.crc32(text.encode())) - (1 << 31)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as what terms are counted from: their story and distinct words, packed. It takes less than half the room to travel."""
    for batch in batches:
        short = []
        for text in batch["text"]:
            text = text.as_py().lower()
            words = _WORD.findall(text)
            short.append(_story(text, words).to_bytes(4, "big", signed=True) + zlib.compress(" ".join(sorted(set(words))).encode()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(short, pa.binary())], ["doc_id", "text"])


def _wider(term: str) -> str:
    """The longest stem that finds all that a term finds and is counted in the same place; empty if there is none."""
    letters = len(term) - 2 if term.endswith("*") else min(len(term), _STEM_LETTERS[-1])
    return term[:letters] + "*" if letters >= _BEGIN else ""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, whole or shortened, each word and stem stands (``n``), in how many toxic ones, and the ``stories`` of
    those. The stem ``*`` stands in every text. Most stems stand in the same texts as one of their words: a row also counts
    for so many next wider ``stems``."""

    def counted() -> pa.RecordBatch:
        # A stem found in as many texts as a term that it covers is found in the same ones.
        heir = {wider: term for term, n in counts.items() if (wider := _wider(term)) and counts[wider] == n}
        terms, stems = [term for term in counts if term not in heir], []
        for term in terms:
            stems.append(0)
            while heir.get(wider := _wider(term)) == term:
                stems[-1] += 1
                term = wider
        told = [stories.get(term, ()) for term in terms]
        return pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()), "stems": pa.array(stems, pa.int32()), "n": pa.array([counts[term] for term in terms], pa.int64()),
            "n_toxic": pa.array(map(len, told), pa.int64()), "stories": pa.array([list(set(one)) for one in told], pa.list_(pa.int32())),
        })

    counts: Counter[str] = Counter()
    stories: dict[str, list[int]] = defaultdict(list)
    held = 0
    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"]):
            toxic, text = toxic.as_py() == 1, text.as_py()
            if isinstance(text, bytes):
                story, words = int.from_bytes(text[:4], "big", signed=True), zlib.decompress(text[4:]).decode().split()
            else:
                text = text.lower()
                words = _WORD.findall(text)
                story = _story(text, words) if toxic else None
            found = set(words)
            terms = found.union("*", *({w[:k] + "*" for w in found if len(w) >= k} for k in _STEM_LETTERS))
            counts.update(terms)
            if toxic:
                for term in terms:
                    stories[term].append(story)
                held += len(terms)
            if len(counts) + held > _COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
                stories.clear()
                held = 0
    yield counted()


def _count_over_all(labelled: DataFrame) -> DataFrame:
    """Per ``term`` of ``labelled``: its texts (``n``), the toxic ones (``n_toxic``), and how many stories these tell (``n_stories``)."""
    term = F.col("term")
    letters = F.when(term.endswith("*"), F.length(term) - 1).otherwise(F.least(F.length(term), F.lit(_STEM_LETTERS[-1])) + 1)
    stands_for = F.transform(F.sequence(F.lit(0), "stems"), lambda k: F.when(k == 0, term).otherwise(F.concat(F.left(term, letters - k), F.lit("*"))))
    return (
        # Terms travel with all their stories in one row, which only then becomes one row per stem and story.
        labelled.select("toxic", "text").mapInArrow(_count_terms, "term string, stems int, n long, n_toxic long, stories array<int>")
        .withColumn("begin", F.left(term, F.lit(_BEGIN))).repartition("begin")
        .select("begin", F.explode(stands_for).alias("term"), "n", "n_toxic", "stories")
        .select("begin", "term", "n", "n_toxic", F.posexplode_outer("stories").alias("place", "story"))
        .groupBy("begin", "term", "story").agg(*(F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col(c)).otherwise(0)).alias(c) for c in ("n", "n_toxic")))
        .groupBy("begin", "term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"), F.count("story").alias("n_stories")).drop("begin")
    )


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words and stems (ending in ``*``) that mark the toxic rows of ``labelled`` (``text``, whole or shortened, and ``toxic``).

    A term's evidence is the log-likelihood gain from knowing it, over its documents; each document counts once, and so do
    toxic near copies of each other, as they share all their words. How much it needs depends on the number of terms that
    could reach as much. A stem stands for its words only where it finds
    clearly more toxic documents than its best word. Terms in fewer than LEAST_DOCUMENTS documents prove nothing.
    """
    terms = cut_lineage(_count_over_all(labelled).where(F.col("n") >= LEAST_DOCUMENTS), "toxicity-terms")
    every = terms.where("term = '*'").first()
    if every is None or every["n_toxic"] in (0, every["n"]):
        return []
    base = every["n_toxic"] / every["n"]
    terms = terms.where("term != '*'")
    bound = F.least(F.floor(F.col("n") * float(-4 * np.log(base))) / 4, F.lit(100.0))
    least = _least_evidence({r["bound"]: r["count"] for r in terms.groupBy(bound.alias("bound")).count().collect()})
    n_clean = F.col("n") - F.col("n_toxic")
    telling = terms.where((_evidence(F.col("n_toxic"), n_clean, base) >= least) & (_evidence(F.col("n_stories"), n_clean, base) >= least))
    toxic = {r["term"]: r["n_stories"] for r in telling.collect()}
    chosen: list[str] = []
    taken: set[str] = set()
    below: dict[str, int] = {}  # the most toxic documents of a chosen term that begins with these letters
    for term in sorted(toxic, key=lambda t: (-toxic[t], t.endswith("*"), -len(t), t)):
        letters = term.rstrip("*")
        covered = letters in taken or any(letters[:k] + "*" in taken for k in _STEM_LETTERS if k <= len(letters))
        if not covered and not (term.endswith("*") and toxic[term] < 1.2 * below.get(letters, 0)):
            chosen.append(term)
            taken.add(term)
            for k in _STEM_LETTERS:
                if k <= len(letters):
                    below[letters[:k]] = max(below.get(letters[:k], 0), toxic[term])
    return chosen


def _measure(docs: DataFrame, automaton: Automaton, kept: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, texts in pieces(batch["text"]):
                x = context_features(texts, automaton)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch[c][row:to] for c in kept), lists], [*kept, "features"])

    columns = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(run, f"{columns}, features array<double>")


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_clean: int = 4000) -> ToxicityModel:
    """Learn terms and weights from labelled documents (``labels``: ``doc_id``, ``toxic``).

    The terms come from all of them. The weights are fitted on about ``most_toxic`` and ``most_clean``, picked by a hash
    of the id and weighted back to their true shares. Only the accepted terms and these feature rows reach the driver.
    """
    usable = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = {k: min(1.0, most / max(1, sizes.get(k, 0))) for k, most in ((1, most_toxic), (0, most_clean))}
    limit = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < limit * (1 << 20))
    sample = cut_lineage(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id"), "toxicity-sample")
    # Labels grow with the documents: they are never broadcast, however small their file.
    short = docs.select("doc_id", "text").where("text is not null").mapInArrow(_shorten, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary")
    automaton = Automaton(learn_terms(short.join(usable.hint("merge"), "doc_id")))
    rows = _measure(sample, automaton, ["toxic"]).toPandas()
    if not len(rows):
        return ToxicityModel(automaton, np.array([0.0] * FEATURES + [-3.0]))
    x, y = np.stack(rows["features"]), rows["toxic"].to_numpy(float)
    order = np.lexsort([*x.T, y])  # the same sums whenever it runs
    return ToxicityModel(automaton, fit_logistic(x[order], y[order], np.where(y[order] == 1, 1 / share[1], 1 / share[0])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score``, the chance of a toxic label. NULL and empty texts score as texts without hits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, texts in pieces(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row:to], pa.array(model.score(context_features(texts, model.automaton)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def judge_toxicity(docs: DataFrame, labels: DataFrame, parts: int = 5, part: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, whether its label was ``held_out``, ``score``, and ``predicted`` (1 from 0.5 on)."""
    model = train_toxicity_model(*(table.where(~held_out(table["doc_id"], parts, part)) for table in (docs, labels)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(scored["doc_id"], parts, part).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
