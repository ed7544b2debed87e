"""Counting unigram tokens without writing them down.

The distinct words of a batch form a trie. The best segmentation of a prefix doesn't depend on what follows, so
each trie node gets its forward score and token count once, for all words that share it. A word's count is
that of the node where it ends. Below a certain depth hardly any prefix is shared; there each word goes on alone from
the scores of its node.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlane.llm.unigram import _CHAR_LENGTH, _NONE, Cuts, Pieces, found_pieces, load, read_model
from pitlane.llm.words import pieces

#: Levels of the trie, one for each byte.
DEEPEST = 48


def count_by_trie(vocabulary: Pieces, cuts: Cuts) -> np.ndarray:
    """Tokens of each distinct word, level by level: level d holds the distinct prefixes of d bytes."""
    counts = np.zeros(len(cuts.start), np.int64)
    word = np.arange(len(cuts.start))
    node = np.zeros(len(word), np.int64)
    parents, scores, tokens = [], [np.zeros(1)], [np.zeros(1, np.int64)]
    depth = 0
    while len(word) and depth < DEEPEST:
        depth += 1
        _, one, inner = np.unique(cuts.hashes(cuts.start[word], cuts.start[word] + depth), return_index=True, return_inverse=True)
        parents.append(node[one])
        end = cuts.start[word[one]] + depth
        score, count = np.full(len(one), -np.inf), np.zeros(len(one), np.int64)
        above = np.arange(len(one))
        for size in range(1, min(depth, vocabulary.longest) + 1):
            above = parents[depth - size][above]
            value, made = np.full(len(one), _NONE), 1
            if size <= 4:
                unknown = _CHAR_LENGTH[cuts.data[end - size]] == size
                value[unknown], made = vocabulary.unknown, np.where(unknown, size, 1)
            at, found = vocabulary.find(cuts.hashes.raw(end - size, end))
            value[at] = vocabulary.scores[found]
            if size <= 4:
                made[at] = 1
            total = scores[depth - size][above] + value
            better = total >= score
            score, count = np.where(better, total, score), np.where(better, tokens[depth - size][above] + made, count)
        scores.append(score)
        tokens.append(count)
        ends = cuts.length[word] == depth
        counts[word[ends]] = count[inner[ends]]
        word, node = word[~ends], inner[~ends]
    if len(word):
        levels = range(depth, max(-1, depth - vocabulary.longest), -1)
        above = [node]
        for level in levels[1:]:
            above.append(parents[level][above[-1]])
        known = [np.stack([kept[level][nodes] for level, nodes in zip(levels, above)][::-1], 1) for kept in (scores, tokens)]
        for i, one in enumerate(word.tolist()):
            counts[one] = _count_on(vocabulary, cuts, one, depth, known[0][i], known[1][i])
    return counts


def _count_on(vocabulary: Pieces, cuts: Cuts, word: int, depth: int, scores: np.ndarray, tokens: np.ndarray) -> int:
    """Tokens of one word, given the scores and token counts of its last prefixes up to ``depth`` bytes."""
    length, before = int(cuts.length[word]), depth + 1 - len(scores)
    best, count = array("d", scores.tolist()) + array("d", [-np.inf]) * (length - depth), array("q", tokens.tolist()) + array("q", [0]) * (length - depth)
    for end, k, score, own in found_pieces(vocabulary, cuts, int(cuts.start[word]), length, depth):
        at = end - before
        if (value := best[at - k] + score) >= best[at]:
            best[at], count[at] = value, count[at - k] + (k if own < 0 else 1)
    return count[-1]


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_pretokens`` (runs between spaces) and ``n_tokens``.

    Counts are those of the ids that encoding gives. NULL and empty texts have none; repeated rows stay.
    """
    model = read_model(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(model)
        for batch in batches:
            for row, to, texts in pieces(batch["text"]):
                cuts = Cuts(texts, vocabulary)
                sums = np.concatenate([[0], np.cumsum(count_by_trie(vocabulary, cuts)[cuts.word])])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row:to], pa.array(cuts.runs), pa.array(np.diff(sums[cuts.first]))], ["doc_id", "n_pretokens", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_pretokens long, n_tokens long")
