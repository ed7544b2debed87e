"""Unigram tokenising with the pieces of a SentencePiece model, for whole batches of texts at once.

A text is cut before every run of spaces and between characters that stand side by side in no piece, as no piece
reaches across. Distinct cuts ("words" here) are segmented once per batch into the pieces with the highest sum of scores.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from pitlane.llm.words import SpanHashes, Texts, pieces

MODEL = "piece_bpe_32k.model"
_SPACE, _MARK = 32, "▁"
_CELLS, _PIECE_BYTES = 1 << 20, 1 << 20
_NONE = np.float64(-1e18)
#: Longer words seldom share their length with others, so each advances alone, over the pieces found in it.
ALONE = 256
_FOUND_AT_ONCE = 1 << 16


def _neighbours(hashes: SpanHashes, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character but the first begins, and 20 bits of the hash of it and the one before."""
    char = np.flatnonzero((data & 0xC0) != 0x80)
    end = np.append(char[1:], len(data))
    return char[1:], hashes.raw(char[:-1], end[1:]) >> np.uint64(44)


class Pieces:
    """A vocabulary: sorted hashes of its pieces with their ids and scores. A space stands for the word mark.

    Models trained as unigram models bring log-probabilities. Those trained by merging bring only ranks, which
    become log-probabilities by Zipf's law. A character without a piece scores 10 less than the worst piece and gives one
    byte token for each of its bytes.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.byte_ids = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
        scores = np.array([vocabulary.get_score(i) for i in plain])
        if len(plain) and (scores == np.round(scores)).all():
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 2.7) - np.log(np.log(len(plain) + 2))
        texts = [vocabulary.id_to_piece(i).replace(_MARK, " ").encode() for i in plain]
        ends = np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        hashes = SpanHashes(data)
        keys = hashes.raw(ends - [len(t) for t in texts], ends)
        second, pair = _neighbours(hashes, data)
        self.joined = np.zeros(1 << 20, bool)  # by pair: whether a piece may hold these two characters side by side
        self.joined[pair[~np.isin(second, ends)]] = True
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], np.array(plain, np.int32)[order], scores[order]
        self.unknown = scores.min() - 10
        self.longest = max(len(t) for t in texts)
        self.first = np.searchsorted(self.keys, np.arange((1 << 20) + 1, dtype=np.uint64) << np.uint64(44))
        self.some = np.diff(self.first) > 0
        self.bytes_of = [b""] * len(ids)
        for i, text in zip(plain, texts):
            self.bytes_of[i] = text
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these hashes are pieces' (flat positions), and where those stand among the sorted keys."""
        keys = keys.ravel()
        slot = (keys >> np.uint64(44)).astype(np.int64)
        maybe = np.flatnonzero(self.some[slot])
        keys, slot = keys[maybe], slot[maybe]
        place, end = self.first[slot], self.first[slot + 1]
        while (on := (self.keys[place] != keys) & (place + 1 < end)).any():
            place = place + on
        same = self.keys[place] == keys
        return maybe[same], place[same]


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(folder: str | None = None) -> bytes:
    """The model file, to be sent with the tasks. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


#: Bytes of the character that begins with each byte; 0 for bytes inside a character.
_CHAR_LENGTH = np.repeat(np.array([1, 0, 2, 3, 4], np.int8), [128, 64, 32, 16, 16])


class Cuts:
    """The distinct words of some texts, each text led by a space, and which words each text consists of.

    ``runs``: how many parts each text has when cut at spaces only.
    """

    def __init__(self, texts: Texts, vocabulary: Pieces):
        full = np.flatnonzero(np.diff(texts.starts))
        self.data = np.insert(texts.data, texts.starts[full], _SPACE)
        begins = texts.starts[full] + np.arange(len(full))
        space = self.data == _SPACE
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[begins] = True
        self.runs = self._per_text(full, begins, np.flatnonzero(cut), len(texts))
        self.hashes = SpanHashes(self.data)
        second, pair = _neighbours(self.hashes, self.data)
        cut[second[~vocabulary.joined[pair]]] = True
        start = np.flatnonzero(cut)
        _, place, self.word = np.unique(self.hashes(start, np.append(start[1:], len(self.data))), return_index=True, return_inverse=True)
        self.start, self.length = start[place], np.diff(np.append(start, len(self.data)))[place]
        self.first = np.concatenate([[0], np.cumsum(self._per_text(full, begins, start, len(texts)))])

    @staticmethod
    def _per_text(full: np.ndarray, begins: np.ndarray, start: np.ndarray, n: int) -> np.ndarray:
        counts = np.zeros(n, np.int64)
        counts[full] = np.diff(np.append(np.searchsorted(start, begins), len(start)))
        return counts


def found_pieces(vocabulary: Pieces, cuts: Cuts, start: int, length: int, after: int = 0) -> Iterator[tuple[int, int, float, int]]:
    """The pieces in one word that end beyond ``after``: end, length, score and id, by end and length.

    A character without a piece has the id -1.
    """
    for low in range(after, length, _FOUND_AT_ONCE):
        found = []
        for k in range(1, min(length, vocabulary.longest) + 1):
            end = np.arange(max(low + 1, k), min(low + _FOUND_AT_ONCE, length) + 1)
            at, place = vocabulary.find(cuts.hashes.raw(start + end - k, start + end))
            found.append((end[at], np.full(len(at), k), vocabulary.scores[place], vocabulary.ids[place]))
            if k <= 4:
                unknown = _CHAR_LENGTH[cuts.data[start + end - k]] == k
                unknown[at] = False
                n = int(unknown.sum())
                found.append((end[unknown], np.full(n, k), np.full(n, vocabulary.unknown), np.full(n, -1)))
        columns = [np.concatenate(column) for column in zip(*found)]
        order = np.lexsort((columns[1], columns[0]))
        yield from zip(*(column[order].tolist() for column in columns))


def _best_alone(vocabulary: Pieces, cuts: Cuts, start: int, length: int) -> np.ndarray:
    """The tokens of one word."""
    best, last, piece = array("d", [0.0]) + array("d", [-np.inf]) * length, bytearray(length + 1), array("i", [0]) * (length + 1)
    for end, k, score, own in found_pieces(vocabulary, cuts, start, length):
        if (value := best[end - k] + score) >= best[end]:
            best[end], last[end], piece[end] = value, k, own
    tokens, at = array("i"), length
    while at:
        k = last[at]
        if piece[at] < 0:
            tokens.extend(vocabulary.byte_ids[cuts.data[start + at - k : start + at][::-1]].tolist())
        else:
            tokens.append(piece[at])
        at -= k
    return np.array(tokens, np.int32)[::-1]


def best_pieces(vocabulary: Pieces, cuts: Cuts, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi segmentation of the chosen words: how many tokens each has, and all their tokens in order.

    Words of equal length advance together, one end position at a time. Every substring's hash is looked up among the
    piece keys; the best last piece of each prefix is the maximum over lengths, and its length is stored to go back by.
    """
    counts = np.zeros(len(chosen), np.int64)
    order = np.argsort(cuts.length[chosen], kind="stable")
    lengths = cuts.length[chosen][order]
    flat, done = [], 0
    while done < len(order):
        n = int(lengths[done])
        if n > ALONE:
            flat.append(_best_alone(vocabulary, cuts, int(cuts.start[chosen[order[done]]]), n))
            counts[order[done]] = len(flat[-1])
            done += 1
            continue
        longest = min(n, vocabulary.longest)
        to = min(int(np.searchsorted(lengths, n, "right")), done + max(1, _CELLS // (n * longest)))
        start = cuts.start[chosen[order[done:to]]]  # along the last axis; positions in the word along the first
        many, place = len(start), start + np.arange(n + 1)[:, None]
        chars, sums, inverse = cuts.data[place[:n]], cuts.hashes.sums[place], cuts.hashes.inverse[place[:n]]
        size = _CHAR_LENGTH[chars]
        score = np.full((longest, n + 1, many), _NONE)  # of the piece of each length (less 1) that ends here
        piece = np.full((longest, n + 1, many), -1, np.int32)
        for k in range(1, longest + 1):
            if k <= 4:
                score[k - 1, k:][size[: n - k + 1] == k] = vocabulary.unknown
            at, found = vocabulary.find((sums[k:] - sums[: n - k + 1]) * inverse[: n - k + 1])
            score[k - 1].reshape(-1)[at + k * many] = vocabulary.scores[found]
            piece[k - 1].reshape(-1)[at + k * many] = vocabulary.ids[found]
        best, last = np.zeros((n + 1, many)), np.zeros((n + 1, many), np.int8)
        for end in range(1, n + 1):
            top = best[end]
            np.add(best[end - 1], score[0, end], out=top)
            for k in range(1, min(end, longest)):
                value = best[end - k - 1] + score[k, end]
                np.copyto(last[end], k, where=value >= top)
                np.maximum(top, value, out=top)
        out = np.full((many, n), -1, np.int32)  # each token stands where it begins
        row, at = np.arange(many), np.full(many, n)
        while len(row):
            k = last[at, row].astype(np.int64)
            own, at = piece[k, at, row], at - k - 1
            out[row, at] = own
            for i in range(4) if (own < 0).any() else ():
                byte = (own < 0) & (i <= k)
                out[row[byte], at[byte] + i] = vocabulary.byte_ids[chars[at[byte] + i, row[byte]]]
            row, at = row[at > 0], at[at > 0]
        counts[order[done:to]] = (out >= 0).sum(1)
        flat.append(out[out >= 0])
        done = to
    if not flat:
        return counts, np.zeros(0, np.int32)
    flat, ends = np.concatenate(flat), np.cumsum(counts[order])
    begins = np.zeros(len(chosen), np.int64)
    begins[order] = ends - counts[order]
    return counts, flat[_spread(begins, counts)]


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1, ... of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - counts), counts)


def encode(vocabulary: Pieces, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All token ids, and where each text's begin, and the end."""
    cuts = Cuts(texts, vocabulary)
    counts, tokens = best_pieces(vocabulary, cuts, np.arange(len(cuts.start)))
    begins = np.cumsum(counts) - counts
    ends = np.concatenate([[0], np.cumsum(counts[cuts.word])])
    return tokens[_spread(begins[cuts.word], counts[cuts.word])], ends[cuts.first]


def decode(vocabulary: Pieces, tokens: np.ndarray, at: np.ndarray) -> list[str]:
    """The texts that token ids stand for: their pieces end to end, without the leading space."""
    parts = vocabulary.bytes_of
    return [b"".join([parts[t] for t in tokens[a:b].tolist()])[1:].decode(errors="replace") for a, b in zip(at[:-1], at[1:])]


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``token_ids`` to every row of ``docs``; a column of that name is replaced.

    An empty text has no tokens, a NULL text NULL. Decoding gives back every text exactly: white space is kept, and
    characters without a piece, the word mark itself among them, are spelled in byte tokens. Time and memory grow in
    proportion to a text, also without spaces.
    """
    model, docs = read_model(folder), docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(model)
        for batch in batches:
            for row, to, texts in pieces(batch["text"], _PIECE_BYTES):
                tokens, at = encode(vocabulary, texts)
                part = batch.slice(row, to - row)
                ids = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(tokens), mask=part["text"].is_null())
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, token_ids array<int>")


def decode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for, to every row; NULL ids give NULL."""
    model, docs = read_model(folder), docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(model)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                ids = part["token_ids"]
                at = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
                texts = pa.array(decode(vocabulary, ids.flatten().to_numpy(), at), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.compute.if_else(ids.is_valid(), texts, None)], [*part.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, decoded string")


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: its token ids, their number, and whether decoding them gives back the text.

    A NULL text has NULL ids, no tokens, and counts as exact.
    """
    model = read_model(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(model)
        for batch in batches:
            for row, to, texts in pieces(batch["text"], _PIECE_BYTES):
                tokens, at = encode(vocabulary, texts)
                text = batch["text"][row:to]
                exact = pa.compute.equal(pa.array(decode(vocabulary, tokens, at), pa.large_string()), text.cast(pa.large_string())).fill_null(True)
                ids = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(tokens), mask=text.is_null())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row:to], ids, pa.array(np.diff(at)), exact], ["doc_id", "token_ids", "n_tokens", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, n_tokens long, exact boolean")
