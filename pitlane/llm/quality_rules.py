"""Quality rules for texts: simple counts, and how well public vocabularies fit them.

A tokeniser trained on ordinary text spends few tokens on such text. Encoded blobs, broken characters and
endless repetition show as few characters per token, many tokens that are parts of a character, or an odd spread of
tokens. Wide bands depend on the script; narrower ones come from the spread of each language's own texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.words import SpanHashes, Texts, find_words, pieces, shingles
from pitlane.plans.storage import cut_lineage

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are tokenised in parts, cut before a space where there is one.
_PART = 100_000
_WINDOW = 5


@dataclass(frozen=True)
class Band:
    """Accepted characters per token, share of tokens that are no whole characters, and token entropy over its highest possible value."""

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: float


#: By the script of most letters. A script without spaces between words has short tokens and more parts of characters.
BANDS = {
    "latin": Band((2.0, 8.0), 0.10, 0.40),
    "greek": Band((0.9, 8.0), 0.50, 0.40),
    "cyrillic": Band((0.9, 8.0), 0.50, 0.40),
    "semitic": Band((1.1, 8.0), 0.40, 0.40),
    "indic": Band((0.45, 8.0), 0.85, 0.40),
    "east_asian": Band((0.6, 8.0), 0.80, 0.40),
    "other": Band((0.3, 8.0), 1.0, 0.30),  # the vocabulary spells these in bytes, so only their language's spread tells more
}
_SCRIPTS = list(BANDS)
#: Texts with fewer tokens have too few for a verdict on their spread or fit.
LEAST_TOKENS = 50
#: A language with so many texts gets bands of its own: so many standard deviations, taken from the quartiles, around the median.
LEAST_TEXTS, DEVIATIONS = 100, 3.5


def _script_of_byte() -> np.ndarray:
    """The script of a letter by its first byte; -1 for bytes that begin no letter."""
    script = np.full(256, -1)
    script[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = 0
    script[0xCE:0xD0] = 1
    script[0xD0:0xD5] = 2
    script[0xD7:0xDC] = 3
    script[0xE0] = 4
    script[0xE3:0xEE] = 5
    script[[0xD5, 0xD6, *range(0xDC, 0xE0), 0xE1]] = 6
    return script


_SCRIPT = _script_of_byte()


@lru_cache(maxsize=1)
def _tokeniser(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    partial = np.zeros(max(merges.values()) + 1, bool)
    for token, rank in merges.items():
        partial[rank] = bool(token.decode(errors="ignore").encode() != token)
    return tiktoken.Encoding("quality", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={}), partial


def _parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > _PART:
        cut = text.rfind(" ", at + 1, at + _PART)
        cut = cut if cut > 0 else at + _PART
        yield text[at:cut]
        at = cut
    yield text[at:]


def fertility(text: str, ranks: bytes) -> tuple[int, float, float, float]:
    """Tokens of a text, characters per token, share of tokens that are no whole characters, and relative entropy."""
    encoding, partial = _tokeniser(ranks)
    tokens = np.concatenate([encoding.encode_to_numpy(part) for part in _parts(text)])
    if not len(tokens):
        return 0, 0.0, 0.0, 0.0
    tokens.sort()
    counts = np.diff(np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1], [True]])))
    share = counts / len(tokens)
    entropy = float(-(share * np.log(share)).sum() / np.log(min(len(tokens), len(partial)))) if len(tokens) > 1 else 0.0
    return len(tokens), len(text) / len(tokens), float(partial[tokens].mean()), entropy


def basic_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, lines with a word that repeat an earlier one, and words in repeated windows."""
    words, hashes = find_words(texts), SpanHashes(texts.data)
    running = lambda marks: np.concatenate([[0], np.cumsum(marks)])
    per_text = lambda sums, at: sums[at[1:]] - sums[at[:-1]]
    chars = running((texts.data & 0xC0) != 0x80)
    in_words = running(chars[words.end] - chars[words.start])

    line = texts.data == 10
    line_start = np.unique(np.concatenate([texts.starts[:-1], np.flatnonzero(line) + 1]))
    line_start = line_start[line_start < len(texts.data)]
    line_end = np.append(line_start[1:], len(texts.data))[: len(line_start)]
    line_end = line_end - line[line_end - 1]
    full = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    owner = np.searchsorted(texts.starts, line_start[full], "right") - 1
    _, first = np.unique(np.stack([owner.astype(np.uint64), hashes(line_start[full], line_end[full])]), axis=1, return_index=True)
    repeated_lines = np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))

    windows, at = shingles(hashes(words.start, words.end), words.first, _WINDOW)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    begin = (np.arange(len(windows)) - at[owner] + words.first[owner])[twice]
    cover = np.zeros(len(words.start) + _WINDOW + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + _WINDOW, -1)
    covered = running(np.cumsum(cover)[: len(words.start)] > 0)
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(in_words, words.first),
        "n_symbols": per_text(running(np.isin(texts.data, np.frombuffer(b"#*$%&|<>", np.uint8))), texts.starts),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": per_text(covered, words.first),
    }


def _scripts(texts: Texts) -> np.ndarray:
    """The most frequent script among each text's letters; the first one where there are none."""
    script = _SCRIPT[texts.data]
    sums = np.stack([np.concatenate([[0], np.cumsum(script == s)]) for s in range(len(_SCRIPTS))])
    return (sums[:, texts.starts[1:]] - sums[:, texts.starts[:-1]]).argmax(0)


def _within_language(measured: DataFrame) -> DataFrame:
    """``measured`` with ``kept`` only where characters per token and entropy are usual for the row's ``lang`` and ``script``.

    The quartiles hardly move with the junk among a language's texts. They come from rounded values, so few are held at once.
    """
    judged = F.col("kept") & (F.col("n_tokens") >= LEAST_TOKENS)
    quartiles = lambda name: F.percentile(F.round(name, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"of_{name}")
    usual = measured.where(judged).groupBy("lang", "script").agg(F.count("*").alias("n_texts"), quartiles("chars_per_token"), quartiles("token_entropy")).where(F.col("n_texts") >= LEAST_TEXTS)

    def deviation(name: str):
        low, middle, high = (F.col(f"of_{name}")[i] for i in range(3))
        return (F.col(name) - middle) / F.greatest((high - low) / 1.349, 0.01 * middle)

    fits = (F.abs(deviation("chars_per_token")) <= DEVIATIONS) & (deviation("token_entropy") >= -DEVIATIONS)
    kept = F.col("kept") & (~judged | F.coalesce(fits, F.lit(True)))
    return measured.join(F.broadcast(usual), ["lang", "script"], "left").withColumn("kept", kept)


def judge_quality(docs: DataFrame, folder: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """One row per document: the counts, the verdict, and the measures behind it.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in repeated windows of five. ``kept`` asks for more: a
    text of LEAST_TOKENS tokens or more must lie within its script's band and, where ``lang`` has enough texts, its language's. A NULL text counts as empty
    and fails. Repeated rows stay. ``folder`` holds the vocabulary and defaults to TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, texts in pieces(batch["text"]):
                counts = basic_counts(texts)
                failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
                fits = np.array([fertility(text or "", ranks) for text in batch["text"][row:to].to_pylist()]).reshape(-1, 4)
                scripts = _scripts(texts)
                limits = [bands[_SCRIPTS[s]] for s in scripts]
                low, high, share, entropy = np.array([(*b.chars_per_token, b.byte_share, b.entropy) for b in limits]).reshape(-1, 4).T
                inside = (fits[:, 1] >= low) & (fits[:, 1] <= high) & (fits[:, 2] <= share) & (fits[:, 3] >= entropy)
                kept = ~failed & (inside | (fits[:, 0] < LEAST_TOKENS))
                columns = {"doc_id": batch["doc_id"][row:to], "lang": batch["lang"][row:to], "script": pa.array(scripts.astype(np.int64))} | {k: pa.array(v.astype(np.int64)) for k, v in counts.items()}
                columns |= {"base_failed": pa.array(failed), "kept": pa.array(kept)}
                columns |= {"n_tokens": pa.array(fits[:, 0].astype(np.int64)), "chars_per_token": pa.array(fits[:, 1]), "byte_share": pa.array(fits[:, 2]), "token_entropy": pa.array(fits[:, 3])}
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    measured = docs.select("doc_id", lang.alias("lang"), "text").mapInArrow(
        run,
        f"doc_id {kind}, lang string, script long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
        "n_tokens long, chars_per_token double, byte_share double, token_entropy double",
    )
    names = [name for name in measured.columns if name not in ("lang", "script")]
    return _within_language(cut_lineage(measured, "quality-measures")).select(names)
