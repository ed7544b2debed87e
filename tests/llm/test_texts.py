"""Text operators against plain Python on small texts that these tests make up, odd ones among them."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pitlane.llm import language, personal_data, quality_rules, toxicity, unigram, words
from pitlane.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [None, "", " \n\t", "a", "é" * 300, "日本語 テキスト", "x" * 5000, " " * 700, "one two", "▁mark ▁", "😀 \x00 end"]


def table(spark, texts, **columns):
    return spark.createDataFrame([(i, t, columns.get("lang"), columns.get("source")) for i, t in enumerate(texts)], SCHEMA)


def random_texts(n, letters="ab é\n#", most=90):
    r = random.Random(3)
    return ["".join(r.choice(letters) for _ in range(r.randint(0, most))) for _ in range(n)]


def test_span_hashes_do_not_depend_on_the_place():
    found = []
    for text in ("same word", "a much longer text with the same word"):
        _, _, texts = next(words.pieces(pa.array([text])))
        w = words.find_words(texts)
        found.append(words.hash_spans(texts.data, w.start, w.end)[-2:])
    assert (found[0] == found[1]).all()


def test_tokens_round_trip_and_counts_agree(spark):
    docs = table(spark, ODD + random_texts(200, "ab é日 \n▁", 40) + random_texts(40, "theran", 900) + ["the" * 99, "the" * 99 + "n"])
    rows = {r.doc_id: r for r in unigram.round_trip(docs).collect()}
    assert all(r.exact for r in rows.values()) and rows[0].token_ids is None and rows[1].token_ids == []
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()} == {k: r.n_tokens for k, r in rows.items()}
    assert unigram.round_trip(docs.limit(0)).count() == 0


def test_segmentation_has_the_best_score_and_long_runs_end():
    vocabulary = unigram.load(unigram.read_model())
    score = {vocabulary.bytes_of[i]: s for i, s in zip(vocabulary.ids.tolist(), vocabulary.scores.tolist())}
    r = random.Random(5)
    texts = [t for t in ODD if t] + ["".join(r.choices("abcdefgh0=é日本語", k=n)) for n in (30, 47, 48, 49, 255, 256, 257, 900)] + ["the" * 400, "the" * 400 + "x"] + random_texts(50, "thern é日", 80)
    _, _, part = next(words.pieces(pa.array(texts)))
    tokens, at = unigram.encode(vocabulary, part)
    known = set(vocabulary.ids.tolist())
    for i, text in enumerate(texts):
        chars = " " + text if text else ""
        best = [0.0] + [-np.inf] * len(chars)
        for end in range(1, len(best)):
            for begin in range(max(0, end - vocabulary.longest), end):
                piece = chars[begin:end].encode()
                value = score.get(piece, vocabulary.unknown if end - begin == 1 else -np.inf)
                best[end] = max(best[end], best[begin] + value)
        own = tokens[at[i] : at[i + 1]].tolist()
        spelled = b"".join(vocabulary.bytes_of[t] if t not in known else b" " for t in own).decode().replace(" ", "")
        assert abs(sum(score[vocabulary.bytes_of[t]] for t in own if t in known) + vocabulary.unknown * len(spelled) - best[-1]) < 1e-6
    _, _, part = next(words.pieces(pa.array(["ab0" * 300_000])))
    assert "".join(unigram.decode(vocabulary, *unigram.encode(vocabulary, part))) == "ab0" * 300_000


def test_quality_counts_match_plain_python():
    texts = [t or "" for t in ODD] + random_texts(500) + ["a b c d e a b c d e f", "x\nx\n\nx y"]
    got = []
    for _, _, part in words.pieces(pa.array(texts)):
        counts = quality_rules.basic_counts(part)
        got += list(zip(*(counts[k].tolist() for k in ("n_words", "n_dup_lines", "n_repeat_words"))))
    for text, found in zip(texts, got):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        assert found == (len(w), len(lines) - len(set(lines)), len(covered))


def test_quality_verdicts(spark):
    repeated = "again and again the same five words " * 20
    rows = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, [None, repeated, "These twelve ordinary words make a short text that nobody would reject."])).collect()}
    assert [rows[i].base_failed for i in range(3)] == [True, True, False] and rows[2].kept


def test_quality_bands_follow_the_language_and_script(spark):
    r = random.Random(8)  # the symbols and the random characters are deliberate junk, made up for the test
    usual = "the people of this small town often walk along river and talk about weather with their old friends before they go home".split()
    texts = [" ".join(r.choices(usual, k=20) + r.sample(usual, 20) + r.choices(usual, k=40)) for _ in range(150)]
    junk = [" ".join(w + r.choice(["$$$", "%%%", "###"]) * (i % 2) for i, w in enumerate(t.split())) for t in texts[:5]]
    han = "".join(chr(r.randint(0x4E00, 0x9FFF)) + " " * (i % 9 == 0) for i in range(200))
    kept = {x.doc_id: x.kept for x in quality_rules.judge_quality(table(spark, [*texts, *junk, han], lang="en")).collect()}
    assert sum(kept[i] for i in range(150)) > 140 and not any(kept[i] for i in range(150, 156))


def test_personal_data_spans_and_masks(spark):
    # Addresses, numbers and ids are made up for the test.
    texts = [None, "", "é mail a.b@mail.example.com_x@y.example or 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111, 4111 1111 1111 1112", "+1 (555) 010-9999 " * 100,
             "GB82 WEST 1234 5698 7654 32 is valid; my SSN is 123-45-6789; part 123-45-6789 of a kit of very many parts, all listed"]
    rows = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, texts)).collect()}
    assert (rows[2].n_email, rows[2].n_ip, rows[3].n_card, rows[4].n_phone) == (2, 1, 1, 100)
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[2].spans.startswith("email:7:27,email:27:39")
    assert "iban:0:27" in rows[5].spans and rows[5].spans.count("national_id") == 1
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked[0] is None and masked[3] == "card <CARD>, 4111 1111 1111 1112" and masked[4] == "<PHONE> " * 100


def test_language_learns_from_labelled_texts(spark):
    r = random.Random(1)
    kinds = {"aa": ["mola", "tani", "soru"], "bb": ["krzt", "vlop", "schw"]}
    rows = [(i, " ".join(r.choices(kinds[k], k=12)), k, None) for i, k in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa", None), (901, "12 34", None, None), (902, "😀 🎉", None, None), (903, "𐐀𐐁 mola", None, None)]
    out = {x.doc_id: x for x in language.identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(out[i].lang_pred == k for i, _, k, _ in rows[:120]) and out[900].lang_pred == out[901].lang_pred == out[902].lang_pred == "und" != out[903].lang_pred
    empty = language.identify_languages(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0


def test_unlabelled_texts_with_letters_stay(spark):
    assert {x.text for x in language.drop_unidentified(table(spark, [None, "", "12 34", "😀", "some words", "日本語"])).collect()} == {"some words", "日本語"}


def test_automaton_accepts_one_edit():
    terms = ["scoundrel", "oaf", "knav*"]
    automaton = toxicity.Automaton(terms)

    def grade(word):
        code = np.array([ord(c) for c in word + " "], np.uint32)
        return int(automaton.read(code, np.array([0]))[0])

    assert [grade(w) for w in ("scoundrel", "oaf", "knavery", "scoundrl", "scoumdrel", "sscoundrel")] == [2, 2, 2, 1, 1, 1]
    assert [grade(w) for w in ("oak", "scoumdrl", "kna", "scound", "x")] == [0, 0, 0, 0, 0]


def test_terms_of_toxic_texts_travel_once():
    texts = ["you awful liar", "awful news", "fair news"]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"toxic": pa.array([1, 1, 0], pa.int32()), "text": texts})
    (counted,) = toxicity._count_terms(iter([batch]))
    rows = {r["term"]: (r["n"], r["n_toxic"], len(r["stories"])) for r in counted.to_pylist()}
    assert len(rows) == len(counted)
    assert (rows["awful"], rows["news"], rows["fair"]) == ((2, 2, 2), (2, 1, 1), (1, 0, 0))


def test_texts_and_stems_travel_shortened_and_count_in_full(spark):
    r = random.Random(6)  # invented words, some of which begin alike
    vocabulary = ["".join(r.choices("abé", k=r.randint(1, 9))) for _ in range(400)]
    texts = ["", "a", "Ab_aB"] + [" ".join(r.choices(vocabulary, k=r.randint(1, 300))) for _ in range(60)]
    toxic = [i % 3 // 2 for i in range(len(texts))]
    whole = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "toxic": toxic, "text": texts})
    (short,) = toxicity._shorten(iter([whole]))
    assert sum(map(len, short["text"].to_pylist())) < 0.6 * sum(len(t.encode()) for t in texts)

    expected = {}
    for text, bad in zip(texts, toxic):
        found = {w for w in re.findall(r"[^\W_]{2,}", text.lower())}
        for term in {"*"} | found | {w[:k] + "*" for w in found for k in (4, 5, 6, 7) if len(w) >= k}:
            n, n_toxic = expected.get(term, (0, 0))
            expected[term] = (n + 1, n_toxic + bad)
    labelled = pa.RecordBatch.from_pydict({"toxic": toxic, "text": short["text"]})
    (rows,) = toxicity._count_terms(iter([labelled]))
    assert len(rows) < 0.8 * len(expected)
    counts = []
    for column, kind in ((texts, "string"), (short["text"].to_pylist(), "binary")):
        frame = spark.createDataFrame([(bytearray(t) if kind == "binary" else t, y) for t, y in zip(column, toxic)], f"text {kind}, toxic int")
        counts.append({x.term: (x.n, x.n_toxic, x.n_stories) for x in toxicity._count_over_all(frame.repartition(3)).collect()})
    assert counts[0] == counts[1] and {t: c[:2] for t, c in counts[0].items()} == expected


def test_toxicity_scores_every_document(spark):
    r = random.Random(2)  # invented insults among invented words
    plain = ["river", "table", "window", "garden", "letter", "market"]
    rows = [(i, " ".join(r.choices(plain, k=15) + (["scoundrel"] if i % 4 == 0 else [])), "en", None) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "you scoundrle scoundrel", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    out = {x.doc_id: x.predicted for x in toxicity.judge_toxicity(docs, labels).collect()}
    assert all(out[i] == (i % 4 == 0) for i in range(400)) and out[1000] == 0 and out[1001] == 1


def test_terms_come_from_all_labelled_rows(spark):
    r = random.Random(4)  # invented insults among invented words
    plain = [f"{a}{b}" for a in ("river", "table", "garden", "letter") for b in "abcdefghij"]
    insults = ["scoundrel", "oaf"] + [f"{chr(97 + i // 26)}{chr(97 + i % 26)}knave" for i in range(130)]

    def learned(each, clean):
        texts = [" ".join([*r.choices(plain, k=8), word]) for word in insults[: 132 if each > 9 else 2] for _ in range(each)]
        rows = [(t, 1) for t in texts] + [(" ".join(r.choices(plain, k=8)), 0) for _ in range(clean)]
        return set(toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")))

    assert learned(7, 90) == {"scoundrel", "oaf"}  # few rows, and a word of three letters
    assert learned(12, 3000) == set(insults)  # more than a hundred terms, each in under 1 % of the toxic rows
    copies = [("some longer story of a stranger that was copied often, scoundrel", 1)] * 40 + [(" ".join(r.choices(plain, k=8)), 0) for _ in range(90)]
    assert toxicity.learn_terms(spark.createDataFrame(copies, "text string, toxic int")) == []


@pytest.mark.parametrize("text", ODD)
def test_ngrams_of_odd_texts(text):
    for _, _, part in words.pieces(pa.array([text, text], pa.string())):
        counts, letters = language.count_ngrams(part)
        assert (counts[0] == counts[1]).all() and letters[0] == any(c.isalpha() for c in text or "")
