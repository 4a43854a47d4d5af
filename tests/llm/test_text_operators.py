"""Operators on single texts against plain-Python statements of the same rules.

All texts are made up for the tests.
"""

import re
import struct
import zlib
from collections import Counter
from math import exp, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentionkit.llm import host_rules, language, lattice_lm, line_crf, personal_data
from retentionkit.llm import sentencepiece_codec, token_files

ODD = ["", None, " \t\n", "a", " a", "a ", "a  b", "x\ty  z ", "日本語 テスト", "\x1c a\x1cb", "don't I'LL!",
       "Ünï é ñ", "🙂 ok", "a\x00b", "a\x01 b\x01", "12 345", "<s> </s>", "w " * 30000, "same line\nsame line\n" * 40]
WORD = r"[^\x20\x09-\x0D]+"


def numbered(texts):
    return [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (0, "")]


def test_rule_measurements():
    def expected(text):
        words = re.findall(WORD, text or "")
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
                    for j in range(i, i + 8)}
        return [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(repeated)]

    got = np.array(host_rules.measure_texts(pa.array(ODD, pa.string()))).T.tolist()
    assert got == [expected(t) for t in ODD]


def test_a_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "short", "bad.example") for i in range(95)] + [(i, good, "bad.example") for i in range(95, 100)]
    rows += [(i, good, "good.example") for i in range(100, 200)] + [(200, "short", None), (201, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in host_rules.judge_documents(docs).collect()}
    assert not any(kept[i] for i in range(100)) and all(kept[i] for i in range(100, 200))
    # One failure of two does not condemn a host when others are fine or bad as a whole.
    assert not kept[200]


def test_strict_personal_data_spans(rows_to_docs):
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0

    def expected(text):
        text, found = text or "", []
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
            found.append((m.start(), 0, m.end()))
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(x) < 256 for x in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
        return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))

    texts = ODD + ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "7" * 20000, "+1" + "(" * 9000,
                   "🙂é 4111 1111 1111 1111 4111-1111-1111-1111x", "+1 (437) 555-0689 +12", "a@b.co " * 600]
    extra = ["call me on (437) 555-0689 now", "visa 4111/1111/1111/1111", "on 2024-01-02 we met"]
    docs = rows_to_docs(numbered(texts + extra))
    rows = personal_data.find_personal_data(docs).collect()
    assert all(r["strict_spans"] == expected(r["text"]) for r in rows)
    added = {r["text"]: r["spans"] for r in rows if r["spans"] != r["strict_spans"]}
    assert added == {extra[0]: "phone:11:25", extra[1]: "card:5:24"}


def test_numbers_side_by_side_are_found_one_by_one(rows_to_docs):
    """Made-up numbers, in lists and beside dates, addresses and standard forms."""
    expected = {
        "call 555-123-4567 555-987-6543": ["555-123-4567", "555-987-6543"],
        "phone 2024-01-02 (437) 555-0689": ["(437) 555-0689"],
        "+1 555 123 4567 / 555 987 6543": ["+1 555 123 4567", "555 987 6543"],
        "10.0.0.1 555-123-4567": ["10.0.0.1", "555-123-4567"],
        "visa 4111/1111/1111/1111 5500/0000/0000/0004": ["4111/1111/1111/1111", "5500/0000/0000/0004"]}
    rows = personal_data.find_personal_data(rows_to_docs(list(enumerate(expected)))).collect()
    places = {r["text"]: [tuple(map(int, s.split(":")[1:])) for s in r["spans"].split(",") if s] for r in rows}
    assert {text: [text[a:b] for a, b in found] for text, found in places.items()} == expected


def test_character_models_are_distributions():
    models = language.CharacterModels({
        "a": Counter({"   a": 3, "  ab": 2, "  ba": 1, " aba": 1, "abab": 4, "baba": 2}),
        "b": Counter({"   c": 3, "  cd": 2})})
    for context in ("bab", "  a", "zzz", "   "):
        grams = np.array([[ord(c) for c in context + last] for last in "abcd z"], np.uint32)
        assert np.exp(models.log_probabilities(grams)).sum(0) == pytest.approx([1, 1], abs=1e-5)


def test_languages_are_told_apart(spark):
    words = {"xx": ["lorem", "ipsum", "dolor"], "yy": ["zaphod", "kwyjibo", "quux"]}
    rows = [(i, " ".join(words[lang][(i + j) % 3] for j in range(12)), lang)
            for i in range(80) for lang in words] + [(1000, None, "xx"), (1001, "12 !", None), (1002, "Quux.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(docs, F.col("doc_id") % 4 != 2).join(
        docs.select("doc_id", "text", "lang").distinct(), "doc_id").collect()
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] >= 1000}
    assert [by_id[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und", "und", "yy"]
    predicted = language.identify_languages(docs, F.col("doc_id") % 4 != 2)
    assert {r["lang_pred"]: r["count"] for r in predicted.groupBy("lang_pred").count().collect()} == {
        "xx": 80, "yy": 81, "und": 2}


def test_languages_with_one_document_are_learnt(spark):
    rows = [(i, f"lorem ipsum {chr(97 + i) * 3}", f"l{i:02}") for i in range(24)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string")
    assert language.fit(labelled).models.languages == [lang for _, _, lang in rows]


def test_lattice_sums_over_all_cuts():
    pieces = [(p, 0.0, 1) for p in ("▁", "a", "b", "▁a", "ab", "▁ab")]
    lattice = lattice_lm.Lattice(pieces, np.array([5, 3, 2, 4, 1, 2.0]), 3)

    def enumerate_cuts(text):
        return 1.0 if not text else sum(exp(lattice._logs[text[:k]]) * enumerate_cuts(text[k:])
                                        for k in range(1, len(text) + 1) if text[:k] in lattice._logs)

    for word in ("a", "ab", "abab", ""):
        assert exp(lattice.log_probability(word)) == pytest.approx(enumerate_cuts("▁" + word))


@pytest.mark.parametrize("frequent", [3, 1000])
def test_word_counts_and_base_scores(rows_to_docs, tokenizers_folder, monkeypatch, frequent):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent)
    rows = [(i, t) for i, t in enumerate(ODD + ["A b c", "a B d e", "b b q"])]
    learn = F.col("doc_id") % 3 != 1
    got = lattice_lm.score_documents(rows_to_docs(rows), f"{tokenizers_folder}/piece_bpe_32k.model", learn)
    fold = {c: c + 32 for c in range(65, 91)}
    tokens = {i: [*re.findall(WORD, (t or "").translate(fold)), None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i % 3 != 1 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for r in got.collect():
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r["score"] < 0


def test_token_files_round_trip(rows_to_docs, tokenizers_folder):
    from tokenizers import Tokenizer

    path = f"{tokenizers_folder}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t) for i, t in enumerate(ODD)]
    docs = rows_to_docs(rows[::-1])
    folder = token_files.new_folder(docs)
    got = token_files.checksum_documents(token_files.write_token_files(docs, path, 2, folder), folder)
    found, start = {r["doc_id"]: r for r in got.collect()}, 0
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert tuple(found[i]) == (i, start, len(ids), crc)
        start += len(ids)


def test_codec_agrees_with_sentencepiece(rows_to_docs, tokenizers_folder):
    import sentencepiece

    path = f"{tokenizers_folder}/piece_bpe_32k.model"
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentencepiece_codec.encode_documents(rows_to_docs([(i, t) for i, t in enumerate(ODD)]), path).collect():
        assert r["ids"] == reference.encode(ODD[r["doc_id"]] or "")
        assert r["round_trip"] and r["matches_reference"]


def test_line_marginals_match_enumeration():
    from itertools import product

    rng = np.random.default_rng(0)
    evidence, moves = rng.normal(size=9), rng.normal(size=(2, 2))
    first, count = np.array([0, 4, 5]), np.array([4, 1, 4])
    expected = np.zeros(9)
    for start, length in zip(first, count, strict=True):
        labels = list(product((0, 1), repeat=int(length)))
        weights = np.array([exp(sum(evidence[start + i] * y[i] for i in range(length))
                                + sum(moves[y[i - 1], y[i]] for i in range(1, length))) for y in labels])
        expected[start:start + length] = weights @ np.array(labels) / weights.sum()
    assert line_crf.marginals(evidence, moves, first, count)[0] == pytest.approx(expected)


def test_quality_of_unseen_documents(spark):
    clean = "The quick fox runs over a hill.\nAnother line follows it, calmly."
    junk = "THE### FOX*** $$$ %%%\n&&& HILL### ***"
    rows = [(i, f"{clean} Number {i}." if i % 2 else f"{junk} {i}") for i in range(200)] + [(200, None), (201, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(150, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["quality_score"] for r in line_crf.classify_documents(docs, labels).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(100, 200))
    assert scores[200] == scores[201] == 0
