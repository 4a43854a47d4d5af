"""Links between two tokenizers' tokens, against a walk over the single tokens. Texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from retentionkit.llm import token_alignment


@pytest.fixture(scope="module")
def files(tokenizers_folder):
    return os.path.join(tokenizers_folder, "byte_bpe_50k.json"), os.path.join(tokenizers_folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = ["the", "The", "naïve", "数据库", "running,", "(x)", "1234567", "don't", "🙂", "a\tb", "zxqv"]
    rows = [(i, rng.choice([" ", " ", "  ", "\n"]).join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(150)]
    odd = [None, "", " ", "  two", "end  ", "▁mark", "a<|endoftext|>b </s> <s>", "  x", "tab\t\t y", "\x1c a",
           "\r\n  z", "é Å", "x" * 30000, "the " * 9000]
    return rows + list(enumerate(odd, 1000))


def walk(files, rows):
    """Per row: (tokens, tokens, groups, links, text of the groups), found token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    first_bytes = token_alignment.byte_level_side(open(files[0], encoding="utf-8").read()).token_bytes

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    for _, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        parts = [[first_bytes[i] for i in a], [second_bytes(i) for i in b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            yield 0, 0, 0, [], ""
            continue
        spans = [list(zip(ids, np.cumsum([0, *map(len, p)]), np.cumsum([*map(len, p)]))) for ids, p in zip((a, b), parts)]
        links, groups, j = [], [([], [])], 0
        ends = {s[2] for s in spans[0]} & {s[2] for s in spans[1]}
        for i, start, end in spans[0]:
            while j and spans[1][j - 1][2] > start:
                j -= 1
            while j < len(b) and spans[1][j][1] < end:
                if spans[1][j][2] > start:
                    links.append((i, spans[1][j][0]))
                j += 1
        order = sorted([(end, 0, i) for i, _, end in spans[0]] + [(end, 1, i) for i, _, end in spans[1]],
                       key=lambda t: t[0])
        for place, (end, side, i) in enumerate(order):
            groups[-1][side].append(str(i))
            if end in ends and place + 1 < len(order) and order[place + 1][0] != end:
                groups.append(([], []))
        yield len(a), len(b), len(groups), links, ";".join("|".join(map(",".join, g)) for g in groups)


@pytest.mark.parametrize("radices, group_bytes", [(16, 32 << 20), (3, 2000)])
def test_alignment_matches_a_walk_over_the_tokens(rows_to_docs, files, texts, monkeypatch, radices, group_bytes):
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", group_bytes)
    found = token_alignment.align_tokenizers(rows_to_docs(texts), *files, radices=radices)
    walked = list(walk(files, texts))
    counts = Counter(link for row in walked for link in row[3])
    highest = {}
    for (_, second), n in counts.items():
        highest[second] = max(n, highest.get(second, 0))
    expected = {
        i: (i, n_first, n_second, groups, len(links), sum(counts[link] == highest[link[1]] for link in links),
            sum(counts[link] for link in links), hashlib.sha256(line.encode()).hexdigest() if line else "")
        for (i, _), (n_first, n_second, groups, links, line) in zip(texts, walked)}
    assert {r["doc_id"]: tuple(r) for r in found.documents.collect()} == expected
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.pairs.collect()} == {
        pair: (n, n == highest[pair[1]]) for pair, n in counts.items()}


def test_repeated_and_missing_rows(rows_to_docs, files):
    nothing = token_alignment.align_tokenizers(rows_to_docs([(1, "a")]).limit(0), *files)
    assert nothing.documents.count() == nothing.pairs.count() == 0
    got = token_alignment.align_tokenizers(rows_to_docs([(1, "a"), (1, "a"), (None, "a"), (2, None)]), *files)
    assert sorted((tuple(r)[:7] for r in got.documents.collect()), key=str) == [
        (1, 1, 1, 1, 1, 1, 3), (1, 1, 1, 1, 1, 1, 3), (2, 0, 0, 0, 0, 0, 0), (None, 1, 1, 1, 1, 1, 3)]


def test_runs_merge_to_the_sum_of_all():
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 500, 80), return_counts=True) for _ in range(150)]
    total = Counter()
    for keys, counts in runs:
        total.update(dict(zip(keys.tolist(), counts.tolist())))
    packed = [token_alignment.pack_run(*run) for run in runs]
    keys, counts = token_alignment.merge_runs(map(token_alignment.unpack_run, packed))
    assert list(zip(keys.tolist(), counts.tolist())) == sorted(total.items())
