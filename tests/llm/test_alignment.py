"""Tokens of two tokenizers aligned, against a plain walk over byte offsets.  All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from furrow.llm import alignment
from furrow.llm.bpe import token_bytes

TEXTS = ["The unhappiest gardeners harvested strawberries.", "the the the cabbage", "", None, "  two  spaces \n\n and\ttabs ",
         "Überraschung für Käufer", "今天天气很好", "naïve \U0001F600 \U0001F469‍\U0001F33E", "<s> [INST] <|endoftext|> <0x41>",
         "a ▁ mark that a tokenizer turns into a space", " " * 5000, "cabbage " * 3000, "the the the cabbage", "\x00 zero \x07"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(files, text):
    """Groups of ids as ([a...], [b...]), found by walking along both token lists."""
    library, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    spelling = {i: b for b, i in token_bytes(library).items()}
    a = [(i, spelling[i]) for i in library.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
         for i in model.encode(text or "")]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    while a or b:
        if at_a <= at_b:
            i, raw = a.pop(0)
            left.append(i)
            at_a += len(raw)
        else:
            i, raw = b.pop(0)
            right.append(i)
            at_b += len(raw)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_report_matches_a_plain_walk(spark, files):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (1, "the the the cabbage", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, row long").repartition(3)
    expected, groups = [], [plain(files, t) for _, t, *_ in rows]
    counts = Counter((g[0][-1], g[1][-1]) for own in groups for g in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for (i, *_), own in zip(rows, groups):
        links = [(g[0][-1], g[1][-1]) for g in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        expected.append((i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(own),
                         sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                         hashlib.sha256(text.encode()).hexdigest() if own else ""))
    found = [tuple(r) for r in alignment.alignment_report(alignment.align(spark, docs, *files)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(bool(g) for g in groups) > 8 and not groups[9]


def test_every_overlap_is_found(spark, files):
    def side(ends):
        return pd.DataFrame({"row": 0, "start": [0, *ends[:-1]], "place": range(len(ends))})

    ends_a, ends_b = [3, 4, 9, 12], [1, 2, 6, 9, 12]
    expected = {(i, j) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b)
                if ([0] + ends_a)[i] < y and ([0] + ends_b)[j] < x}
    found = list(zip(*(x.tolist() for x in alignment.overlaps(side(ends_a), side(ends_b)))))
    assert len(found) == len(expected) and set(found) == expected


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(alignment.align(spark, docs, *files)).collect() == []
