"""Ranked search, against scoring every document for every query.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from furrow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, term long, place string"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def plain(docs, queries, k):
    found = [(i, Counter(terms_of(t))) for i, t, *_ in docs]
    n, total = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in found:
            mark = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * mark))
                        for t in terms_of(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_search_matches_scoring_everything(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]

    def prose(n):
        return " ".join(words[min(int(rng.paretovariate(0.6)) - 1, 399)] for _ in range(n))

    docs = [(i, prose(rng.randint(1, 60)), 1, "x") for i in range(700)]
    passage = "Überall rare-words, W7 w7 stand HERE together"
    docs += [(1000 + i, passage + " " + prose(i % 5), 1, None) for i in range(30)]
    docs += [(2000, None, None, None), (2001, "", 1, "x"), (2002, "... --- !", 1, "x"), (2003, prose(20000), 1, "x"), (3, "w1", 1, "x")]
    queries = [(i, prose(rng.randint(1, 25))) for i in range(40)]
    queries += [(90, passage), (91, "w0"), (92, "nowhere"), (93, ""), (94, None), (95, "w0 w1 w0 rare überall Überall")]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k in (20, 3):
        found = [tuple(r) for r in search.search(frame, asked, k).collect()]
        assert sorted(found) == sorted(plain(docs, queries, k))


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b", 1, "")], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), queries).collect() == []
    assert search.search(docs, queries.limit(0)).collect() == []
