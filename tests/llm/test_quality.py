"""The quality classifier on texts made up for the tests: prose against word lists, glued signs and repetition."""

import random

from furrow.llm import quality

SCHEMA = "doc_id long, text string, quality long, score string"


def texts(rng, n, first=0):
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    common = ["the", "of", "and", "to", "in"]
    out = []
    for i in range(first, first + n):
        own = [rng.choice(common) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(20, 200))]
        kind = rng.randrange(6)
        text = " ".join(own) + "."
        if kind == 0:
            text = " | ".join(own)
        elif kind == 1:
            text = " ".join(w + "$$$" for w in own)
        elif kind == 2:
            text = " ".join([own[0]] * 60)
        out.append((i, text, int(kind > 2), "x"))
    return out


def train(docs):
    return quality.train(docs, docs)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    model = train(spark.createDataFrame(texts(rng, 900), SCHEMA).repartition(4))
    rows = texts(rng, 300, 1000)
    found = {r.doc_id: r for r in quality.score(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum(found[i].predicted == label for i, _, label, _ in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())


def test_odd_rows(spark):
    rng = random.Random(3)
    rows = texts(rng, 60)
    odd = [(None, None, 1, None), (1, "", 0, None), (1, "  \n", None, None), (2, "x " * 300_000, None, "s"), (2, "x " * 300_000, 7, "s")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = train(docs)
    found = quality.score(docs, model).collect()
    assert len(found) == len(rows + odd)
    blank = {r.score for r in found if not (r.text or "").strip()}
    assert len(blank) == 1 and 0 < blank.pop() < 1
    assert quality.score(docs.limit(0), model).collect() == []
    assert {r.score for r in quality.score(docs, train(docs.limit(0))).collect()} == {0.5}


def test_copies_do_not_change_the_model(spark):
    rows = texts(random.Random(4), 80)
    once, often = (train(spark.createDataFrame(r, SCHEMA)) for r in (rows, rows + [(1000 + i, *rows[0][1:]) for i in range(500)]))
    assert (once[0] == often[0]).all() and once[1] == often[1]
