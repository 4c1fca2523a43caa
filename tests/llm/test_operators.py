"""Every text-corpus operator on small rows, against plain restatements of what it promises.

All texts, keys and pages here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm import (html_text, language, mixing, neighbours, packing, repeats, secrets, text_links, token_counts,
                        vector_links)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, low string, key string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, a long text, odd rows; columns named like inner ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(3000)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    base, passage = prose(300), prose(40)
    texts = [" ".join(base)] * 3
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(1, 9)):
            near[rng.randrange(300)] = "changed"
        texts.append("\n".join(near))
    texts += [" ".join(prose(rng.randint(13, 90)) + passage + prose(20)) for _ in range(12)]
    texts += ["a b a b " * 40, "x " * 30, "one two", "One TWO", "", "  \n", None, " ".join(prose(9000)), "é ' don't　\U0001F600"]
    out = [(i, t, None, f"s{i % 3}" if i % 7 else None, "l", "k") for i, t in enumerate(texts)]
    return out + [out[0], (None, "no id here at all", None, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_text_links_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            w = WORDS.findall((text or "").lower())
            sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    found = [r for r in text_links.link_texts(docs).collect() if r.doc_id is not None]
    assert len(found) == len(rows) - 1
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id]) for r in found)
    kept = [r.doc_id for r in text_links.one_of_each(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(expected.values())) and None in kept


def test_repeats_match_all_windows(docs, rows):
    words = [(i, WORDS.findall(t or "")) for i, t, *_ in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - 12):
            if i is not None:
                first[tuple(w[k:k + 13])] = min(i, first.get(tuple(w[k:k + 13]), i))
    expected = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - 12) if i is not None and first[tuple(w[k:k + 13])] < i for j in range(13)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in repeats.cut_repeats(docs).collect())


def test_tokens_and_packing(spark, docs, rows, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    counts = token_counts.count_tokens(spark, docs, vocabulary).collect()
    assert all(r.n_tokens == len(ids[r.doc_id]) and r.over_limit == (r.n_tokens > 1024) for r in counts)
    pieces = packing.pieces_of(spark, docs, vocabulary, capacity=256).persist()
    packed = packing.pack(spark, pieces, capacity=256).collect()
    assert len(packed) == pieces.count()
    sequences = {}
    for r in packed:
        own = (ids[r.doc_id] + [0])[r.start:r.start + r.length]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in packed) / 256 + 1


def test_secrets_need_their_complement(spark):
    key, other = "AKIA" + "Q7" * 8, "Zx9+" * 10
    texts = {1: f"id {key} and {other} at https://db.example.com/x", 2: f"only {other} and https://db.example.com",
             3: "password = short1 Token: abcdefgh12, " + "0af3" * 8, 4: None, 5: "é" * 5 + f" {key}", 6: key + " " * 900 + other}
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(
        spark.createDataFrame([*texts.items(), (5, texts[5])], "doc_id long, text string")).collect()}
    assert [k for k, _, _ in found[1]] == ["access", "opaque", "endpoint"] and found[2] == [] and found[4] == []
    assert found[3] == [("assign", 18, 35), ("hex", 37, 69)] and found[5] == [("access", 6, 26)]
    assert [k for k, _, _ in found[6]] == ["access"]
    masked = secrets.mask_secrets(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in masked}[1] == "id [SECRET] and [SECRET] at [SECRET]"


def test_mixing_reaches_its_weights(spark):
    docs = spark.createDataFrame([(i, "t", "big" if i % 10 else None) for i in range(20000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10000) < 600 for n in sizes.values()) and len(sizes) == 2
    copies = mixed.where("source is null").groupBy("doc_id").count().groupBy("count").count().collect()
    shares = {r["count"]: r[1] / 2000 for r in copies}
    assert abs(shares[5] - 0.1755) < 0.04  # the Poisson distribution of mean 5
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_language_of_held_out_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("score", F.lit("own"))
    model = language.train(docs.where("doc_id % 2 = 0"))
    held = language.predict(docs.where("doc_id % 2 = 1"), model)
    assert held.where("lang = lang_pred").count() > 0.97 * held.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert [(r.lang_pred, r.score, r.known) for r in language.predict(odd, model).collect()] == [("und", 0.0, False)] * 3
    strange = language.predict(spark.createDataFrame([("qxzq wqxk zzqx " * 40,)], "text string"), model).first()
    assert strange.lang_pred in model.families["germanic"] + model.families["romance"] and not strange.known
    assert language.predict(odd, language.train(docs.where("false"))).count() == 3


@pytest.mark.parametrize("languages", [2, 5, 12])
def test_known_languages_stay_whatever_their_number(spark, languages):
    rng = random.Random(languages)

    def text(words, n=60):
        return " ".join(rng.choice(words) for _ in range(n))

    words = {f"x{k}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(60)]
             for k in range(languages + 1)}
    unlearned = words.pop(f"x{languages}")
    rows = [(text(own, 60 if i else 2), lang) for lang, own in words.items() for i in range(20)]
    rows += [(text(unlearned), None) for _ in range(20)] + [("".join(rng.choices("qwertzuiopasdfgh ", k=400)), None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(20 * languages))


def test_copies_do_not_push_a_language_out(spark):
    copies = spark.range(20000).select(F.lit("the same text again and again").alias("text"), F.lit("en").alias("lang"))
    others = [(f"{word} text number {i}", "en") for i, word in enumerate("one two three four five six".split())]
    others += [(f"{word} andere Nummer {i}", "de") for i, word in enumerate("eins zwei drei vier".split())]
    model = language.train(copies.union(spark.createDataFrame(others, "text string, lang string")), sample=50)
    assert model.families == {"germanic": ["de", "en"]}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((400, 16))
    x[300:] = x[rng.integers(0, 100, 100)] + rng.normal(0, 0.1, (100, 16))
    x[350:360] = x[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = components(range(400), np.argwhere(linked).tolist())
    found = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    assert all((found[i].n_links, found[i].component_id) == (linked[i].sum(), expected[i]) for i in range(400))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    hits = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect():
        hits.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    right = 0
    for i in range(0, 400, 20):
        far = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        right += len(set(hits[i].values()) & set(np.lexsort((np.arange(400), far))[:10].tolist()))
    assert right >= 0.9 * 10 * len(hits)


def test_vector_blocks_are_compared_without_moving_pairs(spark, monkeypatch):
    """Many small blocks and cells give the links of all pairs, and no pair of blocks is written to a shuffle."""
    random = np.random.default_rng(4)
    x = random.normal(size=(30, 8))[np.arange(600) % 30] + 0.25 * random.normal(size=(600, 8))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = components(range(600), np.argwhere(linked).tolist())
    plans, links = [], vector_links._links

    def watched(pairs, cosine):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return links(pairs, cosine)

    monkeypatch.setattr(vector_links, "_links", watched)
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 60)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table).collect()}
    assert found == {i: (linked[i].sum(), expected[i]) for i in range(600)}
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='cookie-notice'>OK?</div>"
            "<article><h1>A &amp; B</h1><p>one <b>t</b>wo\n three<p>%d<script>if (a<b) x('</p>')</script>"
            "<div class='comments'><p>me too</div></article><footer>&copy;</footer></body></html>")
    plain = "<html><body><div>Same on all</div><div>Own %d</div></body></html>"
    rows = [(i, "http://a.example/x", page % i, "h") for i in range(5)] + [(10 + i, "http://b.example", plain % i, "h") for i in range(6)]
    rows += [(20, None, None, None), (21, "odd", "<p>cut <i>off <", "h")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert all(found[i].text == f"A & B one two three {i}" for i in range(5))
    assert all(found[10 + i].text == f"Own {i}" for i in range(6))
    assert (found[20].text, found[20].n_chars) == ("", 0) and found[21].text.startswith("cut off")


@pytest.mark.parametrize("script", ["for(i=0;i<n;i++){}", "<!-- if (a) b()", "x = '<p title=\"'", "a</scripts>"])
def test_text_behind_a_script_stays(script):
    page = f"<head><script>{script}</SCRIPT ></head><article><p>one</p><script>{script}</script><p>two</p></article>"
    assert html_text.main_text(page) == "one two"


def test_templates_reach_into_articles_but_spare_copies(spark):
    notice = "<article><p>Own %d</p><div class='hint'>Read our letter</div></article>"
    copy = "<div>Site</div><div><p>The same article</p><p>on most pages</p></div>"
    other = "<div>Site</div><div><p>Another article %d</p></div>"
    rows = [(i, "http://a.example", notice % i if i < 6 else f"<article><p>Own {i}</p></article>") for i in range(8)]
    rows += [(10 + i, "http://b.example", copy if i < 8 else other % i) for i in range(13)]
    found = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Own {i}" for i in range(8))
    assert all(found[10 + i] == ("The same article on most pages" if i < 8 else f"Another article {i}") for i in range(13))


@pytest.mark.parametrize("page, text", [
    ("<div class='content with-sidebar'><article>a</article></div>", "a"),
    ("<div class='sidebar'><article>a<div class='comment-list'>b</div></article></div><p>c</p>", "a"),
    ("<div class='sidebar'><article>b</article></div><main>a</main>", "a"),
    ("<div class='article-header'><h1>a</h1></div><section id='related-work'>b</section>", "a b"),
    ("<article><div class='header'><h1>a</h1></div>b</article><div class='comments'><article>c</article></div>", "a b"),
    ("<div class='site-footer'>b</div><div id='main-nav'>c</div><div class='Related-Posts'>d</div><p>a</p>", "a"),
])
def test_names_of_asides(page, text):
    assert html_text.main_text(page) == text


def test_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert text_links.link_texts(docs).count() == repeats.cut_repeats(docs).count() == 0
    assert secrets.secret_report(docs).count() == token_counts.count_tokens(spark, docs, vocabulary).count() == 0
    assert packing.pack(spark, packing.pieces_of(spark, docs, vocabulary)).count() == 0
    assert vector_links.link_vectors(vectors).count() == neighbours.nearest(vectors, vectors).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_text_links_among_many_variants_of_one_text(spark):
    """Variants a little below and above the limit: none of the links may get lost between groups."""
    rng = random.Random(8)
    base = [f"word{i}" for i in range(150)]
    rows = []
    for i in range(240):
        words = list(base)
        for k in range(rng.choice([2, 4, 6, 9, 14])):
            words[rng.randrange(150)] = f"new{rng.randrange(40)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(146)} for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    found = {r.doc_id: r.component_id for r in text_links.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected and 20 < len(set(expected.values())) < 235


def test_variants_that_are_half_alike_do_not_all_meet(spark, monkeypatch):
    """300 variants of one text, some six tenths alike, and for every tenth of them a partner that differs in its last word."""
    rng = random.Random(9)
    rows = []
    for i in range(300):
        words = [f"word{k}" for k in range(150)]
        for k in rng.sample(range(6, 140, 6), 4):
            words[k] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join([*words[:-1], "other"])))
    pairs, reached = [], text_links._reached
    monkeypatch.setattr(text_links, "_reached", lambda *tables: pairs.append(reached(*tables)) or pairs[0])
    found = text_links.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert pairs[0].distinct().count() < 40 * len(rows)


def test_rows_without_id_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "a") for i in range(2000)] + [(i, "b", "b") for i in range(2000)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).where("doc_id is null")
    assert 1800 < mixed.count() < 2200 and mixed.distinct().count() > 1100


def test_pipeline_runs_from_documents_to_sequences(spark, tmp_path):
    rng = random.Random(6)
    languages = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(80)]
                 for lang, letters in (("en", "abcdefghijk"), ("fr", "lmnopqrstuv"))}
    rows = []
    for i in range(120):
        lang = "en" if i % 2 else "fr"
        rows.append((i, " ".join(rng.choice(languages[lang]) for _ in range(60)), lang, f"s{i % 3}", "own"))
    rows += [(200 + i, rows[0][1], "fr", "s1", None) for i in range(30)] + [(300, None, None, None, None), (301, "123 456", None, "s1", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(range(120)) and len({r.doc_id for r in packed}) > 60
    assert all(r.offset + r.length <= 2048 for r in packed)
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_language_stage_passes_each_text_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some words", None, "web")], "doc_id long, text string, lang string, source string")
    seen = []
    monkeypatch.setattr(corpus_pipeline.language, "train", lambda rows: None)
    monkeypatch.setattr(corpus_pipeline.language, "predict", lambda rows, model: seen.append(rows) or rows.selectExpr(
        "*", "'en' as lang_pred", "true as known"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert seen[0].schema.simpleString().count("text:") == 1
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "some words", "en", "web")]
