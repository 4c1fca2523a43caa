"""Near-duplicate texts: a Jaccard join on word n-grams, led by a matrix of tokens and groups.

The tokens of a document are the hashes of its distinct n-grams; its sketch holds the smallest of them.  Partners have a
similarity of at least 0.8, so each of the smallest tokens of their union is common with that chance: needed() gives the
number of sketched tokens that all but some 1 in 10 ** 8 partners share, and for sets that a sketch holds whole, all.

1. Documents of which fewer sketched tokens occur elsewhere can have no partner.  Most end here, on short sketches.
2. The others are partitioned into groups: a document joins the first one with the same minimum under any of a few hash
   orders, if their texts are similar enough.
3. The matrix lists which groups hold which tokens, each group's token union.  A document's overlap with a group's union
   bounds its overlap with every member.  So only groups that it reaches through a key of hash minima, or a rare token where
   a key is crowded, and that hold the needed tokens are opened, and their members' texts compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.components import components
from furrow.llm.words import mix, ngram_hashes, row_chunks, text_bytes, words_of
from furrow.session import stored

#: Sketched tokens of all documents, and of those that may have a partner.
SKETCH, DEEP_SKETCH = 96, 256
#: Hash orders under which similar documents find a first group.
ORDERS = 4
#: Keys through which a document reaches other groups, and the hash minima that each stands for.
KEYS, KEY_MINIMA = 101, 8
#: Groups with the same key, above which their documents meet through rare tokens instead.
CROWD = 8


def token_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct n-gram hashes, ascending; a text of fewer words is one token, an empty one has none."""
    data, offsets = text_bytes(column)
    for a, b in row_chunks(offsets):
        words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)
        grams = ngram_hashes(words.hashes, n)
        for first, last in zip(words.bounds, words.bounds[1:]):
            if last - first >= n:
                yield np.unique(grams[first:last - n + 1])
            else:
                yield ngram_hashes(words.hashes[first:last], int(last - first)) if last > first else grams[:0]


def needed(size: int, sketch: int) -> int:
    """Sketched tokens that a document with so many tokens shares with any partner."""
    if size <= 0.8 * sketch:  # then a partner's sketch holds all its tokens, too
        return -(-4 * size // 5)
    return int(0.8 * sketch - 5.6 * (0.16 * sketch) ** 0.5)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds the token sets of few documents at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, the size of its token set, and the smallest tokens."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sizes, need, low = [], [], []
            for tokens in token_sets(batch.column(1), n):
                sizes.append(len(tokens))
                need.append(needed(len(tokens), SKETCH))
                low.append(tokens[:SKETCH])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(need, pa.int32()), _lists(low)],
                                             ["doc_id", "n_shingles", "need", "low"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, need int, low array<long>")


def _candidates(docs: DataFrame, n: int) -> DataFrame:
    """The documents that can have a partner, each with text, sketch, an identity of its token set, and its minima."""
    tokens = _sketches(docs, n).where("doc_id is not null").select("doc_id", "need", F.explode("low").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    possible = (tokens.join(common, "token").groupBy("doc_id", "need").agg(F.count("*").alias("n"))
                .where("n >= need").select("doc_id").distinct())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, ORDERS + 1, dtype=np.uint64))
        for batch in _small(batches):
            identity, size, need, low, minima = [], [], [], [], []
            for tokens in token_sets(batch.column(1), n):
                size.append(len(tokens))
                identity.append(b"%d %d %d" % (len(tokens), tokens.sum(), mix(tokens).sum()))
                need.append(needed(len(tokens), DEEP_SKETCH))
                low.append(tokens[:DEEP_SKETCH])
                minima.append(np.array([mix(tokens ^ s).min() for s in seeds]) if len(tokens) else tokens)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(identity, pa.binary()).cast(pa.string()),
                                              pa.array(size, pa.int64()), pa.array(need, pa.int32()), _lists(low), _lists(minima)],
                                             ["doc_id", "text", "identity", "size", "need", "low", "minima"])

    return docs.select("doc_id", "text").join(possible, "doc_id").mapInArrow(
        describe, "doc_id long, text string, identity string, size long, need int, low array<long>, minima array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose token sets have at least this similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            keep = []
            for x, y in zip(token_sets(batch.column(2), n), token_sets(batch.column(3), n)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(bool(common) and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
            .select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long"))


def _meeting_keys(texts: DataFrame, n: int) -> DataFrame:
    """doc_id and key, KEYS times: each key stands for the minima of the token set under KEY_MINIMA hash orders.

    Two sets share a minimum with the chance of their similarity, so partners miss each other in all keys about once in
    10 ** 8 cases, while texts that are half alike seldom share any.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = mix(np.arange(1, KEYS * KEY_MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
        place = np.arange(KEYS, dtype=np.uint64)
        for batch in _small(batches):
            found = []
            for tokens in token_sets(batch.column(1), n):
                least = np.full(len(orders), 2**64 - 1, np.uint64)
                for at in range(0, len(tokens), 1024):
                    np.minimum(least, (tokens[at:at + 1024, None] * orders).min(axis=0), out=least)
                key = place
                for minima in least.reshape(KEYS, KEY_MINIMA).T:
                    key = mix(key ^ minima)
                found.append(key)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), KEYS))),
                                              pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "key"])

    return texts.select("doc_id", "text").mapInArrow(keys, "doc_id long, key long")


def _asked(asking: DataFrame, answering: DataFrame, on: str) -> DataFrame:
    """Pairs (doc_id, other): other is a group with a row of the same key or token, and the larger of the two groups."""
    others = answering.select(on, F.col("group").alias("other"), F.col("members").alias("other_members")).distinct()
    return (asking.join(others, on).where(F.struct("members", "group") < F.struct("other_members", "other"))
            .select("doc_id", "other"))


def _rare_tokens(docs: DataFrame, sets: DataFrame, matrix: DataFrame) -> DataFrame:
    """The rarest tokens of each document, one of which it shares with any partner; short marks the first of them.

    For documents whose sketch holds them whole.  Partners share all but a few of their tokens, so their rarest common token
    is among the first of both, in one order of all tokens.  The smaller of two partners shares 8 of 9 tokens, so there it
    is among the short ones.
    """
    groups = matrix.groupBy("token").agg(F.count("*").alias("groups"))
    tokens = docs.join(sets.select("doc_id", "size", "need", F.explode("low").alias("token")), "doc_id").join(groups, "token")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("groups", "token"))
    return (tokens.withColumn("place", place).where("place <= size - need + 1")
            .select("doc_id", "group", "members", "token", F.expr("place <= size div 9 + 1").alias("short")))


def _reached(keys: DataFrame, sets: DataFrame, matrix: DataFrame) -> DataFrame:
    """Pairs (doc_id, other) of a document and another group that may hold a partner; pairs may repeat.

    keys has doc_id, key, size, group and members (documents in the group).  Variants of one text can be half alike without
    any link, and then very many groups have the same key.  Under such a crowded key, documents that their sketches hold
    whole meet through their rarest tokens instead, which stand where a variant differs from the others.  A sketch of part
    of a long document bounds too little for that, so long documents meet all others through every key.
    """
    spread = keys.select("key", "group").distinct().groupBy("key").agg(F.count("*").alias("groups")).where("groups > 1")
    shared = stored(keys.join(spread, "key").withColumn("long", F.col("size") > 0.8 * DEEP_SKETCH))
    crowded = shared.where((F.col("groups") > CROWD) & ~F.col("long"))
    rare = stored(_rare_tokens(crowded.select("doc_id", "group", "members").distinct(), sets, matrix))
    return (_asked(shared.where((F.col("groups") <= CROWD) | F.col("long")), shared, "key")
            .unionByName(_asked(crowded, shared.where("long"), "key"))
            .unionByName(_asked(rare.where("short"), rare, "token"))
            .unionByName(_asked(rare.where("not short"), rare.where("short"), "token")))


def _opened(sets: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """Pairs (a, b) to compare: b in another group, whose token union holds the tokens that a needs.

    sets has doc_id, size, need, low and group.  Only documents whose needed tokens occur in other groups look for one, and
    they reach it through a key or rare token that one of its members has, too.  Of two groups, the one with fewer members asks, so a large
    group of near copies doesn't ask once for each of them.
    """
    rows = sets.select("doc_id", "group", "need", F.explode("low").alias("token"))
    matrix = stored(rows.select("token", "group").distinct())
    spread = matrix.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1").select("token")
    shared = rows.join(spread, "token").groupBy("doc_id", "group", "need").agg(F.count("*").alias("n")).where("n >= need")
    members = sets.groupBy("group").agg(F.count("*").alias("members"))
    keys = stored(_meeting_keys(texts.join(shared.select("doc_id"), "doc_id", "left_semi"), n)
                  .join(sets.select("doc_id", "group", "size"), "doc_id").join(members, "group"))
    reached = stored(_reached(keys, sets, matrix).distinct())
    # A group of one is its own union; for the others, the tokens are counted before any member is looked at.
    large = sets.groupBy(F.col("group").alias("other")).agg(F.count("*").alias("members")).where("members > 1").select("other")
    bound = (reached.join(large, "other").join(rows.select("doc_id", "token", "need"), "doc_id")
             .join(matrix.withColumnRenamed("group", "other"), ["token", "other"])
             .groupBy("doc_id", "other", "need").agg(F.count("*").alias("n")).where("n >= need").select("doc_id", "other"))
    opened = reached.join(large, "other", "left_anti").select("doc_id", "other").unionByName(bound)
    member = sets.select(F.col("doc_id").alias("b"), F.col("group").alias("other"), F.col("low").alias("b_low"), F.col("size").alias("b_size"))
    common = F.size(F.array_intersect("low", "b_low"))
    whole = F.greatest("size", "b_size") <= DEEP_SKETCH  # then the sketches tell the similarity itself
    return (opened.join(sets.select("doc_id", "need", "low", "size"), "doc_id").join(member, "other")
            .where((F.col("size") * 5 >= F.col("b_size") * 4) & (F.col("b_size") * 5 >= F.col("size") * 4) & (common >= F.col("need"))
                   & (~whole | (9 * common >= 4 * (F.col("size") + F.col("b_size")))))
            .select(F.col("doc_id").alias("a"), "b"))


def link_texts(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles (size of its token set) and component_id, the smallest id reachable.

    Words are split at white space and A-Z lower-cased.  A null, empty or blank text has no tokens and links with
    nothing; neither does a row without id.  Rows that share an id count as one document.  percent must be 80 or more.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = stored(_candidates(docs, n))
    copies = stored(found.groupBy("identity").agg(F.min("doc_id").alias("doc_id")))
    sets = stored(found.select("doc_id", "identity", "size", "need", "low", "minima").join(copies, ["doc_id", "identity"])
                  .dropDuplicates(["doc_id"]))
    texts = found.join(copies, ["doc_id", "identity"], "left_semi").select("doc_id", "text")

    keyed = sets.select("doc_id", F.posexplode("minima").alias("order", "minimum"))
    leaders = keyed.groupBy("order", "minimum").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = keyed.join(leaders, ["order", "minimum"]).where("b != doc_id").select(F.col("doc_id").alias("a"), "b").distinct()
    links = stored(_similar(near, texts, n, percent))
    groups = components(links)
    grouped = stored(sets.join(groups, sets["doc_id"] == groups["node"], "left")
                     .select("doc_id", "size", "need", "low", F.coalesce("component_id", "doc_id").alias("group")))
    more = stored(_similar(_opened(grouped, texts, n), texts, n, percent))

    same = found.join(copies.withColumnRenamed("doc_id", "b"), "identity").select(F.col("doc_id").alias("a"), "b")
    groups = components(links.unionByName(more).unionByName(same))
    return (_sketches(docs, n).select("doc_id", "n_shingles").join(groups, F.col("doc_id") == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs without near duplicates: of each linked group the document with the smallest id stays.

    Rows without id all stay, repeated rows once.
    """
    dropped = (link_texts(docs, n, percent, id_col, text_col).where("component_id != doc_id")
               .select(F.col("doc_id").alias("_dropped")).distinct())
    return (docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
            .withColumn("_text", F.xxhash64(text_col)).dropDuplicates([id_col, "_text"]).drop("_text"))
