"""Ranked lexical search: the documents that match each query best, by the words they share.

The query's terms are worked off from the rarest to the most frequent.  Every document that holds one gets an accumulator
with its partial score.  Once all remaining terms together could not lift a new document to the k-th best partial score,
no further accumulators are created, so the long postings of common words never become candidates.  The documents found
until then are scored exactly on the remaining terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.keys import small
from furrow.llm.words import row_chunks, text_bytes, words_of
from furrow.session import stored

#: Bytes that end a term: ASCII characters other than letters and digits.
BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of text split together.
CHUNK_BYTES = 1 << 20
#: Terms of each query worked off in the first step; each later step takes as many as all before it.
FIRST_TERMS = 4
#: Documents found and query terms that are sent to every task, at most.
SENT_ROWS = 500_000


def _occurrences(rows: DataFrame) -> DataFrame:
    """id, place, term (a hash), tf, and n, the terms of the whole text with repeats, for rows (id, place, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for a, b in row_chunks(offsets, CHUNK_BYTES):
                words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True, separator=BREAK)
                size = np.diff(words.bounds)
                row = np.repeat(np.arange(b - a), size)
                order = np.lexsort((words.hashes, row))
                row, terms = row[order], words.hashes[order]
                new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1]))[:len(terms)])
                own = pa.array(a + row[new])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(terms[new].view(np.int64)),
                     pa.array(np.diff(np.append(new, len(terms)))), pa.array(size[row[new]])], ["id", "place", "term", "tf", "n"])

    return rows.select("id", "place", "text").mapInArrow(count, "id long, place long, term long, tf long, n long")


def _totals(docs: DataFrame) -> tuple[int, int]:
    """How many texts have a term, and the terms of all texts with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            texts = terms = 0
            for a, b in row_chunks(offsets, CHUNK_BYTES):
                own = offsets[a:b + 1] - offsets[a]
                inside = ~BREAK[data[offsets[a]:offsets[b]]]
                starts = inside & ~np.append(False, inside)[:-1]
                first = own[:-1][np.diff(own) > 0]
                starts[first] = inside[first]
                size = np.diff(np.searchsorted(np.flatnonzero(starts), own))
                texts, terms = texts + np.count_nonzero(size), terms + int(size.sum())
            yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([terms])], ["texts", "terms"])

    found = docs.mapInArrow(count, "texts long, terms long").agg(F.sum("texts"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """For each query its k best documents with a score above 0: query id, rank (from 1), document id, score.

    A term is a run of letters, digits and characters beyond ASCII, A-Z in lower case.  Rare terms weigh more, repeats in
    a document count ever less, and long documents are marked down a little; a term that a query repeats counts each
    time.  Scores are integers, so equal scores are exact ties, which go to the smaller document id.  Texts that are null
    or without terms are never found and find nothing.  Repeated documents are each ranked; queries that share an id count as one query.
    """
    def numbered(rows: DataFrame, own_id: str, text: str) -> DataFrame:  # places keep rows with the same id apart
        return rows.select(F.col(own_id).cast("long").alias("id"), F.monotonically_increasing_id().alias("place"),
                           F.col(text).cast("string").alias("text"))

    wanted = stored(_occurrences(numbered(queries, query_col, query_text_col).where("id is not null"))
                    .groupBy(F.col("id").alias("query"), "term").agg(F.sum("tf").alias("times")))
    rows = numbered(docs, id_col, text_col)
    texts, terms = _totals(rows.select("text"))
    length_share = F.expr(f"12 * (75 + (25 * n * {texts}L) div {max(terms, 1)}L)")
    postings = stored(_occurrences(rows).join(small(wanted.select("term").distinct(), SENT_ROWS), "term")
                      .withColumn("mark", length_share)
                      .select("term", "id", "place", F.expr("(1000000000 * tf) div (1000 * tf + mark)").alias("part")))

    # What each term of a query can add to a document at most, from the rarest term on, and what it can from there to the end.
    found = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("top"))
    weight = F.floor(1000 * F.log((2.0 * texts + 2) / (2 * F.col("df") + 1)))
    rarest = Window.partitionBy("query").orderBy("df", "term")
    plan = stored(wanted.join(found, "term").withColumn("weight", weight * F.col("times"))
                  .withColumn("turn", F.row_number().over(rarest))
                  .withColumn("rest", F.sum(F.col("weight") * F.col("top")).over(rarest.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
                  .select("query", "term", "weight", "turn", "rest"))
    most = plan.agg(F.max("turn")).first()[0] or 0

    def gains(turns: DataFrame) -> DataFrame:
        return postings.join(small(turns.select("query", "term", "weight"), SENT_ROWS), "term") \
            .select("query", "id", "place", (F.col("weight") * F.col("part")).alias("score"))

    def best(scores: DataFrame) -> DataFrame:
        return (scores.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "place")))
                .where(F.col("rank") <= k))

    done, step, scores, open_turns = 0, FIRST_TERMS, None, plan
    left = plan.where("false")  # terms that only the documents found so far are scored on
    while done < most:
        now = gains(open_turns.where(F.col("turn") <= done + step))
        scores = stored((now if scores is None else scores.unionByName(now)).groupBy("query", "id", "place").agg(F.sum("score").alias("score")))
        done, step = done + step, done + step
        kth = best(scores).where(F.col("rank") == k).select("query", F.col("score").alias("kth"))
        rest = stored(open_turns.where(F.col("turn") > done).join(small(kth, SENT_ROWS), "query", "left"))
        reach = rest.groupBy("query").agg(F.max("rest").alias("reach"), F.first("kth").alias("kth"))
        closed = reach.where("reach < kth").select("query")
        left = left.unionByName(rest.join(closed, "query", "left_semi").select(*plan.columns))
        open_turns = stored(rest.join(closed, "query", "left_anti").select(*plan.columns))
        if open_turns.isEmpty():
            break
    if scores is None:
        return docs.sparkSession.createDataFrame([], f"{query_col} long, rank int, {id_col} long, score long")

    # A document that the remaining terms can't lift to the k-th place is out; the others are scored to the end.
    kth = best(scores).where(F.col("rank") == k).select("query", F.col("score").alias("kth"))
    reach = left.groupBy("query").agg(F.max("rest").alias("reach"))
    alive = stored(scores.join(small(kth, SENT_ROWS), "query", "left").join(small(reach, SENT_ROWS), "query", "left")
                   .where("kth is null or score + coalesce(reach, 0) >= kth").select("query", "id", "place", "score"))
    held = postings.join(small(alive.select("place").distinct(), SENT_ROWS), "place", "left_semi")
    late = (alive.select("query", "place").join(held, "place").join(small(left.select("query", "term", "weight"), SENT_ROWS), ["query", "term"])
            .select("query", "id", "place", (F.col("weight") * F.col("part")).alias("score")))
    total = (alive.unionByName(late).groupBy("query", "id", "place").agg(F.sum("score").alias("score")).where("score > 0"))
    last = Window.partitionBy("query").orderBy(F.desc("score"), "id", "place")
    return (total.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_col), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score"))
