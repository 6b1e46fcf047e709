"""Benchmark items that leaked into texts: BM25 retrieval, then a check of word overlap.

The items form an inverted index whose postings lie in blocks with a largest impact each.
Every passage of every text is a query, and block-max WAND returns all items that score at
least ``MIN_SCORE`` of what an item scores against itself. An item longer than a passage is indexed
in overlapping parts, each of which fits into a passage, and is found by any of them. Terms are pairs of neighbouring
words: single words are shared by all texts of a language. Most passages are settled before
the search: the sum of the largest impacts of their distinct terms, the same bound WAND starts
from, is computed for all passages of a batch at once. Retrieved items count as leaked if the
text holds enough of both their question and their answer, in runs of five words. An item with
fewer words must stand in the text as a whole; a single word is found only if it is all of the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, read_documents, text_or_empty
from feedlens.llm.word_hashes import hash_words, in_groups, shingles
from feedlens.sources.tables import read_table

TERM_WORDS = 2
RUN_WORDS = 5
# Passages of PASSAGE terms start every STEP terms.
PASSAGE, STEP = 96, 48
# Parts of longer items: any PART terms in a row lie within one passage.
PART = PASSAGE - STEP
MIN_SCORE = 0.5
MIN_OVERLAP = 0.5
K1, B = 1.2, 0.75
BLOCK = 64
# Items in one index, which every task gets; more items are searched with several indexes.
INDEX_ITEMS = 20_000


def parts_of(counts: np.ndarray) -> list[tuple[int, int, int]]:
    """(item, start, end) of the parts to index, for items with ``counts`` terms end to end."""
    out = []
    for item, (count, end) in enumerate(zip(counts.tolist(), np.cumsum(counts).tolist())):
        if count <= PASSAGE:
            out.append((item, end - count, end))
        else:
            out += [(item, at, at + PART) for at in [*range(end - count, end - PART, PART // 2), end - PART]]
    return out


LEAKS = "array<struct<item_id:long,score:double,question:double,answer:double>>"


class ItemIndex:
    """An inverted index of benchmark items with impacts as shares of an item's own score."""

    def __init__(self, ids: Sequence[int], texts: Sequence[str]):
        words, counts = hash_words([t.lower() for t in texts])
        self.ids = list(ids)
        self.runs = np.minimum(counts, RUN_WORDS).tolist()
        self.shingles = np.split(*self.cut(shingles(words, counts, RUN_WORDS)))
        for item in np.flatnonzero(counts < RUN_WORDS).tolist():
            end = int(counts[:item + 1].sum())
            own = words[end - counts[item]:end]
            self.shingles[item] = shingles(own, counts[item:item + 1], max(1, len(own)))[0]
        words, counts = shingles(words, counts, TERM_WORDS)
        parts = parts_of(counts)
        self.owners = [item for item, _, _ in parts]
        words = np.concatenate([words[:0], *[words[start:end] for _, start, end in parts]])
        counts = np.array([end - start for _, start, end in parts], np.int64)
        owner = np.repeat(np.arange(len(counts)), counts)
        pairs = pd.DataFrame({"word": words, "item": owner}).value_counts(sort=False).reset_index(name="times")
        pairs = pairs.sort_values(["word", "item"])
        spread = pairs.groupby("word").item.transform("size").to_numpy()
        rarity = np.log(1 + (len(counts) - spread + 0.5) / (spread + 0.5))
        length = counts[pairs["item"]] / max(counts.mean(), 1) if len(counts) else 1.0
        impact = rarity * pairs.times * (K1 + 1) / (pairs.times + K1 * (1 - B + B * length))
        pairs["impact"] = impact / impact.groupby(pairs["item"]).transform("sum")
        self.words, starts = np.unique(pairs.word.to_numpy(np.uint64), return_index=True)
        ends = np.append(starts[1:], len(pairs))
        items, impacts = pairs["item"].to_numpy(), pairs.impact.to_numpy()
        self.postings = [(items[a:b].tolist(), impacts[a:b].tolist(),
                          [float(impacts[i:min(i + BLOCK, b)].max()) for i in range(a, b, BLOCK)])
                         for a, b in zip(starts, ends)]
        self.largest = np.array([max(blocks) for _, _, blocks in self.postings] + [0.0])

    @staticmethod
    def cut(found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return found[0], np.cumsum(found[1])[:-1]

    def terms(self, words: np.ndarray) -> np.ndarray:
        """The number of each term in the index; one past the last for any other term."""
        at = np.searchsorted(self.words, words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        return np.where(known, at, len(self.words))

    def search(self, terms: Sequence[int]) -> Iterator[tuple[int, float]]:
        """Block-max WAND: all (indexed part, score) with a score of ``MIN_SCORE`` or more."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for n, (_, _, term) in enumerate(cursors):
                bound += self.largest[term]
                if bound >= MIN_SCORE:
                    pivot = n
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[:pivot + 1]
            for cursor in ahead:
                self.advance(cursor, item)
            tight, following = 0.0, []
            for found, at, term in ahead:
                if found is not None:
                    items, _, largest = self.postings[term]
                    tight += largest[at // BLOCK]
                    end = (at // BLOCK + 1) * BLOCK
                    following.append(items[end] if end < len(items) else self.past)
            if tight >= MIN_SCORE:
                score = sum(self.postings[term][1][at] for found, at, term in ahead if found == item)
                if score >= MIN_SCORE:
                    yield item, score
                target = item + 1
            else:  # no item before the next block, or before the next cursor, can reach the score
                later = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else self.past
                target = max(item + 1, min([later, *following]))
            for cursor in ahead:
                if cursor[0] is not None:
                    self.advance(cursor, target)
            cursors = [x for x in cursors if x[0] is not None]

    @property
    def past(self) -> int:
        return len(self.owners)

    def advance(self, cursor: list, item: int) -> None:
        """Move to the first posting at or after ``item``; the place is None behind the last."""
        items, at = self.postings[cursor[2]][0], cursor[1]
        while at < len(items) and items[at] < item:
            at += 1
        cursor[0], cursor[1] = (items[at] if at < len(items) else None), at

    def passages(self, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(text number, distinct terms) of each passage that may reach ``MIN_SCORE``."""
        known = np.flatnonzero(terms < len(self.words))
        if not len(known):
            return
        order = known[np.argsort(terms[known], kind="stable")]
        before = np.where(np.diff(terms[order], prepend=-1) == 0, np.concatenate([[-1], order[:-1]]), -1)
        change = np.zeros(len(terms) + 1)
        first = np.maximum(before + 1, order - PASSAGE + 1).clip(0)  # starts whose passage gains the word here
        np.add.at(change, first, self.largest[terms[order]])
        np.add.at(change, order + 1, -self.largest[terms[order]])
        bound = np.cumsum(change)
        ends = np.cumsum(counts)
        steps = np.maximum(1, -(-(counts - PASSAGE) // STEP) + 1) * (counts > 0)
        owner = np.repeat(np.arange(len(counts)), steps)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
        starts = (ends - counts)[owner] + within * STEP
        for n in np.flatnonzero(bound[starts] >= MIN_SCORE - 1e-9):
            text, start = owner[n], starts[n]
            found = np.unique(terms[start:min(start + PASSAGE, ends[text])])
            yield int(text), found[found < len(self.words)]

    def leaks(self, texts: Sequence[str]) -> list[list[dict]]:
        """The leaked items of each text, by item."""
        texts = [t.lower() for t in texts]
        words, counts = shingles(*hash_words(texts), TERM_WORDS)
        scores: list[dict[int, float]] = [{} for _ in texts]
        for text, terms in self.passages(self.terms(words), counts):
            for part, score in self.search(terms.tolist()):
                item = self.owners[part]
                scores[text][item] = max(score, scores[text].get(item, 0.0))
        out = []
        hits = [n for n, found in enumerate(scores) if found]
        hit_words = hash_words([texts[n] for n in hits]) if hits else None
        own = {run: dict(zip(hits, np.split(*self.cut(shingles(*hit_words, run)))))
               for run in {self.runs[item] for n in hits for item in scores[n]}}
        for n, found in enumerate(scores):
            rows = []
            for item, score in sorted(found.items()):
                held = np.isin(self.shingles[item], own[self.runs[item]][n])
                middle = (len(held) + 1) // 2
                question, answer = held[:middle].mean(), held[middle:].mean() if middle < len(held) else held.mean()
                if min(question, answer) >= MIN_OVERLAP:
                    rows.append({"item_id": self.ids[item], "score": score, "question": float(question),
                                 "answer": float(answer)})
            out.append(rows)
        return out


def indexes(items: DataFrame, key: str = "item_id", text: str = "text") -> list[ItemIndex]:
    """Indexes of all benchmark items that have a key and words, ``INDEX_ITEMS`` in each."""
    rows = items.where(F.col(key).isNotNull() & (F.trim(text_or_empty(text)) != "")).select(
        F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    parts = -(-rows.count() // INDEX_ITEMS)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))))
    loaded = (dealt.where(F.col("part") == part).orderBy("id", "text").collect() for part in range(parts))
    return [ItemIndex([r.id for r in part], [r.text for r in part]) for part in loaded if part]


def leaked(text: Column, index: ItemIndex, spark: SparkSession) -> Column:
    """The items of one index that a text column holds; a null or empty text holds none."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(LEAKS)
    def find(column: pd.Series) -> pd.Series:
        texts = column.tolist()
        return pd.Series([rows for part in in_groups(texts) for rows in shared.value.leaks(texts[part])],
                         index=column.index, dtype=object)

    return find(F.coalesce(text.cast("string"), F.lit("")))


def mark_leaks(docs: DataFrame, items: DataFrame, text: str = "text", into: str = "leaks") -> DataFrame:
    """``docs`` with the array ``into`` of (item_id, score, question, answer), in place of any
    column of that name. ``question`` and ``answer`` are the shares of the item's first and
    last half that the text holds; ``score`` is that of the best passage, for a long item against
    one part of it. Every row is kept; without items all arrays are empty."""
    bound_batches(docs.sparkSession)
    found = [leaked(F.col(text), index, docs.sparkSession) for index in indexes(items)]
    return docs.withColumn(into, F.concat(F.array().cast(LEAKS), *found))


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return (mark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
            .select("doc_id", F.inline("leaks")))
