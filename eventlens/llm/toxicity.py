"""Toxicity by the nearest labelled examples, with those examples as evidence.

Texts are compared by the cosine of their TF-IDF vectors over every word of the examples. The more a
word tells toxic examples from others, the more it weighs; none is left out, so that a rare one still
leads to the examples that have it. Telling word beginnings also catch inflected and compound forms.
An index of the examples keeps the largest weight of each frequent term in each block, so that a
search skips every block that cannot hold one of the nearest, and still finds exactly those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import flat_text
from eventlens.llm.stored import stored
from eventlens.session import checkpointed, ship_package

#: Labelled examples of each kind that the index holds at most.
EXAMPLES = 4000
#: Word beginnings that the vectors have at most, besides all words.
BEGINNINGS = 2000
NEIGHBOURS = 15
_BLOCK = 64
#: Terms whose weights are kept for all examples, zeros included.
_FREQUENT = 256
#: Texts that are compared with the examples at once.
_TEXTS = 64
_LENGTHS = (4, 5, 6, 7, 8, 10)
#: Least log-likelihood ratio of a beginning and the label, so that chance finds among millions stay out.
_LEAST_LINK = 25.0
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all words and then of their beginnings, the text each stands in, and the number of words."""
    start, end, text = flat_text.words(data, bounds, _NO_LETTER)
    hashed = flat_text.range_hasher(flat_text.lower_ascii(data))
    found, owner = [hashed(start, end)], [text]
    for length in _LENGTHS:
        long = end - start > length
        found.append(hashed(start[long], start[long] + length) + np.uint64(length))
        owner.append(text[long])
    return np.concatenate(found), np.concatenate(owner), len(start)


class Vocabulary:
    """Term numbers by hash, with a small table that sorts out most other terms at once."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes.view(np.uint64))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes & np.uint64(len(self.maybe) - 1)] = True

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term number and count of each known term, sorted by text and term."""
        found, text, _ = _terms(data, bounds)
        likely = self.maybe[found & np.uint64(len(self.maybe) - 1)]
        found, text = found[likely], text[likely]
        at = np.minimum(np.searchsorted(self.hashes, found), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == found if len(self.hashes) else np.zeros(len(found), bool)
        pair, count = np.unique(text[known] * max(1, len(self.hashes)) + at[known], return_counts=True)
        return *np.divmod(pair, max(1, len(self.hashes))), count


class Nearest(NamedTuple):
    """Numbers of the nearest examples and their cosines, the nearest first."""

    examples: np.ndarray
    cosines: np.ndarray


def _ranges(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` on, ``size`` of them, one range after the other."""
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


class BlockMaxIndex:
    """Examples by term; for frequent terms also in blocks, with the largest weight of each term."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, examples: int) -> None:
        self.blocks = -(-max(1, examples) // _BLOCK)
        times = np.bincount(term, minlength=terms)
        frequent = np.argsort(-times, kind="stable")[:_FREQUENT]
        self.column = np.full(terms, -1)
        self.column[frequent] = np.arange(len(frequent))
        column = self.column[term]
        often = column >= 0
        self.weights = np.zeros((self.blocks, len(frequent), _BLOCK))
        self.weights[example[often] // _BLOCK, column[often], example[often] % _BLOCK] = weight[often]
        self.most = self.weights.max(axis=2).T
        order = np.flatnonzero(~often)
        order = order[np.lexsort((example[order], term[order]))]
        self.example, self.weight = example[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))

    def nearest_of(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int, k: int) -> list[Nearest]:
        """For each of ``texts`` the ``k`` examples with the largest cosine above 0; of equal ones those with the smallest number."""
        column = self.column[term]
        often = column >= 0
        query = np.zeros((texts, self.weights.shape[1]))
        query[text[often], column[often]] = weight[often]
        text, term, weight = text[~often], term[~often], weight[~often]
        size = self.first[term + 1] - self.first[term]
        at = _ranges(self.first[term], size)
        places = self.blocks * _BLOCK
        # Rare terms have few examples and are added up for all; frequent ones only where they can matter.
        cosines = np.bincount(np.repeat(text * places, size) + self.example[at], np.repeat(weight, size) * self.weight[at], texts * places)
        cosines = cosines.astype(float, copy=False).reshape(texts, self.blocks, _BLOCK)
        bound = cosines.max(axis=2) + query @ self.most
        best = np.zeros((texts, k))  # the k largest cosines so far, the least of them first
        for block in np.argsort(-bound.sum(axis=0), kind="stable"):
            open_ = np.flatnonzero((bound[:, block] > 0) & (bound[:, block] >= best[:, 0] - 1e-12))
            if len(open_):
                found = cosines[open_, block] + query[open_] @ self.weights[block]
                cosines[open_, block] = found
                best[open_] = np.partition(np.hstack([best[open_], found]), _BLOCK, axis=1)[:, _BLOCK:]
        out = []
        for own, least in zip(cosines.reshape(texts, places), best[:, 0]):
            near = np.flatnonzero((own > 0) & (own >= least - 1e-12))
            near = near[np.lexsort((near, -own[near].round(12)))[:k]]
            out.append(Nearest(near, own[near]))
        return out

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> Nearest:
        """The same for a single text."""
        return self.nearest_of(np.zeros(len(term), np.int64), term, weight, 1, k)[0]


class ToxicityModel:
    """Labelled examples with their index, and the share of toxic texts that each vote stands for."""

    def __init__(self, vocabulary: Vocabulary, term_weights: np.ndarray, ids: np.ndarray, toxic: np.ndarray, importance: np.ndarray, example: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        self.vocabulary, self.term_weights, self.ids, self.toxic, self.importance = vocabulary, term_weights, ids, toxic, importance
        self.index = BlockMaxIndex(example, term, self._weights(example, term, count, len(ids)), len(term_weights), len(ids))
        others = [self._without(near, i) for i, near in enumerate(self._nearest(example, term, count, len(ids), NEIGHBOURS + 1))]
        self.steps, self.shares = _rising_shares(np.array([self._vote(near) for near in others]), toxic, importance)

    def _weights(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
        """Weights of the terms of each text, whose vectors have length 1."""
        weight = (1 + np.log(count)) * self.term_weights[term]
        return weight / np.sqrt(np.bincount(text, weight**2, texts))[text]

    def _nearest(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int, k: int) -> Iterator[Nearest]:
        weight = self._weights(text, term, count, texts)
        for first in range(0, texts, _TEXTS):
            end = min(texts, first + _TEXTS)
            own = slice(*np.searchsorted(text, (first, end)))
            yield from self.index.nearest_of(text[own] - first, term[own], weight[own], end - first, k)

    @staticmethod
    def _without(near: Nearest, example: int) -> Nearest:
        other = near.examples != example
        return Nearest(near.examples[other][:NEIGHBOURS], near.cosines[other][:NEIGHBOURS])

    def _vote(self, near: Nearest) -> float:
        """Share of toxic examples among the nearest, each counted by closeness; -1 without any."""
        weight = self.importance[near.examples] / (1.1 - near.cosines)
        return float((weight * self.toxic[near.examples]).sum() / weight.sum()) if len(weight) else -1.0

    def score(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int) -> list[tuple[float, Nearest]]:
        """Score and nearest examples of each of ``texts``, whose terms are sorted by text."""
        near = list(self._nearest(text, term, count, texts, NEIGHBOURS))
        return list(zip(np.interp([self._vote(n) for n in near], self.steps, self.shares).tolist(), near))


def _rising_shares(votes: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[list[float], list[float]]:
    """Votes in rising order and the share of toxic texts at each, made to rise by pooling neighbours."""
    pools: list[list[float]] = []
    for vote in np.unique(votes):
        own = votes == vote
        pools.append([vote, vote, (importance * toxic)[own].sum(), importance[own].sum()])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, hits, all_ = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + hits, pools[-1][3] + all_]
    steps, shares = [-1.0], [0.0]
    for low, high, hits, all_ in pools:
        steps += [low, high]
        shares += [(hits + 0.01) / (all_ + 0.02)] * 2
    return steps, shares


def _link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, end, data, bounds in flat_text.slices(batch.column("text")):
            every, owner, words = _terms(data, bounds)
            for is_word, part in ((True, slice(words)), (False, slice(words, None))):
                term, text = every[part], owner[part]
                order = np.lexsort((text, term))
                term, text = term[order], text[order]
                new = np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))[: len(term)]
                term, hit = term[new], toxic[first:end][text[new]]
                at = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
                if len(at):
                    yield pa.record_batch({
                        "term": term[at].view(np.int64), "is_word": pa.array([is_word] * len(at)),
                        "toxic": np.add.reduceat(hit, at).astype(np.int64), "texts": np.diff(np.append(at, len(term))).astype(np.int64)})


def _term_texts(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(vocabulary.hashes), np.int64)
    for batch in batches:
        for _, _, data, bounds in flat_text.slices(batch.column("text")):
            total += np.bincount(vocabulary.counts(data, bounds)[1], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch({"term": seen.astype(np.int32), "texts": total[seen]})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Index up to ``EXAMPLES`` labelled texts of each kind; ``labels`` has the id and ``toxic`` (0 or 1).

    Term frequencies count every text of ``docs``. The driver holds the words of the examples. Labels that are null or without a text are
    left out; without both kinds of examples every text gets the same score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1) AND id IS NOT NULL")
    all_ = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES) for kind in (0, 1)]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # At most 2 * EXAMPLES rows.
    examples = checkpointed(texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id"), "examples")

    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    linked = examples.select("text", "toxic").mapInArrow(_link_counts, "term long, is_word boolean, toxic long, texts long").groupBy("term", "is_word").agg(
        F.sum("toxic").alias("a"), F.sum("texts").alias("n"))
    part = lambda seen, expected: F.when(seen > 0, 2 * seen * F.ln(seen / expected)).otherwise(0.0)
    a, n, every = F.col("a"), F.col("n"), bad + good
    link = sum((part(seen, of * kind / every) for seen, of, kind in (
        (a, n, bad), (n - a, n, good), (bad - a, every - n, bad), (good - n + a, every - n, good))), F.lit(0.0))
    linked = stored(linked.select("term", "is_word", link.alias("link")).filter(F.col("is_word") | (F.col("link") >= _LEAST_LINK)), "linked-terms")
    beginnings = linked.filter("NOT is_word").orderBy(F.desc("link"), "term").limit(BEGINNINGS)
    terms = linked.filter("is_word").unionByName(beginnings).select("term", "link").toArrow()
    vocabulary = Vocabulary(terms["term"].to_numpy())
    links = np.zeros(len(vocabulary.hashes))
    links[np.searchsorted(vocabulary.hashes, terms["term"].to_numpy().view(np.uint64))] = terms["link"].to_numpy()

    counted = texts.select("text").mapInArrow(lambda batches: _term_texts(batches, vocabulary), "term int, texts long")
    counted = counted.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    frequency = np.zeros(len(vocabulary.hashes))
    frequency[counted["term"].to_numpy()] = counted["texts"].to_numpy()
    idf = np.log((1 + docs.count()) / (1 + frequency)) + 1

    rows = examples.mapInArrow(lambda batches: _known_terms(batches, vocabulary), "id long, toxic int, terms array<long>, counts array<long>").toArrow()
    rows = rows.sort_by("id").combine_chunks()
    lists = rows["terms"].combine_chunks()
    example = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    importance = np.array([all_[t] / sizes[t] for t in toxic], float)
    return ToxicityModel(
        vocabulary, idf * (1 + np.maximum(links, 0)), rows["id"].to_numpy(), toxic, importance, example,
        lists.flatten().to_numpy(), rows["counts"].combine_chunks().flatten().to_numpy())


def _known_terms(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in flat_text.slices(batch.column("text")):
            text, term, count = vocabulary.counts(data, bounds)
            at = pa.array(np.searchsorted(text, np.arange(end - first + 1)), pa.int32())
            yield pa.record_batch({
                "id": batch.column("id").slice(first, end - first), "toxic": batch.column("toxic").slice(first, end - first),
                "terms": pa.ListArray.from_arrays(at, term.astype(np.int64)), "counts": pa.ListArray.from_arrays(at, count.astype(np.int64))})


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in flat_text.slices(batch.column("text")):
            text, term, count = model.vocabulary.counts(data, bounds)
            found = model.score(text, term, count, end - first)
            yield pa.record_batch({
                "id": batch.column("id").slice(first, end - first), "score": [s for s, _ in found],
                "examples": pa.array([model.ids[n.examples] for _, n in found], pa.list_(pa.int64())),
                "cosines": pa.array([n.cosines for _, n in found], pa.list_(pa.float64()))})


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the ``score`` from 0 to 1, and the ``examples`` it rests on with their ``cosines``.

    Texts that share no term with any example, empty and null ones included, get the share of toxic
    texts among such examples. Ids may be null or repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _score(batches, shared.value), "id long, score double, examples array<long>, cosines array<double>").withColumnRenamed("id", id_col)
