"""Finding benchmark items in a corpus, word for word or reworded.

Every passage of every document is compared with the benchmark's passages by cosine in a latent space, and by hashed
runs of words. A pair that is close or shares a run is then checked on the words themselves: by their longest common
subsequence, by whether the item's answer is there too, and for an unbroken quotation of a part of the item. The
corpus is read where it lies and never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from boardtrail.llm import latent
from boardtrail.llm.arrays import lengths_to_run_ids, concat_ranges, find_run_bounds
from boardtrail.llm.latent import PASSAGE_WORDS, LatentSpace, Passages
from boardtrail.llm.tasks import (
    Batches,
    arrow_schema,
    broadcast_if_few,
    doc_id,
    rebatch_by_bytes,
    sanitize_text,
)
from boardtrail.llm.words import Words, ngram_hashes
from boardtrail.session import materialize, create_small_df

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, near_word bigint, cosine double, overlap double, has_answer boolean,"
    " is_quoted boolean"
)
_COMPLETION_WORDS = 4
_ITEM_MARGIN = PASSAGE_WORDS // 2
_DOCUMENT_MARGIN = PASSAGE_WORDS + _ITEM_MARGIN
_SLOTS_PER_NGRAM = 16


@dataclass(frozen=True)
class LeakRule:
    """When a passage of a document gives an item away.

    ``cosine`` makes a pair a candidate. So does a shared run of ``quoted_words`` words, or the whole of a shorter item,
    whatever the cosine: the more documents hold an item, the less a copy weighs against the words around it.

    A candidate's overlap is the share of the item, or of 64 words of a longer one, that the document repeats in order;
    it is the smaller of the shares by count and by weight, so that common words alone prove nothing. It must reach
    ``overlap``, or ``overlap_with_answer`` if the item's answer stands nearby, and span ``words`` words.

    A smaller part is enough if it is quoted: ``quoted_words`` words in a row, whose mean weight is at least
    ``quoted_rarity`` times the item's. Wording that an item shares with much of the corpus weighs less than that.
    """

    cosine: float = 0.25
    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    words: int = 6
    quoted_words: int = 13
    quoted_rarity: float = 0.5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    rank: int = 256,
    block_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """One row for each document and ``benchmark`` item that it gives away, with the evidence.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``. An item without an answer is read as a completion
    task whose answer is its last four words. Term weights come from all documents. The latent space is fitted, over
    the benchmark's terms, on all passages of both tables; the corpus as a whole weighs no more than the benchmark,
    so that it cannot crowd the items out. Items are sent to the tasks in blocks of about ``block_bytes`` of text, at
    one scan of the corpus per block.

    Case and punctuation are ignored. Null and empty texts, on either side, match nothing, and neither do items of
    fewer than ``rule.words`` words. Long texts are searched to their end. Each row is judged by itself, whether its
    id is null or repeated; of several passages that qualify, the one with the highest cosine is reported. If either
    table is empty, so is the result.
    """
    texts = docs.select(doc_id(), sanitize_text())
    answer = sanitize_text(
        "answer" if "answer" in benchmark.columns else lit("")
    ).alias("answer")
    items = materialize(
        benchmark.select(
            col("item_id").cast("long"), sanitize_text(), answer
        ).distinct()
    )
    item_counts, _ = latent.document_frequencies(items)
    if not item_counts.any():
        return create_small_df(docs.sparkSession, [], _LEAKS_SCHEMA)

    counts, documents = latent.document_frequencies(texts)
    background = texts.select(
        "text",
        lit(item_counts.sum() / max(item_counts.sum(), counts.sum())).alias("weight"),
    )
    weighted = background.union(items.select("text", lit(1.0)))
    idf = latent.inverse_document_frequencies(counts, documents)
    space = latent.fit_latent_space(
        weighted, idf, np.flatnonzero(item_counts), rank, seed
    )

    blocks = math.ceil(items.agg(F.sum(octet_length("text"))).first()[0] / block_bytes)
    found = []
    for block in range(blocks):
        own = items.filter(
            pmod(xxhash64("item_id", "text"), lit(blocks)) == block
        ).toArrow()
        search = _BenchmarkMatcher(
            own.sort_by("item_id"), space, rule, arrow_schema(_LEAKS_SCHEMA)
        )
        found.append(materialize(texts.mapInArrow(search.leaks, _LEAKS_SCHEMA)))
    return reduce(DataFrame.union, found)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, whether it is ``contaminated``, with how many items, and its largest ``overlap``.

    Rows that share an id, or whose ids are null, share the answer.
    """
    summary = leaks.groupBy(col("doc_id").alias("leaking")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("overlap").alias("overlap"),
    )
    joined = docs.select(doc_id()).join(
        summary, col("doc_id").eqNullSafe(col("leaking")), "left"
    )
    return joined.selectExpr(
        "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "overlap"
    ).fillna(0, ["n_items", "overlap"])


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows that ``flag_contaminated`` calls clean, with all their columns."""
    leaking = broadcast_if_few(leaks.select(col("doc_id").alias("leaking")))
    return docs.join(
        leaking, docs["doc_id"].eqNullSafe(leaking["leaking"]), "left_anti"
    )


def weighted_common_subsequence(
    item: np.ndarray, region: np.ndarray, weights: np.ndarray
) -> float:
    """The greatest total weight of words of ``item`` that occur in ``region`` in the same order."""
    best = np.zeros(len(region) + 1)
    equal = item[:, None] == region
    for word in np.flatnonzero(equal.any(axis=1)):
        best[1:] = np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + weights[word] * equal[word])
        )
    return float(best[-1])


def max_shared_ngram_weight(
    item: np.ndarray, region: np.ndarray, weights: np.ndarray, words: int
) -> float:
    """The greatest total weight of ``words`` adjacent words of ``item`` that ``region`` has unbroken, or else 0."""
    begins = item[:, None] == region
    if bytes([True]) * words not in begins.any(axis=1).tobytes():
        return 0.0
    for _ in range(words - 1):
        begins = begins[:-1, :-1] & begins[1:, 1:]
    return float(
        np.convolve(weights, np.ones(words), "valid")[begins.any(axis=1)].max(initial=0)
    )


def _hash_ngrams(passages: Passages, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``words`` words of a text, once for each passage in which it ends, and that passage."""
    first = np.maximum(passages.first, passages.bounds[passages.text] + words - 1)
    end = np.minimum(passages.first + PASSAGE_WORDS, passages.bounds[passages.text + 1])
    counts = np.maximum(end - first, 0)
    return ngram_hashes(passages.hashes, passages.bounds, words)[
        concat_ranges(first, counts)
    ], lengths_to_run_ids(counts)


class _NgramIndex:
    """The passages of the ``chosen`` items by their runs of ``words`` words.

    The run with ``hashes[r]`` ends in the passages ``targets[bounds[r]:bounds[r + 1]]``.
    """

    def __init__(self, items: Passages, chosen: np.ndarray, words: int):
        hashes, targets = _hash_ngrams(items, words)
        own = np.flatnonzero(chosen[items.text[targets]])
        own = own[np.argsort(hashes[own])]
        self.words = words
        self.targets = targets[own]
        self.bounds = find_run_bounds(hashes[own])
        self.hashes = hashes[own[self.bounds[:-1]]]
        # Nearly all runs of a corpus are in no item. Their low bits tell most of them apart without a search.
        self.is_taken = np.zeros(
            1 << (_SLOTS_PER_NGRAM * len(self.hashes)).bit_length(), bool
        )
        self.is_taken[self._slots(self.hashes)] = True

    def matches(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """For each run that ``passages`` share with the items, its passage and the items' passages."""
        hashes, rows = _hash_ngrams(passages, self.words)
        likely = np.flatnonzero(self.is_taken[self._slots(hashes)])
        runs = np.searchsorted(self.hashes, hashes[likely])
        is_shared = self.hashes.take(runs, mode="clip") == hashes[likely]
        for row, run in zip(
            rows[likely[is_shared]].tolist(), runs[is_shared].tolist(), strict=True
        ):
            yield row, self.targets[self.bounds[run] : self.bounds[run + 1]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.is_taken) - 1)


class _BenchmarkMatcher:
    """One block of benchmark items, ready to be held against documents in a task."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, rule: LeakRule, schema: pa.Schema
    ):
        self.space = space
        self.rule = rule
        self.schema = schema
        self.item_ids = items["item_id"].to_pylist()
        self.items = Passages.of(items["text"].combine_chunks())
        stated = Words.of_letters(items["answer"].combine_chunks(), digits=True)
        answers = np.split(stated.hashes(), stated.bounds[1:-1])
        questions = np.split(self.items.hashes, self.items.bounds[1:-1])
        self.answers = [
            answer if len(answer) else question[-_COMPLETION_WORDS:]
            for answer, question in zip(answers, questions, strict=True)
        ]
        # Dividing by the share of a passage that the space retains keeps a copy's cosine at 1 whatever the rank.
        vectors = space.project(self.items.terms)
        self.targets = (
            vectors / np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-12)
        ).T.copy()
        lengths = np.minimum(np.diff(self.items.bounds), rule.quoted_words)
        sought = np.unique(
            lengths[lengths >= max(min(rule.words, rule.quoted_words), 1)]
        )
        self.indexes = [
            _NgramIndex(self.items, lengths == words, words)
            for words in sought.tolist()
        ]

    def leaks(self, batches: Batches) -> Batches:
        for slab in rebatch_by_bytes(batches):
            passages = Passages.of(slab["text"])
            ids = slab["doc_id"].to_pylist()
            confirmed = {}
            for cosine, passage, target in sorted(
                self._candidates(passages), key=lambda pair: -pair[0]
            ):
                text = passages.text[passage]
                item = self.items.text[target]
                if (text, item) in confirmed:
                    continue
                if evidence := self._evidence(
                    passages.around(passage, _DOCUMENT_MARGIN), target
                ):
                    place = {
                        "near_word": passages.first[passage] - passages.bounds[text],
                        "cosine": min(cosine, 1.0),
                    }
                    confirmed[text, item] = (
                        {"doc_id": ids[text], "item_id": self.item_ids[item]}
                        | place
                        | evidence
                    )
            yield pa.RecordBatch.from_pylist(list(confirmed.values()), self.schema)

    def _candidates(self, passages: Passages) -> Iterator[tuple[float, int, int]]:
        shared = defaultdict(list)
        for index in self.indexes:
            for passage, targets in index.matches(passages):
                shared[passage].append(targets)
        for step in passages.steps():
            cosines = self.space.project(passages.terms[step]) @ self.targets
            is_candidate = cosines >= self.rule.cosine
            for passage in shared.keys() & range(step.start, step.stop):
                is_candidate[passage - step.start, np.concatenate(shared[passage])] = (
                    True
                )
            close = np.flatnonzero(is_candidate)
            rows, targets = np.divmod(close, max(cosines.shape[1], 1))
            yield from zip(
                cosines.take(close).tolist(),
                (rows + step.start).tolist(),
                targets.tolist(),
                strict=True,
            )

    def _evidence(self, region: np.ndarray, target: int) -> dict | None:
        rule = self.rule
        item = self.items.around(target, _ITEM_MARGIN)
        weights = self.space.weights(item).astype(np.float64)
        quotation = max_shared_ngram_weight(item, region, weights, rule.quoted_words)
        is_quoted = (
            quotation > 0
            and quotation
            >= rule.quoted_rarity * rule.quoted_words * float(weights.mean())
        )
        in_any_order = (
            weights[(item[:, None] == region).any(axis=1)].sum() / weights.sum()
        )
        if not is_quoted and in_any_order < min(rule.overlap, rule.overlap_with_answer):
            return None
        words = weighted_common_subsequence(item, region, np.ones(len(item)))
        overlap = min(
            words / len(item),
            weighted_common_subsequence(item, region, weights) / weights.sum(),
        )
        has_answer = self.answers[self.items.text[target]].tobytes() in region.tobytes()
        is_repeated = words >= rule.words and overlap >= (
            rule.overlap_with_answer if has_answer else rule.overlap
        )
        if not (is_repeated or is_quoted):
            return None
        return {"overlap": overlap, "has_answer": has_answer, "is_quoted": is_quoted}
