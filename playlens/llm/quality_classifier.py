"""Importance resampling of documents towards a target set.

Two generative models over hashed one- and two-word runs are counted: one from documents known
to be good (the target), one from all documents.  A document's weight is the mean log ratio of
its runs under the two, scaled to a fixed length.  Insults hardly move that mean, so a document
with a word that marks rejected documents has the lowest weight.  Gumbel noise is added and the
``k`` largest sums are kept, which draws ``k`` documents without replacement in proportion to
their weights.  Only the models and the weights of labelled documents, both bounded, reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.hashing import chunks, mix, word_hashes
from playlens.session import stored

BUCKETS = 1 << 14
#: Labelled documents from which the models and the cuts are taken, at most so many good and so
#: many rejected ones.
TARGET_DOCUMENTS = 20_000
#: Words that may mark rejected documents, at most; they occur in ``MARKED`` rejected documents or
#: more, which are at least this share of the labelled documents that they occur in.
MARKERS, MARKED, MARKER_SHARE = 1 << 16, 3, 0.9
#: Runs that a weight counts for, whatever the document's length.
LENGTH = 200
#: Runs of average target text that are added to each document, so that short ones vary less.
ADDED = 20
_SMOOTHING = 1.0


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all one- and two-word runs, and the text that each is in."""
    words, at = word_hashes(texts, fold_case=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    together = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[together] if len(words) else words
    runs = np.concatenate([words, pairs]) & np.uint64(BUCKETS - 1)
    return runs.astype(np.int64), np.concatenate([owner, owner[1:][together]])


def _nothing(kind: type) -> np.ndarray:
    return field(default_factory=lambda: np.zeros(0, dtype=kind))


@dataclass(frozen=True)
class Resampler:
    """``ratios`` has each bucket's log probability under the target less that under all documents,
    ``centre`` their mean in target text.  ``markers`` are sorted hashes of words that mark rejected
    documents, ``evidence`` says how surely; up to ``allowed`` it does not count."""

    ratios: np.ndarray
    centre: float
    markers: np.ndarray = _nothing(np.uint64)
    evidence: np.ndarray = _nothing(np.float64)
    allowed: float = float("inf")

    @property
    def lowest(self) -> float:
        return LENGTH * float(self.ratios.min())

    def likeness(self, texts: pa.Array) -> np.ndarray:
        """Scaled mean log ratio of each text; an empty text has the lowest ratio there is."""
        runs, owner = _buckets(texts)
        total = np.bincount(owner, weights=self.ratios[runs], minlength=len(texts))
        n = np.bincount(owner, minlength=len(texts))
        return np.where(n > 0, LENGTH * (total + ADDED * self.centre) / (n + ADDED), self.lowest)

    def marks(self, texts: pa.Array) -> np.ndarray:
        """Evidence of the surest marker in each text; 0 if it has none."""
        words, at = word_hashes(texts, fold_case=True)
        found = np.zeros(len(texts))
        if len(self.markers):
            place = np.minimum(np.searchsorted(self.markers, words), len(self.markers) - 1)
            hit = np.flatnonzero(self.markers[place] == words)
            np.maximum.at(found, np.searchsorted(at, hit, side="right") - 1, self.evidence[place[hit]])
        return found


def fit(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Resampler:
    """Count both models; ``target_ids`` (column ``id``) is bounded by the caller and broadcast."""
    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(target_ids.select("id").distinct().withColumn("target", F.lit(True))), "id", "left")
              .select("text", F.coalesce("target", F.lit(False)).alias("target")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for rows in chunks(batch, 0):
                runs, owner = _buckets(rows.column(0))
                counts[0] += np.bincount(runs, minlength=BUCKETS)
                chosen = rows.column(1).to_numpy(zero_copy_only=False)[owner].astype(bool)
                counts[1] += np.bincount(runs[chosen], minlength=BUCKETS)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                         ["bucket", "every", "target"])

    rows = (marked.mapInArrow(count, "bucket bigint, every bigint, target bigint")
            .groupBy("bucket").agg(F.sum("every"), F.sum("target")).collect())
    totals = np.full((2, BUCKETS), _SMOOTHING)
    for bucket, every, target in rows:
        totals[:, bucket] += every, target
    shares = totals / totals.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1]) - np.log(shares[0])
    return Resampler(ratios, float(shares[1] @ ratios))


def find_markers(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of words that occur almost only in rejected documents, and the evidence: the
    log likelihood gained by a word's own share of rejected documents over the overall share.

    ``labelled`` (``id``, ``good``) is bounded by the caller and broadcast.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, 0):
                hashes, at = word_hashes(rows.column(0), fold_case=True)
                owner = np.repeat(np.arange(rows.num_rows), np.diff(at))
                by = np.lexsort((owner, hashes))
                hashes, owner = hashes[by], owner[by]
                fresh = np.ones(len(by), dtype=bool)
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                good = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)[owner[fresh]]
                word, place = np.unique(hashes[fresh], return_inverse=True)
                counts = [np.bincount(place[x], minlength=len(word)) for x in (good, ~good)]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, counts)], ["word", "good", "rejected"])

    n = dict(labelled.groupBy("good").count().collect())
    if not n.get(True) or not n.get(False):
        return np.zeros(0, dtype=np.uint64), np.zeros(0)
    overall = n[False] / (n[True] + n[False])
    own = F.col("rejected") / (F.col("good") + F.col("rejected"))
    evidence = F.col("rejected") * F.log(own / overall) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - own) / (1 - overall))).otherwise(0.0)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(labelled), "id").select("text", "good")
    rows = (texts.mapInArrow(words, "word bigint, good bigint, rejected bigint")
            .groupBy("word").agg(F.sum("good").alias("good"), F.sum("rejected").alias("rejected"))
            .where((F.col("rejected") >= MARKED) & (own >= MARKER_SHARE) & (own > overall))
            .select("word", evidence.alias("evidence")).orderBy(F.desc("evidence"), "word").limit(MARKERS).collect())
    found = np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64)
    by = np.argsort(found)
    return found[by], np.array([r[1] for r in rows], dtype=np.float64)[by]


def best_cut(good: np.ndarray, rejected: np.ndarray, n_rejected: int = 0) -> float:
    """The value from which on the share of ``good`` exceeds that of ``rejected`` most, or the
    middle between it and the next one below.

    Where ``rejected`` has only what an earlier cut left of ``n_rejected`` documents, its share is
    that of all of them, so that a few leftovers do not outweigh the good documents.
    """
    values = np.unique(np.concatenate([good, rejected]))
    if not len(good):
        return float("-inf")
    lost = np.searchsorted(np.sort(good), values) / len(good)
    ruled_out = np.searchsorted(np.sort(rejected), values) / max(1, len(rejected), n_rejected)
    best = int(np.argmax(ruled_out - lost))
    return float(values[max(0, best - 1):best + 1].mean())


def weight_columns(model: Resampler, text: Column) -> Column:
    """A struct of the text's ``likeness`` to the target and its ``mark``."""
    @F.arrow_udf("likeness double, mark double")
    def weigh(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [(model.likeness(part.column(0)), model.marks(part.column(0))) for part in chunks(batch, 0)]
        likeness, mark = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0), np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(likeness), pa.array(mark)], ["likeness", "mark"])

    return weigh(text)


def log_weight(model: Resampler, weighed: Column) -> Column:
    """The weight from what ``weight_columns`` returns."""
    return F.when(weighed["mark"] > model.allowed, model.lowest).otherwise(weighed["likeness"])


def gumbel(key: Column) -> Column:
    """Noise that depends on ``key`` alone, so that a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit("gumbel")), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a double column, by narrowing histograms."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    bins = 1 << 12
    for _ in range(4):
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            break
        place = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width))
        counts = dict(values.where(F.col(column).between(low, high)).groupBy(place.alias("bin")).count().collect())
        above = values.where(F.col(column) > high).count()
        chosen = bins - 1
        while chosen > 0 and above + counts.get(chosen, 0) < k:
            above += counts.get(chosen, 0)
            chosen -= 1
        low, high = low + chosen * width, min(high, low + (chosen + 1) * width)
    return low


@dataclass(frozen=True)
class Selection:
    """A fitted resampler, the smallest noisy weight that is kept, and the share of each kind of
    held-out labelled documents that is kept."""

    model: Resampler
    threshold: float
    held_out_kept: dict[str, float]

    def keep(self, key: Column, text: Column) -> Column:
        return log_weight(self.model, weight_columns(self.model, text)) + gumbel(key) >= self.threshold


def select(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[Selection, DataFrame]:
    """Fit on all ``docs`` and decide how many to draw.

    ``labels`` has ``id``, ``good`` (boolean) and, if it is to be reported by kind, ``kind``.  Half
    of up to ``TARGET_DOCUMENTS`` good and as many rejected documents make the models.  The others
    place two cuts, each where it parts good from rejected documents best: how sure a marker must
    be, and the weight from which on documents are counted.  That count is ``k``.  Without rejected
    labels the lowest held-out good document sets the cut; without good ones all are kept.

    Returns the selection and each document's id, ``log_weight`` and ``kept``.  Null and empty
    texts weigh least; equal noisy weights at the threshold are all kept; repeated rows are
    weighed one by one; an empty table gives an empty result.
    """
    kind = F.col("kind") if "kind" in labels.columns else F.when(F.col("good"), "good").otherwise("rejected")
    # A document with labels that disagree is rejected.
    labels = labels.where("good IS NOT NULL").groupBy("id").agg(F.min(F.struct("good", kind.alias("kind"))).alias("label")).select("id", "label.*")
    chosen = [labels.where(side).orderBy(F.xxhash64("id")).limit(TARGET_DOCUMENTS) for side in ("good", "NOT good")]
    labelled = stored(chosen[0].union(chosen[1]).withColumn("held_out", F.xxhash64("id", F.lit("held out")) % 2 == 0), "labelled-ids")
    seen = labelled.where("NOT held_out").select("id", "good")
    model = fit(docs, seen.where("good"), id_col, text_col)
    markers, evidence = find_markers(docs, seen, id_col, text_col)
    model = replace(model, markers=markers, evidence=evidence)
    weighed = stored(docs.select(F.col(id_col).alias("id"), weight_columns(model, F.col(text_col)).alias("weighed")), "weights")
    rows = (weighed.join(F.broadcast(labelled.where("held_out")), "id").where(F.col("weighed.likeness") > model.lowest)
            .groupBy("id", "good", "kind").agg(F.min("weighed").alias("weighed")).select("good", "kind", "weighed.*", gumbel(F.col("id"))).collect())
    good, kinds, likeness, mark, noise = (np.array(x) for x in zip(*rows)) if rows else (np.zeros(0, dtype=t) for t in (bool, str, float, float, float))
    model = replace(model, allowed=-best_cut(-mark[good], -mark[~good]))
    clean = mark <= model.allowed
    if good.all() or (clean & ~good).any():
        cut = best_cut(likeness[good & clean], likeness[~good & clean], int((~good).sum()))
    else:  # Markers alone rule out every rejected document.
        cut = float(np.nextafter(model.lowest, 0))
    noisy = weighed.select("id", log_weight(model, F.col("weighed")).alias("log_weight")).withColumn("noisy", F.col("log_weight") + gumbel(F.col("id")))
    k = noisy.where(F.col("log_weight") >= cut).count()
    threshold = kth_largest(noisy, "noisy", k)
    kept = np.where(clean, likeness, model.lowest) + noise >= threshold
    shares = {str(name): float(kept[kinds == name].mean()) for name in np.unique(kinds)}
    return Selection(model, threshold, shares), noisy.select(
        F.col("id").alias(id_col), "log_weight", (F.col("noisy") >= threshold).alias("kept"))
