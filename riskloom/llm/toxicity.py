"""Toxic documents by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a probability of being toxic
from its words, and a document is toxic if any of its sentences is (noisy-or). What a
sentence without offending words would score counts once per document, not once per sentence,
so a clean text stays clean at any length.
Training on the documents' labels therefore also finds out which sentences offend.
"""

from __future__ import annotations

import math
import re
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"[.!?\n]+")
WORDS = re.compile(r"[^\W_]+")
# Beginnings of words that stand for all their endings.
STEMS = (4, 5)


def word_features(word: str) -> list[str]:
    """A word and its beginnings, so that unseen endings are recognised too."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


@dataclass
class SentenceModel:
    """Sentence probability = sigmoid(bias + weights of its distinct words)."""

    weights: dict[str, float]
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        if len(self.known) > 500_000:
            self.known.clear()
        value = self.known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return value

    def offending(self, text: str) -> set[str]:
        """The distinct words of a lower-case text that raise a sentence's score."""
        words, known = set(WORDS.findall(text)), self.known
        return {w for w in words if (known[w] if w in known else self.word_weight(w))}

    def sentence_scores(self, text: str | None) -> list[float]:
        """A score for each sentence, in order."""
        text = (text or "").lower()
        offending, sentences = self.offending(text), SENTENCE_END.split(text)
        totals = [self.bias] * len(sentences)
        if offending:
            for i, sentence in enumerate(sentences):
                totals[i] += sum(self.word_weight(w) for w in offending.intersection(WORDS.findall(sentence)))
        return [1 / (1 + math.exp(-min(30.0, max(-60.0, t)))) for t in totals]


def document_score(sentences: list[float], bias: float) -> float:
    """Noisy-or over what each sentence's words add to the bias, and the bias once."""
    clean = -math.log1p(math.exp(bias))  # log P(a sentence without offending words is not toxic)
    return -math.expm1(clean + sum(min(0.0, math.log1p(-p) - clean) for p in sentences))


def train(texts: list[str | None], toxic: list[int], steps: int = 400, rate: float = 0.1,
          shrink: float = 1e-4, min_docs: int = 5) -> SentenceModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or likelihood.

    Words only add to a sentence's score: harmless ones, however many, do not outweigh an
    insult. Features in fewer than ``min_docs`` documents are left out, and ``shrink`` keeps
    a weight at zero unless the labels speak for it.
    """
    index: dict[str, int] = {}
    of_word: dict[str, list[int]] = {}
    feature, sentence, doc_of = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for part in SENTENCE_END.split((text or "").lower()):
            for word in set(WORDS.findall(part)):
                if word not in of_word:
                    of_word[word] = [index.setdefault(f, len(index)) for f in word_features(word)]
                feature.extend(of_word[word])
                sentence.extend([len(doc_of)] * len(of_word[word]))
            doc_of.append(d)
    feature, sentence, doc_of = (np.frombuffer(x, np.int32) if x else np.zeros(0, np.int32) for x in (feature, sentence, doc_of))
    held = np.unique(feature.astype(np.int64) * max(1, len(texts)) + doc_of[sentence]) // max(1, len(texts))
    common = np.bincount(held, minlength=len(index)) >= min_docs
    names = [f for f, keep in zip(index, common) if keep]
    taking_part = common[feature]
    feature, sentence = (np.cumsum(common) - 1)[feature[taking_part]], sentence[taking_part]
    bags, label = len(doc_of), np.array(toxic, float)
    weights, bias = np.zeros(len(names)), -5.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1 if len(texts) else 1):
        z = bias + np.bincount(sentence, weights[feature], bags)
        # -log P(no toxic sentence); the bias counts once, and a sentence by what its words add.
        clean = np.bincount(doc_of, np.logaddexp(0, z) - np.logaddexp(0, bias), len(texts)) + np.logaddexp(0, bias)
        slope = np.where(label == 1, -1 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0)
        chance, alone = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-bias))
        pull = slope[doc_of] * chance / len(texts)
        gradient = np.append(np.bincount(feature, pull[sentence], len(names)) + shrink,
                             (slope[doc_of] * (chance - alone)).sum() / len(texts) + slope.mean() * alone)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = np.maximum(0, weights - move[:-1]), bias - move[-1]
        if step % 25 == 0:  # features at zero no longer take part
            live = (weights > 0)[feature]
            feature, sentence = feature[live], sentence[live]
    return SentenceModel({f: float(w) for f, w in zip(names, weights) if w > 0}, float(bias))


def held_out(doc_id: str) -> Column:
    """A fifth of the documents, chosen by their id, never trains."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> SentenceModel:
    """Train on at most ``per_class`` labelled documents of each class, none of them held out.

    The sample is the documents with the smallest hashed ids. Labels other than 0 and 1
    and rows without a document are left out. Without toxic examples every score is near zero.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .where(F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
    sample = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(sample[0].unionAll(sample[1]).dropDuplicates(["doc_id"]))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .join(chosen, "doc_id").select("text", "toxic", "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return train([r.text for r in rows], [r.toxic for r in rows])


def toxicity_of(text: Column, model: SentenceModel) -> Column:
    """A text's score, and the number (from 0) and score of its most offensive sentence."""
    def score(texts: pa.Array) -> pa.Array:
        scores, worst, peak = [], [], []
        for text in texts:
            sentences = model.sentence_scores(text.as_py())
            peak.append(max(sentences))
            worst.append(sentences.index(peak[-1]))
            scores.append(document_score(sentences, model.bias))
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(worst, pa.int32()), pa.array(peak, pa.float64())],
            ["score", "worst_sentence", "worst_score"])

    return F.arrow_udf(score, "score double, worst_sentence int, worst_score double")(text)


def score_toxicity(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """Per document: doc_id, held_out, score, predicted, worst_sentence and worst_score.

    Every whole text is scored; a null, empty or wordless text has no offending word and scores
    by the bias alone. Repeated rows are scored alike, other columns are
    ignored, an empty table gives an empty result.
    """
    scored = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                              toxicity_of(F.col("text").cast("string"), model).alias("toxicity"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         "toxicity.worst_sentence", "toxicity.worst_score")
