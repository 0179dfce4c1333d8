"""Finding toxic passages with a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.llm.bpe import PieceCache
from quarterflow.llm.sizes import in_small_batches
from quarterflow.llm.word_hashes import Words, constants
from quarterflow.session import checkpointed
from quarterflow.sources.tables import read_table

#: Labelled documents that a model is fitted on at most, clean and toxic ones, and the bytes of text after which no more are taken.
TRAINING_DOCUMENTS, TRAINING_BYTES = (2000, 1000), (8_000_000, 4_000_000)
#: Lengths of word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: A feature marks a word as toxic if it is so many times as frequent in toxic documents as in clean
#: ones, and a likelihood-ratio test rules out chance (20: about one feature in 130,000). Insults of a
#: language with few documents reach both, and words that are merely typical of it don't reach the first.
MARKING_ODDS, MARKING_TEST = 5.0, 20.0
#: MinHash values, of 32, that two training texts share if one counts as a copy of the other.
ALIKE = 4

EDGES = re.compile(r"^\W+|\W+$")
RESULT = "struct<score:double,spans:array<struct<start:int,end:int,score:double>>>"


def features(word: str) -> list[str]:
    """The word without punctuation around it, marked as whole, and its beginnings."""
    word = EDGES.sub("", word)
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


@dataclass
class ToxicityModel:
    """Weights of a chain with the states clean (0) and toxic (1).

    ``words`` adds up over a word's features and ``bias`` to the log odds of its
    being toxic; ``steps[i, j]`` is the weight of state j after state i.
    ``scale`` turns the expected number of toxic words and the largest
    probability of one into a document's log odds.
    """

    words: dict[str, float]
    bias: float
    steps: np.ndarray
    scale: np.ndarray

    def weight(self, word: str) -> float:
        return self.bias + sum(self.words.get(f, 0.0) for f in features(word))


def marginals(weights: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once, the longest first.

    ``first[d]`` to ``first[d + 1]`` are text ``d``'s words. Returns each word's
    forward and backward odds of the toxic state, and its probability.
    """
    t = np.exp(steps)
    odds = np.exp(np.clip(weights, -40, 40))
    ahead, back = odds.copy(), np.ones(len(odds))
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    start, end, n = first[:-1][order], first[1:][order] - 1, n[order]
    active = np.searchsorted(-n, -np.arange(1, (n[0] if len(n) else 0) + 1), side="right")
    for i in range(1, len(active)):
        at = start[: active[i]] + i
        r = ahead[at - 1]
        ahead[at] *= (t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r)
        at = end[: active[i]] - i
        r = odds[at + 1] * back[at + 1]
        back[at] = (t[1, 0] + t[1, 1] * r) / (t[0, 0] + t[0, 1] * r)
    both = ahead * back
    return ahead, back, both / (1 + both)


def _summary(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A constant, the log of the expected toxic words, and the largest probability, for each text."""
    out = np.zeros((len(first) - 1, 3))
    out[:, 0] = 1
    some = np.diff(first) > 0
    if some.any():
        out[some, 1] = np.log1p(np.add.reduceat(p, first[:-1][some]))
        out[some, 2] = np.maximum.reduceat(p, first[:-1][some])
    return out


def _unlike(texts: list[str]) -> list[int]:
    """Places of texts that share less than ``ALIKE`` of 32 MinHash values of three-word shingles with each earlier one."""
    holders, out = {}, []
    flips, factors = constants(32, 5), constants(32, 6)
    for i, text in enumerate(texts):
        shingles = Words([text.encode()]).windows(3)
        least = [(k, int(((shingles ^ flips[k]) * factors[k]).min())) if len(shingles) else (k, text) for k in range(32)]
        shared = Counter(j for value in least for j in holders.get(value, ()))
        if max(shared.values(), default=0) < ALIKE:
            out.append(i)
            for value in least:
                holders.setdefault(value, []).append(i)
    return out


def _surprise(a: int, b: int, n_a: int, n_b: int) -> float:
    """Likelihood-ratio statistic of a feature's being in ``a`` of ``n_a`` documents and ``b`` of ``n_b`` others."""
    share = (a + b) / (n_a + n_b)
    return 2 * sum(x * np.log(x / (n * share)) for x, n in ((a, n_a), (b, n_b)) if x)


def _marks(texts: list[str], toxic: list[int]) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
    """Features that mark a word as toxic, by number, each text's first word, and the words and numbers of all marks.

    The words themselves go when this returns; fitting the chain needs that memory.
    """
    counts = {0: Counter(), 1: Counter()}
    same = PieceCache(str)  # a word is held once, however often it occurs
    split = [[same[w] for w in t.lower().split()] for t in texts]
    known = PieceCache(features)
    for words, label in zip(split, toxic):
        counts[label].update({f for w in set(words) for f in known[w]})
    n = Counter(toxic)
    marking = {
        f: i
        for i, f in enumerate(
            f
            for f, c in counts[1].items()
            if c / n[1] > MARKING_ODDS * counts[0][f] / n[0] and _surprise(c, counts[0][f], n[1], n[0]) > MARKING_TEST
        )
    }
    first = np.concatenate([[0], np.cumsum([len(w) for w in split])])
    marks = PieceCache(lambda w: [marking[f] for f in known[w] if f in marking])
    at, feature = [], []
    for begin, words in zip(first.tolist(), split):
        for i, w in enumerate(words, begin):
            for f in marks[w]:
                at.append(i)
                feature.append(f)
    return marking, first, np.array(at, np.int64), np.array(feature, np.int64)


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit a model on labelled documents.

    A word of a toxic document is labelled toxic if one of its features is far
    more frequent in toxic documents than in clean ones; all other words are
    labelled clean. The chain is then fitted to these labels by gradient ascent
    on their conditional likelihood, and the documents' labels give the scale.
    Without documents of both classes, every score is 0. Of texts that share
    much only one is used, or words of a text with many copies would pass for
    frequent ones; a passage that many documents quote doesn't make them copies.
    """
    unlike = _unlike(texts)
    texts, toxic = [texts[i] for i in unlike], [toxic[i] for i in unlike]
    n = Counter(toxic)
    if len(n) < 2:
        return ToxicityModel({}, -40.0, np.zeros((2, 2)), np.array([-40.0, 0, 0]))
    marking, first, at, feature = _marks(texts, toxic)
    labels = np.zeros(first[-1])
    labels[at] = np.repeat(toxic, np.diff(first))[at]
    follows = np.ones(first[-1], bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    follows = np.flatnonzero(follows)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[follows - 1].astype(int), labels[follows].astype(int)), 1)
    words, bias, steps = np.zeros(len(marking)), -4.0, np.zeros((2, 2))
    for _ in range(15):
        weights = np.full(first[-1], bias)
        np.add.at(weights, at, words[feature])
        ahead, back, p = marginals(weights, first, steps)
        # probabilities of two neighbours' states, from what comes before, between and after them
        a, b = ahead[follows - 1], np.exp(weights[follows]) * back[follows]
        t = np.exp(steps)
        pairs = np.stack([np.full(len(a), t[0, 0]), t[0, 1] * b, t[1, 0] * a, t[1, 1] * a * b])
        pairs /= pairs.sum(axis=0)
        expected = pairs.sum(axis=1).reshape(2, 2)
        miss = labels - p
        per_feature = np.bincount(feature, minlength=len(marking))
        words += 4 * (np.bincount(feature, miss[at], len(marking)) - 0.01 * words) / (per_feature * 0.25 + 1)
        bias += np.clip(miss.sum() / max(1.0, (p * (1 - p)).sum()), -1, 1)
        steps += np.clip((seen - expected) / (seen + expected + 10), -0.5, 0.5)
    model = ToxicityModel(dict(zip(marking, words.tolist())), float(bias), steps, np.zeros(3))
    x, y = _summary(p, first), np.array(toxic, float)
    for _ in range(25):  # Newton steps of a logistic regression with a small penalty
        q = 1 / (1 + np.exp(-x @ model.scale))
        slope = x.T @ (y - q) - 0.1 * model.scale
        model.scale = model.scale + np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return model


def fit_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample: up to 2,000 clean documents and 8 MB of them, and half as many toxic ones.

    ``labels`` has ``doc_id`` and ``toxic``; rows whose label is not 0 or 1 are
    left out. The order in which documents are taken depends on their ids' hashes
    alone; the one that reaches the limit of bytes is the last, so a class
    of long texts only has some in the sample too.
    """
    ids = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    few = [ids.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS[c]) for c in (0, 1)]
    texts = in_small_batches(documents).select("doc_id", "text").where("text IS NOT NULL")
    sample = checkpointed(texts.join(F.broadcast(few[0].union(few[1])), "doc_id").withColumn("digest", F.xxhash64("text")))
    earlier = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sample.select("toxic", "doc_id", "digest", F.octet_length("text").cast("long").alias("size")).distinct()
    taken = sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).where(
        F.col("before") < F.when(F.col("toxic") == 1, TRAINING_BYTES[1]).otherwise(TRAINING_BYTES[0])
    )
    rows = (
        sample.join(F.broadcast(taken.select("toxic", "doc_id", "digest")), ["toxic", "doc_id", "digest"])
        .dropDuplicates(["toxic", "doc_id", "digest"])
        .orderBy("doc_id", "toxic", "text")
        .collect()
    )
    return fit([r.text for r in rows], [r.toxic for r in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct with a text's ``score`` (0 to 1) and its toxic ``spans``.

    A span is a run of words that are more likely toxic than not, by their
    characters' positions, with the largest probability of its words. Null and
    empty texts are scored like texts without toxic words.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = PieceCache(model.weight)
        for batch in batches:
            parts = [_scored(batch.slice(i, 1000).to_pylist(), model, weight) for i in range(0, len(batch), 1000)]
            span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
            kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])
            yield pa.array([row for part in parts for row in part], kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, RESULT)(text)


def _scored(texts: list[str | None], model: ToxicityModel, weight: PieceCache) -> list[dict]:
    # only one text's words are held at a time
    parts = [np.array([weight[w] for w in (t or "").lower().split()], np.float64) for t in texts]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    weights = np.concatenate([np.empty(0), *parts])
    p = marginals(weights, first, model.steps)[2]
    scores = 1 / (1 + np.exp(-np.clip(_summary(p, first) @ model.scale, -40, 40)))
    out = [{"score": s, "spans": []} for s in scores.tolist()]
    toxic = np.flatnonzero(p >= 0.5)
    for d in np.unique(np.searchsorted(first, toxic, side="right") - 1).tolist():
        at = [m.span() for m in re.finditer(r"\S+", texts[d])]
        some = p[first[d] : first[d + 1]]
        turn = np.diff(np.concatenate([[0], some >= 0.5, [0]]).astype(np.int8))
        for a, b in zip(np.flatnonzero(turn == 1).tolist(), np.flatnonzero(turn == -1).tolist()):
            out[d]["spans"].append({"start": at[a][0], "end": at[b - 1][1], "score": float(some[a:b].max())})
    return out


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that has not seen the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_model(documents, labels)
    scored = documents.select("doc_id", toxicity(F.col("text"), model).alias("toxicity"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
    )
