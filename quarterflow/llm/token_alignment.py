"""Which tokens of two vocabularies cover the same bytes, in each document and over a whole corpus."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarterflow.llm.bpe import SPLIT
from quarterflow.llm.groups import join_groups
from quarterflow.llm.packing import byte_tokens
from quarterflow.llm.sizes import in_small_batches
from quarterflow.llm.token_counts import WordCache
from quarterflow.session import checkpointed, fresh_dir
from quarterflow.sources.tables import read_table

ALIGNED = (
    "text_key string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<struct<a: int, b: int, times: long>>"
)
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])


#: Groups of more links have equal ones added up at once.
FEW_LINKS = 64
ONCE = (1).to_bytes(8, "little")


class Aligned(NamedTuple):
    """A stretch of text in two tokenizations; links and their times are 64-bit integers, in bytes."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes
    times: bytes


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (a) and a piece vocabulary (b).

    Both put a boundary before a space that stands alone between other
    characters, so the words around it are aligned apart and remembered.
    """

    WORDS = re.compile(r" (?=\S)(?<=\S )")

    def __init__(self, model_a: str, model_b: bytes) -> None:
        ranks = byte_tokens(Tokenizer.from_str(model_a))
        # Gives the same ids as the tokenizer for ordinary text, in a fraction of the time.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.length_a = {i: len(token) for i, token in self.bytes_a.items()}
        self.length_b = list(map(len, self.bytes_b))
        self.by_word = not any(b" " in piece.lstrip(b" ") for piece in self.bytes_b)
        self.words = WordCache(self.align)

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str) -> Aligned | None:
        """Align a space and ``text``, or return None if either vocabulary doesn't give their bytes back."""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        raw = (" " + text).encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != raw or b"".join([self.bytes_b[y] for y in b]) != raw:
            return None
        length_a, length_b = self.length_a, self.length_b
        pairs, many, written = [], Counter(), []
        i = j = end_a = end_b = 0
        while i < len(a):
            x, y, from_i, from_j = a[i], b[j], i, j
            end_a, end_b, i, j = end_a + length_a[x], end_b + length_b[y], i + 1, j + 1
            if end_a == end_b:
                pairs.append(x << 32 | y)
                written.append(f"{x}|{y}")
                continue
            while end_a != end_b:
                if end_a < end_b:
                    end_a, i = end_a + length_a[a[i]], i + 1
                else:
                    end_b, j = end_b + length_b[b[j]], j + 1
            of_a, of_b = a[from_i:i], b[from_j:j]
            written.append(",".join(map(str, of_a)) + "|" + ",".join(map(str, of_b)))
            if len(of_a) * len(of_b) <= FEW_LINKS:
                pairs += [x << 32 | y for x in of_a for y in of_b]
            else:
                times_b = Counter(of_b).items()
                for x, times_x in Counter(of_a).items():
                    for y, times_y in times_b:
                        many[x << 32 | y] += times_x * times_y
        times = ONCE * len(pairs) + array("q", many.values()).tobytes()
        return Aligned(len(a), len(b), len(written), ";".join(written), array("q", [*pairs, *many]).tobytes(), times)

    def document(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of tokens, groups and links, a digest of the groups, and the distinct links with their times."""
        words = list(map(self.words.__getitem__, self.WORDS.split(text))) if self.by_word else [None]
        if None in words:
            words = [self.align(text)]
            if None in words:
                return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        n_a, n_b, n_groups, groups, pairs, times = zip(*words)
        pairs, times = (np.frombuffer(b"".join(c), np.int64) for c in (pairs, times))
        distinct, place = np.unique(pairs, return_inverse=True)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, place, times)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest, distinct, sums


_loaded: dict[tuple[int, int], Aligner] = {}


def _aligner(models: tuple[str, bytes]) -> Aligner:
    key = hash(models[0]), hash(models[1])
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(*models)
    return _loaded[key]


def align_texts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each row's ``text``; returns ``text_key`` and ``copies`` as they were, and what ``ALIGNED`` lists."""
    with open(path_a, encoding="utf-8") as a, open(path_b, "rb") as b:
        models = texts.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(models.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                *measures, pairs, times = zip(*map(aligner.document, part.column("text").to_pylist()))
                flat = np.concatenate(pairs)
                links = pa.StructArray.from_arrays(
                    [
                        pa.array((flat >> 32).astype(np.int32)),
                        pa.array((flat & 0xFFFFFFFF).astype(np.int32)),
                        pa.array(np.concatenate(times)),
                    ],
                    fields=list(LINK),
                )
                offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("text_key"),
                        part.column("copies"),
                        *(pa.array(m, pa.int64()) for m in measures[:4]),
                        pa.array(measures[4], pa.string()),
                        pa.ListArray.from_arrays(pa.array(offsets), links),
                    ],
                    ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
                )

    return in_small_batches(texts).select("text_key", "copies", "text").mapInArrow(run, ALIGNED)


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two vocabularies in all documents, and count which go together.

    Takes ``doc_id`` and ``text`` and ignores other columns. Between two byte
    offsets where tokens of both vocabularies end lies a group, and each token
    of one is linked with each of the other in its group.

    Returns two tables. The first has a row per pair of ids that are linked
    somewhere: ``a``, ``b``, ``documents`` (how many hold it), ``texts`` (how
    many different ones) and ``is_best`` (no other partner of ``a`` is in more
    documents). It shows which token of b replaces one of a. The second has a
    row per row of ``documents``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links that are their a-token's best), ``count_sum``
    (``documents`` summed over links) and ``groups_sha256``.

    Texts are encoded with a space before them and special strings as ordinary
    text. Null and empty texts, and those that a vocabulary can't give back
    byte for byte, have no tokens: their numbers are 0 and the digest is empty.
    Repeated rows and null ids count like any other.

    Equal texts are brought together first, so each is tokenised once and
    counts as often as it occurs; its result goes back to all its documents.
    Common texts and common pairs are joined where they are (see
    ``quarterflow.llm.groups``).
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    texts = documents.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    folder = fresh_dir(spark, "aligned")
    align_texts(texts.withColumn("text_key", F.sha2("text", 256)), path_a, path_b).write.parquet(folder)
    aligned = spark.read.schema(ALIGNED).parquet(folder)

    links = aligned.select("text_key", "copies", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("copies").alias("documents"), F.count("*").alias("texts"))
    most = F.max("documents").over(Window.partitionBy("a"))
    counts = checkpointed(counts.withColumn("is_best", F.col("documents") == most))
    scores = join_groups(links.drop("copies"), counts, ["a", "b"], "texts").groupBy("text_key").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    measures = checkpointed(aligned.drop("links").join(scores, "text_key", "left"))
    keyed = documents.where("text != ''").select("doc_id", F.sha2("text", 256).alias("text_key"))
    found = join_groups(keyed, measures, ["text_key"], "copies")
    without = documents.where("text IS NULL OR text = ''").select("doc_id", F.lit("").alias("groups_sha256"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return counts, found.unionByName(without, allowMissingColumns=True).select(
        "doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers), "groups_sha256"
    )


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary align in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, data_dir, "documents"), *paths)[1]
