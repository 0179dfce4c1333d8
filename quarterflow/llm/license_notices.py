"""Finding licence notices in texts, also misspelt ones."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.llm.sizes import in_small_batches
from quarterflow.sources.tables import read_table

#: Phrases that count wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that are also found with some letters wrong, and their labels.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "all rights reserved": "reserved",
}
#: One wrong, missing or added letter is let pass for so many letters of a notice.
LETTERS_PER_EDIT = 9

#: Bytes as scanned: A-Z in lower case, and a space for all that isn't a digit, a letter or beyond ASCII.
SCANNED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
FOUND = "array<struct<label:string,first_word:long,last_word:long,edits:int,exact:boolean>>"


class NoticeScanner:
    """Searches the words of a text, joined by single spaces.

    A notice with up to k wrong letters, cut into k + 1 pieces, holds one of
    them unchanged. So one pass for all pieces finds every place to look at, and
    fuzzy matching is needed only there. Of notices that
    overlap, the one with the fewest edits counts.
    """

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]) -> None:
        self.phrases = {f" {p} ".encode(): label for p, label in phrases.items()}
        self.notices, seeds = [], {}
        for n, (text, label) in enumerate(notices.items()):
            edits = len(text) // LETTERS_PER_EDIT
            self.notices.append((len(text), edits, label, regex.compile(f"(?b)(?:{regex.escape(text)}){{e<={edits}}}")))
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(text[a:b], []).append((n, a))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int, int, int, bool]]]:
        """Number of words, and (label, first word, last word, edits, whether it is a phrase) for each find."""
        words = text.translate(SCANNED).split()
        joined = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        place = lambda at: int(np.searchsorted(spaces, at, side="right")) - 1
        found = []
        for phrase, label in self.phrases.items():
            at = joined.find(phrase)
            while at >= 0:
                found.append((label, place(at), place(at + len(phrase) - 2), 0, True))
                at = joined.find(phrase, at + 1)
        line = joined.decode("latin-1")
        at_notice = {
            (n, max(0, last + 1 - length - offset - self.notices[n][1]))
            for last, (length, places) in self.seeds.iter(line)
            for n, offset in places
        }
        spans = set()
        for n, begin in at_notice:
            size, edits, label, pattern = self.notices[n]
            match = pattern.search(line, begin, begin + size + 2 * edits)
            if match:
                begin, end = match.start() + (line[match.start()] == " "), match.end() - (line[match.end() - 1] == " ")
                spans.add((sum(match.fuzzy_counts), begin, end, label))
        taken = bytearray(len(line))
        for edits, begin, end, label in sorted(spans):
            if not any(taken[begin:end]):
                taken[begin:end] = b"\1" * (end - begin)
                found.append((label, place(begin), place(end - 1), edits, False))
        return len(words), found


def scan_notices(
    documents: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES
) -> DataFrame:
    """Find licence notices and phrases in whole texts.

    A word is a run of digits, letters a-z (A-Z count as these) and characters
    beyond ASCII. ``notices`` may have a wrong letter for every nine; ``phrases``
    count only as they are. Takes ``doc_id`` (bigint) and ``text``, ignores
    other columns, and returns a row per document: ``doc_id``, ``n_words`` and
    ``found``, with a label, the first and last word (from 0), the number of
    edits, and whether it is an exact phrase. Null and empty texts have no words.
    Rows are taken one by one, so those that repeat a doc_id or have none get a
    row each. Time grows with a text's length, however many notices it holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices, phrases)
        names = ("label", "first_word", "last_word", "edits", "exact")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_())))))
        for batch in batches:
            scanned = [scanner.scan(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found = [[dict(zip(names, f)) for f in some] for _, some in scanned]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in scanned], pa.int64()), pa.array(found, kind)],
                ["doc_id", "n_words", "found"],
            )

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(
        run, f"doc_id long, n_words long, found {FOUND}"
    )


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents, with the places of exact phrases.

    ``score`` is 1 for an exact find and falls with the edits of the best one;
    it is 0 where nothing was found.
    """
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    starts = F.transform("base", lambda f: f["first_word"])
    least = F.array_min(F.transform("found", lambda f: f["edits"]))
    return (
        scan_notices(read_table(spark, data_dir, "documents"))
        .withColumn("base", F.filter("found", lambda f: f["exact"]))
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            labels(F.col("base")).alias("base_labels"),
            labels(F.col("found")).alias("labels"),
            F.coalesce(1 / (1.0 + least), F.lit(0.0)).alias("score"),
        )
    )
