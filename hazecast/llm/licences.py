"""Find licence notices in texts, also misspelt ones.

Exact phrases are looked up as they are. For approximate ones, a notice that may
hold ``k`` errors is split into ``k + 1`` pieces, one of which any match holds
unchanged. All pieces are searched at once; only where one occurs does a
bounded-error pattern check the text around it. Words that name the licence or its
version must be right, as they tell it from others.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.common import text_blocks

#: Phrases that count only word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices that are also found with a few wrong characters: label, and words that must be right.
NOTICES = {
    "released under the mit license": ("mit", "mit"),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", ""),
    "licensed under the apache license version 2 0": ("apache-2", "apache 2 0"),
    "licensed under the gnu general public license": ("gpl", "gnu general"),
    "under the terms of the gnu lesser general public license": ("lgpl", "gnu lesser"),
    "subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "redistribution and use in source and binary forms with or without modification": ("bsd", ""),
    "licensed under cc by nc 4 0": ("cc-by-nc", "cc by nc"),
    "licensed under a creative commons attribution": ("cc-by", "creative commons"),
    "released into the public domain": ("public-domain", "public domain"),
    "all rights reserved": ("all-rights-reserved", ""),
}
#: A notice may hold one error for so many characters.
CHARACTERS_AN_ERROR = 15

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of about equal length, each with its place in the notice."""
    cuts = [round(i * len(notice) / (errors + 1)) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


def pattern(notice: str, naming: str, errors: int) -> regex.Pattern:
    """Finds the notice with up to ``errors`` wrong characters in each stretch between the ``naming`` words, fewest in all first."""
    words = "|".join(naming.split()) or "(?!)"
    parts = regex.split(rf"(?<![^ ])({words})(?![^ ])", notice)
    found = "".join(rf"(?<![^ ]){x}(?![^ ])" if at % 2 else rf"(?:{regex.escape(x, literal_spaces=True)}){{e<={errors}}}" for at, x in enumerate(parts) if x)
    return regex.compile(rf"(?<![^ ]){found}(?![^ ])", regex.BESTMATCH)


@functools.cache
def _search(notices: tuple):
    """An automaton of all pieces and phrases, and each notice's pattern, errors and label."""
    found: dict[str, list] = {}
    patterns = {}
    for notice, (label, naming) in notices:
        errors = len(notice) // CHARACTERS_AN_ERROR
        patterns[notice] = pattern(notice, naming, errors), errors, label
        for at, piece in pieces(notice, errors):
            found.setdefault(piece, []).append((at, notice))
    for phrase in PHRASES:
        found.setdefault(phrase, []).append((0, None))
    automaton = ahocorasick.Automaton()
    for piece, owners in found.items():
        automaton.add_word(piece, (piece, owners))
    automaton.make_automaton()
    return automaton, patterns


def scan(text: str, notices: dict[str, tuple[str, str]] = NOTICES) -> tuple[int, list[tuple[str, int, int, int, float]]]:
    """Number of words, and places ``(label, first word, last word, errors, similarity)``; exact phrases have -1 errors.

    Words are runs of digits, letters with A-Z as a-z, and characters beyond ASCII.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    line = b" ".join(words).decode("latin-1")  # one character a byte, so that places stay right
    automaton, patterns = _search(tuple(notices.items()))
    exact, near, tried = [], {}, {}
    for end, (piece, owners) in automaton.iter(line):
        begin = end + 1 - len(piece)
        for at, notice in owners:
            if notice is None:
                if (begin == 0 or line[begin - 1] == " ") and line[end + 1 : end + 2] in ("", " "):
                    exact.append((PHRASES[piece], begin, end + 1, -1, 1.0))
                continue
            wanted, errors, label = patterns[notice]
            start = max(0, begin - at - errors)
            if tried.get(notice, -1) > begin:  # inside the last match
                continue
            match = wanted.search(line, start, min(len(line), begin - at + len(notice) + errors + 1))
            wrong = sum(match.fuzzy_counts) if match else 0
            if match and wrong <= errors:
                near[notice, match.start()] = (label, match.start(), match.end(), wrong, 1 - wrong / len(notice))
                tried[notice] = match.end()
    places = [*exact, *near.values()]
    return len(words), [(label, line.count(" ", 0, a), line.count(" ", 0, b), wrong, score) for label, a, b, wrong, score in sorted(places, key=lambda x: x[1:3])]


PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64()), ("similarity", pa.float64())])


def _scan(notices: dict[str, tuple[str, str]]):
    names = [x.name for x in PLACE]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                found = [scan(x, notices) for x in texts.to_pylist()]
                places = pa.array([[dict(zip(names, x)) for x in rows] for _, rows in found], pa.list_(PLACE))
                yield pa.record_batch([batch.column("doc_id").slice(first, len(texts)), pa.array([n for n, _ in found], pa.int64()), places], ["doc_id", "n_words", "places"])
    return run


def licence_places(docs: DataFrame, notices: dict[str, tuple[str, str]] = NOTICES) -> DataFrame:
    """All licence notices in each document: ``doc_id``, ``n_words`` and ``places``.

    ``notices`` maps lower-case notices without punctuation to their label and the
    words in them that must be right.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A place
    has its label, its first and last word (counted from 0), the number of wrong
    characters (-1 for an exact phrase) and a similarity up to 1. Null and empty
    texts have no words and no places; repeated rows are returned each.
    """
    place = "struct<label: string, first_word: long, last_word: long, errors: long, similarity: double>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan(notices), f"doc_id long, n_words long, places array<{place}>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents, with the exact phrases' number and places, and the best similarity."""
    places = licence_places(spark.read.parquet(f"{folder}/documents.parquet"))
    exact = F.filter("places", lambda x: x["errors"] == -1)
    starts = F.transform("exact", lambda x: x["first_word"])

    def labels(rows: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda x: x["label"]))), ",")

    return places.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda x: x["similarity"])), F.lit(0.0)).alias("score"))
