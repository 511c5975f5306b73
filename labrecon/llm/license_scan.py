"""Finds licence notices by an index of their rarest words and the places these have in the notice.

Every notice is posted under the few of its words that the fewest texts of the corpus hold. A text
looks up its words there: each hit says where the notice would have to start. Where two rare words
of a notice agree on the start, the notice's key phrases are looked for at that place, so common
words are never compared and notices with changed or added words are still found.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of digits, letters and non-ASCII characters, in UTF-8 with A-Z in lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words under which a notice is posted.
RARE_WORDS = 3


@dataclass(frozen=True)
class Notice:
    """A licence notice. All ``key_phrases`` must stand in a text, in the places that the notice gives them or nearby."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


#: Phrases that count wherever they stand, word by word.
PHRASES = (Notice("cc-by", "cc by"), Notice("gpl", "general public license"), Notice("reserved", "all rights reserved"))

#: Usual notices of common licences.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2 0")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use", "source and binary forms")),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Notice("cc-by-nc", "creative commons attribution noncommercial", ("attribution noncommercial",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Notice("cc-by-sa", "creative commons attribution sharealike", ("attribution sharealike",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license", "version 2")),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license", "version 3")),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("permission is hereby granted", "free of charge")),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _positions(words: Sequence[bytes], phrase: Sequence[bytes]) -> list[int]:
    return [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]


class NoticeIndex:
    """Notices posted under their rarest words, with each word's place in the notice."""

    def __init__(self, notices: Sequence[Notice], texts_with: dict[bytes, int]):
        self.labels = [n.label for n in notices]
        self.notices = [words_of(n.text) for n in notices]
        self.phrases = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, (notice, words) in enumerate(zip(notices, self.notices, strict=True)):
            phrases = [words_of(p) for p in notice.key_phrases] or [words]
            self.phrases.append([(_positions(words, p)[0], p) for p in phrases])
            rare = sorted(set(words), key=lambda w: (texts_with.get(w, 0), w))[:RARE_WORDS]
            self.needed.append(min(2, len(rare)))
            for word in rare:
                self.postings[word] += [(number, place) for place in _positions(words, [word])]

    def _holds(self, words: list[bytes], number: int, start: int) -> bool:
        """Whether all key phrases stand where the notice has them, or off by no more than its other words could make them."""
        for place, phrase in self.phrases[number]:
            slack = len(self.notices[number]) - len(phrase)
            first = max(0, start + place - slack)
            if not _positions(words[first:start + place + slack + len(phrase)], phrase):
                return False
        return True

    def search(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """``(notice, start, share of its words found in place)``, for every place where a notice stands, by notice and start."""
        agreeing: dict[tuple[int, int], set[bytes]] = defaultdict(set)
        for i, word in enumerate(words):
            for number, place in self.postings.get(word, ()):
                agreeing[number, i - place].add(word)
        found = []
        for (number, start), rare in sorted(agreeing.items()):
            if len(rare) >= self.needed[number] and self._holds(words, number, start):
                notice = self.notices[number]
                there = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(notice))
                found.append((number, start, there / len(notice)))
        return found


def texts_with_words(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many texts each word of the notices occurs, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                totals.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(totals.keys(), pa.binary()), "texts": pa.array(totals.values(), pa.int64())})

    # At most one row for each word of the notices.
    counted = docs.select("text").mapInArrow(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    return {bytes(r.word): r.texts for r in counted.collect()}


def find_notices(docs: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Every licence notice in ``docs`` (``doc_id``, ``text``).

    Returns for each row ``doc_id``, ``n_words``, ``phrases`` (``label`` and ``start``, in words from 0, of every place where
    a phrase stands whole) and ``notices`` (the same with ``share``, the part of the notice's words found in place). Texts that
    are NULL or empty have no words and no notices; repeated rows are searched like others; other columns are ignored.
    """
    known = [*phrases, *notices]
    index = NoticeIndex(known, texts_with_words(docs, {w for n in known for w in words_of(n.text)}))
    place = "struct<label: string, start: long, share: double>"

    @F.arrow_udf(f"n_words long, phrases array<{place}>, notices array<{place}>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            found = [(n < len(phrases), {"label": index.labels[n], "start": start, "share": share}) for n, start, share in index.search(words)]
            rows.append({"n_words": len(words), "phrases": [f for whole, f in found if whole], "notices": [f for whole, f in found if not whole]})
        places = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("phrases", places), ("notices", places)]))

    # Or Spark would search once for each field.
    return docs.select("doc_id", search.asNondeterministic()(F.col("text")).alias("found")).select("doc_id", "found.*")
