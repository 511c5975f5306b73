"""Byte-pair encoding and decoding of text columns for a vocabulary file of the ``tokenizers`` library.

Supports files with word-end marks and without a decoder, such as ``word_bpe_49k.json``:
text is composed (NFC) and lower-cased, white space is dropped, and a word's last symbol
ends in ``</w>``. The words that are frequent in the corpus are encoded once, on the
driver, and compiled into a lexicon that all tasks memory-map; other words are merged
pair by pair, many at a time, which gives the same ids.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labrecon.llm.lexicon import Lexicon, compile_lexicon
from labrecon.llm.shared_files import kept, ship_file

#: So many of the most frequent words are compiled. It sets the speed, never the result.
LEXICON_WORDS = 200_000
#: A task forgets the chunks it has seen when it holds so many, or so many characters of them.
REMEMBERED_CHUNKS, REMEMBERED_CHARACTERS = 200_000, 4_000_000
#: While counting words, a task passes its counts on when it holds so many.
COUNTED_WORDS = 200_000
#: Words merged at a time, and the bytes of a word beyond which it is merged alone.
MERGED_WORDS, LONG_WORD = 4096, 48
TEXTS_AT_ONCE = 1000
_CHUNK = regex.compile(r"[^\p{White_Space}]+")
#: Controls that Python takes for blanks and Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself where printable in Latin-1, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """The rules in a vocabulary file."""

    def __init__(self, text: str):
        rules = json.loads(text)
        model = rules["model"]
        split = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.marked = {t[0] for t in self.special}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = byte_symbols()
        self._inner = np.array([self.ids[c] for c in self.symbols])
        self._last = np.array([self.ids[c + self.end] for c in self.symbols])
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in self.ranks])
        self._order = np.argsort(pairs)
        self._pairs = pairs[self._order]
        self._merged = np.array([self.ids[a + b] for a, b in self.ranks])

    def tokens(self) -> list[str]:
        """Token strings by id."""
        return [t for t, _ in sorted((self.ids | self.special).items(), key=lambda x: x[1])]

    def words(self, chunk: str) -> list[str]:
        """The words of a piece of text. Letters are lowered one by one, so a final sigma is like any other."""
        plain = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [plain] if plain.isalpha() else self.split.findall(plain)

    def merge(self, word: str) -> list[int]:
        """The ids of one word: the adjacent pair of lowest rank is joined until none is left."""
        parts = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.end
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return [self.ids[p] for p in parts]


    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of ids; the number of ranks where a pair has none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pair) & (right >= 0), self._order[at], len(self._pairs))

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """``merge`` for many words: in every round, each word joins its own best pair, the first of equals."""
        found: list[list[int]] = [[]] * len(words)
        raw = [w.encode() for w in words]
        by_length = sorted(range(len(raw)), key=lambda i: len(raw[i]))
        while by_length and len(raw[by_length[-1]]) > LONG_WORD:
            longest = by_length.pop()
            found[longest] = self.merge(words[longest])
        for at in range(0, len(by_length), MERGED_WORDS):
            chosen = by_length[at:at + MERGED_WORDS]
            length = np.array([len(raw[i]) for i in chosen])
            width = int(length[-1])
            row = np.repeat(np.arange(len(chosen)), length)
            column = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            letters = np.frombuffer(b"".join(raw[i] for i in chosen), np.uint8)
            # One row for each word, one column for each symbol, and an empty one at the end.
            ids = np.full((len(chosen), width + 1), -1)
            ids[row, column] = np.where(column == length[row] - 1, self._last[letters], self._inner[letters])
            ranks = self._rank(ids[:, :-1], ids[:, 1:])
            going = np.arange(len(chosen))
            while len(going):
                best = ranks[going].argmin(axis=1)
                rank = ranks[going, best]
                open_ = rank < len(self._pairs)
                going, best, rank = going[open_], best[open_], rank[open_]
                ids[going, best] = self._merged[rank]
                # What stands right of the pair moves up.
                places = np.arange(width + 1)
                ids[going] = np.take_along_axis(ids[going], np.minimum(places + (places > best[:, None]), width), 1)
                places = places[:-1]
                ranks[going] = np.take_along_axis(ranks[going], np.minimum(places + (places >= best[:, None]), width - 1), 1)
                ranks[going, best] = self._rank(ids[going, best], ids[going, best + 1])
                inner = best > 0
                going_in, left = going[inner], best[inner] - 1
                ranks[going_in, left] = self._rank(ids[going_in, left], ids[going_in, left + 1])
            values, ends = ids[ids >= 0].tolist(), np.cumsum((ids >= 0).sum(axis=1)).tolist()
            for i, start, end in zip(chosen, [0, *ends], ends, strict=False):
                found[i] = values[start:end]
        return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class Encoder:
    """Encodes texts. It remembers the ids of chunks, a chunk being what stands between white space.

    Ids are kept as bytes, four each: a task holds hundreds of thousands of chunks, and lists of numbers would take several times the room.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._known: dict[str, bytes] = {}
        self._characters = 0

    def _pieces(self, chunk: str) -> list[str]:
        """The words and special tokens of a chunk."""
        v = self.vocabulary
        if v.marked.isdisjoint(chunk):
            return v.words(chunk)
        parts = v.split_special.split(chunk)
        return [w for p in parts for w in ([p] if p in v.special else v.words(p))]

    def _learn(self, new: set[str]) -> None:
        v, pieces = self.vocabulary, {c: self._pieces(c) for c in new}
        words = [*{w for p in pieces.values() for w in p}]
        ids = dict(zip(words, self.lexicon.find(words), strict=True))
        unseen = [w for w, found in ids.items() if found is None and w not in v.special]
        ids.update(zip(unseen, map(_packed, v.merge_all(unseen)), strict=True))
        ids.update((w, _packed([v.special[w]])) for w in words if w in v.special)
        self._characters += sum(map(len, new))
        self._known.update((c, ids[p[0]] if len(p) == 1 else b"".join([ids[w] for w in p])) for c, p in pieces.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [chunks(t) for t in texts]
        here = set().union(*split)
        if len(self._known) > REMEMBERED_CHUNKS or self._characters > REMEMBERED_CHARACTERS:
            self._known.clear()
            self._characters = 0
        self._learn(here - self._known.keys())
        return [b"".join(map(self._known.__getitem__, s)) for s in split]


def chunks(text: str) -> list[str]:
    return _CHUNK.findall(text) if any(c in text for c in _SEPARATORS) else text.split()


def frequent_words(texts: DataFrame, column: str, vocabulary: Vocabulary, limit: int) -> list[str]:
    """The most frequent words, counted over all texts: no more than ``limit``, and none without all others of about its count.

    Words that occur once are left out.
    """

    def passed_on(seen: Counter[str]) -> pa.RecordBatch:
        found: Counter[str] = Counter()
        for chunk, n in seen.items():
            for word in vocabulary.words(chunk):
                found[word] += n
        return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(chunks(text.as_py() or ""))
                if len(seen) > COUNTED_WORDS:
                    yield passed_on(seen)
                    seen.clear()
        yield passed_on(seen)

    counts = (texts.select(column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    counts = kept(counts, "words")
    # How many words have a count of 2, 3, 4 to 5, 6 to 7 and so on, in steps of half an octave: a few dozen rows.
    step = F.floor(F.log2("n") * 2)
    sizes = {r.step: r["count"] for r in counts.groupBy(step.alias("step")).count().collect()}
    steps = [s for s, total in zip(sorted(sizes, reverse=True), accumulate(sizes[s] for s in sorted(sizes, reverse=True)), strict=True) if total <= limit]
    return sorted(r.word for r in counts.where(step >= min(steps)).collect()) if steps else []


def _open_encoder(vocabulary_file: str, lexicon_file: str) -> Encoder:
    with open(SparkFiles.get(vocabulary_file), encoding="utf-8") as file:
        return Encoder(Vocabulary(file.read()), Lexicon(SparkFiles.get(lexicon_file)))


class Tokenizer:
    """Encodes and decodes columns. ``corpus[column]`` decides which words are compiled."""

    def __init__(self, spark: SparkSession, vocabulary_path: str, corpus: DataFrame, column: str = "text",
                 lexicon_words: int = LEXICON_WORDS):
        with open(vocabulary_path, encoding="utf-8") as file:
            rules = file.read()
        vocabulary = Vocabulary(rules)
        self.tokens = vocabulary.tokens()
        words = frequent_words(corpus, column, vocabulary, lexicon_words)
        self._files = (ship_file(spark, "vocabulary", rules.encode()),
                       ship_file(spark, "lexicon", compile_lexicon({w: vocabulary.merge(w) for w in words})))

    def encode(self, text: Column) -> Column:
        """The ids of each whole text as ``array<int>``; empty for NULL."""
        files, opened = self._files, []  # each task gets an empty list, so what it remembers goes when it ends

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            if not opened:
                opened.append(_open_encoder(*files))
            encoder = opened[0]
            lengths, values = [0], []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                found = encoder.encode([t or "" for t in texts[at:at + TEXTS_AT_ONCE].to_pylist()])
                lengths += [len(ids) // 4 for ids in found]
                values += found
            return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.frombuffer(b"".join(values), "<i4")))

        # Or Spark would encode again for each use of the ids.
        return ids.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The tokens joined by blanks, as the library gives them for a file without a decoder."""
        tokens = self.tokens

        @F.arrow_udf("string")
        def text(lists: pa.Array) -> pa.Array:
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            offsets = pa.array([0, *lengths.cumsum()], pa.int32())
            return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(tokens).take(lists.flatten())), " ")

        return text(ids)
