"""Removal of passages that occur more than once, by bucket refinement of sampled suffixes.

As in sorting suffixes by bucket refinement, text positions first fall into buckets by
the q-gram that starts there, and buckets are split by what stands at later (and earlier)
offsets until a bucket holds equal strings of the full length. Two things keep this small:

* Only anchors are bucketed. An anchor is a position whose q-gram has the smallest hash of
  some window of the full length. Equal windows have equal anchors, so no repetition is missed.
* Positions alone in their bucket are dropped at once. The others send their surroundings to
  their bucket's task, where windows are told apart by hashes of their whole content.

Hashes have 64 bits; a window counts as repeated only if its q-gram is repeated as well.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.llm.shared_files import kept
from labrecon.llm.text_hashing import BYTE_VALUES, scramble

MATCH_BYTES = 200
#: Texts are hashed in blocks of about so many bytes, surroundings in blocks of so many anchors.
BLOCK_BYTES, BLOCK_ANCHORS = 1 << 19, 20_000
_BASE = 0x9E3779B97F4A7C15


def gram_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` bytes that start at each position, joined from those of powers of two."""
    power, step, done, total = _BASE, 1, 0, None
    part = BYTE_VALUES[raw]
    while True:
        if width & step:
            n = len(raw) - done - step + 1
            total = part if total is None else total[:n] * np.uint64(power) + part[done:done + n]
            done += step
        if done == width:
            return scramble(total)
        n = len(part) - step
        part = part[:n] * np.uint64(power) + part[step:]
        step, power = 2 * step, power * power % (1 << 64)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each run of ``width`` values."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    rest = width - step
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def find_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position and q-gram hash of every anchor; q is half the length."""
    sizes = np.array([len(t) for t in texts], np.int64)
    raw, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes)
    if len(raw) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    width = length - length // 2 + 1
    grams = gram_hashes(raw, length // 2) | np.uint64(1)
    least = sliding(grams, width, np.minimum)
    for end in ends[:-1]:  # windows that reach into the next text have no anchor
        least[max(0, end - length + 1):end] = 0
    around = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([around, least, around]), width, np.maximum) == grams)
    text = np.searchsorted(ends, chosen, side="right")
    return text, chosen - (ends - sizes)[text], grams[chosen]


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``BLOCK_BYTES`` with the number of their first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def _repeated_windows(around: list[bytes], before: np.ndarray, bucket: np.ndarray, length: int,
                      places: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor's surroundings, the first and last window that another of its bucket has too (-1: none).

    ``before`` tells how many bytes precede the anchor; only windows with the anchor at the same place can be equal.
    With ``places``, the anchors' texts and positions in ascending order, only windows count whose first place is in
    another text or ends before they start.
    """
    reach = length - length // 2
    hashes = np.zeros((len(around), reach + 1), np.uint64)
    sizes = np.array([len(a) for a in around])
    starts = np.cumsum(sizes) - sizes
    for i in range(0, len(around), BLOCK_ANCHORS):
        raw = np.frombuffer(b"".join(around[i:i + BLOCK_ANCHORS]), np.uint8)
        windows = gram_hashes(raw, length) | np.uint64(1)
        for shift in range(reach + 1):  # the window starts so many bytes before the anchor
            at = before[i:i + BLOCK_ANCHORS] - shift
            inside = np.flatnonzero((at >= 0) & (at + length <= sizes[i:i + BLOCK_ANCHORS]))
            hashes[i + inside, shift] = windows[starts[i + inside] - starts[i] + at[inside]]
    first, last = np.full(len(around), -1), np.full(len(around), -1)
    for shift in range(reach + 1):
        found = np.flatnonzero(hashes[:, shift])
        key = scramble(hashes[found, shift] + bucket[found])
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        if places is None:
            twice = found[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        else:
            member = found[order]
            leader = member[np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, np.arange(len(member))))]
            text, at = places
            twice = member[(text[member] != text[leader]) | (at[member] - at[leader] >= length)]
        first[twice] = before[twice] - shift
        last[twice] = np.where(last[twice] < 0, before[twice] - shift, last[twice])
    return first, last


def repeated_spans(docs: DataFrame, length: int = MATCH_BYTES, keep_first: bool = False) -> DataFrame:
    """``doc_id`` and ``spans``, byte ranges (start, end) that cover all strings of ``length`` bytes found elsewhere.

    ``docs`` has ``doc_id`` and ``raw`` (binary). Spans may overlap; rows without any have NULL. With ``keep_first``,
    the first place of a string, by ``doc_id`` and position, isn't covered on its account, nor are places that overlap it.
    """

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in _blocks(batch.column(1).fill_null(b"").to_pylist()):
                text, at, gram = find_anchors(texts, length)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(ids[first + text].astype(np.int64)),
                                                  pa.array(at.astype(np.int32))], ["gram", "doc_id", "at"])

    def surroundings(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((),) * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["gram", "doc_id", "start", "before", "around"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Surroundings met twice in a batch are repeated throughout: they're answered here, and one is sent on."""
        back = length - length // 2
        for batch in batches:
            rows = []
            for key, raw, anchors in zip(*(batch.column(i) for i in range(3)), strict=True):
                text = raw.as_py()
                for a in anchors.as_py() or ():
                    start = max(0, a["at"] - back)
                    rows.append((a["gram"], key.as_py(), start, a["at"] - start, text[start:a["at"] + length]))
            if keep_first:
                first: dict[tuple, tuple] = {}
                for r in sorted(rows, key=lambda r: (r[1], r[2])):
                    first.setdefault((r[0], r[3], r[4]), r)
                leaders = [first[r[0], r[3], r[4]] for r in rows]
                sent = [r if r[1] == f[1] and r[2] - f[2] < length else (None, r[1], r[2], len(r[4]), None)
                        for r, f in zip(rows, leaders, strict=True)]
                yield surroundings(sent)
                continue
            seen = Counter((r[0], r[3], r[4]) for r in rows)
            sent = [r if seen[r[0], r[3], r[4]] == 1 else (None, r[1], r[2], len(r[4]), None) for r in rows]
            sent += [(gram, None, 0, before, text) for (gram, before, text), n in seen.items() if n > 1]
            yield surroundings(sent)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        if keep_first:
            rows = rows.append_column("at", pc.add(rows["start"], rows["before"]))
            rows = rows.sort_by([("gram", "ascending"), ("doc_id", "ascending"), ("at", "ascending")])
        else:
            rows = rows.sort_by("gram")
        gram = rows["gram"].to_numpy()
        edges = np.flatnonzero(np.diff(gram)) + 1
        cuts, at = [0], 0
        while at < len(gram):  # whole buckets, about BLOCK_ANCHORS rows together
            later = edges[np.searchsorted(edges, at + BLOCK_ANCHORS):]
            at = int(later[0]) if len(later) else len(gram)
            cuts.append(at)
        for begin, end in zip(cuts, cuts[1:], strict=False):
            part = rows.slice(begin, end - begin)
            places = (part["doc_id"].to_numpy(), part["at"].to_numpy()) if keep_first else None
            first, last = _repeated_windows(part["around"].to_pylist(), part["before"].to_numpy().astype(np.int64),
                                            gram[begin:end].view(np.uint64), length, places)
            hit = np.flatnonzero((first >= 0) & part["doc_id"].is_valid().to_numpy())
            start = part["start"].to_numpy()[hit]
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(hit)).combine_chunks(), pa.array((start + first[hit]).astype(np.int32)),
                                              pa.array((start + last[hit] + length).astype(np.int32))], ["doc_id", "start", "end"])

    anchors = docs.where("doc_id IS NOT NULL").mapInArrow(anchor, "gram long, doc_id long, at int")
    shared = anchors.groupBy("gram").count().where("count > 1").select("gram")
    by_doc = anchors.join(shared, "gram", "left_semi").groupBy("doc_id").agg(F.collect_set(F.struct("at", "gram")).alias("anchors"))
    # Surroundings of neighbouring anchors overlap, so they take little room in a compressed file.
    around = kept(docs.join(by_doc, "doc_id", "left").select("doc_id", "raw", "anchors")
                  .mapInArrow(surround, "gram long, doc_id long, start int, before int, around binary"), "surroundings")
    known = around.where("gram IS NULL").select("doc_id", "start", (F.col("start") + F.col("before")).alias("end"))
    found = around.where("gram IS NOT NULL").repartition("gram").mapInArrow(refine, "doc_id long, start int, end int")
    return (known.where(F.col("end") - F.col("start") >= length).unionByName(found)
            .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def remove_repeated(docs: DataFrame, length: int = MATCH_BYTES, keep_first: bool = False) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also starts elsewhere in ``docs``.

    ``docs`` has ``doc_id`` and ``text``. Matches are sought in UTF-8 bytes, within and between texts, on
    the text as given; all places of a repeated passage go or, with ``keep_first``, all but the first by ``doc_id``
    and position, so that whatever is cut still stands somewhere. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (binary: a cut may split a character). NULL texts are
    empty. Repeated rows repeat each other; different texts need different ids. Rows without ``doc_id``
    neither match nor lose anything. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("raw"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, raw, spans in zip(*(batch.column(i) for i in range(3)), strict=True):
                text, kept, at, runs, removed = raw.as_py(), [], 0, 0, 0
                for s in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if s[0] > at or not runs:
                        kept.append(text[at:s[0]])
                        runs, removed, at = runs + 1, removed + s[1] - s[0], s[1]
                    elif s[1] > at:
                        removed, at = removed + s[1] - at, s[1]
                out.append((key.as_py(), len(text), removed, runs, b"".join(kept) + text[at:]))
            columns = zip(*out, strict=True) if out else ((),) * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(repeated_spans(docs, length, keep_first), "doc_id", "left").select("doc_id", "raw", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
