"""Files of token ids that give any token without reading those before it.

A file is a row of segments, each with whole documents in ascending doc_id order. A segment keeps its
ids as directly addressable codes: the lowest byte of every id lies in the first level, the next
byte of those ids that need one in the second, and so on. One bit per code says whether the id goes
on in the next level, and a directory counts these bits up to every 64th code, so the place
in the next level is one lookup and one count of bits.

Segment, all numbers little-endian: ``IDS1``, its length in bytes, documents, ids (int64 each); per
document its doc_id, a flag for a missing one and the end of its ids; then per level the number of
codes (int64), the codes, and, unless the number of codes that go on is 0, the bits and the
directory. A line feed follows each segment.
"""

from __future__ import annotations

import itertools
import re
import struct
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Ids after which a segment ends with its document, and segments in a file.
SEGMENT_IDS = 1 << 20
FILE_SEGMENTS = 48
#: Texts tokenized at once, in bytes, and words whose ids a worker remembers.
PIECE_BYTES = 8_000_000
KNOWN_WORDS = 300_000
#: Words tokenized as one text, each followed by a mark.
WORDS_TOGETHER = 300

_MAGIC = b"IDS1"
_HEAD = struct.Struct("<4sqqq")


class Codes:
    """Ids as chunk levels with continuation bits and rank directories."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels, rest = [], ids.astype(np.uint32)
        while True:
            more = rest > 0xFF
            bits = np.packbits(np.pad(more, (0, -len(more) % 64)), bitorder="little").view("<u8") if more.any() else np.empty(0, "<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.uint32)))[:-1].astype("<u4")
            levels.append(((rest & 0xFF).astype(np.uint8), bits, before))
            if not len(bits):
                return cls(levels)
            rest = rest[more] >> 8

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The ids at any places, in any order."""
        out = np.zeros(len(at), np.uint32)
        row, shift = np.arange(len(at)), 0
        for codes, bits, before in self.levels:
            out[row] |= codes[at].astype(np.uint32) << np.uint32(shift)
            if not len(bits):
                break
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            on = np.flatnonzero((word >> bit) & np.uint64(1))
            lower = word[on] & ((np.uint64(1) << bit[on]) - np.uint64(1))
            row, at, shift = row[on], before[at[on] >> 6].astype(np.int64) + np.bitwise_count(lower), shift + 8
        return out

    def written(self) -> bytes:
        return b"".join(struct.pack("<qq", len(c), len(b)) + c.tobytes() + b.tobytes() + n.tobytes() for c, b, n in self.levels)

    @classmethod
    def read(cls, data: memoryview) -> Codes:
        levels, at = [], 0
        while at < len(data):
            size, words = struct.unpack_from("<qq", data, at)
            at += 16
            arrays = []
            for kind, n in (("u1", size), ("<u8", words), ("<u4", words)):
                arrays.append(np.frombuffer(data, kind, n, at))
                at += arrays[-1].nbytes
            levels.append(tuple(arrays))
        return cls(levels)


def write(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Writes the ids of every text (doc_id, text), each followed by ``end_id``, to a new folder.

    Documents without doc_id come first, and those with equal ones go by text, nulls first. Null and
    empty texts have only the end id. ``tokenizer`` is a file of the tokenizers library
    whose tokenizer drops white space and never joins what it separates.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer)
    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = rows.mapInArrow(_segments(Path(tokenizer).name, end_id), "segment binary")
    segments.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", FILE_SEGMENTS).text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids (unsigned 32-bit, little-endian) of every document."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    totals = files.mapInArrow(_totals, "file string, first long, last long, n long")
    # One small row per file.
    order = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "file")
    starts = totals.select("file", (F.sum("n").over(order) - F.col("n")).alias("before"))
    rows = files.mapInArrow(_documents, "file string, doc_id long, at long, n_tokens long, ids binary")
    return rows.join(F.broadcast(starts), "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


_PLAIN = re.compile("[a-z]+").fullmatch
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_STOP = r"([a-z0-9À-ÖØ-öø-ɏ])([.,;:!?])"
_MARK = "~"


class _Tokenizer:
    """A tokenizer that remembers the ids of words, since texts repeat most of theirs.

    Four short cuts are taken if the tokenizer proves on loading that they change no ids: words go
    without capitals, a stop is cut from the letter or digit before it, words of plain letters
    skip the steps before the merges, and many words are tokenized as one text, with marks between them.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        ids = lambda text, by=self.whole: by.encode(text, add_special_tokens=False).ids
        words = [a + stop + b for a in "az09Àöɏ" for stop in ".,;:!?" for b in ("", "a", "9", stop)]
        self.lowers = ids(" ".join([_LETTERS, *words]).upper()) == ids(" ".join([_LETTERS, *words]))
        self.cuts = all(ids(w) == ids(f"{w[0]} {w[1:]}") for w in words)
        merges = Tokenizer(self.whole.model)
        merges.pre_tokenizer = WhitespaceSplit()
        self.merges = merges if all(ids(w) == ids(w, merges) for w in (_LETTERS, *_LETTERS, _MARK)) else self.whole
        mark = ids(_MARK)
        self.mark = mark[0] if len(mark) == 1 and ids(f"a {_MARK} b") == ids("a") + mark + ids("b") else None

    def shared(self, words: pa.Array) -> pa.Array:
        """Words in the form that they share with others of the same ids; it may have spaces."""
        plain = pc.ascii_lower(words) if self.lowers else words
        if self.cuts:
            plain = pc.replace_substring_regex(plain, _STOP, r"\1 \2")
        for token in self.special:
            plain = pc.if_else(pc.match_substring(words, token, ignore_case=True), words, plain)
        return plain

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and where those of each end."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        asked = words.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in asked if w not in self.known]
        for by, part in ((self.merges, filter(_PLAIN, new)), (self.whole, itertools.filterfalse(_PLAIN, new))):
            for some in itertools.batched(part, 10_000):
                apart = some if self.mark is None else [w for w in some if _MARK in w]
                together = () if self.mark is None else [w for w in some if _MARK not in w]
                self.known.update(zip(apart, self._alone(by, apart)))
                self.known.update(zip(together, self._together(by, together)))
        found = [self.known[w] for w in asked]
        return np.frombuffer(b"".join(found), np.uint32), np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // 4

    def _alone(self, by: Tokenizer, words: Sequence[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in by.encode_batch_fast(words, add_special_tokens=False)]

    def _together(self, by: Tokenizer, words: Sequence[str]) -> list[bytes]:
        """The ids of each word, none of which holds the mark."""
        texts = [f" {_MARK} ".join([*some, ""]) for some in itertools.batched(words, WORDS_TOGETHER)]
        ids = array("I")
        for encoded in by.encode_batch_fast(texts, add_special_tokens=False):
            ids.extend(encoded.ids)
        marks = np.flatnonzero(np.frombuffer(ids, np.uint32) == self.mark)
        if len(marks) != len(words):
            return self._alone(by, words)
        written, ends = ids.tobytes(), (4 * marks).tolist()
        return [written[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)]


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> _Tokenizer:
    return _Tokenizer(SparkFiles.get(name))


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between spaces, and how many words come before the end of each text."""
    split = pc.split_pattern(texts, " ")
    return split.flatten().dictionary_encode(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py()


def _joined(ids: np.ndarray, ends: np.ndarray, words: pa.DictionaryArray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts from those of their words, and where the ids of each text end."""
    word = words.indices.to_numpy()
    sizes = np.diff(ends, prepend=0)[word]
    after = np.cumsum(sizes)
    flat = np.repeat(ends[word] - after, sizes) + np.arange(after[-1] if len(after) else 0)
    return ids[flat], np.concatenate(([0], after))[bounds]


def _tokenized(texts: pa.Array, name: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and where each text's ids end.

    Each different word is tokenized once.
    """
    tokenizer = _tokenizer(name)
    words, texts_end = _split(pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " "))
    pieces, words_end = _split(tokenizer.shared(words.dictionary))
    ids, ends = _joined(*_joined(*tokenizer.ids(pieces.dictionary), pieces, words_end), words, texts_end)
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(texts) + 1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut to texts of about PIECE_BYTES."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + PIECE_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def _segments(name: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            ids, ends = _tokenized(batch.column("text"), name, end_id)
            doc_ids = batch.column("doc_id")
            missing, named = doc_ids.is_null().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy()
            first = 0
            while first < len(ends):
                before = ends[first - 1] if first else 0
                last = min(len(ends), int(np.searchsorted(ends, before + SEGMENT_IDS)) + 1)
                part = _segment(named[first:last], missing[first:last], ends[first:last] - before, ids[before : ends[last - 1]])
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], names=["segment"])
                first = last

    return run


def _segment(doc_ids: np.ndarray, missing: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    body = doc_ids.astype("<i8").tobytes() + missing.astype("u1").tobytes() + ends.astype("<i8").tobytes() + Codes.of(ids).written()
    return _HEAD.pack(_MAGIC, _HEAD.size + len(body), len(doc_ids), len(ids)) + body


def segments(content: memoryview) -> Iterator[tuple[pa.Array, np.ndarray, memoryview]]:
    """The doc_ids, the ends of their ids and the written codes of each segment of a file."""
    at = 0
    while at < len(content):
        magic, size, n, _ = _HEAD.unpack_from(content, at)
        if magic != _MAGIC or at + size > len(content):
            raise ValueError(f"no whole segment of token ids at byte {at}")
        body = at + _HEAD.size
        doc_ids, missing, ends = (np.frombuffer(content, kind, n, body + n * skip) for kind, skip in (("<i8", 0), ("u1", 8), ("<i8", 9)))
        yield pa.array(doc_ids, mask=missing > 0), ends, content[body + 17 * n : at + size]
        at += size + 1


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, memoryview]]:
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            yield name.as_py(), memoryview(content.as_buffer())


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, content in _files(batches):
        found = [(d[0].as_py(), d[-1].as_py(), int(ends[-1])) for d, ends, _ in segments(content)]
        if found:
            row = {"file": name, "first": found[0][0], "last": found[-1][1], "n": sum(n for *_, n in found)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("n", pa.int64())]))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, content in _files(batches):
        before = 0
        for doc_ids, ends, written in segments(content):
            ids = Codes.read(written)[np.arange(ends[-1])].astype("<u4").tobytes()
            starts = np.concatenate(([0], ends[:-1]))
            texts = pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ends)), doc_ids, pa.array(starts + before), pa.array(ends - starts), texts], names=["file", "doc_id", "at", "n_tokens", "ids"]
            )
            before += int(ends[-1])
