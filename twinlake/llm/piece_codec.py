"""SentencePiece encoding and decoding of texts of any length.

The best segmentation of a text is the path with the greatest sum of piece scores. A
giant text is split into chunks. A piece may cross the border of two chunks, so a chunk
has several boundary states: how many characters the piece that crosses reaches into the
next one. For each pair of states at its two ends, a chunk yields its best score. These
max-plus transfer matrices combine associatively; once the states at all borders are
known, every chunk is traced back on its own.

Pieces never cross a single space but to start with it. So within a chunk only what lies
before its first word border and after its last one depends on the states, and what lies
between is the library's to encode.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.llm import bpe
from twinlake.llm.words import slices
from twinlake.sources.catalog import read_table

CHUNK = 1 << 15            # characters
CUT_AT_ONCE = 16           # chunks of a long text held beside it
IDS_AT_ONCE = 1 << 17      # ids turned into Python numbers at a time
SPACE = "▁"           # stands for a space in pieces
_NEVER = -1e30


def _varint(blob: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (blob[at] & 127) << shift
        shift, at = shift + 7, at + 1
        if blob[at - 1] < 128:
            return value, at


def _fields(blob: bytes, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """(number, start, end) of each field's value in a protocol buffer message."""
    while start < end:
        key, at = _varint(blob, start)
        if key & 7 == 2:
            size, at = _varint(blob, at)
        elif key & 7 == 0:
            size = _varint(blob, at)[1] - at
        else:
            size = 8 if key & 7 == 1 else 4
        yield key >> 3, at, at + size
        start = at + size


def best_path_model(blob: bytes) -> bytes:
    """The model file as one that takes the best path by score.

    A vocabulary of merged pairs has ranks for scores, which are no log probabilities.
    They are replaced by what Zipf's law says of a piece of that rank, -log(rank + 2);
    the pieces and their ids stay.
    """
    out = bytearray(blob)
    fields = list(_fields(blob, 0, len(blob)))
    pieces = [x[1:] for x in fields if x[0] == 1]
    kind = next((at for number, start, end in fields if number == 2
                 for inner, at, _ in _fields(blob, start, end) if inner == 3), None)
    if kind is not None and blob[kind] == 2:            # 1 takes the best path, 2 merges pairs
        out[kind] = 1
        for start, end in pieces:
            for inner, at, _ in _fields(blob, start, end):
                if inner == 2:
                    rank = min(-struct.unpack_from("<f", blob, at)[0], len(pieces))
                    struct.pack_into("<f", out, at, -math.log(max(rank, 0) + 2))
    return bytes(out)


class Codec:
    """Pieces, scores and bytes of a ``.model`` file."""

    def __init__(self, blob: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=best_path_model(blob))
        n = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(n)]
        scores = [self.library.get_score(i) for i in range(n)]
        plain = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.id_of = {pieces[i]: i for i in plain}
        self.score = np.array(scores)
        self.unknown = min(scores[i] for i in plain) - 10
        self.longest = max(map(len, self.id_of))
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in range(n) if self.library.is_byte(i)}
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else b"" if self.library.is_control(i)
                         else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]

    def paths(self, text: str, start: int) -> tuple[np.ndarray, list[int]]:
        """For each place of ``text``, the best score of a path from ``start``, and the place before it."""
        best, back = np.full(len(text) + 1, _NEVER), [-1] * (len(text) + 1)
        best[start] = 0
        for end in range(start + 1, len(text) + 1):
            for begin in range(max(start, end - self.longest), end):
                if best[begin] > _NEVER:
                    found = self.id_of.get(text[begin:end])
                    more = self.score[found] if found is not None else self.unknown if end - begin == 1 else _NEVER
                    if more > _NEVER and best[begin] + more > best[end]:
                        best[end], back[end] = best[begin] + more, begin
        return best, back

    def trace(self, text: str) -> list[int]:
        """The ids of the best path through all of ``text``, in which a space is SPACE."""
        _, back = self.paths(text, 0)
        cuts = [len(text)]
        while cuts[-1]:
            cuts.append(back[cuts[-1]])
        ids: list[int] = []
        for a, b in zip(cuts[::-1], cuts[-2::-1]):
            found = self.id_of.get(text[a:b])
            ids += [found] if found is not None else [self.byte_ids[x] for x in text[a:b].encode()] if self.byte_ids else [
                self.library.unk_id()]
        return ids

    def borders(self, text: str, upto: int) -> tuple[int, int]:
        """The first and last place within ``upto`` at which a word starts with its space:
        no piece crosses it. (-1, -1) if there is none."""
        def border(at: int) -> bool:
            return text[at - 1] != SPACE and text[at + 1:at + 2] not in ("", SPACE)

        first = text.find(SPACE, self.longest)
        while first != -1 and not border(first):
            first = text.find(SPACE, first + 1)
        last = text.rfind(SPACE, 0, upto)
        while last > 0 and not border(last):
            last = text.rfind(SPACE, 0, last)
        return (first, last) if 0 < first <= last else (-1, -1)

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The chunk ``text[:size]`` as a matrix of best scores by the states at both ends.
        ``text`` goes on for as far as a piece can reach. What is the same for all pairs of
        states is left out of the scores: it doesn't change which is best."""
        states = self.longest
        out = np.full((states, states), _NEVER)
        first, last = self.borders(text, size)
        if first < 0:
            for i in range(min(states, size + 1)):
                out[i] = self._ends(text, i, size)
            return out
        head = np.array([self.paths(text[:first], i)[0][first] for i in range(states)])
        return head[:, None] + self._ends(text[last:], 0, size - last)[None, :]

    def _ends(self, text: str, start: int, size: int) -> np.ndarray:
        """Best scores from ``start`` to each place from ``size`` on, of paths whose last piece begins before ``size``."""
        out = np.full(self.longest, _NEVER)
        best, _ = self.paths(text[:size], start)
        if start <= size:
            out[0] = best[size]
        for reach in range(1, min(self.longest, len(text) - size + 1)):
            for begin in range(max(start, size + reach - self.longest), size):
                found = self.id_of.get(text[begin:size + reach])
                if found is not None and best[begin] > _NEVER:
                    out[reach] = max(out[reach], best[begin] + self.score[found])
        return out

    def encode_between(self, text: str) -> list[int]:
        """The ids of a stretch that starts and ends between pieces."""
        first, last = self.borders(text, len(text))
        if first < 0:
            return self.trace(text)
        middle = self.library.encode(text[first + 1:last].replace(SPACE, " ")) if last > first else []
        return self.trace(text[:first]) + middle + self.trace(text[last:])


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring stretches: the max-plus product, associative."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at the start of each chunk, and 0 at the end, on the best path through all."""
    after = [np.where(np.arange(len(matrices[-1])) == 0, 0.0, _NEVER)]
    for m in matrices[:0:-1]:
        ahead = (m + after[-1][None, :]).max(1)
        after.append(ahead - ahead.max())
    states = [0]
    for m, ahead in zip(matrices, after[::-1]):
        states.append(int(np.argmax(m[states[-1]] + ahead)))
    return states


_LOADED: dict[int, Codec] = {}


def _codec(shipped) -> Codec:
    blob = shipped.value[1]
    if len(blob) not in _LOADED:
        _LOADED[len(blob)] = Codec(blob)
    return _LOADED[len(blob)]


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """(key, chunk, ids): the ids of each text's best segmentation, in chunks from 0 on; texts
    of up to ``chunk`` characters have one. ``vocabulary`` is the path of a ``.model`` file.

    A NULL or empty text has one chunk without ids. Repeated rows are encoded each, also
    under the same key; an empty table gives an empty result; other columns don't matter.
    """
    shipped = bpe.ship(docs.sparkSession, vocabulary)
    reach = _codec(shipped).longest
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [codec.library.encode(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.zeros(len(ids), np.int32)), pa.array(ids, pa.list_(pa.int32()))],
                    ["key", "chunk", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for row, spaced in enumerate(part.column("text").to_pylist()):
                    for at in range(0, len(spaced), CUT_AT_ONCE * chunk):
                        starts = range(at, min(at + CUT_AT_ONCE * chunk, len(spaced)), chunk)
                        alike = [part.column(c)[row] for c in ("key", "digest")]
                        yield pa.RecordBatch.from_arrays(
                            [*[pa.array([x.as_py()] * len(starts), x.type) for x in alike],
                             pa.array([i // chunk for i in starts], pa.int32()),
                             pa.array([spaced[i:i + chunk + reach] for i in starts], pa.string())],
                            ["key", "digest", "chunk", "text"])

    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, f"key {kind}, chunk int, ids array<int>")
    # The library puts a space before a text, and so do the chunks. Equal texts have equal
    # states, so a text is known by its digest.
    chunks = (rows.where(F.length("text") > chunk)
              .select("key", F.sha2("text", 256).alias("digest"), F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("text"))
              .mapInArrow(cut, f"key {kind}, digest string, chunk int, text string")
              .repartition("digest", "chunk"))

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [codec.transfer(t, min(chunk, len(t))).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found, pa.binary())], ["digest", "chunk", "matrix"])

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        states = border_states([np.frombuffer(m).reshape(reach, reach) for m in table.column("matrix").to_pylist()])
        return pa.table({"of": table.column("digest"), "at": table.column("chunk"), "first": pa.array(states[:-1], pa.int32()),
                         "next": pa.array(states[1:], pa.int32())})

    states = (chunks.select("digest", "chunk", "text").dropDuplicates(["digest", "chunk"])
              .mapInArrow(transfers, "digest string, chunk int, matrix binary")
              .groupBy("digest").applyInArrow(settle, "of string, at int, first int, next int"))

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [codec.encode_between(t[a:min(chunk, len(t)) + b]) for t, a, b in
                       zip(*[part.column(c).to_pylist() for c in ("text", "first", "next")])]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(ids, pa.list_(pa.int32()))], ["key", "chunk", "ids"])

    long = (chunks.join(states, (F.col("digest") == F.col("of")) & (F.col("chunk") == F.col("at")))
            .select("key", "chunk", "text", "first", "next").mapInArrow(back, f"key {kind}, chunk int, ids array<int>"))
    return short.union(long).withColumnRenamed("key", key)


def _by_ids(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about IDS_AT_ONCE ids in all, one row at least."""
    total = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + IDS_AT_ONCE, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``encoded`` (of :func:`encode`) with ``text``, what each chunk's ids stand for; a
    document's chunks in their order are its text."""
    shipped = bpe.ship(encoded.sparkSession, vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _codec(shipped).bytes_of
        for batch in batches:
            for part in _by_ids(batch):
                texts = [b"".join(map(table.__getitem__, ids))[chunk == 0:].decode("utf-8", "replace")
                         for chunk, ids in zip(part.column("chunk").to_pylist(), part.column("ids").to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [key, "chunk", "ids", "text"])

    return encoded.select(key, "chunk", "ids").mapInArrow(
        read, f"`{key}` {encoded.schema[key].dataType.simpleString()}, chunk int, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chunks with the number and checksum of their ids, and the checksum
    of the text that the ids decode to."""
    path = bpe.vocabulary_path("piece_bpe_32k.model")
    read = decode(encode(read_table(spark, folder, "documents"), path), path)
    return read.select("doc_id", "chunk", F.size("ids").cast("long").alias("n_tokens"),
                       F.crc32(F.array_join("ids", " ")).alias("ids_crc32"),
                       F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
