"""How the tokens of two vocabularies cover the same text.

A byte-level vocabulary and a piece vocabulary cut a text at different places. Both
libraries tell which characters a token spans, which settles every token that ends between
characters; where several tokens share one character, their own bytes say where they end.
Two tokens that overlap are linked, and how many documents link the same two ids tells
which id of one vocabulary stands for which of the other.

No token of either vocabulary crosses a single space between two words, so words are
aligned once and found again in a bounded table of each worker.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.runtime import shared_dir
from twinlake.llm import bpe
from twinlake.llm.words import slices
from twinlake.sources.catalog import read_table

WORDS_KEPT = 300_000       # words that a worker remembers
LINE = 200                 # words that are given to the libraries at once
#: Pairs of ids that are sent to every executor at most: those that make up at least this share of all links.
COMMON_PAIRS = 1 << 20

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_INNER_SPACE = re.compile("[^▁]▁")


def _bytes_of_symbols() -> dict[str, bytes]:
    """What each character of a byte-level token stands for: printable bytes for themselves,
    the others for the characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): bytes([b]) for b in printable} | {chr(256 + i): bytes([b]) for i, b in enumerate(others)}


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in one array, and the list that each is from."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), np.repeat(np.arange(len(lists)), sizes)


class Aligner:
    """Aligns words and remembers them."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        symbols = _bytes_of_symbols()
        self.a_bytes = {i: b"".join(symbols.get(c, b"") for c in t) for t, i in self.a.get_vocab().items()}
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else b"" if b.is_control(i) or b.is_unknown(i)
                        else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # An id within its group, as the last one of A and as the last one of B.
        self.shown = np.array([[b"%d%s" % (i, end) for i in range(max(len(self.a_sizes), len(names)))] for end in (b",", b"|", b";")], object)
        self.by_word = not any(_INNER_SPACE.search(p) for p in names)
        self.forget()

    def forget(self) -> None:
        """Start the table of words anew. For word w: ``sizes[6 * w:]`` has its tokens in
        both vocabularies, groups, links, whether its bytes are right, and where in
        ``links`` its id pairs start; ``groups[w]`` is the text of its groups, each with a ; after it."""
        self.place: dict[str, int] = {}
        self.sizes, self.links, self.groups = array("q"), array("q"), []

    def words(self, text: str) -> list[str]:
        return _BETWEEN_WORDS.split(text) if self.by_word else [text]

    def learn(self, words: list[str]) -> None:
        """Align all words that aren't known yet, many of them joined to one line."""
        new = [w for w in dict.fromkeys(words) if w not in self.place]
        plain = [w for w in new if w and w == w.strip()]
        odd = set(new).difference(plain)
        self._learn([plain[i:i + LINE] for i in range(0, len(plain), LINE)] + [[w] for w in new if w in odd])

    def _learn(self, lines: list[list[str]]) -> None:
        if not lines:
            return
        texts = [" " + " ".join(line) for line in lines]
        in_a = self.a.encode_batch(texts, add_special_tokens=False)
        in_b = [p.pieces for p in self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)]
        a, of_a = _flat([e.ids for e in in_a])
        spans = np.fromiter(chain.from_iterable(chain.from_iterable([e.offsets for e in in_a])), np.int64, 2 * len(a)).reshape(-1, 2)
        of_b = np.repeat(np.arange(len(lines)), np.fromiter(map(len, in_b), np.int64, len(lines)))
        b, b_upto = [np.array(x, np.int64) for x in ([p.id for pieces in in_b for p in pieces], [p.end for pieces in in_b for p in pieces])]
        if not self._same("".join(texts), a, b):
            at, bt = [np.searchsorted(of, np.arange(len(lines) + 1)).tolist() for of in (of_a, of_b)]
            right = np.array([self._same(t, a[at[i]:at[i + 1]], b[bt[i]:bt[i + 1]]) for i, t in enumerate(texts)])
            wrong = [line for line, good in zip(lines, right) if not good]
            self._learn([[w] for line in wrong if len(line) > 1 for w in line])
            # The documents of wrong words have no alignment: that they are wrong is all that counts.
            alone = [line[0] for line in wrong if len(line) == 1]
            self._add(alone, np.zeros((len(alone), 5), np.int64), [b""] * len(alone))
            lines, texts = [[x for x, good in zip(column, right) if good] for column in (lines, texts)]
            number = np.cumsum(right) - 1
            kept_a, kept_b = right[of_a], right[of_b]
            a, spans, of_a = a[kept_a], spans[kept_a], number[of_a[kept_a]]
            b, b_upto, of_b = b[kept_b], b_upto[kept_b], number[of_b[kept_b]]
        if lines:
            self._align([w for line in lines for w in line], texts, a, of_a, spans, b, of_b, b_upto)

    def _same(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        return b"".join(map(self.a_bytes.__getitem__, a.tolist())) == text.encode() == b"".join(map(self.b_bytes.__getitem__, b.tolist()))

    def _add(self, words: list[str], sizes: np.ndarray, groups: list[bytes]) -> None:
        starts = len(self.links) + np.cumsum(sizes[:, 3]) - sizes[:, 3]
        self.place.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.sizes.frombytes(np.column_stack([sizes, starts]).tobytes())
        self.groups += groups

    def _align(self, words: list[str], texts: list[str], a: np.ndarray, of_a: np.ndarray, spans: np.ndarray, b: np.ndarray,
               of_b: np.ndarray, b_upto: np.ndarray) -> None:
        """``a`` and ``b`` are the ids of all lines, ``of_a`` and ``of_b`` their lines. ``spans``
        count characters of a line, ``b_upto`` its bytes without the first space."""
        blob = np.frombuffer("".join(texts).encode(), np.uint8)
        place = np.append(np.flatnonzero((blob & 0xC0) != 0x80), len(blob))        # byte at which each character starts
        char = np.cumsum([0, *map(len, texts)])
        first = place[char]

        # A token of A ends within a character if the next one starts before its end; one of
        # B if it ends where the one before it did. The tokens' own bytes tell where exactly.
        within = np.append((spans[1:, 0] < spans[:-1, 1]) & (of_a[1:] == of_a[:-1]), False)
        a_ends = np.where(within, np.cumsum(self.a_sizes[a]), place[char[of_a] + spans[:, 1]])
        begun = np.append(0, np.where(of_b[1:] == of_b[:-1], b_upto[:-1], 0))
        b_ends = np.where(b_upto == begun, np.cumsum(self.b_sizes[b]), first[of_b] + 1 + b_upto)

        # Between two neighbouring ends of either vocabulary lies the overlap of one pair of tokens.
        ends = np.union1d(a_ends, b_ends)
        pairs = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group = np.searchsorted(cuts, np.concatenate([a_ends, b_ends])) * 2
        group[len(a):] += 1
        order = np.argsort(group, kind="stable")
        last = np.append(group[order][1:] != group[order][:-1], True)
        shown = self.shown[np.where(last, 1 + (group[order] & 1), 0), np.concatenate([a, b])[order]].tolist()

        borders = place[np.cumsum([0, *[len(w) + 1 for w in words]])]
        sizes = [np.diff(np.searchsorted(x, borders, "right")) for x in (a_ends, b_ends, cuts, ends)] + [np.ones(len(words), np.int64)]
        upto = np.cumsum(sizes[0] + sizes[1]).tolist()
        self._add(words, np.column_stack(sizes), [b"".join(shown[i:j]) for i, j in zip([0, *upto], upto)])
        self.links.frombytes(pairs.tobytes())

    def documents(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """For each text its tokens in both vocabularies, groups and links; the checksum of
        its groups; and for all texts (text, pair of ids, links) of each distinct pair."""
        if len(self.groups) > WORDS_KEPT:
            self.forget()
        split = [self.words(t) if t else [] for t in texts]
        self.learn([w for words in split for w in words])
        found = [[self.place[w] for w in words] for words in split]
        sizes = np.frombuffer(self.sizes, np.int64).reshape(-1, 6)
        of = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        word = np.fromiter((w for f in found for w in f), np.int64, len(of))
        totals = np.zeros((len(texts), 5), np.int64)
        np.add.at(totals, of, sizes[word, :5])
        right = totals[:, 4] == np.bincount(of, minlength=len(texts))
        totals[~right] = 0
        checksums = [hashlib.sha256(b"".join([self.groups[w] for w in f])[:-1]).hexdigest() if f and r else ""
                     for f, r in zip(found, right.tolist())]

        # Distinct words of a text first, then distinct pairs of ids.
        kept = right[of]
        words, times = np.unique(of[kept] << 32 | word[kept], return_counts=True)
        of, word = words >> 32, words & 0xFFFFFFFF
        n = sizes[word, 3]
        at = np.repeat(sizes[word, 5] - np.cumsum(n) + n, n) + np.arange(n.sum())
        names, pair = np.unique(np.frombuffer(self.links, np.int64)[at] if len(at) else np.zeros(0, np.int64), return_inverse=True)
        distinct, back = np.unique(np.repeat(of, n) << 32 | pair, return_inverse=True)
        links = np.bincount(back, np.repeat(times, n), len(distinct)).astype(np.int64)
        return totals[:, :4], checksums, (distinct >> 32, names[distinct & 0xFFFFFFFF], links)


_LOADED: dict[tuple[int, int], Aligner] = {}


def _aligner(byte_level, pieces) -> Aligner:
    blobs = byte_level.value[1], pieces.value[1]
    key = tuple(map(len, blobs))
    if key not in _LOADED:
        _LOADED[key] = Aligner(*blobs)
    return _LOADED[key]


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, key, n_a, n_b, n_groups, n_links, groups_sha256, a, b, links): the alignment of
    each row's text in the vocabularies of the files ``byte_level`` (``.json``, A) and
    ``pieces`` (``.model``, B).

    A group is the shortest run of tokens that starts and ends at the same places in both
    vocabularies. ``a`` and ``b`` are the distinct linked ids, and ``links`` how often each
    pair occurs. ``groups_sha256`` is of ``a1,a2|b1;a3|b2,b3``. A text that is NULL or
    empty, or that the tokens of either vocabulary don't give back, has none of these: 0,
    '' and empty lists. ``row`` tells repeated rows apart; an empty table gives an empty
    result; other columns don't matter.
    """
    spark = docs.sparkSession
    shipped = bpe.ship(spark, byte_level), bpe.ship(spark, pieces)
    names = ["row", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "links"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shipped)
        for batch in batches:
            for part in slices(batch, "text"):
                totals, checksums, (of, pairs, links) = aligner.documents(part.column("text").to_pylist())
                ends = pa.array(np.searchsorted(of, np.arange(part.num_rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs >> 32, pairs & 0xFFFFFFFF, links)]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("key"), *map(pa.array, totals.T.copy()),
                                                  pa.array(checksums, pa.string()), *lists], names)

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.monotonically_increasing_id().alias("row"), docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(work, f"row long, key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                              "a array<int>, b array<int>, links array<int>"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): in how many rows of ``aligned`` two ids are linked, and whether
    no other id is linked to ``a`` in more."""
    counted = (aligned.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).select("pair.*")
               .groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")))
    most = counted.groupBy(F.col("a").alias("of")).agg(F.max("documents").alias("most"))
    return (counted.join(most, F.col("a") == F.col("of"))
            .select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")))


def count_links(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of :func:`align` up to ``groups_sha256``, with ``n_best``, the links whose B
    id is the one most documents link to their A id, and ``count_sum``, the documents that
    hold a link's two ids linked, summed over links."""
    spark = docs.sparkSession
    made = f"{shared_dir(spark)}/alignment-{uuid.uuid4().hex}"
    align(docs, byte_level, pieces, key, text).write.parquet(f"{made}/documents")
    aligned = spark.read.parquet(f"{made}/documents")
    pair_counts(aligned).write.parquet(f"{made}/pairs")
    pairs = spark.read.parquet(f"{made}/pairs")

    # Fewer than COMMON_PAIRS pairs can hold so many of all rows; they are looked up
    # where the documents are. Each of the others has too few rows to fill a task.
    total = pairs.agg(F.sum("documents")).first()[0] or 0
    common = F.broadcast(pairs.where(F.col("documents") > total // COMMON_PAIRS))
    links = (aligned.select("row", F.explode(F.arrays_zip("a", "b", "links")).alias("link")).select("row", "link.*"))
    rare = pairs.where(F.col("documents") <= total // COMMON_PAIRS)

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("links") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("links") * F.col("documents")).alias("count_sum"))

    sums = (summed(links.join(common, ["a", "b"])).union(summed(links.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"])))
            .groupBy(F.col("row").alias("of")).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.join(sums, F.col("row") == F.col("of"), "left")
            .select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                    F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum")))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in the byte-level and the piece vocabulary, aligned."""
    return count_links(read_table(spark, folder, "documents"), bpe.vocabulary_path("byte_bpe_50k.json"),
                       bpe.vocabulary_path("piece_bpe_32k.model"))
