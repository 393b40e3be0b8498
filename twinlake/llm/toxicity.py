"""Toxicity of texts that may hide their words.

Insults are written around filters: digits and signs for letters, letters set apart,
letters repeated. The text as written is taken as what a noisy channel made of the text
as meant. For each suspicious stretch, the letters that each character may stand for form
a lattice; the path with the best sum of channel costs and of a character language model
of the whole corpus is the restored word (Viterbi). Restored texts are scored by words and
word beginnings that labelled texts show to go with toxicity.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.llm.words import Words, mix, prefix_hashes, slices, split_buffer, text_buffer
from twinlake.sources.catalog import read_table, table_path

LABELLED_ROWS = 20_000     # labelled texts learned from at most
THRESHOLD = 0.3
PREFIXES = (4, 5, 6, 8)    # bytes of word beginnings that count as features
PRIOR_ROWS = 4.0           # weight of the overall toxic share in a feature's own share

# The letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c"}
SEPARATORS = " \t\n.,:;/~*_=-"
# Channel costs: a sign for a letter, a sign of no meaning, a letter held, a separator that does part words.
SWAP, DROP, REPEAT, PART = 1.0, 2.0, 1.0, 2.0
LETTERS = 28                               # 0: between words, 1-26: a-z, 27: any other letter
GRAM = 4                                   # letters of the language model

_SIGNS = re.escape("".join(STANDS_FOR))
_LETTER = r"[^\W\d_]"
_ONE = rf"(?:{_LETTER}|[{_SIGNS}])"
_INSIDE = rf"(?:[^\W_]|[{_SIGNS}])"
#: Single letters or signs set apart, or a word that has a sign or the same letter twice in a row.
_STRETCH = re.compile(rf"(?<![{_SIGNS}\w]){_ONE}(?:[{re.escape(SEPARATORS)}]+{_ONE}(?!{_INSIDE})){{2,}}"
                      rf"|(?<![{_SIGNS}\w])[{_SIGNS}\w]*?(?:[{_SIGNS}]|({_LETTER})\1)[{_SIGNS}\w]*")
_CODE = np.zeros(256, np.uint8)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[192:] = 27
_CLEAN = np.full(256, 32, np.uint8)         # lower-case letters and bytes of others stay
_CLEAN[97:123] = _CLEAN[65:91] = np.arange(97, 123)
_CLEAN[128:] = np.arange(128, 256)


def letter_counts(texts: DataFrame) -> np.ndarray:
    """How often each sequence of GRAM letters occurs in column ``text`` of all rows."""
    size = LETTERS**GRAM

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                letters = _CODE[data]
                letters = letters[(data < 128) | (data >= 192)].astype(np.int32)
                n = max(len(letters) - GRAM + 1, 0)
                code = letters[:n]
                for k in range(1, GRAM):
                    code = code * LETTERS + letters[k:k + n]
                total += np.bincount(code, minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["code", "n"])

    rows = texts.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[rows.column("code").to_numpy()] = rows.column("n").to_numpy()
    return out


def language_model(counts: np.ndarray) -> np.ndarray:
    """Cost (negative log probability) of a letter after the GRAM - 1 before it, as a flat
    table by all GRAM letters; each order is smoothed with the one below."""
    table = counts.reshape((LETTERS,) * GRAM)
    chance = np.full(LETTERS, 1 / LETTERS)
    for order in range(1, GRAM + 1):
        seen = table.sum(axis=tuple(range(GRAM - order))) if order < GRAM else table
        chance = (seen + 5 * chance) / (seen.sum(-1, keepdims=True) + 5)
    return -np.log(chance).ravel().astype(np.float32)


def _letter_code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def decode(written: str, model: np.ndarray) -> str:
    """The likeliest word behind a lower-case stretch of text."""
    # A path's text is its last letter with the text before it, so that long stretches aren't copied.
    paths: dict[tuple[int, str], tuple[float, tuple | None]] = {(0, ""): (0.0, None)}
    keep = LETTERS ** (GRAM - 1)
    word = len(written.rstrip("!"))            # exclamation marks at the end may be just that

    def step(new, state, last, cost, text):
        if (state, last) not in new or new[state, last][0] > cost:
            new[state, last] = cost, text

    for at, sign in enumerate(written):
        new: dict[tuple[int, str], tuple[float, tuple | None]] = {}
        if sign in STANDS_FOR:
            options = [(letter, SWAP) for letter in STANDS_FOR[sign]]
        else:
            options = [(sign, 0.0)] if sign.isalpha() else []
        for (state, last), (cost, text) in paths.items():
            if not sign.isalpha():
                step(new, state, last, cost + (0.0 if sign in SEPARATORS or at >= word else DROP), text)
            if sign in SEPARATORS and text:
                step(new, state * LETTERS % keep, " ", cost + PART + float(model[state * LETTERS]), (text, " "))
            for letter, more in options:
                if letter == last:
                    step(new, state, last, cost + more + REPEAT, text)
                after = state * LETTERS + _letter_code(letter)
                step(new, after % keep, letter, cost + more + float(model[after]), (text, letter))
        paths = new
    text = min((cost + float(model[state * LETTERS]), at, text) for at, ((state, _), (cost, text)) in enumerate(paths.items()))[2]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def lower_letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with letters in lower case (of ASCII and Latin-1) and a space for any
    other ASCII character."""
    clean = _CLEAN[data]
    # Upper-case letters of Latin-1 are 32 below their lower-case forms in the second byte.
    clean[1:] += ((data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] != 0x97)).astype(np.uint8) * np.uint8(32)
    return clean


def restorer(model: np.ndarray):
    """A function that gives the words of a text column: restored, in lower case, and
    parted by whatever is no letter."""
    known = lru_cache(1 << 16)(lambda written: decode(written, model))

    def mend(found: re.Match) -> str:
        return f" {known(found[0])} "

    def restore(column: pa.Array) -> Words:
        texts = [_STRETCH.sub(mend, (t or "").lower()) for t in column.to_pylist()]
        data, offsets = text_buffer(pa.array(texts, pa.large_string()))
        return split_buffer(lower_letters(data), offsets)

    return restore


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The features of each row (words and word beginnings) as 64-bit hashes, with the row
    they belong to."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    size = words.end - words.start
    whole, *begun = prefix_hashes(words, [None, *PREFIXES])
    names, rows = [whole], [row]
    for n, name in zip(PREFIXES, begun):
        longer = np.flatnonzero(size > n)
        names.append(mix(name[longer] + np.uint64(n)))
        rows.append(row[longer])
    return np.concatenate(names), np.concatenate(rows)


def _surprise(n: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """How much better the share bad/n explains these counts than the overall share, as a log likelihood."""
    p = np.clip(bad / np.maximum(n, 1), 1e-12, 1 - 1e-12)
    return np.where(p > share, bad * np.log(p / share) + (n - bad) * np.log((1 - p) / (1 - share)), 0.0)


def _telling(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, share: float, least: float) -> np.ndarray:
    """Of features that occur in texts (pairs text, feature), those that are needed to tell
    toxic texts: the most surprising one, then the most surprising one among texts without
    it, and so on. Other words of a toxic text, or of its copies, are not taken for toxic."""
    chosen, size = [], int(feature.max(initial=-1)) + 1
    whole = _surprise(np.bincount(feature, minlength=size), np.bincount(feature, toxic[text], size), share)
    while len(text):
        value = _surprise(np.bincount(feature, minlength=size), np.bincount(feature, toxic[text], size), share)
        value = np.where(value > least, value + whole, 0.0)      # alike in what is left: the one that tells more in all
        if not value.any():
            break
        chosen.append(int(value.argmax()))
        told = np.zeros(len(toxic), bool)
        told[text[feature == chosen[-1]]] = True
        text, feature = text[~told[text]], feature[~told[text]]
    return np.array(chosen, np.int64)


def learn(labelled: DataFrame, model) -> tuple[np.ndarray, np.ndarray, float]:
    """Features that tell toxic texts, each with the share of toxic texts among those that
    have it, and the overall share. ``labelled`` has columns text and toxic (0 or 1) and a
    bounded number of rows.

    Spark counts all features; those whose share of toxic texts is higher than chance
    explains, given how many features were looked at, are candidates. Of these the needed
    ones are picked on the driver from the texts that hold them."""
    def distinct(part: pa.RecordBatch, restore) -> tuple[np.ndarray, np.ndarray]:
        name, row = features(restore(part.column("text")))
        order = np.lexsort((row, name))
        name, row = name[order], row[order]
        once = np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1]))[:len(name)]
        return name[once], row[once]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(model.value)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
                name, row = distinct(part, restore)
                first = np.flatnonzero(np.append(True, name[1:] != name[:-1])[:len(name)])
                bad = np.add.reduceat(toxic[row], first) if len(first) else first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[first].view(np.int64)), pa.array(np.diff(first, append=len(name))), pa.array(bad)],
                    ["name", "n", "bad"])

    labelled = labelled.select("text", "toxic")
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).first()
    share = ((total["bad"] or 0) + 0.1) / (total["n"] + 1)
    counted = (labelled.mapInArrow(count, "name long, n long, bad long")
               .groupBy("name").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    # A text of 300 words has some 1,000 features; chance passes about one in e^3 of all.
    least = math.log(max(total["n"], 1) * 1000) + 3
    found = counted.where((F.col("bad") > 2) & (F.col("bad") > 2 * share * F.col("n"))).toArrow()
    names, n, bad = (found.column(c).to_numpy() for c in ("name", "n", "bad"))
    kept = np.flatnonzero(_surprise(n, bad, share) > least)
    kept = kept[np.argsort(names[kept].view(np.uint64))]
    names, n, bad = names[kept].view(np.uint64), n[kept], bad[kept]
    if not len(names):
        return names, n.astype(float), share
    candidates = labelled.sparkSession.sparkContext.broadcast(names)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, names = restorer(model.value), candidates.value
        for batch in batches:
            for part in slices(batch, "text"):
                name, row = distinct(part, restore)
                at = np.minimum(np.searchsorted(names, name), len(names) - 1)
                some = names[at] == name
                at, row = at[some].astype(np.int32), row[some]
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(at[order]))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), lists], ["toxic", "held"])

    rows = labelled.mapInArrow(hold, "toxic int, held array<int>").where(F.size("held") > 0).toArrow().combine_chunks()
    held = rows.column("held").combine_chunks()
    needed = _telling(np.repeat(np.arange(len(held)), held.value_lengths().to_numpy()), held.flatten().to_numpy(),
                      rows.column("toxic").to_numpy().astype(float), share, least)
    needed.sort()
    return names[needed], ((bad + PRIOR_ROWS * share) / (n + PRIOR_ROWS))[needed], share


def toxicity(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, restored_words) for each row of ``docs``: the score from 0 to 1 is the
    toxic share of the text's most telling feature, or half the overall share if it has
    none. ``restored_words`` counts its words after restoration.

    ``labelled`` (text, toxic) should be bounded; the language model is counted on all of
    ``docs``. NULL and empty texts have no feature. Repeated rows are scored each.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    context = docs.sparkSession.sparkContext
    model = context.broadcast(language_model(letter_counts(rows)))
    names, shares, overall = learn(labelled, model)
    lexicon = context.broadcast((np.append(names, np.uint64(2**64 - 1)), np.append(shares, 0.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(model.value)
        names, shares = lexicon.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = restore(part.column("text"))
                name, row = features(words)
                at = np.minimum(np.searchsorted(names, name), len(names) - 1)
                found = names[at] == name
                best = np.full(part.num_rows, overall / 2)
                np.maximum.at(best, row[found], shares[at[found]])
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(best), pa.array(np.diff(words.first))],
                                                 ["key", "score", "restored_words"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double, restored_words long").withColumnRenamed("key", key)


def held_out(key: Column) -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.crc32(key.cast("string")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted, restored_words) for every document, learned
    from at most ``rows`` labelled documents outside the held-out quarter."""
    known = (labels.where("toxic is not null").where(~held_out(F.col("doc_id")))
             .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("labelled"), "labelled").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("text", "toxic")
    scored = toxicity(docs, texts)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "restored_words")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def clean_documents(docs: DataFrame, folder: str) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    labels = docs.sparkSession.read.parquet(table_path(folder, "labels"))
    toxic = score_documents(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("toxic_id"))
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")
