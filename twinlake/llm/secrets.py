"""Secrets in texts: known forms, and strings too random to be words.

Passwords, tokens and keys with a known form are found by patterns. Others betray
themselves by their letters: a window slides over each long string of one character
class, and where the Shannon entropy of its characters is near that of random ones, the
string is reported, unless it is on the list of harmless forms.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.llm.words import slices
from twinlake.sources.catalog import read_table

#: Known forms: pattern, and the group with the least number of characters that it must have.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
WINDOW = 20                # characters
#: Character classes with the bits a character from which a window counts as random. Random
#: windows have about 3.4, 4.0 and 4.1 bits, words 3.5 at most in the last class.
CLASSES = {"0-9a-f": 2.9, "0-9A-Z": 3.6, "0-9A-Za-z+/_=-": 3.75}
#: Strings that look random and are harmless.
HARMLESS = (
    r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}",                # identifiers of records
    r"[-+/_=]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})(?:[-+/_=]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8}))*[-+/_=]*",    # words, dates and paths
)
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: What every text with a secret has; a quick look spares all others the patterns.
_ANY = f"(?i)password|passwd|secret|token|api_?key|[0-9A-Za-z+/_=-]{{{WINDOW}}}"
_FORMS = [(kind, re.compile(pattern, re.ASCII), group, least) for kind, (pattern, group, least) in FORMS.items()]
_CLASSES = [(re.compile(f"[{letters}]{{{WINDOW},}}"), bits) for letters, bits in CLASSES.items()]
_TERM = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def random_stretches(letters: str, bits: float) -> list[tuple[int, int]]:
    """Where windows of WINDOW characters have both letters and digits and an entropy of
    ``bits`` or more; windows that meet are one stretch. The counts are kept from window to
    window: each step takes one character out and one in."""
    counts: dict[str, int] = {}
    digits, total, found = 0, 0.0, []
    for at, new in enumerate(letters):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        digits += new.isdigit()
        start = at - WINDOW + 1
        if start < 0:
            continue
        if 0 < digits < WINDOW and math.log2(WINDOW) - total / WINDOW >= bits - 1e-9:
            if found and start <= found[-1][1]:
                found[-1] = found[-1][0], at + 1
            else:
                found.append((start, at + 1))
        old = letters[start]
        n = counts[old]
        counts[old] = n - 1
        total -= _TERM[n] - _TERM[n - 1]
        digits -= old.isdigit()
    return found


def spans_of(text: str, harmless: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in a text, by start and then in the order of FORMS.
    Random strings (kind ``entropy``) inside one of a known form aren't reported again."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(_FORMS):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = [(start, end) for start, _, end, _ in found]
    random = set()
    for pattern, bits in _CLASSES:
        for m in pattern.finditer(text):
            if harmless.fullmatch(m[0]) or m[0] in _ALPHABET:
                continue
            random |= {(m.start() + a, m.start() + b) for a, b in random_stretches(m[0], bits)}
    covered = -1
    for start, end in sorted(random, key=lambda s: (s[0], -s[1])):
        if end > covered and not any(a <= start and end <= b for a, b in known):
            found.append((start, len(_FORMS), end, "entropy"))
            covered = end
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", harmless: Sequence[str] = HARMLESS) -> DataFrame:
    """(key, spans): for each row its secrets as (kind, start, end), in characters, end exclusive.

    Kinds are those of FORMS and ``entropy``. ``harmless`` are patterns of whole strings
    that are never reported for their entropy; known forms are always reported. A NULL or
    empty text has no spans. Repeated rows are searched each; an empty table gives an empty
    result; other columns don't matter.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile("|".join(f"(?:{p})" for p in harmless) or r"(?!)")
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                suspect = pc.fill_null(pc.match_substring_regex(texts, _ANY), False)
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t.as_py(), allowed)] if hit else []
                         for t, hit in zip(texts, suspect.to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(spans, _SPANS)], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(search, f"key {kind}, spans array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("key", key))


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: their number by known form, all spans as text, and a
    checksum of those with a known form."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[number(kind) for kind in FORMS],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
