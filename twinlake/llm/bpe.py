"""Token ids of texts, equal to those of the vocabulary's own library.

``.json`` files belong to the tokenizers library, ``.model`` files to sentencepiece. A
plain byte-level BPE file is run by tiktoken, which gives the same ids several times
faster. Long texts are cut at single spaces between words: no token crosses such a
place, so a cut text has the same ids as a whole one.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
from pyspark.sql import SparkSession

#: The split pattern of byte-level BPE files with ``use_regex``.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_TEXT = 1 << 16        # characters in a part of a long text

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: environment TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship(spark: SparkSession, path: str):
    """The file's name and bytes as a broadcast variable: executors need no copy of it."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast((os.path.basename(path), f.read()))


def safe_parts(text: str, limit: int) -> list[str]:
    """A text cut before spaces between two words, into parts of about ``limit``
    characters or more where it has no such space. Joined, the parts are the text."""
    parts, at = [], 0
    while len(text) - at > limit:
        cut = _BETWEEN_WORDS.search(text, at + limit)
        if not cut:
            break
        parts.append(text[at:cut.start()])
        at = cut.start()
    return [*parts, text[at:]]


def _byte_level(spec: dict):
    """The file as a tiktoken encoding, or None if it isn't plain byte-level BPE whose
    merges are in the order of their ids."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before.get("add_prefix_space") and not spec.get("normalizer")
             and not model.get("dropout") and not model.get("ignore_merges"))
    if not plain:
        return None
    vocab = model["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    made = [vocab[a + b] for a, b in pairs]
    if made != sorted(made):
        return None
    import tiktoken

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocab.items() if t not in special}
    return tiktoken.Encoding("from_json", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})


class Tokenizer:
    """Encodes texts as the library of the file does, without begin, end or added
    special tokens; special strings inside a text are handled as the library's default."""

    def __init__(self, name: str, blob: bytes):
        self.fast, self.special, self.model = None, None, name.endswith(".model")
        if self.model:
            import sentencepiece

            self.library = sentencepiece.SentencePieceProcessor(model_proto=blob)
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer as Library

        spec = json.loads(blob)
        self.library = Library.from_str(blob.decode())
        self.library.no_truncation()
        self.library.no_padding()
        self.fast = _byte_level(spec)
        if words := [re.escape(t["content"]) for t in spec.get("added_tokens", [])]:
            self.special = re.compile("|".join(words))

    def ids(self, text: str) -> np.ndarray:
        """The ids as little-endian unsigned 32-bit numbers."""
        parts = safe_parts(text, LONG_TEXT)
        found = [self._part(part[1:] if i and self.model else part) for i, part in enumerate(parts)]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def _part(self, text: str) -> np.ndarray:
        if self.model:  # the library itself puts a space before a text
            return np.array(self.library.encode(text), "<u4")
        if self.fast is None or self.special and self.special.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=())


_LOADED: dict[str, Tokenizer] = {}


def loaded(shipped) -> Tokenizer:
    """The tokenizer of a shipped file, built once in each worker process."""
    name, blob = shipped.value
    key = f"{name}:{len(blob)}"
    if key not in _LOADED:
        _LOADED[key] = Tokenizer(name, blob)
    return _LOADED[key]
