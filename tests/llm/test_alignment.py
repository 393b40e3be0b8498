"""Aligned tokens against a plain version that compares bytes of whole texts."""

import hashlib
from collections import Counter, defaultdict

import pytest

from twinlake.llm import alignment, bpe

TEXTS = {
    0: None, 1: "", 2: " ", 3: "one", 4: "One two  three\n\tfour.", 5: "héllo wörld 你好 𐍈𐍈x ﬁ①",
    6: "a▁b is not given back", 7: "<|endoftext|> and </s> are plain text", 8: "naïve  café's \x1f \x85 end ",
    9: "the cat and the dog, " * 300, 10: "unbroken" * 900, 11: "é" * 70 + "   　x", 12: "a\x00b \r\n c", 13: "one",
}


def plain_alignment(texts):
    """Tokens of whole texts, with every pair of tokens that share a byte."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a = Tokenizer.from_file(bpe.vocabulary_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=bpe.vocabulary_path("piece_bpe_32k.model"))
    assert ByteLevel().decode(["Ġh"]) == " h"
    plain = {c: i for i, c in enumerate(
        [*map(chr, range(33, 127)), *map(chr, range(161, 173)), *map(chr, range(174, 256))])}
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    value = {c: visible[i] for c, i in plain.items()} | {chr(256 + i): x for i, x in enumerate(hidden)}
    out, links = {}, {}
    for key, text in texts.items():
        out[key], links[key] = (0, 0, 0, 0, ""), []
        if not text:
            continue
        x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        xs = [bytes(value[c] for c in a.id_to_token(i)) for i in x]
        ys = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in y for p in [b.id_to_piece(i)]]
        if not b"".join(xs) == b"".join(ys) == (" " + text).encode():
            continue
        holder = [(i, None) for i, t in enumerate(xs) for _ in t]
        holder = [(i, j) for (i, _), j in zip(holder, [j for j, t in enumerate(ys) for _ in t])]
        pairs = sorted(set(holder))
        groups, ends = [[[], []]], ({0}, {0})
        for ids, tokens, seen in ((x, xs, ends[0]), (y, ys, ends[1])):
            for t in tokens:
                seen.add(max(seen) + len(t))
        cuts = sorted(ends[0] & ends[1])
        text_of = []
        for start, end in zip(cuts, cuts[1:]):
            inside = [sorted({h[side] for h in holder[start:end]}) for side in (0, 1)]
            text_of.append(",".join(str(x[i]) for i in inside[0]) + "|" + ",".join(str(y[j]) for j in inside[1]))
        out[key] = len(x), len(y), len(text_of), len(pairs), hashlib.sha256(";".join(text_of).encode()).hexdigest()
        links[key] = [(x[i], y[j]) for i, j in pairs]
    return out, links


def expected_rows(texts):
    out, links = plain_alignment(texts)
    documents = Counter(p for found in links.values() for p in set(found))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return {k: (*out[k], sum(documents[p] == most[p[0]] for p in links[k]), sum(documents[p] for p in links[k])) for k in texts}


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 20])
def test_alignment(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)         # 20: most pairs are looked up by a shuffle
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in TEXTS.items()], "doc_id long, text string, a string, row int")
    files = [bpe.vocabulary_path(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = {r.doc_id: tuple(r)[1:] for r in alignment.count_links(docs, *files).collect()}
    assert rows == expected_rows(TEXTS)
    assert sum(r[0] > 0 for r in rows.values()) >= 10
    assert alignment.count_links(docs.where("false"), *files).count() == 0
    copies = alignment.count_links(docs.where("doc_id = 3").union(docs.where("doc_id = 3")), *files).collect()
    assert len(copies) == 2 and copies[0] == copies[1] and copies[0].count_sum == 2 * copies[0].n_links


def test_a_full_table_of_words_is_started_anew(monkeypatch):
    with open(bpe.vocabulary_path("byte_bpe_50k.json"), "rb") as a, open(bpe.vocabulary_path("piece_bpe_32k.model"), "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    first = aligner.documents(["some words here", "and there"])
    monkeypatch.setattr(alignment, "WORDS_KEPT", 1)
    again = aligner.documents(["some words here", "and there"])
    assert first[1] == again[1] and (first[0] == again[0]).all() and len(aligner.groups) == 5
