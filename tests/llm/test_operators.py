"""The text operators against brute-force versions on small invented texts."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from twinlake.llm import (bpe, host_quality, html_text, imatch, importance, packing, piece_codec, simhash, substring_dedup,
                          token_counts, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "doc_id long, text string, lang string, source string, n_chars long, key string, name long, rest string"


def invented_texts():
    """Made-up texts with shared passages, runs, near copies, odd white space, NULL and empty ones."""
    draw = random.Random(5)
    words = [a + b for a in ("ba", "ke", "lo", "mi", "Su") for b in ("n", "ra", "té", "st", "", "x.")]
    passage = [draw.choice(words) for _ in range(120)]
    texts = [None, "", "  \n ", "one", "one two", "a\x0bb\tc\n\nd "]
    for i in range(40):
        text = [draw.choice(words) for _ in range(draw.randint(0, 90))]
        if i % 3 == 0:
            at = draw.randint(0, 60)
            text[draw.randint(0, len(text)):0] = passage[at:at + draw.randint(30, 60)]
        if i % 7 == 0:
            text += ["so"] * draw.randint(1, 80) + ["la", "li"] * draw.randint(1, 40)
        texts.append("\n".join(" ".join(text[j:j + 25]) for j in range(0, len(text), 25)))
    return texts + texts[10:14] + [texts[20] + " end", texts[20] + " End"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, some of which are named like the operators' own."""
    return spark.createDataFrame([(i, t, None, f"h{i % 3}" if i % 5 else None, None, "k", i, None) for i, t in texts.items()], VOCABULARY)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], VOCABULARY)


def test_token_counts_and_pieces(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path, limit=50).collect()}
    assert counted == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 50) for i, t in texts.items()}

    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(packing.token_pieces(docs, path, capacity=64), capacity=64).collect():
        cut = np.array([*ids[r.doc_id], 0][r.start:r.start + r.length], "<u4")
        assert (len(cut), zlib.crc32(cut.tobytes())) == (r.length, r.ids_crc32)
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [0, *itertools.accumulate(n for _, n in placed)][:-1]
        assert sum(n for _, n in placed) <= 64
    for i, cut in pieces.items():
        assert [n for n, _ in sorted(cut)] == list(range(len(cut))) and all(n == 64 for _, n in sorted(cut)[1:])
        assert sum(n for _, n in cut) == len(ids[i]) + 1
    assert pieces.keys() == texts.keys()
    assert not token_counts.count_tokens(nothing, path).count() and not packing.pack(packing.token_pieces(nothing, path)).count()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_long_texts_have_the_ids_of_the_library(name, monkeypatch):
    monkeypatch.setattr(bpe, "LONG_TEXT", 40)
    with open(bpe.vocabulary_path(name), "rb") as f:
        tokenizer = bpe.Tokenizer(name, f.read())
    for text in [*filter(None, invented_texts()), " a  b\n c <|endoftext|> it's  ", "日本語 テキスト 12 " * 9]:
        whole = tokenizer.library.encode(text) if name.endswith(".model") else tokenizer.library.encode(text, add_special_tokens=False).ids
        assert tokenizer.ids(text).tolist() == whole


def test_every_capacity_holds():
    lengths = np.random.default_rng(3).integers(1, 60, 300)
    for choose in ("norm", "dot"):
        bins = packing.best_fit(lengths, (100, 4, 4000), choose, (1.0, 0.5, 0.5))
        for b in set(bins.tolist()):
            inside = lengths[bins == b]
            assert inside.sum() <= 100 and len(inside) <= 4 and (inside**2).sum() <= 4000
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), (100, 4, 40000))


def test_what_is_left_of_all_capacities_chooses_the_sequence():
    lengths = np.random.default_rng(1).integers(1, 90, 200)
    capacity = np.array([100, 6, 8500])
    found = set()
    for weights in ((1, 0, 0), (1, 1, 0), (1, 0, 1)):
        bins = packing.best_fit(lengths, tuple(capacity), weights=weights)
        rooms = {}
        for i in np.lexsort((np.arange(200), -lengths)):
            need = np.array([lengths[i], 1, lengths[i] ** 2])
            left = {b: float((((room - need) / capacity) ** 2) @ weights) for b, room in rooms.items() if (room >= need).all()}
            assert left[bins[i]] <= min(left.values()) + 1e-9 if left else bins[i] not in rooms
            rooms[bins[i]] = rooms.get(bins[i], capacity) - need
        found.add(tuple(bins.tolist()))
    assert len(found) == 3


def test_packing_does_not_depend_on_the_order_of_rows(docs, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 16)
    pieces = packing.token_pieces(docs, bpe.vocabulary_path("byte_bpe_50k.json"), capacity=64)
    one, other = (sorted(map(tuple, packing.pack(p, capacity=64).collect()))
                  for p in (pieces.coalesce(1).sort("doc_id", "piece"), pieces.repartition(5, "length").sortWithinPartitions("length")))
    assert one == other


def test_repeated_passages(docs, texts, nothing):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for width in (20, 35):
        seen = Counter(tuple(w[i:i + width]) for w in words.values() for i in range(len(w) - width + 1))
        for r in substring_dedup.remove_repeats(docs, width, carry=["source", "key"]).collect():
            own = words[r.doc_id]
            gone = {j for i in range(len(own) - width + 1) if seen[tuple(own[i:i + width])] > 1 for j in range(i, i + width)}
            assert (r.n_words, r.n_removed, r.key) == (len(own), len(gone), "k")
            assert WORD.findall(r.text or "") == [w for i, w in enumerate(own) if i not in gone]
    assert not substring_dedup.without_repeats(nothing).count()
    assert substring_dedup.without_repeats(docs).columns == docs.columns


def test_near_duplicates(docs, texts, nothing):
    def fingerprint(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    for radius in (2, 9):
        least = {i: i for i in prints}
        while True:
            new = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
            if new == least:
                break
            least = new
        found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, radius=radius).collect()}
        assert found == {i: (f"{prints[i]:016x}", least[i]) for i in prints}
    assert not simhash.near_duplicates(nothing).count()


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    monkeypatch.setattr(simhash, "GROUP", 64)
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 13, 400))
    links = simhash.linked_prints(spark.createDataFrame([(int(p),) for p in prints], "print long"), 2).collect()
    place = {int(p): i for i, p in enumerate(prints)}
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 2)

    def groups(pairs):
        root = list(range(len(prints)))
        for _ in prints:
            before = list(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root
        return root

    assert groups([(place[r.a], place[r.b]) for r in links]) == groups(near.tolist())


def test_host_rules(docs, texts, nothing):
    judged = {r.doc_id: r for r in host_quality.judge(docs).collect()}
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        twice = {k for j in range(len(words) - 7) if seen[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
        assert r.kept == (not r.base_failed and r.host_rate <= host_quality.MAX_HOST_RATE)
    assert not host_quality.judge(nothing).count()


def test_a_bad_host_takes_its_good_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "too short" if i % 10 else good, "bad") for i in range(100)] + [(100 + i, good, f"h{i % 5}") for i in range(100)]
    kept = {r.source: r.n for r in host_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
            .join(spark.createDataFrame(rows, "doc_id long, t string, source string"), "doc_id").where("kept")
            .groupBy("source").count().withColumnRenamed("count", "n").collect()}
    assert kept == {f"h{i}": 20 for i in range(5)}


def test_fingerprints_outlive_edits(docs, texts, nothing):
    rows = imatch.compare_with_edits(docs).collect()
    order = sorted(texts)
    for r in rows:
        own, other = texts[r.doc_id] or "", texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        half = len(own) // 2
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256((own[:len(own) - half] + other[:half]).encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    by_text = defaultdict(set)
    for r in rows:
        by_text[texts[r.doc_id] or ""].add(r.fingerprint)
    assert len(rows) == len(texts) and all(len(x) == 1 for x in by_text.values())
    assert not imatch.compare_with_edits(nothing).count()


def test_an_edited_text_is_nearer_than_the_next_one(spark, sf001):
    rows = [r for r in imatch.fingerprints_of_documents(spark, sf001).collect() if r.n_chars > 300]
    assert sum(r.near_edited > r.near_next for r in rows) > 0.9 * len(rows) > 500


def test_chunks_have_the_best_path_of_the_whole(docs, texts, nothing):
    path = bpe.vocabulary_path("piece_bpe_32k.model")
    with open(path, "rb") as f:
        codec = piece_codec.Codec(f.read())
    encoded = piece_codec.encode(docs, path, chunk=60)
    ids, read = defaultdict(list), defaultdict(str)
    for r in sorted(piece_codec.decode(encoded, path).collect(), key=lambda r: (r.doc_id, r.chunk)):
        ids[r.doc_id] += r.ids
        read[r.doc_id] += r.text
    for i, text in texts.items():
        assert read[i] == (text or "")
        assert codec.score[ids[i]].sum() == pytest.approx(codec.score[codec.library.encode(text or "")].sum(), abs=1e-2)
    assert not piece_codec.encode(nothing, path).count()
    assert_copies_are_encoded_each(docs, path, ids)


def assert_copies_are_encoded_each(docs, path, ids):
    """Two equal long rows, and a third of the same text without a key."""
    from pyspark.sql import functions as F

    row = docs.where("length(text) > 200").orderBy("doc_id").limit(1)
    copies = row.union(row).union(row.withColumn("doc_id", F.lit(None).cast("long")))
    found = defaultdict(list)
    for r in piece_codec.encode(copies, path, chunk=60).collect():
        found[r.chunk].append((r.doc_id, tuple(r.ids)))
    key = row.first().doc_id
    for same in found.values():
        assert Counter(k for k, _ in same) == {key: 2, None: 1} and len({x for _, x in same}) == 1
    assert [i for chunk in sorted(found) for i in found[chunk][0][1]] == ids[key]


def test_main_text():
    page = """<html><head><title>x</title><script>var a = "<p>no</p>";</script></head><body><header>Site</header>
        <div class="cookie-notice">We use <b>cookies</b><div>fine</div></div><nav><ul><li><a href=x>Home</a></ul></nav>
        <article><h1>Title &amp; more</h1><p>One<br>two &lt;3<p>Three   <a href=x>four</a><form>name <input></form></article>
        <div id="comments"><p>A reader's remark</p></div><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Title & more\nOne two <3\nThree four"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>x</title><style>p {}</style><body><article><p>One<p>Two</article>", "One\nTwo"),
    ('<body><div class="layout has-sidebar"><h1>One</h1><p>Two</p></div><div class="site-footer">x</div>', "One\nTwo"),
    ('<article><p>One</p><div class="post-body share-enabled"><p>Two</div><div class="entry no-comments"><p>Three</div></article>', "One\nTwo\nThree"),
    ('<article><p>One</p></article><section id="comments"><article><p>A remark</p></article></section><p>x', "One"),
    ('<article><p>One</p><div class="post-comments"><article>A remark</article><article>More</article></div><p>Two</article>', "One\nTwo"),
    ('<p>A first paragraph.</p><p><a href=x>All of it a link</a></p><p>A last paragraph.</p>', "A first paragraph.\nAll of it a link\nA last paragraph."),
    ('<p><a href=x>Home</a></p><p><a href=x>News</a></p><p>A paragraph.</p>', "A paragraph."),
])
def test_pages_as_people_write_them(page, text):
    assert html_text.main_text(page) == text


def test_a_short_end_after_an_advert_stays():
    advert = "<div class=advert><p>Buy<p>now<p>and<p>save</div>"
    page = f"""<body><div><h1>Title</h1><p>{'Long text. ' * 40}</p><p>{'More text. ' * 40}</p>{advert}<p>The end.</p></div>
        <div><p>a<p>b<p>c</div></body>"""
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "Title" and "The end." in lines and not {"Buy", "save"} & set(lines)


def made_up_insults(spark, hidden):
    """Invented posts, some with a mild insult that the test has made up to be found."""
    draw = random.Random(2)
    parts = ["the", "then", "in", "on", "there", "ran", "stand", "other", "idea", "riot", "pilot", "dire"]
    rows = []
    for i in range(900):
        words = [draw.choice(parts) + draw.choice(parts) for _ in range(30)]
        if i % 5 == 0:
            words[7] = draw.choice(hidden) if i >= 600 else "idiot"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_hidden_insults_are_restored(spark):
    rows = made_up_insults(spark, ["1d10t", "i d i o t", "idiooot", "i.d.i.o.t", "Idiot!"])
    scored = toxicity.toxicity(rows, rows.where("doc_id < 600").select("text", "toxic")).join(rows, "doc_id").where("doc_id >= 600").collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in scored]) > 0.97


def test_every_disguise_is_looked_at(spark):
    # Made-up disguises: signs at the end, a letter held once, signs set apart, several separators.
    rows = made_up_insults(spark, ["idi07", "idioot", "1 d 1 0 t", "i--d--i--o--t", "i_d_i_o_t", "i, d, i, o, t"])
    scored = toxicity.toxicity(rows, rows.where("doc_id < 600").select("text", "toxic")).join(rows, "doc_id").where("doc_id >= 600").collect()
    assert not [r.text for r in scored if (r.score >= toxicity.THRESHOLD) != (r.toxic == 1)]


def test_toxicity_of_odd_rows(docs, nothing, spark):
    labels = spark.createDataFrame([(i, None if i % 4 else 1, i % 2) for i in range(20)], "doc_id long, quality int, toxic int")
    assert toxicity.score_documents(docs, labels).count() == docs.count()
    assert not toxicity.score_documents(nothing, labels).count()
    assert importance.select_quality(docs, labels).count() == docs.count()
    assert not importance.select_quality(nothing, labels).count()


def test_junk_isnt_selected(spark):
    draw = random.Random(4)
    good = lambda: " ".join(draw.choice(["stone", "river", "light", "green", "house"]) for _ in range(40))
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! ")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    chosen = {r.doc_id for r in importance.select_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("selected").collect()}
    assert {i for i in range(400) if i % 4} <= chosen and len(chosen) <= 310


@pytest.mark.parametrize("labelled", [lambda i: i % 4 == 0 or i < 60, lambda i: i % 4 or i < 60])
def test_labels_of_another_share_cost_no_good_text(spark, labelled):
    draw = random.Random(4)
    good = lambda: " ".join(draw.choice(["stone", "river", "light", "green", "house"]) for _ in range(40))
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! ")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400) if labelled(i)], "doc_id long, quality int")
    chosen = importance.select_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("selected").collect()
    assert {r.doc_id for r in chosen} == {i for i in range(400) if i % 4}


def test_kth_greatest(spark):
    values = [random.Random(9).randint(-(2**62), 2**62) for _ in range(500)] + [5] * 20 + [-1, 0]
    rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
    for k in (1, 250, len(values)):
        assert importance.kth_greatest(rows, "v", k) == sorted(values, reverse=True)[k - 1]
    assert importance.kth_greatest(rows, "v", len(values) + 1) is None


def test_pipeline_keeps_the_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
