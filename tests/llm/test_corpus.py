"""Corpus operators on small invented rows, against brute force, round trips and held-out labels."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aforo.llm import encoding, fingerprints, language, near_duplicates, packing, quality, token_files, tokens, toxicity, urls, warc
from aforo.llm.ranges import range_of, range_starts
from aforo.session import scratch_path

TEXTS = "doc_id long, text string, score string"  # an extra column with a name that operators use too
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def odd_texts():
    """Made up for the test: nulls, blanks, ties, unusual white space, one long word, near copies."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(300)]
    base = [draw.choice(words) for _ in range(120)]
    texts = [None, "", " \n ", "Two words", "two WORDS", "a  b c  d\r\n", "x" * 3000, "'s don't!!'s <|endoftext|> 12 漢字"]
    for _ in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 8)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += ["\n".join(" ".join(draw.choices(words, k=15)) for _ in range(draw.randint(1, 90))) for _ in range(40)]
    return list(enumerate(texts + texts[8:12]))


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, "x") for i, t in odd_texts], TEXTS).repartition(3)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_near_duplicates_equal_brute_force(docs, odd_texts):
    sets = {}
    for i, text in odd_texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[i] = set(runs)
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * max(len(sets[a] | sets[b]), 1) and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_special_tokens_match_in_their_own_case():
    path = os.path.join(os.environ["TOKENIZER_DIR"], encoding.FILE)
    texts = ["<|endoftext|>", "<|EndOfText|> A", "a<|STARTOFTEXT|>", "A<|startoftext|>", ""]  # made up for the test
    for order in (texts, texts[::-1]):
        ((ids, offsets),) = tokens.WordLevel(path).encode(pa.array(order))
        got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert got == [tokenizer(encoding.FILE).encode(text, add_special_tokens=False).ids for text in order]


@pytest.mark.parametrize("kind, name", [(tokens.WordLevel, encoding.FILE), (tokens.ByteLevel, packing.FILE)])
def test_known_words_keep_their_ids_while_new_ones_fill_the_table(kind, name, monkeypatch):
    monkeypatch.setattr(tokens, "_FIRST_BITS", 4)
    model = kind(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in ("one two three", "one two three " + " ".join(map(str, range(500)))):
        ((ids, _),) = model.encode(pa.array([text]))
        assert ids.tolist() == tokenizer(name).encode(text, add_special_tokens=False).ids


def test_accents_join_the_letters_and_cases_that_they_belong_to(monkeypatch):
    model = encoding._tokenizer(None)
    whole = lambda text: model.tokenizer.encode(text, add_special_tokens=False).ids
    for text in ("J\u030c", "j\u030c", "J\u030c"):  # one character only in lower case
        ((ids, _),) = model.encode(pa.array([text]))
        assert ids.tolist() == whole(text)
    monkeypatch.setattr(encoding, "LONG_TEXT", 20)
    text = "made up <|endoftext|>\u0338 for the test"  # the accent would join a plain >
    parts = [(part, encoding.encode_part(model, part)) for part in encoding.halves(text)]
    assert encoding.join_all(model, parts).tolist() == whole(text)


@pytest.mark.parametrize("n", [3, 40])
def test_pairs_meet_in_the_first_bucket_that_they_share(spark, n):
    """Equal signatures stand for minima that agree in their lowest bytes; only the bucket of the last band is shared."""
    own = [[(i << 20) + band for band in range(31)] + [31] for i in range(n)]
    sketches = spark.createDataFrame([(i, bytes(128), own[i]) for i in range(n)], "id long, signature binary, buckets array<long>")
    sets = spark.createDataFrame([(i, bytes(8)) for i in range(n)], "id long, full_set binary")
    shared = spark.createDataFrame([(31, i) for i in range(n)], "bucket long, id long")
    groups = spark.createDataFrame([], "node long, group_id long")
    found = near_duplicates._left_to_compare(shared, sketches, sets, groups).collect()
    assert {(r.low, r.high) for r in found} == {(a, b) for b in range(n) for a in range(b)}


def test_encoding_equals_the_tokenizer(docs, odd_texts, monkeypatch):
    monkeypatch.setattr(encoding, "LONG_TEXT", 1000)
    model = tokenizer(encoding.FILE)
    coded = encoding.encode(docs).withColumn("back", encoding.decode(F.col("ids"))).collect()
    assert len(coded) == len(odd_texts)
    texts = dict(odd_texts)
    for row in coded:
        ids = model.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.back) == (ids, model.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("units", [["th", "ing", "er", "a", "e"], ["!", "'", "s", "..", "t"], ["1", "漢", "é", "Σ"]])
def test_joined_halves_equal_the_whole(units, monkeypatch):
    monkeypatch.setattr(encoding, "LONG_TEXT", 60)
    model = encoding._tokenizer(None)
    draw = random.Random(1)
    for _ in range(60):
        text = "".join(draw.choices(units, k=draw.randint(1, 400)))
        parts = [(part, encoding.encode_part(model, part)) for part in encoding.halves(text)]
        assert encoding.join_all(model, parts).tolist() == model.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs, odd_texts):
    model = tokenizer(packing.FILE)
    rows = [r.asDict() for r in packing.pack(packing.pieces(docs)).collect()]
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["key"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    total = 0
    for i, text in odd_texts:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, packing.END_MARK], "<u4")
        total += len(ids)
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own)
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) <= packing.SEQUENCE
    assert len(by_sequence) <= len(token_files.pack_best_fit([r["length"] for r in rows]))


def test_evolution_never_needs_more_bins_than_its_elite():
    draw = random.Random(2)
    lengths = sorted(draw.randint(200, 700) for _ in range(300))
    first = packing.evolve(lengths, [], 1)
    second = packing.evolve(lengths, [first], 2)
    assert len(second) <= len(first)
    assert sorted(i for own in second for i in own) == list(range(300))


def test_matrices_hold_every_document(docs, odd_texts):
    model = tokenizer(packing.FILE)
    got = {}
    for r in token_files.pack_matrices(docs).collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert r.cu_seqlens[-1] == len(ids) == r.n_rows * token_files.SEQUENCE
        assert r.position_resets == r.cu_seqlens[:-1]
        for s in r.segments:
            end = r.cu_seqlens[r.cu_seqlens.index(s.place) + 1]
            got.setdefault(s.key, {})[s.start] = ids[s.place : end].tolist()
    for i, text in odd_texts:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, packing.END_MARK]
        assert sum((got[i][start] for start in sorted(got[i])), []) == ids


def test_quality_counts_equal_brute_force(docs, odd_texts):
    got = {r.doc_id: r.quality for r in quality.judge(docs).collect()}
    for i, text in odd_texts:
        text = text or ""
        words = re.findall(WORD, text)
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (q.n_dup_lines, q.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_quality_removes_lines_and_rejects_what_loses_too_much(spark):
    prose = " ".join(f"word{i}" for i in range(80)) + "."
    links = "Home | About | Contact | Help | Login"
    rows = [(1, f"{prose}\n{links}", ""), (2, "\n".join([prose] + [" | ".join("abcdefghij")] * 30), ""), (3, prose, "")]
    got = {r.doc_id: r.quality for r in quality.judge(spark.createDataFrame(rows, TEXTS)).collect()}
    assert (got[1].kept, got[1].cleaned) == (True, prose)
    assert not got[2].kept
    assert got[3].kept


def test_menus_are_removed_and_pages_of_them_rejected(spark):
    prose = " ".join(f"word{i}" for i in range(80)) + "."
    names = [f"Entry{i}" for i in range(80)]
    spaced = "\n".join(" ".join(names[i : i + 4]) for i in range(0, 80, 4))
    menus = ["\n".join(names), "\n\n".join(names), spaced, " / ".join(names), " · ".join(names)]
    title, verse = f"A title\n\n{prose}", "\n".join(f"{name} and so on," for name in names)
    rows = [(i, text, "") for i, text in enumerate([*menus, title, verse, "\n".join([prose, *names[:5], prose[::-1]])])]
    got = {r.doc_id: r.quality for r in quality.judge(spark.createDataFrame(rows, TEXTS)).collect()}
    assert [got[i].kept for i in range(6)] == [False] * 5 + [True]
    assert (got[5].cleaned, got[6].cleaned) == (title, verse)
    assert got[7].cleaned == f"{prose}\n{prose[::-1]}"


def test_fingerprints_add_up_and_ignore_order(spark):
    one, two = "first line of words here", "and a second line follows"
    rows = [(1, f"{one}\n{two}", ""), (2, f"{two}\n{one}", ""), (3, one, ""), (4, "nothing in common at all", ""), (5, None, "")]
    found = fingerprints.fingerprint(spark.createDataFrame(rows, TEXTS), ["doc_id"])
    got = {r.doc_id: r.vector for r in found.collect()}
    assert got[1] == got[2] != got[3]
    pair = found.filter("doc_id = 1").select(F.col("vector").alias("a")).crossJoin(found.filter("doc_id = 3").select(F.col("vector").alias("b")))
    both = fingerprints.combine(fingerprints.combine(F.col("a"), F.col("b")), F.col("b"), remove=True)
    assert pair.select(both == F.col("a")).first()[0]
    assert pair.select(fingerprints.likeness(F.col("a"), F.col("a"))).first()[0] == 1.0


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.learn(docs.filter(~held_out))
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))
    assert language.identify(docs.filter(held_out), model).agg(right).first()[0] > 0.97
    blank = spark.createDataFrame([(1, None, ""), (2, "12 !?", "")], TEXTS)
    assert {(r.lang_pred, r.lang_score) for r in language.identify(blank, model).collect()} == {("und", 0.0)}


def test_unlabelled_documents_with_a_letter_stay(spark):
    rows = [(1, "Some words", None), (2, None, None), (3, "12 !?", None), (4, "漢字", None), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"Some words", "漢字", "é"}


def test_documents_without_an_id_are_not_lost_as_near_copies(spark):
    one, two = " ".join(map(str, range(50))), " ".join(map(str, range(50, 99)))
    docs = spark.createDataFrame([(1, one), (2, one), (None, one), (None, two), (3, None), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (None, one), (None, two), (3, None), (None, None)])
    packed = corpus_pipeline.pack_sequences(spark, kept, "")
    assert packed.filter("doc_id IS NULL").count() == 3


def test_toxic_spans_of_held_out_texts(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    docs = texts.join(labels, "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    field = toxicity.learn(texts, labels.filter(~held_out))
    rows = docs.filter(held_out).select("toxic", toxicity.score(F.col("text"), field).alias("s")).collect()
    assert sum((r.s.score >= 0.5) == bool(r.toxic) for r in rows) / len(rows) > 0.97
    made_up = spark.createDataFrame([(1, "Über all, you idiot", "")], TEXTS)  # an insult made up for the test
    (found,) = made_up.select(toxicity.score(F.col("text"), field).alias("s")).collect()
    assert [(s.start, s.end) for s in found.s.spans] == [(14, 19)]


def test_toxicity_is_learned_from_long_texts_too(spark):
    """Texts and the insult are made up for the test."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ana", "elo", "iru", "omi", "usa")]
    text = lambda toxic: "\n".join(" ".join([*draw.choices(words, k=12), *["idiot"] * toxic]) for _ in range(400))
    rows = [(i, text(i % 2), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert docs.agg(F.min(F.char_length("text"))).first()[0] > toxicity.SAMPLE_CHARS
    field = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    got = docs.select("toxic", toxicity.score(F.col("text"), field).alias("s")).collect()
    assert all((r.s.score >= 0.5) == bool(r.toxic) for r in got)


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/")]
    rows = [
        (1, "https://A.Example.net/en/1?x#y"), (2, "http://a.example.net/de"), (3, "http://net.org/fr/"), (4, "http://anet/x"),
        (5, None), (6, "no scheme"), (7, "http://example.net"), (8, "http://example.net/en/"),
    ]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [got[i].rule for i in range(2, 9)] == ["net/", "org/fr/", None, None, None, None, "example.net/en/"]
    assert (got[5].host, got[6].path, got[6].verdict) == ("", "", "allow")


def test_archives_read_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "ROLL_BYTES", 2000)
    pages = [(i, f"http://a/{i} é", html) for i, html in enumerate([None, "", "<p>é</p>", "same", "same", "same\r\n\r\n"] + ["z" * i for i in range(40)])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    manifests = []
    for _ in range(2):
        folder = scratch_path(spark, "archives")
        manifests.append(sorted(warc.write(table, folder).collect()))
        got = {r.page_id: r for r in warc.read(spark, folder).collect()}
        newest = {html or "": i for i, _, html in pages}
        for i, _, html in pages:
            same = newest[html or ""]
            assert got[i].refers_to == (None if same == i else same)
            assert got[i].payload_bytes == len((html or "").encode())
            assert got[i].payload is None if same != i else got[i].payload.decode() == (html or "")
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1


def test_pages_with_one_id_keep_their_own_payloads(spark):
    pages = [(1, "only here"), (1, "also in 5"), (1, "also in 7"), (1, "also in 7"), (5, "also in 5"), (7, "also in 7"), (7, "last")]
    folder = scratch_path(spark, "archives")
    warc.write(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit(None).cast("string")), folder)
    got = Counter((r.page_id, r.refers_to, r.payload and r.payload.decode()) for r in warc.read(spark, folder).collect())
    assert got == Counter(
        [(1, None, "only here"), (1, 5, None), (1, 7, None), (1, 7, None), (5, None, "also in 5"), (7, None, "also in 7"), (7, None, "last")]
    )


def test_pages_without_an_id_are_archived(spark):
    pages = [(None, "same"), (None, "same"), (3, "same"), (None, None), (4, "other")]
    for rows in (pages, pages[:2]):
        folder = scratch_path(spark, "archives")
        manifest = warc.write(spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit(None).cast("string")), folder)
        assert sum(r.records for r in manifest.collect()) == len(rows)
        got = Counter((r.page_id, r.refers_to, r.payload.decode()) for r in warc.read(spark, folder).collect())
        assert got == Counter((i, None, html or "") for i, html in rows)


def test_ranges_are_even_for_ids_of_any_spread(spark):
    ids = [*range(500), *(10**15 + 7 * i for i in range(500)), -(2**62), 2**62]
    table = spark.createDataFrame([(i,) for i in ids], "id long")
    starts = range_starts(table, 100)
    got = table.select("id", range_of(F.col("id"), starts).alias("r")).collect()
    assert all(r.r == sum(s <= r.id for s in starts) - 1 for r in got)
    assert max(Counter(r.r for r in got).values()) <= 200


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXTS)
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert packing.pack(packing.pieces(none)).count() == 0
    assert encoding.encode(none).count() == 0
    assert quality.judge(none).count() == 0
    assert language.learn(none.withColumn("lang", F.lit("en"))) == ()
    assert fingerprints.fingerprint(none, ["doc_id"]).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge(pages, [("block", "net/")]).count() == 0
    folder = scratch_path(spark, "archives")
    assert warc.write(pages, folder).count() == 0 and warc.read(spark, folder).count() == 0
