"""The corpus operators against brute force, round trips and the tokenizers' own libraries.

All texts, vectors and pages here are made up for the tests.
"""

import base64
import gzip
import hashlib
import io
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from moderata.llm import byte_bpe, exact, html_text, language, mixing, passages, simhash, token_counts, vectors, warc
from moderata.llm.shared import staged
from moderata.session import work_dir

DOCS = "doc_id long, text string, lang string, source string"


def words(rng, n):
    return " ".join("".join(rng.choices("abdeiklmnorst", k=rng.randint(2, 8))) for _ in range(n))


def grouped(pairs, members):
    """Smallest member of each member's component."""
    root = {m: m for m in members}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {m: find(m) for m in members}


def rows_by_id(df):
    return {r[0]: r for r in df.collect()}


# ---- near duplicates ----------------------------------------------------------------------------

def test_simhash_components_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = [words(rng, 400) for _ in range(12)]
    for t in texts[:6]:
        w = t.split()
        for _ in range(8):
            copy = list(w)
            copy[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "One  TWO", "one two", "\t\n", texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = rows_by_id(simhash.near_duplicates(docs))
    fps = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in enumerate(texts)}
    want = grouped([(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 2], fps)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 6  # some copies are linked
    assert fps[len(texts) - 2] == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5])
def test_near_pairs_find_every_pair(spark, max_bits):
    rng = random.Random(max_bits)
    fps = {rng.getrandbits(64) for _ in range(50)} | {0, (1 << 64) - 1}
    for f in list(fps):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                f ^= 1 << bit
            fps.add(f)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    got = {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits).collect()}
    assert got == {(a, b) for a in signed for b in signed
                   if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20, 16))
    x = np.vstack([base, base[:5] + 0.02 * rng.standard_normal((5, 16)), base[:3] * 2, base[:2]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [], 1), (104, [None, 1.0], 1), (105, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node int")
    got = rows_by_id(vectors.near_duplicate_vectors(df))
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = u @ u.T >= 0.95
    np.fill_diagonal(linked, False)
    roots = grouped(np.argwhere(linked).tolist(), range(len(x)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum(), roots[i], roots[i] == i) for i in range(len(x)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 7)
    rng = np.random.default_rng(4)
    x = rng.standard_normal(8) + 0.001 * rng.standard_normal((40, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(df).collect()} == {(39, 0)}


def test_passages_inside_other_text_are_found(spark):
    rng = random.Random(5)
    shared = words(rng, 90)
    cut_in = lambda n: f"{words(rng, n)} {shared} {words(rng, 60)}"
    line = words(rng, 10)
    docs = [(1, cut_in(33)), (2, cut_in(70)), (3, words(rng, 50) + "\n" + line), (4, words(rng, 80) + "\n" + line), (5, None), (6, ""),
            (None, shared), (7, "one two")]
    got = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id, r.kept) for r in got} == {(1, 1, True), (2, 1, False)}
    for r in got:
        text = dict(docs)[r.doc_id].split()
        assert " ".join(text[r.start_word:r.start_word + r.n_words]) in shared and r.n_words >= 50


def test_copies_are_linked_when_the_first_one_was_edited(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 3)
    rng = random.Random(11)
    docs, n = [], 0
    for _ in range(12):
        shared = words(rng, 60).split()
        for edited in [True] * 6 + [False] * 2:  # every twelfth word of the earlier copies is changed
            copy = [words(rng, 1) if edited and k % 12 == 5 * n % 12 else w for k, w in enumerate(shared)]
            docs.append((n, f"{words(rng, 30)} {' '.join(copy)} {words(rng, 30)}"))
            n += 1
    got = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    removed = {k: sum(r.n_words for r in got if r.doc_id == k and not r.kept) for k in range(7, n, 8)}
    assert min(removed.values()) >= 30, removed


def test_passages_are_found_up_to_their_ends(spark):
    rng = random.Random(12)
    docs, want = [], set()
    for k in range(40):
        shared, before = words(rng, 50), [rng.randint(0, 40) for _ in range(2)]
        for i, n in enumerate(before):
            docs.append((2 * k + i, f"{words(rng, n)} {shared} {words(rng, 30 * i)}"))
            want.add((2 * k + i, n, 50, 2 * k, i == 0))
    # The later copy starts in the midst of what stays.
    shared = words(rng, 120).split()
    docs += [(100, " ".join(shared)), (101, " ".join([words(rng, 9), *shared[33:90], words(rng, 9)]))]
    want.add((101, 9, 57, 100, False))
    got = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.start_word, r.n_words, r.first_doc_id, r.kept) for r in got if r.doc_id != 100}
    # A paragraph at an end may be alike, not equal, and then hold a word more.
    assert len(found & want) >= 0.9 * len(want) and len(found) >= 0.95 * len(want)
    assert all(any(doc == d and abs(start - s) <= 2 and abs(n - m) <= 2 for d, s, m, *_ in want) for doc, start, n, *_ in found)


def test_alike_paragraphs_meet_in_rare_shingles_and_others_seldom_do(spark):
    rng, sets = random.Random(5), []
    for _ in range(300):  # all have a common phrase of two shingles
        own = [rng.getrandbits(62) for _ in range(rng.randint(1, 20))]
        sets += [{1, 2, *own}, {1, 2, *own[1:]}]
    sets += [{7}, {7}, {7, 8}]
    rows = spark.createDataFrame([(k, sorted(x)) for k, x in enumerate(sets)], "content long, shingles array<long>")
    by_value = {}
    for r in passages._rare_shingles(rows, 0.8).collect():
        by_value.setdefault(r.value, []).append(r.content)
    met = {(a, b) for group in by_value.values() for a in group for b in group if a < b}
    alike = {(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert alike <= met and (600, 601) in met and len(alike) > 200
    assert len(met) <= 400


def test_every_two_paragraphs_of_a_band_are_compared():
    sets = [np.arange(a, a + 10, dtype=np.int64) for a in (0, 5, 6, 100, 5)]
    want = [[len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.8 for b in sets] for a in sets]
    assert passages.alike(sets, 0.8).tolist() == want and want[1][2] and not want[0][1]


# ---- exact duplicates ---------------------------------------------------------------------------

def test_perfect_hash_has_no_gaps_and_survives_packing():
    digests = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(5000)), "<u8").reshape(-1, 4)
    function = exact.PerfectHash.unpacked(exact.PerfectHash.build(digests[:4000]).packed())
    assert sorted(function.slots(digests[:4000])) == list(range(4000))
    assert function.slots(digests[4000:]).max() < 4000


def test_exact_duplicates_equal_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact, "SHARD_ROWS", 5)
    rng = random.Random(6)
    pool = [words(rng, 5) for _ in range(25)] + ["", " ", None, "a b", "a \t\n b", "a\xa0b"]
    rows = [(i, rng.choice(pool), "x") for i in rng.sample(range(1000), 120)]
    got = rows_by_id(exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest string")))
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i])[:4] == (i, min(ids), len(ids), i == min(ids))
            assert bytes(got[i].digest) == hashlib.sha256(text.encode()).digest()


# ---- mixing -------------------------------------------------------------------------------------

def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", "c", "ä", None])) for i in range(900)] + [(901, None, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.sample_copies(df).collect()
    again = {r.doc_id: r.copies for r in mixing.sample_copies(df.repartition(3)).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.size == len((dict((i, t) for i, t, _ in rows)[r.doc_id] or "").split())
    # Share by weight; what is over a source's cap goes to the others.
    order = sorted((s for s in sizes if s is not None), key=lambda s: s) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped, want = set(), {}
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        want = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if want[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    want |= {s: 2 * sizes[s] for s in capped}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 80 for s in order)


# ---- archives -----------------------------------------------------------------------------------

def test_one_stream_becomes_a_member_per_record():
    made = [warc.page_record(i, "http://example.org/ä", "<p>ü</p>" * i, "2025-01-01T00:00:00Z") for i in range(4)]
    out, index = io.BytesIO(), io.BytesIO()
    warc.normalise(io.BytesIO(gzip.compress(b"".join(m[0] for m in made))), out, index, {3: 2}.get)
    data = out.getvalue()
    places = [tuple(map(int, line.split())) for line in index.getvalue().splitlines()]
    read = [warc.read_record(gzip.decompress(data[a:a + n])) for a, n in places]
    assert sum(n for _, n in places) == len(data)
    assert read == [(i, size, digest, "revisit" if i == 3 else "response", 2 if i == 3 else None)
                    for i, (_, size, digest) in enumerate(made)]


def test_pages_survive_the_archive(spark):
    long = "<p>" + "wörter " * 40
    rows = [(5, "u", long), (2, None, long), (9, "u", long), (3, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u\r\nX: 1", ""),
            (8, "u", "a\r\n\r\nWARC/1.1\r\n" * 20)]
    archives, folder = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = rows_by_id(warc.read_archives(archives, folder))
    for i, _, html in rows:
        payload = (html or "").encode()
        again = html == long and i != 2
        assert tuple(got[i]) == (i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 2 if again else None)


def test_archives_are_normalised_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000)
    folder, target = work_dir(spark, "archives"), work_dir(spark, "warc")
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat(string(id), 300) AS html").coalesce(1)
    written = staged(warc.write_archives(pages, folder, "1970-01-01T00:00:00Z"), "archived")
    tasks = warc.normalise_archives(written, folder, target).select(F.spark_partition_id()).distinct().count()
    assert written.select("archive").distinct().count() > 5 and tasks > 2


# ---- tokenizers ---------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(8)
    signs = [chr(c) for c in rng.sample([*range(0xD800), *range(0xE000, 0x11000), *range(0x1F300, 0x1F700)], 2000)]
    signs += list("  \n\t\x00\x0b\x1c\x85\xa0　'stlld09²½▁") * 20
    return ["", " ", "  a  b ", "don't I'll", "a" * 3000, " " * 500, "<s> </s> <0x41> <|endoftext|>", "a▁▁b ▁",
            *("".join(rng.choices(signs, k=rng.randint(1, 50))) for _ in range(1500)), *(words(rng, 30) for _ in range(50))]


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def test_token_counts_of_long_words_equal_the_library():
    """Made-up words of many spans: foreign characters, encoded data, and repeats whose tokens depend on where they began."""
    rng, model = random.Random(3), tokenizer_file("piece_bpe_32k.model")
    han = "".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(20_000))
    data = base64.b64encode(rng.randbytes(15_000)).decode()
    texts = [han, data, "a" * 10_001, "abc" * 4_000, ("ab" * 300 + "x") * 20, " " * 3_000, "x " + data[:512], data[:511] + " y", han[:1025]]
    want = [len(x) for x in sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)]
    assert token_counts.CountingTransducer(model).tokens(texts).tolist() == want


def test_token_counts_equal_the_library(spark, odd_texts):
    model = tokenizer_file("piece_bpe_32k.model")
    want = [len(x) for x in sentencepiece.SentencePieceProcessor(model_proto=model).encode(odd_texts)]
    df = spark.createDataFrame([*enumerate(odd_texts), (-1, None)], "i long, text string")
    got = dict(df.select("i", token_counts.token_count("text", model)).collect())
    assert [got[i] for i in range(len(odd_texts))] == want and got[-1] == 0


def test_byte_bpe_equals_the_library_and_decodes(spark, odd_texts):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    df = spark.createDataFrame([*enumerate(odd_texts), (-1, None)], "i long, text string")
    ids = df.select("i", byte_bpe.encoded("text", ranks).alias("ids"))
    got = {r.i: r for r in ids.withColumn("back", byte_bpe.decoded("ids", ranks)).collect()}
    both = df.select("i", byte_bpe.round_trip("text", ranks).alias("t")).select("i", "t.*")
    assert {r.i: (r.ids, r.bytes) for r in both.collect()} == {i: (r.ids, r.back) for i, r in got.items()}
    for i, t in enumerate(odd_texts):
        assert got[i].ids == library.encode_ordinary(t) and bytes(got[i].back) == t.encode()
    assert got[-1].ids == [] and bytes(got[-1].back) == b""


# ---- learned operators --------------------------------------------------------------------------

def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang is not null")
    model = language.learn(docs.where(~language.held_out()))
    rows = docs.where(language.held_out()).select("lang", language.language("text", model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in rows]) >= 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 — 34",)], "text string").select(language.language("text", model).alias("p"))
    assert {tuple(r.p) for r in odd.collect()} == {("und", 0.0)}
    assert language.learn(docs.limit(0)) is None


def test_tagged_articles_are_kept_whole(spark, sf001, tmp_dir):
    """Held against the pages' own article, nav, aside and footer tags, which the labeller sees only as part of a path."""
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    model = html_text.train(pages)
    pages.repartition(7).write.parquet(f"{tmp_dir}/pages")
    again = html_text.train(spark.read.parquet(f"{tmp_dir}/pages"))
    assert all((a == b).all() for a, b in zip(model.weights, again.weights))
    parsed = [html_text.blocks(r.html or "") for r in pages.select("html").collect()]
    article, other = [], []
    for page, p in zip(parsed, model.predict([html_text.features(page) for page in parsed])):
        for (_, path, _), kept in zip(page, p >= 0.5):
            if {"<nav>", "<aside>", "<footer>"} & set(path):
                other.append(kept)
            elif "<article>" in path and set(path) <= {"<html>", "<body>", "<article>", "<p>", "<h1>", "<h2>"}:
                article.append(kept)
    assert len(article) > 500 and all(article)
    assert len(other) > 200 and np.mean(other) < 0.02


def test_article_text_without_its_surroundings(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    model = html_text.train(pages)
    words_of = lambda n: " ".join(["Lorem ipsum, dolor sit amet"] * n) + "."
    html = f"""<html><head><title>T</title><style>p {{}}</style></head><body><div class="menu"><ul><li><a href="/">Home</a></ul></div>
        <div class="cookie-notice">We use cookies.</div><div class="post-content"><h2>A &amp; B</h2><p>{words_of(8)}<p>Second <b>par</b>t:
        {words_of(5)}</div><script>var a = "<p>no</p>";</script><section class="comments"><div class="comment"><p>Nice text!</p></div></section>
        <footer>&copy; 2025</footer></body></html>"""
    got = [r.t for r in spark.createDataFrame([(html,), (None,), ("",)], "h string").select(html_text.main_text("h", model).alias("t")).collect()]
    assert got == [f"A & B {words_of(8)} Second part: {words_of(5)}", "", ""]


def test_words_tell_comments_and_adverts_in_plain_blocks(spark):
    rng = random.Random(13)
    story, advert = (words(rng, 60).split() for _ in range(2))
    say = lambda kind, n: " ".join(rng.choices(kind, k=n)) + "."
    tagged = [(f"<article><p>{say(story, 40)}</p><p>{say(story, 30)}</p></article><div class='x'>{say(advert, 12)}</div>"
               f"<aside>{say(advert, 12)}</aside><footer>{say(advert, 9)}</footer>",) for _ in range(40)]
    model = html_text.train(spark.createDataFrame(tagged, "html string"))
    right = 0
    for _ in range(50):
        parts = [(say(advert, 15), False), *((say(story, 25), True) for _ in range(3)), (say(advert, 15), False), (say(advert, 20), False)]
        page = html_text.blocks("<body>" + "".join(f"<div>{text}</div>" for text, _ in parts) + "</body>")
        right += sum((p >= 0.5) == wanted for p, (_, wanted) in zip(model.predict([html_text.features(page)])[0], parts))
    assert right >= 0.95 * 300


# ---- the pipeline -------------------------------------------------------------------------------

def test_pipeline_stages_on_odd_rows_and_empty_tables(spark, tmp_dir):
    import corpus_pipeline

    rng = random.Random(9)
    texts = [words(rng, 60) for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(50, texts[0], "en", "s1"), (51, None, None, None), (52, "", "en", "s1"), rows[4], rows[4], (None, texts[2], None, None)]
    # Names that the stages use themselves.
    names = ["_row", "row", "doc", "copies", "digest", "id", "_metadata", "fp", "size"]
    for name, some in ("rows", rows), ("empty", []):
        path = f"{tmp_dir}/{name}/documents.parquet"
        spark.createDataFrame([r + tuple(names) for r in some], ", ".join([DOCS, *(f"{n} string" for n in names)])).write.parquet(path)
        docs = spark.read.parquet(path)
        for stage, step in corpus_pipeline.STAGES:
            step(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{name}/{stage}")
            docs = spark.read.parquet(f"{tmp_dir}/{name}/{stage}")
            assert stage == "encode" or all(r[n] == n for n in names for r in docs.select(names).collect())
            if stage == "near copies":
                assert sorted(r.doc_id for r in docs.collect()) == (list(range(30)) if some else [])
        assert docs.count() > 0 if some else docs.count() == 0
        assert docs.where("decodes").count() == docs.count()


def test_mix_does_not_depend_on_the_files(spark, tmp_dir, sf001):
    import corpus_pipeline

    mixes = []
    for files in 2, 5:
        path = f"{tmp_dir}/{files}"
        spark.read.parquet(os.path.join(sf001, "documents.parquet")).repartition(files).write.parquet(path)
        mixes.append(sorted(r.doc_id for r in corpus_pipeline.mix_sources(spark, spark.read.parquet(path), tmp_dir).collect()))
    assert mixes[0] == mixes[1] and len(set(mixes[0])) < len(mixes[0])
