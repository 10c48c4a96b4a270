"""Every operator against a plain Python version of the same question."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import made_up_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldhouse import runtime
from fieldhouse.llm import decontamination, language, lines, minhash, near_duplicates, packing, quality, repeats, tokens, urls

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NO_ID = -(2**63)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def key(doc_id):
    return NO_ID if doc_id is None else doc_id


@pytest.mark.parametrize("length, block", [(50, 2 << 20), (50, 3000), (20, 3000), (16, 3000), (200, 3000)])
def test_repeated_strings(monkeypatch, rows, docs, no_docs, length, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "NAMES_PER_BUCKET", block)
    first = {}
    for i, text in rows:
        b = (text or "").encode()
        for p in range(len(b) - length + 1):
            s = b[p : p + length]
            first[s] = min(first.get(s, key(i)), key(i))
    want = []
    for i, text in rows:
        b = (text or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if first[b[p : p + length]] < key(i):
                gone[p : p + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        want.append((i, len(b), spans, bytes(x for x, g in zip(b, gone) if not g)))
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert repeats.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_benchmark_windows(monkeypatch, spark, rows, docs, no_docs, broadcast_rows):
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", broadcast_rows)
    parts = [words(t) for _, t in rows]
    items = [(1, " ".join(parts[3][:14])), (2, " ".join(parts[5][:4]).upper()), (3, None), (4, "..."), (5, " ".join(parts[3][2:13])), (None, "ka")]
    want = []
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            x = words(item_text)
            n = min(10, len(x))
            for s in range(len(x) - n + 1) if n else []:
                at = [p for p in range(len(w) - n + 1) if w[p : p + n] == x[s : s + n]]
                hit.update(q for p in at for q in range(p, p + n))
                found.update([str(item)] if at and item is not None else [])
        want.append((i, len(w), len(hit), sorted(found)))
    items = spark.createDataFrame(items, "item_id long, text string")
    clashing = docs.withColumn("n_hit", F.lit("old")).withColumn("window", F.lit(1))
    got = decontamination.contamination(clashing, items).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=repr) == sorted(want, key=repr)
    assert all(r.contaminated == (r.n_hit > 0) for r in got)
    assert decontamination.contamination(no_docs, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_near_duplicates(rows, docs, no_docs):
    sets, parent = defaultdict(list), {key(i): key(i) for i, _ in rows}
    for i, text in rows:
        w = words(text)
        if w:
            sets[key(i)].append({tuple(w[p : p + 5]) for p in range(max(1, len(w) - 4))})

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and any(len(s & t) >= 0.8 * len(s | t) for s in sets[a] for t in sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    single = {i for i, n in Counter(key(i) for i, _ in rows).items() if n == 1 and i != NO_ID}
    classes = {r.doc_id: r.class_id for r in got if r.doc_id in single}
    for i in single:
        want = top(i)
        assert classes[i] == (None if want == NO_ID else want)
        alone = sum(top(j) == top(i) for j in parent) == 1
        assert alone == all(r.n_links == 0 for r in got if r.doc_id == i)
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    kept = near_duplicates.keep_one(docs.withColumn("state", F.lit(1))).collect()
    kept_ids = Counter(r.doc_id for r in kept)
    assert {i for i in single if i in kept_ids} == {i for i in single if top(i) == i}
    assert kept_ids[rows[0][0]] == 1


def test_group_of_edited_copies(spark):
    """Copies of one made-up text, many of them close to the threshold."""
    draw = np.random.default_rng(5)
    texts = []
    for i in range(60):
        w = [f"w{k}" for k in range(150)]
        for p in draw.integers(0, 150, i % 7):
            w[p] = f"x{i}y{p}"
        texts.append(w)
    sets = [{tuple(w[p : p + 5]) for p in range(146)} for w in texts[::-1]]
    label = list(range(60))
    for a in range(60):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert len(set(label)) > 1
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts[::-1])], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(label))


@pytest.mark.parametrize("block", [256, 7])
def test_links_are_counted_in_full(monkeypatch, spark, block):
    """Edited copies of two made-up texts, some of them repeated exactly."""
    monkeypatch.setattr(near_duplicates, "NODES_PER_BLOCK", block)
    draw = np.random.default_rng(3)
    texts = []
    for i in range(60):
        w = [f"w{i % 2}n{k}" for k in range(150)]
        for p in draw.integers(0, 150, i % 5):
            w[p] = f"x{i}y{p}"
        texts += [" ".join(w)] * (1 + i % 3)
    texts += ["one text like no other", None, ""]
    sets = [{tuple(w[p : p + 5]) for p in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    want = {i: sum(i != j and len(s & t) / len(s | t) >= 0.8 for j, t in enumerate(sets) if s and t) for i, s in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in near_duplicates.near_duplicates(docs).collect()} == want


def test_band_choice_reaches_the_recall():
    bands, size = near_duplicates.choose_bands(0.8, 0.999)
    assert bands * size <= 128 and (1 - 0.8**size) ** bands <= 0.001


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("net/en/x", "allow"), ("a.example.net/en", "block"), (None, "block")]
URLS = [
    "http://a.example.net/en/1?x=/", "https://b.example.net/en/", "http://b.example.net/EN/", "http://EXAMPLE.com/de/#a", "http://badexample.com/de/", "x://org/fr/", "http://net",
    "http://net/", "http://q.net/en/xy", "http://example.net/en", "no scheme.net/", "", None, "http://", "http:///fr/", "http://a.org/fr/", "http://a.org/fr/", "http://é.example.com/de/ü",
]


@pytest.mark.parametrize("per_range", [1, 100_000])
def test_url_rules(monkeypatch, spark, per_range):
    monkeypatch.setattr(urls, "ROWS_PER_RANGE", per_range)

    def judge(url):
        rest = url.partition("://")[2] if url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.translate(LOWER)
        fits = []
        for rule, verdict in RULES[:-1]:
            h, slash, p = rule.partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
                fits.append((len(rule), rule, verdict))
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = urls.judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: judge(u) for i, u in enumerate(URLS)}
    assert urls.judge_urls(pages, spark.createDataFrame([], "rule string, verdict string"), "block").where("verdict = 'block'").count() == len(URLS)


def test_as_many_url_rules_as_urls(monkeypatch, spark, tmp_path):
    """Rules for half of the made-up sites and some of their folders: every
    range of keys gets its share of both, and nested rules reach across ranges."""
    monkeypatch.setattr(urls, "ROWS_PER_RANGE", 100)
    monkeypatch.setattr(urls.runtime, "scratch_path", lambda spark, name: str(tmp_path / name))
    pages = [(f"http://www.s{i % 300}.net/{'abc'[i % 3]}/{i}?q={i}",) for i in range(900)]
    rules = [("net/", "block"), *((f"s{i}.net/", "allow") for i in range(0, 300, 2)), *((f"s{i}.net/{c}/", "block") for i in range(300) for c in "ab")]
    known = dict(rules)

    def judge(url):
        site, folder = re.match(r"http://www\.(s\d+\.net/)(\w/)", url).groups()
        rule = next(r for r in (site + folder, site, "net/") if r in known)
        return rule, known[rule]

    got = urls.judge_urls(spark.createDataFrame(pages, "url string"), spark.createDataFrame(rules, "rule string, verdict string"))
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == {u: judge(u) for u, in pages}
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "url-ranges")).groupBy("range").count().collect()]
    assert len(sizes) > 10 and max(sizes) < sum(sizes) / 4


def test_unigram_counts(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = tokens.piece_scores(model)
    longest, unknown = max(map(len, scores)), min(scores.values()) - 10

    def plain(text):  # the whole text at once, without pre-tokens or trie
        text = text.replace(" ", tokens.SPACE)
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            n = len(text[end - 1].encode())
            found = [(best[end - 1][0] + unknown * n, best[end - 1][1] + n)]
            found += [(best[s][0] + scores[text[s:end]], best[s][1] + 1) for s in range(max(0, end - longest), end) if text[s:end] in scores]
            best.append(max(found, key=lambda x: x[0]))
        return best[-1][1]

    got = tokens.count_tokens(docs.where("doc_id != 305 or doc_id is null"), model).collect()
    assert sorted((r.text or "", r.n_tokens) for r in got) == sorted((t or "", plain(t or "")) for i, t in rows if i != 305)


def test_shared_lines(rows, docs, no_docs):
    def line_key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(key(i))
    want = []
    for i, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(k := line_key(x)) < 40 or len(holders[k]) < 5 or max(holders[k]) == key(i)]
        want.append((i, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    assert any(w[2] for w in want)
    for batches in (1, 4, 9):
        got = lines.drop_shared_lines(docs, batches=batches).collect()
        assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got), key=repr) == sorted(want, key=repr)
    assert lines.drop_shared_lines(no_docs).count() == 0


def test_packing_is_an_exact_round_trip(docs, rows, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = ["a  b", "a   b", " a\tb", "a\x1cb !\x1c c", "don't\n'tis", "<|endoftext|> x", "a b <|endoftext|> c", "a  <|endoftext|>\n<|endoftext|><|endoftext|>b", "<|endoftext| >", "a\u00a0 b\n\nc ", "\n"]
    spark = docs.sparkSession
    docs = docs.unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], docs.schema))
    got = defaultdict(list)
    pieces = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 64).collect()
    for r in pieces:
        assert r.length == len(r.ids) <= 64 and r.length & (r.length - 1) == 0 and r.offset == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    texts = [*rows, *((1000 + i, t) for i, t in enumerate(odd))]
    once = [i for i, n in Counter(i for i, _ in texts).items() if n == 1]
    for i, text in texts:
        if i in once:
            ids = [x for _, part, _ in sorted(got[i]) for x in part]
            assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
            assert all(n == len(ids) for *_, n in got[i])
    assert packing.pack(no_docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_fingerprints(monkeypatch, docs, rows, no_docs):
    monkeypatch.setattr(minhash, "DOCUMENTS_PER_RANGE", 9)
    ordered = sorted(rows, key=lambda r: (key(r[0]), r[1] is not None, r[1] or ""))

    def shingles(text):
        w = words(text)
        return {tuple(w[p : p + 5]) for p in range(max(1, len(w) - 4))} if w else set()

    def jaccard(a, b):
        a, b = shingles(a), shingles(b)
        return len(a & b) / len(a | b) if a | b else 1.0

    want = []
    for (i, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]]):
        text, after = text or "", after or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), jaccard(text, edited), jaccard(text, after)))
    got = minhash.fingerprint_edits(docs).collect()
    assert sorted((repr(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted((repr(w[0]), *w[1:3]) for w in want)
    exact = {w[:3]: w[3:] for w in want}
    for r in got:
        near = exact[(r.doc_id, r.n_chars, r.edited_sha256)]
        assert abs(near[0] - r.near_edited) < 0.25 and abs(near[1] - r.near_next) < 0.25
    assert minhash.fingerprint_edits(no_docs).count() == 0


def test_classifiers_on_held_out_texts(spark, docs, no_docs, data_root):
    root = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(f"{root}/documents.parquet")
    held = F.col("doc_id") % 3 == 0
    model = language.fit(table.where(~held).select("text", "lang", F.col("doc_id").alias("key")))
    found = language.predict(table.where(held & F.col("lang").isNotNull()), model)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (300, 301, 302, 304)) and odd[305].lang_pred != "und"
    assert language.predict(docs, language.fit(no_docs.selectExpr("text", "text as lang", "doc_id as key"))).where("lang_pred = 'und'").count() == docs.count()

    labelled = table.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("quality in (0, 1)")
    model = quality.fit(labelled.where(~held).select("text", F.col("quality").alias("label"), F.col("doc_id").alias("key")))
    found = quality.predict(labelled.where(held), model).select("quality", (F.col("score") >= 0.5).cast("int").alias("p"))
    for label in (0, 1):  # both classes, so a constant answer cannot pass
        assert found.where(F.col("quality") == label).select(F.avg((F.col("p") == label).cast("int"))).first()[0] > 0.9
    scores = [r.score for r in quality.predict(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.predict(no_docs, model).count() == 0


def test_labels_are_drawn_up_to_a_bound(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    labels = spark.range(1, 3001).select(F.col("id").alias("doc_id"), F.lit(1).alias("label"))
    assert quality.labelled_texts(docs, labels).count() == 1999
    assert 300 < quality.labelled_texts(docs, labels, most=600).count() < 500
    assert quality.labelled_texts(docs, labels.limit(0)).count() == 0
