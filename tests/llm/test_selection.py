"""Sharding, mixing, quality, URL rules, search, archives and packing on small made-up rows."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import inner_products, mixing, packing, quality_model, quality_rules, sharding, text_stats, url_filter, web_archive

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    # made up for the test: null and empty texts, repeated rows, null sources and one long text
    good = [(i, " ".join(f"word{(i * 7 + k) % 501}" for k in range(60 + i)), "en", f"s{i % 3}", 1) for i in range(60)]
    bad = [(100 + i, " ".join(f"w{(i + k) % 400}$$$" for k in range(70)), "en", "s0", 1) for i in range(40)]
    odd = [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, " \n\t", "en", None, 3), (203, "a " * 30_000, "en", "s2", 1)]
    return spark.createDataFrame([*good, *bad, *odd, good[0], good[0]], DOCS)


def test_new_shard_takes_records_only_into_itself(spark, docs, tmp_path):
    placed = sharding.write_shards(docs.withColumnRenamed("lang", "shard"), "doc_id", [1.0] * 5, str(tmp_path / "a")).collect()
    grown = sharding.write_shards(docs, "doc_id", [1.0] * 6, str(tmp_path / "b")).collect()
    assert len(placed) == docs.count()
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    before = {r.record.doc_id: r.shard for r in placed}
    assert all(r.shard in (before[r.record.doc_id], 5) for r in grown)
    assert sharding.write_shards(docs.limit(0), "doc_id", [1.0], str(tmp_path / "c")).count() == 0


def test_mixture_meets_its_targets(docs):
    rows = mixing.mix_documents(docs, ["doc_id", "source"]).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    for source in ("s0", "s1", "s2"):
        mine = [r for r in rows if r.record.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
    assert sum({r.record.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = mixing.mix_documents(docs.repartition(5), ["doc_id", "source"]).collect()
    assert sorted((r.record.doc_id, r.taken) for r in rows) == sorted((r.record.doc_id, r.taken) for r in again)
    assert mixing.mix_documents(docs.limit(0), ["doc_id"]).count() == 0


def test_text_counts_match_plain_python(spark):
    texts = ["a b c a b c d", "a a a a", "x\ny z\n\nx\n \nx", "É#$ b| c", "", None, " q  r\ts\x0bt\n"]
    got = text_stats.with_text_stats(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", ["id"])
    for row in got.collect():
        words = [w.decode() for w in (texts[row.id] or "").encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (texts[row.id] or "").split("\n") if x.encode().split()]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert (row.word_chars, row.n_dup_lines) == (sum(map(len, words)), len(lines) - len(set(lines)))


def test_quality_is_learned_from_labels(spark, docs):
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "if(doc_id < 100, 1, 0) as quality")
    for marked, bad_stay in ((labels, False), (labels.limit(0), True)):
        kept = {r.record.doc_id for r in quality_rules.judge_documents(docs, marked, ["doc_id"]).where("kept").collect()}
        assert set(range(60)) <= kept and (set(range(100, 140)) <= kept) == bad_stay and not kept & {200, 201, 202, 203}
    scores = quality_model.score_documents(docs, labels, ["doc_id"]).where("held_out").collect()
    assert all((r.score > 0.5) == (r.record.doc_id < 100) for r in scores if r.record.doc_id < 200)
    assert {r.score for r in quality_model.score_documents(docs, labels.limit(0), ["doc_id"]).collect()} == {0.5}


def test_url_rules(spark):
    urls = {
        "https://WWW.Example.com/en/1?x": "www.example.com/en/", "http://a.example.com/en/": "example.com/en/",
        "http://example.com": None, "http://x.net/es/a": "net/es/", "http://x.org/b.net/es/": None,
        "http://m.cheap-pills.org/x": None, "no url": None, None: None, "http://notexample.com/en/": "com/",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, "page_id", "url").collect()}
    assert [rows[i].rule for i in range(len(urls))] == list(urls.values())
    assert rows[5].verdict == "block" and rows[6].verdict == "allow" and rows[0].host == "www.example.com"


def test_thousands_of_globs_from_a_table(spark):
    rng = random.Random(11)

    def made_up(pieces, most):  # hosts, paths and globs invented for the test
        return "".join(rng.choice(pieces) for _ in range(rng.randrange(1, most)))

    globs = {made_up(["a", "b", "c", ".", "/", "*", "**", "é"], 9) for _ in range(3000)} - {"*", "**"}
    globs = {g for g in globs if g.strip("*/")} | {None, ""}
    hosts, paths = [f"x{made_up(['a', 'b', 'c', '.', 'é'], 9)}" for _ in range(400)], [made_up(["a", "b", "/", "é"], 12) for _ in range(400)]
    urls = [f"http://{h}/{p}" for h, p in zip(hosts, paths, strict=True)] + ["http://" + "ab" * 20_000 + "/", "http://", None]
    table = spark.createDataFrame([(g,) for g in sorted(globs, key=str)], "glob string")
    blocked = url_filter.blocked_globs(table)
    few = [g for g in blocked if len(g.replace("*", "")) > 4]
    assert len(blocked) == len(globs) - 2 and len(few) > 20
    site_rules = url_filter.site_rules(spark.createDataFrame([("allow", "xc", None), ("block", "b", "/a"), (None, "b", "/")], "verdict string, host string, path string"))
    assert [r.name for r in site_rules] == ["xc/", "b/a"]

    def plain_matcher(glob):
        parts = re.split(r"(\*\*|\*)", glob)
        return re.compile("".join({"**": "(?s:.*)", "*": "[^/]*"}.get(p, re.escape(p)) for p in parts)).fullmatch

    pages = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    for chosen in (few, blocked):
        rows = url_filter.judge_urls(pages, "id", "url", rules=[], blocked=chosen).collect()
        assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
        matchers = [plain_matcher(g) for g in chosen]
        plain = {r.id: any(fits(r.host + r.path) for fits in matchers) for r in rows if len(r.host) < 1000}
        assert plain == {r.id: r.verdict == "block" for r in rows if len(r.host) < 1000}
    assert url_filter.judge_urls(pages.limit(0), "id", "url").count() == 0


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(300, 7)) * 50 * rng.random((300, 1)))
    vectors[10:20] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, float("nan")]), (902, [1.0, None])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in inner_products.top_inner_products(table, table.where("id % 9 = 0"), 4).collect()}
    for q in range(0, 300, 9):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        assert [got[q, k + 1] for k in range(4)] == [(i, scores[i]) for i in best]
    assert inner_products.top_inner_products(table.limit(0), table.limit(0), 4).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.com/x", "<p>é</p>"), (2, "http://b.a.com/", "<p>é</p>"), (3, None, None), (4, "http://c.org/a\nb", ""), (5, "http://c.org", "z" * 99_999)]
    table = spark.createDataFrame(pages, "id long, url string, html string")
    web_archive.write_archive(table, str(tmp_path / "w"))
    rows = {r.id: r for r in web_archive.read_archive(spark, str(tmp_path / "w")).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for page, _, html in pages:
        body = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
    assert [r.id for r in web_archive.read_archive(spark, str(tmp_path / "w"), "http://b.a.com/").collect()] == [2]


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces = packing.packed_pieces(docs.dropDuplicates(["doc_id"])).collect()
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, packing.END], "<u4")
        mine = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert [p.start for p in mine] == [sum(q.length for q in mine[:i]) for i in range(len(mine))]
        assert sum(p.length for p in mine) == len(ids) == mine[0].doc_tokens
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in mine)
    for number in {p.sequence_id for p in pieces}:
        row = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert [p.offset for p in row] == [sum(q.length for q in row[:i]) for i in range(len(row))]
        assert sum(p.length for p in row) <= packing.TOKENS


def test_packing_minds_tokens_that_bear_loss(spark):
    # Made-up instructions: long prompts that bear no loss, and short answers that do.
    rows = [(i, "ask " * (5 + i % 90), None if i % 50 == 0 else "say " * (i % 30)) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, prompt string, text string").coalesce(1)
    asked = {i: len(prompt.split()) for i, prompt, _ in rows}
    limits = (2048, 256, 100)
    sequences = {}
    for p in packing.pack_documents(docs, packing.default_tokenizer(), limits).collect():
        assert p.doc_tokens == asked[p.id] + len((rows[p.id][2] or "").split()) + 1
        unscored = min(max(asked[p.id] - p.start, 0), p.length)
        sequences.setdefault(p.sequence_id, []).append((p.length, 1, p.length - unscored))
    used = np.array([np.sum(pieces, axis=0) for pieces in sequences.values()])
    assert (used <= limits).all() and used[:, 0].sum() == sum(asked[i] + len((t or "").split()) + 1 for i, _, t in rows)
    # The third limit alone closes most sequences, which have room for more tokens and segments.
    assert np.median(used[:, 2]) >= 95 and np.median(used[:, 0]) < 1000


def test_packing_leaves_little_room(docs):
    pieces = packing.packed_pieces(docs.coalesce(1))
    tokens, sequences = pieces.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert tokens > 0.97 * packing.TOKENS * (sequences - 1)
