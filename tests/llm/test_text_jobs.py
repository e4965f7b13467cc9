"""Text operators against brute force, exact round trips and planted cases, on small tables with odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelyard.llm import byte_bpe, mixing, neighbour_quality, page_text, quality_rules, sharding, simhash, syncmers
from reelyard.llm import toxicity, web_archives

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up prose; every row type that a job must survive appears once.
LONG = " ".join(f"word{i % 977} of{i % 31}" for i in range(20_000))
TEXTS = [None, "", "  \n\t ", "one", "a b c d e f g h", "The quick brown fox jumps over the lazy dog. " * 3, LONG,
         "x" * 3_000, "Grüße aus Köln – 日本語 😀  end", "same text twice", "same text twice", "#$% <<>> || &&"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", None) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", "en", "s1", None), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA).withColumn("_text", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("1 = 0")


def test_shards_only_change_where_weights_do(spark, docs, empty):
    tree = sharding.HashTree.even(5, 2, 4)
    keys = spark.range(4_000).withColumnRenamed("id", "doc_id")
    heavier = tree.with_weight(9, 3.0)  # second region, first rack
    got = (sharding.assign_shards(keys, tree).withColumn("grown", tree.with_shard().shard_of(F.col("doc_id")))
           .withColumn("heavier", heavier.shard_of(F.col("doc_id"))).collect())
    assert {r.grown for r in got if r.grown != r.shard} == {40}
    assert {r.heavier // 8 for r in got if r.heavier != r.shard} == {1}
    assert all(60 < n < 150 for n in Counter(r.shard for r in got).values())
    slots = sharding.with_slots(sharding.assign_shards(docs, tree)).collect()
    by_shard = {}
    for r in slots:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == docs.count() and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert sharding.with_slots(sharding.assign_shards(empty, tree)).count() == 0


def test_page_text_keeps_the_article_only(spark):
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="notice">Cookies</div>
        <div id="content"><h1>Title</h1><p>First, with a comma &amp; an entity,
        over two lines.<p>Second<br>part</p><form><p>Sign up</p></form></div>
        <div class="comments"><p>Nice, really, very, nice, text, indeed.</p></div><script>"<p>no</p>"</script></body>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain &lt;text&gt;"), (5, "<div>x" * 5_000)],
                                  "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[1] == "Title\nFirst, with a comma & an entity, over two lines.\nSecond part"
    assert (got[2], got[3], got[4]) == ("", "", "plain <text>") and got[5]
    assert page_text.extract_text(pages.filter("page_id > 9")).count() == 0


def test_page_text_keeps_all_blocks_of_the_article():
    long = "<p>A long, even, steady paragraph, with commas, that goes on.</p>" * 9
    lines = "\n".join(["A long, even, steady paragraph, with commas, that goes on."] * 9)
    links = "<ul><li><a href='/1'>One more</a></li><li><a href='/2'>And another</a></li></ul>"
    for tag in ("article", "main", "div"):
        page = f"<body><nav>Home</nav><{tag}>%s</{tag}><footer>Imprint</footer></body>"
        assert page_text.main_text(page % f"<h1>Title</h1><div>{long}</div><pre>code</pre>{links}") == f"Title\n{lines}\ncode"
        assert page_text.main_text(page % f"<section>{long}</section><section><p>Short.</p></section>") == f"{lines}\nShort."
        cousin = f"<div><div>{long}</div></div><div><div><blockquote>Said so.</blockquote></div></div>"
        assert page_text.main_text(page % cousin) == f"{lines}\nSaid so."
    assert page_text.main_text(f"<article><header><h1>Title</h1></header>{long}</article>") == f"Title\n{lines}"


def test_page_text_is_not_dropped_by_layout_names():
    text = "<p>A steady paragraph, with commas, that goes on.</p>"
    line = "A steady paragraph, with commas, that goes on."
    for name in ("content no-sidebar", "has-sidebar", "elementor-widget-text-editor", "widget", "sidebar"):
        page = f"<body><div class='{name}'>{text * 2}</div><div class='{name}'>{text}</div><div class=share>Share</div></body>"
        assert page_text.main_text(page) == "\n".join([line] * 3)
    beside = f"<div>{text}</div><div class='box sidebar'><p>About us.</p></div><div id=comments>{text * 5}</div>"
    assert page_text.main_text(beside) == line


@pytest.mark.parametrize("part, text", [
    ('<p title="Hidden gems of Rome">Rome.</p>', "Rome."),
    ('<section aria-label="Hidden costs"><p>Costs.</p></section>', "Costs."),
    ('<section data-hidden="false"><p>Shown.</p></section>', "Shown."),
    ('<div data-id="comments"><p>Kept.</p></div>', "Kept."),
    ('<svg-icon></svg-icon><p>After an icon.</p>', "After an icon."),
    ('<svg class="i"/><p>After a drawing.</p>', "After a drawing."),
    ('<svg viewBox="0 0 1 1"><text>no</text></svg><p>After a drawing.</p>', "After a drawing."),
    ('<p>We know <math><mi>x</mi> = 2</math> holds</p>', "We know x = 2 holds"),
    ('<p title="a > b">Quoted.</p>', "Quoted."),
    ('<section class="social"><p>Social life of bees.</p></section>', "Social life of bees."),
    ('<section class="related"><ul><li><a href="/1">More</a></li></ul></section>', ""),
    ('<h2>Sources</h2><ul><li><a href="https://a.example/1">A study</a></li></ul>', "Sources\nA study"),
    ('<p hidden>Secret.</p>', ""),
])
def test_page_text_reads_attributes_and_tags_exactly(part, text):
    line = "A steady paragraph, with commas, that goes on."
    page = f"<body><nav>Home</nav><article><p>{line}</p>{part}<p>{line}</p></article></body>"
    assert page_text.main_text(page) == "\n".join(x for x in (line, text, line) if x)


def test_page_text_copes_with_stray_end_tags():
    start = time.process_time()
    assert page_text.main_text("<div>" * 20_000 + "Deep." + "</p>" * 20_000) == "Deep."
    assert time.process_time() - start < 2


def test_archives_open_the_paths_that_spark_writes():
    uris = {"s3a://bucket/a": "s3://bucket/a", "dbfs:/tmp/a": "file:///dbfs/tmp/a", "file:/tmp/a": "file:///tmp/a",
            "/tmp/a": "file:///tmp/a", "file:///tmp/a": "file:///tmp/a", "hdfs://host/a": "hdfs://host/a"}
    assert {path: web_archives.store_uri(path) for path in uris} == uris


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 150, dtype=np.uint64)
    near = [int(v) ^ (1 << int(a)) ^ (1 << int(b)) for v in base for a, b in rng.integers(0, 64, (3, 2))]
    codes = sorted({int(np.uint64(v).astype(np.int64)) for v in [*map(int, base), *near]})
    group = {c: c for c in codes}
    for _ in codes:
        before = dict(group)
        for a in codes:
            group[a] = min(group[b] for b in codes if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3)
        if before == group:
            break
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    found = {r.node: r.component for r in simhash.linked_groups(simhash.near_links(frame)).collect()}
    assert {c: found.get(c, c) for c in codes} == group
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    of = {r.doc_id: r for r in rows}
    assert of[0].fingerprint == "0" * 16 and of[0].component_id == of[1].component_id == of[2].component_id == 0
    assert of[10].component_id == of[9].component_id and of[3].fingerprint != of[9].fingerprint
    assert simhash.near_duplicates(empty).count() == 0


def test_syncmer_fingerprints_follow_edits(docs, empty):
    got = {r.doc_id: r for r in syncmers.edit_trial(docs).collect()}
    # The next text is one short run, so the edit leaves half the anchors and adds next to none: 2 * 0.5 / 1.5.
    assert got[6].n_chars == len(LONG) and 0.5 < got[6].near_edited < 0.83 and got[6].near_next < 0.1
    assert got[9].fingerprint == got[10].fingerprint and got[9].near_next == 1.0
    edited = syncmers.half_replaced(LONG, "x" * 3_000)
    assert got[6].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert syncmers.written(syncmers.read(got[4].fingerprint)) == got[4].fingerprint
    assert len(syncmers.edit_trial(docs).collect()) == docs.count() and syncmers.edit_trial(empty).count() == 0


def test_syncmer_fingerprints_find_a_text_behind_a_preamble():
    # Made-up words; the preamble is as long as the text.
    words = [f"w{x}" for x in np.random.default_rng(4).integers(0, 10 ** 6, 6_000)]
    text, preamble = " ".join(words[:3_000]), " ".join(words[3_000:])
    assert 0.5 < syncmers.likeness(syncmers.sketch(text), syncmers.sketch(preamble + " " + text)) < 0.83
    assert syncmers.likeness(syncmers.sketch(text), syncmers.sketch(preamble)) < 0.1


def test_mix_meets_targets_and_limits(spark, docs, empty):
    rows = [(i, f"s{i % 7}" if i % 3 else "s0", 1 + i * 37 % 400) for i in range(9_000)] + [(None, None, 5), (1, "z", None)]
    items = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(items).collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(sum(r[2] or 0 for r in rows))
    assert all(abs(taken[s] - t) <= max(5, 0.01 * t) for s, t in target.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(items.repartition(5)).collect()))
    sized = docs.withColumn("size", F.length("text"))
    assert mixing.mix(sized).count() == docs.count() and mixing.mix(sized.filter("1 = 0")).count() == 0


def test_tokens_equal_the_reference_encoder_and_decode(docs, empty):
    path = byte_bpe.default_ranks()
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in open(path, "rb"))}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(coded) == docs.count()
    for r in coded:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    both = byte_bpe.round_trip(docs).filter("sha2(coalesce(text, ''), 256) = decoded_sha256")
    assert both.count() == docs.count() and byte_bpe.round_trip(empty).count() == 0


def test_text_measures_equal_a_plain_count(docs, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, inside = Counter(runs), set()
        for i, run in enumerate(runs):
            if often[run] > 1:
                inside.update(range(i, i + 8))
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))
    got = quality_rules.text_measures(docs).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text)
    assert len(got) == docs.count() and quality_rules.text_measures(empty).count() == 0


def test_rules_reject_only_what_labels_certify(spark):
    good = " ".join(f"plain{i} words" for i in range(20))
    rows = [(i, good + (" ## $$ %% ** && ||" * 9 if i % 4 == 0 else f" end{i}"), "en") for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = quality_rules.judge(docs, labels).groupBy((F.col("doc_id") % 4 != 0).alias("good"), "kept").count().collect()
    assert {(r.good, r.kept) for r in kept} == {(True, True), (False, False)}
    few = quality_rules.judge(docs, labels.filter("doc_id < 50"))
    assert few.filter("not kept and not base_failed").count() == 0
    assert quality_rules.judge(docs.filter("1 = 0"), labels).count() == 0


def test_classifiers_learn_and_survive_odd_rows(spark, docs, empty):
    # Made-up texts: "grob" is an insult only next to "gruppe".
    rows = []
    for i in range(1_200):
        toxic = i % 5 == 0
        words = [f"w{i * j % 701}" for j in range(1, 30)] + (["grobian", "gruppe"] if toxic else ["gruppe"] * (i % 2))
        rows.append((i, " ".join(words) if i % 7 else " ".join(words).upper() + "!! !!", int(toxic), int(i % 7 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    train, plain = table.filter("doc_id % 3 != 0"), table.drop("toxic", "quality")
    for scored, label in ((toxicity.toxicity_scores(plain, train), "toxic"),
                          (neighbour_quality.quality_scores(plain, train), "quality")):
        right = scored.join(table.filter("doc_id % 3 = 0").select("doc_id", label), "doc_id").select(
            F.avg(((F.col(scored.columns[-1]) >= 0.3).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95
    nothing = train.filter("1 = 0")
    for score in (toxicity.toxicity_scores, neighbour_quality.quality_scores):
        for labels in (train, nothing):
            got = [r[-1] for r in score(docs, labels).collect()]
            assert len(got) == docs.count() and all(0 <= s <= 1 for s in got)
        assert score(empty, train).count() == 0


def test_toxicity_tells_an_insult_beside_a_group_from_either_alone():
    # Made-up texts: "grobian" and "gruppe" are toxic only together; "schuft" always is, so "gruppe" is as common in both.
    extra = [["grobian", "gruppe"]] * 2 + [["schuft"]] * 2 + [["grobian"]] * 4 + [["gruppe"]] * 8 + [[]] * 4
    rng = np.random.default_rng(5)
    texts = [" ".join([f"w{x}" for x in rng.integers(0, 701, 30)] + extra[i % 20]) for i in range(3_000)]
    terms = [toxicity.hashed_terms(text, 1 << 18) for text in texts]
    scores = toxicity.fit(terms[:2_000], [int(i % 20 < 4) for i in range(2_000)], 1 << 18).scores(terms[2_000:])
    toxic = np.arange(2_000, 3_000) % 20 < 4
    assert scores[toxic].min() > 0.7 and np.quantile(scores[~toxic], 0.99) < 0.2


def test_quality_tells_texts_that_differ_only_in_their_words():
    # Made-up words of equal length and layout: poor texts take a third of theirs from a list of their own.
    rng = np.random.default_rng(2)
    good, poor = [f"{a}{b}{c}" for a in "bdfg" for b in "aeio" for c in "klmnprst"], [f"z{b}{c}" for b in "aeio" for c in "klmnprst"]
    marks = np.arange(900) % 4 != 0
    texts = [" ".join([*rng.choice(good, 40), *rng.choice(good if mark else poor, 20)]) + "." for mark in marks]
    scores = neighbour_quality.fit([neighbour_quality.packed(t) for t in texts[:600]], marks[:600].astype(int)).scores(texts[600:])
    assert ((scores >= 0.5) == marks[600:]).mean() > 0.97


def test_archives_return_every_payload(spark):
    rows = [(3, "http://a/ü", "<p>x</p>"), (1, "http://b", "<p>x</p>"), (2, None, None), (5, "u\nv", ""), (None, "n", "z"),
            (9, "http://c", "line\r\n\r\nline " * 9_000), (1, "http://b", "<p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = web_archives.archive_pages(pages).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert Counter((r.page, r.payload_bytes, r.payload_digest) for r in got) == Counter(
        (None if k is None else str(k), len((t or "").encode()), digest(t)) for k, _, t in rows)
    kinds = Counter((r.page, r.record_type, r.refers_to) for r in got)
    assert kinds == Counter([("3", "revisit", "1"), ("1", "response", None), ("1", "revisit", "1"), ("2", "response", None),
                             ("5", "revisit", "2"), (None, "response", None), ("9", "response", None)])
    assert all(digest(bytes(r.payload).decode()) == r.payload_digest for r in got if r.record_type == "response")
    assert web_archives.archive_pages(pages.filter("page_id > 99")).count() == 0


def test_a_changed_payload_in_an_archive_is_an_error(spark, tmp_path):
    # The second archive is damaged on purpose: one letter of its payload differs from what the digest was made of.
    digest = base64.b32encode(hashlib.sha1(b"<p>whole</p>").digest()).decode()
    for name, payload in (("good", b"<p>whole</p>"), ("bad", b"<p>whale</p>")):
        member = gzip.compress(web_archives.response_record("1", "http://a", payload, digest))
        folder = tmp_path / name
        folder.mkdir()
        (folder / "a.warc.gz").write_bytes(member)
        entry = {"archive": f"{folder}/a.warc.gz", "offset": 0, "length": len(member)}
        (folder / "a.index").write_text(json.dumps(entry) + "\n")
    read = lambda name: web_archives.read_archives(
        spark, f"{tmp_path}/{name}", spark.createDataFrame([(f"{tmp_path}/{name}/a.index",)], "index string")).collect()
    assert [bytes(r.payload) for r in read("good")] == [b"<p>whole</p>"]
    with pytest.raises(Exception, match="differs from its headers"):
        read("bad")
