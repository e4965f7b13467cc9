"""Token alignment against a plain search for common boundaries, text by text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from reelyard.llm import token_alignment

#: Made up to hold what splits badly: white space of all kinds, several scripts, special tokens, long runs.
TEXTS = [None, "", " ", "  ", "a ", " a", "\n", "a\n b", "a \n\t b  ", "a▁b", "x\x1c y", "<|endoftext|> <s></s>",
         "日本語 テスト \U0001f469‍\U0001f467", "a　 b c\xa0 d", "it 's they 're", "=-" * 500,
         "the cat and the dog", "the cat and the dog", "the dog's bone, again", "x;\r }\r\n y"]


def tokenizers():
    return token_alignment.Aligner(token_alignment._read(None, "byte_bpe_50k.json"),
                                   token_alignment._read(None, "piece_bpe_32k.model"))


def plain(aligner, text):
    """Counts, groups and links of one text, found boundary by boundary."""
    if not text:
        return (0, 0, 0, 0), "", Counter()
    a = aligner.first.encode(f" {text}", add_special_tokens=False).ids
    b = aligner.second.encode(text)
    spelled = [[aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in spelled):
        return (0, 0, 0, 0), "", Counter()
    groups, links = [], Counter()
    while a or b:
        size_a = size_b = taken_a = taken_b = 0
        while not taken_a or size_a != size_b:
            if size_a <= size_b:
                size_a, taken_a = size_a + len(spelled[0][taken_a]), taken_a + 1
            else:
                size_b, taken_b = size_b + len(spelled[1][taken_b]), taken_b + 1
        groups.append(f"{','.join(map(str, a[:taken_a]))}|{','.join(map(str, b[:taken_b]))}")
        links.update((x, y) for x in a[:taken_a] for y in b[:taken_b])
        a, b, spelled = a[taken_a:], b[taken_b:], [spelled[0][taken_a:], spelled[1][taken_b:]]
    n_a, n_b = (sum(len(g.split("|")[side].split(",")) for g in groups) for side in (0, 1))
    return (n_a, n_b, len(groups), links.total()), ";".join(groups), links


def test_groups_and_statistics_equal_plain_counts(spark):
    aligner = tokenizers()
    expected = [plain(aligner, text) for text in TEXTS]
    texts_with = Counter(pair for _, _, links in expected for pair in links)
    highest = {}
    for (a, _), count in texts_with.items():
        highest[a] = max(highest.get(a, 0), count)
    # The clashing column must not disturb the job.
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    groups = {r["doc_id"]: r["groups"] for r in token_alignment.align_tokens(docs.repartition(3)).collect()}
    rows = {r["doc_id"]: r for r in token_alignment.link_statistics(docs.repartition(3)).collect()}
    assert len(rows) == len(TEXTS)
    for i, (counts, listed, links) in enumerate(expected):
        row = rows[i]
        assert groups[i] == listed
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == counts
        assert row["groups"] == (hashlib.sha256(listed.encode()).hexdigest() if listed else "")
        assert row["n_best"] == sum(n for pair, n in links.items() if texts_with[pair] == highest[pair[0]])
        assert row["count_sum"] == sum(n * texts_with[pair] for pair, n in links.items())


def test_rare_pairs_are_counted_by_a_join(spark, monkeypatch):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    common = sorted(map(tuple, token_alignment.link_statistics(docs).collect()))
    monkeypatch.setattr(token_alignment, "FREQUENT", 10)
    assert sorted(map(tuple, token_alignment.link_statistics(docs).collect())) == common


def test_empty_table_and_stored_documents(spark, sf001):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_statistics(empty).count() == 0
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    aligner = tokenizers()
    rows = {r["doc_id"]: r["groups"] for r in token_alignment.align_tokens(docs).collect()}
    assert all(rows[r["doc_id"]] == plain(aligner, r["text"])[1] for r in docs.limit(100).collect())
