"""Column rules on odd, made-up values: lengths, patterns, URLs, JSON typing, pricing and mints."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelyard.functions import json_body as jb
from reelyard.functions.text import initcap_words, is_digits, is_url, is_uuid, utf16_length
from reelyard.functions.numbers import stub_price, stub_raw_out
from reelyard.operators.ledger import launch_mint, price_6


def _one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,units", [("ab", 2), ("🔥", 2), ("é", 1), ("", 0), ("a\tb", 3)])
def test_utf16_length_counts_code_units(spark, text, units):
    assert _one(spark, utf16_length, text) == units


@pytest.mark.parametrize("text,ok", [
    ("4f0bf27e-b8f3-45c5-9285-5a77081ee737", True), ("4F0BF27E-B8F3-45C5-9285-5A77081EE737", True),
    ("4f0bf27e-b8f3-45c5-9285-5a77081ee737\n", False), (" 4f0bf27e-b8f3-45c5-9285-5a77081ee737", False),
    ("4f0bf27e-b8f3-45c5-9285-5a77081ee73", False), (None, False)])
def test_uuid_pattern(spark, text, ok):
    assert _one(spark, is_uuid, text) is ok


@pytest.mark.parametrize("text,ok", [("0", True), ("42", True), ("1" * 38, True), ("1" * 39, False),
                                     ("-5", False), (" 42", False), ("42\n", False), ("1e6", False), ("", False)])
def test_digit_strings(spark, text, ok):
    assert _one(spark, is_digits, text) is ok


@pytest.mark.parametrize("text,ok", [
    ("https://stream.example.net/up/1/index.m3u8", True), ("http://x", True), ("  https://x.org/a b", True),
    ("mailto:someone", True), ("https://", False), ("not a url", False), ("", False), ("https://exa mple.org", False),
    ("http://x:99999/", False), ("http://x:8080/p", True), ("ftp://host/file", True), ("//x.org", False)])
def test_url_acceptance(spark, text, ok):
    assert _one(spark, is_url, text) is ok


@pytest.mark.parametrize("text,out", [("bob_smith-x", "Bob_Smith-X"), ("ALICE", "Alice"), ("x9y z", "X9y Z"),
                                      ("élan vital", "Élan Vital"), ("", "")])
def test_initcap_starts_every_run_of_letters_and_digits(spark, text, out):
    assert _one(spark, initcap_words, text) == out


BODIES = {
    "string_number": '{"n": "42"}', "padded": '{"n": " 42 "}', "empty": '{"n": ""}', "null": '{"n": null}',
    "number": '{"n": 42}', "fraction": '{"n": 2.5}', "exp": '{"n": 1e6}', "hex": '{"n": "0x1A"}',
    "true": '{"n": true}', "word": '{"n": "abc"}', "absent": '{}', "object": '{"n": {}}',
}
EXPECT = {"string_number": 42.0, "padded": 42.0, "empty": 0.0, "null": 0.0, "number": 42.0, "fraction": 2.5,
          "exp": 1e6, "hex": 26.0, "true": 1.0, "word": "nan", "absent": None, "object": "nan"}


def test_javascript_number_conversion(spark):
    df = spark.createDataFrame(list(BODIES.items()), "name string, body string").select(
        "name", jb.js_number(jb.parse_body("body"), "n").alias("n"))
    got = {r.name: ("nan" if r.n is not None and r.n != r.n else r.n) for r in df.collect()}
    assert got == EXPECT


def test_json_types_tell_strings_from_numbers_and_absent_from_null(spark):
    df = spark.createDataFrame([('{"a": "42", "b": 42, "c": null}',), ('{"a": "x"',), ("[1]",)], "body string")
    v = jb.parse_body("body")
    rows = df.select(jb.is_object(v).alias("obj"), jb.is_string(v, "a").alias("a_str"),
                     jb.is_string(v, "b").alias("b_str"), jb.present(v, "c").alias("c_present"),
                     jb.present(v, "d").alias("d_present")).collect()
    assert [tuple(r) for r in rows] == [(True, True, False, True, False), (False, False, False, False, False),
                                       (False, False, False, False, False)]


# Supply, quoted price (exact binary value, ties up), stored price (shortest text, half-up), buy out, sell out
# for 1,000,000 in.
PRICING = [
    (0, "0.500000", "0.500000", 2000000, 500000),
    (5, "0.500000", "0.500001", 1999998, 500000),
    (78125, "0.507813", "0.507813", 1969230, 507812),
    (1000000, "0.600000", "0.600000", 1666666, 600000),
    (4000000, "0.900000", "0.900000", 1111111, 899999),
    (1000000000, "100.500000", "100.500000", 9950, 100500000),
]


@pytest.mark.parametrize("supply,quoted,stored,buy_out,sell_out", PRICING)
def test_stub_curve_in_doubles(spark, supply, quoted, stored, buy_out, sell_out):
    df = spark.createDataFrame([(Decimal(supply),)], "s decimal(38,0)").select(stub_price(F.col("s")).alias("p"))
    r = df.select(price_6(F.col("p")).alias("q"), F.col("p").cast("decimal(20,6)").alias("st"),
                  F.floor(stub_raw_out(F.lit("buy"), F.lit(1e6), F.col("p"))).alias("b"),
                  F.floor(stub_raw_out(F.lit("sell"), F.lit(1e6), F.col("p"))).alias("s")).first()
    assert (str(r.q), str(r.st), r.b, r.s) == (quoted, stored, buy_out, sell_out)


def test_launch_mint_from_handle_and_clock(spark):
    at = datetime.fromtimestamp(1_700_000_000, tz=timezone.utc)
    df = spark.createDataFrame([("bob", at)], "h string, t timestamp")
    assert df.select(launch_mint(F.col("h"), F.col("t")).alias("m")).first().m == "MYm9iOjE3MDAwMDAwMDAwMDA"


@pytest.mark.parametrize("host,ok", [
    ("[::1]", True), ("[1:2:3:4:5:6:7:8]", True), ("[1:2:3:4:5:6:7::]", True), ("[::ffff:1.2.3.4]", True), ("[::]", True),
    ("[1:2:3]", False), ("[::1::]", False), ("[::1.2.3.256]", False), ("[1:2:3:4:5:6:7:8:9]", False), ("[::1", False),
    ("999.999.999.999", False), ("1.2.3.4", True), ("1.2.3.4.5", False), ("127.1", True), ("0x7f.1", True),
    ("4294967295", True), ("4294967296", False), ("1.2.3.08", False), ("a.b.1", False), ("1.2.3.4.", True), ("0x", True),
    ("%65xample.org", True), ("ex%20ample.org", False), ("ex%zz.org", False), ("a+b.org", True), ("münchen.de", True),
])
def test_url_hosts(spark, host, ok):
    assert _one(spark, is_url, f"http://{host}/a") is ok
    assert _one(spark, is_url, f"https://u:p@{host}:0443?q") is ok
    assert _one(spark, is_url, f"http://{host}:65536/") is False


def test_repeated_keys_need_no_session_setting(spark):
    # Made-up bodies with repeated keys.
    bodies = {'{"a":1,"b":"x","a":"2"}': '{"a":"2","b":"x"}', '{"a":1,"a":2} x': None, '{"a":1,"a":2},{"a":3}': None,
              '{"a":1,"a":2': None, ' {"a":null,"a":null}': '{"a":null}', '[{"a":1,"a":2}]': None, "5": "5"}
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
            "body", F.to_json(jb.parse_body("body")).alias("json")).collect()
        assert {r.body: r.json for r in rows} == bodies
    finally:
        spark.conf.set(setting, before)
