"""White space, cuts, decoding and failure reasons on made-up rows."""

from pyspark.sql import functions as F

from moderata.functions.jsontext import decode_failure_reason, encode_text, message_text
from moderata.functions.text import WHITESPACE, cut, is_blank, strip_ws
from moderata.operators.messages import decode_messages, decode_failures, flag_blank
from moderata.sources.schemas import LOG_RECORD


def test_whitespace_is_exactly_python_isspace():
    import sys
    assert sorted(WHITESPACE) == [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    assert len(WHITESPACE) == 29 and "\u200b" not in WHITESPACE


def test_strip_and_blank_match_python(spark):
    texts = [None, "", " ", "\t \u3000", " \u043f\u0440\u0438 ", "\u200b", " [deleted] ", "a ", "\x1c x \x85\xa0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strip_ws("t").alias("s"), is_blank("t").alias("b")).collect()
    for t, r in zip(texts, got):
        assert r.s == (None if t is None else t.strip())
        assert r.b == (t is None or t.strip() == "")


def test_cut_counts_code_points(spark):
    df = spark.createDataFrame([("😀" * 201,)], "t string")
    r = df.select(cut("t", 200).alias("c"), F.length("t").alias("n")).first()
    assert r.c == "😀" * 200 and r.n == 201


def _log(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "s3-source", 0, i, None, 0, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_RECORD).withColumn("timestamp", F.current_timestamp())


def test_decode_rules(spark):
    # Made-up log values, several deliberately malformed.
    values = ['{"text":"привет"}', '{"text":""}', '{"text":12}', '{"text":{"a": 1}}', '{"text":"a","text":"b"}',
              '{"text":null}', '{"Text":"x"}', '{"text":"a"', '[{"text":"a"}]', None, '{"text":"x"} tail',
              '{"text":" \\u043f "}', '{"text":null,"text":"b"}', '{"text":"a null","text":null}', '{"x":null,"text":{"a":null}}']
    got = {r.offset: r.text for r in decode_messages(_log(spark, values)).collect()}
    assert got == {0: "привет", 1: "", 2: "12", 3: '{"a":1}', 4: "a", 10: "x", 11: " п ", 13: "a null", 14: '{"a":null}'}


def test_failure_reasons(spark):
    # Made-up log values, deliberately broken in each way a value can fail.
    values = [None, "garbage", '{"text":"a"', "[1]", '"s"', '{"Text":"x"}', '{"text":null}', '{"text":"ok"}',
              '{"text":null,"text":"b"}']
    got = {r.offset: r.reason for r in decode_failures(_log(spark, values)).collect()}
    assert got == {0: "null_value", 1: "invalid_json", 2: "invalid_json", 3: "not_object", 4: "not_object",
                   5: "no_text", 6: "null_text", 8: "null_text"}


def test_encode_then_decode_round_trips(spark):
    texts = ["plain", " padded ", 'quote " and \\ slash', "emoji 😀", "line\nbreak", " ", "Кириллица"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    back = df.select(message_text(encode_text(F.col("t")).cast("string")).alias("x")).collect()
    assert [r.x for r in back] == texts


def test_flag_blank_keeps_text(spark):
    d = flag_blank(decode_messages(_log(spark, ['{"text":" \\t "}', '{"text":"\\u200b"}', '{"text":"x"}'])))
    got = {r.offset: (r.text, r.is_blank) for r in d.collect()}
    assert got == {0: (" \t ", True), 1: ("\u200b", False), 2: ("x", False)}


def test_reason_column_is_null_for_good_values(spark):
    df = spark.createDataFrame([('{"text":"a"}',)], "v string")
    assert df.select(decode_failure_reason(F.col("v")).alias("r")).first().r is None
