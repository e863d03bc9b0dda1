"""CSV parsing of feed file text: RFC 4180 rules, typing and binding."""

import csv
import io

from pyspark.sql import functions as F

from cadence.sources import feed_csv, tables
from cadence.sources.feed_schema import FEED_NAMES, bind_by_header, bind_by_position, parses_as


def _records(spark, content):
    feed = spark.createDataFrame(
        [(1, "f.csv", None, content)], "file_id bigint, file_name string, delivered_at timestamp, content string"
    )
    return [(r.record_no, list(r.fields)) for r in feed_csv.feed_records(feed).orderBy("record_no").collect()]


def test_quoting_rules(spark):
    text = 'id,title,score\n1,"Red, Blue",0.5\n2,"Say ""Hi"", Now",0.25\n3,"Two\nLines",0.75\n'
    assert _records(spark, text) == [
        (1, ["1", "Red, Blue", "0.5"]),
        (2, ["2", 'Say "Hi", Now', "0.25"]),
        (3, ["3", "Two\nLines", "0.75"]),
    ]


def test_null_versus_quoted_empty_and_crlf_bom(spark):
    text = "﻿a,b,c\r\n,\"\",x\r\n  pad ,\" q \",\r\ny"
    assert _records(spark, text) == [(1, [None, "", "x"]), (2, ["  pad ", " q ", None]), (3, ["y"])]


def test_empty_and_header_only_files(spark):
    assert _records(spark, "") == []
    assert _records(spark, "a,b\n") == []


def test_parser_matches_python_csv_on_feed(spark, sf001):
    feed = tables.track_feed(spark, sf001)
    got = {(r.file_id, r.record_no): [v if v is not None else "" for v in r.fields] for r in feed_csv.feed_records(feed).collect()}
    want = {}
    for r in feed.collect():
        recs = [x for x in csv.reader(io.StringIO(r.content.lstrip("﻿"), newline="")) if x != []]
        for i, rec in enumerate(recs[1:], 1):
            want[(r.file_id, i)] = rec
    assert got == want


def test_typing_rules(spark):
    df = spark.createDataFrame([("007",), ("3000000000",), ("1.5e-3",), ("TRUE",), ("2024-01-02",), ("x",)], "v string")
    row = df.select(
        *[F.collect_list(F.when(parses_as(F.col("v"), t), F.col("v"))).alias(t) for t in ("int", "bigint", "double", "boolean", "date")]
    ).first()
    assert row["int"] == ["007"]
    assert row["bigint"] == ["007", "3000000000"]
    assert row["double"] == ["007", "3000000000", "1.5e-3"]
    assert row["boolean"] == ["TRUE"]
    assert row["date"] == ["2024-01-02"]


def _feed_row(content):
    return (7, "f.csv", None, content)


def test_permissive_and_reasons(spark):
    header = ",".join(FEED_NAMES)
    good = "5,u,t,a,al,pop,2020,1000,50,true," + ",".join(["0.5"] * 2) + ",1,-5.0,1," + ",".join(["0.1"] * 5) + ",120.0,4"
    bad_number = good.replace(",50,true,", ",high,true,")
    bad_bool = good.replace(",50,true,", ",50,yes,")
    short = "6,u,t"
    bad_id = "-3" + good[1:]
    content = "\n".join([header, good, bad_number, bad_bool, short, bad_id])
    feed = spark.createDataFrame([_feed_row(content)], "file_id bigint, file_name string, delivered_at timestamp, content string")
    recs = feed_csv.feed_records(feed)
    by_pos = {r.record_no: r for r in bind_by_position(recs).collect()}
    assert [by_pos[i].is_corrupt for i in range(1, 6)] == [False, True, True, True, False]
    assert by_pos[2].popularity is None and by_pos[2].track_id == 5
    reasons = {r.record_no: r.reason for r in bind_by_header(recs).collect()}
    assert reasons == {1: None, 2: "bad_number", 3: "bad_boolean", 4: "field_count", 5: "bad_id"}


def test_header_binding_is_case_insensitive_and_by_name(spark):
    names = list(FEED_NAMES)
    i, j = names.index("popularity"), names.index("duration_ms")
    swapped = names[:]
    swapped[i], swapped[j] = swapped[j], swapped[i]
    values = {n: "0.5" for n in names}
    values.update(track_id="9", track_uri="u", title="t", artists="a", album_name="al", genre="g", release_date="2020",
                  duration_ms="1234", popularity="77", explicit="False", key="1", mode="0", time_signature="4")
    header = ",".join(n.upper() for n in swapped)
    row = ",".join(values[n] for n in swapped)
    feed = spark.createDataFrame([_feed_row(header + "\r\n" + row)], "file_id bigint, file_name string, delivered_at timestamp, content string")
    out = bind_by_header(feed_csv.feed_records(feed)).first()
    assert out.reason is None and out.popularity == 77 and out.duration_ms == 1234 and out.explicit is False


def test_empty_fields_anywhere(spark):
    text = "h1,h2,h3\n,,x\na,,\n,\"\",\n"
    assert _records(spark, text) == [(1, [None, None, "x"]), (2, ["a", None, None]), (3, [None, "", None])]


def test_header_cells_and_first_look_names(spark):
    feed = spark.createDataFrame(
        [(1, "f.csv", None, ",name,Name,a.b\n1,2,3,4\n")], "file_id bigint, file_name string, delivered_at timestamp, content string"
    )
    assert feed_csv.feed_headers(feed).first().header == [None, "name", "Name", "a.b"]
