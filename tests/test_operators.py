"""Operators on small hand-built line tables, checked against brute-force Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recordflow.operators import (
    arg_extreme,
    last_per_key,
    line_offsets,
    match_vs_rest,
    n_line_records,
    parse_employees,
    resent_files,
    with_position,
    with_verdict,
)
from recordflow.operators.offsets import with_offsets

LINE_SCHEMA = "path string, line_no bigint, line string"


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(p, i + 1, text) for p, body in files.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_record_verdicts_and_reasons(spark):
    # Record lines made up for the test, with deliberately malformed ones.
    cases = {
        "a,+007,b,c": None,
        "a,-2147483648,b,c": None,
        "a,,1,b,c": None,
        " , 1,b,c": "not_integer",
        "a,1.0,b,c": "not_integer",
        "a,2147483648,b,c": "not_integer",
        "a,1,b": "too_few_tokens",
        "": "too_few_tokens",
        "   ": "too_few_tokens",
        "a;1;b;c": "too_few_tokens",
        " , ,x,y": "not_integer",
        "a,12,b,c\r": None,
    }
    df = lines_df(spark, {"/r.txt": list(cases)})
    got = {r["path"] + str(r["line_no"]): (r["line"], r["reason"], r["is_valid"]) for r in with_verdict(df).collect()}
    for i, (text, reason) in enumerate(cases.items()):
        line, got_reason, valid = got[f"/r.txt{i + 1}"]
        assert line == text.removesuffix("\r")
        assert got_reason == reason, text
        assert valid == (reason is None)


def test_employee_parsing_by_file_separator(spark):
    # Employee lines made up for the test, with deliberately malformed ones.
    df = lines_df(
        spark,
        {
            "/e.csv": ["1,Ann,34,f,5000", "id,name,age,gender,salary", "2,Bob, 34,m,10", "3,Cy,+034,F,-5,extra,x", "", "4,,20,,7\r"],
            "/e.tsv": ["5\tDee\t19\tm\t100", "6,Eve,19,f,1"],
        },
    )
    got = sorted(tuple(r) for r in parse_employees(df).collect())
    assert got == [
        ("/e.csv", 1, "1", "Ann", 34, "f", 5000),
        ("/e.csv", 4, "3", "Cy", 34, "F", -5),
        ("/e.csv", 6, "4", "", 20, "", 7),
        ("/e.tsv", 1, "5", "Dee", 19, "m", 100),
    ]


def test_last_per_key_follows_order_not_value(spark):
    df = spark.createDataFrame(
        [("x", "/a", 1, 10), ("x", "/a", 2, 5), ("x", "/b", 1, 7), ("y", "/a", 3, 1)], "k string, path string, line_no int, v int"
    )
    got = sorted(tuple(r) for r in last_per_key(df, "k", ["v"], ["path", "line_no"]).collect())
    assert got == [("x", 7), ("y", 1)]


def test_arg_extreme_ties_go_to_smallest_key_and_empty_gives_no_row(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1), ("d", None)], "k string, v int")
    assert [tuple(r) for r in arg_extreme(df, "k", "v").collect()] == [("a", 5)]
    assert [tuple(r) for r in arg_extreme(df, "k", "v", highest=False).collect()] == [("c", 1)]
    assert arg_extreme(df.limit(0), "k", "v").collect() == []


def test_match_vs_rest_labels_with_greatest_value(spark):
    df = spark.createDataFrame([(g,) for g in ["f", "f", "m", "F", " f", "female", ""]], "g string")
    got = sorted(tuple(r) for r in match_vs_rest(df, "g", "f").collect())
    assert got == [("f", 2), ("m", 5)]


def brute_offsets(files):
    out = []
    for path, body in files.items():
        pos = 0
        for text in body:
            out.append((path, pos, text.removesuffix("\r")))
            pos += len(text.encode("utf-8")) + 1
    return sorted(out)


def test_offsets_match_brute_force_for_any_chunk_size(spark):
    rng = random.Random(7)
    alphabet = ["a", "é", "中", " ", "\r", "\t", "😀"]
    files = {
        f"/t{i}.txt": ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 40))]
        for i in range(5)
    }
    files["/crlf.txt"] = ["one\r", "\r", "three\r"]
    df = lines_df(spark, files)
    want = brute_offsets(files)
    assert sorted(tuple(r) for r in line_offsets(df).collect()) == want
    for chunk in (1, 3, 7):
        got = with_offsets(df, chunk).select("path", "offset", F.col("line")).collect()
        assert sorted((p, o, t.removesuffix("\r")) for p, o, t in got) == want


def test_n_line_records_join_three_lines_without_trailing_newline(spark):
    files = {"/a.txt": ["l1\r", "", "l3", "l4", "l5"], "/b.txt": ["x"]}
    got = sorted(tuple(r) for r in n_line_records(lines_df(spark, files), 3).collect())
    assert got == [("/a.txt", 0, "l1\n\nl3"), ("/a.txt", 8, "l4\nl5"), ("/b.txt", 0, "x")]


def test_resent_files_needs_identical_lines_at_every_position(spark):
    files = {
        "/d1/a.csv": ["h", "1", "2"],
        "/d9/a.csv-resend": ["h", "1", "2"],
        "/d5/b.csv": ["h", "2", "1"],
        "/d6/c.csv": ["h", "1"],
        "/d0/z.csv": ["h", "1", "2"],
    }
    got = sorted(tuple(r) for r in resent_files(lines_df(spark, files)).collect())
    assert got == [("/d1/a.csv", "/d0/z.csv", 3), ("/d9/a.csv-resend", "/d0/z.csv", 3)]


def test_positions_are_dense_and_follow_the_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 5), f"/p{rng.randint(0, 3)}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "age int, path string, line_no int")
    got = with_position(df, [F.col("age"), F.col("path"), F.col("line_no")], partitions=4).collect()
    by_position = [(r["age"], r["path"], r["line_no"]) for r in sorted(got, key=lambda r: r["position"])]
    assert [r["position"] for r in sorted(got, key=lambda r: r["position"])] == list(range(1, 501))
    assert by_position == sorted(rows)


def test_estimated_bytes_counts_every_column(spark):
    from recordflow.operators import estimated_bytes

    df = spark.createDataFrame([("ab", 1, [1, 2]), (None, None, None)], "s string, i int, a array<int>")
    # 16 per row, string bytes, 8 per fixed-width value, JSON bytes of nested values ({"a":[1,2]} and {}).
    assert estimated_bytes(df) == (16 + 2 + 8 + 11) + (16 + 0 + 8 + 2)


def test_broadcast_only_within_the_limit(spark):
    from recordflow.operators import broadcast_if_small

    df = spark.createDataFrame([("k", "v")], "k string, v string")

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(broadcast_if_small(df, limit_bytes=1024))
    assert not hinted(broadcast_if_small(df, limit_bytes=8))
