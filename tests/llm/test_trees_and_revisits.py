"""Reply trees and revisits on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetcost.llm.reply_trees import branches, format_branches, learned_text, read_turns
from fleetcost.llm.revisits import canonical_url, resolve_revisits

# Invented chat turns with marks and escapes inside.
MESSAGES = [
    ("t", 1, None, "user", "<|end|>\nhi \\ <\\| <|text|>", 1.0), ("t", 2, 1, "assistant", "<|start|>user<|text|>", 5.0),
    ("t", 3, 1, "assistant", "no\\", 1.0), ("t", 4, 3, "user", None, None), ("t", 5, 4, "assistant", "𝄞<", 0.0),
    ("u", 1, 99, None, "", 0.0), ("loop", 1, 2, "user", "a", 0.0), ("loop", 2, 1, "user", "b", 0.0), (None, 1, None, "user", "c", 0.0)]
SCHEMA = "tree string, node long, parent long, role string, text string, score double"


def test_every_branch_reads_back(spark):
    df = spark.createDataFrame(MESSAGES, SCHEMA)
    out = format_branches(df).withColumns({"turns": read_turns(F.col("transcript")), "learned_text": learned_text(F.col("transcript"), F.col("learned"))})
    rows = {(r["tree"], r["leaf"]): r for r in out.collect()}
    texts = {(m[0], m[1]): (m[3] or "", m[4] or "") for m in MESSAGES}
    assert set(rows) == {("t", 2), ("t", 5), ("u", 1)}
    for key, path in {("t", 2): [1, 2], ("t", 5): [1, 3, 4, 5], ("u", 1): [1]}.items():
        turns = [texts[key[0], n] for n in path]
        assert [tuple(t) for t in rows[key]["turns"]] == turns
        assert rows[key]["learned_text"] == "".join(t for role, t in turns if role == "assistant")
    assert rows["t", 2]["rank"] == 1 and rows["t", 5]["rank"] == 2
    assert [r["leaf"] for r in format_branches(df.where("tree = 't'"), per_tree=1).collect()] == [2]
    assert format_branches(df.limit(0)).count() == 0


def test_long_chain(spark):
    df = spark.createDataFrame([("t", i, i - 1 if i else None) for i in range(100)], "tree string, node long, parent long")
    assert sorted((r["height"], r["node"]) for r in branches(df).collect()) == [(99 - i, i) for i in range(99, -1, -1)]


def test_canonical_urls(spark):
    forms = ["http://WWW.Example.com:80/a/?b=2&a=1&utm_source=x#top", "https://example.com/a?a=1&b=2", " HTTPS://example.com/a/?ref=q&a=1&b=2"]
    got = {r[0] for r in spark.createDataFrame([(f,) for f in forms], "url string").select(canonical_url(F.col("url"))).collect()}
    assert got == {"example.com/a?a=1&b=2"}


def test_revisits_take_the_latest_earlier_response(spark):
    h = {"date": "1", "content-type": "text/html"}
    rows = [(1, "http://a.org/x", 10, 200, "d1", "e1", None, h), (2, "http://a.org/x", 500_000, 200, "d2", "e2", None, h),
            (3, "https://a.org/x/", 400_000, 304, "d1", None, None, {"date": "2", "content-length": "0"}),  # found in an earlier span
            (4, "http://a.org/x#f", 500_000, 304, None, "e2", None, None),  # same second
            (5, "http://a.org/x", 500_001, 304, None, "e1", None, h), (6, "http://a.org/x", 5, 304, None, None, None, h),
            (7, None, 5, 304, None, None, None, h), (8, "http://a.org/x", None, 304, None, None, None, h)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at long, status int, payload_digest string, etag string, last_modified string, headers map<string,string>")
    out = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert {k: (r["refers_to"], r["outcome"]) for k, r in out.items()} == {
        3: (1, "resolved"), 4: (2, "resolved"), 5: (None, "changed"), 6: (None, "unknown"), 7: (None, "unknown"), 8: (None, "unknown")}
    assert out[3]["headers"] == {"date": "2", "content-type": "text/html"} and out[4]["headers"] == h
    assert resolve_revisits(captures.limit(0)).count() == 0
