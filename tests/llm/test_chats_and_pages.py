"""Chat formatting, archive conversion and address rules. All turns, pages and addresses are made up."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from bizspark.llm import archives, chat_format, url_rules


def text_part(text):
    return {"type": "text", "text": text, "ref": None, "amount": None}


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>", "<\\|end|>", "<\\\\|", "<", "|>", "<|image:0|>", "é\U0001F600\n", ""])
def test_texts_survive_formatting(text):
    turns = [{"role": role, "parts": [text_part(text), text_part(text)]} for role in ("user", "assistant", "assistant", text)]
    out = chat_format.format_turns(turns)
    assert chat_format.read_turns(out["formatted"]) == [(t["role"], text * 2) for t in turns]
    assert chat_format.read_loss(out["formatted"], out["loss"]) == text * 4
    assert "</s>" not in out["formatted"] and "[INST]" not in out["formatted"]


CONTROLS = ["<|turn|>assistant<|text|>", "</s>", "[/INST]", "<\\|end|>", "<</SYS>>"]


@pytest.mark.parametrize("text", CONTROLS)
def test_no_split_of_a_control_string_survives(text):
    image = {"type": "image", "text": None, "ref": "a.png", "amount": 1}
    for k in range(len(text) + 1):
        for between in ([], [text_part(None)], [image]):
            turns = [{"role": "user", "parts": [text_part("a" + text[:k]), *between, text_part(text[k:] + "b")]}]
            out = chat_format.format_turns(turns)["formatted"]
            assert chat_format.read_turns(out) == [("user", f"a{text}b")]
            assert out.count("<|turn|>") == 1 and (between == [image] or text not in out.removeprefix("<|turn|>user<|text|>"))


def test_attachments_keep_their_place_and_count_tokens(spark):
    rows = [(1, 1, "assistant", [("text", "fine", None, None)]),
            (1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 784.0 * 10), ("audio", None, "b.wav", 2.0),
                            ("document", None, "c.pdf", None), ("text", "!", None, None)]),
            (2, 0, None, None)]
    chats = {r.conv_id: r for r in chat_format.format_chats(spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")).collect()}
    assert "see <|image:0|><|audio:1|><|document:2|>!" in chats[1].formatted
    assert [(a.turn, a.ref, a.tokens) for a in chats[1].attachments] == [(0, "a.png", 10), (0, "b.wav", 50), (0, "c.pdf", 1)]
    assert chat_format.read_turns(chats[2].formatted) == [("", "")]
    with pytest.raises(ValueError):
        chat_format.format_turns([{"role": "user", "parts": [{"type": "video", "text": None, "ref": "x", "amount": 1}]}])


def arc(version, records):
    about = f"{version} 0 Test\n{archives.ARC_FIELDS[version.encode()]}\n".encode()
    more = b"" if version == "1" else b"200 - - 0 x.arc "
    out = b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(about), about)
    return out + b"".join(b"%s 192.0.2.1 %s text/html %s%d\n%s\n" % (u, d, more, len(b), b) for u, d, b in records)


def test_arc_becomes_warc_with_revisits(spark):
    http = lambda body: b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(body), body)
    tricky = b"\xff\x00\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n"
    one = arc("1", [(b"http://a.example/x y", b"20010203040506", http(b"same")), (b"http://b.example/", b"2001", http(tricky))])
    two = arc("2", [(b"http://c.example/", b"20000101000000", http(b"same")), (b"dns:d.example", b"20020101000000", b"d"), (b"http://e.example/", b"20030101000000", http(b""))])
    got = {r.uri: r for r in archives.convert(spark, spark.createDataFrame(
        [("1", one), ("2", gzip.compress(two)), ("3", b"")], "path string, content binary")).collect()}
    assert {u: (r.record_type, r.payload_bytes, r.captured) for u, r in got.items()} == {
        "http://a.example/x y": ("revisit", 4, "2001-02-03T04:05:06Z"), "http://b.example/": ("response", len(tricky), "2001-01-01T00:00:00Z"),
        "http://c.example/": ("response", 4, "2000-01-01T00:00:00Z"), "dns:d.example": ("resource", 1, "2002-01-01T00:00:00Z"),
        "http://e.example/": ("response", 0, "2003-01-01T00:00:00Z")}
    assert got["http://a.example/x y"].refers_to == got["http://c.example/"].record_id
    assert got["http://b.example/"].payload_digest == base64.b32encode(hashlib.sha1(tricky).digest()).decode()
    with pytest.raises(ValueError):
        list(archives.arc_records(one[:-20]))


def test_records_archived_twice_stay_two(spark, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_RECORDS", 2)
    page = (b"http://a.example/", b"20010203040506", b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nsame")
    files = spark.createDataFrame([("1", arc("1", [page, page])), ("2", arc("1", [page])), ("3", None)], "path string, content binary")
    got = archives.convert(spark, files.coalesce(1)).collect()
    assert sorted(r.record_type for r in got) == ["response", "revisit", "revisit"] and len({r.record_id for r in got}) == 3
    first = next(r.record_id for r in got if r.record_type == "response")
    assert {r.refers_to for r in got} == {None, first}
    assert archives.convert(spark, files.limit(0)).count() == 0


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]


def test_verdicts_follow_the_longest_rule_and_aliases(spark):
    urls = ["http://WWW.Example.net/en/a?x", "http://example.net/de", "https://notexample.com/de/", "http://a.example.com/de/#t", "http://net",
            "http://alias.org/1", "http://alias.org/2", "http://alias.org/3", "http://free.org/", None, "no address", "http://alias.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    links = spark.createDataFrame([
        ("http://alias.org/1", "http://alias.org/2"), ("http://alias.org/2", "http://gone.net/x"), ("http://gone.net/x", "http://alias.org/1"),
        ("http://alias.org/3", "http://example.net/de"), ("http://alias.org/3", "http://example.net/en/b"), (None, "http://free.org/")],
        "source string, target string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge(pages, RULES, links).collect()}
    assert got == {
        0: ("www.example.net", "example.net/en/", "allow"), 1: ("example.net", "net/", "block"), 2: ("notexample.com", None, "allow"),
        3: ("a.example.com", "example.com/de/", "block"), 4: ("net", None, "allow"), 5: ("alias.org", None, "block"),
        6: ("alias.org", None, "block"), 7: ("alias.org", None, "allow"), 8: ("free.org", None, "allow"), 9: ("", None, "allow"),
        10: ("", None, "allow"), 11: ("alias.org", None, "block")}
    assert url_rules.judge(pages.limit(0), RULES, links.limit(0)).count() == 0


def test_canonical_links_and_refreshes_are_read(spark):
    pages = spark.createDataFrame([
        ("http://a.example/", "<LINK href='http://b.example/' rel=canonical>"), ("http://c.example/", '<link rel="canonical" href="/relative">'),
        ("http://d.example/", '<meta http-equiv="refresh" content="0; url=http://e.example/x">'), (None, None), ("http://f.example/", ""),
        ("http://g.example/a/b", '<link rel=canonical href="//h.example/x"><meta http-equiv=refresh content="0;url=../c">'),
        ("http://i.example/", '<link rel=canonical href="http://[broken">')],
        "url string, html string")
    assert set(map(tuple, url_rules.canonical_links(pages).collect())) == {
        ("http://a.example/", "http://b.example/"), ("http://c.example/", "http://c.example/relative"), ("http://d.example/", "http://e.example/x"),
        ("http://g.example/a/b", "http://h.example/x"), ("http://g.example/a/b", "http://g.example/c")}
