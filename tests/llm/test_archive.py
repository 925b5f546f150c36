"""WARC round trip, revisits and lookups on invented pages."""

import base64
import gzip
import hashlib
import random

from pyarrow import fs
from pyspark.sql import functions as F

from wxspark.llm import archive
from wxspark.llm.queries import archived_pages
from wxspark.llm.storage import locate
from wxspark.session import scratch_path


def invented_pages():
    rng = random.Random(6)
    bodies = [None, "", "\r\n\r\n", "WARC/1.1\r\n", "é" * 10, "x" * 300_000] + [f"<p>{rng.random()}</p>" * 20 for _ in range(30)]
    hosts = ["a.example.com", "B.example.com:8080", "example.org"]
    urls = [f"http://{rng.choice(hosts)}/p{i}?q={i}#f" for i in range(25)] + [None, "", "not a url", "http://[bad", "http://x.example/\r\nline é"]
    return [(i, rng.choice(urls), rng.choice(bodies)) for i in range(200)]


def expected(pages):
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(page_id, last.get(html or "", -1))
    out = {}
    for page_id, url, html in pages:
        raw, kept = (html or "").encode(), last[html or ""]
        sha = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        out[page_id] = (url or "", len(raw), sha, "response" if kept == page_id else "revisit", None if kept == page_id else kept)
    return out


def test_records_come_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_LINES", 7)
    pages = invented_pages()
    table = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, key string")
    directory = archive.write_archive(table, scratch_path(spark, "archive"))
    rows = archive.read_archive(directory).collect()
    assert {r.page_id: (r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(pages)
    assert len(rows) == len(pages)
    contents = {p: (html or "").encode() for p, _, html in pages}
    assert all(bytes(r.payload) == contents[r.page_id] for r in rows if r.record_type == "response")

    wanted = ["http://a.example.com/none", *{u for _, u, _ in pages[:20] if u}]
    urls = spark.createDataFrame([(u,) for u in wanted], "url string")
    want = sorted(p for p, u, _ in pages if u in wanted)
    assert sorted(r.page_id for r in archive.look_up(directory, urls).collect()) == want
    monkeypatch.setattr(archive, "BATCH_BYTES", 100)
    assert sorted(r.page_id for r in archive.look_up(directory, urls).collect()) == want


def test_many_captures_of_one_url_are_read_by_many_tasks(spark, monkeypatch):
    """Made-up pages, most of them captures of one URL."""
    monkeypatch.setattr(archive, "BLOCK_LINES", 10)
    rows = [(i, "http://a.example/hot" if i % 10 else f"http://a.example/{i}", f"<p>{i}</p>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = archive.write_archive(pages, scratch_path(spark, "archive"))
    found = archive.look_up(directory, pages.select("url")).select("page_id", F.spark_partition_id().alias("task"))
    rows = found.collect()
    assert sorted(r.page_id for r in rows) == list(range(400))
    assert len({r.task for r in rows}) >= 4


def test_all_pages_are_found_by_their_urls(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(archive, "read_archive", None)
    pages = invented_pages()
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = archived_pages(spark, str(tmp_path)).collect()
    want = {p: x[1:] for p, x in expected(pages).items()}
    assert len(rows) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want


def test_files_are_plain_gzip(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "one"), (2, "http://b.example/", "two")], "page_id int, url string, html string")
    folder = scratch_path(spark, "archive")
    assert sum(r.n_lines for r in archive.write_archive(pages, folder).collect()) == 2
    system, root = locate(folder + "/records")
    text = b"".join(gzip.decompress(system.open_input_file(f.path).read()) for f in system.get_file_info(fs.FileSelector(root)))
    assert text.count(b"WARC/1.1\r\n") == 2 and b"\r\n\r\none\r\n\r\n" in text


def test_keys_and_empty_table(spark):
    assert archive.url_key("https://Blog.Example.com:81/A?b=C#d") == "com,example,blog:81)/A?b=C"
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive.read_archive(archive.write_archive(none, scratch_path(spark, "archive"))).count() == 0
