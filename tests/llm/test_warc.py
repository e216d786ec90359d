import gzip
import hashlib
import tempfile

from pyspark.sql import functions as F

from riskframe.llm.warc import WarcReader, archive, archive_pages_job, read_warc


def test_archives_keep_every_page(spark):
    # Pages made up for the test: copies, near-record text, nulls and odd urls.
    long = "<p>é" * 60
    html = {7: long, 3: long, 9: long, 4: None, 5: "", 6: "x" * 99, 8: "x" * 99, 10: "WARC/1.1\r\n\r\n" * 20, 11: "\r\n" * 80, 12: "x" * 100, 13: "x" * 100}
    urls = {7: None, 3: "http://a b/é\r\nX: y", 9: "http://a/9"}
    pages = spark.createDataFrame([(i, urls.get(i, f"http://h/{i}"), h, "z", 0) for i, h in html.items()],
                                  "page_id bigint, url string, html string, digest string, payload int")
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    archive(pages.repartition(3), path)
    got = {int(r.record_id.split(":")[-1]): r for r in read_warc(spark, path).collect()}
    assert set(got) == set(html)
    for i, h in html.items():
        data = (h or "").encode()
        same = min(j for j, k in html.items() if k == h)
        again = len(data) >= 100 and same != i
        assert got[i].record_type == ("revisit" if again else "response")
        assert got[i].refers_to == (f"urn:page:{same}" if again else None)
        assert got[i].payload == (None if again else data) and got[i].payload_bytes == len(data)
        assert got[i].payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
    assert got[3].target_uri == "http://a%20b/%C3%A9%0D%0AX:%20y"
    few = read_warc(spark, path).where((F.col("record_type") == "revisit") & F.col("target_uri").startswith("http://a"))
    assert [r.record_id for r in few.collect()] == ["urn:page:9"]
    assert read_warc(spark, path, payload=False).where("payload is not null").count() == 0
    archive(pages.limit(0), path + "-none")
    assert read_warc(spark, path + "-none").count() == 0


def test_pushed_filters_skip_payloads_in_gzip_archives():
    # A record made up for the test whose block is not HTTP.
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    folder = tempfile.mkdtemp(prefix="warc-")
    with open(f"{folder}/a.warc.gz", "wb") as out:
        out.write(gzip.compress(record % b"warcinfo") + gzip.compress(record % b"resource"))
    reader = WarcReader(folder, True)
    reader.tests = [("record_type", "in", ("resource", "response"))]
    (part,) = reader.partitions()
    (batch,) = reader.read(part)
    assert batch.to_pylist()[0]["payload"] == b"hello" and batch.num_rows == 1


def test_listing_of_all_pages(spark, data_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_dir}/odd/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    rows = archive_pages_job(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(pages)
    for r in rows:
        data = pages[r.page_id]
        other = first[data] if len(data) >= 100 and first[data] != r.page_id else None
        assert tuple(r)[1:] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if other is not None else "response", other)
