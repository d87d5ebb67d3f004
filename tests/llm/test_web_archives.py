import hashlib
import io
import zipfile

from claimguard.llm import web_archives as W
from claimguard.session import scratch_path


def test_pages_survive_the_round_trip(spark):
    big = "é" * 3_000_000
    rows = [(5, "http://a/\n%41 é", big), (3, None, big), (None, "u", big), (3, "v", big), (1, "w", "short"), (2, "x", "short"), (4, "y", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    df.write.parquet(stored := scratch_path(spark, "pages"))
    W.write_packages(spark.read.parquet(stored), path := scratch_path(spark, "archives"))
    out = W.read_packages(spark, path).collect()
    assert sorted((r["page_id"] or 0, r["url"] or "") for r in out) == sorted((i or 0, u or "") for i, u, _ in rows)
    shared = [r for r in out if r["payload_bytes"] == 6_000_000]
    assert {r["payload_digest"] for r in shared} == {hashlib.sha256(big.encode()).hexdigest()}
    assert sorted((r["record_type"], r["refers_to"]) for r in shared) == [("response", None)] + [("revisit", 3)] * 3
    assert [r["page_id"] for r in shared if r["record_type"] == "response"] == [3]
    small = {r["page_id"]: bytes(r["payload"]) for r in out if r["payload_bytes"] < 100}
    assert small == {1: b"short", 2: b"short", 4: b""}


def test_every_page_of_the_table_comes_back(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").collect()
    want = sorted((r["page_id"] or -1, hashlib.sha256((r["html"] or "").encode()).hexdigest()) for r in pages)
    assert sorted((r["page_id"] or -1, r["payload_digest"]) for r in W.archived_pages(spark, odd_dir).collect()) == want


def test_directory_with_zip64_fields_comments_and_packed_members():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("wide", "w", force_zip64=True) as f:
            f.write(b"abc")
        z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        z.writestr("näme", b"def")
        z.comment = b"PK\x05\x06 is no directory here"
    data = out.getvalue()
    members = W.stored_members(lambda at, n: data[at : at + n], len(data))
    assert {k: data[a : a + n] for k, (a, n) in members.items()} == {"wide": b"abc", "näme": b"def"}


def test_zip64_end_record(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in "abc":
            z.writestr(name, name * 3)
    data = out.getvalue()
    assert b"PK\x06\x06" in data
    members = W.stored_members(lambda at, n: data[at : at + n], len(data))
    assert {k: data[a : a + n] for k, (a, n) in members.items()} == {"a": b"aaa", "b": b"bbb", "c": b"ccc"}


def test_no_pages(spark):
    W.write_packages(spark.createDataFrame([], "page_id long, url string, html string"), path := scratch_path(spark, "archives"))
    assert W.read_packages(spark, path).count() == 0


def test_paths_as_spark_names_them_can_be_opened(tmp_path):
    assert W.arrow_address("s3a://bucket/run 1/a.zip") == "s3://bucket/run%201/a.zip"
    assert W.arrow_address("hdfs://name:8020/a.zip") == "hdfs://name:8020/a.zip"
    assert W.arrow_address("file:/data/a.zip") == W.arrow_address("file:///data/a.zip") == "file:///data/a.zip"
    (tmp_path / "50% é.bin").write_bytes(b"whole")
    for path in (f"file:{tmp_path}/50% é.bin", f"file://{tmp_path}/50% é.bin", f"{tmp_path}/50% é.bin"):
        with W._open(path) as file:
            assert file.read() == b"whole"
