import pytest

from estatelens.llm import queries
from estatelens.llm.web_archive import _whole_records, assemble_captures, read_records, write_archives
from tests.conftest import data_dir
from tests.llm.brute_force import archived, prose

# Made up for the test: pages and addresses that nobody has crawled.
LONG = prose(40, 300)
PAGES = [
    (1, "https://a.example/x?q=1", LONG), (2, "https://b.example/", LONG), (3, None, LONG), (4, "no scheme\r\nX: y", "short"), (5, "http://c.example", "short"),
    (6, "http://d.example/WARC/1.0\r\n", f"é <p>WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nab\r\n\r\n{LONG} WARC/1.1"), (7, "http://e.example", None),
    (None, "http://f.example", LONG + "!"), (9, "", "\r\n\r\n"), (9, "", "\r\n\r\n"),
]


def captures(spark, pages, path):
    write_archives(spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, digest string, capture long").repartition(3), path)
    return {dict((f["key"], f["value"]) for f in r.metadata).get("id"): r for r in assemble_captures(read_records(spark, path)).collect()}


def test_captures_round_trip(spark, tmp_path):
    got = captures(spark, PAGES, str(tmp_path / "archives"))
    wanted = archived([(i, html) for i, _, html in PAGES if i], 1000)
    assert len(got) == len(wanted) + 1
    for i, (size, digest, kind, first) in wanted.items():
        r = got[str(i)]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (size, digest, kind, first and got[str(first)].record_id)
        assert len(r.requests) == 1 and r.requests[0].http_head.startswith("GET /")
    for i, url, html in PAGES:
        r = got[None if i is None else str(i)]
        if r.record_type == "response":
            assert bytes(r.payload).decode() == (html or "")
        assert r.target_uri == (url and url.replace("\r", "%0D").replace("\n", "%0A") or url)


def test_no_pages(spark, tmp_path):
    assert captures(spark, [], str(tmp_path / "archives")) == {}


def test_records_cut_by_marks_inside_them():
    head = b"1\r\nContent-Length: 20\r\n\r\n"
    whole = head + b"..WARC/1.WARC/1....!" + b"\r\n\r\n"
    pieces = [("a", b"")] + [("a", p) for p in (whole + b"WARC/1." + head[:-2]).split(b"WARC/1.")] + [("b", b"junk"), ("b", whole.split(b"WARC/1.")[0])]
    assert list(_whole_records(iter(pieces))) == [whole]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archived_pages(spark, tables):
    folder = data_dir(tables)
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, folder).collect()}
    assert got == archived(list(pages.items()), 1000)
