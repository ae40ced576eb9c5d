"""Page text, web archives and near-duplicate vectors, on made-up rows."""

from __future__ import annotations

import hashlib
import io
import zipfile
from base64 import b32encode

import numpy as np
import pyarrow as pa
import pytest

from geoledger.llm.archives import record_bytes, read_archives, write_archives, zip_members
from geoledger.llm.embeddings import near_duplicates
from geoledger.llm.webtext import main_text, text_blocks

PAGES = "page_id bigint, url string, html string"


def test_article_text_without_its_surroundings(spark):
    html = (
        "<head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp;  B</h1>"
        "<script>var t='</p>';</script><p>one <b>two</b><br>three<p>four<aside>see also</aside>"
        "<div class=comments><p>first!</div></article><footer>&copy;</footer>"
    )
    rows = [(1, "http://a/1", html), (2, None, None), (3, "x", ""), (4, "x", "<article></article>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: "A & B\none two three\nfour", 2: "", 3: "", 4: ""}
    assert text_blocks("a < b <i>c</i>") == [("a < b c", False)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='layout has-sidebar'><article>kept</article></div>", ["kept"]),
        ("<div class='page sidebar'>menu<article>kept</article>links</div>", ["kept"]),
        ("<article>one<section id='related-work'>two</section></article>", ["one", "two"]),
        ("<article>one<div data-role='search'>two</div><div class='wide ad'>buy</div></article>", ["one", "two"]),
        ("<article>one<div id=comments><article>first!</article></div></article>", ["one"]),
        ("<article>one</article><div id=comments><article class='comment'>first!</article></div>", ["one"]),
        ("<aside><article>teaser</article></aside><main>kept</main>", ["kept"]),
        ("<article><section id='search'>one</section><div id=menu>two</div><div class=menu>x</div></article>", ["one", "two"]),
        ("<div id='menu'>x</div><main>kept</main>", ["kept"]),
    ],
)
def test_only_whole_names_mark_boilerplate(html, text):
    assert [block for block, main in text_blocks(html) if main] == text


def test_blocks_shared_by_a_host_go_where_markup_says_nothing(spark):
    shared = "<div>all pages of this site carry these very same ten words</div>"
    rows = [(i, f"http://h/{i}", f"{shared}<p>only page {i} has text number {i * 7} in it") for i in range(5)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"only page {i} has text number {i * 7} in it" for i in range(5)}


def test_only_shared_words_go(spark):
    """Short texts after a notice, and own words in the notice's block, stay; a shared list of links goes."""
    notice = "this notice is the same on every single page of the site"
    links = "".join(f"<li>link {name}</li>" for name in "abcde")
    script = "<script>document.write('<article >')</script>"
    rows = [(i, f"http://h/{i}", f"{script}{links}<div>{notice} own{i}</div><p>only here {i}</p>") for i in range(4)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"own{i}\nonly here {i}" for i in range(4)}


def test_blocks_on_few_pages_of_a_large_host_go(spark):
    notice = "<div>a notice that stands on only three of all these many pages</div>"
    rows = [(i, f"http://h/{i}", f"{notice if i % 3000 == 7 else ''}<p>page {i}") for i in range(9000)]
    # One page listed three times shares nothing with others.
    again = (9000, "http://h/again", "<p>this page is listed three times but it is only one page")
    found = main_text(spark.createDataFrame([*rows, again, again, again], PAGES)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 9003 and texts.pop(9000) == again[2][3:]
    assert texts == {i: f"page {i}" for i in range(9000)}


def test_archives_round_trip(spark, scratch):
    rows = [(3, "http://a", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (None, "u", "é"), (7, "u", "é" * 9999)]
    paths = write_archives(spark.createDataFrame(rows, PAGES), f"file:{scratch}/archives", archive_bytes=100)
    found = {r.page_id: r for r in read_archives(paths, range_bytes=50).collect()}
    assert len(found) == len(rows)
    for page_id, url, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r.url, r.payload_bytes) == (url, len(data))
        assert r.payload_digest == b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload is None or bytes(r.payload) == data
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, 5: 2}


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_zip_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a/é", b"first member")
        archive.writestr("b", b"second member")
    file = pa.BufferReader(buffer.getvalue())
    members = zip_members(file)
    read = {n: file.read_at(m.size, m.data_offset(file)) for n, m in members.items()}
    assert read == {"a/é": b"first member", "b": b"second member"}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 16))
    vectors = centres[rng.integers(0, 60, 900)] + rng.normal(scale=0.08, size=(900, 16))
    labels = rng.integers(0, 3, 900)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(901, None, 1), (902, [0.0] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, rows[0][1], None),
           (905, [float("nan")] * 16, 1), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_duplicates(frame, block=16, cell_vectors=50, target_recall=0.99999).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None]) & ~np.eye(900, dtype=bool)
    counted = sum(found[i].n_links for i in range(900))
    assert 0.99 * links.sum() <= counted <= links.sum() and links.sum() > 1000
    assert all(found[i].n_links == 0 and found[i].kept for i in range(901, 906))
    assert (found[906].n_links, found[907].component_id) == (1, 906)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_records_carry_the_headers_that_readers_need():
    record = record_bytes(3, "http://a.example/ b", "D" * 32, 2, None, b"hi", "2025-01-02T03:04:05Z")
    head = record.split(b"\r\n\r\n")[0].decode().split("\r\n")
    names = {line.split(": ")[0] for line in head[1:]}
    assert head[0] == "WARC/1.1"
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= names
