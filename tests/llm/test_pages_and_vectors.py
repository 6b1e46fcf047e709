import gzip
import hashlib
import io
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import page_text, vector_search, web_archive
from feedlens.session import new_work_dir


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, as everyone does.</div><!-- <p>no</p> -->
      <article><h1>A &amp;amp; B</h1><p>First  <b>bold</b>,<a href="x">linked</a> text, with marks.<br>More<p>Second one.
      <script>var t="</p>";</script><div class="comments"><p>Reader says, at length, that it is good.</p></div></article>
      <aside>Also read this, and that.</aside><footer>&copy; Us"""
    assert page_text.main_text(page) == "A &amp; B\nFirst bold,linked text, with marks. More\nSecond one."
    assert [page_text.main_text(x) for x in ("", "<p>", "plain < text", "<nav>menu</nav>")] == ["", "", "plain < text", ""]


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_short_blocks_of_an_article_stay_beside_long_paragraphs(around):
    long = "A sentence of some length, with marks, that goes on for a while. " * 8
    short = ["Flour and water", "Salt", "Oven", "220 degrees", "Bread is life", "A loaf"]
    page = f"""<body><nav>Menu</nav><{around}><p>{long}<ul><li>{short[0]}<li>{short[1]}</ul>
      <table><tr><td>{short[2]}<td>{short[3]}</table><blockquote><p>{short[4]}</p></blockquote>
      <figure><figcaption>{short[5]}</figcaption></figure><div class="share">Share this</div><p>{long}</{around}>
      <section><p>Elsewhere</p></section>"""
    assert page_text.main_text(page).split("\n") == [long.strip(), *short, long.strip()]


LONG = "A sentence of some length, with marks, that goes on for a while. " * 4


@pytest.mark.parametrize("page,texts", [
    ("<article><h2 id='related-work'>Related</h2><p>{0}<h2 id='social-effects'>Social</h2><p>{0}</article>", ["Related", 0, "Social", 0]),
    ("<div class='page has-sidebar'><div class=text><p>{0}</div><div class=sidebar><p>{0}</div></div>", [0]),
    ("<main><h1>Title</h1><article><p>{0}</article><div class=related><p>{0}</div></main>", ["Title", 0]),
    ("<div><h1>Title</h1><div class=text><p>{0}<p>{0}</div></div>", ["Title", 0, 0]),
    ("<div class=social><article><p>{0}</article></div>", [0]),
    ("<article><p>{0}<section class=comments><article class=comment><p>{0}{0}</article></section></article>", [0]),
    ("<article><p>{0}</article><div id=comments><article><p>{0}{0}</article></div>", [0]),
])
def test_names_count_on_containers_without_an_article(page, texts):
    assert page_text.main_text(page.format(LONG)).split("\n") == [x or LONG.strip() for x in texts]


@pytest.mark.parametrize("part", ["<a ", "<div>a", "<p class='x'>t", "<script ", '<a "x', "<div></b>", "<article><div class=ad>y", "<p><b>"])
def test_time_for_a_broken_page_grows_with_its_length(part):
    def seconds(length):
        start = time.process_time()
        page_text.main_text(part * (length // len(part)))
        return time.process_time() - start
    assert seconds(800_000) < 24 * max(seconds(100_000), 0.01)  # squared, it would take 64 times as long


def test_archives_are_read_by_several_tasks(spark):
    folder = new_work_dir(spark, "archive-test")
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "string(id) as html").repartition(20)
    archives = web_archive.write_archives(pages, folder)
    read = web_archive.read_archives(archives, folder)
    assert archives.count() > 10 and read.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(r.page for r in read.collect()) == list(range(40))


def test_pages_keep_null_rows_and_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "<p>x, y.", "b")], "page_id long, html string, text string")
    assert {tuple(r) for r in page_text.extract_pages(pages).select("page_id", "text").collect()} == {(1, ""), (2, "x, y.")}


def test_archives_round_trip_with_revisits(spark):
    same = "é" * 600
    rows = [(1, "u\r\nX: y", same), (2, None, same), (3, "v", "short"), (4, "w", "short"), (5, "x", None), (9, "y", same)]
    folder = new_work_dir(spark, "archive-test")
    archives = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page: r for r in web_archive.read_archives(archives, folder).collect()}
    for key, _, html in rows:
        data, row = (html or "").encode(), found[key]
        revisit = html == same and key != 9
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == data


def test_damaged_archives_are_refused():
    record = web_archive.page_record(1, "u", b"payload", None)
    assert len(list(web_archive.read_records(io.BytesIO(record * 3)))) == 3
    changed = gzip.compress(gzip.decompress(record).replace(b"payload", b"pAyload"))
    for data in (record[:-5], changed, record + b"rest", gzip.compress(b"no record")):
        with pytest.raises(web_archive.ArchiveError):
            list(web_archive.read_records(io.BytesIO(data)))


@pytest.mark.parametrize("scale,rows_in_task", [(1.0, 4096), (1e22, 16)])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, scale, rows_in_task):
    for name, value in (("CANDIDATE_ROWS", rows_in_task), ("QUERY_ROWS", 8), ("LANE_BLOCKS", 4), ("QUERY_BLOCKS", 2)):
        monkeypatch.setattr(vector_search, name, value)
    pick = np.random.default_rng(5)
    vectors = (pick.normal(size=(400, 8)) * scale).astype(np.float32)
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (None, [1.0] * 8), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.vec_id % 10 == 0, k=5).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    wide = vectors.astype(float)
    assert len(got) == 200
    for query in range(0, 400, 10):
        scores = (wide * wide[query]).sum(axis=1)
        scores[query] = -np.inf
        for rank, other in enumerate(np.lexsort((np.arange(400), -scores))[:5], 1):
            assert got[query, rank] == (other, pytest.approx(scores[other], rel=1e-12, abs=1e-12 * scale ** 2))
