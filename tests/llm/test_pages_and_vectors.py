"""Page text, web archives, nearest neighbours and components on small made-up tables."""

import base64
import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalwatch.llm import ann, warc
from signalwatch.llm.components import connected_components
from signalwatch.llm.html_text import page_text
from signalwatch.sources.tables import work_path


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<title>t</title><body>a<script>var x='</p>'</script>b<style>c</style><!-- d -->", "ab"),
    ("<div hidden>no</div><i style='display: none'>no</i>yes", "yes"),
    ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>", "- a\n- b\n  3. x\n  4. y"),
    ("<table><tr><th>name<th>n<tr><td>apple<td>3</table>", "name   n\napple  3"),
    ("<table><td>a<table><td>b</table></table>", "a\n\nb"),
    ("<table><tr><td rowspan=2>A<td>one<tr><td>two</table>", "A  one\n   two"),
    ("<table><tr><td>a<td rowspan=2 colspan=2>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a  b  c\nd     e\nf  g"),
    ("<table><tbody><tr><td rowspan=0>A<td>x<tr><td>y</tbody><tbody><tr><td>B</table>", "A  x\n   y\nB"),
    ("<div style='visibility:hidden'>no<p>no<b style='visibility: visible'>yes<i>too</i></b>no</div>after", "yestoo\n\nafter"),
    ("<ul style='visibility:hidden'><li>no<li style='visibility:visible'>yes</ul>", "- yes"),
    ("<pre>  a\n   b</pre>", "  a\n   b"),
    ("<a title='x>y'>link</a> < not a tag", "link < not a tag"),
    ("<div>" * 5000 + "deep", "deep"),
    ("so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "so x=2 holds"),
    ("<svg><title>t</title><defs><text>no</text></defs><path d='M0 0'/><defs/><text>Pump</text><text>Valve</text></svg>end", "Pump\nValve\nend"),
])
def test_visible_text(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("smallest", [0, 10])
def test_archives_hold_every_page(spark, smallest):
    same = "<p>é same page</p>"
    rows = [(5, "http://a/1", same), (2, "http://a/2", same), (9, None, same), (3, "bad url\r\nX: y", None), (4, "u", ""), (7, "u", "x\r\n\r\ny"), (8, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    streams, archives = work_path(spark, "streams"), work_path(spark, "archives")
    warc.write_streams(warc.page_records(pages, smallest), streams)
    assert warc.normalise_archives(spark, streams, archives) == len(rows)
    found = {r["page_id"]: r for r in warc.read_archives(spark, archives).collect()}
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        response = first.setdefault(payload, page) if len(payload) >= smallest else page
        row = found[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if response == page else ("revisit", response))
        assert row["payload"] is None if response != page else bytes(row["payload"]) == payload
    folder = archives.removeprefix("file://")
    whole = [gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".warc.gz")]
    assert sum(data.count(b"WARC/1.1\r\n") for data in whole) == len(rows)


def test_nearest_neighbours_reach_the_recall(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 24))
    vectors = centres[random.integers(0, 40, 1500)] + 0.4 * random.normal(size=(1500, 24))
    vectors[700:760] = vectors[700]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0, 2.0]), (2005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(3)
    found = {}
    for r in ann.nearest(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        assert len(found[query]) == 5
        hits += len(set(found[query]) & set(np.lexsort((np.arange(1500), -scores))[:5].tolist()))
    assert hits >= 0.9 * 5 * 30
    assert found[700] == [701, 702, 703, 704, 705]
    assert set(found) == set(range(0, 1500, 50))


@pytest.mark.parametrize("size", [2, 6, 8, 16])
def test_every_code_within_the_radius_is_found(size):
    codes = np.random.default_rng(size).integers(0, 256, (400, size), np.uint8)
    radius = 3 * size
    query, row = ann.within(codes, codes[:50], radius)
    distance = np.bitwise_count(codes[:50, None] ^ codes[None]).sum(axis=2)
    assert set(zip(query.tolist(), row.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(distance <= radius))))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id bigint, embedding array<double>")
    found = ann.nearest(table, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 2), (2, 1)]
    assert ann.nearest(table.where("vec_id > 5"), F.lit(True)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (8, 9), (9, 8), (8, 9)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)} | {8: 8, 9: 8}
