"""Archives, URL rules, page texts, token files and vector search."""


import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tickframe.llm.archive import archived_pages, build_record, digest_of, read_archive, read_archives, write_archives
from tickframe.llm.extraction import main_text
from tickframe.llm.nearest import top_inner_products, whole_components
from tickframe.llm.token_files import count_tokens
from tickframe.llm.url_rules import UrlRule, judge_urls


def test_archives_give_pages_back(spark, scratch):
    pages = [(i, f"http://a/{i}\r\nx", f"<p>{i % 40} " + "text " * 50) for i in range(90)] + [(90, None, None), (91, "", ""), (92, "u", "é" * 100_000), (None, None, "own")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in archived_pages(table).collect()}
    first = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first.setdefault(payload, page_id)
        r = found[page_id]
        own = first[payload] == page_id
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.problem) == (len(payload), digest_of(payload), "response" if own else "revisit", None if own else first[payload], None)
    assert archived_pages(table.limit(0)).count() == 0
    records = table.select(F.col("url").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"), F.lit(None).cast("string").alias("refers_to"))
    write_archives(records.coalesce(1), scratch + "/small", per_archive=10)
    archives = spark.read.format("binaryFile").load(scratch + "/small")
    assert archives.count() == 11
    assert sorted(bytes(r.payload) for r in read_archives(archives).collect()) == sorted((p[2] or "").encode() for p in pages)


def test_damaged_records_are_reported():
    good = build_record("urn:a", "u", b"payload", None, "2020-01-01T00:00:00Z")
    pack = zstandard.ZstdCompressor(write_checksum=True).compress
    # Deliberately damaged copies of a sound record.
    damaged = [good.replace(b"payload\r\n\r\n", b"pay\r\n\r\n"), good.replace(b"payload", b"PAYLOAD"), good.replace(b"WARC-Type", b"Other"), b"junk"]
    found = list(read_archive(b"".join(map(pack, [good, *damaged])) + pack(good)[:-9]))
    assert found[0]["problem"] is None and len(found) == 6 and all(r["problem"] for r in found[1:])


def test_longest_rule_wins(spark):
    rules = [UrlRule("org/", "allow"), UrlRule("b.org/x/", "block"), UrlRule("b.org/x/", "allow")]
    urls = ["http://B.org/x/1?q", "http://a.b.org/x", "http://xb.org/x/", "http://org", "http://org/", "http://c.com/b.org/x/", None, "", "b.org/x/", "s://u.org/" + "y" * 9000]
    found = judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["b.org/x/", "org/", "org/", None, "org/", None, None, None, None, "org/"]
    assert [r.verdict for r in found][:2] == ["block", "allow"] and (found[8].host, found[8].path, found[0].host) == ("", "", "b.org")
    assert judge_urls(spark.createDataFrame([(1, "http://a/")], "page_id int, url string"), [], "block").first().verdict == "block"


def test_rules_over_several_machine_words(spark):
    rng = random.Random(3)
    name = lambda n: "".join(rng.choice("ab") for _ in range(n))
    rules = {f"{name(rng.randrange(1, 4))}.{name(2)}/{name(rng.randrange(0, 30))}": rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http://{name(rng.randrange(0, 3))}.{rule if rng.random() < 0.7 else name(9)}{name(rng.randrange(4))}" for rule in rules for _ in range(5)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in judge_urls(table, [UrlRule(*r) for r in rules.items()]).collect()}
    several = 0
    for i, url in enumerate(urls):
        host, _, path = url.removeprefix("http://").partition("/")
        path = f"/{path}" if "/" in url.removeprefix("http://") else ""
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        longest = {r for r in fits if len(r) == max(map(len, fits))}
        assert found[i].rule in longest if fits else found[i].rule is None
        several += len(fits) > 1
        if fits:
            assert found[i].verdict == rules[found[i].rule]
    assert several > 20 and sum(map(len, rules)) > 5 * 64


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="side-menu"><a href=1>One</a></div>
    <div><h2>A&amp;B</h2><p>First   paragraph<br>of the text, long enough to count.<p>Second <a href=2>with a link</a>.<script>if (a<b) "</p>"</script>
    <ul><li>x<li>y</ul></div><div id="comments"><p>A reader says a great many things about all this and more.</div><form>f</form><footer>c</footer>"""
    assert main_text(page) == "A&B\nFirst paragraph of the text, long enough to count.\nSecond with a link.\nx\ny"
    assert [main_text(x) for x in (None, "", "<p>", "<!-- open", "a < b")] == ["", "", "", "", "a < b"]
    links = "".join(f"<li><a href={i}>link number {i}</a></li>" for i in range(9))
    plain = f"<body><div><ul>{links}</ul></div><div><p>{'many words ' * 30}</p><p>{'more words ' * 30}</p></div></body>"
    assert main_text(plain) == "\n".join(" ".join([w] * 30) for w in ("many words", "more words"))


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', 'div id="content-sidebar-wrap"', 'div class="no-sidebar"', "form action=x", 'div class="x hidden md:block"', 'div class="widget"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_keep_the_article(wrapper, inner):
    text = "The article has a good many words. " * 5
    page = f"""<body><nav>Top</nav><{wrapper}><{inner}><p>{text}</p><p>{text}</p></{inner}><div class="sidebar"><p>Other things to read</p></div>
    <div id="comments"><article class="comment"><p>{text}</p></article></div></{wrapper.split()[0]}><footer>End</footer></body>"""
    assert main_text(page) == "\n".join([text.strip()] * 2)


@pytest.mark.parametrize("holder", ["article", "div", "main", "section"])
def test_article_text_survives_names_of_side_matter(holder):
    """Made-up page whose headings, paragraphs and code have telling names."""
    text = "This part of the article has a good many words of its own. " * 3
    page = f"""<body><nav><a href=1>Top</a></nav><div class="ad">Buy things now</div><{holder}><h1>Title</h1><p>{text}</p>
    <h2 id="related-work">Related work</h2><p class="notice-period">{text}</p><section id="search"><h2 id="search">Search</h2><p>{text}</p></section>
    <pre><code>x = 1 <span class="hljs-comment"># counts</span></code></pre><div class="related-posts"><a href=2>Read this</a></div></{holder}><footer>End</footer></body>"""
    own = text.strip()
    assert main_text(page) == "\n".join(["Title", own, "Related work", own, "Search", own, "x = 1 # counts"])


def test_hidden_elements_are_left_out():
    for hidden in ("hidden", 'class="a" hidden=""', "style='color: red; display: none'"):
        assert main_text(f"<div><p>Shown text</p><p {hidden}>Secret</p></div>") == "Shown text"


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_join_blocks(spark, scratch, block):
    files = {"a": [5, 6, 9, 9, 7, 9], "b": [9], "c": [1, 2, 3], "d": [], "e": [1, 9, 2]}
    rows = [(name, bytearray(np.array(ids, "<u2").tobytes())) for name, ids in files.items()]
    found = count_tokens(spark.createDataFrame(rows, "path string, content binary"), separator=9, block_tokens=block).orderBy("path", "document").collect()
    assert [tuple(r) for r in found] == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("b", 0, 0, 0), ("c", 0, 0, 3), ("e", 0, 0, 1), ("e", 1, 2, 1)]


def test_search_is_exact(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), (304, []), (305, rows[0][1]), (306, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_components(F.col("embedding")).alias("embedding"))
    found = top_inner_products(table, table.where("vec_id % 50 = 0"), k=4).orderBy("query_id", "rank").collect()
    whole = {i: np.array([np.floor(1024 * x) for x in v] + [0] * (6 - len(v)), np.int64) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for query in range(0, 300, 50):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:4]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0
