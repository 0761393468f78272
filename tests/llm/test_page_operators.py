"""Page text and web archives on made-up pages."""

import hashlib
import time

import pytest

from lumenstat.llm import page_text, web_archive

PAGES = "page_id long, url string, html string"
FRAME = (
    "<!DOCTYPE html><html><head><title>t</title><script>var a='</p><p>no';</script></head><body><nav><a href='/'>Home</a></nav>"
    "<div class='cookie-notice'>We use cookies.</div><div id='c1'>{}</div><div class='comments'><p>Reader says {}</p></div>"
    "<aside>More</aside><footer>&copy; us</footer>"
)


def page(i):
    return FRAME.format(f"<h1>Title {i}</h1><p>First &amp; <b>bold</b>\n {i}.<p>Second&#233; paragraph of page {i}, with more words.", i)


def test_article_is_extracted(spark):
    rows = [(i, f"http://Host.example/{i}", page(i)) for i in range(12)]
    rows += [(50, None, page(50)), (51, "http://host.example/x", None), (52, "http://host.example/y", ""), (53, "nonsense", "plain  text")]
    got = {r["page_id"]: r["text"] for r in page_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    for i in [*range(12), 50]:
        assert got[i] == f"Title {i}\nFirst & bold {i}.\nSecondé paragraph of page {i}, with more words."
    assert (got[51], got[52], got[53]) == ("", "", "plain text")
    assert page_text.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_text_that_all_articles_share_stays(spark):
    copy = "<html><body><p>One article.</p><p>Its second part.</p></body></html>"
    rows = [(i, None, copy) for i in range(20)]
    rows += [(100 + i, "http://b.example/", page(i).replace("<p>Second", "<h2>Summary</h2><p>Second")) for i in range(12)]
    got = {r["page_id"]: r["text"] for r in page_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == "One article.\nIts second part." for i in range(20))
    assert all("\nSummary\n" in got[100 + i] and "cookies" not in got[100 + i] for i in range(12))


def test_headline_and_introduction_stay(spark):
    intro, body = "An introduction of some length.", "The body, which is longer than the introduction is."
    pages = [
        f"<body><article><h1>Title {{}}</h1><div class='entry'><p>{intro} {{}}</p><p>{body}</p></div></article><div>More</div></body>",
        f"<body><div>Our site</div><div id='x'><h1>Title {{}}</h1><div id='i'>{intro} {{}}</div><div id='b'>{body}</div></div></body>",
        f"<body><div class='content has-sidebar'><h1>Title {{}}</h1><p>{intro} {{}}</p><p>{body}</p><div class='left-sidebar'>No</div></div></body>",
    ]
    rows = [(100 * k + i, f"http://h{k}.example/", p.format(i, i)) for k, p in enumerate(pages) for i in range(10)]
    got = {r["page_id"]: r["text"] for r in page_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    for i, text in got.items():
        assert text.split("\n") == [f"Title {i % 100}", f"{intro} {i % 100}", body]


def test_template_text_goes_on_hosts_of_three_pages(spark, monkeypatch):
    """Neutral names and no article element: only the template tells what the pages share."""
    frame = "<body><div>Our site</div><div>Latest stories here</div><div><div>{}</div></div><div>Contact the team</div></body>"
    articles = [f"Story {i} begins here. " + f"It goes on with {i} more words. " * 4 for i in range(3)]
    pages = spark.createDataFrame([(i, "http://a.example/", frame.format(t)) for i, t in enumerate(articles)], PAGES)
    extract = lambda: {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert extract() == {i: t.strip() for i, t in enumerate(articles)}
    no_template = page_text.templates(pages).selectExpr("host", "article", "cast(array() as array<string>) AS fixed")
    monkeypatch.setattr(page_text, "templates", lambda _: no_template)
    assert "Our site" in extract()[0]


@pytest.mark.parametrize(
    "markup",
    ["<svg/>", "<iframe src='x'/>", "<canvas />", "<svg-icon></svg-icon>", "<select-box>", "<!-- no --!>", "<!-->", "<svg>",
     '<div class="x""></div>', "<b title=it's></b>", "<button>Send</button>", '<i data-x="a>b"></i>', "<script>a<b</script >", "</ no>"],
)
def test_odd_markup_hides_nothing_else(markup):
    blocks, _ = page_text.read_page(f"<p>Before {markup} after</p><p>2 < 3</p>tail <a hre")
    assert " ".join(b.text for b in blocks) == "Before after 2 < 3 tail"


def test_reading_takes_time_in_proportion_to_the_page():
    for piece in ("<a ", "<svg>", '<a b="', "<!-", "</", "<p x='>"):
        begin = time.process_time()
        page_text.read_page(piece * 60_000)
        assert time.process_time() - begin < 5, piece


def test_archives_round_trip(spark, tmp_path):
    large = "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" + "é" * 1000
    rows = [(1, "http://a/1", large), (2, "http://a/2", large), (3, None, large), (4, "http://a/4", "short"), (5, "http://a 5", "short"),
            (6, "http://a/6", None), (7, "http://a/7", "x" * 3_000_000)]
    web_archive.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "w"))
    got = {r["page_id"]: r for r in web_archive.read_archives(spark, str(tmp_path / "w"), with_text=True).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        payload = (text or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"], got[i]["html"]) == (len(payload), hashlib.sha1(payload).hexdigest(), text or "")
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 3) if i in (1, 2) else ("response", None))


def test_pages_without_id_and_payloads_that_end_in_line_breaks(spark, tmp_path):
    shared, lonely = "s" * 1000, "t" * 1000
    ends = ["a\r\n", "a\r\n\r", "\r\n\r\n", "\r\n" * 40_000, "\n", "\r", "a\r\n\r\n\r\n"]
    rows = [(None, None, shared), (7, None, shared), (None, None, lonely), (None, "http://a/n", lonely)]
    rows += [(100 + i, f"http://a/{i}", text) for i, text in enumerate(ends * 3)]
    pages = spark.createDataFrame(rows, PAGES).coalesce(2)
    web_archive.write_archives(pages, str(tmp_path / "w"), records_per_file=4)
    got = web_archive.read_archives(spark, str(tmp_path / "w"), with_text=True).collect()
    assert sorted((r["page_id"] or 0, r["html"]) for r in got) == sorted((i or 0, text) for i, _, text in rows)
    assert sorted((r["html"], r["record_type"], r["refers_to"]) for r in got if r["page_id"] is None) == [
        (shared, "revisit", 7), (lonely, "response", None), (lonely, "response", None)
    ]


def test_an_archive_cut_off_inside_a_record_is_an_error():
    head = b"WARC/1.1\r\nContent-Length: 9"
    assert [block for _, block in web_archive.parse_archive([head, b"123\r\n", b"", b""])] == [b"123\r\n\r\n\r\n"[:9]]
    with pytest.raises(ValueError, match="inside a record"):
        list(web_archive.parse_archive([head, b"123"]))


def test_empty_archive(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "w"))
    assert web_archive.read_archives(spark, str(tmp_path / "w")).count() == 0
