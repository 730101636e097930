"""Boilerplate lines against a plain Python count. All pages are made up."""

from collections import defaultdict

from pyspark.sql import functions as F

from ordermill.llm.line_dedup import drop_boilerplate


def test_lines_dropped_by_site(spark):
    rows, lines = [], {}
    for i in range(60):
        host = ["a.example", "B.example", "c.example"][0 if i < 30 else 1 if i < 58 else 2]
        own = ["Menu"] + ["Menu"] * (i % 2) + [f"Story {i}", "Shared news" if i % 10 == 0 else f"Only {i}"]
        own += ["Footer é"] if host != "c.example" and i % 4 == 0 else []
        html = "<html><style>p{x}</style><!-- <p>no</p> -->" + "".join(f"<p class='x'>{t.replace(' ', '  <b>')}</p>\n" for t in own)
        rows.append((i, f"http://{host}/p{i}", html, "x"))
        lines[i] = host.lower(), own
    rows += [(100, None, None, "x"), (101, "not a url", "", "x"), (102, "http://a.example/", "<br><br>", "x"), rows[3], rows[3]]
    lines |= {100: ("", []), 101: ("", []), 102: ("a.example", [])}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    seen, total = defaultdict(set), defaultdict(int)
    for i, (host, own) in lines.items():
        total[host] += 1
        for line in own:
            seen[host, line].add(i)
    got = drop_boilerplate(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        host, own = lines[r.page_id]
        kept = [t for t in own if not len(seen[host, t]) - 1 > 0.2 * (total[host] - 1)]
        assert (r.host, r.n_lines, r.n_dropped, r.text) == (host, len(own), len(own) - len(kept), "\n".join(kept))
    assert drop_boilerplate(pages.where("page_id < 0")).count() == 0


def test_long_pages_and_open_tags(spark):
    """Time grows with a page's length, however many tags are left open."""
    line = "Word " * 20
    pages = [
        "".join(f"<p>{line}{i}</p>" for i in range(50_000)),
        "<p>kept</p>" + "<!-- a " * 200_000, "<p>kept</p>" + "<script " * 200_000, "<p>kept</p>" + "<style>x" * 200_000,
        "<p>kept</p>" + "<div " * 200_000, "<p>kept > and more", "a <!-- b --> c <script>d</script > e <b",
    ]
    rows = spark.createDataFrame([(i, f"http://s{i}.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r for r in drop_boilerplate(rows).collect()}
    assert (got[0].n_lines, got[0].n_dropped) == (50_000, 0)
    assert [got[i].text for i in range(1, 7)] == ["kept"] * 4 + ["kept > and more", "a c e"]


def test_pages_are_parsed_once(spark):
    """Pages are read while the lines are taken, and not again for the result."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(html):
        reads.add(1)
        return html

    rows = spark.createDataFrame([(i, "http://a.example/", f"<p>Menu</p><p>Story {i}</p>") for i in range(20)], "page_id long, url string, html string")
    got = drop_boilerplate(rows.withColumn("html", counted("html"))).collect()
    assert sorted(r.text for r in got) == sorted(f"Story {i}" for i in range(20))
    assert reads.value == 20
