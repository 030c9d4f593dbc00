from tests.llm.texts import documents

from peakwatch.llm import boilerplate


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, host string, text string, _kept string")


def test_lines_above_the_ratio_go_on_that_site_only(spark):
    rows = [(i, "a.org", f" menu \nown {i}\n\nrare" if i < 2 else f"menu\nown {i}", "x") for i in range(20)]
    rows += [(100, "b.org", "menu\nonly here", None), (101, None, "menu", None), (102, "a.org", None, None),
             (103, "a.org", "", None)]
    rows += [(200, "a.org", "menu\nmenu", None)] * 2
    out = boilerplate.drop_boilerplate(pages(spark, rows), "host").collect()
    assert len(out) == len(rows)
    for r in out:
        source = next(x for x in rows if x[0] == r.page_id)
        if r.host == "a.org" and source[2]:
            assert r.text == "\n".join(line for line in source[2].split("\n") if line.strip() != "menu")
            assert r.lines_removed == source[2].count("menu")
        else:
            assert r.text == source[2] and r.lines_removed == 0
        assert r._kept == source[3]


def test_small_sites_lose_repeated_lines_and_keep_single_ones(spark):
    rows = [(i, "tiny.org", f"menu\nown {i}\nfooter", None) for i in range(4)]
    rows += [(10, "two.org", "menu\nleft", None), (11, "two.org", "menu\nright", None), (20, "one.org", "menu\nmenu", None)]
    out = {r.page_id: r.text for r in boilerplate.drop_boilerplate(pages(spark, rows), "host").collect()}
    assert out == {**{i: f"own {i}" for i in range(4)}, 10: "left", 11: "right", 20: "menu\nmenu"}
    assert boilerplate.drop_boilerplate(documents(spark, []), "source").count() == 0


def test_visible_lines_and_host_of_a_page(spark):
    html = ("<html><head><title>A &amp; B</title><script>if (a < b) x('</p>')</script></head><body><!-- x --><nav><a>Home</a>"
            "</nav><p>One <b>bold</b> word<br>next</p></body></html>")
    rows = spark.createDataFrame([(html, "https://User@Site.Example.org:80/x?y#z"), (None, None), ("plain", "no address")],
                                 "html string, url string")
    out = rows.select(boilerplate.html_lines(rows.html), boilerplate.host_of(rows.url)).collect()
    assert [tuple(r) for r in out] == [("A & B\nHome\nOne bold word\nnext", "site.example.org"), ("", None), ("plain", None)]
