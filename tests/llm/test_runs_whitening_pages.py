"""Periodic runs and whitened embeddings against direct computations, and the main text of made-up pages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelspark.llm import host_rules, jobs, line_dedup, page_text, periodic_runs, suffix_dedup, whitening


def runs_at_every_lag(words):
    """All runs by comparing the words with themselves at every lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(12, 2 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_equal_a_search_at_every_lag():
    draw = random.Random(5)
    for _ in range(3000):
        n = draw.randint(0, 90)
        words = [draw.randrange(draw.choice([1, 2, 4, 30])) for _ in range(n)]
        if n > 14:
            a = draw.randrange(n)
            p = 1 + draw.randrange(max(1, (n - a) // 2))
            for i in range(a + p, min(n, a + p * draw.randint(2, 6) + draw.randint(0, 3))):
                words[i] = words[i - p]
        found = [(int(s), int(q), int(length)) for s, length, q in periodic_runs.find_runs(words)]
        assert found == runs_at_every_lag(words)


def test_run_digests_of_odd_texts(spark):
    verse = "the rain it rains"
    texts = [None, "", " \n ", "one word", " ".join([verse] * 3), f"so {verse}\n" + f"{verse} " * 40_000 + "again", "a b " * 5]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[4]])], "doc_id bigint, text string")
    found = {r.doc_id: r for r in jobs.run_digests(rows).collect()}
    assert len(found) == 8
    assert [found[i].n_runs for i in range(8)] == [0, 0, 0, 0, 1, 1, 0, 1]
    assert found[0].start is None and found[0].runs_sha256 == found[3].runs_sha256
    assert (found[4].start, found[4].length, found[4].period, found[4].exponent_milli) == (0, 12, 4, 3000)
    assert (found[5].start, found[5].length) == (1, 160_004)
    left = rows.select(periodic_runs.periodic_runs("text").alias("r")).select("r.collapsed").collect()
    assert [r[0] for r in left] == ["", "", "", "one word", verse, f"so {verse} again", ("a b " * 5).strip(), verse]
    assert jobs.run_digests(rows.limit(0)).count() == 0


def test_whitening_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    given = (draw.normal(size=(300, 7)) * [9, 5, 3, 2, 1, 1, 0] + 4).astype(np.float32).tolist()
    odd = [None, [1.0, None, *[0.0] * 5], [float("nan")] * 7, [float("inf")] * 7, [1.0, 2.0]]
    rows = given + given[:1] * 500 + odd
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>")
    steps = vectors.select("vec_id", whitening.whole_steps("embedding").alias("x"))
    model = whitening.fit(steps)
    x = np.unique(np.floor(256 * np.array(given, float)).astype(int), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(x) and model.sums == x.sum(0).tolist()
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs((model.directions * directions.T[::-1][:4]).sum(1)), 1, atol=1e-12)
    assert model.identity_error < 1e-10
    out = {r.vec_id: r.w for r in steps.select("vec_id", whitening.whiten("x", model).alias("w")).collect()}
    first = np.floor(256 * np.array(given[0])).astype(int)
    assert int(out[0].deviation) == sum((model.n * int(a) - s) ** 2 for a, s in zip(first, model.sums, strict=True))
    assert out[0] == out[300] and all(out[i] is None for i in range(800, 805))


def test_whitening_of_few_vectors(spark):
    rows = [([5, 5],), ([5, 5],), (None,)]
    same = spark.createDataFrame(rows, "x array<bigint>")
    assert whitening.fit(same.where("x is null")) is None
    assert len(whitening.fit(same).variances) == 0
    line = spark.createDataFrame([*rows, ([9, 5],)], "x array<bigint>")
    model = whitening.fit(line)
    assert model.variances.tolist() == [4.0]
    assert [abs(r.w.whitened[0]) for r in line.where("x is not null").select(whitening.whiten("x", model).alias("w")).collect()] == [1.0] * 3
    # Values whose squares do not fit 64 bits stay exact.
    far = spark.createDataFrame([([3 << 40, 1],), ([-(3 << 40), 1],)], "x array<bigint>")
    got = far.select(whitening.whiten("x", whitening.fit(far)).alias("w")).first()
    assert int(got.w.deviation) == (6 << 40) ** 2


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_jacobi_on_the_factor(size):
    draw = np.random.default_rng(size)
    a = draw.normal(size=(size, size)) * 10.0 ** -np.arange(size).clip(0, 6)
    v = a @ a.T
    factor = whitening.pivoted_cholesky(v)
    assert np.allclose(factor @ factor.T, v, atol=1e-12 * np.abs(v).max())
    columns = whitening.orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, v, atol=1e-12 * np.abs(v).max())
    assert np.allclose(np.sort((columns**2).sum(0))[::-1][:3], np.linalg.eigvalsh(v)[::-1][:3], rtol=1e-9)


# The pages and their sentences are made up for the tests.
LONG = "The {} of the hive is a thing that the keepers know and that we see in every garden of this old town, and it is so for a long time."
STOP = frozenset("the of is a that and we in it for this so".split())


def prose(word):
    return LONG.format(word)


def test_main_text_of_an_article():
    page = f"""<!DOCTYPE html><html><head><title>Bees</title><script>var t = "</p>";</script></head><body>
      <nav><a href="/">Home</a></nav><div class="ad">{prose("seller")}</div>
      <article><h1>Bees &amp; more</h1><p><b>Short&nbsp;one.<br><p>{prose("queen")}<!-- {prose("note")} --></p>
      <ul><li><a href="/a">A linked title</a></li><li><a href="/b">Another one</a></li></ul><p>The&#32;end.</p>
      <div class="comment-list"><p>{prose("reader")}</p></div></article>
      <aside>{prose("side")}</aside><footer>&copy; us</footer></body>"""
    assert page_text.main_text(page) == f"Bees & more\n\nShort one.\n\n{prose('queen')}\n\nThe end."


def test_main_text_without_marks():
    page = f"""<body class="has-sidebar"><div class="header"><h1>Town news</h1></div>
      <div id="cookieNotice">{prose("cookie")}</div><div><a href="/x">{prose("link")}</a></div>
      <h2>How bees find home</h2><p>{prose("queen")}</p><p>Short one.</p><p>{prose("drone")}</p>
      <p style="display: none">{prose("ghost")}</p><form>Your name <input></form>
      <h3>Read on</h3><ul><li><a href="/a">Other story</a></li><li><a href="/b">One more</a></li></ul>
      <p>Copyright of the town</p></body>"""
    wanted = ["How bees find home", prose("queen"), "Short one.", prose("drone")]
    assert page_text.main_text(page, STOP).split("\n\n") == wanted


def test_a_form_or_named_element_around_the_article_is_kept():
    page = f'<form><div class="widget"><main><p>{prose("queen")}</p></main></div><div class="widget">{prose("side")}</div></form>'
    assert page_text.main_text(page) == prose("queen")


@pytest.mark.parametrize("broken", ["<![", "<!--" * 50_000, "<a " * 100_000, "<b>" * 100_000 + "</i>" * 100_000, "</p>" * 50_000, '<p title="x>y'])
def test_broken_pages_have_no_text(broken):
    assert page_text.main_text(broken) == ""


def test_pages_of_a_table(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>Hello  there"), (3, "u", "<p>Hello  there"), (4, "u", f"<article>{'<p>Word.' * 100_000}")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    words = page_text.common_words(pages, share=0.4)
    assert {"hello", "there"} == words
    got = pages.select(page_text.page_text("html", words).alias("text")).select("text", F.length("text")).collect()
    assert [tuple(r) for r in got[:4]] == [("", 0), ("", 0), ("Hello there", 11), ("Hello there", 11)]
    assert got[4][1] == 7 * 100_000 - 2
    assert page_text.common_words(pages.limit(0)) == frozenset()


def test_callers_columns_survive_operators_that_work_with_the_same_names(spark):
    passage = "\n".join(f"This made-up line number {i} is long enough to be found again in another text." for i in range(4))
    rows = [(1, passage, "kept", 7, "a.org", 3), (2, f"New.\n{passage}", "too", 8, "b.org", 4)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, _doc string, _TIE int, source string, _of int")
    for done in (line_dedup.drop_repeated_passages(documents), suffix_dedup.drop_repeated_strings(documents, "found"), host_rules.apply_host_rules(documents)):
        assert [tuple(r) for r in done.orderBy("doc_id").select("_doc", "_TIE", "_of").collect()] == [("kept", 7, 3), ("too", 8, 4)]
    assert [r.text for r in line_dedup.drop_repeated_passages(documents).orderBy("doc_id").collect()] == [passage, "New."]


@pytest.mark.parametrize("operator", [line_dedup.drop_repeated_passages, lambda d: suffix_dedup.drop_repeated_strings(d, "found"), host_rules.apply_host_rules])
def test_operators_accept_an_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
