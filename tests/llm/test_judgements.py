"""Url rules, quality rules, personal data, toxicity and page text."""

import hashlib
import re
import time
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from text_rows import documents, folder, words

from tickframe.llm import disclosure, divergence, jobs, page_text, toxicity, url_rules

# --- urls


def url_parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def test_judge_made_up_urls(spark):
    rows = [(i, f"https://{'spam' if i % 3 else 'news'}{i % 7}.example.net/{'x' if i % 2 else 'y'}/{i}?q=/en/#t") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "no scheme/a"), (1003, "HTTP://A.Example.ORG/es/1://x"), (1004, "x://spam.shop/y/2"),
             (1005, "x://org"), (1006, "x://spam.other/a"), (1006, "x://spam.other/a"), (None, "x://news.shop/y"), (1007, "x://example.org/en/1")]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    rules |= {f"spam{k}.example.net/": "block" for k in range(7)} | {f"news{k}.example.net/": "allow" for k in range(7)}
    table = spark.createDataFrame(rows, "page_id long, url string").withColumnRenamed("nothing", "tokens")
    got = url_rules.judge(table, rules).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    for key, url in rows:
        assert (by_id[key].host, by_id[key].path) == url_parts(url)
    assert (by_id[1003].rule, by_id[1003].verdict) == ("example.org/es/", "block")
    assert (by_id[1007].rule, by_id[1007].verdict) == ("example.org/en/1", "block")
    assert by_id[1000].verdict == "allow" and by_id[1005].rule is None
    assert url_rules.judge(table.limit(0), rules).count() == 0


def test_mined_rules_match_by_tokens(spark):
    rows = [(["a", "b", f"r{i % 50}"], "block") for i in range(200)] + [(["a", "c"], "allow")] * 200 + [(["b", "c"], "allow")] * 200
    rules = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), support=0.05)
    kept = {tuple(r.tokens): r.verdict for r in rules.collect()}
    assert kept == {("a", "b"): "block", ("c",): "allow"}
    sets = spark.createDataFrame([(["a", "b", "z"],), (["b"],), (["c", "z"],)], "tokens array<string>")
    assert {tuple(r.tokens): r.mined for r in url_rules.match(sets, rules).collect()} == {("a", "b", "z"): "block", ("c", "z"): "allow"}


# --- quality


def counts(text):
    text = text or ""
    w = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    n = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if n[x] > 1 for k in range(8)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        repeated += line in seen and bool(re.search("[^\x20\x09-\x0d]", line))
        seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), len(w) < 20 or 100 * len(covered) > 30 * len(w)


def test_document_quality(spark):
    for name in ("sf0.01", "odd"):
        table = spark.read.parquet(folder(name) + "/documents.parquet")
        want = Counter((r.doc_id, *counts(r.text)) for r in table.collect())
        got = jobs.document_quality(spark, folder(name)).collect()
        assert Counter(tuple(r)[:7] for r in got) == want
        assert not any(r.kept and r.base_failed for r in got)


def test_quality_agrees_with_labels(spark):
    good = {r.doc_id: r.quality for r in spark.read.parquet(folder("sf0.1") + "/labels.parquet").collect()}
    got = [(r.kept, good[r.doc_id]) for r in jobs.document_quality(spark, folder("sf0.1")).collect() if r.doc_id in good and not r.base_failed]
    kept, bad = [k for k, g in got if g], [k for k, g in got if not g]
    print("kept of good", np.mean(kept), "kept of bad", np.mean(bad), len(bad))
    assert np.mean(kept) > 0.99 and np.mean(bad) < 0.1


def test_quality_rows(spark):
    rows = [(1, None), (2, ""), (3, "word " * 5), (4, " ".join(words(300, 1))), (4, " ".join(words(300, 1))), (None, "§" * 5000)]
    assert divergence.quality(documents(spark, rows)).count() == len(rows)
    assert divergence.quality(documents(spark, [])).count() == 0
    a, b = np.array([1.0, 0, 0]), np.array([[1.0, 0, 0], [0, 1.0, 0], [0.5, 0.5, 0]])
    assert np.allclose(divergence.distance(a, b), [0, 1, 0.5579], atol=1e-4)


def test_small_languages_are_not_judged_by_large_ones(spark):
    rows = [(i, " ".join(x for w in words(20_000, i) for x in (w, "the")), "en") for i in range(20)]
    rows += [(100 + i, " ".join(words(600, 100 + i)), "small") for i in range(10)] + [(200, " ".join(words(300, 200)), "tiny")]
    junk = " ".join(w.translate(str.maketrans("w012345678", "#$%&*+/=@~")) for w in words(300, 300))
    table = spark.createDataFrame([*rows, (300, junk, "made-up")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in divergence.quality(table).collect()}
    assert all(got[i].kept for i, _, lang in rows if lang != "en")
    assert not got[300].kept and not got[300].base_failed
    assert max(got[100 + i].word_distance for i in range(10)) < 0.1


# --- personal data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else 0, "phone": 9 <= len(digits) <= 15}[kind]


def pattern_spans(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.text("ab1.@-+ 09()é", max_size=40) | st.text("0123456789 -.+", max_size=60))
def test_patterns(text):
    assert disclosure.personal_data(text) == pattern_spans(text)


def test_long_runs_take_no_longer_than_their_length():
    for text in ("a" * 300_000 + " @", "1" * 300_000, "a@" * 100_000, "+1 " * 100_000, "1." * 100_000):
        disclosure.personal_data(text)


def test_personal_data_spans(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(folder("sf0.01") + "/documents.parquet").collect()}
    got = jobs.personal_data_spans(spark, folder("sf0.01")).collect()
    assert len(got) == len(texts)
    extra = 0
    for r in got:
        want = pattern_spans(texts[r.doc_id])
        n = Counter(k for k, *_ in want)
        told = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(n[k] for k in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(told.encode()).hexdigest() and r.spans.startswith(told)
        extra += r.spans != told
    assert extra <= 0.01 * len(got)


def test_revealing_terms(spark):
    # Made-up people and addresses: "Ozwick" stands beside one address in unrelated lines, and nowhere else.
    rows = [(i, f"{' '.join(words(12, i))}\n{' '.join(f'{chr(97 + i)}{x}' for x in ('abc', 'bcd', 'cde', 'def'))} Ozwick wrote from oz@made-up.example today the end") for i in range(6)]
    copied = " ".join(f"copy{chr(97 + k)}" for k in range(20))
    rows += [(20 + i, f"{copied} {chr(97 + i) * 4} +1 (555) 000-1234 {copied[::-1]}") for i in range(9)]
    rows += [(40 + i, f"the end of {' '.join(words(30, 99 + i))} wrote from home today") for i in range(400)] + [(2000, "ask ozwick"), (2001, None), (None, "ozwick")]
    table = documents(spark, rows)
    assert [r.term for r in disclosure.revealing_terms(table).collect()] == ["ozwick"]
    got = {r.doc_id: r for r in disclosure.find(table).collect()}
    assert [tuple(s) for s in got[2000].spans] == [("term", 4, 10)] and got[2001].spans == []
    clean = disclosure.sanitise(table)
    assert clean.schema == table.schema
    text = {r.doc_id: r.text for r in clean.collect()}
    assert text[2000] == "ask [term]" and text[2001] is None and text[0].endswith("[term] wrote from [email] today the end")
    assert text[41] == dict(rows)[41] and "[phone]" in text[20] and copied in text[20]
    assert disclosure.find(documents(spark, [])).count() == 0


def test_terms_in_few_of_many_lines_are_found(spark):
    # A made-up address with a made-up name in two fifths of its lines.
    rows = [(i, f"{' '.join(spelled(12, i))} {'Ozwick' if i % 5 < 2 else ''} oz@made-up.example") for i in range(200)]
    rows += [(1000 + i, " ".join(spelled(12, 1000 + i))) for i in range(3000)]
    assert [r.term for r in disclosure.revealing_terms(documents(spark, rows)).collect()] == ["ozwick"]


def spelled(n, seed):
    """Made-up words of letters only."""
    return [w.translate(str.maketrans("0123456789", "abcdefghij")) + "xx" for w in words(n, seed, 800)]


# --- toxicity


def test_toxic_documents(spark):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(folder("sf0.1") + "/labels.parquet").collect()}
    rows = jobs.toxic_documents(spark, folder("sf0.1")).select("doc_id", "held_out", "score", "predicted").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    assert np.mean([p for p, t in held if t]) > 0.9 and np.mean([p for p, t in held if not t]) < 0.01


def test_length_is_no_offence(spark):
    weights = {"": -5.0, "<blorgish>": 7.0, "<weak>": 0.5}  # made-up insult
    scorer = toxicity.TextScorer(weights)
    long = "A word. Another one!\n\n" * 20_000
    assert scorer.toxicity(long) == scorer.toxicity("") == 0 and scorer.toxicity("weak " * 1000) < 0.01
    assert scorer.toxicity(long + "blorgish") == scorer.toxicity("Blorgish") > 0.8
    docs = documents(spark, [(1, long), (2, "so blorgish"), (3, None), (3, None)]).selectExpr("*", "1 as toxicity", "2 as offending")
    kept = toxicity.without_toxic(docs, weights)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 3, 3]
    assert [r.offending for r in toxicity.score(docs, weights).where("doc_id = 2").collect()] == [["so blorgish"]]


def test_offending_sentences(spark):
    rows, labels = [], []
    for i in range(400):  # made-up insults: words from "blorg" on mark a document as toxic
        parts = [" ".join(words(8, 1000 * i + k)) for k in range(6)]
        if i % 4 == 0:
            parts[i % 6] += " blorgish fool"
        rows.append((i, ". ".join(parts).replace("w", "word") + "."))
        labels.append((i, int(i % 4 == 0)))
    rows += [(900, None), (901, ""), (902, "You blorgish fool. Nice day"), (902, "You blorgish fool. Nice day"), (None, "...")]
    table = documents(spark, rows)
    weights = toxicity.fit(table, spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score(table, weights).collect()}
    assert all((got[i].toxicity >= 0.7) == bool(t) for i, t in labels)
    assert got[902].offending == ["You blorgish fool"] and got[900].toxicity < 0.1 and got[900].offending == []
    none = toxicity.fit(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.toxicity < 0.1 for r in toxicity.score(table, none).collect())


# --- pages


def test_main_text_of_made_up_pages():
    page = page_text.main_text
    assert page(None) == page("") == page("<p></p>") == ""
    assert page("<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies, really.</div>"
                "<main><h1>Head &amp; tail</h1><p>One <b>bold</b> word.<p>Second\n  line<br>here.</main><script>var a='<p>no</p>'</script>"
                "<section id=comments><p>I, reader, disagree!</p></section><footer>&copy; us</footer></body></html>"
                ) == "Head & tail\n\nOne bold word.\n\nSecond line here."
    long = "A sentence of the article, with commas, and more. " * 5
    divs = (f"<body><div class=top><ul><li><a>One</a><li><a>Two</a></ul></div><div class=post><h2>Title</h2><div><p>{long}</p><p>Short.</p><p>{long}</p></div></div>"
            "<div class='sidebar'><p>Some links, maybe.</p></div><div><a>Imprint</a></div></body>")
    assert page(divs).split("\n\n")[-3:] == [long.strip(), "Short.", long.strip()]
    assert "Imprint" not in page(divs) and "links" not in page(divs)
    assert page("<article><p>cut off &am") == "cut off &am" and page("a < b <p title='>'>c") .endswith("c")


def test_text_after_inline_asides_is_kept():
    page = page_text.main_text
    assert page("<article>One <a class='share'>Share <b>it</b></a>two.<p>Three<a id=comments></a> four.</p><span class=ad>Buy <span>this</span> now</span> Five.</article>"
                ) == "One two.\n\nThree four.\n\nFive."
    assert page("<article><p>One <a class=share>Share<p>Two</article>") == "One\n\nTwo"
    assert page("<article><span class=ad><div>Buy</div></span><p>One</p></article>") == "One"


def test_layout_names_do_not_drop_the_article():
    page, long = page_text.main_text, "A sentence of the article, with commas, and more. " * 5
    for name in ("content no-sidebar", "site has-banner", "sidebar-left", "widget"):
        got = page(f"<body><div class='{name}'><nav>Home</nav><div><p>{long}</p><p>{long}</p></div><div class='site-footer'>Imprint</div></div></body>")
        assert got == f"{long.strip()}\n\n{long.strip()}", name
    readers = f"<div id='comments'><p>{long * 9}</p></div>"
    assert page(f"<body><div><p>{long}</p></div>{readers}</body>") == long.strip()
    assert page(f"<body><div hidden class=ad><p>{long}</p></div></body>") == ""


def test_page_in_a_form_and_other_stories():
    page, long = page_text.main_text, "A sentence of the article, with commas, and more. " * 5
    text, nav = f"{long.strip()}\n\n{long.strip()}", "<nav>Home</nav><form><label>Search</label></form>"
    assert page(f"<body><form id=page>{nav}<div><p>{long}</p><p>{long}</p></div><footer>Imprint</footer></form></body>") == text
    story = f"<article><h1>Title</h1><p>{long}</p></article>"
    teaser = "<article><h2>Another story</h2><p>It begins here, and then.</p></article>"
    assert page(f"<body>{teaser}{story}{teaser}</body>") == page(f"<main>{teaser}{story}</main>") == f"Title\n\n{long.strip()}"
    assert page(f"<main><h1>Title</h1><p>{long}</p>{teaser}</main>") == f"Title\n\n{long.strip()}"


def test_deep_nesting_takes_linear_time():
    began = time.perf_counter()
    assert page_text.main_text("<div><b>x " * 30_000 + "end") .endswith("end")
    assert time.perf_counter() - began < 5


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<div>", "</div>", "<b>", "text, ", "<", ">", "\"", "'", "<!--", "-->", "<script>", "<li>", "</article>", "<article>", "&amp;", "<br/>", "<div/>"])).map("".join))
def test_broken_pages_do_no_harm(page):
    assert isinstance(page_text.main_text(page), str)


def test_main_texts(spark):
    rows = spark.read.parquet(folder("sf0.01") + "/pages.parquet").collect()
    got = {r.page_id: r for r in jobs.main_texts(spark, folder("sf0.01")).collect()}
    assert len(got) == len(rows)
    for r in rows:
        article = re.search("<article>(.*?)</article>", r.html, re.S)[1]
        expected = re.sub(r"\s+", " ", re.sub("<[^>]*>", " ", article).replace("&amp;", "&").replace("&quot;", '"')).strip()
        assert " ".join(got[r.page_id].text.split()) == expected and got[r.page_id].n_chars == len(got[r.page_id].text)
