"""Operators on vectors and web pages against brute-force versions, on small made-up rows."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from hazeline.llm import main_text, metric_join, nearest, warc

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors() -> list[tuple]:
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(20, 8))
    rows = []
    for number in range(400):
        v = (centres[dice.integers(20)] + dice.normal(size=8) * dice.choice([0, 0.03, 0.1, 0.3])).astype(np.float32).tolist()
        odd = {3: None, 5: [], 7: [0.0] * 8, 11: [*v[:7], None], 13: [*v[:7], float("nan")], 17: [*v[:7], float("inf")], 19: v[:5]}
        rows.append((number, odd.get(number % 97, v), None if number % 31 == 0 else number % 3))
    return rows


def usable(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_top_k_equals_brute_force(spark, monkeypatch):
    rows = vectors()
    monkeypatch.setattr(nearest, "SHARD", 90)
    whole = [(n, np.floor(np.array(v, float) * 256).astype(np.int64)) for n, v, _ in rows if usable(v)]
    expected = set()
    for number, query in whole:
        if number % 50 == 0:
            best = sorted((-int(query @ v), n) for n, v in whole if n != number and len(v) == len(query))[:5]
            expected |= {(number, rank, n, -score) for rank, (score, n) in enumerate(best, 1)}
    found = nearest.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == expected


def test_vector_links_equal_brute_force(spark, monkeypatch):
    rows = vectors()
    monkeypatch.setattr(metric_join, "CELL", 40)
    monkeypatch.setattr(metric_join, "CHUNK", 50)
    good = {n: (label, np.array(v, float)) for n, v, label in rows if label is not None and usable(v) and any(v)}
    links, group = {n: 0 for n, _, _ in rows}, {n: n for n, _, _ in rows}
    pairs = [(a, b) for a in good for b in good if a < b and good[a][0] == good[b][0] and len(good[a][1]) == len(good[b][1])
             and good[a][1] @ good[b][1] / np.sqrt((good[a][1] @ good[a][1]) * (good[b][1] @ good[b][1])) >= 0.98]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in group:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = {tuple(r) for r in metric_join.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(n, links[n], group[n], group[n] == n) for n in links}


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FAN_IN", 3)
    rows = [(n, None if n % 9 == 0 else f"http://www.site{n % 4}.example.org/p{n % 7}", None if n % 11 == 0 else f"<p>{n % 13}\r\n\r\né", 1_700_000_000 + n % 5) for n in range(-3, 90)]
    found = warc.capture_histories(spark.createDataFrame(rows, "page_id long, url string, html string, captured_at long").repartition(8)).collect()
    first = {}
    for number, _, html, _ in rows:
        first.setdefault(html or "", number)
    expected = {}
    for number, _, html, _ in rows:
        data, original = (html or "").encode(), first[html or ""]
        expected[number] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(("response", None) if original == number else ("revisit", original)))
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order)


def test_loser_tree_merges_any_number_of_runs():
    dice = random.Random(1)
    for count in range(12):
        runs = [sorted((str(dice.randint(0, 30)), dice.randint(0, 3), dice.randint(0, 99)) for _ in range(dice.randint(0, 20))) for _ in range(count)]
        assert list(warc.merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_main_text_leaves_furniture_out():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie notice">We use cookies</div><div id=story><h1>A &amp; B</h1><p>First   long paragraph
    with a <a href=x>link</a> in it.<p>Second<br>line, also with words.</div><aside>More</aside>
    <form><label>Name</label></form><div class="comments"><p>Nice!</div><footer>(c)</footer>"""
    assert main_text.extract(page) == "A & B\nFirst long paragraph with a link in it.\nSecond line, also with words."
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<script>x</script>") == ""
    assert main_text.extract("plain text") == "plain text"


def test_main_text_keeps_all_sections_without_an_article_element():
    section = lambda name, size: f"<section><h2>{name}</h2>" + "".join(f"<p>{name} {k} {'word ' * size}</p>" for k in range(3)) + "</section>"
    links = "<div><ul>" + "".join(f"<li><a href=/{k}>Some other page {k}</a></li>" for k in range(9)) + "</ul></div>"
    for page in (
        f"<body>{links}<div>{section('One', 60)}{section('Two', 60)}{section('Three', 15)}</div>{links}</body>",
        f"<body>{section('One', 60)}{links}<div><div>{section('Two', 60)}</div>{links}</div>{section('Three', 15)}</body>",
    ):
        lines = main_text.extract(page).split("\n")
        assert [" ".join(x.split()[:2]) for x in lines] == [x for name in ("One", "Two", "Three") for x in (name, f"{name} 0", f"{name} 1", f"{name} 2")]


def test_main_text_survives_wrappers_named_like_furniture():
    text = "<h1>Title</h1>" + "".join(f"<p>{k} {'word ' * 50}</p>" for k in range(4)) + "<section id='related-work'><h2>Related work</h2><p>" + "others " * 40 + "</p></section>"
    sidebar = "<div class='sidebar'><p>About this site and the people who write it, in a few words, and how to reach them by letter.</p></div>"
    comments = "<div class='comments'>" + f"<article class='comment'><p>{'nice ' * 30}</p></article>" * 20 + "</div>"
    expected = main_text.extract(f"<article>{text.replace('related-work', 'x')}</article>")
    assert expected.count("\n") == 6
    for body in (text, f"<article>{text}</article>", f"<main>{text}</main>"):
        for before, after in (("<div class='has-sidebar'>", "</div>"), ("<div class='sidebar-left page'>", "</div>"), ("<form><label>Search</label><input><button>Go</button>", "</form>"), ("<form><div id='banner-page'>", "</div></form>")):
            assert main_text.extract(f"<body>{before}{sidebar}{body}{sidebar}{after}<footer>(c)</footer>") == expected
        assert main_text.extract(f"<body><div>{body}</div>{comments}{sidebar}") == expected
