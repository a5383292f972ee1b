"""Decontamination, URL rules, page text, toxicity, dialogues and embeddings on small made-up rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chainpulse.llm import embedding_dedup
from chainpulse.llm.decontamination import contamination, drop_contaminated
from chainpulse.llm.embedding_dedup import near_vectors
from chainpulse.llm.page_text import main_text
from chainpulse.llm.perspectives import rotate_perspectives
from chainpulse.llm.toxicity import score_documents
from chainpulse.llm.url_filter import GlobAutomaton, Rule, judge_urls


def test_contamination(spark, odd_docs):
    """Items made up for the test: long, short, repeated, without an id, without words."""
    item = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([(1, item), (2, "short Item"), (2, "same text"), (3, None), (4, "..."), (None, "v1 v2 v3")], "item_id int, text string")
    more = [(100, f"x {item.upper()}! y", 0), (101, "w1 w2 w3 w4 w5 w6 w7 w8 w9", 0), (102, "A short, item", 0), (103, "v1 v2 v3", 0), (104, "short item " * 50_000 + item, 0), (102, "A short, item", 0)]
    docs = odd_docs.select("doc_id", "text", "ids").union(spark.createDataFrame(more, "doc_id long, text string, ids int")).withColumn("text_key", F.lit("x"))
    rows = contamination(docs, items).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    assert [(found[i].n_words, found[i].n_hit, found[i].n_items) for i in (100, 101, 102, 103, 104, 0)] == [(16, 14, 1), (9, 0, 0), (3, 2, 1), (3, 3, 0), (100_014, 100_014, 2), (0, 0, 0)]
    assert {i for i, r in found.items() if r.contaminated} == {16, 17, 100, 102, 103, 104}
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.contaminated}
    assert contamination(docs.limit(0), items).collect() == [] and drop_contaminated(docs.limit(0), items).collect() == []
    assert not any(r.contaminated for r in contamination(docs, items.limit(0)).collect()) and drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_globs_and_rules(spark):
    found = GlobAutomaton(["a*c", "*b*", "abc", "*" + "x" * 100 + "y*"]).match(["abc", "ac", "", "b", "z" + "x" * 101 + "yz", "abcd"])
    assert found.astype(int).tolist() == [[1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0], [0, 1, 0, 0], [0, 0, 0, 1], [0, 1, 0, 0]]
    rules = [Rule("allow", "com/"), Rule("block", "example.com/en/")]
    urls = ["http://Example.COM/en/1?x", "https://a.example.com/de/", "http://notexample.com/en/", "http://com", "http://x.org/a.example.com/en/", None, "no url", "http://x.org/" + "a" * 9000]
    rows = judge_urls(spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string"), rules).collect()
    assert [(r.rule, r.verdict) for r in sorted(rows)] == [("example.com/en/", "block"), ("com/", "allow"), ("com/", "allow")] + [(None, "allow")] * 5
    assert rows[0].host == "example.com" and rows[0].path == "/en/1"


def test_site_templates_go_and_articles_stay(spark):
    def page(i):
        return f"<body><div><p>All our sites</div><p>Own &amp; only {i}<br>line<div class='ad'>buy</div><script>x='</p>'</script></body>"

    pages = [(i, f"http://a.com/{i}", page(i)) for i in range(6)] + [(6, "http://b.com/", page(6)), (7, None, None), (8, "http://a.com/x", "")]
    pages += [(i, f"http://c.com/{i}", "<nav>menu</nav><article><h1>T</h1><p>Same words</article><footer>f</footer>") for i in range(10, 16)]
    found = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert all(found[i] == (f"Own & only {i} line", 17) for i in range(6))
    assert found[6][0] == "All our sites\nOwn & only 6 line"  # a single page has no template
    assert found[7] == found[8] == ("", 0) and found[10] == ("T\nSame words", 12)


def test_a_section_is_cleaned_on_a_host_of_any_size(spark):
    pages = [(i, f"http://a.com/{i}", f"<div><p>Section notice</div><p>Own {i}") for i in range(6)]
    pages += [(i, f"http://a.com/{i}", f"<p>Other {i}") for i in range(6, 100)]
    pages += [(i, f"http://a.com/{i}", "<p>One page under many addresses") for i in range(100, 110)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in (0, 5, 6, 100, 109)] == ["Own 0", "Own 5", "Other 6"] + ["One page under many addresses"] * 2 and len(found) == 110


def test_templates_go_from_main_parts_and_teasers_replace_no_body(spark):
    def page(i):
        return f"<main><div>Recurring box</div><p>Body {i}</main><p>x"

    pages = [(i, f"http://a.com/{i}", page(i)) for i in range(6)]
    pages += [(6, "http://b.com/", "<div>A body that is longer than the teaser</div><article><a href=x>Teaser</a></article>")]
    pages += [(7, "http://b.com/7", "<p>aside</p><main><header>Title</header><article>Long enough</article></main>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in (0, 5, 6, 7)] == ["Body 0", "Body 5", "A body that is longer than the teaser\nTeaser", "Title\nLong enough"]


def test_toxicity_on_held_out_rows(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(800):
        text, toxic = rnd.choices(words, k=rnd.randint(3, 40)), int(rnd.random() < 0.3)
        rows.append((i, " ".join(text + ["scoundrel"] * toxic), toxic))
    rows += [(800, None, None), (801, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    held = [(r.predicted, rows[r.doc_id][2]) for r in scored if r.held_out and rows[r.doc_id][2] is not None]
    assert len(scored) == 802 and len(held) > 150 and np.mean([a == b for a, b in held]) > 0.97
    assert all(r.score == 0 and r.predicted == 0 for r in score_documents(table.select("doc_id", "text"), table.limit(0)).collect())


def test_each_speaker_gets_its_own_view(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo"), (1, 2, "bob", "yo"), (1, None, None, None), (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    found = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).orderBy("perspective", "position").collect()
    assert [(r.perspective, r.role, r["name"]) for r in found] == [
        ("ann", "system", None), ("ann", "assistant", None), ("ann", "user", "bob"), ("ann", "user", None),
        ("bob", "system", None), ("bob", "user", "ann"), ("bob", "assistant", None), ("bob", "user", None),
    ]
    for who, said in (("ann", "hi"), ("bob", "yo")):
        whole = "".join(r.piece for r in found if r.perspective == who)
        assert [whole[r.learn_start : r.learn_end] for r in found if r.perspective == who and r.learn_start is not None] == [said + "<|end|>"]


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(700, 32))
    vectors = np.concatenate([centres, centres[:60] + rng.normal(size=(60, 32)) * 0.15, centres[:1] + rng.normal(size=(300, 32)) * 0.1, centres[:5]]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(2000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for most in (10_000, 300):
        found = {r.vec_id: r for r in near_vectors(table, most_in_group=most).collect()}
        links = np.array([found[i].n_links for i in range(len(vectors))])
        assert len(found) == len(rows) and (links == near.sum(1)).all()
        assert all((found[2000 + i].n_links, found[2000 + i].component_id) == (0, 2000 + i) for i in range(len(odd)))
        assert found[1000].component_id == 0 and not found[1000].kept
    assert near_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [3.0, 4.0], [3.0, 4.0], [3.0, 4.1], [1.0], [2.0]]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, id string, links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (1, 6), 7: (1, 6)}


def test_no_link_is_lost_among_many_lists(spark, monkeypatch):
    """Vectors made up for the test: 200 of 12,000 have a partner just above the threshold, often in another list."""
    monkeypatch.setattr(embedding_dedup, "MOST_FITTED", 600 * 64)
    rng = np.random.default_rng(5)
    one, aside = rng.normal(size=(12_000, 64)), rng.normal(size=(200, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one[:200]).sum(1, keepdims=True) * one[:200]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([one, 0.905 * one[:200] + (1 - 0.905**2) ** 0.5 * aside]).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = near_vectors(table, 0.9).where("n_links > 0").collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, 1, i % 12_000) for i in [*range(200), *range(12_000, 12_200)]]
