"""Text operators against plain versions of what they compute, on random made-up rows."""

import random
from collections import defaultdict
from urllib.parse import urlsplit

import numpy as np
from pyspark.sql import functions as F

from chainpulse.llm import perspectives
from chainpulse.llm.decontamination import contamination
from chainpulse.llm.perspectives import rotate_perspectives
from chainpulse.llm.toxicity import score_documents
from chainpulse.llm.url_filter import Rule, judge_urls


def test_perspectives(spark, monkeypatch):
    monkeypatch.setattr(perspectives, "RUN_TURNS", 7)
    choice = random.Random(1)
    rows = {(i, choice.choice([None, *range(40)]), choice.choice(["system", "ann", "bob", None]), choice.choice(["", "a", "bcd"])) for i in range(6) for _ in range(60)}
    turns = spark.createDataFrame(list(rows), "conv_id long, turn long, role string, text string").withColumn("run", F.lit("x"))
    found = {(r.conv_id, r.perspective, r.position): (r.role, r.piece, r.start) for r in rotate_perspectives(turns).collect()}
    dialogues, want = defaultdict(list), {}
    for i, *turn in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] is not None, r[2] or "", r[3])):
        dialogues[i].append(turn)
    for i, spoken in dialogues.items():
        for who in {speaker for _, speaker, _ in spoken} - {None, "system"}:
            start = 0
            for position, (_, speaker, text) in enumerate(spoken):
                role = "assistant" if speaker == who else "system" if speaker == "system" else "user"
                piece = f"<|{role}{f' {speaker}' if role == 'user' and speaker else ''}|>\n{text}<|end|>\n"
                want[i, who, position] = (role, piece, start)
                start += len(piece)
    assert found == want
    assert rotate_perspectives(turns.limit(0)).collect() == []


def test_url_rules(spark):
    choice = random.Random(2)
    hosts, paths = ["com", "a.com", "b.a.com", "xa.com", "net"], ["", "/", "/en", "/en/", "/en/x", "/EN/"]
    rules = [Rule(choice.choice(["allow", "block"]), host + path) for host, path in (("com", "/"), ("a.com", "/en/"), ("b.a.com", "/"), ("net", "/en/x"))]
    urls = [f"http://{host.upper() if choice.random() < 0.3 else host}{path}{choice.choice(['', '?q=/en/', '#/en/'])}" for host in hosts for path in paths for _ in range(3)]

    def judged(url):
        parts = urlsplit(url)
        fitting = []
        for rule in rules:
            host, slash, path = rule.name.partition("/")
            if f".{parts.netloc.lower()}".endswith(f".{host}") and parts.path.startswith(slash + path):
                fitting.append(rule)
        best = max(fitting, key=lambda rule: len(rule.name), default=Rule("allow", None))
        return best.name, best.verdict

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == {i: judged(url) for i, url in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_benchmark_passages(spark):
    choice = random.Random(3)
    draw = lambda n: [choice.choice("abcd") for _ in range(n)]
    items = {f"i{n}": draw(choice.randrange(1, 9)) for n in range(25)}
    docs = {n: draw(choice.randrange(0, 60)) for n in range(60)}
    found = contamination(
        spark.createDataFrame([(n, " ".join(words)) for n, words in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, ", ".join(words).upper()) for i, words in items.items()], "item_id string, text string"), window=6,
    )
    for row in found.collect():
        words, hit, held = docs[row.doc_id], set(), set()
        for item, own in items.items():
            size = min(6, len(own))
            for at in range(len(words) - size + 1):
                if any(words[at : at + size] == own[k : k + size] for k in range(len(own) - size + 1)):
                    hit |= set(range(at, at + size))
                    held.add(item)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(held), bool(hit))


def test_toxicity_of_very_long_and_clashing_rows(spark):
    """Words made up for the test decide; a long text is judged by all of it, and columns named like results don't matter."""
    choice = random.Random(4)
    rows = [(i, " ".join(choice.choices("pqrstuvw", k=12)) + " scoundrel" * (i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    rows.append((600, "p q r s " * 50_000 + "scoundrel " * 20_000, 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.select("doc_id", "text", F.lit("x").alias("score"), F.lit(0).alias("predicted"))
    scored = score_documents(docs, table.select("doc_id", "toxic")).collect()
    assert len(scored) == len(rows) and np.mean([r.predicted == rows[r.doc_id][2] for r in scored]) > 0.97
    assert score_documents(docs.limit(0), table.select("doc_id", "toxic")).collect() == []
