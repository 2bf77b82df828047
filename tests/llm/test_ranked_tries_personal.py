"""Ranked search, conversation tries and personal data against plain versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from barforge.llm import conversations, personal, ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(docs, queries, k):
    counts = [(key, Counter(plain_terms(text))) for key, text in docs]
    total, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    containing = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for key, text in queries:
        wanted[key] |= set(plain_terms(text))
    rows = []
    for query, found in wanted.items():
        scores = []
        for key, c in counts:
            penalty = 8 * (10 + 90 * sum(c.values()) * total // length) if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * containing[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + penalty))
                for t in found & c.keys()
            )
            if score:
                scores.append((-score, key is not None, key or 0, key))
        rows += [(query, n + 1, key, -score) for n, (score, _, _, key) in enumerate(sorted(scores)[:k])]
    return Counter(rows)


@pytest.mark.parametrize("cells, first_look, block", [(1 << 24, 20_000, 50_000), (1 << 12, 20, 40)])
def test_ranked_search_equals_all_scores(spark, monkeypatch, cells, first_look, block):
    monkeypatch.setattr(ranked, "CELLS", cells)
    monkeypatch.setattr(ranked, "FIRST_LOOK", first_look)
    monkeypatch.setattr(ranked, "BLOCK_TERMS", block)
    draw = random.Random(7)
    words = ["Wind", "sea", "ÉTÉ", "été", "x1", "日本", "oak", "Élan", "rain", "fog", *"abcdefgh"]
    docs = [(i, " ".join(draw.choices(words, range(18, 0, -1), k=draw.randint(1, 40)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "?!"), (None, "sea oak"), (7, "sea"), (403, "Sea-" * 5000), *docs[:30]]
    queries = [(i, " ".join(draw.sample(words, 4))) for i in range(30)]
    queries += [(30, None), (31, ""), (32, "unheard"), (3, "fog fog"), (33, "sea"), (33, "sea"), (None, "oak")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*q, "clash") for q in queries], "item long, text string, rank string")
    found = ranked.rank_documents(table, "id", "text", asked, "item", "text", k=5)
    assert found.columns == ["item", "rank", "id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_ranking(docs, queries, 5)


def test_ranked_search_of_nothing(spark):
    docs, none = spark.createDataFrame([(1, "sea")], "id long, text string"), spark.createDataFrame([], "id long, text string")
    for table, asked in ((none, docs), (docs, none), (none, none)):
        assert ranked.rank_documents(table, "id", "text", asked.withColumnRenamed("id", "item"), "item", "text").isEmpty()


def plain_trie(paths):
    members, ends = defaultdict(list), defaultdict(list)
    for key, path in paths.items():
        ends[path].append(key)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(key)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    return {
        (min(held), len(node), min(members[node[:-1]]) if node else None, len(held), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, held in members.items()
    }


@pytest.mark.parametrize("size", [200_000, 40])
def test_trie_equals_all_beginnings(spark, monkeypatch, size):
    monkeypatch.setattr(conversations, "RANGE_TURNS", size)
    draw = random.Random(3)
    turns = [(c, t, draw.choice("ab"), draw.choice(["", "hi", "more", None])) for c in range(-50, 250) for t in range(c % 6 + 1)]
    turns += [(c, t, "a", "same") for c in range(5000, 14_000, 60) for t in range(2)]  # one beginning of many copies
    turns += [(300, t, "a", f"turn {t}") for t in range(400)] + [(301, None, None, "x"), (301, 0, "b", None), (None, 1, "a", "x")]
    paths = defaultdict(list)
    for key, turn, role, text in turns:
        if key is not None:
            paths[key].append((turn is not None, turn or 0, role or "", text or ""))
    expected = plain_trie({key: tuple(t[2:] for t in sorted(path)) for key, path in paths.items()})
    table = spark.createDataFrame([(*t, "clash") for t in turns], "c long, turn long, role string, text string, path string")
    found = conversations.prefix_trie(conversations.conversation_paths(table.repartition(3), "c", "turn", "role", "text"), "c")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_trie_of_conversations_without_turns(spark):
    found = conversations.prefix_trie(spark.createDataFrame([(5, b""), (4, b""), (4, b"")], "c long, path binary"), "c").collect()
    assert [tuple(r)[:7] for r in found] == [(4, 0, None, 2, 0, 1, 0)]
    assert found[0]["ends_sha256"] == hashlib.sha256(b"4,5").hexdigest()
    assert conversations.prefix_trie(spark.createDataFrame([], "c long, path binary"), "c").isEmpty()


PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def is_card(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_plain_personal_data_equals_the_patterns():
    draw = random.Random(1)
    for _ in range(30_000):
        text = "".join(draw.choice(draw.choice(["ab.@-_+ 01().", "0123456789- +."])) for _ in range(50))
        expected = []
        for kind, pattern in enumerate(PLAIN):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if [True, all(int(p) < 256 for p in match[0].split(".")) if kind == 1 else 0, is_card(digits), 10 <= len(digits) <= 15][kind]:
                    expected.append((match.start(), kind, match.end()))
        assert personal.plain_spans(text) == sorted(expected)


#: Made-up identifiers behind disguises, in the text that holds them.
DISGUISED = {
    "write to jane.doe [at] mail (dot) example dot com now": ("email", "jane.doe [at] mail (dot) example dot com"),
    "ask joe at mail dot example dot org.": ("email", "joe at mail dot example dot org"),
    "jаne＠example．com": ("email", "jаne＠example．com"),
    "é a​b@x​.org": ("email", "a​b@x​.org"),
    "call plus one five five five one two three four five six seven": ("phone", "plus one five five five one two three four five six seven"),
    "Tel. +４９ 170 1234567": ("phone", "+４９ 170 1234567"),
    "one nine two dot one six eight dot one dot two": ("ip", "one nine two dot one six eight dot one dot two"),
    "card 4111–1111–1111–1111": ("card", "4111–1111–1111–1111"),
}


def test_disguised_personal_data_is_found_in_the_source(spark):
    texts = [*DISGUISED, "At this point in time. Look at the dot on it, one at a time.", "x" * 200_000 + "1" * 200_000, "", None]
    table = spark.createDataFrame([(t, "clash") for t in texts], "text string, spans string")
    rows = {r["text"]: r["found"] for r in table.withColumn("found", personal.personal_data("text")).collect()}
    for text, (kind, source) in DISGUISED.items():
        assert [(s["kind"], text[s["start"] : s["end"]], s["disguised"]) for s in rows[text]] == [(kind, source, True)]
    assert not any(rows[text] for text in texts[len(DISGUISED) :])


def test_masked_text(spark):
    table = spark.createDataFrame([("é a@b.org, +1 (555) 555-0100!",), ("none",), (None,)], "text string")
    masked = table.withColumn("spans", personal.personal_data("text")).select(personal.masked("text", "spans"))
    assert [r[0] for r in masked.collect()] == ["é [email], [phone]!", "none", None]


def test_personal_data_of_documents(spark, tmp_path):
    rows = [(1, "a@b.org 10.0.0.1", 0), (2, None, 0), (2, "joe [at] b.org", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(r) for r in personal.find_personal_data(spark, str(tmp_path)).collect())
    digest = [hashlib.sha256(s).hexdigest() for s in (b"email:0:7,ip:8:16", b"")]
    assert found == [
        (1, 1, 1, 0, 0, digest[0], "email:0:7,ip:8:16"), (2, 0, 0, 0, 0, digest[1], ""), (2, 0, 0, 0, 0, digest[1], "email:0:14"),
    ]
