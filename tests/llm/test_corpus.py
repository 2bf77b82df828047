"""The corpus operators on small rows, against plain versions of what they promise."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barforge.llm import bpe, components, fingerprints, languages, packing, search, sharding, simhash, substrings, toxicity, urls
from pyspark.sql import functions as F

WORDS = "north wind sun cloak road inn river stone bread lamp clock door field horse wheel rain smoke hill".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"


def texts(seed=1, count=40, length=60):
    draw = random.Random(seed)
    return [" ".join(draw.choice(WORDS) + str(draw.randint(0, 9)) for _ in range(length)) for _ in range(count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, shared passages, nulls, and an extra column with a clashing name."""
    some = texts()
    some += [some[3], some[3], None, "", "  \n", "one", some[5][:200] + " and more", "x" * 50_000, " ".join(some[:30])]
    rows = [(i * 7, t, "en", "made up", len(t or ""), "clash") for i, t in enumerate(some)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def rows_by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_repeats_equal_a_plain_search(spark, folder):
    docs = rows_by_id(spark.read.parquet(f"{folder}/documents.parquet"))
    first, expected = {}, {}
    for key in sorted(docs):
        words = (docs[key]["text"] or "").split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), key) < key:
                gone |= set(range(i, i + 13))
        expected[key] = (len(words), [w for i, w in enumerate(words) if i not in gone])
    left = rows_by_id(substrings.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"))
    assert {k: (r["n_words"], (r["text"] or "").split()) for k, r in left.items()} == expected
    assert all(r["fingerprint"] == "clash" for r in left.values())


def test_near_copies_equal_all_pairs(spark, folder):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        prints |= {p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(4)}
    signed = [(p - (p >> 63 << 64), i) for i, p in enumerate(sorted(prints))]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long, node long"), max_bits=2)
    found = {r["node"]: r["component"] for r in components.connected_components(links, "left", "right").collect()}
    root = list(range(len(signed)))
    for _ in root:
        for (a, i), (b, j) in combinations(signed, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                root[i] = root[j] = min(root[i], root[j])
        if root == (again := [root[r] for r in root]):
            break
        root = again
    assert [found.get(i, i) for i in range(len(signed))] == root


def test_near_copies_with_repeated_and_missing_ids(spark):
    one, two, three, four = texts(seed=8, count=4)
    rows = [(1, one), (1, two), (1, two), (2, one), (None, one), (None, three), (None, three), (3, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, one), (1, two), (0, three), (3, four)])


def test_near_copies_of_documents(spark, folder):
    groups = rows_by_id(simhash.group_near_copies(spark, folder))
    assert groups[40 * 7]["component_id"] == groups[41 * 7]["component_id"] == 3 * 7
    assert groups[42 * 7]["fingerprint"] == "0" * 16 and groups[44 * 7]["component_id"] == 42 * 7


def test_encoding_equals_the_library():
    encoder, decoder = bpe.coders(bpe.tokenizer_file())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_TOKENIZER))
    draw = random.Random(2)
    odd = ["", " ", "a" * 5000, "don't I'LL 12", "<|endoftext|>x", "é ß ΑΣ", "\x00\x1c tab\there", "日本 😀"]
    odd += ["".join(draw.choice("aehinst'! 1é") for _ in range(200)) for _ in range(200)]
    for text in odd:
        ids = np.frombuffer(encoder.encode(text), dtype="<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(decoder.decode(ids, step=3)) == library.decode(ids.tolist(), skip_special_tokens=False)
    readable = bpe.Decoder(encoder, readable=True)
    ids = np.frombuffer(encoder.encode("naïve 😀 words"), dtype="<u4")
    assert "".join(readable.decode(ids, step=1)) == "naïve 😀 words "


def test_packing_places_every_piece_once(spark, folder):
    packed = packing.pack_documents(spark, folder).toPandas().sort_values(["sequence_id", "offset"])
    assert packed["doc_id"].nunique() == 49
    for _, held in packed.groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 2048 + 2


def test_shards_grow_only_into_the_new_one(spark, folder):
    eight, nine = (rows_by_id(sharding.shard_documents(spark, folder, n)) for n in (8, 9))
    for key, row in eight.items():
        assert row["grown_shard"] == nine[key]["shard"] and nine[key]["shard"] in (row["shard"], 8)
    for shard in {r["shard"] for r in eight.values()}:
        slots = sorted(r["slot"] for r in eight.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_fingerprints(spark, folder):
    docs = rows_by_id(spark.read.parquet(f"{folder}/documents.parquet"))
    found = rows_by_id(fingerprints.fingerprint_documents(spark, folder))
    assert found.keys() == docs.keys()
    assert found[21]["fingerprint"] == found[40 * 7]["fingerprint"] != found[28]["fingerprint"]
    assert found[41 * 7]["near_next"] == 1.0  # by descending id the next one has the same text


def test_fingerprints_tell_edited_from_other_documents(spark, sf01):
    found = fingerprints.fingerprint_documents(spark, sf01).where("n_chars > 300")
    assert found.agg(F.avg((F.col("near_edited") > F.col("near_next")).cast("int"))).first()[0] > 0.95


def test_search_equals_all_products(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.integers(-9, 9, 6)]) for i in range(1500)]
    rows += [(1501, None), (1502, [1.0, None] * 3), (1503, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>").withColumn("score", F.lit("clash"))
    best = search.top_inner_products(vectors, "id", "v", "id % 50 = 0", 5)
    found = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in best.collect()}
    matrix = np.array([v for _, v in rows[:1500]])
    for q in range(0, 1500, 50):
        order = sorted((-float(s), i) for i, s in enumerate(matrix @ matrix[q]) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in order]


def test_search_finds_repeated_rows_once(spark):
    draw = np.random.default_rng(6)
    rows = [(i, [float(x) for x in draw.integers(-9, 9, 6)]) for i in range(700)]
    rows += rows[:100] + [(i, [float(x) for x in draw.integers(-9, 9, 6)]) for i in range(0, 700, 7)]
    best = search.top_inner_products(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", "id % 50 = 0", 5)
    found = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in best.collect()}
    ids, products = np.array([i for i, _ in rows]), np.array([v for _, v in rows]) @ np.array([v for _, v in rows]).T
    for q in range(0, 700, 50):
        order = sorted((-float(products[ids == q][:, ids == i].max()), i) for i in range(700) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in order]


def test_url_decisions_reach_aliases(spark):
    rows = [
        (1, "http://a.net/x", '<link rel="canonical" href="http://b.org/y">'),
        (2, "http://c.net/z?q=1#f", '<META http-equiv=refresh content="0; url=/w">'),
        (3, "http://c.net/w", "<link href='http://x.com/de/1' rel='canonical'>"),
        (4, None, None),
        (5, "HTTP://WWW.Example.ORG/en/12?x", ""),
        (6, "http://d.net/a/b?q", '<link rel="canonical" href="../de/index.html">'),
        (7, "http://d.net/de/index.html", '<link rel=canonical href="http://x.com/de/2">'),
        (8, "http://e.net/a", '<meta http-equiv="refresh" content="0; url=a?x=1&amp;copy=2">'),
        (9, "http://e.net/a?x=1&copy=2", '<link rel="canonical" href="?id=2&copy=3">'),
        (10, "http://e.net/a?id=2&copy=3", '<link rel="canonical" href="http://x.com/de/3?a&#61;1">'),
        (11, "http://f.net/a/b", '<base href="http://x.com/de/"><link rel="canonical" href="4">'),
        (12, "http://g.net/", '<link rel="canonical" href="http://[x"><link rel="canonical" href="mailto:a">'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    targets = urls.named_addresses(F.col("url"), F.col("html"))
    links = pages.select(F.col("url").alias("source"), F.explode(targets).alias("target"))
    found = {r["page_id"]: r for r in urls.judge(pages, links, "page_id", "url", urls.RULES).collect()}
    assert [found[i]["verdict"] for i in range(1, 6)] == ["allow", "block", "block", "allow", "block"]
    assert [found[i]["verdict"] for i in range(6, 13)] == ["block"] * 6 + ["allow"]
    assert (found[5]["host"], found[5]["path"], found[5]["rule"]) == ("www.example.org", "/en/12", "example.org/en/1")


def test_texts_far_from_known_languages_are_rejected(spark):
    """All texts are made up for the test: words in random order, and random letters as junk."""
    draw = random.Random(3)
    german = "Nordwind Sonne Mantel Straße Wirtshaus Fluss Stein Brot Lampe Uhr Tür Feld Pferd Rad Regen Rauch Hügel".split()
    finnish = "pohjatuuli aurinko viitta tie majatalo joki kivi leipä lamppu kello ovi pelto hevonen pyörä sade savu mäki".split()

    def text(words, length):
        return " ".join(draw.choice(words) for _ in range(length))

    known = [(text(words, length), name) for name, words in (("en", WORDS), ("de", german)) for length in [1, 2, 3] + [50, 100] * 30]
    model = languages.fit(spark.createDataFrame(known, "text string, lang string"), "text", "lang")
    junk = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz     ") for _ in range(600))
    asked = [("Road.", True), ("rain smoke", True), ("Die Uhr", True), (text(WORDS, 80), True), (text(german, 9), True)]
    asked += [(text(finnish, 80), False), (junk, False), (junk[:150], False), ("12 34", False)]
    rows = spark.createDataFrame(asked, "text string, stays boolean")
    found = rows.select("text", "stays", languages.language("text", model)["accepted"].alias("accepted")).collect()
    assert [r["text"] for r in found if r["accepted"] != r["stays"]] == []


def test_models_on_held_out_documents(spark, sf01):
    found = languages.identify_languages(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scores = toxicity.score_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", F.col("toxic").alias("told")), "doc_id")
    clean = scores.where("told = 0").agg(F.avg(F.col("is_toxic").cast("int"))).first()[0]
    assert clean < 0.02 and scores.where("told = 1 and is_toxic").count() > 20


def test_empty_tables(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    for query in (
        fingerprints.fingerprint_documents,
        languages.identify_languages,
        sharding.shard_documents,
        packing.pack_documents,
        search.nearest_embeddings,
        toxicity.score_toxicity,
        simhash.group_near_copies,
        substrings.remove_repeated_passages,
        bpe.encode_documents,
        urls.judge_pages,
    ):
        assert query(spark, path).count() == 0


def test_rows_without_an_id_link_near_copies(spark, monkeypatch):
    """Fingerprints 0, 3 and 15 form a chain of which only the ends have an id."""
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle: F.col(text).cast("long"))
    docs = spark.createDataFrame([(7, "0"), (None, "3"), (5, "15"), (None, "1000000"), (9, "4095")], "id long, text string")
    groups = {(r["id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(docs, "text", "id", max_bits=2).collect()}
    assert groups == {(7, 0): 5, (None, 3): 5, (5, 15): 5, (None, 1000000): None, (9, 4095): 9}


def test_numbers_are_no_letters():
    model = languages.Centroids(np.array(["en"]), np.ones((1, languages.DIMENSIONS)), np.ones(languages.DIMENSIONS), np.zeros((1, languages.SIZES)))
    assert [model.nearest(t)[0] for t in ("½ ² ①", "3 + 4", "_", None, "", "1 a")] == [languages.UNKNOWN] * 5 + ["en"]


def test_search_among_many_empty_vectors(spark):
    vectors = spark.createDataFrame([(i, []) for i in range(600)] + [(600, [1.0]), (650, [2.0])], "id long, v array<double>")
    best = search.top_inner_products(vectors, "id", "v", "id = 0 or id = 650", 2).collect()
    assert sorted((r["query_id"], r["rank"], r["id"], r["score"]) for r in best) == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (650, 1, 600, 2.0)]


def test_words_are_counted_by_parts_of_a_batch(spark):
    """Texts made up for the test: a task hands on counts before it has seen its whole batch."""
    texts = spark.range(1200).selectExpr("concat('every Every w', char(97 + id % 3)) text", "int(id % 2) bad").coalesce(1)
    counts = [r for r in toxicity.word_counts(texts, ["bad"]).collect() if r["word"] == "every"]
    assert max(r["n"] for r in counts) <= 500 and sum(r["n"] for r in counts) == 1200
    assert sum(r["n"] for r in counts if r["bad"]) == 600
