"""Operators that are DataFrame expressions, against plain Python and odd rows."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from attrlens.llm import fingerprints, line_spread, mixing, sharding, url_rules
from tests.llm.conftest import prose


def test_urls_get_the_longest_fitting_rule(spark):
    rules = spark.createDataFrame([*url_rules.PAGE_RULES, ("other.org", "/a", "block")], "host string, path string, verdict string")
    cases = {
        "http://WWW.Example.com/en/1?q=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.net/esx": ("a.net", "/esx", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://other.org/abc": ("other.org", "/abc", "other.org/a", "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'a.' * 20_000}net/es/": (f"{'a.' * 20_000}net", "/es/", "net/es/", "block"),
    }
    pages = spark.createDataFrame([(u, 7) for u in [*cases, "no url"]], "url string, rule int")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(cases) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_verdicts_equal_those_of_all_rules_tried_in_turn(spark):
    draw = random.Random(8)
    host = lambda: ".".join(draw.choice("abC") for _ in range(draw.randint(1, 4)))
    path = lambda: "".join(draw.choice("/x") for _ in range(draw.randint(0, 4)))
    rules = {(host().lower(), "/" + path()): draw.choice(("allow", "block")) for _ in range(40)}
    urls = [f"http://{host()}{draw.choice(('', '/' + path()))}{draw.choice(('', '?x', '#/'))}" for _ in range(500)]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"),
                               spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string"))
    want = []
    for url in urls:
        rest = url[7:].split("?")[0].split("#")[0]
        name, slash, tail = rest.partition("/")
        name, tail = name.lower(), slash + tail
        fitting = [(len(h + p), len(h), v == "block", h + p) for (h, p), v in rules.items()
                   if (name == h or name.endswith("." + h)) and tail.startswith(p)]
        best = max(fitting, default=(0, 0, False, None))
        want.append((url, name, tail, best[3], "block" if best[2] else "allow"))
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_shards_are_gapless_equal_and_whole(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("slot", F.lit("old"))
    shuffled = sharding.shuffle_into_shards(docs, shards=6, bucket_bytes=4_000)
    rows = shuffled.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in odd_docs.collect())
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))] != sorted(r["doc_id"] or 0 for r in rows)
    assert {tuple(r) for r in rows} == {tuple(r) for r in shuffled.collect()}
    assert sharding.shuffle_into_shards(no_docs).count() == 0


def test_equal_rows_spread_over_buckets(spark):
    docs = spark.range(3_000).select(F.when(F.col("id") >= 2_000, F.col("id")).alias("doc_id"), F.lit("same words").alias("text"),
                                     F.create_map(F.lit("k"), F.lit(1)).alias("extra"))
    buckets = sharding._ordered(docs, 1, 1_000, "text").groupBy(F.pmod("_order", F.lit(30))).count().collect()
    assert len(buckets) == 30 and max(r["count"] for r in buckets) < 200
    rows = sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=1_000).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter({None: 2_000} | dict.fromkeys(range(2_000, 3_000), 1))
    assert len({(r["shard"], r["slot"]) for r in rows}) == 3_000 and all(r["extra"] == {"k": 1} for r in rows)


def test_only_lines_on_many_sites_go(spark, no_docs):
    rows = [(i, f"s{i}", f"Subscribe now\nown line {i}\n\nseen on four\n" if i < 4 else f" Subscribe now \nown line {i}") for i in range(6)]
    rows += [(10 + i, "s0", "often on one site") for i in range(20)] + [(50, None, None), (51, "s1", ""), (None, "s2", "Subscribe now")]
    got = {r["doc_id"]: r for r in line_spread.drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert len(got) == len(rows)
    assert got[0]["text"] == "own line 0\n\nseen on four\n" and got[0]["n_dropped"] == 1
    assert got[5]["text"] == "own line 5" and got[10]["text"] == "often on one site"
    assert got[50]["text"] is None and got[51]["text"] == "" and got[None]["text"] == ""
    assert line_spread.drop_widespread_lines(no_docs).count() == 0


def test_dropped_lines_equal_a_plain_count_of_sites(spark):
    draw = random.Random(9)
    rows = [(i, draw.choice([None, *"abcdefghij"]), "\n".join(f"line {int(draw.paretovariate(0.4)) % 300}" for _ in range(draw.randint(0, 12))))
            for i in range(400)]
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in text.split("\n"):
            sites[line].add(site)
    want = {i: "\n".join(line for line in text.split("\n") if not line or len(sites[line]) < 5) for i, _, text in rows}
    cleaned = line_spread.drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == want


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_similarity(spark):
    draw, pairs = random.Random(5), []
    for i in range(60):
        words = prose(i, draw.choice((40, 200, 900))).split()
        changed = [w if draw.random() > i / 400 else f"new{draw.random()}" for w in words]
        pairs.append((" ".join(words), " ".join(changed)))
    frame = spark.createDataFrame(pairs, "a string, b string").repartition(4)
    rows = frame.withColumn("j", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()
    errors = []
    for r in rows:
        a, b = _shingles(r["a"]), _shingles(r["b"])
        errors.append(r["j"] - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 0.2 and sum(map(abs, errors)) / len(errors) < 0.06 and abs(sum(errors)) / len(errors) < 0.03


def test_equal_texts_have_equal_fingerprints(spark, odd_docs, no_docs):
    by_text = defaultdict(set)
    for r in fingerprints.with_fingerprints(odd_docs.withColumn("Fingerprint", F.lit(1))).collect():
        by_text[r["text"] or ""].add(r["fingerprint"])
    assert by_text[""] == by_text[" \n\t "] == {""} and by_text["Word"] != {""}
    assert all(len(prints) == 1 for prints in by_text.values())
    assert fingerprints.with_fingerprints(no_docs).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 1_000)], "domain string, source string, tokens long")
    got = {r["source"]: r["budget"] for r in mixing.source_budgets(leaves, 200, ("domain", "source"), max_epochs=1).collect()}
    assert got == {"x": 10, "y": 90, "z": 100}
    got = {r["source"]: r["budget"] for r in mixing.source_budgets(leaves, 400, ("domain", "source"), {("b",): 2.0}, 1).collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {"x": 10, "y": 100, "z": 290}


def test_mix_meets_weights_and_epochs(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_CELL", 50)
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(10).alias("n_tokens"),
                                     F.when(F.col("id") < 2_000, "big").otherwise("small").alias("source"))
    mixed = mixing.mix(docs, levels=("source",), weights={("small",): 2.0}, max_epochs=1.5)
    got = {r[0]: (r[1], r[2]) for r in mixed.groupBy("source").agg(F.sum("epochs"), F.max("epochs")).collect()}
    assert got == {"small": (1_500, 2), "big": (1_500, 1)}
    odd = mixing.mix(mixing.with_tree(odd_docs), max_epochs=2).collect()
    assert odd and all(1 <= r["epochs"] <= 2 for r in odd)
    assert mixing.mix(mixing.with_tree(no_docs)).count() == 0
