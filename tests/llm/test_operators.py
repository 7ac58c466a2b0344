"""The corpus operators on small rows, odd ones included, against plain versions."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import bpe, line_dedup, linked, near_duplicates, neighbours
from shoplake.llm import quality_rules, secrets, source_mix, staging, token_lengths, warc

# Made-up prose: words of random letters.
_rng = np.random.default_rng(3)
WORDS = ["".join(_rng.choice(list("abcdefghij"), 6)) for _ in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, id string, item int, key int"


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", None if k % 5 == 4 else f"s{k % 5}", "x", 1, 2) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "a\x00b ünï 漢字", "word " * 30_000]


def test_groups_follow_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40) if k != 20] + [(7, 3), (5, 5), (None, 1)], "a int, b int")
    found = {r["item"]: r["group"] for r in linked.connected_groups(links).collect()}
    assert found == {k: 0 if k <= 20 else 21 for k in range(41)}


def test_near_duplicates_match_brute_force(spark):
    base = [prose(60, k) for k in range(12)]
    texts = base + [b.replace(b.split()[30], "changed", 1).upper() for b in base[:6]] + [base[0], base[7] + " more"]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_lines_stay_once(spark):
    line, other = prose(60, 1), prose(60, 2)
    near = line.replace(line.split()[5], "changed", 1)
    texts = [f"{line}\nshort line", f"{other}\n {line.upper()}\nshort line", f"{near}\n{prose(9, 3)}"]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert found[0] == texts[0] and found[1] == other
    assert found[2] == prose(9, 3)


def test_short_copies_go_and_blank_lines_stay(spark):
    texts = ["Menu\n\nnext page\n\nmenu ", "next page\n\none more line", "next pages\n menu"]
    found = [r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert found == ["Menu\n\nnext page\n", "\none more line", "next pages"]


def test_near_lines_are_found_up_to_the_limit(spark):
    rng = np.random.default_rng(8)
    lines, near = [], []
    for k in range(400):
        words = prose(int(rng.integers(10, 61)), 1000 + k).split()
        changed = list(words)
        for at in rng.choice(len(words), rng.integers(1, len(words) // 5 + 1) if k % 2 else len(words) // 5, replace=False):
            changed[at] = f"changed{k}x{at}"
        lines.append(" ".join(words))
        near.append(" ".join(changed))
    far = [" ".join(f"other{k}x{i}" if i % 4 == 0 else w for i, w in enumerate(line.split())) for k, line in enumerate(lines[:50])]
    found = [r["text"] for r in line_dedup.drop_repeated_lines(table(spark, lines + near + far)).orderBy("doc_id").collect()]
    assert found[:400] == lines and found[800:] == far
    assert sum(not t for t in found[400:800]) >= 396


def test_variants_of_a_common_line_leave_one(spark):
    line = prose(60, 1).split()
    variants = [" ".join(line[:k] + [f"changed{k}"] + line[k + 1 :]) for k in range(60)]
    apart = [prose(60, 100 + k) for k in range(20)]
    texts = [" ".join(line)] * 3 + variants + apart
    found = [r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert found[0] == texts[0] and found[1:63] == [""] * 62 and found[63:] == apart


def test_long_lines_are_compared_by_more_than_common_phrases(spark):
    rng = np.random.default_rng(12)
    # Made-up lines in which a few words are very common, as in real text.
    lines = [rng.choice(WORDS, 300, p=(w := 1 / np.arange(1, 401)) / w.sum()).tolist() for _ in range(30)]
    near = [[f"changed{i}" if i % 5 == 2 else w for i, w in enumerate(line)] for line in lines]
    rows = [(k, 0, " ".join(words)) for k, words in enumerate(lines + near)]
    sketches = line_dedup._sketches(spark.createDataFrame(rows, "doc long, line_no int, norm string"), 5, 80)
    a, b = (sketches.select(*(F.col(c).alias(f"{c}_{side}") for c in ("doc", "size", "even", "odd", "sample"))) for side in "ab")
    alike = a.join(b, F.col("doc_a") < F.col("doc_b")).where(line_dedup._alike(80)).select("doc_a", "doc_b").collect()
    assert sorted(map(tuple, alike)) == [(k, k + 30) for k in range(30)]


def test_lines_of_few_repeated_words_are_told_apart(spark):
    rng = np.random.default_rng(13)
    # Made-up noise: each line repeats eight words of its own.
    lines = [rng.choice(WORDS[8 * k : 8 * k + 8], 190).tolist() for k in range(30)]
    near = [[f"changed{i}" if i % 5 == 2 else w for i, w in enumerate(line)] for line in lines]
    rows = [(k, 0, " ".join(words)) for k, words in enumerate(lines + near)]
    sketches = line_dedup._sketches(spark.createDataFrame(rows, "doc long, line_no int, norm string"), 5, 80)
    a, b = (sketches.select(*(F.col(c).alias(f"{c}_{side}") for c in ("doc", "size", "even", "odd", "sample"))) for side in "ab")
    alike = a.join(b, F.col("doc_a") < F.col("doc_b")).where(line_dedup._alike(80) & (F.col("doc_a") < 30)).select("doc_a", "doc_b").collect()
    assert sorted(map(tuple, alike)) == [(k, k + 30) for k in range(30)]


def test_line_dedup_leaves_no_tables_but_the_one_it_reads(spark):
    folder = f"{staging.shared_folder(spark).removeprefix('file:')}/staged"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    docs = line_dedup.drop_repeated_lines(table(spark, [prose(60, 1), prose(60, 1), prose(60, 2)]))
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["lost"]
    assert [r["text"] for r in docs.orderBy("doc_id").collect()] == [prose(60, 1), "", prose(60, 2)]


def test_pairs_across_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    group, value = rng.integers(0, 4, 40).tolist(), rng.integers(0, 9, 40).tolist()
    held = sorted({(int(k), int(i)) for k, i in zip(rng.integers(0, 6, 120), rng.integers(0, 40, 120))})
    members = spark.createDataFrame([(k, i, group[i]) for k, i in held], "key int, id int, group int")
    details = spark.createDataFrame(list(enumerate(value)), "id int, value int")
    found = linked.pairs_across(members, "key", details, F.abs(F.col("value_a") - F.col("value_b")) <= 2).collect()
    expected = {(a, b) for k, a in held for l, b in held if k == l and a > b and group[a] != group[b] and abs(value[a] - value[b]) <= 2}
    assert len(found) == len(expected) and {(r["a"], r["b"]) for r in found} == expected


def test_mix_meets_targets(spark):
    docs = table(spark, [prose(20, k) for k in range(3000)])
    planned = source_mix.planned_mix(docs).groupBy("source").agg(
        F.sum("__size").alias("size"), F.first("__target").alias("target"), F.sum(F.col("__size") * F.col("__copies")).alias("taken")
    )
    rows = {r["source"]: r for r in planned.collect()}
    assert [round(rows[s]["target"] / 60_000, 6) for s in ("s0", "s1", "s2", "s3", None)] == pytest.approx([1 / 9, 2 / 9, 3 / 9, 1 / 9, 2 / 9], abs=1e-5)
    assert all(abs(r["taken"] / r["target"] - 1) < 0.15 for r in rows.values())
    assert source_mix.mix_sources(docs).count() * 20 == sum(r["taken"] for r in rows.values())


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 90, 1.0), ("c", 0, 1.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 70.0, "c": 0.0}


def test_quality_rules_drop_junk(spark):
    good = [" ".join(f"{w} of" for w in prose(60, k).split()) for k in range(300)]
    junk = ["### $$$ ".join(prose(60, k).split()) for k in range(20)] + [prose(80, k).upper() + "!!" for k in range(20)]
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(table(spark, good + junk)).collect()}
    assert kept == set(range(300))


def test_good_votes_outweigh_a_bad_one(spark):
    plain = lambda n, seed: " ".join(f"{w} of" for w in prose(n, seed).split())
    good = [plain(60, k) for k in range(300)]
    middle = " ".join(f"{w} of" for w in WORDS[:60])
    refrains = [f"{plain(10, 9000 + k)} {middle} {plain(10, 9000 + k)}" for k in range(5)]
    junk = ["### $$$ ".join(prose(60, k).split()) for k in range(20)]
    docs = table(spark, good + refrains + junk)
    votes = {r["doc_id"]: r["v"] for r in quality_rules.with_traits(docs).select("doc_id", quality_rules.votes().alias("v")).collect()}
    assert all(votes[300 + k].count("b") == 1 for k in range(5))
    assert {r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()} == set(range(305))


def test_tokens_match_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    reference, machine = tokenizers.Tokenizer.from_file(path), bpe.automaton(bpe.tokenizer_text(path))
    for text in ["", "aaaa aaaaaaaaaaa", "It's we'll DON'T", "ΣΑΣ", "a<|endoftext|>b", "\x1cx\x85y", "日本語 한국어 🤗", "12345 ½", "x" * 3000, prose(500, 1)]:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert machine.encode(text).tolist() == ids
        assert machine.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "v", "é\r\n\r\nWARC/1.1\r\n"), (6, "w", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), f"{tmp_path}/archives")
    found = {int(r["page_id"]): r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: None, 2: "1", 3: None, 4: "3", 5: None, 6: "1"}
    assert {k: r["payload"] for k, r in found.items() if r["record_type"] == "response"} == {1: "same", 3: "", 5: pages[4][2]}
    assert {r["payload_digest"] for k, r in found.items() if k in (1, 2, 6)} == {found[1]["payload_digest"]}


def test_length_report_answers_every_limit(spark):
    lengths = [0, 3, 3, 10, 5000, 9000]
    report = token_lengths.length_report(token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")))
    for limit in (0, 2, 3, 7, 10, 4999, 9000, 10_000):
        assert token_lengths.truncated_total(report, limit) == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_quantile(report, 0.5) == 3


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 8))
    vectors[7] = vectors[250]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, parts=1)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    for query in range(0, 300, 50):
        score = np.round(units @ units[query], 12)
        score[query] = -2
        assert [near[query, k + 1] for k in range(5)] == np.lexsort((np.arange(300), -score))[:5].tolist()


@pytest.mark.parametrize("clusters", [0, 40])
def test_learned_parts_find_most_neighbours(spark, clusters):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24))
    if clusters:
        vectors = 0.5 * vectors + rng.normal(size=(clusters, 24))[rng.integers(0, clusters, 1500)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_vectors(rows, F.col("vec_id") % 10 == 0).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    likeness = units @ units.T
    np.fill_diagonal(likeness, -2)
    near = {(q, int(k)) for q in range(0, 1500, 10) for k in np.argsort(-likeness[q])[:5]}
    assert len(found) == len(near) and len(found & near) >= 0.9 * len(near)


def test_neighbours_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_vectors(none, F.lit(True)).count() == 0


def test_secrets_by_owner(spark):
    # Made-up credentials.
    example, live, bare = "AKIA" + "EXAMPLE7" * 2, "Token = 'abc123def'", "aB3dE6gH9jK2mN5pQ8sT1v"
    texts = [f"use {example} here"] * 5 + [f"{live} and {bare}", "password=short! secret:tiny!"]
    found = [r["secrets"] for r in secrets.find_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert [(s["start"], s["end"], s["live"]) for s in found[0]] == [(4, 24, False)]
    assert [secrets.KINDS[s["kind"]] for s in found[5]] == ["assign", "bare"] and all(s["live"] for s in found[5])
    assert found[6] == []


def test_secrets_count_repositories_once(spark):
    # Made-up credentials, all held by one owner.
    rows = [(k, "token=examplevalue", "o") for k in range(30)] + [(50, "token=workingvalue", "o")] * 30
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    seen = {(s["repositories"], s["owners"], s["live"]) for r in found.collect() for s in r["secrets"]}
    assert found.count() == 60 and seen == {(30, 1, False), (1, 1, True)}
