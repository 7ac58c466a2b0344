"""Exact copies, source divergence and the dataset manifest against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import exact_copies, manifest, source_terms
from shoplake.llm.wordhash import mixed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, keep_id int, tree int"


def table(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use too."""
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x", 1, 2) for r in rows], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


COPIED = [(k, f"text {k % 7 if k % 3 else k}", "en", "web") for k in range(300)]
ODD = [(1000, None, None, None), (1001, "", "en", ""), (1002, " ", "en", "b"), (1003, "ünï\n" * 9_000, "de", "b"), (1004, "Text 1", "en", "b")]


@pytest.mark.parametrize("blocks", [None, 1])
def test_exact_copies_match_plain_grouping(spark, monkeypatch, blocks):
    if blocks:  # a full filter lets every row through
        monkeypatch.setattr(exact_copies, "MAX_BLOCKS", blocks)
        monkeypatch.setattr(exact_copies, "BLOCK_BITS", 8)
    rows = COPIED + ODD + [(1005 + k, "copied a lot", "en", "web") for k in range(400)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    docs = table(spark, rows)
    found = exact_copies.exact_copies(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_copies_of_repeated_and_missing_ids(spark):
    docs = table(spark, [(5, "a", "", ""), (5, "a", "", ""), (None, "a", "", ""), (None, "b", "", ""), (None, "b", "", "")])
    found = exact_copies.exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 5, 3, True)] * 2 + [(None, 5, 3, False)] + [(None, None, 2, True)] * 2, key=str)


def test_filter_passes_single_texts_by(spark):
    digests = table(spark, [(k, f"text {k}", "", "") for k in range(5_000)]).select(exact_copies.text_digest("text").alias("digest"))
    repeated, blocks = exact_copies.repeated_bits(digests, 5_000)
    assert exact_copies._looked_up(digests, repeated, blocks).where("possible").count() < 250


def plain_divergence(rows, min_docs, top):
    held, words, groups = Counter(), defaultdict(Counter), set()
    lower = {c: c + 32 for c in range(65, 91)}
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        groups.add((lang, source))
        words[lang, source].update(found)
        held.update((lang, w) for w in set(found))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [w for (of, w), n in held.items() if of == lang and n >= min_docs]
        sources = [s for of, s in groups if of == lang]
        counts = {s: [words[lang, s][w] for w in kept] for s in sources}
        share = lambda n, total: 1 + 10**9 * (n + 5) // (total + 5 * len(kept))
        p = {s: [share(n, sum(c)) for n in c] for s, c in counts.items()}
        every = [sum(c[k] for c in counts.values()) for k in range(len(kept))]
        q = [share(n, sum(every)) for n in every]
        for s in sources:
            pairs = [(-sum(abs(a - b) for a, b in zip(p[s], p[o])), o.encode(), o) for o in sources if o != s]
            terms = [(b - a, w.encode(), w) for a, b, w, n in zip(p[s], q, kept, counts[s]) if n and a > b]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("pass_words", [4_000_000, 20])
def test_source_divergence_matches_plain_counting(spark, monkeypatch, pass_words):
    monkeypatch.setattr(source_terms, "PASS_WORDS", pass_words)
    monkeypatch.setattr(source_terms, "SHARD_WORDS", 10)
    monkeypatch.setattr(source_terms, "TASK_ROWS", 50)
    rng = np.random.default_rng(5)
    words = [f"{a}{b}é" if k % 3 else f"{a}{b.upper()}" for k, a in enumerate("abcdefghij") for b in "klmnopqrst"]
    rows = [(k, " ".join(rng.choice(words, 30)) + "-x1y", "en" if k % 3 else "de", f"s{k % 4}") for k in range(120)] + ODD
    found = source_terms.source_divergence(table(spark, rows), min_docs=12, top=7)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 12, 7)


def test_perfect_hash_fills_every_slot():
    for n in (1, 2, 3, 1_000, 20_000):
        keys = mixed(np.arange(1, 2 * n + 1, dtype=np.uint64)).reshape(n, 2)
        seeds = source_terms.perfect_hash(keys)
        slots = source_terms._slots(keys, seeds[(keys[:, 1] % np.uint64(n)).astype(int)], n)
        assert sorted(slots.tolist()) == list(range(n))


def plain_manifest(rows, received):
    """Each leaf's digest, source root, root, proof and folded root, by a recursive tree."""
    encoded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(encoded, [r[0], r[3], r[2], None if r[1] is None else len(r[1]), text])))

    def tree(digests):
        paths, nodes = [[] for _ in digests], [([k], d) for k, d in enumerate(digests)]
        while len(nodes) > 1:
            runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
            for run in runs:
                for k, (members, _) in enumerate(run):
                    for m in members:
                        paths[m].append(("".join(d for _, d in run[:k]), "".join(d for _, d in run[k + 1 :])))
            nodes = [(sum((m for m, _ in run), []), sha("".join(d for _, d in run))) for run in runs]
        return nodes[0][1], paths

    sources = defaultdict(list)
    for r in sorted(rows):
        sources[r[3]].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r[1]) for r in sources[s]]) for s in order]
    root, upper = tree([t[0] for t in trees])
    out = []
    for source, (subroot, paths), rest in zip(order, trees, upper):
        for r, path in zip(sources[source], paths):
            digest = leaf(r, received(r[1]))
            for before, after in path + rest:
                digest = sha(before + digest + after)
            out.append((r[0], leaf(r, r[1]), subroot, root, sha("".join(b + a for b, a in path + rest)), digest, digest == root))
    return sorted(out)


@pytest.mark.parametrize("count", [1, 3, 4, 100])
def test_manifest_matches_a_plain_tree(spark, count):
    rows = [(k * 7 % 101, f"line {k}\nend", "en", "web" if k % 3 else f"s{k % 5}") for k in range(count)] + ODD[: count - 1]
    docs = table(spark, rows)
    found = manifest.verified_rows(docs, F.translate("text", "\n", ""))
    assert sorted(map(tuple, found.collect())) == plain_manifest(rows, lambda t: t and t.replace("\n", ""))
    assert manifest.verified_rows(docs, F.col("text")).where("verified").count() == len(rows)


def test_manifest_with_repeated_and_missing_ids(spark):
    docs = table(spark, [(1, "a", "en", "x"), (1, "a", "en", "x"), (None, None, None, None), (None, "b", "en", "x")])
    found = manifest.verified_rows(docs, F.col("text")).collect()
    assert len(found) == 4 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1


def test_empty_tables(spark):
    docs = table(spark, [])
    for found in (exact_copies.exact_copies(docs), exact_copies.drop_exact_copies(docs), source_terms.source_divergence(docs), manifest.verified_rows(docs, F.col("text"))):
        assert found.count() == 0
