"""Exact and near duplicates against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from qalam.llm import near_dedup
from qalam.llm.components import connected_components
from qalam.llm.exact_dedup import deduplicate, mark_duplicates
from qalam.llm.near_dedup import drop_near_duplicates, near_duplicates
from qalam.llm.shingles import ShingleHasher

COLUMNS = "doc_id long, text string, keep_id string"


def variants(seed: int, groups: int, copies: int) -> list[str]:
    """Made-up texts: each group repeats a base text with one or a few words replaced."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.randint(30, 120))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words).upper()
            texts.append(" ".join(text))
    return texts


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    found = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if sets[a] and found[b] < found[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                    found[a], changed = found[b], True
    return found


def test_exact_duplicates_match_grouping_by_text(spark):
    texts = ["Same Text", "same text", "SAME text ", "É", "é", "", None, "x" * 50_000, "X" * 50_000, "alone"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], COLUMNS)
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(fold(text), []).append(i)
    for row in mark_duplicates(docs).collect():
        group = groups[fold(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
    left = deduplicate(docs.unionByName(docs.where("doc_id = 9")))
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))
    assert left.columns == docs.columns


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert mark_duplicates(docs).count() == deduplicate(docs).count() == near_duplicates(docs).count() == 0


@pytest.mark.parametrize("block", [1024, 6])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    """With small blocks, the buckets of copies are compared block by block."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = dict(enumerate([*variants(3, 6, 14), "", None, " \n", "one two", "ONE two", "one"]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = components(texts, 3, 85)
    for row in near_duplicates(docs, width=3, threshold=0.85).collect():
        assert row.n_shingles == len(shingles(texts[row.doc_id], 3))
        assert (row.component_id, row.kept) == (expected[row.doc_id], expected[row.doc_id] == row.doc_id)


def test_one_document_of_each_group_stays(spark):
    texts = dict(enumerate(variants(5, 4, 5)))
    docs = spark.createDataFrame([(i, t, "kept column") for i, t in texts.items()], COLUMNS)
    left = drop_near_duplicates(docs)
    assert {r.doc_id for r in left.collect()} == set(components(texts, 5, 80).values())
    assert left.columns == docs.columns


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_text_digest_is_of_the_folded_text(spark, sf0001):
    from qalam.llm.exact_dedup import exact_duplicates
    from qalam.sources.tables import read_table

    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    table = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    for row in exact_duplicates(spark, sf0001).collect():
        assert row.text_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode().translate(table)).hexdigest()


def test_hashing_many_texts_takes_small_tables():
    hasher, texts = ShingleHasher(5), ["some words of a text " * 100] * 1000
    sizes = [len(x) for x in hasher.sets(texts)]
    assert len(sizes) == 1000 and set(sizes) == {5}
    assert hasher._up.nbytes + hasher._down.nbytes < 10_000_000
