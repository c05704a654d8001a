import numpy as np
import pytest

from estatelens.llm.components import connected_components
from estatelens.llm.exact_dedup import drop_copies, resolve_copies
from estatelens.llm.repeated_spans import remove_repeats, suffix_intervals
from estatelens.llm import repeated_spans, similar_sets
from estatelens.llm.similar_sets import drop_similar, link_documents, link_similar
from tests.llm.brute_force import LOWER, odd_documents, prose, similar_components, table, without_repeats


def test_copies_match_grouping_by_text(spark):
    rows = odd_documents()
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in resolve_copies(table(spark, rows)).collect()}
    assert got == expected


def test_dropping_copies_keeps_all_columns_and_one_row_each(spark):
    docs = table(spark, [*odd_documents(), (18, odd_documents()[0][1]), (None, "no id"), (None, "no id")])
    kept = drop_copies(docs)
    assert kept.schema == docs.schema
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(r.text or "").translate(LOWER) for r in docs.collect()})


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr("estatelens.llm.key_filter.filter_bits", lambda rows: 8)
    got = {r.doc_id: r.keep_id for r in resolve_copies(table(spark, odd_documents())).collect()}
    assert got[1] == got[2] == got[18] == 18 and got[9] == 20 and got[12] == 12


def test_links_match_all_pairs(spark):
    rows = odd_documents()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(table(spark, rows)).collect()}
    assert got == similar_components(rows)


def test_links_survive_small_blocks(spark, monkeypatch):
    """Collections too large for one task are compared block by block."""
    monkeypatch.setattr(similar_sets, "BLOCK_TOKENS", 200)
    rows = odd_documents()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(table(spark, rows)).collect()}
    assert got == similar_components(rows)


def test_dropping_similar_documents_leaves_one_of_each_group(spark):
    rows = odd_documents()
    docs = table(spark, rows)
    kept = drop_similar(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, least) in similar_components(rows).items() if i == least}


def test_token_group_matrix_finds_every_link():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 2**63, 60, dtype=np.uint64)
        for _ in range(25):
            copy = base.copy()
            copy[rng.choice(60, rng.integers(0, 12), replace=False)] = rng.integers(0, 2**63, dtype=np.uint64)
            sets.append(np.unique(copy))
    least = np.arange(len(sets))
    for _ in range(30):
        for i, a in enumerate(sets):
            for j in range(i):
                shared = len(np.intersect1d(a, sets[j]))
                if 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                    least[i] = least[j] = min(least[i], least[j])
        if (least[least] == least).all():
            break
    found = link_similar(sets)
    assert len(set(zip(found.tolist(), least.tolist()))) == len(set(found.tolist())) == len(set(least.tolist()))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_removed_spans_match_all_substrings(spark):
    rows = odd_documents()
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table(spark, rows)).collect()}
    assert got == without_repeats(rows, 400)


def test_shorter_repeats_and_the_edges_of_texts(spark):
    shared = prose(20, 40)
    rows = [(1, shared), (2, shared), (3, "x" + shared + "y"), (4, shared[:99]), (5, shared[7:]), (6, "ab" * 120), (7, shared[:100])]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table(spark, rows), length=100).collect()}
    assert got == without_repeats(rows, 100)


@pytest.mark.parametrize("length", [100, 400])
def test_anchors_with_many_surroundings_are_counted(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_spans, "MOST_COMPARED", 2)
    passage = prose(40, 90)
    rows = [*odd_documents(), *((i + 50, prose(i + 60, 9) + passage + prose(i + 80, 9)) for i in range(6))]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table(spark, rows), length=length).collect()}
    assert got == without_repeats(rows, length)


def test_suffix_intervals_nest():
    assert sorted(suffix_intervals(np.array([0, 5, 9, 5, 0, 7]), 5)) == [(0, 3, 5), (1, 2, 9), (4, 5, 7)]


@pytest.mark.parametrize("operator", [resolve_copies, drop_copies, link_documents, drop_similar, remove_repeats])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).count() == 0
