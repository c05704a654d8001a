import pytest

from estatelens.llm import lexical_search, queries
from estatelens.llm.lexical_search import rank_documents
from tests.conftest import data_dir
from tests.llm.brute_force import odd_documents, prose, ranking, table

ITEMS = [(1, prose(1, 40)), (2, "WORD word three"), (3, None), (4, "é À changed"), (5, "absent"), (6, prose(8, 300))]


def ranked(spark, docs, items, **options):
    return {tuple(r) for r in rank_documents(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), **options).collect()}


@pytest.mark.parametrize("bits", [8, 1])
def test_small_tables_equal_plain_scores_however_full_the_signatures(spark, monkeypatch, bits):
    monkeypatch.setattr(lexical_search, "BITS_PER_WORD", bits)
    monkeypatch.setattr(lexical_search, "MIN_WIDTH", 64)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 8)
    docs = odd_documents() + [(100 + i, prose(1, 40 + i % 5)) for i in range(40)]
    assert ranked(spark, docs, ITEMS) == ranking(docs, ITEMS, 10)
    assert ranked(spark, docs, ITEMS, most=3) == ranking(docs, ITEMS, 3)


def test_queries_in_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 1000)
    docs = odd_documents()
    assert ranked(spark, docs, ITEMS) == ranking(docs, ITEMS, 10)
    assert ranked(spark, [], ITEMS) == ranked(spark, docs, []) == ranked(spark, [(1, None)], ITEMS) == set()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranked_documents(spark, tables):
    folder = data_dir(tables)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    assert {tuple(r) for r in queries.ranked_documents(spark, folder).collect()} == ranking(read("documents", "doc_id"), read("benchmark", "item_id"), 10)
