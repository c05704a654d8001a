import numpy as np

import corpus_pipeline
from tests.llm.brute_force import prose


def test_pipeline_packs_one_clean_copy_of_every_good_document(spark, tmp_path):
    benchmark = prose(900, 30)
    good = {i: prose(i, 60) for i in range(40)}
    # Made up for the test: documents that the labels call poor.
    poor = {i: " ".join(f"$$${i * k}#!" for k in range(1, 40)) for i in range(100, 140)}
    others = {
        200: good[1].upper(), 201: good[2] + " one more word", 202: f"{prose(901, 40)} {benchmark}",
        203: good[3], 204: prose(902, 6_000),
    }
    docs = [(i, text, "en") for i, text in (good | poor | others).items()]
    docs += [(205, None, None), (206, "", "en"), (204, others[204], "en"), (None, prose(903, 50), "en")]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", benchmark), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, 0) for i in [*good, 205]] + [(i, 0, 0) for i in poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(pieces["doc_id"].dropna().astype(int))
    # Of equal texts the largest id stays, of similar ones the least.
    assert kept - {205, 206} == set(good) - {1, 3} | {200, 203, 204}
    assert pieces["doc_id"].isna().sum() == 1
    assert len(kept & {205, 206}) <= 1  # both are empty
    long = pieces[pieces["doc_id"] == 204].sort_values("start")
    assert long["length"].sum() == long["doc_tokens"].iloc[0] > 6_000
    assert (pieces["length"] * 4 == pieces["ids"].map(len)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence["length"])
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
