import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm import decontaminate, queries
from estatelens.llm.decontaminate import drop_contaminated, remove_spans, report_contamination
from estatelens.llm.main_text import extract_main_text
from estatelens.llm.packing import best_fit_decreasing, pack_documents
from estatelens.llm.pseudonyms import pseudonymise
from estatelens.llm.quality import score_quality, train, train_on_labels
from estatelens.llm.queries import sharded_documents
from estatelens.llm.sharding import place_cells, shard_documents
from estatelens.llm.url_filter import DEFAULT_RULES, Rule, judge_urls
from tests.conftest import data_dir
from tests.llm.brute_force import odd_documents, prose, table


def test_contaminated_words_and_items(spark):
    item, other = prose(30, 25), "only five words are here"
    items = spark.createDataFrame([("7", item), ("12", item), ("3", other), ("4", None), ("5", "")], "item_id string, text string")
    tail = " ".join(item.split(" ")[-12:])
    docs = table(spark, [
        (1, f"Before. {item.upper()}! After."), (2, tail), (3, "x ONLY five-words are, here y"), (4, " ".join(item.split(" ")[:9])), (5, None), (6, ""),
    ])
    got = {r.doc_id: (r.n_words, len(r.hit_words), r["items"], r.contaminated) for r in report_contamination(docs, items).collect()}
    assert got == {
        1: (27, 25, ["12", "7"], True), 2: (12, 12, ["12", "7"], True), 3: (7, 5, ["3"], True), 4: (9, 0, [], False), 5: (0, 0, [], False), 6: (0, 0, [], False),
    }
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {4, 5, 6}
    cut = {r.doc_id: r.text for r in remove_spans(docs, items).collect()}
    assert re.sub(r"\s+", " ", cut[1]) == "Before. ! After." and cut[3] == "x  - ,  y" and cut[5] is None
    assert report_contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_large_benchmarks_do_not_shuffle_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_BYTES", 10_000)  # 18 windows of 10 words take less
    item = prose(30, 25)
    # A script without spaces makes one long word of a passage, so few windows may still be large.
    items = spark.createDataFrame([("7", item), ("3", "only five words are here"), ("5", "長" * 5_000)], "item_id string, text string")
    docs = table(spark, [(1, f"{prose(31, 50)} {item}"), (2, "x only five words are here"), (3, prose(32, 50)), (4, None)])
    hits = decontaminate.find_hits(docs.select(F.col("doc_id").alias("id"), "text"), items)
    assert {r.id: (len(r.hit_words), r["items"]) for r in hits.collect()} == {1: (25, ["7"]), 2: (5, ["3"])}
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    joined = re.search(r"Join Inner[^\n]*\n[^\n]*Project \[([^\n]*)", plan)[1]
    assert "own#" in joined and not re.search(r"(^|, )words#\d+(,|\])", joined)


def test_pseudonyms_keep_formats_and_links(spark):
    # Made up for the test: no such cards, people or addresses.
    card, wrong = "4539578763621486", "4539578763621487"
    rows = [
        (1, f"Pay {card}, or {wrong}."), (2, f"again {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}!"), (3, "call +1 (555) 555-0123 or +1 (555) 555-0124"),
        (4, "host 10.1.2.255, not 10.1.2.256"), (5, "on 2024-02-29, 1999-12-31 and 2023-02-30"), (6, "mail jo.doe@mail.example.com"), (7, None), (8, "nothing"),
    ]
    out = {r.doc_id: r for r in pseudonymise(table(spark, rows), "secret").collect()}
    moved = re.findall(r"\d{16}", out[1].text)
    luhn = lambda n: sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(n)) % 10 == 0
    assert moved[0] != card and luhn(moved[0]) and moved[1] == wrong and out[1].n_replaced == 1
    assert re.sub(r"\D", "", out[2].text) == moved[0] and out[2].text.count(" ") == 4
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[3].text)
    assert len(set(phones)) == 2 and not {"+1 (555) 555-0123", "+1 (555) 555-0124"} & set(phones)
    assert "10.1.2.255" not in out[4].text and out[4].text.endswith("not 10.1.2.256")
    leap, day = re.findall(r"\d{4}-\d{2}-\d{2}", out[5].text)[:2]
    assert leap.endswith("-02-29") and leap != "2024-02-29" and day != "1999-12-31" and "2023-02-30" in out[5].text
    assert np.datetime64(leap) and np.datetime64(day) and "jo.doe" not in out[6].text
    assert out[7].text is None and out[7].n_replaced == 0 and out[8].text == "nothing"


def test_pseudonyms_of_other_notations(spark):
    # Made up for the test: no such cards, people or appointments.
    values = [
        "+1 (826) 555-4081", "826-555-4081", "(826) 555-4081", "826.555.4081", "1-826-555-4081", "+18265554081", "+44 20 7946 0958", "+33 1 23 45 67 89",
        "378282246310005", "3782 822463 10005", "30569309025904", "4222222222222", "31/12/1999", "12/31/1999", "31.12.1999", "1999/12/31", "1999-12-31", "1/2/1999",
    ]
    kept = ["378282246310006", "31/02/1999", "version 1.2.3", "1610000000000", "45/13/1999"]
    out = [r.text for r in pseudonymise(table(spark, [(i, f"On {v}, then") for i, v in enumerate(values + kept)]), "secret").orderBy("doc_id").collect()]
    moved = [t.removeprefix("On ").removesuffix(", then") for t in out]
    assert moved[len(values) :] == kept and not set(moved) & set(values)
    layout = lambda v: re.sub(r"\d", "0", v)
    assert [layout(v) for v in moved[:17]] == [layout(v) for v in values[:17]]
    digits = [re.sub(r"\D", "", v) for v in moved]
    assert len({d[-10:] for d in digits[:6]}) == 1 and digits[8] == digits[9] and moved[6].startswith("+44 ") and digits[8].startswith("37")
    luhn = lambda n: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(n))) % 10 == 0
    assert all(luhn(d) for d in digits[8:12])
    year, month, day = moved[16].split("-")
    assert moved[12:16] == [f"{day}/{month}/{year}", f"{month}/{day}/{year}", f"{day}.{month}.{year}", f"{year}/{month}/{day}"]


def test_feistel_pseudonyms_are_a_bijection(spark):
    days = spark.sql("SELECT id AS doc_id, cast(date_add(date'2000-01-01', cast(id AS int)) AS string) AS text FROM range(4000)")
    moved = pseudonymise(days, "secret")
    assert moved.select("text").distinct().count() == 4000 and moved.where(F.try_to_date("text").isNull()).count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = spark.range(3000).withColumn("size", F.when(F.col("id") == 5, 40_000).otherwise(F.col("id") % 300 + 1))
    rows = shard_documents(docs.withColumn("slot", F.lit("x")), F.col("id"), F.col("size"), 8).collect()
    loads, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == 3000 and max(loads) - min(loads) <= 600 and all(sorted(s) == list(range(len(s))) for s in slots)


def test_equal_texts_share_a_shard(spark, tmp_path):
    texts = [None if i % 40 == 0 else f"text {i % 40}" for i in range(400)]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharded_documents(spark, str(tmp_path)).collect()
    shards, slots = {}, {}
    for r in rows:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 400 and all(len(s) == 1 for s in shards.values())
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_more_shards_move_limited_bytes():
    sizes = {c: 100 + c % 7 for c in range(5000)}
    before, after = place_cells(sizes, 8), place_cells(sizes, 9)
    assert sum(sizes[c] for c in sizes if before[c] != after[c]) < 0.5 * sum(sizes.values())


def test_best_fit_leaves_little_room():
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    sequence, offset = best_fit_decreasing(lengths, 100)
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 100 + 1
    for s in range(sequence.max() + 1):
        at = np.argsort(offset[sequence == s])
        ends = np.cumsum(lengths[sequence == s][at])
        assert ends[-1] <= 100 and (offset[sequence == s][at] == np.append(0, ends[:-1])).all()


def test_packed_tokens_rebuild_every_document(spark):
    rows = [*odd_documents(), (30, "It's <|endoftext|> DON'T. 'Tis a,b.c.. ΣΑΣ. H̱ é. x\xa0y\td")]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {}
    for r in pack_documents(table(spark, rows)).collect():
        assert r.offset + r.length <= 2048
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, piece in sorted(pieces[i]) for x in piece] == ids


def test_token_pieces_are_staged_in_little_room(spark):
    packed = pack_documents(table(spark, [(i, prose(i, 300)) for i in range(40)]))
    staged = packed.inputFiles()
    ids = packed.agg(F.sum(F.length("ids"))).first()[0]
    assert staged and all(".zstd." in f for f in staged)
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in staged) < ids


def test_quality_on_held_out_labels(spark):
    scored = queries.scored_documents(spark, data_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    rows = scored.join(labels, "doc_id").select("quality", "predicted").collect()
    assert len(rows) > 500 and sum(r.quality == r.predicted for r in rows) >= 0.97 * len(rows)


def test_quality_of_odd_texts(spark):
    model = train(["good text here", "bad !!! ###", "fine words again", "### !!! ***"] * 10, [1, 0, 1, 0] * 10)
    scored = {r.doc_id: r.score for r in score_quality(table(spark, odd_documents()), model).collect()}
    assert len(scored) == 20 and all(0 <= s <= 1 for s in scored.values()) and scored[9] == scored[10]
    docs = table(spark, odd_documents()).select(F.col("doc_id").alias("id"), "text")
    unlabelled = train_on_labels(docs, spark.createDataFrame([], "id long, label int"), F.lit(True))
    assert unlabelled.score("any text") == 0.5


@pytest.mark.parametrize("page, text", [
    ("<body><nav>menu</nav><article><h1>A &amp; B</h1><p>one <b>t</b>wo<p>three\n four</article><footer>end</footer>", "A & B one two three four"),
    ("<article><p>text</p><div class='comments'>me too</div><form>mail</form><p>more</p><script>x='</p>'</script></article>", "text more"),
    ("<article><p>cut off <a href='x'>link</a> here <div class=\"x", "cut off link here"),
    ("<aside>x</aside>", ""), ("", ""), (None, ""), ("plain words", "plain words"),
])
def test_main_text_of_single_pages(spark, page, text):
    pages = spark.createDataFrame([(1, "http://a.example/x", page, "y")], "page_id long, url string, html string, text string")
    assert [r.text for r in extract_main_text(pages).collect()] == [text]


def test_main_text_by_template(spark):
    """Without an article element, the template of the host's pages shows where the text is."""
    page = "<body><div class='top'>Our site</div><div class='c1'><div class='c2'><p>{}</p><p>{}</p></div></div><div class='z'>All rights</div></body>"
    rows = [(i, f"http://b.example/{i}", page.format(prose(i, 40), prose(i + 50, 30))) for i in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{prose(i, 40)} {prose(i + 50, 30)}" for i in range(6)}


@pytest.mark.parametrize("page", [
    "<body><div class='story'><h1>{0}</h1><p>{1}</p></div><article><p>{2}</p></article><article><p>{3}</p></article></body>",
    "<body><div class='page right-sidebar'><nav>{2}</nav><div><h1>{0}</h1><p>{1}</p></div><div class='comments'>{2} {3}</div></div></body>",
    "<body><h1>{0}</h1><div class='text'><p>{1}</p><p>Read by our readers</p></div><div class='more'>{3}</div></body>",
    "<main><article><h1>{0}</h1><p>{1}</p><section><article>{2}</article></section></article><article>{3}</article></main>",
])
def test_template_decides_beside_other_articles_and_in_wrappers(spark, page):
    parts = lambda i: (prose(i, 5), prose(i + 50, 60), prose(i + 100, 12), prose(i + 150, 12))
    rows = [(i, f"http://c.example/{i}", page.format(*parts(i))) for i in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: " ".join(parts(i)[:2]) for i in range(6)}


def test_recurring_headings_stay_in_articles(spark):
    page = "<body><nav>menu</nav><div class='post'><h1>{}</h1><h2>Ingredients</h2><ul><li>Salt</li></ul><h2>Method</h2><p>{}</p></div><footer>end</footer></body>"
    rows = [(i, f"http://d.example/{i}", page.format(prose(i, 4), prose(i + 50, 60))) for i in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{prose(i, 4)} Ingredients Salt Method {prose(i + 50, 60)}" for i in range(6)}


def test_copies_of_a_page_keep_their_article(spark):
    post = "<body><nav>menu</nav><div class='post'><h1>{}</h1><p>{}</p></div></body>"
    other = "<body><nav>menu</nav><section><h1>{}</h1><p>{}</p></section></body>"
    parts = lambda i: (prose(i, 4), prose(i + 50, 60))
    rows = [(i, f"http://e.example/{i}", post.format(*parts(0))) for i in range(8)] + [(i, f"http://e.example/{i}", other.format(*parts(i))) for i in (8, 9)]
    rows += rows[:3]  # delivered twice
    got = [(r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(got) == sorted((i, " ".join(parts(i if i > 7 else 0))) for i, _, _ in rows)


def test_url_verdicts(spark):
    urls = {
        "https://A.Example.NET/en/x?q": ("example.net/en/", "allow"), "http://example.net/fr/": ("net/", "block"), "http://example.net": (None, "allow"),
        "http://notexample.com/de/": (None, "allow"), "http://m.example.com/de/a#b": ("example.com/de/", "block"), "http://x.org/fr/1": ("org/fr/", "allow"),
        "http://best-casino.example.com/": ("casino", "block"), "no scheme": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0)).count() == 0
    assert judge_urls(pages.unionAll(pages)).count() == 2 * len(urls)


def test_url_rules_whose_words_lie_in_the_path(spark):
    rules = (
        *DEFAULT_RULES, Rule("casino-path", "block", "/casino/", ("casino",)), Rule("any-case", "block", "(?i)/bonus-offer", ("Bonus-Offer",)),
        Rule("long-number", "block", "/[0-9]{9}$", ()),
    )
    urls = {
        "http://a.example/casino/": "casino-path", "http://a.example/x/casino/y?z": "casino-path", "http://a.example/Bonus-OFFER": "any-case",
        "http://a.example/123456789": "long-number", "http://a.example/casinos/": None, "http://poker.example/x": "poker",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: r.rule for r in judge_urls(pages, rules=rules).collect()} == dict(enumerate(urls.values()))
