"""Plain single-machine versions of the text operators, and rows to try them on."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, words: int) -> str:
    """Invented text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinorstu") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_documents() -> list[tuple[int, str | None]]:
    """Near and exact copies, shared passages, repeats inside a text, and texts without content."""
    base, passage = prose(1, 150), prose(2, 90)
    edited = base.split(" ")
    edited[70] = "changed"
    further = edited[:20] + ["again"] + edited[21:]
    return [
        (1, base), (2, base.upper()), (3, " ".join(edited)), (4, " ".join(further)), (5, base + "\n" + prose(3, 40)),
        (6, prose(4, 60) + " " + passage), (7, passage + " " + prose(5, 500)), (8, prose(6, 30) + passage + prose(7, 30) + passage),
        (9, None), (10, ""), (11, " \n\t "), (12, "three short words"), (13, "Three short  words"), (14, "É é ÀB"), (15, "é é àb"),
        (16, "word " * 400), (17, prose(8, 12_000)), (18, base), (19, "four\x00words\x00with nul"), (20, None),
    ]


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with more columns, whose names an operator might use for its own."""
    return spark.createDataFrame(
        [(i, t, "a", i, 5) for i, t in rows], "doc_id long, text string, digest string, row long, count int"
    ).repartition(3)


def similar_components(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """By id: the size of the 5-gram set and the least id that links lead to."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def without_repeats(rows: list[tuple[int, str | None]], length: int) -> dict[int, bytes]:
    """By id: the bytes outside every run of ``length`` bytes that starts more than once."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen: dict[bytes, int] = {}
    for _, text in texts:
        for k in range(len(text) - length + 1):
            key = hashlib.md5(text[k : k + length]).digest()
            seen[key] = seen.get(key, 0) + 1
    kept = {}
    for i, text in texts:
        gone = set()
        for k in range(len(text) - length + 1):
            if seen[hashlib.md5(text[k : k + length]).digest()] > 1:
                gone.update(range(k, k + length))
        kept[i] = bytes(b for k, b in enumerate(text) if k not in gone)
    return kept


def archived(pages: list[tuple[int, str | None]], least_shared: int) -> dict[int, tuple]:
    """By id: payload size, digest, record type and the id of the page stored with the same payload."""
    payloads = {i: (html or "").encode() for i, html in pages}
    largest = {data: max(i for i in payloads if payloads[i] == data) for data in set(payloads.values())}
    out = {}
    for i, data in payloads.items():
        first = largest[data] if len(data) >= least_shared else i
        out[i] = (len(data), hashlib.sha1(data).hexdigest(), "response" if first == i else "revisit", None if first == i else first)
    return out


def collocations(rows: list[tuple[str | None, str | None]], least: int, longest: int, most: int) -> list[tuple]:
    """``lang, rank, phrase, a, l, r, n, score`` of ``language, text`` rows."""
    counts: dict[str, Counter] = {}
    for language, text in rows:
        found = counts.setdefault("und" if language is None else language, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for language, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in often.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(language, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return out


def ranking(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], most: int) -> set[tuple]:
    """``item, rank, document, score`` of each item's best documents."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [(i, Counter(split(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holders = Counter(t for _, c in found for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in found:
            m = 25 + (75 * c.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in split(text) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most])}
    return out
