"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full sequences. What remains is
placed by best-fit decreasing: longest piece first, each into the open sequence with the
least room that still takes it, which a segment tree over the remaining capacities finds.

Pieces are dealt to groups of bounded size by a hash, and every group is packed in a task
of its own; a group of thousands of pieces wastes next to nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.text import release_memory
from estatelens.session import cut_lineage

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_PIECES = 8_000
BATCH_TEXTS = 500
MAX_CACHED_WORDS = 200_000  # about 40 MB in each Python worker
CLOSING = frozenset(".,;:!?")
PIECES = "id long, copy long, start long, length long, doc_tokens long, ids binary"


class WordTokenizer:
    """Token ids of whole texts from a ``tokenizers`` file that never joins text across a space.

    Equal words give equal ids, so each distinct word is tokenised once and remembered.
    The file must lower-case and split letters from punctuation, so words of ASCII letters
    share their ids with their lower-case form, and a closing punctuation mark adds its own.
    """

    SEPARATOR = "<|endoftext|>"

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.separator_id = self.tokenizer.token_to_id(self.SEPARATOR)
        # Words of letters alone need no search for punctuation.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.normalizer = self.tokenizer.normalizer
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {mark: _ids(self.tokenizer, mark).tobytes() for mark in CLOSING}
        self.known: dict[str, bytes] = {"": b""}

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The ids of each word of letters: a word ends where an id closes a run."""
        ids = _ids(self.letters, " ".join(words))
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):  # some letters fall apart
            return self._encode_others(words)
        raw = ids.tobytes()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def _encode_others(self, words: list[str]) -> list[bytes]:
        """The ids of each word, all encoded in one call with a special token between them."""
        ids = _ids(self.tokenizer, self.SEPARATOR.join(words))
        ends = (4 * np.append(np.flatnonzero(ids == self.separator_id), len(ids))).tolist()
        raw = ids.tobytes()
        return [raw[start:end] for start, end in zip([0, *[end + 4 for end in ends]], ends)]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known = {"": b""}
        known = self.known
        new = words.difference(known)
        marked = [w for w in new if w[-1] in CLOSING and w[-2:-1].isalpha()]
        bare = new.difference(marked).union([w[:-1] for w in marked])
        # In lower case, a few letters need a mark that is none.
        others = [w for w in bare if not (w.isalpha() and w.lower().isalpha())]
        letters = bare.difference(others)
        lower = {w: w.lower() for w in letters if w.isascii()}
        wanted = [w for w in letters.difference(lower).union(lower.values()) if w not in known]
        if wanted:
            known.update(zip(wanted, self._encode_letters(wanted)))
        known.update([(w, known[form]) for w, form in lower.items()])
        others = [w for w in others if w not in known]
        plain = [w for w in others if self.SEPARATOR not in w]
        if plain:
            known.update(zip(plain, self._encode_others(plain)))
        known.update([(w, _ids(self.tokenizer, w).tobytes()) for w in others if self.SEPARATOR in w])
        known.update([(w, known[w[:-1]] + self.marks[w[-1]]) for w in marked])

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set(chain.from_iterable(split)))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which keeps its known words from task to task."""
    return WordTokenizer(path)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece; no length exceeds ``capacity``.

    Leaf ``c`` of the segment tree counts the open sequences with ``c`` tokens of room.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(room: int, n: int) -> None:
        at = leaves + room
        while at:
            tree[at] += n
            at >>= 1

    def tightest(length: int) -> int:
        """The least room of at least ``length`` that an open sequence has, or -1."""
        at = leaves + length
        if tree[at]:
            return length
        while at > 1:
            if at % 2 == 0 and tree[at + 1]:
                at += 1
                while at < leaves:
                    at = 2 * at if tree[2 * at] else 2 * at + 1
                return at - leaves
            at >>= 1
        return -1

    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if room < 0:
            number, room, opened = opened, capacity, opened + 1
        else:
            number = rooms[room].pop()
            add(room, -1)
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            rooms[room - length].append(number)
            add(room - length, 1)
    return sequence, offset


def tokenise_and_cut(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document (``id, text``): full sequences, then the rest.

    A document's tokens are those of its text, then ``END_OF_DOCUMENT``. ``copy`` tells
    rows with the same id apart.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in (b[at : at + BATCH_TEXTS] for b in batches for at in range(0, len(b), BATCH_TEXTS)):
            out = []
            for id_, copy, tokens in zip(batch["id"], batch["copy"], tokenizer.encode_all(batch["text"].tolist())):
                ids = np.append(tokens, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    out.append((id_, copy, start, len(piece), len(ids), piece.tobytes()))
            yield pd.DataFrame(out, columns=["id", "copy", "start", "length", "doc_tokens", "ids"]).astype({"id": "Int64"})
        release_memory()

    numbered = docs.select("id", F.monotonically_increasing_id().alias("copy"), F.coalesce("text", F.lit("")).alias("text"))
    return numbered.mapInPandas(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Returns ``id_col, start, length, doc_tokens, sequence_id, offset`` and ``ids``: the
    piece's tokens as little-endian unsigned 32-bit numbers, the layout of memory-mapped
    training files. A null text is packed as an empty one, which is its end token alone.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``
    names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Token ids take a third less room with zstd than with Spark's default.
    pieces = cut_lineage(tokenise_and_cut(texts, file, sequence_tokens), "pieces", compression="zstd")
    rest = pieces.where(F.col("length") < sequence_tokens)
    groups = max(1, -(-rest.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["copy"], ignore_index=True)
        sequence, group["offset"] = best_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        # Full pieces have even numbers, packed sequences odd ones.
        group["sequence_id"] = 2 * (sequence * groups + group["part"]) + 1
        return group.drop(columns="part")

    columns = f"{PIECES}, offset long, sequence_id long"
    packed = (
        rest.withColumn("part", F.pmod(F.xxhash64("copy"), F.lit(groups)))
        .groupBy("part").applyInPandas(pack, columns)
    )
    full = pieces.where(F.col("length") == sequence_tokens).withColumns({
        "offset": F.lit(0).cast("long"), "sequence_id": 2 * F.monotonically_increasing_id(),
    })
    return full.unionByName(packed).select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )
