"""Count the tokens of whole texts as a byte-level BPE tokenizer gives them.

Most pieces of running text are themselves vocabulary entries.  Before any text
is read, the tokenizer encodes every vocabulary string alone; those that come
back as the one token they stand for are counted by look-up from then on, and
the tokenizer merges only the other pieces, each distinct one once a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from firecell.llm.session import prepare
from firecell.llm.words import pieces

# How byte-level BPE splits text before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a text split at a time.
STRETCH = 1 << 20
# Merged pieces remembered by a task before it starts afresh.
REMEMBERED = 1 << 20


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    flags = [t for t in tokenizer.get_added_tokens_decoder().values() if t.lstrip or t.rstrip or t.single_word]
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel) or flags:
        raise ValueError("only byte-level tokenizers that leave texts and special tokens as they are can be counted")
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode alone as exactly their own token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    alone = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for i, s, e in zip(ids, strings, alone) if e.ids == [i]]


class TokenCounter:
    """Counts tokens of one text after another, remembering the pieces it merged."""

    def __init__(self, definition: str, whole: Iterable[str]):
        self.tokenizer = load_tokenizer(definition)
        self.whole = dict.fromkeys(whole, 1)
        self.merged: dict[str, int] = {}
        self.split = regex.compile(SPLIT)
        self.boundary = regex.compile(r"(?<=[!-~]) ")
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.alike: set[str] = set()
        self.unlike: set[str] = set()

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self._stretch(s) for part in parts for s in self._stretches(part))

    def _stretches(self, text: str) -> Iterator[str]:
        """Cut a long text before spaces that follow a word, where no piece spans the cut."""
        start = 0
        while len(text) - start > STRETCH and (cut := self.boundary.search(text, start + STRETCH)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def _stretch(self, text: str) -> int:
        characters = set(text)
        for c in characters - self.alike - self.unlike:
            (self.alike if self._splits_alike(c) else self.unlike).add(c)
        if characters & self.unlike:
            return self._encode(text)
        total = 0
        for piece in self.split.findall(text):
            n = self.whole.get(piece) or self.merged.get(piece)
            if n is None:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                n = self.merged[piece] = self._encode(piece)
            total += n
        return total

    def _splits_alike(self, c: str) -> bool:
        """Whether the tokenizer, which may know another Unicode version, puts
        ``c`` into the same class of characters as the pattern here."""
        probe = f"a{c}1{c}!{c} {c}{c}a"
        return [m.span() for m in self.split.finditer(probe)] == [s for _, s in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]

    def _encode(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Count bytes and tokens of each whole text.

    ``definition`` is the text of a tokenizer's JSON file; it travels to the
    executors, which need no file.  No begin or end token is added, and the
    string of a special token inside a text counts as that token.

    Reads ``doc_id`` and ``text`` only, whatever other columns there are.
    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, a row for each
    row of ``docs``, repeated rows and null ids included.  A null text is
    empty and has no tokens.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast((definition, whole_tokens(load_tokenizer(definition))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for piece in pieces(batches):
            counter = counter or TokenCounter(*shared.value)
            counts = [counter.count(t.as_py() or "") for t in piece.column("text")]
            yield pa.record_batch([piece.column("doc_id"), piece.column("n_bytes"), pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
