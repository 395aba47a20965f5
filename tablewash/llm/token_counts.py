"""Exact byte-level BPE token counts with a shortcut for words that are one token.

Every vocabulary string is encoded alone once, before the job; those that come
back as a single token are whole tokens.  A text is split as the tokenizer
splits it, its pieces that are whole tokens count one each by lookup, and only
the rest are merged by the tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Counts of merged pieces that a task remembers before it starts afresh.
REMEMBERED = 300_000


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that the tokenizer splits off as one piece and encodes as one token."""
    tokenizer = _tokenizer(definition)
    texts = [t for t in (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())) if t]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return sorted({t for t, e in zip(texts, encoded) if len(e) == 1 and e.offsets == [(0, len(t))]})


class TokenCounter:
    """Counts tokens of texts; equal to the length of the tokenizer's own encoding."""

    def __init__(self, definition: str, whole: list[str]):
        import regex

        self._tokenizer = _tokenizer(definition)
        self._split = regex.compile(SPLIT)
        self._special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self._whole = dict.fromkeys(whole, 1)
        self._counts = _Merged(self._whole, self._merge)
        self._agreed, self._other = set(), set()

    def _merge(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _splits_alike(self, text: str) -> bool:
        """Whether both splitters class every character of the text alike.

        The two follow different versions of Unicode, so each new character is
        tried once beside a letter, a digit, a sign and itself.
        """
        letters = set(text)
        for c in letters - self._agreed - self._other:
            sample = f"a{c}1{c}-{c} {c}{c}a"
            pieces = [span for _, span in self._tokenizer.pre_tokenizer.pre_tokenize_str(sample)]
            same = pieces == [m.span() for m in self._split.finditer(sample)]
            (self._agreed if same else self._other).add(c)
        return letters.isdisjoint(self._other)

    def count(self, text: str) -> int:
        if any(s in text for s in self._special) or not self._splits_alike(text):
            return self._merge(text)
        if len(self._counts) > len(self._whole) + REMEMBERED:
            self._counts = _Merged(self._whole, self._merge)
        return sum(map(self._counts.__getitem__, self._split.findall(text)))


class _Merged(dict):
    def __init__(self, known, merge):
        super().__init__(known)
        self._merge = merge

    def __missing__(self, piece):
        n = self[piece] = self._merge(piece)
        return n


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row.

    ``tokenizer_path`` names a byte-level BPE definition readable where the job
    is started; tasks get its content.  Special strings inside a text count as
    the tokenizer's default has them.  A null text counts as empty: 0 tokens.
    Very long texts are counted whole.  Repeated rows are counted each.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = documents.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            n = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                            .alias("n_bytes"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)
