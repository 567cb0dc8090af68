"""Byte-pair encoding of text columns, and decoding.

Encoding works through tables of distinct words.  Spark splits every text into the
words of the tokenizer's own pattern and counts them.  Each of the most frequent
ones is encoded once for the whole collection, and their table, of bounded size, goes
to every task; the few others are encoded once per block of texts that holds them.
Ids are joined back by position.  Decoding joins every id with its piece of text.
Nothing stays in a worker from one block to the next but the tokenizer itself.

Ids equal those of the tokenizers library for any text, special tokens written
in a text included.  Only byte-level tokenizers without a normalizer are taken.
NULL texts are encoded as empty ones, NULL ids decode to an empty text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.language_model import vocabulary
from tarmac.llm.texts import read_text_table
from tarmac.session import work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split pattern of byte-level tokenizers; S stands for Unicode white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+"
                .replace("S", r"\p{IsWhite_Space}"))
#: Stands behind every word of a split text.  A text that holds it, or a special token, is encoded as a whole instead.
MARK = "\uFFFF"
#: Bytes of text that are worked on at a time.
BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class WordTable:
    """Words and the ids of each."""

    words: pa.Array
    ids: pa.Array


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition, to be sent along with the tasks that need it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load(definition: str):
    """The tokenizer of this worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def pieces(definition: str) -> pa.Array:
    """The bytes of every id.

    Byte-level vocabularies write a byte as the character of the same number if
    that is visible, and the others, in order, as the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = load(definition)
    written = tokenizer.get_vocab(with_added_tokens=True)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    out = [b""] * (max(written.values()) + 1)
    for word, i in written.items():
        out[i] = word.encode() if word in special else bytes(byte_of[c] for c in word)
    return pa.array(out, pa.large_binary())


def marked_words(text: Column, definition: str) -> Column:
    """The text with ``MARK`` behind every word of the tokenizer's pattern, or, if it must stay whole, in front only."""
    text = F.coalesce(text, F.lit(""))
    whole = text.contains(MARK)
    for token in load(definition).get_added_tokens_decoder().values():
        whole |= text.contains(token.content)
    return F.when(whole, F.concat(F.lit(MARK), text)).otherwise(F.regexp_replace(text, WORD_PATTERN, f"$0{MARK}"))


def word_blocks(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(words, offsets of the texts in them) for portions of a column of marked texts; a text kept whole is one word."""
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        block = texts.slice(first, last - first)
        whole = pc.starts_with(block, MARK)
        split = pc.split_pattern(pc.if_else(whole, "", block), MARK)
        # Behind its last mark a text has one more part, which is empty: the place of a whole text.
        last_part, is_whole = split.offsets.to_numpy()[1:] - 1, whole.to_numpy(zero_copy_only=False)
        kept, replaced = np.ones(last_part[-1] + 1, bool), np.zeros(last_part[-1] + 1, bool)
        kept[last_part[~is_whole]] = False
        replaced[last_part[is_whole]] = True
        words = pc.replace_with_mask(split.flatten(), pa.array(replaced), pc.utf8_slice_codeunits(block.filter(whole), 1))
        yield words.filter(pa.array(kept)), np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], last_part + 1])]
        first = last


def encode_words(distinct: pa.Array, definition: str) -> pa.Array:
    """The ids of each word, as lists."""
    parts = []
    for first in range(0, len(distinct), 10_000):
        found = load(definition).encode_batch_fast(distinct.slice(first, 10_000).to_pylist(), add_special_tokens=False)
        parts.append(pa.array([e.ids for e in found], pa.list_(pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def word_table(texts: DataFrame, definition: str) -> WordTable:
    """The most frequent words of a one-column table of texts, each encoded once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in word_blocks(batch.column(0)):
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    path = work_path(texts.sparkSession, "tokenizer_words")
    split = texts.select(marked_words(F.col(texts.columns[0]), definition).alias("words"))
    split.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    frequent = vocabulary(texts.sparkSession.read.parquet(path), 0).words
    return WordTable(frequent, encode_words(frequent, definition))


def tokenize(docs: DataFrame, definition: str, table: WordTable | None = None) -> DataFrame:
    """``docs``, whose last column is the text, with its ids, the text decoded from them, and whether that is ``exact``, in its place.

    Words in ``table`` are not encoded again.  Texts are worked on, and handed back, in small portions.
    """
    table = table or WordTable(pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32())))
    names = [*docs.columns[:-1], "ids", "decoded", "exact"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for words, offsets in word_blocks(batch.column(len(names) - 3)):
                at = pc.index_in(words, value_set=table.words)
                others = words.filter(at.is_null()).dictionary_encode()
                places = at.fill_null(0).to_numpy().astype(np.int64)
                places[at.is_null().to_numpy(zero_copy_only=False)] = len(table.words) + others.indices.to_numpy()
                encoded = pa.concat_arrays([table.ids, encode_words(others.dictionary, definition)])
                ends = np.concatenate([[0], np.cumsum(encoded.value_lengths().to_numpy()[places])])
                ids = pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), encoded.take(pa.array(places)).flatten())
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.cast(pa.string())), "")
                decoded = decode_lists(ids, definition)
                kept = [column.slice(first, len(ids)) for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, ids, decoded, pc.equal(text, decoded)], names)
                first += len(ids)

    rows = docs.withColumn(docs.columns[-1], marked_words(F.col(docs.columns[-1]), definition))
    types = [f"`{n}` {t}" for n, t in docs.dtypes[:-1]]
    return rows.mapInArrow(encode, ", ".join([*types, "ids array<int>, decoded string, exact boolean"]))


def decode_lists(lists: pa.Array, definition: str) -> pa.Array:
    """The text that each list of ids stands for."""
    joined = pieces(definition).take(lists.flatten())
    _, ends, data = joined.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
    bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    data = memoryview(data) if data is not None else b""
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())


def decode(ids: Column, definition: str) -> Column:
    """The text that a column of ids stands for."""
    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return decode_lists(lists, definition)

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    definition, docs = read_tokenizer(tokenizer), read_text_table(spark, tables_dir)
    return tokenize(docs.select("doc_id", "text"), definition, word_table(docs.select("text"), definition)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
