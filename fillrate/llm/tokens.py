"""Tokenize documents and split them into pieces that fit in a training sequence.

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fillrate.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    split_words,
    iter_text_slices,
    utf8_bytes,
)
from fillrate.llm.frames import valid_utf8_text

TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20

# Encoding objects are far larger than their ids, and the tokenizer is fastest when they fit in cache.
_WORDS_PER_CALL = 128

_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(256))
    if letter.isalpha() and letter not in "ªµº"
)
_PROBE_TEXT = "It's  Déjà-vu, 42 TIMES!\nZoë?"


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    by_word: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``max_tokens`` tokens.

    Rows contain ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    ``length`` and ``ids``. Text is encoded without special tokens and followed by ``eos_token_id``,
    so a null or empty text yields one token. Only documents longer than ``max_tokens`` are split,
    into full pieces and a remainder. Each input row is a separate document, even if its id is null
    or duplicated. Columns listed in ``keep`` are copied to every piece; the rest are dropped.

    ``by_word`` encodes each distinct word in a batch once, which is several times faster. It needs
    a byte-level tokenizer that lowercases, drops whitespace and splits on punctuation.
    """
    driver_tokenizer = Tokenizer.from_file(tokenizer_path)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    tokenizer_json = driver_tokenizer.to_str()
    encode = _encode_by_word if by_word else _encode_texts
    probe = [pa.array([_PROBE_TEXT])]
    if list(encode(driver_tokenizer, probe)) != list(
        _encode_texts(driver_tokenizer, probe)
    ):
        raise ValueError(f"{tokenizer_path} cannot be applied word by word.")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in filter(len, batches):
            row_slices, text_slices = zip(
                *iter_text_slices(batch["text"], _SLICE_BYTES)
            )
            for row_slice, encoded in zip(row_slices, encode(tokenizer, text_slices)):
                yield _pieces(
                    batch.drop_columns("text")[row_slice],
                    encoded,
                    eos_token_id,
                    max_tokens,
                )

    texts_df = docs_df.select(
        col("doc_id").cast("long"), *keep, valid_utf8_text().alias("text")
    )
    passthrough_schema = texts_df.drop("text").schema.toDDL()
    return texts_df.mapInArrow(
        tokenize_batches,
        f"{passthrough_schema}, piece int, start long, length long, ids binary",
    )


def _encode_texts(
    tokenizer: Tokenizer, slices: Sequence[pa.Array]
) -> Iterator[pa.Array]:
    """Yield one array per slice, containing the token ids of each text."""
    for texts in slices:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        yield pa.array(
            [np.array(encoding.ids, TOKEN_TYPE).tobytes() for encoding in encodings]
        )


def _encode_by_word(
    tokenizer: Tokenizer, slices: Sequence[pa.Array]
) -> Iterator[pa.Array]:
    """Yield the same ids as ``_encode_texts``, encoding each distinct word once across slices."""
    words_by_slice = [split_words(texts.cast(pa.string())) for texts in slices]
    merged_vocab = pa.concat_arrays(
        [words.vocabulary for words in words_by_slice]
    ).dictionary_encode()
    vocab_token_ids = _encode_words(tokenizer, merged_vocab.dictionary)
    for words, start in zip(
        words_by_slice,
        lengths_to_offsets(np.array([len(w.vocabulary) for w in words_by_slice])),
    ):
        slice_token_ids = vocab_token_ids.take(
            merged_vocab.indices.slice(start, len(words.vocabulary))
        )
        ids, offsets = utf8_bytes(slice_token_ids.take(words.codes))
        yield to_binary_array(ids, offsets[words.offsets])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word.

    Most words are Latin letters with optional trailing punctuation. As a fast path, their letters
    are lowercased and passed directly to the tokenizer's model. Everything else goes through the
    full tokenizer pipeline.
    """
    stem_tokenizer = Tokenizer(tokenizer.model)
    stem_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_simple_word = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
    stems = pc.utf8_lower(
        pc.if_else(is_simple_word, pc.ascii_rtrim(words, string.punctuation), "")
    )
    remainders = pc.if_else(is_simple_word, suffixes, words)
    return pc.binary_join_element_wise(
        _encode_deduplicated(stem_tokenizer, stems),
        _encode_deduplicated(tokenizer, remainders),
        b"",
    )


def _encode_deduplicated(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    """Return the token ids of each short string, encoding each distinct value only once."""
    distinct = strings.dictionary_encode()
    ids = [np.empty(0, TOKEN_TYPE)]
    lengths = [np.empty(0, np.int64)]
    for start in range(0, len(distinct.dictionary), _WORDS_PER_CALL):
        batch = distinct.dictionary.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        )
        encoding = tokenizer.encode(
            batch.tolist(), is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, TOKEN_TYPE))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    encoded = to_binary_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
    )
    return encoded.take(distinct.indices)


def _pieces(
    docs: pa.RecordBatch, encoded: pa.Array, eos_token_id: int, max_tokens: int
) -> pa.RecordBatch:
    token_bytes, offsets = utf8_bytes(encoded)
    offsets = offsets // TOKEN_TYPE.itemsize
    ids = np.insert(token_bytes.view(TOKEN_TYPE), offsets[1:], eos_token_id)
    offsets = offsets + np.arange(len(offsets))

    first_piece_indices = lengths_to_offsets(-(-np.diff(offsets) // max_tokens))
    doc_indices = parent_indices(first_piece_indices)
    piece_indices = np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * max_tokens, len(ids)
    )
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_indices) for name in docs.column_names},
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
        }
    )
