"""Tokenize texts with a Hugging Face `tokenizers` file and split the token IDs into pieces.

A byte-level BPE tokenizer encodes words independently, and most words in a corpus repeat. Each
distinct word in a batch is therefore encoded once, and each text's IDs are gathered from the results.
The output is identical to encoding each text directly, which is the fallback for other tokenizers.
"""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillmart.llm.texts import NEWLINE, TextBlock, text_blocks

# Binary encoding of the token IDs in the `ids` column of a piece or sequence.
ID_TYPE = np.dtype("<u4")
PIECE_FIELDS = "piece int, start long, length long, ids binary"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BLOCKS_PER_DICTIONARY = 256
_WORDS_PER_CALL = 256
_PIECES_PER_BATCH = 1024


def _word_starts(block: TextBlock) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of context, plus the text boundaries."""
    data = block.data
    is_non_space = block.is_visible()
    ends_non_space = is_non_space & (data < 0x80)
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = ends_non_space[:-1] & ~is_non_space[1:] | is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:] |= ends_non_space[:-2] & (data[1:-1] == NEWLINE) & is_letter[2:]
    is_boundary[block.bounds[:-1]] = True
    is_boundary[block.bounds[1:] - 1] = True
    return np.flatnonzero(is_boundary)


def _words(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """Split a block at `_word_starts` and return the words and the index of each text's first word.

    The last word of each text is its terminating newline.
    """
    starts = _word_starts(block)
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(block.data)).astype(np.int32)),
        pa.py_buffer(block.data),
    ]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers), np.searchsorted(
        starts, block.bounds
    )


def _supports_word_encoding(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no added tokens that `_word_starts` would split."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    added_tokens = tokenizer_config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not (
            tokenizer_config["normalizer"]
            or tokenizer_config["model"].get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or not token["content"].isascii()
            for token in added_tokens
        )
        and all(
            len(_word_starts(block)) == 2 * len(block)
            for block in text_blocks(contents)
        )
    )


def _encode_distinct(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of `words` and each word's offset into them, including the final end offset."""
    word_batches = (
        words[i : i + _WORDS_PER_CALL].to_pylist()
        for i in range(0, len(words), _WORDS_PER_CALL)
    )
    encodings = (
        tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        for batch in word_batches
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for [encoding] in encodings), ID_TYPE
    )
    word_offsets = np.cumulative_sum(
        pc.binary_length(words).to_numpy(), include_initial=True
    )
    return ids, np.searchsorted(
        np.cumulative_sum(token_byte_lengths[ids], include_initial=True), word_offsets
    )


def _encode_by_word(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, texts: pa.Array
) -> Iterator[np.ndarray]:
    for blocks in batched(map(_words, text_blocks(texts)), _BLOCKS_PER_DICTIONARY):
        dictionary_chunks = (
            pa.chunked_array([words for words, _ in blocks]).dictionary_encode().chunks
        )
        ids, id_offsets = _encode_distinct(
            tokenizer, token_byte_lengths, dictionary_chunks[0].dictionary
        )
        for words, (_, text_bounds) in zip(dictionary_chunks, blocks, strict=True):
            codes = words.indices.to_numpy()
            token_counts = id_offsets[codes + 1] - id_offsets[codes]
            output_offsets = np.cumulative_sum(token_counts, include_initial=True)
            block_ids = ids[
                np.repeat(id_offsets[codes] - output_offsets[:-1], token_counts)
                + np.arange(output_offsets[-1])
            ]
            yield from (
                block_ids[start : end - 1]
                for start, end in pairwise(output_offsets[text_bounds].tolist())
            )


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        encodings = tokenizer.encode_batch_fast(
            texts[block.rows].fill_null("").to_pylist(), add_special_tokens=False
        )
        yield from (np.array(encoding.ids, ID_TYPE) for encoding in encodings)


def _split_into_pieces(
    documents: Iterator[np.ndarray], capacity: int, end_id: int
) -> Iterator[tuple]:
    """Yield (row index, piece index, start, length, IDs) for each piece. A document's partial piece, if any, comes first."""
    for row_index, ids in enumerate(documents):
        ids = np.append(ids, ID_TYPE.type(end_id))
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            yield row_index, piece_index, start, end - start, ids[start:end].tobytes()


class PieceCutter:
    """Tokenize Arrow batches of `doc_id` and `text` into batches of `doc_id` and `PIECE_FIELDS`.

    Each document is encoded as its token IDs followed by `end_id`. Documents longer than `capacity` are
    split, and only the first piece may be shorter than `capacity`. `piece` is zero-based, `start` and
    `length` are measured in tokens, and `ids` holds the token IDs serialized as `ID_TYPE`.

    `tokenizer_file` is read on the driver and defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | None,
        capacity: int,
        end_id: int,
    ):
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer_json = path.read_text(encoding="utf-8")
        token_byte_lengths = None
        if _supports_word_encoding(json.loads(tokenizer_json)):
            vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
            token_byte_lengths = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int32)
        self._tokenizer = spark.sparkContext.broadcast(
            (tokenizer_json, token_byte_lengths)
        )
        self._capacity, self._end_id = capacity, end_id

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer_json, token_byte_lengths = self._tokenizer.value
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            if token_byte_lengths is None:
                encoded = _encode_by_text(tokenizer, batch["text"])
            else:
                encoded = _encode_by_word(tokenizer, token_byte_lengths, batch["text"])
            for pieces in batched(
                _split_into_pieces(encoded, self._capacity, self._end_id),
                _PIECES_PER_BATCH,
            ):
                row_indices, piece_indices, *rest = zip(*pieces)
                columns = [
                    batch["doc_id"].take(pa.array(row_indices)),
                    pa.array(piece_indices, pa.int32()),
                    *map(pa.array, rest),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
            pa.default_memory_pool().release_unused()
