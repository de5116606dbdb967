"""Byte-level BPE encoding and decoding, using a segment tree over the merge ranks of adjacent token pairs.

Each text is first pre-tokenized into pieces such as words and runs of digits. The leaves of a piece's tree hold the
merge rank and position of each adjacent pair, and internal nodes hold the minimum of their children, so the root is the
leftmost lowest-ranked pair. A merge updates three leaves, each in logarithmic time, so encoding a piece of n bytes
takes O(n log n). The trees of all distinct pieces in a batch are vectorized and updated together as one array.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cuadre.llm.arrays import (
    sizes_to_offsets,
    chunk_by_size,
    expand_ranges,
    build_list_array,
    unpack_list_array,
)
from cuadre.llm.corpus import Columns, annotate
from cuadre.llm.words import unpack_string_array

# The pre-tokenization regex used by byte-level tokenizers.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int64).max
_NONCHARACTER = "\uffff"
_LEAVES_PER_BATCH = 1 << 16
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. ``pairs`` are sorted and packed as ``left << 32 | right``."""

    byte_tokens: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    token_of_rank: np.ndarray
    spellings: pa.Array
    special_tokens: dict[str, int]
    novel_characters: str

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` for anything other than plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}

        to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (max((vocab | special).values()) + 1)
        for token, token_id in (vocab | special).items():
            token_bytes[token_id] = (
                token.encode()
                if token in special
                else token.translate(to_bytes).encode("latin-1")
            )
        pairs = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in merges), _NO_MERGE]
        )
        return cls(
            byte_tokens=np.array([vocab[char] for char in alphabet]),
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs),
            token_of_rank=np.array([vocab[left + right] for left, right in merges]),
            spellings=pa.array(token_bytes, pa.binary()),
            special_tokens=special,
            novel_characters=_newer_unicode_characters(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        mask = pc.match_substring_regex(texts, f"[{self.novel_characters}]").to_pylist()
        splits = (
            self._cut_novel(text) if novel else self._cut(text)
            for text, novel in zip(texts.to_pylist(), mask)
        )
        offsets, pieces = unpack_list_array(
            pa.array(splits, pa.list_(pa.string()), size=len(texts))
        )
        pieces = pieces.dictionary_encode()
        piece_offsets, tokens = unpack_list_array(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return build_list_array(piece_offsets[offsets], tokens)

    def decode(self, tokens: pa.ListArray) -> list[str]:
        offsets, ids = unpack_list_array(tokens)
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        token_bytes = self.spellings.take(pc.if_else(in_vocab, ids, None)).fill_null(
            b""
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(
                build_list_array(offsets, token_bytes), b""
            ).to_pylist()
        ]

    def _cut(self, text: str) -> list[str]:
        special = sorted(
            (token for token in self.special_tokens if token in text),
            key=len,
            reverse=True,
        )
        if not special:
            return regex.findall(PRETOKENIZE_PATTERN, text)
        parts = regex.split(f"({'|'.join(map(regex.escape, special))})", text)
        return [
            piece
            for part in parts
            for piece in ([part] if part in special else self._cut(part))
        ]

    def _cut_novel(self, text: str) -> list[str]:
        pieces = self._cut(
            text.translate(
                dict.fromkeys(map(ord, self.novel_characters), _NONCHARACTER)
            )
        )
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = unpack_string_array(pieces)
        tokens = self.byte_tokens[data]
        sizes = np.diff(offsets)
        is_special = pc.is_in(pieces, pa.array(list(self.special_tokens), pa.string()))
        for piece_idx in pc.indices_nonzero(is_special).to_pylist():
            tokens[offsets[piece_idx] : offsets[piece_idx + 1]] = -1
            tokens[offsets[piece_idx]], sizes[piece_idx] = (
                self.special_tokens[pieces[piece_idx].as_py()],
                1,
            )

        depths = np.ceil(np.log2(sizes + 2)).astype(int)
        for depth in np.unique(depths):
            piece_indices = np.flatnonzero(depths == depth)
            for chunk in chunk_by_size(
                np.full(len(piece_indices), 1 << depth), _LEAVES_PER_BATCH
            ):
                starts = offsets[piece_indices[chunk]]
                rows, positions = expand_ranges(starts, sizes[piece_indices[chunk]])
                columns = positions - starts[rows] + 1
                padded_tokens = np.full((len(starts), 1 << depth), -1)
                padded_tokens[rows, columns] = tokens[positions]
                self._merge(padded_tokens)
                tokens[positions] = padded_tokens[rows, columns]
        return build_list_array(
            sizes_to_offsets(tokens >= 0)[offsets], tokens[tokens >= 0].astype(np.int32)
        )

    def _merge(self, padded_tokens: np.ndarray) -> None:
        """Apply BPE merges to each row in place. -1 pads both ends of a row and marks positions vacated by a merge."""
        tokens = padded_tokens.reshape(-1)
        positions = np.arange(padded_tokens.size)
        prev_pos, next_pos = positions - 1, positions + 1
        trees = _MinSegmentTrees(
            self._leaves(tokens, np.roll(tokens, -1), positions).reshape(
                padded_tokens.shape
            )
        )
        while len(best_pairs := trees.roots[trees.roots != _NO_MERGE]):
            left = best_pairs & 0xFFFFFFFF
            right = next_pos[left]
            tokens[left], tokens[right] = self.token_of_rank[best_pairs >> 32], -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left, right])
            trees.update(
                changed,
                self._leaves(tokens[changed], tokens[next_pos[changed]], changed),
            )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs,
            self.pair_ranks[indices] << 32 | positions,
            _NO_MERGE,
        )


class _MinSegmentTrees:
    """One min segment tree per row of ``leaves``, stored level by level. The row length must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        self._levels = [leaves.reshape(-1)]
        while len(level := self._levels[-1]) > len(leaves):
            self._levels.append(np.minimum(level[::2], level[1::2]))
        self.roots = self._levels.pop()

    def update(self, positions: np.ndarray, values: np.ndarray) -> None:
        for level in self._levels:
            level[positions] = values
            values = np.minimum(values, level[positions ^ 1])
            positions = positions >> 1
        self.roots[positions] = values


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in a vocabulary file: itself if visible, otherwise a code point above U+00FF."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and chr(byte) != " " else next(substitutes)
        for byte in range(256)
    ]


def _newer_unicode_characters() -> str:
    """Return the letters and digits that ``regex`` has from a newer Unicode version than Arrow and ``tokenizers``.

    They must be pre-tokenized as unassigned code points, or the token ids would differ from those at serving time.
    """
    alnum = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return (
        "".join(alnum.filter(pc.invert(pc.utf8_is_printable(alnum))).to_pylist())
        + _NONCHARACTER
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefix space or word markers is supported"
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``docs`` into a ``token_ids`` column, replacing any existing column of that name.

    Special tokens that appear in the text are encoded as such, but none are added. Null and empty texts produce no
    tokens, long texts are never truncated, and duplicate rows are preserved.
    """
    return annotate(
        docs,
        lambda texts: {"token_ids": tokenizer.encode(texts)},
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null lists and null or unknown ids decode to an empty string, and invalid UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in batches:
            for chunk in chunk_by_size(
                tokens.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
            ):
                yield pa.array(tokenizer.decode(tokens[chunk]), pa.string())

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and then decode ``docs``, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        tokens = tokenizer.encode(texts)
        return {"token_ids": tokens, "decoded": tokenizer.decode(tokens)}

    return annotate(docs, encode_and_decode, "token_ids array<int>, decoded string")
