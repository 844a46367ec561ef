"""Vectorised byte-level BPE that applies merges across a corpus instead of word by word.

Each task stores the distinct words of a large corpus block as a single linked list of bytes. An
inverted index maps each mergeable token pair to its positions. Merges are applied in rank order,
each at all of its positions at once, and only the adjacent pairs are reindexed. No shuffle is
required.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from gripelens.errors import InvalidModelError
from gripelens.llm import arrays, fragments
from gripelens.llm.documents import utf8

_NONE = -1
_SPLIT_BYTES = 2**18
_DECODED_IDS = 2**19


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank, and the merge rank of each pair that concatenates to a token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Derive the merges from ``ranks``, which must contain all 256 single-byte tokens."""
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise InvalidModelError(
                f"the vocabulary lacks the byte {byte_ids.index(None)}"
            )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array(
            [(_NONE, _NONE, _NONE), *sorted(merges)], np.int32
        ).T
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        return cls(
            tokens, np.array(byte_ids, np.int32), _pair_keys(left, right), merged.copy()
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it cannot be merged."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.pairs, keys).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[indices] == keys, self.pair_ranks[indices], _NONE)


def encode(
    text: Column | str, vocabulary: Vocabulary, block_bytes: int = fragments.BLOCK_BYTES
) -> Column:
    """Encode all of ``text`` as ``array<int>`` token ids. Null or empty text gives an empty array.

    Each ``WORD_PATTERN`` match is encoded independently, with no special tokens. When pairs of
    equal rank overlap, the leftmost is merged. The ids depend only on the text, not on other rows
    or on ``block_bytes``.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in fragments.split_into_blocks(texts, block_bytes):
                yield encode_block(texts[block], vocabulary)

    return token_ids(utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ``ids`` to bytes. Null gives empty bytes; out-of-vocabulary ids raise an error."""
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from decode_blocks(id_lists, tokens)

    return decoded(ids)


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a block of binary ``texts`` with a single merge pass over its distinct words."""

    def encode_fragments(distinct_fragments: pa.Array) -> pa.ListArray:
        words, offsets = _split_words(distinct_fragments)
        return fragments.encode_distinct(
            words, offsets, lambda w: replay_merges(w, vocabulary)
        )

    return fragments.encode_by_fragments(texts, encode_fragments)


def decode_blocks(id_lists: pa.ListArray, tokens: pa.Array) -> Iterator[pa.Array]:
    """Decode each list of ids by concatenating its ``tokens``, yielding results in blocks."""
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    for block in arrays.balanced_slices(sizes, _DECODED_IDS):
        ids, offsets = arrays.flatten_lists(id_lists[block])
        data, token_offsets = arrays.flatten_bytes(tokens.take(ids))
        yield arrays.binary_array(data, token_offsets[offsets])


def replay_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges in rank order and return each word's token ids. Words must be non-empty."""
    token_ids, separators = _build_initial_tokens(words, vocabulary)
    next_pos = np.arange(1, len(token_ids) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    index = _PairIndex(len(token_ids))

    def index_pairs(positions: np.ndarray) -> None:
        index.add(
            positions,
            vocabulary.ranks_of(token_ids[positions], token_ids[next_pos[positions]]),
        )

    for positions in np.array_split(
        np.flatnonzero(token_ids != _NONE), len(token_ids) // 2**19 + 1
    ):
        index_pairs(positions)
    for rank, positions in index.in_rank_order():
        if (index.rank_at[next_pos[positions]] == rank).any():
            positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
        before = prev_pos[positions]
        removed = next_pos[positions]
        after = next_pos[removed]
        token_ids[positions], token_ids[removed] = rank, _NONE
        next_pos[positions], prev_pos[after] = after, positions
        index.rank_at[removed] = _NONE
        index_pairs(np.concatenate([before[token_ids[before] != _NONE], positions]))
    remaining = np.flatnonzero(token_ids != _NONE)
    return arrays.list_array(
        token_ids[remaining], np.searchsorted(remaining, separators)
    )


class _PairIndex:
    """Inverted index from merge rank to the positions of mergeable pairs."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NONE, np.int32)
        self._places: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs starting at ``positions``, invalidating any earlier entries for them."""
        self.rank_at[positions] = ranks
        entries = np.sort(_pair_keys(ranks, positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        bounds = arrays.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._places:
                heapq.heappush(self._due, rank)
            self._places.setdefault(rank, []).append(positions[start:end])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its valid positions until the index is empty."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._places.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                yield rank, positions


def _build_initial_tokens(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial token ids with separators around each word, and the separator positions.

    Words in the vocabulary start as a single token; all others start as byte tokens.
    """
    data, offsets = arrays.flatten_bytes(words)
    token_ids = np.insert(vocabulary.byte_ids[data], offsets, _NONE)
    separators = offsets + np.arange(len(offsets))
    word_ids = pc.index_in(words, vocabulary.tokens).fill_null(_NONE).to_numpy()
    known_words = np.flatnonzero(word_ids != _NONE)
    token_ids[
        arrays.concat_ranges(separators[known_words] + 1, np.diff(offsets)[known_words])
    ] = _NONE
    token_ids[separators[known_words] + 1] = word_ids[known_words]
    return token_ids, separators


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping chain (e.g. ``aaaa``), starting from the left."""
    indices = np.arange(len(positions))
    is_chain_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[
        (indices - np.maximum.accumulate(indices * is_chain_start)) % 2 == 0
    ]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize ``texts`` into a flat array of words and per-text offsets."""
    # Use the letter classes shared by the tokenizer libraries; newer Unicode versions differ.
    split = pre_tokenizers.Split(
        Regex(fragments.WORD_PATTERN), "isolated"
    ).pre_tokenize_str

    def pre_tokenize(text: bytes) -> list[bytes]:
        decoded_text = text.decode(errors="surrogateescape")
        if decoded_text.removeprefix(" ").isalpha():
            return [text]
        # Invalid UTF-8 bytes are treated as question marks when splitting.
        words = split(decoded_text.encode(errors="replace").decode())
        bounds = accumulate((len(word.encode()) for word, _ in words), initial=0)
        return [text[start:end] for start, end in pairwise(bounds)]

    blocks = (
        texts[block].to_pylist()
        for block in fragments.split_into_blocks(texts, _SPLIT_BYTES)
    )
    words = pa.concat_arrays(
        [pa.array(map(pre_tokenize, block), pa.list_(pa.binary())) for block in blocks]
    )
    return words.flatten(), words.offsets.to_numpy()


def _pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low
