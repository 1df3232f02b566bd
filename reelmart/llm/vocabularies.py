"""Token counters for public tokenizers, loaded from their vocabulary files.

No BOS or EOS token is added, and special-token strings are encoded as ordinary text.
"""

import base64
import heapq
import os
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple

import regex

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that splits a text into pieces before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken can take quadratic time or overflow the stack on pieces of about this length or more.
_LONG_RUN = 2000

TokenCounter = Callable[[str], int]


class Vocabulary(NamedTuple):
    """An in-memory `.tiktoken`, `.json` or `.model` file, so executors do not need it on disk."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a vocabulary file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary file, or set TOKENIZER_DIR")
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in _LOADERS:
            raise ValueError(f"a vocabulary file ends in one of {', '.join(_LOADERS)}")
        return cls(file.suffix, file.read_bytes())

    def counter(self) -> TokenCounter:
        return _LOADERS[self.suffix](self.content)


def count_bpe_tokens(piece: bytes, ranks: Mapping[bytes, int]) -> int:
    """Count the tokens in one piece after BPE merges, in O(n log n) time."""
    if piece in ranks:
        return 1
    size = len(piece)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    merge_heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and next_start[start] < size:
            end = next_start[next_start[start]]
            if piece[start:end] in ranks:
                heapq.heappush(merge_heap, (ranks[piece[start:end]], start, end))

    for start in range(size):
        push_candidate(start)
    num_tokens = size
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = next_start[start]
        if middle < size and next_start[middle] == end:
            next_start[start], prev_start[end], next_start[middle] = end, start, size
            num_tokens -= 1
            push_candidate(prev_start[start])
            push_candidate(start)
    return num_tokens


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    import tiktoken

    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    long_run = regex.compile(rf"\s{{{_LONG_RUN}}}|\S{{{_LONG_RUN}}}")

    def count_tokens(text: str) -> int:
        if any(long_run.match(text, start) for start in range(0, len(text), _LONG_RUN)):
            pieces = regex.finditer(SPLIT_PATTERN, text)
            return sum(count_bpe_tokens(piece[0].encode(), ranks) for piece in pieces)
        return len(encoding.encode_ordinary(text))

    return count_tokens


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Each loader imports its library lazily, so only the one in use has to be installed.
_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}
