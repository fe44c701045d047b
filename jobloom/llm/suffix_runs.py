"""Serialization of sorted suffix runs for the shuffle, and their k-way merge with a loser tree.

Front coding stores only the part of each suffix after its longest common prefix (LCP) with the
previous one. The merge (Ng and Kakehi, 2008; Bingmann, Eberle and Sanders, 2017) reuses those LCP
lengths, so it never compares bytes that are already known to be equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (suffix bytes, preceding bytes, document ID, position)
Suffix = tuple[bytes, bytes, int, int]
# Sentinel for an exhausted run. Its LCP of -1 loses to every run that still has suffixes.
_ENDED = (-1, None)
_FIELDS = 5
_LEVEL, _DICTIONARY_BYTES = 6, 512 << 10


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the length of the common prefix, assuming the first `known` bytes are equal."""
    end = min(len(left), len(right))
    if known == end or left[known] != right[known]:
        return known
    difference = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def train_compression_dictionary(samples: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary on corpus samples, or return empty bytes if there are too few."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


class RunCodec:
    """Front-codes and compresses runs.

    The more buckets a task writes to, the shorter its runs. Short runs compress poorly on their
    own, so all runs can share one dictionary from `train_compression_dictionary`.
    """

    def __init__(self, dictionary: bytes = b""):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._compressor = zstandard.ZstdCompressor(
            _LEVEL, zstd_dict, write_dict_id=False
        )
        self._decompressor = zstandard.ZstdDecompressor(zstd_dict)

    def encode(self, suffixes: Sequence[Suffix]) -> bytes:
        """Encode sorted suffixes as a compressed run."""
        headers, chunks, prev_text = [], [], b""
        for text, left_context, doc_id, position in suffixes:
            lcp = common_prefix(prev_text, text)
            headers.append((lcp, len(left_context), len(text) - lcp, doc_id, position))
            chunks += (left_context, text[lcp:])
            prev_text = text
        # Transpose the headers into byte planes so that their leading zeros compress well.
        byte_planes = np.array(headers, "<i8").reshape(-1, _FIELDS).view(np.uint8).T
        payload = b"".join(
            [len(headers).to_bytes(4, "little"), byte_planes.tobytes(), *chunks]
        )
        return self._compressor.compress(payload)

    def decode(self, run: bytes) -> Iterator[tuple[int, Suffix]]:
        """Yield (LCP length with the previous suffix, suffix) for each suffix in a run."""
        payload = self._decompressor.decompress(run)
        count = int.from_bytes(payload[:4], "little")
        header_size = 8 * _FIELDS
        byte_planes = np.frombuffer(payload, np.uint8, header_size * count, 4).reshape(
            header_size, count
        )
        offset, text = 4 + byte_planes.size, b""
        for lcp, context_len, tail_len, doc_id, position in (
            byte_planes.T.copy().view("<i8").tolist()
        ):
            context_start = offset
            tail_start = offset + context_len
            offset = offset + context_len + tail_len
            text = text[:lcp] + payload[tail_start:offset]
            yield lcp, (text, payload[context_start:tail_start], doc_id, position)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge decoded runs into a single sorted stream of (LCP length, suffix) pairs.

    Each node stores the loser of its comparison and that loser's LCP with the winner. A suffix
    moving up the tree carries its LCP with the last emitted suffix, as does each loser on its path.
    The longer LCP wins without comparing bytes; on a tie, comparison starts after the shared prefix.
    """
    num_runs = len(runs)
    heads: list[Suffix | None] = [None] * num_runs
    losers: list[int | None] = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, heads[run] = next(runs[run], _ENDED)
        node = (run + num_runs) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                text = heads[run][0]
                other_text = heads[other_run][0]
                loser_lcps[node] = mismatch_idx = common_prefix(text, other_text, lcp)
                if (
                    other_text[mismatch_idx : mismatch_idx + 1]
                    < text[mismatch_idx : mismatch_idx + 1]
                ):
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = 0, -1
    for leaf in range(num_runs):
        winner, lcp = advance(leaf)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
