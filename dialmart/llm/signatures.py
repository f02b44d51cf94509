"""Set similarity join signatures: similar sets always share one, and unrelated sets rarely do.

A set's tokens are hash-partitioned into groups, and each group is hashed into a signature. Two
similar sets differ in few tokens, so with more groups than differing tokens, some groups must be
identical (Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins",
2015). A group contains several tokens, so it stays selective even when every token is frequent.

The number of groups is ``2 ** level``. A pair is matched at the level of its smaller set, so a set
also gets signatures at every level down to that of its smallest possible match. At level 0 each
token has its own signature.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from math import ceil, floor

import numpy as np

from dialmart.llm.words import mix64

# The low bits of a signature store its level, and the next higher bit is always set.
LEVEL_MASK = 0x3F
# Below this set size or similarity threshold, too many groups would be empty.
MIN_GROUPED_TOKENS = 64
MIN_GROUPED_THRESHOLD = Fraction(3, 4)
GROUPS_PER_DIFFERENCE = Fraction(3, 2)


def generate_signatures(
    tokens: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(level, slack, signatures)`` for each level of a sorted set of token hashes.

    A similar set matched at that level is missing at most ``slack`` signatures, and never all.
    """
    for level, slack in _levels(len(tokens), threshold):
        group_hashes = tokens
        if level:
            group_hashes = np.arange(2**level, dtype=np.uint64)
            np.add.at(group_hashes, (tokens >> 64 - level).view(np.int64), tokens)
        yield level, slack, (mix64(group_hashes) << 7 | LEVEL_MASK + 1 | level).view(
            np.int64
        )


@lru_cache(maxsize=2**16)
def _levels(size: int, threshold: Fraction) -> list[tuple[int, int]]:
    if not size:
        return []
    min_match_size = ceil(threshold * size)
    levels = []
    if min_match_size < MIN_GROUPED_TOKENS or threshold < MIN_GROUPED_THRESHOLD:
        levels.append((0, size - min_match_size))
    if size >= MIN_GROUPED_TOKENS and threshold >= MIN_GROUPED_THRESHOLD:
        min_level = _level_for_size(max(min_match_size, MIN_GROUPED_TOKENS), threshold)
        for level in range(min_level, _level_for_size(size, threshold) + 1):
            max_slack = floor(2**level / GROUPS_PER_DIFFERENCE) - 1
            levels.append(
                (level, min(_max_symmetric_difference(size, threshold), max_slack))
            )
    return levels


def _level_for_size(size: int, threshold: Fraction) -> int:
    return (
        ceil(GROUPS_PER_DIFFERENCE * (_max_symmetric_difference(size, threshold) + 1))
        - 1
    ).bit_length()


def _max_symmetric_difference(size: int, threshold: Fraction) -> int:
    """Return the maximum symmetric difference between a set of this size and a similar set."""
    return floor(size * (1 - threshold) / threshold)
