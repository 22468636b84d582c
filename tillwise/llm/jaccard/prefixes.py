"""Token-combination signatures over extended prefixes, based on the k-wise prefix filter (Wang et al., 2016).

At most `n - overlap` of a set's n shingles can be missing from a similar set. The standard prefix filter therefore
indexes the `n - overlap + 1` rarest shingles individually, so all sets with the same frequent shingle in their prefix
become candidates. Here, frequent shingles are hashed into cells, and a signature is any k shingles from one cell. A
set that shares none of a cell's signatures contains at most k - 1 of its shingles, so each shingle from the k-th on
guarantees one more mismatch. The prefix is extended until it guarantees as many mismatches as the standard prefix, so
similar sets always share a signature.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

from tillwise.llm.jaccard.frequencies import COMMON_LEVEL, KEY_BITS

# Index shingles singly below a document frequency of 2 ** FREQUENT_LEVEL, then in pairs, and common ones in triples.
FREQUENT_LEVEL = 5
COMBINATION_SIZES = [1] * FREQUENT_LEVEL + [2] * (COMMON_LEVEL - FREQUENT_LEVEL) + [3]
SLACK_PER_CELL = sum(k - 1 for k in set(COMBINATION_SIZES))


def min_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _cell_counts(size: int, percent: int) -> set[int]:
    """Return the cell counts to use, one for each size band that the smaller set of a pair can fall in.

    Each is the largest count for which every set in that band or above can still guarantee enough mismatches.
    """
    counts, band = set(), 1
    while band <= size:
        next_band = band + max(1, band // 2)
        if next_band > min_overlap(size, percent):
            counts.add((min_overlap(band, percent) - 1) // SLACK_PER_CELL)
        band = next_band
    return counts


def _prefix_signatures(
    ranks: Sequence[int], mismatches_needed: int, n_cells: int
) -> Iterator[int]:
    ranks_by_cell = defaultdict(list)
    for rank in ranks:
        if mismatches_needed <= 0:
            return
        level, key = divmod(rank, 1 << KEY_BITS)
        k = COMBINATION_SIZES[level] if n_cells else 1
        if k == 1:
            mismatches_needed -= 1
            yield rank
        else:
            cell_ranks = ranks_by_cell[k, key * n_cells >> KEY_BITS]
            mismatches_needed -= len(cell_ranks) >= k - 1
            yield from (
                hash((*others, rank)) for others in combinations(cell_ranks, k - 1)
            )
            cell_ranks.append(rank)


def signatures(ranks: Sequence[int], size: int, percent: int) -> list[int]:
    """Return the signatures of a set of `size` shingles, given the ascending ranks of those shared with other sets.

    Unshared shingles come first in the prefix and each guarantee a mismatch, but need no signature.
    """
    mismatches_needed = len(ranks) - min_overlap(size, percent) + 1
    return list(
        {
            sig
            for n_cells in _cell_counts(size, percent)
            for sig in _prefix_signatures(ranks, mismatches_needed, n_cells)
        }
    )
