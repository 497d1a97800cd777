"""Merge front-coded sorted runs with an LCP-aware loser tree (Bingmann, Eberle and Sanders, 2017)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Tag = TypeVar("Tag")

# Sentinel LCP length that makes an exhausted run sort after every string.
_EXHAUSTED = -1


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes, Tag]]],
) -> Iterator[tuple[int, bytes, Tag]]:
    """Yield ``(lcp, string, tag)`` in ascending string order.

    ``lcp`` is the length of the longest common prefix (LCP) with the previous string. Each run contains
    ``(lcp, tail, tag)`` entries: a string is the first ``lcp`` bytes of its predecessor followed by ``tail``, and
    ``lcp`` must be maximal. Each tree node stores the loser of its comparison and the loser's LCP with the winner,
    so when a comparison is replayed, both candidates' LCPs with the last output are known. The candidate with the
    longer LCP wins without any byte comparisons; on a tie, comparison starts after the common prefix.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)
    sentinel = (_EXHAUSTED, b"", None)
    heads, tags = [b""] * n_runs, [None] * n_runs
    losers, loser_lcps = [None] * n_runs, [0] * n_runs

    def advance(run: int) -> tuple[int, int] | None:
        """Read a run's next string and sift it towards the root. During initialization, stop at the first empty node."""
        lcp, tail, tags[run] = next(iterators[run], sentinel)
        heads[run] = heads[run][:lcp] + tail
        node = (run + n_runs) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                head = heads[run]
                other_head = heads[other_run]
                offset = lcp
                try:
                    while head[offset] == other_head[offset]:
                        offset += 1
                    other_is_smaller = other_head[offset] < head[offset]
                except IndexError:
                    other_is_smaller = len(other_head) < len(head)
                loser_lcps[node] = offset
                if other_is_smaller:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = None, _EXHAUSTED
    for run in range(n_runs):
        winner, lcp = advance(run) or (winner, lcp)
    while lcp != _EXHAUSTED:
        yield lcp, heads[winner], tags[winner]
        winner, lcp = advance(winner)
