"""Find approximately matching passages in two texts, starting from their shared seeds.

Applies the seed-chain-align approach from sequence alignment at the word level. Chaining with gap
costs follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison" (2005).
Alignment uses the furthest-reaching diagonals of Ukkonen (1985).
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` (text) and ``source_start`` (source)."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Half-open word ranges in the text and source that align with ``edits`` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


@dataclass(frozen=True)
class PassageRule:
    """Thresholds and search parameters for detecting duplicate passages.

    A passage needs at least ``min_words`` words and ``edit_penalty`` matching words per edit (4
    means 80 percent identity). One of every ``window`` consecutive n-grams of length ``seed_words``
    is a seed, so an exact match of ``seed_words + window - 1`` words always contains one. Chains
    span gaps of about ``max_gap`` words. Alignment stops after ``max_edits`` edits that are not
    offset by matching words.
    """

    min_words: int = 50
    edit_penalty: int = 4
    seed_words: int = 6
    window: int = 12
    max_gap: int = 64
    max_edits: int = 8


class FenwickMax:
    """Fenwick tree for O(log n) prefix-maximum queries over values that only increase."""

    def __init__(self, size: int, min_value):
        self._least = min_value
        self._tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        """Update the entry at ``index`` to the maximum of its current value and ``value``."""
        index += 1
        while index < len(self._tree) and self._tree[index] < value:
            self._tree[index] = value
            index += index & -index

    def best_before(self, end: int):
        """Return the maximum of the first ``end`` entries."""
        prefix_max = self._least
        while end:
            prefix_max = max(prefix_max, self._tree[end])
            end &= end - 1
        return prefix_max


def find_passages(
    text: list[int],
    source: list[int],
    anchors: Iterable[tuple[int, int]],
    rule: PassageRule,
) -> list[Passage]:
    """Find passages around ``anchors``, the sorted (text, source) offsets of shared seeds."""
    covered, passages = bytearray(len(text)), []

    def add_passages(chain: list[Match]) -> None:
        segments = list(_split_into_passages(_align(text, source, chain, rule), rule))
        if len(segments) > 1:
            segments = _merge_passages(text, source, segments, rule)
        for passage in segments:
            if passage.end - passage.start >= rule.min_words:
                covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                passages.append(passage)

    matches = _find_exact_matches(text, source, anchors, rule.seed_words)
    for chain in build_chains(matches, rule):
        if not all(covered[match.start] for match in chain):
            add_passages(chain)

    # A match of at least min_words is a passage on its own, even if its chain only covered part.
    long_matches = [match for match in matches if match.length >= rule.min_words]
    for match, next_match in pairwise([*long_matches, Match(len(text), 0, 0)]):
        if (
            0
            in covered[match.start : min(match.start + match.length, next_match.start)]
        ):
            add_passages([match])
    return sorted(set(passages))


def passages_from(
    text: list[int],
    source: list[int],
    anchors: Iterable[tuple[int, int]],
    rule: PassageRule,
) -> list[Passage]:
    """Find passages by aligning each anchor independently, for anchors that may conflict.

    Skips anchors that fall inside an existing passage or an exact match that was already tried.
    """
    covered = bytearray(len(text))
    tried_end_by_diag = {}
    passages = set()
    for start, source_start in anchors:
        end, diag = start, source_start - start
        if (
            start >= len(text)
            or covered[start]
            or start < tried_end_by_diag.get(diag, 0)
        ):
            continue
        limit = min(len(text), len(source) - diag)
        while end < limit and text[end] == source[end + diag]:
            end += 1
        tried_end_by_diag[diag] = end
        if end == start:
            continue
        aligned = _align(text, source, [Match(start, source_start, end - start)], rule)
        for passage in _split_into_passages(aligned, rule):
            if passage.end - passage.start >= rule.min_words:
                covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                passages.add(passage)
    return sorted(passages)


def build_chains(matches: list[Match], rule: PassageRule) -> Iterator[list[Match]]:
    """Group matches, sorted by text offset, into collinear chains, highest score first.

    Each match scores its length in both texts plus a gap allowance, and each word skipped between
    matches costs one. The gap cost separates into one term per match, so finding the best
    predecessor is a prefix-maximum query.
    """
    last_seed_offsets = sorted(
        match.source_start + match.length - rule.seed_words for match in matches
    )
    tree = FenwickMax(len(matches), (0, -1))
    scores = []
    predecessors = []
    for idx, (start, source_start, length) in enumerate(matches):
        prefix_max, prev_idx = tree.best_before(
            bisect_left(last_seed_offsets, source_start)
        )
        gain = prefix_max - start - source_start
        scores.append(max(gain, 0) + 2 * (length + rule.max_gap))
        predecessors.append(prev_idx if gain > 0 else -1)
        rank = (
            bisect_right(last_seed_offsets, source_start + length - rule.seed_words) - 1
        )
        tree.raise_to(rank, (scores[-1] + start + source_start + 2 * length, idx))

    visited = {-1}
    for idx in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def _merge_passages(
    text: list[int], source: list[int], segments: list[Passage], rule: PassageRule
) -> list[Passage]:
    """Merge a chain's segments by realigning, since its gaps count even matching words as edits."""
    merged = passages_from(
        text, source, [(x.start, x.source_start) for x in segments], rule
    )
    return merged + [
        segment
        for segment in segments
        if not any(
            other.start <= segment.start and segment.end <= other.end
            for other in merged
        )
    ]


def _find_exact_matches(
    text: list[int],
    source: list[int],
    anchors: Iterable[tuple[int, int]],
    seed_words: int,
) -> list[Match]:
    """Verify anchors and merge consecutive ones that belong to the same exact match."""
    matches = []
    for start, source_start in anchors:
        end = start + seed_words
        diag = source_start - start
        if end > len(text) or text[start:end] != source[source_start : end + diag]:
            continue
        if matches and (prev := matches[-1]).source_start - prev.start == diag:
            prev_end = prev.start + prev.length
            if text[prev_end:start] == source[prev_end + diag : source_start]:
                start = matches.pop().start
        matches.append(Match(start, start + diag, end - start))
    return matches


def _align(
    text: list[int], source: list[int], chain: list[Match], rule: PassageRule
) -> list[Match]:
    """Trim overlaps from a chain and add the matches found by aligning its gaps and ends."""
    # Edits must be offset by matching words, which bounds how much text an alignment can span.
    max_span = 2 * len(source) + rule.max_edits
    aligned = []
    pos = max(0, chain[0].start - max_span)
    source_pos = 0
    for idx, match in enumerate(chain):
        overlap = max(0, pos - match.start, source_pos - match.source_start)
        start, source_start = match.start + overlap, match.source_start + overlap
        backward = _extend_alignment(
            text[pos:start][::-1], source[source_pos:source_start][::-1], rule
        )
        aligned += [
            Match(start - i - n, source_start - j - n, n)
            for i, j, n in reversed(backward)
        ]

        limits = (
            chain[idx + 1] if idx + 1 < len(chain) else (start + max_span, len(source))
        )
        end = max(limits[0], match.start + match.length)
        source_end = max(limits[1], match.source_start + match.length)
        forward = _extend_alignment(
            text[start:end], source[source_start:source_end], rule
        )
        aligned += [Match(start + i, source_start + j, n) for i, j, n in forward]
        last = aligned[-1]
        pos = last.start + last.length
        source_pos = last.source_start + last.length
    return aligned


def _extend_alignment(a: list[int], b: list[int], rule: PassageRule) -> list[Match]:
    """Return the matches in the highest-scoring alignment between prefixes of ``a`` and ``b``."""
    # Maps each diagonal to (furthest offset in ``a`` at this edit count, matched words, path).
    frontier = {0: (0, 0, ())}
    best_score = 0
    best_path = ()
    cost = 0
    len_a = len(a)
    len_b = len(b)
    max_drop = rule.max_edits * rule.edit_penalty
    while frontier and a and b:
        next_frontier = {}
        # This loop dominates alignment time, so it avoids function calls.
        for diag, (start, matched, path) in frontier.items():
            end = start
            limit = len_a if len_a + diag < len_b else len_b - diag
            while end < limit and a[end] == b[end + diag]:
                end += 1
            if end > start:
                matched = matched + end - start
                path = (path, start, diag, end)
            score_drop = best_score - matched + cost
            if score_drop <= 0:
                best_score = matched - cost
                best_path = path
                score_drop = 0
            if score_drop < max_drop and score_drop < limit - end:
                if diag not in next_frontier or end >= next_frontier[diag][0]:
                    next_frontier[diag] = end + 1, matched, path
                if diag - 1 not in next_frontier or end >= next_frontier[diag - 1][0]:
                    next_frontier[diag - 1] = end + 1, matched, path
                if diag + 1 not in next_frontier or end > next_frontier[diag + 1][0]:
                    next_frontier[diag + 1] = end, matched, path
        frontier = next_frontier
        cost = cost + rule.edit_penalty

    matches = []
    while best_path:
        best_path, start, diag, end = best_path
        matches.append(Match(start, start + diag, end - start))
    return matches[::-1]


def _split_into_passages(aligned: list[Match], rule: PassageRule) -> Iterator[Passage]:
    """Split an alignment into passages where matches on both sides offset every gap penalty."""
    first_idx = 0
    while first_idx < len(aligned):
        start, source_start, _ = aligned[first_idx]
        end = start
        source_end = source_start
        score = 0
        best_score = 0
        edits = 0
        for idx in range(first_idx, len(aligned)):
            match = aligned[idx]
            gap = max(match.start - end, match.source_start - source_end)
            score = score - gap * rule.edit_penalty
            edits = edits + gap
            if score < max(0, best_score - rule.max_edits * rule.edit_penalty):
                break
            score += match.length
            end = match.start + match.length
            source_end = match.source_start + match.length
            if score >= best_score:
                best_score, first_idx = score, idx + 1
                best_passage = Passage(start, end, source_start, source_end, edits)
        yield best_passage
