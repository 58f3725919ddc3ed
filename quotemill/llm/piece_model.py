"""A SentencePiece vocabulary with the lattice edge cost of each piece."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

# The character that SentencePiece uses to represent a space.
WHITESPACE_MARKER = "▁"

# A merge is packed into one integer: rank, position in the word, then bits for dependent merges.
MERGE_POSITION_SCALE = 1 << 28
MERGE_RANK_SCALE = 1 << 40


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary in which ``pieces`` maps each piece, with literal spaces, to its id and score.

    The ids of the 256 byte pieces start at ``first_byte_id``. If ``by_merges`` is set, the scores
    rank the merges of a BPE model; otherwise they are the log probabilities of a unigram model.
    """

    pieces: Mapping[str, tuple[int, float]]
    first_byte_id: int
    by_merges: bool
    leading_blank: bool = True

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file. It must be lossless: byte fallback enabled and no normalisation."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        first_byte_id = processor.piece_to_id("<0x00>")
        test_text = "A  ﬁ\n"
        if (
            not processor.is_byte(first_byte_id)
            or processor.decode(processor.encode(test_text)) != test_text
        ):
            raise ValueError(
                f"{path} changes texts, so that they could not be decoded exactly"
            )
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " "): (
                piece_id,
                processor.get_score(piece_id),
            )
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_token_checks)
        }
        return cls(
            pieces,
            first_byte_id,
            by_merges=all(score.is_integer() for _, score in pieces.values()),
            leading_blank=processor.encode("A", out_type=str)[0].startswith(
                WHITESPACE_MARKER
            ),
        )

    def table(self) -> pa.Table:
        """Return a table of ``piece``, ``id`` and ``cost`` (BPE merges or negated score)."""
        ids, scores = zip(*self.pieces.values())
        if self.by_merges:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(sorted(set(scores), reverse=True))
            }
            ranks = {
                piece: rank_by_score[score] for piece, score in zip(self.pieces, scores)
            }
            costs = pa.array(
                [_compute_merge_sequence(piece, ranks) for piece in ranks],
                pa.list_(pa.int64()),
            )
        else:
            costs = pa.array([-score for score in scores], pa.float64())
        ids = pa.array(ids, pa.int32())
        return pa.table({"piece": list(self.pieces), "id": ids, "cost": costs})

    def surfaces(self) -> pa.Array:
        """Return the decoded bytes for each id. Control ids decode to empty bytes."""
        bytes_by_id = {
            piece_id: piece.encode() for piece, (piece_id, _) in self.pieces.items()
        }
        bytes_by_id |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        return pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(max(bytes_by_id) + 1)]
        )

    def separable_pairs(self) -> np.ndarray:
        """Flag byte pairs that no piece or character spans, indexed by ``256 * first + second``."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            separable[first, second] = False
        return separable.ravel()


def _compute_merge_sequence(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece, in ascending order, or None if unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = [-1]
    prev_index = 0
    while len(boundaries) > 2:
        merged_pairs = [
            piece[start:end] for start, end in zip(boundaries, boundaries[2:])
        ]
        candidates = [
            (ranks[text], index)
            for index, text in enumerate(merged_pairs)
            if text in ranks
        ]
        if not candidates:
            return None
        rank, index = min(candidates)
        merge = rank * MERGE_RANK_SCALE + boundaries[index] * MERGE_POSITION_SCALE
        # A merge that depends on a lower-priority one sorts right after it; ties go leftmost first.
        dependent_merge = merges[-1] + 1 + 2 * rank + (index >= prev_index)
        merges.append(merge if merge > merges[-1] else dependent_merge)
        prev_index = index
        del boundaries[index + 1]
    return merges[1:]
