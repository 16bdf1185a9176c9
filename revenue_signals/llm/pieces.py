"""A public subword vocabulary: its pieces, their weights, and the bytes they stand for."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import sentencepiece

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class Vocabulary:
    """ids by piece (with real spaces for marks); each id's log weight and bytes; the ids of the 256 single bytes."""

    ids: dict[str, int]
    weights: np.ndarray
    values: list[bytes]
    byte_ids: list[int]

    def endings(self) -> dict[str, int]:
        """The id of every piece, and -1 for every other string that some piece ends with."""
        out = {piece[i:]: -1 for piece in self.ids for i in range(1, len(piece))}
        return out | self.ids

    def sizes(self) -> list[int]:
        """Each id's number of characters; 0 for ids without a piece."""
        out = [0] * len(self.values)
        for piece, i in self.ids.items():
            out[i] = len(piece)
        return out

    def cuts(self) -> np.ndarray:
        """For each pair of ASCII characters (first * 256 + second), whether no piece holds them side by side."""
        out = np.zeros((256, 256), bool)
        out[:128, :128] = True
        for piece in self.ids:
            for a, b in zip(piece, piece[1:]):
                if a < "\x80" and b < "\x80":
                    out[ord(a), ord(b)] = False
        return out.ravel()


def load(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    Weights are the model's scores as log probabilities. Scores that only
    rank the pieces (0, -1, -2, ... as merge-based models have) become log
    probabilities by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    pieces = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if np.all(scores[plain] == np.round(scores[plain])):
        scores = -np.log(np.maximum(-scores, 0) + 2.7)
        scores[[i for i in range(size) if model.is_byte(i)]] = -np.log(size)
    scores = scores - np.log(np.exp(scores[plain]).sum())
    values = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary({pieces[i].replace(MARK, " "): i for i in plain}, scores, values, [i for i in range(size) if model.is_byte(i)])
