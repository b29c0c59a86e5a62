"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

The transducer is a cascade of three components:

- the normaliser, a deterministic character-to-character transducer;
- the lexicon, the Kleene closure of a trie of pieces, with byte-fallback arcs for
  out-of-vocabulary characters;
- the grammar, an acceptor of piece sequences whose state is the previous piece.

In a unigram model, a piece's weight is its negative log probability and the grammar accepts every
sequence. BPE scores are merge ranks, so summing them is meaningless. However, a BPE encoding is the
unique sequence in which every adjacent pair, encoded in isolation, yields that same pair. The BPE
grammar therefore gives those pairs weight 0 and all others infinite weight, so the shortest path
matches the result of BPE merging exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from typing import Any

from sentencepiece import SentencePieceNormalizer
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Unigram log-probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_GRAMMAR_ARCS = 1 << 20
_NEG_INF = -math.inf

Model = Mapping[str, Any]


def parse_model(content: bytes) -> Model:
    """Parse a serialised model into a dict, replacing the space marker in pieces with a space."""
    proto = model_format.ModelProto.FromString(content)
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    piece_type = model_format.ModelProto.SentencePiece
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces
        or proto.denormalizer_spec.precompiled_charsmap
        or any(piece.type == piece_type.UNUSED for piece in proto.pieces)
    ):
        raise ValueError(
            "only unigram and BPE models with the usual treatment of spaces compile"
        )

    def get_ids(*types: int) -> dict[str, int]:
        pieces = enumerate(proto.pieces)
        return {
            p.piece.replace(SPACE_MARKER, " "): i for i, p in pieces if p.type in types
        }

    rules = normaliser.precompiled_charsmap and SentencePieceNormalizer(
        model_proto=content
    )
    return {
        "size": len(proto.pieces),
        "merges": trainer.model_type == trainer.BPE,
        "ids": get_ids(piece_type.NORMAL, piece_type.USER_DEFINED),
        "scores": {
            piece: proto.pieces[i].score
            for piece, i in get_ids(piece_type.NORMAL).items()
        },
        "user_symbols": sorted(get_ids(piece_type.USER_DEFINED), key=len, reverse=True),
        "byte_ids": {
            int(name[1:-1], 16): i for name, i in get_ids(piece_type.BYTE).items()
        },
        "unknown_id": min(get_ids(piece_type.UNKNOWN).values()),
        "unknown_text": trainer.unk_surface,
        "rules": dict(rules.decompile()) if rules else {},
        "leading_space": normaliser.add_dummy_prefix,
        "squeeze_spaces": normaliser.remove_extra_whitespaces,
    }


class Normaliser:
    """Deterministic transducer that maps a text to its normalised form."""

    def __init__(self, model: Model) -> None:
        self._prefix = " " if model["leading_space"] else ""
        self._squeeze = model["squeeze_spaces"]
        self._rules = model["rules"] and model["rules"] | {
            s: s for s in model["user_symbols"]
        }
        self._longest = max(map(len, self._rules), default=0)
        single_char = _char_class_pattern(
            {source for source in self._rules if len(source) == 1}
        )
        second_char = _char_class_pattern(
            {source[1] for source in self._rules if len(source) > 1}
        )
        self._rule_start = re.compile(f"{single_char}|.(?={second_char})", re.DOTALL)

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if self._rules:
            text = self._rewrite(text)
        if self._squeeze:
            text = re.sub(" {2,}", " ", text.lstrip(" "))
        text = self._prefix + text.replace(SPACE_MARKER, " ")
        return text.rstrip(" ") if self._squeeze else text

    def _rewrite(self, text: str) -> str:
        """Apply the longest matching rule at each position, from left to right."""
        parts, pos = [], 0
        while match := self._rule_start.search(text, pos):
            source = text[match.start() : match.start() + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            parts += text[pos : match.start()], self._rules.get(source, source)
            pos = match.start() + len(source)
        return "".join(parts) + text[pos:]


def _char_class_pattern(characters: set[str]) -> str:
    return f"[{re.escape(''.join(sorted(characters)))}]" if characters else "(?!)"


class MergeGrammar:
    """Acceptor of valid adjacent pieces in a BPE encoding. Arcs are computed lazily and cached."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._arcs: dict[str, dict[str, float]] = {}
        self._made = 0

    def arcs_from(self, prev: str) -> dict[str, float]:
        """Return the cached arc weights for pieces that follow `prev`."""
        return self._arcs.get(prev) or self._arcs.setdefault(prev, {})

    def add_arc(self, prev: str, piece: str) -> float:
        if self._made == _MAX_GRAMMAR_ARCS:
            self._arcs, self._made = {}, 0
        self._made += 1
        weight = self.arcs_from(prev)[piece] = (
            0.0 if self._stay_apart(prev, piece) else math.inf
        )
        return weight

    def _stay_apart(self, prev: str, piece: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        left = self._history(prev)
        right = self._history(piece)
        if right[-1][0] != piece:
            return False
        i = j = 0
        while prev:
            (_, left_edge, left_score), (right_edge, _, right_score) = left[i], right[j]
            boundary_score = self._scores.get(left_edge + right_edge, _NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NEG_INF:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of `piece`."""
        if piece not in self._histories:
            symbols, steps = list(piece) or [""], []
            while True:
                scores = [
                    self._scores.get(a + b, _NEG_INF)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=_NEG_INF)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == _NEG_INF:
                    break
                i = scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece] = steps
        return self._histories[piece]


class UnigramGrammar:
    """Single-state acceptor that weights each piece by its negated score."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._weights = {piece: -score for piece, score in scores.items()}
        self._unknown = max(self._weights.values(), default=0.0) + _UNKNOWN_PENALTY

    def arcs_from(self, prev: str) -> dict[str, float]:
        return self._weights

    def add_arc(self, prev: str, piece: str) -> float:
        return self._unknown


class Segmenter:
    """Segments normalised text by composing it with the lexicon and the grammar."""

    def __init__(self, model: Model) -> None:
        self._ids = model["ids"]
        self._byte_ids = model["byte_ids"]
        self._unknown_id = model["unknown_id"]
        self._grammar = (MergeGrammar if model["merges"] else UnigramGrammar)(
            model["scores"]
        )
        symbol_pattern = "|".join(map(re.escape, model["user_symbols"]))
        self._user_symbols = (
            re.compile(f"({symbol_pattern})") if symbol_pattern else None
        )

        # Each node maps characters to child nodes, and "" to the piece that ends there, if any.
        self._trie: dict[str, Any] = {}
        for piece in model["scores"]:
            node = self._trie.setdefault(piece[0], {"": piece[0]})
            for character in piece[1:]:
                node = node.setdefault(character, {})
            node[""] = piece

    def encode(self, text: str) -> list[int]:
        """Return the token IDs on the shortest path. User-defined symbols are kept intact."""
        ids = []
        parts = self._user_symbols.split(text) if self._user_symbols else [text]
        for i, part in enumerate(parts):
            for piece in [part] if i % 2 else self.shortest_path(part):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                elif self._byte_ids:
                    ids.extend(map(self._byte_ids.__getitem__, piece.encode()))
                else:
                    ids.append(self._unknown_id)
        return ids

    def shortest_path(self, text: str) -> list[str]:
        """Return the pieces and fallback characters on the minimum-weight (Viterbi) path.

        The composition is acyclic and built lazily, so one left-to-right pass relaxes all its arcs.
        Each position needs only one grammar state: a unigram grammar has a single state, and a BPE
        grammar has exactly one finite-weight path for any prefix.
        """
        trie = self._trie
        grammar = self._grammar
        length = len(text)
        costs = [0.0] + [math.inf] * length
        best_pieces = [""] * (length + 1)
        for start, character in enumerate(text):
            prefix_cost = costs[start]
            prev = best_pieces[start]
            weights = grammar.arcs_from(prev)
            node = trie.get(character) or {"": character}
            end = start + 1
            while True:
                if piece := node.get(""):
                    weight = weights.get(piece)
                    if weight is None:
                        weight = grammar.add_arc(prev, piece)
                    if prefix_cost + weight < costs[end]:
                        costs[end], best_pieces[end] = prefix_cost + weight, piece
                if end == length or not (node := node.get(text[end])):
                    break
                end += 1

        path = []
        while length:
            path.append(best_pieces[length])
            length -= len(path[-1])
        return path[::-1]
