"""Load the vocabulary and merge rules of a byte-level BPE tokenizer from its JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

from quayside.llm.pretokenizer import Pretokenizer, character_classes

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"

# Rank of single-byte tokens, which exist before any merge is applied.
BASE_TOKEN_RANK = -1


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer.

    ``spellings`` holds each token's bytes by id, ``merges`` maps a pair of ids to its rank, and
    ``origins`` maps a token id to the (rank, left, right) of the merge that produces it.
    """

    spellings: list[bytes]
    merges: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    special: dict[bytes, int]
    pretokenizer: Pretokenizer

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` file, by default ``DEFAULT_VOCAB_FILE`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_byte_level(config)
        token_to_id = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(byte_decoder.get(char, 0) for char in token)
            for token, id_ in token_to_id.items()
        }
        id_to_bytes |= {id_: token for token, id_ in special_tokens.items()}

        raw_merges = config["model"]["merges"]
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        vocabulary = cls(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            {
                (token_to_id[left], token_to_id[right]): rank
                for rank, (left, right) in enumerate(merge_pairs)
            },
            {token_to_id[char]: (BASE_TOKEN_RANK, -1, -1) for char in byte_decoder},
            special_tokens,
            Pretokenizer(character_classes(), list(special_tokens)),
        )
        for rank, (left, right) in enumerate(merge_pairs):
            vocabulary._add_origin(
                token_to_id[left + right], rank, token_to_id[left], token_to_id[right]
            )
        return vocabulary

    def stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether encoding two tokens' concatenated bytes preserves their boundary.

        Only merges ranked below ``rank_limit`` apply. The tokens' merges are undone in reverse
        order, checking at each step that no merge across the boundary would have applied first.
        Ties between equal-rank merges go to the leftmost.
        """
        merges, origins = self.merges, self.origins
        while merges.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank != BASE_TOKEN_RANK:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _add_origin(self, token_id: int, rank: int, left: int, right: int) -> None:
        """Record the merge that produces a token, unless its inputs can never be adjacent."""
        if (
            left in self.origins
            and right in self.origins
            and self.stay_apart(left, right, rank)
        ):
            self.origins.setdefault(token_id, (rank, left, right))


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_byte_decoder() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
