"""A public tokenizer's vocabulary, stored as a byte-level trie."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from pathlib import Path

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"

# Byte-level vocabularies mark word-initial tokens with a leading space.
WORD_START = b" "


class Vocabulary:
    """A vocabulary of byte-string tokens. All single bytes are included, so any text can be tokenized.

    Trie nodes are numbered in breadth-first order, with the root at 0. `edges` maps `256 * node + byte` to a
    child node, and `piece_at` holds the index of the token that ends at each node, or -1 if there is none.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self.edges = {
            256 * node_ids[prefix[:-1]] + prefix[-1]: node
            for prefix, node in node_ids.items()
            if prefix
        }
        self.piece_at = [piece_ids.get(prefix, -1) for prefix in node_ids]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a rank file whose lines start with a base64-encoded token. The file is only needed on the driver.

        Defaults to the multilingual vocabulary in the directory given by the `TOKENIZER_DIR` environment variable.
        """
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    f"give a vocabulary file, or set TOKENIZER_DIR to the folder of {MULTILINGUAL_VOCAB_FILE}"
                )
            path = Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCAB_FILE)
        lines = Path(path).read_bytes().splitlines()
        return cls(base64.b64decode(line.split()[0]) for line in lines if line.strip())
