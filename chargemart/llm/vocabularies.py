"""File names and path resolution for the standard tokenizers."""

from __future__ import annotations

import os

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
