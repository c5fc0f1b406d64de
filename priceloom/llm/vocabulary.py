"""Load public tokenizer vocabularies from rank files."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranked_pieces(path: str | Path) -> list[bytes]:
    """Return the tokens of a byte-level vocabulary in rank order. Each line holds a base64 token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens.keys() != set(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    if len({token for token in tokens.values() if len(token) == 1}) != 256:
        raise ValueError(f"{path} lacks a piece for some byte")
    return [tokens[rank] for rank in range(len(tokens))]
