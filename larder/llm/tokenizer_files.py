"""Helpers for vocabulary files, which are read on the driver and broadcast to the executors."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The standard pre-tokenization pattern for byte-level vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The largest public vocabularies are about half this size.
MAX_FILE_BYTES = 64 * 1024 * 1024


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


def read_tokenizer_file(path: str) -> str:
    """Read the file as UTF-8 text. Raises ValueError if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def parse_ranks(vocabulary: str) -> dict[bytes, int]:
    """Parse a rank file with one base64 piece and its rank per line, skipping empty pieces."""
    lines = filter(None, map(str.split, vocabulary.splitlines()))
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    ranks.pop(b"", None)
    return ranks
