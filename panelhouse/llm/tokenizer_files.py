"""Helpers for locating and loading vocabulary files for the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

from tokenizers import Tokenizer


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(directory, filename))


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. Jobs broadcast it, so executors do not need a copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
