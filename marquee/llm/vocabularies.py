"""Locate and read vocabulary files for public tokenizers. Each file is read once and sent to the executors."""

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` under TOKENIZER_DIR if ``path`` is None."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass the path of a vocabulary, or set TOKENIZER_DIR to a folder with {default_name}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Path(path).read_bytes()
