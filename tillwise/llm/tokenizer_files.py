"""Load vocabulary files, which are read once and serialized with the tasks."""

import os
from pathlib import Path


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()
