"""Locate and read public tokenizer files."""

import os
from pathlib import Path


def read_vocabulary(name_or_path: str) -> bytes:
    """Return the contents of a tokenizer file. A bare filename is resolved against ``TOKENIZER_DIR``.

    The file is read on the driver and shipped with the job, so executors do not need a local copy.
    """
    directory = (
        "" if os.path.dirname(name_or_path) else os.environ.get("TOKENIZER_DIR", "")
    )
    return Path(directory, name_or_path).read_bytes()
