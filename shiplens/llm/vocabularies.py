"""Where vocabulary files lie unless a caller names a path."""

import os


def default_vocabulary(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
