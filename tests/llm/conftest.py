import os

import pytest


@pytest.fixture(scope="session")
def rank_file():
    """Ranks of a public byte-level BPE vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()
