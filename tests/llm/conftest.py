import base64
import os
from pathlib import Path

import pytest
import tiktoken
import tokenizers

from offblock.llm import pretokens, queries


@pytest.fixture(scope="session")
def vocabulary():
    return queries.tokenizer(queries.TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def multilingual():
    return queries.tokenizer(queries.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that uses ``tokenizers`` with the training vocabulary."""
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TRAINING_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return a reference encoder that uses ``tiktoken`` with the multilingual vocabulary."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
