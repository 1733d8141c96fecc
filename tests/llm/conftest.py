import os
from collections.abc import Callable
from functools import cache

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelwise.llm.tokens import DEFAULT_TOKENIZER, Vocabulary


@pytest.fixture(scope="session")
def documents(medium) -> list[tuple]:
    """Return the generated documents as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        f"{medium}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, end_id=1)


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], tuple[int, ...]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return cache(
        lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
    )
