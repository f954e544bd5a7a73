"""Reference token IDs computed directly with the `tokenizers` library."""

from functools import cache

import numpy as np
from tokenizers import Tokenizer

from cabstand.llm.tokenizing import tokenizer_path


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def document_ids(tokenizer_name: str, text: str | None, end_id: int = 1) -> np.ndarray:
    ids = _tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4")
