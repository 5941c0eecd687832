"""Encoding with the vocabulary files of the ``tokenizers`` library.

A vocabulary is read once on the driver (a few MB) and its content is handed to
the tasks, so workers need no copy of the file.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from cdrscope.llm.distinct import TokenTable
from cdrscope.llm.text import chunks, words


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def _token_table(model: bytes, special_as_text: bool) -> TokenTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = special_as_text
    # In small calls, as the library's results hold far more than the ids.
    return TokenTable(lambda pieces: [
        encoded.ids for at in range(0, len(pieces), 4096)
        for encoded in tokenizer.encode_batch(pieces[at:at + 4096], add_special_tokens=False)])


def encode_texts(model: bytes, texts: pa.Array, end_id: int,
                 drops_blanks: bool = False, special_as_text: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and the n + 1 offsets of the texts.

    Texts are cut only where the tokenizer starts anew anyway: before runs of
    white space, or at white space if the vocabulary drops it (``drops_blanks``).
    A special token's string in a text gives that token, as the library has it, or
    with ``special_as_text`` the ids of ordinary text; a null text has only ``end_id``.
    """
    counts, pieces = (words if drops_blanks else chunks)(texts)
    ids, offsets = _token_table(model, special_as_text).encode(counts, pieces)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
