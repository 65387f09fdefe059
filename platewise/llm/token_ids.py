"""Token ids of whole texts, from the ``tokenizers`` library, at the cost of one encoding for each distinct word.

The supported tokenizers split a text before every single space between two
other characters, so the parts between such spaces can be encoded on their own
and joined. Texts in which a space touches other white space are encoded whole.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.functions.workers import ship_by_value
from platewise.llm.words import as_array

#: A worker keeps the ids of so many distinct words from task to task.
KEPT_WORDS = 400_000
#: Text encoded at a time; larger batches repeat fewer words.
ENCODED_BYTES = 8_000_000
#: Words whose ids are joined at a time.
JOINED = 200_000
_SPACE = r"\x09-\x0D\x1c-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_TOUCHING = rf"^ | $| [{_SPACE}]|[{_SPACE}] "


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _kept(path: str) -> tuple:
    """The tokenizer of ``path`` and its known words. Workers are reused, but functions arrive anew with each task, so both hang on a module."""
    store = sys.modules.setdefault("_platewise_tokenizers", types.ModuleType("_platewise_tokenizers")).__dict__
    if path not in store:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        store[path] = tokenizer, {}
    return store[path]


def loaded_tokenizer(path: str):
    """The tokenizer of ``path``, loaded once in a worker."""
    return _kept(path)[0]


def _ids_of(path: str, words: list[str], counts: np.ndarray) -> list[bytes]:
    """Ids of distinct words. Those that occur more than once are kept for later batches, as far as there is room."""
    tokenizer, known = _kept(path)
    found = [known.get(w) for w in words]
    new = [k for k, ids in enumerate(found) if ids is None]
    for i in range(0, len(new), 20_000):
        some = new[i : i + 20_000]
        for k, e in zip(some, tokenizer.encode_batch_fast([words[k] for k in some], add_special_tokens=False)):
            found[k] = np.array(e.ids, np.uint32).tobytes()
            if counts[k] > 1 and len(known) < KEPT_WORDS:
                known[words[k]] = found[k]
    return found


def encode(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ids)``: text i has ``ids[starts[i]:starts[i + 1]]``, the last of them ``end_id``. Null texts are empty."""
    texts = pc.fill_null(as_array(texts), "")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint32)
    whole = np.asarray(pc.match_substring_regex(texts, _TOUCHING))
    pieces = pc.split_pattern(texts, " ")
    counts = np.where(whole, 1, np.asarray(pc.list_value_length(pieces)))
    flat = pc.if_else(pa.array(whole), None, pieces).flatten()
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    is_first = np.zeros(counts.sum(), bool)
    is_first[firsts] = True
    in_flat = np.repeat(~whole, counts)
    later = flat.filter(pa.array(~is_first[in_flat])).dictionary_encode()
    start_words = pc.if_else(pa.array(whole), texts, pc.list_element(pieces, 0)).dictionary_encode()
    code = np.empty(len(is_first), np.int64)
    code[is_first] = start_words.indices.to_numpy()
    code[~is_first] = later.indices.to_numpy().astype(np.int64) + len(start_words.dictionary)
    words = start_words.dictionary.to_pylist() + [" " + w for w in later.dictionary.to_pylist()]
    table = _ids_of(path, words, np.bincount(code, minlength=len(words)))

    ids = np.append(np.frombuffer(b"".join(table), np.uint32), np.uint32(end_id))
    sizes = np.array([len(x) // 4 for x in table] + [1], np.int64)
    origin = np.cumsum(sizes) - sizes
    code = np.append(np.insert(code, firsts[1:], len(table)), len(table))  # the end id follows each text
    length = sizes[code]
    ends = np.cumsum(length)
    out = np.empty(ends[-1], np.uint32)
    for a in range(0, len(code), JOINED):
        some = slice(a, a + JOINED)
        first, last = ends[a] - length[a], ends[some][-1]
        out[first:last] = ids[np.arange(first, last) + np.repeat(origin[code[some]] - ends[some] + length[some], length[some])]
    return np.append(0, ends[np.cumsum(counts + 1) - 1]), out


ship_by_value(__name__)
