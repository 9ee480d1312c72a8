"""Token ids of whole texts, with every distinct word encoded once per worker.

The pre-tokenizers used here never join characters on both sides of the
boundary between a visible character and white space. A text's ids are
therefore the ids of its words in order, and a word seen before needs no
second pass through the merge rules. Results equal the library's own.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the tokenizers define it; Python's own definition adds four control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ODD_SPACE = re.compile("[\x1c-\x1f]")
WORD = re.compile(f"[^{SPACE}]+")
LED_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LED_WORD_FAST = re.compile(r"\s*\S+|\s+")

#: Distinct words whose ids a worker keeps; beyond it the store is emptied and filled anew.
KEPT_WORDS = 600_000
ENCODED_AT_ONCE = 20_000
# Letters whose lower case is one letter too, and that no normal form takes apart.
PLAIN_LETTERS = "^[a-zÀ-ÖØ-öø-ÿ]+"
#: Words that are joined to one text for the tokenizer.
JOINED_WORDS = 50


def words(text: str) -> list[str]:
    """Runs of visible characters."""
    return WORD.findall(text) if ODD_SPACE.search(text) else text.split()


def led_words(text: str) -> list[str]:
    """Words together with the white space before them; joined they give the text."""
    return (LED_WORD if ODD_SPACE.search(text) else LED_WORD_FAST).findall(text)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of every word of all texts, the distinct words that the numbers mean, and how many words each text has.

    White space at either end of a text may count as an empty word.
    """
    texts = texts.fill_null("")
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
        split = pa.array([words(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    else:
        split = pc.utf8_split_whitespace(texts)
    numbered = split.flatten().dictionary_encode()
    return numbered.indices.to_numpy(), numbered.dictionary, pc.list_value_length(split).to_numpy()


def _gathered(pool: np.ndarray, n: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``wanted`` of ``pool``, one after the other, and their lengths; run k has ``n[k]`` values and follows run k - 1."""
    begins, each = np.cumsum(n) - n, n[wanted]
    ends = np.cumsum(each)
    return pool[np.arange(int(each.sum())) + np.repeat(begins[wanted] - (ends - each), each)], each


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and splits letters from punctuation."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Begin with the empty word, the full stop and the comma, numbered 0 to 2. The ids of all known words follow each other in ``pool``."""
        self.known: dict[str, int] = {"": 0}
        self.pool, self.sizes = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self._learn([".", ","])

    def _encode(self, parts: list[str]) -> Iterator[np.ndarray]:
        for i in range(0, len(parts), ENCODED_AT_ONCE):
            for e in self.tokenizer.encode_batch_fast(parts[i : i + ENCODED_AT_ONCE], add_special_tokens=False):
                yield np.array(e.ids, np.uint32)

    def _learn(self, missing: list[str]) -> None:
        """Encode words that aren't known. Words of letters go many at a time, as each ends with a token that ends words."""
        letters, others = [w for w in missing if w.isalpha()], [w for w in missing if not w.isalpha()]
        groups = [letters[i : i + JOINED_WORDS] for i in range(0, len(letters), JOINED_WORDS)]
        learned, pool, sizes = [], [self.pool], [self.sizes]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids) and "Σ" not in "".join(group):  # its lower case depends on what follows
                learned += group
                pool.append(ids)
                sizes.append(np.diff(ends, prepend=0))
            else:
                others += group
        alone = list(self._encode(others))
        self.pool = np.concatenate([*pool, *alone])
        self.sizes = np.concatenate([*sizes, np.fromiter(map(len, alone), np.int64, len(alone))])
        self.known.update(zip(learned + others, range(len(self.known), len(self.sizes))))

    def _numbers(self, distinct: pa.Array) -> np.ndarray:
        """The numbers of distinct words, which are known from then on."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        words = distinct.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        missing = words[new].tolist()
        self._learn(missing)
        numbers[new] = np.fromiter(map(self.known.__getitem__, missing), np.int64, len(missing))
        return numbers

    def of_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, one after the other, and their numbers.

        Words that differ in the case of Latin letters are encoded once. So are
        words with and without a closing comma or full stop, which is a token
        of its own after letters that normalising leaves as they are.
        """
        special = pc.match_substring(distinct, "<|")
        lower = pc.if_else(special, distinct, pc.ascii_lower(distinct)) if pc.any(special).as_py() else pc.ascii_lower(distinct)
        closed = pc.match_substring_regex(lower, PLAIN_LETTERS + "[.,]$")
        stems = pc.if_else(closed, pc.utf8_slice_codeunits(lower, 0, -1), lower).dictionary_encode()
        twice = closed.to_numpy(zero_copy_only=False)
        wanted = np.repeat(self._numbers(stems.dictionary)[stems.indices.to_numpy()], 1 + twice)
        wanted[np.cumsum(1 + twice)[twice] - 1] = 1 + pc.ends_with(lower, ",").to_numpy(zero_copy_only=False)[twice]
        pool, each = _gathered(self.pool, self.sizes, wanted)
        firsts = np.cumsum(1 + twice) - (1 + twice)
        return pool, np.add.reduceat(each, firsts) if len(firsts) else each

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        codes, distinct, sizes = numbered_words(texts)
        ids, each = _gathered(*self.of_words(distinct), codes)
        text_ends = np.append(0, np.cumsum(each))[np.cumsum(sizes)]
        return ids, np.diff(text_ends, prepend=0)


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and worker process, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def return_memory() -> None:
    """Give freed memory back to the system: workers live on between tasks, and several share an executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text, so that a task's memory doesn't follow the batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        return_memory()
