"""Token ids of whole text columns, for tokenizers that never join words across white space."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Memory for the words that a task knows, with WORD_BYTES for what a word takes besides its text and ids.
CACHE_BYTES = 100_000_000
WORD_BYTES = 400


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read once on the driver and sent to the tasks.

    Without a path it is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


#: A word of Latin letters in lower case, perhaps with a point or comma after it.
_PLAIN = re.compile(r"([a-zà-öø-ÿ]+)([.,]?)")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of recent words.

    The tokenizer must ignore case, treat a run of ASCII white space as a plain
    boundary, never join letters with points or commas, and give its model the
    bytes of a word of Latin letters as they are, so that a text's ids are those of its words in order.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        self.held = 0
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends[[code for token, code in vocabulary.items() if token.endswith("</w>")]] = True

    def forget(self) -> None:
        """Free the known words and unused Arrow memory; tasks do so when they end, as a worker outlives them."""
        self.known.clear()
        self.held = 0
        pa.default_memory_pool().release_unused()

    def _each(self, words: list[str]) -> Iterator[bytes]:
        coded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (np.array(code.ids, dtype="<u4").tobytes() for code in coded)

    def _plain(self, words: list[str]) -> Iterable[bytes]:
        """Ids of words of Latin letters, read off one text at the tokens that end a word."""
        coded = self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(coded.ids, dtype="<u4")
        ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(ends) != len(words):  # this tokenizer doesn't mark word ends
            return self._each(words)
        data, ends = ids.tobytes(), ends.tolist()
        return [data[lo:hi] for lo, hi in zip([0, *ends[:-1]], ends)]

    def learn(self, words: list[str]) -> None:
        """Make the ids of all these words known."""
        known = self.known
        if self.held > CACHE_BYTES:
            self.forget()
        before = len(known)
        new = [word for word in words if word not in known]
        plain = [word for word in new if _PLAIN.fullmatch(word)]
        marked = [word for word in plain if word[-1] in ".,"]
        stems = list({word.rstrip(".,") for word in plain}.difference(known))
        rest = list({".", ",", *new}.difference(known, plain))
        if stems:
            known.update(zip(stems, self._plain(stems)))
        if rest:
            known.update(zip(rest, self._each(rest)))
        known.update((word, known[word[:-1]] + known[word[-1]]) for word in marked)
        self.held += WORD_BYTES * (len(known) - before) + sum(len(word) + len(known[word]) for word in new)

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Little-endian 32-bit ids of each text and end_id; null counts as empty."""
        end = np.array([end_id], dtype="<u4").tobytes()
        texts = texts.cast(pa.string()).fill_null("")
        # Special tokens such as <|endoftext|> are the one thing whose case counts.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(distinct)
        coded = pa.array(map(self.known.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(words.indices)
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(coded).to_numpy(zero_copy_only=False))))
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        data, cuts = coded.buffers()[2], ends[first].tolist()
        return [data[lo:hi].to_pybytes() + end for lo, hi in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(definition)
