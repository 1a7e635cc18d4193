"""Token ids of whole texts, fast on columns of text.

The vocabulary's words never span white space, so a text's ids are those of its
words in turn. Each batch is split by Arrow, every distinct word is encoded
once by the tokenizers library, and the ids are laid out in text order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Id that closes each document.
END_ID = 1
#: Bytes of text encoded at once, and words remembered by one worker.
SLICE_BYTES, MEMORY = 8 << 20, 700_000
#: A word of lower-case letters, which is one word to the vocabulary too, and a mark after it.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]?)")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file of word-wise BPE that ignores case."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _learn(self, words: list[str]) -> None:
        stems, rest, joined = set(), [], []
        for word in words:
            if match := PLAIN.fullmatch(word):
                stems.add(match[1])
                if match[2]:
                    joined.append((word, *match.groups()))
                    rest.append(match[2])
            else:
                rest.append(word)
        rest = list(set(rest).difference(self.known))
        self.known.update(zip(rest, (ids.tobytes() for ids in self._ids(rest))))
        plain = list(stems.difference(self.known))
        for i in range(0, len(plain), 4096):
            chunk = plain[i : i + 4096]
            ids = self._ids([" ".join(chunk)])[0]
            ends = np.flatnonzero(self.closes[ids]) + 1
            data, at = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update((w, data[a:b]) for w, a, b in zip(chunk, at[:-1], at[1:], strict=True))
        for word, stem, mark in joined:
            self.known[word] = self.known[stem] + self.known[mark]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many belong to each; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are told apart by case
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > MEMORY:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        each = [self.known[w] for w in distinct]
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.uint32)
        index = coded.indices.to_numpy()
        taken = lengths[index]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = flat[np.repeat((np.cumsum(lengths) - lengths)[index] - ends[:-1], taken) + np.arange(ends[-1])]
        bounds = words.offsets.to_numpy()
        return ids, np.diff(ends[bounds - bounds[0]])

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids with the end id, in order."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        start = 0
        for stop in np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, append=-1)) + 1:
            ids, counts = self.encode(texts[start:stop])
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, END_ID)
            ends += np.arange(1, len(ends) + 1)
            yield from np.split(ids, ends[:-1])
            start = stop


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; its memory of words serves later tasks."""
    return WordEncoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The word-wise vocabulary in a tokenizer folder, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
