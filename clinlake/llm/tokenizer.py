"""Token ids of whole texts from a tokenizer file.

Python workers keep what they encoded before, so that a frequent word is encoded once per worker.
A text is put together from its space-separated parts only where the file says that white space is
dropped between words; any other text is encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Parts and words that a worker remembers, about 100 MB each; once full, new ones are encoded each time.
REMEMBERED = 500_000
#: A word of precomposed Latin letters and the marks behind it: lower-casing and splitting need no library.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?%&$#*]*)")


def default_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _has_separate_words(spec: dict) -> bool:
    """Whether lower-cased runs of letters and of marks are encoded each for itself, without white space."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    first = steps[0] if steps else {}
    normalizers = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    return (first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True
            and first.get("pattern", {}).get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
            and normalizers == ["NFC", "Replace", "Lowercase"] and spec.get("post_processor") is None
            and spec["model"].get("end_of_word_suffix") == "</w>"
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec.get("added_tokens", [])))


class TextEncoder:
    """Encodes texts as the library of the file does, without begin, end or padding tokens."""

    def __init__(self, path: str):
        self._by_word = False
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_file=path)
            self._encode = lambda text: model.encode(text)
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if _has_separate_words(spec):
            self._by_word = True
            vocabulary = spec["model"]["vocab"]
            self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
            self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._parts: dict[str, bytes] = {"": b""}
        self._words: dict[str, bytes] = {"": b""}

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of many plain words from one call: each word ends with a token that says so."""
        ids = np.array(self._encode(" ".join(words)), "<u4")
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * 4
        data, start, found = ids.tobytes(), 0, {}
        for word, end in zip(words, ends.tolist(), strict=True):
            found[word] = data[start:end]
            start = end
        return found

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        known, plain, fresh = self._words, {}, {}
        for part in parts:
            if match := _PLAIN.fullmatch(part):
                plain[part] = match[1].lower(), match[2]
            else:
                fresh[part] = np.array(self._encode(part), "<u4").tobytes()
        new = list({word for pair in plain.values() for word in pair if word not in known})
        words = self._encode_words(new) if new else {}
        look_up = lambda word: known[word] if word in known else words[word]
        fresh.update((part, look_up(word) + look_up(marks)) for part, (word, marks) in plain.items())
        if len(known) < REMEMBERED:
            known.update(words)
        return fresh

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text as little-endian unsigned 32-bit numbers; none for null."""
        if not text:
            return np.empty(0, "<u4")
        if not self._by_word:
            return np.array(self._encode(text), "<u4")
        parts, known = text.replace("\n", " ").split(" "), self._parts
        new = set(parts).difference(known)
        if new:
            fresh = self._encode_parts(new)
            if len(known) < REMEMBERED:
                known.update(fresh)
            else:
                known = {part: known[part] for part in set(parts).difference(fresh)} | fresh
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), "<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's own encoder for a file. It outlives a task, so that the next one finds its words known."""
    return TextEncoder(path)


def free_encoders() -> None:
    """Gives back what a reused worker remembers of texts that it encoded for an earlier job, and Arrow's unused memory."""
    encoder.cache_clear()
    pa.default_memory_pool().release_unused()
