"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re

import numpy as np

#: Words whose ids a worker remembers (about 200 MB).
REMEMBERED_WORDS = 1_000_000

_WHITE_PAIR = re.compile(r"\s\s")
_WORD_START = re.compile(r"(?<=\S)(?= )")


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, remembering the ids of words.

    Byte-level vocabularies split a text before every space that follows a
    non-space, whatever stands around it, so the ids of a text are those of its
    space-separated words in a row. Each word goes through the tokenizer once
    and is then looked up, which saves most of the work on real corpora. Texts
    that hold one of the vocabulary's added tokens, such as an end mark, are rare
    and go through the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [x.content for x in self._tokenizer.get_added_tokens_decoder().values()]
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        #: Whether an id's text starts with a space or a line end, as byte-level vocabularies write them.
        self._starts = np.array([(self._tokenizer.id_to_token(i) or "")[:1] in ("Ġ", "Ċ") for i in range(size)])
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """The first piece as it is; of the others, a leading single space is left out."""
        if _WHITE_PAIR.search(text):
            first, *rest = _WORD_START.split(text)
            return [first, *(x[1:] if x[1:2].strip() else x for x in rest)]
        return text.replace("\n", " \n").split(" ")

    def _learn(self, words: list[str]) -> None:
        """Encode new words in runs; a word's ids begin where an id begins with white space."""
        plain = [x for x in words if x[:1] != " " and "\n" not in x[1:] and x.strip()]
        rest = [x for x in words if x[:1] == " " or "\n" in x[1:] or not x.strip()]
        runs = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        texts = ["".join([x if x[0] == "\n" else " " + x for x in run]) for run in runs]
        for run, raw in zip(runs, self._ids(texts)):
            cuts = (np.flatnonzero(self._starts[np.frombuffer(raw, "<u4")]) * 4).tolist()
            if len(cuts) == len(run):
                self._known.update(zip(run, [raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)])]))
            else:  # white space of another kind inside a word, or a vocabulary that writes it otherwise
                rest += run
        if rest:
            self._known.update(zip(rest, self._ids([x if x[:1] in (" ", "\n") and x else " " + x for x in rest])))

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [i for i, x in enumerate(texts) if any(token in x for token in self._added)]
        if whole:
            found = dict(zip(whole, self._ids([texts[i] for i in whole])))
            rest = iter(self.encode([x for i, x in enumerate(texts) if i not in found]))
            return [found[i] if i in found else next(rest) for i in range(len(texts))]
        pieces = [self._pieces(x) for x in texts]
        first = self._ids([x[0] for x in pieces])
        words = set().union(*(x[1:] for x in pieces)) if pieces else set()
        new = list(words.difference(self._known))
        self._learn(new)
        known = self._known.__getitem__
        out = [a + b"".join(map(known, x[1:])) for a, x in zip(first, pieces)]
        if len(self._known) > REMEMBERED_WORDS:
            for word in new:
                del self._known[word]
        return out


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def vocabulary_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR tells."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
