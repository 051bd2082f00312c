"""Whole texts to token ids with a given tokenizer file.

White space only separates words for a tokenizer that drops it, so each word's
ids can be kept and joined: most words of a corpus repeat.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

ID_BYTES = 4
KEPT_WORDS = 1_000_000
PIECE_CHARS = 1_000_000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default word_bpe_49k.json in TOKENIZER_DIR.

    Tasks get the text of the file, so executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, kept_words: int = KEPT_WORDS) -> Callable[[str | None], bytes]:
    """A function from a text (null: empty) to its ids as little-endian 32-bit.

    Made inside a task and kept for the worker's next ones, with the ids of at
    most about ``kept_words`` words (a million take some 150 MB).  The tokenizer must drop white space, as those with
    word ends do; it must also ignore the case of ASCII letters.  The ids
    then equal those of encoding the text at once.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[bytes, bytes] = {b"": b""}

    def learn(words: set[bytes]) -> None:
        # A letter or digit and one full stop or comma are always separate
        # tokens, so "word," is encoded as "word" and ",".
        stems = {w: w[:-1] for w in words if len(w) > 1 and w[-1:] in b".," and w[-2:-1].isalnum()}
        new = list((words.difference(stems) | set(stems.values()) | {b".", b","}).difference(known))
        for word, found in zip(new, tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False), strict=True):
            known[word] = struct.pack(f"<{len(found)}I", *found.ids)
        for word, stem in stems.items():
            known[word] = known[stem] + known[word[-1:]]

    def piece(text: str) -> bytes:
        if len(known) > kept_words:  # the first half has the most frequent words
            for word in list(islice(reversed(known), kept_words // 2)):
                del known[word]
        plain = text.encode()
        if b"<|" not in plain:  # special tokens are written in one case only
            plain = plain.lower()
        words = plain.replace(b"\n", b" ").split(b" ")
        if new := set(words).difference(known):
            learn(new)
        return b"".join(map(known.__getitem__, words))

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if len(text) <= PIECE_CHARS:
            return piece(text)
        parts, at = [], 0
        while at < len(text):
            end = text.find(" ", at + PIECE_CHARS)
            end = len(text) if end < 0 else end
            parts.append(piece(text[at:end]))
            at = end
        return b"".join(parts)

    return encode
