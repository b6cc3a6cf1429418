"""Exact SentencePiece token counts with a whole-token shortcut.

No piece of the model joins a non-space to a following space mark, so merges never cross the start
of a word and a text's count is the sum over its words ("pre-tokens": spaces and what follows
them).  ``WholeTokens`` proves this from the vocabulary, then encodes every vocabulary string alone
and keeps those that come out as one token.  Tasks look words up in that set and count them
directly; only the other words go through the merges, once for each distinct word held in memory.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from staygate.llm.rows import add_columns

SPACE_MARK = "▁"
REMEMBERED_WORDS = 400_000

# A run of spaces with the word after it, or the spaces that end a text.
_SPACED_WORD = re.compile(r" +[^ ]*")


class WholeTokens:
    """The model file's bytes and the words that it always encodes as a single token."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = proto.normalizer_spec
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if (normal.precompiled_charsmap or normal.remove_extra_whitespaces
                or not normal.add_dummy_prefix):
            raise ValueError("the model rewrites texts before it splits them into words")
        pieces = [p.piece for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces):
            raise ValueError("a piece of the model spans two words")
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("the model cuts texts at user-defined symbols")
        words = [p[1:].replace(SPACE_MARK, " ") for p in pieces if p.startswith(SPACE_MARK)]
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.model = model
        self.words = [w for w, ids in zip(words, encoder.encode(words)) if w and len(ids) == 1]
        self.lone_space = len(encoder.encode("a ")) - len(encoder.encode("a"))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, as the model's own
    library counts them without begin or end tokens.

    A null or empty text has 0 of both.  Texts are never cut, whatever their length.
    """
    with open(model_file, "rb") as f:
        whole = WholeTokens(f.read())

    def start():
        counter = WordCounter(whole)

        def compute(texts):
            texts = [t or "" for t in texts]
            return [pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(counter.count(texts), pa.int64())]
        return compute

    return add_columns(docs, [text_col], "n_bytes long, n_tokens long", start)


class WordCounter:
    """Counts tokens by word; holds the whole-token words and a bounded memory of merged ones."""

    def __init__(self, whole: WholeTokens):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=whole.model)
        self.whole = {"": whole.lone_space} | dict.fromkeys(whole.words, 1)
        self.sizes = dict(self.whole)

    def count(self, texts: list[str]) -> list[int]:
        words = [split_words(t) for t in texts]
        if len(self.sizes) > len(self.whole) + REMEMBERED_WORDS:
            self.sizes = dict(self.whole)
        merged = list(set().union(*words).difference(self.sizes))
        self.sizes.update(zip(merged, map(len, self.encoder.encode(merged, num_threads=1))))
        return [sum(map(self.sizes.__getitem__, w)) for w in words]


def split_words(text: str) -> list[str]:
    """The words of a text, each without the one space before it; the model adds a space before
    the first word and before each word that it encodes alone."""
    if not text:
        return []
    text = text.replace(SPACE_MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in _SPACED_WORD.findall(" " + text)]
    return text.split(" ")
