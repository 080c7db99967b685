"""How many tokens each text has under a unigram vocabulary, without keeping the tokens.

A word's tokens are the pieces of the vocabulary that spell it with the highest summed score. Words
that start alike share that work: the distinct words of a batch are walked as a trie, depth first (in
sorted order), and the forward scores of a prefix are computed once for all words below it. Only the
token count at each word's end is stored. Counts of words met before are remembered.

Defined results: a null or blank text has no words and no tokens. A character that no piece covers
counts as one token for each byte of its UTF-8.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from reviewlake.llm.batches import add_columns

WORD_START = "▁"
CACHED_WORDS = 500_000


def read_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with scores: the log of a Zipf distribution over their order.

    A merge vocabulary has no probabilities of its own; its pieces are in order of frequency.
    """
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {piece: -math.log(i + 1) - total for i, piece in enumerate(pieces)}


class TrieCounter:
    """Token counts of words under a scored vocabulary."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.known: dict[str, int] = {}

    def _count(self, words: list[str]) -> None:
        """Walk the trie of ``words``; position i of the path holds the best score and count of i letters."""
        score_of, longest = self.scores.get, self.longest
        best, tokens, path = [0.0], [0], ""
        for word in sorted(words):
            spelled = WORD_START + word
            shared = 0
            for a, b in zip(path, spelled):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(spelled) + 1):
                size = len(spelled[end - 1].encode())
                top, count = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = score_of(spelled[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            path = spelled
            self.known[word] = tokens[-1]

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [text.split() if text else [] for text in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self._count(list(new))
        return (np.array([len(words) for words in split], np.int64),
                np.array([sum(map(self.known.__getitem__, words)) for words in split], np.int64))


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_words`` and ``n_tokens``."""
    def start():
        counter = TrieCounter(vocabulary)

        def compute(texts):
            words, tokens = counter.count(texts)
            return {"n_words": pa.array(words), "n_tokens": pa.array(tokens)}

        return compute

    return add_columns(docs, text, T.StructType([T.StructField("n_words", T.LongType()),
                                                 T.StructField("n_tokens", T.LongType())]), start)
