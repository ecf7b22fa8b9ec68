"""Count a text's tokens under a unigram vocabulary without building them.

An Aho-Corasick automaton finds every piece of the vocabulary in a word; dynamic programming
carries the best score and its number of pieces from character to character. Ties and unknown
characters follow the unigram tokenizer of the ``tokenizers`` library: of equal scores the one
whose last piece is longest wins, and a character without a piece counts as its bytes.
"""

from __future__ import annotations

import os
from collections import deque

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm.tables import read

#: Stands for a space; a word begins with it.
SPACE = "▁"
#: How far an unknown character's score lies below the lowest piece's.
UNKNOWN_PENALTY = 10.0
#: Counts of so many distinct words are remembered at a time.
REMEMBERED = 1 << 20


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file; byte pieces score as the lowest, control pieces are left out."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    lowest = min(model.get_score(i) for i in ids)
    return [(model.id_to_piece(i), lowest if model.is_byte(i) else model.get_score(i))
            for i in ids if not (model.is_control(i) or model.is_unknown(i))]


class WordCounts(dict):
    """Number of tokens of each word, worked out when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        text = SPACE + word
        nothing = float("-inf")
        scores, counts = [0.0] + [nothing] * len(text), [0] * (len(text) + 1)
        strange = deque() if self.characters.issuperset(text) else deque(i for i, c in enumerate(text) if c not in self.characters)

        def pass_over(end: int) -> None:
            """Let unknown characters before ``end`` compete with the pieces that end there."""
            while strange and strange[0] < end:
                i = strange.popleft()
                if scores[i] + self.unknown > scores[i + 1]:
                    scores[i + 1], counts[i + 1] = scores[i] + self.unknown, counts[i] + len(text[i].encode())

        for last, (length, score) in self.pieces.iter(text):  # by last character, longest piece first
            if strange:
                pass_over(last)
            total = scores[last + 1 - length] + score
            if total > scores[last + 1]:
                scores[last + 1], counts[last + 1] = total, counts[last + 1 - length] + 1
        pass_over(len(text))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = counts[-1]
        return counts[-1]

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text; a space begins a new word."""
        if not text:
            return 0
        return sum(map(self.__getitem__, text.replace(" ", SPACE).removeprefix(SPACE).split(SPACE)))


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``documents`` (doc_id, text); null and empty texts have none."""
    def counted(batches):
        words = WordCounts(vocabulary)
        for batch in batches:
            counts = [words.of_text(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of the stored documents, by default with the vocabulary in the folder TOKENIZER_DIR."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, folder, "documents"), read_vocabulary(path))
