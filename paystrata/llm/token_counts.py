"""Count the tokens a unigram tokenizer would produce without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi pass over those
matches tracks a token count with each best score, so it needs no backpointers or token IDs.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from paystrata.llm.documents import texts

# SentencePiece's whitespace marker and unknown-character penalty (relative to the lowest score).
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")
_MAX_CACHED_CHARS = 4_000_000


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each text's best segmentation, excluding BOS and EOS.

    The SentencePiece model file (a few megabytes at most) provides the normalization rules,
    vocabulary and scores. It is treated as a unigram model regardless of how it was trained.

    Null or empty texts have zero tokens, and strings such as ``<s>`` are treated as plain text.
    Rows are counted independently. Other columns are ignored, and empty input returns an empty
    result.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.value)
        counter = PieceCounter.of_model(processor)
        for batch in batches:
            counts = [
                counter.count(processor.normalize(text.as_py()))
                for text in batch["text"]
            ]
            yield batch.select(["doc_id"]).append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    return texts(docs).mapInArrow(count_partition_tokens, "doc_id long, n_tokens long")


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation.

    Ties at a position are broken in favor of the longer final piece, matching public unigram
    tokenizers. With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8
    byte; without it, a run of such characters counts as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        unknown_spans_words = not byte_fallback and SPACE_MARK not in scores
        self._by_word = not unknown_spans_words and all(
            map(_WORD_PATTERN.fullmatch, scores)
        )
        self._known: dict[str, int] = {}
        self._known_characters = 0

    @classmethod
    def of_model(cls, processor: SentencePieceProcessor) -> "PieceCounter":
        """Build a counter from a model's vocabulary, excluding special pieces."""
        ids = range(processor.get_piece_size())
        predicates = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            i for i in ids if not any(is_special(i) for is_special in predicates)
        )
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in normal_ids}
        return cls(scores, byte_fallback=any(map(processor.is_byte, ids)))

    def count(self, normalized: str) -> int:
        """Count pieces in normalized text, caching per word if no piece can span two words."""
        if not self._by_word:
            return self._viterbi(normalized)
        if self._known_characters > _MAX_CACHED_CHARS:
            self._known, self._known_characters = {}, 0
        get_cached = self._known.get
        return sum(
            [
                get_cached(word) or self._learn(word)
                for word in _WORD_PATTERN.findall(normalized)
            ]
        )

    def _learn(self, word: str) -> int:
        self._known[word] = count = self._viterbi(word)
        self._known_characters += len(word)
        return count

    def _viterbi(self, word: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        # Matches are ordered by end position, longest first, so only a strictly higher score may
        # replace the current best.
        matches = self._automaton.iter(word)
        match = next(matches, None)
        for end, character in enumerate(word):
            best_score, count, length = float("-inf"), 0, 0
            while match and match[0] == end:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = length != 1 and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                n_pieces = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not prev_unknown)
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + n_pieces
            scores.append(best_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]
