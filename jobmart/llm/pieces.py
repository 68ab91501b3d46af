"""SentencePiece N-best encoding and decoding.

The search runs forward Viterbi followed by backward A* (Soong and Huang; Nagata). Every path has a
piece boundary between two bytes that are never adjacent within a piece, such as a letter and a space.
These boundaries split a text into words and its lattice into a chain of word lattices, so Viterbi runs
only once per distinct word in a block. The N best paths can differ only in the N - 1 words with the
smallest margin between their best and second-best scores, so A* searches only those words.
"""

import itertools
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    sequence,
    size,
    when,
)
from sentencepiece import SentencePieceProcessor

from jobmart.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    unflatten,
    flatten,
    to_list_array,
)
from jobmart.llm.batches import Columns, blocks, with_computed_columns
from jobmart.llm.lattice import NO_ALTERNATIVE, Lattice, PieceTrie
from jobmart.llm.vocabularies import VocabularyFile

ENCODED_SCHEMA = """
    ids array<int>, score double,
    alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>,
    round_trip boolean
"""

_SPACE_MARK = "▁"
_SCORE_SCALE = 2**20

# Larger blocks benefit more from word deduplication. A block's distinct words are searched in smaller chunks.
_BLOCK_BYTES = 4 * 2**20


def encode(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Add the `ENCODED_SCHEMA` columns: the best segmentation of `text` and up to `n_best` - 1 alternatives.

    Alternatives are stored as edits, each replacing `length` pieces of `ids` from the 0-based
    `start`; use `explode_segmentations` to expand them. Scores are log-probabilities in non-increasing
    order. `round_trip` is true if decoding `ids` reproduces the text. Texts are not normalized,
    and the model must have byte fallback so that no character is lost.

    A null or empty text has no pieces, score 0 and no alternatives. Texts are never truncated.
    Tie-breaking depends only on the text, so duplicate rows get identical results.
    Empty input returns an empty DataFrame.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    model = VocabularyFile.read(docs.sparkSession, model_path)
    return with_computed_columns(
        docs, "text", partial(_encode, model, n_best), ENCODED_SCHEMA, _BLOCK_BYTES
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `text` column. A null array yields null; control, null and unknown ids are skipped."""
    model = VocabularyFile.read(df.sparkSession, model_path)
    decoded = with_computed_columns(
        df, "ids", lambda ids: {"text": _load_model(model).decode(ids)}, "text binary"
    )
    return decoded.withColumn(
        "text", when(isnotnull("ids"), make_valid_utf8(col("text").cast("string")))
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode the output of `encode` to one row per segmentation, with its 1-based `rank`, `score` and full `ids`."""
    apply_edits_sql = """
        aggregate(reverse(choice.edits), ids, (pieces, edit) -> concat(
            slice(pieces, 1, edit.start), edit.ids, slice(pieces, edit.start + edit.length + 1, size(pieces))))
    """
    ranked = encoded.withColumn(
        "rank", explode(sequence(lit(1), size("alternatives") + 1))
    )
    ids_sql = f"coalesce(transform(array(get(alternatives, rank - 2)), choice -> {apply_edits_sql})[0], ids)"
    score_sql = "coalesce(get(alternatives, rank - 2).score, score)"
    return ranked.withColumns({"ids": expr(ids_sql), "score": expr(score_sql)}).drop(
        "alternatives"
    )


class PieceModel:
    """A SentencePiece vocabulary holding the bytes and log-probability of each piece.

    Unigram models store log-probabilities directly. BPE models store merge ranks, detected as integer scores,
    which are converted using Zipf's law: probability is inversely proportional to position in the vocabulary.
    """

    def __init__(self, content: bytes) -> None:
        model = SentencePieceProcessor(model_proto=content)
        byte_piece_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        id_to_bytes = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        if not all(map(model.is_byte, byte_piece_ids)):
            raise ValueError("The model must have byte fallback.")
        # A byte pair is a word boundary if its second byte starts a character and no piece contains the pair.
        byte_pairs = [
            256 * left + right
            for text in id_to_bytes.values()
            for left, right in itertools.pairwise(text)
        ]
        self._parts_words = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        self._parts_words[byte_pairs] = False

        scores = np.array([model.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            frequency = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequency / frequency.sum())
        self.scores = np.full(len(model), round(_SCORE_SCALE * (scores.min() - 1)))
        self.scores[normal_ids] = (_SCORE_SCALE * scores).round()
        self.prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        self.trie = PieceTrie(
            {text: piece for piece, text in id_to_bytes.items()},
            np.array(byte_piece_ids, np.int32),
        )
        id_to_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(byte_piece_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece, b"") for piece in range(len(model) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array, n_best: int) -> Columns:
        """Compute the `ENCODED_SCHEMA` columns for a block of texts."""
        content = as_bytes(texts)
        words, bounds = self._words(content)
        best_ids, best_scores, margins = self._viterbi(words.dictionary)
        word_indices = words.indices.to_numpy()
        word_piece_ids = best_ids.take(words.indices)
        piece_offsets = word_piece_ids.offsets.to_numpy()
        ids = to_list_array(piece_offsets[bounds], word_piece_ids.values)
        scores = np.diff(lengths_to_offsets(best_scores[word_indices])[bounds])

        candidate_positions = [
            start
            + _smallest_margin_indices(margins[word_indices[start:end]], n_best - 1)
            for start, end in itertools.pairwise(bounds)
        ]
        lattice = Lattice(
            words.dictionary.take(word_indices[np.concatenate(candidate_positions)]),
            self.trie,
            self.scores,
        )
        chains = itertools.starmap(
            range,
            itertools.pairwise(lengths_to_offsets(list(map(len, candidate_positions)))),
        )
        alternatives = []
        for text_index, (positions, chain) in enumerate(
            zip(candidate_positions, chains)
        ):
            starts = (
                piece_offsets[positions] - piece_offsets[bounds[text_index]]
            ).tolist()
            (top_score, best_path), *other_paths = lattice.n_best(chain, n_best)
            base_score = int(scores[text_index]) - top_score
            alternatives.append(
                [
                    (
                        (base_score + score) / _SCORE_SCALE,
                        _diff_segmentations(starts, best_path, path),
                    )
                    for score, path in other_paths
                ]
            )
        round_trip = pc.equal(self.decode(ids), content)
        return {
            "ids": ids,
            "score": scores / _SCORE_SCALE,
            "alternatives": alternatives,
            "round_trip": round_trip,
        }

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes."""
        piece_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.scores)
        data, piece_bounds = flatten(
            self.spellings.take(
                np.where(
                    (piece_ids < 0) | (piece_ids > unknown_id), unknown_id, piece_ids
                )
            )
        )
        decoded = unflatten(
            data,
            piece_bounds[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), stripped, decoded)

    def _words(self, content: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split at boundaries that no piece or character crosses, returning the words and per-text word offsets."""
        data, text_bounds = flatten(
            pc.if_else(pc.equal(content, b""), content, as_bytes(content, self.prefix))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_words[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return unflatten(data, word_bounds).dictionary_encode(), np.searchsorted(
            word_bounds, text_bounds
        )

    def _viterbi(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best segmentation, its score and its margin over the second best."""
        block_results = []
        for block in list(blocks(words, _BLOCK_BYTES // 2)) or [slice(0)]:
            lattice = Lattice(words[block], self.trie, self.scores)
            pieces, bounds, margin = lattice.best()
            block_results.append(
                (to_list_array(bounds, pieces), lattice.forward[lattice.last], margin)
            )
        ids, scores, margins = zip(*block_results)
        return pa.concat_arrays(ids), np.concatenate(scores), np.concatenate(margins)


@cache
def _load_model(model: VocabularyFile) -> PieceModel:
    return PieceModel(model.content)


def _encode(model: VocabularyFile, n_best: int, texts: pa.Array) -> Columns:
    return _load_model(model).encode(texts, n_best)


def _smallest_margin_indices(margins: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest margins, excluding words with only one segmentation."""
    smallest = np.argsort(margins, kind="stable")[:count]
    return np.sort(smallest[margins[smallest] < NO_ALTERNATIVE])


def _diff_segmentations(
    starts: list[int], best: list[list[int]], alternative: list[list[int]]
) -> list[tuple[int, int, list[int]]]:
    return [
        (start, len(old), new)
        for start, old, new in zip(starts, best, alternative)
        if old != new
    ]
