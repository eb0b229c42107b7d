"""SentencePiece encoding and decoding with shared-prefix Viterbi.

Texts repeat their words, and words repeat their beginnings. Each task collects
the distinct marked words (a word with the mark for the space before it) of a
block of texts, sorts them, and walks them as a trie, depth first: forward
scores of the prefix that a word shares with the one before it are reused.
Texts are then put together from the words' ids.

For models of merge type the ids must be those that merging gives, so the
search only allows two pieces next to each other if merging would leave them
apart. One path is left then, and its ids equal the SentencePiece library's.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MARK = "▁"
#: Marked words, and line breaks and tabs, which no piece spans.
_WORDS = re.compile(f"{MARK}+[^{MARK}\n\t]*|[\n\t]|[^{MARK}\n\t]+")
#: Words and neighbouring pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
BLOCK_ROWS = 250
#: Words of more characters are merged on their own, not walked in the trie.
LONGEST_SHARED = 64


class PieceModel:
    """Vocabulary of a SentencePiece model of merge type with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.bytes_of: list[bytes] = []
        for number in range(processor.get_piece_size()):
            piece = processor.id_to_piece(number)
            if processor.is_byte(number):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = number
                self.bytes_of.append(bytes([value]))
            elif processor.is_control(number) or processor.is_unknown(number):
                self.bytes_of.append(b"")
            else:
                self.ids[piece] = number
                self.scores[piece] = processor.get_score(number)
                self.bytes_of.append(piece.replace(MARK, " ").encode())
        # endings of pieces; true for those that are pieces merging can give
        self.endings = {piece[start:]: False for piece in self.ids for start in range(len(piece))}
        self.endings.update((piece, True) for piece in self.ids if self.merge(piece) == [piece])
        self._pieces = {piece: (self.scores[piece], self._packed([piece])) for piece in self.ids}
        self.known: dict[str, bytes] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging neighbours, best score first, leftmost on ties."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(parts):
                joined = parts[left] + parts[right]
                if joined in self.scores:
                    heapq.heappush(queue, (-self.scores[joined], left, joined))

        for left in range(len(parts) - 1):
            offer(left)
        while queue:
            _, left, joined = heapq.heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [part for part in parts if part is not None]

    def _stays_apart(self, left: str, right: str) -> bool:
        if len(self._apart) > REMEMBERED:
            self._apart.clear()
        found = self._apart[left, right] = self.merge(left + right) == [left, right]
        return found

    def _packed(self, pieces: Iterable[str]) -> bytes:
        """Ids of the pieces as 32-bit integers; bytes stand for a piece that has none."""
        ids: list[int] = []
        for piece in pieces:
            number = self.ids.get(piece)
            if number is None:
                ids.extend(self.byte_ids[value] for value in piece.encode())
            else:
                ids.append(number)
        return array("i", ids).tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each distinct word.

        Words are visited in sorted order, and each starts from the forward
        scores of the prefix it shares with the one before it. For each prefix
        these hold the total score, the last piece and the ids so far; as
        merging gives one result only, the first piece that may stand at an
        end is the best one.
        """
        result: dict[str, bytes] = {}
        endings, pieces, apart = self.endings, self._pieces, self._apart
        previous = ""
        forward: list[tuple[float, str, bytes]] = [(0.0, "", b"")]
        for word in sorted(words):
            # runs of spaces: merges tie, and order decides; long words share no prefix worth keeping
            if word.startswith(MARK * 2) or len(word) > LONGEST_SHARED:
                result[word] = self._packed(self.merge(word))
                continue
            shared = 0
            for ours, theirs in zip(word, previous):
                if ours != theirs:
                    break
                shared += 1
            del forward[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while start >= 0:
                    piece = word[start:end]
                    is_piece = endings.get(piece, start == end - 1 or None)
                    if is_piece is None:
                        raise ValueError(f"no path through {word!r}")
                    if is_piece:
                        total, last, ids = forward[start]
                        pair = (last, piece)
                        if not start or (apart[pair] if pair in apart else self._stays_apart(last, piece)):
                            score, own = pieces[piece] if piece in pieces else (0.0, self._packed([piece]))
                            forward.append((total + score, piece, ids + own))
                            break
                    start -= 1
            previous = word
            result[word] = forward[-1][2]
        return result

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text; null for a null one."""
        rows = [None if text is None else split_words(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        known.update(self.encode_words({word for row in rows if row for word in row if word not in known}))
        return [None if row is None else np.frombuffer(b"".join([known[word] for word in row]), np.int32)
                for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, without the space that encoding puts first."""
        joined = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def split_words(text: str) -> list[str]:
    return _WORDS.findall(MARK + text.replace(" ", MARK)) if text else []


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "piece_ids",
                  exact_column: str | None = None) -> DataFrame:
    """``docs`` with ``ids_column`` (array of int), the text's piece ids.

    With ``exact_column`` the ids are decoded again at once, and the column
    says whether they give the text back. ``model_file`` is read on the driver
    and sent to the workers. A null text has null ids and an empty text has
    none; both are exact. All other columns and rows are passed through;
    columns already named like the new ones are replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {ids_column: F.lit(None).cast("array<int>")}
    if exact_column:
        added[exact_column] = F.lit(None).cast("boolean")
    passed = [c for c in docs.columns if c not in added]
    rows = docs.select(*(F.col(f"`{c}`") for c in passed), *(value.alias(name) for name, value in added.items()))
    at = passed.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                texts = part.column(at).to_pylist()
                ids = pieces.encode(texts)
                new = [pa.array(ids, pa.list_(pa.int32()))]
                if exact_column:
                    new.append(pa.array([text is None or pieces.decode(found) == text
                                         for text, found in zip(texts, ids)]))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(passed)], *new], names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids_column: str = "piece_ids",
                  text_column: str = "text") -> DataFrame:
    """``encoded`` with ``text_column``, the text that the ids stand for.

    Gives the encoded text back exactly, but for U+2581: the model reads that
    character as a space. Null ids give null; no ids give an empty text.
    """
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _model(model.value)
        for batch in rows:
            yield pa.array([pieces.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch],
                           pa.string())

    return encoded.withColumn(text_column, arrow_udf(run, "string")(F.col(ids_column)))
