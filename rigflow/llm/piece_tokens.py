"""SentencePiece BPE encoding and decoding with a table of each prefix's last piece.

Greedy merging gives a text exactly the sequence of pieces in which every piece merges to
itself and every two neighbours, merged on their own, stay apart: the first merge across a
border would also happen between these two alone. So each prefix of a text has one last
piece, found among the pieces that end there (an automaton gives them) by testing it
against the last piece of what precedes it. Ids are then read backwards from the end. The
time is linear in the text, also for long runs without spaces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.sources.tables import read_table

SPACE = "▁"
KEPT, KEPT_CHARS = 500_000, 24  # units and pairs that a task remembers, to save time only
NEVER = float("-inf")


class _Remembered(dict):
    """Results of a function."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key: int) -> bool:
        if len(self) >= KEPT:
            self.clear()
        self[key] = found = self.function(key)
        return found


class PieceModel(dict):
    """Ids of text units as bytes of 32-bit integers: ``model[unit]`` finds them, and remembers
    those of short units until :meth:`forget`.

    A unit is a run of spaces with the characters up to the next space or line break, or a
    line break with these; no piece crosses from one unit into the next. A unit that starts
    with neither has a space before it.
    """

    def __init__(self, path: str, blob: bytes):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_proto=blob)
        pieces = {i: model.id_to_piece(i) for i in range(model.vocab_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces.values()):
            raise ValueError(f"{path} has pieces with a line break, or with a space after other characters")
        self.end = model.eos_id()
        self.score = {p: model.get_score(i) for i, p in pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [b""] * model.vocab_size()
        for i, p in pieces.items():
            self.surface[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.apart: dict[tuple[int, int], bool] = {}
        self.states: dict[int, list[tuple[float, str, str]]] = {}
        self.endings = ahocorasick.Automaton()
        for i, p in pieces.items():
            parts, self.states[i] = self.merges(p)
            if len(parts) == 1:
                self.endings.add_word(p, (i, len(p), i * model.vocab_size()))
        self.endings.make_automaton()
        self.apart = _Remembered(lambda pair: self.stay_apart(*divmod(pair, model.vocab_size())))

    def merges(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Greedy merging of a short text: the best-scored pair first, the leftmost of equals.

        Gives the parts that remain and, for each state on the way, the score of the merge
        that ends it with the first and last part at that time.
        """
        parts, states = list(text), []
        while True:
            best, at = NEVER, 0
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1], NEVER)
                if score > best:
                    best, at = score, k
            states.append((best, parts[0], parts[-1]))
            if best == NEVER:
                return parts, states
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces, merged on their own, remain these two: before no merge within
        them does a better one exist across their border. Of equal merges the leftmost is first."""
        lefts, rights, i, j = self.states[left], self.states[right], 0, 0
        while True:
            in_left, _, before = lefts[i]
            in_right, after, _ = rights[j]
            across = self.score.get(before + after, NEVER)
            if across > in_left and across >= in_right:
                return False
            if in_left == in_right == NEVER:
                return True
            if in_left >= in_right:
                i += 1
            else:
                j += 1

    def unit_ids(self, unit: str) -> list[int]:
        """Ids of a text without its final id."""
        last: list[tuple[int, int, int] | None] = [None] * (len(unit) + 1)  # the last piece of each prefix
        apart = self.apart
        for at, piece in self.endings.iter(unit):
            if last[at + 1] is None:
                before = last[at + 1 - piece[1]]
                # None stands before the text and after a character that is no piece, where nothing merges.
                if before is None or apart[before[2] + piece[0]]:
                    last[at + 1] = piece
        ids: list[int] = []
        done = len(unit)
        while done:
            piece = last[done]
            if piece:
                ids.append(piece[0])
                done -= piece[1]
            else:
                ids.extend(self.bytes[b] for b in reversed(unit[done - 1].encode()))
                done -= 1
        return ids[::-1]

    def __missing__(self, unit: str) -> bytes:
        if unit.find("\n", 1) > 0:
            head, *lines = unit.split("\n")
            return b"".join([self[head] if head else b"", *(self["\n" + line] for line in lines)])
        ids = array("i", self.unit_ids(unit if unit[:1] in _STARTS else SPACE + unit)).tobytes()
        if len(unit) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
            self[unit] = ids
        return ids

    def forget(self) -> None:
        """Free what was remembered: Spark keeps a task's Python process for later tasks of any kind."""
        self.clear()
        self.apart.clear()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, the end id last."""
        if not text:
            return np.array([self.end], dtype=np.int32)
        if text[0] in " \n" or text[-1] == " " or "  " in text or " \n" in text or SPACE in text:
            units = _UNITS.findall(SPACE + text.replace(" ", SPACE))
        else:
            units = text.split(" ")
        return np.append(np.frombuffer(b"".join(map(self.__getitem__, units)), dtype=np.int32), np.int32(self.end))

    def decode(self, ids: list[int]) -> str:
        """Text of ids; control ids have none, bytes that aren't UTF-8 become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "replace")


_STARTS = (SPACE, "\n")
_UNITS = re.compile(f"{SPACE}+[^{SPACE}]*")


@lru_cache(maxsize=2)
def _model(path: str, blob: bytes) -> PieceModel:
    return PieceModel(path, blob)


def _blob(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_model() -> str:
    """The 32k BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(text, model_path: str):
    """Column of the token ids (array of int) of a text column; a null text is an empty one.

    The model needs identity normalization, a space before the text and byte fallback.
    """
    blob = _blob(model_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(model_path, blob)
        for texts in batches:
            for part in _parts(texts):
                ids = [model.encode(t or "") for t in part.to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        model.forget()

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids, model_path: str):
    """Column of the texts of a column of token ids; null ids give an empty text."""
    blob = _blob(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(model_path, blob)
        for rows in batches:
            for part in _parts(rows):
                yield pa.array([model.decode(row or ()) for row in part.to_pylist()], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(ids)


def _parts(rows: pa.Array, size: int = 256) -> Iterator[pa.Array]:
    """Slices of a batch, so that only a few texts are Python objects at once."""
    return (rows.slice(i, size) for i in range(0, max(len(rows), 1), size))


def encode_documents(docs: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the column ``ids``, the token ids of each whole text."""
    return docs.withColumn("ids", encoded(F.col(text), model_path or default_model()))


def token_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    model_path = model_path or default_model()
    docs = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), model_path)
    return docs.select("doc_id", "ids", decoded(F.col("ids"), model_path).alias("decoded")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
