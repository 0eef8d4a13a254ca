"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton holds the pieces of the model. One pass over a word follows its
output links: at each position it meets every piece that ends there and relaxes the best
score of the position with it. In a unigram model the best path is the encoding. In a BPE
model a piece may only follow one beside which merging would have left it standing; with that
rule the best path is the encoding that the merges give.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tidyfeed.llm.staging import read_table, slices_by_size, tokenizer_path

SPACE = "▁"
LATIN = "A-Za-zÀ-ɏ"
#: Merging never crosses the end of a match: no piece goes on after a Latin letter but with another.
WORD = re.compile(f"{SPACE}*[^{SPACE}{LATIN}]*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+")
CROSSING = re.compile(f"[^{SPACE}]{SPACE}|[{LATIN}][^{SPACE}{LATIN}]")
#: How far an unknown character scores below the least likely piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 500_000
#: A task holds the pieces and decoded texts of this many bytes of text at once, or of one longer text.
BYTES_AT_ONCE = 2_000_000


class PieceModel:
    """What both kinds of models share: pieces, normalisation and decoding."""

    def __init__(self, model: bytes, spec: ModelProto):
        self.processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        rules = spec.normalizer_spec
        self.as_written = (
            rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
            and not rules.precompiled_charsmap and not spec.trainer_spec.treat_whitespace_as_suffix
        )
        ids = range(processor.get_piece_size())
        self.pieces = [processor.id_to_piece(i) for i in ids]
        self.plain = {
            self.pieces[i]: i
            for i in ids
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))
        }
        self.unknown = processor.unk_id()
        self.has_bytes = spec.trainer_spec.byte_fallback
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if self.has_bytes else []
        self.scores = [processor.get_score(i) for i in ids]
        self.characters = {p for p in self.plain if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.plain.items():
            self.automaton.add_word(piece, (i, len(piece), self.scores[i]))
        self.automaton.make_automaton()
        byte_values = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.written = [
            byte_values.get(i, b"" if p not in self.plain else p.replace(SPACE, " ").encode())
            for i, p in enumerate(self.pieces)
        ]
        self.written[self.unknown] = spec.trainer_spec.unk_surface.encode()

    def normalized(self, text: str) -> str:
        return SPACE + text.replace(" ", SPACE) if self.as_written and text else self.processor.normalize(text)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers; an empty text has none."""
        raise NotImplementedError

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") and self.pieces[ids[0]].startswith(SPACE) else text


class UnigramModel(PieceModel):
    """A model whose pieces have log probabilities: the most likely sequence is the encoding.

    Paths of equal probability are common ("%%" may come before or after "%"). Which of them the
    library takes depends on rounding, so scores are summed over the whole text in single precision,
    as it does.
    """

    def __init__(self, model: bytes, spec: ModelProto):
        super().__init__(model, spec)
        self.unknown_match = (self.unknown, 1, min(self.scores[i] for i in self.plain.values()) - UNKNOWN_PENALTY)

    def encode(self, text: str) -> bytes:
        text = self.normalized(text)
        matches, size = self.automaton.iter(text), len(text)
        if not self.characters.issuperset(text):
            strange = ((at, self.unknown_match) for at, c in enumerate(text) if c not in self.characters)
            matches = merge(matches, strange, key=lambda match: match[0])
        # Indexed by a piece's last character; the item at -1 is the text's start, the one before it rounds a sum.
        best, last = array("f", [-np.inf]) * size + array("f", [0.0, 0.0]), array("i", [self.unknown]) * size
        for end, (piece, length, score) in matches:
            best[size] = best[end - length] + score
            if best[size] > best[end]:
                best[end], last[end] = best[size], piece
        ids, at = array("i"), size - 1
        while at >= 0:
            piece = last[at]
            if piece != self.unknown:
                ids.append(piece)
                at -= len(self.pieces[piece])
                continue
            # Unknown characters are written as their bytes, or a run of them as one unknown piece.
            if self.has_bytes:
                ids.extend(self.byte_ids[b] for b in reversed(text[at].encode()))
            elif not ids or ids[-1] != piece:
                ids.append(piece)
            at -= 1
        ids.reverse()
        return ids.tobytes()


class MergeModel(PieceModel):
    """A BPE model with byte fallback: its pieces come from merging neighbours in the order of their scores."""

    def __init__(self, model: bytes, spec: ModelProto):
        super().__init__(model, spec)
        if not self.has_bytes:
            raise ValueError("this BPE model has no byte pieces for unknown characters")
        if any(map(CROSSING.search, self.plain)):
            raise ValueError("a piece of this model runs over the end of a word")
        self.stands: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after merging its best-scored neighbours, leftmost first, as long as any merge."""
        parts = list(text)
        while True:
            options = [
                (-self.scores[i], at)
                for at in range(len(parts) - 1)
                if (i := self.plain.get(parts[at] + parts[at + 1])) is not None
            ]
            if not options:
                return parts
            at = min(options)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side."""
        if len(self.stands) > REMEMBERED_PAIRS:
            self.stands.clear()
        a, b = self.pieces[left], self.pieces[right]
        known = self.stands[left << 32 | right] = a + b not in self.plain and self.merged(a + b) == [a, b]
        return known

    def encode_known(self, word: str) -> list[int]:
        """The ids of a word whose characters are all pieces."""
        stands, size = self.stands, len(word)
        # Both lists are indexed by a piece's last character; the extra item at -1 is the word's start.
        best, last = [-np.inf] * size + [0.0], [-1] * (size + 1)
        for end, (piece, length, score) in self.automaton.iter(word):
            total = best[end - length] + score
            if total > best[end]:
                before = last[end - length]
                if before >= 0:
                    fits = stands.get(before << 32 | piece)
                    if not (self.may_follow(before, piece) if fits is None else fits):
                        continue
                best[end], last[end] = total, piece
        ids, at = [], size - 1
        while at >= 0:
            ids.append(last[at])
            at -= len(self.pieces[last[at]])
        return ids[::-1]

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word; a character that is no piece is written as its bytes."""
        if self.characters.issuperset(word):
            return self.encode_known(word)
        ids: list[int] = []
        for known, run in groupby(word, self.characters.__contains__):
            part = "".join(run)
            ids += self.encode_known(part) if known else [self.byte_ids[b] for b in part.encode()]
        return ids

    def encode(self, text: str) -> bytes:
        found = WORD.findall(self.normalized(text))
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        words = self.words
        for word in set(found).difference(words):
            words[word] = np.array(self.encode_word(word), np.int32).tobytes()
        return b"".join(map(words.__getitem__, found))


def read_model(model: bytes) -> PieceModel:
    """The model of a ``.model`` file. Refuses kinds other than unigram and BPE, and pieces defined by users."""
    spec = ModelProto.FromString(model)
    kinds = {TrainerSpec.UNIGRAM: UnigramModel, TrainerSpec.BPE: MergeModel}
    if spec.trainer_spec.model_type not in kinds:
        raise ValueError("only unigram and BPE models can be read")
    if any(p.type == ModelProto.SentencePiece.USER_DEFINED for p in spec.pieces):
        raise ValueError("this model has pieces defined by users, which its scores don't rank")
    return kinds[spec.trainer_spec.model_type](model, spec)


def with_pieces(texts: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``texts`` with piece_ids, the array of each text's pieces, and decoded, the text read back from them.

    Null and empty texts have an empty array and an empty text. Repeated rows each get the same
    pieces, texts of any length are encoded whole, and an empty table gives an empty one. One Python
    process a task does both, so the model is held once. Columns of these names are replaced.
    """
    model = texts.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("struct<piece_ids: array<int>, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = read_model(model.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch), 0).to_pylist()
            for part in slices_by_size(sizes, BYTES_AT_ONCE):
                rows = [pieces.encode(t.as_py() or "") for t in batch[part]]
                back = pa.array([pieces.decode(np.frombuffer(r, np.int32).tolist()) for r in rows], pa.string())
                offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int64).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.StructArray.from_arrays([ids, back], ["piece_ids", "decoded"])

    others = [F.col(f"`{name}`") for name in texts.columns if name not in ("piece_ids", "decoded")]
    both = texts.select(F.struct(*others).alias("row"), coded(F.col(text)).alias("coded"))
    return both.select("row.*", "coded.*")


def encode_and_decode(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` with piece_ids, their number n_pieces, and decoded, the text read back from them."""
    return with_pieces(documents, tokenizer_path("piece_bpe_32k.model", tokenizer_dir)).withColumn("n_pieces", F.size("piece_ids"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids and the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, tokenizer_dir).drop("text")
