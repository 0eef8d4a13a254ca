from __future__ import annotations

import json
import math
import random
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from tidyfeed.llm.sentence_pieces import BYTES_AT_ONCE, read_model, with_pieces
from tidyfeed.llm.staging import tokenizer_path
from tidyfeed.llm.token_counts import MergeTable, with_token_counts

TEXTS = [
    None,
    "",
    " ",
    "Hello  world\n\n\tagain, it's 12345 o'clock!!",
    "aaaaaaaaaaaaaaaaaaaaaaa bababababab",
    "naïve Überraschung ▁▁ 日本語のテキスト 🙂👩‍👩‍👧",
    "<|endoftext|> inside <s> a text </s>",
    "x" * 5_000 + " " * 300 + "the cat sat. " * 2_000,
    "Hello  world\n\n\tagain, it's 12345 o'clock!!",
]


def test_token_counts_equal_the_tokenizer_library(as_documents):
    file = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    found = {r.doc_id: r for r in with_token_counts(as_documents(TEXTS), file).collect()}
    for i, text in enumerate(TEXTS):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (expected, len((text or "").encode()), expected > 512)


def test_long_words_are_counted_exactly(as_documents):
    """Words with thousands of merges: random letters, one letter, pairs that overlap, other scripts."""
    draw = random.Random(1)
    texts = ["".join(draw.choices(letters, k=60_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "etaoin", "aeé漢字")]
    texts += ["a" * 50_001, "ab" * 30_000 + "é" * 777 + " " + "x" * 99]
    file = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    documents = as_documents(texts).withColumns({"n_tokens": F.lit("mine"), "rank": F.lit("mine")})
    for row in with_token_counts(documents, file).collect():
        assert row.n_tokens == len(library.encode(row.text, add_special_tokens=False).ids) and row.rank == "mine"


def test_other_vocabularies_are_refused():
    spec = {"pre_tokenizer": {"type": "Whitespace"}, "normalizer": None, "model": {"vocab": {}, "merges": []}}
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable(json.dumps(spec))


def test_piece_ids_equal_the_library_and_decode_to_the_text(as_documents):
    file = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = with_pieces(as_documents(TEXTS), file)
    for row in encoded.collect():
        text = TEXTS[row.doc_id] or ""
        assert list(row.piece_ids) == library.encode(text)
        assert row.decoded == library.decode(library.encode(text))


def unigram_file(folder, byte_pieces: bool, one_space: bool) -> str:
    """The public model's pieces with made-up log probabilities, as a unigram model."""
    spec = ModelProto.FromString(Path(tokenizer_path("piece_bpe_32k.model")).read_bytes())
    spec.trainer_spec.model_type = TrainerSpec.UNIGRAM
    spec.trainer_spec.byte_fallback = byte_pieces
    spec.normalizer_spec.remove_extra_whitespaces = one_space
    for i, piece in enumerate(spec.pieces):
        if piece.type == ModelProto.SentencePiece.NORMAL:
            piece.score = -math.log(i + 10)
        elif piece.type == ModelProto.SentencePiece.BYTE and not byte_pieces:
            piece.type = ModelProto.SentencePiece.UNUSED
    file = folder / "unigram.model"
    file.write_bytes(spec.SerializeToString())
    return str(file)


@pytest.mark.parametrize(("byte_pieces", "one_space"), [(True, False), (False, True)])
def test_unigram_models_equal_the_library(spark, small_dir, as_documents, tmp_path, byte_pieces, one_space):
    file = unigram_file(tmp_path, byte_pieces, one_space)
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    corpus = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    texts = as_documents([*TEXTS, "%%%###%%% " * 500]).select("text").unionByName(corpus)
    for row in with_pieces(texts.withColumn("decoded", F.lit("mine")), file).collect():
        ids = library.encode(row.text or "")
        assert list(row.piece_ids) == ids
        assert row.decoded == library.decode(ids)


def test_other_kinds_of_models_are_refused():
    spec = ModelProto.FromString(Path(tokenizer_path("piece_bpe_32k.model")).read_bytes())
    spec.trainer_spec.model_type = TrainerSpec.CHAR
    with pytest.raises(ValueError, match="only unigram and BPE"):
        read_model(spec.SerializeToString())


def test_test_corpus_matches_both_libraries(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    counts, pieces = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    tokenizer, processor = Tokenizer.from_file(counts), sentencepiece.SentencePieceProcessor(model_file=pieces)
    for row in with_pieces(with_token_counts(documents, counts), pieces).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        assert list(row.piece_ids) == processor.encode(row.text or "")


def test_empty_tables_give_empty_results(as_documents):
    empty = as_documents(["x"]).limit(0)
    assert with_token_counts(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert with_pieces(empty, tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_texts_beyond_one_slice_keep_their_rows(as_documents):
    file = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["one small text", "long words " * (BYTES_AT_ONCE // 8), None, "after " * (BYTES_AT_ONCE // 10), "", "the last text"]
    found = {r.doc_id: r for r in with_pieces(as_documents(texts).coalesce(1), file).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert list(found[i].piece_ids) == library.encode(text or "")
        assert found[i].decoded == (text or "")
