import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import Tokenizer

from lendsight.llm import vocabulary
from lendsight.llm.piece_codec import decode_pieces, encode_pieces
from lendsight.llm.piece_model import SentencePieceModel
from lendsight.llm.token_counts import count_tokens, document_token_counts
from lendsight.llm.vocabulary import (
    build_json_encoder,
    read_tokenizer_file,
    tokenizer_path,
)
from lendsight.sources.tables import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "▁",
    "the",
    "'s",
    "ing",
    "é",
    "😀",
    "1",
    ".",
    ",",
    "<|endoftext|>",
    " ",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
)


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def build_unigram_model(folder):
    """Write the public vocabulary as a whitespace-normalizing unigram model with synthetic scores."""
    model = protobuf.ModelProto.FromString(read_tokenizer_file(tokenizer_path(PIECES)))
    model.trainer_spec.model_type = protobuf.TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -5 - piece_id / 4096
    (folder / "unigram.model").write_bytes(model.SerializeToString())
    return str(folder / "unigram.model")


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_per_word_encoding_matches_reference(name, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 20)
    path = tokenizer_path(name)
    content = read_tokenizer_file(path)
    reference_encode = load_reference_encoder(path)
    if name == PIECES:
        encode = SentencePieceModel(content).encoder(
            SentencePieceModel(content).tokenizer()
        )
    else:
        encode = build_json_encoder(content)

    @settings(max_examples=200, deadline=None, derandomize=True, database=None)
    @given(TRICKY_TEXTS)
    def check(texts):
        actual = [memoryview(ids).cast("I").tolist() for ids in encode(texts)]
        assert actual == [*map(reference_encode, texts)]

    check()


def test_piece_encoding_matches_sentencepiece_and_round_trips(spark):
    path = tokenizer_path(PIECES)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(100_000, 1)]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows, [*CONFLICTING_COLUMNS, "token_ids"]), path
    )
    encode = load_reference_encoder(path)
    assert_same_rows(
        decode_pieces(encoded_df, path),
        [
            (
                doc_id,
                text.replace("▁", " "),
                *CONFLICTING_COLUMNS,
                encode(text),
                True,
                "▁" not in text,
            )
            for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
        ],
    )
    assert (
        decode_pieces(encode_pieces(make_documents_df(spark, []), path), path).collect()
        == []
    )


def test_rebuilt_unigram_model_preserves_scores_and_whitespace_rules(spark, tmp_path):
    path = build_unigram_model(tmp_path)
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        "  The quick  brown fox is unbelievably tokenized. ",
    ]
    encoded_df = encode_pieces(make_documents_df(spark, enumerate(texts)), path)
    encode = load_reference_encoder(path)
    assert_same_rows(
        encoded_df.select("token_ids", "has_parity"),
        [(encode(text), True) for text in texts],
    )


def test_decoding_handles_edge_case_token_ids(spark):
    cases = [([1, 264, 2], "a"), ([], ""), ([243], "�"), (None, None), ([None], None)]
    cases += [([264, -1], None), ([32_000], None)]
    df = create_local_df(spark, [case[:1] for case in cases], "token_ids array<int>")
    assert_same_rows(decode_pieces(df.coalesce(1), tokenizer_path(PIECES)), cases)


def test_decoding_arbitrary_sequences_matches_sentencepiece():
    content = read_tokenizer_file(tokenizer_path(PIECES))
    decode = SentencePieceModel(content).decoder()
    reference = sentencepiece.SentencePieceProcessor(model_proto=content)
    byte_token_ids = [
        reference.piece_to_id(f"<0x{byte:02X}>") for byte in "aé語😀".encode()
    ]
    ids = st.sampled_from(byte_token_ids) | st.integers(3, 31_999)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(st.lists(ids).map(lambda suffix: [*reference.encode("a"), *suffix]))
    )
    def check(sequences):
        batch = pa.array([[5], *sequences], pa.list_(pa.int32()))[1:]
        assert decode(batch) == [*map(reference.decode, sequences)]

    check()


def test_rejects_unsupported_model_type():
    model = protobuf.ModelProto(trainer_spec={"model_type": "WORD"})
    with pytest.raises(ValueError, match="can be rebuilt"):
        SentencePieceModel(model.SerializeToString()).tokenizer()


@pytest.mark.parametrize(
    ("name", "chunk_bytes"), [(PIECES, 7), (PIECES, 500), (BYTES, 13), (WORDS, 9)]
)
def test_chunked_token_counts_match_full_text_counts(
    spark, written_plans, name, chunk_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(2000, 1),
        "x " + "a" * 3000 + " y",
        "語😀" * 200,
        "=" * 900,
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1]), (3, texts[-2])]
    documents = make_documents_df(spark, rows, CONFLICTING_COLUMNS)
    path = tokenizer_path(name)
    counts = count_tokens(documents, path, chunk_bytes, overlap_bytes=6)
    encode = load_reference_encoder(path)
    assert_same_rows(
        counts,
        [
            (key, len((text or "").encode()), len(encode(text or "")))
            for key, text in rows
        ],
    )
    attempts = sum("MapInArrow" in plan for plan in written_plans)
    assert attempts == 0 if name == WORDS else attempts > 2


def test_counts_tokens_in_large_texts_and_invalid_utf8(spark, tmp_path):
    texts = [random_text(150_000, 1), "1" * 4095, "1" * 4096]
    invalid_utf8_df = spark.range(3, 4).select(
        "id", F.unhex(F.lit("61FF62")).cast("string")
    )
    make_documents_df(spark, enumerate(texts)).union(invalid_utf8_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encode = load_reference_encoder(tokenizer_path(PIECES))
    assert_same_rows(
        document_token_counts(spark, str(tmp_path)),
        [
            (doc_id, len(text.encode()), len(encode(text)), doc_id in (0, 2))
            for doc_id, text in enumerate([*texts, "a�b"])
        ],
    )
    assert (
        count_tokens(make_documents_df(spark, []), tokenizer_path(PIECES)).collect()
        == []
    )
