import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendsight.llm.packing import SequenceLimits, pack_examples, pack_for_pretraining
from lendsight.llm.vocabulary import tokenizer_path
from lendsight.sources.tables import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows

EXAMPLES_SCHEMA = "doc_id bigint, token_ids array<int>, loss_mask array<boolean>"


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by key in offset order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def concat_pieces(pieces, column, dtype):
    return np.frombuffer(b"".join(piece[column] for piece in pieces), dtype).tolist()


@pytest.mark.parametrize("min_gap", [None, 1])
def test_respects_limits_and_packs_each_token_once(spark, min_gap):
    rng = random.Random(1)
    examples = []
    for doc_id in range(2500):
        length, loss_fraction = (
            rng.choice([rng.randint(1, 9), rng.randint(1, 70)]),
            rng.random(),
        )
        mask = [rng.random() < loss_fraction for _ in range(length if doc_id else 700)]
        examples.append((doc_id, [rng.randrange(2**31) for _ in mask], mask))
    limits = SequenceLimits(tokens=100, segments=5, loss_tokens=50, min_gap=min_gap)
    pieces = pack_examples(
        create_local_df(spark, examples, EXAMPLES_SCHEMA).coalesce(1), limits
    ).collect()

    by_example = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, token_ids, mask in examples:
        assert concat_pieces(by_example[doc_id], "token_ids", "<u4") == token_ids
        assert concat_pieces(by_example[doc_id], "loss_mask", bool) == mask
        assert (
            min_gap
            or len(token_ids) > 100
            or sum(mask) > 50
            or len(by_example[doc_id]) == 1
        )
    sequence_usage = np.array(
        [
            (
                segments[0].sequence_tokens,
                len(segments),
                sum(concat_pieces(segments, "loss_mask", bool)),
            )
            for segments in group_contiguous_pieces(
                pieces, "sequence_id", "offset"
            ).values()
        ]
    )
    assert (sequence_usage <= limits.capacity).all()
    assert (sequence_usage.mean(axis=0) / limits.capacity).max() > 0.85


def test_packs_complementary_examples_into_same_sequence(spark):
    answers = [(doc_id, [1] * 4, [True] * 4) for doc_id in range(6)]
    prompts = [(doc_id, [1] * 6, [False] * 5 + [True]) for doc_id in range(6, 12)]
    examples = create_local_df(spark, answers + prompts, EXAMPLES_SCHEMA).coalesce(1)
    pieces = pack_examples(
        examples, SequenceLimits(tokens=12, segments=3, loss_tokens=5)
    ).collect()
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    assert [sorted(piece.length for piece in segments) for segments in sequences] == [
        [4, 6]
    ] * 6


def test_handles_edge_case_examples(spark):
    rows = [
        (1, None, [True]),
        (2, [], None),
        *[(None, [5, None, 6, 7], [False, True, None])] * 2,
    ]
    pieces = pack_examples(create_local_df(spark, rows, EXAMPLES_SCHEMA))
    expected = None, np.array([5, 6, 7], "<u4").tobytes(), b"\0\1\1"
    assert_same_rows(pieces.select("doc_id", "token_ids", "loss_mask"), [expected] * 2)
    assert pack_examples(create_local_df(spark, [], EXAMPLES_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="positive"):
        SequenceLimits(loss_tokens=0)


def test_packs_documents_losslessly_with_minimal_padding(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(50_000, 0),
        *(random_text(seed * 7 % 400, seed) for seed in range(500)),
    ]
    pieces = pack_for_pretraining(
        make_documents_df(spark, enumerate(texts), CONFLICTING_COLUMNS)
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert concat_pieces(by_document[doc_id], "token_ids", "<u4") == token_ids
        assert {piece.doc_tokens for piece in by_document[doc_id]} == {len(token_ids)}
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    lengths = [sum(piece.length for piece in segments) for segments in sequences]
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024
    assert pack_for_pretraining(make_documents_df(spark, [])).collect() == []
