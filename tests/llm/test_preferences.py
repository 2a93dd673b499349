"""All chat turns in these tests are synthetic."""

import random
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from lendsight.llm.preferences import SIDES, format_preferences
from lendsight.sources.tables import create_local_df

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"


def rendered(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_masked_spans(rows, side):
    return [row[side][start:end] for row in rows for start, end in row[f"{side}_mask"]]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("turns_per_page", [3, 1024])
def test_prompt_completions_and_masks(spark, turns_per_page):
    rng = random.Random(1)

    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["yes", "no 😀", "", "é\nline"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prefixes = {pair_id: generate_turns(5) for pair_id in range(60)} | {
        60: [("user", "long " * 999)] * 300
    }
    pairs = {
        key: {side: prefix + generate_turns(4) for side in SIDES}
        for key, prefix in prefixes.items()
    }
    rows = [
        (pair_id, side, position * len(side), *turn)
        for pair_id, pair in pairs.items()
        for side in SIDES
        for position, turn in enumerate(pair[side])
    ]
    rng.shuffle(rows)
    turns_df = create_local_df(spark, rows + rows[:50], TURNS_SCHEMA)
    result = sorted(
        format_preferences(turns_df, turns_per_page=turns_per_page).collect()
    )

    for pair_id, pair in pairs.items():
        pages = [row for row in result if row.pair_id == pair_id]
        prefix_length = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*pair.values())))
        )
        assert len(pages) == -(-max(map(len, pair.values())) // turns_per_page)
        assert sum(row.prompt_turns for row in pages) == prefix_length
        assert "".join(row.prompt for row in pages) == rendered(
            pair["chosen"][:prefix_length]
        )
        for side in SIDES:
            completion = pair[side][prefix_length:]
            assert "".join(row[side] for row in pages) == rendered(completion)
            replies = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert get_masked_spans(pages, side) == replies
        assert all(
            row.is_trainable == all(get_masked_spans(pages, side) for side in SIDES)
            for row in pages
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *((1, side, None, None, None) for side in SIDES),
        (1, "chosen", 1, "user", "tied"),
        (1, "chosen", 1, "assistant", "<|im_end|>"),
        (1, None, 0, "user", "no side"),
        (None, "chosen", 0, "user", "no pair"),
    ]
    turns_df = create_local_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"page": F.lit(7), "chosen": F.lit("x")}
    )
    [actual] = format_preferences(turns_df).collect()
    assert (actual.page, actual.prompt) == (0, rendered([("unknown", "")]))
    assert actual.chosen == rendered([("assistant", "< |im_end|>"), ("user", "tied")])
    assert (actual.rejected, actual.rejected_mask, actual.is_trainable) == (
        "",
        [],
        False,
    )
    assert format_preferences(create_local_df(spark, [], TURNS_SCHEMA)).collect() == []
