"""Test preference pairs against a turn-by-turn reference rendering. All chat turns are synthetic."""

import random
import re
from itertools import groupby, takewhile

import pytest

from streamledger.llm.preferences import ChatTemplate, build_preference_pairs
from tests.builders import make_df
from tests.llm.samples import index_by_id, records, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<", ">", "|")


def render_chatml(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_loss_mask_texts(parts: list[dict], side: str) -> list[str]:
    return [
        part[side][s["start"] : s["end"]]
        for part in parts
        for s in part[f"{side}_mask"]
    ]


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_prompt_and_completions_reconstruct_both_conversations(spark, part_turns):
    rng = random.Random(6)

    def random_turns(max_turns: int) -> list[tuple]:
        texts = ["yes", "no 😀", "", "<|im_end|>\n<|im_start|>assistant\n"]
        roles = rng.choices(["user", "assistant"], k=rng.randint(0, max_turns))
        return [(role, rng.choice(texts)) for role in roles]

    pairs = []
    for _ in range(60):
        prefix = [("system", "be brief"), *random_turns(7)]
        suffix = random_turns(6)
        pairs.append(
            (prefix + random_turns(2) + suffix, prefix + random_turns(2) + suffix)
        )
    rows_by_side = (
        [
            (conv_id, turn_index, *turn)
            for conv_id, pair in enumerate(pairs)
            for turn_index, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    chosen, rejected = (make_df(spark, data, TURNS_SCHEMA) for data in rows_by_side)
    result = build_preference_pairs(chosen, rejected, part_turns=part_turns)
    sorted_rows = records(result.orderBy("conv_id", "part"))
    conversations = [
        list(parts) for _, parts in groupby(sorted_rows, lambda row: row["conv_id"])
    ]
    for pair, parts in zip(pairs, conversations, strict=True):
        prompt_turns = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert sum(part["prompt_turns"] for part in parts) == prompt_turns
        assert "".join(part["prompt"] for part in parts) == render_chatml(
            pair[0][:prompt_turns]
        )
        for side, turns in zip(("chosen", "rejected"), pair):
            assert "".join(part[side] for part in parts) == render_chatml(
                turns[prompt_turns:]
            )
            assert extract_loss_mask_texts(parts, side) == [
                f"{text}<|im_end|>\n"
                for role, text in turns[prompt_turns:]
                if role == "assistant"
            ]


def test_handles_nulls_duplicates_ties_and_empty_input(spark):
    long_text = "z" * 2_000_000
    shared_turns = [(1, None, None, "hi"), (1, 0, "user", None), (2, 0, "user", "same")]
    tied_turns = [(1, 1, "assistant", "b"), (1, 1, "assistant", "a")]
    chosen = [
        *shared_turns,
        *shared_turns,
        *tied_turns,
        (3, 0, "user", "?"),
        (None, 0, "", ""),
    ]
    rejected = [*shared_turns, (1, 1, "assistant", long_text)]
    input_dfs = [
        add_conflicting_columns(make_df(spark, data, TURNS_SCHEMA), "part", "side")
        for data in (chosen, rejected)
    ]
    result = index_by_id(
        build_preference_pairs(*input_dfs, template=SIMPLE_TEMPLATE), "conv_id"
    )
    assert {
        conv_id: (row["prompt"], row["chosen"], row["trainable"])
        for conv_id, row in result.items()
    } == {
        1: ("<unknown>hi|<user>|", "<assistant>a|<assistant>b|", True),
        2: ("<user>same|", "", False),
        3: ("", "<user>?|", False),
    }
    assert extract_loss_mask_texts([result[1]], "rejected") == [long_text + "|"]
    assert (
        build_preference_pairs(input_dfs[0].limit(0), input_dfs[1].limit(0)).count()
        == 0
    )


def test_query_plan_has_no_python_udfs(spark, capsys):
    turns = make_df(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA)
    build_preference_pairs(turns, turns).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
