import random

import pytest

from carestrata.llm.chat_snapshots import ChatTemplate, format_conversations
from carestrata.sources.tables import create_local_df
from tests.helpers import tuples
from tests.llm.corpus import with_colliding_columns

# All chat turns in this file are synthetic.
PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


def turns(spark, rows):
    return with_colliding_columns(
        create_local_df(
            spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
        )
    )


@pytest.mark.parametrize("size", [1_024, 2], ids=["all_short", "some_long"])
def test_maximal_conversations_match_brute_force(spark, size):
    rng = random.Random(8)
    logs = {
        conv_id: [
            (rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 4))
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, conv_id + 10 * i, *turn)
        for conv_id, log in logs.items()
        for i, turn in enumerate(log)
    ]
    expected = []
    for conv_id, log in logs.items():
        ids_with_prefix = [
            other_id for other_id in logs if logs[other_id][: len(log)] == log
        ]
        if conv_id == min(ids_with_prefix) and all(
            logs[other_id] == log for other_id in ids_with_prefix
        ):
            lines = [f"{role}:{text};" for role, text in log]
            for start in range(0, len(log), size):
                expected.append(
                    (
                        conv_id,
                        start // size,
                        len(log),
                        len(ids_with_prefix),
                        "".join(lines[start : start + size]),
                    )
                )
    assert (
        tuples(
            format_conversations(
                turns(spark, rng.sample(rows, len(rows))), PLAIN_TEMPLATE, size
            )
        )
        == expected
    )


def test_handles_edge_case_turns(spark):
    long_text = "word " * 600_000
    rows = [
        *[(1, 0, "user", "Hi")] * 2,
        (1, None, None, None),
        (2, 0, "user", "Hi"),
        (3, 5, "us", "erHi"),
        (4, 0, "user", long_text),
        *((conv_id, 0, "tied", text) for conv_id in (5, 6) for text in "ab"),
        (None, 0, "user", "lost"),
    ]
    rows_by_id = {
        row.conv_id: row for row in format_conversations(turns(spark, rows)).collect()
    }
    assert sorted(rows_by_id) == [1, 3, 4, 5]
    assert (
        rows_by_id[1].text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )
    assert long_text in rows_by_id[4].text and (
        rows_by_id[5].n_turns,
        rows_by_id[5].n_copies,
    ) == (2, 2)


def test_long_conversation_is_split_into_parts(spark, large_data):
    rows = [
        (conv_id, turn, "u", str(turn))
        for conv_id, size in ((0, 900), (1, 2_400), (2, 2_500))
        for turn in range(size)
    ]
    parts = tuples(
        format_conversations(turns(spark, rows), PLAIN_TEMPLATE, turns_per_part=1_000)
    )
    assert [part[:3] for part in parts] == [
        (2, part_index, 2_500) for part_index in range(3)
    ]
    assert "".join(part[-1] for part in parts) == "".join(
        f"u:{turn};" for turn in range(2_500)
    )
