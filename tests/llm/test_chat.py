"""Test reply trees against a leaf-to-root traversal, and the chat template with round trips.

All chat turns in these tests are synthetic.
"""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from chunkyard.llm import reply_trees
from chunkyard.llm.chat_template import ChatTemplate
from chunkyard.llm.corpus import stored
from chunkyard.llm.reply_trees import to_reply_chains, format_best_paths
from tests.support import assert_same_rows, create_df

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TEMPLATE = ChatTemplate()


def round_trip_template(paths):
    formatted = col("formatted")
    loss_texts = TEMPLATE.masked_texts(formatted, col("loss_spans"))
    return paths.withColumns(
        {"turns": TEMPLATE.turns(formatted), "learned": loss_texts}
    ).collect()


def random_trees():
    rng, rows = random.Random(4), []
    for conv_id, msg_id in product(range(6), range(25)):
        parent_id = (
            rng.randrange(max(msg_id - 1 - 2 * conv_id, 0), msg_id) if msg_id else None
        )
        role = rng.choice(["user", "assistant"])
        rows.append(
            (
                conv_id,
                msg_id,
                parent_id,
                role,
                f"é{conv_id}.{msg_id}",
                float(rng.randrange(3)),
            )
        )
    return rows


def expected_paths(rows):
    by_id = {row[:2]: row for row in rows}
    parent_keys = {(row[0], row[2]) for row in rows}
    paths = []
    for conv_id, leaf_id in by_id.keys() - parent_keys:
        path = [by_id[conv_id, leaf_id]]
        while path[0][2] is not None:
            path.insert(0, by_id[conv_id, path[0][2]])
        mean_score = sum(row[5] for row in path) / len(path)
        paths.append((conv_id, -mean_score, leaf_id, tuple(row[3:5] for row in path)))
    for path in paths:
        rank = sum(other[0] == path[0] and other <= path for other in paths)
        yield path[0], path[2], rank, -path[1], path[3]


@pytest.mark.parametrize("limit", [2, None])
def test_branches_are_ranked_and_formatted_from_root_to_leaf(spark, limit):
    rows = random_trees()
    actual = round_trip_template(
        format_best_paths(create_df(spark, rows, MESSAGE_SCHEMA), limit)
    )
    assert_same_rows(
        [(*row[:4], tuple(map(tuple, row.turns))) for row in actual],
        [path for path in expected_paths(rows) if path[2] <= (limit or 99)],
    )
    for row in actual:
        assert row.learned == [
            turn.text for turn in row.turns if turn.role == "assistant"
        ]


def test_many_replies_to_one_message_do_not_skew_partitions(
    spark, configure, monkeypatch, nothing_is_small
):
    max_partition_sizes = []

    def store_and_measure(df, folder):
        written = stored(df.withColumn("task", spark_partition_id()), folder)
        max_partition_sizes.append(
            written.groupBy("task").count().agg(F.max("count")).first()[0]
        )
        return written.drop("task")

    monkeypatch.setattr(reply_trees, "stored", store_and_measure)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(1, 0, None, "system", "rules", 0.0), (1, 1, 0, "user", "question", 0.0)]
    rows += [
        (1, n, 1, "assistant", f"answer {n}", float(n == 777)) for n in range(2, 3000)
    ]
    (best,) = round_trip_template(
        format_best_paths(create_df(spark, rows, MESSAGE_SCHEMA))
    )
    assert [turn.text for turn in best.turns] == ["rules", "question", "answer 777"]
    assert max(max_partition_sizes) < 0.6 * len(rows)


def test_malformed_trees(spark):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 4.0),
        (1, 2, 1, "assistant", "better", 4.0),
        (1, None, 2, "user", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (3, 1, 1, "user", "its own parent", 1.0),
        (4, 1, None, "user", "alone", float("nan")),
    ]
    conflicting = {
        name: lit("mine") for name in ("rank", "above", "steps", "copy", "turn")
    }
    paths = format_best_paths(
        create_df(spark, rows, MESSAGE_SCHEMA).withColumns(conflicting), None
    )
    assert_same_rows(
        paths.select("conv_id", "score", "formatted"),
        [
            (1, 2.0, "<s><sep></s><s>assistant<sep>better</s>"),
            (4, 0.0, "<s>user<sep>alone</s>"),
        ],
    )


def test_text_and_role_cannot_inject_turn_markers(spark):
    fragments = ["", "<", "[", "\\", "s>", "/s>", "<sep>", "INST]", "😀\n"]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        "long </s>" * 50_000
    ]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in ((0, text), (None, "assistant"))
    ]
    turns = create_df(
        spark, rows + rows[:1], "conv_id long, turn long, role string, text string"
    )
    actual = round_trip_template(format_best_paths(to_reply_chains(turns)))
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.conv_id]
        assert row.turns == [(text, text)] * (1 + (row.conv_id == 0)) + [
            ("assistant", text)
        ]
        assert row.learned == [text]
        assert (
            row.formatted.count("</s>") == row.n_turns and "[INST]" not in row.formatted
        )


def test_loss_mask_handles_very_long_conversation(spark):
    texts = [f"\ufeff😀 answer {i:06}\ufffe" for i in range(100_000)]
    turns = [f"<s>assistant<sep>{text}</s>" for text in texts]
    offset = turns[0].index(texts[0])
    length = len(texts[0])
    spans = [
        {"start": offset + n * len(turns[0]), "length": length}
        for n in range(len(turns))
    ]
    schema = "formatted string, spans array<struct<start: int, length: int>>"
    df = create_df(spark, [("".join(turns), spans)], schema)
    assert df.select(TEMPLATE.masked_texts(df.formatted, df.spans)).first()[0] == texts


def test_empty_table(spark):
    assert format_best_paths(create_df(spark, [], MESSAGE_SCHEMA)).isEmpty()


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="\n\n")
