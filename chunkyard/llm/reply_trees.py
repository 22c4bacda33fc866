"""Chat formatting: render the top-scoring root-to-leaf paths of reply trees as conversations.

Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths
are found by pointer jumping with self-joins, so a thread of depth d takes about 2 log d joins.
These joins operate on ids; text is joined in after the paths are selected. Skew is tolerated: the
replies to one message are never joined or ranked in a single task, unless all paths of their tree
are requested. Each path becomes one string, so it must fit in a task's memory.

Edge cases: a null role or text is treated as empty, and a null or NaN score as 0. A message with a
null or missing parent is a root. Messages with a null conversation or message id, or whose
ancestors form a cycle, are dropped. For duplicate ids, the greatest row by score, parent, role and
text is kept. Ties between paths are broken by leaf id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    nanvl,
    nullifzero,
    size,
    sort_array,
    struct,
    when,
)

from chunkyard.llm.chat_template import ChatTemplate
from chunkyard.llm.corpus import stored, sanitize_text
from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import new_scratch_path, scratch_folder

_MESSAGE = ["conv_id", "message_id"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply chains.

    Every row becomes a message. Null turns sort last, and ties are broken by role and text.
    """
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    message_id = F.row_number().over(window).alias("message_id")
    messages = turns.select("conv_id", message_id, "role", "text")
    parent_id = nullifzero(col("message_id") - 1)
    return messages.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def format_best_paths(
    messages: DataFrame,
    paths_per_tree: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format each tree's top ``paths_per_tree`` paths by mean score, or all paths if ``None``.

    Returns ``conv_id``, ``leaf_id``, ``rank``, ``score``, ``n_turns``, the ``formatted`` text, and
    its ``loss_spans``: the ``start`` and ``length`` in code points of each ``loss_role`` text.
    """
    output_dir = new_scratch_path(messages.sparkSession, "reply-trees")
    messages = stored(_deduplicate_messages(messages), output_dir)
    with scratch_folder(messages.sparkSession) as scratch_dir:
        links = stored(_build_parent_links(messages), scratch_dir)
        root_paths, jump_tables = _traverse_to_roots(links, scratch_dir)
        leaves = _rank_leaves(root_paths, links)
        if paths_per_tree is not None:
            leaves = leaves.filter(col("rank") <= paths_per_tree)
        path_nodes = stored(
            _expand_leaf_paths(leaves, jump_tables, scratch_dir), output_dir
        )
    return _format_paths(
        path_nodes.join(messages.drop("score"), _MESSAGE), template, loss_role
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    value_cols = [score.alias("score"), "parent_id", *text_cols]
    sort_cols = [desc(name) for name in ("score", "parent_id", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy(_MESSAGE).orderBy(sort_cols))
    valid_messages = messages.select(*_MESSAGE, *value_cols).dropna(subset=_MESSAGE)
    return valid_messages.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _build_parent_links(messages: DataFrame) -> DataFrame:
    """Build a one-step path per message, with ``above`` set to its parent if the parent exists."""
    parents = messages.select("conv_id", col("message_id").alias("parent_id"))
    parents = parents.withColumn("above", col("parent_id"))
    replies = lookup_join(
        messages.dropna(subset="parent_id"), parents, ["conv_id", "parent_id"]
    )
    linked = replies.unionByName(
        messages.filter("parent_id IS NULL"), allowMissingColumns=True
    )
    return linked.select(
        *_MESSAGE, "above", lit(1).alias("steps"), col("score").alias("total")
    )


def _traverse_to_roots(
    links: DataFrame, scratch_dir: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's ``steps`` and ``total`` score up to its root, plus the jump tables.

    Jump table k maps each message to its ancestor 2**k levels up, if it has one. Iteration also
    stops when no new path reaches a root, since only cycles remain at that point.
    """
    paths, jump_tables, prev_pending = links, [], None
    while (n_pending := paths.filter("above IS NOT NULL").count()) not in (
        0,
        prev_pending,
    ):
        jump_tables.append(paths.filter("above IS NOT NULL"))
        ancestors = paths.toDF(
            "conv_id", "above", "higher", "upper_steps", "upper_total"
        )
        extended = lookup_join(
            jump_tables[-1], ancestors, ["conv_id", "above"], "inner"
        )
        sum_exprs = "steps + upper_steps", "total + upper_total"
        extended = extended.selectExpr(*_MESSAGE, "higher", *sum_exprs)
        paths = stored(paths.filter("above IS NULL").union(extended), scratch_dir)
        prev_pending = n_pending
    return paths.filter("above IS NULL"), jump_tables


def _rank_leaves(root_paths: DataFrame, links: DataFrame) -> DataFrame:
    parents = links.select("conv_id", col("above").alias("message_id")).distinct()
    leaves = root_paths.join(parents, _MESSAGE, "left_anti").selectExpr(
        *_MESSAGE, "message_id AS leaf_id", "steps", "total / steps AS score"
    )
    window = Window.partitionBy("conv_id").orderBy(desc("score"), "leaf_id")
    return leaves.withColumn("rank", F.row_number().over(window))


def _expand_leaf_paths(
    leaves: DataFrame, jump_tables: list[DataFrame], scratch_dir: str
) -> DataFrame:
    """Expand each leaf to all messages on its path; iteration k adds ancestors 2**k levels up."""
    nodes = leaves
    for level, jump_table in enumerate(jump_tables):
        nodes = stored(nodes, scratch_dir)
        ancestors = nodes.join(
            jump_table.select(*_MESSAGE, "above"), _MESSAGE
        ).withColumns({"message_id": col("above"), "steps": col("steps") - 2**level})
        nodes = nodes.unionByName(ancestors.drop("above"))
    return nodes


def _format_paths(
    turns: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    turns = turns.withColumns(
        {
            "heading": template.heading(col("role")),
            "text": template.escaped(col("text")),
        }
    )
    rendered = concat("heading", "text", lit(template.turn_end))
    end = F.sum(length(rendered)).over(
        Window.partitionBy("conv_id", "leaf_id").orderBy("steps")
    )
    start = end - len(template.turn_end) - length("text")
    span = struct(start.cast("int").alias("start"), length("text").alias("length"))
    span = when(col("role") == loss_role, span)
    turns = turns.withColumn(
        "turn", struct("steps", rendered.alias("marked"), span.alias("span"))
    )
    paths = turns.groupBy("conv_id", "leaf_id", "rank", "score")
    return paths.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "conv_id",
        "leaf_id",
        "rank",
        "score",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.marked", "").alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )
