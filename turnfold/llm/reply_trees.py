"""Convert reply trees into training conversations: the best root-to-leaf paths, formatted with a loss mask.

A message has a ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Ancestors are found by
pointer jumping: each self-join doubles the distance covered, so a depth of 1,000 takes ten iterations, and no row holds
a full path before it is selected. The iterations shuffle ids, not text. A tree with many branches is distributed across
all tasks; only a single selected path is collected in one task to be concatenated. Only built-in functions are used.

Edge cases: a null role or text is treated as empty and a null score as zero. Null is a valid tree id and message id. A
message with a null or missing parent is a root. Messages in or below a cycle are unreachable from any root and are
dropped. Messages with the same ids are deduplicated, keeping the minimum by parent, score, role and text. Ties between
branches are broken by length, then by leaf id. Texts are never truncated. Empty input produces empty output. Other
columns are ignored, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from turnfold.llm.chat_template import ChatTemplate
from turnfold.llm.expressions import sanitize_text
from turnfold.workspace import materialize

DEFAULT_TEMPLATE = ChatTemplate()

_PATH_KEYS = ("tree_id", "leaf_id")


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into trees where each message replies to the previous.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    numbered = turns.select(
        col("conv_id").alias("tree_id"), position.alias("message_id"), "role", "text"
    )
    return materialize(numbered).selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` paths by mean score, or on all paths if it is None.

    Each row has the path's ``tree_id``, ``leaf_id`` and ``score``, the message's ``node`` and its ``steps`` to the leaf.
    """
    resolved, jump_tables = _compute_ancestors(messages)
    parents = (
        messages.select(_node_key("parent_id").alias("node"))
        .where(col("node.id").isNotNull())
        .distinct()
    )
    leaves = resolved.join(parents, "node", "anti").withColumn(
        "score", col("total") / col("depth")
    )
    if branches is not None:
        rank = row_number().over(
            Window.partitionBy("node.tree").orderBy(
                desc("score"), desc("depth"), "node.id"
            )
        )
        leaves = leaves.withColumn("rank", rank).where(col("rank") <= branches)

    paths = leaves.selectExpr(
        "node.tree AS tree_id", "node.id AS leaf_id", "score", "node", "0L AS steps"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        expand_expr = f"inline(array(struct(node, steps), struct(above AS node, steps + {2**level} AS steps)))"
        paths = (
            paths.join(jump_table, "node", "left")
            .selectExpr(*_PATH_KEYS, "score", expand_expr)
            .where("node IS NOT NULL")
        )
    return paths


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    branches: int | None = 1,
) -> DataFrame:
    """Format each path from ``select_best_paths`` as one conversation.

    Each row has ``tree_id``, ``leaf_id``, ``score``, ``text`` and ``loss_spans``. Spans are code point offsets from
    ``start`` to ``end`` (exclusive) and cover the text of the trained roles, excluding template markers.
    """
    content = F.min(
        struct(
            "parent_id",
            _score_column(),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
    )
    header = concat(
        lit(template.before_role),
        template.escape(col("content.role")),
        lit(template.after_role),
    )
    body = template.escape(col("content.text"))
    turns = (
        messages.groupBy(_node_key("message_id").alias("node"))
        .agg(content.alias("content"))
        .join(select_best_paths(messages, branches), "node")
        .select(
            *_PATH_KEYS,
            "score",
            "steps",
            "content.role",
            header.alias("heading"),
            body.alias("body"),
        )
        .withColumn("turn", concat("heading", "body", lit(template.after_text)))
    )
    path_window = Window.partitionBy(*_PATH_KEYS).orderBy(desc("steps"))
    body_end = F.sum(length("turn")).over(path_window) - len(template.after_text)
    span = struct(
        (body_end - length("body")).cast("int").alias("start"),
        body_end.cast("int").alias("end"),
    )
    ordered_turns = sort_array(collect_list(struct("steps", "turn", "span")), asc=False)
    return (
        turns.withColumn("span", when(col("role").isin(*template.trained_roles), span))
        .groupBy(*_PATH_KEYS)
        .agg(F.max("score").alias("score"), ordered_turns.alias("turns"))
        .selectExpr(
            *_PATH_KEYS,
            "score",
            "array_join(turns.turn, '') AS text",
            "array_compact(turns.span) AS loss_spans",
        )
    )


def _compute_ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's ``depth`` and ``total`` score, and jump tables of ancestors 1, 2, 4... levels ``above``."""
    parent_key = when(
        col("own.parent_id").isNotNull(),
        struct("node.tree", col("own.parent_id").alias("id")),
    )
    current = materialize(
        messages.groupBy(_node_key("message_id").alias("node"))
        .agg(F.min(struct("parent_id", _score_column())).alias("own"))
        .select(
            "node",
            parent_key.alias("above"),
            lit(1).cast("long").alias("depth"),
            col("own.score").alias("total"),
        )
    )
    resolved = current.where("above IS NULL")
    jump_tables = []
    previous_count = None
    # Stop if an iteration resolves no messages: the remaining ones will never reach a root.
    while (
        pending_count := (pending := current.where("above IS NOT NULL")).count()
    ) not in (0, previous_count):
        jump_tables.append(pending.select("node", "above"))
        ancestors = resolved.union(pending).toDF(
            "above", "further", "upper_depth", "upper_total"
        )
        advanced = pending.join(ancestors, "above", "left").selectExpr(
            "node",
            "further AS above",
            "depth + nvl(upper_depth, 0) AS depth",
            "total + nvl(upper_total, 0) AS total",
        )
        current = materialize(advanced)
        previous_count = pending_count
        resolved = resolved.union(current.where("above IS NULL"))
    return resolved, jump_tables


def _node_key(id_column: str) -> Column:
    return struct(col("tree_id").alias("tree"), col(id_column).alias("id"))


def _score_column() -> Column:
    return zeroifnull(col("score").cast("double")).alias("score")
