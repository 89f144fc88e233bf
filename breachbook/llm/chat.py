"""Convert reply trees into training conversations.

A message has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Every root-to-leaf
path is a candidate conversation. Paths are computed on ids alone by pointer jumping: self-joins
that double the jump length each time. Only texts on selected paths are shuffled by conversation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachbook.llm.chat_template import ChatTemplate
from breachbook.operators.aggregates import union_all
from breachbook.operators.filters import drop_nulls
from breachbook.operators.joins import broadcast_if_small
from breachbook.operators.ordering import scan_in_order
from breachbook.operators.ranking import first_per_group
from breachbook.session import stage, temporary_stages

_MESSAGE_KEYS = ["conv_id", "message_id"]
_PATH_KEYS = ["conv_id", "leaf_id"]
_LAST_TURN = 2**63 - 1
# Turns are linked in segments of 2**_SEGMENT_BITS consecutive turn numbers.
_SEGMENT_BITS = 16


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as single-branch conversations.

    Each turn replies to the previous one, and a null turn is treated as the maximum long. Rows
    with the same turn are all kept, including duplicates, ordered by role and then text with nulls
    last. Rows with a null `conv_id` are dropped. Otherwise behaves like `format_conversations`.
    """
    message_id = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias(
        "message_id"
    )
    rows = drop_nulls(turns, ["conv_id"]).select("conv_id", message_id, "role", "text")
    ids = (
        rows.select(_MESSAGE_KEYS)
        .distinct()
        .withColumn("backwards", F.bitwise_not("message_id"))
    )
    segment = F.shiftright("backwards", _SEGMENT_BITS)
    parent = {"parent_id": F.col("message_id")}
    linked = scan_in_order(
        ids, ["conv_id"], ["backwards"], segment, {}, following=parent
    )
    tree = linked.select(
        *_MESSAGE_KEYS, "parent_id", F.lit(None).cast("double").alias("score")
    )
    return _format_paths(_turns_on_best_paths(tree, rows, 1), template, loss_role)


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format the top `branches` paths of each tree, ranked by mean message score.

    Returns `conv_id`, `branch` (1-based), `leaf_id`, `score`, the `formatted` text and
    `loss_spans`: the `start` (0-based) and `length`, in code points, of each `loss_role` text.

    Null and NaN scores are ignored, unscored paths rank last, and the smaller leaf id breaks ties.
    A null role or text is treated as empty. A message with a null or missing parent is a root.
    Rows are deduplicated on (`conv_id`, `message_id`), taking the minimum parent, score and
    (role, text) pair. Rows with a null key are dropped, as are messages in a cycle and their
    descendants. Other columns are ignored.
    """
    by_message = drop_nulls(messages, _MESSAGE_KEYS).groupBy(_MESSAGE_KEYS)
    # Decimal sums are order-independent, which keeps ties deterministic.
    score = F.min(F.col("score").try_cast("decimal(28,12)")).alias("score")
    tree = by_message.agg(F.min("parent_id").alias("parent_id"), score)
    texts = by_message.agg(F.min(F.struct("role", "text")).alias("said"))
    turns = _turns_on_best_paths(tree, texts.select(*_MESSAGE_KEYS, "said.*"), branches)
    return _format_paths(turns, template, loss_role)


def digest_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return sizes and hashes of their turns and loss text."""
    parsed = conversations.select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        template.masked_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def root_to_leaf_paths(tree: DataFrame) -> DataFrame:
    """Return one row per message and `leaf_id` in its subtree, with the `distance` between them.

    `tree` must be materialized and have unique message keys. A path of n messages takes log2(n)
    joins, and is excluded from further joins once complete.
    """
    parents = tree.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = tree.select(_MESSAGE_KEYS).join(parents, _MESSAGE_KEYS, "anti")
    origin = F.col("message_id").alias("origin")
    max_tree_size = tree.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    # Each row points from an `origin` up to a message. Path steps from a leaf have a `distance`.
    # Rows with a null distance are jump pointers from any message, all of length `stride`.
    steps = leaves.select(
        *_MESSAGE_KEYS, origin, F.lit(0).cast("long").alias("distance")
    )
    jumps = tree.select("conv_id", F.col("parent_id").alias("message_id"), origin)
    with temporary_stages(tree.sparkSession) as stage_temp:
        rows, stride = stage_temp(steps.unionByName(jumps, allowMissingColumns=True)), 1
        path_parts = [rows.filter(F.col("distance") == 0)]
        while (
            not (jumps := rows.filter(F.isnull("distance"))).isEmpty()
            and stride <= max_tree_size
        ):
            rows = stage_temp(_pointer_jump(rows, jumps, stride))
            path_parts.append(rows.filter(F.col("distance") >= stride))
            stride *= 2
        # Any remaining jump is longer than the largest tree, so it must lead into a cycle.
        paths = stage_temp(union_all(path_parts)).join(
            jumps, ["conv_id", "origin"], "anti"
        )
        return stage(
            paths.join(tree, _MESSAGE_KEYS).withColumnRenamed("origin", "leaf_id")
        )


def _pointer_jump(rows: DataFrame, jumps: DataFrame, stride: int) -> DataFrame:
    """Advance each row by one jump. Path steps that advance also keep their original row."""
    targets = jumps.select(
        "conv_id",
        F.col("origin").alias("message_id"),
        F.col("message_id").alias("target"),
    )
    distance = F.col("distance")
    advanced = F.struct(
        F.col("target").alias("message_id"), (distance + stride).alias("distance")
    )
    with_original = F.array(advanced, F.struct("message_id", distance))
    next_rows = F.when(distance.isNull(), F.array(advanced)).otherwise(with_original)
    return rows.join(targets, _MESSAGE_KEYS).select(
        "conv_id", "origin", F.inline(next_rows)
    )


def _turns_on_best_paths(tree: DataFrame, texts: DataFrame, branches: int) -> DataFrame:
    """Return each `role` and `text` once per selected path containing it, with sort key `place`.

    Unselected texts are filtered out first, so a huge tree never ends up in a single task. The
    rest are shuffled once by conversation, and all later grouping by path reuses that partitioning.
    """
    tree = stage(tree)
    steps = root_to_leaf_paths(tree)
    paths = steps.groupBy(_PATH_KEYS).agg(F.avg("score").cast("double").alias("score"))
    order_by = [F.desc_nulls_last("score"), F.asc("leaf_id")]
    top_paths = first_per_group(paths, ["conv_id"], order_by, branches, "branch")
    step = F.struct("branch", "leaf_id", "score", "distance").alias("step")
    selected = stage(
        steps.drop("score").join(top_paths, _PATH_KEYS).select(*_MESSAGE_KEYS, step)
    )
    excluded = stage(tree.select(_MESSAGE_KEYS).join(selected, _MESSAGE_KEYS, "anti"))

    content = F.struct(F.isnull("role"), "role", F.isnull("text"), "text").alias("said")
    filtered = texts.join(broadcast_if_small(excluded), _MESSAGE_KEYS, "anti").select(
        *_MESSAGE_KEYS, content
    )
    combined = filtered.unionByName(selected, allowMissingColumns=True).repartition(
        "conv_id"
    )
    messages = combined.groupBy(_MESSAGE_KEYS).agg(
        F.collect_list("step").alias("steps"),
        F.sort_array(F.collect_list("said")).alias("said"),
    )
    turns = messages.select("conv_id", "steps", F.posexplode("said"))
    path_turns = turns.select(
        "conv_id", "pos", "col.role", "col.text", F.inline("steps")
    )
    return path_turns.withColumn("place", F.struct(-F.col("distance"), "pos"))


def _format_paths(
    turns: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    turns = turns.withColumn("text", template.escape(F.col("text")))
    formatted_turn = F.concat(
        template.opening(F.col("role")), "text", F.lit(template.turn_end)
    )
    turns = turns.withColumn("whole", formatted_turn)
    end_offset = F.sum(F.length("whole")).over(
        Window.partitionBy(_PATH_KEYS).orderBy("place")
    )
    turns = turns.withColumn(
        "start", end_offset - len(template.turn_end) - F.length("text")
    )

    span = F.struct(
        F.col("start").cast("int").alias("start"), F.length("text").alias("length")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "whole")))
    loss_spans = F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span)))
    return turns.groupBy("conv_id", "branch", "leaf_id", "score").agg(
        F.array_join(sorted_turns["whole"], "").alias("formatted"),
        loss_spans.alias("loss_spans"),
    )
