"""Chat formatting by prefix-target expansion: one training example for every assistant turn."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketline.llm.frames import PARQUET_OPTIONS
from basketline.operators.skew import task_count

EXAMPLES_SCHEMA = (
    "conv_id long, n_turns int, text string, loss_start long, loss_end long,"
    " trainable boolean, is_complete boolean"
)
EXAMPLES_PER_TASK_ROW = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    To prevent control token injection, these markers and the ``reserved`` strings are escaped in
    roles and text by inserting a backslash after the first character: ``</s>`` becomes ``<\\/s>``.
    A token that already has backslashes there gets one more, which makes escaping reversible. All
    other text, including backslashes, is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|message|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        control_tokens = self._controls()
        first_chars = {token[:1] for token in control_tokens}
        for token in control_tokens:
            is_prefix = sum(other.startswith(token) for other in control_tokens) > 1
            if (
                len(token) < 2
                or "\\" in token
                or first_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {token!r} cannot be told from the others."
                )

    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def _escape_points(self) -> str:
        """A pattern for the first character of a control string, escaped or not."""
        parts = (
            (re.escape(token[0]), re.escape(token[1:])) for token in self._controls()
        )
        alternatives = (rf"{first}(?=\\*{rest})" for first, rest in parts)
        return f"({'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._escape_points(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{self._escape_points()}\\", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(rendered, self.role_end, 1)
            return F.struct(
                self.unescape(F.substring_index(role, self.turn_start, -1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(rendered, self.role_end, -1)).alias(
                    "text"
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self) -> Column:
        """Extract the original text covered by the loss mask of an ``expand_conversations`` row."""
        start = F.col("loss_start").cast("int")
        end = F.col("loss_end").cast("int")
        return self.unescape(F.substring("text", start + 1, end - start))


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each ``target_role`` turn produces one ``trainable`` example. Its ``text`` contains the first
    ``n_turns`` turns, ending with that reply. Its loss mask, the code points from ``loss_start`` up
    to ``loss_end``, covers only the reply's text. A conversation that does not end in a reply also
    produces a non-trainable example with an empty mask. As a result, exactly one example per
    conversation has ``is_complete`` set, and no turn is lost.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored.

    A conversation must fit in a single row, as its complete example does. The total size of its
    examples is quadratic in its length, so they are generated across multiple tasks.
    """
    conversations = (
        _render_turns(turns, template, target_role)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_turns", "rendered"))).alias(
                "turns"
            ),
            F.sort_array(F.collect_list("example")).alias("examples"),
        )
    )
    chunk_starts = F.sequence(
        F.lit(1), F.size("examples"), F.lit(EXAMPLES_PER_TASK_ROW)
    )
    chunks = conversations.withColumn("first", F.explode(chunk_starts)).select(
        "conv_id",
        "first",
        F.array_join("turns.rendered", "").alias("whole"),
        F.slice("examples", F.col("first"), EXAMPLES_PER_TASK_ROW).alias("examples"),
    )
    return (
        chunks.repartition(task_count(turns), "conv_id", "first")
        .select("conv_id", "whole", F.inline("examples"))
        .withColumn("text", F.left("whole", F.col("end").cast("int")))
        .select(
            "conv_id",
            "n_turns",
            "text",
            "loss_start",
            "loss_end",
            "trainable",
            "is_complete",
        )
    )


def _render_turns(
    turns: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    """Return each turn's ``rendered`` text and the ``example`` ending at that turn, if any."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    cleaned = turns.select(conv_id, "turn", role, text).filter("conv_id IS NOT NULL")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    numbered = cleaned.withColumn("n_turns", F.row_number().over(turn_window))

    header = template.header(F.col("role"))
    rendered = F.concat(
        header, template.escape(F.col("text")), F.lit(template.turn_end)
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("n_turns")
    with_offsets = numbered.withColumn("rendered", rendered).withColumns(
        {
            "end": F.sum(F.length("rendered")).over(cumulative_window),
            "trainable": F.col("role") == target_role,
            "is_complete": F.lead("n_turns").over(cumulative_window).isNull(),
        }
    )
    loss_end = F.col("end") - len(template.turn_end)
    text_start = F.col("end") - F.length("rendered") + F.length(header)
    example = F.struct(
        "n_turns",
        "end",
        F.when(F.col("trainable"), text_start).otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        "trainable",
        "is_complete",
    )
    ends_example = F.col("trainable") | F.col("is_complete")
    return with_offsets.select(
        "conv_id", "n_turns", "rendered", F.when(ends_example, example).alias("example")
    )


def write_examples(examples: DataFrame, path: str) -> None:
    """Write examples to a new Parquet folder.

    Snappy does not exploit the context shared by adjacent examples, so a row group takes about as
    much space in a reader's memory as it does on disk.
    """
    examples.write.options(**PARQUET_OPTIONS).parquet(path, compression="snappy")


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXAMPLES_SCHEMA).parquet(path)
