"""Format preference pairs as a shared prompt and two completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import null_safe_join, run_staged_job
from lendsight.operators.ordering import OrderedRows
from lendsight.session import pinned

SIDES = ("chosen", "rejected")
TURNS_PER_PAGE = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start``, role, newline, text, ``end``, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.start), self._disarmed(turn["role"]), F.lit("\n"))

    def rendered(self, turn: Column) -> Column:
        return F.concat(
            self.header(turn), self._disarmed(turn["text"]), F.lit(f"{self.end}\n")
        )

    def _disarmed(self, content: Column) -> Column:
        """Escape turn markers by inserting a space, so content cannot open or close a turn."""
        for marker in (self.start, self.end):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")
            )
        return content


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_page: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Format rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``.
    The remaining turns become ``chosen`` and ``rejected``. Their loss masks list zero-based,
    end-exclusive character spans covering the trained role's texts and end markers.
    ``is_trainable`` is true when both completions have at least one such span.

    Each pair produces one row with ``page`` 0. Pairs longer than ``turns_per_page`` turns continue
    on further pages, whose texts can be concatenated, so no task has to hold a whole conversation.

    Turns are aligned by position, not turn number. Null numbers sort first, ties are broken by role
    and text, and rows are deduplicated. Null text defaults to empty and a null role to
    ``missing_role``. Rows with a null ``pair_id`` or an invalid ``side`` are dropped. A side that
    is missing, or is a prefix of the other, has an empty completion. Other columns are ignored.
    """
    pages = run_staged_job(
        turns.sparkSession, lambda: _paginate_turns(turns, template, turns_per_page)
    )
    # Only pairs that fill a page need another shuffle to aggregate across their pages.
    is_single_page = (F.col("page") == 0) & (
        F.greatest(*map(F.size, SIDES)) < turns_per_page
    )
    multi_page = pages.filter(~is_single_page)
    last_reply_cols = [f"last_{side}_reply" for side in SIDES]
    pair_summaries = multi_page.groupBy("pair_id").agg(
        F.min("fork").alias("fork"),
        *(F.max(name).alias(name) for name in last_reply_cols),
    )
    enriched_pages = null_safe_join(
        multi_page.drop("fork", *last_reply_cols), pair_summaries, "pair_id"
    )
    has_loss = (
        F.coalesce(F.col(name) >= F.col("fork"), F.lit(False))
        for name in last_reply_cols
    )

    def is_shared(turn: Column) -> Column:
        return F.coalesce(turn["position"] < F.col("fork"), F.lit(True))

    def render_turns(col_name: str) -> Column:
        return F.array_join(F.transform(col_name, template.rendered), "").alias(
            col_name
        )

    completions = {
        side: F.filter(side, lambda turn: ~is_shared(turn)) for side in SIDES
    }
    return (
        pages.filter(is_single_page)
        .unionByName(enriched_pages)
        .withColumns({"prompt": F.filter("chosen", is_shared), **completions})
        .select(
            "pair_id",
            "page",
            F.size("prompt").alias("prompt_turns"),
            *map(render_turns, ("prompt", *SIDES)),
            *(
                _loss_spans(F.col(side), template).alias(f"{side}_mask")
                for side in SIDES
            ),
            F.least(*has_loss).alias("is_trainable"),
        )
    )


def _paginate_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_page: int
) -> DataFrame:
    """Group turns by pair and page, with the first mismatch (``fork``) and last reply positions."""
    side = F.col("side")
    # Deduplicate turns shared by both sides before the shuffle.
    unique_turns = pinned(
        turns.filter(F.col("pair_id").isNotNull() & side.isin(*SIDES))
        .groupBy(
            "pair_id",
            "turn",
            F.coalesce("role", F.lit(template.missing_role)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .agg(*(F.max((side == name).cast("int")).alias(f"in_{name}") for name in SIDES))
    )
    ordered = OrderedRows.per_key(unique_turns, "pair_id", ["turn", "role", "text"])
    numbered = ordered.with_running_sums(
        {name: F.col(f"in_{name}") for name in SIDES}
    ).rows
    positions = F.array(
        *(F.when(F.col(f"in_{name}") == 1, F.col(name) - 1) for name in SIDES)
    )
    exploded_positions = F.posexplode(positions).alias("side", "position")
    turn = F.struct("position", "role", "text")
    mismatch_positions = F.zip_with(
        *SIDES,
        lambda left, right: F.when(
            ~left.eqNullSafe(right), F.coalesce(left, right).position
        ),
    )

    def get_last_reply_position(name: str) -> Column:
        replies = F.filter(name, lambda turn: turn["role"] == template.trained_role)
        return F.array_max(replies["position"])

    return (
        numbered.select("pair_id", "role", "text", exploded_positions)
        .filter(F.col("position").isNotNull())
        .groupBy("pair_id", F.floor(F.col("position") / turns_per_page).alias("page"))
        .agg(
            *(
                F.sort_array(F.collect_list(F.when(side == side_index, turn))).alias(
                    name
                )
                for side_index, name in enumerate(SIDES)
            )
        )
        .withColumn("fork", F.array_min(mismatch_positions))
        .withColumns(
            {f"last_{name}_reply": get_last_reply_position(name) for name in SIDES}
        )
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        turn_end = acc["length"] + F.length(template.rendered(turn))
        text_start = acc["length"] + F.length(template.header(turn))
        span = F.struct(text_start.alias("start"), (turn_end - 1).alias("end"))
        appended = F.array_append(acc["spans"], span)
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(turn_end.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans)["spans"]
