"""Preference examples for training on pairs of conversations, one chosen and one rejected.

Both conversations begin alike. Their longest common run of turns is rendered once, as the prompt; what
follows in each is its completion. Only what the assistant says in a completion is to be learned, so each
completion comes with the spans of these texts, and all else in it is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Before and after each turn; the first has the role filled in.
TURN_START, TURN_END = "<|%s|>\n", "<|end|>\n"
#: Whose turns are learned.
LEARNED_ROLE = "assistant"


def _conversations(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row for each conversation with its turns in order; a null role or text counts as empty."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(turn)).alias(name))


def _start(turn: Column) -> Column:
    return F.format_string(TURN_START, turn["role"])


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_start(t), t["text"], F.lit(TURN_END))), "")


def _learned(turns: Column) -> Column:
    """Spans (start, end) in the rendered turns, in code points, of what is learned: the text and the end mark."""
    spans = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.char_length(_start(turn))
        end = start + F.char_length(turn["text"]) + len(TURN_END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"),
        )

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), spans.alias("spans")), step, lambda done: done["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Pair the conversations that have the same ``key`` in two tables of turns (``key``, ``turn``, ``role``, ``text``).

    Returns ``key``, ``prompt_turns``, ``prompt``, and for each side its completion and the spans learned in it.
    Turns count as equal if number, role and text are. Of two equal conversations all is prompt, and the completions
    are empty. Conversations without key or without counterpart make no example. Repeated turns stay.
    """
    both = _conversations(chosen, key, "chosen").join(_conversations(rejected, key, "rejected"), "key")
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return (
        both.withColumn("prompt_turns", (F.when(differs > 0, differs).otherwise(F.least(F.size("chosen"), F.size("rejected")) + 1) - 1).cast("int"))
        .withColumn("prompt", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))))
        .withColumns({side: rest(side) for side in ("chosen", "rejected")})
        .select(
            F.col("key").alias(key), "prompt_turns", "prompt",
            _rendered(F.col("chosen")).alias("chosen"), _learned(F.col("chosen")).alias("chosen_learned"),
            _rendered(F.col("rejected")).alias("rejected"), _learned(F.col("rejected")).alias("rejected_learned"),
        )
    )
