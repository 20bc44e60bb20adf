"""Formatting pairs of conversations for preference training.

A pair has a chosen and a rejected conversation that begin alike. The turns before the
first difference are the prompt, rendered once. What follows on either side is its
completion, of which only the assistant's turns are trained on.

Conversations stay one row a turn, so that none has to fit into a single row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render_turn(role: F.Column, text: F.Column) -> F.Column:
    """One turn between markers. A marker inside a text or role is broken up, so that it can't forge a turn."""
    plain = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<\|", "< |")
    return F.concat(F.lit("<|"), plain(role), F.lit("|>\n"), plain(text), F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Prompt and paired completions of ``turns`` (pair_id, side, turn, role, text), one row a turn.

    ``side`` is ``chosen`` or ``rejected``; other rows are left out. Returns pair_id, part
    (``prompt``, ``chosen`` or ``rejected``), turn, rendered, and trained, the loss mask.
    Turns are equal if role and text are, nulls included. If one conversation goes on where
    the other ends, the shorter has no completion. Of repeated rows for a turn the one that
    sorts first counts.
    """
    said = F.struct("role", "text")
    side = lambda name: F.min(F.when(F.col("side") == name, said)).alias(name)
    both = turns.where("side in ('chosen', 'rejected')").groupBy("pair_id", "turn").agg(side("chosen"), side("rejected"))
    differ = both.where(~F.col("chosen").eqNullSafe(F.col("rejected")))
    first = differ.groupBy("pair_id").agg(F.min(F.struct(F.coalesce("turn", F.lit(-1)))).alias("first"))
    first = first.select(F.col("pair_id").alias("_pair"), F.col("first.col1").alias("first"))
    marked = both.join(first, F.col("pair_id").eqNullSafe(F.col("_pair")), "left")
    in_prompt = F.col("first").isNull() | (F.coalesce("turn", F.lit(-1)) < F.col("first"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), said.alias("said"))
    parts = F.when(in_prompt, F.array(part("prompt", F.col("chosen")))).otherwise(F.array(part("chosen", F.col("chosen")), part("rejected", F.col("rejected"))))
    rows = marked.select("pair_id", "turn", F.inline(parts)).where("said is not null")
    trained = (F.col("part") != "prompt") & F.coalesce(F.col("said.role") == TRAINED_ROLE, F.lit(False))
    return rows.select("pair_id", "part", "turn", render_turn(F.col("said.role"), F.col("said.text")).alias("rendered"), trained.alias("trained"))
