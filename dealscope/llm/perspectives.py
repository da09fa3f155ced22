"""Dialogues rendered once from the perspective of each participant.

For every participant the dialogue is told with that speaker as the assistant and
all others as named users, so one conversation trains the model to speak for each
of them.  The mask selects what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table

#: Roles that instruct the speakers and don't take part themselves.
CONTEXT_ROLES = ("system", "tool", "developer")


def escaped_text(text: Column) -> Column:
    """``text`` without markers of its own: ``<|`` gets a second bar, which no marker has."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def escaped_name(name: Column) -> Column:
    """``name`` with a percent code for each character that could end a header, and for the percent sign."""
    for sign, code in (("%", "%25"), ("|", "%7C"), ("\n", "%0A"), ("\r", "%0D")):
        name = F.replace(name, F.lit(sign), F.lit(code))
    return name


def perspectives(turns: DataFrame, context_roles: tuple[str, ...] = CONTEXT_ROLES) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) told by each participant of their conversation.

    One row for each turn and perspective: ``assistant`` is the participant who
    speaks as the assistant; ``rendered`` is the turn as the model reads it, and the
    dialogue is these strings in the order of ``turn`` and ``text``.  Characters
    ``mask_start`` to ``mask_end`` of it are trained on; they are empty for other
    speakers' turns.  A turn stays a row of its own, so a conversation of any length
    is never gathered in one place.

    Speakers are told apart by ``role``, exactly as written.  Turns in
    ``context_roles`` or without a role are context in every perspective.  NULL texts
    are empty.  Markers inside texts and names are escaped, reversibly, so that nobody
    can write a turn in another's name.  Repeated rows stay repeated, and conversations without participants
    or without a conv_id have no perspective.
    """
    turns = turns.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    takes_part = F.col("role").isNotNull() & ~F.col("role").isin(*context_roles)
    speakers = turns.where(takes_part).select("conv_id", F.col("role").alias("assistant")).distinct()
    kind = (
        F.when(~F.coalesce(takes_part, F.lit(False)), F.coalesce("role", F.lit("system")))
        .when(F.col("role") == F.col("assistant"), "assistant")
        .otherwise("user")
    )
    told = turns.join(speakers, "conv_id").select(
        "conv_id", "assistant", "turn", kind.alias("role"),
        F.when(kind == "user", F.col("role")).alias("name"), F.coalesce("text", F.lit("")).alias("text"),
    )
    header = F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), escaped_name(F.col("name"))), F.lit("")), F.lit("|>\n"))
    start, body = F.char_length(header), escaped_text(F.col("text"))
    return told.select(
        "*", F.concat(header, body, F.lit("<|end|>\n")).alias("rendered"), start.alias("mask_start"),
        F.when(F.col("role") == "assistant", start + F.char_length(body) + len("<|end|>")).otherwise(start).alias("mask_end"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, told by each of its participants."""
    return perspectives(read_table(spark, folder, "conversations"))
