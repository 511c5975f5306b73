"""Chat formatting: one rendering of a dialogue for every participant.

In the rendering of participant P, the turns of P are those of the assistant and
count for the loss; all others speak as users under their own names; system turns
stay system turns. A dialogue of n participants so gives n training texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A dialogue is rendered in parts of at most so many turn numbers, which bounds a row.
TURNS_PER_PART = 64
UNKNOWN_SPEAKER = "unknown"


def _header(message: Column) -> Column:
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), message["name"])).otherwise("")
    return F.concat(F.lit("<|im_start|>"), message["role"], name, F.lit("\n"))


def _body(message: Column) -> Column:
    return F.concat(message["text"], F.lit("<|im_end|>\n"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each dialogue of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) for each participant.

    Participants are the distinct roles but ``system``. Returns ``conv_id``, ``perspective``,
    ``part`` (turns 0-63, 64-127, ...), ``messages`` (turn, role, name, text, trained),
    ``rendered``, and ``loss_spans``: the character ranges of ``rendered``, end excluded, that
    count for the loss, which are the assistant's words and end marks.

    Parts after the first open with the first part's system turns once more, so that each has its instructions.

    Equal turn numbers are ordered by role and text. Exactly repeated rows are rendered once. A
    NULL role speaks as user ``unknown`` and is no participant, a NULL text is empty, NULL turns
    form a last part of their own (-1), rows without ``conv_id`` belong to no dialogue, and a
    dialogue of system turns alone has no rendering. Other columns are ignored.
    """
    said = (turns.where(F.col("conv_id").isNotNull())
            .select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).alias("part"))
            .distinct())
    later = said.where("part > 0").select("conv_id", "part").distinct()
    said = said.unionByName(said.where("part = 0 AND speaker = 'system'").drop("part").join(later, "conv_id"))
    people = said.where(F.col("speaker") != "system").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    system = F.coalesce(F.col("speaker") == "system", F.lit(False))
    message = F.struct(
        "turn",
        F.when(own, "assistant").when(system, "system").otherwise("user").alias("role"),
        F.when(~own & ~system, F.coalesce("speaker", F.lit(UNKNOWN_SPEAKER))).alias("name"),
        "text",
        own.alias("trained"))
    dialogues = (said.join(people, "conv_id").groupBy("conv_id", "perspective", "part")
                 .agg(F.sort_array(F.collect_list(message)).alias("messages")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(done: Column, m: Column) -> Column:
        begin = done["at"] + F.length(_header(m))
        end = begin + F.length(_body(m)) - 1
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["trained"], F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return dialogues.select(
        "conv_id", "perspective", "part", "messages",
        F.array_join(F.transform("messages", lambda m: F.concat(_header(m), _body(m))), "").alias("rendered"),
        F.aggregate("messages", nothing, extend, lambda done: done["spans"]).alias("loss_spans"))
