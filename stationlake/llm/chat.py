"""Chat training texts from every participant's perspective.

For each participant of a dialogue the whole dialogue is rendered with that speaker as the assistant
and all others as named users, very long dialogues in consecutive parts. The masks mark what the
model should learn to say.
System turns stay system turns and are nobody's perspective.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import table

PART_TURNS = 256
SYSTEM = "system"

#: Renders ``turns`` (sorted) for ``perspective``: the text so far, and the spans that the speaker said.
RENDER_SQL = """
aggregate(
  turns,
  named_struct('text', '', 'masks', CAST(array() AS array<struct<start:int,end:int>>)),
  (done, t) -> named_struct(
    'text', concat(done.text, t.open[CAST(t.speaker <=> perspective AS INT)], t.said),
    'masks', if(t.speaker <=> perspective,
      concat(done.masks, array(named_struct(
        'start', length(done.text) + length(t.open[1]),
        'end', length(done.text) + length(t.open[1]) + length(t.said) - 1))),
      done.masks)))
"""


def rotate_perspectives(turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text") -> DataFrame:
    """``(dialogue, perspective, part, text, masks)``, one row per participant and part.

    A part holds the turns numbered within the same ``PART_TURNS``, so long dialogues never meet
    in one task; parts in order make up the dialogue. Turns without a number come last, in a part
    whose number is null. Turns that share a number are ordered by speaker and text, and repeated
    rows stay. A turn without a speaker is said by the user ``unknown``, who has no perspective. A
    null text is empty. Marks of the format inside a text are broken up with a blank. ``masks`` are
    character spans of the text, from the first character said to the end mark, inclusive.
    """
    said = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(F.coalesce(F.col(speaker), F.lit("unknown")), r"[\s<>|]+", "_")
    other = F.when(F.col(speaker) == SYSTEM, F.lit("<|im_start|>system\n")).otherwise(
        F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n")))
    message = F.struct(
        F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.concat(said, F.lit("<|im_end|>\n")).alias("said"),
        F.array(other, F.lit("<|im_start|>assistant\n")).alias("open"))
    rows = turns.select(F.col(dialogue).alias("dialogue"), F.floor(F.col(turn) / PART_TURNS).alias("part"),
                        message.alias("message"))
    parts = rows.groupBy("dialogue", "part").agg(F.array_sort(F.collect_list("message")).alias("turns"))
    participants = (rows.select("dialogue", F.col("message.speaker").alias("perspective"))
                    .where(F.col("perspective") != SYSTEM).distinct())
    return parts.join(participants, parts["dialogue"].eqNullSafe(participants["dialogue"])).select(
        parts["dialogue"].alias(dialogue), "perspective", "part", F.expr(RENDER_SQL).alias("done")
    ).select(dialogue, "perspective", "part", "done.text", "done.masks")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's perspective."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))
