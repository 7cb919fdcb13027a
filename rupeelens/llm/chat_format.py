"""Chat training text from many-sided conversations, once from every speaker's view.

A conversation of n speakers gives n dialogues. In each, one speaker is the
assistant whose words are learned, and all others are users who keep their
names; system messages stay as they are. The result has one row per dialogue
and message, so that a conversation of any length needs no task to hold it
whole: joined in order of ``turn``, the rendered messages of a dialogue are its
training text, and the masked spans are what the loss counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
#: Spark SQL format of a message: role line, content, end mark.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
_MARK, _ESCAPED = "<|im_", "<\\|im_"


def _escaped(text: Column) -> Column:
    """Text whose own marks are broken by a backslash, so that no message can end itself and open another."""
    return F.replace(text, F.lit(_MARK), F.lit(_ESCAPED))


def _rendered(role: Column, name: Column, content: Column) -> tuple[Column, Column]:
    """The head of a message (role and name) and its body (content and end mark)."""
    head = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), _escaped(name)), F.lit("")), F.lit("\n"))
    return head, F.concat(_escaped(content), F.lit(CLOSE))


def rotate_perspectives(conversations: DataFrame, speaker: str = "role") -> DataFrame:
    """Every message of ``conversations`` from the view of every speaker of its conversation.

    Takes conv_id, turn, text and the ``speaker`` column; returns conv_id,
    perspective (the speaker who is the assistant), turn, role, name (of other
    speakers), rendered, and mask_start and mask_end: the span of ``rendered``
    in characters that is learned (both 0 where nothing is).

    A null speaker counts as ``unknown``, null text as empty; white space
    around names is dropped and inside them becomes one space. Marks inside
    names and texts are escaped. A conversation with system messages alone gives no
    rows. Repeated rows stay repeated. Messages without a conv_id belong to no
    conversation and are left out.
    """
    who = F.coalesce(F.nullif(F.trim(F.regexp_replace(speaker, r"\s+", " ")), F.lit("")), F.lit("unknown"))
    messages = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", who.alias("_who"), F.coalesce("text", F.lit("")).alias("_text")
    )
    # One row per conversation and speaker, combined before the shuffle.
    speakers = (
        messages.where(F.col("_who") != SYSTEM).groupBy("conv_id", F.col("_who").alias("perspective")).agg(F.count("*").alias("_n")).drop("_n")
    )
    learned = F.col("_who") == F.col("perspective")
    role = F.when(learned, "assistant").when(F.col("_who") == SYSTEM, SYSTEM).otherwise("user")
    name = F.when(F.col("role") == "user", F.col("_who"))
    head, body = _rendered(F.col("role"), F.col("name"), F.col("_text"))
    return (
        messages.join(speakers, "conv_id")
        .withColumn("role", role)
        .withColumn("name", name)
        .select(
            "conv_id",
            "perspective",
            "turn",
            "role",
            "name",
            F.concat(head, body).alias("rendered"),
            F.when(learned, F.length(head)).otherwise(0).alias("mask_start"),
            F.when(learned, F.length(head) + F.length(body)).otherwise(0).alias("mask_end"),
        )
    )
