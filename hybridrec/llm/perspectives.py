"""Chat formatting from every participant's point of view.

A dialogue of several speakers is rendered once per speaker, with that speaker
as the assistant and all others as named users, so that one conversation
teaches each of its voices. Spans mark the characters a model should learn:
what the speaker in the assistant's place says. Only DataFrame functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.sources.tables import table_path

#: Turns per rendered part, by turn number; longer dialogues continue in the next part.
PART_TURNS = 128
NARRATOR = "system"


def escape_marks(text: Column) -> Column:
    """Put a backslash into every ``<|`` that a text holds, so that only real turns have marks.

    Earlier backslashes stay and get one more, so taking one out again restores the text.
    """
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _header(speaker: Column, perspective: Column) -> Column:
    role = F.when(speaker == NARRATOR, F.lit("system")).when(speaker.eqNullSafe(perspective), F.lit("assistant"))
    # a bar in a name would close the mark
    name = F.coalesce(F.concat(F.lit(" name="), F.regexp_replace(speaker, r"([\\|])", r"\\$1")), F.lit(""))
    return F.concat(F.lit("<|"), F.coalesce(role, F.concat(F.lit("user"), name)), F.lit("|>\n"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every dialogue once for each participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. Returns one row per dialogue, participant and part:
    ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and
    ``spans``, an array of ``(start, end)`` character positions, end exclusive,
    of the perspective's own words and the end mark after them. Marks within
    texts and names are escaped.

    Turns are ordered by number, then speaker, then text. Part ``p`` holds the
    turns numbered from ``p * part_turns``, so that no row gathers a whole
    long dialogue; a dialogue's parts in order make up its rendering. An exactly
    repeated turn counts once. ``system`` turns keep that role and have no
    perspective; a dialogue of only those gives no rows. Speakers without a name
    are one participant, null. A null text is empty, and other columns are ignored.

    Turns without a ``conv_id`` or a number have no place in a dialogue. Each
    makes a rendering of its own, for its speaker; unnumbered ones are in part -1.
    """
    turns = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long").alias("part"), "turn",
        F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("said"))
    spoken = ~F.col("speaker").eqNullSafe(F.lit(NARRATOR))
    turn = F.struct("turn", "speaker", "said")
    placed = turns.where("conv_id is not null and turn is not null").distinct()
    speakers = placed.where(spoken).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    alone = turns.where("conv_id is null or turn is null").where(spoken).select("conv_id", F.col("speaker").alias("perspective"), "part", F.array(turn).alias("turns"))
    rotated = parts.join(speakers, "conv_id").select("conv_id", "perspective", "part", "turns").union(alone)

    me = F.col("perspective")
    pieces = F.transform("turns", lambda t: F.struct(
        _header(t.speaker, me).alias("header"), F.concat(escape_marks(t.said), F.lit("<|end|>\n")).alias("body"), t.speaker.eqNullSafe(me).alias("own")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        start = state.at + F.length(piece.header)
        end = start + F.length(piece.body)
        # the line break after the end mark is layout, not speech
        span = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(piece.own, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return rotated.withColumn("pieces", pieces).select(
        "conv_id", "perspective", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda x: F.concat(x.header, x.body)), "").alias("text"),
        F.aggregate("pieces", nothing, advance, lambda state: state.spans).alias("spans"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored conversations, rendered for each of their participants with the spans to learn."""
    return rotate_perspectives(spark.read.parquet(table_path(tables_dir, "conversations")))
