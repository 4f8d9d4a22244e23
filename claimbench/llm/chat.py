"""Chat transcripts for training, rebuilt from a log of events and rendered with a loss mask.

The log holds, for each message of a conversation, streamed pieces of text, edits that replace
the text so far, and regenerations that start it anew. Final messages are rendered between
control strings; the same strings inside texts are escaped so that they can't end a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into those that have some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into messages: conv_id, message, role, text.

    ``events`` has conv_id, seq, message (its place in the conversation), role, kind (`delta`:
    text to append, `edit`: text to replace what there is, `regenerate`: start again) and text.
    Events are taken in the order of seq, ties by kind and text; an event logged twice under one
    seq counts once. Null texts are empty and null roles are left to other events of the
    message; other kinds are ignored. Other columns are ignored.
    """
    log = events.where(F.col("kind").isin("delta", "edit", "regenerate")).groupBy("conv_id", "message")
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = log.agg(F.max("role").alias("role"), F.sort_array(F.collect_set(event)).alias("log"))
    # Only what follows the last edit or regeneration counts.
    resets = F.transform("log", lambda x, i: F.when(x["kind"] != "delta", i + 1).otherwise(1))
    folded = folded.withColumn("log", F.slice("log", F.array_max(resets), F.size("log")))
    texts = F.transform("log", lambda x: F.when(x["kind"] == "regenerate", "").otherwise(x["text"]))
    return folded.select("conv_id", "message", "role", F.array_join(texts, "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) that together are the transcript.

    Loss is true for the text of assistant messages and false for all else. Roles are written
    URL-encoded, which leaves plain names as they are; a null role or text is empty. A transcript
    is one value, so a conversation must fit into one row.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), no),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(f"{END}\n"), no),
    ))
    return turns.select("conv_id", F.flatten(segments).alias("segments"))


def parse(transcript: Column) -> Column:
    """Role and text of each turn of a transcript, unescaped: the reverse of ``render``."""
    turns = F.slice(F.split(transcript, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
    ))


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of its turns and of the text under the loss mask, all read from ``segments``."""
    whole = transcripts.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))
    read = whole.select(
        "conv_id",
        parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
