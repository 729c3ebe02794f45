"""Chat transcripts as training text, built and read back with Spark expressions only.

A message is the run of adjacent turns of one role::

    <|start|>role
    text of its first turn<|next|>text of its second turn<|end|>

Texts may hold anything, markers included: a backslash becomes two, and
``<|`` becomes ``<\\|``, so that markers never occur inside a text and every
text can be restored.  Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|start|>", "<|next|>", "<|end|>\n"
SEGMENTS = "array<struct<text:string,loss:boolean>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment(text: Column | str, loss: Column | bool = False) -> Column:
    return F.struct((text if isinstance(text, Column) else F.lit(text)).alias("text"),
                    (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def _message(turns: Column, trained_role: str) -> Column:
    """The segments of adjacent turns that share a role."""
    role = turns[0]["role"]
    texts = F.flatten(F.transform(turns, lambda t: F.array(
        _segment(NEXT), _segment(escape(t["text"]), role == trained_role))))
    # The first text follows the header instead of a separator.
    header = _segment(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")))
    return F.concat(F.array(header), F.slice(texts, 2, F.size(texts) - 1), F.array(_segment(END)))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Format every conversation, with a mask of what a model is trained to say.

    Turns are taken in order of their number, a missing number first; turns with
    one number are ordered by role and text, and repeated rows stay repeated.  A
    missing text or role counts as empty.  Rows without an id form one
    conversation.  No rows give no conversations; other columns are ignored.
    A conversation is one row of the result, so it must fit into a row.

    Returns:
        The id column and ``segments``, pieces of text with the flag ``loss``.  Joined, they are the
        formatted conversation; each text of ``trained_role`` is one piece, the only ones with a loss.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Where the role changes, counted from 1; one more border lies behind the last turn.
    place = F.sequence(F.lit(1), F.size("turns"))
    changes = F.filter(place, lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    cut = sorted_turns.select(id_column, "turns", F.concat(changes, F.array(F.size("turns") + 1)).alias("cuts"))
    runs = F.transform(F.slice("cuts", 1, F.size("cuts") - 1),
                       lambda first, i: F.slice("turns", first, F.get("cuts", i + 1) - first))
    messages = F.transform(runs, lambda run: _message(run, trained_role))
    return cut.select(id_column, F.flatten(messages).cast(SEGMENTS).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    messages = F.split(formatted, r"<\|end\|>\n")
    heads = F.transform(F.slice(messages, 1, F.size(messages) - 1), lambda m: F.split(m, "\n", 2))
    return F.flatten(F.transform(heads, lambda m: F.transform(
        F.split(m[1], r"<\|next\|>"),
        lambda text: F.struct(F.url_decode(F.substring(m[0], len(START) + 1, 1 << 30)).alias("role"), unescape(text).alias("text")))))


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Turns and trained text as read back from formatted conversations, as counts and SHA-256 digests."""
    read = formatted.select(id_column, formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    turns = read.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
