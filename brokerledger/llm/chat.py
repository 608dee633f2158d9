"""Chat logs to training text: fold events into final messages, then render them.

A log holds events: text streamed in pieces, edits, and replies started anew.
Logs are partitioned by conversation, sorted by sequence and folded into the
messages as they stood at the end.  The template marks turns with control
strings; the same strings inside a message are escaped, so the rendered text
can be read back without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Kinds of events.
DELTA = "delta"            # adds text to a message
EDIT = "edit"              # replaces the message's text
REGENERATE = "regenerate"  # drops the text; a new reply streams in
DELETE = "delete"          # takes the message out


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Write a role on one line without control strings."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, first_seq, message_id, role, text) of an event log.

    ``events`` has conv_id, seq, message_id, kind, role and text.  A message
    starts where its first event stands and keeps the first role given.  Its
    text is what was added since the last edit or restart, the edit's own text
    included.  Events with equal seq apply in the order of kind, then text; a
    null seq comes last; null texts count as empty; an unknown or null kind
    adds text.  Events of one message meet before those of a conversation do,
    so a busy conversation is folded by many tasks.
    """
    order = [F.col("seq").isNull().alias("late"), F.col("seq"), F.coalesce("kind", F.lit(DELTA)).alias("kind"),
             F.coalesce("text", F.lit("")).alias("text"), F.col("role")]
    log = F.sort_array(F.collect_list(F.struct(*order)))
    empty = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(False).alias("gone"))

    def apply(m: Column, e: Column) -> Column:
        anew = e["kind"].isin(EDIT, REGENERATE)
        piece = F.when(e["kind"].isin(REGENERATE, DELETE), F.lit("")).otherwise(e["text"])
        return F.struct(F.when(anew, F.array(piece)).otherwise(F.concat(m["pieces"], F.array(piece))).alias("pieces"),
                        (e["kind"] == DELETE).alias("gone"))

    # One piece, the usual case, needs no fold.
    plain = (F.size("log") == 1) & ~F.col("log")[0]["kind"].isin(REGENERATE, DELETE)
    folded = F.aggregate("log", empty, apply, lambda m: F.when(m["gone"], F.lit(None)).otherwise(F.array_join(m["pieces"], "")))
    return (events.groupBy("conv_id", "message_id").agg(log.alias("log"))
            .select("conv_id", F.col("log")[0]["late"].alias("late"), F.col("log")[0]["seq"].alias("first_seq"), "message_id",
                    F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0)).alias("role"),
                    F.when(plain, F.col("log")[0]["text"]).otherwise(folded).alias("text"))
            .filter("text IS NOT NULL"))


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as a log with one event for each row.

    Each row is a message of its own, repeated rows and rows sharing a turn included.
    """
    repeat = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return turns.select("conv_id", F.col("turn").alias("seq"), F.struct("turn", repeat.alias("repeat")).alias("message_id"),
                        F.lit(DELTA).alias("kind"), "role", "text")


def render(messages: DataFrame) -> DataFrame:
    """Formatted text of each conversation, with the spans a model is trained on.

    ``loss_spans`` lists (turn, start, end): code points start..end-1 of that
    rendered turn, the text of an assistant message without its marks.  A null
    role is written as an empty one.
    """
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.struct("late", "first_seq", "message_id", (role == TRAINED_ROLE).alias("trained"), F.length(header).alias("start"),
                    F.length(body).alias("length"), F.concat(header, body, F.lit(END)).alias("rendered"))
    spans = F.filter(F.transform("turns", lambda t, i: F.struct(i.alias("turn"), t["start"].alias("start"),
                                                                (t["start"] + t["length"]).alias("end"), t["trained"].alias("trained"))),
                     lambda s: s["trained"])
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
                    F.transform(spans, lambda s: F.struct(s["turn"].alias("turn"), s["start"].alias("start"), s["end"].alias("end"))).alias("loss_spans")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Roles and texts read from the formatted text, and the text under the loss spans."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 2_000_000_000)

    def message(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(line) + 2, F.length(part) - F.length(line) - F.lit(1 + len(END)))
        return F.struct(unescape_role(line).alias("role"), unescape(text).alias("text"))

    trained = F.transform("loss_spans", lambda s: unescape(F.substr(
        F.get(F.col("parts"), s["turn"]), s["start"] - F.lit(len(START) - 1), s["end"] - s["start"])))
    return (formatted.withColumn("parts", parts)
            .select("conv_id", "formatted", F.transform("parts", message).alias("messages"), F.array_join(trained, "").alias("loss_text")))


def conversation_listing(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, taken from the formatted text itself.

    ``turns_sha256`` covers role, newline, text and newline of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the text a model is trained on.
    """
    back = read_back(render(fold_events(turns_as_events(turns))))
    told = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
