"""Format conversations as training examples, one per reply.

A turn is rendered as ``### role:``, a line feed, the text, ``</turn>`` and a line feed. Delimiters
inside roles and texts are escaped, which prevents turn injection and keeps the format reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "### "
ROLE_END = ":\n"
TURN_END = "</turn>\n"

# Delimiters and their escapes. Backslash goes first, so every remaining one starts an escape.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", r"\n"))

# Batch size for spreading a long conversation's examples across tasks.
EXAMPLES_PER_TASK = 16


def _escape(text: Column, escapes: tuple) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def build_prefix_target_examples(
    turns: DataFrame, reply_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and loss on the reply only.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, n_turns, text, loss_start,
    loss_length, is_whole``. The loss mask uses zero-based code point offsets, and ``is_whole``
    marks the example containing the full conversation. With ``keep_unanswered``, a conversation
    that does not end in a reply also gets a full example, with an empty mask, so no turn is lost.

    A null role or text is treated as empty, a null ``turn`` sorts last, and rows with a null
    ``conv_id`` are dropped. Rows are not deduplicated; ties on ``turn`` are broken by role and
    text. Nothing is truncated, so each conversation must fit in a single string. Other columns
    are ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    body = _escape(text, TEXT_ESCAPES)
    header = F.concat(F.lit(TURN_START), _escape(role, ROLE_ESCAPES), F.lit(ROLE_END))
    with_lengths = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        (F.length(header) + F.length(body) + len(TURN_END)).alias("length"),
    )

    window = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_offsets = with_lengths.withColumns(
        {
            "n_turns": F.count("*").over(cumulative_window),
            "end": F.sum("length").over(cumulative_window),
            "is_whole": F.lead("length").over(window).isNull(),
        }
    )
    is_reply = F.col("role") == reply_role
    loss_length = F.when(is_reply, F.length(body)).otherwise(0).cast("long")
    boundary = F.struct("n_turns", "end", loss_length.alias("loss_length"), "is_whole")
    rendered_turn = F.struct(
        "n_turns", F.concat(header, body, F.lit(TURN_END)).alias("text")
    )
    ends_example = is_reply | (F.col("is_whole") & F.lit(keep_unanswered))
    conversations = with_offsets.groupBy("conv_id").agg(
        F.array_join(F.array_sort(F.collect_list(rendered_turn))["text"], "").alias(
            "text"
        ),
        F.array_sort(F.collect_list(F.when(ends_example, boundary))).alias("cuts"),
    )
    return _expand_conversations(conversations.filter(F.size("cuts") > 0))


def _expand_conversations(conversations: DataFrame) -> DataFrame:
    """Explode each formatted conversation into one prefix per example boundary."""

    def prefix(end: Column) -> Column:
        return F.left("text", end.cast("int")).alias("text")

    batch_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(EXAMPLES_PER_TASK))
    batches = F.transform(
        batch_starts, lambda start: F.slice("cuts", start, EXAMPLES_PER_TASK)
    )
    batched = conversations.select(
        "conv_id", "text", F.posexplode(batches).alias("share", "cuts")
    )
    batched = batched.select(
        "conv_id", "share", "cuts", prefix(F.array_max("cuts.end"))
    )
    exploded = batched.repartition("conv_id", "share").select(
        "conv_id", "text", F.inline("cuts")
    )
    return exploded.select(
        "conv_id",
        "n_turns",
        prefix(F.col("end")),
        (F.col("end") - len(TURN_END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
        "is_whole",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            _unescape(parts[0], ROLE_ESCAPES).alias("role"),
            _unescape(parts[1], TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    length = F.col("loss_length").cast("int")
    return _unescape(F.substr("text", start + 1, length), TEXT_ESCAPES)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse the examples and compute checksums of each conversation's turns and trainable text.

    Checksums that match the source confirm that formatting is lossless and the masks are correct.
    ``formatted_chars`` is the total length of the conversation's examples.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", extract_trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("length"),
    )
    turns_digest = F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256)
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(turns_digest).alias("turns_sha256"),
        F.array_join(F.array_sort(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("length").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
