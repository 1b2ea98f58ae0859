"""Formatting conversations as training windows of bounded size, with a loss mask.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.  A
window repeats the system turn and a little history before its own span; only
assistant texts that no earlier window held are targets.  All of it is built from
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOKENS = 2048  # in a window
HISTORY_TURNS = 2  # repeated before a window's own turns
HISTORY_TOKENS = 512  # of which they take at most


def tokens_of(text: Column) -> Column:
    """An estimate: four ASCII characters to a token, any other byte a token, and eight for the turn's marks.

    Byte-level vocabularies never take more for other scripts.
    """
    other = F.octet_length(F.regexp_replace(text, r"[\x00-\x7F]+", ""))
    return F.ceil((F.octet_length(text) - other) / 4) + other + 8


def escaped(text: Column) -> Column:
    """Put a backslash into anything that looks like a turn's mark, so that only marks do."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def _role_escaped(role: Column) -> Column:
    return F.regexp_replace(escaped(role), r">(\\*)\n", ">\\\\$1\n")


def _role_restored(role: Column) -> Column:
    return restored(F.regexp_replace(role, r">\\(\\*)\n", ">$1\n"))


def format_windows(conversations: DataFrame, *, tokens: int = TOKENS, history_turns: int = HISTORY_TURNS,
                   history_tokens: int = HISTORY_TOKENS, turn_tokens: str | None = None) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text), each turn new in exactly one of them.

    Returns conv_id, window (from 1), text, repeated (how many turns at the start
    earlier windows held) and loss (start and length in ``text`` of each target).
    A turn is ``<turn ROLE>``, a line break, its text and ``</turn>``.  Windows keep
    to ``tokens`` unless the system turn or a single turn exceeds them; no turn is
    cut.  ``turn_tokens`` names a column with each turn's measured tokens; without it they are
    estimated.  Turns are ordered by turn, then role and text; null role or text counts
    as empty, and repeated rows as turns of their own.  Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        (F.col(turn_tokens) if turn_tokens else F.lit(None)).cast("bigint").alias("tokens"))
    turns = (turns.withColumn("i", F.row_number().over(order)).withColumn("tokens", F.coalesce("tokens", tokens_of(F.col("text"))))
             .withColumn("system", (F.col("i") == 1) & (F.col("role") == "system")))
    system = F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole)
    turns = turns.withColumn("room", F.greatest(F.lit(tokens - history_tokens) - system, F.lit(tokens // 4)))
    # Turns that begin in one half of the room, none longer than the other half, fit it together.
    turns = turns.withColumn("long", (F.col("tokens") > F.col("room") / 2).cast("int"))
    turns = turns.withColumn("run", 2 * F.sum("long").over(order) - F.col("long"))
    short = F.when((F.col("long") == 1) | F.col("system"), 0).otherwise(F.col("tokens"))
    turns = turns.withColumn("cell", F.floor((F.sum(short).over(order) - short) * 2 / F.col("room")))
    turns = turns.withColumn("opens", ~F.coalesce(
        (F.lag("run").over(order) == F.col("run")) & (F.lag("cell").over(order) == F.col("cell")), F.lit(False)))
    turns = turns.withColumn("window", F.sum(F.col("opens").cast("int")).over(order))
    following = F.array_compact(F.array(*(
        F.lead(F.when(F.col("opens"), F.col("window")), n).over(order) for n in range(1, history_turns + 1))))
    windows = F.max("window").over(whole)
    brief = F.col("tokens") <= history_tokens // max(1, history_turns)
    held = (F.when(F.col("system"), F.sequence(F.col("window"), windows))
            .when(brief, F.concat(F.array("window"), following)).otherwise(F.array("window")))
    turns = turns.withColumn("held", held).select(
        "conv_id", "i", "role", F.concat(F.lit("<turn "), _role_escaped(F.col("role")), F.lit(">\n")).alias("head"),
        escaped(F.col("text")).alias("body"), F.col("window").alias("own"), F.explode("held").alias("window"))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit("</turn>\n")))
    start = F.sum(F.length("piece")).over(Window.partitionBy("conv_id", "window").orderBy("i")) - F.length("piece")
    target = F.when((F.col("role") == "assistant") & (F.col("own") == F.col("window")), F.struct(
        (F.col("start") + F.length("head")).alias("start"), F.length("body").cast("bigint").alias("length")))
    return (turns.withColumn("start", start).groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list(F.struct("i", "piece"))).alias("pieces"),
                 F.count(F.when(F.col("own") != F.col("window"), 1)).alias("repeated"),
                 F.sort_array(F.collect_list(target)).alias("loss"))
            .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "repeated", "loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows: conv_id, turns (role, text), targets, formatted_chars."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ">\n", 1)
        return F.struct(_role_restored(F.substr(head, F.lit(7))).alias("role"),
                        restored(F.substr(piece, F.length(head) + 3)).alias("text"))

    pieces = F.split("text", "</turn>\n")
    new = F.slice(pieces, F.col("repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("repeated").cast("int"))
    targets = F.transform("loss", lambda s: restored(
        F.substr(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    parts = windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), targets.alias("targets"),
                           F.length("text").cast("bigint").alias("chars"))
    parts = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("window", "turns", "targets"))).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return parts.select("conv_id", F.flatten("parts.turns").alias("turns"),
                        F.flatten("parts.targets").alias("targets"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read them back, and digest what each one's windows hold.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break per turn), loss_chars, loss_sha256 (of all targets on end) and
    formatted_chars.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join("targets", "")
    return read_windows(format_windows(conversations)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(targets).cast("bigint").alias("loss_chars"),
        F.sha2(targets.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
