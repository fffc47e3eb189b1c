"""Conversations as training texts: windows of whole turns within a token budget.

A long conversation becomes several windows. Each keeps the system turn,
repeats a little history, and marks as targets only the assistant texts that
no window before it had. All steps are DataFrame functions.

Prefix sums of the turns' tokens decide where windows begin. They run within
stretches of 256 turn numbers, so a conversation of any length is spread over
tasks; the system turn and the last 16 turn numbers are copied into the next
stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.columns import quoted

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What a text must not hold as it stands: this template's marks, and those that other chat models read.
CONTROL = r"(?:\||/?s>|/?INST\])"
#: Tokens are estimated as runs of up to four letters or digits, and single other characters but spaces.
PIECE = r"(?U)\w{1,4}|[^\w\s]"
STRETCH_BITS, CARRIED = 8, 16
#: Rows without a turn number stand before all others.
NO_TURN = -2**62


def escape(text: Column) -> Column:
    """Put a backslash inside every control string, and one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{CONTROL})", "$1$2")


def _with_copies(rows: DataFrame) -> DataFrame:
    """Deal turns to stretches; each stretch also gets the last turns before it and the first system turn.

    ``kind`` is 0 for the system turn of an earlier stretch, 1 for the turns
    just before this one, and 2 for its own.
    """
    home = F.shiftright("at", STRETCH_BITS)
    late = F.pmod("at", F.lit(1 << STRETCH_BITS)) >= (1 << STRETCH_BITS) - CARRIED
    own = rows.withColumn("kind", F.explode(F.when(late, F.array(F.lit(2), F.lit(1))).otherwise(F.array(F.lit(2)))))
    own = own.withColumn("stretch", home + F.when(F.col("kind") == 1, 1).otherwise(0))
    systems = rows.where("role = 'system'").groupBy("conversation").agg(F.min(F.struct("at", "text")).alias("first"))
    stretches = rows.select(F.col("conversation").alias("other"), home.alias("stretch")).distinct()
    copies = stretches.join(systems, F.col("other").eqNullSafe(F.col("conversation")) & (
        F.col("stretch") > F.shiftright("first.at", STRETCH_BITS)))
    return own.unionByName(copies.select("conversation", "first.at", F.lit("system").alias("role"), "first.text",
                                         F.lit(0).alias("kind"), "stretch"))


def format_conversations(turns: DataFrame, context: int = 4096, history: int = 512, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Cut conversations into training texts of at most ``context`` estimated tokens.

    Returns the conversation's id, ``stretch`` and ``window`` (windows stand in
    the order of both), ``formatted`` (the text), ``n_tokens``, ``n_repeated``
    (turns at its start that an earlier window had) and ``targets`` (start and
    length of the assistant texts to learn, in characters of ``formatted``).

    Turns are never cut: one that is too long stands in a window of its own,
    beyond the budget. Repeated are the conversation's first system turn and
    whole turns of the window before, up to ``history`` tokens. Null roles and
    texts count as empty, rows with equal turn numbers go by role and text,
    and repeated rows are turns of their own. Rows without a conversation id
    form one conversation.
    """
    rows = turns.select(
        F.col(quoted(conversation)[0]).alias("conversation"),
        F.coalesce(F.col(quoted(turn)[0]).cast("long"), F.lit(NO_TURN)).alias("at"),
        F.coalesce(F.col(quoted(role)[0]).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(quoted(text)[0]).cast("string"), F.lit("")).alias("text"))
    rows = _with_copies(rows)

    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = rows.withColumn("head", F.length(head)).withColumn(
        "piece", F.concat(head, escape(F.col("text")), F.lit(END))).withColumn(
        "chars", F.length("piece").cast("long")).withColumn(
        "tokens", F.regexp_count("piece", F.lit(PIECE)).cast("long"))
    stretch = Window.partitionBy("conversation", "stretch")
    before = stretch.orderBy("kind", "at", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "*", (F.sum("tokens").over(before) - F.col("tokens")).alias("start"),
        (F.sum("chars").over(before) - F.col("chars")).alias("begin"),
        F.max(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(stretch).alias("system_tokens"))

    # New turns have the room that history and the system turn leave. A window takes the turns that
    # begin within three quarters of it; a turn that reaches beyond that and is longer than the last
    # quarter stands alone.
    room = F.greatest(F.lit(context - history) - F.col("system_tokens"), F.lit(max(context // 4, 4)))
    rows = rows.withColumn("room", room).withColumn("cell", F.expr("room * 3 div 4"))
    alone = F.expr("tokens > room - cell and start div cell < (start + tokens - 1) div cell")
    window = F.when(F.col("kind") < 2, -1).otherwise(F.expr("start div cell") * 2 + alone.cast("int"))
    target = F.when(F.col("role") == "assistant", F.struct(
        (F.col("begin") + F.col("head")).alias("start"), (F.col("chars") - F.col("head") - len(END)).alias("length")))
    windows = rows.groupBy("conversation", "stretch", window.alias("window")).agg(F.array_sort(F.collect_list(F.struct(
        "start", "tokens", "begin", "chars", "piece", (F.col("role") == "system").alias("system"),
        target.alias("target")))).alias("turns"))

    order = stretch.orderBy("window")
    first_system = F.get(F.filter("turns", lambda t: t["system"]), F.lit(0))
    windows = windows.withColumn("previous", F.lag("turns").over(order)).withColumn(
        "system", F.first(first_system, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    own = F.col("turns")[0]
    recent = F.filter("previous", lambda t: (t["start"] + history >= own["start"]) & ~(
        t["system"] & F.coalesce(t["piece"] == F.col("system.piece"), F.lit(False))))
    nothing = F.filter("turns", lambda t: F.lit(False))
    windows = windows.where("window >= 0").withColumn("repeated", F.concat(
        F.when(F.col("system").isNotNull(), F.array("system")).otherwise(nothing), F.coalesce(recent, nothing)))

    def total(turns: str, field: str) -> Column:
        return F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + t[field])

    shift = total("repeated", "chars") - own["begin"]
    return windows.withColumn("shift", shift).select(
        F.col("conversation").alias(conversation), "stretch", "window",
        F.array_join(F.transform(F.concat("repeated", "turns"), lambda t: t["piece"]), "").alias("formatted"),
        (total("repeated", "tokens") + total("turns", "tokens")).alias("n_tokens"),
        F.size("repeated").alias("n_repeated"),
        F.transform(F.filter("turns", lambda t: t["target"].isNotNull()), lambda t: F.struct(
            (t["target"]["start"] + F.col("shift")).alias("start"), t["target"]["length"].alias("length"))
        ).alias("targets"))


def new_turns(formatted: str = "formatted", n_repeated: str = "n_repeated") -> Column:
    """Role and text of the turns that a window adds, read from its text."""
    pieces = F.split(formatted, r"<\|end\|>")
    pieces = F.slice(pieces, F.col(n_repeated) + 1, F.size(pieces) - 1 - F.col(n_repeated))
    halves = F.transform(pieces, lambda p: F.split(p, r"<\|text\|>"))
    return F.transform(halves, lambda h: F.struct(
        unescape(F.substring(h[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(h[1]).alias("text")))


def target_texts(formatted: str = "formatted", targets: str = "targets") -> Column:
    """The texts to learn, read from a window's text."""
    return F.transform(targets, lambda t: unescape(F.substring(
        F.col(formatted), (t["start"] + 1).cast("int"), t["length"].cast("int"))))
