"""Chat formatting in budgeted windows.

A conversation becomes one or more training texts. Running sums of the turns' tokens cut it into spans of
whole turns; every window holds one span, preceded by the system turn and by the last turns of the span
before, up to a limit. Only assistant texts that appear for the first time count for the loss, so each is
a target exactly once.

A turn is written as ``<|turn|>role``, a line feed, the text and ``<|end|>``. Control strings inside roles
and texts get an exclamation mark after their first character (one more if they have some already), which
``unescape`` takes away again.

Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window's new turns and its history together, and of the history alone.
WINDOW_TOKENS, HISTORY_TOKENS = 1024, 256
#: Tokens that the marks around a turn take.
MARK_TOKENS = 4
#: Turns whose running sums are made in one task.
BLOCK_TURNS = 256

TURN, END, NEW_LINE = "<|turn|>", "<|end|>", "<|line|>"
#: Starts of this template's marks, and the marks of other common templates.
_CONTROL = "(\\||/?s>|/?INST\\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"([<\\[])(!*){_CONTROL}", "$1!$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"([<\\[])!(!*){_CONTROL}", "$1$2$3")


def token_estimate(text: Column) -> Column:
    """Words, digits and signs of a text: an estimate of its tokens that needs no tokenizer."""
    return F.regexp_count(text, F.lit("[\\p{L}\\p{M}]+|\\p{N}|[^\\s\\p{L}\\p{M}\\p{N}]"))


def _with_running_sums(turns: DataFrame) -> DataFrame:
    """Adds ``before``, the tokens of all earlier turns of the conversation.

    Sums run within blocks of turns, and over the blocks' totals, so a long conversation is no single task.
    """
    blocks = turns.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    totals = blocks.groupBy("conversation", "block").agg(F.sum("tokens").alias("total"))
    earlier = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("conversation", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    in_block = Window.partitionBy("conversation", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = blocks.withColumn("sum", F.sum("tokens").over(in_block)).join(offsets, ["conversation", "block"])
    return summed.withColumn("before", F.col("offset") + F.col("sum") - F.col("tokens")).drop("block", "sum", "offset")


def format_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """One row per window: ``conversation, window, formatted, repeated, loss``.

    ``repeated`` is the number of turns at its start that earlier windows hold already; ``loss`` lists the
    ``start`` (from 0) and ``length`` of the target texts in ``formatted``. New turns and history of a
    window keep to ``window_tokens`` unless a single turn is longer than half of what the history leaves.

    Turns are ordered by number, null last, ties by role and text. Null roles and texts count as empty;
    rows without a conversation id make one conversation, whose id is null; repeated rows are turns of their
    own; an empty table gives an empty result. Other columns are not read.
    """
    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    number = F.coalesce(F.col(turn).cast("long"), F.lit((1 << 62)))
    # Inside a struct a null id equals itself, in joins too.
    turns = rows.select(F.struct(F.col(conversation).alias("id")).alias("conversation"), number.alias("turn"), clean(role).alias("role"), clean(text).alias("text"))
    turns = _with_running_sums(turns.withColumn("tokens", token_estimate("text") + MARK_TOKENS))
    turns = turns.withColumn("window", F.floor(F.col("before") / max(1, (window_tokens - history_tokens) // 2)))
    turns = turns.withColumn("opening", (F.col("role") == "system") & (F.col("before") == 0))

    windows = turns.groupBy("conversation", "window").agg(F.min("before").alias("start"))
    following = Window.partitionBy("conversation").orderBy("window")
    windows = windows.withColumns({"next": F.lead("window").over(following), "next_start": F.lead("start").over(following)})
    # A turn goes to its own window, and as history to the next one if that starts soon enough.
    own = F.struct(F.col("window").alias("window"), F.lit(True).alias("new"))
    again = F.when(~F.col("opening") & (F.col("next_start") - F.col("before") <= history_tokens), F.struct(F.col("next").alias("window"), F.lit(False).alias("new")))
    columns = ["conversation", "turn", "before", "role", "text"]
    placed = turns.join(windows, ["conversation", "window"]).select(*columns, F.explode(F.array_compact(F.array(own, again))).alias("p")).select(*columns, "p.*")
    later = windows.filter("start > 0").select("conversation", "window")
    system = turns.filter("opening").select(*columns).join(later, "conversation").select(*columns, "window", F.lit(False).alias("new"))

    head = F.concat(F.lit(TURN), F.regexp_replace(escape(F.col("role")), "\\n", NEW_LINE), F.lit("\n"))
    written = placed.union(system).select(
        "conversation",
        "window",
        F.struct("new", "before", "turn", head.alias("head"), escape(F.col("text")).alias("text"), (F.col("new") & (F.col("role") == "assistant")).alias("target")).alias("t"),
    )
    gathered = written.groupBy("conversation", "window").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    size = lambda t: F.length(t["head"]) + F.length(t["text"]) + len(END)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def add(done: Column, t: Column) -> Column:
        span = F.struct((done["at"] + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("length"))
        return F.struct((done["at"] + size(t)).alias("at"), F.when(t["target"], F.array_append(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return gathered.select(
        F.col("conversation")["id"].alias("conversation"),
        "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("repeated"),
        F.aggregate("turns", nothing, add)["loss"].alias("loss"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, the role and text of each new turn, and ``targets``, the texts under the loss mask.

    Both are read from ``formatted``, with all escapes undone.
    """
    parts = F.split("formatted", "<\\|turn\\|>")
    new = F.slice(parts, F.col("repeated") + 2, F.size(parts))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    target = lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    return windows.withColumns({"turns": F.transform(new, turn), "targets": F.transform("loss", target)})


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back from the windows, and summarise each: its turns, its loss text and its size."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = read_turns(format_conversations(rows)).select(
        "conversation",
        F.struct("window", F.array_join(F.transform("turns", line), "").alias("turns"), F.array_join("targets", "").alias("loss")).alias("w"),
        F.size("turns").alias("n"),
        F.length("formatted").alias("chars"),
    )
    whole = read.groupBy("conversation").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    text = lambda name: F.array_join(F.transform("w", lambda w: w[name]), "")
    return whole.select(
        F.col("conversation").alias("conv_id"),
        "n_turns",
        F.sha2(text("turns"), 256).alias("turns_sha256"),
        F.length(text("loss")).cast("long").alias("loss_chars"),
        F.sha2(text("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
