"""Conversations as training text: windows of a token budget with a loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings of
common chat formats inside a role or text are broken up with a backslash, and
backslashes are doubled, so no text can pose as a marker and every text can be
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.text import or_empty

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The first character of a control string: <| , <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"

#: About a token each: a few letters, digits or signs, longer white space, and half of any character beyond ASCII.
ASCII_PIECE = r"[A-Za-z]{1,3}|[0-9]{1,3}|[\x20\x09-\x0D]{2,16}|[\x00-\x08\x0E-\x1F!-/:-@\[-`{-\x7F]{1,2}"
BEYOND_ASCII = r"[^\x00-\x7F]"


def about_tokens(text: Column) -> Column:
    """Roughly how many tokens a byte-level BPE needs, also for text without spaces."""
    return (F.regexp_count(text, F.lit(ASCII_PIECE)) + 2 * F.regexp_count(text, F.lit(BEYOND_ASCII))).cast("long")


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_windows(turns: Column, budget: int, history: int) -> Column:
    """For every turn of a conversation the window that it is new in, counted from 0.

    Turns are placed one after another. A window is full when the next turn would
    take the running sum over the budget; each window but the first keeps room
    for the history. The opening system turn takes room in every window.
    """
    system = turns[0]["role"] == "system"
    room = F.lit(budget) - F.when(system, turns[0]["tokens"]).otherwise(0)
    own = F.transform(turns, lambda t, i: F.when(~(system & (i == 0)), t["tokens"]))  # null: the system turn

    def place(state: Column, tokens: Column) -> Column:
        used, part = state["used"], state["part"]
        fits = used.isNull() | tokens.isNull() | (used + tokens <= room)
        part = F.when(fits, part).otherwise(part + 1)
        used = F.when(tokens.isNull(), used).when(fits, F.coalesce(used, F.lit(0)) + tokens).otherwise(history + tokens)
        return F.struct(used.alias("used"), part.alias("part"), F.concat(state["parts"], F.array(part)).alias("parts"))

    none = F.struct(F.lit(None).cast("long").alias("used"), F.lit(0).cast("long").alias("part"), F.array().cast("array<long>").alias("parts"))
    return F.aggregate(own, none, place, lambda state: state["parts"])


def format_windows(
    turns: DataFrame, *, budget: int = 1024, history: int = 256, target_role: str = "assistant", tokens_col: str | None = None
) -> DataFrame:
    """Cut each conversation into formatted windows of at most ``budget`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The tokens of a
    text are estimated from its characters; ``tokens_col`` names a column with
    exact counts, if there is one. Roles and markers don't count. Running sums of
    the turns' token counts fill one window after another; a turn is never
    split. A window can exceed the budget only through a single turn that is
    longer than what the system turn and the history leave. Each window begins
    with the conversation's opening system turn, if it has one, and every
    window but the first repeats the last turns before it, up to ``history``
    tokens. Only targets (turns of ``target_role``) that a window does not
    repeat carry loss, so each is learned once.

    Returns ``conv_id``, ``window``, ``formatted``, ``n_turns``, ``n_repeated``
    (leading turns that an earlier window holds) and ``loss_spans`` (start and
    end, as code points of ``formatted``).

    Null roles and texts count as empty. Turns of equal number are ordered by
    role, then text; null numbers come first; rows without a ``conv_id`` form one
    conversation. An empty table gives no windows. Other columns are not read.
    """
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    text = or_empty(F.col("text"))
    tokens = F.coalesce(F.col(tokens_col).cast("long"), about_tokens(text)) if tokens_col else about_tokens(text)
    turn = F.struct("turn", or_empty(F.col("role")).alias("role"), text.alias("text"), tokens.alias("tokens"))
    t = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    t = t.withColumn("places", turn_windows(F.col("turns"), budget, history))
    t = t.select("conv_id", F.posexplode(F.arrays_zip("turns", "places")).alias("pos", "t"))
    t = t.select("conv_id", "pos", "t.turns.role", "t.turns.text", "t.turns.tokens", F.col("t.places").alias("part"))
    t = t.withColumn("system", (F.col("pos") == 0) & (F.col("role") == "system"))
    t = t.withColumn("own", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
    t = t.withColumn("upto", F.sum("own").over(so_far))
    t = t.withColumn("parts", F.max("part").over(whole))
    t = t.withColumn("part_end", F.max("upto").over(Window.partitionBy("conv_id", "part")))
    recent = (F.col("part") < F.col("parts")) & (F.col("part_end") - F.col("upto") + F.col("own") <= history)
    held_by = (
        F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), F.col("parts")))
        .when(recent, F.array(F.col("part"), F.col("part") + 1))
        .otherwise(F.array("part"))
    )
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    body = escaped(F.col("text"))
    placed = t.select(
        "conv_id", "pos", "part", F.explode(held_by).alias("window"),
        F.concat(head, body, F.lit(END)).alias("piece"), F.length(head).alias("head"), F.length(body).alias("body"),
        (F.col("role") == target_role).alias("target"),
    )
    inside = Window.partitionBy("conv_id", "window").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(inside), F.lit(0)) + F.col("head")
    new = F.col("part") == F.col("window")
    placed = placed.withColumn("span", F.when(new & F.col("target"), F.struct(start.alias("start"), (start + F.col("body")).alias("end"))))
    pieces = F.sort_array(F.collect_list(F.struct("pos", "piece")))
    return placed.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"),
        F.count(F.lit(1)).alias("n_turns"),
        F.count_if(~new).alias("n_repeated"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows.

    Returns per ``conv_id`` its ``turns`` (role and text, in order), the
    ``targets`` under the loss mask in order, and ``formatted_chars``, the total
    length of its windows.
    """
    def parsed(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        text = piece.substr(F.length(role) + len(TEXT) + 1, F.length(piece) - F.length(role) - len(TEXT) - len(END))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    pieces = F.split("formatted", r"<\|turn\|>")
    new = F.slice(pieces, F.col("n_repeated") + 2, F.size(pieces))
    masked = F.transform(
        "loss_spans", lambda s: unescaped(F.col("formatted").substr(s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))
    )
    read = windows.select(
        "conv_id", "window", F.transform(new, parsed).alias("turns"), masked.alias("targets"),
        F.length("formatted").cast("long").alias("chars"),
    )
    parts = F.sort_array(F.collect_list(F.struct("window", "turns", "targets")))
    return read.groupBy("conv_id").agg(parts.alias("parts"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", F.flatten(F.col("parts.turns")).alias("turns"), F.flatten(F.col("parts.targets")).alias("targets"),
        "formatted_chars",
    )
