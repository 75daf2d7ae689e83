"""Chat windows: what is written is read back, within the budget, and learned once."""

from __future__ import annotations

import random

from farebox.llm.chat_windows import END, TEXT, TURN, format_windows, read_windows

SCHEMA = "conv_id long, turn long, role string, text string"
#: Made up for the test: pieces that pose as control strings of chat formats, and escapes.
POSING = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "\\\\", "<\\|turn|>", "<", "|>", "[", "\n", "é", "😀", " ", "word "]


def conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    """Made-up chats: some long, some with a system turn, some with turns longer than a window."""
    rng = random.Random(5)
    told: dict[int, list[tuple[str | None, str | None]]] = {}
    for conv in range(30):
        turns: list[tuple[str | None, str | None]] = [("system", "be brief")] * (conv % 3 == 0)
        for _ in range(rng.randint(1, 25)):
            turns += [(role, "".join(rng.choices(POSING, k=rng.choice([0, 3, 20, 60])))) for role in ("user", "assistant")]
        told[conv] = turns
    told[30] = [("user", None), (None, "hi"), ("assistant", None), ("assistant", "")]
    told[31] = [("assistant", "long " * 500), ("user", "x"), ("assistant", "y")]
    return told


def test_turns_and_targets_are_read_back(spark):
    told = conversations()
    rows = [(c, i, *turn) for c, turns in told.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    windows = format_windows(turns, budget=60, history=15).cache()
    read = {r.conv_id: r for r in read_windows(windows).collect()}
    assert read.keys() == told.keys()
    for conv, turns in told.items():
        assert [tuple(t) for t in read[conv].turns] == [(role or "", text or "") for role, text in turns]
        assert read[conv].targets == [text or "" for role, text in turns if role == "assistant"]
    by_conv: dict[int, list] = {}
    for w in windows.orderBy("conv_id", "window").collect():
        by_conv.setdefault(w.conv_id, []).append(w)
        pieces = w.formatted.split(TURN)[1:]
        assert len(pieces) == w.n_turns and all(p.endswith(END) and p.count(TEXT) == 1 for p in pieces)
    assert max(len(w) for w in by_conv.values()) > 5
    for conv, own in by_conv.items():
        assert [w.window for w in own] == list(range(len(own)))
        system = told[conv][0][0] == "system"
        assert all(w.formatted.startswith(f"{TURN}system{TEXT}be brief{END}") for w in own if system)
        assert own[0].n_repeated == 0


def test_windows_keep_to_the_budget_and_repeat_recent_turns(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} " * 5) for i in range(40)]
    windows = format_windows(spark.createDataFrame(rows, SCHEMA), budget=40, history=10).orderBy("window").collect()
    seen: list[str] = []
    for w in windows:
        words = [p.split(TEXT)[1].removesuffix(END).split()[0] for p in w.formatted.split(TURN)[1:]]
        assert 5 * len(words) <= 40
        assert words[: w.n_repeated] == seen[len(seen) - w.n_repeated :] and (w.n_repeated == 2) == bool(seen)
        seen += words[w.n_repeated :]
    assert seen == [str(i) for i in range(40)]


def test_text_without_spaces_keeps_to_the_budget(spark):
    """Made-up turns of one word each: Chinese, Thai, a URL and code."""
    long = ["今天天气很好我们去公园" * 8, "วันนี้อากาศดีมาก" * 8, "https://example.org/" + "a1b2/" * 40, "x=f(y);" * 40]
    rows = [(conv, i, ("user", "assistant")[i % 2], text, 50) for conv, text in enumerate(long) for i in range(20)]
    turns = spark.createDataFrame(rows, f"{SCHEMA}, n_tokens int")
    windows = format_windows(turns, budget=1024, history=256).collect()
    for conv, text in enumerate(long):
        own = [w for w in windows if w.conv_id == conv]
        assert len(own) > 1 and max(w.n_turns for w in own) * len(text) / 4 <= 1024  # a token has four characters at most here
    exact = format_windows(turns, budget=500, history=0, tokens_col="n_tokens").collect()
    assert {w.n_turns for w in exact} == {10} and len(exact) == 8


def test_windows_are_filled_turn_by_turn(spark):
    """Made-up turns of known size, some longer than a window, against packing in plain Python."""
    rng, budget, history = random.Random(9), 100, 30
    told = {c: [rng.choice([1, 7, 20, 45, 130]) for _ in range(rng.randrange(1, 60))] for c in range(20)}
    rows = [(c, i, "system" if i == 0 and c % 2 else "user", str(i), n) for c, sizes in told.items() for i, n in enumerate(sizes)]
    windows = format_windows(spark.createDataFrame(rows, f"{SCHEMA}, n long"), budget=budget, history=history, tokens_col="n").collect()
    for conv, sizes in told.items():
        first = conv % 2
        room = budget - sizes[0] * first
        packed, used = [[]], 0
        for i in range(first, len(sizes)):
            if packed[-1] and used + sizes[i] > room:
                packed.append([])
                used = history
            packed[-1].append(i)
            used += sizes[i]
        new = [own[0] for own in packed if own]
        for i, own in enumerate(packed[1:], 1):
            start = new[i]  # the history comes from the turns that are new in the window before
            while start > new[i - 1] and sum(sizes[start - 1 : new[i]]) <= history:
                start -= 1
            own[:0] = range(start, new[i])
        found = sorted((w.window, [int(p.split(TEXT)[1].removesuffix(END)) for p in w.formatted.split(TURN)[1:]]) for w in windows if w.conv_id == conv)
        assert [turns for _, turns in found] == [[0] * first + own for own in packed]


def test_repeated_numbers_null_ids_and_no_turns(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, None, "user", "first"), (2, 5, "user", "x"), (2, 5, "user", "x")]
    read = {r.conv_id: [t.text for t in r.turns] for r in read_windows(format_windows(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert read == {None: ["first", "a", "b"], 2: ["x", "x"]}
    assert read_windows(format_windows(spark.createDataFrame([], SCHEMA))).count() == 0
