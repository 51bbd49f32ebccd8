"""Formatted conversations: everything read back, each target learned once, windows within the budget."""

import os
import random
from collections import defaultdict

import pytest

from ratewise.llm.chat_windows import escape, format_conversations, parse_turns, turn_header, unescape

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv_id long, turn int, role string, text string, before int, part string"


def test_marks_inside_texts_come_back():
    draw = random.Random(4)
    parts = ["\\", "<", "/turn>", "turn:", "</turn>\n", "<turn:user>", ">", "x", "\n"]
    for _ in range(2000):
        texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 8))) for _ in range(4)]
        assert unescape(escape(texts[0])) == texts[0]
        whole = "".join(f"{turn_header(role)}{escape(text)}</turn>\n" for role, text in zip(texts[:2], texts[2:]))
        assert parse_turns(whole) == list(zip(texts[:2], texts[2:]))


def made_up_turns():
    """Made-up chats: a long one, one of a single system turn, nulls, repeated turns, and a turn longer than the budget."""
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choice(["tea", "</turn>", "rain", "ok\\", "ünder"]) for _ in range(n))
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, ("assistant", "user")[i % 2], text(draw.randint(0, 40))) for i in range(1, 1500)]
    rows += [(2, 0, "system", "Be kind."), (3, None, None, None), (3, 1, "assistant", "hello"), (3, 1, "assistant", "hello"), (3, 2, "user", None)]
    rows += [(4, 0, "system", text(500)), (4, 1, "user", text(900)), (4, 2, "assistant", text(9)), (None, 0, "user", "a"), (None, 1, "assistant", "b")]
    return rows


@pytest.mark.parametrize("budget", [120, 1024])
def test_windows(spark, budget):
    rows = made_up_turns()
    found = format_conversations(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), TOKENIZER, budget=budget, history=budget // 4).collect()
    windows = defaultdict(list)
    for r in sorted(found, key=lambda r: r.before):
        windows[r.conv_id].append(r)
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        turns[conv].append((role or "", text or ""))
    assert set(windows) == set(turns)
    for conv, own in windows.items():
        assert [turn for w in own for turn in parse_turns(w.text[w.new_from:])] == turns[conv]
        learned = [unescape(w.text[s.start:s.end]) for w in own for s in w.loss]
        assert learned == [text for role, text in turns[conv] if role == "assistant"]
        for w in own:
            assert w.tokens <= budget or len(parse_turns(w.text[w.new_from:])) == 1
            if conv == 1:
                assert parse_turns(w.text)[0] == turns[1][0]
                repeated = parse_turns(w.text[:w.new_from])[1:]
                place = sum(len(parse_turns(x.text[x.new_from:])) for x in own if x.before < w.before)
                assert repeated == turns[1][place - len(repeated):place]
    assert len(windows[1]) > 10 and any(w.new_from > len(windows[1][0].text.split("\n")[0]) + 1 for w in windows[1])


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0
