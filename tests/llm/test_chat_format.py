"""Chat formatting: exact round trips, places of texts, and templates that rewrite history.

All turns and control strings are made up for these tests.
"""

import random

from threadlens.llm.chat_format import (escape, format_conversations, locate_texts, read_conversations, read_turns, render_turns,
                                        unescape)

ROWS = "conv_id long, turn long, role string, text string, chars string"


def test_any_text_survives_formatting():
    rng = random.Random(5)
    pieces = ["<|im_start|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "|", ">", "\n", "user", "é", "\U0001f600"]
    for _ in range(2000):
        turns = [("".join(rng.choices(pieces, k=rng.randint(0, 3))), "".join(rng.choices(pieces, k=rng.randint(0, 8)))) for _ in range(3)]
        formatted, spans, rewritten = locate_texts(render_turns, turns)
        assert rewritten is None and read_turns(formatted) == turns
        assert [unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]
        assert not any(mark in escape(turns[0][1]) for mark in ("</s>", "<|im_end|>", "[/INST]"))


def test_places_under_templates_with_an_ending():
    def template(turns):  # a closing mark only after the last turn
        return "<s>" + "".join(f"{role}: {text.strip()}\n" for role, text in turns) + "</s>"

    formatted, spans, rewritten = locate_texts(template, [("user", "hi "), ("assistant", ""), ("user", "</s>x"), ("assistant", "x")])
    assert rewritten is None and [formatted[a:b] for a, b in spans] == ["hi", "", "</s>x", "x"]


def test_templates_that_rewrite_history_are_found():
    def forgetful(turns):  # drops what earlier answers thought
        last = len(turns) - 1
        return "".join(f"{role}|{text if i == last else text.split('=')[-1]}\n" for i, (role, text) in enumerate(turns))

    formatted, spans, rewritten = locate_texts(forgetful, [("user", "q"), ("assistant", "hm=a"), ("user", "r"), ("assistant", "b")])
    assert rewritten == 2 and len(spans) == 2 and formatted == "user|q\nassistant|a\nuser|r\nassistant|b\n"


def test_conversations_read_back(spark):
    rows = [(1, 2, "assistant", "</s>[INST] ok", "x"), (1, 0, "user", None, "x"), (1, 3, "assistant", " \n", "x"), (2, 0, None, "", "x"),
            (3, 1, "user", "b", "x"), (3, 1, "user", "b", "x"), (3, 1, "user", "a", "x"), (3, None, "system", "s", "x"), (None, 0, "user", "?", "x")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"<s>{i}" * 30, "x") for i in range(300)]
    formatted = format_conversations(spark.createDataFrame(rows, ROWS).repartition(4))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in read_conversations(formatted).collect()}
    assert got.pop(4) == ([r[2:4] for r in rows[9:]], "".join(r[3] for r in rows[10::2]))
    assert got == {1: ([("user", ""), ("assistant", "</s>[INST] ok"), ("assistant", " \n")], "</s>[INST] ok \n"), 2: ([("", "")], ""),
                   3: ([("system", "s"), ("user", "a"), ("user", "b"), ("user", "b")], "")}
    assert format_conversations(spark.createDataFrame([], ROWS)).count() == 0
