"""Chat formatting: exact spans, a full round trip, and templates that change their past."""

import random

import pytest

from pressroom.llm import chat


def made_up_turns(n):
    """Made-up chat turns whose texts imitate the template's control strings."""
    rng = random.Random(n)
    parts = ["### user:\n", "</turn>", "\n", "\\", "#", "<", "/", "ok", " ", "é", "\\n"]
    text = lambda: "".join(rng.choices(parts, k=rng.randint(0, 9)))
    return [(rng.choice(["user", "assistant", "a\nb:", ""]), text()) for _ in range(n)]


@pytest.mark.parametrize("n", [0, 1, 5, 16, 17, 70])
def test_turns_and_spans_come_back(n):
    turns = made_up_turns(n)
    formatted, spans = chat.locate_turns(turns, chat.turn_template)
    assert formatted == chat.turn_template(turns) and chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[s.text_start : s.text_end]) for s in spans] == [text for _, text in turns]
    assert [s.start for s in spans] + [len(formatted)] == [0] * (n > 0) + [s.end for s in spans] + [len(formatted)] * (n == 0)


def test_turns_that_depend_on_their_number():
    numbered = lambda turns: "<s>" + "".join(f"[{i}]{text.strip()};" for i, (_, text) in enumerate(turns))
    turns = [("user", f" t{i} ") for i in range(40)]
    formatted, spans = chat.locate_turns(turns, numbered)
    assert formatted == numbered(turns)
    assert [formatted[s.text_start : s.text_end] for s in spans] == [f"t{i}" for i in range(40)]


def test_a_change_that_a_later_turn_undoes_is_detected():
    """Made-up turns; the template adds a notice at exactly 20 of them."""
    noticed = lambda turns: "notice\n" * (len(turns) == 20) + chat.turn_template(turns)
    with pytest.raises(chat.RewritesHistory):
        chat.locate_turns([("user", f"t{i}") for i in range(40)], noticed)


def test_every_prefix_is_rendered():
    """Also for the default template, however long the conversation is."""
    seen = []
    turns = made_up_turns(40)
    with pytest.MonkeyPatch.context() as patch:
        plain = chat.turn_template
        patch.setattr(chat, "turn_template", lambda turns: seen.append(len(turns)) or plain(turns))
        chat.locate_turns(turns, chat.turn_template)
    assert {*seen} == {*range(41)}


def test_templates_that_rewrite_history_are_detected(spark):
    last_two = lambda turns: "".join(f"{role}: {text}\n" for role, text in turns[-2:])
    rows = [(1, i, "user", f"t{i}", "x") for i in range(3)] + [(2, 0, "user", "a", "x"), (3, None, None, None, "x"), (2, 0, "user", "a", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, spans string")
    found = {r.conv_id: r for r in chat.format_conversations(frame, last_two).collect()}
    assert (found[1].rewrites_history, found[1].spans, found[1].formatted) == (True, None, "user: t1\nuser: t2\n")
    assert not found[2].rewrites_history and found[2].formatted == "user: a\nuser: a\n"
    assert found[3].formatted == ": \n"
    assert chat.format_conversations(frame.limit(0)).count() == 0
