"""Chat windows and conversation repair against plain versions; all turns are made up for the tests."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm.chat_windows import CONTROL, chat_windows, escape, read_windows, spans, unescape, window_digests
from marketlens.llm.conversation_repair import Repair, cheapest_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place string, window string, tokens string"


def _turns(spark, rows):
    """Turns with columns whose names the operators also use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "a b c " * 12), (1, 2, "assistant", "yes " * 20), (1, 3, "user", "and?"),
    (1, 4, "assistant", "no."), (1, 5, "user", "é😀 " * 25), (1, 6, "assistant", "fin 😀"),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "<\\|end|> <|end|> [\\\\INST]"),
    (3, None, None, None), (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 2, "user", "lost"),
    (4, 0, "user", "word " * 50_000), (4, 1, "assistant", "long"),
]


def test_each_turn_is_read_back_and_each_answer_learnt_once(spark):
    windows = chat_windows(_turns(spark, ROWS), lambda c: F.size(F.split(c, " ")).cast("long"), budget=60, history=20).cache()
    assert windows.where("conv_id = 1").count() > 2
    found = {r.conv_id: r for r in window_digests(windows).collect()}
    for conv_id in {r[0] for r in ROWS}:
        turns = [(r or "", t or "") for c, _, r, t in ROWS if c == conv_id]
        answers = "".join(t for r, t in turns if r == "assistant")
        got = found.pop(conv_id)
        assert (got.n_turns, got.turns_sha256) == (len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got.loss_chars, got.loss_sha256) == (len(answers), _sha(answers))
    assert not found
    for w in read_windows(windows).where("conv_id = 1 and window > 0").collect():
        assert w.text.startswith("<|turn|>system<|text|>Be brief.") and w.n_repeated > 0 and w.n_tokens <= 60
    assert chat_windows(_turns(spark, [])).count() == 0


def test_control_strings_survive_escaping(spark):
    pick = random.Random(5)
    pieces = [*CONTROL, "\\", "<", "[", "|end|>", "s>", "a", "\n", "$1"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 12))) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in rows.select("*", unescape(F.col("e")).alias("back")).collect():
        assert row.back == row.t
        assert not any(c in row.e for c in CONTROL)


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40), st.booleans(), st.integers(0, 30))
def test_windows_keep_to_the_budget(tokens, retained, history):
    budget, sizes = 60, np.array(tokens)
    retained = retained and tokens[0] <= budget // 2
    at = 0
    for first, new, end in spans(sizes, retained, budget, history):
        assert first <= new == at < end
        total = sum(tokens[first:end]) + (tokens[0] if retained and first else 0)
        assert total <= budget or end == first + 1 == new + 1
        assert sum(tokens[first:new]) <= history
        at = end
    assert at == len(tokens)


def _by_states(roles: str, faults: str) -> tuple[int, str]:
    """The same by trying every edit in every state of the grammar."""
    def inserted(reached):
        reached = dict(reached)
        for _ in range(3):
            for last, (cost, audit) in list(reached.items()):
                role, found = "a" if last == "u" else "u", (cost + 3, audit + "I")
                reached[role] = min(reached.get(role, found), found)
        return reached

    reached = {"": (0, "")}
    for role, fault in zip(roles, faults):
        after = {}
        for last, (cost, audit) in inserted(reached).items():
            options = [(last, cost + 4, "D")]
            if fault in "-t":
                due, cost = "a" if last == "u" else "u", cost + 3 * (fault == "t")
                options.append((due, cost, "K") if role == due else (due, cost + 3, "R"))
                options += [("s", cost, "K")] if role == "s" and not last else []
            for state, total, letter in options:
                after[state] = min(after.get(state, (total, audit + letter)), (total, audit + letter))
        reached = after
    reached = inserted(reached)
    return min(reached[state] for state in ("", "a") if state in reached)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.sampled_from("ssuuuuaaaax"), st.sampled_from("-----bdt")), max_size=14))
def test_edits_are_the_cheapest_and_least(turns):
    roles, faults = "".join(r for r, _ in turns), "".join(f for _, f in turns)
    assert cheapest_edits(roles, faults) == _by_states(roles, faults)


def test_edits_of_long_conversations():
    pick = random.Random(2)
    roles = "s" + "".join(r if pick.random() > 0.1 else pick.choice("suax") for r in "ua" * 300)
    faults = "".join(pick.choices("-bdt", [20, 1, 1, 2], k=len(roles)))
    assert cheapest_edits(roles, faults) == _by_states(roles, faults)


def test_repair_of_small_conversations(spark):
    turns = _turns(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 4, "user", "So"),
        (2, None, "user", " \n"), (2, None, None, None),
        (3, 0, "system", "Rules."), (3, 1, "assistant", "Ready! \n"), (None, 5, "user", "Who?"),
    ])
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, spark.createDataFrame([(1,), (2,), (3,), (9,), (None,)], "conv_id long")).collect()}
    assert got == {
        1: (1, 0, 1, 1, 1, 8, "KKDD", _sha("user:Hi.\nassistant:Yes.")),
        2: (0, 2, 0, 0, 1, 8, "DD", _sha("")),
        3: (0, 0, 0, 0, 1, 3, "KIK", _sha("system:Rules.\nuser:\nassistant:Ready! \n")),
        9: (0, 0, 0, 0, 0, 0, "", _sha("")),
        None: (0, 0, 0, 0, 0, 3, "KI", _sha("user:Who?\nassistant:")),
    }
    repaired = Repair(turns).repaired_turns().where("conv_id = 3").orderBy("position").collect()
    assert [(r.edit, r.role, r.text) for r in repaired] == [("K", "system", "Rules."), ("I", "user", ""), ("K", "assistant", "Ready! \n")]


def test_repair_without_turns(spark):
    empty = _turns(spark, [])
    assert repair_report(empty, empty).count() == 0
    assert Repair(empty).audits().count() == 0
