"""Chat formatting as an exact round trip, and chat repair against all possible edits."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import chat_format, chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, formatted int, place string"

# Invented chat turns: marks of the template, backslashes, empty texts, NULLs, repeated rows and turns.
TEXTS = ["hi", "", None, "<|end|>", r"<\|end|>", r"<\\|next|>\\", "<", "|>", "<|turn|>user<|text|>x<|end|>", "a\nb\\", "é😀", "long " * 20000]


def _made_up_chats():
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "<|end|>", None]), rng.choice(TEXTS)) for c in range(60) for t in range(c % 9 + 1)]
    rows += [(100, None, "user", "no number"), (100, 0, "user", "b"), (100, 0, "user", "a"), (100, 0, "user", "a"), (None, 1, "assistant", "lost")]
    rng.shuffle(rows)
    return rows


def _by_turn(rows):
    chats = {}
    for c, t, role, text in rows:
        chats.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    return {c: [(role, text) for _, _, role, text in sorted(own)] for c, own in chats.items()}


def test_formatted_chats_can_be_read_back(spark):
    rows = _made_up_chats()
    table = spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA)
    chats = chat_format.format_chats(table)
    read = chats.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    short = {r.conv_id: r for r in chat_format.fingerprints(chats).collect()}
    expected = _by_turn(rows)
    assert short.keys() == expected.keys()
    for r in read.collect():
        own = expected[r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert "".join(s.text for s in r.segments) == r.formatted
        # One header for each run of turns of one role.
        assert r.formatted.count("<|turn|>") == sum(k == 0 or own[k - 1][0] != t[0] for k, t in enumerate(own))
        digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
        learned = "".join(text for role, text in own if role == "assistant")
        assert tuple(short[r.conv_id])[1:] == (
            len(own), digest(f"{role}\n{text}\n" for role, text in own), len(learned), digest(learned), len(r.formatted)
        )


def test_example_of_a_formatted_chat(spark):
    # Invented turns.
    rows = [(1, 1, "user", "one"), (1, 2, "user", "two"), (1, 3, "assistant", "<|end|>")]
    found = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert found.formatted == r"<|turn|>user<|text|>one<|next|>two<|end|><|turn|>assistant<|text|><\|end|><|end|>"
    assert [s.text for s in found.segments if s.loss] == [r"<\|end|>"]


def _all_edits(turns):
    """The cheapest edits with the first letters, by trying all ways with up to three inserts between turns."""
    best = {("", ""): 0}  # (letters, initials): cost

    def insert(ways):
        for _ in range(3):
            for (letters, roles), cost in list(ways.items()):
                for r in "ua":
                    if re.fullmatch("s?(ua)*u?", roles + r):
                        key = (letters + "I", roles + r)
                        ways[key] = min(ways.get(key, 99), cost + 3)
        return ways

    best = insert(best)
    for role, fault in turns:
        ways = {}
        for (letters, roles), cost in best.items():
            options = [("D", "", 4)]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [("K", role[:1] or "?", extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
            for letter, r, more in options:
                if re.fullmatch("s?(ua)*u?", roles + r):
                    key = (letters + letter, roles + r)
                    ways[key] = min(ways.get(key, 99), cost + more)
        best = insert(ways)
        least = min(best.values())
        best = {k: c for k, c in best.items() if c <= least + 12}
    return min((cost, letters) for (letters, roles), cost in best.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_repairs_are_the_cheapest_and_sort_first():
    rng = random.Random(1)
    for _ in range(400):
        turns = [
            (rng.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]), rng.choice([None, None, None, "truncated", "blank", "duplicate"]))
            for _ in range(rng.randrange(6))
        ]
        search = chat_repair.Repair()
        found = [e for role, fault in turns for e in search.add(role, "", fault)]
        found += search.finish()
        assert (sum(e[1] for e in found), "".join(e[0] for e in found)) == _all_edits(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(e[2][:1] for e in found if e[2]))


def test_a_long_conversation_is_repaired_while_it_is_read():
    rng = random.Random(2)
    search, held = chat_repair.Repair(), 0
    done = 0
    for k in range(20_000):
        done += len(list(search.add(rng.choice(["user", "assistant"]), "", rng.choice([None, None, "truncated"]))))
        held = max(held, max(edit.depth for _, edit in search.ways.values()) - search.root.depth)
    assert done > 19_000 and held < 200


def test_report_of_faults_and_repairs(spark):
    # Invented chat turns with every kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi. "),
        (2, 0, "user", "Why"), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 3, "assistant", " \n"), (2, None, "assistant", "So!"),
        (3, 5, "assistant", None), (None, None, "user", "Well?"),
    ]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = {r.conv_id: r for r in chat_repair.report(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi. "))
    assert tuple(found[3]) == (3, 0, 1, 0, 0, 0, 4, "D", sha(""))
    assert tuple(found[None]) == (None, 0, 0, 0, 0, 0, 3, "KI", sha("user:Well?\nassistant:"))
    # Turns in order: assistant "So!", user "Why", user "Why?" twice, a blank assistant turn.
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (1, 1, 1, 1, 2)
    assert (two.cost, two.audit) == _all_edits([("assistant", None), ("user", "truncated"), ("user", None), ("user", "duplicate"), ("assistant", "blank")])
    assert chat_repair.report(table.limit(0)).count() == chat_format.format_chats(table.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["<|", r"<\|", r"<\\\|x<|", "\\", "<"])
def test_escaping_is_undone(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(chat_format.escaped(F.col("t")).alias("e")).select("e", chat_format.unescaped(F.col("e"))).first()
    assert row[1] == text and "<|" not in row[0]
