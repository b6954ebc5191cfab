"""Repair of conversations against a search over all edits, on made-up turns."""

import hashlib
import itertools
import random

from burnscape.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, fault string"
#: Which role may follow, by where a conversation stands.
NEXT = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}


def cheapest(codes):
    """The best cost and edits by trying every edit at every turn."""

    def with_inserted(found):
        for _ in NEXT:
            for state, (cost, edits) in list(found.items()):
                for role, after in NEXT[state].items():
                    if role != "s":
                        found[after] = min(found.get(after, (10**9, "")), (cost + 5, edits + "I"))
        return found

    found = with_inserted({"start": (0, "")})
    for code in codes:
        options = []
        for state, (cost, edits) in found.items():
            options.append((state, (cost + 2, edits + "D")))
            for role, after in NEXT[state].items() if code != "x" else ():
                price = cost + 5 * code.isupper()
                if code.lower() == role:
                    options.append((after, (price, edits + "K")))
                elif role != "s":
                    options.append((after, (price + 1, edits + "R")))
        found = with_inserted({s: min(v for t, v in options if t == s) for s, _ in options})
    return min(found[s] for s in ("start", "answered") if s in found)


def test_edits_of_all_short_conversations():
    for length in range(1, 5):
        for codes in map("".join, itertools.product("sSuUaAox", repeat=length)):
            assert min(conversations.cheapest_edits(codes, conversations.START, True).values()) == cheapest(codes), codes


def rows_of(codes, conversation):
    """One turn for each code, with texts that have the fault it stands for."""
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    texts = {True: "cut off {}", False: "whole {}."}
    return [(conversation, i, roles[c.lower()], " \n" if c == "x" else texts[c.isupper()].format(i), "mine") for i, c in enumerate(codes)]


def test_long_conversations_equal_the_search(spark):
    draw = random.Random(4)
    codes = ["".join(draw.choices("sSuUaAox", [1, 1, 9, 1, 9, 1, 1, 1], k=draw.randint(1, 90))) for _ in range(60)]
    table = spark.createDataFrame([r for i, c in enumerate(codes) for r in rows_of(c, i)], TURNS)
    report = {r["conv_id"]: r for r in conversations.repair_report(conversations.repair_conversations(table)).collect()}
    for i, c in enumerate(codes):
        assert (report[i]["cost"], report[i]["audit"]) == cheapest(c)
        assert report[i]["blank"] == c.count("x") and report[i]["truncated"] == sum(map(str.isupper, c))


def test_faults_texts_and_odd_rows(spark):
    turns = [
        (1, 0, "user", "Why?", None), (1, 1, "user", "Why?", None), (1, 1, "assistant", "So.", None), (1, 5, "assistant", "And so.", None),
        (2, None, None, None, None), (2, 3, "assistant", "", None),
        (None, 0, "system", "Be kind.", None), (None, 1, "user", "Hi!", None), (None, 2, "assistant", "Hello. \n", None),
        (3, None, "assistant", "Yes.", None), (3, 7, "user", "Is it?", None),
    ]
    repaired = conversations.repair_conversations(spark.createDataFrame(turns, TURNS))
    kept = {(r["conv_id"], r["role"], r["text"]) for r in repaired.collect() if r["role"]}
    assert (None, "system", "Be kind.") in kept and (2, "user", "") not in kept
    report = {r["conv_id"]: r for r in conversations.repair_report(repaired).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[1]) == (1, 3, 0, 1, 0, 0, 4, "KDDK", digest("user:Why?\nassistant:And so."))
    assert tuple(report[2]) == (2, 0, 2, 0, 0, 1, 4, "DD", digest(""))
    assert tuple(report[None]) == (None, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello. \n"))
    assert tuple(report[3]) == (3, 0, 0, 0, 0, 0, 2, "RR", digest("user:Yes.\nassistant:Is it?"))
    assert conversations.repair_report(conversations.repair_conversations(repaired.limit(0))).count() == 0
