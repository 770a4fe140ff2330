"""Conversation repair, spelling variants and text fingerprints, on small made-up rows."""

import heapq
import random

import pytest

from tillgraph.llm import conversations, fingerprints, spelling_variants

TURNS = "conv_id long, turn int, role string, text string, edit string, place string"


def cheapest_letters(codes: bytes) -> str:
    """Edits of least cost, first in ASCII order, by a search over whole strings."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, at, state = heapq.heappop(heap)
        if at == len(codes) and conversations.TAIL_COSTS[state] == 0:
            return letters
        if (at, state) in seen:
            continue
        seen.add((at, state))
        # Behind the last turn only inserting is left.
        for edit, more, step, after in conversations._arcs(codes[at] if at < len(codes) else 0, state):
            if at < len(codes) or not step:
                heapq.heappush(heap, (cost + more, letters + edit[0], at + step, after))


def test_edits_are_cheapest_also_in_pieces():
    draw = random.Random(7)
    for _ in range(400):
        codes = bytes(draw.choice([0, 1, 2, 3, 2, 3, 5, 6, 7, 9, 10, 11]) for _ in range(draw.randint(1, 40)))
        expected = cheapest_letters(codes)
        whole = "".join(conversations.whole_edits(codes))
        assert whole[::2] == expected
        cuts = sorted(draw.sample(range(1, len(codes) + 1), min(len(codes), 3)))
        pieces = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, len(codes)]) if a < b]
        solved = [conversations.piece_edits(piece) for piece in pieces]
        pairs = conversations.join_pieces([sums for _, sums in solved])
        joined = "".join("".join(row[pair] for row in edits) for (edits, _), pair in zip(solved, pairs, strict=True))
        assert joined + conversations.TAILS[pairs[-1] % 4] == whole


def test_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi!"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 2, "user", " \n"),
        (2, None, "assistant", "No."), (2, 5, None, None), (3, 1, "user", "Alone."), (None, 1, "system", "Rules."),
    ]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS)
    found = conversations.repair_conversations(turns).orderBy("conv_id", "place", "step").collect()
    assert [(r["conv_id"], r["edit"], r["role"], r["text"], r["fault"], r["cost"]) for r in found] == [
        (None, "D", "system", "Rules.", None, 2),
        (1, "K", "user", "Hi!", None, 0),
        (1, "K", "assistant", "Yes.", None, 0),
        (1, "D", "assistant", "Yes.", "duplicate", 2),
        (1, "D", "user", " \n", "blank", 2),
        (2, "D", "assistant", "No.", None, 2),
        (2, "D", "", "", "blank", 2),
        (3, "D", "user", "Alone.", None, 2),
    ]
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_match_brute_force(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("aábc", k=draw.randint(7, 9))) for _ in range(1500)}
    found = spelling_variants.near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")).collect()
    pairs = {(r["word"], r["near"]) for r in found}
    assert pairs == {(a, b) for a in words for b in words if one_edit(a, b)} and len(found) == len(pairs)


def test_variants_follow_forms_to_the_root(spark):
    counts = {"receives": 1000, "recieves": 2, "receive": 90, "receivs": 9, "reeivs": 1, "separate": 5, "seperate": 1}
    words = spark.createDataFrame([(*row, "x") for row in counts.items()], "word string, n long, form string")
    found = {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in spelling_variants.group_variants(words).collect()}
    assert found == {
        "receives": (None, "receives", 2, None),
        "recieves": (None, "recieves", 0, None),
        "receive": ("receives", "receives", 2, 1000),
        "receivs": ("receives", "receives", 3, 1000),
        "reeivs": (None, "reeivs", 1, None),
        "separate": (None, "separate", 1, None),
        "seperate": (None, "seperate", 1, None),
    }
    assert spelling_variants.group_variants(words.limit(0)).count() == 0


def test_word_counts(spark):
    texts = [None, "", "Writing writing ÉCOLIERS 7 écoliers short", "writing_Writing", "x" * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    assert dict(spelling_variants.word_counts(docs).collect()) == {"writing": 4}


def test_fingerprints_follow_edits_and_order(spark):
    draw = random.Random(4)
    text = "".join(draw.choices("abcdefgh é", k=4000))
    texts = {
        "same": text, "edited": text[:3000] + text[:1000], "moved": text[2000:] + text[:2000], "other": text[::-1],
        "none": None, "empty": "", "short": "abc", "repeated": "ab" * 9000,
    }
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "name string, text string, fingerprint string")
    marks = {r["name"]: r["fingerprint"] for r in fingerprints.with_fingerprints(docs).collect()}
    assert marks.keys() == texts.keys() and {len(m) for m in marks.values()} == {256}
    assert marks["none"] == marks["empty"] != marks["short"]
    pairs = spark.createDataFrame([(k, marks["same"], m) for k, m in marks.items()], "name string, a string, b string")
    near = dict(pairs.select("name", fingerprints.likeness("a", "b")).collect())
    assert near["same"] == 1 and near["other"] == near["empty"] == 0
    assert 0.2 < near["edited"] < 0.8 and 0.2 < near["moved"] < 0.8
    assert fingerprints.with_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["aaaaaaaaaaaaaaaaaaaa", "a", "a\U0001f600b" * 9])
def test_equal_texts_have_equal_fingerprints(text):
    assert fingerprints.fingerprint(text) == fingerprints.fingerprint(str(text.encode("utf-8"), "utf-8"))
