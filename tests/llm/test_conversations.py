import hashlib
import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from mapforge.llm.conversations import cheapest_edits, repair, transcript_digests

TURNS = "conv_id bigint, turn int, role string, text string"


def _by_cost(roles, gone, cut):
    """Least cost and then least name over all edits, cheapest first."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(roles) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, wanted))
        if i < len(roles):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if not gone[i]:
                if last + roles[i] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + cut[i], audit + "K", i + 1, roles[i]))
                heapq.heappush(heap, (cost + 2 + cut[i], audit + "R", i + 1, wanted))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(st.sampled_from("suaauxu"), st.sampled_from(["", "", "gone", "cut"])), max_size=12))
def test_edits_are_the_cheapest_and_first_by_name(turns):
    faults = [role for role, _ in turns], [f == "gone" for _, f in turns], [f == "cut" for _, f in turns]
    assert cheapest_edits(*faults) == _by_cost(*faults)


def test_a_long_conversation_takes_one_pass():
    roles = ["su"[i % 2] if i < 2 else "au"[i % 2] for i in range(50_001)]
    assert cheapest_edits(roles, [False] * 50_001, [i == 7 for i in range(50_001)]) == (1, "K" * 50_001)


def test_faults_and_repaired_turns(spark):
    # made-up chat turns
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "user", "And now"),
        (2, 0, "user", " \n"), (3, None, None, "What?"), (3, 5, "assistant", "That!"), (4, None, "assistant", None),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(1,), (5,), (5,)], "conv_id bigint")
    told = {r.conv_id: r for r in repair(turns.repartition(3), ids).collect()}
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[f] for f in fields) for k, r in told.items()} == {
        1: (2, 0, 1, 1, 2, 6, "KKDR"),
        2: (0, 1, 0, 0, 0, 3, "D"),
        3: (0, 0, 0, 0, 1, 2, "RK"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 0, 0, 0, ""),
    }
    lines = [(t.role, t.text) for t in told[1].turns]
    assert lines == [("system", "Be kind."), ("user", "Hello."), ("assistant", "And now")]
    digest = {r.conv_id: r.repaired_sha256 for r in transcript_digests(repair(turns)).collect()}
    assert digest[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello.\nassistant:And now").hexdigest()
    assert digest[2] == hashlib.sha256(b"").hexdigest()


def test_no_conversations(spark):
    assert repair(spark.createDataFrame([], TURNS)).count() == 0
