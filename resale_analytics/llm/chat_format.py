"""Chat formatting: repair the roles of a conversation at the least cost, then render it.

A conversation is legal when it may open with a system turn and then user and
assistant turns alternate, starting with the user. A small automaton says
which role may follow. For each given turn, the repair keeps its role, merges
it into the turn before, gives it another role, or puts an empty turn in front.

The cheapest repair comes from dynamic programming over the automaton's
states. What a run of turns does is a small matrix of costs from state to
state, and such matrices combine in any grouping. So a long conversation is
cut into chunks that many tasks handle: first the matrices, then the best
state at each border, then the choices within each chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resale_analytics.llm.shared import written

#: States name the role of the last turn.
STATES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which turn may follow which state.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: What each repair costs; keeping a turn as it is costs nothing.
MERGE, RELABEL, INSERT = 2, 3, 4
#: Names that stand for a role, in lower case.
ALIASES = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER,
           "assistant": ASSISTANT, "ai": ASSISTANT, "bot": ASSISTANT, "gpt": ASSISTANT, "model": ASSISTANT}
#: Turns of a conversation that one task repairs at a time.
CHUNK = 2000
FAR = 1 << 40


def _moves(role: int) -> list[tuple[int, int, int, str]]:
    """Ways to take a turn that has ``role`` (0: none known): from state, to state, cost, action."""
    found = []
    for state in range(4):
        if state == role and state != START:
            found.append((state, state, MERGE, "merge"))
        for to in LEGAL[state]:
            found.append((state, to, 0 if to == role else RELABEL, "keep" if to == role else "relabel"))
            if to != SYSTEM and role in LEGAL[to]:  # an empty turn first
                found.append((state, role, INSERT, "insert"))
    return found


MOVES = [_moves(role) for role in range(4)]


def _costs(role: int) -> np.ndarray:
    table = np.full((4, 4), FAR, np.int64)
    for a, b, cost, _ in MOVES[role]:
        table[a, b] = min(table[a, b], cost)
    return table


STEP = [_costs(role) for role in range(4)]


def summary(roles: Sequence[int]) -> np.ndarray:
    """Least cost from each state to each state over the turns."""
    total = np.where(np.eye(4, dtype=bool), 0, FAR)
    for role in roles:
        total = np.minimum((total[:, :, None] + STEP[role][None]).min(axis=1), FAR)
    return total


def repair(roles: Sequence[int], begin: int, end: int) -> list[tuple[int, str]]:
    """Role and action of each turn on a cheapest way from state ``begin`` to ``end``."""
    costs, back = np.full(4, FAR, np.int64), []
    costs[begin] = 0
    for role in roles:
        new, came = np.full(4, FAR, np.int64), [None] * 4
        for a, b, cost, action in MOVES[role]:
            if costs[a] + cost < new[b]:
                new[b], came[b] = costs[a] + cost, (a, action)
        costs = new
        back.append(came)
    state, found = end, []
    for came in reversed(back):
        before, action = came[state]
        found.append((state, action))
        state = before
    return found[::-1]


def borders(chunks: list[np.ndarray]) -> list[tuple[int, int]]:
    """The states before and after each chunk on a cheapest way through all."""
    costs, history = np.array([0, FAR, FAR, FAR]), []
    for chunk in chunks:
        ways = costs[:, None] + chunk
        history.append(ways.argmin(axis=0))
        costs = np.minimum(ways.min(axis=0), FAR)
    state, found = int(costs.argmin()), []
    for came in reversed(history):
        found.append((int(came[state]), state))
        state = int(came[state])
    return found[::-1]


# Most conversations are short and share their sequence of roles with many others.
@lru_cache(maxsize=2000)
def _summary_of(roles: tuple[int, ...]) -> list[int]:
    return summary(roles).ravel().tolist()


@lru_cache(maxsize=2000)
def _repair_of(roles: tuple[int, ...], begin: int, end: int) -> list[dict[str, str]]:
    return [{"role": STATES[state], "action": action} for state, action in repair(roles, begin, end)]


def _places(costs: Sequence[Sequence[int]], sizes: Sequence[int]) -> list[dict[str, int]]:
    """For each chunk of a conversation: the states around it, the turns before it and those in all."""
    found, offset, total = [], 0, int(sum(sizes))
    for (begin, end), size in zip(borders([np.array(c).reshape(4, 4) for c in costs]), sizes):
        found.append({"begin": begin, "end": end, "offset": offset, "total": total})
        offset += int(size)
    return found


def format_chats(turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Repair and render every conversation, one row for each given turn.

    Returns conv_id, turn, nth (place in the conversation from 0), given_role,
    role (after repair), action (keep, merge, relabel, insert) and rendered.
    The ``rendered`` parts of a conversation, joined in the order of ``nth``,
    are its text: each turn as ``<|role|>``, a line break, its words, and
    ``<|end|>`` with a line break. Merged turns stand in one turn, a blank line
    apart; ``insert`` puts an empty turn first. ``<|`` within a text is written
    ``<\\|``, so that no text can open or close a turn; a text's own ``<\\|`` gets
    one more backslash, so the original can be restored.

    Turns are ordered by number, then role and text; repeated rows are turns
    of their own. A null or unknown role costs a relabel, a null text is
    empty, and rows with a null conversation form one conversation.
    """
    known = F.create_map(*[x for name, state in ALIASES.items() for x in (F.lit(name), F.lit(state))])
    code = F.coalesce(known[F.lower(F.trim(F.col(role).cast("string")))], F.lit(START))
    rows = turns.select(
        F.col(chat).cast("long").alias("conv_id"), F.floor(F.coalesce(turn, F.lit(0)) / CHUNK).cast("long").alias("chunk"),
        F.struct(F.col(turn).cast("long").alias("turn"), F.col(role).cast("string").alias("given_role"),
                 F.coalesce(text, F.lit("")).alias("text"), code.alias("code")).alias("given"))
    chunks = written(turns.sparkSession, rows.groupBy("conv_id", "chunk").agg(
        F.sort_array(F.collect_list("given")).alias("given")), "chat_chunks")

    @F.pandas_udf("array<long>")
    def costs(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: _summary_of(tuple(c)))

    @F.pandas_udf("array<struct<begin int, end int, offset long, total long>>")
    def ends(costs: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([_places(c, n) for c, n in zip(costs, sizes)])

    # One small row for each chunk; only conversations longer than a chunk have several.
    of_chunk = F.struct("chunk", F.size("given").cast("long").alias("n"), costs(F.col("given")["code"]).alias("costs"))
    states = (chunks.select("conv_id", of_chunk.alias("part")).groupBy("conv_id")
              .agg(F.sort_array(F.collect_list("part")).alias("parts"))
              .withColumn("ends", ends(F.col("parts")["costs"], F.col("parts")["n"]))
              .select(F.col("conv_id").alias("of"), F.inline(F.arrays_zip(F.col("parts")["chunk"].alias("at"), "ends")))
              .select("of", "at", "ends.*"))

    @F.pandas_udf("array<struct<role string, action string>>")
    def choices(codes: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([_repair_of(tuple(c), b, e) for c, b, e in zip(codes, begin, end)])

    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at"))
    made = chunks.join(states, same).withColumn("made", choices(F.col("given")["code"], "begin", "end"))
    each = made.select("conv_id", "offset", "total", F.posexplode(F.arrays_zip("given", "made")).alias("place", "x"))
    each = each.select("conv_id", F.col("x.given.turn"), (F.col("offset") + F.col("place")).alias("nth"), "total",
                       F.col("x.given.given_role"), F.col("x.made.role"), F.col("x.made.action"), F.col("x.given.text"))

    close, first, last = F.lit("<|end|>\n"), F.col("nth") == 0, F.col("nth") == F.col("total") - 1
    opened = lambda name: F.concat(F.lit("<|"), name, F.lit("|>\n"))
    # An empty turn has the role that must stand between the states around it.
    missing = F.when(F.col("role") == "user", "assistant").otherwise("user")
    start = F.when(first, "").otherwise(close)
    lead = (F.when(F.col("action") == "merge", "\n\n")
            .when(F.col("action") == "insert", F.concat(start, opened(missing), close, opened(F.col("role"))))
            .otherwise(F.concat(start, opened(F.col("role")))))
    words = F.regexp_replace("text", r"<(\\*)\|", r"<$1\\|")
    rendered = F.concat(lead, words, F.when(last, close).otherwise(""))
    return each.select("conv_id", "turn", "nth", "given_role", "role", "action", rendered.alias("rendered"))
