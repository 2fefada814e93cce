"""Repair the roles of conversations at least cost and render them as chat text.

A legal conversation has at most one system message, at its start, and then user and
assistant messages in turn, the user first and the assistant last. A turn may join the
message before it, take another role, or be preceded by an empty message. Dynamic
programming over this automaton finds the cheapest repair.

A conversation of any length is repaired in fragments. Each fragment is first reduced to
a small table of costs from every state to every state; these tables are combined into
the states in which the best repair enters and leaves each fragment, and the fragments
are then repaired independently.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.rows import stored

ROLES = ("system", "user", "assistant")
#: States: nothing said yet, or the role that spoke last.
START = len(ROLES)
STATES = range(len(ROLES) + 1)
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
OPEN, CLOSE, JOIN = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"


def _steps() -> dict[int, list[list[tuple[float, str, int | None]]]]:
    """steps[observed role][last role][new role]: cost, action and inserted role."""

    def step(seen: int, last: int, new: int) -> tuple[float, str, int | None]:
        label = 0.0 if seen == new else NAME if seen == START else RELABEL
        ways = [(MERGE + label, "merge", None)] if last == new else []
        ways += [(label, "keep" if seen == new else "relabel", None)] if new in FOLLOWS[last] else []
        ways += [(INSERT + label, "insert", x) for x in FOLLOWS[last] if x and new in FOLLOWS[x]]
        return min(ways, key=lambda w: w[0], default=(math.inf, "", None))

    return {seen: [[step(seen, last, new) for new in range(START)] + [(math.inf, "", None)] for last in STATES] for seen in STATES}


STEPS = _steps()
#: Empty messages that end a conversation properly, by the role that spoke last.
ENDINGS = {START: (), 0: (1, 2), 1: (2,), 2: ()}


def role_number(role: str | None) -> int:
    name = role.strip().lower() if isinstance(role, str) else ""
    return ROLES.index(name) if name in ROLES else START


def costs_from(seen: list[int], entry: int) -> list[float]:
    """The least cost of a run of turns from ``entry`` to every state."""
    cost = [0.0 if s == entry else math.inf for s in STATES]
    for role in seen:
        step = STEPS[role]
        cost = [min(cost[last] + step[last][new][0] for last in STATES) for new in STATES]
    return cost


def repair(seen: list[int], entry: int, leave: int) -> list[tuple[int, str, int | None]]:
    """The cheapest (role, action, inserted role) of each turn between two states."""
    cost, back = [0.0 if s == entry else math.inf for s in STATES], []
    for role in seen:
        step = STEPS[role]
        from_ = [min(STATES, key=lambda last: cost[last] + step[last][new][0]) for new in STATES]
        cost = [cost[from_[new]] + step[from_[new]][new][0] for new in STATES]
        back.append(from_)
    out = []
    for role, from_ in zip(reversed(seen), reversed(back)):
        last = from_[leave]
        out.append((leave, *STEPS[role][last][leave][1:]))
        leave = last
    return out[::-1]


def route(tables: list[list[float]]) -> list[tuple[int, int]]:
    """The (entry, leave) states of each fragment, given its costs row by row."""
    size, best, back = len(STATES), [math.inf] * START + [0.0], []
    for table in tables:
        from_ = [min(STATES, key=lambda last: best[last] + table[last * size + new]) for new in STATES]
        best = [best[from_[new]] + table[from_[new] * size + new] for new in STATES]
        back.append(from_)
    leave = min(STATES, key=lambda s: best[s] + INSERT * len(ENDINGS[s]))
    out = []
    for from_ in reversed(back):
        out.append((from_[leave], leave))
        leave = from_[leave]
    return out[::-1]


def render(texts: list[str], steps: list[tuple[int, str, int | None]], entry: int, last: bool) -> list[str]:
    """What each turn adds to the chat text; the pieces of a conversation join to the whole."""
    out, state = [], entry
    for text, (role, action, inserted) in zip(texts, steps):
        if action == "merge":
            out.append(JOIN + text)
        else:
            empty = "" if inserted is None else OPEN.format(ROLES[inserted]) + CLOSE
            out.append(CLOSE * (state != START) + empty + OPEN.format(ROLES[role]) + text)
        state = role
    if last:
        out[-1] += CLOSE + "".join(OPEN.format(ROLES[r]) + CLOSE for r in ENDINGS[state])
    return out


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, position, turn, role, action and rendered for every row of ``turns``.

    ``turns(conv_id, turn, role, text)`` are ordered by turn (NULL first), then role and
    text, so repeated rows lie together and are merged. The ``rendered`` pieces of a
    conversation, joined by ``position``, are its chat text. A NULL text is empty; a
    NULL or unknown role takes the role that fits; rows without a conv_id form one
    conversation. An empty table gives an empty result.
    """
    turns = turns.select(
        F.struct("conv_id").alias("chat"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Ranges cut long conversations into fragments; the tie also cuts between equal rows.
    spread = turns.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("chat", "turn", "role", F.xxhash64("text"), "tie")
    # Within a range rows follow the hash of their text, so the order uses it too.
    spread = stored(spread.select("*", F.xxhash64("text").alias("mark"), F.spark_partition_id().alias("part")), "chat-turns")
    order = ["turn", "role", "mark", "tie"]

    def fragments(rows: pd.DataFrame) -> list[list[dict]]:
        """The turns of each conversation in a range, in order."""
        found = defaultdict(list)
        for row in rows.sort_values(order, na_position="first", kind="stable").to_dict("records"):
            found[row["chat"]["conv_id"]].append(row)
        return list(found.values())

    def measured(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for turns in fragments(rows):
            seen = [role_number(t["role"]) for t in turns]
            out.append((turns[0]["chat"], turns[0]["part"], len(seen), [c for entry in STATES for c in costs_from(seen, entry)]))
        return pd.DataFrame(out, columns=["chat", "part", "turns", "costs"])

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Conversations come one after another, each with its fragments in order."""
        names, out = ["chat", "part", "before", "entry", "leave", "last"], []
        rows = chain.from_iterable(batch.to_dict("records") for batch in batches)
        for _, parts in groupby(rows, key=lambda r: r["chat"]["conv_id"]):
            parts = list(parts)
            before = accumulate((p["turns"] for p in parts), initial=0)
            states = route([p["costs"] for p in parts])
            out += [(p["chat"], p["part"], n, *s, p is parts[-1]) for p, n, s in zip(parts, before, states)]
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    def repaired(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for turns in fragments(rows):
            entry, leave, last, before = (turns[0][c] for c in ("entry", "leave", "last", "before"))
            steps = repair([role_number(t["role"]) for t in turns], entry, leave)
            pieces = render([t["text"] for t in turns], steps, entry, last)
            out += [(t["chat"], before + i, t["turn"], ROLES[s[0]], s[1], p) for i, (t, s, p) in enumerate(zip(turns, steps, pieces))]
        done = pd.DataFrame(out, columns=["chat", "position", "turn", "role", "action", "rendered"])
        return done.astype({"turn": "Int64"})

    chat = spread.schema["chat"].dataType.simpleString()
    costs = spread.drop("text").groupBy("part").applyInPandas(measured, f"chat {chat}, part int, turns long, costs array<double>")
    # A conversation has at most one row here per range of the table.
    costs = costs.repartition("chat").sortWithinPartitions("chat", "part")
    states = costs.mapInPandas(routed, f"chat {chat}, part int, before long, entry int, leave int, last boolean")
    done = spread.join(stored(states, "chat-states"), ["chat", "part"]).groupBy("part").applyInPandas(
        repaired, f"chat {chat}, position long, turn long, role string, action string, rendered string"
    )
    return done.select("chat.conv_id", "position", "turn", "role", "action", "rendered")
