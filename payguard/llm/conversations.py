"""Repair of the structure of chat conversations with the cheapest edits.

A sound conversation may open with a system message and then alternates
between user and assistant, who has the last word. Each message is one symbol:
the initial of its role and its fault. What the edits of a stretch of symbols
cost, from each state of the conversation to each other one, is a small
min-plus matrix, whose entries hold the edits themselves as ropes.

Conversations look much alike, so their symbols are compressed together by
Re-Pair: the most frequent pair becomes a symbol of its own, again and again.
Each such rule needs one product of matrices, however often it occurs. A long
conversation is spread over several tasks, whose matrices are multiplied last.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
INITIALS = "sua"
SOUND_PAIRS = {"su", "ua", "au"}
#: States of a conversation: nothing yet, then by the initial of the last message.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)

Rope = str | tuple["Rope", "Rope"]
Transfer = list[tuple[int, Rope] | None]  # by state before and state after

#: The edits of one message; what is inserted at the end goes with the last one.
OF_MESSAGE = re.compile("I*[KRD](?:I+$)?")


def letters(rope: Rope) -> str:
    """The edits that a rope holds."""
    parts, open_ = [], [rope]
    while open_:
        top = open_.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            open_ += [top[1], top[0]]
    return "".join(parts)


def precedes(left: Rope, right: Rope) -> bool:
    """Whether a rope's edits come first in ASCII order; parts that both share are skipped."""
    ours, theirs = [left], [right]
    while ours and theirs:
        a, b = ours.pop(), theirs.pop()
        if a is b:
            continue
        if isinstance(a, tuple):
            ours += [a[1], a[0]]
            theirs.append(b)
        elif isinstance(b, tuple):
            theirs += [b[1], b[0]]
            ours.append(a)
        else:
            shared = min(len(a), len(b))
            if a[:shared] != b[:shared]:
                return a < b
            ours += [a[shared:]] * (len(a) > shared)
            theirs += [b[shared:]] * (len(b) > shared)
    return bool(theirs)


def _offer(best: Transfer, cell: int, cost: int, rope: Rope) -> None:
    known = best[cell]
    if known is None or cost < known[0] or (cost == known[0] and precedes(rope, known[1])):
        best[cell] = cost, rope


def product(first: Transfer, second: Transfer) -> Transfer:
    """The cheapest edits of two stretches in a row."""
    best: Transfer = [None] * STATES**2
    for before in range(STATES):
        for between in range(STATES):
            if (a := first[before * STATES + between]) is None:
                continue
            for after in range(STATES):
                if b := second[between * STATES + after]:
                    _offer(best, before * STATES + after, a[0] + b[0], (a[1], b[1]))
    return best


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


def message_transfer(initial: int, fault: int) -> Transfer:
    """The edits of one message and of what is inserted before it; two insertions in a row never pay."""
    best: Transfer = [None] * STATES**2
    for before in range(STATES):
        for cost, rope, state in ((0, "", before), (INSERT_COST, INSERT, _next_speaker(before))):
            cell = before * STATES
            _offer(best, cell + state, cost + DELETE_COST, rope + DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            speaker = _next_speaker(state)
            _offer(best, cell + speaker, cost + REROLE_COST, rope + REROLE)
            if initial == speaker or (initial == SYSTEM and state == OPEN):
                _offer(best, cell + initial, cost, rope + KEEP)
    return best


def re_pair(symbols: np.ndarray, bounds: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Replace the most frequent pair by a new symbol until none occurs twice.

    Pairs do not cross ``bounds``, which part the sequences. Returns the
    symbols that are left, their bounds and the pair behind each new symbol.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rules = []
    while len(symbols) > 1:
        pairs = np.where(owner[1:] == owner[:-1], symbols[:-1] << 32 | symbols[1:], -1)
        kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(kinds) or counts.max() < 2:
            break
        pair = int(kinds[np.argmax(counts)])
        at = np.flatnonzero(pairs == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:  # of overlapping pairs every other one
            new = np.r_[True, np.diff(at) > 1]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = first_new + len(rules)
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
        symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
    return symbols, np.searchsorted(owner, np.arange(len(bounds))), rules


def transfers(initials: np.ndarray, faults: np.ndarray, bounds: np.ndarray) -> Iterator[Transfer]:
    """The matrix of each sequence of messages; rules and whole sequences that recur are worked out once."""
    kinds = [(i, f) for i in range(STATES) for f in range(STATES)]
    matrices = [message_transfer(*kind) for kind in kinds]
    left, parts, rules = re_pair(initials * STATES + faults, bounds, len(matrices))
    for first, second in rules:
        matrices.append(product(matrices[first], matrices[second]))
    known: dict[tuple, Transfer] = {}
    for start, end in pairwise(parts):
        own = tuple(left[start:end].tolist())
        if own not in known:
            total = matrices[own[0]]
            for symbol in own[1:]:
                total = product(total, matrices[symbol])
            known[own] = total
        yield known[own]


def cheapest(total: Transfer) -> tuple[int, str]:
    """Cost and edits that leave a conversation sound, from its start to its end."""
    ends = [(state, 0, "") for state in (OPEN, ASSISTANT)] + [(USER, INSERT_COST, INSERT)]
    return min((total[s][0] + cost, letters(total[s][1]) + last) for s, cost, last in ends if total[s])


# --- over a table of messages -------------------------------------------------------------


def _messages(turns: DataFrame, id_column: str) -> DataFrame:
    """``id, turn, role, text, digest``; null roles and texts are one blank."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    messages = turns.select(F.col(id_column).alias("id"), "turn", role, text)
    return messages.withColumn("digest", F.unhex(F.md5("text")))


ORDER = ["id", "turn", "role", "digest"]
COUNTS = ["messages", "blank", "duplicate", "truncated", "illegal", "turns"]


def _marked(messages: DataFrame) -> DataFrame:
    """Messages without their texts, with the initial of their role and what is wrong with the text."""
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(ending == "", BLANK).when(~ending.isin(*".!?"), TRUNCATED).otherwise(FINE)
    marked = messages.select(*ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    said = marked.groupBy("id", "role", "digest").agg(
        F.count(F.lit(1)).alias("times"), F.min("turn").alias("first"), F.count("turn").alias("placed")
    )
    said = said.filter("times > 1").select(*[F.col(c).alias(f"_{c}") for c in said.columns])
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    earlier = F.col("turn").isNotNull() & ((F.col("_placed") < F.col("_times")) | (F.col("_first") < F.col("turn")))
    return marked.join(said, same, "left").select(*marked.columns, F.coalesce(earlier, F.lit(False)).alias("earlier"))


def _stretches(marked: DataFrame) -> DataFrame:
    """Counts and the matrix of each stretch of a conversation that one task sees at once, in order."""

    def worked_out(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, order = None, TaskContext.get().partitionId() << 40
        for batch in rows:
            if not batch.num_rows:
                continue
            joined = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            codes = [joined[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in ORDER]
            change = np.stack([c[1:] != c[:-1] for c in codes])
            if not last:
                change = np.insert(change, 0, True, axis=1)
            last = batch.slice(batch.num_rows - 1)
            fault, earlier = batch["fault"].to_numpy(), batch["earlier"].to_numpy(zero_copy_only=False)
            fault = np.where((fault != BLANK) & (earlier | ~change.any(axis=0)), DUPLICATE, fault)
            names = np.array(batch["initial"].to_pylist(), object)
            initial = sum((names == name) * (i + 1) for i, name in enumerate(INITIALS))
            new = change[0].copy()
            new[0] = True
            bounds = np.r_[np.flatnonzero(new), len(new)]
            sound = np.array([a + b in SOUND_PAIRS for a, b in pairwise(names)], bool)
            figures = [np.ones(len(new)), *(fault == f for f in (BLANK, DUPLICATE, TRUNCATED))]
            turn = change[:2].any(axis=0) | new
            figures += [np.r_[False, ~sound] & ~new, turn]
            sums = [np.add.reduceat(f.astype(np.int64), bounds[:-1]) for f in figures]
            matrices = list(transfers(initial, fault.astype(np.int64), bounds))
            begin, end = pa.array(bounds[:-1]), pa.array(bounds[1:] - 1)
            columns = [batch["id"].take(begin), pa.array(order + np.arange(len(begin))), *map(pa.array, sums)]
            columns += [batch[c].take(i) for c in ("initial", "turn") for i in (begin, end)]
            missing = np.add.reduceat(batch["turn"].is_null().to_numpy(zero_copy_only=False).astype(np.int64), bounds[:-1])
            columns.append(batch["turn"].take(pa.array(np.minimum(bounds[:-1] + missing, bounds[1:] - 1))))
            columns.append(pa.array([[cell and cell[0] for cell in m] for m in matrices], pa.list_(pa.int64())))
            columns.append(pa.array([[cell and letters(cell[1]) for cell in m] for m in matrices], pa.list_(pa.string())))
            order += len(begin)
            yield pa.RecordBatch.from_arrays(columns, fields)

    types = {f.name: f.dataType.simpleString() for f in marked.schema.fields}
    ends = {"first_initial": "string", "last_initial": "string", "first_turn": types["turn"], "last_turn": types["turn"]}
    ends["least_turn"] = types["turn"]
    schema = {"id": types["id"], "place": "long"} | dict.fromkeys(COUNTS, "long") | ends
    schema |= {"costs": "array<long>", "edits": "array<string>"}
    fields = list(schema)
    ordered = marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    return ordered.mapInArrow(worked_out, ", ".join(f"{n} {t}" for n, t in schema.items()))


def plan_repairs(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation of ``turns``.

    Messages go by ``turn``, nulls first, then by role and text. ``audit`` has
    a letter for each edit: K keeps a message, R gives it to the other speaker,
    D deletes it, I inserts an empty one. Of equally cheap ways the first in
    ASCII order is taken. Null roles and texts are one blank; messages without
    a conversation form one together; an empty table gives no row.
    """
    stretches = _stretches(_marked(_messages(turns, id_column)))
    fields = [c for c in stretches.columns if c != "id"]
    listed = stretches.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("stretches"))

    def joined(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [_whole(stretches) for stretches in batch["stretches"].to_pylist()]
            columns = [pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, zip(*found))]
            if found:
                yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", *names])

    names = ["gaps", *COUNTS[1:5], "cost", "audit"]
    id_type = stretches.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {id_type}", *(f"{n} {'string' if n == 'audit' else 'long'}" for n in names)])
    return listed.mapInArrow(joined, schema)


def _whole(stretches: list[dict]) -> tuple:
    """Counts, cost and edits of a conversation from its stretches in order."""
    counts = [sum(s[name] for s in stretches) for name in COUNTS]
    for a, b in pairwise(stretches):
        counts[4] += a["last_initial"] + b["first_initial"] not in SOUND_PAIRS
        counts[5] -= a["last_turn"] == b["first_turn"]
    counts[5] -= stretches[0]["first_turn"] is None  # a missing turn is none
    placed = [s for s in stretches if s["least_turn"] is not None]
    gaps = placed[-1]["last_turn"] - placed[0]["least_turn"] + 1 - counts[5] if placed else 0
    total = None
    for stretch in stretches:
        cells = [None if c is None else (c, e) for c, e in zip(stretch["costs"], stretch["edits"])]
        total = cells if total is None else product(total, cells)
    return gaps, *counts[1:5], *cheapest(total)


def repaired_messages(turns: DataFrame, plans: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``id, role, text`` of the sound conversations, each in one partition and in order.

    A conversation that loses all its messages has no row. Memory is bounded
    by the messages of one batch and the edits of one conversation.
    """
    messages = _messages(turns, id_column).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("id", "audit")
    both = messages.unionByName(edits, allowMissingColumns=True).withColumn("planned", F.col("audit").isNull())
    ordered = both.repartition("id").sortWithinPartitions("id", "planned", *ORDER[1:])

    def edited(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, speaker = iter(()), "user"
        for batch in rows:
            kept = []
            for row, (plan, role, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("audit", "role", "text")))):
                if plan is not None:  # a conversation begins with its edits
                    edits, speaker = OF_MESSAGE.finditer(plan), "user"
                    continue
                for edit in next(edits)[0]:
                    if edit != DELETE:
                        kept.append((row, role if edit == KEEP else speaker, "" if edit == INSERT else text))
                        speaker = "assistant" if kept[-1][1].startswith("u") else "user"
            if kept:
                row, *columns = zip(*kept)
                columns = [batch["id"].take(pa.array(row)), *(pa.array(c, pa.string()) for c in columns)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "role", "text"])

    return ordered.mapInArrow(edited, messages.select("id", "role", "text").schema)


def digests(ordered: DataFrame) -> DataFrame:
    """``id, sha256`` of each conversation's ``role:text`` lines, from the result of :func:`repaired_messages`."""

    def hashed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, digest = None, None
        for batch in rows:
            ids = batch["id"].to_pylist()
            done = []
            for row, (role, text) in enumerate(zip(batch["role"].to_pylist(), batch["text"].to_pylist())):
                line = f"{role}:{text}".encode()
                if digest is not None and ids[row] == begun:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    done.append((begun, digest.hexdigest()))
                begun, digest = ids[row], hashlib.sha256(line)
            if done:
                yield _table(done)
        if digest is not None:
            yield _table([(begun, digest.hexdigest())])

    def _table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"id": i, "sha256": d} for i, d in done], id_schema)

    id_type = ordered.schema["id"].dataType
    id_schema = pa.schema([("id", to_arrow_type(id_type)), ("sha256", pa.string())])
    return ordered.mapInArrow(hashed, f"id {id_type.simpleString()}, sha256 string")
