"""Repair the structure of chats: find the cheapest edits that give a well-formed conversation.

A well-formed conversation is empty, or has user and assistant take turns, the user
first and the assistant last, perhaps after one system turn. Rows are kept, given
another role, or deleted, and empty turns can be inserted. Blank rows and repeated
ones must go, and a row that breaks off is better deleted than kept.

Few kinds of rows occur (a role with a fault), so chats are short words over a small
alphabet, and alike parts turn up everywhere. Frequent neighbours are replaced by a
new symbol, again and again, until each piece of a chat is one symbol. Every symbol
has one matrix: the least cost of its rows for each state before and after them, and
at which state its two halves meet, from which the edits are read. It is worked out
once from the matrices of the halves, for all chats that hold the symbol.

Long chats are cut into pieces, and only the small matrices of the pieces come
together, so no task holds a whole chat. Ties go to the edits whose initials come
first in the alphabet. Rows of one turn are taken by role, then by a hash of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.staging import staged

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
IMPOSSIBLE = 1 << 40

SPACE = r"\x20\x09-\x0D"
USER, ASSISTANT, SYSTEM, OTHER = range(4)  # what a role's first letter says
MUST_GO = 8  # the symbol of rows that can only be deleted; other symbols are twice the role, plus 1 for a broken-off row
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)

# States between rows: nothing so far, after the system turn, after a user, after an assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MISSING_TURNS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

# The edit of one row: D deletes, K keeps and R gives another role; k and r do so after an inserted turn.
EDITS = "DkrKR"  # by the alphabetical order of what they stand for: D, IK, IR, K, R

BLOCK_SYMBOLS = 1 << 19
FREQUENT = 50  # a pair is frequent if it makes up one in so many neighbours


def first_matrices() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol, and each state before and after its row: the least cost, and the edit's place in `EDITS`."""
    cost, edit = np.full((9, 4, 4), IMPOSSIBLE), np.zeros((9, 4, 4), np.int64)
    for symbol in range(9):
        role, broken_off = divmod(symbol, 2)
        cost[symbol][np.diag_indices(4)] = DELETE
        if symbol == MUST_GO:
            continue
        for target, state in ((USER, AFTER_USER), (ASSISTANT, AFTER_ASSISTANT)):
            for before in range(4):
                if before == state:
                    continue  # deleting the row is cheaper than inserting one before it
                waits_for = ASSISTANT if before == AFTER_USER else USER
                letter, inserts = "K" if role == target else "R", waits_for != target
                cost[symbol, before, state] = (letter == "R") * REROLE + inserts * INSERT + broken_off * BROKEN_OFF
                edit[symbol, before, state] = EDITS.index(letter.lower() if inserts else letter)
        if role == SYSTEM:
            cost[symbol, START, AFTER_SYSTEM] = broken_off * BROKEN_OFF
            edit[symbol, START, AFTER_SYSTEM] = EDITS.index("K")
    return cost, edit


def joined(cost_a: np.ndarray, rank_a: np.ndarray, cost_b: np.ndarray, rank_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Costs, ranks and meeting states of rows `a` followed by rows `b`, for many pairs at once.

    `rank[i, j]` orders the edits that lead from state i to any state j. Two different states can't be
    reached by the same edits, so where they meet decides which edits come first.
    """
    total = cost_a[..., :, :, None] + cost_b[..., None, :, :]
    meet = np.argmin(total * 4 + rank_a[..., :, :, None], axis=-2)
    cost = np.minimum(np.take_along_axis(total, meet[..., :, None, :], axis=-2)[..., 0, :], IMPOSSIBLE)
    first = np.take_along_axis(rank_a, meet, axis=-1)
    second = np.take_along_axis(rank_b, meet, axis=-2)
    rank = np.argsort(np.argsort(first * 4 + second + 16 * (cost >= IMPOSSIBLE), axis=-1), axis=-1)
    return cost, rank, meet


class Grammar:
    """Symbols for pairs of symbols, found among many rows of symbols, with a matrix for each."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        self.cost, self.edit = first_matrices()
        self.rank = np.argsort(np.argsort(self.edit + 16 * (self.cost >= IMPOSSIBLE), axis=-1), axis=-1)
        self.meet = np.zeros_like(self.rank)
        self.halves = np.zeros((9, 2), np.int64)
        self.texts: dict[tuple[int, int, int], str] = {}
        self.symbols = self.compressed(symbols.astype(np.int64), np.repeat(np.arange(len(sizes)), sizes))

    def compressed(self, symbols: np.ndarray, row: np.ndarray) -> np.ndarray:
        """One symbol for each row."""
        while True:
            pairs = row[1:] == row[:-1]
            if not pairs.any():
                return symbols
            count = len(self.cost)
            code = np.where(pairs, symbols[:-1] * count + symbols[1:], -1)
            at = self.most_frequent(code, pairs)
            if at is None:
                # No pair stands out: join every second symbol of each row to the next.
                place = np.arange(len(row)) - np.searchsorted(row, row)
                at = np.flatnonzero(pairs & (place[:-1] % 2 == 0))
            new, which = np.unique(code[at], return_inverse=True)
            self.add(np.column_stack([new // count, new % count]))
            symbols[at] = count + which
            symbols, row = np.delete(symbols, at + 1), np.delete(row, at + 1)

    def most_frequent(self, code: np.ndarray, pairs: np.ndarray) -> np.ndarray | None:
        """Where the most frequent pair stands, without overlaps."""
        if len(self.cost) > 1000:
            return None
        often = np.bincount(code[pairs])
        if often.max() < max(2, pairs.sum() / FREQUENT):
            return None
        at = np.flatnonzero(code == np.argmax(often))
        new_run = np.diff(at, prepend=-2) > 1
        return at[(at - at[new_run][np.cumsum(new_run) - 1]) % 2 == 0]

    def add(self, halves: np.ndarray) -> None:
        a, b = halves.T
        found = joined(self.cost[a], self.rank[a], self.cost[b], self.rank[b])
        self.cost, self.rank, self.meet, self.halves = (
            np.concatenate(x) for x in zip((self.cost, self.rank, self.meet, self.halves), (*found, halves))
        )

    def edits(self, symbol: int, before: int, after: int) -> str:
        """The cheapest edits of the symbol's rows between two states, one letter for each row."""
        if symbol < 9:
            return EDITS[self.edit[symbol, before, after]]
        key = (symbol, before, after)
        if key not in self.texts:
            meet = int(self.meet[key])
            a, b = self.halves[symbol].tolist()
            self.texts[key] = self.edits(a, before, meet) + self.edits(b, meet, after)
        return self.texts[key]


def initial(role: Column) -> Column:
    letter = F.substring(role, 1, 1)
    return F.when(letter == "u", USER).when(letter == "a", ASSISTANT).when(letter == "s", SYSTEM).otherwise(OTHER)


def keyed(turns: DataFrame) -> DataFrame:
    """The turns with a 128-bit key of what was said by whom."""
    said = [F.coalesce("role", F.lit(" ")), F.lit("\n"), F.coalesce("text", F.lit(" "))]
    return turns.select("conv_id", "turn", "role", "text", F.xxhash64(*said).alias("k1"), F.xxhash64(F.lit(1), *said).alias("k2"))


def diagnosed(turns: DataFrame) -> DataFrame:
    """One row per turn, without its text: its role's initial, its first fault and its symbol."""
    text = F.coalesce("text", F.lit(""))
    blank, whole = ~text.rlike(f"[^{SPACE}]"), text.rlike(rf"[.!?][{SPACE}]*\z")
    rows = keyed(turns).select("conv_id", "turn", "k1", "k2", "role", blank.alias("blank"), whole.alias("whole"))
    # Equal rows are counted first and numbered after, so that no task gets all copies of a row.
    different = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    earliest = different.groupBy(F.col("conv_id").alias("c"), F.col("k1").alias("f1"), F.col("k2").alias("f2")).agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("at")
    )
    same = (
        F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("k1") == F.col("f1")) & (F.col("k2") == F.col("f2"))
        & F.col("turn").eqNullSafe(F.col("at.turn"))
    )
    found = different.join(earliest, same, "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    repeated = F.col("at").isNull() | (F.col("copy") > 1)
    fault = F.when(F.col("blank"), BLANK).when(repeated, DUPLICATE).when(~F.col("whole"), TRUNCATED).otherwise(NO_FAULT)
    rows = found.select("conv_id", "turn", "role", "k1", "k2", "copy", initial(F.col("role")).alias("initial"), fault.alias("fault"))
    symbol = F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO).otherwise(F.col("initial") * 2 + (F.col("fault") == TRUNCATED).cast("int"))
    return rows.withColumn("symbol", symbol)


def pieces(rows: DataFrame) -> DataFrame:
    """Neighbouring turns of one chat as one row each, a batch of rows at a time; `piece` orders them."""
    order = ["conv_id", "turn", "role", "k1", "k2", "copy"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not len(batch):
                continue
            chat = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.diff(chat, prepend=-1))
            ends = pa.array(np.append(starts, len(batch)), pa.int32())
            first, fault = batch["initial"].to_numpy(), batch["fault"].to_numpy()
            before = np.append(OTHER, first[:-1])
            takes_turn = ((before == SYSTEM) & (first == USER)) | ((before == USER) & (first == ASSISTANT)) | ((before == ASSISTANT) & (first == USER))
            takes_turn[starts] = True
            counts = [np.add.reduceat(x.astype(np.int64), starts) for x in (~takes_turn, *(fault == k for k in (BLANK, DUPLICATE, TRUNCATED)))]
            lists = [pa.ListArray.from_arrays(ends, batch[c]) for c in ("symbol", "turn", "k1", "k2")]
            edges = [pa.array(first[at]) for at in (starts, np.append(starts[1:], len(batch)) - 1)]
            numbers = pa.array(piece + np.arange(len(starts)))
            piece += len(starts)
            columns = [batch["conv_id"].take(pa.array(starts)), numbers, *lists, *edges, *map(pa.array, counts)]
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = {
        "conv_id": kinds["conv_id"], "piece": "bigint", "symbols": "array<int>", "turns": f"array<{kinds['turn']}>",
        "k1": "array<bigint>", "k2": "array<bigint>", "first_initial": "int", "last_initial": "int",
        "illegal": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint",
    }
    names = list(schema)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(cut, ", ".join(f"{name} {kind}" for name, kind in schema.items()))


def evaluated(found: DataFrame) -> DataFrame:
    """The matrix of every piece, flat, with the edits and the number of turns they leave for each pair of states."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, symbols = [], 0
        for batch in batches:
            held.append(batch)
            symbols += len(pc.list_flatten(batch["symbols"]))
            if symbols >= BLOCK_SYMBOLS:
                yield matrices(pa.Table.from_batches(held))
                held, symbols = [], 0
        if symbols:
            yield matrices(pa.Table.from_batches(held))

    def matrices(rows: pa.Table) -> pa.RecordBatch:
        grammar = Grammar(pc.list_flatten(rows["symbols"]).to_numpy(), pc.list_value_length(rows["symbols"]).to_numpy())
        known, which = np.unique(grammar.symbols, return_inverse=True)
        states = [(i, j) for i in range(4) for j in range(4)]
        edits = [[grammar.edits(s, i, j) if grammar.cost[s, i, j] < IMPOSSIBLE else None for i, j in states] for s in known.tolist()]
        left = [[len(x) - x.count("D") + x.count("k") + x.count("r") if x else 0 for x in row] for row in edits]
        columns = [grammar.cost[known].reshape(-1, 16).tolist(), grammar.rank[known].reshape(-1, 16).tolist(), edits, left]
        kinds = [pa.list_(kind) for kind in (pa.int64(), pa.int64(), pa.string(), pa.int64())]
        taken = [pa.array(column, kind).take(pa.array(which)) for column, kind in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays([rows["piece"].combine_chunks(), *taken], ["piece", "cost", "rank", "edits", "turns_left"])

    return found.select("piece", "symbols").mapInArrow(
        evaluate, "piece bigint, cost array<bigint>, rank array<bigint>, edits array<string>, turns_left array<bigint>"
    )


def cheapest_path(cost: np.ndarray, rank: np.ndarray) -> tuple[int, list[int]]:
    """Least cost of a chat, and the states before, between and behind its pieces."""
    total, order = cost[0][:1], rank[0][:1]
    meets = []
    for k in range(1, len(cost)):
        total, order, meet = joined(total, order, cost[k], rank[k])
        meets.append(meet[0])
    missing = np.array([MISSING_TURNS[state] for state in range(4)])
    ends = total[0] + INSERT * missing
    state = int(np.lexsort((order[0], ends))[0])
    least, states = int(ends[state]), [state]
    for meet in reversed(meets):
        states.append(int(meet[states[-1]]))
    return least, [START, *reversed(states)]


def paths(measured: DataFrame) -> DataFrame:
    """For each piece the states before and after it; the chat's figures stand with its last piece."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat: list[dict] = []
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_pylist():
                if chat and row["conv_id"] != chat[0]["conv_id"]:
                    out += walked(chat)
                    chat = []
                chat.append(row)
            yield pa.RecordBatch.from_pylist(out, schema)
        if chat:
            yield pa.RecordBatch.from_pylist(walked(chat), schema)

    def walked(chat: list[dict]) -> list[dict]:
        cost, rank = (np.array([row[c] for row in chat]).reshape(-1, 4, 4) for c in ("cost", "rank"))
        least, states = cheapest_path(cost, rank)
        out, place = [], 0
        legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        for row, before, after in zip(chat, states, states[1:]):
            out.append({"piece": row["piece"], "before": before, "after": after, "place": place, "total": 0, "missing": 0, "broken": 0})
            place += row["turns_left"][4 * before + after]
        borders = zip(chat, chat[1:])
        broken = sum((a["last_initial"], b["first_initial"]) not in legal for a, b in borders)
        return [*out[:-1], out[-1] | {"total": least, "missing": MISSING_TURNS[states[-1]], "broken": broken}]

    names = ["piece", "before", "after", "place", "total", "missing", "broken"]
    schema = pa.schema([(name, pa.int64()) for name in names])
    needed = measured.select("conv_id", "piece", "cost", "rank", "turns_left", "first_initial", "last_initial")
    together = needed.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return together.mapInArrow(fold, ", ".join(f"{name} bigint" for name in names))


def places(edited: DataFrame) -> DataFrame:
    """Every turn that the edits leave or insert: its place in its chat, its new role if any, and the key of its text."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece, at, role, source = [], [], [], []
            start = 0
            for k, row in enumerate(batch.select(["edits", "before", "place", "missing", "symbols"]).to_pylist()):
                here, user_next = row["place"], row["before"] != AFTER_USER
                for n, (edit, symbol) in enumerate(zip(row["edits"] + "I" * row["missing"], row["symbols"] + [None] * row["missing"])):
                    if edit == "D":
                        continue
                    for inserted in ([True, False] if edit in "kr" else [edit == "I"]):
                        system = edit == "K" and symbol // 2 == SYSTEM
                        piece.append(k)
                        at.append(here)
                        role.append(None if edit in "Kk" and not inserted else "user" if user_next else "assistant")
                        source.append(None if inserted else start + n)
                        here += 1
                        user_next = user_next if system else not user_next
                start += len(row["symbols"])
            source = pa.array(source, pa.int64())
            keys = [pc.list_flatten(batch[c]).take(source) for c in ("turns", "k1", "k2")]
            columns = [batch["conv_id"].take(pa.array(piece, pa.int64())), pa.array(at, pa.int64()), pa.array(role, pa.string()), *keys]
            yield pa.RecordBatch.from_arrays(columns, ["chat", "place", "new_role", "at_turn", "f1", "f2"])

    kinds = {f.name: f.dataType.simpleString() for f in edited.schema}
    turn = kinds["turns"].removeprefix("array<").removesuffix(">")
    return edited.mapInArrow(place, f"chat {kinds['conv_id']}, place bigint, new_role string, at_turn {turn}, f1 bigint, f2 bigint")


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each chat and how it is repaired, and the turns of the repaired chats.

    `turns` has conv_id, turn, role and text. The report has one row per chat: missing turn numbers, blank,
    duplicate and truncated rows, neighbours that don't take turns, the least cost and its edits' initials.
    Repaired turns have their place in the chat; a chat whose rows all go has none.
    A null text is blank, a null role is neither user nor assistant, and null turns come first.
    """
    found = staged(pieces(diagnosed(turns)))
    measured = staged(found.select("conv_id", "piece", "first_initial", "last_initial").join(evaluated(found), "piece"))
    steps = staged(paths(measured))
    chosen = F.get("edits", (F.col("before") * 4 + F.col("after")).cast("int")).alias("edits")
    edited = staged(measured.select("piece", "edits").join(steps, "piece").select(*steps.columns, chosen).join(found, "piece"))

    initials = F.concat(F.replace(F.replace("edits", F.lit("k"), F.lit("IK")), F.lit("r"), F.lit("IR")), F.repeat(F.lit("I"), F.col("missing").cast("int")))
    in_order = F.array_sort(F.collect_list(F.struct("piece", initials.alias("initials"))))
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    figures = edited.groupBy("conv_id").agg(
        *sums, F.sum(F.col("illegal") + F.col("broken")).alias("illegal"), F.sum("total").alias("cost"),
        F.array_join(in_order["initials"], "").alias("audit"),
    )
    numbers = turns.groupBy(F.col("conv_id").alias("chat")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    report = figures.join(numbers, F.col("conv_id").eqNullSafe(F.col("chat"))).select("conv_id", "gaps", *figures.columns[1:])

    placed = staged(places(edited))
    texts = keyed(turns).groupBy("conv_id", "turn", "k1", "k2").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    same = (
        F.col("conv_id").eqNullSafe(F.col("chat")) & F.col("turn").eqNullSafe(F.col("at_turn"))
        & (F.col("k1") == F.col("f1")) & (F.col("k2") == F.col("f2"))
    )
    kept = texts.join(placed.where("f1 is not null"), same)
    columns = [F.col("chat").alias("conv_id"), "place"]
    inserted = placed.where("f1 is null").select(*columns, F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.select(*columns, F.coalesce("new_role", "role").alias("role"), "text").union(inserted)


def chat_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each chat as lines of `role:text`, read turn by turn."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if running is None or conv_id != chat:
                    if running is not None:
                        done.append((chat, running.hexdigest()))
                    chat, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield as_batch(done)
        if running is not None:
            yield as_batch([(chat, running.hexdigest())])

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        rows = [{"conv_id": chat, "repaired_sha256": digest} for chat, digest in done]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", id_type), ("repaired_sha256", pa.string())]))

    kind = turns.schema["conv_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    together = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return together.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_summary(turns: DataFrame, chats: DataFrame) -> DataFrame:
    """One row for every `conv_id` of `chats`: the report with the hash of the repaired chat."""
    report, left = repaired(turns)
    every = chats.select(F.col("conv_id").alias("id")).distinct()
    same = F.col("id").eqNullSafe(F.col("conv_id"))
    rows = every.join(report, same, "left").drop("conv_id").join(chat_hashes(left), same, "left")
    empty = F.lit(hashlib.sha256().hexdigest())
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return rows.select(F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
