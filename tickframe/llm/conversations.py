"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn can be kept, given another role or deleted,
and empty turns can be inserted. The letters of these edits, in order, are the
conversation's audit; of all cheapest repairs the one with the least audit counts.

Costs come from dynamic programming over (turn, state). The edits that lie on
cheapest repairs are then ranked by the audits that begin with them, for lengths
1, 2, 4 and so on, and pointers of the same lengths lead along the least path.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import written

#: Turns of one conversation that are solved together; longer ones go in pieces.
PIECE = 1 << 16
DELETE_COST, CHANGE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
#: States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a new role or an inserted turn: users and assistants alternate.
TURN = np.array([USER, USER, ASSISTANT, USER])
#: The state after keeping a turn of each role (other, system, user, assistant).
KEPT = np.full((4, 4), -1)
KEPT[SYSTEM, START] = SYSTEM
KEPT[USER, [START, SYSTEM, ASSISTANT]] = USER
KEPT[ASSISTANT, USER] = ASSISTANT
NEVER = 1 << 50
#: Edits in the order of their letters.
EDITS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)
PADDING = 255
ENDS = (0, NEVER, NEVER, 0)
#: Turns that are laid side by side at once.
TOGETHER = 1 << 17


class Pieces:
    """Pieces of about equal length, side by side: ``codes`` holds role number,
    4 for a turn that must go and 8 for a truncated one; ``extra`` the further
    copies of a turn, which must go too."""

    def __init__(self, codes: np.ndarray, extra: np.ndarray, last: np.ndarray):
        self.role, self.must_go, self.cut = codes & 3, (codes & 4) > 0, np.where(codes & 8, TRUNCATED_COST, 0)
        self.padding, self.extra, self.last = codes == PADDING, extra, last

    def illegal(self) -> np.ndarray:
        """How many neighbours in each piece follow each other wrongly."""
        legal = np.isin(self.role[:, :-1] * 4 + self.role[:, 1:], (SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER))
        return (~legal & ~self.padding[:, 1:]).sum(1) + self.extra.sum(1)

    def costs(self, ends: np.ndarray) -> np.ndarray:
        """The least cost from every (piece, turn, state), given that after the piece."""
        count, length = self.role.shape
        costs = np.empty((count, length + 1, 4), np.int64)
        costs[:, length] = self._with_insert(ends, self.last)
        for i in range(length - 1, -1, -1):
            best = self._edits(i, costs[:, i + 1]).min(2)
            costs[:, i] = np.where(self.padding[:, i, None], costs[:, i + 1], self._with_insert(best, True))
        return np.minimum(costs, NEVER)

    @staticmethod
    def _with_insert(costs, allowed):
        for _ in range(2):
            costs = np.minimum(costs, np.where(np.reshape(allowed, (-1, 1)), costs[:, TURN] + INSERT_COST, NEVER))
        return costs

    def _edits(self, i, after):
        """Costs of (piece, state, edit) for turn ``i``; NEVER for inserting."""
        kept = KEPT[self.role[:, i]]
        costs = np.full((*after.shape, 4), NEVER)
        costs[..., DELETE] = after + DELETE_COST
        stays = ~self.must_go[:, i, None]
        costs[..., KEEP] = np.where(stays & (kept >= 0), np.take_along_axis(after, np.maximum(kept, 0), 1) + self.cut[:, i, None], NEVER)
        costs[..., REROLE] = np.where(stays, after[:, TURN] + CHANGE_COST + self.cut[:, i, None], NEVER)
        return costs + self.extra[:, i, None, None] * DELETE_COST

    def least_paths(self, costs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes (turn * 4 + state) and edits along the cheapest path with the
        least audit from each piece's start; edit -1 where nothing is written."""
        count, nodes = len(costs), costs.shape[1] * 4
        # Arcs on cheapest paths: rank by letter, 5 for none; padding and ends stand still.
        rank = np.full((count, costs.shape[1], 4, 4), 5, np.int64)
        target = np.zeros_like(rank)
        states = np.arange(4)
        for i in range(costs.shape[1]):
            own = costs[:, i]
            inserts = (own == own[:, TURN] + INSERT_COST) & (own < NEVER) & (self.last[:, None] if i == costs.shape[1] - 1 else ~self.padding[:, i, None])
            if i < costs.shape[1] - 1:
                fits = (self._edits(i, costs[:, i + 1]) == own[..., None]) & (own < NEVER)[..., None] & ~self.padding[:, i, None, None]
                rank[:, i] = np.where(fits, np.arange(1, 5), 5)
                target[:, i, :, DELETE] = (i + 1) * 4 + states
                target[:, i, :, KEEP] = (i + 1) * 4 + KEPT[self.role[:, i]]
                target[:, i, :, REROLE] = (i + 1) * 4 + TURN
            rank[:, i, :, INSERT] = np.where(inserts, INSERT + 1, 5)
            target[:, i, :, INSERT] = i * 4 + TURN
            stuck = (rank[:, i] == 5).all(2)
            rank[:, i, :, 0] = np.where(stuck, 0, rank[:, i, :, 0])
            onward = min(i + 1, costs.shape[1] - 1) * 4 + states
            target[:, i, :, 0] = np.where(stuck, onward, target[:, i, :, 0])
        rank = rank.reshape(-1, 4)
        target = (target.reshape(count, nodes, 4) + np.arange(count)[:, None, None] * nodes).reshape(-1, 4)
        first, jumps, every = None, [], np.arange(len(rank))
        # Every path ends within two edits a turn and three at the end.
        for _ in range((2 * costs.shape[1] + 3).bit_length()):
            best = rank.argmin(1)
            first = (best, rank[every, best]) if first is None else first
            jumps.append(target[every, best])
            onward = best[target]
            pairs = rank * (rank.max() + 1) + rank[target, onward]
            rank = np.unique(pairs, return_inverse=True)[1].reshape(-1, 4)
            target = target[target, onward]
        path = (np.arange(count) * nodes + starts)[:, None]
        for jump in reversed(jumps):
            path = np.stack([path, jump[path]], 2).reshape(count, -1)
        edit = np.where(first[1][path] > 0, first[0][path], -1)
        return path - np.arange(count)[:, None] * nodes, edit


def _alike(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Pieces]]:
    """The rows of ``batch`` in classes of similar length, ready to be solved."""
    turns = pa.concat_arrays([batch.column("turns")])
    offsets, flat = turns.offsets.to_numpy(), turns.values
    codes, copies = flat.field("code").to_numpy(), flat.field("copies").to_numpy()
    lengths = np.diff(offsets)
    last = batch.column("last").to_numpy(zero_copy_only=False).astype(bool)
    classes = np.ceil(np.log2(np.maximum(1, lengths)))
    for kind in np.unique(classes):
        rows = np.flatnonzero(classes == kind)
        places = np.arange(lengths[rows].max())
        for own in np.array_split(rows, -(-len(rows) * len(places) // TOGETHER)):
            real = places < lengths[own, None]
            at = np.where(real, offsets[own, None] + places, 0)
            yield own, Pieces(np.where(real, codes[at], PADDING), np.where(real, copies[at] - 1, 0), last[own])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least cost of each piece from every state to every state."""
    for batch in batches:
        costs = np.empty((len(batch), 4, 4), np.int64)
        for rows, pieces in _alike(batch):
            for end in range(4):
                ends = np.full((len(rows), 4), NEVER)
                ends[:, end] = 0
                costs[rows, :, end] = pieces.costs(ends)[:, 0]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), pa.array(list(costs.reshape(-1, 16)))], ["conv_id", "piece", "costs"])


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each piece is left, for each in which it is entered."""
    for batch in batches:
        found = np.empty((len(batch), 4), np.int64)
        ends = np.stack(batch.column("ends").to_numpy(zero_copy_only=False)) if len(batch) else found
        for rows, pieces in _alike(batch):
            costs = pieces.costs(ends[rows])
            for start in range(4):
                found[rows, start] = pieces.least_paths(costs, np.full(len(rows), start))[0][:, -1] % 4
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), pa.array(list(found))], ["conv_id", "piece", "exits"])


def _ends_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the rest of the conversation costs after each piece, by state."""
    for batch in batches:
        out = []
        for pieces in batch.column("pieces").to_pylist():
            ends, found = np.array(ENDS), []
            for piece in reversed(pieces):
                found.append({"piece": piece["piece"], "ends": ends.tolist()})
                ends = np.minimum(NEVER, (np.reshape(piece["costs"], (4, 4)) + ends).min(1))
            out.append(found)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(out, pa.list_(pa.struct({"piece": pa.int64(), "ends": pa.list_(pa.int64())})))], ["conv_id", "found"])


def _starts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which the least path enters each piece."""
    for batch in batches:
        out = []
        for pieces in batch.column("pieces").to_pylist():
            state, found = START, []
            for piece in pieces:
                found.append({"piece": piece["piece"], "start": state})
                state = piece["exits"][state]
            out.append(found)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(out, pa.list_(pa.struct({"piece": pa.int64(), "start": pa.int64()})))], ["conv_id", "found"])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost and audit of each piece, its remaining and new turns, and how
    many neighbours follow each other wrongly."""
    for batch in batches:
        count = len(batch)
        cost, illegal = np.zeros((2, count), np.int64)
        audits, edits = [""] * count, [np.zeros((2, 0), np.int64)] * count
        ends, starts = batch.column("ends").to_pylist(), batch.column("start").to_numpy()
        for rows, pieces in _alike(batch):
            after = np.array([ends[row] for row in rows])
            costs = pieces.costs(after)
            path, edit = pieces.least_paths(costs, starts[rows])
            every = np.arange(len(rows))
            cost[rows] = costs[every, 0, starts[rows]] - after[every, path[:, -1] % 4]
            illegal[rows] = pieces.illegal()
            for row, own, nodes, extra in zip(rows.tolist(), edit, path, pieces.extra):
                at = np.flatnonzero(own >= 0)
                done, turn, state = own[at], nodes[at] // 4, nodes[at] % 4
                # Copies of a turn are deleted right after it.
                more = np.where(done == INSERT, 0, extra[np.minimum(turn, len(extra) - 1)])
                letters = np.full(len(done) + int(more.sum()), EDITS[DELETE])
                letters[np.arange(len(done)) + np.cumsum(more) - more] = EDITS[done]
                audits[row] = letters.tobytes().decode()
                stays = done != DELETE
                edits[row] = np.stack([np.where(done == INSERT, -1, turn), np.where(done == KEEP, 0, TURN[state])])[:, stays]
        offsets = np.cumsum([0, *(e.shape[1] for e in edits)]).astype(np.int32)
        turn, role = np.concatenate(edits, 1) if count else np.zeros((2, 0), np.int64)
        listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(turn), pa.array(role)], ["turn", "new_role"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("piece"), pa.array(cost), pa.array(illegal), pa.array(audits, pa.string()), listed], ["conv_id", "piece", "cost", "illegal", "audit", "edits"]
        )


def _marked(turns: DataFrame) -> DataFrame:
    """Distinct turns of each conversation with their number of copies, their
    first fault and their role's number."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    distinct = rows.groupBy("conv_id", "turn", "role", "digest").agg(F.first("text").alias("text"), F.count("digest").alias("copies"))
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest")).agg(F.min(F.struct("turn")).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    blank = ~F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))
    truncated = ~F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    fault = F.when(blank, "blank").when(~F.struct("turn").eqNullSafe(F.col("first")), "duplicate").when(truncated, "truncated")
    role = sum(F.when(F.startswith("role", F.lit(initial)), number).otherwise(0) for initial, number in (("s", SYSTEM), ("u", USER), ("a", ASSISTANT)))
    return distinct.join(first, same).select("conv_id", "turn", "role", "digest", "text", "copies", fault.alias("fault"), role.alias("role_number"))


def repair_conversations(turns: DataFrame, piece_rows: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken in the order of ``turn``, NULL first, then role and digest of
    the text; a NULL role or text reads as empty. The first fault of a turn counts:
    blank, duplicate (its role and text came earlier), truncated (no final
    ``.``, ``!`` or ``?``). Blank and duplicate turns must go. Other columns are not read.

    Returns two tables. One has a row per conv_id: the numbers of gaps in
    ``turn``, of each fault and of illegal neighbours, the repair's cost and its
    audit (D delete, I insert, K keep, R new role). The other has the repaired
    turns: conv_id, piece, place (in this order), role and text.

    Rows are sorted across the whole table and solved in pieces of at most
    ``piece_rows``, so a conversation of any length spreads over many tasks: costs
    between the ends of its pieces are joined first, and give each piece the
    states in which it begins and ends.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    ordered = _marked(turns).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = written(ordered.withColumn("piece", F.floor(F.col("place") / piece_rows)), "turns")
    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"

    code = F.col("role_number") + F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0)
    listed = ordered.groupBy("conv_id", "piece").agg(F.sort_array(F.collect_list(F.struct("place", code.cast("int").alias("code"), "copies"))).alias("turns"))
    listed = written(listed, "pieces")
    spans = listed.groupBy(F.col("conv_id").alias("_conv")).agg(F.max("piece").alias("last_piece"), F.min("piece").alias("first_piece"))
    pieces = listed.join(spans, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv").withColumn("last", F.col("piece") == F.col("last_piece"))
    plan = _boundaries(pieces.where("first_piece < last_piece"), conv_id)
    on = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("piece") == F.col("_piece"))
    solved = pieces.join(plan, on, "left").select("conv_id", "piece", "turns", "last", F.coalesce("ends", F.array(*map(F.lit, ENDS)).cast("array<long>")).alias("ends"), F.coalesce("start", F.lit(START).cast("long")).alias("start"))
    solved = written(solved.mapInArrow(_solved, f"{conv_id}, piece long, cost long, illegal long, audit string, edits array<struct<turn: long, new_role: long>>"), "repairs")
    return _report(ordered, listed, solved), _repaired(ordered, listed, solved)


def _boundaries(pieces: DataFrame, conv_id: str) -> DataFrame:
    """For pieces of longer conversations: the costs after each, and its first state."""

    def chained(found: DataFrame, value: str, chain, schema: str) -> DataFrame:
        whole = found.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", value))).alias("pieces"))
        each = whole.mapInArrow(chain, f"{conv_id}, found array<struct<piece: long, {schema}>>").select("conv_id", F.explode("found").alias("found"))
        return each.select(F.col("conv_id").alias("_conv"), "found.*").withColumnRenamed("piece", "_piece")

    on = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("piece") == F.col("_piece"))
    columns = ["conv_id", "piece", "turns", "last"]
    summaries = pieces.select(columns).mapInArrow(_summaries, f"{conv_id}, piece long, costs array<long>")
    ends = written(chained(summaries, "costs", _ends_of, "ends: array<long>"), "ends")
    exits = pieces.join(ends, on).select(*columns, "ends").mapInArrow(_exits, f"{conv_id}, piece long, exits array<long>")
    starts = chained(exits, "exits", _starts_of, "start: long").withColumnsRenamed({"_conv": "_own", "_piece": "_at"})
    return ends.join(starts, F.col("_conv").eqNullSafe(F.col("_own")) & (F.col("_piece") == F.col("_at"))).select("_conv", "_piece", "ends", "start")


def _with_turns(solved: DataFrame, value: Column, listed: DataFrame) -> DataFrame:
    own = listed.select(F.col("conv_id").alias("_conv"), F.col("piece").alias("_piece"), value)
    return solved.join(own, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("piece") == F.col("_piece"))).drop("_conv", "_piece")


def _report(ordered: DataFrame, listed: DataFrame, solved: DataFrame) -> DataFrame:
    blank, duplicate, truncated = (F.col("fault").eqNullSafe(fault) for fault in ("blank", "duplicate", "truncated"))
    # Copies of a turn repeat it, unless they are blank.
    repeats = F.when(blank, 0).when(duplicate, F.col("copies")).otherwise(F.col("copies") - 1)
    faults = ordered.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(repeats).alias("duplicate"),
        F.sum(truncated.cast("long")).alias("truncated"),
    )
    role = lambda at: F.pmod(F.element_at("turns", at)["code"], F.lit(4)).cast("string")
    edges = _with_turns(solved, F.struct(role(1).alias("first"), role(-1).alias("final")).alias("edges"), listed)
    whole = edges.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.sum("illegal").alias("inside"), F.sort_array(F.collect_list(F.struct("piece", "audit", "edges"))).alias("parts"))
    seams = F.zip_with("parts", F.slice("parts", F.lit(2), F.size("parts")), lambda a, b: F.concat(a["edges"]["final"], b["edges"]["first"]))
    wrong = F.size(F.filter(seams, lambda pair: ~pair.isin("12", "23", "32")))
    repairs = whole.select("conv_id", (F.col("inside") + wrong).alias("illegal"), "cost", F.array_join(F.col("parts")["audit"], "").alias("audit"))
    return repairs.join(faults, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(ordered: DataFrame, listed: DataFrame, solved: DataFrame) -> DataFrame:
    placed = _with_turns(solved, F.col("turns")["place"].alias("places"), listed)
    edits = placed.select("conv_id", "piece", "places", F.posexplode("edits").alias("at", "edit")).select(
        "conv_id", "piece", "at", F.get("places", F.col("edit.turn").cast("int")).alias("_place"), F.element_at(F.array(F.lit("user"), F.lit("assistant")), F.greatest(F.lit(1), F.col("edit.new_role") - 1).cast("int")).alias("given"), (F.col("edit.new_role") > 0).alias("renamed")
    )
    texts = ordered.select("place", F.col("role").alias("own_role"), "text")
    return edits.join(texts, F.col("_place") == F.col("place"), "left").select(
        "conv_id", "piece", F.col("at").alias("place"), F.when(F.col("renamed"), F.col("given")).otherwise(F.col("own_role")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from repaired turns.

    Texts pass by in order and are never held together, however long a
    conversation is. Returns conv_id and sha256."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if running is None or conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield _digests(done, batch.schema.field("conv_id").type)
        if running is not None:
            yield _digests([(current, running.hexdigest())], batch.schema.field("conv_id").type)

    rows = turns.select("conv_id", "piece", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
    return rows.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digests(rows: list[tuple], conv_id: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], conv_id), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
