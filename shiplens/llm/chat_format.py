"""Chat turns recovered from raw transcripts.

Transcripts mark speakers in many ways, and sometimes not at all. Each line is
an observation of a hidden Markov model: its speaker marker, its first word, its
length and whether it asks a question. The states are the roles, each with the first line
of a turn and with further lines, which also know how much text the turn has so
far. People ask in few words and get long answers, so the length of a turn tells
where an unmarked one must have begun. Viterbi's algorithm finds the likeliest
states of a whole conversation, from which turns are rendered in one canonical
form.

Conversations are worked through in blocks of lines. The best way through a
block from any state to any other is a small table; linking these tables gives
each block its first and last state, and the result is the same as in one
piece, but for the text of a block's last line. No conversation is too long for
a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens.llm.text_arrays import whole_keys
from shiplens.plans.workspace import materialize

ROLES = ("system", "user", "assistant")
#: Speaker names that a marker may use for each role.
NAMES = {"system": "system|context", "user": "user|human|customer|question", "assistant": "assistant|ai|bot|agent|answer"}
_NAME = r"(?i)^\s*(?:#+ *|\*\*|\[|<\|?)?({})(?:\*\*|\]|\|?>)? *(?:[:>]|$)(?:\*\*)? *"
#: The canonical form of a turn.
TURN = "<|im_start|>%s\n%s<|im_end|>"
#: How far line numbers may run within a block.
BLOCK_LINES = 4096

#: Characters by which the text of a turn is measured, and the most of such units that are told apart.
UNIT, UNITS = 40, 50
#: Lines whose states are kept while a block is traced back.
_TRACED = 1024

#: Values of each feature: markers (none or a role), hashed first words, lengths (half powers of two), questions.
_FEATURES = {"marker": len(ROLES) + 1, "opening": 128, "length": 24, "question": 2}
#: Lines that count for what is usual in all states, beside those seen in one: few lines with a word say little.
_PRIOR_LINES = 50
#: Per role: the first line of a turn, and further lines after 0, 1, ... units of text.
_SHAPE = (len(ROLES), UNITS + 2)
_STATES = len(ROLES) * (UNITS + 2)
_START = _STATES


def _features(text: Column) -> dict[str, Column]:
    marker = F.lit(0)
    for i, role in enumerate(ROLES):
        marker = F.when(text.rlike(_NAME.format(NAMES[role])), i + 1).otherwise(marker)
    size = F.char_length(text)
    opening = F.pmod(F.xxhash64(F.lower(F.regexp_extract(text, r"[\p{L}\p{N}']+", 0))), F.lit(_FEATURES["opening"]))
    length = F.least(F.floor(2 * F.log2(size + 1)), F.lit(_FEATURES["length"] - 1))
    return {"marker": marker.cast("int"), "opening": opening.cast("int"), "length": length.cast("int"), "question": text.rlike(r"\?\s*$").cast("int"), "size": size}


def _observed(lines: DataFrame, block_lines: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    block = F.floor(F.col("line") / block_lines)
    return lines.withColumn("text", text).withColumns(_features(text)).withColumn("block", block).withColumn("key", F.xxhash64("conv_id", "block"))


class RoleModel:
    """How conversations run, in log chances.

    ``turns`` has the role of the next turn after each role (last row: of the
    first turn). ``ends`` and ``goes_on`` tell, per role and units of text,
    whether a turn ends with a line. ``emissions`` hold each feature's values in
    first (one row per role) and further lines.
    """

    def __init__(self, turns: np.ndarray, ended: np.ndarray, seen: np.ndarray, emissions: dict[str, np.ndarray]):
        self.turns = np.log((turns + 0.5) / (turns + 0.5).sum(axis=1, keepdims=True))
        usual = (ended.sum(axis=1, keepdims=True) + 0.5) / (seen.sum(axis=1, keepdims=True) + 1)
        ending = (ended + 4 * usual) / (seen + 4)
        self.ends, self.goes_on = np.log(ending), np.log1p(-ending)
        self.emissions = {}
        for name, n in emissions.items():
            usual = (n.sum(axis=0) + 0.5) / (n.sum() + 0.5 * n.shape[1])
            prior = np.full(n.shape, 0.5) if name == "marker" else _PRIOR_LINES * np.tile(usual, (len(n), 1))
            self.emissions[name] = np.log((n + prior) / (n + prior).sum(axis=1, keepdims=True))

    def observe(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Log chance of every line's features in first and further lines of each role, and each line's units of text."""
        chances = sum(self.emissions[name][:, table.column(name).to_numpy()].T for name in _FEATURES)
        return chances.reshape(-1, 2, len(ROLES)), table.column("size").to_numpy()

    def enter(self, chance: np.ndarray) -> np.ndarray:
        """States of the first line of a conversation."""
        states = np.full(_SHAPE, -np.inf)
        states[:, 0] = self.turns[-1] + chance[0]
        return states

    def leave(self, states: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """After a line with ``units`` of text: the units of each state's turn, and its log chances to end and to go on."""
        text = np.minimum(np.r_[0, np.arange(UNITS + 1)] + units, UNITS)
        return text, states + self.ends[:, text], states + self.goes_on[:, text]

    def step(self, states: np.ndarray, units: int, chance: np.ndarray) -> np.ndarray:
        """The best way to every state of the next line; ``units`` are those of the line before it."""
        text, ends, goes_on = self.leave(states, units)
        after = np.full(states.shape, -np.inf)
        after[..., 0] = (ends.max(axis=-1)[..., None] + self.turns[:-1]).max(axis=-2) + chance[0]
        firsts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        after[..., text[firsts] + 1] = np.maximum.reduceat(goes_on, firsts, axis=-1) + chance[1][:, None]
        return after

    def before(self, states: np.ndarray, units: int, state: int) -> int:
        """The state from which the best way leads to ``state`` on the next line."""
        role, place = divmod(state, _SHAPE[1])
        text, ends, goes_on = self.leave(states, units)
        if place == 0:
            return int((ends + self.turns[:-1, role, None]).argmax())
        ways = np.where(text == place - 1, goes_on[role], -np.inf)
        return role * _SHAPE[1] + int(ways.argmax())


def train_role_model(labelled: DataFrame, block_lines: int = BLOCK_LINES) -> RoleModel:
    """Count turns and features in lines of known ``role`` (columns conv_id, line, text, role, first).

    ``first`` marks the first line of a turn. Lines of other or null roles are
    not used. Without any lines, markers decide, by the smoothed counts.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")).cast("int") - 1
    rows = _observed(labelled.where(F.col("role").isin(*ROLES)), block_lines).withColumn("role", role)
    lines = Window.partitionBy("conv_id", "block").orderBy("line")
    rows = rows.withColumn("written", F.sum("size").over(lines)).withColumns({"last_role": F.lag("role").over(lines), "ended": F.lead("first").over(lines)})
    begun = F.max(F.when(F.col("first"), F.col("written") - F.col("size"))).over(lines)
    text = F.least(F.floor((F.col("written") - F.coalesce(begun, F.lit(0))) / UNIT), F.lit(UNITS)).cast("int")
    counted = rows.withColumn("text_units", text).groupBy("role", "first", F.coalesce("last_role", F.lit(len(ROLES))).alias("last_role"), "ended", "text_units", *_FEATURES).count().toPandas()
    n = counted["count"]
    starts = counted["first"].astype(bool)
    turns = np.zeros((len(ROLES) + 1, len(ROLES)))
    np.add.at(turns, (counted["last_role"][starts], counted["role"][starts]), n[starts])
    ended, seen = np.zeros((2, len(ROLES), UNITS + 1))
    told = counted["ended"].notna()
    np.add.at(seen, (counted["role"][told], counted["text_units"][told]), n[told])
    np.add.at(ended, (counted["role"][told], counted["text_units"][told]), n[told] * counted["ended"][told].astype(int))
    emissions = {}
    for name, size in _FEATURES.items():
        emissions[name] = np.zeros((2 * len(ROLES), size))
        np.add.at(emissions[name], (counted["role"] + np.where(starts, 0, len(ROLES)), counted[name]), n)
    for i in range(len(ROLES)):  # a marker speaks for its own role, however few lines were seen
        emissions["marker"][i, i + 1] += 1
    return RoleModel(turns, ended, seen, emissions)


def _groups(table: pa.Table, column: str) -> Iterator[tuple[int, int]]:
    keys = table.column(column).to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return zip(starts.tolist(), np.r_[starts[1:], len(keys)].tolist())


def _units(sizes: np.ndarray) -> np.ndarray:
    """Units of text of each line; rounding does not add up over many short lines."""
    return np.diff(np.cumsum(sizes) // UNIT, prepend=0)


def _entrances(model: RoleModel, chance: np.ndarray, first: bool) -> np.ndarray:
    """States of a block's first line, from the start of the conversation or from every state (and units 0) before it."""
    if first:
        return model.enter(chance)[None]
    every = np.where(np.eye(_STATES, dtype=bool), 0.0, -np.inf).reshape(_STATES, *_SHAPE)
    return np.concatenate([model.step(every, 0, chance), model.enter(chance)[None]])


def _block_tables(batches: Iterable[pa.RecordBatch], model: RoleModel) -> Iterator[pa.RecordBatch]:
    """Per block, the best log chance from each state before it to each state after its last line.

    Block 0 has nothing before it, so its table has a single row. The last line
    of a block adds no text to its turn.
    """
    for table in whole_keys(batches):
        chances, sizes = model.observe(table)
        blocks = table.column("block").to_numpy()
        firsts, best = [], []
        for start, end in _groups(table, "key"):
            units = _units(sizes[start:end])
            through = _entrances(model, chances[start], blocks[start] == 0)
            for line in range(start + 1, end):
                through = model.step(through, units[line - start - 1], chances[line])
            firsts.append(start)
            best.append(through.reshape(len(through), -1).astype(np.float32))
        rows = table.select(["conv_id", "block"]).take(pa.array(firsts)).combine_chunks()
        yield pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in rows.columns), pa.array([x.tobytes() for x in best], pa.binary())], ["conv_id", "block", "through"])


def _linked_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before each block and of its last line, on the best way through the conversation."""
    for table in whole_keys(batches, "conv_id"):
        through = [np.frombuffer(x, np.float32).reshape(-1, _STATES) for x in table.column("through").to_pylist()]
        before, last = np.zeros(len(through), np.int32), np.zeros(len(through), np.int32)
        for start, end in _groups(table, "conv_id"):
            chance, back = through[start][-1], []
            for block in range(start + 1, end):
                ways = chance[:, None] + through[block][:-1]
                back.append(ways.argmax(axis=0))
                chance = ways.max(axis=0)
            state = int(chance.argmax())
            for block in range(end - 1, start, -1):
                last[block] = state
                state = before[block] = back[block - start - 1][state]
            last[start], before[start] = state, _START
        columns = [table.column("conv_id").combine_chunks(), table.column("block").combine_chunks(), pa.array(before), pa.array(last)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "before", "last"])


def _traced(model: RoleModel, chances: np.ndarray, units: np.ndarray, before: int, last: int) -> np.ndarray:
    """The states of a block's lines between the state before it and that of its last line.

    Chances are kept for the first of every _TRACED lines and worked out again for
    the others on the way back.
    """
    entrance = model.enter(chances[0]) if before == _START else model.step(np.where(np.arange(_STATES).reshape(_SHAPE) == before, 0.0, -np.inf), 0, chances[0])
    kept, now = [entrance], entrance
    for line in range(1, len(chances)):
        now = model.step(now, units[line - 1], chances[line])
        if line % _TRACED == 0:
            kept.append(now)
    states = np.full(len(chances), last, dtype=np.int32)
    for part in reversed(range(len(kept))):
        first, end = part * _TRACED, min((part + 1) * _TRACED, len(chances))
        ways = [kept[part]]
        for line in range(first + 1, end):
            ways.append(model.step(ways[-1], units[line - 1], chances[line]))
        for line in range(min(end, len(chances) - 1) - 1, first - 1, -1):
            states[line] = model.before(ways[line - first], units[line], states[line + 1])
    return states


def _line_states(batches: Iterable[pa.RecordBatch], model: RoleModel) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches):
        chances, sizes = model.observe(table)
        before, last = table.column("before").to_numpy(), table.column("last").to_numpy()
        states = np.zeros(len(chances), dtype=np.int32)
        for start, end in _groups(table, "key"):
            states[start:end] = _traced(model, chances[start:end], _units(sizes[start:end]), before[start], last[start])
        kept = ["conv_id", "block", "line", "text", "marker"]
        role, place = np.divmod(states, _SHAPE[1])
        columns = [*(table.column(c).combine_chunks() for c in kept), pa.array(role.astype(np.int32)), pa.array(place == 0)]
        yield pa.RecordBatch.from_arrays(columns, [*kept, "role", "starts"])


def format_transcripts(lines: DataFrame, model: RoleModel, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Turns of raw transcripts given as lines (conv_id, line, text).

    Returns a row per turn: conv_id, first_line, role, text (without its
    speaker marker) and rendered (the canonical form). ``line`` orders a
    conversation's lines and need not be gapless. A null text is an empty line;
    lines without conv_id or line are left out; repeated lines stay repeated. An
    empty table gives an empty table.
    """
    usable = lines.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("line").cast("long").alias("line"), "text").where("conv_id is not null and line is not null")
    observed = _observed(usable, block_lines)
    order = ["line", "text"]
    seen = observed.repartition("key").sortWithinPartitions("key", *order).select("key", "conv_id", "block", *_FEATURES, "size")
    tables = seen.mapInArrow(lambda batches: _block_tables(batches, model), "conv_id long, block long, through binary")
    ends = tables.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_linked_blocks, "conv_id long, block long, before int, last int")
    known = observed.join(ends.hint("shuffle_hash"), ["conv_id", "block"]).repartition("key").sortWithinPartitions("key", *order)
    decoded = known.mapInArrow(lambda batches: _line_states(batches, model), "conv_id long, block long, line long, text string, marker int, role int, starts boolean")
    decoded = materialize(lines.sparkSession, decoded, "transcript_lines")

    starts = F.when(F.col("starts"), F.col("line"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    open_turns = decoded.groupBy("conv_id", "block").agg(F.max(starts).alias("latest")).select("conv_id", "block", F.max("latest").over(earlier).alias("open_turn"))
    own = F.max(starts).over(Window.partitionBy("conv_id", "block").orderBy("line"))
    role = F.element_at(F.array(*map(F.lit, ROLES)), F.col("role") + 1)
    marker = F.lit(_NAME.format("|".join(NAMES.values())))
    placed = decoded.withColumn("own", own).join(open_turns, ["conv_id", "block"]).select("conv_id", F.coalesce("own", "open_turn").alias("first_line"), role.alias("role"), "line", F.when(starts.isNotNull(), F.regexp_replace("text", marker, F.lit(""))).otherwise(F.col("text")).alias("text"))
    turns = placed.groupBy("conv_id", "first_line", "role").agg(F.array_sort(F.collect_list(F.struct("line", "text"))).alias("lines"))
    text = F.regexp_replace(F.array_join(F.col("lines.text"), "\n"), r"^\s+|\s+$", "")
    return turns.select("conv_id", "first_line", "role", text.alias("text")).withColumn("rendered", F.format_string(TURN, "role", "text"))
