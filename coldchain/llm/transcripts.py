"""Raw chat transcripts to canonical turns, with a hidden Markov model over their lines.

Transcripts name speakers in many ways, not in every turn, and texts contain lines that only look like
a speaker. Each line is in one of six hidden states: a turn of the system, user or assistant begins, or
goes on. A line shows whose marker opens it, if any, whether it asks, how long it is and whether it
begins with a capital. The most
likely sequence of states (Viterbi) gives the roles, so an unmarked turn is recovered from its
neighbours and form. Work and memory grow with the lines of one transcript.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: Names of speakers at the start of a line, by role.
NAMES = {
    "system": ["system", "context", "instructions"],
    "user": ["user", "human", "customer", "question", "q", "prompter", "instruction"],
    "assistant": ["assistant", "ai", "bot", "agent", "answer", "a", "response", "model"],
}
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in NAMES[role]}
_NAME = "|".join(sorted(_ROLE_OF, key=len, reverse=True))
#: ``User:``, ``**User**:``, ``[user]``, ``<|user|>`` or ``### Instruction:``, then the text.
MARKER = re.compile(rf"\s*(?:<\|(?:im_start\|>)?(?P<a>{_NAME})(?:\|>)?|\[(?P<b>{_NAME})\]:?|#+\s*(?P<c>{_NAME})\s*:|\**(?P<d>{_NAME})\**\s*:\**)\s?", re.IGNORECASE)
LENGTHS = [0, 1, 60, 200]  # first length of each class
#: Ways a line can look: its length, whether it asks, and whether it begins with a capital.
LOOKS = 4 * len(LENGTHS)
_PLAIN = 3  # no marker


class Model:
    """Log-probabilities; states 0-2 begin a turn of a role, states 3-5 continue it.

    ``follows`` has the role after each role, ``goes_on`` how often a line of each role is followed by
    another of the same turn, and ``looks`` how often a line looks in each way, by state.
    """

    def __init__(self, follows: np.ndarray, goes_on: np.ndarray, looks: np.ndarray, starts: np.ndarray, marked: float = 0.85):
        step = np.full((6, 6), 1e-12)
        for role in range(3):
            for state in (role, role + 3):
                step[state, role + 3] = goes_on[role]
                step[state, :3] = (1 - goes_on[role]) * follows[role]
        marker = np.full((6, 4), 0.002)
        for role in range(3):
            marker[role, role], marker[role, _PLAIN] = marked, 1 - marked
            marker[role + 3, _PLAIN] = 0.994
        self.step, self.marker, self.looks = np.log(step), np.log(marker), np.log(looks)
        self.start = np.log(np.concatenate([starts, np.full(3, 1e-9)]))


def fit(turns: DataFrame) -> Model:
    """Learn how roles follow each other and what their lines look like from turns (conv_id, turn, role, text).

    First and later lines of a turn are learnt apart, so a line also tells whether a turn begins there.
    Counts cover all turns; they are summed in groups, so only a table of roles reaches the driver.
    """
    turns = turns.where(F.col("role").isin(ROLES))
    lines = turns.select("role", F.posexplode(F.split(F.trim(F.coalesce("text", F.lit(""))), "\n")).alias("at", "line"))
    size = sum(((F.length("line") >= n).cast("int") for n in LENGTHS[1:]), F.lit(0))
    look = size * 4 + F.rtrim("line").endswith("?").cast("int") * 2 + F.col("line").rlike(r"^\p{Lu}").cast("int")
    looks = np.full((6, LOOKS), 0.5)
    for r in lines.groupBy("role", (F.col("at") > 0).alias("later"), look.alias("look")).count().collect():
        looks[ROLES.index(r["role"]) + 3 * r["later"], r["look"]] += r["count"]
    counts = looks.sum(axis=1)
    follows, starts = np.full((3, 3), 0.5), np.ones(3)
    after = turns.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next"))
    for r in turns.join(after, ["conv_id", "turn"]).groupBy("role", "next").count().collect():
        follows[ROLES.index(r["role"]), ROLES.index(r["next"])] += r["count"]
    for r in turns.where("turn = 0").groupBy("role").count().collect():
        starts[ROLES.index(r["role"])] += r["count"]
    share = lambda x: x / x.sum(axis=-1, keepdims=True)
    return Model(share(follows), counts[3:] / (counts[:3] + counts[3:]), share(looks), share(starts))


def read_turns(text: str, model: Model) -> list[dict]:
    """The turns of one transcript as role and text, markers removed and outer white space trimmed."""
    lines = text.split("\n")
    found = [MARKER.match(x) for x in lines]
    marks = np.array([_ROLE_OF[next(g for g in m.groups() if g).lower()] if m else _PLAIN for m in found])
    plain = [x[m.end():] if m else x for x, m in zip(lines, found, strict=True)]
    asks = np.array([x.rstrip().endswith("?") for x in plain], dtype=int)
    capital = np.array([x[:1].isupper() for x in plain], dtype=int)
    size = np.searchsorted(LENGTHS, [len(x) for x in plain], side="right") - 1
    seen = model.marker[:, marks] + model.looks[:, size * 4 + asks * 2 + capital]
    score, back = model.start + seen[:, 0], np.zeros((len(lines), 6), dtype=np.int8)
    for i in range(1, len(lines)):
        reach = score[:, None] + model.step
        back[i] = reach.argmax(axis=0)
        score = reach.max(axis=0) + seen[:, i]
    state, states = int(score.argmax()), []
    for i in range(len(lines) - 1, -1, -1):
        states.append(state)
        state = int(back[i, state])
    turns: list[dict] = []
    for state, line, raw in zip(reversed(states), plain, lines, strict=True):
        if state < 3 or not turns:
            turns.append({"role": ROLES[state % 3], "lines": [line]})
        else:
            turns[-1]["lines"].append(raw)  # what looks like a marker within a turn is text
    return [{"role": t["role"], "text": "\n".join(t["lines"]).strip()} for t in turns]


def parse_transcripts(transcripts: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the transcript in ``text`` by turns (array of role and text) and rendered (canonical text).

    The canonical form has ``<|role|>``, the turn's text and ``<|end|>`` for each turn, on lines of their
    own. NULL and blank transcripts have no turns and an empty form. Other columns pass unchanged.
    """
    kept = [c for c in transcripts.columns if c not in (text, "turns", "rendered")]
    names = [*kept, "turns", "rendered"]
    schema = ", ".join([*(f"`{c}` {transcripts.schema[c].dataType.simpleString()}" for c in kept), "turns array<struct<role:string,text:string>>", "rendered string"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [read_turns(t, model) if t and t.strip() else [] for t in batch.column(0).to_pylist()]
            rendered = ["".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in x) for x in turns]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(turns, kind), pa.array(rendered, pa.string())], names)

    return transcripts.select(F.col(text).alias("_text"), *kept).mapInArrow(parse, schema)
