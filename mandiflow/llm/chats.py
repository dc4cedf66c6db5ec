"""Chat records of many layouts as turns in one training format.

Every record is a JSON object.  The paths of its known fields are hashed, and the
hash selects a mapping that says where roles and texts stand.  Turns are then
written with the marks of one template, together with the span to learn from.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where one kind of record keeps its turns.

    ``turns`` names a list with ``role`` and ``text`` in every item (empty: the
    record is itself one turn).  Without ``role``, ``parts`` pairs each role with
    the fields that make up its turn, joined by a blank line.  ``names`` gives the
    roles that this layout calls otherwise.
    """
    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    names: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.role:
            within = f"{self.turns}[]." if self.turns else ""
            return {within + self.role, within + self.text}
        return {name for _, names in self.parts for name in names}

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.role:
            items = record[self.turns] if self.turns else [record]
            roles = dict(self.names)
            return [(roles.get(role := _text(item.get(self.role)), role), _text(item.get(self.text)))
                    for item in items if isinstance(item, dict)]
        return [(role, "\n\n".join(filter(None, (_text(record.get(name)) for name in names)))) for role, names in self.parts]


LAYOUTS = (
    Layout(role="role", text="text"),
    Layout(role="role", text="content"),
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value", names=(("human", "user"), ("gpt", "assistant"))),
    Layout(parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(parts=(("user", ("prompt",)),)),
    Layout(parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(parts=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(parts=(("user", ("question",)), ("assistant", ("answer",)))),
)


def _text(value: object) -> str:
    """Texts as they are, null as an empty text, anything else as JSON."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields that hold no further fields, such as ``messages[].role``."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, path + "[]")
    else:
        yield path


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def read_turns(records: DataFrame, id: str, record: str, order: str | None = None,
               layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """The turns of all records: ``id``, ``layout``, ``order``, ``part`` (from 0 in its record), ``role`` and ``text``.

    ``record`` is a JSON object as text.  ``layout`` is the fingerprint of those
    of its field paths that any layout uses, so other fields do not matter.  A
    record that is null, is no JSON object or has an unknown layout gives one row
    with its fingerprint and null ``part``, ``role`` and ``text``.
    """
    known = set().union(*(layout.paths() for layout in layouts))
    mappings = {fingerprint(layout.paths()): layout for layout in layouts}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, prints, parts, roles, texts = [], [], [], [], []
            for i, value in enumerate(batch.column(2).to_pylist()):
                try:
                    value = json.loads(value or "null")
                except ValueError:
                    value = None
                mark = fingerprint(known.intersection(field_paths(value)))
                turns = mappings[mark].read(value) if mark in mappings and isinstance(value, dict) else []
                for part, (role, text) in enumerate(turns) if turns else [(None, (None, None))]:
                    at.append(i), prints.append(mark), parts.append(part), roles.append(role), texts.append(text)
            own = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["id", "order"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own.column(0), pa.array(prints, pa.string()), own.column(1), pa.array(parts, pa.int32()),
                 pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["id", "layout", "order", "part", "role", "text"])

    rows = records.select(F.col(id).cast("long").alias("id"), (F.col(order) if order else F.lit(0)).cast("long").alias("order"),
                          F.col(record).cast("string").alias("record"))
    return rows.mapInArrow(read, "id long, layout string, order long, part int, role string, text string")


@dataclass(frozen=True)
class Template:
    """Marks around each turn, and the control strings that no text may hold.

    A control string within a text gets a backslash after its first character,
    and one more if it has some already, so that taking one away restores the text.
    """
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learnt: str = "assistant"
    _add: re.Pattern = field(init=False, repr=False, compare=False)
    _drop: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        controls = (self.start, self.end, *self.others)
        firsts = {c[0] for c in controls}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in controls):
            raise ValueError("a control string needs two characters, no backslash, and no other's first character within")
        sites = "|".join(rf"(?<={re.escape(c[0])}){{}}(?=\\*{re.escape(c[1:])})" for c in controls)
        object.__setattr__(self, "_add", re.compile(sites.replace("{}", "")))
        object.__setattr__(self, "_drop", re.compile(sites.replace("{}", r"\\")))

    def escape(self, text: str) -> str:
        return self._add.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._drop.sub("", text)

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """One turn, and where in it the text to learn from starts and how long it is."""
        head = self.start + self.escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        body = self.escape(text)
        return head + body + self.end + "\n", len(head), len(body) if role == self.learnt else 0

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of a written turn."""
        role, text = turn[len(self.start):-len(self.end) - 1].split("\n", 1)
        return self.unescape(role).replace("%0A", "\n").replace("%25", "%"), self.unescape(text)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write turns as of :func:`read_turns` in one format.

    Returns ``id``, ``order``, ``part``, ``formatted`` and the span to learn from,
    ``loss_start`` and ``loss_length`` in characters.  A conversation is the text
    of its rows by ``order`` (null first), ``part`` and ``formatted``.  It stays in
    rows because a single one may be longer than a task can hold.  A null role
    or text counts as empty; rows without ``part`` hold no turn and are left out.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [template.write(role or "", text or "") for role, text in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            texts, starts, lengths = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                ["id", "order", "part", "formatted", "loss_start", "loss_length"])

    return (turns.where("part is not null").select("id", "order", "part", "role", "text")
            .mapInArrow(write, "id long, order long, part int, formatted string, loss_start long, loss_length long"))


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns ``id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line
    break of each turn), ``loss_chars`` and ``loss_sha256`` (all text to learn from,
    unescaped) and ``formatted_chars``.  Turns stream by in order; none are held.
    """
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts, hashes = None, [0, 0, 0], []
        row = lambda: pa.RecordBatch.from_arrays([pa.array([v]) for v in (
            own[0], counts[0], hashes[0].hexdigest(), counts[1], hashes[1].hexdigest(), counts[2])], names)
        for batch in batches:
            done = []
            for id, turn, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if own != (id,):
                    if own:
                        done.append(row())
                    own, counts, hashes = (id,), [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                role, text = template.read(turn)
                learnt = template.unescape(turn[start:start + length])
                hashes[0].update(f"{role}\n{text}\n".encode())
                hashes[1].update(learnt.encode())
                counts = [counts[0] + 1, counts[1] + len(learnt), counts[2] + len(turn)]
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if own:
            yield row()

    rows = formatted.repartition("id").sortWithinPartitions("id", "order", "part", "formatted")
    return rows.select("id", "formatted", "loss_start", "loss_length").mapInArrow(
        digest, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
